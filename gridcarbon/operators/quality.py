"""Data checks: each returns its violations; zero rows means the check passes.

Checks never fill or drop data; they make missing or inconsistent data
visible. ``count_failures`` evaluates many row-level checks on one table in
a single scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcarbon.functions.columns import floats_close


def not_null_cells(df: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """One row per (id, column) whose value is NULL."""
    cells = F.explode(F.array(*[F.when(F.col(c).isNull(), F.lit(c.lower())) for c in columns]))
    return (
        df.select(F.col(id_col), cells.alias("column_name"))
        .where(F.col("column_name").isNotNull())
    )


def not_null(df: DataFrame, c: str) -> DataFrame:
    """Rows whose ``c`` is NULL."""
    return df.where(F.col(c).isNull())


def repeated_values(df: DataFrame, columns: Sequence[str], count_name: str = "occurrences",
                    include_null: bool = False) -> DataFrame:
    """Key values held by more than one row (partial counts combine map-side)."""
    if not include_null:
        cond = None
        for c in columns:
            nn = F.col(c).isNotNull()
            cond = nn if cond is None else cond & nn
        df = df.where(cond)
    return (
        df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def negative_values(df: DataFrame, c: str) -> DataFrame:
    """Rows with ``c < 0``; NULL passes."""
    return df.where(F.col(c) < 0)


def orphans(child: DataFrame, c: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``c`` has no parent row with ``field`` equal.

    A left anti-join: the parent keys are shuffled (or broadcast by AQE when
    measured small), never collected.
    """
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return child.where(F.col(c).isNotNull()).join(
        keys, on=F.col(c) == F.col("__parent_key"), how="left_anti"
    )


def not_accepted(df: DataFrame, c: str, accepted: DataFrame, field: str) -> DataFrame:
    """Rows whose non-NULL ``c`` is not among the values of ``accepted.field``."""
    return orphans(df, c, accepted.select(field).distinct(), field)


def accepted_values(df: DataFrame, c: str, values: Sequence) -> DataFrame:
    """Rows whose non-NULL ``c`` is not in the fixed list ``values``."""
    return df.where(F.col(c).isNotNull() & ~F.col(c).isin(list(values)))


def outside_range(df: DataFrame, c: str, lo: float | None, hi: float | None,
                  inclusive: bool = True) -> DataFrame:
    """Rows whose non-NULL ``c`` lies outside the bounds."""
    x = F.col(c)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | ((x < lo) if inclusive else (x <= lo))
    if hi is not None:
        bad = bad | ((x > hi) if inclusive else (x >= hi))
    return df.where(x.isNotNull() & bad)


def calendar_gaps(df: DataFrame, entity: str, ts: str, start: str, end: str,
                  step: str = "1 day", as_date: bool = True, out: str = "date_utc") -> DataFrame:
    """Entity-periods in [start, end] with no row at all.

    The spine is built per entity with ``sequence`` and ``explode`` from the
    distinct entities (no cartesian join), then anti-joined with the periods
    that are present.
    """
    entities = df.select(entity).where(F.col(entity).isNotNull()).distinct()
    if as_date:
        seq = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"),
                         F.expr(f"INTERVAL {step}"))
        present = df.select(entity, F.to_date(F.col(ts)).alias(out))
    else:
        seq = F.sequence(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"),
                         F.expr(f"INTERVAL {step}"))
        present = df.select(entity, F.col(ts).alias(out))
    spine = entities.select(entity, F.explode(seq).alias(out))
    present = present.where(F.col(out).isNotNull()).distinct()
    return spine.join(present, on=[entity, out], how="left_anti")


def table_diff(actual: DataFrame, expected: DataFrame, keys: Sequence[str],
               floats: Sequence[str], exact: Sequence[str], rel_tol: float = 1e-12,
               abs_tol: float = 1e-9) -> DataFrame:
    """Keys only in ``expected`` ('missing'), only in ``actual`` ('extra'),
    or in both with a difference ('changed'). Keys match NULL-safely."""
    a = actual.select(*[F.col(k).alias("a_" + k) for k in keys],
                      *[F.col(c).alias("a_" + c) for c in list(floats) + list(exact)],
                      F.lit(True).alias("a_present"))
    e = expected.select(*[F.col(k).alias("e_" + k) for k in keys],
                        *[F.col(c).alias("e_" + c) for c in list(floats) + list(exact)],
                        F.lit(True).alias("e_present"))
    cond = None
    for k in keys:
        c = F.col("a_" + k).eqNullSafe(F.col("e_" + k))
        cond = c if cond is None else cond & c
    j = a.join(e, on=cond, how="full_outer")
    same: Column = F.lit(True)
    for c in floats:
        same = same & floats_close(F.col("a_" + c), F.col("e_" + c), rel_tol, abs_tol)
    for c in exact:
        same = same & F.col("a_" + c).eqNullSafe(F.col("e_" + c))
    issue = (
        F.when(F.col("a_present").isNull(), F.lit("missing"))
        .when(F.col("e_present").isNull(), F.lit("extra"))
        .when(~same, F.lit("changed"))
    )
    return (
        j.select(
            *[F.coalesce(F.col("a_" + k), F.col("e_" + k)).alias(k) for k in keys],
            issue.alias("issue"),
        )
        .where(F.col("issue").isNotNull())
    )


def count_failures(df: DataFrame, table: str, checks: Iterable[tuple[str, Column]]) -> DataFrame:
    """Failure counts of many row-level checks on one table, in one scan.

    ``checks`` maps a check name to a Column that is true on a violating row.
    Returns (check_name, table_name, failures).
    """
    checks = list(checks)
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}")
                      for i, (_, cond) in enumerate(checks)])
    pairs = F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(f"c{i}").alias("failures"))
        for i, (name, _) in enumerate(checks)
    ])
    return counts.select(F.explode(pairs).alias("p")).select(
        F.col("p.check_name").alias("check_name"),
        F.lit(table).alias("table_name"),
        F.col("p.failures").cast("long").alias("failures"),
    )


def count_rows(df: DataFrame, check: str, table: str) -> DataFrame:
    """Failure count of a check whose violations are the rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
        F.col("failures").cast("long"),
    )


def freshness(df: DataFrame, group: str, ts: str, as_of: Column, max_age_seconds: int) -> DataFrame:
    """Per group: newest arrival at or before ``as_of`` and whether it is stale."""
    newest = (
        df.where(F.col(group).isNotNull() & (F.col(ts) <= as_of))
        .groupBy(group).agg(F.max(ts).alias("newest_ingested_at"))
    )
    # Compared on naive timestamps, so no session time zone is involved.
    limit = as_of - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(max_age_seconds))
    return newest.select(
        group, "newest_ingested_at",
        (F.col("newest_ingested_at") < limit).alias("stale"),
    )
