"""Operators over append-only revision logs.

A correction never updates a row; it arrives as a new row. These operators
pick the right row per key, land batches idempotently and maintain a table
incrementally by replacing whole keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcarbon.functions.columns import ntz

# Mark used when the target table is still empty.
EMPTY_TARGET_MARK = "1900-01-01 00:00:00"

# What ``ranked_copies`` adds to a reading.
COPY_COLUMNS = ("copy", "previous_arrived", "first_arrived")


def top_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per ``keys``: the first in ``order``.

    Written as ``row_number() = 1`` so that Catalyst plans a WindowGroupLimit
    on both sides of the shuffle on ``keys``: each map task keeps only its
    best row per key, so a hot key (an id resent many times, a key with a
    flood of revisions) sends at most one row per task, never all its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__rank"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def first_arrival(df: DataFrame, key: str = "reading_id",
                  ingested: str = "ingested_at",
                  tie_break: Sequence[str] = ()) -> DataFrame:
    """One row per delivered id: the earliest arrival wins.

    NULL arrival sorts after any time; remaining ties go to the least values
    of ``tie_break`` in order, NULL last, so the choice is deterministic.
    """
    order = [F.col(ingested).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return top_one_per_key(df, [key], order)


def ranked_copies(df: DataFrame, key: str = "reading_id", ingested: str = "ingested_at",
                  tie_break: Sequence[str] = ()) -> DataFrame:
    """All copies of each delivered id, numbered in ``copy`` as ``first_arrival``
    orders them: copy 1 counts. Every copy also tells when the first copy and the
    one before it arrived, so that ``counts_without`` needs no other row."""
    order = [F.col(ingested).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    w = Window.partitionBy(key).orderBy(*order)
    numbered = df.withColumns({
        "copy": F.row_number().over(w), "previous_arrived": F.lag(ingested).over(w),
        "first_arrived": F.first(ingested).over(w)})
    return numbered.withColumn("first_arrived", F.when(F.col("copy") > 1, F.col("first_arrived")))


def arrived_within(first: str, until: str, ingested: str = "ingested_at") -> Column:
    """True for an arrival in [first, until); a NULL arrival is never in it."""
    return F.coalesce((F.col(ingested) >= ntz(first)) & (F.col(ingested) < ntz(until)), F.lit(False))


def counts_without(first: str, until: str) -> Column:
    """Whether a copy of ``ranked_copies`` counts once the arrivals in
    [first, until) are gone: it stays, and every copy before it goes. These
    arrived in order, so the first and the last of them decide."""
    earlier_gone = arrived_within(first, until, "first_arrived") & arrived_within(first, until, "previous_arrived")
    return ~arrived_within(first, until) & ((F.col("copy") == 1) | earlier_gone)


def latest_revision(df: DataFrame, keys: Sequence[str], ingested: str = "ingested_at",
                    revision_id: str = "reading_id") -> DataFrame:
    """One row per ``keys``: the newest arrival, ties to the greatest id.

    NULL arrival counts as older than any time; ids compare as strings, so
    ``-r2`` beats ``-r10``.
    """
    order = [F.col(ingested).desc_nulls_last(), F.col(revision_id).desc_nulls_last()]
    return top_one_per_key(df, keys, order)


def scalar_max(df: DataFrame, c: str):
    """Greatest value of one column, computed on the executors."""
    return df.agg(F.max(F.col(c)).alias("m")).first()["m"]


def reject_stale_batch(target: DataFrame | None, batch: DataFrame,
                       ts: str = "ingested_at") -> None:
    """Refuse a batch whose newest arrival is older than the target's newest.

    Only two scalars reach the driver.
    """
    if target is None:
        return
    maxima = {
        r["side"]: r["m"]
        for r in target.select(F.lit("target").alias("side"), F.col(ts).alias("v"))
        .unionByName(batch.select(F.lit("batch").alias("side"), F.col(ts).alias("v")))
        .groupBy("side").agg(F.max("v").alias("m"))
        .collect()
    }
    stored, incoming = maxima.get("target"), maxima.get("batch")
    if stored is not None and incoming is not None and incoming < stored:
        raise ValueError(
            f"stale batch: newest arrival {incoming} is older than the stored {stored}"
        )


def reject_missing_ids(batch: DataFrame, key: str = "reading_id") -> None:
    if not batch.where(F.col(key).isNull()).isEmpty():
        raise ValueError(f"batch holds rows with NULL {key}")


def append_new(target: DataFrame | None, batch: DataFrame, key: str = "reading_id",
               ingested: str = "ingested_at", tie_break: Sequence[str] = ()) -> DataFrame:
    """Idempotent append: ids already stored are ignored even if values differ.

    The batch is first reduced to one row per id (first arrival wins), then
    anti-joined against the stored ids. Returns the next state of the table.
    """
    reject_missing_ids(batch, key)
    fresh = first_arrival(batch, key, ingested, tie_break)
    if target is None:
        return fresh
    new_rows = fresh.join(target.select(key), on=key, how="left_anti")
    return target.unionByName(new_rows)


def high_water_mark(target: DataFrame | None, ts: str = "ingested_at") -> str:
    """Greatest arrival in the target as text; an empty target gives 1900-01-01."""
    if target is None:
        return EMPTY_TARGET_MARK
    value = scalar_max(target, ts)
    if value is None:
        return EMPTY_TARGET_MARK
    return value.isoformat(sep=" ")


def since_high_water(df: DataFrame, mark: str, ts: str = "ingested_at") -> DataFrame:
    """Rows arriving at or after the mark (inclusive); NULL arrival never passes.

    The mark is a literal, so the filter can be pushed into the scan.
    """
    return df.where(F.col(ts) >= ntz(mark))


def _null_safe_key_match(keys: Sequence[str]) -> tuple[list[Column], Column]:
    """Renamed key columns for the lookup side and a NULL-safe equality on them.

    Catalyst turns ``<=>`` on every key into an equi-join, so this plans as a
    hash or sort-merge join, never a nested loop.
    """
    renamed = [F.col(k).alias(f"__key_{k}") for k in keys]
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__key_{k}"))
        cond = c if cond is None else cond & c
    return renamed, cond


def replace_keys(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete+insert: rows of ``batch`` replace target rows with equal keys.

    Keys compare NULL-safely, so a NULL region or hour is a key value of its own.
    """
    renamed, cond = _null_safe_key_match(keys)
    kept = target.join(batch.select(*renamed), on=cond, how="left_anti")
    return kept.unionByName(batch.select(*target.columns))


def drop_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key (NULL-safe) is not in ``keys_df``."""
    renamed, cond = _null_safe_key_match(keys)
    return df.join(keys_df.select(*renamed), on=cond, how="left_anti")


def require_same_schema(target: DataFrame, batch: DataFrame) -> None:
    """Fail when column names or types differ; nullability is ignored."""
    left = [(f.name, f.dataType.simpleString()) for f in target.schema.fields]
    right = [(f.name, f.dataType.simpleString()) for f in batch.schema.fields]
    if left != right:
        raise ValueError(f"schema changed: target {left} but new rows {right}")


def keys_touched_since(df: DataFrame, keys: Sequence[str], mark: str,
                       ts: str = "ingested_at") -> DataFrame:
    """Distinct keys with at least one row arriving at or after ``mark``."""
    return since_high_water(df, mark, ts).select(*keys).distinct()


def restrict_to_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key (NULL-safe) is in ``keys_df``."""
    renamed, cond = _null_safe_key_match(keys)
    return df.join(keys_df.select(*renamed), on=cond, how="left_semi")
