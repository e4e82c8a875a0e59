"""Compare a Spark DataFrame with the rows of a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "generation", "facility_load", "facilities", "facility_snapshots", "facility_feed",
    "emission_factors", "factor_versions",
)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = os.path.join(data_dir, f"{t}.parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def _round_floats(row, places=6):
    return tuple(round(x, places) if isinstance(x, float) else x for x in row)


def diff_rows(spark_rows: list[tuple], sql_rows: list[tuple], ordered: bool = False,
              max_report: int = 5) -> list[str]:
    """Human-readable differences; empty when the rows agree."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in sql_rows]
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
    if not ordered:
        a = sorted(a, key=lambda r: _key(_round_floats(r)))
        b = sorted(b, key=lambda r: _key(_round_floats(r)))
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra} != sql {rb}")
            if len(problems) >= max_report:
                break
    return problems


def compare(df, sql: str, data_dir: str, ordered: bool = False) -> list[str]:
    names, sql_rows = duckdb_rows(sql, data_dir)
    problems = []
    if list(df.columns) != names:
        problems.append(f"columns {df.columns} vs {names}")
    spark_rows = [tuple(r) for r in df.collect()]
    return problems + diff_rows(spark_rows, sql_rows, ordered)
