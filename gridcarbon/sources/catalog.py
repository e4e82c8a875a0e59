"""Tables published in Spark's catalog, with what they and their columns mean.

A table is written to a folder of its own and checked there. Only then does
its catalog entry move to the new folder, so readers see the old table or the
new one, and a failed check leaves everything as it was.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridcarbon.sources.store import describe, new_run_dir


@dataclass(frozen=True)
class TableText:
    """What one row of a table stands for, and what each column means."""

    description: str
    columns: Mapping[str, str] = field(default_factory=dict)


class ChecksFailed(ValueError):
    """A table was not published; ``failures`` counts the violations by check."""

    def __init__(self, table: str, failures: dict[str, int]):
        super().__init__(f"{table} was not published: {failures}")
        self.table, self.failures = table, failures


def publish(df: DataFrame, name: str, text: TableText, row_checks: Mapping[str, Column] | None = None,
            table_checks: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None) -> DataFrame:
    """Publish ``df`` as catalog table ``name`` and return it read back.

    ``row_checks`` are true on a violating row and are counted while the
    table is written; ``table_checks`` return the violations of the written
    table. Any violation raises ``ChecksFailed`` before anything is published.
    """
    spark = df.sparkSession
    missing = set(df.columns) - set(text.columns)
    if missing:
        raise ValueError(f"{name} has columns without a description: {sorted(missing)}")
    path = new_run_dir(spark, name.replace("_", "-"))
    described, row_checks = describe(df, dict(text.columns)), dict(row_checks or {})
    written, seen = described, Observation()
    if row_checks:
        written = described.observe(seen, *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in row_checks.items()])
    written.write.parquet(path)
    failures = {check: n for check, n in (seen.get if row_checks else {}).items() if n}
    stored = spark.read.schema(described.schema).parquet(path)
    for check, violations in (table_checks or {}).items():
        found = violations(stored).count()
        if found:
            failures[check] = found
    if failures:
        raise ChecksFailed(name, failures)
    _point_to(spark, name, path, described, text.description)
    return stored


def _point_to(spark: SparkSession, name: str, path: str, described: DataFrame, description: str) -> None:
    columns = {f.name: (f.dataType, f.metadata.get("comment")) for f in described.schema}
    if spark.catalog.tableExists(name):
        known = {f.name: (f.dataType, f.metadata.get("comment")) for f in spark.table(name).schema}
        if known == columns and spark.catalog.getTable(name).description == description:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            return
        spark.sql(f"DROP TABLE {name}")  # the entry only: its files lie outside the warehouse
    spark.catalog.createTable(name, path=path, source="parquet", schema=described.schema, description=description)


def read_descriptions(spark: SparkSession, names: Mapping[str, str]) -> DataFrame:
    """One row per column of catalog tables, under the labels that ``names``
    maps them to: names, types and descriptions as the catalog has them."""
    rows = [(label, c.name, c.dataType, spark.catalog.getTable(name).description, c.description)
            for name, label in names.items() for c in spark.catalog.listColumns(name)]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, "
                                       "table_description string, column_description string")
