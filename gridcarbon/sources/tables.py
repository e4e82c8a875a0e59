"""Readers for the landed tables.

Each table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of
part files). Reads always use the declared schema so that a drifted file
fails instead of silently changing types, and so that Catalyst can push
filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridcarbon.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one declared table with its fixed schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def generation(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "generation")


def facility_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "facility_load")


def facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "facilities")


def facility_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "facility_snapshots")


def facility_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "facility_feed")


def emission_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emission_factors")


def factor_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "factor_versions")
