"""Declared schemas of every input table.

Inputs are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


GENERATION = _schema(
    ("reading_id", StringType()),
    ("region", StringType()),
    ("hour_utc", TimestampNTZType()),
    ("fuel_type", StringType()),
    ("generation_mwh", DoubleType()),
    ("ingested_at", TimestampNTZType()),
)

FACILITY_LOAD = _schema(
    ("reading_id", StringType()),
    ("facility_id", StringType()),
    ("hour_utc", TimestampNTZType()),
    ("load_kwh", DoubleType()),
    ("ingested_at", TimestampNTZType()),
)

FACILITIES = _schema(
    ("facility_id", StringType()),
    ("facility_name", StringType()),
    ("region", StringType()),
    ("owner_name", StringType()),
    ("updated_at", TimestampNTZType()),
)

FACILITY_SNAPSHOTS = _schema(
    ("snapshot_at", TimestampNTZType()),
    ("facility_id", StringType()),
    ("facility_name", StringType()),
    ("region", StringType()),
    ("owner_name", StringType()),
    ("updated_at", TimestampNTZType()),
)

FACILITY_FEED = _schema(
    ("batch_id", LongType()),
    ("facility_id", StringType()),
    ("facility_name", StringType()),
    ("region", StringType()),
    ("owner_name", StringType()),
    ("updated_at", TimestampNTZType()),
)

EMISSION_FACTORS = _schema(
    ("fuel_type", StringType()),
    ("co2_kg_per_mwh", DoubleType()),
    ("is_carbon_free", BooleanType()),
)

FACTOR_VERSIONS = _schema(
    ("fuel_type", StringType()),
    ("valid_from", TimestampNTZType()),
    ("valid_to", TimestampNTZType()),
    ("co2_kg_per_mwh", DoubleType()),
    ("is_carbon_free", BooleanType()),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "generation": GENERATION,
    "facility_load": FACILITY_LOAD,
    "facilities": FACILITIES,
    "facility_snapshots": FACILITY_SNAPSHOTS,
    "facility_feed": FACILITY_FEED,
    "emission_factors": EMISSION_FACTORS,
    "factor_versions": FACTOR_VERSIONS,
}
