"""Landing and staging of the raw feeds.

Landing keeps one row per delivered reading id (first arrival wins) and
changes no text. Staging normalises spelling and units so that revisions of
one reading share one key; it never truncates timestamps, so an off-hour
stamp stays a key of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcarbon.functions.columns import (
    clean_text,
    kwh_to_mwh,
    normalise_fuel,
    normalise_region,
)
from gridcarbon.operators.revisions import first_arrival, latest_revision

# Tie-break order among copies of one reading id with the same arrival time.
GENERATION_TIE_BREAK = ("region", "hour_utc", "fuel_type", "generation_mwh")
LOAD_TIE_BREAK = ("facility_id", "hour_utc", "load_kwh")

GENERATION_KEY = ("region", "hour_utc", "fuel_type")
LOAD_KEY = ("facility_id", "hour_utc")


def land_generation(raw: DataFrame) -> DataFrame:
    """One row per reading id, as delivered; the earliest arrival wins."""
    return first_arrival(raw, "reading_id", "ingested_at", GENERATION_TIE_BREAK)


def land_load(raw: DataFrame) -> DataFrame:
    """One row per meter reading id, as delivered; the earliest arrival wins."""
    return first_arrival(raw, "reading_id", "ingested_at", LOAD_TIE_BREAK)


def stage_generation(landed: DataFrame) -> DataFrame:
    """Region trimmed and upper-cased, fuel trimmed and lower-cased."""
    return landed.select(
        "reading_id",
        normalise_region("region").alias("region"),
        "hour_utc",
        normalise_fuel("fuel_type").alias("fuel_type"),
        F.col("generation_mwh").cast("double").alias("generation_mwh"),
        "ingested_at",
    )


def stage_load(landed: DataFrame) -> DataFrame:
    """Load converted from kWh to MWh; facility ids are left untouched."""
    return landed.select(
        "reading_id",
        "facility_id",
        "hour_utc",
        kwh_to_mwh("load_kwh").alias("load_mwh"),
        "ingested_at",
    )


def stage_facilities(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Name and owner trimmed; region trimmed and upper-cased.

    Columns in ``keep`` are carried in front unchanged.
    """
    return raw.select(
        *keep,
        "facility_id",
        clean_text("facility_name").alias("facility_name"),
        normalise_region("region").alias("region"),
        clean_text("owner_name").alias("owner_name"),
        "updated_at",
    )


def facility_regions(raw: DataFrame) -> DataFrame:
    """facility_id with its region normalised as generation regions are."""
    return raw.select("facility_id", normalise_region("region").alias("region"))


def latest_generation(staged: DataFrame) -> DataFrame:
    """Latest revision per region, hour and fuel."""
    return latest_revision(staged, list(GENERATION_KEY))


def latest_load(staged: DataFrame) -> DataFrame:
    """Latest revision per facility and hour."""
    return latest_revision(staged, list(LOAD_KEY))
