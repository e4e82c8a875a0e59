"""Hourly grid carbon intensity and the facts derived from it.

The grid fact has one row per region and hour: generation, estimated
direct CO2 (production based, not CO2e), carbon-free generation, intensity
and carbon-free share, computed from the latest revision of every fuel
reading. An hour with any reading that has no emission factor publishes no
CO2 at all rather than a silently partial total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcarbon.functions.columns import conditional_sum, ntz, safe_ratio, surrogate_key, utc_date
from gridcarbon.operators.lookup import as_of_join
from gridcarbon.operators.revisions import since_high_water
from gridcarbon.plans.staging import latest_generation, stage_generation

GRID_KEY = ("region", "hour_utc")

GRID_COLUMNS = (
    "grid_hour_id", "region", "hour_utc", "generation_mwh", "estimated_co2_kg",
    "carbon_free_generation_mwh", "production_co2_kg_per_mwh", "carbon_free_share",
    "fuel_count", "ingested_at",
)

GRID_DESCRIPTIONS = {
    "grid_hour_id": "Surrogate key of region and hour",
    "region": "Grid region code, trimmed and upper-cased",
    "hour_utc": "Inclusive start of the hour, naive UTC",
    "generation_mwh": "Generation of the latest revision of every reported fuel, MWh",
    "estimated_co2_kg": "Direct CO2 from generation times fuel factor; NULL if any fuel lacks a factor",
    "carbon_free_generation_mwh": "Generation of carbon-free fuels, MWh; NULL if any fuel lacks a factor",
    "production_co2_kg_per_mwh": "Production-based intensity, kg CO2 per MWh; NULL at zero generation",
    "carbon_free_share": "Carbon-free generation over generation; NULL at zero generation",
    "fuel_count": "Fuel readings in the hour; missing fuels are never filled",
    "ingested_at": "Newest arrival among the hour's latest revisions",
}


def attach_factors(latest: DataFrame, factors: DataFrame) -> DataFrame:
    """Left join each reading to its fuel's factor, with a match marker.

    The factor table is one row per fuel, small enough for Spark to broadcast
    it by its size; a reading with an unknown fuel keeps NULL factor fields
    and ``f_matched`` NULL.
    """
    f = factors.select(
        F.col("fuel_type").alias("f_fuel_type"),
        F.col("co2_kg_per_mwh").alias("f_co2_kg_per_mwh"),
        F.col("is_carbon_free").alias("f_is_carbon_free"),
        F.lit(True).alias("f_matched"),
    )
    return latest.join(f, on=F.col("fuel_type") == F.col("f_fuel_type"), how="left")


def grid_totals(readings: DataFrame) -> DataFrame:
    """Per region and hour: sums, fuel count, newest arrival, with the
    all-matched guard on CO2 and carbon-free generation.

    ``readings`` has generation_mwh, ingested_at and the factor columns
    ``f_co2_kg_per_mwh``, ``f_is_carbon_free`` and the marker ``f_matched``.
    """
    all_matched = F.count(F.col("f_matched")) == F.count(F.lit(1))
    return readings.groupBy(*GRID_KEY).agg(
        F.sum("generation_mwh").alias("generation_mwh"),
        F.when(all_matched, F.sum(F.col("generation_mwh") * F.col("f_co2_kg_per_mwh")))
        .alias("estimated_co2_kg"),
        F.when(all_matched, conditional_sum("generation_mwh", "f_is_carbon_free"))
        .alias("carbon_free_generation_mwh"),
        F.count(F.lit(1)).alias("fuel_count"),
        F.max("ingested_at").alias("ingested_at"),
    )


def grid_intensity(totals: DataFrame, with_key: bool = True) -> DataFrame:
    """Add the surrogate key and both ratios (NULL at zero generation)."""
    cols = [
        "region", "hour_utc", "generation_mwh", "estimated_co2_kg", "carbon_free_generation_mwh",
        safe_ratio("estimated_co2_kg", "generation_mwh").alias("production_co2_kg_per_mwh"),
        safe_ratio("carbon_free_generation_mwh", "generation_mwh").alias("carbon_free_share"),
        "fuel_count", "ingested_at",
    ]
    if with_key:
        key = surrogate_key("region", "hour_utc")
        cols = [key.alias("grid_hour_id")] + cols
    return totals.select(*cols)


def hourly_grid(latest: DataFrame, factors: DataFrame, with_key: bool = True) -> DataFrame:
    """Grid fact from the latest revisions."""
    return grid_intensity(grid_totals(attach_factors(latest, factors)), with_key)


def grid_hourly_from_landed(landed: DataFrame, factors: DataFrame, with_key: bool = True) -> DataFrame:
    """Grid fact from landed generation (one row per reading id)."""
    latest = latest_generation(stage_generation(landed))
    return hourly_grid(latest, factors, with_key)


def grid_hourly_dated(landed: DataFrame, factor_versions: DataFrame) -> DataFrame:
    """Grid fact using the factor version in force at each reading's hour."""
    latest = latest_generation(stage_generation(landed))
    matched = as_of_join(
        latest, factor_versions, keys=["fuel_type"], ts="hour_utc",
        take=["co2_kg_per_mwh", "is_carbon_free"],
    )
    readings = matched.select(
        *latest.columns,
        F.col("co2_kg_per_mwh").alias("f_co2_kg_per_mwh"),
        F.col("is_carbon_free").alias("f_is_carbon_free"),
        F.when(F.col("__v_matched"), F.lit(True)).alias("f_matched"),
    )
    return grid_intensity(grid_totals(readings), with_key=False)


def changed_hours(staged: DataFrame, mark: str) -> DataFrame:
    """Region-hours with an arrival at or after ``mark``, with the newest
    arrival over all of their rows.

    The newest of those arrivals is the newest of all, so one pass is enough
    and the filter reaches the scan.
    """
    return since_high_water(staged, mark).groupBy(*GRID_KEY).agg(F.max("ingested_at").alias("newest_ingested_at"))


def arrived_by(landed: DataFrame, instant: str) -> DataFrame:
    """Readings that had arrived by ``instant``; NULL arrival never counts."""
    return landed.where(F.col("ingested_at") <= ntz(instant))


def region_daily(grid: DataFrame) -> DataFrame:
    """Per region and UTC date: hours, generation, CO2 and the
    generation-weighted intensity (a ratio of daily sums, no guard)."""
    daily = grid.groupBy("region", utc_date("hour_utc").alias("date_utc")).agg(
        F.count(F.lit(1)).alias("observed_hours"),
        F.sum("generation_mwh").alias("generation_mwh"),
        F.sum("estimated_co2_kg").alias("estimated_co2_kg"),
    )
    return daily.withColumn(
        "generation_weighted_co2_kg_per_mwh", safe_ratio("estimated_co2_kg", "generation_mwh")
    )


def region_daily_share(grid: DataFrame) -> DataFrame:
    """Per region and UTC date: the carbon-free share as a ratio of daily
    sums, published only when every observed hour is complete."""
    carbon_free = F.col("carbon_free_generation_mwh")
    daily = grid.groupBy("region", utc_date("hour_utc").alias("date_utc")).agg(
        F.count(F.lit(1)).alias("observed_hours"), F.count(carbon_free).alias("complete_hours"),
        F.sum("generation_mwh").alias("generation_mwh"), F.sum(carbon_free).alias("total"))
    complete = F.when(F.col("complete_hours") == F.col("observed_hours"), F.col("total"))
    return (daily.withColumn("carbon_free_generation_mwh", complete).drop("total")
            .withColumn("carbon_free_share", safe_ratio("carbon_free_generation_mwh", "generation_mwh")))


def region_daily_fuels(latest: DataFrame, factors: DataFrame) -> DataFrame:
    """Per region, UTC date and fuel: generation, its share of the region's
    day, and its estimated CO2. Only daily sums meet in the window."""
    daily = latest.groupBy("region", utc_date("hour_utc").alias("date_utc"), "fuel_type").agg(
        F.count("generation_mwh").alias("readings"), F.sum("generation_mwh").alias("generation_mwh"))
    day = Window.partitionBy("region", "date_utc")
    shared = daily.withColumn("day_mwh", F.sum("generation_mwh").over(day))
    return attach_factors(shared, factors).select(
        "region", "date_utc", "fuel_type", "readings", "generation_mwh",
        safe_ratio("generation_mwh", "day_mwh").alias("generation_share"),
        (F.col("generation_mwh") * F.col("f_co2_kg_per_mwh")).alias("estimated_co2_kg"))
