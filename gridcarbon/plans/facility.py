"""Facility emissions: meter readings matched to the grid hour of their region.

These are production-based estimates of direct CO2 for each metered hour,
not a Scope 2 inventory. A reading with no facility or no grid hour is kept
with NULLs so that missing coverage stays visible downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcarbon.functions.columns import complete_or_null, safe_ratio, surrogate_key, utc_date
from gridcarbon.operators.lookup import as_of_join
from gridcarbon.plans.grid import attach_factors

FACILITY_HOURLY_DESCRIPTIONS = {
    "facility_hour_id": "Surrogate key of facility and hour",
    "region": "Current region of the facility; NULL for unknown facilities",
    "load_mwh": "Metered energy of the latest revision, MWh",
    "production_co2_kg_per_mwh": "Intensity of the region's grid in the same hour",
    "estimated_production_proxy_co2_kg": "Load times grid intensity, kg CO2",
}

DAILY_COLUMNS = (
    "facility_id", "region", "date_utc", "observed_hours", "matched_grid_hours", "load_mwh",
    "estimated_production_proxy_co2_kg", "load_weighted_co2_kg_per_mwh",
    "load_weighted_carbon_free_share",
)


def _grid_side(grid: DataFrame) -> DataFrame:
    return grid.select(
        F.col("region").alias("g_region"),
        F.col("hour_utc").alias("g_hour_utc"),
        F.col("production_co2_kg_per_mwh").alias("g_intensity"),
        F.col("carbon_free_share").alias("g_share"),
    )


def attach_grid_hour(df: DataFrame, grid: DataFrame, region: str = "region") -> DataFrame:
    """Left join on region and the exact hour stamp (no nearest-time match).

    The grid is itself computed, so no size is known up front: the join is
    planned as a shuffle join and AQE turns it into a broadcast only when
    the measured grid side is below the broadcast threshold.
    """
    g = _grid_side(grid)
    cond = (F.col(region) == F.col("g_region")) & (F.col("hour_utc") == F.col("g_hour_utc"))
    return df.join(g, on=cond, how="left")


def facility_hourly(latest_load: DataFrame, dimension: DataFrame, grid: DataFrame) -> DataFrame:
    """Each latest meter reading with its facility's region and grid intensity."""
    dim = dimension.select(F.col("facility_id").alias("d_facility_id"), F.col("region").alias("d_region"))
    with_region = latest_load.join(dim, on=F.col("facility_id") == F.col("d_facility_id"), how="left")
    joined = attach_grid_hour(with_region, grid, region="d_region")
    return joined.select(
        surrogate_key("facility_id", "hour_utc").alias("facility_hour_id"),
        "facility_id",
        F.col("d_region").alias("region"),
        "hour_utc",
        "load_mwh",
        F.col("g_intensity").alias("production_co2_kg_per_mwh"),
        F.col("g_share").alias("carbon_free_share"),
        (F.col("load_mwh") * F.col("g_intensity")).alias("estimated_production_proxy_co2_kg"),
    )


def facility_daily(hourly: DataFrame) -> DataFrame:
    """Per facility, region and UTC date, guarded on complete grid matches.

    Load is always summed; CO2 and the weighted intensity appear only when
    every observed hour matched a grid hour, the weighted share only when
    every hour has a share. Weighted values are ratios of sums.
    """
    observed = F.count(F.lit(1))
    matched = F.count("production_co2_kg_per_mwh")
    co2 = F.sum("estimated_production_proxy_co2_kg")
    load = F.sum("load_mwh")
    share = complete_or_null(
        safe_ratio(F.sum(F.col("load_mwh") * F.col("carbon_free_share")), load), "carbon_free_share"
    )
    return hourly.groupBy("facility_id", "region", utc_date("hour_utc").alias("date_utc")).agg(
        observed.alias("observed_hours"),
        matched.alias("matched_grid_hours"),
        load.alias("load_mwh"),
        F.when(matched == observed, co2).alias("estimated_production_proxy_co2_kg"),
        F.when(matched == observed, safe_ratio(co2, load)).alias("load_weighted_co2_kg_per_mwh"),
        share.alias("load_weighted_carbon_free_share"),
    )


def attribute_facility_hours(latest_load: DataFrame, history: DataFrame, grid: DataFrame) -> DataFrame:
    """Each reading attributed to the facility version in force at its hour.

    The version join is an equi-join on facility_id with the validity
    interval as an extra condition; a reading at the instant of a change
    gets the new version.
    """
    attributed = as_of_join(
        latest_load, history, keys=["facility_id"], ts="hour_utc",
        take=["region", "owner_name"],
    )
    joined = attach_grid_hour(attributed, grid)
    return joined.select(
        "facility_id", "hour_utc", "region", "owner_name", "load_mwh",
        F.col("g_intensity").alias("production_co2_kg_per_mwh"),
        (F.col("load_mwh") * F.col("g_intensity")).alias("estimated_production_proxy_co2_kg"),
    )


def owner_daily(hourly_as_of: DataFrame) -> DataFrame:
    """Per owner, region and UTC date, published only when every hour matched."""
    observed = F.count(F.lit(1))
    matched = F.count("production_co2_kg_per_mwh")
    co2 = F.sum("estimated_production_proxy_co2_kg")
    load = F.sum("load_mwh")
    return hourly_as_of.groupBy("owner_name", "region", utc_date("hour_utc").alias("date_utc")).agg(
        F.count_distinct("facility_id").alias("facilities"),
        observed.alias("observed_hours"),
        load.alias("load_mwh"),
        F.when(matched == observed, co2).alias("estimated_co2_kg"),
        F.when(matched == observed, safe_ratio(co2, load)).alias("load_weighted_co2_kg_per_mwh"),
    )


def emissions_by_fuel(hourly: DataFrame, daily: DataFrame, latest_generation: DataFrame,
                      grid: DataFrame, factors: DataFrame) -> DataFrame:
    """Each facility-day's load and CO2 split over the fuels its region
    generated in the same hours, for days with a published total."""
    published = daily.where(F.col("estimated_production_proxy_co2_kg").isNotNull()).select("facility_id", "date_utc")
    hours = (hourly.withColumn("date_utc", utc_date("hour_utc"))
             .join(published, on=["facility_id", "date_utc"], how="left_semi"))
    fuels = attach_factors(latest_generation, factors).select(
        "region", "hour_utc", "fuel_type", F.col("generation_mwh").alias("fuel_mwh"), "f_co2_kg_per_mwh")
    totals = grid.select("region", "hour_utc", F.col("generation_mwh").alias("hour_mwh"))
    shares = fuels.join(totals, on=["region", "hour_utc"]).select(
        "region", "hour_utc", "fuel_type", "f_co2_kg_per_mwh", safe_ratio("fuel_mwh", "hour_mwh").alias("share"))
    part = F.col("load_mwh") * F.col("share")
    return hours.join(shares, on=["region", "hour_utc"]).groupBy("facility_id", "region", "date_utc", "fuel_type").agg(
        F.sum(part).alias("load_mwh"), F.sum(part * F.col("f_co2_kg_per_mwh")).alias("estimated_co2_kg"))
