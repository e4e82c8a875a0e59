"""The published tables: what they mean, how they are checked, in which order.

Each table is checked before anything that is built on it is published, so a
fault in the dimension holds back the facility tables, and one in the hourly
fact holds back the daily mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcarbon.operators.quality import repeated_values
from gridcarbon.plans.facility import facility_daily, facility_hourly
from gridcarbon.plans.grid import GRID_DESCRIPTIONS
from gridcarbon.sources.catalog import TableText, publish

FACILITY = "Facility id, exactly as the meter feed has it"
REGION = "Grid region code, trimmed and upper-cased"
DATE = "UTC date"
INTENSITY = "Production-based intensity of the region's grid, kg CO2 per MWh; NULL without a grid hour"

GRID_HOURLY = TableText("One row per grid region and hour: generation and its estimated direct CO2", GRID_DESCRIPTIONS)
FACILITIES = TableText("One row per facility that the source still has: its latest known state", {
    "facility_id": FACILITY, "facility_name": "Display name, trimmed", "region": REGION,
    "owner_name": "Owning organisation, trimmed", "updated_at": "When the source last changed the facility, naive UTC"})
FACILITY_HOURLY = TableText("One row per facility and metered hour: load and estimated CO2 of its latest reading", {
    "facility_hour_id": "Surrogate key of facility and hour", "facility_id": FACILITY,
    "region": "Current grid region of the facility; NULL for unknown facilities",
    "hour_utc": "Inclusive start of the hour, naive UTC", "load_mwh": "Energy used, MWh",
    "production_co2_kg_per_mwh": INTENSITY, "carbon_free_share": "Carbon-free share of the region's generation, 0 to 1",
    "estimated_production_proxy_co2_kg": "Load times grid intensity, kg CO2"})
FACILITY_DAILY = TableText("One row per facility and UTC date: load, and emissions where every observed hour has a grid hour", {
    "facility_id": FACILITY, "region": "Current grid region of the facility; NULL for unknown facilities", "date_utc": DATE,
    "observed_hours": "Hours with a meter reading", "matched_grid_hours": "Observed hours whose grid intensity is known",
    "load_mwh": "Energy used in the observed hours, MWh",
    "estimated_production_proxy_co2_kg": "Sum of the hours' CO2, kg; NULL unless all observed hours are matched",
    "load_weighted_co2_kg_per_mwh": "That CO2 over the day's load, kg per MWh",
    "load_weighted_carbon_free_share": "Carbon-free share of the grid, weighted by load, 0 to 1"})
CLEANER_WINDOWS = TableText("One row per grid region and UTC date: the cleanest window for a flexible job", {
    "region": REGION, "date_utc": DATE, "best_start_hour_utc": "Start of the cleanest complete window, naive UTC",
    "best_co2_kg_per_mwh": "Mean intensity of that window, kg CO2 per MWh",
    "baseline_co2_kg_per_mwh": "Mean intensity of the window that starts at 18:00 UTC, kg CO2 per MWh",
    "job_energy_mwh": "Energy of the job, MWh",
    "illustrative_co2_difference_kg": "CO2 of the job at 18:00 less that in the cleanest window, kg"})


def publish_dimension(dimension: DataFrame) -> DataFrame:
    return publish(dimension, "published_facilities", FACILITIES, {"facility_id_null": F.col("facility_id").isNull()},
                   {"facility_id_repeated": lambda t: repeated_values(t, ["facility_id"])})


def publish_facility_tables(dimension: DataFrame, latest_load: DataFrame, grid: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The facility dimension, hourly fact and daily mart, published in this
    order from one dimension, so that all agree on every facility's region."""
    facilities = publish_dimension(dimension)
    hourly = publish(
        facility_hourly(latest_load, facilities, grid), "published_facility_hourly", FACILITY_HOURLY,
        {"facility_hour_id_null": F.col("facility_hour_id").isNull(),
         "co2_without_region": F.col("region").isNull() & F.col("estimated_production_proxy_co2_kg").isNotNull()},
        {"facility_hour_repeated": lambda t: repeated_values(t, ["facility_id", "hour_utc"], include_null=True)})
    daily = publish(
        facility_daily(hourly), "published_facility_daily", FACILITY_DAILY,
        {"more_matched_than_observed": F.col("matched_grid_hours") > F.col("observed_hours")},
        {"facility_day_repeated": lambda t: repeated_values(t, ["facility_id", "date_utc"], include_null=True)})
    return facilities, hourly, daily


def with_facility_names(daily: DataFrame, facilities: DataFrame) -> DataFrame:
    """Daily rows with the facility's name and owner; NULL if it is unknown."""
    names = facilities.select("facility_id", "facility_name", "owner_name")
    return daily.join(names, on="facility_id", how="left").select(
        "facility_id", "facility_name", "owner_name", *[c for c in daily.columns if c != "facility_id"])
