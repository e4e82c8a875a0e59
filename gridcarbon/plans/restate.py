"""Published facility emissions restated step by step.

A published total can change because meter readings came late, because the
grid was corrected, or because emission factors changed. Each effect is shown
on its own. All states come from one pass over each feed: every reading's key
keeps its latest revision as known then and as known now, side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcarbon.functions.columns import ntz, safe_ratio, utc_date
from gridcarbon.operators.lookup import as_of_join
from gridcarbon.plans.grid import attach_factors
from gridcarbon.plans.staging import GENERATION_KEY, LOAD_KEY


def latest_then_and_now(staged: DataFrame, keys: tuple[str, ...], value: str, cutoff: str) -> DataFrame:
    """Per key the ``value`` of the latest revision among arrivals up to
    ``cutoff`` (``then_value``, with ``then_known`` where there is one) and
    among all (``now_value``)."""
    revision = F.struct("ingested_at", "reading_id", F.col(value).alias("value"))
    latest = staged.groupBy(*keys).agg(
        F.max(F.when(F.col("ingested_at") <= ntz(cutoff), revision)).alias("then"), F.max(revision).alias("now"))
    return latest.select(*keys, F.col("then").isNotNull().alias("then_known"),
                         F.col("then.value").alias("then_value"), F.col("now.value").alias("now_value"))


def _intensity(known: Column, mwh: Column, factor: Column, matched: Column) -> Column:
    """CO2 over generation of the known readings, if all have a factor row."""
    complete = F.count_if(known & matched) == F.count_if(known)
    return F.when(complete, safe_ratio(F.sum(F.when(known, mwh * factor)), F.sum(F.when(known, mwh))))


def grid_intensities(generation: DataFrame, factors: DataFrame, factor_versions: DataFrame) -> DataFrame:
    """Per region and hour: intensity as known then, as known now, and as known
    now with the factors in force at that hour."""
    fixed = attach_factors(generation, factors)
    dated = as_of_join(fixed, factor_versions, keys=["fuel_type"], ts="hour_utc", take=["co2_kg_per_mwh"])
    always, then = F.lit(True), F.col("then_known")
    factor, matched = F.col("f_co2_kg_per_mwh"), F.coalesce("f_matched", F.lit(False))
    return dated.groupBy("region", "hour_utc").agg(
        _intensity(then, F.col("then_value"), factor, matched).alias("then_intensity"),
        _intensity(always, F.col("now_value"), factor, matched).alias("now_intensity"),
        _intensity(always, F.col("now_value"), F.col("co2_kg_per_mwh"), F.col("__v_matched")).alias("dated_intensity"))


def _daily_total(known: Column, load: Column, intensity: Column) -> Column:
    """A day's CO2, if every known hour has an intensity."""
    complete = F.count_if(known & intensity.isNotNull()) == F.count_if(known)
    return F.when(complete, F.sum(F.when(known, load * intensity)))


def restated_emissions(staged_load: DataFrame, dimension: DataFrame, staged_generation: DataFrame, factors: DataFrame,
                       factor_versions: DataFrame, cutoff: str) -> DataFrame:
    """Daily facility CO2 as published at ``cutoff`` and after late meter
    readings, late grid corrections and dated factors, each on top of the last."""
    load = latest_then_and_now(staged_load, LOAD_KEY, "load_mwh", cutoff)
    generation = latest_then_and_now(staged_generation, GENERATION_KEY, "generation_mwh", cutoff)
    grid = grid_intensities(generation, factors, factor_versions)
    hours = load.join(dimension.select("facility_id", "region"), "facility_id", "left").join(grid, ["region", "hour_utc"], "left")
    always, then, now_load = F.lit(True), F.col("then_known"), F.col("now_value")
    return hours.groupBy("facility_id", "region", utc_date("hour_utc").alias("date_utc")).agg(
        F.sum(now_load).alias("load_mwh"),
        _daily_total(then, F.col("then_value"), F.col("then_intensity")).alias("published_co2_kg"),
        _daily_total(always, now_load, F.col("then_intensity")).alias("after_meter_co2_kg"),
        _daily_total(always, now_load, F.col("now_intensity")).alias("after_grid_co2_kg"),
        _daily_total(always, now_load, F.col("dated_intensity")).alias("restated_co2_kg"))
