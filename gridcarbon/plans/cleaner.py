"""Cleanest contiguous block of hours per region and UTC day.

For a flexible job of constant power, compare the block with the lowest
mean grid intensity against the block starting at a fixed evening hour.
The difference is illustrative: it assumes the job's load does not change
the grid's generation mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcarbon.functions.columns import utc_date
from gridcarbon.operators.windows import best_window, candidate_windows, complete_windows

LEAST_PAIRS = 10  # changes from hour to hour behind a marginal rate


def cleaner_windows(grid: DataFrame, hours: int = 3, baseline_hour: int = 18,
                    power_mw: float = 1.0) -> DataFrame:
    """Per region and day: best start, its mean intensity, the baseline's
    mean, the job energy and (baseline - best) * energy.

    Windows never cross midnight (the day is the partition) or a gap (the
    span must be exact). A day without a complete window has no row.
    """
    g = grid.select("region", utc_date("hour_utc").alias("date_utc"), "hour_utc",
                    "production_co2_kg_per_mwh")
    cand = candidate_windows(g, ["region", "date_utc"], "hour_utc", "production_co2_kg_per_mwh", hours)
    best = best_window(complete_windows(cand, hours, 3600), ["region", "date_utc"], baseline_hour)
    energy = float(hours) * float(power_mw)
    return best.select(
        "region",
        "date_utc",
        F.col("window_start").alias("best_start_hour_utc"),
        F.col("window_mean").alias("best_co2_kg_per_mwh"),
        F.col("baseline_mean").alias("baseline_co2_kg_per_mwh"),
        F.lit(energy).alias("job_energy_mwh"),
        ((F.col("baseline_mean") - F.col("window_mean")) * F.lit(energy))
        .alias("illustrative_co2_difference_kg"),
    )


def marginal_rates(grid: DataFrame) -> DataFrame:
    """Per region a map from hour of day to the marginal rate: how much CO2
    changes per MWh of changed generation from one hour to the next, as the
    slope of a least-squares line. Hours with under ``LEAST_PAIRS`` changes, or
    changes that span under 1 MWh, have none."""
    hours = grid.where(F.col("region").isNotNull() & F.col("generation_mwh").isNotNull() & F.col("estimated_co2_kg").isNotNull())
    later = hours.select("region", "hour_utc", "generation_mwh", "estimated_co2_kg")
    earlier = hours.select("region", (F.col("hour_utc") + F.expr("INTERVAL 1 HOUR")).alias("hour_utc"),
                           F.col("generation_mwh").alias("mwh_before"), F.col("estimated_co2_kg").alias("co2_before"))
    changes = later.join(earlier, ["region", "hour_utc"]).select(
        "region", F.hour("hour_utc").alias("hour"), (F.col("generation_mwh") - F.col("mwh_before")).alias("mwh"),
        (F.col("estimated_co2_kg") - F.col("co2_before")).alias("co2"))
    enough = (F.count(F.lit(1)) >= LEAST_PAIRS) & (F.max("mwh") - F.min("mwh") >= 1)
    rates = changes.groupBy("region", "hour").agg(F.when(enough, F.regr_slope("co2", "mwh")).alias("rate"))
    return rates.groupBy("region").agg(F.map_from_entries(F.collect_list(F.struct("hour", "rate"))).alias("rates"))


def avoided_emissions(grid: DataFrame, hours: int = 3, baseline_hour: int = 18) -> DataFrame:
    """CO2 avoided by moving a job from the baseline window to the cleanest
    one, when the generation it adds is that of the marginal plants."""
    windows = cleaner_windows(grid, hours=hours, baseline_hour=baseline_hour).where("region IS NOT NULL AND date_utc IS NOT NULL")

    def mean_rate(first: Column) -> Column:
        rates = [F.try_element_at("rates", first + i) for i in range(hours)]
        return sum(rates[1:], rates[0]) / hours

    joined = windows.join(marginal_rates(grid), "region", "left")
    baseline = F.when(F.col("baseline_co2_kg_per_mwh").isNotNull(), mean_rate(F.lit(baseline_hour)))
    return joined.select(
        "region", "date_utc", "best_start_hour_utc", mean_rate(F.hour("best_start_hour_utc")).alias("best_marginal_co2_kg_per_mwh"),
        baseline.alias("baseline_marginal_co2_kg_per_mwh"), "job_energy_mwh").select(
        "*", ((F.col("baseline_marginal_co2_kg_per_mwh") - F.col("best_marginal_co2_kg_per_mwh")) * F.col("job_energy_mwh"))
        .alias("avoided_co2_kg")).drop("job_energy_mwh")
