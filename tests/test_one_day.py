"""One made-up day of one region and one facility, worked out by hand.

Gas emits 400 kg a MWh, wind nothing. Wind always makes 10 MWh an hour; gas
makes 10, but 30 from 18:00 on and nothing from 04:00 to 06:59. So an hour has
200, 300 or 0 kg a MWh. The facility uses 1 MWh every hour.
"""

from __future__ import annotations

import datetime as dt

import pytest

from gridcarbon import jobs
from gridcarbon.operators.quality import table_diff
from gridcarbon.plans import checks
from gridcarbon.plans.cleaner import cleaner_windows
from gridcarbon.plans.facility import facility_daily, facility_hourly
from gridcarbon.plans.grid import attach_factors, grid_intensity, grid_totals, region_daily_fuels
from gridcarbon.plans.staging import latest_generation, latest_load, stage_facilities, stage_generation, stage_load
from gridcarbon.sources import tables as T
from gridcarbon.sources.schemas import EMISSION_FACTORS, FACILITIES, FACILITY_LOAD, GENERATION
from gridcarbon.sources.store import write_once

DAY, ARRIVED = dt.datetime(2026, 5, 4), dt.datetime(2026, 5, 5)
FACTORS = [("gas", 400.0, False), ("wind", 0.0, True)]
HISTORY = "scd_id string, facility_id string, facility_name string, region string, owner_name string, updated_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz"


def gas(hour):
    return 30.0 if hour >= 18 else 0.0 if 4 <= hour < 7 else 10.0


def build(spark, factors=FACTORS, hours=range(24), late=()):
    generation = [(f"{fuel}-{h}", "North", DAY.replace(hour=h), fuel, mwh, ARRIVED) for h in hours for fuel, mwh in (("gas", gas(h)), ("wind", 10.0))]
    raw_gen = spark.createDataFrame(generation + list(late), GENERATION)
    raw_load = spark.createDataFrame([(f"m{h}", "F", DAY.replace(hour=h), 1000.0, ARRIVED) for h in range(24)], FACILITY_LOAD)
    facilities = spark.createDataFrame([("F", "Mill", "north ", "Owner", DAY)], FACILITIES)
    factors = spark.createDataFrame(factors, EMISSION_FACTORS)
    staged = stage_facilities(facilities)
    latest = latest_generation(stage_generation(raw_gen))
    grid = write_once(spark, grid_intensity(grid_totals(attach_factors(latest, factors))), "grid")
    hourly = write_once(spark, facility_hourly(latest_load(stage_load(raw_load)), staged, grid), "hourly")
    return {
        "raw_generation": raw_gen, "raw_load": raw_load, "facilities": facilities, "factors": factors,
        "staged_generation": stage_generation(raw_gen), "staged_load": stage_load(raw_load), "staged_facilities": staged,
        "latest_generation": latest, "latest_load": latest_load(stage_load(raw_load)), "grid": grid, "dimension": staged,
        "history": spark.createDataFrame([("id", "F", "Mill", "NORTH", "Owner", DAY, DAY, None)], HISTORY),
        "facility_hourly": hourly, "facility_daily": facility_daily(hourly), "cleaner_windows": cleaner_windows(grid),
    }


@pytest.fixture(scope="module")
def sound(spark):
    return build(spark)


def test_day_by_hand(sound):
    daily, = sound["facility_daily"].collect()
    # 15 hours of 200 kg, 3 of none and 6 of 300
    assert tuple(daily) == ("F", "NORTH", DAY.date(), 24, 24, 24.0, 4800.0, 200.0, pytest.approx((15 * 0.5 + 3 + 6 * 0.25) / 24))
    window, = sound["cleaner_windows"].collect()
    assert tuple(window) == ("NORTH", DAY.date(), DAY.replace(hour=4), 0.0, 300.0, 3.0, 900.0)


def test_a_late_correction_moves_the_window(spark):
    late = [("gas-4-b", "north", DAY.replace(hour=4), "GAS", 10.0, ARRIVED + dt.timedelta(days=9))]
    tables = build(spark, late=late)
    daily, = tables["facility_daily"].collect()
    window, = tables["cleaner_windows"].collect()
    assert daily.estimated_production_proxy_co2_kg == 5000.0
    # 04:00 now has 200 kg, as 07:00 has: the earlier of the two windows with one such hour wins
    assert window.best_start_hour_utc == DAY.replace(hour=4) and window.illustrative_co2_difference_kg == pytest.approx(700.0)


def test_fuel_mix_by_hand(sound):
    rows = {r.fuel_type: tuple(r)[3:] for r in region_daily_fuels(sound["latest_generation"], sound["factors"]).collect()}
    assert rows == {"gas": (24, 330.0, pytest.approx(330 / 570), 132000.0), "wind": (24, 240.0, pytest.approx(240 / 570), 0.0)}


def failures(tables):
    return {(r.table_name, r.check_name): r.failures for r in checks.quality_suite(tables, fuels=2).collect() if r.failures}


def test_check_suite_counts_planted_faults(spark, sound):
    assert failures(sound) == {}
    faulty = build(spark, factors=FACTORS[:1], hours=[h for h in range(24) if h != 7])
    no_co2 = {("grid", f"not_null:{c}"): 23 for c in (
        "estimated_co2_kg", "carbon_free_generation_mwh", "production_co2_kg_per_mwh", "carbon_free_share")}
    assert failures(faulty) == no_co2 | {
        ("staged_generation", "relationship:fuel_type"): 23, ("grid", "complete_grid_days"): 1,
        ("facility_hourly", "not_null:production_co2_kg_per_mwh"): 24, ("facility_hourly", "not_null:estimated_production_proxy_co2_kg"): 24,
        ("facility_hourly", "facility_grid_coverage"): 24, ("facility_daily", "complete_facility_days"): 1,
        ("facility_daily", "not_null:estimated_production_proxy_co2_kg"): 1}


def test_history_with_planted_key_faults(spark):
    def version(scd_id, facility, start):
        return scd_id, facility, "n", "R", "o", DAY, start, None

    rows = [version("a", "F1", DAY), version("a", "F2", DAY), version("b", "F3", DAY), version("c", "F3", DAY), version(None, "F4", DAY), version("d", "F5", None)]
    found = {(r.rule, r.facility_id): r.versions for r in checks.history_key_problems(spark.createDataFrame(rows, HISTORY)).collect()}
    assert found == {("scd_id_repeated", "F1"): 1, ("scd_id_repeated", "F2"): 1, ("version_repeated", "F3"): 2, ("scd_id_null", "F4"): 1, ("version_null", "F5"): 1}


def test_table_diff_names_each_difference(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "k string, x double, n long")

    actual = table(("same", 1.0, 1), ("close", 1.0 + 1e-13, 1), ("float", 1.1, 1), ("count", 1.0, 2), ("extra", 1.0, 1), (None, None, None))
    expected = table(("same", 1.0, 1), ("close", 1.0, 1), ("float", 1.0, 1), ("count", 1.0, 1), ("missing", 1.0, 1), (None, None, None))
    got = {r.k: r.issue for r in table_diff(actual, expected, ["k"], ["x"], ["n"]).collect()}
    assert got == {"float": "changed", "count": "changed", "extra": "extra", "missing": "missing"}


def test_incremental_and_full_grids_differ_only_by_readings_without_arrival(spark, sf0001):
    """A first build up to a cutoff can't see these, and no mark finds them later."""
    unseen = stage_generation(T.generation(spark, sf0001).where("ingested_at IS NULL"))
    hours = {(r.region, r.hour_utc) for r in unseen.collect()}
    different = {(r.region, r.hour_utc) for r in jobs.compare_incremental_to_full(spark, sf0001).collect()}
    assert different and different <= hours


def test_factor_lookup_survives_its_csv_file(spark, odd):
    assert sorted(jobs.load_emission_factors_csv(spark, odd).collect()) == sorted(T.emission_factors(spark, odd).collect())
