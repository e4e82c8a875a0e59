"""Daily fuel mix, carbon-free share and emissions by fuel add up to the marts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridcarbon import jobs


def by_key(df, keys, value):
    return {tuple(r[k] for k in keys): r[value] for r in df.collect()}


def test_fuels_add_up_to_the_regions_day(spark, sf0001):
    mix = jobs.region_daily_fuel_mix(spark, sf0001).groupBy("region", "date_utc").agg(F.sum("generation_mwh").alias("v"))
    summary, share = jobs.region_daily_summary(spark, sf0001), jobs.region_daily_carbon_free_share(spark, sf0001)
    keys = ["region", "date_utc"]
    expected = by_key(summary, keys, "generation_mwh")
    assert by_key(mix, keys, "v") == pytest.approx(expected)
    assert by_key(share, keys, "generation_mwh") == pytest.approx(expected)
    assert by_key(share, keys, "observed_hours") == by_key(summary, keys, "observed_hours")
    assert share.where("complete_hours < observed_hours AND carbon_free_share IS NOT NULL").isEmpty()


def test_emissions_by_fuel_add_up_to_the_facilitys_day(spark, sf0001):
    keys = ["facility_id", "date_utc"]
    daily = jobs.build_facility_daily(spark, sf0001).where("estimated_production_proxy_co2_kg IS NOT NULL")
    parts = jobs.facility_emissions_by_fuel(spark, sf0001).groupBy(*keys).agg(
        F.sum("load_mwh").alias("l"), F.sum("estimated_co2_kg").alias("c"))
    assert by_key(parts, keys, "c") == pytest.approx(by_key(daily, keys, "estimated_production_proxy_co2_kg"))
    assert by_key(parts, keys, "l") == pytest.approx(by_key(daily, keys, "load_mwh"))


def test_history_keys_hold_but_for_missing_first_stamps(spark, sf0001):
    assert {r["rule"] for r in jobs.check_history_keys(spark, sf0001).collect()} <= {"version_null"}
