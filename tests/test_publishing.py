"""Publishing with checks and descriptions, and restated totals by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcarbon import jobs
from gridcarbon.functions.columns import floats_close
from gridcarbon.plans.restate import restated_emissions
from gridcarbon.sources.catalog import ChecksFailed, TableText, publish

TEXT = TableText("One row per number", {"n": "The number", "half": "Half of it"})


def numbers(spark, *values):
    return spark.createDataFrame([(v, v / 2) for v in values], "n long, half double")


def test_a_failed_check_holds_the_table_back(spark):
    checks = {"negative": F.col("n") < 0}, {"repeated": lambda t: t.groupBy("n").count().where("count > 1")}
    publish(numbers(spark, 1, 2), "published_numbers", TEXT, *checks)
    with pytest.raises(ChecksFailed) as failed:
        publish(numbers(spark, -1, -2, 3, 3), "published_numbers", TEXT, *checks)
    assert failed.value.failures == {"negative": 2, "repeated": 1}
    assert sorted(r["n"] for r in spark.table("published_numbers").collect()) == [1, 2]
    publish(numbers(spark, 5), "published_numbers", TEXT, *checks)
    assert [r["n"] for r in spark.table("published_numbers").collect()] == [5]
    assert spark.catalog.getTable("published_numbers").description == TEXT.description
    assert {c.name: c.description for c in spark.catalog.listColumns("published_numbers")} == TEXT.columns


def test_new_columns_and_texts_replace_the_old(spark):
    publish(numbers(spark, 1), "published_numbers", TEXT)
    publish(numbers(spark, 1).drop("half"), "published_numbers", TableText("Numbers", {"n": "A number"}))
    assert spark.table("published_numbers").columns == ["n"]
    assert spark.catalog.listColumns("published_numbers")[0].description == "A number"
    with pytest.raises(ValueError, match="without a description"):
        publish(numbers(spark, 1), "published_numbers", TableText("Numbers", {"n": "A number"}))


def test_published_facility_tables_agree(spark, odd):
    for _ in range(2):
        rows = jobs.publish_facility_marts(spark, odd)
    dimension = {r.facility_id: r for r in jobs.current_facility_dimension(spark, odd).collect()}
    daily = {(r.facility_id, r.date_utc): r for r in jobs.build_facility_daily(spark, odd).collect()}
    got = rows.collect()
    assert len(got) == len({(r.facility_id, r.date_utc) for r in got}) == len(daily) > 0
    for r in got:
        known = dimension.get(r.facility_id)
        assert (r.facility_name, r.owner_name, r.region) == ((known.facility_name, known.owner_name, known.region) if known else (None,) * 3)
        assert r.observed_hours == daily[r.facility_id, r.date_utc].observed_hours
        assert r.load_mwh == pytest.approx(daily[r.facility_id, r.date_utc].load_mwh)


def test_every_published_column_is_described(spark, sf0001):
    rows = jobs.describe_published_tables(spark, sf0001).collect()
    built = {"build_grid_hourly": 10, "current_facility_dimension": 5, "build_facility_hourly": 8, "build_facility_daily": 9, "build_cleaner_windows": 7}
    assert {t: sum(r.table_name == t for r in rows) for t in built} == built and len(rows) == sum(built.values())
    assert all((r.table_description or "").strip() and (r.column_description or "").strip() for r in rows)
    types = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert types["build_grid_hourly", "hour_utc"] == "timestamp_ntz" and types["build_facility_daily", "date_utc"] == "date"


HOUR = dt.datetime(2026, 1, 5, 7)
EARLY, LATE, CUTOFF = dt.datetime(2026, 1, 6), dt.datetime(2026, 3, 1), "2026-02-15 00:00:00"


def test_each_change_is_shown_on_its_own(spark):
    """One hour of a gas and wind grid. Gas: 10 MWh, corrected to 30; wind: 10
    MWh. The factor is 400, dated 300. F1 used 2 MWh, corrected to 3; F2 came
    late; F3's region has no grid; F4 has an hour without one before it came."""
    later = HOUR + dt.timedelta(hours=1)
    load = [("l1", "F1", HOUR, 2.0, EARLY), ("l2", "F1", HOUR, 3.0, LATE), ("l3", "F2", HOUR, 1.0, LATE),
            ("l4", "F3", HOUR, 1.0, EARLY), ("l5", "F4", HOUR, 1.0, EARLY), ("l6", "F4", later, 1.0, EARLY)]
    generation = [("g1", "A", HOUR, "gas", 10.0, EARLY), ("g2", "A", HOUR, "gas", 30.0, LATE), ("g3", "A", HOUR, "wind", 10.0, EARLY),
                  ("g4", "A", later, "gas", 5.0, LATE)]
    ntz = "timestamp_ntz"
    got = restated_emissions(
        spark.createDataFrame(load, f"reading_id string, facility_id string, hour_utc {ntz}, load_mwh double, ingested_at {ntz}"),
        spark.createDataFrame([("F1", "A"), ("F2", "A"), ("F3", "B"), ("F4", "A")], "facility_id string, region string"),
        spark.createDataFrame(generation, f"reading_id string, region string, hour_utc {ntz}, fuel_type string, generation_mwh double, ingested_at {ntz}"),
        spark.createDataFrame([("gas", 400.0, False), ("wind", 0.0, True)], "fuel_type string, co2_kg_per_mwh double, is_carbon_free boolean"),
        spark.createDataFrame([("gas", dt.datetime(2026, 1, 1), None, 300.0), ("wind", dt.datetime(2026, 1, 1), None, 0.0)],
                              f"fuel_type string, valid_from {ntz}, valid_to {ntz}, co2_kg_per_mwh double"), CUTOFF)
    assert {r.facility_id: tuple(r)[3:] for r in got.collect()} == {
        "F1": (3.0, 400.0, 600.0, 900.0, 675.0), "F2": (1.0, None, 200.0, 300.0, 225.0),
        "F3": (1.0, None, None, None, None), "F4": (2.0, None, None, 700.0, 525.0)}


def test_restated_totals_equal_the_daily_mart(spark, odd):
    restated = jobs.restate_facility_emissions(spark, odd).alias("r")
    daily = jobs.build_facility_daily(spark, odd).alias("d")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"d.{c}")) for c in ("facility_id", "region", "date_utc")]
    both = restated.join(daily, same[0] & same[1] & same[2], "full")
    close = floats_close("r.after_grid_co2_kg", "d.estimated_production_proxy_co2_kg") & floats_close("r.load_mwh", "d.load_mwh")
    assert both.where(~close).isEmpty() and both.count() == daily.count() == restated.count()
