"""Edge cases on small rows built by the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcarbon.operators.history import scd2_apply, upsert_newer
from gridcarbon.operators.lookup import as_of_join
from gridcarbon.operators.revisions import (
    append_new,
    reject_stale_batch,
    replace_keys,
    require_same_schema,
)
from gridcarbon.plans.cleaner import cleaner_windows
from gridcarbon.plans.facility import facility_daily, facility_hourly
from gridcarbon.plans.grid import grid_hourly_from_landed
from gridcarbon.plans.staging import land_generation, latest_generation, stage_generation
from gridcarbon.sources.schemas import EMISSION_FACTORS, FACILITIES, GENERATION

T0 = dt.datetime(2026, 1, 1)


def h(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


FACTORS = [("natural_gas", 400.0, False), ("coal", 950.0, False), ("wind", 0.0, True),
           ("waste", None, False)]


def gen_df(spark, rows):
    return spark.createDataFrame(rows, GENERATION)


def factors_df(spark, rows=FACTORS):
    return spark.createDataFrame(rows, EMISSION_FACTORS)


def grid_rows(spark, rows, factors=FACTORS):
    df = grid_hourly_from_landed(land_generation(gen_df(spark, rows)), factors_df(spark, factors))
    return {(r.region, r.hour_utc): r for r in df.collect()}


def test_spelling_variants_revise_one_key(spark):
    rows = [("a-r1", " pjm ", h(18), "Wind ", 10.0, h(19)),
            ("a-r2", "PJM ", h(18), "wind", 12.0, h(20))]
    latest = latest_generation(stage_generation(land_generation(gen_df(spark, rows)))).collect()
    assert len(latest) == 1 and latest[0].generation_mwh == 12.0 and latest[0].region == "PJM"


def test_tied_arrival_goes_to_greater_id_as_string(spark):
    rows = [("x-r10", "PJM", h(18), "wind", 1.0, h(20)), ("x-r2", "PJM", h(18), "wind", 2.0, h(20))]
    latest = latest_generation(stage_generation(gen_df(spark, rows))).collect()
    assert [r.reading_id for r in latest] == ["x-r2"]


def test_resent_id_with_other_value_is_ignored(spark):
    rows = [("x-r1", "PJM", h(18), "wind", 5.0, h(19)), ("x-r1", "PJM", h(18), "wind", 9.0, h(30)),
            ("x-r1", "PJM", h(18), "wind", 5.0, h(19))]
    landed = land_generation(gen_df(spark, rows)).collect()
    assert len(landed) == 1 and landed[0].generation_mwh == 5.0


def test_null_arrival_sorts_after_any_time_when_landing(spark):
    rows = [("x-r1", "PJM", h(18), "wind", 7.0, None), ("x-r1", "PJM", h(18), "wind", 3.0, h(40))]
    assert land_generation(gen_df(spark, rows)).collect()[0].generation_mwh == 3.0


def test_unknown_fuel_nulls_co2_but_counts(spark):
    rows = [("a", "PJM", h(1), "wind", 100.0, h(2)), ("b", "PJM", h(1), "mystery", 0.0, h(2))]
    g = grid_rows(spark, rows)[("PJM", h(1))]
    assert g.estimated_co2_kg is None and g.carbon_free_generation_mwh is None
    assert g.production_co2_kg_per_mwh is None and g.carbon_free_share is None
    assert g.fuel_count == 2 and g.generation_mwh == 100.0


def test_matched_null_factor_gives_partial_total(spark):
    rows = [("a", "PJM", h(1), "coal", 10.0, h(2)), ("b", "PJM", h(1), "waste", 5.0, h(2))]
    g = grid_rows(spark, rows)[("PJM", h(1))]
    assert g.estimated_co2_kg == 9500.0 and g.carbon_free_generation_mwh == 0.0


def test_zero_generation_gives_null_ratios(spark):
    rows = [("a", "PJM", h(1), "coal", 0.0, h(2)), ("b", "PJM", h(1), "wind", 0.0, h(2))]
    g = grid_rows(spark, rows)[("PJM", h(1))]
    assert g.production_co2_kg_per_mwh is None and g.carbon_free_share is None
    assert g.estimated_co2_kg == 0.0


def test_off_hour_reading_is_its_own_key_and_misses_the_hour(spark):
    gen = [("a", "PJM", h(18), "coal", 10.0, h(19)), ("b", "PJM", h(18.5), "coal", 20.0, h(19))]
    grid = grid_hourly_from_landed(land_generation(gen_df(spark, gen)), factors_df(spark))
    assert grid.count() == 2
    load = spark.createDataFrame(
        [("m1", "F1", h(18), 1.0, h(19)), ("m2", "F1", h(18.5), 2.0, h(19))],
        "reading_id string, facility_id string, hour_utc timestamp_ntz, load_mwh double, ingested_at timestamp_ntz")
    dim = spark.createDataFrame([("F1", "PJM")], "facility_id string, region string")
    hourly = {r.hour_utc: r for r in facility_hourly(load, dim, grid).collect()}
    assert hourly[h(18)].production_co2_kg_per_mwh == 950.0
    assert hourly[h(18.5)].production_co2_kg_per_mwh == 950.0
    hourly2 = {r.hour_utc: r for r in facility_hourly(load, dim, grid.where(F.minute("hour_utc") == 0)).collect()}
    assert hourly2[h(18.5)].production_co2_kg_per_mwh is None


def test_daily_guards_and_orphans(spark):
    grid = spark.createDataFrame(
        [("PJM", h(k), 100.0, 0.5) for k in range(24)],
        "region string, hour_utc timestamp_ntz, production_co2_kg_per_mwh double, carbon_free_share double")
    load_rows = [(f"z{k}", "F0", h(k), 0.0, h(k + 1)) for k in range(24)]          # zero load all day
    load_rows += [(f"o{k}", "F9", h(k), 1.0, h(k + 1)) for k in range(3)]          # no facility
    load_rows += [(f"p{k}", "F1", h(k), 2.0, h(k + 1)) for k in range(23)]         # 23 hours
    load = spark.createDataFrame(
        load_rows,
        "reading_id string, facility_id string, hour_utc timestamp_ntz, load_mwh double, ingested_at timestamp_ntz")
    dim = spark.createDataFrame([("F0", "PJM"), ("F1", "PJM")], "facility_id string, region string")
    daily = {r.facility_id: r for r in facility_daily(facility_hourly(load, dim, grid)).collect()}
    assert daily["F0"].estimated_production_proxy_co2_kg == 0.0
    assert daily["F0"].load_weighted_co2_kg_per_mwh is None
    assert daily["F9"].region is None and daily["F9"].load_mwh == 3.0
    assert daily["F9"].estimated_production_proxy_co2_kg is None
    assert daily["F1"].observed_hours == 23 and daily["F1"].estimated_production_proxy_co2_kg == 4600.0
    assert daily["F1"].load_weighted_carbon_free_share == 0.5


def _grid_for_windows(spark, values):
    return spark.createDataFrame(
        [("PJM", h(k), v) for k, v in values],
        "region string, hour_utc timestamp_ntz, production_co2_kg_per_mwh double")


def test_windows_respect_gaps_midnight_ties_and_baseline(spark):
    values = [(k, 100.0) for k in range(24)]
    values[10] = (10, 10.0)
    values[11] = (11, None)       # NULL inside the cheapest run: excluded
    values[23] = (23, 1.0)        # cheapest run would cross midnight
    values += [(24, 1.0), (25, 1.0)]
    w = {r.date_utc: r for r in cleaner_windows(_grid_for_windows(spark, values)).collect()}
    day = w[dt.date(2026, 1, 1)]
    assert day.best_co2_kg_per_mwh == 67.0 and day.best_start_hour_utc == h(21)
    assert day.baseline_co2_kg_per_mwh == 100.0
    assert dt.date(2026, 1, 2) not in w   # only two hours on the second day


def test_windows_tie_goes_to_earlier_start_and_missing_baseline(spark):
    values = [(k, 50.0) for k in range(18)] + [(20, 50.0), (21, 50.0)]
    w = cleaner_windows(_grid_for_windows(spark, values)).collect()
    assert len(w) == 1 and w[0].best_start_hour_utc == h(0)
    assert w[0].baseline_co2_kg_per_mwh is None and w[0].illustrative_co2_difference_kg is None


def test_schema_guard_and_stale_batch(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    with pytest.raises(ValueError):
        require_same_schema(a, a.withColumn("extra", F.lit(1)))
    target = gen_df(spark, [("a", "PJM", h(1), "coal", 1.0, h(50))])
    with pytest.raises(ValueError):
        reject_stale_batch(target, gen_df(spark, [("b", "PJM", h(1), "coal", 1.0, h(10))]))
    reject_stale_batch(target, gen_df(spark, [("b", "PJM", h(1), "coal", 1.0, h(60))]))


def test_append_new_is_idempotent(spark):
    batch = gen_df(spark, [("a", "PJM", h(1), "coal", 1.0, h(2)), ("b", "PJM", h(1), "wind", 1.0, h(2))])
    once = append_new(None, batch)
    twice = append_new(once, batch)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    changed = gen_df(spark, [("a", "PJM", h(1), "coal", 99.0, h(3))])
    assert {r.generation_mwh for r in append_new(once, changed).collect()} == {1.0}


def test_replace_keys_handles_null_keys(spark):
    target = spark.createDataFrame([(None, 1, "old"), ("A", 1, "old"), ("B", 1, "keep")],
                                   "region string, hour int, v string")
    batch = spark.createDataFrame([(None, 1, "new"), ("A", 1, "new")], "region string, hour int, v string")
    out = sorted(map(tuple, replace_keys(target, batch, ["region", "hour"]).collect()),
                 key=lambda r: (r[0] or "", r[2]))
    assert out == [(None, 1, "new"), ("A", 1, "new"), ("B", 1, "keep")]


def test_upsert_rules(spark):
    t = spark.createDataFrame([("F1", "n", "PJM", "Old", h(10)), ("F2", "n", "PJM", "Stamp", None)], FACILITIES)
    b = spark.createDataFrame([
        ("F1", "n", "PJM", "Same stamp", h(10)),      # equal stamp: no change
        ("F2", "n", "PJM", "Newer", h(50)),           # stored stamp NULL: no change
        ("F3", "n", "PJM", "B", None), ("F3", "n", "PJM", "A", None),   # new, all NULL: least owner
    ], FACILITIES)
    out = {r.facility_id: r for r in upsert_newer(t, b).collect()}
    assert out["F1"].owner_name == "Old" and out["F2"].owner_name == "Stamp"
    assert out["F3"].owner_name == "A"
    newer = spark.createDataFrame([("F1", "n", "PJM", "New", h(11))], FACILITIES)
    assert {r.facility_id: r for r in upsert_newer(t, newer).collect()}["F1"].owner_name == "New"


SNAP = "facility_id string, facility_name string, region string, owner_name string, updated_at timestamp_ntz"


def test_scd2_removed_then_restored(spark):
    s1 = spark.createDataFrame([("F1", "n", "PJM", "A", h(0)), ("F2", "m", "PJM", "B", h(0))], SNAP)
    s2 = spark.createDataFrame([("F2", "m", "PJM", "B", h(0))], SNAP)
    s3 = spark.createDataFrame([("F1", "n", "PJM", "A2", h(5)), ("F2", "m", "PJM", "C", h(0))], SNAP)
    hist = scd2_apply(None, s1, F.lit(h(1)).cast("timestamp_ntz"))
    hist = scd2_apply(hist, s2, F.lit(h(24)).cast("timestamp_ntz"))
    hist = scd2_apply(hist, s3, F.lit(h(48)).cast("timestamp_ntz"))
    rows = sorted((r.facility_id, r.valid_from, r.valid_to, r.owner_name) for r in hist.collect())
    assert rows == [("F1", h(0), h(24), "A"), ("F1", h(24), None, "A2"), ("F2", h(0), None, "B")]
    again = scd2_apply(hist, s3, F.lit(h(72)).cast("timestamp_ntz"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, hist.collect()))


def test_as_of_join_gives_new_version_at_change(spark):
    versions = spark.createDataFrame(
        [("F1", "A", h(0), h(10)), ("F1", "B", h(10), None)],
        "facility_id string, owner_name string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    facts = spark.createDataFrame([("F1", h(9)), ("F1", h(10)), ("F2", h(10))],
                                  "facility_id string, hour_utc timestamp_ntz")
    out = {(r.facility_id, r.hour_utc): r.owner_name
           for r in as_of_join(facts, versions, ["facility_id"], "hour_utc", take=["owner_name"]).collect()}
    assert out == {("F1", h(9)): "A", ("F1", h(10)): "B", ("F2", h(10)): None}


def test_results_do_not_depend_on_session_time_zone(spark):
    rows = [("a", "PJM", dt.datetime(2026, 3, 8, 2, 30), "coal", 1.0, dt.datetime(2026, 3, 8, 3, 0))]
    before = [tuple(r) for r in grid_hourly_from_landed(gen_df(spark, rows), factors_df(spark)).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = [tuple(r) for r in grid_hourly_from_landed(gen_df(spark, rows), factors_df(spark)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_partial_snapshot_keeps_absent_keys_open_and_deleted_keys_can_be_allowed(spark):
    from gridcarbon.plans.checks import open_versions_not_one

    s1 = spark.createDataFrame([("F1", "n", "PJM", "A", h(0)), ("F2", "m", "PJM", "B", h(0))], SNAP)
    s2 = spark.createDataFrame([("F2", "m", "PJM", "B", h(0))], SNAP)
    hist = scd2_apply(None, s1, F.lit(h(1)).cast("timestamp_ntz"))
    partial = scd2_apply(hist, s2, F.lit(h(2)).cast("timestamp_ntz"), invalidate_deleted=False)
    assert partial.where(F.col("valid_to").isNull()).count() == 2
    full = scd2_apply(hist, s2, F.lit(h(2)).cast("timestamp_ntz"))
    assert {r.facility_id for r in open_versions_not_one(full).collect()} == {"F1"}
    assert open_versions_not_one(full, allow_deleted=True).count() == 0


def test_materialize_publishes_a_view_and_a_table(spark):
    from gridcarbon.sources.store import materialize

    df = spark.createDataFrame([("PJM", 1.0)], "region string, mwh double")
    materialize(spark, df, "demo_view", "view", {"mwh": "Energy, MWh"})
    assert spark.sql("SELECT sum(mwh) AS s FROM demo_view").first().s == 1.0
    table = materialize(spark, df, "demo_table", "table", {"mwh": "Energy, MWh"})
    assert table.schema["mwh"].metadata["comment"] == "Energy, MWh"
    assert spark.sql("SELECT count(*) AS n FROM demo_table").first().n == 1


def test_overlap_check_finds_every_overlapping_pair(spark):
    from gridcarbon.plans.checks import overlapping_versions

    # A deliberately broken history, made up for the test.
    rows = [("F1", h(0), h(10)), ("F1", h(5), None),                      # overlap
            ("F2", h(0), h(5)), ("F2", h(5), h(10)),                      # abutting
            ("F3", h(0), None), ("F3", h(2), h(3)), ("F3", h(4), None),   # nested and open
            ("F4", h(0), h(4)), ("F4", h(2), h(2))]                       # empty interval
    hist = spark.createDataFrame(rows, "facility_id string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = {tuple(r) for r in overlapping_versions(hist).collect()}
    assert got == {("F1", h(0), h(5)), ("F3", h(0), h(2)), ("F3", h(0), h(4))}


def test_returning_facility_with_old_stamp_reopens_without_overlap(spark):
    from gridcarbon.operators.history import history_from_snapshots

    runs = [
        (h(10), "F1", "n", "PJM", "A", h(0)),
        # F1 missing at h(20): its version closes at h(20).
        (h(30), "F1", "n", "PJM", "B", h(5)),    # returns with a stamp older than h(20)
        (h(40), "F1", "n", "PJM", "C", h(15)),   # newer than h(5) but before the reopen: no change
        (h(50), "F1", "n", "PJM", "D", h(45)),   # really newer: new version at h(45)
    ]
    runs += [(t, "F2", "m", "PJM", "X", h(0)) for t in (h(10), h(20), h(30), h(40), h(50))]
    schema = "snapshot_at timestamp_ntz, " + SNAP
    snaps = spark.createDataFrame(runs, schema)
    hist = None
    for t in (h(10), h(20), h(30), h(40), h(50)):
        snap = snaps.where(F.col("snapshot_at") == F.lit(t).cast("timestamp_ntz")).drop("snapshot_at")
        hist = scd2_apply(hist, snap, F.lit(t).cast("timestamp_ntz"))
    folded = sorted((r.facility_id, r.valid_from, r.valid_to, r.owner_name) for r in hist.collect())
    assert [row for row in folded if row[0] == "F1"] == [
        ("F1", h(0), h(20), "A"), ("F1", h(20), h(45), "B"), ("F1", h(45), None, "D")]
    rebuilt = sorted((r.facility_id, r.valid_from, r.valid_to, r.owner_name)
                     for r in history_from_snapshots(snaps).collect())
    assert rebuilt == folded
