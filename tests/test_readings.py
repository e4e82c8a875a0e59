"""The reading log: appends only what is new and reads only what is touched."""

from __future__ import annotations

import datetime as dt
import os
import re

from gridcarbon.operators.revisions import keys_touched_since
from gridcarbon.plans import refresh as R
from gridcarbon.plans.grid import grid_hourly_from_landed
from gridcarbon.plans.staging import GENERATION_TIE_BREAK, stage_generation
from gridcarbon.sources import tables as T
from gridcarbon.sources.readings import ReadingLog, on_dates
from gridcarbon.sources.schemas import GENERATION
from gridcarbon.sources.store import TableStore


def day(n, hour=0):
    return dt.datetime(2026, 1, n, hour)


def reading(name, hour, mwh, arrived):
    return (name, "R", hour, "gas", mwh, arrived)


def partition_filters(df):
    """What the plan's scans use to pick folders."""
    return " ".join(re.findall(r"PartitionFilters: \[(.*?)\], PushedFilters", df._jdf.queryExecution().executedPlan().toString()))


def data_files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet") and "/rows/" in d + "/"}


def test_landing_a_feed_again_stores_nothing(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    feed = T.generation(spark, sf0001)
    first = R.ingest_generation(store, feed)
    rows, files = first.count(), data_files(scratch)
    assert rows == feed.select("reading_id").distinct().count()
    extra = spark.createDataFrame([reading("one more", day(3), 1.0, dt.datetime(2027, 1, 1))], GENERATION)
    assert R.ingest_generation(store, feed).count() == rows
    assert data_files(scratch) == files
    assert R.ingest_generation(store, feed.unionByName(extra)).count() == rows + 1
    assert len(data_files(scratch) - files) == 1 and files < data_files(scratch)


def test_only_buckets_and_dates_of_a_batch_are_read(spark, scratch):
    log = ReadingLog(spark, scratch, GENERATION, GENERATION_TIE_BREAK)
    log.append_new(spark.createDataFrame([reading(f"r{d}-{i}", day(d), 1.0, day(d, 5)) for d in range(1, 6) for i in range(9)], GENERATION))
    ids = spark.createDataFrame([("r2-1",), ("r4-3",), ("new",)], "reading_id string")
    known = log.dates_by_id(ids)
    assert {(r.reading_id, r.part_date.day) for r in known.collect()} == {("r2-1", 2), ("r4-3", 4)}
    assert "bucket" in partition_filters(known)
    some = log.rows(["2026-01-02", None])
    assert some.count() == 9 and "part_date" in partition_filters(some)
    assert some.inputFiles() and log.rows([]).count() == 0


def test_an_id_delivered_for_another_day(spark, scratch):
    """The copy that arrived first counts, and its old day knows it too."""
    log = ReadingLog(spark, scratch, GENERATION, GENERATION_TIE_BREAK)
    late, early = reading("a", day(5), 5.0, day(9)), reading("a", day(2), 2.0, day(8))
    log.land(spark.createDataFrame([late, reading("b", day(5), 1.0, day(9)), reading("c", None, 1.0, None)], GENERATION), "0")
    for _ in range(2):  # landed again after a stop
        copies = log.land(spark.createDataFrame([early, early, reading("b", day(4), 9.0, day(10))], GENERATION), "1")
        assert {(r.reading_id, r.hour_utc.day) for r in copies.collect()} == {("a", 5), ("a", 2)}
        assert {(r.reading_id, r.hour_utc.day) for r in log.landed(["2026-01-05"]).collect()} == {("a", 2), ("b", 5)}
        assert {r.reading_id: r.generation_mwh for r in log.landed().collect()} == {"a": 2.0, "b": 1.0, "c": 1.0}


def test_an_incremental_run_reads_only_touched_dates(spark, scratch):
    factors = spark.createDataFrame([("gas", 400.0, False)], "fuel_type string, co2_kg_per_mwh double, is_carbon_free boolean")
    store = TableStore(spark, scratch)
    old = spark.createDataFrame([reading(f"r{d}", day(d), float(d), day(20)) for d in range(1, 9)], GENERATION)
    R.refresh_grid_incremental(store, R.ingest_generation(store, old), factors)
    landed = R.ingest_generation(store, spark.createDataFrame([reading("r3-r2", day(3), 30.0, day(21))], GENERATION))
    touched = keys_touched_since(stage_generation(landed), ["region", "hour_utc"], "2026-01-21 00:00:00")
    assert [r.hour_utc.day for r in touched.collect()] == [3]
    assert "part_date" in partition_filters(on_dates(landed, ["2026-01-03"]))
    got = R.refresh_grid_incremental(store, landed, factors)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, grid_hourly_from_landed(landed, factors).collect()))


def test_a_first_batch_is_not_searched_for_copies(spark, scratch):
    log = ReadingLog(spark, scratch, GENERATION, GENERATION_TIE_BREAK)
    log.land(spark.createDataFrame([reading("a", day(2), 1.0, day(3))] * 2, GENERATION), "0")
    assert log.landed().count() == 1 and "Exchange" not in log.landed()._jdf.queryExecution().executedPlan().toString()
    log.land(spark.createDataFrame([reading("a", day(2), 2.0, day(2))], GENERATION), "1")
    assert [r.generation_mwh for r in log.landed().collect()] == [2.0]


def test_stored_steps_hold_only_what_later_steps_read(spark, sf0001, monkeypatch):
    from gridcarbon import jobs

    written, write_once = {}, jobs.write_once
    monkeypatch.setattr(jobs, "write_once", lambda s, df, label: written.update({label: df.columns}) or write_once(s, df, label))
    jobs.row_count_summary(spark, sf0001)
    assert "facility_hour_id" not in written["facility-hourly"] and "grid_hour_id" not in written["grid"]
    written.clear()
    jobs.refresh_grid_hourly_incremental(spark, sf0001)
    assert list(written) == ["landed-generation"]


def test_a_stream_stores_its_grid_without_surrogate_keys(spark, sf0001, scratch):
    from gridcarbon.streaming import jobs

    jobs.stream_cleaner_windows(spark, sf0001, state_dir=scratch)
    stored = spark.read.parquet(f"{scratch}/grid_hourly/v000001")
    assert "region" in stored.columns and "grid_hour_id" not in stored.columns


def test_the_check_suite_stores_no_surrogate_keys_but_checks_them(spark, sf0001, monkeypatch):
    from gridcarbon import jobs

    written, write_once = {}, jobs.write_once
    monkeypatch.setattr(jobs, "write_once", lambda s, df, label: written.update({label: df.columns}) or write_once(s, df, label))
    found = {(r.table_name, r.check_name): r.failures for r in jobs.run_quality_suite(spark, sf0001).collect()}
    assert "facility_hour_id" not in written["facility-hourly"] and "grid_hour_id" not in written["grid"]
    assert found["facility_hourly", "unique:facility_hour_id"] == 0 and found["grid", "unique:grid_hour_id"] == 0
