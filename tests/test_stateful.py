"""Restartable state: CSV landing, incremental runs, replays and streams."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridcarbon import jobs
from gridcarbon.operators.history import upsert_newer
from gridcarbon.plans import refresh as R
from gridcarbon.plans.facility import facility_daily, facility_hourly
from gridcarbon.plans.grid import grid_hourly_from_landed
from gridcarbon.plans.staging import facility_regions, land_generation, land_load, latest_load, stage_load
from gridcarbon.sources import tables as T
from gridcarbon.sources.csv import read_csv_strict
from gridcarbon.sources.schemas import FACILITIES, FACILITY_LOAD, GENERATION
from gridcarbon.sources.store import TableStore
from gridcarbon.streaming import jobs as S

HEADER = "facility_id,facility_name,region,owner_name,updated_at\n"


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return os.path.dirname(path)


@pytest.mark.parametrize("body", [
    HEADER + "F1,Name,PJM,Owner,2026-01-01 00:00:00.000000,EXTRA\n",            # wrong column count
    HEADER + "F1,Name,PJM,Owner,not a time\n",                                      # unparsable timestamp
    "F1,Name,PJM,Owner,2026-01-01 00:00:00.000000\n",                               # no header line
])
def test_malformed_csv_fails_and_leaves_table_alone(spark, scratch, body):
    folder = _write(os.path.join(scratch, "extract", "part.csv"), body)
    store = TableStore(spark, os.path.join(scratch, "state"))
    store.commit("facilities", spark.createDataFrame([("F0", "n", "PJM", "o", None)], FACILITIES))
    with pytest.raises(Exception):
        parsed = read_csv_strict(spark, folder, FACILITIES)
        store.commit("facilities", upsert_newer(store.read("facilities", FACILITIES), parsed))
    assert [r.facility_id for r in store.read("facilities").collect()] == ["F0"]


def test_csv_keeps_nulls_empty_strings_and_spaces(spark, scratch):
    rows = [("F1", "", " PJM ", None, None), (" F2", "Zoë  ", "pjm", "O", None)]
    df = spark.createDataFrame(rows, FACILITIES)
    from gridcarbon.sources.csv import export_csv
    path = os.path.join(scratch, "out")
    export_csv(df, path)
    back = sorted(map(tuple, read_csv_strict(spark, path, FACILITIES).collect()))
    assert back == sorted(rows)


def test_incremental_rerun_changes_nothing(spark, sf0001, scratch):
    store = TableStore(spark, os.path.join(scratch, "grid"))
    raw = T.generation(spark, sf0001)
    factors = T.emission_factors(spark, sf0001)
    R.refresh_grid_incremental(store, land_generation(raw.where(F.col("ingested_at") < "2026-02-01")), factors)
    first = sorted(map(tuple, R.refresh_grid_incremental(store, land_generation(raw), factors).collect()), key=str)
    second = sorted(map(tuple, R.refresh_grid_incremental(store, land_generation(raw), factors).collect()), key=str)
    assert first == second


def test_replay_over_days_equals_full_build_of_the_same_arrivals(spark, sf0001, scratch):
    store = TableStore(spark, os.path.join(scratch, "replay"))
    landed = land_generation(T.generation(spark, sf0001))
    factors = T.emission_factors(spark, sf0001)
    got = R.replay_by_arrival_day(store, landed, factors, "2026-02-10", "2026-02-16")
    visible = landed.where(F.col("ingested_at") < "2026-02-17")
    expected = grid_hourly_from_landed(visible, factors)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    # A restart after the last day finds every day committed and changes nothing.
    again = R.replay_by_arrival_day(TableStore(spark, store.root), landed, factors, "2026-02-10", "2026-02-16")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, got.collect()), key=str)


def _split_feed(src: str, dest: str, stem: str, cut_points: list[str]) -> list[str]:
    """Write one table's rows as files split by arrival time (NULL arrival
    goes to the last file); return the file paths in arrival order."""
    import datetime as dt

    table = pq.read_table(src)
    cuts = [dt.datetime.fromisoformat(c) for c in cut_points]
    part_of = [len(cuts) if t is None else sum(t >= c for c in cuts)
               for t in table["ingested_at"].to_pylist()]
    paths = []
    for i in range(len(cuts) + 1):
        mask = [p == i for p in part_of]
        path = os.path.join(dest, f"{stem}-{i}.parquet")
        pq.write_table(table.filter(mask), path)
        paths.append(path)
    return paths


def test_stream_restarts_from_checkpoint_and_applies_late_corrections(spark, sf0001, scratch):
    feed = os.path.join(scratch, "landing")
    staging = os.path.join(scratch, "incoming")
    os.makedirs(feed)
    os.makedirs(staging)
    for t in ("emission_factors", "facilities"):
        pq.write_table(pq.read_table(os.path.join(sf0001, f"{t}.parquet")), os.path.join(feed, f"{t}.parquet"))
    gen = _split_feed(os.path.join(sf0001, "generation.parquet"), staging, "generation", ["2026-02-01", "2026-03-01"])
    load = _split_feed(os.path.join(sf0001, "facility_load.parquet"), staging, "facility_load",
                       ["2026-02-01", "2026-03-01"])
    state = os.path.join(scratch, "daily-state")
    for p in gen[:2] + load[:2]:
        pq.write_table(pq.read_table(p), os.path.join(feed, os.path.basename(p)))
    S.stream_facility_daily(spark, feed, state_dir=state, max_files_per_trigger=1)
    # More files land, including corrections of old hours; the job restarts.
    for p in gen[2:] + load[2:]:
        pq.write_table(pq.read_table(p), os.path.join(feed, os.path.basename(p)))
    got = S.stream_facility_daily(spark, feed, state_dir=state, max_files_per_trigger=1)

    all_gen = spark.read.schema(GENERATION).parquet(*gen)
    all_load = spark.read.schema(FACILITY_LOAD).parquet(*load)
    grid = grid_hourly_from_landed(land_generation(all_gen), T.emission_factors(spark, feed))
    expected = facility_daily(facility_hourly(latest_load(stage_load(land_load(all_load))),
                                              facility_regions(T.facilities(spark, feed)), grid))
    from compare import diff_rows
    problems = diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    assert not problems, problems


def test_plans_stay_in_the_jvm_and_push_filters(spark, sf001):
    for df in (jobs._facility_daily(spark, sf001), jobs._windows(spark, sf001),
               jobs.facility_hourly_as_of(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in plan
    known = jobs.grid_hourly_as_known_at(spark, sf001)
    assert "PushedFilters: [IsNotNull(ingested_at), LessThanOrEqual(ingested_at" in \
        known._jdf.queryExecution().executedPlan().toString()


def test_refresh_all_outputs_restarts_and_full_refresh_agrees(spark, sf0001, scratch):
    state = os.path.join(scratch, "refresh")
    first = {(r.table_name, r.check_name): r.row_count
             for r in jobs.refresh_all_outputs(spark, sf0001, state_dir=state).collect()}
    # A second run on the same state folder lands nothing new and gives the same tables.
    again = {(r.table_name, r.check_name): r.row_count
             for r in jobs.refresh_all_outputs(spark, sf0001, state_dir=state).collect()}
    assert first == again
    store = TableStore(spark, state)
    incremental = sorted(map(tuple, store.read_dated("grid_hourly").collect()), key=str)
    jobs.refresh_all_outputs(spark, sf0001, state_dir=state, full_refresh=True)
    full = sorted(map(tuple, TableStore(spark, state).read_dated("grid_hourly").collect()), key=str)
    assert incremental == full
    assert first[("raw_generation", None)] == T.generation(spark, sf0001).select("reading_id").distinct().count()


def test_top_one_steps_reduce_before_the_shuffle(spark, sf001):
    """A hot key (an id resent many times, a key with many revisions) must be
    cut to one row per map task before it is shuffled."""
    plan = jobs.latest_generation_revisions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 4 and "Partial" in plan


def test_failing_checks_block_the_marts_when_asked(spark, sf0001, scratch):
    out = jobs.refresh_all_outputs(spark, sf0001, state_dir=os.path.join(scratch, "gated"),
                                   block_on_failure=True).collect()
    published = {r.table_name for r in out if r.check_name is None}
    failures = sum(r.row_count for r in out if r.check_name is not None)
    assert failures > 0
    assert "grid_hourly" in published and "facility_daily" not in published and "cleaner_windows" not in published


def test_streamed_windows_over_several_batches_equal_the_batch_build(spark, sf0001, scratch):
    from gridcarbon.plans.cleaner import cleaner_windows

    feed = os.path.join(scratch, "landing")
    os.makedirs(feed)
    pq.write_table(pq.read_table(os.path.join(sf0001, "emission_factors.parquet")),
                   os.path.join(feed, "emission_factors.parquet"))
    files = _split_feed(os.path.join(sf0001, "generation.parquet"), feed, "generation",
                        ["2026-02-01", "2026-03-01"])
    got = S.stream_cleaner_windows(spark, feed, max_files_per_trigger=1)
    grid = grid_hourly_from_landed(land_generation(spark.read.schema(GENERATION).parquet(*files)),
                                   T.emission_factors(spark, feed))
    from compare import diff_rows
    problems = diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in cleaner_windows(grid).collect()])
    assert not problems, problems
