"""Withdrawn deliveries and marginal emissions against plain recomputation."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridcarbon import jobs
from gridcarbon.operators.revisions import counts_without, ranked_copies
from gridcarbon.sources import tables as T

FROM, UNTIL = dt.datetime(2026, 2, 10), dt.datetime(2026, 2, 17)


def days(spark, folder):
    return {(r.facility_id, r.region, r.date_utc): (r.observed_hours, r.load_mwh, r.estimated_production_proxy_co2_kg)
            for r in jobs.build_facility_daily(spark, folder).collect()}


def differ(a, b):
    return a != b and (a is None or b is None or abs(a - b) > max(1e-12 * max(abs(a), abs(b)), 1e-9))


def test_withdrawn_week_equals_a_build_without_it(spark, odd, tmp_path):
    for name in ("generation", "facility_load", "facilities", "emission_factors"):
        table = pq.read_table(f"{odd}/{name}.parquet")
        if "ingested_at" in table.column_names:
            table = table.filter([t is None or not FROM <= t < UNTIL for t in table["ingested_at"].to_pylist()])
        pq.write_table(table, tmp_path / f"{name}.parquet")
    before, after = days(spark, odd), days(spark, str(tmp_path))
    nothing = (None,) * 3
    expected = {key for key in before.keys() | after.keys()
                if any(map(differ, before.get(key, nothing), after.get(key, nothing)))}
    got = {(r.facility_id, r.region, r.date_utc): r for r in jobs.withdraw_faulty_delivery(spark, odd).collect()}
    assert set(got) == expected and expected
    for key, r in got.items():
        assert (r.observed_hours_before, r.observed_hours_after) == (before.get(key, nothing)[0], after.get(key, nothing)[0])
        assert r.load_mwh_after == pytest.approx(after.get(key, nothing)[1]) and r.co2_kg_after == pytest.approx(after.get(key, nothing)[2])


def test_copy_that_counts_without_a_period(spark):
    arrivals = [None, dt.datetime(2026, 2, 1), FROM, dt.datetime(2026, 2, 12), UNTIL, dt.datetime(2026, 3, 1)]
    # Every choice of one to three copies of an id, made up for this test.
    groups = [[a, *rest] for a in arrivals for rest in ([], *[[b] for b in arrivals], *[[b, c] for b in arrivals for c in arrivals])]
    rows = [(f"id{i}", n, a) for i, group in enumerate(groups) for n, a in enumerate(group)]
    copies = ranked_copies(spark.createDataFrame(rows, "reading_id string, n int, ingested_at timestamp_ntz"), tie_break=["n"])
    got = {(r.reading_id, r.n) for r in copies.where(counts_without(str(FROM), str(UNTIL))).collect()}
    expected = set()
    for i, group in enumerate(groups):
        kept = [(a is None, a or FROM, n) for n, a in enumerate(group) if a is None or not FROM <= a < UNTIL]
        if kept:
            expected.add((f"id{i}", min(kept)[2]))
    assert got == expected


def test_avoided_emissions_follow_marginal_rates(spark, sf0001):
    grid = {(r.region, r.hour_utc): (r.generation_mwh, r.estimated_co2_kg) for r in jobs.build_grid_hourly(spark, sf0001).collect()
            if r.region and r.hour_utc and r.generation_mwh is not None and r.estimated_co2_kg is not None}
    changes = defaultdict(list)
    for (region, hour), (mwh, co2) in grid.items():
        if (region, hour - dt.timedelta(hours=1)) in grid:
            mwh_before, co2_before = grid[region, hour - dt.timedelta(hours=1)]
            changes[region, hour.hour].append((mwh - mwh_before, co2 - co2_before))
    rates = {key: np.polyfit(*zip(*pairs), 1)[0] for key, pairs in changes.items()
             if len(pairs) >= 10 and np.ptp([p[0] for p in pairs]) >= 1}

    def mean(region, first):
        window = [rates.get((region, first + i)) for i in range(3)]
        return None if None in window else sum(window) / 3

    windows = {(r.region, r.date_utc): r for r in jobs.build_cleaner_windows(spark, sf0001).collect() if r.region and r.date_utc}
    rows = jobs.window_avoided_emissions(spark, sf0001).collect()
    assert {(r.region, r.date_utc) for r in rows} == set(windows) and len(rows) == len(windows)
    for r in rows:
        best = mean(r.region, r.best_start_hour_utc.hour)
        baseline = None if windows[r.region, r.date_utc].baseline_co2_kg_per_mwh is None else mean(r.region, 18)
        assert r.best_marginal_co2_kg_per_mwh == (None if best is None else pytest.approx(best, rel=1e-6, abs=1e-6))
        expected = None if best is None or baseline is None else pytest.approx(3 * (baseline - best), rel=1e-6, abs=1e-5)
        assert r.avoided_co2_kg == expected
    assert any(r.avoided_co2_kg for r in rows)


def test_feeds_without_rows(spark, sf0001, tmp_path):
    for name in ("generation", "facility_load", "facilities", "emission_factors", "factor_versions", "facility_snapshots"):
        pq.write_table(pq.read_table(f"{sf0001}/{name}.parquet").slice(0, 0), tmp_path / f"{name}.parquet")
    assert T.generation(spark, str(tmp_path)).isEmpty()
    for job in (jobs.withdraw_faulty_delivery, jobs.window_avoided_emissions, jobs.restate_facility_emissions, jobs.publish_facility_marts):
        assert job(spark, str(tmp_path)).count() == 0
    assert jobs.describe_published_tables(spark, str(tmp_path)).count() == 39
