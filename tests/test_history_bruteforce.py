"""History, upserts and point-in-time views against plain Python folds."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from gridcarbon import jobs

NBSP_SPACE = " \u00a0"


def _rows(path: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    try:
        return con.execute(sql.replace("{t}", f"read_parquet('{path}')")).fetchall()
    finally:
        con.close()


def _clean(s):
    return None if s is None else s.strip(NBSP_SPACE)


def _region(s):
    return None if s is None else s.strip(NBSP_SPACE).upper()


def fold_history(snapshot_rows):
    """Apply snapshot runs in order to a dict of version lists."""
    runs = sorted({r[0] for r in snapshot_rows if r[0] is not None})
    hist: dict[str, list[dict]] = {}
    for t in runs:
        snap = {}
        for (_, fid, name, region, owner, upd) in (r for r in snapshot_rows if r[0] == t):
            snap.setdefault(fid, (_clean(name), _region(region), _clean(owner), upd))
        for fid, versions in hist.items():
            if versions and versions[-1]["valid_to"] is None and fid not in snap:
                versions[-1]["valid_to"] = max(t, versions[-1]["valid_from"] or t)
        for fid, (name, region, owner, upd) in snap.items():
            versions = hist.setdefault(fid, [])
            row = {"facility_name": name, "region": region, "owner_name": owner, "updated_at": upd}
            if versions and versions[-1]["valid_to"] is None:
                cur = versions[-1]
                if upd is not None and cur["valid_from"] is not None and upd > cur["valid_from"]:
                    cur["valid_to"] = upd
                    versions.append({**row, "valid_from": upd, "valid_to": None})
            else:
                ends = [v["valid_to"] for v in versions if v["valid_to"] is not None]
                candidates = [x for x in (upd, max(ends) if ends else None) if x is not None]
                start = max(candidates) if candidates else None
                if versions and versions[-1]["valid_from"] is not None and versions[-1]["valid_from"] == start:
                    versions.pop()
                versions.append({**row, "valid_from": start, "valid_to": None})
    out = set()
    for fid, versions in hist.items():
        for v in versions:
            out.add((fid, v["facility_name"], v["region"], v["owner_name"], v["updated_at"],
                     v["valid_from"], v["valid_to"]))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_history_equals_python_fold(spark, data_root, folder):
    path = f"{data_root}/{folder}/facility_snapshots.parquet"
    rows = _rows(path, "SELECT snapshot_at, facility_id, facility_name, region, owner_name, updated_at FROM {t}")
    expected = fold_history(rows)
    got = jobs.snapshot_facility_history(spark, f"{data_root}/{folder}")
    actual = {(r.facility_id, r.facility_name, r.region, r.owner_name, r.updated_at, r.valid_from, r.valid_to)
              for r in got.collect()}
    assert actual == expected
    ids = [r.scd_id for r in got.select("scd_id").collect()]
    assert None not in ids and len(ids) == len(set(ids))


STAMPS = "snapshot_at timestamp_ntz, facility_id string, facility_name string, region string, owner_name string, updated_at timestamp_ntz"


def _versions(history):
    return {(r.facility_id, r.facility_name, r.region, r.owner_name, r.updated_at, r.valid_from, r.valid_to) for r in history.collect()}


def test_stamps_later_than_their_snapshot(spark):
    """A version that starts after the run that misses it lasts no time; what
    returns at the same instant takes its place, what returns later follows it."""
    from gridcarbon.operators.history import history_from_snapshots
    from gridcarbon.plans.refresh import snapshot_history
    from gridcarbon.sources.store import TableStore

    day = {n: dt.datetime(2026, 1, n) for n in range(1, 20)}
    seen = {  # run: stamp, by facility; all are first seen with a stamp of day 9
        "equal": {1: 9, 3: 9}, "older": {1: 9, 3: 2}, "newer": {1: 9, 3: 11}, "gone": {1: 9}, "stays": {n: 9 for n in range(1, 6)},
        "twice": {1: 9, 3: 4, 5: 5}, "later run": {1: 2, 2: 9, 4: 3},
    }
    rows = [(day[run], fid, f"{fid} {run}", "R", "o", day[stamp]) for fid, runs in seen.items() for run, stamp in runs.items()]
    rows += [(day[n], "none", f"none {n}", "R", None, None) for n in (2, 4)]
    snapshots = spark.createDataFrame(rows, STAMPS)
    stored = snapshot_history(TableStore.fresh(spark, "history"), snapshots)
    got = _versions(stored)
    assert {(v[0], v[1][-1], v[5].day, v[6] and v[6].day) for v in got if v[0] != "none"} == {
        ("equal", "3", 9, 9), ("older", "3", 9, 9), ("newer", "1", 9, 9), ("newer", "3", 11, 11), ("gone", "1", 9, 9),
        ("stays", "1", 9, None), ("twice", "5", 9, None), ("later run", "1", 2, 9), ("later run", "4", 9, 9)}
    assert got == fold_history(rows) == _versions(history_from_snapshots(snapshots))
    assert stored.select("scd_id").distinct().count() == len(got)


def test_histories_of_random_runs(spark):
    import random

    from gridcarbon.operators.history import history_from_snapshots, scd2_apply
    from gridcarbon.plans.refresh import snapshot_history
    from gridcarbon.sources.store import TableStore

    rng = random.Random(6)
    rows = [(dt.datetime(2026, 1, run), f"F{i}", f"n{run}", "R", "o", rng.choice([None, *[dt.datetime(2026, 1, d) for d in range(1, 9)]]))
            for i in range(400) for run in range(1, 7) if rng.random() < 0.6]
    snapshots = spark.createDataFrame(rows, STAMPS)
    expected = fold_history(rows)
    assert _versions(history_from_snapshots(snapshots)) == expected
    assert _versions(snapshot_history(TableStore.fresh(spark, "history"), snapshots)) == expected
    history = None
    for run in range(1, 7):
        history = scd2_apply(history, snapshots.where(f"day(snapshot_at) = {run}").drop("snapshot_at"), f"2026-01-0{run} 00:00:00")
        history = spark.createDataFrame(history.collect(), history.schema)
    assert _versions(history) == expected


def test_history_derived_views(spark, odd, data_root):
    history = {(r.facility_id, r.valid_from): r for r in jobs.snapshot_facility_history(spark, odd).collect()}
    current = {r.facility_id for r in jobs.current_facility_dimension(spark, odd).collect()}
    assert current == {fid for (fid, _), r in history.items() if r.valid_to is None}
    t = dt.datetime(2026, 2, 20)
    state = {r.facility_id: r.valid_from for r in jobs.facility_state_as_of(spark, odd).collect()}
    expected = {fid: vf for (fid, vf), r in history.items()
                if vf is not None and vf <= t and (r.valid_to is None or t < r.valid_to)}
    assert state == expected
    assert jobs.check_history_no_overlap(spark, odd).count() == 0
    opens = {}
    for (fid, _), r in history.items():
        opens[fid] = opens.get(fid, 0) + (r.valid_to is None)
    flagged = {r.facility_id: r.open_versions for r in jobs.check_one_current_facility(spark, odd).collect()}
    assert flagged == {fid: n for fid, n in opens.items() if n != 1}


def fold_upserts(initial, feed):
    state = {r[0]: r for r in initial}
    for batch in sorted({r[0] for r in feed}):
        reduced = {}
        for r in (r[1:] for r in feed if r[0] == batch and r[1] is not None):
            reduced.setdefault(r[0], []).append(r)
        for fid, cands in reduced.items():
            def order(r):
                age = (dt.datetime.max - r[4]) if r[4] else dt.timedelta(0)
                return (r[4] is None, age,
                        *[(x is None, x or "") for x in (r[1], r[2], r[3])])
            row = sorted(cands, key=order)[0]
            old = state.get(fid)
            if old is None:
                state[fid] = row
            elif old[4] is not None and row[4] is not None and row[4] > old[4]:
                state[fid] = row
    return set(state.values())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_upserts_equal_python_fold(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    initial = _rows(f"{base}/facilities.parquet",
                    "SELECT facility_id, facility_name, region, owner_name, updated_at FROM {t}")
    feed = _rows(f"{base}/facility_feed.parquet",
                 "SELECT batch_id, facility_id, facility_name, region, owner_name, updated_at FROM {t}")
    got = {tuple(r) for r in jobs.upsert_facility_feed(spark, base).collect()}
    assert got == fold_upserts(initial, feed)


def test_land_csv_equals_first_batch_upsert(spark, odd, data_root):
    initial = _rows(f"{odd}/facilities.parquet",
                    "SELECT facility_id, facility_name, region, owner_name, updated_at FROM {t}")
    feed = _rows(f"{odd}/facility_feed.parquet",
                 "SELECT batch_id, facility_id, facility_name, region, owner_name, updated_at FROM {t} "
                 "WHERE batch_id = 1")
    got = {tuple(r) for r in jobs.land_facility_csv(spark, odd).collect()}
    assert got == fold_upserts(initial, feed)


def test_owner_timeline_is_ordered_versions(spark, sf001):
    rows = jobs.facility_owner_timeline(spark, sf001).collect()
    starts = [r.valid_from for r in rows]
    assert starts == sorted(starts)
    assert all(r.facility_id == "F0000002" for r in rows)


def test_approximate_profiles_within_bounds(spark, odd, sf001):
    for folder in (odd, sf001):
        exact = {r.table_name: r for r in jobs.table_profile(spark, folder).collect()}
        for r in jobs.approx_table_profile(spark, folder).collect():
            e = exact[r.table_name]
            assert r.row_count == e.row_count and r.newest_ingested_at == e.newest_ingested_at
            assert abs(r.approx_distinct_reading_ids - e.distinct_reading_ids) <= 0.05 * e.distinct_reading_ids
        from gridcarbon.sql_equivalents import APPROX_KEYS_EXACT_SQL
        from compare import duckdb_rows
        _, rows = duckdb_rows(APPROX_KEYS_EXACT_SQL, folder)
        truth = {r[0]: r for r in rows}
        got = {r.region: r for r in jobs.approx_keys_by_region(spark, folder).collect()}
        assert set(got) == set(truth)
        for region, (_, readings, keys) in truth.items():
            assert got[region].readings == readings
            if keys < 100:
                assert got[region].approx_keys == keys
            assert abs(got[region].approx_keys - keys) <= 0.05 * keys


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_one_pass_rebuild_equals_run_by_run_history(spark, data_root, folder):
    from gridcarbon.operators.history import history_from_snapshots
    from gridcarbon.plans.refresh import stage_snapshots
    from gridcarbon.sources import tables as T

    base = f"{data_root}/{folder}"
    rebuilt = history_from_snapshots(stage_snapshots(T.facility_snapshots(spark, base)))
    folded = jobs.snapshot_facility_history(spark, base)
    assert sorted(map(tuple, rebuilt.collect()), key=str) == sorted(map(tuple, folded.collect()), key=str)


def test_attribution_jobs_equal_python_recomputation(spark, odd):
    history = [r.asDict() for r in jobs.snapshot_facility_history(spark, odd).collect()]
    grid = {(r.region, r.hour_utc): r.production_co2_kg_per_mwh
            for r in jobs.build_grid_hourly(spark, odd).collect()}
    load = [r for r in jobs.latest_load_revisions(spark, odd).collect()]
    by_fid: dict = {}
    for v in history:
        by_fid.setdefault(v["facility_id"], []).append(v)

    def version_at(fid, t):
        for v in by_fid.get(fid, []):
            if t is not None and v["valid_from"] is not None and v["valid_from"] <= t and \
                    (v["valid_to"] is None or t < v["valid_to"]):
                return v
        return None

    expected = {}
    for r in load:
        v = version_at(r.facility_id, r.hour_utc)
        region = v["region"] if v else None
        owner = v["owner_name"] if v else None
        inten = grid.get((region, r.hour_utc)) if region is not None and r.hour_utc is not None else None
        co2 = r.load_mwh * inten if r.load_mwh is not None and inten is not None else None
        expected[(r.facility_id, r.hour_utc)] = (region, owner, r.load_mwh, inten, co2)
    got = {(r.facility_id, r.hour_utc): (r.region, r.owner_name, r.load_mwh, r.production_co2_kg_per_mwh,
                                         r.estimated_production_proxy_co2_kg)
           for r in jobs.facility_hourly_as_of(spark, odd).collect()}
    assert got == expected

    groups: dict = {}
    for (fid, t), (region, owner, mwh, inten, co2) in expected.items():
        key = (owner, region, t.date() if t else None)
        g = groups.setdefault(key, {"f": set(), "n": 0, "m": 0, "load": [], "co2": []})
        if fid is not None:
            g["f"].add(fid)
        g["n"] += 1
        g["m"] += inten is not None
        if mwh is not None:
            g["load"].append(mwh)
        if co2 is not None:
            g["co2"].append(co2)
    daily = {(r.owner_name, r.region, r.date_utc): r for r in jobs.owner_daily_emissions(spark, odd).collect()}
    assert set(daily) == set(groups)
    for key, g in groups.items():
        r = daily[key]
        assert (r.facilities, r.observed_hours) == (len(g["f"]), g["n"])
        if g["m"] == g["n"] and g["co2"]:
            assert r.estimated_co2_kg == pytest.approx(sum(g["co2"]), rel=1e-9)
        elif g["m"] != g["n"]:
            assert r.estimated_co2_kg is None

    current = {v["facility_id"]: v["region"] for v in history if v["valid_to"] is None}
    diff = {(r.facility_id, r.hour_utc): (r.current_region, r.as_of_region)
            for r in jobs.region_change_attribution_diff(spark, odd).collect()}
    want = {}
    for r in load:
        if r.facility_id is None or r.hour_utc is None:
            continue
        v = version_at(r.facility_id, r.hour_utc)
        now, then = current.get(r.facility_id), (v["region"] if v else None)
        if now != then:
            want[(r.facility_id, r.hour_utc)] = (now, then)
    assert diff == want
