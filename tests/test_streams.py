"""Streams over folders of part files, in arrival order and against it."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from compare import diff_rows

from gridcarbon import jobs
from gridcarbon.streaming import jobs as streams

CUTS = [dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)]
TWINS = {
    "stream_ingest_generation": jobs.ingest_generation_feed,
    "stream_grid_hourly": lambda spark, folder: jobs.build_grid_hourly(spark, folder).drop("grid_hour_id"),
    "stream_latest_load": jobs.latest_load_revisions,
    "stream_facility_daily": jobs.build_facility_daily,
    "stream_cleaner_windows": jobs.build_cleaner_windows,
    "stream_region_daily_fuel_mix": jobs.region_daily_fuel_mix,
}


@pytest.fixture(scope="module", params=["in order", "reversed"])
def folder(request, sf0001, tmp_path_factory):
    """The tables with both feeds as folders of part files. Splitting by
    arrival puts an id's original and its resent copies in different files."""
    root = tmp_path_factory.mktemp("tables")
    for name in ("emission_factors", "facilities"):
        pq.write_table(pq.read_table(os.path.join(sf0001, f"{name}.parquet")), root / f"{name}.parquet")
    for name in ("generation", "facility_load"):
        table = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
        part = [len(CUTS) if t is None else sum(t >= c for c in CUTS) for t in table["ingested_at"].to_pylist()]
        (root / f"{name}.parquet").mkdir()
        order = range(len(CUTS) + 1)
        for turn, i in enumerate(order if request.param == "in order" else reversed(order)):
            path = root / f"{name}.parquet" / f"part-{turn}.parquet"
            pq.write_table(table.filter([p == i for p in part]), path)
            os.utime(path, (1_700_000_000 + turn, 1_700_000_000 + turn))
    return str(root)


@pytest.mark.parametrize("name", TWINS)
def test_stream_equals_batch(spark, folder, name):
    got = getattr(streams, name)(spark, folder, max_files_per_trigger=1)
    expected = TWINS[name](spark, folder)
    assert sorted(got.columns) == sorted(expected.columns)
    problems = diff_rows([tuple(r) for r in got.select(*expected.columns).collect()], [tuple(r) for r in expected.collect()])
    assert not problems, problems


def test_streams_without_files_are_empty(spark, sf0001, tmp_path):
    for name in ("emission_factors", "facilities"):
        pq.write_table(pq.read_table(os.path.join(sf0001, f"{name}.parquet")), tmp_path / f"{name}.parquet")
    (tmp_path / "generation.parquet").mkdir()
    (tmp_path / "facility_load.parquet").mkdir()
    for name in [*TWINS, "stream_freshness_alerts"]:
        assert getattr(streams, name)(spark, str(tmp_path)).count() == 0
