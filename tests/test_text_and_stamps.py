"""Line breaks in CSV text, and histories whose first stamp is missing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from gridcarbon.operators.history import history_from_snapshots, scd2_apply
from gridcarbon.sources.csv import export_csv, read_csv_strict
from gridcarbon.sources.schemas import FACILITIES


def test_line_breaks_survive_the_csv_round_trip(spark, scratch):
    rows = [("F1", "two\nlines", "R", "a\r\nb", None), ("F2", '"quoted", \\n', "R", "", None), ("F3", None, "R", " x ", None)]
    path = os.path.join(scratch, "csv")
    export_csv(spark.createDataFrame(rows, FACILITIES), path)
    assert sorted(map(tuple, read_csv_strict(spark, path, FACILITIES).collect())) == rows


def test_rebuilt_history_equals_run_by_run_with_missing_and_rising_stamps(spark):
    def day(d):
        return None if d is None else dt.datetime(2026, 1, d)

    runs = [dt.datetime(2026, 2, d) for d in (1, 2, 3, 4)]
    # Stamps of one facility per run; "-" means it is missing from the run.
    stamps = {"A": [None, 5, 6, 6], "B": [3, 5, 5, 4], "C": [None, None, 7, None], "D": [2, "-", 9, 10],
              "E": [None, "-", None, 8], "F": [5, None, 6, 6]}
    rows = [(runs[i], key, "n", "R", f"o{i}", day(s)) for key, per_run in stamps.items() for i, s in enumerate(per_run) if s != "-"]
    snapshots = spark.createDataFrame(rows, "snapshot_at timestamp_ntz, facility_id string, facility_name string, region string, owner_name string, updated_at timestamp_ntz")
    folded = None
    for run in runs:
        snap = snapshots.where(F.col("snapshot_at") == F.lit(run).cast("timestamp_ntz")).drop("snapshot_at")
        folded = scd2_apply(folded, snap, F.lit(run).cast("timestamp_ntz"), invalidate_deleted=True)
    rebuilt = history_from_snapshots(snapshots)
    columns = ["facility_id", "owner_name", "valid_from", "valid_to"]

    def versions(df):
        return sorted(map(str, df.select(*columns).collect()))

    assert versions(rebuilt) == versions(folded)
