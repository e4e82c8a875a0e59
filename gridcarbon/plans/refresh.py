"""Stateful maintenance: landing, upserts, history, incremental facts.

Each step reads the newest committed version of its tables from a
``TableStore``, computes the next state with DataFrame operators and
commits it as a new version. A step that dies before its commit leaves the
previous version in force, and a retried incremental step reuses the mark
it recorded before writing, so every step can be restarted.
"""

from __future__ import annotations

import datetime as _dt
import os
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcarbon.functions.columns import ntz, utc_date
from gridcarbon.operators.history import current_versions, scd2_step, upsert_newer
from gridcarbon.operators.revisions import (
    EMPTY_TARGET_MARK,
    drop_keys,
    high_water_mark,
    reject_missing_ids,
    reject_stale_batch,
    require_same_schema,
    restrict_to_keys,
    since_high_water,
    top_one_per_key,
)
from gridcarbon.plans.grid import (
    GRID_DESCRIPTIONS,
    GRID_KEY,
    attach_factors,
    grid_hourly_from_landed,
    grid_intensity,
    grid_totals,
)
from gridcarbon.plans.maintain import touched_keys
from gridcarbon.plans.staging import (
    GENERATION_TIE_BREAK,
    LOAD_TIE_BREAK,
    latest_generation,
    stage_facilities,
    stage_generation,
)
from gridcarbon.sources.readings import ReadingLog, dates_of, on_dates
from gridcarbon.sources.schemas import FACILITY_LOAD, GENERATION
from gridcarbon.sources.store import TableStore, describe


def ingest_batch(log: ReadingLog, batch: DataFrame) -> DataFrame:
    """Land one batch of a revision feed idempotently.

    A batch older than what is stored is refused; readings whose id is stored
    already are ignored, and only the others are written. Replaying a batch
    therefore adds nothing.
    """
    reject_missing_ids(batch)
    reject_stale_batch(log.rows(), batch)
    log.append_new(batch)
    return log.rows().drop("batch")


def ingest_generation(store: TableStore, batch: DataFrame) -> DataFrame:
    return ingest_batch(ReadingLog(store.spark, os.path.join(store.root, "raw_generation"), GENERATION, GENERATION_TIE_BREAK), batch)


def ingest_load(store: TableStore, batch: DataFrame) -> DataFrame:
    return ingest_batch(ReadingLog(store.spark, os.path.join(store.root, "raw_facility_load"), FACILITY_LOAD, LOAD_TIE_BREAK), batch)


def apply_upsert_batches(store: TableStore, initial: DataFrame, feed: DataFrame,
                         table: str = "facilities") -> DataFrame:
    """Apply feed batches in ascending ``batch_id``, committing after each.

    Only the list of batch ids (a handful of numbers) reaches the driver.
    """
    if store.committed_version(table) is None:
        store.commit(table, initial)
    batch_ids = [r["batch_id"] for r in feed.select("batch_id").distinct().orderBy("batch_id").collect()]
    for batch_id in batch_ids:
        current = store.read(table, initial.schema)
        batch = feed.where(F.col("batch_id") == batch_id).drop("batch_id")
        store.commit(table, upsert_newer(current, batch), note=f"batch {batch_id}")
    return store.read(table, initial.schema)


def stage_snapshot(rows: DataFrame) -> DataFrame:
    """One staged row per facility of one snapshot run."""
    return stage_facilities(rows.dropDuplicates(["facility_id"]))


def stage_snapshots(snapshots: DataFrame) -> DataFrame:
    """The archive of all runs, staged, one row per facility and run."""
    deduped = snapshots.dropDuplicates(["facility_id", "snapshot_at"])
    return stage_facilities(deduped, keep=("snapshot_at",))


def snapshot_history(store: TableStore, snapshots: DataFrame, table: str = "facility_history") -> DataFrame:
    """Fold every snapshot run, in ``snapshot_at`` order, into the history.

    Settled versions never change, so each run appends the versions it
    settles as one more part of ``<table>_closed`` and replaces only those
    that may still change, ``<table>_open``: the open ones, and those that
    closed at their own start and would be replaced on return. The closed
    part is written first and the open table, written second, marks the run
    done: a run restarted after a stop recomputes from the same inputs and
    skips the part it already wrote. Runs already applied are skipped.
    """
    closed_t, open_t = f"{table}_closed", f"{table}_open"
    runs = [r["snapshot_at"] for r in
            snapshots.select("snapshot_at").where(F.col("snapshot_at").isNotNull())
            .distinct().orderBy("snapshot_at").collect()]
    done = [e.mark for e in store.entries(open_t) if e.state == "committed"]
    last_done = max(done) if done else None
    for run_at in runs:
        stamp = run_at.isoformat(sep=" ")
        if last_done is not None and stamp <= last_done:
            continue
        snap = stage_snapshot(snapshots.where(F.col("snapshot_at") == ntz(stamp)).drop("snapshot_at"))
        unsettled = store.read(open_t)
        closed = (store.read_parts_except(closed_t, note=stamp, schema=unsettled.schema)
                  if unsettled is not None else None)
        newly_settled, still_open = scd2_step(closed, unsettled, snap, ntz(stamp))
        if not store.has_note(closed_t, stamp):
            store.commit_part(closed_t, newly_settled, note=stamp)
        store.commit(open_t, still_open, mark=stamp, note=stamp)
    return read_history(store, table)


def read_history(store: TableStore, table: str = "facility_history") -> DataFrame:
    """Every stored version: the settled parts and those that may still change."""
    unsettled = store.read(f"{table}_open")
    closed = store.read_parts_except(f"{table}_closed", note=None, schema=unsettled.schema)
    return closed.unionByName(unsettled)


def current_dimension(history: DataFrame) -> DataFrame:
    return current_versions(history)


def stored_mark(store: TableStore, table: str) -> str:
    """The stored table's newest arrival: read from the log when it was
    observed at write time, else computed from the table; 1900-01-01 when
    the table is empty."""
    observed = store.high_water(table)
    if observed is None:
        return high_water_mark(store.read_dated(table))
    return observed or EMPTY_TARGET_MARK


def refresh_grid_incremental(store: TableStore, landed: DataFrame, factors: DataFrame,
                             table: str = "grid_hourly",
                             note: str | None = None) -> DataFrame:
    """One incremental run of the grid fact, stored by UTC date.

    The mark is the stored table's newest arrival (1900-01-01 when empty).
    It was observed and logged when the table was last written, so it is
    fixed before this run writes anything and a restarted run reuses it.
    Every region-hour with an arrival at or after the mark is recomputed
    from all of its readings and replaces its stored row. Only the dates of
    those hours are read and written again, in the readings (if stored by
    date) and in the fact; other dates keep their files.
    """
    if store.committed_version(table) is None:
        first = describe(grid_hourly_from_landed(landed, factors), GRID_DESCRIPTIONS)
        store.commit_dated(table, first, "hour_utc", note=note or "first build", mark=EMPTY_TARGET_MARK,
                           high_water_of="ingested_at")
        return store.read_dated(table)
    schema = store.schema_of(table)
    mark = stored_mark(store, table)
    touched = touched_keys(since_high_water(stage_generation(landed), mark), GRID_KEY)
    # As many values as there are days in the table.
    dates = dates_of(touched)
    if not dates:
        store.record_unchanged(table, note=note or f"no arrivals since {mark}")
        return store.read_dated(table)
    on_touched_dates = stage_generation(on_dates(landed, dates))
    latest = latest_generation(restrict_to_keys(on_touched_dates, touched, list(GRID_KEY)))
    candidates = grid_intensity(grid_totals(attach_factors(latest, factors)))
    require_same_schema(store.spark.createDataFrame([], schema), candidates)
    # Each touched hour has a reading and so a candidate: dropping the touched
    # keys replaces them without computing the candidates a second time.
    kept = drop_keys(store.read_dated(table, schema, dates=dates), touched, list(GRID_KEY))
    merged = kept.unionByName(candidates)
    store.commit_dated(table, merged, "hour_utc", note=note, mark=mark, high_water_of="ingested_at",
                       drop_dates=dates)
    return store.read_dated(table)


def backfill_dates(store: TableStore, landed: DataFrame, factors: DataFrame,
                   first_date: str, last_date: str, table: str = "grid_hourly") -> DataFrame:
    """Replace the dates in [first_date, last_date] with a full rebuild.

    Only those dates are written; a stored date in the range that the
    rebuild no longer produces is dropped; other dates (and rows with no
    date) keep their stored files untouched. Rerunning gives the same table.
    """
    lo, hi = _dt.date.fromisoformat(first_date), _dt.date.fromisoformat(last_date)
    stored_in_range = [d for d in store.dated_paths(table)
                       if d is not None and lo <= _dt.date.fromisoformat(d) <= hi]
    in_range = utc_date("hour_utc").between(F.lit(first_date).cast("date"), F.lit(last_date).cast("date"))
    # A reading only affects its own hour's date, so the rebuild reads only
    # readings stamped inside the range; the filter reaches the scan.
    target_schema = store.read_dated(table).schema
    rebuilt = grid_hourly_from_landed(landed.where(in_range), factors).select(*target_schema.names)
    store.commit_dated(table, rebuilt, "hour_utc", note=f"backfill {first_date}..{last_date}",
                       drop_dates=stored_in_range)
    return store.read_dated(table)


def replay_by_arrival_day(store: TableStore, landed: DataFrame, factors: DataFrame,
                          first_day: str, last_day: str, table: str = "grid_hourly") -> DataFrame:
    """Run the incremental refresh once per arrival day, committing each run.

    Day D sees every reading that arrived before D + 1 day. Corrections reach
    back over weeks, so a run would write most dates of the target again to
    change a few hours of each. Here it appends the hours it recomputed, and
    the newest row of an hour is the one that counts. The staged feed is
    written once. A restarted replay resumes after the last committed day,
    with the mark logged by that day's write.
    """
    staged = stage_generation(landed)
    if store.committed_version("replay_input") is None:
        store.commit("replay_input", staged)
    source = store.read("replay_input", staged.schema)
    start = _dt.date.fromisoformat(first_day)
    end = _dt.date.fromisoformat(last_day)
    # Days with at least one arrival: one small aggregate, bounded by the
    # number of days in the replay.
    arrival_days = {
        r["d"] for r in source.select(F.to_date("ingested_at").alias("d"))
        .where(F.col("d").between(F.lit(start), F.lit(end))).distinct().collect()
    }
    done = {e.note for e in store.entries(table) if e.state == "committed"}
    day = start
    while day <= end:
        cutoff = (day + _dt.timedelta(days=1)).isoformat() + " 00:00:00"
        label = f"day {day.isoformat()}"
        if label in done:
            pass
        elif day not in arrival_days and store.committed_version(table) is not None:
            # Nothing arrived: the run would recompute exactly the hours at
            # the mark from unchanged rows, so the stored version stands.
            store.record_unchanged(table, note=label)
        else:
            visible = source.where(F.col("ingested_at") < ntz(cutoff))
            mark = None
            if store.committed_version(table) is not None:
                mark = store.high_water(table) or EMPTY_TARGET_MARK
                visible = restrict_to_keys(visible, touched_keys(since_high_water(visible, mark), GRID_KEY), GRID_KEY)
            rows = grid_intensity(grid_totals(attach_factors(latest_generation(visible), factors)))
            store.commit(table, rows.withColumn("run_day", F.lit(day)), mark=mark or EMPTY_TARGET_MARK, note=label,
                         high_water_of="ingested_at")
        day += _dt.timedelta(days=1)
    runs = store.spark.read.parquet(*dict.fromkeys(store.part_paths(table)))
    return top_one_per_key(runs, GRID_KEY, [F.col("run_day").desc()]).drop("run_day")
