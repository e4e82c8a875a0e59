"""Streaming maintenance of the landed feeds and the facts built on them.

Each job reads its feed with Structured Streaming and applies every
micro-batch with ``foreachBatch``:

1. land the batch: append the copies of reading ids that arrived earlier
   than any stored copy, in whatever order their files come;
2. find the keys that these ids touched before and touch now, recompute only
   those keys from everything stored so far, and replace them in the
   maintained table, which is stored by date.

Late corrections therefore reach old hours (no event-time watermark
discards them). Every table write carries the micro-batch id, so a batch
replayed after a restart finds its writes and skips them; together with
the query checkpoint this makes each batch count exactly once.

The jobs run with ``trigger(availableNow=True)``: they process what has
landed and stop, which is how a scheduled job or a test drives them. A
long-running deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcarbon.functions.columns import utc_date
from gridcarbon.operators.revisions import restrict_to_keys
from gridcarbon.plans.cleaner import cleaner_windows
from gridcarbon.plans.facility import facility_daily, facility_hourly
from gridcarbon.plans.grid import hourly_grid, region_daily_fuels
from gridcarbon.plans.maintain import grid_of, latest_load_of, replace_touched, touched_keys, update_facility_days
from gridcarbon.plans.staging import (
    GENERATION_TIE_BREAK,
    LOAD_TIE_BREAK,
    facility_regions,
    latest_generation,
    latest_load,
    stage_generation,
    stage_load,
)
from gridcarbon.sources import tables as T
from gridcarbon.sources.schemas import FACILITY_LOAD, GENERATION
from gridcarbon.sources.readings import ReadingLog, dates_of
from gridcarbon.sources.store import TableStore

GRID_KEY = ["region", "hour_utc"]
LOAD_KEY = ["facility_id", "hour_utc"]
FRESHNESS_MAX_AGE_HOURS = 48


# Where the two feeds lie in the landing folder: loose files, or folders of
# part files.
GENERATION_FILES = "generation*.parquet"
LOAD_FILES = "facility_load*.parquet"


def read_feed(spark: SparkSession, folder: str, pattern: str, schema,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one feed's files in ``folder`` with a fixed schema.

    Files that match ``pattern``, and all files in folders that match it, are
    picked up as they land; the checkpoint remembers which were processed.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(folder, pattern))


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Apply ``handler`` to every available micro-batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _log(store: TableStore, table: str) -> ReadingLog:
    schema, tie_break = {"raw_generation": (GENERATION, GENERATION_TIE_BREAK), "raw_facility_load": (FACILITY_LOAD, LOAD_TIE_BREAK)}[table]
    return ReadingLog(store.spark, os.path.join(store.root, table), schema, tie_break)


def _latest_generation_for(store: TableStore, touched: DataFrame, key) -> DataFrame:
    """Latest readings of the ``touched`` keys, from the readings of their dates."""
    log = _log(store, "raw_generation")
    if log.holds_one_batch():  # a first batch touches whatever is stored
        return latest_generation(stage_generation(log.landed()))
    staged = stage_generation(log.landed(dates_of(touched, key[-1]))).withColumn("date_utc", utc_date("hour_utc"))
    return latest_generation(restrict_to_keys(staged, touched, key).drop("date_utc"))


def _update_grid(store: TableStore, factors: DataFrame, copies: DataFrame, tag: str) -> DataFrame:
    """Recompute the grid hours touched by ``copies`` and replace them."""
    touched = touched_keys(stage_generation(copies), GRID_KEY)
    if not store.has_note("grid_hourly", tag):
        rows = hourly_grid(_latest_generation_for(store, touched, GRID_KEY), factors, with_key=False)
        replace_touched(store, "grid_hourly", rows, touched, GRID_KEY, "hour_utc", tag)
    return touched


def _update_latest_load(store: TableStore, copies: DataFrame, tag: str) -> DataFrame:
    touched = touched_keys(stage_load(copies), LOAD_KEY)
    if not store.has_note("latest_load", tag):
        log = _log(store, "raw_facility_load")
        if log.holds_one_batch():
            readings = stage_load(log.landed())
        else:
            readings = restrict_to_keys(stage_load(log.landed(dates_of(touched))), touched, LOAD_KEY)
        replace_touched(store, "latest_load", latest_load(readings), touched, LOAD_KEY, "hour_utc", tag)
    return touched


def _new_store(spark: SparkSession, label: str, state_dir: str | None) -> TableStore:
    return TableStore(spark, state_dir) if state_dir else TableStore.fresh(spark, label)


# ---------------------------------------------------------------- jobs

def stream_ingest_generation(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the generation stream into the raw table, dropping repeated ids."""
    store = _new_store(spark, "stream-ingest", state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _log(store, "raw_generation").land(batch, str(batch_id))

    run_until_caught_up(read_feed(spark, data_dir, GENERATION_FILES, GENERATION, max_files_per_trigger), handle,
                        os.path.join(store.root, "_checkpoint"), f"ingest_{os.path.basename(store.root)}")
    return _log(store, "raw_generation").landed()


def stream_grid_hourly(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the grid fact current from the generation stream."""
    store = _new_store(spark, "stream-grid", state_dir)
    factors = T.emission_factors(spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch {batch_id}"
        copies = _log(store, "raw_generation").land(batch, str(batch_id))
        _update_grid(store, factors, copies, tag)

    run_until_caught_up(read_feed(spark, data_dir, GENERATION_FILES, GENERATION, max_files_per_trigger), handle,
                        os.path.join(store.root, "_checkpoint"), f"grid_{os.path.basename(store.root)}")
    return grid_of(store, factors)


def stream_latest_load(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the latest meter reading per facility and hour current."""
    store = _new_store(spark, "stream-load", state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch {batch_id}"
        copies = _log(store, "raw_facility_load").land(batch, str(batch_id))
        _update_latest_load(store, copies, tag)

    run_until_caught_up(read_feed(spark, data_dir, LOAD_FILES, FACILITY_LOAD, max_files_per_trigger), handle,
                        os.path.join(store.root, "_checkpoint"), f"load_{os.path.basename(store.root)}")
    return latest_load_of(store)


def _unified_feeds(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """Both feeds in one stream (kind, reading_id, entity, hour_utc,
    fuel_type, value, ingested_at), so that one writer keeps the tables."""
    gen = read_feed(spark, data_dir, GENERATION_FILES, GENERATION, max_files_per_trigger).select(
        F.lit("generation").alias("kind"), "reading_id", F.col("region").alias("entity"), "hour_utc",
        "fuel_type", F.col("generation_mwh").alias("value"), "ingested_at")
    load = read_feed(spark, data_dir, LOAD_FILES, FACILITY_LOAD, max_files_per_trigger).select(
        F.lit("load").alias("kind"), "reading_id", F.col("facility_id").alias("entity"), "hour_utc",
        F.lit(None).cast("string").alias("fuel_type"), F.col("load_kwh").alias("value"), "ingested_at")
    return gen.unionByName(load)


def stream_facility_daily(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep daily facility emissions current from the meter and generation feeds.

    A micro-batch recomputes exactly the facility-days it can change: those
    with new meter readings, and those whose facility's region has a grid
    hour touched by new generation readings on that day.
    """
    store = _new_store(spark, "stream-daily", state_dir)
    factors = T.emission_factors(spark, data_dir)
    dim = facility_regions(T.facilities(spark, data_dir))

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch {batch_id}"
        gen = batch.where(F.col("kind") == "generation").select(
            "reading_id", F.col("entity").alias("region"), "hour_utc", "fuel_type",
            F.col("value").alias("generation_mwh"), "ingested_at")
        load = batch.where(F.col("kind") == "load").select(
            "reading_id", F.col("entity").alias("facility_id"), "hour_utc",
            F.col("value").alias("load_kwh"), "ingested_at")
        new_gen = _log(store, "raw_generation").land(gen, str(batch_id))
        new_load = _log(store, "raw_facility_load").land(load, str(batch_id))
        touched_hours = _update_grid(store, factors, new_gen, tag)
        touched_load = _update_latest_load(store, new_load, tag)
        if not store.has_note("facility_daily", tag):
            update_facility_days(store, dim, factors, touched_load, touched_hours, tag)

    run_until_caught_up(_unified_feeds(spark, data_dir, max_files_per_trigger), handle,
                        os.path.join(store.root, "_checkpoint"), f"daily_{os.path.basename(store.root)}")
    empty = facility_daily(facility_hourly(latest_load_of(store), dim, grid_of(store, factors))).limit(0)
    stored = store.read_dated("facility_daily", empty.schema)
    return empty if stored is None else stored


def stream_freshness_alerts(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                            max_age_hours: int = FRESHNESS_MAX_AGE_HOURS,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Newest arrival per region and staleness against the stream's own
    newest arrival (never the wall clock)."""
    store = _new_store(spark, "stream-freshness", state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch {batch_id}"
        if store.has_note("region_newest", tag):
            return
        fresh = stage_generation(batch).groupBy("region").agg(F.max("ingested_at").alias("newest_ingested_at"))
        stored = store.read("region_newest")
        merged = fresh if stored is None else stored.unionByName(fresh)
        merged = merged.groupBy("region").agg(F.max("newest_ingested_at").alias("newest_ingested_at"))
        store.commit("region_newest", merged, note=tag)

    run_until_caught_up(read_feed(spark, data_dir, GENERATION_FILES, GENERATION, max_files_per_trigger), handle,
                        os.path.join(store.root, "_checkpoint"), f"fresh_{os.path.basename(store.root)}")
    newest = store.read("region_newest")
    if newest is None:
        newest = spark.createDataFrame([], "region string, newest_ingested_at timestamp_ntz")
    # One scalar: the newest arrival of the whole stream so far.
    stream_newest = newest.agg(F.max("newest_ingested_at")).first()[0]
    limit = F.lit(stream_newest).cast("timestamp_ntz") - F.make_dt_interval(
        F.lit(0), F.lit(max_age_hours), F.lit(0), F.lit(0))
    return (
        newest.where(F.col("region").isNotNull() & F.col("newest_ingested_at").isNotNull())
        .select("region", "newest_ingested_at", (F.col("newest_ingested_at") < limit).alias("stale"))
    )


def stream_cleaner_windows(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                           max_files_per_trigger: int | None = None, hours: int = 3) -> DataFrame:
    """Keep the cleanest-window table current from the generation stream.

    Each micro-batch updates the grid hours it touches, then recomputes the
    windows of exactly the region-days those hours fall on; a touched day
    that no longer has a complete window loses its row.
    """
    store = _new_store(spark, "stream-windows", state_dir)
    factors = T.emission_factors(spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch {batch_id}"
        copies = _log(store, "raw_generation").land(batch, str(batch_id))
        touched = _update_grid(store, factors, copies, tag)
        if store.has_note("cleaner_windows", tag):
            return
        days = touched.select("region", utc_date("hour_utc").alias("date_utc")).distinct()
        dated = grid_of(store, factors, dates_of(touched)).withColumn("date_utc", utc_date("hour_utc"))
        affected = restrict_to_keys(dated, days, ["region", "date_utc"]).drop("date_utc")
        replace_touched(store, "cleaner_windows", cleaner_windows(affected, hours=hours), days,
                        ["region", "date_utc"], "date_utc", tag)

    run_until_caught_up(read_feed(spark, data_dir, GENERATION_FILES, GENERATION, max_files_per_trigger), handle,
                        os.path.join(store.root, "_checkpoint"), f"windows_{os.path.basename(store.root)}")
    empty = cleaner_windows(grid_of(store, factors), hours=hours).limit(0)
    stored = store.read_dated("cleaner_windows", empty.schema)
    return empty if stored is None else stored


def stream_region_daily_fuel_mix(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each region's daily fuel mix current from the generation stream.

    One changed reading changes every fuel's share of its region's day, so a
    micro-batch recomputes the region-days that it touches as a whole; a fuel
    that no reading supports any more loses its row.
    """
    store = _new_store(spark, "stream-fuel-mix", state_dir)
    factors = T.emission_factors(spark, data_dir)
    key = ["region", "date_utc"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch {batch_id}"
        copies = _log(store, "raw_generation").land(batch, str(batch_id))
        if store.has_note("region_daily_fuels", tag):
            return
        days = touched_keys(stage_generation(copies).withColumn("date_utc", utc_date("hour_utc")), key)
        rows = region_daily_fuels(_latest_generation_for(store, days, key), factors)
        replace_touched(store, "region_daily_fuels", rows, days, key, "date_utc", tag)

    run_until_caught_up(read_feed(spark, data_dir, GENERATION_FILES, GENERATION, max_files_per_trigger), handle,
                        os.path.join(store.root, "_checkpoint"), f"fuels_{os.path.basename(store.root)}")
    empty = region_daily_fuels(latest_generation(stage_generation(spark.createDataFrame([], GENERATION))), factors)
    stored = store.read_dated("region_daily_fuels", empty.schema)
    return empty if stored is None else stored
