"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads the landed tables from ``data_dir`` (``<name>.parquet``),
composes the package's operators into one Catalyst plan and returns a
DataFrame. Jobs that publish a table write it to the session's shared
folder and return the table read back. Parameters default to the values
the reports are built around and can be overridden by keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcarbon.functions.columns import floats_close, ntz, surrogate_key, utc_date
from gridcarbon.operators import quality as Q
from gridcarbon.operators.history import history_from_snapshots, upsert_newer, versions_in_force
from gridcarbon.operators.lookup import as_of_join
from gridcarbon.plans import checks as C
from gridcarbon.plans import maintain as M
from gridcarbon.plans import published as D
from gridcarbon.plans import refresh as R
from gridcarbon.plans import reports as P
from gridcarbon.plans.cleaner import avoided_emissions, cleaner_windows
from gridcarbon.plans.facility import (
    FACILITY_HOURLY_DESCRIPTIONS,
    facility_daily,
    facility_hourly,
    attribute_facility_hours,
    emissions_by_fuel,
    owner_daily,
)
from gridcarbon.plans.grid import (
    GRID_COLUMNS,
    GRID_DESCRIPTIONS,
    arrived_by,
    attach_factors,
    changed_hours,
    grid_hourly_dated,
    grid_hourly_from_landed,
    grid_intensity,
    grid_totals,
    hourly_grid,
    region_daily,
    region_daily_fuels,
    region_daily_share,
)
from gridcarbon.plans.restate import restated_emissions
from gridcarbon.plans.staging import (
    facility_regions,
    land_generation,
    land_load,
    latest_generation,
    latest_load,
    stage_facilities,
    stage_generation,
    stage_load,
)
from gridcarbon.sources import tables as T
from gridcarbon.sources.catalog import publish, read_descriptions
from gridcarbon.sources.csv import export_csv, read_csv_strict
from gridcarbon.sources.schemas import EMISSION_FACTORS, FACILITIES, FACILITY_LOAD, GENERATION
from gridcarbon.sources.store import TableStore, describe, new_run_dir, write_once

# Default parameters of the published reports.
FIRST_BUILD_CUTOFF = "2026-02-15 00:00:00"
AS_KNOWN_AT = "2026-02-01 00:00:00"
FAULTY_FROM, FAULTY_UNTIL = "2026-02-10 00:00:00", "2026-02-17 00:00:00"
FRESHNESS_AS_OF = "2026-04-01 00:00:00"
FRESHNESS_MAX_AGE_HOURS = 48
STATE_INSTANT = "2026-02-20 00:00:00"
CALENDAR_START, CALENDAR_END = "2026-01-01", "2026-03-31"
BACKFILL_FIRST, BACKFILL_LAST = "2026-01-10", "2026-01-20"
REPLAY_FIRST, REPLAY_LAST = "2026-01-01", "2026-05-31"
HOT_REGION, LOOKUP_DATE = "VELMAR", "2026-01-01"
HOT_FACILITY = "F0000000"
TIMELINE_FACILITY = "F0000002"
PREVIEW_ROWS = 20
EXPECTED_FUELS = 6

GRID_VALUE_COLUMNS = [c for c in GRID_COLUMNS if c != "grid_hour_id"]


# ---------------------------------------------------------------- building blocks

def _landed_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_generation(T.generation(spark, data_dir))


def _staged_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_generation(_landed_generation(spark, data_dir))


def _staged_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_load(land_load(T.facility_load(spark, data_dir)))


def _grid(spark: SparkSession, data_dir: str, with_key: bool = True) -> DataFrame:
    return grid_hourly_from_landed(
        _landed_generation(spark, data_dir), T.emission_factors(spark, data_dir), with_key
    )


def _facility_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return facility_hourly(
        latest_load(_staged_load(spark, data_dir)),
        facility_regions(T.facilities(spark, data_dir)),
        _grid(spark, data_dir),
    )


def _facility_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return facility_daily(_facility_hourly(spark, data_dir))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rebuilt in one pass from the archive of every run's snapshot."""
    return history_from_snapshots(R.stage_snapshots(T.facility_snapshots(spark, data_dir)))


def _windows(spark: SparkSession, data_dir: str, hours: int = 3) -> DataFrame:
    return cleaner_windows(_grid(spark, data_dir), hours=hours)


# ---------------------------------------------------------------- landing

def ingest_generation_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the generation feed idempotently into a new raw table."""
    store = TableStore.fresh(spark, "raw-generation")
    return R.ingest_generation(store, T.generation(spark, data_dir)).select(*GENERATION.names)


def ingest_facility_load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the meter feed idempotently into a new raw table."""
    store = TableStore.fresh(spark, "raw-facility-load")
    return R.ingest_load(store, T.facility_load(spark, data_dir)).select(*FACILITY_LOAD.names)


def upsert_facility_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the facility upsert batches in order to the facility table."""
    store = TableStore.fresh(spark, "facilities")
    return R.apply_upsert_batches(store, T.facilities(spark, data_dir), T.facility_feed(spark, data_dir))


def snapshot_facility_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 facility history maintained run by run: one stored version per run."""
    store = TableStore.fresh(spark, "facility-history")
    return R.snapshot_history(store, T.facility_snapshots(spark, data_dir))


def current_facility_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open version of every facility in the history, written as a table."""
    return write_once(spark, R.current_dimension(_history(spark, data_dir)), "dim-facilities")


def land_facility_csv(spark: SparkSession, data_dir: str, batch_id: int = 1) -> DataFrame:
    """Write one feed batch as a CSV extract, then land it by key."""
    extract = new_run_dir(spark, "facility-extract")
    feed = T.facility_feed(spark, data_dir).where(F.col("batch_id") == batch_id).drop("batch_id")
    export_csv(feed, extract)
    parsed = read_csv_strict(spark, extract, FACILITIES)
    # Materialise the parsed file first: a malformed line fails here, before
    # the facility table is touched.
    staged = write_once(spark, parsed, "facility-extract-parsed")
    store = TableStore.fresh(spark, "facilities")
    store.commit("facilities", T.facilities(spark, data_dir))
    return store.commit("facilities", upsert_newer(store.read("facilities", FACILITIES), staged))


def load_emission_factors_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the factor lookup through CSV and replace the lookup table."""
    path = new_run_dir(spark, "emission-factors-csv")
    export_csv(T.emission_factors(spark, data_dir), path)
    store = TableStore.fresh(spark, "lookup")
    return store.commit("emission_factors", read_csv_strict(spark, path, EMISSION_FACTORS))


def export_facility_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily facility mart as CSV and return the rows read back."""
    daily = _facility_daily(spark, data_dir)
    path = new_run_dir(spark, "facility-daily-csv")
    export_csv(daily, path)
    return read_csv_strict(spark, path, daily.schema)


# ---------------------------------------------------------------- revisions

def latest_generation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest revision per region, hour and fuel after normalising spelling."""
    return latest_generation(_staged_generation(spark, data_dir))


def latest_load_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest meter reading per facility and hour, in MWh."""
    return latest_load(_staged_load(spark, data_dir))


def changed_grid_hours(spark: SparkSession, data_dir: str, mark: str = FIRST_BUILD_CUTOFF) -> DataFrame:
    """Region-hours with an arrival at or after ``mark``, and their newest arrival."""
    return changed_hours(_staged_generation(spark, data_dir), mark)


# ---------------------------------------------------------------- marts

def build_grid_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly grid fact, written with column descriptions."""
    return write_once(spark, describe(_grid(spark, data_dir), GRID_DESCRIPTIONS), "grid-hourly")


def build_facility_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility hourly fact, written with column descriptions."""
    hourly = describe(_facility_hourly(spark, data_dir), FACILITY_HOURLY_DESCRIPTIONS)
    return write_once(spark, hourly, "facility-hourly")


def build_facility_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily facility mart, written as a table."""
    return write_once(spark, _facility_daily(spark, data_dir), "facility-daily")


def build_cleaner_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanest complete three-hour window per region and day, written as a table."""
    return write_once(spark, _windows(spark, data_dir), "cleaner-windows")


def cleaner_windows_four_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanest complete four-hour window per region and day for a 4 MWh job."""
    return _windows(spark, data_dir, hours=4)


def region_daily_carbon_free_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily carbon-free share per region; NULL on days with an incomplete hour."""
    return region_daily_share(_grid(spark, data_dir, with_key=False))


def region_daily_fuel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each fuel contributed to a region's day, in energy, share and CO2."""
    return region_daily_fuels(latest_generation(_staged_generation(spark, data_dir)), T.emission_factors(spark, data_dir))


def facility_emissions_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily facility emissions traced back to the fuels behind them."""
    factors = T.emission_factors(spark, data_dir)
    latest = write_once(spark, latest_generation(_staged_generation(spark, data_dir)), "latest-generation")
    grid = write_once(spark, grid_intensity(grid_totals(attach_factors(latest, factors)), with_key=False), "grid")
    # Nothing here reads the surrogate keys, which take most of the space.
    hourly = write_once(spark, facility_hourly(
        latest_load(_staged_load(spark, data_dir)), facility_regions(T.facilities(spark, data_dir)), grid).drop("facility_hour_id"),
        "facility-hourly")
    return emissions_by_fuel(hourly, facility_daily(hourly), latest, grid, factors)


def check_history_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing or repeated keys among the versions of the facility history."""
    return C.history_key_problems(_history(spark, data_dir))


def region_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily regional totals and generation-weighted intensity, written as a table."""
    return write_once(spark, region_daily(_grid(spark, data_dir)), "region-daily")


def grid_hourly_as_known_at(spark: SparkSession, data_dir: str, instant: str = AS_KNOWN_AT) -> DataFrame:
    """Grid fact from only the readings that had arrived by ``instant``."""
    gen = land_generation(arrived_by(T.generation(spark, data_dir), instant))
    return grid_hourly_from_landed(gen, T.emission_factors(spark, data_dir), with_key=False)


def grid_hourly_dated_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid fact with the factor version in force at each hour."""
    return grid_hourly_dated(_landed_generation(spark, data_dir), T.factor_versions(spark, data_dir))


def facility_hourly_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility hours attributed to the owner and region in force at each hour."""
    return attribute_facility_hours(
        latest_load(_staged_load(spark, data_dir)), _history(spark, data_dir), _grid(spark, data_dir)
    )


def owner_daily_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily emissions per owner and region, guarded on complete grid matches."""
    return owner_daily(facility_hourly_as_of(spark, data_dir))


def region_change_attribution_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter hours whose current region differs from the region in force then."""
    history = _history(spark, data_dir)
    load = latest_load(_staged_load(spark, data_dir)).where(
        F.col("facility_id").isNotNull() & F.col("hour_utc").isNotNull()
    )
    current = R.current_dimension(history).select(
        F.col("facility_id").alias("c_facility_id"), F.col("region").alias("current_region")
    )
    with_current = load.join(current, on=F.col("facility_id") == F.col("c_facility_id"), how="left")
    attributed = as_of_join(with_current, history, ["facility_id"], "hour_utc", take=["region"])
    return attributed.where(~F.col("current_region").eqNullSafe(F.col("region"))).select(
        "facility_id", "hour_utc", "current_region", F.col("region").alias("as_of_region")
    )


def facility_window_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility-days with their region's best window and intensity gap to 18:00."""
    daily = _facility_daily(spark, data_dir)
    windows = _windows(spark, data_dir).select(
        F.col("region").alias("w_region"), F.col("date_utc").alias("w_date_utc"),
        "best_start_hour_utc",
        (F.col("baseline_co2_kg_per_mwh") - F.col("best_co2_kg_per_mwh")).alias("gap_kg_per_mwh"),
    )
    joined = daily.join(
        windows,
        on=(F.col("region") == F.col("w_region")) & (F.col("date_utc") == F.col("w_date_utc")),
        how="inner",
    )
    return joined.select("facility_id", "region", "date_utc", "load_mwh", "best_start_hour_utc",
                         "gap_kg_per_mwh")


def late_correction_impact(spark: SparkSession, data_dir: str, cutoff: str = FIRST_BUILD_CUTOFF) -> DataFrame:
    """Grid hours whose generation or CO2 changed through arrivals after ``cutoff``."""
    factors = T.emission_factors(spark, data_dir)
    landed = _landed_once(spark, data_dir)
    before = grid_hourly_from_landed(arrived_by(landed, cutoff), factors, with_key=False)
    after = grid_hourly_from_landed(landed, factors, with_key=False)
    b = before.select(F.col("region").alias("b_region"), F.col("hour_utc").alias("b_hour_utc"),
                      F.col("generation_mwh").alias("generation_before"),
                      F.col("estimated_co2_kg").alias("co2_before"))
    joined = after.join(
        b, on=F.col("region").eqNullSafe(F.col("b_region")) & F.col("hour_utc").eqNullSafe(F.col("b_hour_utc")),
        how="inner",
    )
    changed = ~floats_close("generation_before", "generation_mwh") | ~floats_close("co2_before", "estimated_co2_kg")
    return joined.where(changed).select(
        "region", "hour_utc", "generation_before",
        F.col("generation_mwh").alias("generation_after"), "co2_before",
        F.col("estimated_co2_kg").alias("co2_after"),
    )


def revision_profile_by_region_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, distinct keys, superseded and late readings per region and day."""
    staged = _staged_generation(spark, data_dir)
    late = (F.col("ingested_at") - F.col("hour_utc")) > F.expr("INTERVAL 24 HOURS")
    # Distinct (hour, fuel) pairs per region-day, NULL members included: a
    # pre-aggregation to one row per key, then a count per region-day.
    keys = staged.groupBy("region", utc_date("hour_utc").alias("date_utc"), "hour_utc", "fuel_type").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(late, F.lit(False))).alias("late")
    )
    out = keys.groupBy("region", "date_utc").agg(
        F.sum("n").cast("long").alias("readings"),
        F.count(F.lit(1)).alias("keys"),
        F.sum("late").cast("long").alias("late_readings"),
    )
    return out.select("region", "date_utc", "readings", "keys",
                      (F.col("readings") - F.col("keys")).alias("superseded"), "late_readings")


# ---------------------------------------------------------------- published tables

def publish_facility_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility dimension, hourly fact and daily mart published from one stored
    history; returns the daily mart with names and owners."""
    history = write_once(spark, _history(spark, data_dir), "facility-history")
    grid = write_once(spark, _grid(spark, data_dir, with_key=False), "grid-hourly")
    facilities, _, daily = D.publish_facility_tables(
        R.current_dimension(history), latest_load(_staged_load(spark, data_dir)), grid)
    return D.with_facility_names(daily, facilities)


def describe_published_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five output tables published with descriptions, which are then read
    back from the catalog: one row per table and column."""
    grid = publish(_grid(spark, data_dir), "published_grid_hourly", D.GRID_HOURLY)
    D.publish_dimension(R.current_dimension(_history(spark, data_dir)))
    hourly = publish(facility_hourly(latest_load(_staged_load(spark, data_dir)), facility_regions(T.facilities(spark, data_dir)), grid),
                     "published_facility_hourly", D.FACILITY_HOURLY)
    publish(facility_daily(hourly), "published_facility_daily", D.FACILITY_DAILY)
    publish(cleaner_windows(grid), "published_cleaner_windows", D.CLEANER_WINDOWS)
    return read_descriptions(spark, {
        "published_grid_hourly": "build_grid_hourly", "published_facilities": "current_facility_dimension",
        "published_facility_hourly": "build_facility_hourly", "published_facility_daily": "build_facility_daily",
        "published_cleaner_windows": "build_cleaner_windows"})


def restate_facility_emissions(spark: SparkSession, data_dir: str, cutoff: str = FIRST_BUILD_CUTOFF) -> DataFrame:
    """Daily facility CO2 as published at ``cutoff``, and after late meter
    readings, late grid corrections and new emission factors."""
    return restated_emissions(
        _staged_load(spark, data_dir), facility_regions(T.facilities(spark, data_dir)), _staged_generation(spark, data_dir),
        T.emission_factors(spark, data_dir), T.factor_versions(spark, data_dir), cutoff)


def withdraw_faulty_delivery(spark: SparkSession, data_dir: str, first: str = FAULTY_FROM, until: str = FAULTY_UNTIL) -> DataFrame:
    """Take back what both feeds delivered in [first, until), repair the stored
    tables, and return the published facility days that change."""
    store = TableStore.fresh(spark, "facility-tables")
    feeds = T.generation(spark, data_dir), T.facility_load(spark, data_dir)
    lookups = facility_regions(T.facilities(spark, data_dir)), T.emission_factors(spark, data_dir)
    M.build_facility_tables(store, *feeds, *lookups)
    before = store.read_dated("facility_daily")
    M.withdraw_deliveries(store, *lookups, first, until)
    return M.changed_facility_days(before, store.read_dated("facility_daily"))


def window_avoided_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """CO2 avoided by moving a 3 MWh job to the cleanest window, by each
    region's marginal instead of average emissions."""
    return avoided_emissions(write_once(spark, _grid(spark, data_dir), "grid"))


# ---------------------------------------------------------------- stateful refreshes

def _landed_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed generation feed, written once, so that several runs can read it.

    Landing commutes with an arrival cutoff: the earliest copy of an id
    that arrived by a cutoff is its earliest copy overall whenever that one
    arrived by the cutoff too. So a job that needs the feed as known at
    several cutoffs lands it once and filters the landed rows.
    """
    return write_once(spark, _landed_generation(spark, data_dir), "landed-generation")


def refresh_grid_hourly_incremental(spark: SparkSession, data_dir: str,
                                    cutoff: str = FIRST_BUILD_CUTOFF) -> DataFrame:
    """First build from arrivals up to ``cutoff``, then one incremental run."""
    return _refreshed_grid(spark, _landed_once(spark, data_dir), T.emission_factors(spark, data_dir), cutoff)


def _refreshed_grid(spark: SparkSession, landed: DataFrame, factors: DataFrame, cutoff: str) -> DataFrame:
    store = TableStore.fresh(spark, "grid-hourly")
    R.refresh_grid_incremental(store, arrived_by(landed, cutoff), factors)
    return R.refresh_grid_incremental(store, landed, factors)


def backfill_grid_dates(spark: SparkSession, data_dir: str, first_date: str = BACKFILL_FIRST,
                        last_date: str = BACKFILL_LAST, cutoff: str = FIRST_BUILD_CUTOFF) -> DataFrame:
    """Grid fact with a date range rebuilt whole from all revisions, others kept."""
    store = TableStore.fresh(spark, "grid-hourly")
    landed = _landed_once(spark, data_dir)
    factors = T.emission_factors(spark, data_dir)
    R.refresh_grid_incremental(store, arrived_by(landed, cutoff), factors)
    return R.backfill_dates(store, landed, factors, first_date, last_date).select(*GRID_VALUE_COLUMNS)


def replay_incremental_by_arrival_day(spark: SparkSession, data_dir: str, first_day: str = REPLAY_FIRST,
                                      last_day: str = REPLAY_LAST) -> DataFrame:
    """Incremental refresh run once per arrival day; the final target."""
    store = TableStore.fresh(spark, "grid-replay")
    out = R.replay_by_arrival_day(store, land_generation(T.generation(spark, data_dir)),
                                  T.emission_factors(spark, data_dir), first_day, last_day)
    return out.select(*GRID_VALUE_COLUMNS)


def compare_incremental_to_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where the incremental grid fact and a full rebuild differ."""
    landed, factors = _landed_once(spark, data_dir), T.emission_factors(spark, data_dir)
    actual = _refreshed_grid(spark, landed, factors, FIRST_BUILD_CUTOFF)
    expected = grid_hourly_from_landed(landed, factors, with_key=False)
    floats = ["generation_mwh", "estimated_co2_kg", "carbon_free_generation_mwh",
              "production_co2_kg_per_mwh", "carbon_free_share"]
    return Q.table_diff(actual, expected, ["region", "hour_utc"], floats, ["fuel_count", "ingested_at"])


# ---------------------------------------------------------------- checks

def check_staged_generation_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL cells of staged generation, one row per reading and column."""
    return Q.not_null_cells(_staged_generation(spark, data_dir), "reading_id",
                            ["region", "hour_utc", "fuel_type", "generation_mwh", "ingested_at"])


def check_duplicate_reading_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading ids delivered more than once, per landed feed."""
    gen = Q.repeated_values(T.generation(spark, data_dir).select("reading_id"), ["reading_id"])
    load = Q.repeated_values(T.facility_load(spark, data_dir).select("reading_id"), ["reading_id"])
    return (
        gen.select(F.lit("generation").alias("table_name"), "reading_id", "occurrences")
        .unionByName(load.select(F.lit("facility_load").alias("table_name"), "reading_id", "occurrences"))
    )


def check_negative_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with negative generation or load (NULL passes)."""
    gen = Q.negative_values(_landed_generation(spark, data_dir), "generation_mwh").select(
        F.lit("generation").alias("table_name"), "reading_id", F.col("generation_mwh").alias("value"))
    load = Q.negative_values(_staged_load(spark, data_dir), "load_mwh").select(
        F.lit("facility_load").alias("table_name"), "reading_id", F.col("load_mwh").alias("value"))
    return gen.unionByName(load)


def check_latest_keys_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys in latest generation, latest load and the grid fact."""
    parts = [
        ("latest_generation", latest_generation_revisions(spark, data_dir), ["region", "hour_utc", "fuel_type"]),
        ("latest_load", latest_load_revisions(spark, data_dir), ["facility_id", "hour_utc"]),
        ("grid_hourly", _grid(spark, data_dir), ["region", "hour_utc"]),
    ]
    out = None
    for name, df, keys in parts:
        rep = Q.repeated_values(df.select(*keys), keys, include_null=True).select(
            F.lit(name).alias("relation"), "occurrences")
        out = rep if out is None else out.unionByName(rep)
    return out


def check_unknown_fuels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged readings whose fuel has no emission factor row."""
    return C.unknown_fuels(_staged_generation(spark, data_dir), T.emission_factors(spark, data_dir))


def check_orphan_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter readings whose facility id names no facility."""
    load = land_load(T.facility_load(spark, data_dir))
    return Q.orphans(load, "facility_id", T.facilities(spark, data_dir), "facility_id").select(
        "reading_id", "facility_id")


def check_facility_regions_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities whose region reports no generation."""
    return C.accepted_regions(stage_facilities(T.facilities(spark, data_dir)), _staged_generation(spark, data_dir))


def check_carbon_free_share_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid hours with a carbon-free share outside [0, 1]."""
    return Q.outside_range(_grid(spark, data_dir), "carbon_free_share", 0.0, 1.0).select(
        "region", "hour_utc", "carbon_free_share")


def check_factor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL fields, repeated fuel names and negative factors in the lookup."""
    return C.factor_table_problems(T.emission_factors(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str, as_of: str = FRESHNESS_AS_OF,
                   max_age_hours: int = FRESHNESS_MAX_AGE_HOURS) -> DataFrame:
    """Newest arrival per region as of ``as_of`` and whether it is stale."""
    return Q.freshness(_staged_generation(spark, data_dir), "region", "ingested_at", ntz(as_of),
                       max_age_hours * 3600)


def check_facility_days_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility-days without 24 observed hours all matched to the grid."""
    return C.facility_days_incomplete(_facility_daily(spark, data_dir))


def check_generation_mix(spark: SparkSession, data_dir: str, fuels: int = EXPECTED_FUELS) -> DataFrame:
    """Grid hours without ``fuels`` fuels or with non-positive generation."""
    return C.generation_mix_incomplete(_grid(spark, data_dir), fuels)


def check_grid_days_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-days of the grid fact without exactly 24 distinct hours."""
    return C.grid_days_incomplete(_grid(spark, data_dir))


def check_daily_reconciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility-days whose CO2 differs from the sum of their hours."""
    hourly = write_once(spark, _facility_hourly(spark, data_dir), "facility-hourly")
    return C.daily_not_reconciled(facility_daily(hourly), hourly)


def check_grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility hours without a region or a grid intensity."""
    return C.grid_coverage_gaps(_facility_hourly(spark, data_dir))


def check_one_current_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities whose number of open history versions is not one."""
    return C.open_versions_not_one(_history(spark, data_dir))


def check_history_no_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of versions of one facility with overlapping validity."""
    return C.overlapping_versions(_history(spark, data_dir))


def check_region_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-days that are incomplete, non-positive or do not reconcile."""
    return C.region_daily_violations(region_daily(_grid(spark, data_dir)))


def missing_region_days(spark: SparkSession, data_dir: str, start: str = CALENDAR_START,
                        end: str = CALENDAR_END) -> DataFrame:
    """Region-days in the calendar with no grid hour at all."""
    return Q.calendar_gaps(_grid(spark, data_dir), "region", "hour_utc", start, end)


def missing_facility_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole hours without a reading inside each facility's reading span.

    The span runs between the facility's first and last whole-hour reading;
    the spine is generated per facility with ``sequence`` and anti-joined
    with the readings present.
    """
    load = latest_load(_staged_load(spark, data_dir)).where(
        F.col("facility_id").isNotNull() & F.col("hour_utc").isNotNull()
    ).select("facility_id", "hour_utc")
    ts = F.col("hour_utc")
    whole_hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    on_hour = whole_hour == ts
    spans = load.where(on_hour).groupBy("facility_id").agg(
        F.min("hour_utc").alias("first_hour"), F.max("hour_utc").alias("last_hour"))
    spine = spans.select(
        "facility_id",
        F.explode(F.sequence("first_hour", "last_hour", F.expr("INTERVAL 1 HOUR"))).alias("hour_utc"),
    )
    return spine.join(load.distinct(), on=["facility_id", "hour_utc"], how="left_anti")


def run_quality_suite(spark: SparkSession, data_dir: str, fuels: int = EXPECTED_FUELS) -> DataFrame:
    """Failure count of every check in the default suite.

    Inputs that many checks share (landed feeds, grid, history, facility
    hours) are written once to the shared folder, so each check is one
    scan and one aggregate of a stored table rather than a recomputation.
    Surrogate keys take most of the space of both facts, so they are computed
    when a check reads them; columns that no check reads are not stored.
    """
    raw_gen = write_once(spark, _landed_generation(spark, data_dir), "raw-generation")
    raw_load = write_once(spark, land_load(T.facility_load(spark, data_dir)), "raw-facility-load")
    staged_gen = stage_generation(raw_gen)
    staged_load = stage_load(raw_load)
    latest_gen = write_once(spark, latest_generation(staged_gen).drop("reading_id"), "latest-generation")
    latest = write_once(spark, latest_load(staged_load).drop("reading_id", "ingested_at"), "latest-load")
    grid = write_once(spark, hourly_grid(latest_gen, T.emission_factors(spark, data_dir), with_key=False), "grid")
    history = write_once(spark, _history(spark, data_dir), "facility-history")
    hourly = write_once(spark, facility_hourly(latest, facility_regions(T.facilities(spark, data_dir)), grid).drop("facility_hour_id"),
                        "facility-hourly")
    tables = {
        "raw_generation": raw_gen,
        "raw_load": raw_load,
        "facilities": T.facilities(spark, data_dir),
        "factors": T.emission_factors(spark, data_dir),
        "staged_generation": staged_gen,
        "staged_load": staged_load,
        "staged_facilities": stage_facilities(T.facilities(spark, data_dir)),
        "latest_generation": latest_gen,
        "latest_load": latest,
        "grid": grid.withColumn("grid_hour_id", surrogate_key("region", "hour_utc")),
        "history": history,
        "dimension": R.current_dimension(history),
        "facility_hourly": hourly.withColumn("facility_hour_id", surrogate_key("facility_id", "hour_utc")),
        "facility_daily": write_once(spark, facility_daily(hourly), "facility-daily"),
        "cleaner_windows": write_once(spark, cleaner_windows(grid), "cleaner-windows"),
    }
    return C.quality_suite(tables, fuels)


# ---------------------------------------------------------------- reports

def emissions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily facility emissions with names, rounded, by date and name."""
    return P.emissions_report(_facility_daily(spark, data_dir), T.facilities(spark, data_dir))


def facility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily facility MWh, CO2 and intensity, rounded, by date and facility."""
    return P.facility_report(_facility_daily(spark, data_dir))


def window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best window start and difference to 18:00 per region and day, rounded."""
    return P.window_report(_windows(spark, data_dir))


def facility_owner_timeline(spark: SparkSession, data_dir: str, facility_id: str = TIMELINE_FACILITY) -> DataFrame:
    """Versions of one facility's owner and region in validity order."""
    return P.version_timeline(_history(spark, data_dir), "facility_id", facility_id)


def facility_state_as_of(spark: SparkSession, data_dir: str, instant: str = STATE_INSTANT) -> DataFrame:
    """Each facility's version in force at ``instant``."""
    return versions_in_force(_history(spark, data_dir), instant).select(
        "facility_id", "facility_name", "region", "owner_name", "updated_at", "valid_from")


def preview_grid_hours(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """First ``n`` grid fact rows in region and hour order."""
    return P.preview(_grid(spark, data_dir), ["region", "hour_utc"], n,
                     ["region", "hour_utc", "generation_mwh", "production_co2_kg_per_mwh",
                      "carbon_free_share", "fuel_count"])


def grid_hour_lookup(spark: SparkSession, data_dir: str, region: str = HOT_REGION,
                     date: str = LOOKUP_DATE) -> DataFrame:
    """Grid fact rows of one region for one UTC day."""
    grid = _grid(spark, data_dir, with_key=False)
    day = F.lit(date).cast("date")
    return grid.where((F.col("region") == F.lit(region)) & (utc_date("hour_utc") == day))


def facility_hour_lookup(spark: SparkSession, data_dir: str, facility_id: str = HOT_FACILITY,
                         date: str = LOOKUP_DATE) -> DataFrame:
    """Facility hourly fact rows of one facility for one UTC day."""
    hourly = _facility_hourly(spark, data_dir).drop("facility_hour_id")
    return hourly.where((F.col("facility_id") == F.lit(facility_id))
                        & (utc_date("hour_utc") == F.lit(date).cast("date")))


def row_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the raw tables and the main outputs."""
    raw_gen = _landed_once(spark, data_dir)
    raw_load = write_once(spark, land_load(T.facility_load(spark, data_dir)), "landed-load")
    # Surrogate keys take most of the space of both facts, and no count needs them.
    grid = write_once(spark, grid_hourly_from_landed(raw_gen, T.emission_factors(spark, data_dir), with_key=False), "grid")
    hourly = write_once(spark, facility_hourly(
        latest_load(stage_load(raw_load)), facility_regions(T.facilities(spark, data_dir)), grid).drop("facility_hour_id"),
        "facility-hourly")
    return P.row_counts([
        ("raw_generation", raw_gen),
        ("raw_facility_load", raw_load),
        ("facilities", T.facilities(spark, data_dir)),
        ("grid_hourly", grid),
        ("facility_hourly", hourly),
        ("facility_daily", facility_daily(hourly)),
        ("cleaner_windows", cleaner_windows(grid)),
    ])


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, exact distinct reading ids and newest arrival of both feeds."""
    return P.table_profile(T.generation(spark, data_dir), "generation").unionByName(
        P.table_profile(T.facility_load(spark, data_dir), "facility_load"))


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``table_profile`` with HyperLogLog++ distinct counts (1% error)."""
    return P.table_profile(T.generation(spark, data_dir), "generation", approximate=True).unionByName(
        P.table_profile(T.facility_load(spark, data_dir), "facility_load", approximate=True))


def approx_keys_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and distinct (hour, fuel) keys per region, counted exactly.

    Keys are counted first and regions second, so a region with very many
    readings is spread over its keys.
    """
    keys = _staged_generation(spark, data_dir).groupBy("region", "hour_utc", "fuel_type").agg(F.count(F.lit(1)).alias("n"))
    return keys.groupBy("region").agg(F.sum("n").alias("readings"), F.count(F.lit(1)).alias("approx_keys"))


# ---------------------------------------------------------------- whole refresh

def refresh_all_outputs(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                        block_on_failure: bool = False, full_refresh: bool = False) -> DataFrame:
    """Refresh everything into one state folder and report what was published.

    Lands both feeds, folds the facility snapshots into history, updates the
    grid fact incrementally, rebuilds the other marts in full and runs the
    check suite. Every step commits a new table version, so a stopped run
    restarted on the same ``state_dir`` resumes: landing is idempotent,
    history skips runs already applied and the grid step reuses its mark.
    With ``block_on_failure`` the marts are not published when a check on
    their inputs fails. ``full_refresh`` rebuilds the grid fact from all
    readings instead of incrementally (picking up backdated arrivals and
    factor changes) but keeps the history, which cannot be rebuilt. Returns (table_name, row_count) per published table
    and the failure count of each check.
    """
    store = TableStore(spark, state_dir) if state_dir else TableStore.fresh(spark, "refresh")
    factors = T.emission_factors(spark, data_dir)
    raw_gen = R.ingest_generation(store, T.generation(spark, data_dir))
    raw_load = R.ingest_load(store, T.facility_load(spark, data_dir))
    history = R.snapshot_history(store, T.facility_snapshots(spark, data_dir))
    if full_refresh:
        store.commit_dated("grid_hourly", describe(grid_hourly_from_landed(raw_gen, factors), GRID_DESCRIPTIONS),
                           "hour_utc", note="full refresh", high_water_of="ingested_at", replace_all=True)
        grid = store.read_dated("grid_hourly")
    else:
        grid = R.refresh_grid_incremental(store, raw_gen, factors)
    staged_load = stage_load(raw_load)
    latest = write_once(spark, latest_load(staged_load), "latest-load")
    dimension = write_once(spark, R.current_dimension(history), "dimension")
    # Written under another name first: checks read it, and it is published
    # only after they have run.
    hourly = store.commit("facility_hourly_candidate", facility_hourly(
        latest, dimension.select("facility_id", "region"), grid))
    tables = {
        "raw_generation": raw_gen,
        "raw_load": raw_load,
        "facilities": T.facilities(spark, data_dir),
        "factors": factors,
        "staged_generation": stage_generation(raw_gen),
        "staged_load": staged_load,
        "staged_facilities": stage_facilities(T.facilities(spark, data_dir)),
        "latest_generation": write_once(spark, latest_generation(stage_generation(raw_gen)), "latest-generation"),
        "latest_load": latest,
        "grid": grid,
        "history": history,
        "dimension": dimension,
        "facility_hourly": hourly,
        "facility_daily": store.commit("facility_daily_candidate", facility_daily(hourly)),
        "cleaner_windows": store.commit("cleaner_windows_candidate", cleaner_windows(grid)),
    }
    results = store.commit("check_results", C.quality_suite(tables))
    blocked = block_on_failure and results.where(F.col("failures") > 0).limit(1).count() > 0
    published = [("raw_generation", raw_gen), ("raw_facility_load", raw_load),
                 ("facility_history", history), ("grid_hourly", grid)]
    if not blocked:
        published += [
            ("facility_hourly", store.commit("facility_hourly", describe(hourly, FACILITY_HOURLY_DESCRIPTIONS))),
            ("dim_facilities", store.commit("dim_facilities", tables["dimension"])),
            ("facility_daily", store.commit("facility_daily", tables["facility_daily"])),
            ("cleaner_windows", store.commit("cleaner_windows", tables["cleaner_windows"])),
        ]
    counts = P.row_counts(published).select("table_name", "row_count",
                                            F.lit(None).cast("string").alias("check_name"))
    checks = results.select(F.col("table_name"), F.col("failures").alias("row_count"), "check_name")
    return counts.unionByName(checks)
