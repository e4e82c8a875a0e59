"""Business-rule checks and the default check suite.

Every check returns the violating rows. ``quality_suite`` counts the
failures of the whole default suite; row-level checks on one table are
folded into a single aggregation so each table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcarbon.functions.columns import utc_date
from gridcarbon.operators import quality as Q

DAILY_RECONCILE_TOLERANCE = 1e-6


def facility_days_incomplete(daily: DataFrame, hours: int = 24) -> DataFrame:
    """Daily rows without ``hours`` observed hours all matched to the grid."""
    return daily.where(
        (F.col("observed_hours") != hours) | (F.col("matched_grid_hours") != F.col("observed_hours"))
    )


def generation_mix_incomplete(grid: DataFrame, fuels: int = 6) -> DataFrame:
    """Grid rows without ``fuels`` fuels or with non-positive generation."""
    return grid.where((F.col("fuel_count") != fuels) | (F.col("generation_mwh") <= 0)).select(
        "region", "hour_utc", "fuel_count", "generation_mwh"
    )


def grid_days_incomplete(grid: DataFrame, hours: int = 24) -> DataFrame:
    """Region-days without exactly ``hours`` distinct hour stamps."""
    per_day = grid.groupBy("region", utc_date("hour_utc").alias("date_utc")).agg(
        F.count_distinct("hour_utc").alias("distinct_hours")
    )
    return per_day.where(F.col("distinct_hours") != hours)


def daily_not_reconciled(daily: DataFrame, hourly: DataFrame,
                         tol: float = DAILY_RECONCILE_TOLERANCE) -> DataFrame:
    """Daily rows whose CO2 differs from the sum of their hourly CO2 by > ``tol``."""
    sums = hourly.groupBy(
        F.col("facility_id").alias("h_facility_id"), utc_date("hour_utc").alias("h_date_utc")
    ).agg(F.sum("estimated_production_proxy_co2_kg").alias("h_co2"))
    joined = daily.join(
        sums,
        on=(F.col("facility_id") == F.col("h_facility_id")) & (F.col("date_utc") == F.col("h_date_utc")),
        how="inner",
    )
    return joined.where(
        F.abs(F.col("estimated_production_proxy_co2_kg") - F.col("h_co2")) > tol
    ).select(*daily.columns)


def grid_coverage_gaps(hourly: DataFrame) -> DataFrame:
    """Hourly rows without a region or a grid intensity."""
    return hourly.where(
        F.col("region").isNull() | F.col("production_co2_kg_per_mwh").isNull()
    ).select("facility_id", "hour_utc", "region", "production_co2_kg_per_mwh")


def open_versions_not_one(history: DataFrame, key: str = "facility_id",
                          allow_deleted: bool = False) -> DataFrame:
    """Keys whose number of open versions is not exactly one.

    A key that left the source has no open version; it is reported unless
    ``allow_deleted`` is set, in which case only keys with several open
    versions are.
    """
    counts = history.groupBy(key).agg(F.count_if(F.col("valid_to").isNull()).alias("open_versions"))
    if allow_deleted:
        return counts.where(F.col("open_versions") > 1)
    return counts.where(F.col("open_versions") != 1)


def overlapping_versions(history: DataFrame, key: str = "facility_id") -> DataFrame:
    """Pairs of versions of one key whose [valid_from, valid_to) intervals
    share an instant (NULL valid_to is open-ended; empty intervals share none).

    Versions are sorted per key; a version overlaps an earlier one only if it
    starts before the running maximum end of the versions before it, so a
    window finds the offending versions first. Only those are joined back to
    the earlier versions of their key that are still open at their start, so
    a correct history costs one window pass and an empty join.
    """
    far = F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")
    order = Window.partitionBy(key).orderBy(F.col("valid_from").asc(), F.col("end_at").asc())
    v = (
        history.where(F.col("valid_from").isNotNull())
        .select(key, "valid_from", F.coalesce(F.col("valid_to"), far).alias("end_at"))
        .where(F.col("end_at") > F.col("valid_from"))
        .withColumn("seq", F.row_number().over(order))
    )
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    flagged = v.withColumn("prior_max_end", F.max("end_at").over(before)).where(
        F.col("prior_max_end") > F.col("valid_from")
    )
    earlier = v.select(
        F.col(key).alias("e_key"), F.col("valid_from").alias("first_valid_from"),
        F.col("end_at").alias("e_end"), F.col("seq").alias("e_seq"),
    )
    pairs = flagged.join(
        earlier,
        on=(F.col(key) == F.col("e_key")) & (F.col("e_seq") < F.col("seq"))
        & (F.col("e_end") > F.col("valid_from")),
        how="inner",
    )
    return pairs.select(
        key, "first_valid_from", F.col("valid_from").alias("second_valid_from")
    ).distinct()


def region_daily_violations(daily: DataFrame, hours: int = 24,
                            tol: float = DAILY_RECONCILE_TOLERANCE) -> DataFrame:
    """Daily regional rows that are incomplete, non-positive or inconsistent."""
    mismatch = F.abs(
        F.col("estimated_co2_kg") - F.col("generation_weighted_co2_kg_per_mwh") * F.col("generation_mwh")
    ) > tol
    bad = (
        F.coalesce(F.col("observed_hours") != hours, F.lit(False))
        | F.coalesce(F.col("generation_mwh") <= 0, F.lit(False))
        | F.coalesce(mismatch, F.lit(False))
    )
    return daily.where(bad)


def factor_table_problems(factors: DataFrame) -> DataFrame:
    """Per fuel name: 'null_field', 'duplicate' and 'negative' findings."""
    any_null = (
        F.col("fuel_type").isNull() | F.col("co2_kg_per_mwh").isNull() | F.col("is_carbon_free").isNull()
    )
    per_fuel = factors.groupBy("fuel_type").agg(
        F.count_if(any_null).alias("nulls"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("co2_kg_per_mwh") < 0).alias("negatives"),
    )
    problems = F.array(
        F.when(F.col("nulls") > 0, F.lit("null_field")),
        F.when(F.col("rows") > 1, F.lit("duplicate")),
        F.when(F.col("negatives") > 0, F.lit("negative")),
    )
    return (
        per_fuel.select("fuel_type", F.explode(problems).alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def accepted_regions(staged_facilities: DataFrame, staged_generation: DataFrame) -> DataFrame:
    """Facilities whose region is not among the regions reporting generation."""
    regions = staged_generation.select("region").where(F.col("region").isNotNull()).distinct()
    return Q.not_accepted(staged_facilities, "region", regions, "region").select("facility_id", "region")


def unknown_fuels(staged_generation: DataFrame, factors: DataFrame) -> DataFrame:
    """Readings whose non-NULL fuel has no row in the factor lookup."""
    fuels = factors.select("fuel_type").where(F.col("fuel_type").isNotNull())
    return Q.orphans(staged_generation, "fuel_type", fuels, "fuel_type").select("reading_id", "fuel_type")


def nn(c: str) -> Column:
    """Violation test of a not-null check."""
    return F.col(c).isNull()


def neg(c: str) -> Column:
    """Violation test of a non-negative check (NULL passes)."""
    return F.col(c) < 0


def quality_suite(t: dict[str, DataFrame], fuels: int = 6) -> DataFrame:
    """Failure count of every check in the default suite.

    ``t`` holds the landed and built tables: raw_generation, raw_load,
    facilities, factors, staged_generation, staged_load, staged_facilities,
    latest_generation, latest_load, grid, history, dimension,
    facility_hourly, facility_daily, cleaner_windows.
    Returns (check_name, table_name, failures), one row per check.
    """
    parts = []

    def row_checks(table: str, checks):
        parts.append(Q.count_failures(t[table], table, checks))

    def set_check(name: str, table: str, violations: DataFrame):
        parts.append(Q.count_rows(violations, name, table))

    row_checks("raw_generation", [("not_null:reading_id", nn("reading_id"))])
    row_checks("raw_load", [("not_null:reading_id", nn("reading_id"))])
    row_checks("facilities", [("not_null:facility_id", nn("facility_id"))])
    set_check("unique:reading_id", "raw_generation", Q.repeated_values(t["raw_generation"], ["reading_id"]))
    set_check("unique:reading_id", "raw_load", Q.repeated_values(t["raw_load"], ["reading_id"]))
    set_check("unique:facility_id", "facilities", Q.repeated_values(t["facilities"], ["facility_id"]))

    row_checks("factors", [(f"not_null:{c}", nn(c)) for c in ("fuel_type", "co2_kg_per_mwh", "is_carbon_free")]
               + [("non_negative:co2_kg_per_mwh", neg("co2_kg_per_mwh"))])
    set_check("unique:fuel_type", "factors", Q.repeated_values(t["factors"], ["fuel_type"]))

    gen_cols = ("reading_id", "region", "hour_utc", "fuel_type", "generation_mwh", "ingested_at")
    row_checks("staged_generation", [(f"not_null:{c}", nn(c)) for c in gen_cols]
               + [("non_negative:generation_mwh", neg("generation_mwh"))])
    set_check("unique:reading_id", "staged_generation", Q.repeated_values(t["staged_generation"], ["reading_id"]))
    set_check("relationship:fuel_type", "staged_generation",
              unknown_fuels(t["staged_generation"], t["factors"]))

    load_cols = ("reading_id", "facility_id", "hour_utc", "load_mwh", "ingested_at")
    row_checks("staged_load", [(f"not_null:{c}", nn(c)) for c in load_cols]
               + [("non_negative:load_mwh", neg("load_mwh"))])
    set_check("unique:reading_id", "staged_load", Q.repeated_values(t["staged_load"], ["reading_id"]))
    set_check("relationship:facility_id", "staged_load",
              Q.orphans(t["staged_load"], "facility_id", t["staged_facilities"], "facility_id"))

    fac_cols = ("facility_id", "region", "owner_name", "updated_at")
    row_checks("staged_facilities", [(f"not_null:{c}", nn(c)) for c in fac_cols])
    set_check("unique:facility_id", "staged_facilities",
              Q.repeated_values(t["staged_facilities"], ["facility_id"]))
    set_check("accepted_values:region", "staged_facilities",
              accepted_regions(t["staged_facilities"], t["staged_generation"]))

    set_check("unique_combination", "latest_generation",
              Q.repeated_values(t["latest_generation"], ["region", "hour_utc", "fuel_type"], include_null=True))
    set_check("unique_combination", "latest_load",
              Q.repeated_values(t["latest_load"], ["facility_id", "hour_utc"], include_null=True))
    set_check("unique_combination", "grid_totals",
              Q.repeated_values(t["grid"], ["region", "hour_utc"], include_null=True))

    row_checks("history", [("not_null:scd_id", nn("scd_id"))])
    set_check("unique:scd_id", "history", Q.repeated_values(t["history"], ["scd_id"]))

    grid_nn = ("grid_hour_id", "region", "hour_utc", "generation_mwh", "estimated_co2_kg",
               "carbon_free_generation_mwh", "production_co2_kg_per_mwh", "carbon_free_share", "ingested_at")
    row_checks("grid", [(f"not_null:{c}", nn(c)) for c in grid_nn]
               + [(f"non_negative:{c}", neg(c)) for c in
                  ("generation_mwh", "estimated_co2_kg", "carbon_free_generation_mwh",
                   "production_co2_kg_per_mwh")]
               + [("accepted_range:carbon_free_share",
                   (F.col("carbon_free_share") < 0) | (F.col("carbon_free_share") > 1))])
    set_check("unique:grid_hour_id", "grid", Q.repeated_values(t["grid"], ["grid_hour_id"]))

    row_checks("dimension", [("not_null:facility_id", nn("facility_id"))])
    set_check("unique:facility_id", "dimension", Q.repeated_values(t["dimension"], ["facility_id"]))

    fh_nn = ("facility_hour_id", "facility_id", "region", "hour_utc", "load_mwh",
             "production_co2_kg_per_mwh", "estimated_production_proxy_co2_kg")
    row_checks("facility_hourly", [(f"not_null:{c}", nn(c)) for c in fh_nn]
               + [("non_negative:load_mwh", neg("load_mwh")),
                  ("non_negative:estimated_production_proxy_co2_kg", neg("estimated_production_proxy_co2_kg"))])
    set_check("unique:facility_hour_id", "facility_hourly",
              Q.repeated_values(t["facility_hourly"], ["facility_hour_id"]))
    set_check("relationship:facility_id", "facility_hourly",
              Q.orphans(t["facility_hourly"], "facility_id", t["dimension"], "facility_id"))

    row_checks("facility_daily", [
        ("not_null:estimated_production_proxy_co2_kg", nn("estimated_production_proxy_co2_kg")),
        ("non_negative:estimated_production_proxy_co2_kg", neg("estimated_production_proxy_co2_kg")),
    ])
    set_check("unique_combination", "facility_daily",
              Q.repeated_values(t["facility_daily"], ["facility_id", "date_utc"], include_null=True))

    row_checks("cleaner_windows", [
        (f"not_null:{c}", nn(c)) for c in
        ("best_start_hour_utc", "baseline_co2_kg_per_mwh", "illustrative_co2_difference_kg")
    ] + [("non_negative:illustrative_co2_difference_kg", neg("illustrative_co2_difference_kg"))])
    set_check("unique_combination", "cleaner_windows",
              Q.repeated_values(t["cleaner_windows"], ["region", "date_utc"], include_null=True))

    set_check("complete_facility_days", "facility_daily", facility_days_incomplete(t["facility_daily"]))
    set_check("complete_generation_mix", "grid", generation_mix_incomplete(t["grid"], fuels))
    set_check("complete_grid_days", "grid", grid_days_incomplete(t["grid"]))
    set_check("daily_emissions_reconcile", "facility_daily",
              daily_not_reconciled(t["facility_daily"], t["facility_hourly"]))
    set_check("facility_grid_coverage", "facility_hourly", grid_coverage_gaps(t["facility_hourly"]))
    set_check("one_current_facility", "history", open_versions_not_one(t["history"]))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def history_key_problems(history: DataFrame) -> DataFrame:
    """Versions whose surrogate key, or whose facility and start, are missing
    or repeated: (rule, facility_id, valid_from, versions)."""
    keys = history.select("scd_id", "facility_id", "valid_from")
    same_id = keys.groupBy("scd_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 AND scd_id IS NOT NULL")
    repeated = keys.join(same_id.select("scd_id"), on="scd_id", how="left_semi").groupBy("facility_id", "valid_from").agg(
        F.count(F.lit(1)).alias("scd_id_repeated"))
    counts = keys.groupBy("facility_id", "valid_from").agg(
        F.count(F.lit(1)).alias("all"), F.count_if(F.col("scd_id").isNull()).alias("scd_id_null"))
    missing = F.col("facility_id").isNull() | F.col("valid_from").isNull()
    rules = counts.select("facility_id", "valid_from", F.explode(F.array(
        F.struct(F.lit("scd_id_null").alias("rule"), F.col("scd_id_null").alias("versions")),
        F.struct(F.lit("version_null").alias("rule"), F.when(missing, F.col("all")).otherwise(0).alias("versions")),
        F.struct(F.lit("version_repeated").alias("rule"), F.when(F.col("all") > 1, F.col("all")).otherwise(0).alias("versions")),
    )).alias("r")).select("r.rule", "facility_id", "valid_from", "r.versions")
    return rules.where("versions > 0").unionByName(
        repeated.select(F.lit("scd_id_repeated").alias("rule"), "facility_id", "valid_from", F.col("scd_id_repeated").alias("versions")))
