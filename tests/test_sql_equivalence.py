"""Every job with a SQL equivalent returns the same rows as DuckDB does.

Floats are compared with a relative tolerance of 1e-9, because the two
engines add in different orders. Rounded report columns are compared on
the unrounded marts instead, since a last-bit difference at an exact half
legitimately rounds either way.
"""

from __future__ import annotations

import pytest

from compare import compare
from gridcarbon import jobs
from gridcarbon import sql_equivalents as S
from gridcarbon.streaming import jobs as stream_jobs

CASES = [
    ("check_staged_generation_not_null", jobs.check_staged_generation_not_null, S.STAGED_GENERATION_NULL_CELLS_SQL),
    ("check_duplicate_reading_ids", jobs.check_duplicate_reading_ids, S.DUPLICATE_READING_IDS_SQL),
    ("check_negative_readings", jobs.check_negative_readings, S.NEGATIVE_READINGS_SQL),
    ("check_latest_keys_unique", jobs.check_latest_keys_unique, S.LATEST_KEYS_REPEATED_SQL),
    ("check_unknown_fuels", jobs.check_unknown_fuels, S.UNKNOWN_FUELS_SQL),
    ("check_orphan_load", jobs.check_orphan_load, S.ORPHAN_LOAD_SQL),
    ("check_facility_regions_accepted", jobs.check_facility_regions_accepted, S.FACILITY_REGIONS_NOT_ACCEPTED_SQL),
    ("check_carbon_free_share_range", jobs.check_carbon_free_share_range, S.CARBON_FREE_SHARE_OUT_OF_RANGE_SQL),
    ("check_factor_table", jobs.check_factor_table, S.FACTOR_TABLE_PROBLEMS_SQL),
    ("feed_freshness", jobs.feed_freshness, S.FEED_FRESHNESS_SQL),
    ("check_facility_days_complete", jobs.check_facility_days_complete, S.FACILITY_DAYS_INCOMPLETE_SQL),
    ("check_generation_mix", jobs.check_generation_mix, S.GENERATION_MIX_INCOMPLETE_SQL),
    ("check_grid_days_complete", jobs.check_grid_days_complete, S.GRID_DAYS_INCOMPLETE_SQL),
    ("check_daily_reconciles", jobs.check_daily_reconciles, S.DAILY_NOT_RECONCILED_SQL),
    ("check_grid_coverage", jobs.check_grid_coverage, S.GRID_COVERAGE_GAPS_SQL),
    ("check_region_daily", jobs.check_region_daily, S.REGION_DAILY_VIOLATIONS_SQL),
    ("missing_region_days", jobs.missing_region_days, S.MISSING_REGION_DAYS_SQL),
    ("missing_facility_hours", jobs.missing_facility_hours, S.MISSING_FACILITY_HOURS_SQL),
    ("ingest_generation_feed", jobs.ingest_generation_feed, S.INGESTED_GENERATION_SQL),
    ("ingest_facility_load_feed", jobs.ingest_facility_load_feed, S.INGESTED_LOAD_SQL),
    ("build_grid_hourly", jobs.build_grid_hourly, S.GRID_HOURLY_SQL),
    ("refresh_grid_hourly_incremental", jobs.refresh_grid_hourly_incremental, S.INCREMENTAL_GRID_SQL),
    ("build_facility_hourly", jobs.build_facility_hourly, S.FACILITY_HOURLY_SQL),
    ("build_facility_daily", jobs.build_facility_daily, S.FACILITY_DAILY_SQL),
    ("build_cleaner_windows", jobs.build_cleaner_windows, S.CLEANER_WINDOWS_SQL),
    ("emissions_report", jobs.emissions_report, S.EMISSIONS_REPORT_SQL),
    ("window_report", jobs.window_report, S.WINDOW_REPORT_SQL),
    ("preview_grid_hours", jobs.preview_grid_hours, S.PREVIEW_GRID_HOURS_SQL),
    ("row_count_summary", jobs.row_count_summary, S.ROW_COUNT_SUMMARY_SQL),
    ("table_profile", jobs.table_profile, S.TABLE_PROFILE_SQL),
    ("grid_hour_lookup", jobs.grid_hour_lookup, S.GRID_HOUR_LOOKUP_SQL),
    ("facility_hour_lookup", jobs.facility_hour_lookup, S.FACILITY_HOUR_LOOKUP_SQL),
    ("export_facility_daily_csv", jobs.export_facility_daily_csv, S.FACILITY_DAILY_SQL),
    ("latest_generation_revisions", jobs.latest_generation_revisions, S.LATEST_GENERATION_REVISIONS_SQL),
    ("latest_load_revisions", jobs.latest_load_revisions, S.LATEST_LOAD_REVISIONS_SQL),
    ("region_daily_summary", jobs.region_daily_summary, S.REGION_DAILY_SQL),
    ("changed_grid_hours", jobs.changed_grid_hours, S.CHANGED_GRID_HOURS_SQL),
    ("grid_hourly_dated_factors", jobs.grid_hourly_dated_factors, S.GRID_HOURLY_DATED_FACTORS_SQL),
    ("backfill_grid_dates", jobs.backfill_grid_dates, S.BACKFILL_GRID_DATES_SQL),
    ("facility_window_savings", jobs.facility_window_savings, S.FACILITY_WINDOW_SAVINGS_SQL),
    ("late_correction_impact", jobs.late_correction_impact, S.LATE_CORRECTION_IMPACT_SQL),
    ("revision_profile_by_region_day", jobs.revision_profile_by_region_day, S.REVISION_PROFILE_SQL),
    ("cleaner_windows_four_hours", jobs.cleaner_windows_four_hours, S.CLEANER_WINDOWS_FOUR_HOURS_SQL),
    ("grid_hourly_as_known_at", jobs.grid_hourly_as_known_at, S.GRID_HOURLY_AS_KNOWN_AT_SQL),
    ("stream_ingest_generation", stream_jobs.stream_ingest_generation, S.INGESTED_GENERATION_SQL),
    ("stream_grid_hourly", stream_jobs.stream_grid_hourly, S.GRID_HOURLY_VALUES_SQL),
    ("stream_latest_load", stream_jobs.stream_latest_load, S.LATEST_LOAD_REVISIONS_SQL),
    ("stream_facility_daily", stream_jobs.stream_facility_daily, S.FACILITY_DAILY_SQL),
    ("stream_freshness_alerts", stream_jobs.stream_freshness_alerts, S.STREAM_FRESHNESS_SQL),
    ("stream_cleaner_windows", stream_jobs.stream_cleaner_windows, S.CLEANER_WINDOWS_SQL),
]

ORDERED = {"emissions_report", "window_report", "preview_grid_hours"}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    problems = compare(job(spark, odd), sql, odd, ordered=name in ORDERED)
    assert not problems, problems


@pytest.mark.parametrize("name,job,sql", [c for c in CASES if c[0] in {
    "build_grid_hourly", "build_facility_daily", "build_cleaner_windows", "refresh_grid_hourly_incremental",
    "late_correction_impact", "grid_hourly_dated_factors",
}], ids=lambda v: v if isinstance(v, str) else "")
def test_matches_sql_at_sf001(spark, sf001, name, job, sql):
    problems = compare(job(spark, sf001), sql, sf001, ordered=name in ORDERED)
    assert not problems, problems


def test_facility_report_rounds_the_mart(spark, odd):
    """Two decimals, half away from zero, of the unrounded daily mart."""
    daily = {(r.facility_id, r.date_utc): r for r in jobs.build_facility_daily(spark, odd).collect()}
    for r in jobs.facility_report(spark, odd).collect():
        d = daily[(r.facility_id, r.date_utc)]
        for got, raw in ((r.mwh, d.load_mwh), (r.estimated_co2_kg, d.estimated_production_proxy_co2_kg),
                         (r.kg_per_mwh, d.load_weighted_co2_kg_per_mwh)):
            if raw is None:
                assert got is None
            else:
                assert abs(got - raw) <= 0.005 + 1e-9
