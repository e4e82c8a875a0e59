"""Plain SQL statements that compute what the jobs compute.

They run on DuckDB over the same tables, registered as views under their
own names, and serve as independent checks of the Spark jobs in the tests.
They share common table expressions that mirror the staging layers; each
statement is complete on its own. Jobs whose output cannot be stated as one
query (history folded run by run, stateful refreshes) have none.
"""

from __future__ import annotations

# ---------------------------------------------------------------- shared layers

# Trim set of region, fuel, name and owner text: space and no-break space.
_TRIM = "' ' || chr(160)"

LANDED_GENERATION = """
landed_generation AS (
  SELECT reading_id, region, hour_utc, fuel_type, generation_mwh, ingested_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY reading_id
      ORDER BY ingested_at ASC NULLS LAST, region ASC NULLS LAST, hour_utc ASC NULLS LAST,
               fuel_type ASC NULLS LAST, generation_mwh ASC NULLS LAST) AS rn
    FROM generation) WHERE rn = 1
)"""

STAGED_GENERATION = f"""
staged_generation AS (
  SELECT reading_id, upper(trim(region, {_TRIM})) AS region, hour_utc,
         lower(trim(fuel_type, {_TRIM})) AS fuel_type, generation_mwh, ingested_at
  FROM landed_generation
)"""

LATEST_GENERATION = """
latest_generation AS (
  SELECT reading_id, region, hour_utc, fuel_type, generation_mwh, ingested_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY region, hour_utc, fuel_type
      ORDER BY ingested_at DESC NULLS LAST, reading_id DESC NULLS LAST) AS rn
    FROM staged_generation) WHERE rn = 1
)"""

GRID_HOURLY = """
grid_totals AS (
  SELECT l.region, l.hour_utc,
         sum(l.generation_mwh) AS generation_mwh,
         CASE WHEN count(f.fuel_type) = count(*)
              THEN sum(l.generation_mwh * f.co2_kg_per_mwh) END AS estimated_co2_kg,
         CASE WHEN count(f.fuel_type) = count(*)
              THEN sum(CASE WHEN f.is_carbon_free THEN l.generation_mwh ELSE 0.0 END) END
              AS carbon_free_generation_mwh,
         CAST(count(*) AS BIGINT) AS fuel_count,
         max(l.ingested_at) AS ingested_at
  FROM latest_generation l LEFT JOIN emission_factors f ON l.fuel_type = f.fuel_type
  GROUP BY l.region, l.hour_utc
),
grid_hourly AS (
  SELECT md5(concat_ws('-', coalesce(region, '_null_'),
                       coalesce(CAST(hour_utc AS VARCHAR), '_null_'))) AS grid_hour_id,
         region, hour_utc, generation_mwh, estimated_co2_kg, carbon_free_generation_mwh,
         CASE WHEN generation_mwh <> 0 THEN estimated_co2_kg / generation_mwh END
              AS production_co2_kg_per_mwh,
         CASE WHEN generation_mwh <> 0 THEN carbon_free_generation_mwh / generation_mwh END
              AS carbon_free_share,
         fuel_count, ingested_at
  FROM grid_totals
)"""

LANDED_LOAD = """
landed_load AS (
  SELECT reading_id, facility_id, hour_utc, load_kwh, ingested_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY reading_id
      ORDER BY ingested_at ASC NULLS LAST, facility_id ASC NULLS LAST, hour_utc ASC NULLS LAST,
               load_kwh ASC NULLS LAST) AS rn
    FROM facility_load) WHERE rn = 1
),
staged_load AS (
  SELECT reading_id, facility_id, hour_utc, load_kwh / 1000.0 AS load_mwh, ingested_at FROM landed_load
),
latest_load AS (
  SELECT reading_id, facility_id, hour_utc, load_mwh, ingested_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY facility_id, hour_utc
      ORDER BY ingested_at DESC NULLS LAST, reading_id DESC NULLS LAST) AS rn
    FROM staged_load) WHERE rn = 1
)"""

FACILITY_HOURLY = f"""
facility_dim AS (
  SELECT facility_id, upper(trim(region, {_TRIM})) AS region FROM facilities
),
facility_hourly AS (
  SELECT md5(concat_ws('-', coalesce(l.facility_id, '_null_'),
                       coalesce(CAST(l.hour_utc AS VARCHAR), '_null_'))) AS facility_hour_id,
         l.facility_id, d.region, l.hour_utc, l.load_mwh,
         g.production_co2_kg_per_mwh, g.carbon_free_share,
         l.load_mwh * g.production_co2_kg_per_mwh AS estimated_production_proxy_co2_kg
  FROM latest_load l
  LEFT JOIN facility_dim d ON l.facility_id = d.facility_id
  LEFT JOIN grid_hourly g ON d.region = g.region AND l.hour_utc = g.hour_utc
)"""

FACILITY_DAILY = """
facility_daily AS (
  SELECT facility_id, region, CAST(hour_utc AS DATE) AS date_utc,
         CAST(count(*) AS BIGINT) AS observed_hours,
         CAST(count(production_co2_kg_per_mwh) AS BIGINT) AS matched_grid_hours,
         sum(load_mwh) AS load_mwh,
         CASE WHEN count(production_co2_kg_per_mwh) = count(*)
              THEN sum(estimated_production_proxy_co2_kg) END AS estimated_production_proxy_co2_kg,
         CASE WHEN count(production_co2_kg_per_mwh) = count(*) AND sum(load_mwh) <> 0
              THEN sum(estimated_production_proxy_co2_kg) / sum(load_mwh) END
              AS load_weighted_co2_kg_per_mwh,
         CASE WHEN count(carbon_free_share) = count(*) AND sum(load_mwh) <> 0
              THEN sum(load_mwh * carbon_free_share) / sum(load_mwh) END
              AS load_weighted_carbon_free_share
  FROM facility_hourly
  GROUP BY facility_id, region, CAST(hour_utc AS DATE)
)"""


def _windows_cte(hours: int) -> str:
    leads = " + ".join(
        ["production_co2_kg_per_mwh"]
        + [f"lead(production_co2_kg_per_mwh, {k}) OVER w" for k in range(1, hours)]
    )
    return f"""
candidates_{hours} AS (
  SELECT region, CAST(hour_utc AS DATE) AS date_utc, hour_utc AS window_start,
         lead(hour_utc, {hours - 1}) OVER w AS window_end,
         ({leads}) / {float(hours)} AS window_mean
  FROM grid_hourly
  WINDOW w AS (PARTITION BY region, CAST(hour_utc AS DATE) ORDER BY hour_utc ASC NULLS FIRST)
),
complete_{hours} AS (
  SELECT * FROM candidates_{hours}
  WHERE window_mean IS NOT NULL AND window_end IS NOT NULL
    AND window_end = window_start + INTERVAL {hours - 1} HOUR
),
ranked_{hours} AS (
  SELECT *,
         row_number() OVER (PARTITION BY region, date_utc ORDER BY window_mean ASC, window_start ASC) AS rn,
         first_value(CASE WHEN hour(window_start) = 18 THEN window_mean END IGNORE NULLS) OVER (
           PARTITION BY region, date_utc ORDER BY window_start ASC
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS baseline_mean
  FROM complete_{hours}
),
cleaner_windows_{hours} AS (
  SELECT region, date_utc, window_start AS best_start_hour_utc, window_mean AS best_co2_kg_per_mwh,
         baseline_mean AS baseline_co2_kg_per_mwh, {float(hours)} AS job_energy_mwh,
         (baseline_mean - window_mean) * {float(hours)} AS illustrative_co2_difference_kg
  FROM ranked_{hours} WHERE rn = 1
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_GEN = (LANDED_GENERATION, STAGED_GENERATION)
_GRID = (LANDED_GENERATION, STAGED_GENERATION, LATEST_GENERATION, GRID_HOURLY)
_FAC = _GRID + (LANDED_LOAD, FACILITY_HOURLY)
_DAILY = _FAC + (FACILITY_DAILY,)

GRID_VALUE_COLUMNS = ("region, hour_utc, generation_mwh, estimated_co2_kg, carbon_free_generation_mwh, "
                      "production_co2_kg_per_mwh, carbon_free_share, fuel_count, ingested_at")

# ---------------------------------------------------------------- statements

LATEST_GENERATION_REVISIONS_SQL = _with(*_GEN, LATEST_GENERATION) + "\nSELECT * FROM latest_generation"

LATEST_LOAD_REVISIONS_SQL = _with(LANDED_LOAD) + "\nSELECT * FROM latest_load"

GRID_HOURLY_SQL = _with(*_GRID) + "\nSELECT * FROM grid_hourly"

FACILITY_HOURLY_SQL = _with(*_FAC) + "\nSELECT * FROM facility_hourly"

FACILITY_DAILY_SQL = _with(*_DAILY) + "\nSELECT * FROM facility_daily"

CLEANER_WINDOWS_SQL = _with(*_GRID, _windows_cte(3)) + "\nSELECT * FROM cleaner_windows_3"

CLEANER_WINDOWS_FOUR_HOURS_SQL = _with(*_GRID, _windows_cte(4)) + "\nSELECT * FROM cleaner_windows_4"

INGESTED_GENERATION_SQL = _with(LANDED_GENERATION) + "\nSELECT * FROM landed_generation"

INGESTED_LOAD_SQL = _with(LANDED_LOAD) + "\nSELECT * FROM landed_load"

STAGED_GENERATION_NULL_CELLS_SQL = _with(*_GEN) + """
SELECT reading_id, column_name FROM (
  SELECT reading_id, 'region' AS column_name FROM staged_generation WHERE region IS NULL
  UNION ALL SELECT reading_id, 'hour_utc' FROM staged_generation WHERE hour_utc IS NULL
  UNION ALL SELECT reading_id, 'fuel_type' FROM staged_generation WHERE fuel_type IS NULL
  UNION ALL SELECT reading_id, 'generation_mwh' FROM staged_generation WHERE generation_mwh IS NULL
  UNION ALL SELECT reading_id, 'ingested_at' FROM staged_generation WHERE ingested_at IS NULL)"""

DUPLICATE_READING_IDS_SQL = """
SELECT 'generation' AS table_name, reading_id, CAST(count(*) AS BIGINT) AS occurrences
FROM generation WHERE reading_id IS NOT NULL GROUP BY reading_id HAVING count(*) > 1
UNION ALL
SELECT 'facility_load', reading_id, CAST(count(*) AS BIGINT)
FROM facility_load WHERE reading_id IS NOT NULL GROUP BY reading_id HAVING count(*) > 1"""

NEGATIVE_READINGS_SQL = _with(LANDED_GENERATION, LANDED_LOAD) + """
SELECT 'generation' AS table_name, reading_id, generation_mwh AS value
FROM landed_generation WHERE generation_mwh < 0
UNION ALL
SELECT 'facility_load', reading_id, load_mwh FROM staged_load WHERE load_mwh < 0"""

LATEST_KEYS_REPEATED_SQL = _with(*_GRID, LANDED_LOAD) + """
SELECT 'latest_generation' AS relation, CAST(count(*) AS BIGINT) AS occurrences
FROM latest_generation GROUP BY region, hour_utc, fuel_type HAVING count(*) > 1
UNION ALL SELECT 'latest_load', CAST(count(*) AS BIGINT)
FROM latest_load GROUP BY facility_id, hour_utc HAVING count(*) > 1
UNION ALL SELECT 'grid_hourly', CAST(count(*) AS BIGINT)
FROM grid_hourly GROUP BY region, hour_utc HAVING count(*) > 1"""

UNKNOWN_FUELS_SQL = _with(*_GEN) + """
SELECT reading_id, fuel_type FROM staged_generation s
WHERE fuel_type IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM emission_factors f WHERE f.fuel_type = s.fuel_type)"""

ORPHAN_LOAD_SQL = _with(LANDED_LOAD) + """
SELECT reading_id, facility_id FROM landed_load l
WHERE facility_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM facilities f WHERE f.facility_id = l.facility_id)"""

FACILITY_REGIONS_NOT_ACCEPTED_SQL = _with(*_GEN) + f"""
SELECT facility_id, upper(trim(region, {_TRIM})) AS region FROM facilities
WHERE upper(trim(region, {_TRIM})) IS NOT NULL
  AND upper(trim(region, {_TRIM})) NOT IN (
    SELECT region FROM staged_generation WHERE region IS NOT NULL)"""

CARBON_FREE_SHARE_OUT_OF_RANGE_SQL = _with(*_GRID) + """
SELECT region, hour_utc, carbon_free_share FROM grid_hourly
WHERE carbon_free_share < 0 OR carbon_free_share > 1"""

FACTOR_TABLE_PROBLEMS_SQL = """
SELECT fuel_type, 'null_field' AS problem FROM emission_factors
WHERE fuel_type IS NULL OR co2_kg_per_mwh IS NULL OR is_carbon_free IS NULL GROUP BY fuel_type
UNION ALL
SELECT fuel_type, 'duplicate' FROM emission_factors GROUP BY fuel_type HAVING count(*) > 1
UNION ALL
SELECT fuel_type, 'negative' FROM emission_factors WHERE co2_kg_per_mwh < 0 GROUP BY fuel_type"""

FEED_FRESHNESS_SQL = _with(*_GEN) + """
SELECT region, max(ingested_at) AS newest_ingested_at,
       max(ingested_at) < TIMESTAMP '2026-04-01 00:00:00' - INTERVAL 48 HOUR AS stale
FROM staged_generation
WHERE region IS NOT NULL AND ingested_at <= TIMESTAMP '2026-04-01 00:00:00'
GROUP BY region"""

FACILITY_DAYS_INCOMPLETE_SQL = _with(*_DAILY) + """
SELECT * FROM facility_daily WHERE observed_hours <> 24 OR matched_grid_hours <> observed_hours"""

GENERATION_MIX_INCOMPLETE_SQL = _with(*_GRID) + """
SELECT region, hour_utc, fuel_count, generation_mwh FROM grid_hourly
WHERE fuel_count <> 6 OR generation_mwh <= 0"""

GRID_DAYS_INCOMPLETE_SQL = _with(*_GRID) + """
SELECT region, CAST(hour_utc AS DATE) AS date_utc, CAST(count(DISTINCT hour_utc) AS BIGINT) AS distinct_hours
FROM grid_hourly GROUP BY region, CAST(hour_utc AS DATE) HAVING count(DISTINCT hour_utc) <> 24"""

DAILY_NOT_RECONCILED_SQL = _with(*_DAILY) + """,
hourly_sums AS (
  SELECT facility_id, CAST(hour_utc AS DATE) AS date_utc, sum(estimated_production_proxy_co2_kg) AS co2
  FROM facility_hourly GROUP BY facility_id, CAST(hour_utc AS DATE))
SELECT d.* FROM facility_daily d JOIN hourly_sums h
  ON d.facility_id = h.facility_id AND d.date_utc = h.date_utc
WHERE abs(d.estimated_production_proxy_co2_kg - h.co2) > 1e-6"""

GRID_COVERAGE_GAPS_SQL = _with(*_FAC) + """
SELECT facility_id, hour_utc, region, production_co2_kg_per_mwh FROM facility_hourly
WHERE region IS NULL OR production_co2_kg_per_mwh IS NULL"""

REGION_DAILY_SQL = _with(*_GRID) + """
SELECT region, CAST(hour_utc AS DATE) AS date_utc, CAST(count(*) AS BIGINT) AS observed_hours,
       sum(generation_mwh) AS generation_mwh, sum(estimated_co2_kg) AS estimated_co2_kg,
       CASE WHEN sum(generation_mwh) <> 0 THEN sum(estimated_co2_kg) / sum(generation_mwh) END
         AS generation_weighted_co2_kg_per_mwh
FROM grid_hourly GROUP BY region, CAST(hour_utc AS DATE)"""

REGION_DAILY_VIOLATIONS_SQL = """
SELECT * FROM (""" + REGION_DAILY_SQL + """) d
WHERE coalesce(observed_hours <> 24, false) OR coalesce(generation_mwh <= 0, false)
   OR coalesce(abs(estimated_co2_kg - generation_weighted_co2_kg_per_mwh * generation_mwh) > 1e-6, false)"""

MISSING_REGION_DAYS_SQL = _with(*_GRID) + """
SELECT r.region, CAST(d.day AS DATE) AS date_utc
FROM (SELECT DISTINCT region FROM grid_hourly WHERE region IS NOT NULL) r,
     (SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY)) AS day) d
WHERE NOT EXISTS (SELECT 1 FROM grid_hourly g
                  WHERE g.region = r.region AND CAST(g.hour_utc AS DATE) = CAST(d.day AS DATE))"""

MISSING_FACILITY_HOURS_SQL = _with(LANDED_LOAD) + """,
readings AS (SELECT DISTINCT facility_id, hour_utc FROM latest_load
             WHERE facility_id IS NOT NULL AND hour_utc IS NOT NULL),
spans AS (SELECT facility_id, min(hour_utc) AS first_hour, max(hour_utc) AS last_hour FROM readings
          WHERE hour_utc = date_trunc('hour', hour_utc) GROUP BY facility_id),
spine AS (SELECT facility_id, unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS hour_utc
          FROM spans)
SELECT s.facility_id, s.hour_utc FROM spine s
WHERE NOT EXISTS (SELECT 1 FROM readings r WHERE r.facility_id = s.facility_id AND r.hour_utc = s.hour_utc)"""

EMISSIONS_REPORT_SQL = _with(*_DAILY) + f"""
SELECT d.facility_id, trim(f.facility_name, {_TRIM}) AS facility_name, d.date_utc, d.load_mwh,
       round(d.estimated_production_proxy_co2_kg, 2) AS estimated_co2_kg,
       round(d.load_weighted_co2_kg_per_mwh, 2) AS weighted_intensity
FROM facility_daily d JOIN facilities f ON d.facility_id = f.facility_id
ORDER BY d.date_utc NULLS LAST, facility_name NULLS LAST, d.facility_id NULLS LAST"""

FACILITY_REPORT_SQL = _with(*_DAILY) + """
SELECT facility_id, date_utc, round(load_mwh, 2) AS mwh,
       round(estimated_production_proxy_co2_kg, 2) AS estimated_co2_kg,
       round(load_weighted_co2_kg_per_mwh, 2) AS kg_per_mwh
FROM facility_daily ORDER BY date_utc NULLS LAST, facility_id NULLS LAST"""

WINDOW_REPORT_SQL = _with(*_GRID, _windows_cte(3)) + """
SELECT region, date_utc, best_start_hour_utc,
       round(illustrative_co2_difference_kg, 2) AS difference_vs_18utc_kg
FROM cleaner_windows_3 ORDER BY date_utc NULLS LAST, region NULLS LAST"""

PREVIEW_GRID_HOURS_SQL = _with(*_GRID) + """
SELECT region, hour_utc, generation_mwh, production_co2_kg_per_mwh, carbon_free_share, fuel_count
FROM grid_hourly ORDER BY region ASC NULLS LAST, hour_utc ASC NULLS LAST LIMIT 20"""

GRID_HOUR_LOOKUP_SQL = _with(*_GRID) + f"""
SELECT {GRID_VALUE_COLUMNS} FROM grid_hourly
WHERE region = 'VELMAR' AND hour_utc >= TIMESTAMP '2026-01-01 00:00:00'
  AND hour_utc < TIMESTAMP '2026-01-02 00:00:00'"""

ROW_COUNT_SUMMARY_SQL = _with(*_DAILY, _windows_cte(3)) + """
SELECT 'raw_generation' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM landed_generation
UNION ALL SELECT 'raw_facility_load', count(*) FROM landed_load
UNION ALL SELECT 'facilities', count(*) FROM facilities
UNION ALL SELECT 'grid_hourly', count(*) FROM grid_hourly
UNION ALL SELECT 'facility_hourly', count(*) FROM facility_hourly
UNION ALL SELECT 'facility_daily', count(*) FROM facility_daily
UNION ALL SELECT 'cleaner_windows', count(*) FROM cleaner_windows_3"""

TABLE_PROFILE_SQL = """
SELECT 'generation' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT reading_id) AS BIGINT) AS distinct_reading_ids, max(ingested_at) AS newest_ingested_at
FROM generation
UNION ALL
SELECT 'facility_load', count(*), count(DISTINCT reading_id), max(ingested_at) FROM facility_load"""

CHANGED_GRID_HOURS_SQL = _with(*_GEN) + """
SELECT region, hour_utc, max(ingested_at) AS newest_ingested_at FROM staged_generation
GROUP BY region, hour_utc
HAVING count(*) FILTER (WHERE ingested_at >= TIMESTAMP '2026-02-15 00:00:00') > 0"""

GRID_HOURLY_AS_KNOWN_AT_SQL = _with(*_GRID).replace(
    "FROM generation) WHERE rn = 1",
    "FROM generation WHERE ingested_at <= TIMESTAMP '2026-02-01 00:00:00') WHERE rn = 1",
) + f"\nSELECT {GRID_VALUE_COLUMNS} FROM grid_hourly"

GRID_HOURLY_WITH_NULL_FREE_ARRIVALS_SQL = _with(*_GRID).replace(
    "FROM generation) WHERE rn = 1",
    "FROM generation WHERE ingested_at IS NOT NULL) WHERE rn = 1",
) + f"\nSELECT {GRID_VALUE_COLUMNS} FROM grid_hourly"

GRID_HOURLY_DATED_FACTORS_SQL = _with(*_GEN, LATEST_GENERATION) + f"""
SELECT l.region, l.hour_utc,
       sum(l.generation_mwh) AS generation_mwh,
       CASE WHEN count(v.fuel_type) = count(*) THEN sum(l.generation_mwh * v.co2_kg_per_mwh) END
         AS estimated_co2_kg,
       CASE WHEN count(v.fuel_type) = count(*)
            THEN sum(CASE WHEN v.is_carbon_free THEN l.generation_mwh ELSE 0.0 END) END
         AS carbon_free_generation_mwh,
       CASE WHEN count(v.fuel_type) = count(*) AND sum(l.generation_mwh) <> 0
            THEN sum(l.generation_mwh * v.co2_kg_per_mwh) / sum(l.generation_mwh) END
         AS production_co2_kg_per_mwh,
       CASE WHEN count(v.fuel_type) = count(*) AND sum(l.generation_mwh) <> 0
            THEN sum(CASE WHEN v.is_carbon_free THEN l.generation_mwh ELSE 0.0 END) / sum(l.generation_mwh) END
         AS carbon_free_share,
       CAST(count(*) AS BIGINT) AS fuel_count, max(l.ingested_at) AS ingested_at
FROM latest_generation l LEFT JOIN factor_versions v
  ON l.fuel_type = v.fuel_type AND v.valid_from <= l.hour_utc
 AND (v.valid_to IS NULL OR l.hour_utc < v.valid_to)
GROUP BY l.region, l.hour_utc"""

LATE_CORRECTION_IMPACT_SQL = (
    "WITH before AS (" + GRID_HOURLY_AS_KNOWN_AT_SQL.replace("2026-02-01 00:00:00", "2026-02-15 00:00:00")
    + "), after AS (" + GRID_HOURLY_SQL + """)
SELECT a.region, a.hour_utc, b.generation_mwh AS generation_before, a.generation_mwh AS generation_after,
       b.estimated_co2_kg AS co2_before, a.estimated_co2_kg AS co2_after
FROM after a JOIN before b ON a.region IS NOT DISTINCT FROM b.region AND a.hour_utc IS NOT DISTINCT FROM b.hour_utc
WHERE NOT ((a.generation_mwh IS NULL AND b.generation_mwh IS NULL) OR coalesce(abs(a.generation_mwh - b.generation_mwh)
           <= greatest(1e-12 * greatest(abs(a.generation_mwh), abs(b.generation_mwh)), 1e-9), false))
   OR NOT ((a.estimated_co2_kg IS NULL AND b.estimated_co2_kg IS NULL) OR coalesce(abs(a.estimated_co2_kg - b.estimated_co2_kg)
           <= greatest(1e-12 * greatest(abs(a.estimated_co2_kg), abs(b.estimated_co2_kg)), 1e-9), false))"""
)

REVISION_PROFILE_SQL = _with(*_GEN) + """
SELECT region, CAST(hour_utc AS DATE) AS date_utc, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(DISTINCT (hour_utc, fuel_type)) AS BIGINT) AS keys,
       CAST(count(*) - count(DISTINCT (hour_utc, fuel_type)) AS BIGINT) AS superseded,
       CAST(count(*) FILTER (WHERE ingested_at - hour_utc > INTERVAL 24 HOUR) AS BIGINT) AS late_readings
FROM staged_generation GROUP BY region, CAST(hour_utc AS DATE)"""

FACILITY_WINDOW_SAVINGS_SQL = _with(*_DAILY, _windows_cte(3)) + """
SELECT d.facility_id, d.region, d.date_utc, d.load_mwh, w.best_start_hour_utc,
       w.baseline_co2_kg_per_mwh - w.best_co2_kg_per_mwh AS gap_kg_per_mwh
FROM facility_daily d JOIN cleaner_windows_3 w ON d.region = w.region AND d.date_utc = w.date_utc"""

BACKFILL_GRID_DATES_SQL = (
    "WITH target AS (" + GRID_HOURLY_AS_KNOWN_AT_SQL.replace("2026-02-01 00:00:00", "2026-02-15 00:00:00")
    + "), rebuilt AS (" + GRID_HOURLY_SQL + f""")
SELECT {GRID_VALUE_COLUMNS} FROM target
WHERE NOT coalesce(CAST(hour_utc AS DATE) BETWEEN DATE '2026-01-10' AND DATE '2026-01-20', false)
UNION ALL
SELECT {GRID_VALUE_COLUMNS} FROM rebuilt
WHERE CAST(hour_utc AS DATE) BETWEEN DATE '2026-01-10' AND DATE '2026-01-20'"""
)

INCREMENTAL_GRID_SQL = (
    "WITH target AS (" + _with(*_GRID).replace(
        "FROM generation) WHERE rn = 1",
        "FROM generation WHERE ingested_at <= TIMESTAMP '2026-02-15 00:00:00') WHERE rn = 1",
    ) + "\nSELECT * FROM grid_hourly), full_build AS (" + GRID_HOURLY_SQL + """),
mark AS (SELECT coalesce(max(ingested_at), TIMESTAMP '1900-01-01 00:00:00') AS m FROM target),
candidates AS (SELECT * FROM full_build WHERE ingested_at >= (SELECT m FROM mark))
SELECT * FROM target t
WHERE NOT EXISTS (SELECT 1 FROM candidates c
                  WHERE c.region IS NOT DISTINCT FROM t.region AND c.hour_utc IS NOT DISTINCT FROM t.hour_utc)
UNION ALL
SELECT * FROM candidates"""
)

APPROX_KEYS_EXACT_SQL = _with(*_GEN) + """
SELECT region, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(DISTINCT (hour_utc, fuel_type)) AS BIGINT) AS approx_keys
FROM staged_generation GROUP BY region"""

GRID_HOURLY_VALUES_SQL = _with(*_GRID) + f"\nSELECT {GRID_VALUE_COLUMNS} FROM grid_hourly"

STREAM_FRESHNESS_SQL = _with(*_GEN) + """,
overall AS (SELECT max(ingested_at) AS m FROM staged_generation)
SELECT region, max(ingested_at) AS newest_ingested_at,
       max(ingested_at) < (SELECT m FROM overall) - INTERVAL 48 HOUR AS stale
FROM staged_generation WHERE region IS NOT NULL
GROUP BY region HAVING max(ingested_at) IS NOT NULL"""

FACILITY_HOUR_LOOKUP_SQL = _with(*_FAC) + """
SELECT facility_id, region, hour_utc, load_mwh, production_co2_kg_per_mwh, carbon_free_share,
       estimated_production_proxy_co2_kg
FROM facility_hourly
WHERE facility_id = 'F0000000' AND CAST(hour_utc AS DATE) = DATE '2026-01-01'"""
