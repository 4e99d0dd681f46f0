"""Reference SQL (DuckDB dialect) for the table-maintenance and run-log queries with a fixed answer."""

from caleta.plans.readings_sql import _CLEAN_MEAN, PUBLISHED_CTE

# The map a raw JSON event row parses to, as a sorted list of key/value texts.
_RAW_IDENTITY = (
    "CASE WHEN TRY_CAST(raw AS JSON) IS NOT NULL THEN "
    "list_sort([k || chr(31) || coalesce(TRY_CAST(raw AS JSON)->>k, chr(30)) "
    "for k in json_keys(TRY_CAST(raw AS JSON))]) END"
)

EVENT_HISTORY_DEDUP_SQL = f"""SELECT facility_id, section, rol_or_expediente, estado, min(id) AS first_id,
       count(*) AS n_copies, min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at
FROM (SELECT *, {_RAW_IDENTITY} AS raw_identity FROM stored_events)
GROUP BY facility_id, section, rol_or_expediente, estado, raw_identity"""

FACILITY_EVENT_COUNTS_SQL = f"""WITH distinct_events AS (
  SELECT facility_id, section, estado
  FROM (SELECT *, {_RAW_IDENTITY} AS raw_identity FROM stored_events)
  GROUP BY facility_id, section, rol_or_expediente, estado, raw_identity
)
SELECT e.facility_id, e.section, e.estado, count(*) AS n_events, any_value(f.razon_social) AS razon_social
FROM distinct_events e LEFT JOIN stored_facilities f ON e.facility_id = f.id
GROUP BY e.facility_id, e.section, e.estado"""

ORPHAN_EVENTS_SQL = """SELECT id, facility_id, section, rol_or_expediente FROM stored_events e
WHERE facility_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_facilities f WHERE f.id = e.facility_id)"""

STORED_KEY_CHECK_SQL = """SELECT 'stored_readings' AS table_name,
       concat_ws('|', cuerpo_de_agua, estacion_poal, parametro, strftime(fecha, '%Y-%m-%d')) AS key_text,
       count(*) AS n_rows
FROM stored_readings
WHERE cuerpo_de_agua IS NOT NULL AND estacion_poal IS NOT NULL AND parametro IS NOT NULL AND fecha IS NOT NULL
GROUP BY cuerpo_de_agua, estacion_poal, parametro, fecha HAVING count(*) > 1
UNION ALL
SELECT 'stored_facilities', CAST(id AS VARCHAR), count(*) FROM stored_facilities GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'stored_events', CAST(id AS VARCHAR), count(*) FROM stored_events GROUP BY id HAVING count(*) > 1"""

SYNC_RUN_SUMMARY_SQL = """SELECT source, CAST(date_trunc('month', started_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS n_runs, count(*) FILTER (WHERE status = 'failed') AS n_failed,
       count(*) FILTER (WHERE finished_at IS NULL) AS n_unfinished,
       coalesce(sum(rows_written) FILTER (WHERE status = 'success'), 0) AS rows_written,
       max((epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0) AS max_duration_s
FROM sync_runs WHERE started_at IS NOT NULL GROUP BY ALL"""

STALE_SYNC_SOURCES_SQL = """WITH t AS (SELECT max(started_at) AS t FROM sync_runs),
last_ok AS (
  SELECT source, max(started_at) FILTER (WHERE status = 'success') AS last_success_at
  FROM sync_runs GROUP BY source
)
SELECT l.source, l.last_success_at,
       (epoch_us((SELECT t FROM t)) - epoch_us(l.last_success_at)) / 86400000000.0 AS days_since_success,
       (SELECT count(*) FROM sync_runs r WHERE r.source = l.source AND r.status = 'failed'
          AND (l.last_success_at IS NULL OR r.started_at > l.last_success_at)) AS failures_since,
       l.last_success_at IS NULL
         OR coalesce((epoch_us((SELECT t FROM t)) - epoch_us(l.last_success_at)) / 86400000000.0
                     > CASE l.source WHEN 'snifa' THEN 8 WHEN 'poal' THEN 35 END, false) AS stale
FROM last_ok l"""

COMMUNITY_REPORT_DAILY_COUNTS_SQL = """SELECT CAST(happened_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CASE WHEN lower(regexp_replace(report_type, '^\\s+|\\s+$', '', 'g')) <> ''
            THEN lower(regexp_replace(report_type, '^\\s+|\\s+$', '', 'g')) END AS report_type,
       count(*) AS n_reports,
       count(*) FILTER (WHERE lat BETWEEN -56 AND -17 AND lon BETWEEN -76 AND -66) AS n_located
FROM (SELECT DISTINCT * FROM report_submissions) WHERE happened_at IS NOT NULL
GROUP BY ALL"""

_BATCH_CTE = """batch AS (
  SELECT cuerpo_de_agua, estacion_poal, parametro, fecha,
         first(matriz ORDER BY matriz DESC) AS matriz,
         first(valor ORDER BY matriz DESC) AS valor, first(unidad ORDER BY matriz DESC) AS unidad, first(lat ORDER BY matriz DESC) AS lat,
         first(lon ORDER BY matriz DESC) AS lon, first(coord_source ORDER BY matriz DESC) AS coord_source, first(anio ORDER BY matriz DESC) AS anio,
         first(semestre ORDER BY matriz DESC) AS semestre, first(laboratorio ORDER BY matriz DESC) AS laboratorio,
         first(n_source_rows ORDER BY matriz DESC) AS n_source_rows
  FROM published GROUP BY cuerpo_de_agua, estacion_poal, parametro, fecha
)"""

_SENT = ("matriz", "valor", "unidad", "lat", "lon", "coord_source", "anio", "semestre", "laboratorio", "n_source_rows")
_DIFFS = " + ".join(f"CAST(b.{c} IS DISTINCT FROM s.{c} AS INTEGER)" for c in _SENT)

INCREMENTAL_READINGS_DELTA_SQL = f"""{_CLEAN_MEAN},
{PUBLISHED_CTE},
{_BATCH_CTE}
SELECT b.cuerpo_de_agua, b.estacion_poal, b.parametro, b.fecha,
       CASE WHEN s.id IS NULL THEN 'new' WHEN {_DIFFS} > 0 THEN 'changed' ELSE 'unchanged' END AS change,
       CAST(CASE WHEN s.id IS NULL THEN 0 ELSE {_DIFFS} END AS INTEGER) AS n_changed_columns
FROM batch b LEFT JOIN stored_readings s
  ON b.cuerpo_de_agua = s.cuerpo_de_agua AND b.estacion_poal = s.estacion_poal AND b.parametro = s.parametro
 AND b.fecha = s.fecha"""

FACILITY_EVENT_TIMELINE_SQL = """WITH per_status AS (
  SELECT facility_id, section, rol_or_expediente, estado,
         min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
  FROM stored_events GROUP BY ALL
)
SELECT facility_id, section, rol_or_expediente, min(first_seen) AS first_seen_at, max(last_seen) AS last_seen_at,
       first(estado ORDER BY last_seen DESC, estado DESC NULLS LAST) AS current_estado,
       first(first_seen ORDER BY last_seen DESC, estado DESC NULLS LAST) AS status_since,
       count(*) AS n_statuses
FROM per_status GROUP BY facility_id, section, rol_or_expediente"""

RUN_LOG_GAPS_SQL = """WITH logged AS (
  SELECT source,
         CASE source WHEN 'snifa' THEN 'week' WHEN 'poal' THEN 'month' END AS period,
         CASE source WHEN 'snifa' THEN CAST(date_trunc('week', started_at AT TIME ZONE 'UTC') AS DATE)
                     ELSE CAST(date_trunc('month', started_at AT TIME ZONE 'UTC') AS DATE) END AS period_start
  FROM sync_runs WHERE started_at IS NOT NULL AND source IN ('snifa', 'poal')
),
spans AS (SELECT source, period, min(period_start) AS first, max(period_start) AS last FROM logged GROUP BY ALL),
expected AS (
  SELECT source, period, CAST(unnest(generate_series(first, last,
         CASE period WHEN 'week' THEN INTERVAL 7 DAY ELSE INTERVAL 1 MONTH END)) AS DATE) AS period_start
  FROM spans
)
SELECT e.source, e.period, e.period_start FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM logged l WHERE l.source = e.source AND l.period_start = e.period_start)"""

MAINTENANCE_SQL = {
    "event_history_dedup": EVENT_HISTORY_DEDUP_SQL,
    "facility_event_counts": FACILITY_EVENT_COUNTS_SQL,
    "orphan_events": ORPHAN_EVENTS_SQL,
    "stored_key_check": STORED_KEY_CHECK_SQL,
    "sync_run_summary": SYNC_RUN_SUMMARY_SQL,
    "stale_sync_sources": STALE_SYNC_SOURCES_SQL,
    "community_report_daily_counts": COMMUNITY_REPORT_DAILY_COUNTS_SQL,
    "incremental_readings_delta": INCREMENTAL_READINGS_DELTA_SQL,
    "facility_event_timeline": FACILITY_EVENT_TIMELINE_SQL,
    "run_log_gaps": RUN_LOG_GAPS_SQL,
}
