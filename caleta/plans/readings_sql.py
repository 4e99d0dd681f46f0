"""Reference SQL (DuckDB dialect) for the readings queries.

A second, independent statement of what each readings query returns, over the
stored tables registered as views under their own names. The tests compare
the Spark results with these.
"""

from caleta.config import (
    CONFLICT_MARKER,
    LOCATION_KEYWORDS,
    NULL_TOKENS,
    PUBLISH_BODIES,
    RAW_READING_COLUMNS,
)


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_TOKENS = ", ".join(_quote(t) for t in NULL_TOKENS)
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _number(col: str) -> str:
    text = f"replace(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'), ',', '.')"
    cast = f"TRY_CAST({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{_DECIMAL}') AND isfinite({cast}) THEN {cast} END"


_DATE = (
    "CASE WHEN regexp_full_match(date_raw, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') "
    "AND try_strptime(date_raw, '%d-%m-%Y')::DATE BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' "
    "THEN try_strptime(date_raw, '%d-%m-%Y')::DATE END"
)

SCANNED_CTE = (
    "scanned AS (SELECT line_no, "
    + ", ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in RAW_READING_COLUMNS)
    + " FROM raw_readings)"
)

TYPED_CTE = (
    "typed AS (SELECT *, "
    f"{_number('value_raw')} AS value, {_number('lat_raw')} AS lat, {_number('lon_raw')} AS lon, "
    f"{_DATE} AS sample_date FROM scanned)"
)

BOUNDED_CTE = (
    "bounded AS (SELECT *, coalesce(lat BETWEEN -56 AND -17 AND lon BETWEEN -76 AND -66, false) AS in_bounds "
    "FROM typed)"
)

NAMES_CTE = """name_votes AS (
  SELECT station, place_name, count(*) AS n, min(line_no) AS first_line
  FROM scanned WHERE station IS NOT NULL GROUP BY station, place_name
),
names AS (
  SELECT station,
         first(place_name ORDER BY place_name IS NULL, n DESC, first_line) AS canonical_name,
         CAST(count(place_name) AS INTEGER) AS n_names,
         count(place_name) > 1 AS has_variants
  FROM name_votes GROUP BY station
)"""

COORDS_CTE = """pairs AS (
  SELECT body, station, round_even(lat * 1000000.0, 0) / 1000000.0 AS lat_r,
         round_even(lon * 1000000.0, 0) / 1000000.0 AS lon_r, count(*) AS n
  FROM bounded WHERE in_bounds AND body IS NOT NULL AND station IS NOT NULL
  GROUP BY ALL
),
coords AS (
  SELECT body, station,
         first(lat_r ORDER BY n DESC, lat_r, lon_r) AS lat_canonical,
         first(lon_r ORDER BY n DESC, lat_r, lon_r) AS lon_canonical,
         CAST(sum(n) AS BIGINT) AS n_valid_readings
  FROM pairs GROUP BY body, station
)"""

RESOLVED_CTE = """resolved AS (
  SELECT b.*,
         CASE WHEN c.lat_canonical IS NOT NULL THEN c.lat_canonical WHEN b.in_bounds THEN b.lat END AS lat_final,
         CASE WHEN c.lat_canonical IS NOT NULL THEN c.lon_canonical WHEN b.in_bounds THEN b.lon END AS lon_final,
         CASE WHEN c.lat_canonical IS NOT NULL THEN 'station_canonical'
              WHEN b.in_bounds THEN 'row_reported_unverified' ELSE 'unresolved' END AS coord_source
  FROM bounded b LEFT JOIN coords c ON b.body = c.body AND b.station = c.station
),
enriched AS (
  SELECT r.*, n.canonical_name, coalesce(n.has_variants, false) AS name_flag
  FROM resolved r LEFT JOIN names n ON r.station = n.station
)"""

MEDIANS_CTE = """medians AS (
  SELECT body, median(lat_canonical) AS median_lat, median(lon_canonical) AS median_lon,
         count(*) AS n_stations
  FROM coords GROUP BY body
),
outliers AS (
  SELECT c.body, c.station, c.lat_canonical, c.lon_canonical, c.n_valid_readings,
         'outlier_vs_water_body_median' AS issue_type
  FROM coords c JOIN medians m ON c.body = m.body
  WHERE abs(c.lat_canonical - m.median_lat) > 0.3 OR abs(c.lon_canonical - m.median_lon) > 0.3
)"""

_KEY = "body, matrix, station, parameter, sample_date"
_COMPLETE = " AND ".join(f"{k.strip()} IS NOT NULL" for k in _KEY.split(","))


def _clean_cte(value_sql: str, where: str = "", conflict_value_null: bool = False) -> str:
    conflict = "(count(DISTINCT unit) + max(CASE WHEN unit IS NULL THEN 1 ELSE 0 END)) > 1"
    valor = f"CASE WHEN {conflict} THEN NULL ELSE {value_sql} END" if conflict_value_null else value_sql
    return f"""clean AS (
  SELECT {_KEY},
         {valor} AS valor,
         CASE WHEN {conflict} THEN {_quote(CONFLICT_MARKER)} ELSE max(unit) END AS unidad,
         count(*) AS n_source_rows,
         CASE WHEN count(*) = 1 THEN 0.0 ELSE max(value) - min(value) END AS value_range,
         first(canonical_name ORDER BY line_no) AS toponimo,
         first(name_flag ORDER BY line_no) AS toponimo_flag,
         first(lat_final ORDER BY line_no) FILTER (WHERE lat_final IS NOT NULL) AS lat,
         first(lon_final ORDER BY line_no) FILTER (WHERE lon_final IS NOT NULL) AS lon,
         first(coord_source ORDER BY line_no) AS coord_source,
         first(CASE WHEN regexp_full_match(year, '[0-9]+') THEN TRY_CAST(year AS INTEGER) END ORDER BY line_no) AS anio,
         first(semester ORDER BY line_no) AS semestre,
         first(lab ORDER BY line_no) AS laboratorio,
         first(criterion ORDER BY line_no) AS criterio
  FROM enriched WHERE {_COMPLETE} {where}
  GROUP BY {_KEY}
)"""


_BASE = f"WITH {SCANNED_CTE},\n{TYPED_CTE},\n{BOUNDED_CTE},\n{NAMES_CTE},\n{COORDS_CTE},\n{RESOLVED_CTE}"
_BASE_MEDIANS = f"{_BASE},\n{MEDIANS_CTE}"
_CLEAN_MEAN = f"{_BASE},\n{_clean_cte('avg(value)')}"
_TYPED_ONLY = f"WITH {SCANNED_CTE},\n{TYPED_CTE}"

SCAN_RAW_READINGS_SQL = f"WITH {SCANNED_CTE} SELECT * FROM scanned"

TYPED_READINGS_SQL = f"{_TYPED_ONLY} SELECT * FROM typed"

PARSE_FAILURE_COUNTS_SQL = f"""{_TYPED_ONLY}
SELECT count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_bad_value,
       count(*) FILTER (WHERE sample_date IS NULL) AS n_bad_date
FROM typed"""

PARSE_FAILURE_REPORT_SQL = f"""{_TYPED_ONLY}
SELECT body, matrix, station, parameter, year, value_raw, unit FROM typed WHERE value IS NULL"""

WATER_BODY_PROFILE_SQL = f"""WITH {SCANNED_CTE}
SELECT count(*) AS n_rows,
       list_sort(list_distinct(list(body))) AS bodies,
       CAST(count(DISTINCT body) AS INTEGER) AS n_bodies,
       coalesce(bool_or(contains(lower(body), 'quintay')), false) AS has_watch_word
FROM scanned"""

_KEYWORD_MATCH = " OR ".join(f"contains(lower(body), {_quote(k)})" for k in LOCATION_KEYWORDS)

FILTER_LOCATION_KEYWORDS_SQL = f"""WITH {SCANNED_CTE},
kept AS (SELECT * FROM scanned WHERE coalesce({_KEYWORD_MATCH}, false))
SELECT *, (SELECT coalesce(bool_or(contains(lower(body), 'puchuncav')), false) FROM kept) AS has_watch_word
FROM kept"""

FLAG_IN_BOUNDS_SQL = f"{_TYPED_ONLY},\n{BOUNDED_CTE} SELECT line_no, lat, lon, in_bounds FROM bounded"

STATION_CANONICAL_NAMES_SQL = f"WITH {SCANNED_CTE},\n{NAMES_CTE} SELECT * FROM names"

STATION_NAME_VARIANTS_SQL = f"""WITH {SCANNED_CTE},
{NAMES_CTE}
SELECT station, CAST(count(*) AS INTEGER) AS n_variants,
       string_agg(place_name || ' (' || n || ')', '; ' ORDER BY n DESC, first_line) AS names_and_counts
FROM name_votes WHERE place_name IS NOT NULL
GROUP BY station HAVING count(*) > 1"""

STATION_NAME_PROFILE_SQL = f"""WITH {SCANNED_CTE},
{NAMES_CTE}
SELECT count(*) AS n_stations, count(*) FILTER (WHERE has_variants) AS n_with_variants,
       coalesce(list_sort(list(station) FILTER (WHERE canonical_name IS NULL)), []) AS nameless_stations
FROM names"""

READINGS_WITH_CANONICAL_NAME_SQL = f"""{_TYPED_ONLY},
{NAMES_CTE}
SELECT t.*, n.canonical_name, coalesce(n.has_variants, false) AS name_flag
FROM typed t LEFT JOIN names n ON t.station = n.station"""

STATION_CANONICAL_COORDINATES_SQL = f"{_TYPED_ONLY},\n{BOUNDED_CTE},\n{COORDS_CTE} SELECT * FROM coords"

BODY_MEDIAN_POSITION_SQL = f"{_BASE_MEDIANS} SELECT * FROM medians"

COORDINATE_OUTLIERS_SQL = f"{_BASE_MEDIANS} SELECT * FROM outliers"

RESOLVE_COORDINATES_SQL = f"{_BASE} SELECT line_no, lat_final, lon_final, coord_source FROM resolved"

UNRESOLVED_COUNTS_SQL = f"""{_BASE}
SELECT count(*) AS n_rows, count(DISTINCT station) AS n_stations FROM resolved WHERE coord_source = 'unresolved'"""

UNRESOLVED_STATIONS_SQL = f"""{_BASE}
SELECT DISTINCT body, station, 'no_valid_coordinate_anywhere' AS issue_type
FROM resolved WHERE coord_source = 'unresolved'"""

COORDINATE_ISSUE_REPORT_SQL = f"""{_BASE_MEDIANS}
SELECT * FROM outliers
UNION ALL
SELECT DISTINCT body, station, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT),
       'no_valid_coordinate_anywhere'
FROM resolved WHERE coord_source = 'unresolved'"""

STATION_DIMENSION_SQL = f"""{_BASE_MEDIANS}
SELECT s.body, s.station, n.canonical_name, coalesce(n.has_variants, false) AS has_variants,
       c.lat_canonical, c.lon_canonical, coalesce(c.n_valid_readings, 0) AS n_valid_readings,
       CASE WHEN o.station IS NOT NULL THEN 'outlier' WHEN c.lat_canonical IS NULL THEN 'unresolved' ELSE 'ok' END
         AS position_status,
       s.n_rows
FROM (SELECT body, station, count(*) AS n_rows FROM scanned
      WHERE body IS NOT NULL AND station IS NOT NULL GROUP BY body, station) s
LEFT JOIN names n ON s.station = n.station
LEFT JOIN coords c ON s.body = c.body AND s.station = c.station
LEFT JOIN outliers o ON s.body = o.body AND s.station = o.station"""

COLLAPSE_REPLICATES_MEAN_SQL = f"{_CLEAN_MEAN} SELECT * FROM clean"

COLLAPSE_REPLICATES_LATEST_SQL = f"{_BASE},\n{_clean_cte('last(value ORDER BY line_no)')} SELECT * FROM clean"

COLLAPSE_NULL_ON_CONFLICT_SQL = (
    f"{_BASE},\n{_clean_cte('avg(value)', conflict_value_null=True)} SELECT * FROM clean"
)

COLLAPSE_DROP_UNPARSED_SQL = f"{_BASE},\n{_clean_cte('avg(value)', where='AND value IS NOT NULL')} SELECT * FROM clean"

UNIT_CONFLICT_GROUPS_SQL = f"""{_TYPED_ONLY}
SELECT {_KEY},
       CAST(count(DISTINCT unit) + max(CASE WHEN unit IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS n_units,
       count(*) AS n_rows,
       coalesce(list_sort(list_distinct(list(unit))), []) AS units
FROM typed WHERE {_COMPLETE}
GROUP BY {_KEY}
HAVING count(DISTINCT unit) + max(CASE WHEN unit IS NULL THEN 1 ELSE 0 END) > 1"""

UNIT_CONFLICT_ROWS_SQL = f"""{_BASE},
conflicts AS (
  SELECT {_KEY} FROM typed WHERE {_COMPLETE} GROUP BY {_KEY}
  HAVING count(DISTINCT unit) + max(CASE WHEN unit IS NULL THEN 1 ELSE 0 END) > 1
)
SELECT line_no, r.body, r.matrix, r.station, r.parameter, r.sample_date, place_name, value_raw, value, unit,
       lat_final, lon_final, coord_source, year, semester, lab, criterion
FROM resolved r SEMI JOIN conflicts k
  ON r.body = k.body AND r.matrix = k.matrix AND r.station = k.station AND r.parameter = k.parameter
 AND r.sample_date = k.sample_date"""

COLLAPSE_STATS_SQL = f"""{_BASE},
{_clean_cte('avg(value)')}
SELECT (SELECT count(*) FROM enriched) AS rows_in,
       (SELECT count(*) FROM enriched WHERE NOT ({_COMPLETE})) AS rows_null_key,
       (SELECT count(*) FROM clean) AS rows_out,
       (SELECT count(*) FROM clean WHERE n_source_rows > 1) AS groups_with_replicates,
       (SELECT coalesce(sum(n_source_rows), 0) FROM clean WHERE unidad = {_quote(CONFLICT_MARKER)})
         AS rows_in_conflict"""

_PUBLISH_LIST = ", ".join(_quote(b) for b in PUBLISH_BODIES)

PUBLISHED_CTE = f"""published AS (
  SELECT body AS cuerpo_de_agua, matrix AS matriz, station AS estacion_poal, parameter AS parametro,
         sample_date AS fecha, valor, unidad, lat, lon, coord_source, anio, semestre, laboratorio,
         CAST(n_source_rows AS INTEGER) AS n_source_rows
  FROM clean WHERE upper(body) IN ({_PUBLISH_LIST}) AND sample_date IS NOT NULL
)"""

PUBLISHED_READINGS_SQL = f"{_CLEAN_MEAN},\n{PUBLISHED_CTE} SELECT * FROM published"

DUPLICATE_PUBLISH_KEYS_SQL = f"""{_CLEAN_MEAN},
{PUBLISHED_CTE}
SELECT cuerpo_de_agua, estacion_poal, parametro, fecha, count(*) AS n_rows,
       list_sort(list_distinct(list(matriz))) AS matrices
FROM published
WHERE cuerpo_de_agua IS NOT NULL AND estacion_poal IS NOT NULL AND parametro IS NOT NULL AND fecha IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

LATEST_READING_PER_STATION_PARAMETER_SQL = f"""{_CLEAN_MEAN}
SELECT body, matrix, station, parameter, max(sample_date) AS sample_date,
       last(valor ORDER BY sample_date) AS valor, last(unidad ORDER BY sample_date) AS unidad,
       last(lat ORDER BY sample_date) AS lat, last(lon ORDER BY sample_date) AS lon,
       count(DISTINCT sample_date) AS n_dates
FROM clean GROUP BY body, matrix, station, parameter"""

YEARLY_PARAMETER_SUMMARY_SQL = f"""{_CLEAN_MEAN}
SELECT body, matrix, parameter, unidad, CAST(year(sample_date) AS INTEGER) AS year, count(*) AS n_readings,
       count(DISTINCT station) AS n_stations, avg(valor) AS mean_value, min(valor) AS min_value,
       max(valor) AS max_value
FROM clean WHERE valor IS NOT NULL GROUP BY ALL"""

STATION_COVERAGE_SQL = f"""{_CLEAN_MEAN}
SELECT body, station, min(sample_date) AS first_date, max(sample_date) AS last_date,
       count(DISTINCT sample_date) AS n_dates, count(DISTINCT parameter) AS n_parameters,
       count(*) AS n_clean_rows, count(*) FILTER (WHERE n_source_rows > 1) / count(*) AS replicate_share
FROM clean GROUP BY body, station"""

REPLICATE_SPREAD_SQL = f"""{_CLEAN_MEAN}
SELECT body, matrix, station, parameter, sample_date, valor, value_range, n_source_rows, unidad,
       value_range / abs(valor) AS relative_spread
FROM clean WHERE n_source_rows > 1 AND valor IS NOT NULL AND valor <> 0 AND value_range / abs(valor) > 0.5"""

PUBLISHED_READINGS_BY_BODY_SQL = """SELECT cuerpo_de_agua, matriz, parametro, count(*) AS n_rows,
       count(DISTINCT estacion_poal) AS n_stations, min(fecha) AS first_fecha, max(fecha) AS last_fecha,
       count(*) FILTER (WHERE coord_source = 'unresolved') AS n_unresolved,
       count(*) FILTER (WHERE starts_with(unidad, 'CONFLICT')) AS n_conflict
FROM stored_readings GROUP BY ALL"""

STATION_PARAMETER_TREND_SQL = f"""{_CLEAN_MEAN},
yearly AS (
  SELECT body, matrix, station, parameter, unidad, CAST(year(sample_date) AS INTEGER) AS year,
         median(valor) AS median_value, count(*) AS n_readings
  FROM clean WHERE valor IS NOT NULL GROUP BY ALL
)
SELECT *, lag(year) OVER w AS previous_year, median_value - lag(median_value) OVER w AS change,
       CASE WHEN median_value - lag(median_value) OVER w > 0 THEN 'up'
            WHEN median_value - lag(median_value) OVER w < 0 THEN 'down'
            WHEN median_value - lag(median_value) OVER w = 0 THEN 'flat' END AS direction
FROM yearly
WINDOW w AS (PARTITION BY body, matrix, station, parameter, unidad ORDER BY year)"""

READINGS_RUN_COUNTS_SQL = f"""WITH {SCANNED_CTE}
SELECT (SELECT count(*) FROM scanned), (SELECT count(DISTINCT body) FROM scanned), pf.n_bad_value, pf.n_bad_date,
       np.n_stations, np.n_with_variants, len(np.nameless_stations), uc.n_rows, uc.n_stations,
       (SELECT count(*) FROM ({COORDINATE_OUTLIERS_SQL})), cs.rows_null_key, cs.rows_out, cs.groups_with_replicates,
       cs.rows_in_conflict,
       (SELECT count(*) FROM (SELECT DISTINCT cuerpo_de_agua, estacion_poal, parametro, fecha FROM ({PUBLISHED_READINGS_SQL})))
FROM ({PARSE_FAILURE_COUNTS_SQL}) pf, ({STATION_NAME_PROFILE_SQL}) np, ({UNRESOLVED_COUNTS_SQL}) uc,
     ({COLLAPSE_STATS_SQL}) cs"""

AMBIGUOUS_DECIMAL_REPORT_SQL = f"""WITH {SCANNED_CTE}, {TYPED_CTE},
marked AS (
  SELECT *, coalesce(regexp_full_match(value_raw, '\\s*[+-]?[1-9][0-9]{{0,2}}\\.[0-9]{{3}}\\s*'), false) AS ambiguous FROM typed
),
history AS (
  SELECT body, matrix, station, parameter, unit, count(*) AS n, median(value) AS middle
  FROM marked WHERE NOT ambiguous AND value IS NOT NULL GROUP BY ALL
)
SELECT line_no, body, matrix, station, parameter, unit, value_raw, value, 1000 * value, coalesce(n, 0), middle,
       CASE WHEN abs(middle) > abs(value) * sqrt(1000) THEN 'grouped' WHEN middle IS NOT NULL THEN 'as_read' END
FROM marked LEFT JOIN history USING (body, matrix, station, parameter, unit) WHERE ambiguous"""

REPORT_NEAREST_STATION_SQL = f"""WITH stations AS (
  SELECT body, station, radians(lat_canonical) AS a, radians(lon_canonical) AS b
  FROM ({STATION_DIMENSION_SQL}) WHERE position_status = 'ok'
),
reports AS (SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM report_submissions)),
pairs AS (
  SELECT n, body, station, 2 * 6371 * asin(sqrt(pow(sin((a - radians(lat)) / 2), 2)
         + cos(a) * cos(radians(lat)) * pow(sin((b - radians(lon)) / 2), 2))) AS km
  FROM reports, stations WHERE lat BETWEEN -56 AND -17 AND lon BETWEEN -76 AND -66
),
nearest AS (
  SELECT n, body, station, km FROM (SELECT *, min(km) OVER (PARTITION BY n) AS least FROM pairs) WHERE km <= least + 1e-6
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY body, station) = 1
)
SELECT id, happened_at, report_type, lat, lon, body, station, km FROM reports LEFT JOIN nearest USING (n)"""

BELOW_DETECTION_RANGE_SQL = f"""WITH {SCANNED_CTE}, {TYPED_CTE},
texts AS (SELECT *, regexp_extract(value_raw, '^\\s*<\\s*([0-9.,].*)$', 1) AS limit_text FROM typed),
limits AS (SELECT *, CASE WHEN value IS NULL THEN {_number('limit_text')} END AS top FROM texts)
SELECT body, matrix, parameter, unit, year(sample_date)::INT AS year, count(value) AS n_measured, count(top) AS n_below,
       avg(value) AS mean_measured, avg(coalesce(value, top * 0)) AS mean_low, avg(coalesce(value, top)) AS mean_high
FROM limits
WHERE body IS NOT NULL AND matrix IS NOT NULL AND parameter IS NOT NULL AND unit IS NOT NULL AND sample_date IS NOT NULL
GROUP BY ALL HAVING count(top) > 0"""

READING_VALUE_OUTLIERS_SQL = f"""{_CLEAN_MEAN},
known AS (SELECT * FROM clean WHERE valor IS NOT NULL AND unidad IS DISTINCT FROM {_quote(CONFLICT_MARKER)}),
middles AS (
  SELECT body, matrix, station, parameter, unidad, median(valor) AS median_value, count(*) AS n_history
  FROM known GROUP BY ALL HAVING count(*) >= 10
),
apart AS (
  SELECT k.body, k.matrix, k.station, k.parameter, k.sample_date, k.valor, k.unidad, median_value, n_history,
         CASE WHEN abs(valor - median_value) <= 1e-9 * greatest(abs(valor), abs(median_value)) THEN 0
              ELSE valor - median_value END AS difference
  FROM known k JOIN middles m ON k.body = m.body AND k.matrix = m.matrix AND k.station = m.station
    AND k.parameter = m.parameter AND k.unidad IS NOT DISTINCT FROM m.unidad
),
mads AS (SELECT body, matrix, station, parameter, unidad, median(abs(difference)) AS mad FROM apart GROUP BY ALL)
SELECT a.body, a.matrix, a.station, a.parameter, sample_date, valor, a.unidad, median_value, mad, n_history,
       CASE WHEN mad > 0 THEN difference / mad END AS deviations
FROM apart a JOIN mads m ON a.body = m.body AND a.matrix = m.matrix AND a.station = m.station
  AND a.parameter = m.parameter AND a.unidad IS NOT DISTINCT FROM m.unidad
WHERE abs(difference) - 20 * mad > 1e-9 * greatest(abs(difference), 20 * mad)"""

BAY_COMPARISON_SQL = f"""{_CLEAN_MEAN},
{PUBLISHED_CTE},
yearly AS (
  SELECT matriz, parametro, unidad, year(fecha)::INT AS year, upper(cuerpo_de_agua) AS body, estacion_poal, median(valor) AS value
  FROM published WHERE valor IS NOT NULL AND unidad IS DISTINCT FROM {_quote(CONFLICT_MARKER)} GROUP BY ALL
),
levels AS (
  SELECT matriz, parametro, unidad, year,
         median(value) FILTER (body NOT IN ('QUINTAY', 'ZAPALLAR')) AS bay_value,
         median(value) FILTER (body IN ('QUINTAY', 'ZAPALLAR')) AS comparison_value,
         count(*) FILTER (body NOT IN ('QUINTAY', 'ZAPALLAR')) AS bay_stations,
         count(*) FILTER (body IN ('QUINTAY', 'ZAPALLAR')) AS comparison_stations
  FROM yearly GROUP BY ALL
)
SELECT *, CASE WHEN comparison_value <> 0 THEN bay_value / comparison_value END AS ratio FROM levels"""

UNSUPPORTED_PUBLISHED_READINGS_SQL = f"""{_CLEAN_MEAN},
{PUBLISHED_CTE},
current AS (
  SELECT station AS estacion_poal, parameter AS parametro, sample_date AS fecha, min(body) AS body, list(body) AS bodies
  FROM clean GROUP BY ALL
)
SELECT id, cuerpo_de_agua, matriz, estacion_poal, parametro, fecha, valor,
       CASE WHEN body IS NULL THEN 'not_in_file' WHEN coalesce(list_contains(bodies, cuerpo_de_agua), false) THEN 'out_of_scope'
            ELSE 'other_body' END AS reason,
       CASE WHEN NOT coalesce(list_contains(bodies, cuerpo_de_agua), false) THEN body END AS current_body
FROM stored_readings s LEFT JOIN current USING (estacion_poal, parametro, fecha)
WHERE NOT EXISTS (SELECT 1 FROM published p WHERE p.cuerpo_de_agua = s.cuerpo_de_agua AND p.estacion_poal = s.estacion_poal
                  AND p.parametro = s.parametro AND p.fecha = s.fecha)"""

READINGS_SQL = {
    "below_detection_range": BELOW_DETECTION_RANGE_SQL,
    "reading_value_outliers": READING_VALUE_OUTLIERS_SQL,
    "bay_comparison": BAY_COMPARISON_SQL,
    "unsupported_published_readings": UNSUPPORTED_PUBLISHED_READINGS_SQL,
    "readings_run_counts": READINGS_RUN_COUNTS_SQL,
    "ambiguous_decimal_report": AMBIGUOUS_DECIMAL_REPORT_SQL,
    "report_nearest_station": REPORT_NEAREST_STATION_SQL,
    "scan_raw_readings": SCAN_RAW_READINGS_SQL,
    "typed_readings": TYPED_READINGS_SQL,
    "parse_failure_counts": PARSE_FAILURE_COUNTS_SQL,
    "parse_failure_report": PARSE_FAILURE_REPORT_SQL,
    "water_body_profile": WATER_BODY_PROFILE_SQL,
    "filter_location_keywords": FILTER_LOCATION_KEYWORDS_SQL,
    "flag_in_bounds": FLAG_IN_BOUNDS_SQL,
    "station_canonical_names": STATION_CANONICAL_NAMES_SQL,
    "station_name_variants": STATION_NAME_VARIANTS_SQL,
    "station_name_profile": STATION_NAME_PROFILE_SQL,
    "readings_with_canonical_name": READINGS_WITH_CANONICAL_NAME_SQL,
    "station_canonical_coordinates": STATION_CANONICAL_COORDINATES_SQL,
    "body_median_position": BODY_MEDIAN_POSITION_SQL,
    "coordinate_outliers": COORDINATE_OUTLIERS_SQL,
    "resolve_coordinates": RESOLVE_COORDINATES_SQL,
    "unresolved_counts": UNRESOLVED_COUNTS_SQL,
    "unresolved_stations": UNRESOLVED_STATIONS_SQL,
    "coordinate_issue_report": COORDINATE_ISSUE_REPORT_SQL,
    "station_dimension": STATION_DIMENSION_SQL,
    "collapse_replicates_mean": COLLAPSE_REPLICATES_MEAN_SQL,
    "collapse_replicates_latest": COLLAPSE_REPLICATES_LATEST_SQL,
    "collapse_null_on_conflict": COLLAPSE_NULL_ON_CONFLICT_SQL,
    "collapse_drop_unparsed": COLLAPSE_DROP_UNPARSED_SQL,
    "unit_conflict_groups": UNIT_CONFLICT_GROUPS_SQL,
    "unit_conflict_rows": UNIT_CONFLICT_ROWS_SQL,
    "collapse_stats": COLLAPSE_STATS_SQL,
    "published_readings": PUBLISHED_READINGS_SQL,
    "duplicate_publish_keys": DUPLICATE_PUBLISH_KEYS_SQL,
    "latest_reading_per_station_parameter": LATEST_READING_PER_STATION_PARAMETER_SQL,
    "yearly_parameter_summary": YEARLY_PARAMETER_SUMMARY_SQL,
    "station_coverage": STATION_COVERAGE_SQL,
    "replicate_spread": REPLICATE_SPREAD_SQL,
    "published_readings_by_body": PUBLISHED_READINGS_BY_BODY_SQL,
    "station_parameter_trend": STATION_PARAMETER_TREND_SQL,
}
