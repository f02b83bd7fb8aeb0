"""The reports stated in plain SQL, for DuckDB over the raw tables registered as views
(station_catalogue, landed_objects, reading_lines, update_lines).

Each constant states in plain SQL what the report of the same name returns; the tests
run it in DuckDB and compare it with the Spark result. The SQL restates the cleaning
rules independently of the Spark code: candidates, whole-file width check, lenient
integer and strict float typing.
"""

# Typing of one trimmed text: integers drop their fraction, floats accept decimal or
# exponent text and NaN / Inf / Infinity.
_T = "trim({x}, ' \t\n\r\f\v')"
_INT = (
    "CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST("
    "CASE WHEN split_part({t}, '.', 1) IN ('', '+', '-') THEN '0' ELSE split_part({t}, '.', 1) END"
    " AS INTEGER) END"
)
_FLOAT = (
    "CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST({t} AS FLOAT) "
    "WHEN regexp_full_match(lower({t}), '[+-]?(nan|inf|infinity)') THEN CASE "
    "WHEN lower({t}) LIKE '%nan' THEN 'nan'::FLOAT WHEN {t} LIKE '-%' THEN '-inf'::FLOAT "
    "ELSE 'inf'::FLOAT END END"
)
_FIELDS = ["year", "month", "tavg", "tmin", "tmax", "prcp", "wspd", "pres", "tsun"]


def _typed(i: int, name: str) -> str:
    t = _T.format(x=f"p[{i + 1}]")
    rule = _INT if name in ("year", "month", "tsun") else _FLOAT
    return rule.format(t=t) + f" AS {name}"


# Clean rows with their source object and line (CTE chain ending in clean_rows).
CLEAN_ROWS_CTE = f"""
candidates AS (
    SELECT object_key, content_encoding IS NOT NULL AS is_gzip,
           regexp_extract(object_key, '[^/]+$') AS file_name, landed_at
    FROM landed_objects
    WHERE starts_with(object_key, 'raw_readings_data/')
      AND strpos(substr(object_key, 19), '/') = 0
      AND regexp_extract(object_key, '[^/]+$') LIKE '%.gz'
      AND NOT starts_with(regexp_extract(object_key, '[^/]+$'), '_')
      AND NOT starts_with(regexp_extract(object_key, '[^/]+$'), '.')
),
texts AS (
    SELECT l.object_key, l.line_no, regexp_replace(l.line, '\\r$', '') AS text
    FROM reading_lines l JOIN candidates c USING (object_key)
    WHERE trim(regexp_replace(l.line, '\\r$', ''), ' \t\n\r\f\v') <> ''
),
first_width AS (
    SELECT object_key, arg_min(len(string_split(text, ',')), line_no) AS w FROM texts GROUP BY 1
),
verdicts AS (
    SELECT c.object_key, split_part(c.file_name, '.', 1) AS station_id,
           CASE WHEN NOT c.is_gzip THEN 'not_gzip' WHEN f.w IS NULL THEN 'no_lines'
                WHEN f.w <> 9 THEN 'bad_width' END AS reason,
           CASE WHEN c.is_gzip AND f.w IS NOT NULL AND f.w <> 9 THEN f.w END AS width
    FROM candidates c LEFT JOIN first_width f USING (object_key)
),
clean_rows AS (
    SELECT {", ".join(_typed(i, n) for i, n in enumerate(_FIELDS))},
           station_id, object_key, line_no
    FROM (SELECT v.station_id, t.object_key, t.line_no, string_split(t.text, ',') AS p
          FROM texts t JOIN verdicts v USING (object_key) WHERE v.reason IS NULL)
),
clean_readings AS (
    SELECT year, month, tavg, tmin, tmax, prcp, wspd, pres, tsun, station_id FROM clean_rows
),
stations AS (
    SELECT id, name.en AS english_name, country, region, location.latitude AS latitude,
           location.longitude AS longitude, location.elevation AS elevation, timezone,
           inventory.daily.start AS start, inventory.daily."end" AS "end"
    FROM station_catalogue
    WHERE inventory.daily.start IS NOT NULL AND inventory.daily."end" IS NOT NULL
),
countries AS (SELECT DISTINCT id, country FROM stations WHERE id IS NOT NULL),
deduped AS (
    SELECT year, month, v.tavg AS tavg, v.tmin AS tmin, v.tmax AS tmax, v.prcp AS prcp,
           v.wspd AS wspd, v.pres AS pres, v.tsun AS tsun, station_id
    FROM (SELECT station_id, year, month,
                 arg_max({{'tavg': tavg, 'tmin': tmin, 'tmax': tmax, 'prcp': prcp, 'wspd': wspd,
                          'pres': pres, 'tsun': tsun}}, (object_key, line_no)) AS v
          FROM clean_rows
          WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
          GROUP BY station_id, year, month)
)
"""


def _with(body: str) -> str:
    return "WITH " + CLEAN_ROWS_CTE + body


def _ok(c: str) -> str:
    """The value when it is neither null nor NaN, else null."""
    return f"CASE WHEN NOT isnan({c}) THEN {c} END"


CLEAN_READINGS = _with("SELECT * FROM clean_readings")

REJECTED_READING_FILES = _with("SELECT object_key, reason, width FROM verdicts WHERE reason IS NOT NULL")

DEDUPE_READINGS = _with("SELECT * FROM deduped")

CLEAN_STATIONS_FROM_TABLE = _with("SELECT * FROM stations")

STATION_IDS_TO_FETCH = _with("SELECT DISTINCT id FROM stations WHERE id IS NOT NULL")

COUNTRY_YEAR_CLIMATE = _with(
    f"""
SELECT c.country, r.year, count(DISTINCT r.station_id) AS n_stations, count(*) AS n_months,
       avg({_ok('r.tavg')}::DOUBLE) AS avg_tavg, min({_ok('r.tmin')}) AS min_tmin,
       max({_ok('r.tmax')}) AS max_tmax, sum({_ok('r.prcp')}::DOUBLE) AS total_prcp
FROM clean_readings r JOIN countries c ON r.station_id = c.id
GROUP BY c.country, r.year
"""
)

TIME_DIMENSION = _with(
    """
SELECT year, month,
       CASE WHEN month BETWEEN 1 AND 12 AND year BETWEEN 1 AND 9999 THEN make_date(year, month, 1) END
           AS month_start,
       CASE WHEN month BETWEEN 1 AND 12 THEN (month - 1) // 3 + 1 END AS quarter,
       count(*) AS n_readings
FROM clean_readings WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month
"""
)

STATION_YEAR_SUMMARY = _with(
    f"""
SELECT station_id, year, count(*) AS n_rows, count({_ok('tavg')}) AS n_tavg,
       avg({_ok('tavg')}::DOUBLE) AS avg_tavg, min({_ok('tmin')}) AS min_tmin,
       max({_ok('tmax')}) AS max_tmax, sum({_ok('prcp')}::DOUBLE) AS total_prcp,
       avg({_ok('wspd')}::DOUBLE) AS avg_wspd
FROM clean_readings GROUP BY station_id, year
"""
)

DATA_COMPLETENESS = _with(
    f"""
SELECT station_id, year, count(*)::INT AS months_present, count({_ok('tavg')})::INT AS tavg_months,
       count({_ok('prcp')})::INT AS prcp_months, count({_ok('tavg')}) = 12 AS complete
FROM deduped GROUP BY station_id, year
"""
)

ORPHAN_READINGS = _with(
    """
SELECT r.station_id, count(*) AS n_rows,
       r.station_id IN (SELECT id FROM station_catalogue WHERE id IS NOT NULL) AS in_catalogue
FROM clean_readings r
WHERE r.station_id NOT IN (SELECT id FROM stations WHERE id IS NOT NULL)
GROUP BY r.station_id
"""
)

STATIONS_WITHOUT_READINGS = _with(
    """
SELECT DISTINCT id, country FROM stations
WHERE id IS NOT NULL AND id NOT IN (SELECT station_id FROM clean_readings)
"""
)

HEAVY_READINGS_STATIONS = _with(
    """
SELECT (row_number() OVER (ORDER BY n_rows DESC, station_id))::INT AS rank, station_id, n_rows,
       n_rows / (SELECT count(*) FROM clean_readings)::DOUBLE AS share
FROM (SELECT station_id, count(*) AS n_rows FROM clean_readings GROUP BY 1)
QUALIFY rank <= 20
"""
)

STATION_MONTHLY_NORMALS = _with(
    f"""
SELECT station_id, month, count({_ok('tavg')})::INT AS n_years,
       avg({_ok('tavg')}::DOUBLE) AS normal_tavg, avg({_ok('tmin')}::DOUBLE) AS normal_tmin,
       avg({_ok('tmax')}::DOUBLE) AS normal_tmax, avg({_ok('prcp')}::DOUBLE) AS normal_prcp,
       CASE WHEN count({_ok('tavg')}) >= 2 THEN stddev_samp({_ok('tavg')}::DOUBLE) END AS sd_tavg
FROM deduped WHERE year BETWEEN 1991 AND 2020
GROUP BY station_id, month HAVING count({_ok('tavg')}) >= 1
"""
)

MEDIAN_TAVG_BY_COUNTRY_MONTH = _with(
    f"""
SELECT c.country, d.month, count(*) AS n_values,
       quantile_cont(d.tavg::DOUBLE, 0.25) AS p25, quantile_cont(d.tavg::DOUBLE, 0.5) AS median,
       quantile_cont(d.tavg::DOUBLE, 0.75) AS p75
FROM deduped d JOIN countries c ON d.station_id = c.id
WHERE {_ok('d.tavg')} IS NOT NULL
GROUP BY c.country, d.month
"""
)

WARMEST_MONTHS_TOP_K = _with(
    f"""
SELECT country, rank::INT AS rank, station_id, year, month, tavg FROM (
    SELECT c.country, d.station_id, d.year, d.month, d.tavg,
           row_number() OVER (PARTITION BY c.country
                              ORDER BY d.tavg DESC, d.station_id, d.year, d.month) AS rank
    FROM deduped d JOIN countries c ON d.station_id = c.id
    WHERE {_ok('d.tavg')} IS NOT NULL
) WHERE rank <= 10
"""
)

COUNTRY_REGION_ROLLUP = _with(
    f"""
SELECT (CASE grouping(s.country, s.region) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END)::INT AS level,
       s.country, s.region, count(*) AS n_rows, count(DISTINCT r.station_id) AS n_stations,
       avg({_ok('r.tavg')}::DOUBLE) AS avg_tavg
FROM clean_readings r
JOIN (SELECT DISTINCT id, country, region FROM stations WHERE id IS NOT NULL) s ON r.station_id = s.id
GROUP BY ROLLUP (s.country, s.region)
"""
)

MISSING_MONTH_GAPS = _with(
    """
SELECT station_id, ((prev + 1) // 12)::INT AS gap_start_year, ((prev + 1) % 12 + 1)::INT AS gap_start_month,
       ((idx - 1) // 12)::INT AS gap_end_year, ((idx - 1) % 12 + 1)::INT AS gap_end_month,
       (idx - prev - 1)::INT AS n_missing
FROM (SELECT station_id, year * 12 + month - 1 AS idx,
             lag(year * 12 + month - 1) OVER (PARTITION BY station_id ORDER BY year, month) AS prev
      FROM deduped)
WHERE idx - prev > 1
"""
)

CAST_READING_VALUES = (
    "SELECT text, "
    + _INT.format(t=_T.format(x="text"))
    + " AS as_int, "
    + _FLOAT.format(t=_T.format(x="text"))
    + " AS as_float FROM (SELECT DISTINCT unnest(string_split(regexp_replace(line, '\\r$', ''), ',')) AS text"
    " FROM reading_lines)"
)

DELIVERY_VOLUME_BY_DAY = r"""
SELECT strptime(regexp_extract(object_key, '(\d{4}-\d{2}-\d{2})/[^/]*$', 1), '%Y-%m-%d')::DATE AS batch_date,
       count(DISTINCT object_key) AS n_objects, count(*) AS n_lines,
       count(DISTINCT split_part(regexp_extract(object_key, '[^/]+$'), '.', 1)) AS n_stations,
       max(delivered_at) AS last_delivered_at
FROM update_lines GROUP BY 1
"""

LATE_DELIVERY_REPORT = r"""
SELECT object_key, station_id, batch_date, delivered_at, days_late FROM (
    SELECT object_key, split_part(regexp_extract(object_key, '[^/]+$'), '.', 1) AS station_id,
           strptime(regexp_extract(object_key, '(\d{4}-\d{2}-\d{2})/[^/]*$', 1), '%Y-%m-%d')::DATE AS batch_date,
           max(delivered_at) AS delivered_at,
           (max(timezone('UTC', delivered_at))::DATE - batch_date)::INT AS days_late
    FROM update_lines GROUP BY object_key
) WHERE days_late > 0
"""

def _conformed(prefix: str = "") -> str:
    """Measures rounded to two decimals, NaN and infinities as null."""
    cols = []
    for c in _FIELDS:
        if c in ("year", "month", "tsun"):
            cols.append(f"{prefix}{c} AS {c}")
        else:
            cols.append(
                f"CASE WHEN isfinite({prefix}{c}) THEN round({prefix}{c}::DOUBLE, 2)::DECIMAL(18,2) END AS {c}"
            )
    return ", ".join(cols) + f", {prefix}station_id AS station_id"


# The loaded readings table: clean rows of the covered stations' own files, conformed.
FETCHED_TABLE_CTE = f""",
fetched AS (
    SELECT {_conformed("r.")}
    FROM clean_rows r
    WHERE r.object_key = 'raw_readings_data/' || r.station_id || '.csv.gz'
      AND r.station_id IN (SELECT id FROM stations WHERE id IS NOT NULL)
),
delivery_texts AS (
    SELECT object_key, line_no, delivered_at, regexp_replace(line, '\r$', '') AS text
    FROM update_lines WHERE trim(regexp_replace(line, '\r$', ''), ' 	

') <> ''
),
delivery_ok AS (
    SELECT object_key FROM delivery_texts GROUP BY 1
    HAVING arg_min(len(string_split(text, ',')), line_no) = 9
),
delivery_rows AS (
    SELECT {", ".join(_typed(i, n) for i, n in enumerate(_FIELDS))},
           split_part(regexp_extract(object_key, '[^/]+$'), '.', 1) AS station_id,
           object_key, line_no, delivered_at
    FROM (SELECT t.*, string_split(t.text, ',') AS p FROM delivery_texts t
          WHERE t.object_key IN (SELECT object_key FROM delivery_ok))
),
winners AS (
    SELECT * FROM delivery_rows WHERE year IS NOT NULL AND month IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, year, month
                               ORDER BY delivered_at DESC, object_key DESC, line_no DESC) = 1
),
refreshed AS (
    SELECT * FROM fetched f
    WHERE NOT EXISTS (SELECT 1 FROM winners w
                      WHERE w.station_id = f.station_id AND w.year = f.year AND w.month = f.month)
    UNION ALL
    SELECT {_conformed("w.")} FROM winners w
)
"""

LOADED_READINGS = _with(FETCHED_TABLE_CTE + f"SELECT {_conformed()} FROM clean_readings")

READINGS_COUNT = _with(FETCHED_TABLE_CTE + "SELECT count(*) AS n_rows FROM fetched")

FETCHED_READINGS_TABLE = _with(FETCHED_TABLE_CTE + "SELECT * FROM fetched")

# The cleaning rules over the files renewed or added at the source since the first fetch.
_LATER_ROWS_CTE = (
    CLEAN_ROWS_CTE.replace("landed_objects", "later_objects").replace("reading_lines", "later_lines").replace("landed_at", "modified_at")
)
REPLACED_READINGS = f"""
WITH old AS ({FETCHED_READINGS_TABLE}),
fresh AS (
    WITH {_LATER_ROWS_CTE}
    SELECT {_conformed()} FROM clean_rows WHERE object_key = 'raw_readings_data/' || station_id || '.csv.gz'
),
replaced AS (
    WITH {_LATER_ROWS_CTE}
    SELECT station_id FROM verdicts
    WHERE reason IS NULL AND object_key = 'raw_readings_data/' || station_id || '.csv.gz'
)
SELECT * FROM old WHERE station_id NOT IN (SELECT station_id FROM replaced)
UNION ALL SELECT * FROM fresh
"""

INCREMENTAL_REFRESH = _with(FETCHED_TABLE_CTE + "SELECT * FROM refreshed")

LATEST_STATION_READING = _with(
    FETCHED_TABLE_CTE
    + """
SELECT station_id, year, month, tavg, prcp FROM refreshed
WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
QUALIFY row_number() OVER (PARTITION BY station_id
                           ORDER BY year DESC, month DESC, tavg DESC NULLS LAST) = 1
"""
)

# Report name -> its SQL statement.
SQL_BY_REPORT = {
    "clean_readings": CLEAN_READINGS,
    "rejected_reading_files": REJECTED_READING_FILES,
    "dedupe_readings": DEDUPE_READINGS,
    "station_ids_to_fetch": STATION_IDS_TO_FETCH,
    "country_year_climate": COUNTRY_YEAR_CLIMATE,
    "time_dimension": TIME_DIMENSION,
    "station_year_summary": STATION_YEAR_SUMMARY,
    "data_completeness": DATA_COMPLETENESS,
    "orphan_readings": ORPHAN_READINGS,
    "stations_without_readings": STATIONS_WITHOUT_READINGS,
    "heavy_readings_stations": HEAVY_READINGS_STATIONS,
    "station_monthly_normals": STATION_MONTHLY_NORMALS,
    "median_tavg_by_country_month": MEDIAN_TAVG_BY_COUNTRY_MONTH,
    "warmest_months_top_k": WARMEST_MONTHS_TOP_K,
    "country_region_rollup": COUNTRY_REGION_ROLLUP,
    "missing_month_gaps": MISSING_MONTH_GAPS,
    "cast_reading_values": CAST_READING_VALUES,
    "delivery_volume_by_day": DELIVERY_VOLUME_BY_DAY,
    "late_delivery_report": LATE_DELIVERY_REPORT,
    "fetched_readings_table": FETCHED_READINGS_TABLE,
}

STATION_REPORTING_LATENCY = _with(
    """
, last AS (SELECT station_id, max(year * 12 + month - 1) AS last_idx FROM deduped GROUP BY 1)
SELECT station_id, (last_idx // 12)::INT AS last_year, (last_idx % 12 + 1)::INT AS last_month,
       greatest((SELECT last_idx FROM last GROUP BY 1 ORDER BY count(*) DESC, 1 DESC LIMIT 1) - last_idx, 0)::INT
           AS months_behind
FROM last
"""
)

COUNTRY_ANNUAL_ANOMALY = _with(
    f"""
, years AS (
    SELECT station_id, year, avg({_ok('tavg')}::DOUBLE) AS annual_tavg FROM deduped
    GROUP BY station_id, year HAVING count({_ok('tavg')}) = 12
), base AS (
    SELECT station_id, avg(annual_tavg) AS normal FROM years WHERE year BETWEEN 1991 AND 2020
    GROUP BY station_id HAVING count(*) >= 10
)
SELECT c.country, y.year, count(*) AS n_stations, avg(y.annual_tavg - b.normal) AS mean_anomaly
FROM years y JOIN base b USING (station_id) JOIN countries c ON c.id = y.station_id
GROUP BY c.country, y.year
"""
)

SQL_BY_REPORT["station_reporting_latency"] = STATION_REPORTING_LATENCY
SQL_BY_REPORT["country_annual_anomaly"] = COUNTRY_ANNUAL_ANOMALY

STATION_RECORDS = _with(
    f"""
SELECT station_id, month,
       max({_ok('tmax')}) AS record_high,
       arg_max(year, ({_ok('tmax')}, -year)) FILTER (WHERE {_ok('tmax')} IS NOT NULL) AS high_year,
       min({_ok('tmin')}) AS record_low,
       arg_max(year, (-{_ok('tmin')}, -year)) FILTER (WHERE {_ok('tmin')} IS NOT NULL) AS low_year
FROM deduped GROUP BY station_id, month
HAVING max({_ok('tmax')}) IS NOT NULL OR min({_ok('tmin')}) IS NOT NULL
"""
)

RUNNING_RECORD_HIGHS = _with(
    f"""
SELECT station_id, year, month, tmax, previous_record FROM (
    SELECT station_id, year, month, tmax,
           max(tmax) OVER (PARTITION BY station_id ORDER BY year, month
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_record
    FROM deduped WHERE {_ok('tmax')} IS NOT NULL
) WHERE previous_record IS NULL OR tmax > previous_record
"""
)

ROLLING_12M_PRECIPITATION = _with(
    f"""
SELECT station_id, year, month,
       sum({_ok('prcp')}::DOUBLE) OVER w AS prcp_12m,
       count({_ok('prcp')}) OVER w::INT AS months_with_prcp
FROM deduped
WINDOW w AS (PARTITION BY station_id ORDER BY year * 12 + month RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
"""
)

YEAR_OVER_YEAR_CHANGE = _with(
    f"""
, years AS (
    SELECT station_id, year, avg({_ok('tavg')}::DOUBLE) AS annual_tavg FROM deduped
    GROUP BY station_id, year HAVING count({_ok('tavg')}) = 12
)
SELECT a.station_id, a.year, a.annual_tavg, a.annual_tavg - b.annual_tavg AS change
FROM years a LEFT JOIN years b ON a.station_id = b.station_id AND b.year = a.year - 1
"""
)

LONGEST_COMPLETE_RUN = _with(
    """
, runs AS (
    SELECT station_id, min(idx) AS first, max(idx) AS last, count(*) AS n FROM (
        SELECT station_id, year * 12 + month - 1 AS idx,
               year * 12 + month - 1 - row_number() OVER (PARTITION BY station_id ORDER BY year, month) AS island
        FROM deduped)
    GROUP BY station_id, island
)
SELECT station_id, (first // 12)::INT AS start_year, (first % 12 + 1)::INT AS start_month,
       (last // 12)::INT AS end_year, (last % 12 + 1)::INT AS end_month, n::INT AS n_months
FROM runs QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY n DESC, first) = 1
"""
)

DRY_SPELL_RUNS = _with(
    f"""
, runs AS (
    SELECT station_id, min(idx) AS first, max(idx) AS last, count(*) AS n, sum(p) AS total_prcp FROM (
        SELECT station_id, year * 12 + month - 1 AS idx, prcp::DOUBLE AS p,
               year * 12 + month - 1 - row_number() OVER (PARTITION BY station_id ORDER BY year, month) AS island
        FROM deduped WHERE {_ok('prcp')} IS NOT NULL AND prcp < 10.0)
    GROUP BY station_id, island
)
SELECT station_id, (first // 12)::INT AS start_year, (first % 12 + 1)::INT AS start_month,
       (last // 12)::INT AS end_year, (last % 12 + 1)::INT AS end_month, n::INT AS n_months, total_prcp
FROM runs WHERE n >= 3
"""
)

DUPLICATE_READING_KEYS = _with(
    """
SELECT station_id, year, month, count(*) AS n_rows,
       count(DISTINCT (tavg, tmin, tmax, prcp, wspd, pres, tsun)) AS n_versions,
       count(DISTINCT object_key) AS n_objects
FROM clean_rows WHERE year IS NOT NULL AND month IS NOT NULL
GROUP BY station_id, year, month HAVING count(*) > 1
"""
)

QUARANTINE_BAD_READINGS = _with(
    f"""
SELECT year, month, tavg, tmin, tmax, prcp, wspd, pres, tsun, station_id, object_key, line_no,
       CASE WHEN year IS NULL THEN 'no_year'
            WHEN month IS NULL OR month NOT BETWEEN 1 AND 12 THEN 'bad_month'
            ELSE 'tmin_above_tmax' END AS reason
FROM clean_rows
WHERE year IS NULL OR month IS NULL OR month NOT BETWEEN 1 AND 12
   OR ({_ok('tmin')} IS NOT NULL AND {_ok('tmax')} IS NOT NULL AND tmin > tmax)
"""
)

STATION_COVERAGE = _with(
    """
, span AS (
    SELECT station_id, min(year * 12 + month - 1) AS first, max(year * 12 + month - 1) AS last,
           count(*) AS n_months
    FROM deduped GROUP BY station_id
), inv AS (
    SELECT id, min(inventory.monthly.start) AS inv_start, max(inventory.monthly."end") AS inv_end
    FROM station_catalogue WHERE id IS NOT NULL GROUP BY id
)
SELECT s.station_id, (first // 12)::INT AS first_year, (first % 12 + 1)::INT AS first_month,
       (last // 12)::INT AS last_year, (last % 12 + 1)::INT AS last_month, n_months, inv_start, inv_end,
       CASE WHEN inv_start IS NOT NULL AND inv_end IS NOT NULL
            THEN first // 12 >= inv_start AND last // 12 <= inv_end END AS within_inventory
FROM span s LEFT JOIN inv ON inv.id = s.station_id
"""
)

SQL_BY_REPORT.update(
    {
        "station_records": STATION_RECORDS,
        "running_record_highs": RUNNING_RECORD_HIGHS,
        "rolling_12m_precipitation": ROLLING_12M_PRECIPITATION,
        "year_over_year_change": YEAR_OVER_YEAR_CHANGE,
        "longest_complete_run": LONGEST_COMPLETE_RUN,
        "dry_spell_runs": DRY_SPELL_RUNS,
        "duplicate_reading_keys": DUPLICATE_READING_KEYS,
        "station_coverage": STATION_COVERAGE,
        "quarantine_bad_readings": QUARANTINE_BAD_READINGS,
    }
)

# Station locations: one valid location per id; ids with several are left out.
_LOCATIONS = """
, locations AS (
    SELECT id, any_value(latitude) AS latitude, any_value(longitude) AS longitude,
           any_value(elevation) AS elevation
    FROM (SELECT DISTINCT id, latitude, longitude, elevation FROM stations
          WHERE id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
    GROUP BY id HAVING count(*) = 1
)
"""

HEMISPHERE_SEASON_SUMMARY = _with(
    _LOCATIONS
    + f"""
SELECT CASE WHEN l.latitude >= 0 THEN 'north' ELSE 'south' END AS hemisphere,
       (CASE WHEN d.month = 12 THEN d.year + 1 ELSE d.year END)::INT AS season_year,
       CASE WHEN l.latitude >= 0 THEN ['winter', 'spring', 'summer', 'autumn'][(d.month % 12) // 3 + 1]
            ELSE ['summer', 'autumn', 'winter', 'spring'][(d.month % 12) // 3 + 1] END AS season,
       count(*) AS n_rows, avg({_ok('d.tavg')}::DOUBLE) AS avg_tavg, avg({_ok('d.prcp')}::DOUBLE) AS avg_prcp
FROM deduped d JOIN locations l ON d.station_id = l.id
GROUP BY 1, 2, 3
"""
)

LATITUDE_BAND_SUMMARY = _with(
    _LOCATIONS
    + f"""
SELECT least(floor(l.latitude / 10) * 10, 80)::INT AS band_start, (floor(d.year / 10) * 10)::INT AS decade,
       count(DISTINCT d.station_id) AS n_stations, count({_ok('d.tavg')}) AS n_values,
       avg({_ok('d.tavg')}::DOUBLE) AS avg_tavg
FROM deduped d JOIN locations l ON d.station_id = l.id
GROUP BY 1, 2 HAVING count({_ok('d.tavg')}) > 0
"""
)

ELEVATION_BAND_SUMMARY = _with(
    _LOCATIONS
    + f"""
SELECT (floor(l.elevation / 500) * 500)::BIGINT AS band_start, count(DISTINCT d.station_id) AS n_stations,
       count({_ok('d.tavg')}) AS n_values, avg({_ok('d.tavg')}::DOUBLE) AS avg_tavg
FROM deduped d JOIN locations l ON d.station_id = l.id
WHERE l.elevation IS NOT NULL
GROUP BY 1 HAVING count({_ok('d.tavg')}) > 0
"""
)

GRID_CELL_CLIMATE = _with(
    _LOCATIONS
    + f"""
SELECT floor(l.latitude)::INT AS cell_lat, floor(l.longitude)::INT AS cell_lon, d.year,
       count(DISTINCT d.station_id) AS n_stations, avg({_ok('d.tavg')}::DOUBLE) AS avg_tavg,
       avg({_ok('d.prcp')}::DOUBLE) AS avg_prcp
FROM deduped d JOIN locations l ON d.station_id = l.id
GROUP BY 1, 2, 3
"""
)

ELEVATION_TEMPERATURE_CORRELATION = _with(
    _LOCATIONS
    + f"""
, means AS (
    SELECT station_id, avg({_ok('tavg')}::DOUBLE) AS station_mean FROM deduped
    WHERE year BETWEEN 1991 AND 2020 GROUP BY 1 HAVING count({_ok('tavg')}) > 0
)
SELECT c.country, count(*) AS n_stations,
       CASE WHEN stddev_pop(l.elevation::DOUBLE) > 0 AND stddev_pop(m.station_mean) > 0
            THEN corr(l.elevation::DOUBLE, m.station_mean) END AS corr
FROM means m JOIN locations l ON l.id = m.station_id JOIN countries c ON c.id = m.station_id
WHERE l.elevation IS NOT NULL
GROUP BY c.country HAVING count(*) >= 3
"""
)

MONTHLY_COUNTRY_TIMESERIES = _with(
    f"""
SELECT c.country, d.year, d.month, count(DISTINCT d.station_id) AS n_stations,
       avg({_ok('d.tavg')}::DOUBLE) AS avg_tavg, avg({_ok('d.prcp')}::DOUBLE) AS avg_prcp,
       max({_ok('d.tmax')}) AS max_tmax, min({_ok('d.tmin')}) AS min_tmin
FROM deduped d JOIN countries c ON d.station_id = c.id
GROUP BY 1, 2, 3
"""
)

COUNTRY_YEAR_PIVOT = _with(
    f"""
SELECT c.country, d.year, {", ".join(f"avg({_ok('d.tavg')}::DOUBLE) FILTER (WHERE d.month = {m}) AS m{m:02d}" for m in range(1, 13))}
FROM deduped d JOIN countries c ON d.station_id = c.id
GROUP BY 1, 2 HAVING count({_ok('d.tavg')}) > 0
"""
)

_NORMALS = f"""
, normals AS (
    SELECT station_id, month, count({_ok('tavg')}) AS n_years, avg({_ok('tavg')}::DOUBLE) AS normal_tavg,
           CASE WHEN count({_ok('tavg')}) >= 2 THEN stddev_samp({_ok('tavg')}::DOUBLE) END AS sd_tavg
    FROM deduped WHERE year BETWEEN 1991 AND 2020 GROUP BY 1, 2 HAVING count({_ok('tavg')}) >= 1
), anomalies AS (
    SELECT d.station_id, d.year, d.month, d.tavg, n.normal_tavg, d.tavg::DOUBLE - n.normal_tavg AS anomaly
    FROM deduped d JOIN normals n USING (station_id, month)
    WHERE {_ok('d.tavg')} IS NOT NULL AND n.n_years >= 10
)
"""

MONTHLY_ANOMALIES = _with(_NORMALS + "SELECT * FROM anomalies")

EXTREME_ANOMALY_MONTHS = _with(
    _NORMALS
    + """
SELECT a.station_id, a.year, a.month, a.anomaly, a.anomaly / n.sd_tavg AS z,
       CASE WHEN a.anomaly > 0 THEN 'warm' ELSE 'cold' END AS direction
FROM anomalies a JOIN normals n USING (station_id, month)
WHERE n.sd_tavg > 0 AND abs(a.anomaly) > 2 * n.sd_tavg
"""
)

STATION_WARMING_TREND = _with(
    f"""
, years AS (
    SELECT station_id, year, avg({_ok('tavg')}::DOUBLE) AS annual_tavg FROM deduped
    GROUP BY station_id, year HAVING count({_ok('tavg')}) = 12
)
SELECT station_id, count(*)::INT AS n_years, 10 * regr_slope(annual_tavg, year) AS slope_per_decade,
       avg(annual_tavg) + regr_slope(annual_tavg, year) * (2000 - avg(year)) AS intercept,
       min(year) AS first_year, max(year) AS last_year
FROM years GROUP BY station_id HAVING count(*) >= 20
"""
)

READINGS_OUTSIDE_INVENTORY = _with(
    """
, spans AS (
    SELECT id, inventory.monthly.start AS s, inventory.monthly."end" AS e FROM station_catalogue
    WHERE id IS NOT NULL AND inventory.monthly.start IS NOT NULL AND inventory.monthly."end" IS NOT NULL
)
SELECT d.station_id, d.year, d.month FROM deduped d
WHERE d.station_id IN (SELECT id FROM spans)
  AND NOT EXISTS (SELECT 1 FROM spans p WHERE p.id = d.station_id AND d.year BETWEEN p.s AND p.e)
"""
)

CATALOGUE_ID_CONFLICTS = """
SELECT id, count(*) AS n_records, count(DISTINCT c) AS n_versions,
       count(*) FILTER (WHERE inventory.daily.start IS NOT NULL AND inventory.daily."end" IS NOT NULL)
           AS passing_records
FROM (SELECT *, (id, name, country, region, identifiers, location, timezone, inventory) AS c
      FROM station_catalogue)
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

STATION_DENSITY_BY_COUNTRY = _with(
    """
, recs AS (
    SELECT id, country,
           inventory.daily.start IS NOT NULL AND inventory.daily."end" IS NOT NULL AS covered
    FROM station_catalogue
)
SELECT country, count(DISTINCT id) AS n_ids, count(DISTINCT id) FILTER (WHERE covered) AS n_covered,
       count(DISTINCT id) FILTER (WHERE covered AND id IN (SELECT station_id FROM clean_readings))
           AS n_with_readings
FROM recs GROUP BY country
"""
)

STATIONS_WITHIN_RADIUS = _with(
    _LOCATIONS
    + """
, pts AS (SELECT id, latitude, longitude FROM (
    SELECT DISTINCT id, latitude, longitude FROM stations
    WHERE id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
    QUALIFY count(*) OVER (PARTITION BY id) = 1)
SELECT * FROM (
    SELECT a.id AS id_a, b.id AS id_b,
           2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0,
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))) AS distance_km
    FROM pts a JOIN pts b ON a.id < b.id)
WHERE distance_km <= 25.0
"""
)

LIST_RAW_FILES = r"""
SELECT object_key, regexp_extract(object_key, '[^/]+$') AS file_name,
       split_part(regexp_extract(object_key, '[^/]+$'), '.', 1) AS station_id, landed_at,
       regexp_extract(object_key, '[^/]+$') LIKE '%.gz'
         AND NOT starts_with(regexp_extract(object_key, '[^/]+$'), '_')
         AND NOT starts_with(regexp_extract(object_key, '[^/]+$'), '.') AS is_candidate
FROM landed_objects
WHERE starts_with(object_key, 'raw_readings_data/') AND strpos(substr(object_key, 19), '/') = 0
  AND length(object_key) > 18
"""

SQL_BY_REPORT.update(
    {
        "hemisphere_season_summary": HEMISPHERE_SEASON_SUMMARY,
        "latitude_band_summary": LATITUDE_BAND_SUMMARY,
        "elevation_band_summary": ELEVATION_BAND_SUMMARY,
        "grid_cell_climate": GRID_CELL_CLIMATE,
        "elevation_temperature_correlation": ELEVATION_TEMPERATURE_CORRELATION,
        "monthly_country_timeseries": MONTHLY_COUNTRY_TIMESERIES,
        "country_year_pivot": COUNTRY_YEAR_PIVOT,
        "monthly_anomalies": MONTHLY_ANOMALIES,
        "extreme_anomaly_months": EXTREME_ANOMALY_MONTHS,
        "station_warming_trend": STATION_WARMING_TREND,
        "readings_outside_inventory": READINGS_OUTSIDE_INVENTORY,
        "catalogue_id_conflicts": CATALOGUE_ID_CONFLICTS,
        "station_density_by_country": STATION_DENSITY_BY_COUNTRY,
        "stations_within_radius": STATIONS_WITHIN_RADIUS,
        "list_raw_files": LIST_RAW_FILES,
    }
)

_PROFILE_FIELDS = [
    ("id", "id", True),
    ("english_name", "name.en", True),
    ("country", "country", True),
    ("region", "region", True),
    ("latitude", "location.latitude", False),
    ("longitude", "location.longitude", False),
    ("elevation", "location.elevation", False),
    ("timezone", "timezone", True),
    ("start", "inventory.daily.start", True),
    ("end", 'inventory.daily."end"', True),
]

CATALOGUE_FIELD_PROFILE = " UNION ALL ".join(
    f"SELECT '{name}' AS field, count(*) AS n_records, count(*) FILTER (WHERE {path} IS NULL) AS n_null, "
    + (f"count(*) FILTER (WHERE trim({path}, ' \t\n\r\f\v') = '')" if text else "0::BIGINT")
    + f" AS n_empty, count(DISTINCT {path}) AS n_distinct FROM station_catalogue"
    for name, path, text in _PROFILE_FIELDS
)

READINGS_COLUMN_PROFILE = _with(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
        f"count(*) FILTER (WHERE isnan({c}::DOUBLE)) AS n_nan, min({_ok(f'{c}::DOUBLE')}) AS min_value, "
        f"max({_ok(f'{c}::DOUBLE')}) AS max_value, avg({_ok(f'{c}::DOUBLE')}) AS mean_value FROM clean_readings"
        for c in ["tavg", "tmin", "tmax", "prcp", "wspd", "pres", "tsun"]
    )
)


def _failed(i: int, name: str) -> str:
    t = _T.format(x=f"p[{i + 1}]")
    rule = _INT if name in ("year", "month", "tsun") else _FLOAT
    return f"({rule.format(t=t)}) IS NULL"


CAST_FAILURE_AUDIT = _with(
    """
, raw AS (
    SELECT string_split(t.text, ',') AS p FROM texts t JOIN verdicts v USING (object_key) WHERE v.reason IS NULL
)
"""
    + " UNION ALL ".join(
        f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {_T.format(x=f'p[{i + 1}]')} <> '') AS n_text, "
        f"count(*) FILTER (WHERE {_T.format(x=f'p[{i + 1}]')} <> '' AND {_failed(i, n)}) AS n_failed, "
        f"CASE WHEN count(*) FILTER (WHERE {_T.format(x=f'p[{i + 1}]')} <> '') > 0 THEN "
        f"(count(*) FILTER (WHERE {_T.format(x=f'p[{i + 1}]')} <> '' AND {_failed(i, n)}))::DOUBLE / "
        f"count(*) FILTER (WHERE {_T.format(x=f'p[{i + 1}]')} <> '') END AS failure_rate FROM raw"
        for i, n in enumerate(_FIELDS)
    )
)

_STATION_COLS = ["english_name", "country", "region", "latitude", "longitude", "elevation", "timezone", "start", '"end"']

STATION_DIMENSION_CURRENT = _with(
    "SELECT id, "
    + ", ".join(
        f"CASE WHEN count({c}) = count(*) AND min({c}) = max({c}) THEN min({c}) END AS {c}" for c in _STATION_COLS
    )
    + ", count(DISTINCT (english_name, country, region, latitude, longitude, elevation, timezone, start, \"end\"))"
    " AS n_versions FROM stations WHERE id IS NOT NULL GROUP BY id"
)

STAR_JOIN = _with(
    "SELECT r.*, " + ", ".join(f"s.{c}" for c in _STATION_COLS)
    + " FROM clean_readings r JOIN stations s ON r.station_id = s.id"
)

NEAREST_STATIONS = _with(
    """
, pts AS (SELECT id, latitude, longitude FROM (
    SELECT DISTINCT id, latitude, longitude FROM stations
    WHERE id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
    QUALIFY count(*) OVER (PARTITION BY id) = 1)
SELECT id, rank::INT AS rank, neighbour_id, distance_km FROM (
    SELECT a.id, b.id AS neighbour_id,
           2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0,
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))) AS distance_km,
           row_number() OVER (PARTITION BY a.id ORDER BY distance_km, b.id) AS rank
    FROM pts a JOIN pts b ON a.id <> b.id)
WHERE rank <= 3
"""
)

SQL_BY_REPORT.update(
    {
        "catalogue_field_profile": CATALOGUE_FIELD_PROFILE,
        "readings_column_profile": READINGS_COLUMN_PROFILE,
        "cast_failure_audit": CAST_FAILURE_AUDIT,
        "station_dimension_current": STATION_DIMENSION_CURRENT,
        "star_join": STAR_JOIN,
        "nearest_stations": NEAREST_STATIONS,
    }
)

FETCH_REQUESTS = _with(
    """
SELECT id, 'https://data.example.org/monthly/' || id || '.csv.gz' AS url,
       'raw_readings_data/' || id || '.csv.gz' AS target_key, id || '.csv.gz' AS file_name
FROM (SELECT DISTINCT id FROM stations WHERE id IS NOT NULL)
"""
)

QUALITY_REPORT = _with(
    """
SELECT 'staging_readings' AS table_name, 'min_rows' AS check_name, count(*) AS observed, 1::BIGINT AS threshold,
       count(*) >= 1 AS passed FROM clean_readings
UNION ALL
SELECT 'staging_station', 'min_rows', count(*), 1, count(*) >= 1 FROM stations
UNION ALL
SELECT 'staging_station', 'key_not_null', count(*) FILTER (WHERE id IS NULL), 0,
       count(*) FILTER (WHERE id IS NULL) <= 0 FROM stations
"""
)

STREAM_STATION_LATEST = _with(
    FETCHED_TABLE_CTE
    + """
SELECT station_id, year, month, tavg, prcp, delivered_at FROM delivery_rows
WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
QUALIFY row_number() OVER (PARTITION BY station_id
                           ORDER BY year DESC, month DESC, delivered_at DESC, object_key DESC, line_no DESC) = 1
"""
)

NEIGHBOUR_GAP_FILL = _with(
    NEAREST_STATIONS.replace("WITH " + CLEAN_ROWS_CTE, "").replace(
        "SELECT id, rank::INT AS rank, neighbour_id, distance_km FROM (", ", knn AS (SELECT id, rank, neighbour_id, distance_km FROM ("
    ).rstrip()
    + f""")
SELECT t.station_id, t.year, t.month,
       arg_min(v.tavg, k.rank) AS tavg_filled, arg_min(k.neighbour_id, k.rank) AS source_id,
       arg_min(k.distance_km, k.rank) AS distance_km
FROM deduped t
JOIN knn k ON k.id = t.station_id AND k.distance_km <= 100.0
JOIN deduped v ON v.station_id = k.neighbour_id AND v.year = t.year AND v.month = t.month
WHERE {_ok('t.tavg')} IS NULL AND {_ok('v.tavg')} IS NOT NULL
GROUP BY t.station_id, t.year, t.month
"""
)

SQL_BY_REPORT.update({"fetch_requests": FETCH_REQUESTS, "neighbour_gap_fill": NEIGHBOUR_GAP_FILL})

# The station dimension as loaded: every column as text.
LOADED_STATIONS = _with(
    "SELECT id, english_name, country, region, latitude::VARCHAR AS latitude, longitude::VARCHAR AS longitude, "
    'elevation::VARCHAR AS elevation, timezone, start, "end" FROM stations'
)

STATION_CLUSTERS = (
    STATIONS_WITHIN_RADIUS.replace("SELECT * FROM (\n    SELECT a.id AS id_a", ", pairs AS (SELECT * FROM (\n    SELECT a.id AS id_a")
    .rstrip()
    + """)
, links AS (SELECT id_a AS src, id_b AS dst FROM pairs UNION ALL SELECT id_b, id_a FROM pairs)
, reach AS (SELECT * FROM (WITH RECURSIVE walk(id, label) AS (
        SELECT id, id FROM pts
        UNION
        SELECT l.dst, w.label FROM walk w JOIN links l ON l.src = w.id)
    SELECT id, min(label) AS cluster_id FROM walk GROUP BY id))
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM reach
"""
)

SQL_BY_REPORT["station_clusters"] = STATION_CLUSTERS

TAVG_IMPUTATION_MODEL = _with(
    f"""
, train AS (
    SELECT tavg::DOUBLE AS y, tmin::DOUBLE AS x1, tmax::DOUBLE AS x2 FROM deduped
    WHERE {_ok('tavg')} IS NOT NULL AND {_ok('tmin')} IS NOT NULL AND {_ok('tmax')} IS NOT NULL
), m AS (
    SELECT covar_pop(x1, x1) AS s11, covar_pop(x1, x2) AS s12, covar_pop(x2, x2) AS s22,
           covar_pop(x1, y) AS s1y, covar_pop(x2, y) AS s2y, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my
    FROM train
), coef AS (
    SELECT (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b,
           (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS c, m1, m2, my FROM m
)
SELECT d.station_id, d.year, d.month,
       (coef.my - coef.b * coef.m1 - coef.c * coef.m2) + coef.b * d.tmin::DOUBLE + coef.c * d.tmax::DOUBLE AS tavg_pred
FROM deduped d, coef
WHERE {_ok('d.tavg')} IS NULL AND {_ok('d.tmin')} IS NOT NULL AND {_ok('d.tmax')} IS NOT NULL
"""
)

SQL_BY_REPORT["tavg_imputation_model"] = TAVG_IMPUTATION_MODEL

APPROX_DISTINCT_STATIONS_SMALL = _with(
    """
SELECT c.country, r.year, count(DISTINCT r.station_id) AS approx_stations
FROM clean_readings r JOIN countries c ON r.station_id = c.id GROUP BY 1, 2
"""
)

READING_ANOMALY_MODEL = _with(
    f"""
, v AS (SELECT station_id, year, month, tavg::DOUBLE AS x FROM deduped WHERE {_ok('tavg')} IS NOT NULL)
, centre AS (SELECT station_id, month, quantile_cont(x, 0.5) AS median, count(*) AS n_years FROM v GROUP BY 1, 2)
, dev AS (SELECT v.*, c.median, c.n_years, abs(v.x - c.median) AS absdev FROM v JOIN centre c USING (station_id, month))
, own AS (SELECT station_id, month, CASE WHEN quantile_cont(absdev, 0.5) > 0 AND count(*) >= 5
                                          THEN quantile_cont(absdev, 0.5) * 1.4826 END AS mad FROM dev GROUP BY 1, 2)
, spread AS (SELECT station_id, month, coalesce(mad, avg(mad) OVER (PARTITION BY station_id), 2.0) AS mad FROM own)
SELECT d.station_id, d.year, d.month, d.x AS tavg, d.median AS expected_tavg, s.mad AS spread,
       (d.x - d.median) / s.mad AS score, abs((d.x - d.median) / s.mad) > 3.5 AS is_unusual
FROM dev d JOIN spread s USING (station_id, month)
"""
)

PRECIPITATION_PERCENTILE_MONTHS = _with(
    f"""
, p AS (SELECT station_id, year, month, prcp FROM deduped WHERE {_ok('prcp')} IS NOT NULL)
SELECT a.station_id, a.year, a.month, a.prcp, count(*)::INT AS n_years,
       (1 + count(*) FILTER (b.prcp < a.prcp))::INT AS rank,
       100.0 * (count(*) FILTER (b.prcp < a.prcp) + 0.5 * count(*) FILTER (b.prcp = a.prcp)) / count(*) AS percentile
FROM p a JOIN p b ON a.station_id = b.station_id AND a.month = b.month
GROUP BY a.station_id, a.year, a.month, a.prcp
"""
)

NEXT_MONTH_FORECAST = _with(
    f"""
, ends AS (SELECT max(year * 12 + month - 1) AS last FROM deduped GROUP BY station_id)
, newest AS (SELECT last AS now FROM ends GROUP BY 1 ORDER BY count(*) DESC, 1 DESC LIMIT 1)
, r AS (SELECT d.*, year * 12 + month - 1 AS idx, now FROM deduped d, newest WHERE year * 12 + month - 1 <= now)
, clim AS (SELECT station_id, month, avg({_ok('tavg')}::DOUBLE) AS clim_tavg,
                  avg({_ok('prcp')}::DOUBLE) AS clim_prcp, count({_ok('tavg')}) AS n_years
           FROM r GROUP BY 1, 2)
, active AS (SELECT station_id, now, max(idx) AS last FROM r GROUP BY 1, 2 HAVING max(idx) >= now - 11)
, recent AS (SELECT r.station_id, avg({_ok('r.tavg')}::DOUBLE - c.clim_tavg) AS anom
             FROM r JOIN active a USING (station_id) JOIN clim c USING (station_id, month)
             WHERE r.idx > a.last - 3 GROUP BY 1)
SELECT a.station_id, ((now + 1) // 12)::INT AS year, ((now + 1) % 12 + 1)::INT AS month,
       c.clim_tavg + 0.5 * coalesce(rc.anom, 0.0) AS tavg_forecast, c.clim_prcp AS prcp_forecast,
       coalesce(c.n_years, 0) AS n_years
FROM active a
LEFT JOIN clim c ON c.station_id = a.station_id AND c.month = (now + 1) % 12 + 1
LEFT JOIN recent rc ON rc.station_id = a.station_id
"""
)

SQL_BY_REPORT.update(
    {
        "reading_anomaly_model": READING_ANOMALY_MODEL,
        "precipitation_percentile_months": PRECIPITATION_PERCENTILE_MONTHS,
        "next_month_forecast": NEXT_MONTH_FORECAST,
    }
)

CLIMATE_CLASSIFICATION = _with(
    _LOCATIONS
    + f"""
, normals AS (
    SELECT station_id, month, avg({_ok('tavg')}::DOUBLE) AS t, avg({_ok('prcp')}::DOUBLE) AS p
    FROM deduped WHERE year BETWEEN 1991 AND 2020
    GROUP BY 1, 2 HAVING count({_ok('tavg')}) >= 1
), prof AS (
    SELECT station_id, list(t ORDER BY month) AS t, list(p ORDER BY month) AS p FROM normals
    WHERE t IS NOT NULL AND p IS NOT NULL GROUP BY 1 HAVING count(*) = 12
), x AS (
    SELECT prof.station_id, t, p, list_sum(t) / 12 AS mat, list_sum(p) AS map, list_max(t) AS thot,
           list_min(t) AS tcold, list_min(p) AS pdry,
           CASE WHEN coalesce(l.latitude >= 0, true) THEN p[4:9] ELSE [p[10], p[11], p[12], p[1], p[2], p[3]] END AS ps,
           CASE WHEN coalesce(l.latitude >= 0, true) THEN [p[10], p[11], p[12], p[1], p[2], p[3]] ELSE p[4:9] END AS pw
    FROM prof LEFT JOIN locations l ON l.id = prof.station_id
), y AS (
    SELECT *, CASE WHEN list_sum(pw) >= 0.7 * map THEN 2 * mat
                   WHEN list_sum(ps) >= 0.7 * map THEN 2 * mat + 28 ELSE 2 * mat + 14 END AS thr
    FROM x
), z AS (
    SELECT station_id, mat, map, thot, tcold,
           CASE WHEN map < 10 * thr THEN 'B' || CASE WHEN map < 5 * thr THEN 'W' ELSE 'S' END
                                        || CASE WHEN mat >= 18 THEN 'h' ELSE 'k' END
                WHEN tcold >= 18 THEN 'A' || CASE WHEN pdry >= 60 THEN 'f' WHEN pdry >= 100 - map / 25 THEN 'm'
                                                  ELSE 'w' END
                WHEN thot < 10 THEN CASE WHEN thot > 0 THEN 'ET' ELSE 'EF' END
                ELSE CASE WHEN tcold > 0 THEN 'C' ELSE 'D' END
                     || CASE WHEN list_min(ps) < 40 AND list_min(ps) < list_max(pw) / 3 THEN 's'
                             WHEN list_min(pw) < list_max(ps) / 10 THEN 'w' ELSE 'f' END
                     || CASE WHEN thot >= 22 THEN 'a' WHEN len(list_filter(t, lambda v: v >= 10)) >= 4 THEN 'b'
                             WHEN tcold > -38 THEN 'c' ELSE 'd' END
           END AS climate_class
    FROM y
)
SELECT station_id, climate_class, left(climate_class, 1) AS climate_group, mat, map, thot, tcold FROM z
"""
)

SQL_BY_REPORT["climate_classification"] = CLIMATE_CLASSIFICATION

_POINTS = """
, pts AS (SELECT id, latitude, longitude FROM (
    SELECT DISTINCT id, latitude, longitude FROM stations
    WHERE id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
    QUALIFY count(*) OVER (PARTITION BY id) = 1)
"""


def _km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Great-circle distance in km."""
    return (
        f"2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))))"
    )


INTERPOLATED_CLIMATE_GRID = _with(
    _POINTS
    + f"""
, near AS (
    SELECT id, lat AS grid_lat, lon AS grid_lon, 1 / pow(greatest(km, 1), 2) AS w
    FROM (SELECT p.id, la.lat, lo.lon, {_km('p.latitude', 'p.longitude', 'la.lat', 'lo.lon')} AS km
          FROM pts p JOIN (SELECT unnest(range(-89, 90)) AS lat) la ON abs(la.lat - p.latitude) <= 1
          CROSS JOIN (SELECT unnest(range(-180, 180)) AS lon) lo)
    WHERE km <= 100
), v AS (
    SELECT station_id, year, month, {_ok('tavg')}::DOUBLE AS tavg, {_ok('prcp')}::DOUBLE AS prcp FROM deduped
)
SELECT n.grid_lat::INT AS grid_lat, n.grid_lon::INT AS grid_lon, v.year, v.month, count(*) AS n_stations,
       sum(tavg * w) / sum(w) FILTER (tavg IS NOT NULL) AS tavg, sum(prcp * w) / sum(w) FILTER (prcp IS NOT NULL) AS prcp
FROM v JOIN near n ON n.id = v.station_id WHERE tavg IS NOT NULL OR prcp IS NOT NULL
GROUP BY ALL
"""
)

NEIGHBOUR_CONSISTENCY_CHECK = _with(
    _NORMALS
    + _POINTS
    + f"""
, near AS (SELECT a.id, b.id AS other FROM pts a JOIN pts b ON a.id <> b.id
           WHERE {_km('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 100)
SELECT a.station_id, a.year, a.month, a.anomaly, count(*) AS n_neighbours, median(b.anomaly) AS neighbour_anomaly,
       a.anomaly - median(b.anomaly) AS difference
FROM anomalies a JOIN near n ON n.id = a.station_id
JOIN anomalies b ON b.station_id = n.other AND b.year = a.year AND b.month = a.month
GROUP BY a.station_id, a.year, a.month, a.anomaly
"""
)

SQL_BY_REPORT.update(
    {
        "interpolated_climate_grid": INTERPOLATED_CLIMATE_GRID,
        "neighbour_consistency_check": NEIGHBOUR_CONSISTENCY_CHECK,
    }
)

REFRESHED_COUNTRY_SUMMARY = _with(
    FETCHED_TABLE_CTE
    + """
SELECT c.country, r.year, count(DISTINCT r.station_id) AS n_stations, count(*) AS n_months,
       avg(r.tavg::DOUBLE) AS avg_tavg, min(r.tmin) AS min_tmin, max(r.tmax) AS max_tmax,
       sum(r.prcp::DOUBLE) AS total_prcp
FROM refreshed r JOIN countries c ON r.station_id = c.id
GROUP BY c.country, r.year
"""
)

STATION_FACTSHEETS = (
    STATION_MONTHLY_NORMALS.replace("\nSELECT station_id, month,", ", normals AS (SELECT station_id, month,", 1)
    + f"""),
annual AS (
    SELECT station_id, CASE WHEN count(normal_tavg) = 12 THEN avg(normal_tavg) END AS annual_tavg,
           CASE WHEN count(normal_prcp) = 12 THEN sum(normal_prcp) END AS annual_prcp
    FROM normals GROUP BY 1
),
highs AS (
    SELECT station_id, tmax, year, month FROM deduped WHERE {_ok('tmax')} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY tmax DESC, year, month) = 1
),
lows AS (
    SELECT station_id, tmin, year, month FROM deduped WHERE {_ok('tmin')} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY tmin, year, month) = 1
),
periods AS (SELECT station_id, count(*) AS n, min(year) AS first, max(year) AS last FROM deduped GROUP BY 1),
dimension AS ({STATION_DIMENSION_CURRENT.removeprefix("WITH " + CLEAN_ROWS_CTE)})
SELECT d.id, english_name, country, region, latitude, longitude, elevation, timezone,
       coalesce(p.n, 0) AS n_months, p.first AS first_year, p.last AS last_year, annual_tavg, annual_prcp,
       h.tmax AS record_high, h.year AS high_year, h.month AS high_month,
       l.tmin AS record_low, l.year AS low_year, l.month AS low_month
FROM dimension d LEFT JOIN periods p ON p.station_id = d.id LEFT JOIN annual a ON a.station_id = d.id
LEFT JOIN highs h ON h.station_id = d.id LEFT JOIN lows l ON l.station_id = d.id
"""
)

# A run at seven takes what arrived since the run before.
DAILY_REFRESH_RUNS = _with(
    FETCHED_TABLE_CTE
    + """
, objects AS (
    SELECT DISTINCT object_key,
           date_trunc('day', (delivered_at AT TIME ZONE 'UTC') - INTERVAL 7 HOUR - INTERVAL 1 MICROSECOND)
               + INTERVAL 31 HOUR AS run_at
    FROM update_lines
),
runs AS (SELECT unnest(generate_series(min(run_at), max(run_at), INTERVAL 1 DAY)) AS run_at FROM objects),
batches AS (
    SELECT DISTINCT o.run_at, d.station_id, d.year, d.month
    FROM delivery_rows d JOIN objects o USING (object_key) WHERE d.year IS NOT NULL AND d.month IS NOT NULL
),
held AS (SELECT station_id, year, month, count(*) AS n FROM fetched GROUP BY ALL),
known AS (
    SELECT b.*, h.n, row_number() OVER (PARTITION BY b.station_id, b.year, b.month ORDER BY run_at) = 1 AS is_first
    FROM batches b LEFT JOIN held h USING (station_id, year, month)
)
SELECT run_at, (SELECT count(*) FROM objects o WHERE o.run_at = r.run_at) AS n_objects,
       (SELECT count(*) FROM known k WHERE k.run_at = r.run_at AND is_first AND n IS NULL) AS n_added,
       (SELECT count(*) FROM known k WHERE k.run_at = r.run_at AND NOT (is_first AND n IS NULL)) AS n_replaced,
       (SELECT count(*) FROM fetched)
           + (SELECT coalesce(sum(1 - coalesce(n, 0)), 0) FROM known k WHERE k.run_at <= r.run_at AND is_first)::BIGINT AS n_rows
FROM runs r
"""
)
