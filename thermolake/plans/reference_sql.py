"""Reference SQL (DuckDB dialect) stating what the jobs in :mod:`queries` return.

Each constant is an independent, straightforward SQL formulation of one job,
over the tables registered as views under their own names. The tests run
them in DuckDB and compare with the Spark results.
"""

from __future__ import annotations

from thermolake.config import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _r(expr: str, digits: int = 2) -> str:
    return f"CAST(ROUND(TRY_CAST({expr} AS DECIMAL(38,10)), {digits}) AS DOUBLE)"


def _missing(col: str) -> str:
    return f"({col} IS NULL OR {col} IN ({_TOKENS}))"


_TS = (
    f"CASE WHEN NOT {_missing('noted_date')} "
    r"AND regexp_full_match(noted_date, '\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{2}') "
    "THEN try_strptime(noted_date, '%d-%m-%Y %H:%M') END"
)
_TEMP = (
    f"CASE WHEN {_missing('temp')} THEN NULL "
    r"WHEN regexp_full_match(trim(temp), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') "
    "THEN TRY_CAST(trim(temp) AS DOUBLE) "
    "WHEN regexp_full_match(lower(trim(temp)), '[+-]?inf(inity)?') "
    "THEN CASE WHEN starts_with(trim(temp), '-') THEN -'inf'::DOUBLE ELSE 'inf'::DOUBLE END END"
)

# Raw rows parsed, with the first stage (null, outlier) that rejects them.
PARSED_RAW_CTE = f"""
parsed AS (
  SELECT source_file, line_no,
         CASE WHEN {_missing('room_id')} THEN NULL ELSE room_id END AS device_id,
         {_TS} AS noted_date,
         {_TEMP} AS temp,
         CASE WHEN out_in IN ('In', 'Out') THEN out_in END AS location
  FROM raw_readings
),
staged AS (
  SELECT *, CASE WHEN device_id IS NULL OR noted_date IS NULL OR temp IS NULL THEN 'null'
                 WHEN NOT (temp BETWEEN 0 AND 80) THEN 'outlier'
                 ELSE 'candidate' END AS stage
  FROM parsed
),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, noted_date ORDER BY source_file, line_no) AS rn
    FROM staged WHERE stage = 'candidate')
  WHERE rn = 1
)"""

CLEANING_REPORT_SQL = f"""
WITH {PARSED_RAW_CTE}
SELECT count(*) AS n_raw,
       count(*) FILTER (WHERE stage = 'null') AS n_null,
       count(*) FILTER (WHERE stage = 'outlier') AS n_outlier,
       count(*) FILTER (WHERE stage = 'candidate') - (SELECT count(*) FROM kept) AS n_duplicate,
       (SELECT count(*) FROM kept) AS n_valid,
       {_r("100.0 * (SELECT count(*) FROM kept) / nullif(count(*), 0)", 1)} AS yield_pct
FROM staged"""

DEDUP_KEEP_FIRST_SQL = f"""
WITH {PARSED_RAW_CTE}
SELECT device_id, noted_date, temp, location, source_file, line_no FROM kept"""

DROP_NULL_REQUIRED_SQL = f"""
WITH {PARSED_RAW_CTE}
SELECT source_file, line_no, device_id, noted_date, temp, location FROM staged WHERE stage <> 'null'"""

FILTER_VALID_RANGE_SQL = f"""
WITH {PARSED_RAW_CTE}
SELECT source_file, line_no, device_id, noted_date, temp, location FROM staged WHERE stage = 'candidate'"""

SURROGATE_KEY_SQL = f"""
WITH {PARSED_RAW_CTE}
SELECT row_number() OVER (ORDER BY source_file, line_no) AS id, source_file, line_no FROM kept"""

INGEST_READINGS_SQL = f"""
WITH {PARSED_RAW_CTE}
SELECT row_number() OVER (ORDER BY source_file, line_no) AS id, device_id, noted_date, temp, location FROM kept"""

_FATES = f"""
WITH {PARSED_RAW_CTE},
fates AS (
  SELECT s.source_file, s.line_no, s.device_id, s.stage, k.line_no IS NOT NULL AS is_kept_line
  FROM staged s LEFT JOIN (SELECT DISTINCT source_file, line_no FROM kept) k USING (source_file, line_no)
)"""


def _fates_by(col: str) -> str:
    return f"""{_FATES}
SELECT {col}, count(*) AS n_raw,
       count(*) FILTER (WHERE stage = 'null') AS n_null,
       count(*) FILTER (WHERE stage = 'outlier') AS n_outlier,
       count(*) FILTER (WHERE stage = 'candidate') - count(DISTINCT CASE WHEN stage = 'candidate' AND is_kept_line
                                                                       THEN source_file || chr(1) || line_no END)
         AS n_duplicate,
       count(DISTINCT CASE WHEN stage = 'candidate' AND is_kept_line THEN source_file || chr(1) || line_no END)
         AS n_valid
FROM fates GROUP BY {col}"""


CLEANING_REPORT_BY_FILE_SQL = _fates_by("source_file")
CLEANING_REPORT_BY_DEVICE_SQL = _fates_by("device_id")

REJECTED_ROWS_SQL = f"""{_FATES}
SELECT source_file, line_no, reason, n_rows FROM (
  SELECT source_file, line_no, stage AS reason, count(*) AS n_rows FROM fates
  WHERE stage IN ('null', 'outlier') GROUP BY ALL
  UNION ALL
  SELECT source_file, line_no, 'duplicate', count(*) - max(CASE WHEN is_kept_line THEN 1 ELSE 0 END)
  FROM fates WHERE stage = 'candidate' GROUP BY source_file, line_no)
WHERE n_rows > 0"""

QUARANTINE_BY_REASON_AND_DAY_SQL = f"""
WITH r AS ({REJECTED_ROWS_SQL}),
a AS (SELECT source_file, CAST(max(arrived_at) AS DATE) AS landing_date FROM raw_readings GROUP BY 1)
SELECT landing_date, reason, sum(n_rows)::BIGINT AS n_rows, count(DISTINCT source_file) AS n_files
FROM r JOIN a USING (source_file) GROUP BY 1, 2"""

NULL_CAUSE_COUNTS_SQL = f"""
SELECT 'device_id' AS field, count(*) FILTER (WHERE {_missing('room_id')}) AS n_missing, 0::BIGINT AS n_unparseable
FROM raw_readings
UNION ALL
SELECT 'noted_date', count(*) FILTER (WHERE {_missing('noted_date')}),
       count(*) FILTER (WHERE NOT {_missing('noted_date')} AND ({_TS}) IS NULL) FROM raw_readings
UNION ALL
SELECT 'temp', count(*) FILTER (WHERE {_missing('temp')}),
       count(*) FILTER (WHERE NOT {_missing('temp')} AND ({_TEMP}) IS NULL) FROM raw_readings"""

DUPLICATE_CONFLICTS_SQL = f"""
WITH {PARSED_RAW_CTE}
SELECT device_id, noted_date, count(*) AS n_rows, count(DISTINCT temp) AS n_temps,
       count(DISTINCT coalesce(location, '<null>')) AS n_locations,
       arg_min(source_file, (source_file, line_no)) AS kept_source_file,
       arg_min(line_no, (source_file, line_no)) AS kept_line_no,
       arg_min(temp, (source_file, line_no)) AS kept_temp
FROM staged WHERE stage = 'candidate' GROUP BY device_id, noted_date HAVING count(*) >= 2"""

ARRIVAL_LAG_BY_FILE_SQL = f"""
SELECT source_file, max(arrived_at) AS arrived_at, count(*) AS n_rows, count({_TS}) AS n_timed,
       min({_TS}) AS first_noted, max({_TS}) AS last_noted,
       date_diff('microsecond', min({_TS}), max(arrived_at)) / 3600e6 AS max_lag_hours,
       date_diff('microsecond', max({_TS}), max(arrived_at)) / 3600e6 AS min_lag_hours
FROM raw_readings GROUP BY source_file"""

PARSE_TIMESTAMP_SQL = f"""
SELECT DISTINCT source_file, line_no, noted_date AS noted_text, {_TS} AS noted_date FROM raw_readings"""

COERCE_NUMERIC_SQL = f"""
SELECT DISTINCT source_file, line_no, temp AS temp_text, {_TEMP} AS temp FROM raw_readings"""

NORMALIZE_LOCATION_SQL = """
SELECT DISTINCT source_file, line_no, out_in AS location_text,
       CASE WHEN out_in IN ('In', 'Out') THEN out_in END AS location FROM raw_readings"""

# ---------------------------------------------------------------- views and dashboard

DEVICE_SUMMARY_SQL = f"""
SELECT device_id, {_r('avg(temp)')} AS avg_temp, count(*) AS n_readings
FROM temperature_readings GROUP BY device_id"""

HOURLY_PROFILE_SQL = f"""
SELECT CAST(hour(noted_date) AS INTEGER) AS hour_of_day, count(*) AS n_readings, {_r('avg(temp)')} AS avg_temp
FROM temperature_readings GROUP BY 1"""

DAILY_RANGE_SQL = f"""
SELECT CAST(noted_date AS DATE) AS reading_date, {_r('max(temp)')} AS max_temp, {_r('min(temp)')} AS min_temp,
       {_r('avg(temp)')} AS avg_temp
FROM temperature_readings GROUP BY 1"""

DEVICE_HOURLY_PROFILE_SQL = f"""
SELECT device_id, CAST(hour(noted_date) AS INTEGER) AS hour_of_day, count(*) AS n_readings,
       {_r('avg(temp)')} AS avg_temp
FROM temperature_readings GROUP BY 1, 2"""

DEVICE_DAILY_RANGE_SQL = f"""
SELECT device_id, CAST(noted_date AS DATE) AS reading_date, count(*) AS n_readings, {_r('max(temp)')} AS max_temp,
       {_r('min(temp)')} AS min_temp, {_r('avg(temp)')} AS avg_temp
FROM temperature_readings GROUP BY 1, 2"""

DEVICE_LOCATION_SUMMARY_SQL = f"""
SELECT device_id, location, count(*) AS n_readings, {_r('avg(temp)')} AS avg_temp
FROM temperature_readings GROUP BY 1, 2"""

MONTHLY_RANGE_SQL = f"""
SELECT CAST(date_trunc('month', noted_date) AS DATE) AS month_start, count(*) AS n_readings,
       count(DISTINCT CAST(noted_date AS DATE)) AS n_days, {_r('max(temp)')} AS max_temp,
       {_r('min(temp)')} AS min_temp, {_r('avg(temp)')} AS avg_temp
FROM temperature_readings GROUP BY 1"""

DEVICE_HOURLY_WINDOWS_SQL = f"""
SELECT device_id, date_trunc('hour', noted_date) AS window_start, count(*) AS n_readings,
       {_r('max(temp)')} AS max_temp, {_r('min(temp)')} AS min_temp, {_r('avg(temp)')} AS avg_temp
FROM temperature_readings GROUP BY 1, 2"""

PEAK_HOUR_BY_DEVICE_SQL = """
WITH h AS (SELECT device_id, CAST(hour(noted_date) AS INTEGER) AS h, count(*) AS n
           FROM temperature_readings GROUP BY 1, 2)
SELECT device_id, arg_max(h, (n, -h)) AS peak_hour, max(n) AS n_readings, count(*) AS n_hours
FROM h GROUP BY device_id"""

TOTAL_READINGS_SQL = "SELECT count(*) AS n_readings FROM temperature_readings"

DATE_BOUNDS_SQL = """
SELECT min(CAST(noted_date AS DATE)) AS first_date, max(CAST(noted_date AS DATE)) AS last_date
FROM temperature_readings"""

MEAN_OF_DEVICE_MEANS_SQL = f"""
SELECT {_r('avg(avg_temp)', 4)} AS mean_of_device_means FROM ({DEVICE_SUMMARY_SQL})"""

PERIOD_MAX_SQL = f"SELECT max(max_temp) AS period_max FROM ({DAILY_RANGE_SQL})"
PERIOD_MIN_SQL = f"SELECT min(min_temp) AS period_min FROM ({DAILY_RANGE_SQL})"

MEAN_DAILY_AMPLITUDE_SQL = f"""
SELECT {_r('avg(max_temp - min_temp)', 4)} AS mean_daily_amplitude FROM ({DAILY_RANGE_SQL})"""

DEVICE_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY avg_temp DESC NULLS LAST, device_id) AS position, device_id, avg_temp, n_readings
FROM ({DEVICE_SUMMARY_SQL})"""

TOP_HOT_DEVICES_SQL = f"SELECT * FROM ({DEVICE_RANKING_SQL}) WHERE position <= 10"

DISTINCT_DEVICES_SQL = f"SELECT device_id, position FROM ({DEVICE_RANKING_SQL})"

OVERHEAT_ALERTS_SQL = f"""
SELECT * FROM ({DEVICE_SUMMARY_SQL}) WHERE avg_temp >= 40.0 AND n_readings >= 10"""

PEAK_HOUR_SQL = f"""
SELECT hour_of_day AS peak_hour, n_readings FROM ({HOURLY_PROFILE_SQL})
ORDER BY n_readings DESC, hour_of_day LIMIT 1"""

HOTTEST_DEVICE_SQL = f"""
SELECT device_id, avg_temp FROM ({DEVICE_SUMMARY_SQL}) ORDER BY avg_temp DESC NULLS LAST, device_id LIMIT 1"""

ORDERED_VIEWS_SQL = f"""
SELECT 'device_summary' AS view_name, position, device_id AS item, avg_temp FROM ({DEVICE_RANKING_SQL})
UNION ALL
SELECT 'hourly_profile', row_number() OVER (ORDER BY hour_of_day), CAST(hour_of_day AS VARCHAR), avg_temp
FROM ({HOURLY_PROFILE_SQL})
UNION ALL
SELECT 'daily_range', row_number() OVER (ORDER BY reading_date), strftime(reading_date, '%Y-%m-%d'), avg_temp
FROM ({DAILY_RANGE_SQL})"""

DAILY_RANGE_ANOMALIES_SQL = f"""
WITH a AS (SELECT reading_date, max_temp - min_temp AS amplitude FROM ({DAILY_RANGE_SQL})),
s AS (SELECT avg(amplitude) AS m, stddev_pop(amplitude) AS sd, count(*) AS n FROM a)
SELECT reading_date, amplitude, (amplitude - m) / sd AS z_score FROM a, s
WHERE n >= 2 AND sd > 0 AND amplitude > m + 3 * sd"""

DASHBOARD_SNAPSHOT_SQL = f"""
WITH ds AS ({DEVICE_SUMMARY_SQL}), hp AS ({HOURLY_PROFILE_SQL}), dr AS ({DAILY_RANGE_SQL}),
hot AS (SELECT device_id, avg_temp FROM ds ORDER BY avg_temp DESC NULLS LAST, device_id LIMIT 1),
peak AS (SELECT hour_of_day, n_readings FROM hp ORDER BY n_readings DESC, hour_of_day LIMIT 1)
SELECT (SELECT count(*) FROM temperature_readings) AS total_readings,
       (SELECT count(*) FROM ds) AS n_devices,
       (SELECT min(reading_date) FROM dr) AS first_date, (SELECT max(reading_date) FROM dr) AS last_date,
       (SELECT {_r('avg(avg_temp)', 4)} FROM ds) AS mean_of_device_means,
       (SELECT max(max_temp) FROM dr) AS period_max, (SELECT min(min_temp) FROM dr) AS period_min,
       peak.hour_of_day AS peak_hour, peak.n_readings AS peak_hour_readings,
       (SELECT {_r('avg(max_temp - min_temp)', 4)} FROM dr) AS mean_daily_amplitude,
       hot.device_id AS hottest_device, hot.avg_temp AS hottest_avg_temp
FROM hot, peak"""

# ---------------------------------------------------------------- sequences and audits

TEMP_JUMPS_SQL = """
SELECT * FROM (
  SELECT id, device_id, noted_date, temp,
         lag(temp) OVER (PARTITION BY device_id ORDER BY noted_date, id) AS prev_temp,
         temp - lag(temp) OVER (PARTITION BY device_id ORDER BY noted_date, id) AS delta
  FROM temperature_readings)
WHERE prev_temp IS NOT NULL AND abs(delta) > 10"""

DEVICE_READING_GAPS_SQL = """
SELECT device_id, gap_start, noted_date AS gap_end, date_diff('microsecond', gap_start, noted_date) / 60e6 AS gap_minutes
FROM (SELECT device_id, noted_date, lag(noted_date) OVER (PARTITION BY device_id ORDER BY noted_date) AS gap_start
      FROM (SELECT DISTINCT device_id, noted_date FROM temperature_readings))
WHERE gap_start IS NOT NULL AND date_diff('microsecond', gap_start, noted_date) > 60 * 60e6"""

DEVICE_SESSIONS_SQL = f"""
WITH p AS (
  SELECT *, lag(noted_date) OVER (PARTITION BY device_id ORDER BY noted_date, id) AS prev FROM temperature_readings),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('microsecond', prev, noted_date) > 30 * 60e6 THEN 1 ELSE 0 END)
            OVER (PARTITION BY device_id ORDER BY noted_date, id ROWS UNBOUNDED PRECEDING) AS sid
  FROM p)
SELECT device_id, min(noted_date) AS session_start, max(noted_date) AS session_end, count(*) AS n_readings,
       {_r('avg(temp)')} AS avg_temp
FROM s GROUP BY device_id, sid"""

DEVICE_TEMP_PERCENTILES_SQL = """
SELECT device_id, count(*) AS n_readings, quantile_cont(temp, 0.5) AS p50, quantile_cont(temp, 0.95) AS p95
FROM temperature_readings GROUP BY device_id"""

DEVICE_SAMPLING_INTERVALS_SQL = """
WITH t AS (SELECT DISTINCT device_id, noted_date FROM temperature_readings),
i AS (SELECT device_id,
             date_diff('microsecond', lag(noted_date) OVER (PARTITION BY device_id ORDER BY noted_date), noted_date)
               / 1e6 AS s
      FROM t)
SELECT device_id, count(*) AS n_times, count(*) - 1 AS n_intervals, min(s) AS min_interval_s,
       quantile_cont(s, 0.5) AS median_interval_s, max(s) AS max_interval_s
FROM i GROUP BY device_id"""

ROLLING_MEAN_24H_SQL = """
SELECT a.id, a.device_id, a.noted_date, a.temp, count(*) AS n_window, avg(b.temp) AS mean_24h
FROM temperature_readings a JOIN temperature_readings b
  ON a.device_id = b.device_id AND b.noted_date <= a.noted_date AND b.noted_date > a.noted_date - INTERVAL 24 HOUR
GROUP BY a.id, a.device_id, a.noted_date, a.temp"""

CHECK_READINGS_TABLE_SQL = """
WITH k AS (SELECT device_id, noted_date, count(*) AS n FROM temperature_readings GROUP BY 1, 2),
f AS (SELECT *,
        temp IS NULL OR isnan(temp) OR temp < 0 OR temp > 80 AS out_of_range,
        location IS NOT NULL AND location NOT IN ('In', 'Out') AS bad_location,
        length(device_id) > 50 AS long_device_id,
        id IS NULL OR device_id IS NULL OR noted_date IS NULL OR temp IS NULL AS missing_required
      FROM temperature_readings)
SELECT 'repeated_key' AS rule, coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS n_rows,
       count(*) FILTER (WHERE n > 1) AS n_keys FROM k
UNION ALL SELECT 'out_of_range', count(*) FILTER (WHERE out_of_range),
       count(DISTINCT (device_id, noted_date)) FILTER (WHERE out_of_range) FROM f
UNION ALL SELECT 'bad_location', count(*) FILTER (WHERE bad_location),
       count(DISTINCT (device_id, noted_date)) FILTER (WHERE bad_location) FROM f
UNION ALL SELECT 'long_device_id', count(*) FILTER (WHERE long_device_id),
       count(DISTINCT (device_id, noted_date)) FILTER (WHERE long_device_id) FROM f
UNION ALL SELECT 'missing_required', count(*) FILTER (WHERE missing_required),
       count(DISTINCT (device_id, noted_date)) FILTER (WHERE missing_required) FROM f"""

REPAIR_READINGS_TABLE_SQL = """
SELECT arg_min(id, id) AS id, device_id, noted_date, arg_min(temp, id) AS temp,
       CASE WHEN arg_min(location, id) IN ('In', 'Out') THEN arg_min(location, id) END AS location
FROM temperature_readings WHERE temp BETWEEN 0 AND 80 GROUP BY device_id, noted_date"""

# ---------------------------------------------------------------- saved selections

_SEL = f"""
WITH ds AS ({DEVICE_SUMMARY_SQL}), dr AS ({DAILY_RANGE_SQL}),
f AS (SELECT filter_id, device_ids, period_start, period_end,
             device_ids IS NULL OR len(device_ids) = 0 AS all_dev,
             period_start IS NULL OR period_end IS NULL AS all_days
      FROM dashboard_filters),
fd AS (SELECT f.filter_id, ds.* FROM f JOIN ds
         ON f.all_dev OR list_contains(f.device_ids, ds.device_id)),
fy AS (SELECT f.filter_id, dr.* FROM f JOIN dr
         ON f.all_days OR dr.reading_date BETWEEN f.period_start AND f.period_end)"""

DASHBOARD_FOR_SAVED_FILTERS_SQL = f"""{_SEL}
SELECT f.filter_id,
       (SELECT count(*) FROM fd WHERE fd.filter_id = f.filter_id) AS n_devices,
       (SELECT {_r('avg(avg_temp)', 4)} FROM fd WHERE fd.filter_id = f.filter_id) AS mean_of_device_means,
       (SELECT count(*) FROM fy WHERE fy.filter_id = f.filter_id) AS n_days,
       (SELECT max(max_temp) FROM fy WHERE fy.filter_id = f.filter_id) AS period_max,
       (SELECT min(min_temp) FROM fy WHERE fy.filter_id = f.filter_id) AS period_min
FROM f"""

HAS_DATA_SQL = f"""{_SEL}
SELECT f.filter_id, EXISTS (SELECT 1 FROM fd WHERE fd.filter_id = f.filter_id) AS has_devices,
       EXISTS (SELECT 1 FROM fy WHERE fy.filter_id = f.filter_id) AS has_days
FROM f"""

RANKING_FOR_SAVED_FILTERS_SQL = f"""{_SEL}
SELECT filter_id, row_number() OVER (PARTITION BY filter_id ORDER BY avg_temp DESC NULLS LAST, device_id) AS position,
       device_id, avg_temp, n_readings
FROM fd"""

DAILY_SERIES_FOR_SAVED_FILTERS_SQL = f"""{_SEL}
SELECT filter_id, reading_date, max_temp, min_temp, avg_temp FROM fy"""

DEVICE_ID_VARIANTS_SQL = """
WITH ids AS (SELECT device_id, count(*) AS n FROM temperature_readings GROUP BY 1)
SELECT lower(trim(device_id)) AS normal_id, count(*) AS n_variants, list_sort(list(device_id)) AS variants,
       sum(n)::BIGINT AS n_readings
FROM ids GROUP BY 1 HAVING count(*) >= 2"""

DEVICE_ALERT_EPISODES_SQL = """
WITH p AS (
  SELECT *, lag(temp) OVER (PARTITION BY device_id ORDER BY noted_date, id) AS prev FROM temperature_readings),
m AS (
  SELECT *, sum(CASE WHEN temp >= 40 AND (prev IS NULL OR prev < 40) THEN 1 ELSE 0 END)
            OVER (PARTITION BY device_id ORDER BY noted_date, id ROWS UNBOUNDED PRECEDING) AS eid
  FROM p)
SELECT device_id, min(noted_date) AS episode_start, max(noted_date) AS episode_end, count(*) AS n_readings,
       max(temp) AS peak_temp
FROM m WHERE temp >= 40 GROUP BY device_id, eid"""

# Query name -> reference SQL.
STUCK_SENSOR_RUNS_SQL = """
WITH p AS (SELECT *, lag(temp) OVER (PARTITION BY device_id ORDER BY noted_date, id) AS before FROM temperature_readings),
r AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR before <> temp) OVER (PARTITION BY device_id ORDER BY noted_date, id) AS run FROM p)
SELECT device_id, arg_min(id, (noted_date, id)) AS first_id, min(noted_date) AS run_start, max(noted_date) AS run_end,
       count(*) AS n_readings, min(temp) AS temp
FROM r GROUP BY device_id, run HAVING count(*) >= 3 AND max(noted_date) - min(noted_date) >= INTERVAL 24 HOURS"""

INDOOR_OUTDOOR_DIFFERENCE_SQL = """
SELECT i.id, i.device_id, i.noted_date, any_value(i.temp) AS temp, arg_max(o.id, (o.noted_date, o.id)) AS outdoor_id,
       arg_max(o.temp, (o.noted_date, o.id)) AS outdoor_temp, any_value(i.temp) - arg_max(o.temp, (o.noted_date, o.id)) AS difference
FROM temperature_readings i JOIN temperature_readings o
  ON o.device_id = i.device_id AND o.noted_date BETWEEN i.noted_date - INTERVAL 60 MINUTES AND i.noted_date
WHERE i.location = 'In' AND o.location = 'Out' GROUP BY i.id, i.device_id, i.noted_date"""

FILL_HOURLY_SERIES_SQL = """
WITH h AS (SELECT device_id, date_trunc('hour', noted_date) AS h, count(*) AS n, avg(temp) AS v FROM temperature_readings GROUP BY 1, 2),
p AS (SELECT *, lead(h) OVER w AS next_h, lead(v) OVER w AS next_v FROM h WINDOW w AS (PARTITION BY device_id ORDER BY h)),
g AS (SELECT *, date_diff('hour', h, next_h) AS gap FROM p)
SELECT device_id, h AS hour_start, n AS n_readings, v AS temp FROM g
UNION ALL
SELECT device_id, h + to_hours(k), 0, v + (next_v - v) * k / gap FROM g, range(1, 24) s(k) WHERE gap <= 24 AND k < gap"""

RECONCILE_READINGS_SQL = f"""
WITH {PARSED_RAW_CTE},
t AS (SELECT device_id, noted_date, list((temp, coalesce(location, '-'))) AS versions FROM temperature_readings GROUP BY 1, 2),
b AS (SELECT coalesce(k.noted_date, t.noted_date) AS noted_date, k.device_id IS NOT NULL AS l, t.device_id IS NOT NULL AS s,
             coalesce(list_contains(versions, (k.temp, coalesce(k.location, '-'))), false) AS same
      FROM kept k FULL JOIN t ON k.device_id = t.device_id AND k.noted_date = t.noted_date)
SELECT CAST(noted_date AS DATE) AS reading_date, count(*) FILTER (WHERE l) AS n_log, count(*) FILTER (WHERE s) AS n_table,
       count(*) FILTER (WHERE l AND s AND same) AS n_equal, count(*) FILTER (WHERE l AND s AND NOT same) AS n_differing,
       count(*) FILTER (WHERE l AND NOT s) AS n_missing, count(*) FILTER (WHERE s AND NOT l) AS n_extra
FROM b GROUP BY 1"""

# As above, but the row that arrived first is kept, and each row has its arrival.
_ARRIVAL = PARSED_RAW_CTE.replace("SELECT source_file, line_no,", "SELECT source_file, line_no, arrived_at,")
_BY_ARRIVAL_CTE = _ARRIVAL.replace("ORDER BY source_file, line_no", "ORDER BY arrived_at, source_file, line_no")
_BY_DAY_CTE = _ARRIVAL.replace("ORDER BY source_file, line_no", "ORDER BY arrived_at::DATE, source_file, line_no")

DAILY_RANGE_REVISIONS_SQL = f"""
WITH {_BY_ARRIVAL_CTE}, pairs AS (SELECT noted_date::DATE AS reading_date, arrived_at::DATE AS arrival_date, count(*) AS n_new FROM kept GROUP BY 1, 2)
SELECT reading_date, arrival_date, any_value(n_new) AS n_new, count(*) AS n_readings,
       {_r("max(temp)")} AS max_temp, {_r("min(temp)")} AS min_temp, {_r("avg(temp)")} AS avg_temp
FROM pairs JOIN kept ON noted_date::DATE = reading_date AND arrived_at::DATE <= arrival_date GROUP BY 1, 2"""

LOAD_RECORD_SQL = f"""
WITH {_BY_DAY_CTE},
numbered AS (SELECT arrived_at::DATE AS d, row_number() OVER (ORDER BY arrived_at::DATE, source_file, line_no) AS id FROM kept),
added AS (SELECT d, count(*) AS n, min(id) AS lo, max(id) AS hi FROM numbered GROUP BY d)
SELECT arrived_at::DATE AS arrival_date, count(*) AS n_raw, count(*) FILTER (WHERE stage = 'null') AS n_null,
       count(*) FILTER (WHERE stage = 'outlier') AS n_outlier,
       count(*) FILTER (WHERE stage = 'candidate') - coalesce(any_value(n), 0) AS n_duplicate,
       coalesce(any_value(n), 0) AS n_valid, any_value(lo) AS first_id, any_value(hi) AS last_id
FROM staged LEFT JOIN added ON d = arrived_at::DATE GROUP BY 1"""

WITHDRAW_FILES_SQL = f"""
WITH {_ARRIVAL},
loaded AS (SELECT *, row_number() OVER (ORDER BY source_file, line_no) AS id FROM kept),
gone AS (SELECT DISTINCT source_file FROM raw_readings WHERE arrived_at >= '2025-01-01' AND arrived_at < '2025-02-01'),
displaced AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, noted_date ORDER BY source_file, line_no) AS rn
  FROM staged WHERE stage = 'candidate' AND source_file NOT IN (FROM gone)
  AND (device_id, noted_date) IN (SELECT (device_id, noted_date) FROM loaded WHERE source_file IN (FROM gone)))
SELECT id, device_id, noted_date, temp, location, source_file, line_no, false AS restored FROM loaded WHERE source_file NOT IN (FROM gone)
UNION ALL
SELECT (SELECT max(id) FROM loaded) + row_number() OVER (ORDER BY source_file, line_no),
       device_id, noted_date, temp, location, source_file, line_no, true FROM displaced WHERE rn = 1"""

RECOVER_REJECTED_READINGS_SQL = f"""
WITH {PARSED_RAW_CTE},
wide AS (
  SELECT source_file, line_no, CASE WHEN {_missing('room_id')} THEN NULL ELSE room_id END AS device_id,
         CASE WHEN regexp_full_match(noted_date, '\\d{{1,2}}-\\d{{1,2}}-\\d{{4}} \\d{{1,2}}:\\d{{2}}(:[0-5]\\d)?')
              THEN coalesce(try_strptime(noted_date, '%d-%m-%Y %H:%M'), try_strptime(noted_date, '%d-%m-%Y %H:%M:%S'))
              WHEN regexp_full_match(noted_date, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}} \\d{{1,2}}:\\d{{2}}(:[0-5]\\d)?')
              THEN coalesce(try_strptime(noted_date, '%Y-%m-%d %H:%M'), try_strptime(noted_date, '%Y-%m-%d %H:%M:%S')) END AS noted_date,
         {_TEMP.replace("temp", "replace(temp, ',', '.')")} AS temp,
         CASE WHEN out_in IN ('In', 'Out') THEN out_in END AS location
  FROM raw_readings),
found AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, noted_date ORDER BY source_file, line_no) AS rn FROM wide
  WHERE device_id IS NOT NULL AND noted_date IS NOT NULL AND temp BETWEEN 0 AND 80
  AND (device_id, noted_date) NOT IN (SELECT (device_id, noted_date) FROM kept)
  AND (source_file, line_no) IN (SELECT (source_file, line_no) FROM staged WHERE stage = 'null'))
SELECT (SELECT count(*) FROM kept) + row_number() OVER (ORDER BY source_file, line_no) AS id,
       device_id, noted_date, temp, location, source_file, line_no FROM found WHERE rn = 1"""

SENSOR_DRIFT_SQL = """
WITH daily AS (SELECT device_id, noted_date::DATE AS d, avg(temp) AS v FROM temperature_readings GROUP BY 1, 2),
apart AS (SELECT device_id, (d - DATE '2024-01-01')::DOUBLE AS x, v - avg(v) OVER (PARTITION BY d) AS y FROM daily)
SELECT device_id, count(*) AS n_days, round(round(avg(y), 10), 6) AS mean_deviation,
       CASE WHEN count(*) > 1 THEN round(round(30 * regr_slope(y, x), 10), 6) END AS drift
FROM apart GROUP BY device_id"""

BY_QUERY = {
    "daily_range_revisions": DAILY_RANGE_REVISIONS_SQL,
    "load_record": LOAD_RECORD_SQL,
    "withdraw_files": WITHDRAW_FILES_SQL,
    "recover_rejected_readings": RECOVER_REJECTED_READINGS_SQL,
    "sensor_drift": SENSOR_DRIFT_SQL,
    "stuck_sensor_runs": STUCK_SENSOR_RUNS_SQL,
    "indoor_outdoor_difference": INDOOR_OUTDOOR_DIFFERENCE_SQL,
    "fill_hourly_series": FILL_HOURLY_SERIES_SQL,
    "reconcile_readings": RECONCILE_READINGS_SQL,
    "cleaning_report": CLEANING_REPORT_SQL,
    "dedup_keep_first": DEDUP_KEEP_FIRST_SQL,
    "drop_null_required": DROP_NULL_REQUIRED_SQL,
    "filter_valid_range": FILTER_VALID_RANGE_SQL,
    "surrogate_key": SURROGATE_KEY_SQL,
    "ingest_readings": INGEST_READINGS_SQL,
    "cleaning_report_by_file": CLEANING_REPORT_BY_FILE_SQL,
    "cleaning_report_by_device": CLEANING_REPORT_BY_DEVICE_SQL,
    "rejected_rows": REJECTED_ROWS_SQL,
    "quarantine_by_reason_and_day": QUARANTINE_BY_REASON_AND_DAY_SQL,
    "null_cause_counts": NULL_CAUSE_COUNTS_SQL,
    "duplicate_conflicts": DUPLICATE_CONFLICTS_SQL,
    "arrival_lag_by_file": ARRIVAL_LAG_BY_FILE_SQL,
    "parse_timestamp": PARSE_TIMESTAMP_SQL,
    "coerce_numeric": COERCE_NUMERIC_SQL,
    "normalize_location": NORMALIZE_LOCATION_SQL,
    "device_summary": DEVICE_SUMMARY_SQL,
    "hourly_profile": HOURLY_PROFILE_SQL,
    "daily_range": DAILY_RANGE_SQL,
    "device_hourly_profile": DEVICE_HOURLY_PROFILE_SQL,
    "device_daily_range": DEVICE_DAILY_RANGE_SQL,
    "device_location_summary": DEVICE_LOCATION_SUMMARY_SQL,
    "monthly_range": MONTHLY_RANGE_SQL,
    "device_hourly_windows": DEVICE_HOURLY_WINDOWS_SQL,
    "peak_hour_by_device": PEAK_HOUR_BY_DEVICE_SQL,
    "total_readings": TOTAL_READINGS_SQL,
    "date_bounds": DATE_BOUNDS_SQL,
    "mean_of_device_means": MEAN_OF_DEVICE_MEANS_SQL,
    "period_max": PERIOD_MAX_SQL,
    "period_min": PERIOD_MIN_SQL,
    "mean_daily_amplitude": MEAN_DAILY_AMPLITUDE_SQL,
    "device_ranking": DEVICE_RANKING_SQL,
    "top_hot_devices": TOP_HOT_DEVICES_SQL,
    "distinct_devices": DISTINCT_DEVICES_SQL,
    "overheat_alerts": OVERHEAT_ALERTS_SQL,
    "peak_hour": PEAK_HOUR_SQL,
    "hottest_device": HOTTEST_DEVICE_SQL,
    "ordered_views": ORDERED_VIEWS_SQL,
    "daily_range_anomalies": DAILY_RANGE_ANOMALIES_SQL,
    "dashboard_snapshot": DASHBOARD_SNAPSHOT_SQL,
    "temp_jumps": TEMP_JUMPS_SQL,
    "device_reading_gaps": DEVICE_READING_GAPS_SQL,
    "device_sessions": DEVICE_SESSIONS_SQL,
    "device_temp_percentiles": DEVICE_TEMP_PERCENTILES_SQL,
    "device_sampling_intervals": DEVICE_SAMPLING_INTERVALS_SQL,
    "rolling_mean_24h": ROLLING_MEAN_24H_SQL,
    "check_readings_table": CHECK_READINGS_TABLE_SQL,
    "dashboard_for_saved_filters": DASHBOARD_FOR_SAVED_FILTERS_SQL,
    "has_data": HAS_DATA_SQL,
    "ranking_for_saved_filters": RANKING_FOR_SAVED_FILTERS_SQL,
    "daily_series_for_saved_filters": DAILY_SERIES_FOR_SAVED_FILTERS_SQL,
    "device_id_variants": DEVICE_ID_VARIANTS_SQL,
    "device_alert_episodes": DEVICE_ALERT_EPISODES_SQL,
}
