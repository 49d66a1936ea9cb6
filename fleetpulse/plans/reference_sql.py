"""DuckDB SQL that states what each job returns, over the same tables.

Each constant is a complete query over views named ``sensor_logs``,
``processed_logs``, ``anomalies`` and ``import_lines``.  The tests run them
against the jobs of ``fleetpulse.plans.jobs``.  Timestamps come out as naive
UTC values (TIMESTAMP), whatever the DuckDB session's time zone.
"""

from __future__ import annotations

_RX = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
_METRICS = ("pressure", "temperature", "flow_rate", "vibration", "humidity")


def _parse(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    norm = (
        f"regexp_extract({t}, '{_RX}', 1) || ' ' || regexp_extract({t}, '{_RX}', 2) || "
        f"rpad(coalesce(nullif(regexp_extract({t}, '{_RX}', 3), ''), '.'), 7, '0') || "
        f"(CASE WHEN regexp_extract({t}, '{_RX}', 4) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract({t}, '{_RX}', 4) END)"
    )
    return (
        f"((CASE WHEN regexp_matches({t}, '{_RX}') "
        f"THEN try_strptime({norm}, '%Y-%m-%d %H:%M:%S.%f%z') END) AT TIME ZONE 'UTC')"
    )


def _nn(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


METRICS_NN = ", ".join(f"{_nn(m)} AS {m}" for m in _METRICS)

# Raw readings with a valid time as naive UTC ``ts`` and NaN as NULL.
_ANALYZER = f"""WITH v AS (
  SELECT id, device_id, {_parse('timestamp')} AS ts, {METRICS_NN}, compressor_status
  FROM sensor_logs
), a AS (SELECT * FROM v WHERE ts IS NOT NULL)
"""

# Processed readings with naive UTC ``ts``, export-clock ``e`` and Rome ``r``.
_PROCESSED = """WITH p AS (
  SELECT *, timestamp AT TIME ZONE 'UTC' AS ts,
         (timestamp AT TIME ZONE 'UTC') + INTERVAL 2 HOUR AS e,
         timezone('Europe/Rome', timestamp) AS r
  FROM processed_logs
)
"""

# The dashboard's trailing 14 days before 2025-10-31 00:00 UTC.
_DASHBOARD = _PROCESSED + """, d AS (SELECT * FROM p WHERE ts >= TIMESTAMP '2025-10-17 00:00:00')
"""

_WEEKDAYS = "['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']"


def _severity(m: str, v: str) -> str:
    alert = {"pressure": "> 200", "temperature": "> 55", "vibration": "> 10", "flow_rate": "< 30", "humidity": "> 70"}
    warn = {"pressure": 120, "temperature": 45, "vibration": 7, "humidity": 60}
    s = f"CASE WHEN {v} {alert[m]} THEN 'ALERT'"
    if m in warn:
        s += f" WHEN {v} > {warn[m]} THEN 'WARNING'"
    return s + " ELSE 'OK' END"


_ALERT = {
    "pressure": ("> 200", "ALERT: Pressure too high!"),
    "temperature": ("> 55", "ALERT: Overheating detected!"),
    "vibration": ("> 10", "ALERT: Abnormal vibration!"),
    "flow_rate": ("< 30", "ALERT: Flow too low!"),
    "humidity": ("> 70", "ALERT: High humidity!"),
}
_LIMITS = {"pressure": 2.5, "temperature": 1.0, "flow_rate": 2.0, "vibration": 2.0, "humidity": 0.1}

# ---------------------------------------------------------------- analyzer (raw, UTC)

AVG_PRESSURE_BY_HOUR_OF_DAY = _ANALYZER + """
SELECT device_id, CAST(hour(ts) AS INTEGER) AS hour, avg(pressure) AS pressure FROM a GROUP BY ALL"""

AVG_FLOW_RATE_BY_HOUR_OF_DAY = _ANALYZER + """
SELECT device_id, CAST(hour(ts) AS INTEGER) AS hour, avg(flow_rate) AS flow_rate FROM a GROUP BY ALL"""

AVG_PRESSURE_BY_MINUTE_UTC = _ANALYZER + """
SELECT device_id, date_trunc('minute', ts) AS minute_block, avg(pressure) AS pressure FROM a GROUP BY ALL"""

AVG_HUMIDITY_BY_DAY_UTC = _ANALYZER + """
SELECT device_id, CAST(ts AS DATE) AS day, avg(humidity) AS humidity FROM a GROUP BY ALL"""

MAX_TEMPERATURE_BY_DAY_UTC = _ANALYZER + """
SELECT device_id, CAST(ts AS DATE) AS day, max(temperature) AS temperature FROM a GROUP BY ALL"""

AVG_VIBRATION_BY_WEEKDAY_PADDED = _ANALYZER + f""", g AS (
  SELECT device_id, CAST(isodow(ts) - 1 AS INTEGER) AS weekday_num, avg(vibration) AS vibration FROM a GROUP BY ALL
), s AS (
  SELECT device_id, CAST(w.range AS INTEGER) AS weekday_num
  FROM (SELECT DISTINCT device_id FROM a) dv CROSS JOIN range(7) w
)
SELECT s.device_id, s.weekday_num, {_WEEKDAYS}[s.weekday_num + 1] AS weekday, g.vibration
FROM s LEFT JOIN g ON s.device_id IS NOT DISTINCT FROM g.device_id AND s.weekday_num = g.weekday_num"""

STATE_COUNTS_BY_DAY = _ANALYZER + """
SELECT device_id, CAST(ts AS DATE) AS day,
       count(*) FILTER (WHERE compressor_status = 0) AS off_samples, count(*) FILTER (WHERE compressor_status = 1) AS on_samples
FROM a GROUP BY ALL"""

# ---------------------------------------------------------------- checks (processed, UTC)

AVG_TEMPERATURE_BY_HOUR_UTC = _PROCESSED + """
SELECT device_id, strftime(ts, '%Y-%m-%d %H:00:00') AS hour_block, avg(temperature) AS temperature
FROM p GROUP BY ALL"""

COUNTS_BY_HOUR_OF_DAY = _PROCESSED + """
SELECT device_id, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS readings FROM p GROUP BY ALL"""

COUNTS_BY_DAY = _PROCESSED + """
SELECT device_id, CAST(ts AS DATE) AS day, count(*) AS readings FROM p GROUP BY ALL"""

COVERAGE_PROFILE = _PROCESSED + """
SELECT device_id, count(*) AS readings, min(ts) AS first_time, max(ts) AS last_time,
       count(DISTINCT CAST(ts AS DATE)) AS dates, count(DISTINCT isodow(ts)) AS weekdays,
       count(DISTINCT hour(ts)) AS hours
FROM p GROUP BY ALL"""

_LONG = _PROCESSED + ", l AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT device_id, '{m}' AS sensor, {_nn(m)} AS value, date_trunc('hour', ts) AS h FROM p" for m in _METRICS
) + "\n)\n"

METRIC_PROFILE = _LONG + """
SELECT device_id, sensor, count(value) AS non_null, count(DISTINCT value) AS distinct_values,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN h END) AS distinct_hours
FROM l GROUP BY ALL"""

# ---------------------------------------------------------------- export clock

EXPORT_AVG_TEMPERATURE_BY_HOUR = _PROCESSED + """
SELECT device_id, strftime(e, '%Y-%m-%d %H:00:00') AS hour_block, avg(temperature) AS temperature FROM p GROUP BY ALL"""

EXPORT_AVG_PRESSURE_BY_HOUR = _PROCESSED + """
SELECT device_id, strftime(e, '%Y-%m-%d %H:00:00') AS hour_block, avg(pressure) AS pressure FROM p GROUP BY ALL"""

EXPORT_AVG_FLOW_RATE_BY_HOUR = _PROCESSED + """
SELECT device_id, strftime(e, '%Y-%m-%d %H:00:00') AS hour_block, avg(flow_rate) AS flow_rate FROM p GROUP BY ALL"""

EXPORT_AVG_PRESSURE_BY_MINUTE = _PROCESSED + """
SELECT device_id, strftime(e, '%Y-%m-%d %H:%M') AS minute_block, avg(pressure) AS pressure FROM p GROUP BY ALL"""

EXPORT_AVG_HUMIDITY_BY_DAY = _PROCESSED + """
SELECT device_id, CAST(e AS DATE) AS day, avg(humidity) AS humidity FROM p GROUP BY ALL"""

EXPORT_MAX_TEMPERATURE_BY_DAY = _PROCESSED + """
SELECT device_id, CAST(e AS DATE) AS day, max(temperature) AS temperature FROM p GROUP BY ALL"""

EXPORT_COMPRESSOR_STATUS_BY_DAY = _PROCESSED + """
SELECT device_id, CAST(e AS DATE) AS day, avg(compressor_status) AS compressor_status FROM p GROUP BY ALL"""

EXPORT_AVG_VIBRATION_BY_WEEKDAY = _PROCESSED + """
SELECT device_id, dayname(e) AS weekday, CAST(isodow(e) - 1 AS INTEGER) AS weekday_num, avg(vibration) AS vibration
FROM p GROUP BY ALL"""

# Transitions in time order per device: status 0/1 differing from the row before.
_TRANSITIONS = """, t AS (
  SELECT *, lag(compressor_status) OVER (PARTITION BY device_id ORDER BY ts, id) AS prev_status,
            row_number() OVER (PARTITION BY device_id ORDER BY ts, id) AS rn
  FROM {src}
), x AS (
  SELECT * FROM t
  WHERE compressor_status IN (0, 1) AND (rn = 1 OR prev_status IS DISTINCT FROM compressor_status)
)
"""

EXPORT_COMPRESSOR_TRANSITIONS_BY_DAY = _PROCESSED + _TRANSITIONS.format(src="p") + """
SELECT device_id, CAST(e AS DATE) AS day,
       CASE WHEN compressor_status = 1 THEN 'Turned ON' ELSE 'Turned OFF' END AS status_change,
       count(*) AS count
FROM x GROUP BY ALL"""

STATE_TRANSITIONS = _PROCESSED + _TRANSITIONS.format(src="p") + """
SELECT id, device_id, ts AS timestamp, prev_status,
       CASE WHEN compressor_status = 1 THEN 'Turned ON' ELSE 'Turned OFF' END AS status_change
FROM x"""

# ---------------------------------------------------------------- anomaly log

ANOMALOUS_SENSORS = """
SELECT sensor, min(id) AS first_id FROM anomalies GROUP BY sensor"""

ANOMALY_TREND = """
SELECT id, timestamp AT TIME ZONE 'UTC' AS timestamp, sensor, value, z_score
FROM anomalies WHERE sensor = 'humidity'"""

RECENT_ANOMALIES = """
SELECT id, strftime(timezone('Europe/Rome', timestamp), '%Y-%m-%d %H:%M:%S') AS local_time,
       sensor, value, z_score, device_id
FROM anomalies ORDER BY timestamp DESC, id DESC LIMIT 300"""

ANOMALY_COUNTS_BY_DAY = """
SELECT device_id, sensor, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS log_rows, count(DISTINCT reading_id) AS findings
FROM anomalies GROUP BY ALL"""

DEDUPE_ANOMALY_LOG = """
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, reading_id, sensor ORDER BY id) AS rn,
            count(*) OVER (PARTITION BY device_id, reading_id, sensor) AS times
  FROM anomalies WHERE reading_id IS NOT NULL
)
SELECT id, timestamp AT TIME ZONE 'UTC' AS timestamp, sensor, value, z_score, reading_id, device_id, times
FROM f WHERE rn = 1
UNION ALL
SELECT id, timestamp AT TIME ZONE 'UTC', sensor, value, z_score, reading_id, device_id, 1
FROM anomalies WHERE reading_id IS NULL"""

EXPORT_ANOMALIES_CSV = """
SELECT id, strftime((timestamp AT TIME ZONE 'UTC') + INTERVAL 2 HOUR, '%Y-%m-%d %H:%M:%S.%f') || '+02:00' AS timestamp,
       sensor, value, z_score
FROM anomalies"""

# ---------------------------------------------------------------- dashboard

LIVE_STATUS = _PROCESSED + """, l AS (
  SELECT device_id, arg_max(p, id) AS r FROM p GROUP BY device_id
)
SELECT device_id, r.id AS id, strftime(r.r, '%Y-%m-%d %H:%M:%S') AS local_time,
       """ + ",\n       ".join(f"{_severity(m, 'r.' + m)} AS {m}_severity" for m in _METRICS) + """,
       CASE WHEN r.compressor_status = 1 THEN 'ON' ELSE 'OFF' END AS state
FROM l"""

LATEST_ROWS = _PROCESSED + """
SELECT id, device_id, ts AS timestamp, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY id DESC) AS rank FROM p
) WHERE rank <= 300"""

EARLIEST_ROWS = _PROCESSED + """
SELECT id, device_id, ts AS timestamp, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, id) AS rank FROM p
) WHERE rank <= 10"""

METRIC_SERIES = _PROCESSED + """
SELECT id, device_id, ts AS timestamp, pressure, temperature, vibration,
       CAST(row_number() OVER (PARTITION BY device_id ORDER BY ts, id) AS INTEGER) AS position
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY id DESC) AS k FROM p) WHERE k <= 50000"""

TRAILING_DAYS = _DASHBOARD + """
SELECT id, device_id, ts AS timestamp, event_date FROM d"""

DASHBOARD_PRESSURE_LAST_48_HOURS = _DASHBOARD + """
SELECT device_id, hour_label, pressure FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY hour_label DESC) AS k FROM (
    SELECT device_id, strftime(r, '%Y-%m-%d %H:00') AS hour_label, avg(pressure) AS pressure FROM d GROUP BY ALL
  )
) WHERE k <= 48"""

DASHBOARD_FLOW_RATE_LAST_48_HOURS = _DASHBOARD + """
SELECT device_id, hour_label, flow_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY hour_label DESC) AS k FROM (
    SELECT device_id, strftime(r, '%Y-%m-%d %H:00') AS hour_label, avg(flow_rate) AS flow_rate FROM d GROUP BY ALL
  )
) WHERE k <= 48"""

DASHBOARD_HUMIDITY_LAST_14_DAYS = _DASHBOARD + """
SELECT device_id, day, humidity FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY day DESC) AS k FROM (
    SELECT device_id, strftime(r, '%Y-%m-%d') AS day, avg(humidity) AS humidity FROM d GROUP BY ALL
  )
) WHERE k <= 14"""

DASHBOARD_VIBRATION_BY_MINUTE_OF_DAY = _DASHBOARD + """
SELECT device_id, minute_of_day, vibration FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY minute_of_day DESC) AS k FROM (
    SELECT device_id, strftime(r, '%H:%M') AS minute_of_day, avg(vibration) AS vibration FROM d GROUP BY ALL
  )
) WHERE k <= 120"""

DASHBOARD_MAX_TEMPERATURE_BY_DAY = _DASHBOARD + """
SELECT device_id, CAST(r AS DATE) AS day, max(temperature) AS temperature FROM d GROUP BY ALL"""

DASHBOARD_VIBRATION_BY_WEEKDAY = _DASHBOARD + """
SELECT device_id, dayname(r) AS weekday, avg(vibration) AS vibration FROM d GROUP BY ALL"""

DASHBOARD_TRANSITION_MATRIX = _DASHBOARD + _TRANSITIONS.format(src="d") + """
SELECT device_id, CAST(r AS DATE) AS day,
       count(*) FILTER (WHERE compressor_status = 0) AS turned_off, count(*) FILTER (WHERE compressor_status = 1) AS turned_on
FROM x GROUP BY ALL"""

# ---------------------------------------------------------------- alerts and grades

THRESHOLD_ALERTS = _PROCESSED + "\n" + "\nUNION ALL\n".join(
    f"SELECT id, device_id, ts AS timestamp, '{m}' AS sensor, {m} AS value, '{msg}' AS message "
    f"FROM p WHERE {m} {cmp}"
    for m, (cmp, msg) in _ALERT.items()
)

GRADE_SEVERITY = _PROCESSED + "\n" + "\nUNION ALL\n".join(
    f"SELECT id, device_id, '{m}' AS sensor, {m} AS value, {_severity(m, m)} AS severity FROM p" for m in _METRICS
)

SEVERITY_COUNTS = f"""
SELECT device_id, sensor, count(*) FILTER (WHERE severity = 'OK') AS ok, count(*) FILTER (WHERE severity = 'WARNING') AS warning,
       count(*) FILTER (WHERE severity = 'ALERT') AS alert
FROM ({GRADE_SEVERITY}) g GROUP BY ALL"""

ALERT_COUNTS_BY_DAY = _PROCESSED + ", al AS (\n" + "\nUNION ALL\n".join(
    f"SELECT device_id, CAST(ts AS DATE) AS day, '{m}' AS sensor FROM p WHERE {m} {cmp}"
    for m, (cmp, _) in _ALERT.items()
) + "\n)\nSELECT device_id, day, sensor, count(*) AS alerts FROM al GROUP BY ALL"

DAILY_DEVICE_SUMMARY = _PROCESSED + """, t AS (
  SELECT *, lag(compressor_status) OVER (PARTITION BY device_id ORDER BY ts, id) AS prev_status,
            row_number() OVER (PARTITION BY device_id ORDER BY ts, id) AS rn
  FROM p
), x AS (
  SELECT *, compressor_status IN (0, 1) AND (rn = 1 OR prev_status IS DISTINCT FROM compressor_status) AS tr FROM t
)
SELECT device_id, CAST(ts AS DATE) AS day, count(*) AS readings, avg(compressor_status) AS duty_cycle,
       max(temperature) AS max_temperature, avg(humidity) AS avg_humidity,
       count(*) FILTER (WHERE tr AND compressor_status = 1) AS turned_on, count(*) FILTER (WHERE tr AND compressor_status = 0) AS turned_off,
       sum(""" + " + ".join(f"CAST(coalesce({m} {cmp}, false) AS INTEGER)" for m, (cmp, _) in _ALERT.items()) + """) AS alerts
FROM x GROUP BY ALL"""

# ---------------------------------------------------------------- detector

_RANKED = _PROCESSED + """, k AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY id DESC) AS rk,
            least(count(*) OVER (PARTITION BY device_id), 300) AS m
  FROM p
)
"""

_LAGGED_SLICE = _RANKED + """, s AS (
  SELECT *, rk = m AS scored FROM k WHERE rk > m - 100 AND rk <= m
)
"""

_LATEST_SLICE = _RANKED + """, s AS (
  SELECT *, rk = 1 AS scored FROM k WHERE rk <= 100
)
"""

BASELINE_SLICE = _LAGGED_SLICE + "SELECT id, device_id, scored FROM s"

_SLICE_LONG = ", sl AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT device_id, id, scored, ts, '{m}' AS sensor, {_nn(m)} AS value FROM s" for m in _METRICS
) + "\n)\n"

BASELINE_STATS = _LAGGED_SLICE + _SLICE_LONG + """
SELECT device_id, sensor, count(value) AS values, avg(value) AS mean, stddev_samp(value) AS std FROM sl GROUP BY ALL"""

_SCORES = """, sc AS (
  SELECT device_id, sensor, max(id) FILTER (WHERE scored) AS reading_id,
         max(value) FILTER (WHERE scored) AS value, avg(value) AS mean, stddev_samp(value) AS std,
         count(value) AS n, max(ts) FILTER (WHERE scored) AS reading_ts
  FROM sl GROUP BY ALL
), z AS (
  SELECT *, CASE WHEN n >= 2 AND std <> 0 THEN (value - mean) / std END AS z FROM sc
)
"""

SNAPSHOT_ZSCORES = _LATEST_SLICE + _SLICE_LONG + _SCORES + """
SELECT device_id, reading_id, sensor, value, mean, std, z FROM z"""

SNAPSHOT_ZSCORES_LAGGED = _LAGGED_SLICE + _SLICE_LONG + _SCORES + """
SELECT device_id, reading_id, sensor, value, mean, std, z FROM z"""

# A z within this margin of a limit counts as on it (floating point puts exact
# ties a few ulps either side); on the limit does not flag.
_TIE = 1e-12
_LIMIT_CASE = "CASE sensor " + " ".join(f"WHEN '{m}' THEN {v} + {_TIE}" for m, v in _LIMITS.items()) + " END"

FLAG_ANOMALIES = _LATEST_SLICE + _SLICE_LONG + _SCORES + f"""
SELECT device_id, reading_id, sensor, value, round(z, 2) AS z_score FROM z WHERE abs(z) > {_LIMIT_CASE}"""

FLAG_ANOMALIES_LAGGED = _LAGGED_SLICE + _SLICE_LONG + _SCORES + f"""
SELECT device_id, reading_id, sensor, value, round(z, 2) AS z_score FROM z WHERE abs(z) > {_LIMIT_CASE}"""

_ROLLING = _PROCESSED + ", w AS (\n  SELECT id, device_id, " + ",\n    ".join(
    f"{_nn(m)} AS {m}, count({_nn(m)}) OVER win AS n_{m}, avg({_nn(m)}) OVER win AS mean_{m}, "
    f"stddev_samp({_nn(m)}) OVER win AS std_{m}"
    for m in _METRICS
) + """
  FROM p WINDOW win AS (PARTITION BY device_id ORDER BY id ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)
), r AS (
  SELECT id, device_id, """ + ",\n    ".join(
    f"{m}, CASE WHEN n_{m} >= 2 AND std_{m} <> 0 THEN ({m} - mean_{m}) / std_{m} END AS z_{m}" for m in _METRICS
) + "\n  FROM w\n)\n"

ROLLING_ZSCORES = _ROLLING + "SELECT id, device_id, " + ", ".join(f"z_{m}" for m in _METRICS) + " FROM r"

ROLLING_ANOMALIES = _ROLLING + "\nUNION ALL\n".join(
    f"SELECT id, device_id, '{m}' AS sensor, {m} AS value, z_{m} AS z_score FROM r WHERE abs(z_{m}) > {v} + {_TIE}"
    for m, v in _LIMITS.items()
)

CALIBRATE_ANOMALY_LIMITS = _ROLLING + ", s AS (" + " UNION ALL ".join(
    f"SELECT '{m}' AS sensor, abs(z_{m}) AS size, {v}::DOUBLE AS current_limit FROM r WHERE z_{m} IS NOT NULL"
    for m, v in _LIMITS.items()
) + """), o AS (
  SELECT *, row_number() OVER (PARTITION BY sensor ORDER BY size) AS place, count(*) OVER (PARTITION BY sensor) AS n FROM s
)
SELECT sensor, count(*) AS scored, any_value(current_limit) AS current_limit,
       count(*) FILTER (size > current_limit + 1e-9) AS flagged, max(size) FILTER (place = n - n // 100) AS suggested_limit
FROM o GROUP BY sensor"""

DETECT_AND_LOG_ANOMALIES = _LATEST_SLICE + _SLICE_LONG + _SCORES + f""", f AS (
  SELECT * FROM z WHERE abs(z) > {_LIMIT_CASE}
  AND NOT EXISTS (SELECT 1 FROM anomalies a WHERE a.device_id = z.device_id AND a.reading_id = z.reading_id
                  AND a.sensor = z.sensor)
)
SELECT (SELECT coalesce(max(id), 0) FROM anomalies) + row_number() OVER (ORDER BY device_id, sensor) AS id,
       TIMESTAMP '2025-12-01 00:00:00' AS timestamp, sensor, value, round(z, 2) AS z_score, reading_id,
       reading_ts, device_id
FROM f"""

# ---------------------------------------------------------------- enrichment and cursor

_ENRICHED_COLUMNS = f"""id, device_id, ts AS timestamp, {METRICS_NN.replace(" AS ", " AS ")}, compressor_status,
  CASE WHEN {_nn('pressure')} < 100 THEN 'LOW' WHEN {_nn('pressure')} > 180 THEN 'HIGH' ELSE 'NORMAL' END AS pressure_status,
  CASE WHEN {_nn('flow_rate')} >= 50 THEN 1 ELSE 0 END AS flow_ok,
  CAST(hour(ts) AS INTEGER) AS hour, CAST(ts AS DATE) AS event_date"""

ENRICH_READINGS = f"""WITH v AS (SELECT *, {_parse('timestamp')} AS ts FROM sensor_logs)
SELECT {_ENRICHED_COLUMNS} FROM v WHERE ts IS NOT NULL"""

ENRICH_NEW_READINGS = f"""WITH v AS (SELECT *, {_parse('timestamp')} AS ts FROM sensor_logs
  WHERE id > (SELECT coalesce(max(id), 0) FROM processed_logs))
SELECT {_ENRICHED_COLUMNS} FROM v WHERE ts IS NOT NULL"""

PARSE_TIMESTAMPS = f"""SELECT id, {_parse('timestamp')} AS parsed, {_parse('timestamp')} IS NOT NULL AS valid
FROM sensor_logs"""

HIGH_WATER_MARK = "SELECT coalesce(max(id), 0) AS max_id FROM processed_logs"

UNPROCESSED_READINGS = """SELECT id, device_id, timestamp FROM sensor_logs
WHERE id > (SELECT coalesce(max(id), 0) FROM processed_logs)"""

NEXT_BATCH = f"""SELECT id, device_id FROM sensor_logs
WHERE id > (SELECT coalesce(max(id), 0) FROM processed_logs) AND {_parse('timestamp')} IS NOT NULL
ORDER BY id LIMIT 50000"""


def _clamp(m: str, lo, hi, digits: int) -> str:
    v = _nn(m)
    e = v
    if lo is not None and hi is not None:
        e = f"CASE WHEN {v} < {lo} THEN {lo} WHEN {v} > {hi} THEN {hi} ELSE {v} END"
    elif lo is not None:
        e = f"CASE WHEN {v} < {lo} THEN {lo} ELSE {v} END"
    return f"round_even(CAST({e} AS DOUBLE), {digits}) AS {m}"


CLAMP_READINGS = (
    "SELECT id, device_id, "
    + ", ".join(
        [
            _clamp("pressure", 0.0, 250.0, 1),
            _clamp("temperature", None, None, 1),
            _clamp("flow_rate", 0.0, None, 1),
            _clamp("vibration", None, None, 2),
            _clamp("humidity", 0.0, 100.0, 1),
        ]
    )
    + " FROM sensor_logs"
)

TIME_FEATURES = _PROCESSED + """
SELECT id, strftime(r, '%Y-%m-%d %H:%M:%S') AS rome_time, CAST(hour(ts) AS INTEGER) AS hour_of_day,
       strftime(e, '%Y-%m-%d %H:00:00') AS hour_block, strftime(e, '%Y-%m-%d %H:%M') AS minute_block,
       CAST(e AS DATE) AS day, dayname(e) AS weekday, CAST(isodow(e) - 1 AS INTEGER) AS weekday_num,
       strftime(r, '%Y-%m-%d %H:00') AS rome_hour, strftime(r, '%H:%M') AS rome_minute_of_day,
       date_trunc('minute', ts) AS floor_minute, strftime(ts, '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS iso_utc
FROM p"""

# ---------------------------------------------------------------- raw quality

LATE_READINGS = f"""WITH v AS (SELECT id, device_id, {_parse('timestamp')} AS ts FROM sensor_logs),
m AS (SELECT *, max(ts) OVER (PARTITION BY device_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM v WHERE ts IS NOT NULL)
SELECT id, device_id, ts AS timestamp, (epoch_us(prior) - epoch_us(ts)) / 1000000.0 AS lateness_seconds
FROM m WHERE prior > ts"""

DUPLICATE_READINGS = """SELECT min(id) AS first_id, device_id, timestamp, count(*) AS copies, max(id) AS last_id
FROM sensor_logs
GROUP BY device_id, timestamp, pressure, temperature, flow_rate, vibration, humidity, compressor_status
HAVING count(*) >= 2"""

HYSTERESIS_STATE = """WITH s AS (
  SELECT id, device_id, pressure,
         CASE WHEN isnan(pressure) THEN NULL WHEN pressure < 100 THEN 1 WHEN pressure > 180 THEN 0 END AS sig
  FROM sensor_logs
)
SELECT id, device_id, pressure,
       CAST(coalesce(last_value(sig IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1) AS INTEGER) AS expected_status
FROM s"""

# ---------------------------------------------------------------- streams

STREAM_ALERTS = "\nUNION ALL\n".join(
    f"SELECT id, device_id, timestamp, '{m}' AS sensor, {_nn(m)} AS value, '{msg}' AS message "
    f"FROM sensor_logs WHERE {_nn(m)} {cmp}"
    for m, (cmp, msg) in _ALERT.items()
)

STREAM_ROLLUPS = _PROCESSED + """
SELECT device_id, strftime(e, '%Y-%m-%d %H:00:00') AS hour_block, count(*) AS readings, """ + ", ".join(
    f"avg({_nn(m)}) AS {m}" for m in _METRICS
) + " FROM p GROUP BY ALL"

BACKUP_READINGS_CSV = f"""
SELECT timestamp, {METRICS_NN}, compressor_status FROM sensor_logs"""

METRIC_GAPS = """
WITH long AS (
  SELECT device_id, seq, "timestamp" AS t, unnest(['pressure', 'temperature', 'flow_rate', 'vibration', 'humidity']) AS sensor,
         unnest([pressure, temperature, flow_rate, vibration, humidity]) AS v
  FROM incoming_readings WHERE "timestamp" IS NOT NULL
), marked AS (
  SELECT *, count(CASE WHEN v IS NOT NULL AND NOT isnan(v) THEN 1 END)
            OVER (PARTITION BY device_id, sensor ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS run
  FROM long
)
SELECT arg_min(seq, (t, seq)) AS first_seq, device_id, sensor, min(t) AS started_at, max(t) AS ended_at, count(*) AS readings
FROM marked WHERE v IS NULL OR isnan(v)
GROUP BY device_id, sensor, run HAVING count(*) > 3
"""

DEVICE_UPTIME_BY_DAY = """
WITH held AS (
  SELECT device_id, compressor_status AS s, "timestamp" AS a, least(next_time, "timestamp" + INTERVAL 1 HOUR) AS b
  FROM (SELECT *, lead("timestamp") OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS next_time FROM processed_logs)
  WHERE next_time IS NOT NULL
), days AS (
  SELECT device_id, s, CAST(a AS DATE) AS day, a, least(b, date_trunc('day', a) + INTERVAL 1 DAY) AS b FROM held
  UNION ALL
  SELECT device_id, s, CAST(b AS DATE), date_trunc('day', b), b FROM held WHERE CAST(b AS DATE) > CAST(a AS DATE)
), sums AS (
  SELECT device_id, day, coalesce(sum(epoch_us(b) - epoch_us(a)) FILTER (s = 1), 0) / 1e6 AS on_seconds,
         sum(epoch_us(b) - epoch_us(a)) / 1e6 AS known_seconds
  FROM days WHERE s IN (0, 1) GROUP BY device_id, day
)
SELECT device_id, day, on_seconds, known_seconds, on_seconds / known_seconds AS uptime FROM sums WHERE known_seconds > 0
"""

# ---------------------------------------------------------------- periods and trends

_LONG = "UNION ALL ".join(
    f"SELECT id, device_id, timestamp, '{m}' AS sensor, {_nn(m)} AS v, {_nn(m)} {_ALERT[m][0]} AS hit FROM processed_logs "
    for m in _METRICS
)

ALERT_INCIDENTS = f"""WITH long AS ({_LONG}), runs AS (
  SELECT *, count(*) FILTER (NOT hit) OVER (PARTITION BY device_id, sensor ORDER BY timestamp, id ROWS UNBOUNDED PRECEDING) AS run
  FROM long WHERE v IS NOT NULL
)
SELECT arg_min(id, (timestamp, id)) AS first_id, device_id, sensor, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       count(*) AS readings, CASE WHEN sensor = 'flow_rate' THEN min(v) ELSE max(v) END AS peak
FROM runs WHERE hit GROUP BY device_id, sensor, run"""

CONTROL_FAULTS = f"""WITH called AS (
  SELECT *, coalesce(last_value(CASE WHEN {_nn('pressure')} < 100 THEN 1 WHEN {_nn('pressure')} > 180 THEN 0 END IGNORE NULLS)
              OVER (PARTITION BY device_id ORDER BY timestamp, id ROWS UNBOUNDED PRECEDING), 1) AS expected
  FROM processed_logs
), runs AS (
  SELECT *, count(*) FILTER (compressor_status = expected)
            OVER (PARTITION BY device_id ORDER BY timestamp, id ROWS UNBOUNDED PRECEDING) AS run
  FROM called WHERE compressor_status IN (0, 1)
)
SELECT arg_min(id, (timestamp, id)) AS first_id, device_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS readings
FROM runs WHERE compressor_status <> expected GROUP BY device_id, run"""

RUNNING_PERIODS = """WITH r AS (
  SELECT id, device_id, timestamp AS t, compressor_status AS s,
         lag(timestamp) OVER w AS before, lag(compressor_status) OVER w AS state_before
  FROM processed_logs WHERE compressor_status IN (0, 1) WINDOW w AS (PARTITION BY device_id ORDER BY timestamp, id)
), marked AS (
  SELECT *, coalesce(t - before <= INTERVAL 24 HOUR, false) AS follows FROM r
), runs AS (
  SELECT *, count(*) FILTER (NOT follows OR s <> state_before)
            OVER (PARTITION BY device_id ORDER BY t, id ROWS UNBOUNDED PRECEDING) AS run
  FROM marked
), grouped AS (
  SELECT device_id, run, min(s) AS s, arg_min(id, (t, id)) AS first_id, min(t) AS started_at, count(*) AS readings,
         arg_min(follows, (t, id)) AS follows
  FROM runs GROUP BY device_id, run
), ahead AS (
  SELECT *, lead(CASE WHEN follows THEN started_at END) OVER w AS stopped_at,
         CASE WHEN lead(follows) OVER w THEN lead(CASE WHEN follows THEN started_at END, 2) OVER w END AS next_start
  FROM grouped WINDOW w AS (PARTITION BY device_id ORDER BY run)
)
SELECT first_id, device_id, started_at, stopped_at, readings,
       CASE WHEN follows THEN (epoch_us(stopped_at) - epoch_us(started_at)) / 1e6 END AS run_seconds,
       (epoch_us(next_start) - epoch_us(stopped_at)) / 1e6 AS rest_seconds
FROM ahead WHERE s = 1"""


def _resampled(m: str) -> str:
    """A metric at every grid time, from the readings with a value on either side of it."""
    return f"""SELECT g.device_id, g.g, CASE WHEN a.t = g.g THEN a.v WHEN b.t - a.t <= 10800000000
           THEN a.v + (b.v - a.v) * (g.g - a.t) / (b.t - a.t) END AS v, '{m}' AS sensor
    FROM g ASOF JOIN {m}_at a ON g.device_id = a.device_id AND g.g >= a.t
           ASOF LEFT JOIN {m}_at b ON g.device_id = b.device_id AND g.g <= b.t"""


# Grid times that a reading lies within three hours after or on.
RESAMPLE_READINGS = (
    """WITH g AS (
  SELECT DISTINCT device_id, unnest(range(epoch_us(timestamp) // 900000000 - 12, epoch_us(timestamp) // 900000000 + 1)) * 900000000 AS g
  FROM processed_logs
), status_at AS (SELECT device_id, epoch_us(timestamp) AS t, arg_max_null(compressor_status, id) AS s FROM processed_logs GROUP BY ALL), """
    + ", ".join(
        f"{m}_at AS (SELECT device_id, epoch_us(timestamp) AS t, arg_max({m}, id) AS v FROM processed_logs "
        f"WHERE {_nn(m)} IS NOT NULL GROUP BY ALL)"
        for m in _METRICS
    )
    + ", long AS ("
    + " UNION ALL ".join(map(_resampled, _METRICS))
    + "), wide AS (SELECT device_id, g, "
    + ", ".join(f"max(v) FILTER (sensor = '{m}') AS {m}" for m in _METRICS)
    + """ FROM long WHERE v IS NOT NULL GROUP BY ALL)
SELECT w.device_id, make_timestamptz(w.g) AS grid_time, pressure, temperature, flow_rate, vibration, humidity, s.s AS compressor_status
FROM wide w ASOF LEFT JOIN status_at s ON w.device_id = s.device_id AND w.g >= s.t"""
)

_NAMED = "CASE a.sensor " + " ".join(f"WHEN '{m}' THEN {_nn('p.' + m)}" for m in _METRICS) + " END"

ANOMALY_CONTEXT = f"""WITH a AS (
  SELECT a.id, a.sensor, r.device_id, r.timestamp AS t FROM anomalies a LEFT JOIN processed_logs r ON r.id = a.reading_id
), v AS (
  SELECT a.id, p.timestamp < a.t AS early, {_NAMED} AS v
  FROM a JOIN processed_logs p ON p.device_id = a.device_id AND p.timestamp >= a.t - INTERVAL 6 HOUR
       AND p.timestamp <= a.t + INTERVAL 6 HOUR AND p.timestamp <> a.t
), s AS (
  SELECT id, count(v) FILTER (early) AS nb, avg(v) FILTER (early) AS mb, count(v) FILTER (NOT early) AS na, avg(v) FILTER (NOT early) AS ma
  FROM v GROUP BY id
)
SELECT a.id, sensor, device_id, t AS reading_time, coalesce(nb, 0) AS readings_before, mb AS mean_before,
       coalesce(na, 0) AS readings_after, ma AS mean_after
FROM a LEFT JOIN s ON s.id = a.id"""

ALERT_FORECAST = f"""WITH long AS ({_LONG}), lines AS (
  SELECT device_id, sensor, regr_intercept(v, d) AS level, regr_slope(v, d) AS slope,
         CASE sensor WHEN 'pressure' THEN 200 WHEN 'temperature' THEN 55 WHEN 'vibration' THEN 10 WHEN 'humidity' THEN 70 ELSE 30 END AS lim
  FROM (SELECT *, (epoch_us(timestamp) - epoch_us(TIMESTAMPTZ '2025-10-31 00:00:00+00')) / 86400e6 AS d FROM long)
  WHERE d BETWEEN -14 AND 0 AND v IS NOT NULL AND v NOT IN (-999, 9999.9)
  GROUP BY device_id, sensor HAVING min(d) < max(d)
)
SELECT device_id, sensor, level, slope AS slope_per_day,
       CASE WHEN CASE WHEN sensor = 'flow_rate' THEN level <= lim ELSE level >= lim END THEN 0.0
            WHEN (lim - level) / nullif(slope, 0) BETWEEN 0 AND 30 THEN (lim - level) / slope END AS days_left
FROM lines"""

QUARANTINE_READINGS = f"""WITH m AS (
  SELECT *, {_parse('timestamp')} AS ts, min(id) OVER (PARTITION BY device_id, timestamp, pressure, temperature, flow_rate,
         vibration, humidity, compressor_status) AS original
  FROM (SELECT id, device_id, timestamp, compressor_status, pressure, temperature, flow_rate, vibration, humidity FROM sensor_logs)
), r AS (
  SELECT id, device_id, concat_ws(',', CASE WHEN ts IS NULL THEN 'time' END,
         CASE WHEN ts < TIMESTAMP '2025-01-01' OR ts >= TIMESTAMP '2026-01-01' THEN 'clock' END,
         CASE WHEN list_has_any([pressure, temperature, flow_rate, vibration, humidity], [-999.0::DOUBLE, 9999.9::DOUBLE])
                OR {_nn('pressure')} NOT BETWEEN 0 AND 250 OR {_nn('humidity')} NOT BETWEEN 0 AND 100 OR {_nn('flow_rate')} < 0
                OR compressor_status NOT IN (0, 1) THEN 'value' END,
         CASE WHEN original < id THEN 'repeat' END) AS reasons
  FROM m
)
SELECT * FROM r WHERE reasons <> ''"""

# Query name -> reference SQL.
BY_QUERY = {
    "avg_pressure_by_hour_of_day": AVG_PRESSURE_BY_HOUR_OF_DAY,
    "avg_flow_rate_by_hour_of_day": AVG_FLOW_RATE_BY_HOUR_OF_DAY,
    "avg_pressure_by_minute_utc": AVG_PRESSURE_BY_MINUTE_UTC,
    "avg_humidity_by_day_utc": AVG_HUMIDITY_BY_DAY_UTC,
    "max_temperature_by_day_utc": MAX_TEMPERATURE_BY_DAY_UTC,
    "avg_vibration_by_weekday_padded": AVG_VIBRATION_BY_WEEKDAY_PADDED,
    "state_counts_by_day": STATE_COUNTS_BY_DAY,
    "avg_temperature_by_hour_utc": AVG_TEMPERATURE_BY_HOUR_UTC,
    "counts_by_hour_of_day": COUNTS_BY_HOUR_OF_DAY,
    "counts_by_day": COUNTS_BY_DAY,
    "coverage_profile": COVERAGE_PROFILE,
    "metric_profile": METRIC_PROFILE,
    "export_avg_temperature_by_hour": EXPORT_AVG_TEMPERATURE_BY_HOUR,
    "export_avg_pressure_by_hour": EXPORT_AVG_PRESSURE_BY_HOUR,
    "export_avg_flow_rate_by_hour": EXPORT_AVG_FLOW_RATE_BY_HOUR,
    "export_avg_pressure_by_minute": EXPORT_AVG_PRESSURE_BY_MINUTE,
    "export_avg_humidity_by_day": EXPORT_AVG_HUMIDITY_BY_DAY,
    "export_max_temperature_by_day": EXPORT_MAX_TEMPERATURE_BY_DAY,
    "export_compressor_status_by_day": EXPORT_COMPRESSOR_STATUS_BY_DAY,
    "export_avg_vibration_by_weekday": EXPORT_AVG_VIBRATION_BY_WEEKDAY,
    "export_compressor_transitions_by_day": EXPORT_COMPRESSOR_TRANSITIONS_BY_DAY,
    "state_transitions": STATE_TRANSITIONS,
    "anomalous_sensors": ANOMALOUS_SENSORS,
    "anomaly_trend": ANOMALY_TREND,
    "recent_anomalies": RECENT_ANOMALIES,
    "anomaly_counts_by_day": ANOMALY_COUNTS_BY_DAY,
    "dedupe_anomaly_log": DEDUPE_ANOMALY_LOG,
    "export_anomalies_csv": EXPORT_ANOMALIES_CSV,
    "metric_gaps": METRIC_GAPS,
    "device_uptime_by_day": DEVICE_UPTIME_BY_DAY,
    "alert_incidents": ALERT_INCIDENTS,
    "control_faults": CONTROL_FAULTS,
    "running_periods": RUNNING_PERIODS,
    "resample_readings": RESAMPLE_READINGS,
    "anomaly_context": ANOMALY_CONTEXT,
    "alert_forecast": ALERT_FORECAST,
    "quarantine_readings": QUARANTINE_READINGS,
    "live_status": LIVE_STATUS,
    "latest_rows": LATEST_ROWS,
    "earliest_rows": EARLIEST_ROWS,
    "metric_series": METRIC_SERIES,
    "trailing_days": TRAILING_DAYS,
    "dashboard_pressure_last_48_hours": DASHBOARD_PRESSURE_LAST_48_HOURS,
    "dashboard_flow_rate_last_48_hours": DASHBOARD_FLOW_RATE_LAST_48_HOURS,
    "dashboard_humidity_last_14_days": DASHBOARD_HUMIDITY_LAST_14_DAYS,
    "dashboard_vibration_by_minute_of_day": DASHBOARD_VIBRATION_BY_MINUTE_OF_DAY,
    "dashboard_max_temperature_by_day": DASHBOARD_MAX_TEMPERATURE_BY_DAY,
    "dashboard_vibration_by_weekday": DASHBOARD_VIBRATION_BY_WEEKDAY,
    "dashboard_transition_matrix": DASHBOARD_TRANSITION_MATRIX,
    "threshold_alerts": THRESHOLD_ALERTS,
    "grade_severity": GRADE_SEVERITY,
    "severity_counts": SEVERITY_COUNTS,
    "alert_counts_by_day": ALERT_COUNTS_BY_DAY,
    "daily_device_summary": DAILY_DEVICE_SUMMARY,
    "baseline_slice": BASELINE_SLICE,
    "baseline_stats": BASELINE_STATS,
    "snapshot_zscores": SNAPSHOT_ZSCORES,
    "snapshot_zscores_lagged": SNAPSHOT_ZSCORES_LAGGED,
    "flag_anomalies": FLAG_ANOMALIES,
    "flag_anomalies_lagged": FLAG_ANOMALIES_LAGGED,
    "rolling_zscores": ROLLING_ZSCORES,
    "rolling_anomalies": ROLLING_ANOMALIES,
    "calibrate_anomaly_limits": CALIBRATE_ANOMALY_LIMITS,
    "detect_and_log_anomalies": DETECT_AND_LOG_ANOMALIES,
    "enrich_readings": ENRICH_READINGS,
    "enrich_new_readings": ENRICH_NEW_READINGS,
    "parse_timestamps": PARSE_TIMESTAMPS,
    "high_water_mark": HIGH_WATER_MARK,
    "unprocessed_readings": UNPROCESSED_READINGS,
    "next_batch": NEXT_BATCH,
    "clamp_readings": CLAMP_READINGS,
    "time_features": TIME_FEATURES,
    "late_readings": LATE_READINGS,
    "duplicate_readings": DUPLICATE_READINGS,
    "hysteresis_state": HYSTERESIS_STATE,
    "backup_readings_csv": BACKUP_READINGS_CSV,
    "stream_enrich": ENRICH_READINGS,
    "stream_alerts": STREAM_ALERTS,
    "stream_rollups": STREAM_ROLLUPS,
    "stream_live_status": LIVE_STATUS,
    "stream_anomalies": ROLLING_ANOMALIES,
    "stream_transitions": STATE_TRANSITIONS,
    "stream_hysteresis": HYSTERESIS_STATE,
}
