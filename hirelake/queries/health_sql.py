"""DuckDB reference SQL for the metric and log queries."""

from hirelake.queries.common_sql import (
    json_integer,
    json_number,
    json_string,
    build_statement,
)

ERROR_ALARMS = """
SELECT function_name, metric, time_bucket(INTERVAL 5 MINUTES, ts) AS window_start, sum(value) AS total
FROM metric_points WHERE metric IN ('Errors', 'Throttles') AND function_name IS NOT NULL
GROUP BY ALL HAVING total >= 1
"""

LATENCY_ALARMS = """
WITH slow AS (
    SELECT function_name, time_bucket(INTERVAL 5 MINUTES, ts) AS window_start,
           quantile_cont(value, 0.99) AS p99_ms, count(value) AS points
    FROM metric_points WHERE metric = 'Duration' AND function_name IS NOT NULL
    GROUP BY ALL HAVING p99_ms > 170000
)
SELECT * FROM slow
QUALIFY lag(window_start, 2) OVER (PARTITION BY function_name ORDER BY window_start)
        = window_start - INTERVAL 10 MINUTES
"""

QUALITY_ALARMS = """
SELECT date_trunc('hour', ts) AS window_start, count(value) AS points, avg(value) AS avg_pass_rate
FROM metric_points WHERE metric = 'dq_pass_rate' GROUP BY ALL HAVING avg_pass_rate < 0.8 - 1e-9
"""

ALARM_NOTIFICATIONS = f"""
WITH alarming AS (
    SELECT lower(metric) AS alarm, function_name, window_start, window_start + INTERVAL 5 MINUTES AS window_end
    FROM ({ERROR_ALARMS})
    UNION ALL SELECT 'duration_p99', function_name, window_start, window_start + INTERVAL 5 MINUTES
    FROM ({LATENCY_ALARMS})
    UNION ALL SELECT 'data_quality_low', NULL, window_start, window_start + INTERVAL 1 HOUR
    FROM ({QUALITY_ALARMS})
), marked AS (
    SELECT *, lag(window_end) OVER (PARTITION BY alarm, function_name ORDER BY window_start) AS previous_end
    FROM alarming
), spells AS (
    SELECT *, max(window_start) FILTER (previous_end IS DISTINCT FROM window_start)
              OVER (PARTITION BY alarm, function_name ORDER BY window_start) AS started_at
    FROM marked
)
SELECT alarm, function_name, started_at, max(window_end) AS ended_at, count(*) AS periods
FROM spells GROUP BY ALL
"""

HEALTH_ROLLUPS = """
WITH points AS (FROM metric_points WHERE value IS NOT NULL)
SELECT metric, function_name, time_bucket(INTERVAL 5 MINUTES, ts) AS window_start, 300 AS period_seconds,
       sum(value) AS value
FROM points WHERE metric IN ('Invocations', 'Errors') AND function_name IS NOT NULL GROUP BY ALL
UNION ALL SELECT metric, NULL, date_trunc('day', ts), 86400, sum(value)
FROM points WHERE metric = 'rows_loaded' GROUP BY ALL
UNION ALL SELECT metric, NULL, date_trunc('hour', ts), 3600, avg(value)
FROM points WHERE metric = 'dq_pass_rate' GROUP BY ALL
"""

DAILY_SERVICE_LEVELS = """
WITH points AS (SELECT *, ts::DATE AS service_date FROM metric_points WHERE value IS NOT NULL),
calendar AS (
    SELECT unnest(generate_series(min(service_date), max(service_date), INTERVAL 1 DAY))::DATE AS service_date
    FROM points
)
SELECT service_date, coalesce(sum(value) FILTER (metric = 'rows_loaded'), 0) AS rows_loaded,
       coalesce(sum(value) FILTER (metric = 'Errors'), 0) AS errors,
       avg(value) FILTER (metric = 'dq_pass_rate') AS pass_rate,
       count(DISTINCT function_name) FILTER (
           metric = 'Invocations' AND value > 0
           AND function_name IN ('ingestor', 'transformer', 'feature_extractor', 'loader', 'insights')
       ) AS stages_run,
       rows_loaded > 0 AS fresh, coalesce(pass_rate >= 0.8 - 1e-9, false) AS complete,
       stages_run = 5 AND errors = 0 AS green
FROM calendar LEFT JOIN points USING (service_date) GROUP BY service_date
"""

_EVENTS = f"""
events AS (
    SELECT event_id, logged_at, function_name, record, {json_string("record", "'$.level'")} AS level,
           {json_string("record", "'$.stage'")} AS stage,
           {json_number("record", "'$.duration_ms'")} AS duration_ms,
           {json_string("record", "'$.message'")} AS message
    FROM (SELECT *, try_cast(line AS JSON) AS record FROM (SELECT DISTINCT * FROM log_lines))
)"""

RECENT_ERROR_LOGS = build_statement(
    _EVENTS,
    "SELECT * EXCLUDE (record) FROM events WHERE level = 'ERROR' ORDER BY logged_at DESC, event_id DESC LIMIT 50",
)

PASS_RATE_HISTORY = build_statement(
    _EVENTS,
    f"""
SELECT event_id, logged_at, {json_number("record", "'$.pass_rate'")} AS pass_rate,
       {json_integer("record", "'$.invalid'")} AS invalid
FROM events WHERE pass_rate IS NOT NULL""",
)

STAGE_RUN_STATS = build_statement(
    _EVENTS,
    """
SELECT logged_at::DATE AS log_date, stage, count(duration_ms) AS runs,
       count(*) FILTER (level = 'ERROR') AS failures, avg(duration_ms) AS avg_duration_ms,
       max(duration_ms) AS max_duration_ms, max(logged_at) FILTER (duration_ms IS NOT NULL) AS last_finished_at
FROM events WHERE stage IS NOT NULL GROUP BY ALL""",
)

EXTRACT_EMBEDDED_METRICS = build_statement(
    _EVENTS,
    f"""
entries AS (
    SELECT event_id, record, {json_integer("record", "'$._aws.Timestamp'")} AS millis,
           generate_subscripts(entries, 1) AS entry_pos, unnest(entries) AS entry
    FROM (SELECT *, json_extract(record, '$._aws.CloudWatchMetrics[*]') AS entries FROM events)
), declarations AS (
    SELECT *, generate_subscripts(metrics, 1) AS metric_pos, unnest(metrics) AS declared
    FROM (SELECT *, json_extract(entry, '$.Metrics[*]') AS metrics,
                 [{json_string("item", "'$'")} FOR item IN json_extract(entry, '$.Dimensions[*][*]')] AS names
          FROM entries)
)""",
    f"""
SELECT event_id, {json_string("declared", "'$.Name'")} AS metric, make_timestamptz(millis * 1000) AS ts,
       {json_number("record", "'/' || metric")} AS value, {json_string("declared", "'$.Unit'")} AS unit,
       {json_string("entry", "'$.Namespace'")} AS namespace,
       coalesce(array_to_string(
           [name || '=' || {json_string("record", "'/' || name")} FOR name IN list_sort(list_distinct(names))], ','
       ), '') AS dimensions
FROM declarations WHERE millis IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id, metric ORDER BY entry_pos, metric_pos) = 1""",
)
