"""DuckDB reference SQL for the queries in `log_tables`."""

from logweir.plans.shared_sql import (
    ARRIVAL_ORDER,
    ENTRIES_CTE,
    LOG_TIME_FORMAT,
    floor_to,
    parse_log_time_sql,
)

UUID = "partition_id || '-' || msg_offset"

_VALIDATED_CTE = f"""
judged AS (
    SELECT *, CASE
        WHEN line IS NULL OR regexp_full_match(line, '[ \\t\\r\\n]*') THEN 'blank'
        WHEN len(string_split(rtrim(line, ','), ',')) <> 3 THEN 'field_count'
        WHEN {parse_log_time_sql("split_part(line, ',', 1)")} IS NULL THEN 'bad_time'
    END AS reason
    FROM access_log
)
"""

ERROR_METRICS = f"""
WITH {ENTRIES_CTE}
SELECT strftime(window_start, {LOG_TIME_FORMAT}) AS "time", 5000::BIGINT AS "interval", errors AS "count", errors > 5 AS alert
FROM error_windows
"""

PARSED_ENTRIES = f"""
WITH {ENTRIES_CTE}
SELECT partition_id, msg_offset, host, {UUID} AS uuid, event_time, event_type, content FROM entries
"""

REJECTED_MESSAGES = f"""
WITH {_VALIDATED_CTE}
SELECT partition_id, msg_offset, host, line, reason FROM judged WHERE reason IS NOT NULL
"""

STRICT_LOADS = f"""
WITH {_VALIDATED_CTE}, loads AS (
    SELECT CAST(timezone('UTC', broker_ts) AS DATE) AS load_day, count(*) AS messages,
           count(*) FILTER (reason <> 'bad_time') AS dropped_lines, count(*) FILTER (reason = 'bad_time') AS bad_times
    FROM judged GROUP BY 1
)
SELECT load_day, if(bad_times = 0, 'published', 'failed') AS status, messages, dropped_lines, bad_times,
       if(bad_times = 0, messages - dropped_lines, 0) AS published_rows
FROM loads
"""

MERGED_METRICS = f"""
WITH {ENTRIES_CTE}
SELECT strftime(window_start, {LOG_TIME_FORMAT}) AS "time", 5000::BIGINT AS "interval", count(*) AS "count",
       count(DISTINCT broker_ts::DATE) AS loads, max(broker_ts::DATE) AS last_load_day
FROM entries WHERE is_error GROUP BY window_start
"""

DETAIL_DOCUMENTS = f"""
WITH {ENTRIES_CTE}
SELECT 'access_log' AS target_index, 'logs' AS doc_type, {UUID} AS doc_id,
       event_time AS "time", event_type AS "type", content
FROM entries
"""

METRIC_DOCUMENTS = f"""
SELECT 'access_log_aggs' AS target_index, 'logs' AS doc_type, replace("time", ' ', 'T') || '_5000' AS doc_id,
       "time", "interval", "count"
FROM ({ERROR_METRICS})
"""

TEXT_LINES = f"""
WITH {ENTRIES_CTE}
SELECT {UUID} AS uuid,
       replace(replace('[' || strftime(event_time, {LOG_TIME_FORMAT}) || '.0] [' || event_type || '] [' || content || ']',
                       chr(10), '\\n'), chr(13), '\\r') AS rest
FROM entries
"""

LEVEL_COUNTS = f"""
WITH {ENTRIES_CTE}
SELECT window_start, count(*) AS entries, count(*) FILTER (is_error) AS errors,
       count(*) FILTER (lower(event_type) = 'warn') AS warnings, count(*) FILTER (lower(event_type) = 'info') AS infos,
       count(*) FILTER (lower(event_type) NOT IN ('error', 'warn', 'info')) AS "others"
FROM entries GROUP BY 1
"""

ROLLUPS = f"""
WITH {ENTRIES_CTE}
SELECT span::BIGINT AS "interval", strftime(epoch_ms({floor_to("start_ms", "span")}), {LOG_TIME_FORMAT}) AS "time",
       sum(errors)::BIGINT AS "count", max(errors) AS peak_count, count(*) FILTER (errors > 5) AS alert_windows
FROM (SELECT *, unnest([60000, 3600000, 86400000]) AS span FROM error_windows) GROUP BY 1, 2
"""

MINUTE_SERIES = f"""
WITH {ENTRIES_CTE},
minutes AS (
    SELECT midnight + to_minutes(unnest(range(1440))) AS minute_start
    FROM (SELECT DISTINCT event_time::DATE::TIMESTAMP AS midnight FROM entries)
),
counts AS (
    SELECT minute_start, count(event_time) AS entries, count(*) FILTER (is_error) AS errors
    FROM minutes LEFT JOIN entries ON date_trunc('minute', event_time) = minute_start GROUP BY 1
)
SELECT *, sum(errors) OVER recent / nullif(sum(entries) OVER recent, 0) AS trailing_rate
FROM counts WINDOW recent AS (ORDER BY minute_start RANGE INTERVAL 4 MINUTES PRECEDING)
"""

ERROR_SHARE = f"""
WITH {ENTRIES_CTE}
SELECT window_index, min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts,
       count(*) FILTER (is_error) AS errors
FROM (SELECT *, (row_number() OVER (ORDER BY {ARRIVAL_ORDER}) - 1) // 100 AS window_index FROM entries)
GROUP BY 1 HAVING count(*) = 100
"""

HOURLY_EVENT_ERRORS = f"""
SELECT strftime(date_trunc('hour', ts), {LOG_TIME_FORMAT}) AS "time", 3600000::BIGINT AS "interval", count(*) AS "count",
       count(*) > 5 AS alert
FROM events WHERE lower(event_type) = 'error' AND ts IS NOT NULL GROUP BY 1
"""

_LENIENT_TIME_PATTERN = (
    r"'^[ \t]*(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)(?:\D|$)'"
)

REDRIVEN_MESSAGES = f"""
WITH {ENTRIES_CTE}, {_VALIDATED_CTE},
fields AS (
    SELECT partition_id, msg_offset, lower(split_part(line, ',', 2)) = 'error' AS is_error,
           [try_cast(regexp_extract(line, {_LENIENT_TIME_PATTERN}, ['1', '2', '3', '4', '5', '6'])::JSON->>n::VARCHAR AS INT)
            FOR n IN range(1, 7)] AS t
    FROM judged WHERE reason = 'bad_time'
),
rolled AS (
    SELECT *, make_date(t[1], 1, 1) + to_months(t[2] - 1) + to_days(t[3] - 1)
              + to_seconds(t[4] * 3600 + t[5] * 60 + t[6]) AS time
    FROM fields
),
redriven AS (
    SELECT *, CASE WHEN year(time) BETWEEN 1 AND 9999 THEN time END AS event_time,
           {floor_to("epoch_ms(event_time)", 5000)} AS start_ms
    FROM rolled
)
SELECT partition_id, msg_offset, event_time IS NOT NULL AS recovered, event_time,
       CASE WHEN recovered THEN coalesce(errors, 0) + count(*) FILTER (is_error) OVER (PARTITION BY start_ms) END
       AS window_errors
FROM redriven LEFT JOIN error_windows USING (start_ms)
"""
