"""DuckDB reference SQL for the exact (non-approximate) queries in `log_streams` and `drills`."""

from logweir.plans.log_tables_sql import ERROR_METRICS, UUID
from logweir.plans.shared_sql import ARRIVAL_ORDER, CLOCKED_ENTRIES_CTE, ENTRIES_CTE

STORED_DETAILS = f"""
WITH {ENTRIES_CTE}
SELECT partition_id, msg_offset, {UUID} AS uuid, event_time AS "time", event_type AS "type", content FROM entries
"""

CONSISTENT_STORE_COUNTS = f"""
SELECT "time", "interval", "count", 1::BIGINT AS metric_docs, "count" AS detail_errors FROM ({ERROR_METRICS})
"""

OPEN_WINDOWS = f"""
WITH {CLOCKED_ENTRIES_CTE}
SELECT window_start, count(*) AS entries, count(*) FILTER (is_error) AS errors, errors > 5 AS pending_alert,
       window_start + INTERVAL 15 SECONDS AS closes_at
FROM clocked WHERE NOT is_closed GROUP BY 1
"""

PARTITION_PROGRESS = """
SELECT partition_id, count(*) AS messages, count(*) - count(line) AS null_lines,
       coalesce(sum(strlen(line)), 0)::BIGINT AS line_bytes, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, max(msg_offset) - min(msg_offset) + 1 - count(*) AS skipped_offsets,
       timezone('UTC', max(broker_ts)) AS last_broker_ts
FROM access_log GROUP BY 1
"""

ROUTE_TOTALS = f"""
WITH {ENTRIES_CTE}
SELECT route, count(content) AS entries, count(DISTINCT host) AS hosts,
       coalesce(sum(strlen(content)), 0)::BIGINT AS content_bytes,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM (VALUES ('details', NULL), ('side_copy', NULL), ('errors', 'error'), ('warnings', 'warn')) routes(route, level)
LEFT JOIN entries ON level IS NULL OR level = lower(event_type)
GROUP BY 1
"""

CHANGELOG = f"""
WITH {CLOCKED_ENTRIES_CTE},
counted AS (
    SELECT window_start, is_late, row_number() OVER (PARTITION BY window_start ORDER BY arrival) AS n
    FROM clocked WHERE is_error AND is_closed
),
changes AS (
    SELECT window_start, 'insert' AS change_kind, max(n) AS n FROM counted WHERE NOT is_late GROUP BY 1
    UNION ALL SELECT window_start, 'retract', n - 1 FROM counted WHERE is_late AND n > 1
    UNION ALL SELECT window_start, 'insert', n FROM counted WHERE is_late
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY n, change_kind) AS change_index,
       change_kind, n AS "count"
FROM changes
"""

DAILY_TOTALS = f"""
WITH {ENTRIES_CTE}
SELECT event_time::DATE AS log_day, host, count(*) AS entries, count(*) FILTER (is_error) AS errors,
       max(event_time) FILTER (is_error) AS last_error_time
FROM entries GROUP BY 1, 2
"""

DEDUPLICATED_MESSAGES = f"""
WITH {ENTRIES_CTE}
SELECT partition_id, msg_offset, broker_ts, host, line FROM messages WHERE line IS NOT NULL
QUALIFY coalesce(broker_ts > lag(broker_ts) OVER (PARTITION BY host, line ORDER BY {ARRIVAL_ORDER}) + INTERVAL 1 MINUTE, true)
"""

SILENCES = f"""
WITH {ENTRIES_CTE}
SELECT host, broker_ts AS last_seen, lead(broker_ts) OVER (PARTITION BY host ORDER BY broker_ts) AS resumed_at
FROM messages WHERE host IS NOT NULL
QUALIFY coalesce(resumed_at, (SELECT max(broker_ts) FROM messages)) > last_seen + INTERVAL 1 HOUR
"""
