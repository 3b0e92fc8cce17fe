"""DuckDB reference SQL for the queries in `late_data`."""

from logweir.plans.shared_sql import CLOCKED_ENTRIES_CTE, ENTRIES_CTE, LOG_TIME_FORMAT

LIVE_METRICS = f"""
WITH {CLOCKED_ENTRIES_CTE}
SELECT strftime(window_start, {LOG_TIME_FORMAT}) AS "time", 5000::BIGINT AS "interval", count(*) AS "count",
       count(*) > 5 AS alert
FROM clocked WHERE is_error AND is_closed AND NOT is_late GROUP BY window_start
"""

LATE_ENTRIES = f"""
WITH {CLOCKED_ENTRIES_CTE}
SELECT partition_id, msg_offset, host, event_type, event_time, window_start,
       (clock_ms - time_ms) // 1000 AS behind_seconds
FROM clocked WHERE is_late
"""

LATE_LOSSES = f"""
WITH {CLOCKED_ENTRIES_CTE}
SELECT window_start, count(*) FILTER (NOT is_late) AS live_count, count(*) FILTER (is_late) AS late_errors,
       count(*) AS full_count, full_count > 5 AND live_count <= 5 AS missed_alert
FROM clocked WHERE is_error GROUP BY 1 HAVING late_errors > 0
"""

_DELAYS = [0, 5, 10, 30, 60, 300, 3600]
DELAY_SWEEP = f"""
WITH {CLOCKED_ENTRIES_CTE},
windows AS (
    SELECT delay_seconds, count(*) AS entries, count(*) FILTER (is_error) AS errors,
           count(*) FILTER (clock_ms >= start_ms + 5000 + delay_seconds * 1000) AS late,
           count(*) FILTER (clock_ms >= start_ms + 5000 + delay_seconds * 1000 AND is_error) AS lost
    FROM (SELECT *, unnest({_DELAYS}) AS delay_seconds FROM clocked)
    GROUP BY delay_seconds, start_ms
)
SELECT delay_seconds, coalesce(sum(entries), 0)::BIGINT AS entries, coalesce(sum(late), 0)::BIGINT AS late_entries,
       coalesce(sum(lost), 0)::BIGINT AS late_errors, count(*) FILTER (lost > 0) AS affected_windows,
       count(*) FILTER (errors > 5 AND errors - lost <= 5) AS missed_alerts
FROM (SELECT unnest({_DELAYS}) AS delay_seconds) LEFT JOIN windows USING (delay_seconds) GROUP BY 1
"""

PARTITION_LATENESS = f"""
WITH {CLOCKED_ENTRIES_CTE},
views AS (
    SELECT arrival, partition_id, watcher, coalesce(start_ms + 15000 <= max(time_ms) FILTER (partition_id = watcher)
        OVER (PARTITION BY watcher ORDER BY arrival), false) AS passed
    FROM (SELECT *, unnest((SELECT list(DISTINCT partition_id) FROM entries)) AS watcher FROM clocked)
),
verdicts AS (
    SELECT partition_id, bool_or(passed) AS by_any, bool_or(passed AND watcher = partition_id) AS by_own,
           bool_and(passed) AS by_all
    FROM views GROUP BY arrival, partition_id
)
SELECT partition_id, count(*) AS entries, count(*) FILTER (by_any) AS late_any, count(*) FILTER (by_own) AS late_own,
       count(*) FILTER (by_all) AS late_all
FROM verdicts GROUP BY 1
"""

CLOSE_LATENCY = f"""
WITH {ENTRIES_CTE},
closers AS (SELECT DISTINCT time_ms, min(broker_ts) OVER (ORDER BY time_ms DESC) AS closed_at FROM entries)
SELECT window_start, errors, closed_at, epoch_us(closed_at) // 1000 - start_ms - 5000 AS wait_ms
FROM error_windows ASOF LEFT JOIN closers ON start_ms + 15000 <= time_ms
"""

DAILY_PROGRESS = f"""
WITH {CLOCKED_ENTRIES_CTE},
ticks AS (
    SELECT log_day, log_day::TIMESTAMP + to_hours(unnest(range(1, 25))) AS tick
    FROM (SELECT DISTINCT event_time::DATE AS log_day FROM entries WHERE is_error)
),
fired AS (
    SELECT log_day, tick, min(arrival) AS fired_at
    FROM ticks JOIN clocked ON event_time >= tick + INTERVAL 10 SECONDS GROUP BY ALL
)
SELECT log_day, tick, count(*) FILTER (arrival <= fired_at) AS errors_so_far, tick::DATE > log_day AS is_final
FROM fired JOIN clocked ON is_error AND event_time::DATE = log_day GROUP BY log_day, tick
"""
