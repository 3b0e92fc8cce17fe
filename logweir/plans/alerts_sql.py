"""DuckDB reference SQL defining the expected results of the `alerts` queries."""

from logweir.plans.shared_sql import ENTRIES_CTE, floor_to

_HOST_ALERTS_CTE = f"""
{ENTRIES_CTE},
alerts AS (
    SELECT host, window_start, start_ms, count(*) AS errors FROM entries WHERE is_error GROUP BY ALL HAVING count(*) > 5
)
"""

HOST_ALERTS = f"""
WITH {_HOST_ALERTS_CTE}
SELECT host, window_start, alerts.errors, error_windows.errors AS window_errors
FROM alerts JOIN error_windows USING (window_start)
"""

RULE_ALERTS = f"""
WITH {ENTRIES_CTE},
rules AS (SELECT *, window_seconds::BIGINT * 1000 AS span FROM alert_rules WHERE window_seconds > 0)
SELECT rule_id, epoch_ms({floor_to("time_ms", "span")}) AS window_start,
       epoch_ms({floor_to("time_ms", "span")} + span) AS window_end, count(*) AS matches
FROM entries JOIN rules ON lower(event_type) = lower(log_level) AND (rules.host IS NULL OR rules.host = entries.host)
GROUP BY 1, 2, 3, max_count HAVING count(*) > max_count
"""

EPISODES = f"""
WITH {ENTRIES_CTE},
marked AS (
    SELECT *, (start_ms - 5000 IS DISTINCT FROM lag(start_ms) OVER (ORDER BY start_ms))::INT AS begins
    FROM error_windows WHERE errors > 5
)
SELECT min(window_start) AS episode_start, max(window_start) + INTERVAL 5 SECONDS AS episode_end, count(*) AS windows,
       sum(errors)::BIGINT AS errors, max(errors) AS peak_errors,
       first(window_start ORDER BY errors DESC, window_start) AS peak_start
FROM (SELECT *, sum(begins) OVER (ORDER BY start_ms) AS episode FROM marked) GROUP BY episode
"""

SENT_ALERTS = f"""
WITH RECURSIVE {_HOST_ALERTS_CTE},
sent AS (
    SELECT host, min(start_ms) AS start_ms FROM alerts GROUP BY host
    UNION ALL
    SELECT sent.host, min(alerts.start_ms)
    FROM sent JOIN alerts ON alerts.host IS NOT DISTINCT FROM sent.host AND alerts.start_ms >= sent.start_ms + 300000
    GROUP BY sent.host
)
SELECT sent.host, min(window_start) AS window_start, arg_min(errors, window_start) AS errors, count(*) - 1 AS suppressed
FROM sent JOIN alerts
  ON alerts.host IS NOT DISTINCT FROM sent.host AND alerts.start_ms - sent.start_ms BETWEEN 0 AND 299999
GROUP BY sent.host, sent.start_ms
"""

TOP_MESSAGES = f"""
WITH {ENTRIES_CTE},
patterns AS (
    SELECT window_start, regexp_replace(content, '[0-9]+', '#', 'g') AS pattern, count(*) AS errors
    FROM entries WHERE is_error GROUP BY ALL
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY errors DESC, pattern)::INT AS place,
       pattern, errors, sum(errors) OVER (PARTITION BY window_start)::BIGINT AS window_errors
FROM patterns QUALIFY place <= 3 AND window_errors > 5
"""

STORMS = f"""
WITH RECURSIVE {_HOST_ALERTS_CTE},
nodes AS (SELECT *, row_number() OVER (ORDER BY start_ms, host) AS id FROM alerts WHERE host IS NOT NULL),
said AS (SELECT DISTINCT id, start_ms, content FROM nodes JOIN entries USING (host, start_ms) WHERE is_error),
links AS (
    SELECT a.id, b.id AS other FROM nodes a JOIN nodes b ON a.host = b.host AND abs(a.start_ms - b.start_ms) <= 60000
    UNION
    SELECT a.id, b.id FROM said a JOIN said b USING (start_ms, content)
),
reach AS (
    SELECT id, other FROM links
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.id
),
storms AS (
    SELECT reach.id, min(other) AS first_id, count(*) AS storm_alerts, count(DISTINCT host) AS storm_hosts
    FROM reach JOIN nodes ON nodes.id = other GROUP BY 1
)
SELECT alert.host, alert.window_start, origin.window_start AS storm_start, origin.host AS storm_host,
       storm_alerts, storm_hosts
FROM nodes alert JOIN storms USING (id) JOIN nodes origin ON origin.id = first_id
"""

HOST_THRESHOLDS = f"""
WITH RECURSIVE {ENTRIES_CTE},
hourly AS (
    SELECT host, count(*) FILTER (is_error) AS errors
    FROM entries WHERE host IS NOT NULL GROUP BY host, date_trunc('hour', event_time)
),
passes AS (
    SELECT host, 0 AS pass, count(*) AS n, sum(errors) AS total, sum(errors * errors) AS squares
    FROM hourly GROUP BY host
    UNION ALL
    SELECT host, pass + 1, count(*), sum(errors), sum(errors * errors)
    FROM passes JOIN hourly USING (host)
    WHERE n * errors <= total OR (n * errors - total) * (n * errors - total) <= 9 * (n * squares - total * total)
    GROUP BY host, pass, n HAVING count(*) < n
)
SELECT host, max(n) AS "hours", min(n) AS kept_hours, max(pass) AS rounds,
       arg_max((total + 3 * sqrt(n * squares - total * total)) / n, pass) AS threshold
FROM passes GROUP BY host
"""
