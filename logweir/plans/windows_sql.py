"""DuckDB reference SQL for the exact queries in `windows`."""

from logweir.plans.shared_sql import PRECEDING_ROWS_FRAME, floor_to

_WINDOW_START = floor_to("event_time_ms", 10000)

CLOCKED_EVENTS_CTE = f"""
clocked AS (
    SELECT *, {_WINDOW_START} AS window_start_ms, max(event_time_ms) OVER (ORDER BY seq {PRECEDING_ROWS_FRAME}) AS clock_ms
    FROM timed_events
),
advances AS (
    SELECT seq AS moved_by, event_time_ms AS moved_to FROM clocked WHERE coalesce(event_time_ms > clock_ms, true)
)
"""


def _periodic_clock_cte(table: str, order_by: str, arrival_time_col: str) -> str:
    """Build a variant of `CLOCKED_EVENTS_CTE` whose watermark advances after the last row received in each second."""
    return f"""
    received AS (
        SELECT row_number() OVER so_far AS seq, event_time_ms, val, max({floor_to(arrival_time_col, 1000)}) OVER so_far AS second
        FROM {table} WINDOW so_far AS (ORDER BY {order_by})
    ),
    clocked AS (
        SELECT *, {_WINDOW_START} AS window_start_ms,
               max(event_time_ms) OVER (ORDER BY second GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms
        FROM received
    ),
    advances AS (SELECT min(seq) - 1 AS moved_by, clock_ms AS moved_to FROM clocked GROUP BY clock_ms)
    """


def _firings_sql(key: str, reasons: str, clocked_cte: str) -> str:
    """Build a query that joins each firing to its group's running aggregates as of the row that triggered it."""
    return f"""
    WITH {clocked_cte},
    counted AS (
        SELECT {key} AS source_id, window_start_ms, seq, event_time_ms, count(*) OVER so_far AS row_count,
               sum(val) OVER so_far::BIGINT AS sum_val, max(val) OVER so_far AS max_val,
               avg(val) OVER so_far AS mean_val, list(val) OVER so_far AS vals, min(seq) OVER so_far AS group_id
        FROM clocked WHERE coalesce(clock_ms < window_start_ms + 10000, true)
        WINDOW so_far AS (PARTITION BY {key}, window_start_ms ORDER BY seq)
    ),
    ticks AS (
        SELECT group_id,
               unnest(range({floor_to("event_time_ms", 7000)} + 7000, window_start_ms + 10000, 7000)) AS tick_ms
        FROM counted WHERE row_count = 1
    ),
    causes AS (
        SELECT group_id, seq AS fired_by, 1 AS rank, 'count' AS reason, NULL::BIGINT AS tick_ms
        FROM counted WHERE row_count % 3 = 0
        UNION ALL
        SELECT group_id, greatest(group_id, coalesce(moved_by, {2**63 - 1})), 2, 'interval', tick_ms
        FROM ticks ASOF LEFT JOIN advances ON tick_ms < moved_to
        UNION ALL
        SELECT group_id, {2**63 - 1}, 3, 'final', NULL FROM counted WHERE row_count = 1
    )
    SELECT source_id, window_start_ms, window_start_ms + 10000 AS window_end_ms,
           row_number() OVER (PARTITION BY causes.group_id ORDER BY fired_by, rank, tick_ms) AS fire_index,
           reason, tick_ms, row_count, sum_val, max_val, mean_val,
           list_reverse_sort(list_distinct(vals))[:3] AS top_vals
    FROM causes ASOF JOIN counted ON causes.group_id = counted.group_id AND fired_by >= seq
    WHERE reason IN ({reasons}, 'final')
    """


def _select_firings_sql(
    columns: str, key: str, reasons: str, clocked_cte: str = CLOCKED_EVENTS_CTE
) -> str:
    return f"SELECT {columns} FROM ({_firings_sql(key, reasons, clocked_cte)})"


FIRINGS = _select_firings_sql(
    "window_start_ms, window_end_ms, fire_index, reason, row_count",
    "0",
    "'count', 'interval'",
)
KEYED_FIRINGS = _select_firings_sql(
    "source_id, window_start_ms, fire_index, reason, row_count",
    "source_id",
    "'count', 'interval'",
)
COUNT_FIRINGS = _select_firings_sql(
    "window_start_ms, fire_index, reason, row_count, sum_val", "0", "'count'"
)
INTERVAL_FIRINGS = _select_firings_sql(
    "window_start_ms, fire_index, reason, tick_ms, row_count, max_val",
    "0",
    "'interval'",
)
AGGREGATE_FIRINGS = _select_firings_sql(
    "window_start_ms, fire_index, reason, mean_val, top_vals",
    "0",
    "'count', 'interval'",
)

_PERIODIC_ARGS = (
    "window_start_ms, window_end_ms, fire_index, reason, tick_ms, row_count",
    "0",
    "'count', 'interval'",
)
PERIODIC_FIRINGS = _select_firings_sql(
    *_PERIODIC_ARGS,
    _periodic_clock_cte("timed_events", "timed_events.seq", "event_time_ms"),
)
RECEIPT_FIRINGS = _select_firings_sql(
    *_PERIODIC_ARGS,
    _periodic_clock_cte("live_events", "received_ms, event_id", "received_ms"),
)

FINAL_FIRINGS = f"""
WITH {CLOCKED_EVENTS_CTE},
windows AS (
    SELECT window_start_ms, count(*) AS n, count(*) FILTER (clock_ms >= window_start_ms + 10000) AS dropped_rows
    FROM clocked GROUP BY 1
)
SELECT window_start_ms, n - dropped_rows AS row_count, dropped_rows, moved_by AS closed_by_seq
FROM windows ASOF LEFT JOIN advances ON window_start_ms + 10000 <= moved_to WHERE n > dropped_rows
"""

WINDOW_COUNTS = f"""
SELECT {_WINDOW_START} AS window_start_ms, {_WINDOW_START} + 10000 AS window_end_ms, count(*) AS row_count
FROM timed_events GROUP BY 1, 2
"""

SOURCE_WINDOWS = f"""
SELECT source_id, {floor_to("event_time_ms", 2000)} AS window_start_ms, count(*) AS row_count, max(val) AS max_val,
       sum(val)::BIGINT AS sum_val
FROM timed_events GROUP BY 1, 2
"""

CLOSED_SOURCE_WINDOWS = f"""
WITH {CLOCKED_EVENTS_CTE}
SELECT source_id, window_start_ms, count(*) AS row_count, max(val) AS max_val
FROM clocked
WHERE coalesce(clock_ms < window_start_ms + 20000, true)
  AND window_start_ms + 20000 <= (SELECT max(event_time_ms) FROM clocked)
GROUP BY 1, 2
"""

TOP_DISTINCT_VALUES = f"""
SELECT {_WINDOW_START} AS window_start_ms, count(*) AS row_count, list_reverse_sort(list_distinct(list(val)))[:3] AS top_vals
FROM timed_events GROUP BY 1
"""

_MEDIANS_AND_LONGEST_RUNS = """
placed AS (
    SELECT *, row_number() OVER in_order AS place, coalesce(val <= lag(val) OVER in_order, true) AS begins
    FROM windowed WINDOW in_order AS (PARTITION BY source_id, window_start_ms ORDER BY event_time_ms, seq)
),
rises AS (
    SELECT *, place + 1 - max(place) FILTER (begins) OVER so_far AS rise
    FROM placed WINDOW so_far AS (PARTITION BY source_id, window_start_ms ORDER BY place)
)
SELECT source_id, window_start_ms, count(*) AS row_count, median(val::DOUBLE) AS median_val, max(rise) AS longest_rise
FROM rises GROUP BY 1, 2
"""

MEDIANS_AND_LONGEST_RUNS = f"""
WITH windowed AS (SELECT *, {_WINDOW_START} AS window_start_ms FROM timed_events WHERE val IS NOT NULL), {_MEDIANS_AND_LONGEST_RUNS}
"""

ON_TIME_MEDIANS_AND_LONGEST_RUNS = f"""
WITH {CLOCKED_EVENTS_CTE},
windowed AS (FROM clocked WHERE val IS NOT NULL AND coalesce(clock_ms < window_start_ms + 10000, true)),
{_MEDIANS_AND_LONGEST_RUNS}
"""

SOURCE_COUNT_WINDOWS = """
SELECT source_id, window_index, min(seq) AS first_seq, max(seq) AS last_seq, max(val) AS max_val,
       sum(val)::BIGINT AS sum_val
FROM (
    SELECT *, (row_number() OVER (PARTITION BY source_id ORDER BY seq) - 1) // 10 AS window_index
    FROM timed_events WHERE val IS NOT NULL
)
GROUP BY 1, 2 HAVING count(*) = 10
"""


def _maxima_sql(table: str, key: str) -> str:
    return f"""
    SELECT parity, window_index, max(seq) AS last_seq, max(val) AS max_val
    FROM (
        SELECT *, {key} AS parity, (row_number() OVER (PARTITION BY {key} ORDER BY seq) - 1) // 10 AS window_index
        FROM {table} WHERE val IS NOT NULL
    )
    GROUP BY 1, 2 HAVING count(*) = 10
    """


PARITY_MAXIMA = _maxima_sql("int_elements", "val % 2")
GLOBAL_MAXIMA = f"SELECT * EXCLUDE (parity) FROM ({_maxima_sql('int_elements', '0')})"
_FIRST_STAGE = f"(SELECT last_seq AS seq, max_val AS val FROM ({PARITY_MAXIMA}))"
TWO_STAGE_MAXIMA = f"SELECT * EXCLUDE (parity) FROM ({_maxima_sql(_FIRST_STAGE, '0')})"
