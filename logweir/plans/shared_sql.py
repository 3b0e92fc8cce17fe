"""DuckDB common table expressions shared by the other ``*_sql`` modules."""

LOG_TIME_FORMAT = "'%Y-%m-%d %H:%M:%S'"
ARRIVAL_ORDER = "broker_ts, partition_id, msg_offset"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def floor_to(value: str, step: int | str) -> str:
    """Build a SQL expression that rounds ``value`` down to a multiple of ``step``."""
    return f"({value} - ({value} % {step} + {step}) % {step})"


def parse_log_time_sql(text: str) -> str:
    """Build a SQL expression that strictly parses a log timestamp, yielding null if it is invalid."""
    pattern = r"'\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'"
    return f"CASE WHEN regexp_full_match({text}, {pattern}) THEN try_strptime({text}, {LOG_TIME_FORMAT}) END"


def parse_entries_sql(table: str) -> str:
    """Build a query that parses the ``line`` column of ``table`` into log entry fields, dropping invalid rows."""
    return f"""
    SELECT *, lower(event_type) = 'error' AS is_error, epoch_ms(event_time) AS time_ms
    FROM (
        SELECT * EXCLUDE (fields), {parse_log_time_sql("fields[1]")} AS event_time, fields[2] AS event_type, fields[3] AS content
        FROM (SELECT *, string_split(rtrim(line, ','), ',') AS fields FROM {table})
        WHERE len(fields) = 3
    )
    WHERE event_time IS NOT NULL
    """


ENTRIES_CTE = f"""
messages AS (SELECT * REPLACE (timezone('UTC', broker_ts) AS broker_ts) FROM access_log),
entries AS (
    SELECT *, {floor_to("time_ms", 5000)} AS start_ms, epoch_ms({floor_to("time_ms", 5000)}) AS window_start
    FROM ({parse_entries_sql("messages")})
),
error_windows AS (SELECT window_start, start_ms, count(*) AS errors FROM entries WHERE is_error GROUP BY ALL)
"""

CLOCKED_ENTRIES_CTE = f"""
{ENTRIES_CTE},
clocked AS (
    SELECT *, coalesce(clock_ms >= start_ms + 15000, false) AS is_late,
           (SELECT max(time_ms) FROM entries) >= start_ms + 15000 AS is_closed
    FROM (
        SELECT *, max(time_ms) OVER (ORDER BY {ARRIVAL_ORDER} {PRECEDING_ROWS_FRAME}) AS clock_ms,
               row_number() OVER (ORDER BY {ARRIVAL_ORDER}) AS arrival
        FROM entries
    )
)
"""
