"""DuckDB reference SQL for the queries in `payloads`."""

from logweir.plans.shared_sql import PRECEDING_ROWS_FRAME, floor_to

_PAYLOADS_CTE = rf"""
split AS (
    SELECT seq, fields,
           CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN TRY_CAST(fields[1] AS BIGINT) END AS ts_ms
    FROM (SELECT seq, string_split(rtrim(line, ','), ',') AS fields FROM payload_lines)
),
payloads AS (
    SELECT seq, ts_ms, fields[2] AS payload,
           length(regexp_replace(fields[2], '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g')) AS payload_size,
           {floor_to("ts_ms::HUGEINT", 2000)} AS start_ms, max(ts_ms) OVER (ORDER BY seq {PRECEDING_ROWS_FRAME}) AS clock_ms
    FROM split WHERE len(fields) >= 2 AND ts_ms IS NOT NULL
)
"""

PARSED_LINES = f"""
WITH {_PAYLOADS_CTE}
SELECT seq, CASE WHEN len(fields) < 2 THEN 'missing_field' WHEN split.ts_ms IS NULL THEN 'bad_number' ELSE 'ok' END
       AS status, payloads.ts_ms, payload, payload_size
FROM split LEFT JOIN payloads USING (seq)
"""

ON_TIME_VOLUMES = f"""
WITH {_PAYLOADS_CTE}
SELECT ts_ms, TRY_CAST(start_ms AS BIGINT) AS window_start_ms, sum(payload_size)::BIGINT AS payload_size,
       count(*) AS row_count
FROM payloads WHERE coalesce(clock_ms < start_ms + 2000, true) GROUP BY 1, 2
"""

WINDOW_TOTALS = f"""
WITH {_PAYLOADS_CTE}
SELECT TRY_CAST(start_ms AS BIGINT) AS window_start_ms, count(*) AS key_count, sum(n)::BIGINT AS row_count,
       sum(size)::BIGINT AS payload_size, first(ts_ms ORDER BY size DESC, ts_ms) AS top_ts_ms,
       max(size)::BIGINT AS top_size
FROM (SELECT start_ms, ts_ms, count(*) AS n, sum(payload_size) AS size FROM payloads GROUP BY 1, 2) GROUP BY 1
"""

FIELD_RECORDS = f"""
WITH {_PAYLOADS_CTE}
SELECT * FROM (
    SELECT seq, unnest(range(len(fields)))::INT AS field_no, ts_ms, unnest(fields) AS payload
    FROM split WHERE ts_ms IS NOT NULL
)
WHERE field_no > 0 AND payload <> ''
"""

ORDER_VIOLATIONS = f"""
WITH {_PAYLOADS_CTE}
SELECT seq, ts_ms, clock_ms AS prior_max_ms, clock_ms >= start_ms + 2000 AS window_closed
FROM payloads WHERE ts_ms < clock_ms
"""

CORRECTED_FIRINGS = f"""
WITH {_PAYLOADS_CTE},
kept AS (
    SELECT ts_ms, if(clock_ms >= start_ms + 2000, 'late', 'on_time') AS reason, count(*) OVER so_far AS row_count,
           sum(payload_size) OVER so_far::BIGINT AS payload_size
    FROM payloads WHERE coalesce(clock_ms < start_ms + 3000, true) WINDOW so_far AS (PARTITION BY ts_ms ORDER BY seq)
),
firings AS (SELECT * FROM kept QUALIFY reason = 'late' OR row_count = max(row_count) OVER (PARTITION BY ts_ms, reason))
SELECT ts_ms, row_number() OVER (PARTITION BY ts_ms ORDER BY row_count) AS fire_index, reason, row_count, payload_size
FROM firings
"""
