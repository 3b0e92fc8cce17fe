"""DuckDB reference SQL for the queries in `index`."""

from logweir.plans.shared_sql import floor_to, parse_log_time_sql

_LATEST_DOCS_CTE = """
newest AS (
    SELECT * FROM index_docs QUALIFY row_number() OVER (PARTITION BY index_name, doc_id ORDER BY doc_version DESC) = 1
),
live AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM newest LEFT JOIN index_mappings USING (index_name) WHERE NOT is_deleted
)
"""

_DECLARED_FIELDS_CTE = """
parsed AS (SELECT *, CASE WHEN json_valid(mapping_json) THEN mapping_json::JSON END AS mapping FROM index_mappings),
roots AS (
    SELECT index_name, alias_name, CASE WHEN json_type(mapping, '$.properties') = 'OBJECT' THEN mapping
        WHEN len(json_keys(mapping)) = 1 THEN json_extract(mapping, '$.*')[1] END AS node
    FROM parsed
),
nodes AS (
    SELECT index_name, alias_name, []::VARCHAR[] AS path, node
    FROM roots WHERE json_type(node, '$.properties') = 'OBJECT'
    UNION ALL
    SELECT index_name, alias_name, list_append(path, unnest(json_keys(node, '$.properties'))),
           unnest(json_extract(node, '$.properties.*'))
    FROM nodes
),
declared AS (
    SELECT index_name, alias_name, path, array_to_string(path, '.') AS field_path, CASE
        WHEN json_exists(node, '$.properties') THEN 'object'
        WHEN kind IN ('keyword', 'text') THEN 'string' WHEN kind = 'long' THEN 'bigint' WHEN kind = 'integer' THEN 'int'
        WHEN kind = 'date' THEN 'timestamp' WHEN kind IN ('double', 'float', 'boolean') THEN kind ELSE 'unsupported'
    END AS column_type
    FROM (SELECT *, json_extract_string(node, '$.type') AS kind FROM nodes)
)
"""


def _extract_typed_sql(path: str, json_types: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{path}') IN ({json_types}) THEN json_extract_string(doc, '$.{path}') END"


def _extract_text_sql(path: str) -> str:
    return _extract_typed_sql(path, "'VARCHAR'")


def _extract_integer_sql(path: str) -> str:
    integer_expr = _extract_typed_sql(path, "'BIGINT', 'UBIGINT'")
    return f"TRY_CAST({integer_expr} AS BIGINT)"


_ISO_TIME = rf"""CASE WHEN regexp_full_match({_extract_text_sql("time")},
    '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{{3}}Z')
    THEN try_strptime({_extract_text_sql("time")}, '%Y-%m-%dT%H:%M:%S.%gZ') END"""

PEOPLE_PROJECTION = "SELECT name, age, info FROM people"

PEOPLE_DOCUMENTS = f"""
WITH RECURSIVE {_LATEST_DOCS_CTE}, {_DECLARED_FIELDS_CTE}
SELECT index_name, shard_no, doc_id,
       CASE WHEN 'info string' IN typed THEN {_extract_text_sql("info")} END AS info,
       CASE WHEN 'name string' IN typed THEN {_extract_text_sql("name")} END AS name,
       CASE WHEN 'home.town string' IN typed THEN {_extract_text_sql("home.town")} END AS town,
       CASE WHEN 'age bigint' IN typed THEN {_extract_integer_sql("age")} END AS age,
       CASE WHEN 'score double' IN typed THEN {_extract_typed_sql("score", "'BIGINT', 'UBIGINT', 'DOUBLE'")} END::DOUBLE AS score,
       CASE WHEN 'active boolean' IN typed THEN {_extract_typed_sql("active", "'BOOLEAN'")} END::BOOLEAN AS active
FROM live JOIN (SELECT index_name, list(field_path || ' ' || column_type) AS typed FROM declared GROUP BY 1)
USING (index_name)
WHERE alias_name = 'people' AND doc IS NOT NULL
"""

LOG_FIELDS = f"""
WITH {_LATEST_DOCS_CTE}
SELECT index_name, doc_id, {_extract_text_sql("uuid")} AS uuid, {_extract_text_sql("type")} AS "type", {_ISO_TIME} AS "time"
FROM live WHERE alias_name = 'access_log' AND doc IS NOT NULL
"""

HOURLY_REPORT = f"""
WITH {_LATEST_DOCS_CTE}
SELECT date_trunc('hour', {_ISO_TIME}) AS hour_start, lower({_extract_text_sql("type")}) AS log_level, count(*) AS documents,
       count(DISTINCT {_extract_text_sql("content")}) AS distinct_contents
FROM live
WHERE alias_name = 'access_log' AND hour_start IS NOT NULL AND log_level IS NOT NULL AND {_extract_text_sql("content")} IS NOT NULL
GROUP BY 1, 2
"""

SHARD_COUNTS = f"""
WITH {_LATEST_DOCS_CTE},
versions AS (
    SELECT index_name, shard_no, segment_name, doc_id, doc_version, is_deleted, count(*) AS copies,
           doc_version = max(doc_version) OVER (PARTITION BY index_name, doc_id) AS is_newest
    FROM index_docs GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT index_name, shard_no, count(DISTINCT segment_name) AS segments, sum(copies)::BIGINT AS stored_rows,
       sum(copies - 1)::BIGINT AS repeated_rows, count(*) FILTER (NOT is_newest) AS superseded,
       count(*) FILTER (is_newest AND is_deleted) AS deleted,
       count(*) FILTER (is_newest AND NOT is_deleted) AS records_consumed,
       count(*) FILTER (is_newest AND NOT is_deleted AND doc IS NULL) AS unreadable
FROM versions LEFT JOIN (SELECT index_name, doc_id, doc FROM live) USING (index_name, doc_id) GROUP BY 1, 2
"""

SCHEMA_COVERAGE = f"""
WITH RECURSIVE {_LATEST_DOCS_CTE}, {_DECLARED_FIELDS_CTE},
typed AS (
    SELECT *, alias_name IS NOT NULL AND count(DISTINCT column_type) OVER (PARTITION BY alias_name, field_path) > 1
           AS conflict
    FROM declared WHERE column_type <> 'object'
)
SELECT index_name, field_path, column_type,
       count(*) FILTER (json_type(doc, '$."' || array_to_string(path, '"."') || '"') <> 'NULL') AS filled_docs, conflict
FROM typed LEFT JOIN live USING (index_name) GROUP BY index_name, field_path, column_type, conflict
"""

TYPE_VIOLATIONS = f"""
WITH RECURSIVE {_LATEST_DOCS_CTE}, {_DECLARED_FIELDS_CTE},
mapped AS (SELECT *, index_name IN (SELECT index_name FROM declared) AS has_mapping FROM live),
found AS (
    SELECT index_name, doc_id, unnest(json_keys(doc)) AS field_name, unnest(json_extract(doc, '$.*')) AS value
    FROM mapped WHERE has_mapping
)
SELECT index_name, doc_id, '' AS field_name, if(has_mapping, 'unreadable', 'no_mapping') AS problem
FROM mapped WHERE NOT has_mapping OR doc IS NULL
UNION ALL
SELECT found.index_name, doc_id, field_name, if(column_type IS NULL, 'undeclared', 'wrong_kind')
FROM found LEFT JOIN declared ON declared.index_name = found.index_name AND path = [field_name]
WHERE json_type(value) <> 'NULL' AND NOT CASE
    WHEN column_type IN ('string', 'timestamp') THEN json_type(value) = 'VARCHAR'
    WHEN column_type = 'bigint' THEN json_type(value) LIKE '%BIGINT' AND TRY_CAST(value::VARCHAR AS BIGINT) IS NOT NULL
    WHEN column_type = 'int' THEN json_type(value) LIKE '%BIGINT' AND TRY_CAST(value::VARCHAR AS INT) IS NOT NULL
    WHEN column_type IN ('double', 'float') THEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    WHEN column_type IN ('boolean', 'object') THEN json_type(value) = upper(column_type)
    ELSE column_type IS NOT NULL
END
"""

DUPLICATE_DOCUMENTS = f"""
WITH {_LATEST_DOCS_CTE},
details AS (
    SELECT index_name, doc_id, {_extract_text_sql("time")} AS stamp, {_extract_text_sql("type")} AS level, {_extract_text_sql("content")} AS content
    FROM live WHERE alias_name = 'access_log'
)
SELECT index_name, doc_id, first(index_name) OVER by_id AS kept_index_name, first(doc_id) OVER by_id AS kept_doc_id,
       count(*) OVER (PARTITION BY stamp, level, content) AS copies
FROM details WHERE stamp IS NOT NULL AND level IS NOT NULL AND content IS NOT NULL
WINDOW by_id AS (PARTITION BY stamp, level, content ORDER BY doc_id, index_name)
QUALIFY row_number() OVER by_id > 1
"""

METRIC_MISMATCHES = f"""
WITH {_LATEST_DOCS_CTE},
details AS (
    SELECT epoch_ms({floor_to("time_ms", 5000)}) AS window_start, count(*) AS errors
    FROM (
        SELECT epoch_ms({_ISO_TIME}) AS time_ms FROM live
        WHERE alias_name = 'access_log' AND lower({_extract_text_sql("type")}) = 'error'
    )
    GROUP BY 1
),
metrics AS (
    SELECT {parse_log_time_sql(_extract_text_sql("time"))} AS window_start, count({_extract_integer_sql("count")}) AS docs,
           sum({_extract_integer_sql("count")})::BIGINT AS total
    FROM live WHERE alias_name = 'access_log_aggs' AND {_extract_integer_sql("interval")} = 5000 GROUP BY 1
)
SELECT window_start, coalesce(errors, 0) AS detail_errors, coalesce(docs, 0) AS metric_docs,
       coalesce(total, 0) AS metric_total
FROM details FULL JOIN metrics USING (window_start) WHERE window_start IS NOT NULL AND detail_errors <> metric_total
"""

MERGED_PEOPLE = f"""
WITH {_LATEST_DOCS_CTE}
SELECT doc_id, index_name, doc_version, body
FROM newest JOIN index_mappings USING (index_name) WHERE alias_name = 'people'
QUALIFY index_name = max(index_name) OVER (PARTITION BY doc_id) AND NOT is_deleted
"""

LIVE_DOCUMENTS = f"WITH {_LATEST_DOCS_CTE} SELECT index_name, doc_id, shard_no, doc_version, body FROM live"
