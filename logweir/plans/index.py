"""SQL over registered tables, and queries over the exported search cluster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.index import audits
from logweir.index.mappings import IndexMapping, read_mappings
from logweir.index.merge import merge_indexes, get_merged_alias_table
from logweir.index.scan import (
    DOCUMENT_KEY,
    Field,
    build_alias_table,
    resolve_fields,
    scan_export,
)
from logweir.logs.documents import DETAIL_INDEX, METRIC_INDEX
from logweir.operators.sql import query_table
from logweir.sinks.files import write_table
from logweir.sources.index_export import write_index_export
from logweir.sources.tables import INDEX_DOCS, INDEX_MAPPINGS, PEOPLE
from logweir.storage import create_job_locations, create_run_folder
from logweir.streaming.index_sync import SyncedDocuments, start_index_sync
from logweir.streaming.runner import replay_as_stream

PEOPLE_ALIAS = "people"
PEOPLE_FIELDS = (
    Field("info", "string"),
    Field("name", "string"),
    Field("town", "string", ("home", "town")),
    Field("age", "bigint"),
    Field("score", "double"),
    Field("active", "boolean"),
)

HOURLY_REPORT_STATEMENT = """
SELECT timestamp_seconds(unix_seconds(time) - pmod(unix_seconds(time), 3600)) AS hour_start,
       lower(type) AS log_level,
       count(*) AS documents,
       count(DISTINCT content) AS distinct_contents
FROM log_documents
WHERE time IS NOT NULL AND type IS NOT NULL AND content IS NOT NULL
GROUP BY ALL
"""


def table_sql_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register ``people`` as ``t1`` and run a SQL projection on it."""
    result = query_table(
        PEOPLE.load(spark, sf_dir), "t1", "select name, age, info from t1"
    )
    return write_table(result, create_run_folder(spark, "projection").path)


def index_export_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the indexes to shard directories and scan the people indexes into a single typed table."""
    export_dir = create_run_folder(spark, "export")
    output = create_run_folder(spark, "scan").path
    write_index_export(INDEX_DOCS.load(spark, sf_dir), export_dir.path)
    mappings_df = INDEX_MAPPINGS.load(spark, sf_dir)
    scan = scan_export(
        spark,
        export_dir.path,
        mappings_df,
        PEOPLE_ALIAS,
        output,
        "people_documents",
        PEOPLE_FIELDS,
    )
    export_dir.remove()
    return scan.table


def index_field_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the ``uuid``, ``type`` and ``time`` fields from the exported log index."""
    mappings = _load_mappings(spark, sf_dir, DETAIL_INDEX)
    fields = resolve_fields(mappings, ["uuid", "type", "time"])
    return build_alias_table(INDEX_DOCS.load(spark, sf_dir), mappings, fields).drop(
        "shard_no"
    )


def index_sql_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count documents and distinct messages per hour and level, using SQL over the exported log index."""
    fields = [
        Field("content", "string"),
        Field("type", "string"),
        Field("time", "timestamp"),
    ]
    documents = build_alias_table(
        INDEX_DOCS.load(spark, sf_dir),
        _load_mappings(spark, sf_dir, DETAIL_INDEX),
        fields,
    )
    return query_table(documents, "log_documents", HOURLY_REPORT_STATEMENT)


def index_scan_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the number of records a scan consumes with the number of rows stored in each shard."""
    audit, _ = audits.audit_scan(
        INDEX_DOCS.load(spark, sf_dir), create_run_folder(spark, "scan-audit").path
    )
    return audit


def index_schema_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each index's columns, their non-null document counts, and type conflicts within an alias."""
    return audits.compute_schema_coverage(
        INDEX_DOCS.load(spark, sf_dir), _load_mappings(spark, sf_dir)
    )


def index_type_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every mapping violation in live documents, and quarantine those documents with their bodies."""
    violations = audits.find_type_violations(
        INDEX_DOCS.load(spark, sf_dir), _load_mappings(spark, sf_dir)
    )
    return write_table(violations, create_run_folder(spark, "violations").path).select(
        *DOCUMENT_KEY, F.inline("problems")
    )


def index_replay_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a deletion list of duplicate detail documents that were indexed under a different ID."""
    duplicates = audits.find_replay_duplicates(
        INDEX_DOCS.load(spark, sf_dir), _load_mappings(spark, sf_dir, DETAIL_INDEX)
    )
    return write_table(duplicates, create_run_folder(spark, "deletions").path)


def index_metric_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the windows whose error counts differ between the exported metric and detail documents."""
    mappings = _load_mappings(spark, sf_dir, DETAIL_INDEX, METRIC_INDEX)
    return audits.find_metric_mismatches(INDEX_DOCS.load(spark, sf_dir), mappings)


def index_alias_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the people indexes into one current-state table: load the older ones together, then apply the latest."""
    changes = INDEX_DOCS.load(spark, sf_dir)
    mappings = _load_mappings(spark, sf_dir, PEOPLE_ALIAS)
    table = get_merged_alias_table(spark, create_run_folder(spark, "alias").path)
    merge_indexes(changes, mappings[:-1], table)
    merge_indexes(changes, mappings[-1:], table)
    return table.read()


def stream_index_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the export by segment and return the current documents. Versions may arrive out of order."""
    output, checkpoint = create_job_locations(spark, "index-sync")
    table = SyncedDocuments(spark, output)
    segments = INDEX_DOCS.load(spark, sf_dir).withColumn(
        "segment", F.hash("index_name", "shard_no", "segment_name")
    )
    replay_as_stream(
        segments,
        ["segment"],
        lambda changes: start_index_sync(changes, table, checkpoint),
    )
    return table.read()


def _load_mappings(
    spark: SparkSession, sf_dir: str, *aliases: str
) -> list[IndexMapping]:
    return read_mappings(INDEX_MAPPINGS.load(spark, sf_dir), *aliases)
