"""Convert entries and metrics to search documents and human-readable text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.times import ISO_TIME_FORMAT, format_log_time

# Index names and document type used by the search cluster.
DETAIL_INDEX = "access_log"
METRIC_INDEX = "access_log_aggs"
DOCUMENT_TYPE = "logs"

DETAIL_FIELDS = "content string, time timestamp, type string, uuid string"
METRIC_FIELDS = "time string, interval bigint, count bigint"

_JSON_OPTIONS = {"timestampFormat": ISO_TIME_FORMAT, "timeZone": "UTC"}


def entries_to_details(entries: DataFrame) -> DataFrame:
    """Convert entries to the detail store's schema: topic partition, offset and the `DETAIL_FIELDS`."""
    renamed = entries.withColumnsRenamed({"event_time": "time", "event_type": "type"})
    return renamed.select(
        "partition_id", "msg_offset", "uuid", "time", "type", "content"
    )


def details_to_entries(details: DataFrame) -> DataFrame:
    """Rename stored detail columns to the names that the log jobs expect."""
    return details.withColumnsRenamed({"time": "event_time", "type": "event_type"})


def build_detail_documents(details: DataFrame, index: str = DETAIL_INDEX) -> DataFrame:
    """Build one document per detail row, using its uuid as the id so that indexing is idempotent."""
    return _build_documents(
        details, index, F.col("uuid"), F.struct("content", "time", "type", "uuid")
    )


def build_metric_documents(metrics: DataFrame, index: str = METRIC_INDEX) -> DataFrame:
    """Build one document per metric. The id depends only on the window, so a newer count overwrites an older one."""
    doc_id = F.concat_ws("_", F.translate("time", " ", "T"), "interval")
    return _build_documents(
        metrics, index, doc_id, F.struct("time", "interval", "count")
    )


def _build_documents(
    df: DataFrame, index: str, doc_id: Column, body: Column
) -> DataFrame:
    return df.select(
        F.lit(index).alias("target_index"),
        F.lit(DOCUMENT_TYPE).alias("doc_type"),
        doc_id.alias("doc_id"),
        F.to_json(body, _JSON_OPTIONS).alias("body"),
    )


def decode_documents(documents: DataFrame, schema: str) -> DataFrame:
    """Parse the JSON ``body`` with the DDL string ``schema`` and flatten it into columns."""
    decoded = documents.withColumn(
        "body", F.from_json("body", schema, {"timeZone": "UTC"})
    )
    return decoded.select("target_index", "doc_type", "doc_id", "body.*")


def format_entry_line() -> Column:
    """Format an entry as ``[uuid] [time] [level] [content]``, escaping line breaks to keep it on one line."""
    time = F.concat(format_log_time(F.col("event_time")), F.lit(".0"))
    line = F.concat(
        F.lit("["),
        F.concat_ws("] [", "uuid", time, "event_type", "content"),
        F.lit("]"),
    )
    return F.replace(
        F.replace(line, F.lit("\n"), F.lit(r"\n")), F.lit("\r"), F.lit(r"\r")
    )
