"""NDJSON bulk-load files for a search index: an action line with the index, type and id, then a document line.

Documents are rows of ``target_index``, ``doc_type``, ``doc_id`` and ``body`` (JSON text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.sinks.files import write_lines

_ACTION_PREFIX = '{"index":{"_index":'


def bulk_record() -> Column:
    """Serialize a document's action and body lines as one value so they are never split across files or requests."""
    metadata = F.struct(
        F.col("target_index").alias("_index"),
        F.col("doc_type").alias("_type"),
        F.col("doc_id").alias("_id"),
    )
    return F.concat(
        F.to_json(F.struct(metadata.alias("index"))), F.lit("\n"), F.col("body")
    )


def write_bulk_files(documents: DataFrame, path: str) -> None:
    """Write documents as bulk files, overwriting any previous export."""
    write_lines(documents, bulk_record(), path)


def read_bulk_files(spark: SparkSession, path: str) -> DataFrame:
    """Read bulk files as documents. Files are split at action lines, so even one large file is read in parallel."""
    records = spark.read.text(path, lineSep="\n" + _ACTION_PREFIX).select(
        F.split("value", "\n").alias("lines")
    )
    first_line = F.col("lines")[0]
    missing_prefix = F.when(first_line.startswith(_ACTION_PREFIX), "").otherwise(
        _ACTION_PREFIX
    )
    action = F.concat(missing_prefix, first_line)
    return records.select(
        F.from_json(
            action, "index struct<_index: string, _type: string, _id: string>"
        ).alias("action"),
        F.col("lines")[1].alias("body"),
    ).select(
        F.col("action.index._index").alias("target_index"),
        F.col("action.index._type").alias("doc_type"),
        F.col("action.index._id").alias("doc_id"),
        "body",
    )
