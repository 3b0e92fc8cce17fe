"""Search cluster exports: all stored document writes as Parquet or JSON Lines, partitioned by index and shard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.sinks.files import create_overwrite_writer
from logweir.sources.tables import INDEX_DOCS


def write_index_export(df: DataFrame, root: str, file_format: str = "parquet") -> None:
    """Write ``df`` to partitions under ``root/index=.../shard=...``.

    Each file retains all original columns, so the directories can be reorganized.
    """
    export_df = INDEX_DOCS.check(df).withColumns(
        {"index": F.col("index_name"), "shard": F.col("shard_no")}
    )
    create_overwrite_writer(
        export_df.hint("rebalance", "index", "shard"), root
    ).partitionBy("index", "shard").save(root, file_format)


def read_index_export(
    spark: SparkSession, root: str, file_format: str = "parquet"
) -> DataFrame:
    """Recursively read the document writes from all files under ``root``."""
    if not root:
        raise ValueError("the path of an export must not be null or empty")
    return (
        spark.read.schema(INDEX_DOCS.schema)
        .option("recursiveFileLookup", True)
        .load(root, file_format)
    )
