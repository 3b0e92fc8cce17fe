"""Readers for plain-text files in nested folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.sources.tables import create_file_stream_reader


def read_lines(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Read one row per ``line``, with its ``source_file``. LF, CR and CRLF are all line terminators."""
    reader = spark.readStream if streaming else spark.read
    lines_df = reader.option("recursiveFileLookup", True).text(folder)
    return lines_df.select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line")
    )


def read_text_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read text files as a single stream, oldest file first. Pass each batch through `with_line_order`."""
    lines_df = create_file_stream_reader(spark, files_per_batch).text(folder)
    block = F.struct(
        *(
            f"_metadata.{name}"
            for name in ("file_modification_time", "file_path", "file_block_start")
        )
    )
    return lines_df.select(block.alias("block"), F.col("value").alias("line"))


def with_line_order(batch_df: DataFrame) -> DataFrame:
    """Replace ``block`` in a `read_text_feed` batch with ``seq``, a sort key for the original line order.

    A task reads its blocks sequentially, including on retry, so its row ids preserve that order.
    """
    return batch_df.select(
        F.struct("block", F.monotonically_increasing_id().alias("row")).alias("seq"),
        "line",
    )
