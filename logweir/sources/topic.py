"""Kafka source for the log topic. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.sources.tables import ACCESS_LOG
from logweir.storage import Options


def build_topic_options(
    servers: str, topic: str, messages_per_batch: int | None = None
) -> dict[str, str]:
    """Build Kafka reader options. The first run starts at the earliest offsets; later runs resume from a checkpoint."""
    if not servers or not topic:
        raise ValueError("both the broker addresses and the topic are required")
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    if messages_per_batch is not None:
        options["maxOffsetsPerTrigger"] = str(messages_per_batch)
    return options


def decode_records(records_df: DataFrame) -> DataFrame:
    """Decode Kafka records into the `ACCESS_LOG` schema. The record key is the host name."""
    return records_df.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("host"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("line"),
    )


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str = "access_log",
    messages_per_batch: int | None = None,
    extra_options: Options | None = None,
) -> DataFrame:
    """Stream messages from a Kafka topic. ``extra_options`` are passed to Spark's reader, e.g. for authentication."""
    options = build_topic_options(servers, topic, messages_per_batch) | dict(
        extra_options or {}
    )
    return decode_records(spark.readStream.format("kafka").options(**options).load())


def read_messages(
    spark: SparkSession,
    source: str,
    batch_limit: int | None = None,
    options: Options | None = None,
) -> DataFrame:
    """Stream log messages from ``kafka://servers/topic`` or from a folder of Parquet files.

    ``batch_limit`` caps the batch size after an outage: in messages for a topic, in files for a folder.
    ``options`` are passed to the reader.
    """
    if not source.startswith("kafka://"):
        return ACCESS_LOG.stream(spark, source, batch_limit, options)
    servers, _, topic = source.removeprefix("kafka://").partition("/")
    return read_topic(spark, servers, topic, batch_limit, options)
