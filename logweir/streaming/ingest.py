"""Log ingestion jobs: raw messages, text files, and routing by log level."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.text import equals_ignore_case
from logweir.logs.metrics import DEFAULT_RULE, MonitorRule
from logweir.logs.parsing import parse_lines, get_rejected_lines
from logweir.operators.arguments import OnError
from logweir.sinks.files import BatchTable
from logweir.sources.tables import ACCESS_LOG
from logweir.sources.text_files import read_lines
from logweir.storage import Location
from logweir.streaming.runner import start_file_sink, start_foreach_batch


def start_raw_ingest(
    messages_df: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Write every message unchanged to a raw table, exactly once."""
    return start_file_sink(ACCESS_LOG.check(messages_df), path, checkpoint, interval)


def summarize_partition_progress(raw_df: DataFrame) -> DataFrame:
    """Summarize the ingested volume, offset range and number of missing offsets for each topic partition."""
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    message_count = F.count("*")
    return raw_df.groupBy("partition_id").agg(
        message_count.alias("messages"),
        F.count_if(F.col("line").isNull()).alias("null_lines"),
        F.zeroifnull(F.sum(F.octet_length("line"))).alias("line_bytes"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset - (message_count - 1)).alias("skipped_offsets"),
        F.max("broker_ts").alias("last_broker_ts"),
    )


def start_file_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse new text files under ``source`` into ``output/entries``, and quarantine malformed lines in ``rejected``."""

    def write_batch(lines_df: DataFrame, batch_id: int) -> None:
        BatchTable(f"{output}/entries").append(
            parse_lines(lines_df, OnError.QUARANTINE), batch_id
        )
        BatchTable(f"{output}/rejected").append(get_rejected_lines(lines_df), batch_id)

    return start_foreach_batch(
        read_lines(spark, source, streaming=True), write_batch, checkpoint, interval
    )


def compute_folder_totals(
    spark: SparkSession, output: str, rule: MonitorRule = DEFAULT_RULE
) -> DataFrame:
    """Count the lines, entries and errors that `start_file_ingest` has loaded from each source folder."""
    entries_df = BatchTable(f"{output}/entries").read(
        spark, "source_file string, event_type string"
    )
    rejected_df = BatchTable(f"{output}/rejected").read(spark, "source_file string")
    count_exprs = {
        "text_lines": F.count("*"),
        "entries": F.count("event_type"),
        "errors": F.count_if(rule.matches),
    }
    return (
        entries_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .groupBy(F.regexp_replace("source_file", "/[^/]*$", "").alias("folder"))
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )


def start_fan_out(
    entries_df: DataFrame,
    routes: Mapping[str, str | None],
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each entry to ``output/<route>`` for every route matching its log level. A level of None matches all.

    Once a catch-all route has written a batch, the remaining routes read its files to avoid parsing the batch again.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        for route, level in sorted(
            routes.items(), key=lambda item: item[1] is not None
        ):
            table = BatchTable(f"{output}/{route}")
            if level is None:
                batch_df = table.append(batch_df, batch_id)
            else:
                table.append(
                    batch_df.where(equals_ignore_case(F.col("event_type"), level)),
                    batch_id,
                )

    return start_foreach_batch(entries_df, write_batch, checkpoint, interval)


def compute_route_totals(
    spark: SparkSession, routes: Mapping[str, str | None], output: str
) -> DataFrame:
    """Summarize the entries that `start_fan_out` has written to each route, including empty routes."""

    def summarize_route(route: str) -> DataFrame:
        table = BatchTable(f"{output}/{route}")
        if not Location(spark, table.path).names():
            raise FileNotFoundError(f"no route has been written to {table.path}")
        # An explicit schema avoids a schema inference job.
        route_df = table.read(
            spark, "host string, event_time timestamp, content string"
        )
        return route_df.select(
            F.lit(route).alias("route"),
            F.count("*").alias("entries"),
            F.count_distinct("host").alias("hosts"),
            F.zeroifnull(F.sum(F.octet_length("content"))).alias("content_bytes"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )

    return reduce(DataFrame.union, map(summarize_route, routes))
