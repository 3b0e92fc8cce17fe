"""Batch queries that build tables, documents and metrics from the stored log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.times import HOUR, parse_log_time, to_utc_second
from logweir.logs import documents, loads, metrics, sketches
from logweir.logs.parsing import parse_logs
from logweir.logs.redrive import LogArchive
from logweir.operators.arguments import OnError
from logweir.operators.lookup import join_summary
from logweir.operators.ordering import slice_by_sampling
from logweir.operators.sql import query_table
from logweir.plans.inputs import load_log_entries
from logweir.sinks.bulk import read_bulk_files, write_bulk_files
from logweir.sinks.files import write_lines, write_table
from logweir.sources.tables import ACCESS_LOG
from logweir.sources.text_files import read_lines
from logweir.storage import create_run_folder


def log_error_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count errors per 5-second window and flag windows with more than five."""
    return metrics.to_metrics(
        metrics.count_errors_by_window(load_log_entries(spark, sf_dir))
    )


def log_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the log into a typed table of entries with deterministic IDs."""
    entries = loads.load_entries(
        ACCESS_LOG.load(spark, sf_dir),
        create_run_folder(spark, "parsed").path,
        OnError.DROP,
    )
    return entries.select(
        "partition_id",
        "msg_offset",
        "host",
        "uuid",
        "event_time",
        "event_type",
        "content",
    )


def log_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the messages that fail parsing and return them with the rejection reason."""
    quarantine = loads.quarantine_messages(
        ACCESS_LOG.load(spark, sf_dir), create_run_folder(spark, "quarantine").path
    )
    return quarantine.messages.drop("broker_ts")


def log_quarantine_redrive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Redrive quarantined lines with lenient parsing and return each line's recovery status and updated window error count."""
    archive = LogArchive(spark, create_run_folder(spark, "archive").path)
    message_keys = ["partition_id", "msg_offset"]
    archive.load(ACCESS_LOG.load(spark, sf_dir))
    archive.redrive()
    recovered = documents.details_to_entries(archive.details.read(spark, first_batch=1))
    recovered = recovered.select(
        *message_keys, "event_time", metrics.DEFAULT_RULE.window_start
    )
    counts = archive.metrics.read().select(
        parse_log_time(F.col("time")).alias("window_start"), "count"
    )
    return (
        join_summary(
            recovered,
            counts,
            ["window_start"],
            message_keys,
            "count",
            how="left",
            is_stored=True,
        )
        .selectExpr(
            *message_keys,
            "true AS recovered",
            "event_time",
            "zeroifnull(count) AS window_errors",
        )
        .unionByName(
            archive.quarantine.read().selectExpr(*message_keys, "false AS recovered"),
            allowMissingColumns=True,
        )
    )


def log_strict_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's load status in strict mode, where a single invalid timestamp fails the whole day."""
    return loads.load_days_strict(
        ACCESS_LOG.load(spark, sf_dir), create_run_folder(spark, "strict").path
    ).drop("offender")


def log_monitor_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill all of the monitor's tables from the stored log and return the metric table."""
    return loads.backfill(
        spark, ACCESS_LOG.path_in(sf_dir), create_run_folder(spark, "backfill").path
    )


def metric_incremental_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge error counts incrementally by arrival date. The merge runs twice to demonstrate idempotency."""
    messages = ACCESS_LOG.load(spark, sf_dir)
    table = loads.get_merged_metric_table(
        spark, create_run_folder(spark, "merged-metrics").path
    )
    loads.merge_daily_loads(messages, table)
    loads.merge_daily_loads(messages, table)
    return table.read()


def detail_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all entries to bulk-load files as search documents and read them back."""
    path = create_run_folder(spark, "detail-documents").path
    write_bulk_files(
        documents.build_detail_documents(
            documents.entries_to_details(load_log_entries(spark, sf_dir))
        ),
        path,
    )
    decoded = documents.decode_documents(
        read_bulk_files(spark, path), documents.DETAIL_FIELDS
    )
    return decoded.select(
        "target_index", "doc_type", "doc_id", "time", "type", "content"
    )


def metric_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the 5-second error counts to bulk-load files as search documents and read them back."""
    path = create_run_folder(spark, "metric-documents").path
    write_bulk_files(
        documents.build_metric_documents(log_error_counts(spark, sf_dir)), path
    )
    return documents.decode_documents(
        read_bulk_files(spark, path), documents.METRIC_FIELDS
    )


def log_text_dump(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the log as plain text, read it back, and split each line into its UUID and the remaining text."""
    path = create_run_folder(spark, "text-dump").path
    write_lines(load_log_entries(spark, sf_dir), documents.format_entry_line(), path)
    id_end = F.instr("line", "] ")
    return read_lines(spark, path).select(
        F.substr("line", F.lit(2), id_end - 2).alias("uuid"),
        F.substr("line", id_end + 2).alias("rest"),
    )


def log_sql_level_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the log and count entries per level and 5-second window in a single SQL statement."""
    return query_table(
        ACCESS_LOG.load(spark, sf_dir), "log_messages", metrics.LEVEL_COUNTS_STATEMENT
    )


def metric_rollups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up error counts by minute, hour and day, including peaks and alerts."""
    counts = metrics.count_errors_by_window(load_log_entries(spark, sf_dir))
    return write_table(
        metrics.compute_rollups(counts), create_run_folder(spark, "rollups").path
    )


def error_rate_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a gap-filled per-minute time series of entry counts, error counts and the trailing five-minute error rate."""
    return metrics.build_minute_series(load_log_entries(spark, sf_dir))


def count_window_error_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the errors in each window of 100 consecutive entries."""
    messages = ACCESS_LOG.load(spark, sf_dir)
    return metrics.compute_error_share(
        parse_logs(messages, OnError.DROP),
        slice_by_sampling(messages, ACCESS_LOG.order),
    )


def events_error_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hourly error counts and alerts for the ``events`` table, which is already typed."""
    events = spark.read.parquet(f"{sf_dir}/events.parquet").dropna(subset=["ts"])
    event_time = (
        to_utc_second(F.col("ts"))
        if dict(events.dtypes)["ts"] == "timestamp_ntz"
        else F.col("ts")
    )
    rule = metrics.MonitorRule(window_ms=HOUR)
    return metrics.to_metrics(
        metrics.count_errors_by_window(
            events.withColumn("event_time", event_time), rule
        ),
        rule,
    )


def approx_distinct_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct host and message counts for errors per hour and day, using stored hourly sketches."""
    hourly_sketches = write_table(
        sketches.build_hourly_sketches(load_log_entries(spark, sf_dir)),
        create_run_folder(spark, "sketches").path,
    )
    return sketches.estimate_distinct_counts(hourly_sketches)


def approx_lateness_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate delivery delay percentiles for each host."""
    return sketches.estimate_delay_quantiles(load_log_entries(spark, sf_dir))
