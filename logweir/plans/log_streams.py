"""The streaming log jobs, run over the stored log."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.logs.documents import details_to_entries
from logweir.logs.metrics import (
    DEFAULT_RULE,
    count_errors_by_window,
    metric_key_columns,
)
from logweir.logs.parsing import parse_logs
from logweir.operators.arguments import OnError
from logweir.sinks.files import BatchTable
from logweir.sources.replay import Replay
from logweir.sources.tables import ACCESS_LOG
from logweir.storage import create_job_locations
from logweir.streaming import ingest, running_totals, senders
from logweir.streaming.changelog import start_changelog
from logweir.streaming.monitor import (
    MonitorStores,
    read_open_windows,
    run_monitor,
    start_metrics,
)
from logweir.streaming.runner import Queries, replay_as_stream

ROUTES = {"details": None, "side_copy": None, "errors": "error", "warnings": "warn"}


def log_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the monitor, then join each closed window's stored metric and alert to its error count from the detail table."""
    output, checkpoint = create_job_locations(spark, "monitor")
    with Replay(ACCESS_LOG.load(spark, sf_dir), ACCESS_LOG.order) as replay:
        for _ in replay:
            run_monitor(
                spark,
                replay.inbox,
                output,
                checkpoint,
                on_bad_time=OnError.QUARANTINE,
                interval=None,
            )
    stores = MonitorStores.under(output)
    details = stores.details.read(spark)
    max_event_time_ms = details.agg(F.unix_millis(F.max("time"))).scalar()
    is_closed = (
        F.unix_millis("window_start") + DEFAULT_RULE.window_ms + DEFAULT_RULE.delay_ms
        <= max_event_time_ms
    )
    window_keys = ["time", "interval"]
    return (
        count_errors_by_window(details_to_entries(details))
        .where(is_closed)
        .select(
            *metric_key_columns(DEFAULT_RULE), F.col("errors").alias("detail_errors")
        )
        .join(stores.metrics.read(spark), window_keys, "left")
        .join(
            stores.alerts.read(spark).select(*window_keys, F.lit(True).alias("alert")),
            window_keys,
            "left",
        )
        .fillna({"count": 0, "alert": False})
    )


def stream_open_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the windows still open after the last message, read from the monitor's checkpointed state."""
    output, checkpoint = create_job_locations(spark, "open-windows")
    stores = MonitorStores.under(output)
    _replay_messages(
        spark,
        sf_dir,
        lambda messages: start_metrics(
            messages, stores, checkpoint, on_bad_time=OnError.DROP
        ),
    )
    return read_open_windows(spark, checkpoint)


def topic_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the raw topic and report each partition's progress and offset gaps."""
    output, checkpoint = create_job_locations(spark, "landing")
    _replay_messages(
        spark,
        sf_dir,
        lambda messages: ingest.start_raw_ingest(messages, output, checkpoint),
    )
    return ingest.summarize_partition_progress(ACCESS_LOG.read(spark, output))


def log_fan_out(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fan out the parsed stream to `ROUTES` and return the totals for each route."""
    output, checkpoint = create_job_locations(spark, "fan-out")
    _replay_entries(
        spark,
        sf_dir,
        lambda entries: ingest.start_fan_out(entries, ROUTES, output, checkpoint),
    )
    return ingest.compute_route_totals(spark, ROUTES, output)


def stream_metric_changelog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return error counts as a changelog of inserts and retractions."""
    output, checkpoint = create_job_locations(spark, "changelog")
    _replay_entries(
        spark,
        sf_dir,
        lambda entries: start_changelog(entries, BatchTable(output), checkpoint),
    )
    return BatchTable(output).read(spark)


def stream_daily_error_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute running totals per host and day."""
    output, checkpoint = create_job_locations(spark, "daily-totals")
    table = running_totals.daily_totals_table(spark, output)
    _replay_entries(
        spark,
        sf_dir,
        lambda entries: running_totals.start_daily_totals(entries, table, checkpoint),
    )
    return table.read()


def approx_frequent_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the patterns that make up at least 1% of a day's errors, using a bounded-size frequent-items sketch."""
    _, checkpoint = create_job_locations(spark, "patterns")
    _replay_entries(
        spark,
        sf_dir,
        lambda entries: running_totals.start_pattern_tracking(entries, checkpoint),
    )
    return running_totals.read_tracked_patterns(spark, checkpoint)


def stream_retry_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the message stream by dropping producer retries."""
    output, checkpoint = create_job_locations(spark, "retries")
    table = BatchTable(output)
    _replay_messages(
        spark,
        sf_dir,
        lambda messages: senders.start_retry_deduplication(messages, table, checkpoint),
    )
    return table.read(spark)


def stream_host_silence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect periods of more than an hour in which a host sent no messages."""
    output, checkpoint = create_job_locations(spark, "silences")
    table = senders.silence_table(spark, output)
    replay_as_stream(
        ACCESS_LOG.load(spark, sf_dir).drop("line"),
        ACCESS_LOG.order,
        lambda messages: senders.start_silence_detection(messages, table, checkpoint),
    )
    return table.read()


def _replay_messages(
    spark: SparkSession, sf_dir: str, start: Callable[[DataFrame], Queries]
) -> None:
    replay_as_stream(ACCESS_LOG.load(spark, sf_dir), ACCESS_LOG.order, start)


def _replay_entries(
    spark: SparkSession, sf_dir: str, start: Callable[[DataFrame], Queries]
) -> None:
    _replay_messages(
        spark, sf_dir, lambda messages: start(parse_logs(messages, OnError.DROP))
    )
