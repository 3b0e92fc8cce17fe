"""Streaming log monitor: write all entries, count errors per event-time window, and alert above a threshold."""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.times import add_millis
from logweir.logs.documents import entries_to_details
from logweir.logs.metrics import DEFAULT_RULE, MonitorRule, to_metrics
from logweir.logs.parsing import get_bad_time_lines, parse_lines, parse_logs
from logweir.operators.arguments import OnError
from logweir.operators.time_windows import (
    decode_window_state,
    aggregate_tumbling_windows,
)
from logweir.operators.totals import Totals, count_rows, count_where
from logweir.sinks.files import BatchTable
from logweir.sources.topic import read_messages
from logweir.storage import Location, Options
from logweir.streaming.runner import (
    Queries,
    run_with_restarts,
    start_foreach_batch,
    state_partitions,
)

# Tasks pre-aggregate their rows and only a few windows are open at once, so this need not scale with input volume.
WINDOW_STATE_PARTITIONS = 4


@dataclass(frozen=True)
class MonitorStores:
    """The monitor's four output tables."""

    details: BatchTable
    quarantine: BatchTable
    metrics: BatchTable
    alerts: BatchTable

    @classmethod
    def under(cls, output: str, options: Options | None = None) -> "MonitorStores":
        names = ("details", "quarantine", "metrics", "alerts")
        return cls(
            *(BatchTable(f"{output}/{name}", options=options or {}) for name in names)
        )


def run_monitor(
    spark: SparkSession,
    source: str,
    output: str | MonitorStores,
    checkpoint: str,
    rule: MonitorRule = DEFAULT_RULE,
    on_bad_time: OnError | str = OnError.FAIL,
    interval: str | None = "5 seconds",
    batch_limit: int | None = None,
    source_options: Options | None = None,
    supervise: Callable[[Callable[[], Queries]], object] = run_with_restarts,
) -> None:
    """Run the monitor on a topic or a directory of message files; see `read_messages`.

    The job restarts automatically after a source or sink outage and fails fast on a permanent error.
    To set connection options for the output tables, pass `MonitorStores` as ``output``.
    """
    messages = read_messages(spark, source, batch_limit, source_options)
    stores = MonitorStores.under(output) if isinstance(output, str) else output
    supervise(
        lambda: start_monitor(messages, stores, checkpoint, rule, on_bad_time, interval)
    )


def start_monitor(
    messages: DataFrame,
    stores: MonitorStores,
    checkpoint: str,
    rule: MonitorRule = DEFAULT_RULE,
    on_bad_time: OnError | str = OnError.FAIL,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start the metrics and details queries with separate checkpoints, so large detail writes never delay alerts."""
    return [
        start_metrics(messages, stores, checkpoint, rule, on_bad_time, interval),
        start_details(messages, stores, checkpoint, on_bad_time, interval),
    ]


def start_details(
    messages: DataFrame,
    stores: MonitorStores,
    checkpoint: str,
    on_bad_time: OnError | str = OnError.FAIL,
    interval: str | None = None,
) -> StreamingQuery:
    """Write every log entry to the details table, including late arrivals."""
    on_bad_time = OnError(on_bad_time)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        stores.details.append(
            entries_to_details(parse_logs(batch_df, on_bad_time)), batch_id
        )
        if on_bad_time is OnError.QUARANTINE:
            stores.quarantine.append(get_bad_time_lines(batch_df), batch_id)

    return start_foreach_batch(messages, write_batch, f"{checkpoint}/details", interval)


def start_metrics(
    messages: DataFrame,
    stores: MonitorStores,
    checkpoint: str,
    rule: MonitorRule = DEFAULT_RULE,
    on_bad_time: OnError | str = OnError.FAIL,
    interval: str | None = None,
) -> StreamingQuery:
    """Write a metric when a window with errors closes, and an alert if its count exceeds the threshold."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics_df = stores.metrics.append(
            compute_window_metrics(batch_df, rule).drop("alert"), batch_id
        )
        stores.alerts.append(metrics_df.where(rule.alerts("count")), batch_id)

    save_or_validate_rule(messages.sparkSession, checkpoint, rule)
    windows_df = aggregate_closed_windows(parse_lines(messages, on_bad_time), rule)
    with state_partitions(messages.sparkSession, WINDOW_STATE_PARTITIONS):
        return start_foreach_batch(
            windows_df, write_batch, f"{checkpoint}/metrics", interval
        )


def save_or_validate_rule(
    spark: SparkSession, checkpoint: str, rule: MonitorRule
) -> None:
    """Save the rule in the checkpoint, or raise if it differs from the saved rule that the window state depends on."""
    rule_file = Location(spark, f"{checkpoint}/rule.json")
    if not rule_file.exists():
        rule_file.publish_text(json.dumps(asdict(rule)))
    elif (saved_rule := load_saved_rule(spark, checkpoint)) != rule:
        raise ValueError(
            f"{checkpoint} belongs to a job with {saved_rule}, not with {rule}"
        )


def load_saved_rule(spark: SparkSession, checkpoint: str) -> MonitorRule:
    rule_file = Location(spark, f"{checkpoint}/rule.json")
    if not rule_file.exists():
        raise FileNotFoundError(f"no monitor has saved its rule in {checkpoint}")
    return MonitorRule(**json.loads(rule_file.read_text()))


def aggregate_closed_windows(
    entries: DataFrame, rule: MonitorRule = DEFAULT_RULE
) -> DataFrame:
    """Count ``entries`` and ``errors`` per window, emitting each window when it closes.

    Errors are counted with a conditional aggregate. A filter would be applied before the watermark, so entries at
    other log levels would no longer advance it and close windows.
    """
    windows_df = aggregate_tumbling_windows(
        entries,
        F.unix_millis("event_time"),
        rule.window_ms,
        _count_aggregates(rule),
        delay_ms=rule.delay_ms,
    )
    return _with_window_start(windows_df)


def compute_window_metrics(
    windows_df: DataFrame, rule: MonitorRule = DEFAULT_RULE
) -> DataFrame:
    """Convert the output of `aggregate_closed_windows` to metrics, skipping windows without errors."""
    return to_metrics(windows_df.where(F.col("errors") > 0), rule)


def read_open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read a monitor's open windows from its state store without affecting the query."""
    rule = load_saved_rule(spark, checkpoint)
    state_df = spark.read.format("statestore").load(f"{checkpoint}/metrics")
    return _with_window_start(
        decode_window_state(state_df, _count_aggregates(rule))
    ).select(
        "window_start",
        "entries",
        "errors",
        rule.alerts("errors").alias("pending_alert"),
        add_millis(F.col("window_start"), rule.window_ms + rule.delay_ms).alias(
            "closes_at"
        ),
    )


def _count_aggregates(rule: MonitorRule) -> Totals:
    return {"entries": count_rows(), "errors": count_where(rule.matches)}


def _with_window_start(windows_df: DataFrame) -> DataFrame:
    return windows_df.withColumn("window_start", F.timestamp_millis("window_start_ms"))
