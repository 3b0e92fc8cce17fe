"""Running aggregates that update incrementally before their window ends and accept arbitrarily late entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.times import to_utc_date
from logweir.logs.documents import entries_to_details, details_to_entries
from logweir.logs.metrics import (
    DEFAULT_RULE,
    MonitorRule,
    to_metrics,
    count_errors_by_window,
)
from logweir.logs.sketches import find_frequent_patterns, update_pattern_summary
from logweir.operators.totals import (
    aggregate_columns,
    count_rows,
    count_where,
    max_of,
    to_merge_totals,
    sum_of,
)
from logweir.sinks.files import BatchTable
from logweir.sinks.keyed_table import KeyedTable
from logweir.streaming.carry import Carry, load_saved_state, start_stateful_batches
from logweir.streaming.runner import start_foreach_batch, get_query_id

PATTERN_COUNTERS = 500


def daily_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of `start_daily_totals`, partitioned by day."""
    schema = "log_day date, host string, entries bigint, errors bigint, last_error_time timestamp"
    return KeyedTable(
        spark, path, schema, ["log_day", "host"], part_by=F.unix_date("log_day")
    )


def start_daily_totals(
    entries: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    rule: MonitorRule = DEFAULT_RULE,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain running totals per host and UTC day.

    The output table serves as the state. A streaming aggregation without a watermark would keep every day in memory
    indefinitely.
    """
    totals = {
        "entries": count_rows(),
        "errors": count_where(rule.matches),
        "last_error_time": max_of(F.when(rule.matches, F.col("event_time"))),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = batch_df.groupBy(
            to_utc_date(F.col("event_time")).alias("log_day"), "host"
        ).agg(*aggregate_columns(totals))
        table.accumulate(
            batch_totals_df, to_merge_totals(totals), get_query_id(batch_df), batch_id
        )

    return start_foreach_batch(
        entries.select("host", "event_time", "event_type"),
        write_batch,
        checkpoint,
        interval,
    )


def running_metric_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the metrics table of `start_running_metrics`, partitioned by window date."""
    schema = "time string, interval bigint, count bigint"
    return KeyedTable(
        spark,
        path,
        schema,
        ["time", "interval"],
        part_by=F.unix_date(F.col("time").cast("date")),
    )


def start_running_metrics(
    entries: DataFrame,
    details_table: BatchTable,
    metrics_table: KeyedTable,
    checkpoint: str,
    rule: MonitorRule = DEFAULT_RULE,
    interval: str | None = None,
) -> StreamingQuery:
    """Write detail records and keep the per-window error counts consistent with them.

    Both writes are idempotent and run in the same micro-batch. The batch commits after the second write, so the tables
    are consistent again once a failed batch has been retried.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        details_df = details_table.append(batch_df, batch_id)
        counts_df = to_metrics(
            count_errors_by_window(details_to_entries(details_df), rule), rule
        ).drop("alert")
        metrics_table.accumulate(
            counts_df, {"count": sum_of("count")}, get_query_id(batch_df), batch_id
        )

    return start_foreach_batch(
        entries_to_details(entries), write_batch, checkpoint, interval
    )


def start_pattern_tracking(
    entries: DataFrame,
    checkpoint: str,
    max_counters: int = PATTERN_COUNTERS,
    rule: MonitorRule = DEFAULT_RULE,
    interval: str | None = None,
) -> StreamingQuery:
    """Track each day's frequent error patterns using at most ``max_counters`` counters; see `read_tracked_patterns`."""

    def process_batch(batch_df: DataFrame, state: Carry, _: int) -> Carry:
        return Carry(update_pattern_summary(state.rows, batch_df, max_counters, rule))

    errors_df = entries.where(rule.matches).select(
        "event_time", "event_type", "content"
    )
    return start_stateful_batches(
        errors_df,
        process_batch,
        f"{max_counters} counters of {rule.level}",
        checkpoint,
        interval,
    )


def read_tracked_patterns(
    spark: SparkSession,
    checkpoint: str,
    frequency_threshold: float = 0.01,
    max_counters: int = PATTERN_COUNTERS,
) -> DataFrame:
    """Run `find_frequent_patterns` on the latest summaries saved by `start_pattern_tracking`."""
    state, _ = load_saved_state(spark, checkpoint)
    return find_frequent_patterns(state.rows, max_counters, frequency_threshold)
