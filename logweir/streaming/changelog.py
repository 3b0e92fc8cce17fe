"""Error counts as a changelog: a closed window's result is retracted and replaced whenever a late error arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.times import to_utc_date
from logweir.logs.late_data import ARRIVAL_ORDER, compute_live_counts
from logweir.logs.metrics import DEFAULT_RULE, MonitorRule
from logweir.operators.ranges import explode_range
from logweir.sinks.files import BatchTable
from logweir.sinks.keyed_table import KeyedTable
from logweir.storage import cache_in_scope
from logweir.streaming.carry import Carry, start_stateful_batches


def start_changelog(
    entries_df: DataFrame,
    output: BatchTable,
    checkpoint: str,
    rule: MonitorRule = DEFAULT_RULE,
    interval: str | None = None,
) -> StreamingQuery:
    """Append ``window_start``, ``change_index``, ``change_kind`` (``insert`` or ``retract``) and ``count``.

    Late data can update any window, so the job keeps three counters for every window that has had an error. Counters
    for closed windows are partitioned by day, and a batch touches only the days in which it closes or updates a window.
    """
    closed_table = get_closed_counter_table(entries_df.sparkSession, checkpoint)

    def process_batch(batch_df: DataFrame, state: Carry, batch_id: int) -> Carry:
        def merge_and_emit_changes(
            existing_df: DataFrame, updates_df: DataFrame
        ) -> DataFrame:
            # The initial insert is followed by a retract/insert pair for every error that it did not include.
            merged_df = _sum_counters(existing_df.unionByName(updates_df)).withColumn(
                "first_count", F.greatest("in_time", F.lit(1))
            )
            merged_df = cache_in_scope(
                merged_df.withColumn("due", F.expr("2 * (errors - first_count) + 1"))
            )
            output.append(_get_unpublished_changes(merged_df), batch_id)
            return merged_df.selectExpr(
                "window_start", "in_time", "errors", "due AS published"
            )

        batch_df = cache_in_scope(batch_df)
        next_state = state.after(batch_df, ARRIVAL_ORDER, F.unix_millis("event_time"))
        close_time_ms = F.unix_millis("window_start") + rule.window_ms + rule.delay_ms
        batch_counts_df = compute_live_counts(batch_df, rule).select(
            "window_start",
            F.when(close_time_ms > state.clock, F.col("live_count"))
            .otherwise(0)
            .alias("in_time"),
            (F.col("live_count") + F.col("late_errors")).alias("errors"),
            F.lit(0).alias("published"),
        )
        windows_df = cache_in_scope(_sum_counters(state.added_to(batch_counts_df)))
        # If a retried batch already committed its merge, its changelog rows were written too, so both are skipped.
        closed_table.merge(
            windows_df.where(close_time_ms <= next_state.clock),
            merge_and_emit_changes,
            "batches",
            batch_id,
        )
        return next_state.holding(windows_df.where(close_time_ms > next_state.clock))

    settings = (
        f"{rule.window_ms} ms windows of {rule.level} and a delay of {rule.delay_ms} ms"
    )
    return start_stateful_batches(
        entries_df.select(*ARRIVAL_ORDER, "event_time", "event_type"),
        process_batch,
        settings,
        checkpoint,
        interval,
    )


def get_closed_counter_table(spark: SparkSession, checkpoint: str) -> KeyedTable:
    """Return the table of closed-window counters maintained by `start_changelog`."""
    schema = "window_start timestamp, in_time bigint, errors bigint, published bigint"
    day = F.unix_date(to_utc_date(F.col("window_start")))
    return KeyedTable(
        spark, f"{checkpoint}/closed", schema, ["window_start"], day, retain_seconds=0
    )


def _sum_counters(counters_df: DataFrame) -> DataFrame:
    return counters_df.groupBy("window_start").agg(
        *(F.sum(name).alias(name) for name in counters_df.columns[1:])
    )


def _get_unpublished_changes(windows_df: DataFrame) -> DataFrame:
    changes_df = explode_range(
        windows_df.withColumn("next", F.col("published") + 1),
        "next",
        "due",
        "change_index",
    )
    return changes_df.selectExpr(
        "window_start",
        "change_index",
        "if(change_index % 2 = 1, 'insert', 'retract') AS change_kind",
        "first_count + (change_index - 1) DIV 2 AS count",
    )
