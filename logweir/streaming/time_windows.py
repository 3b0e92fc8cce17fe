"""Streaming tumbling windows with a per-row watermark, so results do not depend on micro-batch boundaries.

A window closes for all keys when a row arrives with an event time at or past the window end plus the delay. Later rows
for that window are dropped. Only windows still open after a batch are kept in state, even if the batch spans days.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.operators.arguments import require_non_negative, require_positive
from logweir.operators.lateness import ON_TIME, is_window_closed, mark_late
from logweir.operators.time_windows import aggregate_tumbling_windows
from logweir.operators.totals import (
    Totals,
    aggregate_columns,
    contribution_columns,
    to_merge_totals,
)
from logweir.operators.user_functions import WindowFunction, process_windows
from logweir.sinks.files import BatchTable
from logweir.storage import cache_in_scope
from logweir.streaming.carry import (
    Carry,
    describe_expressions,
    load_saved_state,
    start_stateful_batches,
)


@dataclass(frozen=True)
class TumblingWindowSpec:
    """Tumbling windows of ``size_ms`` over the event-time column ``time_ms``, with arrival order given by ``order``."""

    time_ms: str
    size_ms: int
    order: Sequence[str]
    keys: Sequence[str] = ()
    delay_ms: int = 0

    def __post_init__(self):
        require_positive(size_ms=self.size_ms)
        require_non_negative(delay_ms=self.delay_ms)

    def __str__(self) -> str:
        return f"{self.size_ms} ms windows of {self.time_ms} by {list(self.keys)} and a delay of {self.delay_ms} ms"

    def on_time(self, batch_df: DataFrame, previous_max_time_ms: int) -> DataFrame:
        """Return the rows of a batch that arrived before their window closed."""
        event_time = F.col(self.time_ms)
        marked_df = mark_late(
            batch_df,
            event_time,
            self.order,
            self.size_ms,
            self.delay_ms,
            clock_before=previous_max_time_ms,
        )
        return marked_df.where(F.col("arrival") == ON_TIME).drop("arrival")


def start_tumbling_aggregation(
    stream_df: DataFrame,
    spec: TumblingWindowSpec,
    totals: Totals,
    output: BatchTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each window's `aggregate_tumbling_windows` result once, when it closes.

    The state of an open window is one row of partial aggregates per key.
    """

    def process_batch(batch_df: DataFrame, state: Carry, batch_id: int) -> Carry:
        window_start = F.col("window_start_ms")
        next_state = state.after(batch_df, spec.order, F.col(spec.time_ms))
        contributions_df = spec.on_time(batch_df, state.clock).select(
            *spec.keys,
            F.col(spec.time_ms).alias("window_start_ms"),
            *contribution_columns(totals),
        )
        results_df = cache_in_scope(
            aggregate_tumbling_windows(
                state.added_to(contributions_df),
                window_start,
                spec.size_ms,
                to_merge_totals(totals),
                spec.keys,
            )
        )
        is_closed = is_window_closed(
            next_state.clock, window_start, spec.size_ms, spec.delay_ms
        )
        output.append(results_df.where(is_closed), batch_id)
        return next_state.holding(results_df.where(~is_closed))

    return start_stateful_batches(
        stream_df,
        process_batch,
        f"{describe_expressions(aggregate_columns(totals))} over {spec}",
        checkpoint,
        interval,
    )


def start_window_function(
    stream_df: DataFrame,
    spec: TumblingWindowSpec,
    window_function: WindowFunction,
    output: BatchTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each window's ``window_function`` result once, when it closes. Open windows buffer their rows in state."""

    def process_batch(batch_df: DataFrame, state: Carry, batch_id: int) -> Carry:
        event_time = F.col(spec.time_ms)
        next_state = state.after(batch_df, spec.order, event_time)
        buffered_df = state.added_to(spec.on_time(batch_df, state.clock))
        is_closed = is_window_closed(
            next_state.clock, event_time, spec.size_ms, spec.delay_ms
        )
        output.append(
            process_windows(
                buffered_df.where(is_closed),
                event_time,
                spec.size_ms,
                window_function,
                spec.keys,
            ),
            batch_id,
        )
        return next_state.holding(buffered_df.where(~is_closed))

    return start_stateful_batches(
        stream_df, process_batch, f"{stream_df.columns} in {spec}", checkpoint, interval
    )


def finish_window_function(
    spark: SparkSession,
    spec: TumblingWindowSpec,
    window_function: WindowFunction,
    output: BatchTable,
    checkpoint: str,
) -> None:
    """Flush a stopped job's open windows at end of input. Resuming the job reverts the flush."""
    state, batch_id = load_saved_state(spark, checkpoint)
    results_df = process_windows(
        state.rows, F.col(spec.time_ms), spec.size_ms, window_function, spec.keys
    )
    output.append(results_df, batch_id)
