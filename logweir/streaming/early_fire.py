"""Streaming early-firing windows. The state holds one row of aggregates per open group."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logweir.operators.early_fire import (
    EventTimeClock,
    EarlyFiringSpec,
    with_firing_clock,
    flush_open_groups,
    emit_firings,
    get_open_groups,
    track_group_state,
)
from logweir.operators.totals import aggregate_columns
from logweir.sinks.files import BatchTable
from logweir.storage import cache_in_scope
from logweir.streaming.carry import (
    Carry,
    describe_expressions,
    load_saved_state,
    start_stateful_batches,
)


def start_early_fire(
    stream_df: DataFrame,
    order: Sequence[str],
    spec: EarlyFiringSpec,
    output: BatchTable,
    checkpoint: str,
    interval: str | None = None,
    clock_per_row: bool = True,
) -> StreamingQuery:
    """Append a stream's firings to ``output``. They match `compute_early_firings` regardless of batch boundaries.

    If ``clock_per_row`` is False, the event-time clock advances only after each batch, i.e. once per ``interval``.
    This avoids a shuffle and keeps rows that are out of order within a batch, but timer firings then include every
    row received before the clock advanced.
    """
    if spec.refresh_ms and not clock_per_row:
        raise ValueError(
            "refresh the clock either by the time of receipt or after each batch, not both"
        )

    def process_batch(batch_df: DataFrame, state: Carry, batch_id: int) -> Carry:
        refresh_exprs = (
            {"reach": spec.reach, "receipt": spec.receipt} if spec.refresh_ms else {}
        )
        next_state = state.after(batch_df, order, spec.reach, **refresh_exprs)
        clock = EventTimeClock(
            state.clock, next_state.clock, clock_per_row, **state.highest
        )
        with_clock_df = with_firing_clock(
            batch_df, order, spec, clock, next_state.batch_rows
        )
        if spec.refresh_ms:
            with_clock_df = cache_in_scope(with_clock_df)
            clock = replace(
                clock,
                after=with_clock_df.selectExpr(
                    f"nvl(max(_clock), {state.clock}L)"
                ).first()[0],
            )
        group_state_df = cache_in_scope(
            track_group_state(with_clock_df, spec, clock, state.rows)
        )
        output.append(emit_firings(group_state_df, spec), batch_id)
        return replace(
            next_state, rows=get_open_groups(group_state_df, spec), clock=clock.after
        )

    return start_stateful_batches(
        stream_df, process_batch, _describe_settings(spec), checkpoint, interval
    )


def _describe_settings(spec: EarlyFiringSpec) -> str:
    custom_agg_text = (
        f" and {spec.aggregate[1].schema} of {spec.aggregate[0]}"
        if spec.aggregate
        else ""
    )
    refresh_text = (
        f", refreshed every {spec.refresh_ms} ms of {describe_expressions([spec.receipt])}"
        if spec.refresh_ms
        else ""
    )
    return (
        f"{spec.size_ms} ms windows of {spec.time_ms} by {list(spec.keys)}, a delay of {spec.delay_ms} ms, and "
        f"{describe_expressions(aggregate_columns(spec.reported))}{custom_agg_text} "
        f"every {spec.every_rows} rows and {spec.every_ms} ms{refresh_text}"
    )


def finish_early_fire(
    spark: SparkSession, spec: EarlyFiringSpec, output: BatchTable, checkpoint: str
) -> None:
    """Signal end of input for a stopped job: fire the pending timers and close the open windows.

    The saved state is not modified. If the job is later resumed, its next batch overwrites these firings.
    """
    state, batch_id = load_saved_state(spark, checkpoint)
    output.append(flush_open_groups(state.rows, state.clock, spec), batch_id)
