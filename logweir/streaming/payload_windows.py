"""Streaming aggregation of payload volume per timestamp from the text feed, with no watermark delay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.times import SECOND
from logweir.operators.arguments import OnError, require_non_negative, require_positive
from logweir.operators.lateness import (
    DROPPED,
    LATE,
    ON_TIME,
    compute_corrected_firings,
    is_window_closed,
    mark_late,
)
from logweir.operators.ranking import get_top_row_per_key
from logweir.operators.time_windows import aggregate_tumbling_windows
from logweir.operators.totals import contribution_columns, to_merge_totals
from logweir.payloads import WINDOW_MS, get_invalid_lines, parse_payloads, volume_totals
from logweir.sinks.files import BatchTable
from logweir.sources.tables import PAYLOAD_LINES
from logweir.sources.text_files import read_text_feed, with_line_order
from logweir.storage import cache_in_scope
from logweir.streaming.carry import Carry, load_saved_state, start_stateful_batches
from logweir.streaming.runner import wait_for


def read_payload_stream(
    spark: SparkSession,
    source: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a directory of ``"parquet"`` files with the `PAYLOAD_LINES` schema, or of plain ``"text"`` files."""
    return {"parquet": PAYLOAD_LINES.stream, "text": read_text_feed}[file_format](
        spark, source, files_per_batch
    )


def run_payload_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    size_ms: int = WINDOW_MS,
    on_error: OnError | str = OnError.FAIL,
    interval: str | None = "1 second",
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> None:
    """Run `start_payload_windows` on the files that arrive in the ``source`` directory."""
    lines = read_payload_stream(spark, source, file_format, files_per_batch)
    wait_for(
        start_payload_windows(lines, output, checkpoint, size_ms, on_error, interval)
    )


def volume_table(output: str) -> BatchTable:
    """Return the `start_payload_windows` table: ``ts_ms``, ``window_start_ms``, ``payload_size``, ``row_count``."""
    return BatchTable(f"{output}/volumes")


def start_payload_windows(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    size_ms: int = WINDOW_MS,
    on_error: OnError | str = OnError.FAIL,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each timestamp's volume once, when the watermark reaches its window's end. Late lines are dropped."""
    require_positive(size_ms=size_ms)
    on_error, event_time = OnError(on_error), F.col("ts_ms")

    def process_batch(batch_df: DataFrame, state: Carry, batch_id: int) -> Carry:
        payloads_df = cache_in_scope(
            _parse_valid_lines(batch_df, on_error, output, batch_id).select(
                "seq", "ts_ms", "payload_size"
            )
        )
        next_state = state.after(payloads_df, _resolve_order_columns(lines), event_time)
        marked_df = mark_late(
            payloads_df,
            event_time,
            PAYLOAD_LINES.order,
            size_ms,
            clock_before=state.clock,
        )
        on_time_df = marked_df.where(F.col("arrival") == ON_TIME).select(
            "ts_ms", *contribution_columns(volume_totals())
        )
        volumes_df = aggregate_tumbling_windows(
            state.added_to(on_time_df),
            event_time,
            size_ms,
            to_merge_totals(volume_totals()),
            ["ts_ms"],
        )
        is_closed = is_window_closed(next_state.clock, event_time, size_ms)
        volume_table(output).append(volumes_df.where(is_closed), batch_id)
        return next_state.holding(volumes_df.where(~is_closed))

    return start_stateful_batches(
        lines, process_batch, f"{size_ms} ms windows", checkpoint, interval
    )


def finish_payload_windows(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Flush a stopped job's last open window at end of input. Resuming the job reverts the flush."""
    state, batch_id = load_saved_state(spark, checkpoint)
    volume_table(output).append(state.rows, batch_id)


def firing_table(output: str) -> BatchTable:
    """Return the table where `start_corrections` writes the output of `compute_corrected_firings`."""
    return BatchTable(f"{output}/firings")


def start_corrections(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    size_ms: int = WINDOW_MS,
    allowed_lateness_ms: int = SECOND,
    on_error: OnError | str = OnError.FAIL,
    interval: str | None = None,
) -> StreamingQuery:
    """Emit each timestamp's volume when its window closes, and an update for each line within the allowed lateness.

    After ``allowed_lateness_ms``, the timestamp's state is evicted and further lines for it go to ``output/dropped``.
    """
    require_positive(size_ms=size_ms)
    require_non_negative(allowed_ms=allowed_lateness_ms)
    on_error, event_time, order_columns = (
        OnError(on_error),
        F.col("ts_ms"),
        PAYLOAD_LINES.order,
    )

    def process_batch(batch_df: DataFrame, state: Carry, batch_id: int) -> Carry:
        payloads_df = cache_in_scope(
            _parse_valid_lines(batch_df, on_error, output, batch_id).drop("payload")
        )
        next_state = state.after(payloads_df, _resolve_order_columns(lines), event_time)
        marked_df = mark_late(
            payloads_df,
            event_time,
            order_columns,
            size_ms,
            allowed_ms=allowed_lateness_ms,
            clock_before=state.clock,
        )
        dropped_df = marked_df.where(F.col("arrival") == DROPPED).select(
            "seq", "ts_ms", "line"
        )
        BatchTable(f"{output}/dropped").append(dropped_df, batch_id)

        firings_df = cache_in_scope(
            compute_corrected_firings(
                marked_df, order_columns, volume_totals(), ["ts_ms"], state.rows
            )
        )
        is_closed = is_window_closed(next_state.clock, event_time, size_ms)
        is_newly_closed = is_closed & ~is_window_closed(
            state.clock, event_time, size_ms
        )
        firing_table(output).append(
            firings_df.where(is_newly_closed | (F.col("reason") == LATE)), batch_id
        )
        unexpired_df = firings_df.where(
            ~is_window_closed(
                next_state.clock, event_time, size_ms, allowed_lateness_ms
            )
        )
        return next_state.holding(
            get_top_row_per_key(unexpired_df, ["ts_ms"], "fire_index").withColumn(
                "is_closed", is_closed
            )
        )

    return start_stateful_batches(
        lines,
        process_batch,
        f"{size_ms} ms windows kept for {allowed_lateness_ms} ms",
        checkpoint,
        interval,
    )


def finish_corrections(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Flush the last open window of a stopped `start_corrections` job; see `finish_payload_windows`."""
    state, batch_id = load_saved_state(spark, checkpoint)
    firing_table(output).append(
        state.rows.where(~F.col("is_closed")).drop("is_closed"), batch_id
    )


def _resolve_order_columns(lines: DataFrame) -> Sequence[str]:
    """Return the arrival-order columns. Plain text has none, so batch order defines its arrival order."""
    return PAYLOAD_LINES.order if "seq" in lines.columns else ()


def _parse_valid_lines(
    batch_df: DataFrame, on_error: OnError, output: str, batch_id: int
) -> DataFrame:
    if "seq" not in batch_df.columns:
        batch_df = with_line_order(batch_df)
    if on_error is OnError.QUARANTINE:
        BatchTable(f"{output}/quarantine").append(get_invalid_lines(batch_df), batch_id)
    return parse_payloads(batch_df, on_error)
