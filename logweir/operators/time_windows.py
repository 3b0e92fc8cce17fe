"""Tumbling event-time windows: epoch-aligned, half-open and non-overlapping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from logweir.functions.times import DAY, window_start
from logweir.operators.arguments import require_non_negative, require_positive
from logweir.operators.totals import Totals, aggregate_columns

# Spark's watermark starts at the epoch, would drop any earlier row as late, and cannot represent every 64-bit time.
# Times used for the watermark are therefore clamped to this distance from the epoch and shifted by the same amount.
_WATERMARK_RANGE_MS = 100_000 * 365 * DAY


def aggregate_tumbling_windows(
    df: DataFrame,
    time_ms: Column,
    size_ms: int,
    totals: Totals,
    keys: Sequence[str] = (),
    delay_ms: int | None = None,
) -> DataFrame:
    """Return one row per key and non-empty window, with the keys, ``window_start_ms`` and the totals.

    For streaming input, ``delay_ms`` is the watermark delay: a window is emitted and its state evicted once a row of
    any key has an event time that far past its end. Spark advances the watermark between batches, so a late row may
    still be counted. For batch input, all rows are counted regardless of order.
    """
    require_positive(size_ms=size_ms)
    df = df.withColumn("window_start_ms", window_start(time_ms, size_ms))
    if not df.isStreaming or delay_ms is None:
        return df.groupBy(*keys, "window_start_ms").agg(*aggregate_columns(totals))

    require_non_negative(delay_ms=delay_ms)
    bound_ms = _WATERMARK_RANGE_MS - _WATERMARK_RANGE_MS % size_ms
    shifted_time = F.timestamp_millis(
        F.least(F.greatest(time_ms, F.lit(-bound_ms)), F.lit(bound_ms)) + bound_ms
    )
    return (
        df.withColumn("_shown_time", shifted_time)
        .withWatermark("_shown_time", f"{delay_ms} milliseconds")
        .groupBy(
            *keys, "window_start_ms", F.window("_shown_time", f"{size_ms} milliseconds")
        )
        .agg(*aggregate_columns(totals))
        .drop("window")
    )


def decode_window_state(state_df: DataFrame, totals: Totals) -> DataFrame:
    """Decode the open windows of a streaming `aggregate_tumbling_windows` from Spark's ``statestore`` source."""
    # Spark names state fields after their aggregate functions, so two sums share a name. Cast to rename by position.
    state_fields = zip(totals, state_df.schema["value"].dataType, strict=True)
    values = F.col("value").cast(
        StructType([StructField(name, field.dataType) for name, field in state_fields])
    )
    return (
        state_df.withColumn("value", values).select("key.*", "value.*").drop("window")
    )
