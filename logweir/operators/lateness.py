"""Identify the stored rows that a streaming job would have treated as late data.

A window closes on the arrival of the first row whose event time is at least a given delay past the window's end.
That arrival can be derived from one summary row per window, so these operators neither sort nor shuffle the input rows.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.times import MIN_TIME_MS, floor_div, window_start
from logweir.operators.arguments import require_non_negative, require_positive
from logweir.operators.lookup import join_summary
from logweir.operators.ordering import (
    slice_by_fixed_width,
    find_first_positions,
    position,
    with_running_totals,
)
from logweir.operators.totals import (
    Totals,
    aggregate_columns,
    contribution_columns,
    count_rows,
    max_of,
    min_of,
    to_merge_totals,
    sum_of,
)
from logweir.storage import materialize

ON_TIME = "on_time"
LATE = "late"
DROPPED = "dropped"


def compute_window_closings(
    df: DataFrame,
    time_ms: Column,
    order: Sequence[str],
    size_ms: int,
    delays: Mapping[str, int],
    keys: Sequence[str] = (),
    totals: Totals | None = None,
) -> DataFrame:
    """Return one row per non-empty window: ``window_no``, ``row_count``, any ``totals`` and a column per named delay.

    Each delay column holds the `position` of the row that closes the window, or null if it stays open. Window ``n``
    starts at ``n * size_ms``. With ``keys``, the event-time clock is tracked separately per key.
    """
    require_positive(size_ms=size_ms)
    require_non_negative(**delays)
    totals = {"row_count": count_rows(), **(totals or {})}

    # A row at least `offset` ms into window n closes every window up to n - `lag`.
    closing_rules = [
        (name, delay % size_ms, delay // size_ms + 1) for name, delay in delays.items()
    ]
    closing_rules += [
        (name, 0, lag + 1) for name, offset, lag in closing_rules if offset
    ]
    first_arrivals = {
        f"_first_from_{offset}": F.pmod(time_ms, size_ms) >= offset
        for _, offset, _ in closing_rules
    }
    windowed_df = df.where(time_ms.isNotNull()).withColumn(
        "window_no", floor_div(time_ms, size_ms)
    )
    windows = find_first_positions(
        windowed_df, [*keys, "window_no"], order, first_arrivals, totals
    )

    # Each window emits a marker for itself and, per rule, one with its first arrival at the latest window it closes.
    # In descending window order, the running minimum of those arrivals is each window's closing position.
    # Totals are embedded in the markers so both `with_running_totals` passes read the same columns and share one scan.
    def make_marker(lag: int, closed_by: Mapping[str, Column]) -> Column:
        sort_cols = (lag - F.col("window_no")).alias("_age"), F.lit(
            not closed_by
        ).alias("_is_window")
        return F.struct(
            *sort_cols,
            *totals,
            *(closed_by.get(name, F.lit(None)).alias(name) for name in delays),
        )

    markers = [
        make_marker(lag, {name: F.col(f"_first_from_{offset}")})
        for name, offset, lag in closing_rules
    ]
    markers_df = windows.select(
        *keys, "window_no", F.inline(F.array(make_marker(0, {}), *markers))
    )
    min_positions = {name: min_of(name) for name in delays}
    closings = with_running_totals(
        markers_df, slice_by_fixed_width("_age", "_is_window"), min_positions, keys
    )
    return closings.where("_is_window").select(*keys, "window_no", *totals, *delays)


def with_window_closings(
    df: DataFrame,
    time_ms: Column,
    order: Sequence[str],
    size_ms: int,
    delays: Mapping[str, int],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``window_no`` and the delay columns of `compute_window_closings`, dropping rows with a null event time."""
    closings = compute_window_closings(
        df, time_ms, order, size_ms, delays, keys
    ).withColumnRenamed("row_count", "_rows")
    windowed_df = df.where(time_ms.isNotNull()).withColumn(
        "window_no", floor_div(time_ms, size_ms)
    )
    return join_summary(
        windowed_df, closings, [*keys, "window_no"], order, "_rows"
    ).drop("_rows")


def arrived_after(order: Sequence[str], closing_col: str) -> Column:
    """Return whether a row arrived after the position in ``closing_col``. False if the window stays open."""
    return F.coalesce(position(order) > F.col(closing_col), F.lit(False))


def is_window_closed(
    clock: int, time_ms: Column, size_ms: int, delay_ms: int = 0
) -> Column:
    """Return whether ``clock`` is at least ``delay_ms`` past the end of the window containing ``time_ms``."""
    first_open_ms = (clock - delay_ms) // size_ms * size_ms
    return time_ms < first_open_ms if first_open_ms >= MIN_TIME_MS else F.lit(False)


def mark_late(
    df: DataFrame,
    time_ms: Column,
    order: Sequence[str],
    size_ms: int,
    delay_ms: int = 0,
    allowed_ms: int = 0,
    clock_before: int = MIN_TIME_MS,
) -> DataFrame:
    """Add ``arrival``: `ON_TIME` while the window is open, `LATE` for a further ``allowed_ms``, then `DROPPED`.

    Streaming callers pass the maximum event time of previous batches as ``clock_before``.
    """
    require_non_negative(allowed_ms=allowed_ms)

    def is_after_close(delay: int) -> Column:
        return is_window_closed(clock_before, time_ms, size_ms, delay) | arrived_after(
            order, f"_passed_{delay}"
        )

    expiry_ms = delay_ms + allowed_ms
    delays = {f"_passed_{delay}": delay for delay in (delay_ms, expiry_ms)}
    status = (
        F.when(is_after_close(expiry_ms), DROPPED)
        .when(is_after_close(delay_ms), LATE)
        .otherwise(ON_TIME)
    )
    return with_window_closings(df, time_ms, order, size_ms, delays).select(
        *df.columns, status.alias("arrival")
    )


def compute_corrected_firings(
    marked_df: DataFrame,
    order: Sequence[str],
    totals: Totals,
    keys: Sequence[str],
    prev_state: DataFrame | None = None,
) -> DataFrame:
    """Fire each group in the output of `mark_late` once for its on-time rows, then again for every late row.

    ``keys`` must identify the window. Returns the keys, ``fire_index`` (1-based), ``reason`` and cumulative totals.
    Streaming callers pass each group's latest firing as ``prev_state``; it is merged into the group's on-time firing.
    """
    late_position = F.when(F.col("arrival") == LATE, position(order))
    contributions = marked_df.where(F.col("arrival") != DROPPED).select(
        *keys,
        late_position.alias("_late_at"),
        F.lit(1).alias("fire_index"),
        *contribution_columns(totals),
    )
    if prev_state is not None:
        contributions = contributions.unionByName(prev_state, allowMissingColumns=True)
    partials = to_merge_totals(totals)
    firings = contributions.groupBy(*keys, "_late_at").agg(
        *aggregate_columns({"fire_index": max_of("fire_index"), **partials})
    )
    cumulative = with_running_totals(
        materialize(firings),
        ["_late_at"],
        {"fire_index": sum_of("fire_index"), **partials},
        keys,
    )
    reason = F.when(F.col("_late_at").isNull(), ON_TIME).otherwise(LATE)
    return cumulative.select(*keys, "fire_index", reason.alias("reason"), *totals)


def with_partition_closings(
    df: DataFrame,
    time_ms: Column,
    order: Sequence[str],
    size_ms: int,
    delay_ms: int,
    partition_col: str,
) -> DataFrame:
    """Add the positions at which each row's window closes under per-partition watermarks.

    ``by_any`` uses the fastest partition, ``by_own`` the row's own partition and ``by_all`` the slowest partition.
    """
    bucket_ms = math.gcd(size_ms, delay_ms)
    # Rows in the same time bucket close the same windows, so only the first arrival per bucket is needed.
    bucketed_df = df.where(time_ms.isNotNull()).withColumn(
        "_time", window_start(time_ms, bucket_ms)
    )
    first_arrivals = find_first_positions(
        bucketed_df,
        [partition_col, "_time"],
        order,
        {"_first": F.lit(True)},
        {"_rows": count_rows()},
    )
    first_arrivals = materialize(first_arrivals)
    bucket_start = F.col("_time")
    own_closings = compute_window_closings(
        first_arrivals,
        bucket_start,
        ["_first"],
        size_ms,
        {"by_own": delay_ms},
        [partition_col],
        {"_rows": sum_of("_rows")},
    )
    any_closings = compute_window_closings(
        first_arrivals, bucket_start, ["_first"], size_ms, {"by_any": delay_ms}
    )
    global_closings = any_closings.join(
        _compute_all_partition_closings(
            first_arrivals, size_ms, delay_ms, partition_col
        ),
        "window_no",
    )
    closings = own_closings.drop("row_count").join(
        global_closings.drop("row_count"), "window_no"
    )
    windowed_df = df.withColumn("window_no", floor_div(time_ms, size_ms))
    return join_summary(
        windowed_df, closings, [partition_col, "window_no"], order, "_rows"
    ).drop("_rows")


def _compute_all_partition_closings(
    first_arrivals: DataFrame, size_ms: int, delay_ms: int, partition_col: str
) -> DataFrame:
    """Find the position at which the slowest partition closes each window, avoiding a window-partition cross join.

    A partition blocks all windows beyond its watermark until that watermark advances. A window is closed in all
    partitions once the last watermark hold below it is released.
    """
    last_closed_window = floor_div(F.col("_time") - delay_ms, size_ms) - 1
    watermarks = (
        first_arrivals.withColumn(
            "window_no", F.explode(F.array(F.lit(MIN_TIME_MS), last_closed_window))
        )
        .groupBy(partition_col, "window_no")
        .agg(F.min("_first").alias("_first"))
        .withColumn("_age", -F.col("window_no"))
    )
    holds = with_running_totals(
        watermarks,
        slice_by_fixed_width("_age"),
        {"_until": min_of("_first")},
        [partition_col],
        inclusive=False,
    )
    windows = first_arrivals.select(
        floor_div(F.col("_time"), size_ms).alias("window_no")
    ).distinct()
    timeline = holds.select(
        "window_no", F.lit(True).alias("_is_hold"), "_until"
    ).unionByName(
        windows.withColumn("_is_hold", F.lit(False)), allowMissingColumns=True
    )
    totals = {
        "_until": max_of("_until"),
        "_forever": max_of(F.col("_is_hold") & F.col("_until").isNull()),
    }
    return (
        with_running_totals(
            timeline, slice_by_fixed_width("window_no", "_is_hold"), totals
        )
        .where(~F.col("_is_hold"))
        .select(
            "window_no", F.when(~F.col("_forever"), F.col("_until")).alias("by_all")
        )
    )
