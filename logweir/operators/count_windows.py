"""Tumbling count windows of ``size`` consecutive rows per key. Incomplete windows are not emitted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.times import floor_div
from logweir.operators.arguments import require_positive
from logweir.operators.ordering import (
    SlicedOrder,
    position,
    with_running_totals,
    ensure_sliced,
    slice_by_expression,
)
from logweir.operators.totals import (
    Totals,
    aggregate_columns,
    contribution_columns,
    max_of,
    to_merge_totals,
    sum_of,
)
from logweir.storage import materialize

_ARRIVAL_COUNT = "_arrivals"
_IS_NEW = "_is_new"

# Second-stage sort key: the position of the row that completed the first-stage window.
COMPLETED_AT = "_completed_at"


def count_window(
    df: DataFrame,
    size: int,
    order: SlicedOrder | Sequence[str],
    totals: Totals,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per complete window with the keys, ``window_index`` (0-based per key) and the totals."""
    return get_completed_windows(
        aggregate_count_windows(df, size, order, totals, keys), size
    )


def two_stage_count_window(
    df: DataFrame,
    per_key_size: int,
    global_size: int,
    order: Sequence[str],
    totals: Totals,
    keys: Sequence[str],
) -> DataFrame:
    """Aggregate windows of ``per_key_size`` rows per key, then windows of ``global_size`` results across all keys."""
    keyed_windows = materialize(
        count_window(df, per_key_size, order, with_completed_at(totals, order), keys)
    )
    return count_window(
        keyed_windows, global_size, [COMPLETED_AT], to_merge_totals(totals)
    )


def with_completed_at(totals: Totals, order: Sequence[str]) -> Totals:
    """Return ``totals`` extended with `COMPLETED_AT`, the sort key for a second stage."""
    return {**totals, COMPLETED_AT: max_of(position(order))}


def aggregate_count_windows(
    df: DataFrame,
    size: int,
    order: SlicedOrder | Sequence[str],
    totals: Totals,
    keys: Sequence[str] = (),
    prev_state: DataFrame | None = None,
) -> DataFrame:
    """Aggregate complete and partial windows, resuming from ``prev_state`` (see `get_latest_windows`) if given."""
    require_positive(size=size)
    order = ensure_sliced(df, order, keys)
    contributions = order.with_slice(df, "_order_slice").select(
        *keys,
        "_order_slice",
        position(order.columns).alias("_position"),
        F.lit(1).cast("bigint").alias(_ARRIVAL_COUNT),
        F.lit(True).alias(_IS_NEW),
        *contribution_columns(totals),
    )
    if prev_state is not None:
        # A state row represents all earlier rows for its key. Its slice is null, so it sorts first.
        contributions = contributions.unionByName(
            prev_state.withColumn(_IS_NEW, F.lit(False)), allowMissingColumns=True
        )
    by_position = slice_by_expression(F.col("_order_slice"), ["_position"])
    return (
        with_running_totals(
            contributions, by_position, {_ARRIVAL_COUNT: sum_of(_ARRIVAL_COUNT)}, keys
        )
        .groupBy(
            *keys, floor_div(F.col(_ARRIVAL_COUNT) - 1, size).alias("window_index")
        )
        .agg(
            *aggregate_columns(
                {
                    **to_merge_totals(totals),
                    _ARRIVAL_COUNT: max_of(_ARRIVAL_COUNT),
                    _IS_NEW: max_of(_IS_NEW),
                }
            )
        )
    )


def get_completed_windows(windows: DataFrame, size: int) -> DataFrame:
    """Filter the output of `aggregate_count_windows` to the windows completed by new rows."""
    return windows.where(F.col(_IS_NEW) & (F.col(_ARRIVAL_COUNT) % size == 0)).drop(
        _ARRIVAL_COUNT, _IS_NEW
    )


def get_latest_windows(windows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each key's latest window from `aggregate_count_windows`, the only state the next batch needs."""
    state_cols = [
        name for name in windows.columns if name not in (*keys, "window_index", _IS_NEW)
    ]
    latest = windows.groupBy(*keys).agg(
        F.max_by(F.struct(*state_cols), _ARRIVAL_COUNT).alias("latest")
    )
    return latest.where(F.col("latest").isNotNull()).select(*keys, "latest.*")
