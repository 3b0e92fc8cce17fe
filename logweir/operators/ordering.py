"""Running totals in arrival order, without sorting an entire stream or key in a single task.

A plain window function sends each key, or the whole table if there is no key, to a single task. This module splits
the sort order into contiguous ranges (slices). Each slice is aggregated and receives the totals of the preceding
slices as one seed row, and the window function then runs per slice.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from logweir.functions.columns import with_column_evaluated_once
from logweir.operators.totals import (
    Totals,
    aggregate_columns,
    max_of,
    min_of,
    to_merge_totals,
)

ROWS_PER_SLICE = 2_000_000
# Slices are hashed to shuffle partitions, so each partition needs several to avoid skew.
SLICES_PER_PARTITION = 8

# Together these cap the sample at about a million sort keys, regardless of input size.
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 16
MIN_SAMPLES = 1024

# Each `slice_by_fixed_width` slice spans 2**12 values.
BLOCK_BITS = 12

_SLICE = "_slice"
_IS_ROW = "_is_row"
_BOUNDARY_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class SlicedOrder:
    """Sort columns and their slicing. ``with_slice(rows, name)`` adds a slice number, non-decreasing in that order."""

    columns: Sequence[str]
    with_slice: Callable[[DataFrame, str], DataFrame]


def position(columns: Sequence[str]) -> Column:
    """Combine the sort columns into a single comparable sort key."""
    if isinstance(columns, str) or not columns:
        raise ValueError("an order is a non-empty list of column names")
    return F.col(columns[0]) if len(columns) == 1 else F.struct(*columns)


def timestamps_to_micros(rows: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return the columns with timestamps as epoch microseconds, which Python can represent without a time zone."""
    dtypes = dict(rows.dtypes)
    return [
        F.unix_micros(name) if dtypes[name] == "timestamp" else F.col(name)
        for name in columns
    ]


def find_first_positions(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    conditions: Mapping[str, Column],
    totals: Totals,
) -> DataFrame:
    """Return each group's ``totals`` and, for each named condition, the `position` of the first matching row.

    Spark uses a sort aggregate for the minimum of a struct. To avoid that, a sort key that starts with a timestamp
    and ends with a bigint is split: the low bits of both are packed into one number, whose minimum a hash aggregate
    can compute, and the rest is added to the grouping key. Only the few partial results are reassembled and sorted.
    """
    dtypes = dict(rows.dtypes)
    if (dtypes[order[0]], dtypes[order[-1]]) != ("timestamp", "bigint"):
        min_positions = [
            F.min(F.when(cond, position(order))).alias(name)
            for name, cond in conditions.items()
        ]
        return rows.groupBy(*group_cols).agg(*aggregate_columns(totals), *min_positions)

    time_col, *middle_cols, seq_col = order
    low_bits = F.expr(
        f"shiftleft(unix_micros({time_col}) & 2147483647L, 32) | ({seq_col} & 4294967295L)"
    )
    high_bits = F.expr(f"unix_micros({time_col}) >> 31 AS _high_time"), F.expr(
        f"{seq_col} >> 32 AS _high_number"
    )
    partials_df = rows.groupBy(
        *dict.fromkeys([*group_cols, *middle_cols]), *high_bits
    ).agg(
        *aggregate_columns(totals),
        *(
            F.min(F.when(cond, low_bits)).alias(name)
            for name, cond in conditions.items()
        ),
    )

    def unpack_position(packed_col: str) -> Column:
        time_expr = F.expr(
            f"timestamp_micros(shiftleft(_high_time, 31) | shiftright({packed_col}, 32)) AS {time_col}"
        )
        seq_expr = F.expr(
            f"shiftleft(_high_number, 32) | ({packed_col} & 4294967295L) AS {seq_col}"
        )
        return F.when(
            F.col(packed_col).isNotNull(), F.struct(time_expr, *middle_cols, seq_expr)
        )

    return partials_df.groupBy(*group_cols).agg(
        *aggregate_columns(
            to_merge_totals(totals)
            | {name: min_of(unpack_position(name)) for name in conditions}
        )
    )


def slice_by_sampling(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    slices: int | None = None,
    row_count: int | None = None,
) -> SlicedOrder:
    """Split a sort order into roughly equal slices using a bounded sample, regardless of the value distribution.

    With ``keys``, the boundaries follow ``(keys, columns)``: a small key stays in one slice and a hot key spans many.
    The boundaries are embedded in the plan as literals, so recomputed tasks agree on them. They only affect load
    balance, not results, and work for any DataFrame with the same columns. Pass ``row_count`` to skip the count.
    """
    sort_key = F.struct(*keys, *columns)
    if row_count is None:
        row_count = rows.count()
    if slices is None:
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        slices = max(
            num_partitions * SLICES_PER_PARTITION, math.ceil(row_count / ROWS_PER_SLICE)
        )
    slices = min(slices, MAX_SLICES)
    fraction = min(
        1.0, max(slices * SAMPLES_PER_SLICE, MIN_SAMPLES) / max(row_count, 1)
    )

    sample_df = rows.sample(fraction=fraction, seed=0).select(sort_key.alias("place"))
    is_boundary = f"i > 0 AND i * {slices}L DIV size(sample) > (i - 1) * {slices}L DIV size(sample)"
    boundaries_json = (
        with_column_evaluated_once(
            sample_df.agg(F.collect_list("place").alias("sample")),
            "sample",
            F.sort_array("sample"),
        )
        .select(
            F.to_json(
                F.expr(f"filter(sample, (place, i) -> {is_boundary})"),
                _BOUNDARY_FORMAT_OPTIONS,
            )
        )
        .first()[0]
    )
    return SlicedOrder(
        columns,
        partial(
            search_cuts,
            sort_key,
            ArrayType(sample_df.schema[0].dataType),
            json.loads(boundaries_json),
        ),
    )


def search_cuts(
    place: Column, cuts_type: ArrayType, cuts: list, rows: DataFrame, name: str
) -> DataFrame:
    """Count the slice boundaries (``cuts``) at or before each row's sort key (``place``) using binary search.

    The search is unrolled into one projection per step, each with only the boundaries it can probe. Unlike a loop in
    a higher-order function, this stays in generated code.
    """
    steps = [1 << bit for bit in reversed(range(len(cuts).bit_length()))]
    probes = {
        f"_cuts_{step}": F.from_json(
            F.lit(json.dumps(cuts[step - 1 :: 2 * step])),
            cuts_type,
            _BOUNDARY_FORMAT_OPTIONS,
        )
        for step in steps
    }
    rows = rows.withColumns({name: F.lit(0), "_place": place, **probes})
    for probe in probes:
        rows = rows.withColumn(
            name, F.expr(f"2 * {name} + if(get({probe}, {name}) <= _place, 1, 0)")
        )
    return rows.drop("_place", *probes)


def slice_by_expression(slice_number: Column, columns: Sequence[str]) -> SlicedOrder:
    """Slice a sort order using a column expression as the slice number."""
    return SlicedOrder(columns, lambda rows, name: rows.withColumn(name, slice_number))


def slice_by_fixed_width(order_col: str, *tie_breakers: str) -> SlicedOrder:
    """Build fixed-width slices without sampling, for a column with few duplicates, such as window numbers."""
    return slice_by_expression(
        F.shiftright(order_col, BLOCK_BITS), [order_col, *tie_breakers]
    )


def ensure_sliced(
    rows: DataFrame, order: SlicedOrder | Sequence[str], keys: Sequence[str] = ()
) -> SlicedOrder:
    """Return ``order`` if it is already sliced; otherwise slice it with `slice_by_sampling` over ``rows``."""
    return (
        order
        if isinstance(order, SlicedOrder)
        else slice_by_sampling(rows, order, keys)
    )


def with_running_totals(
    rows: DataFrame,
    order: SlicedOrder | Sequence[str],
    totals: Totals,
    keys: Sequence[str] = (),
    *,
    inclusive: bool = True,
    upcoming: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a running aggregate column per total, computed per key. The current row counts only if ``inclusive``.

    ``upcoming`` adds lead columns: each holds an expression's value at the key's next row, or null on its last row.
    Null keys form their own group.
    """
    order = ensure_sliced(rows, order, keys)
    upcoming = upcoming or {}
    merge_totals = to_merge_totals(totals)
    values = {name: total.value for name, total in totals.items()}
    rows = order.with_slice(rows, _SLICE).withColumns(
        {_IS_ROW: F.lit(True), **values, **upcoming}
    )

    # Pre-aggregate to one row per key and slice, so a task that handles a whole key only sees these summaries.
    key_window = Window.partitionBy(*keys).orderBy(_SLICE)
    preceding_slices = key_window.rowsBetween(Window.unboundedPreceding, -1)
    seeds_df = (
        rows.groupBy(*keys, _SLICE)
        .agg(
            *aggregate_columns(merge_totals),
            *(F.min_by(name, position(order.columns)).alias(name) for name in upcoming),
        )
        .withColumns(
            {
                **{
                    name: total.merge(total.value).over(preceding_slices)
                    for name, total in merge_totals.items()
                },
                **{name: F.lead(name).over(key_window) for name in upcoming},
                "_has_neighbour": F.count("*").over(key_window.rowsBetween(-1, 1)) > 1,
            }
        )
        .where("_has_neighbour")
        .select(*keys, _SLICE, F.lit(False).alias(_IS_ROW), *totals, *upcoming)
    )

    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(_IS_ROW, *order.columns)
    running_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    result_cols = {
        name: total.merge(total.value).over(running_frame)
        for name, total in merge_totals.items()
    }
    for name in upcoming:
        seed_value = F.max(F.when(~F.col(_IS_ROW), F.col(name))).over(running_frame)
        result_cols[name] = F.when(
            F.lead(_IS_ROW).over(slice_window), F.lead(name).over(slice_window)
        ).otherwise(seed_value)
    seeded_df = rows.unionByName(seeds_df, allowMissingColumns=True)
    return (
        seeded_df.withColumns(result_cols).where(F.col(_IS_ROW)).drop(_SLICE, _IS_ROW)
    )


def with_event_time_clock(
    rows: DataFrame,
    time_ms: Column,
    order: SlicedOrder | Sequence[str],
    name: str = "clock_ms",
) -> DataFrame:
    """Add the event-time clock: the maximum event time among earlier arrivals, or null for the first row."""
    return with_running_totals(rows, order, {name: max_of(time_ms)}, inclusive=False)
