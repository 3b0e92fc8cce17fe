"""Run user-defined functions: flat maps, mergeable aggregates and full-window functions."""

import functools
import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweir.functions.times import window_start
from logweir.operators.arguments import require_positive
from logweir.operators.arrow_groups import (
    ColumnArrays,
    to_struct_type,
    map_sorted_groups,
    to_record_batches,
)
from logweir.storage import materialize

# Larger groups are processed in chunks by multiple tasks. This value does not affect results.
ROWS_PER_CHUNK = 100_000


def flat_map(
    rows: DataFrame, func: Callable[[DataFrame], Column], schema: StructType | str
) -> DataFrame:
    """Map each row to zero or more records, without leaving the JVM.

    ``func`` returns an array of structs, which are cast to ``schema`` by position. A null array yields no records.
    """
    exploded_df = rows.select(F.explode(func(rows)).alias("record"))
    return exploded_df.select(
        F.col("record").cast(to_struct_type(schema)).alias("record")
    ).select("record.*")


def flat_map_python(
    rows: DataFrame, func: Callable[..., Iterable[tuple]], schema: StructType | str
) -> DataFrame:
    """Like `flat_map`, for logic column expressions cannot express. ``func`` takes a row's values and yields tuples."""
    arrow_schema = to_arrow_schema(to_struct_type(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            values for batch in batches for values in zip(*batch.to_pydict().values())
        )
        return to_record_batches(
            (record for values in input_rows for record in func(*values)), arrow_schema
        )

    return rows.mapInArrow(process_batches, schema)


@dataclass(frozen=True)
class Aggregator:
    """An aggregate defined by four functions over an accumulator, which may be any small, picklable value.

    ``add(accumulator, values)`` takes a numpy array of non-null values. ``result`` returns one value per column of
    ``schema``. The order in which values and accumulators are combined must not matter, and a returned result must
    not be mutated by later updates.
    """

    create: Callable[[], Any]
    add: Callable[[Any, np.ndarray], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], tuple]
    schema: str

    @property
    def columns(self) -> list[str]:
        return to_struct_type(self.schema).names


def aggregate_windows(
    rows: DataFrame,
    time_ms: Column,
    size_ms: int,
    value: Column,
    aggregator: Aggregator,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the keys, ``window_start_ms``, ``row_count`` and the aggregator's result per key and tumbling window.

    Each task pre-aggregates its own rows, so only accumulators are shuffled and a window may be of any size.
    """
    require_positive(size_ms=size_ms)

    def aggregate_partial(_: tuple, batches: Iterator[ColumnArrays]) -> Iterator[tuple]:
        row_count, acc = 0, aggregator.create()
        for batch in batches:
            row_count += len(batch["_value"])
            acc = aggregator.add(acc, _drop_nulls(batch["_value"]))
        yield row_count, pickle.dumps(acc)

    def merge_partials(_: tuple, batches: Iterator[ColumnArrays]) -> Iterator[tuple]:
        row_count, acc = 0, aggregator.create()
        for batch in batches:
            row_count += sum(batch["row_count"].tolist())
            acc = functools.reduce(
                aggregator.merge, map(pickle.loads, batch["_partial"]), acc
            )
        yield row_count, *aggregator.result(acc)

    group = [*keys, "window_start_ms"]
    values_df = rows.select(
        *keys,
        window_start(time_ms, size_ms).alias("window_start_ms"),
        value.alias("_value"),
    )
    partials_df = map_sorted_groups(
        values_df, group, [], aggregate_partial, "row_count bigint, _partial binary"
    )
    return map_sorted_groups(
        partials_df.repartition(*group),
        group,
        [],
        merge_partials,
        f"row_count bigint, {aggregator.schema}",
    )


def running_aggregate(
    rows: DataFrame, group: Sequence[str], number: str, aggregator: Aggregator
) -> DataFrame:
    """Return the rows flagged ``_wanted``, each with the running aggregate of ``_value`` within its group.

    ``number`` is a gapless row number per group. A group's first row may carry the ``_state`` of earlier rows, and a
    row flagged ``_stays_open`` receives the updated state. Large groups are split into chunks, each seeded with the
    merged accumulators of the preceding chunks, so no single task has to scan an entire group.
    """
    chunk_keys = [*group, "_chunk"]
    rows = materialize(
        rows.withColumn("_chunk", F.expr(f"{number} DIV {ROWS_PER_CHUNK}"))
    )
    passthrough_cols = [
        name
        for name in rows.columns
        if name not in (*chunk_keys, "_value", "_state", "_wanted")
    ]

    def restore_state(acc: Any, batch: ColumnArrays) -> Any:
        return functools.reduce(
            aggregator.merge, map(pickle.loads, _drop_nulls(batch["_state"])), acc
        )

    def aggregate_chunk(_: tuple, batches: Iterator[ColumnArrays]) -> Iterator[tuple]:
        acc = aggregator.create()
        for batch in batches:
            acc = aggregator.add(
                restore_state(acc, batch), _drop_nulls(batch["_value"])
            )
        yield (pickle.dumps(acc),)

    def build_chunk_seeds(_: tuple, batches: Iterator[ColumnArrays]) -> Iterator[tuple]:
        acc = aggregator.create()
        partials = (
            pair
            for batch in batches
            for pair in zip(batch["_chunk"].tolist(), batch["_state"])
        )
        for chunk_id, states in itertools.groupby(partials, itemgetter(0)):
            acc = functools.reduce(
                aggregator.merge, (pickle.loads(state) for _, state in states), acc
            )
            yield chunk_id + 1, pickle.dumps(acc), False

    def emit_running_results(
        _: tuple, batches: Iterator[ColumnArrays]
    ) -> Iterator[tuple]:
        acc = aggregator.create()
        for batch in batches:
            acc, offset = restore_state(acc, batch), 0
            output_indices = np.flatnonzero(batch["_wanted"])
            for idx, *passthrough_values in zip(
                output_indices.tolist(),
                *(batch[name][output_indices].tolist() for name in passthrough_cols),
            ):
                acc = aggregator.add(
                    acc, _drop_nulls(batch["_value"][offset : idx + 1])
                )
                offset = idx + 1
                state = pickle.dumps(acc) if batch["_stays_open"][idx] else None
                yield *passthrough_values, *aggregator.result(acc), state
            acc = aggregator.add(acc, _drop_nulls(batch["_value"][offset:]))

    chunk_ends_df = rows.where((F.col(number) + 1) % ROWS_PER_CHUNK == 0).select(
        F.struct(*chunk_keys).alias("_full")
    )
    full_chunks_df = rows.select(*chunk_keys, "_value", "_state").join(
        chunk_ends_df, F.struct(*chunk_keys) == F.col("_full"), "left_semi"
    )
    partials_df = map_sorted_groups(
        full_chunks_df, chunk_keys, [], aggregate_chunk, "_state binary"
    ).repartition(*group)
    seeds_df = map_sorted_groups(
        partials_df,
        group,
        ["_chunk"],
        build_chunk_seeds,
        "_chunk bigint, _state binary, _wanted boolean",
    )
    # An explicit partition count stops Spark from coalescing partitions that are small in bytes but costly in Python.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seeded_df = rows.unionByName(seeds_df, allowMissingColumns=True).repartition(
        num_partitions, *chunk_keys
    )
    schema = StructType(
        [
            *rows.select(*passthrough_cols).schema,
            *to_struct_type(f"{aggregator.schema}, _state binary"),
        ]
    )
    return map_sorted_groups(
        seeded_df, chunk_keys, [number], emit_running_results, schema
    ).drop("_chunk")


def _drop_nulls(values: np.ndarray) -> np.ndarray:
    return values.compressed() if np.ma.isMaskedArray(values) else values


class TimeWindow(NamedTuple):
    """Column names for a row's window bounds."""

    start_ms: str = "window_start_ms"
    end_ms: str = "window_end_ms"


WindowFunction = Callable[[Sequence[str], TimeWindow, DataFrame], DataFrame]


def process_windows(
    rows: DataFrame,
    time_ms: Column,
    size_ms: int,
    func: WindowFunction,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add tumbling window bounds to each row and return ``func(keys, window, rows)``.

    The function receives the key and window column names, and the rows of all windows as one DataFrame.
    Spark distributes the work across the cluster, so the same code handles windows of any size.
    Use `ordering.with_running_totals` to process a window in order without sending it to a single task.
    """
    require_positive(size_ms=size_ms)
    window = TimeWindow()
    start = window_start(time_ms, size_ms)
    bounds = {window.start_ms: start, window.end_ms: F.try_add(start, F.lit(size_ms))}
    return func(list(keys), window, rows.withColumns(bounds))
