"""Iterate over the groups of a sorted partition in a Python worker, with many groups per Arrow batch.

``applyInPandas`` builds a DataFrame per group and loads the whole group into memory. Most windows are tiny and a few
are huge, so it would incur both high per-group overhead and high memory use.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

OUTPUT_BATCH_ROWS = 10_000

ColumnArrays = dict[str, np.ndarray]
GroupFunction = Callable[[tuple, Iterator[ColumnArrays]], Iterable[tuple]]


def to_struct_type(schema: StructType | str) -> StructType:
    """Return ``schema`` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: GroupFunction,
    schema: StructType | str,
) -> DataFrame:
    """Sort each partition and call ``func(key, chunks)`` once per key in it, without a shuffle.

    ``chunks`` yields the group's non-key columns in order, as NumPy arrays of bounded length. A column that contains
    nulls within a chunk is a masked array. Each returned tuple becomes a row: the keys, then the ``schema`` fields.
    """
    output_schema = StructType(
        [*(df.schema[key] for key in keys), *to_struct_type(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = itertools.chain.from_iterable(
            _split_batch_by_key(batch, keys) for batch in batches if batch.num_rows
        )
        records = (
            (*key, *record)
            for key, group in itertools.groupby(chunks, itemgetter(0))
            for record in func(key, map(itemgetter(1), group))
        )
        return to_record_batches(records, arrow_schema)

    return df.sortWithinPartitions(*keys, *order).mapInArrow(
        process_partition, output_schema
    )


def to_record_batches(
    records: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert tuples to Arrow batches of at most `OUTPUT_BATCH_ROWS` rows."""
    while chunk := list(itertools.islice(records, OUTPUT_BATCH_ROWS)):
        columns = zip(zip(*chunk, strict=True), schema.types, strict=True)
        yield pa.record_batch(
            [pa.array(values, dtype) for values, dtype in columns], schema=schema
        )


def _split_batch_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, ColumnArrays]]:
    is_start = np.arange(batch.num_rows) == 0
    for key in keys:
        codes = pc.dictionary_encode(
            batch[key], null_encoding="encode"
        ).indices.to_numpy()
        is_start[1:] |= codes[1:] != codes[:-1]
    starts = np.flatnonzero(is_start).tolist()
    key_values = zip(*(batch[key].take(starts).to_pylist() for key in keys))
    slicers = {
        name: _make_slicer(batch[name])
        for name in batch.schema.names
        if name not in keys
    }
    for key, start, stop in zip(key_values, starts, [*starts[1:], batch.num_rows]):
        yield key, {
            name: slicer(slice(start, stop)) for name, slicer in slicers.items()
        }


def _make_slicer(column: pa.Array) -> Callable[[slice], np.ndarray]:
    """Return a function that slices an Arrow column into cheap NumPy views, preserving nullable integer types."""
    non_null_values = column.drop_null().to_numpy(zero_copy_only=False)
    if not column.null_count:
        return non_null_values.__getitem__
    null_mask = column.is_null().to_numpy(zero_copy_only=False)
    values = np.zeros(len(column), non_null_values.dtype)
    values[~null_mask] = non_null_values
    return lambda span: (
        np.ma.array(values[span], mask=null_mask[span])
        if null_mask[span].any()
        else values[span]
    )
