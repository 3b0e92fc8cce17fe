"""Helpers for building small inputs and comparing results. All hosts and log lines are synthetic test data."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweir.sources.tables import Table
from logweir.streaming.runner import wait_for

MIDNIGHT = datetime(2025, 3, 3)


def timestamp_at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after `MIDNIGHT`."""
    return MIDNIGHT + timedelta(seconds=seconds)


def make_log_line(seconds: int, level: str = "error", content: str = "x") -> str:
    return f"{timestamp_at(seconds)},{level},{content}"


def make_messages(
    lines: Iterable[str | None], first_offset: int = 0, host: str | None = "web-1"
) -> list[tuple]:
    """Build topic messages that arrive one second apart, in the given order."""
    return [
        (0, offset, timestamp_at(offset), host, line)
        for offset, line in enumerate(lines, first_offset)
    ]


def make_arrow_table(records: Sequence[tuple], schema: pa.Schema | str) -> pa.Table:
    if isinstance(schema, str):
        schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record, strict=True)) for record in records], schema
    )


def make_df(
    spark: SparkSession, records: Sequence[tuple], schema: Table | str
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(records, schema if isinstance(schema, str) else schema.schema)
    )


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 8)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, with timestamps in UTC."""
    return [
        _normalize_value(record) for record in zip(*df.toArrow().to_pydict().values())
    ]


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` contains exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(collect_tuples(df))
    expected_counts = Counter(map(_normalize_value, expected))
    if actual_counts != expected_counts:
        raise AssertionError(
            f"surplus {list(actual_counts - expected_counts)[:5]}, missing {list(expected_counts - actual_counts)[:5]}"
        )


def split_into_batches(records: Sequence, *split_indices: int) -> list[Sequence]:
    """Split the records into consecutive batches starting at 0 and at each of ``split_indices``."""
    return [
        records[start:stop]
        for start, stop in zip((0, *split_indices), (*split_indices, len(records)))
    ]


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config. On exit it is reset to its default, not to its previous value."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


class FileStreamHarness:
    """Source, output and checkpoint directories for testing a file-based streaming job."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.source, self.output, self.checkpoint = (
            str(folder / name) for name in ("source", "output", "checkpoint")
        )
        Path(self.source).mkdir()

    def add(self, table: Table, records: Sequence[tuple]) -> None:
        """Write one source file. Its rows are reversed, since the order within a batch must not matter."""
        file_index = len(list(Path(self.source).iterdir()))
        pq.write_table(
            make_arrow_table(records[::-1], table.schema),
            f"{self.source}/{file_index}.parquet",
        )

    def run(
        self, table: Table, batches: Iterable[Sequence[tuple]], start_query: Callable
    ) -> None:
        """Write each batch and run the job from its checkpoint until all available input is processed."""
        for batch in batches:
            self.add(table, batch)
            wait_for(start_query(table.stream(self.spark, self.source)))
