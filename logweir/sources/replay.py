"""Replay a stored table as a stream in arrival order, so backfills use the same code as live jobs."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from logweir.operators.arguments import require_positive
from logweir.operators.ordering import timestamps_to_micros, search_cuts
from logweir.storage import Location, create_run_folder

# The copy is temporary, so dictionary encoding is not worthwhile. Small row groups let a partition use every core.
_COPY_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 * 1024 * 1024),
}


class Replay:
    """Deliver a table to a streaming source folder, one partition at a time.

    The table is range-partitioned on the first column of ``order``, an integer or a timestamp. ``parts`` is either a
    list of split points, each starting a new partition (microseconds for a timestamp), or a number of equal-width
    ranges. Boundaries do not depend on row count or file layout. Empty ranges are skipped.

    The table is staged once, in parallel and without a shuffle. A partition is delivered by renaming its folder; on
    storage without atomic renames, deliver while the job is stopped. Exiting the ``with`` block deletes the copy.
    """

    def __init__(
        self, rows: DataFrame, order: Sequence[str], parts: int | Sequence[int] = 2
    ):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = create_run_folder(self._spark, "replay")
        self._waiting = f"{self._folder.path}/waiting"
        self.inbox = f"{self._folder.path}/inbox"
        Location(self._spark, self.inbox).make_folder()

        (arrival_col,) = timestamps_to_micros(rows, order[:1])
        split_points = (
            _compute_split_points(rows, arrival_col, parts)
            if isinstance(parts, int)
            else sorted(parts)
        )
        writer = search_cuts(
            arrival_col, ArrayType(LongType()), split_points, rows, "delivery"
        ).write.options(**_COPY_OPTIONS)
        writer.partitionBy("delivery").parquet(self._waiting)
        partition_dirs = [
            name
            for name in Location(self._spark, self._waiting).names()
            if name.startswith("delivery=")
        ]
        if not partition_dirs:
            rows.write.parquet(f"{self._waiting}/delivery=0")
        self._parts = sorted(
            partition_dirs or ["delivery=0"],
            key=lambda name: int(name.partition("=")[2]),
        )

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def stream(self) -> DataFrame:
        """Read the source folder as a stream with the table's schema."""
        return (
            self._spark.readStream.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(self.inbox)
        )

    def deliver(self) -> bool:
        """Move the next partition into the source folder. Return False if none remain."""
        if not self._parts:
            return False
        name = self._parts.pop(0)
        Location(self._spark, f"{self._waiting}/{name}").move_to(
            f"{self.inbox}/{name.replace('=', '-')}"
        )
        return True

    def __iter__(self) -> Iterator[DataFrame]:
        """Deliver the partitions in order, yielding the `stream` after each one."""
        while self.deliver():
            yield self.stream()


def _compute_split_points(df: DataFrame, arrival_col: Column, parts: int) -> list[int]:
    require_positive(parts=parts)
    min_value, max_value = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    return (
        []
        if min_value is None
        else [
            min_value + (max_value - min_value + 1) * i // parts
            for i in range(1, parts)
        ]
    )
