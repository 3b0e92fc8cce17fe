"""Upserts into plain Parquet, for clusters that have no transactional table format."""

import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators.ranking import get_top_row_per_key
from logweir.operators.totals import Totals, aggregate_columns
from logweir.sinks.files import empty_table
from logweir.storage import Location, Snapshots, cache_in_scope, scratch_scope

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class KeyedTable:
    """A copy-on-write table with one row per key, supporting a single writer and concurrent readers.

    Rows are assigned to up to ``parts`` partitions by ``part_by``, an integer expression of the key. A merge writes
    new copies of the affected partitions, then commits a small manifest listing each partition's directory and the
    merges applied so far. Merges are therefore atomic and idempotent.

    Files superseded by this writer are retained for ``retain_seconds`` so that in-flight reads can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        part_by: Column,
        parts: int = 1024,
        retain_seconds: float = 600,
    ):
        self.path, self.keys = path, keys
        self._spark, self._schema = spark, schema
        self._part = F.coalesce(F.pmod(part_by, F.lit(parts)), F.lit(0)).cast("string")
        self._versions = Snapshots(spark, path)
        self._retain_seconds = retain_seconds
        self._last_current: dict[str, float] = {}

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        return self._read_parts(self._spark, self._current()["parts"])

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the keys in ``df`` map to."""
        return self._read_parts(
            self._spark, self._touched(self._current()["parts"], df)
        )

    def applied(self) -> dict[str, int]:
        """Return the last sequence number merged from each source."""
        return self._current()["applied"]

    def size(self) -> int:
        """Return the size of the current snapshot's files in bytes."""
        return sum(
            Location(self._spark, path).size()
            for path in self._paths(self._current()["parts"])
        )

    def upsert(self, changes: DataFrame, source: str, sequence: int = 0) -> bool:
        """Insert rows with new keys and replace rows with existing keys, using `merge`."""

        def replace_existing(
            existing_df: DataFrame, changes_df: DataFrame
        ) -> DataFrame:
            combined_df = existing_df.withColumn("_is_new", F.lit(False)).unionByName(
                changes_df.withColumn("_is_new", F.lit(True))
            )
            return get_top_row_per_key(combined_df, self.keys, "_is_new").drop(
                "_is_new"
            )

        return self.merge(changes, replace_existing, source, sequence)

    def accumulate(
        self, changes: DataFrame, aggregations: Totals, source: str, sequence: int = 0
    ) -> bool:
        """Insert partial aggregates for new keys and combine the rest with the existing rows, using `merge`."""

        def merge_aggregates(
            existing_df: DataFrame, changes_df: DataFrame
        ) -> DataFrame:
            return (
                existing_df.unionByName(changes_df)
                .groupBy(*self.keys)
                .agg(*aggregate_columns(aggregations))
            )

        with scratch_scope():
            return self.merge(
                cache_in_scope(changes), merge_aggregates, source, sequence
            )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: MergeFunction,
        source: str,
        sequence: int = 0,
    ) -> bool:
        """Rewrite the partitions affected by ``changes`` with ``merge_fn(existing rows, changes)``.

        ``changes`` is evaluated twice. Does nothing and returns False if ``source`` is already merged up to
        ``sequence``.
        """
        snapshot = self._current()
        if snapshot["applied"].get(source, -1) >= sequence:
            return False
        version_dir = self._versions.begin(snapshot["number"] + 1)
        affected_parts = self._touched(snapshot["parts"], changes)
        merged_df = merge_fn(
            self._read_parts(changes.sparkSession, affected_parts), changes
        )
        partitioned_df = merged_df.withColumn("table_part", self._part).hint(
            "rebalance", "table_part"
        )
        partitioned_df.write.partitionBy("table_part").parquet(version_dir.path)

        parts = {
            part: name
            for part, name in snapshot["parts"].items()
            if part not in affected_parts
        }
        parts |= {
            name.partition("=")[2]: version_dir.name
            for name in version_dir.names()
            if name.startswith("table_part=")
        }
        if self._current() != snapshot:
            raise RuntimeError(f"another writer changed {self.path} during this merge")
        self._versions.publish(
            version_dir,
            {"parts": parts, "applied": snapshot["applied"] | {source: sequence}},
        )
        self._release({version_dir.name, *snapshot["parts"].values()})
        return True

    def _touched(self, parts: dict[str, str], df: DataFrame) -> dict[str, str]:
        """Filter ``parts`` to the partitions that ``df`` maps to. Only partition ids are collected to the driver."""
        partition_ids = df.agg(F.collect_set(self._part)).first()[0] if parts else []
        return {part: parts[part] for part in partition_ids if part in parts}

    def _release(self, active_dirs: set[str]) -> None:
        now = time.monotonic()
        retained_dirs = {
            name: last_active
            for name, last_active in self._last_current.items()
            if now - last_active < self._retain_seconds
        }
        self._last_current = retained_dirs | dict.fromkeys(active_dirs, now)
        self._versions.release(keep=self._last_current)

    def _current(self) -> dict:
        return self._versions.latest() or {"number": 0, "parts": {}, "applied": {}}

    def _paths(self, parts: dict[str, str]) -> list[str]:
        return [
            f"{self.path}/{version_dir}/table_part={part}"
            for part, version_dir in parts.items()
        ]

    def _read_parts(self, spark: SparkSession, parts: dict[str, str]) -> DataFrame:
        if not parts:
            return empty_table(spark, self._schema)
        return spark.read.schema(self._schema).parquet(*self._paths(parts))
