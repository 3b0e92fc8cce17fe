"""Keep a table in sync with an index export whose segments arrive in any order."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.errors import OutputInUseError
from logweir.index.scan import DOCUMENT_KEY
from logweir.operators.ranking import get_top_row_per_key
from logweir.sinks.keyed_table import KeyedTable
from logweir.storage import Snapshots
from logweir.streaming.runner import start_foreach_batch

_COLUMNS = {
    "index_name": "string",
    "doc_id": "string",
    "shard_no": "int",
    "doc_version": "bigint",
    "body": "string",
    "is_deleted": "boolean",
}
_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMNS.items())


class _Batch(NamedTuple):
    number: int
    folder: str
    size: int


class SyncedDocuments:
    """A merge-on-read table of each document's latest version. Tombstones stop older versions from undoing deletes.

    Each index is hash-partitioned by id into ``parts_per_index`` partitions, and a merge rewrites only those affected.
    Since ids are random, even a small batch can touch an entire index. Each batch is therefore written as is and is
    immediately visible to `read`, but is merged only when the pending batches reach ``merge_share`` of the table's
    size, or their count reaches ``max_waiting``. Merged batches are retained for active readers until the next merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_share: float = 0.1,
        max_waiting: int = 1000,
        parts_per_index: int = 4,
    ):
        self._spark = spark
        self._merge_share = merge_share
        self._max_waiting = max_waiting
        self._batches = Snapshots(spark, f"{path}/batches")
        partition_key = F.xxhash64(
            "index_name", F.pmod(F.xxhash64("doc_id"), F.lit(parts_per_index))
        )
        self.merged = KeyedTable(
            spark,
            f"{path}/merged",
            _SCHEMA,
            DOCUMENT_KEY,
            partition_key,
            1024 * parts_per_index,
        )
        self._merged_bytes: int | None = None

    def read(self) -> DataFrame:
        """Return the current documents, excluding tombstones."""
        # List pending batches first: if a merge commits in between, its batches are read twice rather than missed.
        pending_batches = self._waiting()
        documents_df = self.merged.read()
        if pending_batches:
            documents_df = _merge_latest_versions(
                documents_df, self._writes_of(pending_batches)
            )
        return documents_df.where(~F.col("is_deleted")).drop("is_deleted")

    def apply(self, writes: DataFrame, batch_id: int) -> None:
        """Apply a batch of upserts and deletes idempotently."""
        last_batch_id = (self._batches.latest() or {"number": -1})["number"]
        if last_batch_id > batch_id:
            raise OutputInUseError(
                f"{self._batches.path} is already in use; a new checkpoint needs a new output folder"
            )
        if last_batch_id < batch_id:
            folder = self._batches.begin(batch_id)
            writes.select(*_COLUMNS).write.parquet(folder.path)
            self._batches.publish(
                folder,
                {
                    "waiting": [
                        *self._waiting(),
                        _Batch(batch_id, folder.name, folder.size()),
                    ]
                },
            )
        pending_batches = self._waiting()
        if pending_batches and self._is_due(pending_batches):
            self.merged.merge(
                self._writes_of(pending_batches),
                _merge_latest_versions,
                "batches",
                batch_id,
            )
            self._merged_bytes = None
            self._batches.release(keep={batch.folder for batch in pending_batches})

    def _is_due(self, pending_batches: list[_Batch]) -> bool:
        if self._merged_bytes is None:
            self._merged_bytes = self.merged.size()
        size_threshold_reached = (
            sum(batch.size for batch in pending_batches)
            >= self._merge_share * self._merged_bytes
        )
        return size_threshold_reached or len(pending_batches) >= self._max_waiting

    def _waiting(self) -> list[_Batch]:
        """Return the unmerged batches. Each manifest lists all batches pending at the time, so only the latest is read."""
        manifest_batches = map(
            _Batch._make, (self._batches.latest() or {"waiting": []})["waiting"]
        )
        last_merged_id = self.merged.applied().get("batches", -1)
        return [batch for batch in manifest_batches if batch.number > last_merged_id]

    def _writes_of(self, batches: list[_Batch]) -> DataFrame:
        return self._spark.read.schema(_SCHEMA).parquet(
            *(f"{self._batches.path}/{batch.folder}" for batch in batches)
        )


def _merge_latest_versions(stored: DataFrame, writes: DataFrame) -> DataFrame:
    return get_top_row_per_key(stored.unionByName(writes), DOCUMENT_KEY, "doc_version")


def start_index_sync(
    writes: DataFrame,
    table: SyncedDocuments,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply a stream of writes to ``table``. The result is independent of write order, batching and restarts."""
    return start_foreach_batch(writes, table.apply, checkpoint, interval)
