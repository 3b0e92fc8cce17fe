"""Merge the successive physical indexes of an alias into a single current-state table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.index.mappings import IndexMapping
from logweir.index.scan import in_indexes
from logweir.operators.ranking import get_top_row_per_key
from logweir.sinks.keyed_table import KeyedTable


class AliasTable(KeyedTable):
    """A keyed table that stores deletes as tombstones so older indexes cannot undo them. Reads exclude tombstones."""

    def read(self) -> DataFrame:
        return super().read().where(~F.col("is_deleted")).drop("is_deleted")


def get_merged_alias_table(
    spark: SparkSession, path: str, num_partitions: int = 8
) -> AliasTable:
    """Return the table maintained by `merge_indexes`, keyed by document ID only."""
    schema = "doc_id string, index_name string, doc_version bigint, body string, is_deleted boolean"
    return AliasTable(
        spark, path, schema, ["doc_id"], F.xxhash64("doc_id"), num_partitions
    )


def merge_indexes(
    writes_df: DataFrame, indexes: Sequence[IndexMapping], table: AliasTable
) -> None:
    """Merge the latest state of every document in ``indexes`` into ``table`` as an upsert or a delete.

    Precedence is by greatest index name, then highest version. Existing and incoming rows are ranked the same way, so
    the merge is idempotent and indexes can be merged together or separately, in any order.
    """

    def apply_changes(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return get_top_row_per_key(
            existing_df.unionByName(changes_df), table.keys, "index_name", "doc_version"
        )

    changes_df = writes_df.where(in_indexes(indexes)).select(
        "doc_id", "index_name", "doc_version", "body", "is_deleted"
    )
    table.merge(
        changes_df, apply_changes, "indexes", table.applied().get("indexes", -1) + 1
    )
