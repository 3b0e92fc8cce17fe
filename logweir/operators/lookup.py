"""Join rows to per-group summaries, handling data skew with broadcast joins or key salting."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from logweir.functions.columns import quote_identifier
from logweir.storage import materialize

# Building a broadcast takes several times its size in driver heap, so a small heap lowers the limit.
BROADCAST_BYTES = 128 * 1024 * 1024
HEAP_PER_BROADCAST_BYTE = 48

ROWS_PER_TASK = 1_000_000
MAX_HOT_GROUPS = 100_000

_BYTES_PER_VALUE = 16
_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast in bytes."""
    heap_bytes = (
        getattr(spark.sparkContext._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    )
    return min(BROADCAST_BYTES, heap_bytes // HEAP_PER_BROADCAST_BYTE)


def fits_broadcast(rows: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether the estimated size of ``rows`` is within ``max_bytes``, which defaults to the broadcast limit.

    Scans the data because compressed file sizes understate its size in memory.
    """
    if max_bytes is None:
        max_bytes = get_broadcast_limit(rows.sparkSession)
    leaves = [
        leaf
        for field in rows.schema
        for leaf in _iter_leaf_fields(quote_identifier(field.name), field.dataType)
    ]
    lengths = [
        f"nvl(octet_length(string({path})), 0)"
        for path, dtype in leaves
        if isinstance(dtype, _VARIABLE_LENGTH_TYPES)
    ]
    row_bytes = " + ".join([str(_BYTES_PER_VALUE * len(leaves)), *lengths])
    return (rows.selectExpr(f"sum({row_bytes})").first()[0] or 0) <= max_bytes


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits within the broadcast limit; otherwise return it unchanged."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def _iter_leaf_fields(path: str, kind: DataType) -> Iterator[tuple[str, DataType]]:
    if isinstance(kind, StructType):
        for field in kind:
            yield from _iter_leaf_fields(
                f"{path}.{quote_identifier(field.name)}", field.dataType
            )
    else:
        yield path, kind


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    row_id_cols: Sequence[str],
    group_size_col: str = "row_count",
    how: str = "inner",
    is_stored: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``summary``, which has one row per key, using null-safe equality. ``how`` is inner or left.

    The summary is materialized unless ``is_stored`` is set. If it is small enough, it is broadcast to avoid shuffling
    the rows. Otherwise hot keys, identified by ``group_size_col``, are salted to spread them across tasks. The salt is
    a deterministic hash of ``row_id_cols``, so a retried task receives the same rows.
    """
    if not is_stored:
        summary = materialize(summary)
    if fits_broadcast(summary):
        summary = F.broadcast(summary)
    else:
        rows, summary = _salt_join_keys(
            rows, summary, keys, row_id_cols, group_size_col
        )
        keys = [*keys, "_salt"]
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        summary.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop("_salt", *key_aliases.values())


def _salt_join_keys(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    row_id_cols: Sequence[str],
    group_size_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign each row a ``_salt`` and replicate each summary row once per salt value of its group."""
    total_rows = summary.agg(F.sum(group_size_col)).first()[0] or 0
    # Fewer than MAX_HOT_GROUPS groups can exceed this threshold, which bounds the size of the broadcast below.
    skew_threshold = max(ROWS_PER_TASK, total_rows // MAX_HOT_GROUPS)
    hot_groups = (
        summary.where(F.col(group_size_col) > skew_threshold)
        .groupBy(F.xxhash64(*keys).alias("_group"))
        .agg(F.ceil(F.max(group_size_col) / skew_threshold).alias("_salts"))
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_group", F.xxhash64(*keys))
        return (
            hashed.join(F.broadcast(hot_groups), "_group", "left")
            .drop("_group")
            .fillna({"_salts": 1})
        )

    salted_rows = with_salt_count(rows).withColumn(
        "_salt", F.pmod(F.xxhash64(*row_id_cols), F.col("_salts"))
    )
    salted_summary = with_salt_count(summary).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return salted_rows.drop("_salts"), salted_summary.drop("_salts")
