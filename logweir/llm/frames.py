"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweir.functions.columns import quote_identifier, with_column_evaluated_once
from logweir.llm.words import iter_bounded_slices
from logweir.storage import materialize

TEXT_BATCH_BYTES = 4 * 1024 * 1024

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

TextFunction = Callable[[pa.Array], Mapping[str, ArrayLike]]


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage, with immediate cleanup of their shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"


def limit_text_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at `TEXT_BATCH_BYTES`, since each task holds several batches off-heap."""
    if (
        spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        > TEXT_BATCH_BYTES
    ):
        spark.conf.set(_BATCH_BYTES_CONF, TEXT_BATCH_BYTES)


def clean_text_column(col_name: str) -> Column:
    """Cast a column to string, converting nulls to empty strings and replacing invalid UTF-8."""
    return F.make_valid_utf8(
        F.coalesce(F.col(quote_identifier(col_name)).cast("string"), F.lit(""))
    )


def with_text_columns(
    rows: DataFrame, text: str, batch_fn: TextFunction, schema: str
) -> DataFrame:
    """Add or overwrite the columns in ``schema`` by applying ``batch_fn`` to the ``text`` column, without a shuffle.

    ``batch_fn`` receives a few megabytes of complete texts per call, with nulls as empty strings, and returns one value
    per text for each column. Only the text column is sent to the Python workers.
    """
    limit_text_batches(rows.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    @F.arrow_udf(output_schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_bounded_slices(texts):
                columns = batch_fn(texts[batch_slice])
                yield pa.StructArray.from_arrays(
                    [pa.array(columns[f.name], f.type) for f in fields], fields=fields
                )

    struct_col = temp_column_name()
    result_df = with_column_evaluated_once(
        rows, struct_col, process_batches(clean_text_column(text))
    )
    return result_df.withColumns(
        {name: F.col(struct_col)[name] for name in output_schema.names}
    ).drop(struct_col)


def sample_by_key_hash(rows: DataFrame, key: str, max_keys: int) -> DataFrame:
    """Return all rows for the ``max_keys`` keys with the lowest hashes, independent of partitioning and row order."""
    sampled_keys = (
        rows.select(key).distinct().orderBy(F.xxhash64(key), key).limit(max_keys)
    )
    return rows.join(F.broadcast(sampled_keys), key, "left_semi")
