"""Explode rows into numeric ranges, including ranges too large for a single task."""

from pyspark.sql import DataFrame

NUMBERS_PER_CHUNK = 100_000


def explode_range(
    rows: DataFrame, first: str, last: str, output_col: str, may_be_long: bool = True
) -> DataFrame:
    """Emit a row for each number from column ``first`` to column ``last``, inclusive. Empty ranges emit no rows.

    If ``may_be_long``, ranges are split into chunks and repartitioned across the cluster before being exploded.
    """
    if not may_be_long:
        return rows.selectExpr(
            "*",
            f"explode(if({first} <= {last}, sequence({first}, {last}), NULL)) AS {output_col}",
        )
    # Set the partition count explicitly: Spark coalesces partitions by byte size, which does not reflect range length.
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    chunk_starts = (
        f"if({first} <= {last}, sequence({first}, {last}, {NUMBERS_PER_CHUNK}), NULL)"
    )
    return (
        rows.selectExpr("*", f"explode({chunk_starts}) AS _chunk")
        .repartition(num_partitions, *rows.columns, "_chunk")
        .selectExpr(
            "*",
            f"explode(sequence(_chunk, least({last}, _chunk + {NUMBERS_PER_CHUNK - 1}))) AS {output_col}",
        )
        .drop("_chunk")
    )
