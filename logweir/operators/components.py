"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never increases,
and a chain converges in a number of iterations logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.operators.lookup import join_summary
from logweir.storage import iterate_until, materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots and isolated nodes are omitted."""
    edges = df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    stars = iterate_until(_simplify_edges(edges), _contract_edges, _is_star_forest)
    return stars.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    return _simplify_edges(
        _small_star(materialize(_simplify_edges(_large_star(edges))))
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("high") != F.col("low")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    pairs = [
        F.struct(F.col(a).alias("node"), F.col(b).alias("other"))
        for a, b in (("high", "low"), ("low", "high"))
    ]
    return edges.select(F.inline(F.array(*pairs)))


def _with_min_neighbour(neighbours: DataFrame) -> DataFrame:
    min_neighbours = neighbours.groupBy("node").agg(
        F.min("other").alias("lowest"), F.count("*").alias("row_count")
    )
    return join_summary(neighbours, min_neighbours, ["node"], ["other"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), F.count("*").alias("degree"))
    )
    return nodes.where(
        (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        F.col("other") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("other").alias("high"), F.least("node", "lowest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours = _with_min_neighbour(edges.toDF("node", "other"))
    high_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return smaller_neighbours.select(
        high_node.alias("high"), F.col("lowest").alias("low")
    )
