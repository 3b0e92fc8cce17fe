"""Prune candidates that overlap heavily but miss the Jaccard threshold, using counts instead of pairwise comparison.

Once documents are grouped, only cross-group matches matter, and a shingle that occurs in a single group cannot
contribute to those. A document's remaining shingles give an upper bound on its overlap with any candidate, and hence
on the size of the largest set it could match, called its ``reach``. Two documents can match only if each one's size is
at most the other's ``reach``. This prunes pages made of long boilerplate and a few unique words, however many exist.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.parity_sketch import Similarity
from logweir.operators.lookup import join_summary


def measure_reach(shingle_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``doc_id``, ``size`` and ``reach`` for ``shingle_sets`` (``doc_id``, ``group``, packed ``shingles``).

    Sets that share no shingles with another group are omitted. If an id has several sets, its bounds cover them all.
    """
    postings = shingle_sets.mapInArrow(
        _unpack_shingles, "doc_id long, group long, size long, shingle long"
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("row_count"),
        (F.min("group") != F.max("group")).alias("is_shared"),
    )
    shared = join_summary(
        postings,
        shingle_stats.where("is_shared").drop("is_shared"),
        ["shingle"],
        ["doc_id"],
    )
    max_match_size = F.expr(
        f"count(*) * {100 + similarity.percent} DIV {similarity.percent} - size"
    )
    set_bounds = shared.groupBy("doc_id", "size").agg(max_match_size.alias("reach"))
    return set_bounds.groupBy("doc_id").agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )


def within_reach(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the ``candidates`` that could match a row with the same ``keys``, where at least one side is ``is_probe``.

    A running maximum gives the largest ``reach`` among candidates up to each size. The window runs over distinct
    sizes, so the rows per task are bounded by document length rather than document count.
    """
    bound_entry = "struct(size AS up_to, reach AS of_anyone, if(is_probe, reach, 0L) AS of_probes)"
    lookup_entry = "struct(reach AS up_to, 0L AS of_anyone, 0L AS of_probes)"
    size_window = Window.partitionBy(*keys).orderBy("up_to")
    max_reach = (
        candidates.selectExpr(*keys, f"inline(array({bound_entry}, {lookup_entry}))")
        .groupBy(*keys, "up_to")
        .agg(
            F.count("*").alias("row_count"),
            *(F.max(name).alias(name) for name in ("of_anyone", "of_probes")),
        )
        .withColumns(
            {name: F.max(name).over(size_window) for name in ("of_anyone", "of_probes")}
        )
        .withColumnRenamed("up_to", "reach")
    )
    joined = join_summary(candidates, max_reach, [*keys, "reach"], ["doc_id"])
    return joined.where("size <= if(is_probe, of_anyone, of_probes)").select(
        *candidates.columns
    )


def _unpack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles = np.frombuffer(b"".join(batch["shingles"].to_pylist()), np.int64)
        sizes = (
            pc.binary_length(batch["shingles"]).to_numpy().astype(np.int64)
            // shingles.itemsize
        )
        row_indices = np.repeat(np.arange(len(sizes)), sizes)
        id_columns = {
            name: batch[name].take(row_indices) for name in ("doc_id", "group")
        }
        yield pa.record_batch(
            {**id_columns, "size": sizes[row_indices], "shingle": shingles}
        )
