"""Exact Jaccard self-join of documents on word shingles, using a pigeonhole join of their parity sketches.

1. Deduplicate documents with identical shingle sets.
2. Split each sketch into segment keys (see `parity_sketch`). Most keys occur once in the corpus and are filtered out.
3. Drop as many of each document's most frequent keys as the pigeonhole principle allows (prefix filtering). Keys have
   one global order, so matching documents still share a key, while a common passage alone produces no candidates.
4. Assign the documents that share a key to the most representative one, their leader. Every link (matching pair) falls
   within one of the resulting neighbourhoods.
5. Compare neighbours in tiles of bounded size: first by Hamming distance, then on their shingles.

For connected components, members are first compared with their leaders only, which resolves a near-duplicate cluster in
linear time. Only unmatched members, those still outside their leader's component, are then compared with their other
neighbours. If there are many, a count filter first prunes those that cannot match (see `reach`).
Nothing is sampled or capped. Shingles are compared by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.frames import (
    temp_column_name,
    stored,
    clean_text_column,
    with_text_columns,
)
from logweir.llm.parity_sketch import (
    BAND_MASK,
    BAND_RATIO,
    SMALLEST_BAND,
    Similarity,
    build_segments,
    build_shingle_sets,
    find_verified_links,
)
from logweir.llm.reach import measure_reach, within_reach
from logweir.llm.sparse_join import join_sparse
from logweir.llm.words import iter_bounded_slices, changes
from logweir.operators.arrow_groups import ColumnArrays, map_sorted_groups
from logweir.operators.components import connected_components
from logweir.operators.lookup import broadcast_if_small, join_summary

# These limits bound per-task memory usage and do not affect results.
KEYS_PER_BUCKET = 750_000
HOLDERS_PER_SLICE = 4
MAX_CACHED_HOT_KEYS = 100_000
SETS_PER_BLOCK = 1024
SHINGLES_PER_BLOCK = 2_000_000

# The count filter costs about as much as comparing this many blocks of unmatched members. Affects only the plan.
CROWD_BLOCKS = 4

_TILE_KEYS = ["band", "leader", "probe_block", "target_block"]


class JaccardJoin:
    """Similarity self-join of ``docs`` (``doc_id``, ``text``). Other columns are ignored.

    A-Z are lower-cased and text is tokenized on ASCII whitespace. A text shorter than the shingle size yields one
    shingle. Null, empty or blank texts have no shingles and never match, nor do rows with a null id. Rows that share an
    id are treated as one document, which has the links of all their texts.
    """

    def __init__(self, docs: DataFrame, similarity: Similarity = Similarity()):
        self._texts = docs.select(F.col("doc_id").cast("bigint"), "text")
        self._similarity = similarity

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest id in the component) for every row."""
        leader_candidates = self._neighbours.selectExpr(
            "*", "doc_id AS group", "doc_id = leader AS is_probe"
        )
        links = (
            self._compare(leader_candidates, merge=True)
            .drop("jaccard")
            .union(self.copies())
        )
        roots = connected_components(links, "doc_id", "other_id")

        grouped = self._neighbours.join(roots.toDF("doc_id", "root"), "doc_id", "left")
        grouped = stored(
            grouped.selectExpr(
                "band", "leader", "doc_id", "coalesce(root, doc_id) AS group"
            )
        )
        new_links = stored(
            self._compare(self._unsettled(grouped), merge=True).drop("jaccard")
        )
        if not new_links.isEmpty():
            roots = connected_components(new_links.union(roots), "doc_id", "other_id")
        joined = self._profiles.join(roots.toDF("doc_id", "root"), "doc_id", "left")
        return joined.selectExpr(
            "doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id"
        )

    def copies(self) -> DataFrame:
        """Return each duplicate's ``doc_id`` and its ``original_id``, the lowest id with the same shingle set."""
        return (
            self._originals.where("doc_id != original_id")
            .select("doc_id", "original_id")
            .distinct()
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of deduplicated documents: ``doc_id``, a higher ``other_id`` and ``jaccard``.

        See `copies` for documents with identical shingle sets. A near-duplicate cluster produces a roughly quadratic
        number of pairs, so prefer `components` where possible.
        """
        candidates = self._neighbours.selectExpr(
            "*", "doc_id AS group", "true AS is_probe"
        )
        links = self._compare(candidates, merge=False).where("doc_id < other_id")
        return links.groupBy("doc_id", "other_id").agg(
            F.max("jaccard").alias("jaccard")
        )

    @cached_property
    def _profiles(self) -> DataFrame:
        schema = "n_shingles long, digest binary, sketches array<struct<band: long, spare: long>>"
        return stored(
            with_text_columns(
                self._texts, "text", partial(_sketch_batch, self._similarity), schema
            ).drop("text")
        )

    @cached_property
    def _originals(self) -> DataFrame:
        """Profiles with a non-null id and at least one shingle, each with its ``original_id``."""
        valid_profiles = self._profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
        digests = valid_profiles.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("row_count")
        )
        joined = join_summary(
            valid_profiles,
            digests.where("row_count > 1"),
            ["digest"],
            ["doc_id"],
            how="left",
        )
        original_id = F.coalesce("first_id", "doc_id").alias("original_id")
        return stored(joined.select("doc_id", original_id, "n_shingles", "sketches"))

    def _shared_keys(self) -> DataFrame:
        """Return ``key``, ``doc_id`` and ``holders`` (document frequency) for segment keys shared after deduplication."""
        originals = self._originals.where("doc_id = original_id")
        n_shingles = originals.agg(F.sum("n_shingles")).first()[0] or 0
        min_buckets = (n_shingles + 1) / KEYS_PER_BUCKET
        partitions = min(
            int(originals.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            math.ceil(8 * min_buckets),
        )
        buckets = partitions * math.ceil(min_buckets / partitions)
        packed_keys = (
            self._texts.join(
                broadcast_if_small(originals.select("doc_id")), "doc_id", "left_semi"
            )
            .select("doc_id", clean_text_column("text").alias("text"))
            .mapInArrow(
                partial(_pack_keys, self._similarity, buckets),
                "bucket int, is_spread boolean, keys array<long>, doc_ids array<long>",
            )
            .repartitionById(partitions, "bucket")
            .groupBy("bucket", "is_spread")
        )
        shared_keys = stored(
            packed_keys.applyInArrow(
                _drop_singleton_keys, "key long, doc_id long, holders long"
            )
        )
        hot_keys = (
            shared_keys.where(f"holders = 0 OR holders >= {HOLDERS_PER_SLICE}")
            .groupBy("key")
            .agg(F.count("*").alias("row_count"), F.max("holders").alias("counted"))
            .where("row_count > counted")
        )
        with_counts = join_summary(
            shared_keys, hot_keys.drop("counted"), ["key"], ["doc_id"], how="left"
        )
        return with_counts.selectExpr(
            "key", "doc_id", "coalesce(row_count, holders) AS holders"
        )

    @cached_property
    def _neighbours(self) -> DataFrame:
        """Neighbourhood membership (``band``, ``leader``, ``doc_id``). Each neighbourhood includes its leader."""
        sketches = self._originals.select(
            "doc_id", "n_shingles", F.inline("sketches")
        ).groupBy("doc_id", "band")
        sketches = sketches.agg(
            F.min("spare").alias("spare"), F.max("n_shingles").alias("n_shingles")
        )
        rank_window = Window.partitionBy("doc_id", "band").orderBy(
            F.desc("holders"), "key"
        )
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        prefix_keys = stored(
            self._shared_keys()
            .withColumn("band", F.col("key").bitwiseAND(BAND_MASK))
            .join(sketches, ["doc_id", "band"])
            .withColumns(
                {
                    "rank": F.row_number().over(rank_window),
                    "shared": F.count("*").over(full_window),
                }
            )
            .where("rank > spare")
            .selectExpr(
                "key", "band", "doc_id", "(spare - shared) / n_shingles AS oddness"
            )
        )
        leaders = prefix_keys.groupBy("key").agg(
            F.min(F.struct("oddness", "doc_id"))["doc_id"].alias("leader"),
            F.count("*").alias("row_count"),
        )
        with_leaders = join_summary(
            prefix_keys, leaders.where("row_count > 1"), ["key"], ["doc_id"]
        )
        return stored(with_leaders.select("band", "leader", "doc_id").distinct())

    @cached_property
    def _sets(self) -> DataFrame:
        """Serialized shingle sets of the documents that have neighbours."""
        texts = join_sparse(
            self._texts,
            stored(self._neighbours.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
        sets = with_text_columns(
            texts,
            "text",
            partial(_serialize_shingle_sets, self._similarity),
            "shingles binary",
        )
        return stored(sets.drop("text"))

    def _unsettled(self, grouped: DataFrame) -> DataFrame:
        """Return the members that may still match a neighbour in another ``group``.

        ``is_probe`` is true for members outside their leader's group.
        """
        groups = grouped.groupBy("band", "leader", "group").agg(
            F.count("*").alias("members"), F.expr("any(doc_id = leader) AS is_core")
        )
        neighbourhoods = groups.groupBy("band", "leader").agg(
            F.expr("max(if(is_core, group, NULL)) AS core"),
            F.expr("sum(if(is_core, 0, members)) AS strays"),
            F.sum("members").alias("row_count"),
        )
        neighbourhoods = stored(neighbourhoods.where("strays > 0"))
        members = join_summary(
            grouped, neighbourhoods, ["band", "leader"], ["doc_id"], is_stored=True
        )
        members = members.withColumn("is_probe", F.expr("group != core"))
        columns = [*grouped.columns, "is_probe"]
        needs_pruning = F.expr(f"strays > {CROWD_BLOCKS} * {_block_size_sql()}")
        if neighbourhoods.where(needs_pruning).isEmpty():
            return members.select(columns)
        to_prune = members.where(needs_pruning).select(columns)
        sets = self._sets.join(
            broadcast_if_small(stored(to_prune.select("doc_id", "group").distinct())),
            "doc_id",
        )
        with_reach = stored(
            to_prune.join(measure_reach(sets, self._similarity), "doc_id")
        )
        candidates = within_reach(with_reach, ["band", "leader"])
        return stored(
            members.where(~needs_pruning)
            .select(columns)
            .union(candidates.select(columns))
        )

    def _compare(self, members: DataFrame, merge: bool) -> DataFrame:
        """Find links between each ``is_probe`` member and its neighbours in a different ``group``."""
        tiles = self._sets.join(
            broadcast_if_small(stored(_tiled(members))), "doc_id"
        ).repartition(*_TILE_KEYS)
        find_links = partial(_find_links_in_tile, self._similarity, merge)
        links = map_sorted_groups(
            tiles,
            _TILE_KEYS,
            ["doc_id"],
            find_links,
            "doc_id long, other_id long, jaccard double",
        )
        return links.drop(*_TILE_KEYS)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the lowest id in each component, unchanged. See `JaccardJoin` for edge cases."""
    join_key = temp_column_name()
    duplicates = (
        JaccardJoin(docs, similarity).components().where("doc_id != component_id")
    )
    duplicates = stored(duplicates.select(F.col("doc_id").alias(join_key)))
    return join_sparse(
        docs.withColumn(join_key, F.col("doc_id").cast("bigint")),
        duplicates,
        join_key,
        "left_anti",
    ).drop(join_key)


def _block_size_sql() -> str:
    """Return a SQL expression for the number of shingle sets per block in a ``band``."""
    return f"greatest(1, least({SETS_PER_BLOCK}, {SHINGLES_PER_BLOCK / SMALLEST_BAND} / pow({BAND_RATIO}, band)))"


def _tiled(members: DataFrame) -> DataFrame:
    """Assign members to tiles, each of which pairs a probe block with a target block.

    Within a neighbourhood, probes are hash-partitioned into probe blocks and all members into target blocks.
    """
    block_counts = members.groupBy("band", "leader").agg(
        F.count("*").alias("row_count"),
        F.expr(f"ceil(count_if(is_probe) / {_block_size_sql()}) AS probe_blocks"),
        F.expr(f"ceil(count(*) / {_block_size_sql()}) AS target_blocks"),
    )
    as_target = "transform(sequence(0L, probe_blocks - 1), b -> struct(b AS probe_block, own_target AS target_block))"
    as_probe = "transform(sequence(0L, target_blocks - 1), b -> struct(own_probe AS probe_block, b AS target_block))"
    return (
        join_summary(
            members,
            block_counts.where("probe_blocks > 0"),
            ["band", "leader"],
            ["doc_id"],
        )
        .withColumn(
            "own_probe",
            F.expr("if(is_probe, pmod(xxhash64(doc_id), probe_blocks), -1)"),
        )
        .withColumn("own_target", F.expr("pmod(xxhash64(doc_id), target_blocks)"))
        .selectExpr(
            "*",
            f"inline(if(is_probe, array_union({as_target}, {as_probe}), {as_target}))",
        )
        .selectExpr(
            *_TILE_KEYS,
            "doc_id",
            "group",
            "probe_block = own_probe AS is_probe",
            "target_block = own_target AS is_target",
        )
    )


def _sketch_batch(similarity: Similarity, texts: pa.Array) -> dict:
    sets = build_shingle_sets(texts, similarity.shingle_words)
    sketches = [[] for _ in range(len(sets))]
    for band, doc_indices, _, spare_counts in build_segments(sets, similarity):
        for doc_index, count in zip(doc_indices.tolist(), spare_counts.tolist()):
            sketches[doc_index].append((band, count))
    return {
        "n_shingles": sets.sizes,
        "digest": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
        "sketches": sketches,
    }


def _serialize_shingle_sets(similarity: Similarity, texts: pa.Array) -> dict:
    return {
        "shingles": [
            hashes.tobytes()
            for hashes in build_shingle_sets(texts, similarity.shingle_words)
        ]
    }


def _pack_keys(
    similarity: Similarity, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack segment keys into per-bucket arrays, which are much cheaper to shuffle than one row per key.

    A key is hot if it occurs more than `HOLDERS_PER_SLICE` times in one slice. Those first occurrences go to the key's
    own bucket, which is enough to detect that it is shared. All later occurrences in the task are salted across the
    buckets to prevent skew.
    """
    hot_keys = np.empty(0, np.int64)
    for batch in batches:
        for span in iter_bounded_slices(batch["text"]):
            bands = list(
                build_segments(
                    build_shingle_sets(batch["text"][span], similarity.shingle_words),
                    similarity,
                )
            )
            if not bands:
                continue
            keys = np.concatenate([band.keys.values for band in bands])
            doc_indices = np.concatenate(
                [np.repeat(band.members, band.keys.sizes) for band in bands]
            )
            by_key = np.argsort(keys)
            sorted_keys = keys[by_key]
            is_salted = pc.is_in(sorted_keys, pa.array(hot_keys)).to_numpy(
                zero_copy_only=False, writable=True
            )
            is_salted[HOLDERS_PER_SLICE:] |= (
                sorted_keys[HOLDERS_PER_SLICE:] == sorted_keys[:-HOLDERS_PER_SLICE]
            )
            hot_keys = np.union1d(hot_keys, sorted_keys[is_salted])[
                :MAX_CACHED_HOT_KEYS
            ]
            salted_indices = by_key[is_salted]
            routes = (keys >> BAND_MASK.bit_length()) % buckets
            routes[salted_indices] = (
                buckets + (routes[salted_indices] + salted_indices) % buckets
            )
            by_route = np.argsort(
                routes.astype(np.min_scalar_type(2 * buckets)), kind="stable"
            )
            route_starts = np.flatnonzero(changes(routes[by_route]))
            offsets = np.append(route_starts, len(keys)).astype(np.int32)
            unique_routes = routes[by_route[route_starts]]
            yield pa.record_batch(
                {
                    "bucket": (unique_routes % buckets).astype(np.int32),
                    "is_spread": unique_routes >= buckets,
                    "keys": pa.ListArray.from_arrays(offsets, keys[by_route]),
                    "doc_ids": pa.ListArray.from_arrays(
                        offsets, batch["doc_id"][span].to_numpy()[doc_indices[by_route]]
                    ),
                }
            )


def _drop_singleton_keys(packs: pa.Table) -> pa.Table:
    """Unpack one bucket, count documents per key and drop keys that occur once. Salted rows are kept with count 0."""
    keys, doc_ids = (
        packs[name].combine_chunks().flatten().to_numpy()
        for name in ("keys", "doc_ids")
    )
    order = np.argsort(keys)
    counts = np.diff(np.flatnonzero(changes(keys[order])), append=len(keys))
    doc_freq = np.repeat(
        0 * counts if packs["is_spread"][0].as_py() else counts, counts
    )
    shared_rows = order[doc_freq != 1]
    return pa.table(
        {
            "key": keys[shared_rows],
            "doc_id": doc_ids[shared_rows],
            "holders": doc_freq[doc_freq != 1],
        }
    )


def _find_links_in_tile(
    similarity: Similarity, merge: bool, tile: tuple, pieces: Iterator[ColumnArrays]
) -> Iterator[tuple]:
    pieces = list(pieces)
    columns = {
        name: np.concatenate([chunk[name] for chunk in pieces]) for name in pieces[0]
    }
    sets = [np.frombuffer(serialized, np.uint64) for serialized in columns["shingles"]]
    probes = np.flatnonzero(columns["is_probe"])
    targets = np.flatnonzero(columns["is_target"])
    for probe, target, jaccard in find_verified_links(
        sets, columns["group"], probes, targets, similarity, merge
    ):
        yield columns["group"][probe], columns["group"][target], jaccard
