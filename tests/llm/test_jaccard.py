import itertools
import random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm import jaccard
from logweir.llm.jaccard import JaccardJoin, drop_near_duplicates
from logweir.llm.parity_sketch import Similarity, build_folded_sketches, build_segments
from logweir.llm.reach import measure_reach, within_reach
from logweir.llm.words import Ragged, sizes_to_offsets
from logweir.operators import lookup
from tests.llm import models
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, collect_tuples


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate texts above and below the similarity threshold using chained edits, truncation and a shared passage."""
    rng, texts = random.Random(seed), []
    for length in (6, 12, 30, 68, 75, 90, 270):
        variants = [prose(rng.getrandbits(30), length).split()]
        for _ in range(14):
            words = list(rng.choice(variants))
            if rng.random() < 0.3:
                del words[len(words) * 4 // 5 + 1 :]
            for _ in range(rng.randint(0, 1 + length // 35)):
                words[rng.randrange(len(words))] = rng.choice("pq")
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        f"{prose(5, 50)} {prose(1000 + n, rng.randint(4, 16))}" for n in range(30)
    ]
    return rng.sample(texts, len(texts))


def count_sketch_comparisons(members_df: DataFrame) -> int:
    """Count the probe-to-member sketch comparisons across all (band, leader) groups."""
    pair_counts_df = members_df.groupBy("band", "leader").agg(
        F.expr("count_if(is_probe) * count(*) AS pairs")
    )
    return sum(row.pairs for row in pair_counts_df.collect())


@pytest.mark.parametrize("percent", [20, 50, 75, 100])
@pytest.mark.parametrize("hash_bits", [64, 20])
def test_similar_sets_share_a_join_key_after_dropping_frequent_keys(percent, hash_bits):
    """Short hashes put all shingles in one segment, so that only empty segments can match."""
    rng = random.Random(percent)
    similarity = Similarity(percent)
    for union_size, split_ratio in itertools.product(
        [*range(1, 100), 255, 341, 342, 1400], (0, 0.5)
    ):
        hashes = list(
            {rng.getrandbits(hash_bits): None for _ in range(2 * union_size + 9)}
        )[:union_size]
        diff_size = union_size * (100 - percent) // 100
        sets = sorted(hashes[int(diff_size * split_ratio) :]), sorted(
            hashes[: union_size - diff_size + int(diff_size * split_ratio)]
        )
        set_pair = Ragged(
            np.array(sets[0] + sets[1], np.uint64),
            sizes_to_offsets([len(sets[0]), len(sets[1])]),
        )
        has_shared_key = False
        for band in (
            band
            for band in build_segments(set_pair, similarity)
            if len(band.members) == 2
        ):
            shared_keys = set.intersection(*(set(keys.tolist()) for keys in band.keys))
            has_shared_key |= len(shared_keys) > band.spare.max()
        assert has_shared_key
        left_sketch, right_sketch = build_folded_sketches(list(set_pair))
        assert np.bitwise_count(left_sketch ^ right_sketch).sum() <= diff_size


def test_components_and_links_match_brute_force(spark):
    texts = [
        *generate_near_duplicates(0),
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1][:-9000],
    ]
    join = JaccardJoin(documents(spark, texts))
    assert_rows_equal(join.components(), models.components(enumerate(texts)))

    canonical_ids = {}
    for doc_id, text in enumerate(texts):
        canonical_ids.setdefault(models.shingles_of(text), doc_id)
    assert_rows_equal(
        join.links().drop("jaccard"),
        models.similar_pairs({n: shingles for shingles, n in canonical_ids.items()}),
    )
    id_pairs = [
        (n, canonical_ids[shingles])
        for n, shingles in enumerate(map(models.shingles_of, texts))
        if shingles
    ]
    assert_rows_equal(
        join.copies(),
        [(n, canonical_id) for n, canonical_id in id_pairs if n != canonical_id],
    )


@pytest.mark.usefixtures("tiny_arrow_batches")
def test_small_tiles_and_salted_joins_preserve_components(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SETS_PER_BLOCK", 4)
    monkeypatch.setattr(jaccard, "CROWD_BLOCKS", 1)
    monkeypatch.setattr(jaccard, "KEYS_PER_BUCKET", 50)
    monkeypatch.setattr(jaccard, "HOLDERS_PER_SLICE", 2)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_TASK", 5)
    texts = generate_near_duplicates(1)
    components_df = JaccardJoin(documents(spark, texts), Similarity(80, 3)).components()
    assert_rows_equal(components_df, models.components(enumerate(texts), 80, 3))


def test_large_group_sharing_a_passage_avoids_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SETS_PER_BLOCK", 16)
    monkeypatch.setattr(jaccard, "CROWD_BLOCKS", 1)
    original_tiled = jaccard._tiled
    pruning_inputs = []
    tiling_inputs = []
    monkeypatch.setattr(
        jaccard,
        "within_reach",
        lambda df, keys: pruning_inputs.append(df) or within_reach(df, keys),
    )
    monkeypatch.setattr(
        jaccard,
        "_tiled",
        lambda members_df: tiling_inputs.append(members_df)
        or original_tiled(members_df),
    )
    texts = [f"{prose(5, 100)} {prose(1000 + n, 8 + n % 30)}" for n in range(450)]
    texts += [f"{text} again" for text in texts[::7]]
    assert_rows_equal(
        JaccardJoin(documents(spark, texts)).components(),
        expected := models.components(enumerate(texts)),
    )
    assert len({component for _, _, component in expected}) > 150
    assert (
        count_sketch_comparisons(tiling_inputs[-1])
        < count_sketch_comparisons(pruning_inputs[0]) / 10
    )


def test_reach_is_max_candidate_size_given_cross_group_shingles(spark):
    sets = [
        (1, 1, range(7)),
        (2, 2, [*range(6), 20, 21]),
        (3, 2, [0, 1, 2, 20, 21]),
        (4, 4, [30]),
        (5, 5, []),
    ]
    records = [
        (doc_id, group, np.array(hashes, np.uint64).tobytes())
        for doc_id, group, hashes in sets
    ]
    size_bounds_df = measure_reach(
        make_df(spark, records, "doc_id bigint, group bigint, shingles binary"),
        Similarity(),
    )
    assert_rows_equal(size_bounds_df, [(1, 7, 7), (2, 8, 6), (3, 5, 2)])


def test_within_reach_keeps_exactly_members_of_size_compatible_pairs(spark):
    rng = random.Random(0)
    members = [
        (n % 9, n, rng.random() < 0.3, rng.randint(10, 20), rng.randint(-2, 18))
        for n in range(120)
    ]
    expected = {
        left
        for left, right in itertools.product(members, repeat=2)
        if left[0] == right[0]
        and (left[2] or right[2])
        and left[3] <= right[4]
        and right[3] <= left[4]
    }
    members_df = make_df(
        spark,
        members,
        "leader bigint, doc_id bigint, is_probe boolean, size bigint, reach bigint",
    )
    assert 0 < len(expected) < len(members)
    assert_rows_equal(within_reach(members_df, ["leader"]), list(expected))


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = prose(0)
    records = [
        (5, text),
        (3, f"{text} more"),
        (4, text.upper()),
        (None, text),
        (8, None),
        (9, None),
        (5, text),
    ]
    docs = with_conflicting_columns(
        make_df(spark, records, DOCS_SCHEMA), "component_id", "n_shingles", "group"
    )
    assert_rows_equal(
        drop_near_duplicates(docs),
        [row for row in collect_tuples(docs) if row[0] in (3, None, 8, 9)],
    )
