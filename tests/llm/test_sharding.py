import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweir.llm import sharding
from logweir.llm.sharding import assign_shards
from tests.llm import models
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal, make_df, collect_tuples

SCHEMA = "id bigint, group bigint, size bigint"


def assign_test_shards(df, shards):
    return assign_shards(df, shards, F.col("size"), F.col("group"), F.col("id"))


@pytest.mark.parametrize(
    ("seed", "shards", "hot_rows"), [(0, 5, 0), (1, 16, 0), (2, 7, 150), (3, 1, 0)]
)
def test_shard_boundaries_from_coarse_summary_match_exact_optimum(
    spark, monkeypatch, seed, shards, hot_rows
):
    monkeypatch.setattr(sharding, "CELLS_PER_PASS", 8)
    rng = random.Random(seed)
    records = [
        (n, rng.randrange(200), int(rng.lognormvariate(3, 1)) + 1) for n in range(300)
    ]
    records += [(300 + n, 77, 40) for n in range(hot_rows)]
    groups = sorted({group for _, group, _ in records})
    group_sizes = [
        sum(size for _, row_group, size in records if row_group == group)
        for group in groups
    ]
    assignments = (
        models.greedy_shards(group_sizes, capacity)
        for capacity in range(sum(group_sizes) + 1)
    )
    shard_by_group = dict(
        zip(
            groups,
            next(shard_ids for shard_ids in assignments if shard_ids[-1] < shards),
        )
    )

    expected = []
    row_counts = Counter()
    shard_sizes = Counter()
    for row_id, group, size in sorted(
        records, key=lambda record: (record[1], record[0])
    ):
        expected.append(
            (
                row_id,
                group,
                size,
                shard_by_group[group],
                row_counts[shard_by_group[group]],
            )
        )
        row_counts[shard_by_group[group]] += 1
        shard_sizes[shard_by_group[group]] += size
    assert_rows_equal(
        assign_test_shards(make_df(spark, records, SCHEMA), shards), expected
    )
    assert max(shard_sizes.values()) == models.smallest_largest_shard(
        group_sizes, shards
    )
    assert len(shard_sizes) == shards


def test_handles_nulls_duplicates_conflicting_columns_and_fewer_groups_than_shards(
    spark,
):
    df = with_conflicting_columns(
        make_df(spark, [(None, None, None), (1, 5, 0), (1, 5, 0), (2, 6, 9)], SCHEMA),
        "start",
        "slot",
    )
    sharded_df = assign_test_shards(df, 16)
    assert sharded_df.columns == [*df.columns, "shard"]
    assert_rows_equal(
        sharded_df.select("id", "shard", "slot"),
        [(None, 0, 0), (1, 1, 0), (1, 1, 1), (2, 2, 0)],
    )
    assert set(collect_tuples(sharded_df.select("start"))) == {("mine",)}
