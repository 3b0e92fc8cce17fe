import pytest
from pyspark.sql import functions as F

from logweir.llm.sparse_join import join_sparse
from logweir.operators import lookup
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal, make_df, collect_tuples

UNDERSIZED_TABLE_LIMIT = 2048


@pytest.fixture
def table(spark):
    return make_df(
        spark,
        [(None, 0), (0, -1), *((key, key) for key in range(0, 6000, 20))],
        "key bigint, value bigint",
    )


@pytest.fixture
def rows(spark):
    return with_conflicting_columns(
        spark.range(0, 6000, 1, 2).select("id", F.expr("nullif(id % 5000, 7) AS key"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "broadcast_bytes", [lookup.BROADCAST_BYTES, UNDERSIZED_TABLE_LIMIT, 0]
)
def test_matches_standard_join_across_broadcast_thresholds(
    rows, table, monkeypatch, broadcast_bytes, how
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    actual_df = join_sparse(rows, table, "key", how)
    expected_df = rows.join(table, "key", how)
    assert actual_df.columns == expected_df.columns
    assert_rows_equal(actual_df, collect_tuples(expected_df))


def test_prefilters_rows_when_table_exceeds_broadcast_threshold(
    rows, table, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", UNDERSIZED_TABLE_LIMIT)
    original_join, left_inputs = type(rows).join, []
    monkeypatch.setattr(
        type(rows),
        "join",
        lambda left, *args: left_inputs.append(left) or original_join(left, *args),
    )
    match_count = join_sparse(rows, table, "key", "left_semi").count()
    assert (
        match_count <= left_inputs[-1].count() < 1.5 * match_count < rows.count() / 10
    )


def test_rejects_mismatched_key_types_and_unsupported_join_types(rows, table):
    with pytest.raises(TypeError, match="same type"):
        join_sparse(rows.withColumn("key", F.col("key").cast("int")), table, "key")
    with pytest.raises(ValueError, match="not full"):
        join_sparse(rows, table, "key", "full")
