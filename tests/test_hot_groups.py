"""Test the code paths for large or skewed data on small inputs by lowering the thresholds that select them."""

import random

import pytest
from pyspark.sql import functions as F

from logweir.logs.alerts import evaluate_rules
from logweir.logs.parsing import parse_logs
from logweir.operators import lookup, ranges
from logweir.operators.components import connected_components
from logweir.sources.tables import ACCESS_LOG, ALERT_RULES
from tests.support import (
    make_messages,
    assert_rows_equal,
    timestamp_at,
    make_df,
    make_log_line,
    collect_tuples,
    session_setting,
)


@pytest.fixture
def nothing_fits(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_TASK", 20)
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield


def test_non_broadcast_summary_join_spreads_hot_key_across_partitions(
    spark, nothing_fits
):
    records = [(n, None if n % 10 else n % 30) for n in range(600)]
    df = make_df(spark, records, "id int, key int")
    summary_df = df.groupBy("key").agg(F.count("*").alias("row_count"))
    joined_df = lookup.join_summary(df, summary_df, ["key"], ["id"])
    assert_rows_equal(
        joined_df, [(n, key, 540 if key is None else 20) for n, key in records]
    )
    hot_key_partitions = {
        partition_id
        for key, partition_id in collect_tuples(
            joined_df.select("key", F.spark_partition_id())
        )
        if key is None
    }
    assert len(hot_key_partitions) > 1


def test_broadcast_check_uses_uncompressed_size(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 100_000)
    assert lookup.fits_broadcast(
        spark.range(100).select("id", F.lit("x").alias("text"))
    )
    assert not lookup.fits_broadcast(
        spark.range(100).select(F.struct(F.repeat(F.lit("x"), 2000)).alias("nested"))
    )


def test_rules_produce_same_alerts_without_broadcast(spark, nothing_fits):
    entries_df = parse_logs(
        make_df(
            spark,
            make_messages([make_log_line(1), make_log_line(1), make_log_line(6)]),
            ACCESS_LOG,
        )
    )
    rules_df = make_df(
        spark,
        [
            (1, "ERROR", None, 5, 1),
            (2, "error", "web-1", 10, 0),
            (3, "error", "all", 5, 0),
        ],
        ALERT_RULES,
    )
    assert_rows_equal(
        evaluate_rules(entries_df, rules_df),
        [
            (1, timestamp_at(0), timestamp_at(5), 2),
            (2, timestamp_at(0), timestamp_at(10), 3),
        ],
    )


def test_long_range_is_exploded_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ranges, "NUMBERS_PER_CHUNK", 7)
    exploded_df = ranges.explode_range(
        make_df(spark, [(3, 100), (5, 4)], "low bigint, high bigint"),
        "low",
        "high",
        "n",
    )
    assert_rows_equal(exploded_df, [(3, 100, n) for n in range(3, 101)])
    assert exploded_df.select(F.spark_partition_id()).distinct().count() > 1


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 160)),
        (900, 900),
        (7, 7),
    ]
    roots_df = connected_components(make_df(spark, edges, "a int, b int"), "a", "b")
    assert_rows_equal(
        roots_df,
        [
            *((node, 0) for node in range(1, 40)),
            *((node, 100) for node in [*range(101, 160), 500]),
        ],
    )
