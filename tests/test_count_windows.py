import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logweir.operators.count_windows import count_window, two_stage_count_window
from logweir.operators.totals import max_of, sum_of
from logweir.plans.drills import CrashAfterAppend, FaultInjector
from logweir.sinks.files import BatchTable
from logweir.sources.tables import INT_ELEMENTS
from logweir.streaming.count_windows import (
    start_count_windows,
    start_two_stage_count_windows,
)
from logweir.streaming.runner import run_with_restarts
from tests.support import assert_rows_equal, split_into_batches

RECORDS = [(seq * 7, random.Random(seq).randrange(-9, 40)) for seq in range(90)]


def compute_expected_sums(records, window_size, key_fn):
    """Return the key, window index, last seq and sum of each full window, in completion order."""
    values_by_key, results = defaultdict(list), []
    for seq, val in records:
        values = values_by_key[key_fn(val)]
        values.append(val)
        if len(values) % window_size == 0:
            results.append(
                (
                    *key_fn(val),
                    len(values) // window_size - 1,
                    seq,
                    sum(values[-window_size:]),
                )
            )
    return results


def totals():
    return {"last_seq": max_of("seq"), "total": sum_of("val")}


def test_incomplete_window_is_not_emitted(spark):
    assert_rows_equal(
        count_window(spark.range(25), 10, ["id"], {"top": max_of("id")}),
        [(0, 9), (1, 19)],
    )


def test_windows_are_counted_per_key(spark):
    df = spark.range(45).withColumn("parity", F.col("id") % 2)
    windows_df = count_window(df, 10, ["id"], {"top": max_of("id")}, ["parity"])
    assert_rows_equal(windows_df, [(0, 0, 18), (0, 1, 38), (1, 0, 19), (1, 1, 39)])


def test_two_stage_window_size_is_product_of_stage_sizes(spark):
    df = spark.range(10_000).withColumn("parity", F.col("id") % 2)
    windows_df = two_stage_count_window(
        df, 10, 10, ["id"], {"top": max_of("id")}, ["parity"]
    )
    assert_rows_equal(windows_df, [(n, 100 * n + 99) for n in range(100)])


@pytest.mark.parametrize("keyed", [False, True])
def test_stream_preserves_incomplete_windows_across_restarts(spark, feed, keyed):
    output = BatchTable(feed.output)
    keys = {"negative": F.col("val") < 0} if keyed else None
    feed.run(
        INT_ELEMENTS,
        split_into_batches(RECORDS, 0, 8, 9, 43),
        lambda stream_df: start_count_windows(
            stream_df, 4, ["seq"], totals(), output, feed.checkpoint, keys
        ),
    )
    assert_rows_equal(
        output.read(spark),
        compute_expected_sums(RECORDS, 4, lambda val: (val < 0,) if keyed else ()),
    )


def test_two_stage_stream_recovers_from_crash_between_write_and_commit(spark, feed):
    output = CrashAfterAppend(feed.output, FaultInjector())
    keys = {"negative": F.col("val") < 0}
    restarts = 0
    for batch in split_into_batches(RECORDS, 20, 47):
        feed.add(INT_ELEMENTS, batch)
        stream_df = INT_ELEMENTS.stream(spark, feed.source)
        restarts += run_with_restarts(
            lambda: start_two_stage_count_windows(
                stream_df, 4, 3, ["seq"], totals(), output, feed.checkpoint, keys
            ),
            attempts=3,
            pause_seconds=0,
        )
    first_stage = [
        result[-2:]
        for result in compute_expected_sums(RECORDS, 4, lambda val: (val < 0,))
    ]
    assert restarts == 1
    assert_rows_equal(
        output.read(spark), compute_expected_sums(first_stage, 3, lambda val: ())
    )
