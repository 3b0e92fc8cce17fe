import random

import pytest
from pyspark.sql import functions as F

from logweir.operators.lateness import (
    arrived_after,
    compute_corrected_firings,
    mark_late,
    with_partition_closings,
)
from logweir.operators.totals import count_rows
from tests.support import assert_rows_equal, make_df

SCHEMA = "seq bigint, part int, time bigint"


def generate_records() -> list[tuple]:
    """Generate records with jittered event times that cross zero and twice jump by thousands of windows."""
    rng = random.Random(1)
    return [
        (
            seq,
            rng.randrange(3),
            seq - 40 + seq // 100 * 50_000 - rng.choice([0, 0, 4, 11, 26]),
        )
        for seq in range(300)
    ]


@pytest.mark.parametrize(
    ("size", "delay", "allowed"), [(5, 10, 0), (5, 0, 3), (4, 7, 6), (1, 0, 1)]
)
def test_lateness_labels_match_row_by_row_reference(spark, size, delay, allowed):
    expected, max_event_time = [], float("-inf")
    for seq, partition_id, event_time in generate_records():
        close_time = event_time - event_time % size + size + delay
        label = (
            "on_time"
            if max_event_time < close_time
            else "late" if max_event_time < close_time + allowed else "dropped"
        )
        expected.append((seq, partition_id, event_time, label))
        max_event_time = max(max_event_time, event_time)
    assert_rows_equal(
        mark_late(
            make_df(spark, generate_records(), SCHEMA),
            F.col("time"),
            ["seq"],
            size,
            delay,
            allowed,
        ),
        expected,
    )


@pytest.mark.parametrize(("size", "delay"), [(5, 10), (6, 4)])
def test_partition_watermarks_match_row_by_row_reference(spark, size, delay):
    expected = []
    max_event_times = [float("-inf")] * 3
    for seq, partition_id, event_time in generate_records():
        closed_by_partition = [
            max_time >= event_time - event_time % size + size + delay
            for max_time in max_event_times
        ]
        expected.append(
            (
                seq,
                any(closed_by_partition),
                closed_by_partition[partition_id],
                all(closed_by_partition),
            )
        )
        max_event_times[partition_id] = max(max_event_times[partition_id], event_time)
    result_df = with_partition_closings(
        make_df(spark, generate_records(), SCHEMA),
        F.col("time"),
        ["seq"],
        size,
        delay,
        "part",
    )
    assert_rows_equal(
        result_df.select(
            "seq",
            *(
                arrived_after(["seq"], f"by_{policy}")
                for policy in ("any", "own", "all")
            ),
        ),
        expected,
    )


def test_each_late_row_fires_a_correction(spark):
    event_times = [100, 100, 2000, 100, 500, 2999, 100, 3000, 100]
    labeled_df = mark_late(
        make_df(spark, list(enumerate(event_times)), "seq int, time bigint"),
        F.col("time"),
        ["seq"],
        2000,
        0,
        1000,
    )
    firings_df = compute_corrected_firings(
        labeled_df, ["seq"], {"rows": count_rows()}, ["time"]
    )
    assert_rows_equal(
        firings_df.where("time < 2000"),
        [
            (100, 1, "on_time", 2),
            (100, 2, "late", 3),
            (100, 3, "late", 4),
            (500, 1, "late", 1),
        ],
    )
