import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from logweir.operators.ordering import (
    slice_by_fixed_width,
    find_first_positions,
    position,
    with_running_totals,
    slice_by_sampling,
    with_event_time_clock,
)
from logweir.operators.totals import count_rows, max_of, sum_of
from tests.support import assert_rows_equal, timestamp_at, make_df, collect_tuples

SCHEMA = "seq bigint, key string, val int"


def generate_records(count: int) -> list[tuple]:
    """Generate records with a hot key, a null key, null values and large sequence gaps."""
    rng = random.Random(count)
    seq_numbers = sorted(
        {
            rng.randrange(500) + rng.choice([-(2**62), 0, 2**20, 2**62])
            for _ in range(count)
        }
    )
    return [
        (
            seq,
            rng.choice(["hot"] * 5 + ["a", "b", None]),
            rng.choice([None, rng.randrange(-9, 9)]),
        )
        for seq in seq_numbers
    ]


@pytest.mark.parametrize("slices", [1, 3, 1000, "by key", "blocks"])
def test_running_totals_are_independent_of_slicing(spark, slices):
    records = generate_records(200)
    groups = defaultdict(list)
    for record in records:
        groups[record[1]].append(record)
    expected = []
    for group in groups.values():
        values = [val for _, _, val in group]
        for count, record in enumerate(group, 1):
            non_null = [val for val in values[:count] if val is not None]
            next_value = values[count] if count < len(values) else None
            expected.append(
                (
                    *record,
                    count,
                    sum(non_null) if non_null else None,
                    max(non_null, default=None),
                    next_value,
                )
            )

    df = make_df(spark, records, SCHEMA).repartition(5)
    if slices == "blocks":
        order = slice_by_fixed_width("seq")
    else:
        order = (
            ["seq"]
            if slices == "by key"
            else slice_by_sampling(df, ["seq"], slices=slices)
        )
    totals = {"n": count_rows(), "total": sum_of("val"), "top": max_of("val")}
    assert_rows_equal(
        with_running_totals(
            df, order, totals, ["key"], upcoming={"following": F.col("val")}
        ),
        expected,
    )


def test_event_time_clock_is_max_time_of_preceding_rows(spark):
    df = make_df(
        spark, [(1, 50), (2, 20), (5, 70), (9, 70), (10, 0)], "seq bigint, time bigint"
    )
    assert_rows_equal(
        with_event_time_clock(df, F.col("time"), ["seq"]).drop("time"),
        [(1, None), (2, 50), (5, 50), (9, 70), (10, 70)],
    )


def test_slices_stay_balanced_under_key_and_timestamp_skew(spark):
    is_hot = F.col("id") % 10 > 0
    df = spark.range(20_000).select(
        F.when(~is_hot, F.col("id")).alias("key"),
        F.when(is_hot, F.lit(timestamp_at(0.000001)))
        .otherwise(F.timestamp_seconds("id"))
        .alias("time"),
        "id",
    )
    order = slice_by_sampling(df, ["time", "id"], ["key"], slices=20)
    sizes = [
        size
        for _, size in collect_tuples(
            order.with_slice(df, "slice").groupBy("slice").count()
        )
    ]
    assert len(sizes) == 20
    assert max(sizes) < 2000


def test_running_totals_handle_empty_input(spark):
    assert with_running_totals(
        make_df(spark, [], SCHEMA), ["seq"], {"n": count_rows()}
    ).isEmpty()


@pytest.mark.parametrize("order", ["seq", []])
def test_position_requires_non_empty_column_list(order):
    with pytest.raises(ValueError, match="list of column names"):
        position(order)


def test_first_positions_are_exact_on_ties_and_at_bit_split_boundaries(spark):
    rng = random.Random(0)
    seconds = [-2147.483649, -0.000001, 0, 2147.483647, 2147.483648]
    offsets = [-(2**63), -1, 0, 2**32 - 1, 2**32, 2**63 - 1]
    times = [datetime(1970, 1, 1) + timedelta(seconds=second) for second in seconds]
    records = [
        (n % 100, rng.choice(times), rng.randrange(2), rng.choice(offsets))
        for n in range(400)
    ]
    df = make_df(
        spark, records, "key bigint, time timestamp, part bigint, offset bigint"
    )
    conditions = {"any": F.lit(True), "positive": F.col("offset") > 0}
    expected = []
    for key in range(100):
        key_positions = [record[1:] for record in records if record[0] == key]
        expected.append(
            (
                key,
                4,
                min(key_positions),
                min((pos for pos in key_positions if pos[2] > 0), default=None),
            )
        )
    assert_rows_equal(
        find_first_positions(
            df, ["key"], ["time", "part", "offset"], conditions, {"n": count_rows()}
        ),
        expected,
    )
