import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logweir.operators.totals import count_rows
from logweir.operators.user_functions import (
    Aggregator,
    aggregate_windows,
    flat_map,
    flat_map_python,
    process_windows,
)
from logweir.operators.value_statistics import median_and_longest_increasing_run
from logweir.sinks.files import BatchTable
from logweir.sources.tables import TIMED_EVENTS
from logweir.streaming.carry import load_saved_state
from logweir.streaming.time_windows import (
    TumblingWindowSpec,
    finish_window_function,
    start_tumbling_aggregation,
    start_window_function,
)
from tests.support import assert_rows_equal, split_into_batches, make_df, collect_tuples

ORDER_COLUMNS = ["event_time_ms", "seq"]
_RANDOM = random.Random(0)
RECORDS = [
    (
        seq,
        _RANDOM.choice([3, 3, _RANDOM.randrange(-20, 30)]),
        _RANDOM.choice([7, 7, None]),
        _RANDOM.choice([None, *range(6)]),
    )
    for seq in range(300)
]

pytestmark = pytest.mark.usefixtures("tiny_arrow_batches")


def group_by_window(records) -> dict[tuple, list]:
    groups = defaultdict(list)
    for _, time, source, val in sorted(
        records, key=lambda record: (record[1], record[0])
    ):
        groups[source, time - time % 10].append(val)
    return groups


def test_flat_map_casts_records_to_given_schema(spark):
    df = make_df(spark, [("1 2",), (None,), ("3",)], "text string")
    result = flat_map(
        df,
        lambda lines: F.transform(
            F.split(lines.text, " "), lambda word: F.struct(word)
        ),
        "n int",
    )
    assert result.dtypes == [("n", "int")]
    assert_rows_equal(result, [(1,), (2,), (3,)])


def test_flat_map_python_can_yield_no_rows_or_exceed_batch_size(spark):
    df = make_df(spark, [("a", 0), (None, 2), ("c", 25_000)], "name string, copies int")
    result = flat_map_python(
        df,
        lambda name, copies: ((name, n) for n in range(copies)),
        "name string, n int",
    )
    assert_rows_equal(result.groupBy("name").count(), [(None, 2), ("c", 25_000)])


def test_aggregator_processes_each_value_once_across_tasks_and_batches(spark):
    mean = Aggregator(
        create=lambda: (0, 0),
        add=lambda state, values: (
            state[0] + sum(values.tolist()),
            state[1] + len(values),
        ),
        merge=lambda left, right: (left[0] + right[0], left[1] + right[1]),
        result=lambda state: (state[0] / state[1] if state[1] else None,),
        schema="mean double",
    )
    records = [*RECORDS, (999, 500, 1, None)]
    expected = []
    for group_key, values in group_by_window(records).items():
        non_null_values = [val for val in values if val is not None]
        expected.append(
            (
                *group_key,
                len(values),
                statistics.fmean(non_null_values) if non_null_values else None,
            )
        )
    df = make_df(spark, records, TIMED_EVENTS).repartition(3)
    assert_rows_equal(
        aggregate_windows(
            df, F.col("event_time_ms"), 10, F.col("val"), mean, ["source_id"]
        ),
        expected,
    )


def compute_expected_medians_and_increases(records) -> list[tuple]:
    expected = []
    for group_key, values in group_by_window(
        record for record in records if record[-1] is not None
    ).items():
        run_lengths = [1]
        for previous, current in zip(values, values[1:]):
            run_lengths.append(run_lengths[-1] + 1 if current > previous else 1)
        expected.append(
            (
                *group_key,
                len(values),
                float(statistics.median(values)),
                max(run_lengths),
            )
        )
    return expected


def test_window_function_receives_keys_window_bounds_and_rows(spark):
    def collect_ordered_values(keys, window, df):
        return df.groupBy(*keys, *window).agg(
            F.sort_array(F.collect_list(F.struct(*ORDER_COLUMNS, "val")))["val"]
        )

    result = process_windows(
        make_df(spark, RECORDS, TIMED_EVENTS),
        F.col("event_time_ms"),
        10,
        collect_ordered_values,
        ["source_id"],
    )
    assert_rows_equal(
        result,
        [
            (key, start, start + 10, values)
            for (key, start), values in group_by_window(RECORDS).items()
        ],
    )


def test_window_function_handles_skewed_window_sizes(spark):
    large_window_records = [
        (1000 + n, 40 + n % 10, 7, n // 10 % 7000 if n % 10 == 3 else n * 7919 % 1009)
        for n in range(300_000)
    ]
    df = make_df(spark, RECORDS + large_window_records, TIMED_EVENTS)
    window_function = median_and_longest_increasing_run("val", ORDER_COLUMNS)
    result = process_windows(
        df, F.col("event_time_ms"), 10, window_function, ["source_id"]
    )
    assert_rows_equal(
        result, compute_expected_medians_and_increases(RECORDS + large_window_records)
    )


@pytest.mark.parametrize("places", [(7, 41), (60,)])
def test_streaming_window_function_retains_only_open_window_rows_in_state(
    spark, feed, places
):
    records = [(seq, seq - seq * 5 % 7, *rest) for seq, _, *rest in RECORDS[:75]]
    on_time = [
        row
        for n, row in enumerate(records)
        if all(time // 10 <= row[1] // 10 for _, time, *_ in records[:n])
    ]
    output = BatchTable(feed.output)
    job_args = (
        TumblingWindowSpec("event_time_ms", 10, ["seq"], ["source_id"]),
        median_and_longest_increasing_run("val", ORDER_COLUMNS),
        output,
    )
    feed.run(
        TIMED_EVENTS,
        split_into_batches(records, *places),
        lambda stream: start_window_function(stream, *job_args, feed.checkpoint),
    )
    assert_rows_equal(
        load_saved_state(spark, feed.checkpoint)[0].rows,
        [row for row in on_time if row[1] >= 70],
    )
    finish_window_function(spark, *job_args, feed.checkpoint)
    assert len(on_time) < len(records)
    assert_rows_equal(
        output.read(spark), compute_expected_medians_and_increases(on_time)
    )


def test_streaming_tumbling_aggregation_retains_only_open_windows_after_multi_day_batch(
    spark, feed
):
    records = [(n, n * 600_000, n % 3, 0) for n in range(500)] + [
        (500, 499 * 600_000 - 1, 7, 0),
        (501, 0, 7, 0),
    ]
    output = BatchTable(feed.output)
    window_spec = TumblingWindowSpec(
        "event_time_ms", 10_000, ["seq"], ["source_id"], 10_000
    )
    aggregates = {"n": count_rows()}
    feed.run(
        TIMED_EVENTS,
        [records],
        lambda stream: start_tumbling_aggregation(
            stream, window_spec, aggregates, output, feed.checkpoint
        ),
    )
    assert_rows_equal(
        load_saved_state(spark, feed.checkpoint)[0].rows,
        [(1, 299_400_000, 1), (7, 299_390_000, 1)],
    )
    assert sorted(collect_tuples(output.read(spark)), key=lambda row: row[1]) == [
        (s, t, 1) for _, t, s, _ in records[:499]
    ]
