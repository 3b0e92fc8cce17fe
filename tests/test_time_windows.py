from pyspark.sql import functions as F

from logweir.operators.time_windows import aggregate_tumbling_windows
from logweir.operators.totals import count_rows, sum_of
from logweir.sources.tables import TIMED_EVENTS
from logweir.streaming.runner import start_file_sink
from tests.support import assert_rows_equal, split_into_batches, make_df


def test_windows_are_half_open_and_sums_do_not_overflow(spark):
    records = [
        (0, -1, None, None),
        (1, 0, None, 2**31 - 1),
        (2, 9, None, 2**31 - 1),
        (3, 10, None, 1),
        (4, 10, 7, 1),
    ]
    aggregates = {"rows": count_rows(), "total": sum_of("val")}
    assert_rows_equal(
        aggregate_tumbling_windows(
            make_df(spark, records, TIMED_EVENTS),
            F.col("event_time_ms"),
            10,
            aggregates,
            ["source_id"],
        ),
        [
            (None, -10, 1, None),
            (None, 0, 2, 2**32 - 2),
            (None, 10, 1, 1),
            (7, 10, 1, 1),
        ],
    )


def test_stream_handles_event_times_before_epoch_and_beyond_timestamp_range(
    spark, feed
):
    def start_query(events):
        windows = aggregate_tumbling_windows(
            events, F.col("event_time_ms"), 7, {"rows": count_rows()}, delay_ms=5
        )
        return start_file_sink(windows, feed.output, feed.checkpoint)

    records = [(seq, time, None, None) for seq, time in enumerate([-14, -3, -8, 2**62])]
    feed.run(TIMED_EVENTS, split_into_batches(records, 2), start_query)
    assert_rows_equal(spark.read.parquet(feed.output), [(-14, 2), (-7, 1)])
    assert spark.read.format("statestore").load(feed.checkpoint).count() == 1
