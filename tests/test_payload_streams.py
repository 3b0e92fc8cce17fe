"""Tests for streaming jobs on the timestamped text feed. The malformed line is synthetic."""

import os
from pathlib import Path

from logweir.sinks.files import BatchTable
from logweir.sources.tables import PAYLOAD_LINES
from logweir.sources.text_files import read_text_feed
from logweir.streaming.payload_windows import (
    finish_corrections,
    finish_payload_windows,
    firing_table,
    start_corrections,
    start_payload_windows,
    volume_table,
)
from logweir.streaming.runner import wait_for
from tests.support import assert_rows_equal, split_into_batches, session_setting


def test_volume_per_timestamp_is_written_once_on_window_close(spark, feed):
    lines = list(
        enumerate(
            [
                "1000,ab",
                "1999,x",
                "1000,cde",
                "oops",
                "2000,y",
                "1000,late",
                "1999,late",
                "2000,z",
            ]
        )
    )
    feed.run(
        PAYLOAD_LINES,
        split_into_batches(lines, 2, 6),
        lambda stream: start_payload_windows(
            stream, feed.output, feed.checkpoint, on_error="quarantine"
        ),
    )
    closed_window_rows = [(1000, 0, 5, 2), (1999, 0, 1, 1)]
    assert_rows_equal(volume_table(feed.output).read(spark), closed_window_rows)
    assert_rows_equal(
        BatchTable(f"{feed.output}/quarantine").read(spark),
        [(3, "oops", "missing_field")],
    )
    finish_payload_windows(spark, feed.output, feed.checkpoint)
    assert_rows_equal(
        volume_table(feed.output).read(spark), [*closed_window_rows, (2000, 2000, 2, 2)]
    )


def test_corrections_continue_across_restarts_until_allowed_lateness_expires(
    spark, feed
):
    times = [100, 100, 2000, 100, 500, 2999, 100, 500, 3000, 100]
    batches = split_into_batches(
        [(seq, f"{time},x") for seq, time in enumerate(times)], 1, 5, 9
    )
    feed.run(
        PAYLOAD_LINES,
        batches,
        lambda stream: start_corrections(stream, feed.output, feed.checkpoint),
    )
    closed_window_rows = [
        (100, 1, "on_time", 2),
        (100, 2, "late", 3),
        (100, 3, "late", 4),
        (500, 1, "late", 1),
        (500, 2, "late", 2),
    ]
    assert_rows_equal(
        firing_table(feed.output).read(spark).drop("payload_size"), closed_window_rows
    )
    assert_rows_equal(
        BatchTable(f"{feed.output}/dropped").read(spark), [(9, 100, "100,x")]
    )
    finish_corrections(spark, feed.output, feed.checkpoint)
    open_window_rows = [(time, 1, "on_time", 1) for time in (2000, 2999, 3000)]
    assert_rows_equal(
        firing_table(feed.output).read(spark).drop("payload_size"),
        closed_window_rows + open_window_rows,
    )


def test_text_files_are_read_oldest_first_in_line_order_across_splits(spark, feed):
    files = {
        "b.txt": "".join(f"{n * 2000},kept\n{n * 2000 - 1},late\n" for n in range(200)),
        "a.txt": "0,late\n",
    }
    for file_index, (name, text) in enumerate(files.items()):
        Path(feed.source, name).write_text(text)
        os.utime(Path(feed.source, name), (file_index + 1, file_index + 1))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        wait_for(
            start_payload_windows(
                read_text_feed(spark, feed.source), feed.output, feed.checkpoint
            )
        )
    assert_rows_equal(
        volume_table(feed.output).read(spark),
        [(n * 2000, n * 2000, 4, 1) for n in range(199)],
    )
