"""Tests for batch loads. The malformed lines are synthetic."""

import pytest

from logweir.logs import loads
from logweir.sources.tables import ACCESS_LOG
from tests.support import (
    make_messages,
    assert_rows_equal,
    timestamp_at,
    make_df,
    make_log_line,
)

SECONDS_PER_DAY = 86_400


def test_load_entries_quarantines_invalid_timestamps(spark, feed):
    messages = make_df(
        spark, make_messages([make_log_line(1), "soon,info,x", "short"]), ACCESS_LOG
    )
    assert loads.load_entries(messages, feed.output, "quarantine").count() == 1
    assert_rows_equal(
        spark.read.parquet(f"{feed.output}/quarantine").select("line"),
        [("soon,info,x",)],
    )


@pytest.mark.parametrize(
    ("lines", "accepted", "rejected"),
    [([make_log_line(1), None, "short"], 1, 2), ([], 0, 0)],
)
def test_quarantine_reports_accepted_and_rejected_counts(
    spark, feed, lines, accepted, rejected
):
    result = loads.quarantine_messages(
        make_df(spark, make_messages(lines), ACCESS_LOG), feed.output
    )
    assert (result.accepted, result.rejected, result.messages.count()) == (
        accepted,
        rejected,
        rejected,
    )


def test_backfill_is_idempotent(spark, feed):
    feed.add(
        ACCESS_LOG,
        make_messages(
            [make_log_line(900, "info"), *[make_log_line(1)] * 6, "soon,info,x"]
        ),
    )
    for _ in range(2):
        loads.backfill(spark, feed.source, feed.output)
    row_counts = {
        name: spark.read.parquet(f"{feed.output}/{name}").count()
        for name in ("details", "quarantine", "metrics")
    }
    assert row_counts == {"details": 7, "quarantine": 1, "metrics": 1}
    assert_rows_equal(
        spark.read.parquet(f"{feed.output}/alerts"), [(str(timestamp_at(0)), 5000, 6)]
    )


def test_strict_load_fails_only_day_with_invalid_timestamp_and_reports_its_offset(
    spark, feed
):
    first_batch = [
        (0, 1, timestamp_at(0), None, make_log_line(0)),
        (0, 2, timestamp_at(1), None, "short"),
    ]
    second_batch = [
        (3, 4, timestamp_at(SECONDS_PER_DAY), None, make_log_line(SECONDS_PER_DAY)),
        (3, 5, timestamp_at(SECONDS_PER_DAY), None, "soon,info,x"),
        (0, 6, timestamp_at(2 * SECONDS_PER_DAY), None, make_log_line(0)),
    ]
    assert_rows_equal(
        loads.load_days_strict(make_df(spark, first_batch, ACCESS_LOG), feed.output),
        [(timestamp_at(0).date(), "published", 2, 1, 0, 1, None)],
    )
    assert_rows_equal(
        loads.load_days_strict(make_df(spark, second_batch, ACCESS_LOG), feed.output),
        [
            (timestamp_at(SECONDS_PER_DAY).date(), "failed", 2, 0, 1, 0, (3, 5)),
            (timestamp_at(2 * SECONDS_PER_DAY).date(), "published", 1, 0, 0, 1, None),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(f"{feed.output}/entries").select("msg_offset"), [(1,), (6,)]
    )


def test_strict_load_returns_report_when_all_days_fail(spark, feed):
    report = loads.load_days_strict(
        make_df(spark, make_messages(["soon,info,x"]), ACCESS_LOG), feed.output
    )
    assert_rows_equal(report.select("status", "published_rows"), [("failed", 0)])


def test_merge_applies_late_errors_to_old_windows_and_skips_merged_days(spark, feed):
    records = [
        (0, 1, timestamp_at(5), None, make_log_line(1)),
        (0, 2, timestamp_at(9), None, make_log_line(7)),
        (0, 3, timestamp_at(SECONDS_PER_DAY), None, make_log_line(2)),
    ]
    table = loads.get_merged_metric_table(spark, feed.output)
    assert loads.merge_daily_loads(make_df(spark, records[:2], ACCESS_LOG), table) == [
        "2025-03-03"
    ]
    assert loads.merge_daily_loads(make_df(spark, records, ACCESS_LOG), table) == [
        "2025-03-04"
    ]
    assert loads.merge_daily_loads(make_df(spark, records, ACCESS_LOG), table) == []
    assert_rows_equal(
        table.read(),
        [
            (str(timestamp_at(0)), 5000, 2, 2, timestamp_at(SECONDS_PER_DAY).date()),
            (str(timestamp_at(5)), 5000, 1, 1, timestamp_at(0).date()),
        ],
    )


def test_merge_backfills_missing_day(spark, feed):
    records = [
        (0, day, timestamp_at(day * SECONDS_PER_DAY), None, make_log_line(1))
        for day in range(4)
    ]
    table = loads.get_merged_metric_table(spark, feed.output)
    loads.merge_daily_loads(
        make_df(spark, [*records[:2], records[3]], ACCESS_LOG), table
    )
    assert loads.merge_daily_loads(make_df(spark, records, ACCESS_LOG), table) == [
        "2025-03-05"
    ]
    assert_rows_equal(
        table.read(),
        [(str(timestamp_at(0)), 5000, 4, 4, timestamp_at(3 * SECONDS_PER_DAY).date())],
    )
