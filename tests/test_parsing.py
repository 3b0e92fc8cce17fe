"""Tests for log and payload parsing. The malformed lines are synthetic."""

import pytest
from pyspark.errors import PySparkException

from logweir.logs.metrics import MonitorRule, to_metrics, count_errors_by_window
from logweir.logs.parsing import parse_logs, get_rejected_lines
from logweir.payloads import (
    get_invalid_lines,
    parse_payloads,
    aggregate_volume_by_timestamp,
)
from logweir.sources.tables import ACCESS_LOG, PAYLOAD_LINES
from tests.support import (
    make_messages,
    assert_rows_equal,
    timestamp_at,
    make_df,
    make_log_line,
    collect_tuples,
)

T = str(timestamp_at(1))
VALID_LINES = {
    f"{T},error,x,,": ("error", "x"),
    f"{T},,x": ("", "x"),
    f"{T}, Error , \n": (" Error ", " \n"),
    f'{T},"a,b"': ('"a', 'b"'),
}
REJECTED_LINES = {
    None: "blank",
    " \t\r\n": "blank",
    ",,": "field_count",
    f"{T},error,": "field_count",
    f"{T},error,a,b": "field_count",
    ",error,x": "bad_time",
    "2025-3-3 00:00:01,error,x": "bad_time",
    "2025-02-30 00:00:01,error,x": "bad_time",
    "2025-03-03 24:00:00,error,x": "bad_time",
    f"{T}.0,error,x": "bad_time",
}


def test_every_line_is_parsed_or_rejected_with_reason(spark):
    messages = make_df(
        spark, make_messages([*VALID_LINES, *REJECTED_LINES]), ACCESS_LOG
    )
    entries = parse_logs(messages, "drop").select("event_time", "event_type", "content")
    assert_rows_equal(
        entries, [(timestamp_at(1), *fields) for fields in VALID_LINES.values()]
    )
    assert_rows_equal(
        get_rejected_lines(messages).select("line", "reason"), REJECTED_LINES.items()
    )


def test_default_mode_drops_malformed_lines_but_raises_on_invalid_timestamp_at_any_level(
    spark,
):
    lines = [make_log_line(1), "two,fields", None]
    assert parse_logs(make_df(spark, make_messages(lines), ACCESS_LOG)).count() == 1
    with pytest.raises(PySparkException, match="nonsense,info,x"):
        count_errors_by_window(
            parse_logs(
                make_df(spark, make_messages([*lines, "nonsense,info,x"]), ACCESS_LOG)
            )
        ).collect()


def test_parse_logs_rejects_unknown_error_mode(spark):
    with pytest.raises(ValueError):
        parse_logs(make_df(spark, [], ACCESS_LOG), "ignore")


def test_ids_are_deterministic_and_unique_per_partition_and_offset(spark):
    positions = [(1, 11), (11, 1), (0, 2**63 - 1), (0, -1), (2**40, 0)]
    messages = make_df(
        spark,
        [
            (*position, timestamp_at(0), None, make_log_line(1))
            for position in positions
        ],
        ACCESS_LOG,
    )
    ids = collect_tuples(parse_logs(messages).select("uuid"))
    assert len(set(ids)) == len(positions)
    assert_rows_equal(parse_logs(messages.repartition(3)).select("uuid"), ids)


def test_alerts_only_when_count_exceeds_threshold(spark):
    lines = (
        [make_log_line(4)] * 5
        + [make_log_line(5, "ERROR")] * 6
        + [make_log_line(4, " error"), make_log_line(10, "info")]
    )
    metrics = to_metrics(
        count_errors_by_window(
            parse_logs(make_df(spark, make_messages(lines), ACCESS_LOG))
        )
    )
    assert_rows_equal(
        metrics,
        [(str(timestamp_at(0)), 5000, 5, False), (str(timestamp_at(5)), 5000, 6, True)],
    )


@pytest.mark.parametrize(
    "settings",
    [{"window_ms": 0}, {"window_ms": 1500}, {"delay_ms": -1}, {"threshold": -1}],
)
def test_monitor_rule_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MonitorRule(**settings)


def test_payload_size_is_summed_in_utf16_code_units_per_timestamp(spark):
    lines = make_df(
        spark,
        list(enumerate(["1000,ab", "1000,cde", "1999,x,ignored", "2000,a😀", "-1,,x"])),
        PAYLOAD_LINES,
    )
    assert_rows_equal(
        aggregate_volume_by_timestamp(parse_payloads(lines)),
        [(1000, 0, 5, 2), (1999, 0, 1, 1), (2000, 2000, 3, 1), (-1, -2000, 0, 1)],
    )


@pytest.mark.parametrize(
    ("line", "status"),
    [
        ("1000", "missing_field"),
        ("1000,,", "missing_field"),
        (" 12,x", "bad_number"),
        (f"{2**63},x", "bad_number"),
    ],
)
def test_invalid_payload_line_raises_by_default(spark, line, status):
    lines = make_df(spark, [(1, line)], PAYLOAD_LINES)
    assert_rows_equal(get_invalid_lines(lines), [(1, line, status)])
    with pytest.raises(PySparkException, match="invalid payload line"):
        parse_payloads(lines).count()
