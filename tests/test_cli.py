import inspect
from pathlib import Path

import pytest

from logweir.cli import main
from logweir.plans.catalog import discover_queries
from logweir.sinks.files import BatchTable
from logweir.sources.tables import (
    ACCESS_LOG,
    INDEX_DOCS,
    INT_ELEMENTS,
    PAYLOAD_LINES,
    PEOPLE,
    TIMED_EVENTS,
)
from tests.support import make_messages, assert_rows_equal, timestamp_at, make_log_line

pytestmark = pytest.mark.usefixtures("spark")


def run_stream(feed, command: str, *options: str) -> None:
    path_args = [
        "--source",
        feed.source,
        "--output",
        feed.output,
        "--checkpoint",
        feed.checkpoint,
    ]
    main([command, *path_args, "--once", *options])


def test_monitor_with_custom_rule(spark, feed, capsys):
    rule_args = [
        "--level",
        "warn",
        "--window-ms",
        "7000",
        "--threshold",
        "0",
        "--delay-ms",
        "0",
    ]
    feed.add(
        ACCESS_LOG,
        make_messages(
            [make_log_line(6, "WARN"), make_log_line(6), make_log_line(60, "warn")]
        ),
    )
    run_stream(feed, "monitor", *rule_args)
    assert_rows_equal(
        BatchTable(f"{feed.output}/alerts").read(spark),
        [(str(timestamp_at(4)), 7000, 1)],
    )
    main(["open-windows", "--checkpoint", feed.checkpoint])
    assert capsys.readouterr().out.count("true") == 1


def test_early_fire(spark, feed):
    feed.add(TIMED_EVENTS, [(n, n, None, None) for n in range(3)])
    run_stream(feed, "early-fire", "--every-rows", "2", "--finish")
    assert_rows_equal(
        BatchTable(feed.output).read(spark).select("reason", "row_count"),
        [("count", 2), ("final", 3)],
    )


def test_count_windows_with_key_expression(spark, feed):
    feed.add(INT_ELEMENTS, list(enumerate([-3, 4, -1, 5, 2])))
    run_stream(feed, "count-windows", "--size", "2", "--key", "val % 2")
    assert_rows_equal(
        BatchTable(feed.output).read(spark), [(-1, 0, 2, -1), (0, 0, 4, 4)]
    )


def test_payload_windows(spark, feed):
    feed.add(PAYLOAD_LINES, [(1, "5,abc")])
    run_stream(feed, "payload-windows", "--finish")
    assert_rows_equal(BatchTable(f"{feed.output}/volumes").read(spark), [(5, 0, 3, 1)])


def test_payload_corrections_from_text_files(spark, feed):
    Path(feed.source, "feed.txt").write_text("5,a\n2400,b\n5,c\n2500,d\n5,e\n")
    run_stream(feed, "payload-corrections", "--format", "text", "--allowed-ms", "500")
    assert_rows_equal(
        BatchTable(f"{feed.output}/firings").read(spark),
        [(5, 1, "on_time", 1, 1), (5, 2, "late", 2, 2)],
    )


def test_sql(spark, feed):
    feed.add(PEOPLE, [("2020", "kim", 33)] * 3)
    path_args = ["--source", feed.source, "--output", feed.output]
    main(
        [
            "sql",
            *path_args,
            "--table",
            "t1",
            "--schema",
            PEOPLE.schema,
            "select name, age, info from t1",
        ]
    )
    assert_rows_equal(spark.read.parquet(feed.output), [("kim", 33, "2020")] * 3)


def test_scan_index(spark, feed, tables):
    feed.add(INDEX_DOCS, [("a", "people_v1", 0, "s", 1, False, '{"age": 7}')])
    path_args = [
        "--source",
        feed.source,
        "--output",
        feed.output,
        "--mappings",
        f"{tables}/index_mappings.parquet",
    ]
    main(["scan-index", *path_args, "--alias", "people", "--fields", "age"])
    assert_rows_equal(spark.read.parquet(feed.output), [("people_v1", 0, "a", 7)])


def test_catalog_queries_run_by_name(spark, feed, tables):
    main(["query", "tumble_counts", "--tables", tables, "--output", feed.output])
    assert spark.read.parquet(feed.output).columns == [
        "window_start_ms",
        "window_end_ms",
        "row_count",
    ]
    assert all(
        len(inspect.signature(query).parameters) == 2
        for query in discover_queries().values()
    )


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("backfill --source logs/raw --output logs/", "must not contain"),
        ("early-fire --source a --output b --checkpoint c --finish", "needs --once"),
    ],
)
def test_rejects_unsafe_or_invalid_options(capsys, command, complaint):
    with pytest.raises(SystemExit):
        main(command.split())
    assert complaint in capsys.readouterr().err
