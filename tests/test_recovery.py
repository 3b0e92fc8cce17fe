"""Tests for how jobs handle outages, permanent errors and misuse. Malformed lines and credentials are synthetic."""

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from logweir.cli import main
from logweir.errors import is_permanent_error
from logweir.logs.metrics import MonitorRule
from logweir.logs.redrive import LogArchive
from logweir.operators.totals import max_of, min_of
from logweir.plans.drills import CrashAfterAppend, FaultInjector
from logweir.sinks.files import BatchTable
from logweir.sinks.search import SearchSink
from logweir.sources.tables import ACCESS_LOG, INT_ELEMENTS
from logweir.streaming import search_delivery
from logweir.streaming.carry import describe_expressions
from logweir.streaming.count_windows import start_count_windows
from logweir.streaming.monitor import MonitorStores, run_monitor
from logweir.streaming.runner import run_with_restarts
from logweir.streaming.senders import start_retry_deduplication
from tests.support import (
    make_messages,
    assert_rows_equal,
    timestamp_at,
    make_df,
    make_log_line,
)

RUN_WITHOUT_BACKOFF = partial(run_with_restarts, attempts=5, pause_seconds=0)


def test_monitor_recovers_automatically_from_write_failure(spark, feed, caplog):
    stores = MonitorStores(
        *(
            CrashAfterAppend(
                f"{feed.output}/{n}", FaultInjector({0} if n == 0 else set())
            )
            for n in range(4)
        )
    )
    feed.add(ACCESS_LOG, make_messages([make_log_line(1), make_log_line(60, "info")]))
    run_monitor(
        spark,
        feed.source,
        stores,
        feed.checkpoint,
        interval=None,
        supervise=RUN_WITHOUT_BACKOFF,
    )
    assert caplog.text.count("restarting") == 1
    assert (stores.details.read(spark).count(), stores.metrics.read(spark).count()) == (
        2,
        1,
    )


def test_unreadable_source_is_retried(spark, feed, caplog):
    Path(feed.source, "0.parquet").write_text("cut short")
    with pytest.raises(StreamingQueryException):
        run_monitor(
            spark,
            feed.source,
            feed.output,
            feed.checkpoint,
            interval=None,
            supervise=partial(RUN_WITHOUT_BACKOFF, attempts=2),
        )
    assert caplog.text.count("restarting") == 1


def test_invalid_timestamp_fails_monitor_without_retry(spark, feed, caplog):
    feed.add(ACCESS_LOG, make_messages(["soon,info,x"]))
    with pytest.raises(StreamingQueryException, match="invalid time"):
        run_monitor(
            spark,
            feed.source,
            feed.output,
            feed.checkpoint,
            interval=None,
            supervise=RUN_WITHOUT_BACKOFF,
        )
    assert "restarting" not in caplog.text


def test_rejected_document_fails_delivery_without_retry(spark, feed, caplog):
    feed.add(ACCESS_LOG, make_messages([make_log_line(1)]))
    sink = SearchSink(
        lambda payload: {"errors": True, "items": [{"index": {"status": 400}}]}
    )
    messages = ACCESS_LOG.stream(spark, feed.source)
    with pytest.raises(StreamingQueryException, match="was refused"):
        RUN_WITHOUT_BACKOFF(
            lambda: search_delivery.start_search_delivery(
                messages, sink, feed.checkpoint
            )
        )
    assert "restarting" not in caplog.text


def test_connection_options_propagate_to_reader_search_cluster_and_quarantine(
    spark, feed, tmp_path, monkeypatch
):
    headers_path = tmp_path / "headers.json"

    def make_fake_transport(url, headers):
        return lambda payload: {
            "errors": not headers_path.write_text(json.dumps(headers))
        }

    monkeypatch.setattr(search_delivery, "HttpTransport", make_fake_transport)
    feed.add(ACCESS_LOG, make_messages([make_log_line(1), "soon,info,x"]))
    feed.add(ACCESS_LOG, make_messages(["unread,info,x"]))
    (tmp_path / "private").write_text("--header\nAuthorization=made up=\n")
    main(
        [
            *(
                "deliver",
                "--source",
                feed.source,
                "--search-url",
                "http://search.invalid",
                f"@{tmp_path}/private",
            ),
            *(
                "--checkpoint",
                feed.checkpoint,
                "--once",
                "--on-error",
                "quarantine",
                "--quarantine",
                feed.output,
            ),
            *(
                "--source-option",
                "pathGlobFilter=0.*",
                "--store-option",
                "compression=gzip",
            ),
        ]
    )
    assert json.loads(headers_path.read_text()) == {"Authorization": "made up="}
    quarantined = BatchTable(feed.output).read(spark)
    assert_rows_equal(quarantined.select("line"), [("soon,info,x",)])
    assert all(path.endswith(".gz.parquet") for path in quarantined.inputFiles())


def test_monitor_rejects_checkpoint_with_different_rule(spark, feed):
    run_monitor(spark, feed.source, feed.output, feed.checkpoint, interval=None)
    with pytest.raises(
        ValueError, match="belongs to a job with MonitorRule.level='error'"
    ):
        run_monitor(
            spark,
            feed.source,
            feed.output,
            feed.checkpoint,
            MonitorRule(level="warn"),
            interval=None,
        )
    assert not spark.streams.active


def test_out_of_order_batch_raises_permanent_error_with_position(spark, feed):
    output = BatchTable(feed.output)
    batches = [[(n, n) for n in numbers] for numbers in ((3, 4, 5), (0, 1, 2))]
    with pytest.raises(
        StreamingQueryException, match=r"\['seq'\] = \[0\], but the job is past \[5\]"
    ) as exc_info:
        feed.run(
            INT_ELEMENTS,
            batches,
            lambda stream: start_count_windows(
                stream, 2, ["seq"], {"top": max_of("val")}, output, feed.checkpoint
            ),
        )
    assert is_permanent_error(exc_info.value)
    assert_rows_equal(output.read(spark), [(0, 4)])


def test_retry_deduplication_rejects_out_of_order_message(spark, feed):
    output = BatchTable(feed.output)
    batches = [
        [(0, 1, timestamp_at(1000), "web-1", "a")],
        [(1, 0, timestamp_at(0), "web-1", "a")],
    ]
    with pytest.raises(StreamingQueryException, match="the job is past"):
        feed.run(
            ACCESS_LOG,
            batches,
            lambda stream: start_retry_deduplication(stream, output, feed.checkpoint),
        )


@pytest.mark.parametrize(
    "stray",
    [(0, 1, timestamp_at(1000), "web-1", "a"), (1, 0, timestamp_at(999), "web-1", "b")],
)
def test_retry_deduplication_fails_permanently_without_writing_out_of_order_batch(
    spark, feed, stray
):
    output = BatchTable(feed.output)
    first_message = (0, 1, timestamp_at(1000), "web-1", "a")
    batches = [[first_message], [stray, (0, 2, timestamp_at(2000), "web-1", "c")]]
    with pytest.raises(
        StreamingQueryException,
        match=rf", {stray[0]}, {stray[1]}\], but the job is past",
    ) as exc_info:
        feed.run(
            ACCESS_LOG,
            batches,
            lambda stream: start_retry_deduplication(stream, output, feed.checkpoint),
        )
    assert is_permanent_error(exc_info.value)
    assert_rows_equal(output.read(spark), [first_message])


@pytest.mark.parametrize(("key", "total"), [("val % 3", max_of), ("val % 2", min_of)])
def test_count_windows_reject_checkpoint_with_different_key_or_aggregate(
    spark, feed, key, total
):
    def start_query(stream, key="val % 2", total=max_of):
        output = BatchTable(feed.output)
        keys = {"key": F.expr(key)}
        return start_count_windows(
            stream, 2, ["seq"], {"n": total("val")}, output, feed.checkpoint, keys
        )

    feed.run(INT_ELEMENTS, [[(0, 1)]], start_query)
    with pytest.raises(
        ValueError, match=r"belongs to a job with max\(val\) AS n by \[val % 2 AS key\]"
    ):
        start_query(INT_ELEMENTS.stream(spark, feed.source), key, total)


def test_expression_description_is_deterministic(spark):
    assert (
        len(
            {
                describe_expressions([F.exists("values", lambda value: value > 0)])
                for _ in range(2)
            }
        )
        == 1
    )


@pytest.mark.parametrize("interrupted", ["metrics", "quarantine"])
def test_redrive_is_idempotent_after_interruption(
    spark, feed, monkeypatch, interrupted
):
    lines = [make_log_line(1)] * 5 + [
        "2025-3-2 24:0:2.5,ERROR,late,",
        "2025-3-4 0:0:0,info,x",
        "soon,error,x",
    ]
    archive = LogArchive(spark, feed.output)
    archive.load(make_df(spark, make_messages(lines), ACCESS_LOG))
    monkeypatch.setattr(
        getattr(archive, interrupted),
        "merge",
        lambda *_: FaultInjector({0}).strike(0, "power cut"),
    )
    with pytest.raises(ConnectionError):
        archive.redrive()
    for _ in range(2):
        main(["redrive", "--archive", feed.output])
    recovered = archive.details.read(spark, first_batch=1).select(
        "time", "type", "content"
    )
    assert_rows_equal(
        recovered,
        [(timestamp_at(2), "ERROR", "late"), (timestamp_at(86_400), "info", "x")],
    )
    assert_rows_equal(archive.metrics.read(), [(str(timestamp_at(0)), 5000, 6)])
    assert_rows_equal(archive.alerts.read(), [(str(timestamp_at(0)), 5000, 6)])
    assert_rows_equal(archive.quarantine.read().select("line"), [("soon,error,x",)])
