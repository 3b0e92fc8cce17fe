"""Tests for the streaming log jobs. The malformed log lines are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from logweir.logs.documents import format_entry_line
from logweir.logs.parsing import parse_logs
from logweir.plans.drills import CrashAfterAppend, FaultInjector, UnreliableStore
from logweir.sinks.files import BatchTable
from logweir.sources.tables import ACCESS_LOG
from logweir.streaming import ingest, senders
from logweir.streaming.carry import load_saved_state
from logweir.streaming.changelog import get_closed_counter_table, start_changelog
from logweir.streaming.monitor import (
    WINDOW_STATE_PARTITIONS,
    MonitorStores,
    read_open_windows,
    run_monitor,
    start_monitor,
)
from logweir.streaming.runner import run_with_restarts, start_file_sink, wait_for
from logweir.streaming.running_totals import running_metric_table, start_running_metrics
from tests.support import (
    make_messages,
    assert_rows_equal,
    timestamp_at,
    split_into_batches,
    make_log_line,
)


def test_any_log_level_closes_window_and_open_window_state_survives_restart(
    spark, feed
):
    stores = MonitorStores.under(feed.output)
    feed.add(
        ACCESS_LOG,
        make_messages([make_log_line(100)] * 4 + [make_log_line(114, "info")]),
    )
    run_monitor(spark, feed.source, feed.output, feed.checkpoint, interval=None)
    assert stores.metrics.read(spark).isEmpty()
    assert_rows_equal(
        read_open_windows(spark, feed.checkpoint),
        [
            (timestamp_at(100), 4, 4, False, timestamp_at(115)),
            (timestamp_at(110), 1, 0, False, timestamp_at(125)),
        ],
    )

    feed.add(
        ACCESS_LOG,
        make_messages(
            [make_log_line(101)] * 2 + [make_log_line(115, "info")], first_offset=5
        ),
    )
    run_monitor(spark, feed.source, feed.output, feed.checkpoint, interval=None)
    assert_rows_equal(stores.metrics.read(spark), [(str(timestamp_at(100)), 5000, 6)])
    assert_rows_equal(stores.alerts.read(spark), [(str(timestamp_at(100)), 5000, 6)])
    assert stores.details.read(spark).count() == 8
    assert (
        len(list(Path(feed.checkpoint).glob("metrics/state/0/[0-9]*")))
        == WINDOW_STATE_PARTITIONS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_crash_after_any_write_produces_no_duplicates(spark, feed):
    store_names = ("details", "quarantine", "metrics", "alerts")
    stores = MonitorStores(
        *(
            CrashAfterAppend(f"{feed.output}/{name}", FaultInjector({n // 2}))
            for n, name in enumerate(store_names)
        )
    )
    feed.add(
        ACCESS_LOG,
        make_messages(
            [make_log_line(1)] * 6 + ["soon,info,x", make_log_line(60, "info")]
        ),
    )
    messages = ACCESS_LOG.stream(spark, feed.source)
    run_with_restarts(
        lambda: start_monitor(
            messages, stores, feed.checkpoint, on_bad_time="quarantine"
        ),
        attempts=6,
        pause_seconds=0,
    )
    assert not any(getattr(stores, name).fault.batch_ids for name in store_names)
    assert [getattr(stores, name).read(spark).count() for name in store_names] == [
        7,
        1,
        1,
        1,
    ]


def test_invalid_timestamp_fails_monitor_by_default_and_exhausts_restarts(spark, feed):
    feed.add(ACCESS_LOG, make_messages(["soon,info,x"]))
    messages = ACCESS_LOG.stream(spark, feed.source)
    stores = MonitorStores.under(feed.output)
    with pytest.raises(StreamingQueryException, match="invalid time"):
        run_with_restarts(
            lambda: start_monitor(messages, stores, feed.checkpoint),
            attempts=2,
            pause_seconds=0,
        )
    assert not spark.streams.active


def test_checkpoint_does_not_advance_past_failed_write(spark, feed):
    details = BatchTable(f"{feed.output}/details")
    metrics = running_metric_table(spark, f"{feed.output}/metrics")
    unreliable_store = UnreliableStore(metrics, FaultInjector())

    def start_query(messages):
        return start_running_metrics(
            parse_logs(messages), details, unreliable_store, feed.checkpoint
        )

    with pytest.raises(StreamingQueryException, match="refuses a write"):
        feed.run(
            ACCESS_LOG,
            split_into_batches(make_messages([make_log_line(1)] * 3), 1),
            start_query,
        )
    assert details.read(spark).count() == 3
    assert_rows_equal(metrics.read(), [(str(timestamp_at(0)), 5000, 1)])
    wait_for(start_query(ACCESS_LOG.stream(spark, feed.source)))
    assert details.read(spark).count() == 3
    assert_rows_equal(metrics.read(), [(str(timestamp_at(0)), 5000, 3)])
    (query_id,) = metrics.applied()
    assert query_id in Path(feed.checkpoint, "metadata").read_text()


def test_late_errors_retract_and_replace_count(spark, feed):
    lines = [
        make_log_line(1),
        make_log_line(2),
        make_log_line(20, "info"),
        make_log_line(3),
        make_log_line(6),
        make_log_line(4),
        make_log_line(21),
    ]
    output = BatchTable(feed.output)
    feed.run(
        ACCESS_LOG,
        split_into_batches(make_messages(lines), 1, 4),
        lambda m: start_changelog(parse_logs(m), output, feed.checkpoint),
    )
    changes = [
        ("insert", 2),
        ("retract", 2),
        ("insert", 3),
        ("retract", 3),
        ("insert", 4),
    ]
    assert_rows_equal(
        output.read(spark),
        [
            *((timestamp_at(0), n, *c) for n, c in enumerate(changes, 1)),
            (timestamp_at(5), 1, "insert", 1),
        ],
    )


def test_correction_rewrites_only_its_day_partition_and_recovers_from_crash(
    spark, feed
):
    output = CrashAfterAppend(feed.output, FaultInjector())
    day_seconds = 86_400
    first_batch, second_batch = split_into_batches(
        make_messages(
            [
                make_log_line(1),
                make_log_line(day_seconds),
                make_log_line(2 * day_seconds, "info"),
                make_log_line(day_seconds + 1),
            ]
        ),
        3,
    )

    def start_query():
        return start_changelog(
            parse_logs(ACCESS_LOG.stream(spark, feed.source)), output, feed.checkpoint
        )

    feed.run(ACCESS_LOG, [first_batch], lambda _: start_query())
    files_before = set(
        get_closed_counter_table(spark, feed.checkpoint).read().inputFiles()
    )
    feed.add(ACCESS_LOG, second_batch)
    assert run_with_restarts(start_query, pause_seconds=0) == 1
    assert (
        len(files_before),
        len(
            files_before
            & set(get_closed_counter_table(spark, feed.checkpoint).read().inputFiles())
        ),
    ) == (2, 1)
    corrected = [
        (timestamp_at(day_seconds), 1, "insert", 1),
        (timestamp_at(day_seconds), 2, "retract", 1),
        (timestamp_at(day_seconds), 3, "insert", 2),
    ]
    assert_rows_equal(
        output.read(spark), [(timestamp_at(0), 1, "insert", 1), *corrected]
    )


def test_deduplication_chains_retries_across_restarts_and_evicts_expired_state(
    spark, feed
):
    arrivals = [
        (0, "old"),
        (0, "a"),
        (60, "a"),
        (120, "a"),
        (120, "A"),
        (180.000001, "a"),
        (181, None),
    ]
    records = [
        (0, offset, timestamp_at(second), None, line)
        for offset, (second, line) in enumerate(arrivals)
    ]
    output = BatchTable(feed.output)
    feed.run(
        ACCESS_LOG,
        split_into_batches(records, 3, 5),
        lambda stream: senders.start_retry_deduplication(
            stream, output, feed.checkpoint
        ),
    )
    assert_rows_equal(output.read(spark), [records[n] for n in (0, 1, 4, 5)])
    assert_rows_equal(
        load_saved_state(spark, feed.checkpoint)[0].rows.select("line"), [("a",)]
    )


def test_deduplication_scans_batch_once_for_output_and_once_for_state(spark, feed):
    output = BatchTable(feed.output)
    for batch in split_into_batches(make_messages("abacb"), 3):
        feed.add(ACCESS_LOG, batch)
        query = senders.start_retry_deduplication(
            ACCESS_LOG.stream(spark, feed.source), output, feed.checkpoint
        )
        wait_for(query)
        assert sum(
            progress.numInputRows for progress in query.recentProgress
        ) == 2 * len(batch)
    assert_rows_equal(output.read(spark).select("line"), [("a",), ("b",), ("c",)])


def test_deduplication_handles_nulls_exact_duplicates_and_batches_without_lines(
    spark, feed
):
    original = (0, 1, timestamp_at(1), None, "a")
    empty_line = (0, 2, timestamp_at(2), "web-1", "")
    other_host = (0, 6, timestamp_at(61), "web-1", "a")
    batches = [
        [(0, 0, timestamp_at(0), "web-1", None)],
        [original, original, empty_line],
        [(0, 3, timestamp_at(3), None, None)],
        [],
        [
            (0, 4, timestamp_at(61), None, "a"),
            (0, 5, timestamp_at(61), "web-1", ""),
            other_host,
            (0, 7, timestamp_at(500), None, None),
        ],
    ]
    output = BatchTable(feed.output)
    feed.run(
        ACCESS_LOG,
        batches,
        lambda stream: senders.start_retry_deduplication(
            stream, output, feed.checkpoint
        ),
    )
    assert_rows_equal(output.read(spark), [original, empty_line, other_host])
    state, _ = load_saved_state(spark, feed.checkpoint)
    assert_rows_equal(
        state.rows,
        [
            (None, "a", timestamp_at(61)),
            ("web-1", "", timestamp_at(61)),
            ("web-1", "a", timestamp_at(61)),
        ],
    )
    assert state.position == [state.clock, 0, 6]


def test_host_silence_is_recorded_while_ongoing_and_updated_when_it_ends(spark, feed):
    table = senders.silence_table(spark, feed.output)
    steps = [
        ([(0, "a"), (3600, None)], []),
        ([(3600.000001, None)], [("a", timestamp_at(0), None)]),
        ([(9000, "a")], [("a", timestamp_at(0), timestamp_at(9000))]),
    ]
    for arrivals, expected in steps:
        batch = [(0, 0, timestamp_at(second), host, None) for second, host in arrivals]
        feed.run(
            ACCESS_LOG,
            [batch],
            lambda stream: senders.start_silence_detection(
                stream, table, feed.checkpoint
            ),
        )
        assert_rows_equal(table.read(), expected)


def test_file_ingest_reads_only_new_files_after_restart(spark, feed):
    files = {
        "a/1.log": f"{make_log_line(1)}\r\n\r{make_log_line(2, 'info')}\n",
        "a/deep/2.log": f"junk\n{make_log_line(3)}",
    }
    for name, text in files.items():
        path = Path(feed.source, name)
        path.parent.mkdir()
        path.write_bytes(text.encode())
        wait_for(
            ingest.start_file_ingest(spark, feed.source, feed.output, feed.checkpoint)
        )
    totals = ingest.compute_folder_totals(spark, feed.output).withColumn(
        "folder", F.substring_index("folder", "/", -1)
    )
    assert_rows_equal(totals, [("a", 3, 2, 1), ("deep", 2, 1, 1)])


def test_routes_share_ids_and_empty_route_is_reported(spark, feed):
    routes = {"all": None, "errors": "ERROR", "fatal": "fatal"}
    batch = make_messages([make_log_line(1, content="é"), make_log_line(2, "info")])
    feed.run(
        ACCESS_LOG,
        [batch],
        lambda m: ingest.start_fan_out(
            parse_logs(m), routes, feed.output, feed.checkpoint
        ),
    )
    assert_rows_equal(
        ingest.compute_route_totals(spark, routes, feed.output),
        [
            ("all", 2, 1, 3, timestamp_at(1), timestamp_at(2)),
            ("errors", 1, 1, 2, timestamp_at(1), timestamp_at(1)),
            ("fatal", 0, 0, 0, None, None),
        ],
    )
    all_df, errors_df = (
        BatchTable(f"{feed.output}/{route}").read(spark) for route in ("all", "errors")
    )
    assert errors_df.exceptAll(all_df).isEmpty()


def test_route_totals_are_per_directory_and_count_duplicates_and_null_hosts(
    spark, feed
):
    routes = {"all": None, "copy": None, "errors": "error"}
    null_host_messages = make_messages([make_log_line(5), None, "junk"], host=None)
    non_null_host_messages = [
        (0, 3, timestamp_at(3), "", make_log_line(1, " error")),
        (0, 4, timestamp_at(4), "a", make_log_line(2, "ERROR", "é")),
    ]
    batches = [
        [],
        null_host_messages * 2,
        [*non_null_host_messages, (0, 5, timestamp_at(5), "A", make_log_line(9, ""))],
    ]
    feed.run(
        ACCESS_LOG,
        batches,
        lambda m: ingest.start_fan_out(
            parse_logs(m), routes, feed.output, feed.checkpoint
        ),
    )
    BatchTable(f"{feed.output}/copy").append(
        BatchTable(f"{feed.output}/errors").read(spark), len(batches)
    )
    assert_rows_equal(
        ingest.compute_route_totals(spark, routes, feed.output),
        [
            ("all", 5, 3, 6, timestamp_at(1), timestamp_at(9)),
            ("copy", 8, 3, 10, timestamp_at(1), timestamp_at(9)),
            ("errors", 3, 1, 4, timestamp_at(2), timestamp_at(5)),
        ],
    )
    with pytest.raises(Exception, match="misspelt"):
        ingest.compute_route_totals(spark, {"misspelt": None}, feed.output)


def test_route_totals_are_evaluated_lazily(spark, feed):
    routes = {"all": None, "errors": "error"}
    batch = make_messages([make_log_line(1)])
    feed.run(
        ACCESS_LOG,
        [batch],
        lambda m: ingest.start_fan_out(
            parse_logs(m), routes, feed.output, feed.checkpoint
        ),
    )
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    totals = ingest.compute_route_totals(spark, routes, feed.output)
    assert scheduler.numTotalJobs() == jobs_before
    assert_rows_equal(
        totals, [(route, 1, 1, 1, timestamp_at(1), timestamp_at(1)) for route in routes]
    )


def test_file_sink_writes_stream_as_text(spark, feed):
    def start_query(messages):
        return start_file_sink(
            parse_logs(messages).select(format_entry_line()),
            feed.output,
            feed.checkpoint,
            None,
            "text",
        )

    feed.run(
        ACCESS_LOG, [make_messages([make_log_line(1, content="a\nb")])], start_query
    )
    assert_rows_equal(
        spark.read.text(feed.output),
        [(r"[0-0] [2025-03-03 00:00:01.0] [error] [a\nb]",)],
    )


def test_job_rejects_changed_settings_or_new_checkpoint_for_existing_output(
    spark, feed
):
    output = BatchTable(feed.output)
    batches = split_into_batches(make_messages(["a", "b"]), 1)
    feed.run(
        ACCESS_LOG,
        batches,
        lambda stream: senders.start_retry_deduplication(
            stream, output, feed.checkpoint
        ),
    )
    messages = ACCESS_LOG.stream(spark, feed.source)
    with pytest.raises(ValueError, match="belongs to a job with retries in 60000 ms"):
        senders.start_retry_deduplication(
            messages, output, feed.checkpoint, within_ms=5
        )
    with pytest.raises(StreamingQueryException, match="already in use"):
        wait_for(
            senders.start_retry_deduplication(
                messages, output, f"{feed.checkpoint}-new"
            )
        )
    assert output.read(spark).count() == 2
