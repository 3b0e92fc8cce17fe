import io
import json
import urllib.error
import urllib.request
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logweir.logs.documents import (
    entries_to_details,
    build_detail_documents,
    build_metric_documents,
)
from logweir.logs.parsing import parse_logs
from logweir.operators.totals import sum_of
from logweir.sinks.bulk import read_bulk_files, write_bulk_files
from logweir.sinks.files import write_table
from logweir.sinks.keyed_table import KeyedTable
from logweir.sinks.search import DocumentRejectedError, HttpTransport, SearchSink
from logweir.sources.tables import ACCESS_LOG
from logweir.streaming.runner import run_with_restarts
from logweir.streaming.search_delivery import start_search_delivery
from tests.support import (
    make_messages,
    assert_rows_equal,
    timestamp_at,
    make_df,
    make_log_line,
    collect_tuples,
    session_setting,
)

COUNTS_SCHEMA = "key int, n bigint"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        ["key"],
        part_by=F.col("key"),
        retain_seconds=0,
    )


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, table):
    assert table.read().isEmpty()
    assert table.upsert(
        make_df(spark, [(1, 10), (2, 20), (None, 5)], COUNTS_SCHEMA), "job", 0
    )
    files_before = set(table.read().inputFiles())
    for expected in (True, False):
        changes = make_df(spark, [(2, 1), (3, 1), (None, 1)], COUNTS_SCHEMA)
        assert table.accumulate(changes, {"n": sum_of("n")}, "job", 1) is expected
    assert_rows_equal(table.read(), [(1, 10), (2, 21), (3, 1), (None, 6)])
    assert len(files_before & set(table.read().inputFiles())) == 1


def test_failed_merge_leaves_table_unchanged(spark, table):
    table.upsert(make_df(spark, [(1, 10)], COUNTS_SCHEMA), "job", 0)
    failing_expr = F.raise_error("interrupted").cast("bigint")
    with pytest.raises(Exception, match="interrupted"):
        table.merge(
            make_df(spark, [(1, 0)], COUNTS_SCHEMA),
            lambda target, updates: updates.withColumn("n", failing_expr),
            "job",
            1,
        )
    assert_rows_equal(table.read(), [(1, 10)])
    assert table.applied() == {"job": 0}


def test_previous_version_stays_readable_and_older_versions_are_deleted(spark, table):
    for batch_id in range(4):
        previous_df = table.read()
        table.upsert(make_df(spark, [(1, batch_id)], COUNTS_SCHEMA), "job", batch_id)
    assert_rows_equal(previous_df, [(1, 2)])
    assert len(list(Path(table.path).iterdir())) == 2
    table.merge(
        make_df(spark, [(1, 0)], COUNTS_SCHEMA),
        lambda target, deletes: target.join(deletes, "key", "left_anti"),
        "job",
        9,
    )
    assert table.read().isEmpty()


def test_default_retention_keeps_snapshot_readable_across_merges(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ["key"], part_by=F.col("key")
    )
    snapshots = []
    for batch_id in range(3):
        table.upsert(make_df(spark, [(1, batch_id)], COUNTS_SCHEMA), "job", batch_id)
        snapshots.append(table.read())
    assert_rows_equal(snapshots[0], [(1, 0)])


def test_write_table_overwrites_previous_output_but_not_other_directories(
    spark, tmp_path
):
    write_table(spark.range(5), f"{tmp_path}/table")
    assert write_table(spark.range(2), f"{tmp_path}/table").count() == 2
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "table").exists()


def test_bulk_files_pair_each_action_with_its_document(spark, feed):
    entries = parse_logs(
        make_df(spark, make_messages([make_log_line(1, "", 'a "b"\n')]), ACCESS_LOG)
    )
    metrics = make_df(
        spark,
        [(str(timestamp_at(0)), 5000, 6)],
        "time string, interval bigint, count bigint",
    )
    write_bulk_files(
        build_detail_documents(entries_to_details(entries))
        .union(build_metric_documents(metrics))
        .coalesce(1),
        feed.output,
    )
    (path,) = Path(feed.output).glob("part-*")
    uuid = "0-0"
    assert [json.loads(line) for line in path.read_text().splitlines()] == [
        {"index": {"_index": "access_log", "_type": "logs", "_id": uuid}},
        {
            "content": 'a "b"\n',
            "time": "2025-03-03T00:00:01.000Z",
            "type": "",
            "uuid": uuid,
        },
        {
            "index": {
                "_index": "access_log_aggs",
                "_type": "logs",
                "_id": "2025-03-03T00:00:00_5000",
            }
        },
        {"time": "2025-03-03 00:00:00", "interval": 5000, "count": 6},
    ]


def test_bulk_file_is_splittable_across_tasks(spark, feed):
    documents = spark.range(500, numPartitions=1).selectExpr(
        "'i' AS target_index",
        "'t' AS doc_type",
        "string(id) AS doc_id",
        "to_json(struct(id AS index)) AS body",
    )
    write_bulk_files(documents, feed.output)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1001"):
        assert (
            read_bulk_files(spark, feed.output)
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 20
        )
        assert_rows_equal(
            read_bulk_files(spark, feed.output), collect_tuples(documents)
        )


def make_stub_transport(*responses):
    """Return a stub transport and the list that records its requests.

    Each call consumes one response: an exception to raise or a list of item statuses.
    Once the responses are exhausted, every request succeeds.
    """
    requests, remaining = [], list(responses)

    def transport(payload: bytes) -> dict:
        requests.append(payload)
        response = remaining.pop(0) if remaining else []
        if isinstance(response, Exception):
            raise response
        return {
            "errors": bool(response),
            "items": [{"index": {"status": status}} for status in response],
        }

    return transport, requests


def test_search_sink_limits_request_size_and_retries_only_failed_documents():
    transport, requests = make_stub_transport(ConnectionRefusedError(), [201, 429])
    assert (
        SearchSink(transport, request_bytes=6, pause_seconds=0).send(
            [b"aa", b"bb", b"cc"]
        )
        == 3
    )
    assert requests == [b"aa\nbb\n", b"aa\nbb\n", b"bb\n", b"cc\n"]


@pytest.mark.parametrize(
    ("answers", "error"),
    [([[400]], DocumentRejectedError), ([[503], TimeoutError()], ConnectionError)],
)
def test_search_sink_raises_on_rejection_or_exhausted_retries(answers, error):
    with pytest.raises(error):
        SearchSink(make_stub_transport(*answers)[0], attempts=2, pause_seconds=0).send(
            [b"aa"]
        )


def test_http_transport_posts_to_bulk_endpoint(monkeypatch):
    statuses = [200, 503, 401]

    def fake_urlopen(request, timeout):
        assert (request.full_url, request.data) == (
            "http://search.invalid/_bulk",
            b"x\n",
        )
        assert request.get_header("Content-type") == "application/x-ndjson"
        if (status := statuses.pop(0)) != 200:
            raise urllib.error.HTTPError(request.full_url, status, "", {}, None)
        return io.BytesIO(b'{"errors": false}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport("http://search.invalid/")
    assert transport(b"x\n") == {"errors": False}
    with pytest.raises(OSError):
        transport(b"x\n")
    with pytest.raises(DocumentRejectedError):
        transport(b"x\n")


def test_search_delivery_resumes_after_cluster_outage(spark, feed):
    index_dir = Path(feed.output)

    def fake_transport(payload: bytes) -> dict:
        lines = payload.splitlines()
        for action, body in zip(lines[::2], lines[1::2]):
            (index_dir / json.loads(action)["index"]["_id"]).write_bytes(body)
        return {"errors": False}

    def start_query():
        if Path(feed.checkpoint).exists():
            index_dir.mkdir()
        sink = SearchSink(fake_transport, attempts=1)
        return start_search_delivery(
            ACCESS_LOG.stream(spark, feed.source), sink, feed.checkpoint
        )

    feed.add(
        ACCESS_LOG,
        make_messages([make_log_line(1), make_log_line(1), make_log_line(60, "info")]),
    )
    assert run_with_restarts(start_query, attempts=3, pause_seconds=0) == 1
    documents = [json.loads(path.read_text()) for path in sorted(index_dir.iterdir())]
    assert [document.get("type", document.get("count")) for document in documents] == [
        "error",
        "error",
        "info",
        2,
    ]
