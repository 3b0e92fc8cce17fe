"""Tests for index exports. The malformed mappings and documents are synthetic test data."""

import json
from pathlib import Path

import pytest

from logweir.index.audits import audit_scan, find_type_violations
from logweir.index.mappings import parse_mapping, read_mappings
from logweir.index.merge import merge_indexes, get_merged_alias_table
from logweir.index.scan import Field, build_alias_table, resolve_fields, scan_export
from logweir.sources.index_export import write_index_export
from logweir.sources.tables import INDEX_DOCS, INDEX_MAPPINGS
from logweir.streaming.index_sync import SyncedDocuments, start_index_sync
from tests.support import assert_rows_equal, make_df

HOME_MAPPING = {
    "properties": {"zone": {"type": "integer"}, "pin": {"type": "geo_point"}}
}
MAPPINGS = [
    ("v1", "pets", json.dumps({"properties": {"age": {"type": "long"}}})),
    (
        "v2",
        "pets",
        json.dumps(
            {"pet": {"properties": {"age": {"type": "text"}, "home": HOME_MAPPING}}}
        ),
    ),
    ("v3", "pets", '{"properties":'),
]
WRITES = [
    ("a", "v1", 0, "s0", 1, False, '{"age":1}'),
    ("a", "v1", 1, "s1", 5, False, '{"age":2,"home":{"zone":1}}'),
    ("a", "v1", 1, "s1", 5, False, '{"age":2,"home":{"zone":1}}'),
    ("b", "v1", 0, "s0", 9, False, '{"age":'),
    ("b", "v2", 0, "s0", 1, True, None),
    ("c", "v2", 0, "s0", 1, False, '{"age":3,"home":{"zone":4}}'),
    ("c", "v3", 0, "s0", 0, False, "{}"),
]


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "[]",
        "{}",
        '{"properties":[]}',
        '{"properties":{"a":{}}}',
        '{"x":{"properties":{}},"y":{"properties":{}}}',
    ],
)
def test_parse_mapping_returns_none_for_invalid_input(text):
    assert parse_mapping(text) is None


def test_fields_can_be_named_type_or_properties():
    mapping = {
        "properties": {"type": {"type": "keyword"}, "properties": {"type": "date"}}
    }
    assert parse_mapping(json.dumps(mapping)) == {
        ("type",): "string",
        ("properties",): "timestamp",
    }
    assert parse_mapping('{"properties":{}}') == {}


def test_selected_fields_must_exist_in_at_least_one_mapping(spark):
    mappings = read_mappings(make_df(spark, MAPPINGS, INDEX_MAPPINGS))
    assert [field.name for field in resolve_fields(mappings, [1, "age"])] == [
        "home.zone",
        "age",
    ]
    with pytest.raises(ValueError, match="unknown fields"):
        resolve_fields(mappings, ["weight"])


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_scan_applies_per_index_field_types(spark, feed, file_format):
    write_index_export(make_df(spark, WRITES, INDEX_DOCS), feed.source, file_format)
    mappings_df = make_df(spark, MAPPINGS, INDEX_MAPPINGS)
    scan = scan_export(
        spark,
        feed.source,
        mappings_df,
        "pets",
        feed.output,
        "pets",
        file_format=file_format,
    )
    assert (scan.records_consumed, scan.skipped_indexes) == (3, ["v3"])
    assert_rows_equal(
        spark.sql("SELECT doc_id, shard_no, age, `home.zone` FROM pets"),
        [("a", 1, 2, None), ("c", 0, None, 4)],
    )
    assert (
        scan_export(
            spark, feed.source, mappings_df, "none", feed.output, "t", (), file_format
        ).records_consumed
        == 0
    )


@pytest.mark.parametrize("root", [None, ""])
def test_scan_requires_path(spark, feed, root):
    with pytest.raises(ValueError, match="null or empty"):
        scan_export(
            spark,
            root,
            make_df(spark, MAPPINGS, INDEX_MAPPINGS),
            "pets",
            feed.output,
            "pets",
        )


def test_scan_requires_mappings(spark, feed):
    with pytest.raises(ValueError, match="mappings are required"):
        scan_export(spark, feed.source, None, "pets", feed.output, "pets")


@pytest.mark.parametrize(("writes", "consumed"), [(WRITES, 4), ([], 0)])
def test_audit_reports_records_consumed(spark, feed, writes, consumed):
    assert audit_scan(make_df(spark, writes, INDEX_DOCS), feed.output)[1] == consumed


def test_later_indexes_take_precedence_in_incremental_and_full_merges(spark, feed):
    writes_df = make_df(spark, WRITES, INDEX_DOCS)
    table = get_merged_alias_table(spark, feed.output)
    indexes = read_mappings(make_df(spark, MAPPINGS, INDEX_MAPPINGS))
    expected = [("a", "v1", 5), ("c", "v3", 0)]
    for index in indexes:
        merge_indexes(writes_df, [index], table)
    assert_rows_equal(table.read().drop("body"), expected)
    merge_indexes(writes_df, indexes, table)
    assert_rows_equal(table.read().drop("body"), expected)
    merge_indexes(writes_df, indexes[:2], table)
    merge_indexes(writes_df, indexes[:1], table)
    assert_rows_equal(table.read().drop("body"), expected)


def test_duplicate_json_keys_keep_last_value_and_injected_end_marker_is_rejected(spark):
    bodies = {
        "repeats": '{"age":1,"x":1,"x":2}',
        "overrides": '{"age":"old","age":3}',
        "forges": '{"age":4},"end of document"',
        "closes": '{"age":5},"end of document"]',
    }
    writes_df = make_df(
        spark,
        [(doc_id, "v1", 0, "s", 1, False, body) for doc_id, body in bodies.items()],
        INDEX_DOCS,
    )
    mappings = read_mappings(make_df(spark, MAPPINGS, INDEX_MAPPINGS), "pets")
    ages_df = build_alias_table(writes_df, mappings, [Field("age", "bigint")]).select(
        "doc_id", "age"
    )
    assert_rows_equal(ages_df, [("repeats", 1), ("overrides", 3)])
    violations_df = find_type_violations(writes_df, mappings).selectExpr(
        "doc_id", "to_json(problems) LIKE '%unreadable%'"
    )
    assert_rows_equal(
        violations_df, [("repeats", False), ("forges", True), ("closes", True)]
    )


def test_mapping_size_limit_ignores_other_aliases(spark, monkeypatch):
    monkeypatch.setattr("logweir.index.mappings.MAPPING_BYTES", 1000)
    mappings_df = make_df(
        spark, [*MAPPINGS, ("huge", "other", "x" * 2000)], INDEX_MAPPINGS
    )
    assert [mapping.index_name for mapping in read_mappings(mappings_df, "pets")] == [
        "v1",
        "v2",
        "v3",
    ]


def test_sync_rewrites_only_affected_partitions_and_deletes_merged_batches(spark, feed):
    table = SyncedDocuments(spark, feed.output, merge_share=0)
    table.apply(
        make_df(
            spark,
            [(f"d{n}", "i", 0, "s", 1, False, "{}") for n in range(40)],
            INDEX_DOCS,
        ),
        0,
    )
    files_before = set(table.merged.read().inputFiles())
    for batch_id in (1, 2, 2):
        table.apply(
            make_df(
                spark, [("d7", "i", 0, "s", 1 + batch_id, False, "{}")], INDEX_DOCS
            ),
            batch_id,
        )
    assert (
        len(files_before),
        len(files_before & set(table.merged.read().inputFiles())),
    ) == (4, 3)
    assert len(list(Path(feed.output, "batches").iterdir())) == 1
    assert_rows_equal(table.read().groupBy("doc_version").count(), [(1, 39), (3, 1)])


@pytest.mark.parametrize(("merge_share", "merged_up_to"), [(0, 3), (100, 2)])
def test_stale_version_does_not_restore_deleted_document(
    spark, feed, merge_share, merged_up_to
):
    steps = [
        (3, "first", [(3, "first")]),
        (5, None, []),
        (4, "old", []),
        (6, "new", [(6, "new")]),
    ]
    for version, body, expected in steps:
        table = SyncedDocuments(spark, feed.output, merge_share, max_waiting=2)
        record = ("a", "i", 0, "s", version, body is None, body)
        feed.run(
            INDEX_DOCS,
            [[record, record]],
            lambda stream_df: start_index_sync(stream_df, table, feed.checkpoint),
        )
        assert_rows_equal(table.read().select("doc_version", "body"), expected)
    assert table.merged.applied() == {"batches": merged_up_to}
