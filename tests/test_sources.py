from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from logweir.operators.sql import query_table, select_fields
from logweir.sources.replay import Replay
from logweir.sources.tables import ACCESS_LOG, PEOPLE
from logweir.sources.topic import decode_records, build_topic_options
from logweir.storage import (
    Location,
    Snapshots,
    iterate_until,
    materialize,
    materialize_and_release_intermediates,
    scratch_scope,
    get_shared_folder,
)
from tests.support import assert_rows_equal, timestamp_at, make_df, collect_tuples


def test_schema_check_rejects_missing_columns_and_wrong_types(spark):
    with pytest.raises(
        ValueError,
        match="info should be string but is missing; age should be bigint but is int",
    ):
        PEOPLE.check(make_df(spark, [], "name string, age int"))


def test_query_with_unknown_column_is_rejected(spark):
    with pytest.raises(AnalysisException, match="height"):
        query_table(make_df(spark, [], PEOPLE), "t1", "select height from t1")


def test_fields_are_selected_by_name_or_position(spark):
    df = make_df(spark, [], PEOPLE)
    assert select_fields(df, ["age", 0]).columns == ["age", "info"]
    assert select_fields(df, []).columns == df.columns
    for unknown_field in ("Age", 3, -1):
        with pytest.raises(ValueError, match="unknown fields"):
            select_fields(df, [unknown_field])


def test_kafka_records_are_decoded_to_messages(spark):
    # The second record's value is deliberately invalid UTF-8.
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records = make_df(
        spark,
        [
            (b"web-1", "é".encode(), "t", 3, 2**40, timestamp_at(1)),
            (None, b"\xff", "t", 0, 1, timestamp_at(2)),
        ],
        schema,
    )
    assert_rows_equal(
        ACCESS_LOG.check(decode_records(records)),
        [(3, 2**40, timestamp_at(1), "web-1", "é"), (0, 1, timestamp_at(2), None, "�")],
    )


def test_topic_options_start_at_earliest_offset():
    assert build_topic_options("broker.invalid:9092", "logs", 500) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "logs",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    with pytest.raises(ValueError):
        build_topic_options("", "logs")


@pytest.mark.parametrize(("row_count", "parts"), [(500, 12), (1, 1), (0, 1)])
def test_replay_delivers_every_row_in_order_and_cleans_up(spark, row_count, parts):
    delivered_counts = []
    with Replay(spark.range(row_count).repartition(3), ["id"], parts=12) as replay:
        for _ in replay:
            delivered = sorted(
                collect_tuples(
                    spark.read.option("recursiveFileLookup", True).parquet(replay.inbox)
                )
            )
            assert delivered == [(n,) for n in range(len(delivered))]
            delivered_counts.append(len(delivered))
    assert (len(delivered_counts), delivered_counts[-1]) == (parts, row_count)
    assert not Location(spark, replay.inbox).exists()


@pytest.mark.parametrize(("copies", "parts"), [(1, 3), (40, 3), (2, [30, 60])])
def test_replay_batch_boundaries_are_independent_of_row_count(spark, copies, parts):
    df = make_df(
        spark,
        [(n,) for n in range(90) for _ in range(copies if n < 20 else 1)],
        "id bigint",
    )
    with Replay(df.repartition(copies), ["id"], parts) as replay:
        reader = spark.read.option("recursiveFileLookup", True)
        assert [max(collect_tuples(reader.parquet(replay.inbox))) for _ in replay] == [
            (29,),
            (59,),
            (89,),
        ]


def test_iterate_until_retains_only_final_result(spark):
    result_paths = []

    def is_done(df):
        result_paths.append(df.inputFiles()[0])
        return df.first().id == 2

    with scratch_scope():
        iterate_until(
            spark.range(1),
            lambda df: materialize(df).selectExpr("id + 1 AS id"),
            is_done,
        )
        assert [Location(spark, path).exists() for path in result_paths] == [
            False,
            False,
            True,
        ]
    assert not Location(spark, result_paths[-1]).exists()


def test_materialized_result_is_readable_after_intermediates_are_deleted(spark):
    intermediate_paths = []

    def build():
        df = materialize(spark.range(1))
        intermediate_paths.extend(df.inputFiles())
        return df

    assert_rows_equal(materialize_and_release_intermediates(build), [(0,)])
    assert not Location(spark, intermediate_paths[0]).exists()


def test_intermediate_tables_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        path, *_ = materialize(spark.range(3)).inputFiles()
        assert get_shared_folder(spark).removeprefix("file:") in path
    assert not Location(spark, path).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "hdfs:/x/"}, sparkContext=context
            )
        )
        == "hdfs:/x"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_snapshots_from_previous_run_are_read_but_never_deleted(spark, tmp_path):
    previous_run = Snapshots(spark, str(tmp_path))
    previous_run.publish(previous_run.begin(1), {"clock": 5})
    previous_run.begin(2).make_folder()
    current_run = Snapshots(spark, str(tmp_path))
    current_run.release(keep=())
    assert (current_run.latest()["number"], current_run.latest()["clock"]) == (1, 5)
    assert len(list(Path(tmp_path).iterdir())) == 2
