"""Tests for physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest

from logweir.logs.sketches import MAX_COUNTERS, update_pattern_summary
from logweir.plans import index, late_data, log_tables, payloads, windows
from logweir.plans.inputs import load_log_entries


@pytest.fixture
def plan_of(spark, tables, capsys):
    def explain(query) -> str:
        result = query(spark, tables)
        capsys.readouterr()
        result.explain("formatted")
        return capsys.readouterr().out

    return explain


def list_operators(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting with the scan."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_error_counts_read_one_column_parse_only_errors_and_shuffle_once(plan_of):
    plan = plan_of(log_tables.log_error_counts)
    assert "ReadSchema: struct<line:string>" in plan
    assert [operator for operator in list_operators(plan) if operator != "Project"] == [
        *("Scan", "Filter", "Generate", "Filter"),
        *("HashAggregate", "Exchange", "HashAggregate", "AdaptiveSparkPlan"),
    ]


def test_monitor_replay_uses_broadcast_join_and_shuffles_only_aggregates(plan_of):
    operators = list_operators(plan_of(late_data.log_monitor_replay))
    assert "BroadcastHashJoin" in operators
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_index_projection_pushes_down_alias_filter_and_drops_old_versions_before_shuffle(
    plan_of,
):
    plan = plan_of(index.index_field_projection)
    assert re.search(r"PushedFilters: \[In\(index_name", plan)
    assert list_operators(plan).index("WindowGroupLimit") < list_operators(plan).index(
        "Exchange"
    )
    assert not re.search(r"\) Exchange\nInput .*\b(body|document)#", plan)


@pytest.mark.parametrize(
    "query",
    [
        log_tables.count_window_error_share,
        windows.count_window_by_source,
        windows.early_fire_count_only,
        windows.early_fire_keyed,
        payloads.payload_order_violations,
        late_data.window_close_latency,
    ],
    ids=lambda query: query.__name__,
)
def test_ordered_queries_run_in_jvm_and_shuffle_only_slice_totals_to_single_partition(
    plan_of, query
):
    plan = plan_of(query)
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    for exchange_id in re.findall(
        r"^\((\d+)\) Exchange\n.*\nArguments: SinglePartition", plan, re.MULTILINE
    ):
        assert re.search(
            rf"^\({int(exchange_id) - 1}\) \w+Aggregate\n.*\nKeys \[1\]: \[_slice#",
            plan,
            re.MULTILINE,
        )


def test_window_close_latency_aggregates_before_shuffle_and_sort(plan_of):
    operators = list_operators(plan_of(late_data.window_close_latency))
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"
    assert operators.index("Exchange") < operators.index("Sort")


def test_window_close_latency_scans_log_once(spark, tables, capsys):
    result = late_data.window_close_latency(spark, tables)
    result.collect()
    result.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1


def test_pattern_summary_applies_partial_group_limit_before_shuffle(plan_of):
    plan = plan_of(
        lambda spark, tables: update_pattern_summary(
            None, load_log_entries(spark, tables), MAX_COUNTERS
        )
    )
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan)
