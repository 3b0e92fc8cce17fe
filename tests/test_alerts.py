import random
from collections import Counter

from logweir.logs import alerts, sketches
from logweir.logs.metrics import MonitorRule
from logweir.logs.storms import group_alert_storms
from logweir.logs.thresholds import compute_host_thresholds
from logweir.sources.tables import ALERT_RULES
from logweir.storage import materialize
from tests.support import assert_rows_equal, timestamp_at, make_df, collect_tuples

ANY_ERROR_RULE = MonitorRule(threshold=0)


def make_entries_df(spark, records):
    """Build a DataFrame of log entries from (host, second, level, content) tuples."""
    rows = [
        (host, timestamp_at(second), level, content)
        for host, second, level, content in records
    ]
    return make_df(
        spark,
        rows,
        "host string, event_time timestamp, event_type string, content string",
    )


def test_suppressed_alerts_do_not_extend_cooldown(spark, tiny_arrow_batches):
    seconds = sorted(random.Random(0).sample(range(0, 4000, 5), 300))
    expected = []
    for second in seconds:
        if expected and second < expected[-1][0] + 300:
            expected[-1][1] += 1
        else:
            expected.append([second, 0])
    entries_df = make_entries_df(
        spark,
        [(host, second, "error", "x") for host in ("a", None) for second in seconds],
    )
    assert_rows_equal(
        alerts.apply_cooldown(entries_df, rule=ANY_ERROR_RULE),
        [
            (host, timestamp_at(second), 1, suppressed)
            for host in ("a", None)
            for second, suppressed in expected
        ],
    )


def test_alert_episode_can_span_many_hours(spark):
    entries_df = make_entries_df(
        spark,
        [
            ("a", second, "error", "x")
            for second in [*range(0, 50_000, 5), 20, 30, 50_005]
        ],
    )
    assert_rows_equal(
        alerts.find_alert_episodes(entries_df, ANY_ERROR_RULE),
        [
            (
                timestamp_at(0),
                timestamp_at(50_000),
                10_000,
                10_002,
                2,
                timestamp_at(20),
            ),
            (timestamp_at(50_005), timestamp_at(50_010), 1, 1, 1, timestamp_at(50_005)),
        ],
    )


def test_alert_storms_are_grouped_transitively_across_hosts(spark):
    hosts = "dbeac"
    chained_records = [
        (host, 60 * (n + step), "error", f"m{n + step}")
        for n, host in enumerate(hosts)
        for step in (0, 1)
    ]
    unrelated_records = [
        ("c", 365, "error", "m5"),
        ("z", 60, "error", "M1"),
        (None, 60, "error", "m1"),
    ]
    assert_rows_equal(
        group_alert_storms(
            make_entries_df(spark, chained_records + unrelated_records),
            rule=ANY_ERROR_RULE,
        ),
        [
            *(
                (host, timestamp_at(second), timestamp_at(0), "d", 10, 5)
                for host, second, _, _ in chained_records
            ),
            ("c", timestamp_at(365), timestamp_at(365), "c", 1, 1),
            ("z", timestamp_at(60), timestamp_at(60), "z", 1, 1),
        ],
    )


def test_host_thresholds_remove_outliers_iteratively_and_keep_boundary_values(spark):
    hourly_errors = {
        "spiky": [0] * 30 + [1, 20, 400],
        "on the limit": [0] * 9 + [1],
        "flat": [2, 2],
    }
    records = [
        (host, 3600 * hour, level, "x")
        for host, counts in hourly_errors.items()
        for hour, error_count in enumerate(counts)
        for level in ["info"] + ["error"] * error_count
    ]
    assert_rows_equal(
        compute_host_thresholds(make_entries_df(spark, records)),
        [
            ("spiky", 33, 30, 3, 0.0),
            ("on the limit", 10, 10, 0, 1.0),
            ("flat", 2, 2, 0, 2.0),
        ],
    )


def test_invalid_rules_are_reported_with_reason(spark):
    rules = [
        (1, None, None, 5, 1),
        (2, "warn", None, 5, None),
        (3, "warn", None, None, 1),
        (4, "warn", None, 5, 1),
    ]
    assert_rows_equal(
        alerts.find_invalid_rules(make_df(spark, rules, ALERT_RULES)).select(
            "rule_id", "problem"
        ),
        [
            (1, "log_level is missing"),
            (2, "max_count is missing"),
            (3, "window_seconds is not positive"),
        ],
    )


def test_bounded_sketch_finds_frequent_patterns(spark):
    rng = random.Random(0)
    num_counters = 20
    summary_df = None
    exact_counts = Counter()
    for frequent_pattern in ("early", "middle", "late"):
        contents = (
            [frequent_pattern] * 150
            + ["steady"] * 45
            + ["".join(rng.choices("abcdefgh", k=3)) for _ in range(205)]
        )
        exact_counts.update(contents)
        batch_df = make_entries_df(
            spark, [("a", 0, "error", content) for content in contents]
        )
        summary_df = materialize(
            sketches.update_pattern_summary(summary_df, batch_df, num_counters)
        )
        assert summary_df.count() <= num_counters + 1
    actual = collect_tuples(
        sketches.find_frequent_patterns(summary_df, num_counters, share=0.1)
    )
    assert {pattern for _, pattern, _, _ in actual} == {
        "early",
        "middle",
        "late",
        "steady",
    }
    assert all(
        total == 1200 and 0 <= exact_counts[pattern] - estimate <= 60
        for _, pattern, total, estimate in actual
    )
