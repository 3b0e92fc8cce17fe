"""Check approximate queries, ML queries and queries that may count late rows against exact results and held-out data."""

from collections import Counter, defaultdict

from logweir.plans import drills, learning, log_streams, log_tables, windows
from logweir.plans.log_tables_sql import REJECTED_MESSAGES
from logweir.plans.shared_sql import CLOCKED_ENTRIES_CTE, ENTRIES_CTE
from logweir.plans.windows_sql import CLOCKED_EVENTS_CTE
from tests.support import collect_tuples


def index_by_key(records, key_length):
    values_by_key = {
        tuple(record[:key_length]): tuple(record[key_length:]) for record in records
    }
    assert len(values_by_key) == len(records)
    return values_by_key


def test_monitor_counts_all_on_time_errors(spark, tables, duck):
    sql = f"""WITH {CLOCKED_ENTRIES_CTE}
        SELECT window_start::VARCHAR, count(*) FILTER (NOT is_late), count(*)
        FROM clocked WHERE is_error AND is_closed GROUP BY 1"""
    exact = index_by_key(duck.sql(sql).fetchall(), 1)
    result = index_by_key(collect_tuples(log_streams.log_monitor(spark, tables)), 1)
    assert result.keys() == exact.keys()
    for window, (interval, detail_errors, count, alert) in result.items():
        on_time_errors, total_errors = exact[window]
        assert (interval, detail_errors, alert) == (5000, total_errors, count > 5)
        assert on_time_errors <= count <= total_errors


def test_monitor_recovers_from_two_outages_and_writes_exactly_once(
    spark, tables, duck, caplog
):
    sql = f"""WITH {CLOCKED_ENTRIES_CTE}
        SELECT date_trunc('hour', event_time), count(*), count(*) FILTER (is_error AND is_closed AND NOT is_late),
               count(*) FILTER (is_error AND is_closed)
        FROM clocked GROUP BY 1"""
    exact = index_by_key(duck.sql(sql).fetchall(), 1)
    result = index_by_key(collect_tuples(drills.log_monitor_recovery(spark, tables)), 1)
    assert caplog.text.count("restarting after a failure") == 2
    assert result.keys() >= exact.keys()
    for hour, (details, _, metric_docs, metric_errors, alerts) in result.items():
        entries, on_time_errors, total_errors = exact.get(hour, (0, 0, 0))
        assert details == entries
        assert on_time_errors <= metric_errors <= total_errors
        assert alerts <= metric_docs <= metric_errors
    ((bad_time_count,),) = duck.sql(
        f"SELECT count(*) FROM ({REJECTED_MESSAGES}) WHERE reason = 'bad_time'"
    ).fetchall()
    assert sum(quarantined for _, quarantined, *_ in result.values()) == bad_time_count


def test_streaming_windows_count_all_on_time_rows(spark, tables, duck):
    sql = f"""WITH {CLOCKED_EVENTS_CTE}
        SELECT source_id, window_start_ms, list(val) FILTER (coalesce(clock_ms < window_start_ms + 20000, true)),
               list(val)
        FROM clocked WHERE window_start_ms + 20000 <= (SELECT max(event_time_ms) FROM clocked) GROUP BY 1, 2"""
    exact = index_by_key(duck.sql(sql).fetchall(), 2)
    result = index_by_key(collect_tuples(windows.stream_keyed_tumble(spark, tables)), 2)
    assert (
        {group for group, (on_time_values, _) in exact.items() if on_time_values}
        <= result.keys()
        <= exact.keys()
    )
    for group, (row_count, max_val) in result.items():
        on_time_values, all_values = exact[group][0] or [], exact[group][1]
        assert len(on_time_values) <= row_count <= len(all_values)
        assert max_val in all_values
        assert all(value <= max_val for value in on_time_values if value is not None)


def test_periodic_watermark_drops_no_more_rows_than_per_row_watermark(
    spark, tables, duck
):
    sql = f"""WITH {CLOCKED_EVENTS_CTE}
        SELECT window_start_ms, count(*) FILTER (coalesce(clock_ms < window_start_ms + 10000, true)), count(*)
        FROM clocked GROUP BY 1"""
    final_firings = windows.early_fire_periodic_clock(spark, tables).where(
        "reason = 'final'"
    )
    result = index_by_key(
        collect_tuples(final_firings.select("window_start_ms", "row_count")), 1
    )
    for window_start, on_time_count, total_count in duck.sql(sql).fetchall():
        assert on_time_count <= result.get((window_start,), [0])[0] <= total_count


def test_distinct_estimates_are_within_five_percent(spark, tables, duck):
    sql = f"""WITH {ENTRIES_CTE}
        SELECT grain, date_trunc(grain, event_time), count(*), count(DISTINCT host), count(DISTINCT content)
        FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM entries) WHERE is_error GROUP BY 1, 2"""
    exact = index_by_key(duck.sql(sql).fetchall(), 2)
    result = index_by_key(
        collect_tuples(log_tables.approx_distinct_rollup(spark, tables)), 2
    )
    assert result.keys() == exact.keys()
    for period, (errors, *estimates) in result.items():
        assert errors == exact[period][0]
        assert all(
            abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
            for estimate, exact_count in zip(estimates, exact[period][1:])
        )


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, tables, duck):
    sql = f"WITH {ENTRIES_CTE} SELECT host, list(epoch_us(broker_ts) // 1000 - time_ms) FROM entries GROUP BY 1"
    exact = dict(duck.sql(sql).fetchall())
    result = collect_tuples(log_tables.approx_lateness_quantiles(spark, tables))
    assert len(result) == len(exact)
    for host, entries, min_delay, max_delay, *quantiles in result:
        delays = exact[host]
        assert (entries, min_delay, max_delay) == (
            len(delays),
            min(delays),
            max(delays),
        )
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            assert value in delays
            assert (
                sum(delay <= value for delay in delays)
                >= (probability - 0.005) * entries
            )
            assert (
                sum(delay < value for delay in delays)
                <= (probability + 0.005) * entries
            )


def test_frequent_errors_include_all_common_patterns_and_exclude_rare_ones(
    spark, tables, duck
):
    sql = f"""WITH {ENTRIES_CTE}
        SELECT event_time::DATE, regexp_replace(content, '[0-9]+', '#', 'g'), count(*),
               sum(count(*)) OVER (PARTITION BY event_time::DATE)
        FROM entries WHERE is_error GROUP BY 1, 2"""
    exact = index_by_key(duck.sql(sql).fetchall(), 2)
    result = index_by_key(
        collect_tuples(log_streams.approx_frequent_errors(spark, tables)), 2
    )
    assert {
        pattern for pattern, (errors, total) in exact.items() if errors * 100 >= total
    } <= result.keys()
    for pattern, (day_errors, estimate) in result.items():
        errors, total = exact[pattern]
        assert day_errors == total
        assert errors >= 0.005 * total >= abs(estimate - errors)


def test_level_classifier_beats_constant_baseline_on_held_out_day(spark, tables, duck):
    sql = f"""WITH {ENTRIES_CTE}
        SELECT partition_id, msg_offset FROM entries
        WHERE broker_ts::DATE = (SELECT max(broker_ts)::DATE FROM messages)
           OR lower(event_type) NOT IN ('debug', 'info', 'warn', 'error')"""
    result = index_by_key(
        collect_tuples(learning.log_level_classifier(spark, tables)), 2
    )
    assert result.keys() == set(duck.sql(sql).fetchall())
    assert {predicted for _, predicted in result.values()} == {
        "debug",
        "info",
        "warn",
        "error",
    }
    labeled = [(label, predicted) for label, predicted in result.values() if label]
    assert (
        sum(label != predicted for label, predicted in labeled)
        <= sum(label != "info" for label, _ in labeled) / 2
    )
    predictions_for_errors = [
        predicted for label, predicted in labeled if label == "error"
    ]
    assert predictions_for_errors.count("error") >= len(predictions_for_errors) / 2


def test_incident_classifier_meets_minimum_auc_on_held_out_day(spark, tables, duck):
    sql = f"""WITH {ENTRIES_CTE}, minutes AS (
            SELECT date_trunc('minute', broker_ts) AS m, count(*) AS n, count(*) FILTER (is_error) AS errors
            FROM entries WHERE broker_ts::DATE = (SELECT max(broker_ts)::DATE FROM messages) GROUP BY 1)
        SELECT *, EXISTS (FROM oncall_incidents WHERE ended_at > started_at AND timezone('UTC', ended_at) > m
                          AND timezone('UTC', started_at) < m + INTERVAL 1 MINUTE)
        FROM minutes"""
    result = index_by_key(
        collect_tuples(learning.incident_minute_classifier(spark, tables)), 4
    )
    assert result.keys() == set(duck.sql(sql).fetchall())
    scores = defaultdict(list)
    for (*_, in_incident), (score,) in result.items():
        assert 0 <= score <= 1
        scores[in_incident].append(score)
    u_statistic = sum(
        (positive > negative) + (positive == negative) / 2
        for positive in scores[True]
        for negative in scores[False]
    )
    assert u_statistic >= 0.8 * len(scores[True]) * len(scores[False]) > 0


def test_volume_forecast_beats_previous_day_baseline(spark, tables, duck):
    sql = f"""WITH {ENTRIES_CTE}
        SELECT host, date_trunc('hour', broker_ts) + to_days(unnest([0, 1])), unnest([0, 1]) FROM messages"""
    counts = Counter(duck.sql(sql).fetchall())
    result = index_by_key(
        collect_tuples(learning.log_volume_forecast(spark, tables)), 2
    )
    assert set(Counter(host for host, _ in result).values()) == {24}
    assert all(
        actual == counts[(*host_hour, 0)] and forecast >= 0
        for host_hour, (actual, forecast) in result.items()
    )
    squared_error = sum(
        (forecast - actual) ** 2 for actual, forecast in result.values()
    )
    assert squared_error <= 0.9 * sum(
        (counts[(*host_hour, 1)] - actual) ** 2
        for host_hour, (actual, _) in result.items()
    )


def test_each_entry_has_one_template_and_top_templates_cover_most_entries(
    spark, tables, duck
):
    result = index_by_key(
        collect_tuples(learning.log_template_mining(spark, tables)), 2
    )
    assert result.keys() == set(
        duck.sql(
            f"WITH {ENTRIES_CTE} SELECT partition_id, msg_offset FROM entries"
        ).fetchall()
    )
    template_counts = Counter(template for _, _, template in result.values())
    assert "slow <*> lookup took <*>" in template_counts
    assert sum(count for _, count in template_counts.most_common(50)) >= 0.9 * len(
        result
    )


def test_template_counts_sum_to_daily_error_totals(spark, tables, duck):
    sql = f"WITH {ENTRIES_CTE} SELECT event_time::DATE, count(*) FROM entries WHERE is_error GROUP BY 1"
    daily_totals = (
        learning.log_template_error_counts(spark, tables)
        .groupBy("log_day")
        .sum("errors")
    )
    assert dict(collect_tuples(daily_totals)) == dict(duck.sql(sql).fetchall())
