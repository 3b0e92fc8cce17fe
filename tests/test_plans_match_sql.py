"""Compare every query that has an exact result against DuckDB, using the sample tables plus edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from logweir.plans import (
    alerts,
    alerts_sql,
    drills,
    index,
    index_sql,
    late_data,
    late_data_sql,
    log_streams,
    log_streams_sql,
    log_tables,
    log_tables_sql,
    payloads,
    payloads_sql,
    windows,
    windows_sql,
)
from tests.support import assert_rows_equal

REFERENCE_SQL = {
    log_tables.log_error_counts: log_tables_sql.ERROR_METRICS,
    log_tables.log_parse: log_tables_sql.PARSED_ENTRIES,
    log_tables.log_quarantine: log_tables_sql.REJECTED_MESSAGES,
    log_tables.log_quarantine_redrive: log_tables_sql.REDRIVEN_MESSAGES,
    log_tables.log_strict_load: log_tables_sql.STRICT_LOADS,
    log_tables.log_monitor_backfill: log_tables_sql.ERROR_METRICS,
    log_tables.metric_incremental_merge: log_tables_sql.MERGED_METRICS,
    log_tables.detail_documents: log_tables_sql.DETAIL_DOCUMENTS,
    log_tables.metric_documents: log_tables_sql.METRIC_DOCUMENTS,
    log_tables.log_text_dump: log_tables_sql.TEXT_LINES,
    log_tables.log_sql_level_counts: log_tables_sql.LEVEL_COUNTS,
    log_tables.metric_rollups: log_tables_sql.ROLLUPS,
    log_tables.error_rate_series: log_tables_sql.MINUTE_SERIES,
    log_tables.count_window_error_share: log_tables_sql.ERROR_SHARE,
    log_tables.events_error_alerts: log_tables_sql.HOURLY_EVENT_ERRORS,
    alerts.host_error_alerts: alerts_sql.HOST_ALERTS,
    alerts.alert_rule_evaluation: alerts_sql.RULE_ALERTS,
    alerts.alert_episodes: alerts_sql.EPISODES,
    alerts.alert_cooldown: alerts_sql.SENT_ALERTS,
    alerts.alert_top_messages: alerts_sql.TOP_MESSAGES,
    alerts.alert_storm_groups: alerts_sql.STORMS,
    alerts.host_alert_thresholds: alerts_sql.HOST_THRESHOLDS,
    late_data.log_monitor_replay: late_data_sql.LIVE_METRICS,
    late_data.log_late_entries: late_data_sql.LATE_ENTRIES,
    late_data.late_loss_report: late_data_sql.LATE_LOSSES,
    late_data.watermark_delay_sweep: late_data_sql.DELAY_SWEEP,
    late_data.partition_watermark_lateness: late_data_sql.PARTITION_LATENESS,
    late_data.window_close_latency: late_data_sql.CLOSE_LATENCY,
    late_data.daily_error_progress: late_data_sql.DAILY_PROGRESS,
    log_streams.stream_open_windows: log_streams_sql.OPEN_WINDOWS,
    log_streams.topic_ingest: log_streams_sql.PARTITION_PROGRESS,
    log_streams.log_fan_out: log_streams_sql.ROUTE_TOTALS,
    log_streams.stream_metric_changelog: log_streams_sql.CHANGELOG,
    log_streams.stream_daily_error_totals: log_streams_sql.DAILY_TOTALS,
    log_streams.stream_retry_dedup: log_streams_sql.DEDUPLICATED_MESSAGES,
    log_streams.stream_host_silence: log_streams_sql.SILENCES,
    drills.log_monitor_restart: log_streams_sql.STORED_DETAILS,
    drills.stream_sink_outage: log_streams_sql.CONSISTENT_STORE_COUNTS,
    windows.tumble_counts: windows_sql.WINDOW_COUNTS,
    windows.tumble_keyed_max_sum: windows_sql.SOURCE_WINDOWS,
    windows.window_custom_aggregate: windows_sql.TOP_DISTINCT_VALUES,
    windows.window_custom_function: windows_sql.MEDIANS_AND_LONGEST_RUNS,
    windows.stream_keyed_tumble: windows_sql.CLOSED_SOURCE_WINDOWS,
    windows.stream_window_function: windows_sql.ON_TIME_MEDIANS_AND_LONGEST_RUNS,
    windows.count_window_by_source: windows_sql.SOURCE_COUNT_WINDOWS,
    windows.count_window_two_stage_backfill: windows_sql.TWO_STAGE_MAXIMA,
    windows.count_window_global_job: windows_sql.GLOBAL_MAXIMA,
    windows.count_window_keyed_job: windows_sql.PARITY_MAXIMA,
    windows.count_window_two_stage_job: windows_sql.TWO_STAGE_MAXIMA,
    windows.early_fire_job: windows_sql.FIRINGS,
    windows.early_fire_periodic_clock: windows_sql.PERIODIC_FIRINGS,
    windows.early_fire_receipt_clock: windows_sql.RECEIPT_FIRINGS,
    windows.stream_early_fire_aggregate: windows_sql.AGGREGATE_FIRINGS,
    windows.early_fire_count_only: windows_sql.COUNT_FIRINGS,
    windows.early_fire_interval_only: windows_sql.INTERVAL_FIRINGS,
    windows.early_fire_keyed: windows_sql.KEYED_FIRINGS,
    windows.early_fire_final_only: windows_sql.FINAL_FIRINGS,
    payloads.payload_window_job: payloads_sql.ON_TIME_VOLUMES,
    payloads.payload_parse: payloads_sql.PARSED_LINES,
    payloads.payload_window_totals: payloads_sql.WINDOW_TOTALS,
    payloads.payload_flat_map: payloads_sql.FIELD_RECORDS,
    payloads.payload_order_violations: payloads_sql.ORDER_VIOLATIONS,
    payloads.allowed_lateness_firings: payloads_sql.CORRECTED_FIRINGS,
    payloads.stream_allowed_lateness: payloads_sql.CORRECTED_FIRINGS,
    index.table_sql_projection: index_sql.PEOPLE_PROJECTION,
    index.index_export_scan: index_sql.PEOPLE_DOCUMENTS,
    index.index_field_projection: index_sql.LOG_FIELDS,
    index.index_sql_report: index_sql.HOURLY_REPORT,
    index.index_scan_audit: index_sql.SHARD_COUNTS,
    index.index_schema_coverage: index_sql.SCHEMA_COVERAGE,
    index.index_type_violations: index_sql.TYPE_VIOLATIONS,
    index.index_replay_duplicates: index_sql.DUPLICATE_DOCUMENTS,
    index.index_metric_reconcile: index_sql.METRIC_MISMATCHES,
    index.index_alias_merge: index_sql.MERGED_PEOPLE,
    index.stream_index_sync: index_sql.LIVE_DOCUMENTS,
}


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Run the selected queries concurrently, since a single query on small data leaves most cores idle."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(query, spark, tables) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, duck, query):
    result = results[query].result()
    expected = duck.sql(REFERENCE_SQL[query])
    expected_rows = expected.fetchall()
    assert expected_rows
    assert result.columns == list(expected.columns)
    assert_rows_equal(result, expected_rows)
