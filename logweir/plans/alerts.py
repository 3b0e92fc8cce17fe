"""Batch alert queries over stored log entries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from logweir.logs import alerts
from logweir.logs.storms import group_alert_storms
from logweir.logs.thresholds import compute_host_thresholds
from logweir.plans.inputs import load_log_entries
from logweir.sinks.files import write_table
from logweir.sources.tables import ALERT_RULES
from logweir.storage import create_run_folder

log = logging.getLogger(__name__)


def host_error_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hosts with more than five errors in a 5-second window."""
    return write_table(
        alerts.find_host_alerts(load_log_entries(spark, sf_dir)),
        create_run_folder(spark, "host-alerts").path,
    )


def alert_rule_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each valid rule in ``alert_rules``. Invalid rules are written next to the alerts, with the reason."""
    rules_df = ALERT_RULES.load(spark, sf_dir)
    output_dir = create_run_folder(spark, "rule-alerts").path
    if invalid_count := write_table(
        alerts.find_invalid_rules(rules_df), f"{output_dir}/invalid_rules"
    ).count():
        log.warning(
            "%d rules are invalid; see %s/invalid_rules", invalid_count, output_dir
        )
    return write_table(
        alerts.evaluate_rules(load_log_entries(spark, sf_dir), rules_df),
        f"{output_dir}/alerts",
    )


def alert_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group consecutive alerting windows into episodes."""
    return alerts.find_alert_episodes(load_log_entries(spark, sf_dir))


def alert_cooldown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the alerts sent after applying a five-minute cooldown per host."""
    return alerts.apply_cooldown(load_log_entries(spark, sf_dir))


def alert_top_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three most frequent error patterns for each alert."""
    return alerts.get_top_messages(load_log_entries(spark, sf_dir))


def alert_storm_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group per-host alerts into alert storms by time proximity and shared messages."""
    return group_alert_storms(load_log_entries(spark, sf_dir))


def host_alert_thresholds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an hourly error threshold for each host."""
    return write_table(
        compute_host_thresholds(load_log_entries(spark, sf_dir)),
        create_run_folder(spark, "thresholds").path,
    )
