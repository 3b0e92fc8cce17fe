"""Threshold alerting, with alert grouping, suppression and enrichment."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.text import ascii_lower, mask_digits
from logweir.functions.times import MINUTE, SECOND, add_millis, floor_div, floor_time
from logweir.logs.metrics import DEFAULT_RULE, MonitorRule, count_errors_by_window
from logweir.operators.arguments import require_positive
from logweir.operators.arrow_groups import ColumnArrays, map_sorted_groups
from logweir.operators.lookup import fits_broadcast
from logweir.operators.ordering import slice_by_fixed_width, with_running_totals
from logweir.operators.totals import count_rows
from logweir.storage import materialize


def find_host_alerts(entries: DataFrame, rule: MonitorRule = DEFAULT_RULE) -> DataFrame:
    """Return the windows in which a single host exceeds the threshold, with the error total across all hosts."""
    counts = materialize(count_errors_by_window(entries, rule, ["host"]))
    alerts = counts.where(rule.alerts("errors")).join(
        _sum_errors_by_window(counts), "window_start"
    )
    return alerts.select("host", "window_start", "errors", "window_errors")


def get_top_messages(
    entries: DataFrame, top_n: int = 3, rule: MonitorRule = DEFAULT_RULE
) -> DataFrame:
    """Return the ``top_n`` most frequent error patterns per alerting window, breaking ties by ascending pattern."""
    require_positive(places=top_n)
    counts = materialize(
        count_errors_by_window(
            entries.withColumn("pattern", mask_digits(F.col("content"))),
            rule,
            ["pattern"],
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("window_start").orderBy(F.desc("errors"), "pattern")
    )
    return (
        counts.withColumn("place", rank)
        .where(F.col("place") <= top_n)
        .join(
            _sum_errors_by_window(counts).where(rule.alerts("window_errors")),
            "window_start",
        )
        .select("window_start", "place", "pattern", "errors", "window_errors")
    )


def _sum_errors_by_window(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start").agg(F.sum("errors").alias("window_errors"))


def find_alert_episodes(
    entries: DataFrame, rule: MonitorRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per run of consecutive alerting windows, with its totals and earliest peak."""
    alerts = (
        count_errors_by_window(entries, rule)
        .where(rule.alerts("errors"))
        .withColumn(
            "window_no", floor_div(F.unix_millis("window_start"), rule.window_ms)
        )
    )
    # Gaps and islands: the window number minus the rank is constant within a run, so it identifies the episode.
    return (
        with_running_totals(
            alerts, slice_by_fixed_width("window_no"), {"rank": count_rows()}
        )
        .groupBy((F.col("window_no") - F.col("rank")).alias("episode"))
        .agg(
            F.min("window_start").alias("episode_start"),
            add_millis(F.max("window_start"), rule.window_ms).alias("episode_end"),
            F.count("*").alias("windows"),
            F.sum("errors").alias("errors"),
            F.max("errors").alias("peak_errors"),
            F.min_by("window_start", F.struct(-F.col("errors"), "window_start")).alias(
                "peak_start"
            ),
        )
        .drop("episode")
    )


def apply_cooldown(
    entries: DataFrame, cooldown_ms: int = 5 * MINUTE, rule: MonitorRule = DEFAULT_RULE
) -> DataFrame:
    """Return the alerts sent under a per-host cooldown, each with the number of later alerts it ``suppressed``.

    Whether an alert is sent depends on the last one sent, so each host's alerts are scanned sequentially. The scan
    reads at most one row per window, regardless of log volume, and holds only one Arrow batch in memory at a time.
    """
    require_positive(cooldown_ms=cooldown_ms)

    def throttle_alerts(_: tuple, batches: Iterator[ColumnArrays]) -> Iterator[tuple]:
        last_sent, suppressed = None, 0
        for batch in batches:
            starts, idx = batch["start_ms"], 0
            while idx < len(starts):
                if last_sent is None or starts[idx] >= last_sent[0] + cooldown_ms:
                    if last_sent is not None:
                        yield *last_sent, suppressed
                    last_sent = (int(starts[idx]), int(batch["errors"][idx]))
                    suppressed = 0
                    idx = idx + 1
                cooldown_end_idx = int(
                    np.searchsorted(starts, last_sent[0] + cooldown_ms)
                )
                suppressed = suppressed + cooldown_end_idx - idx
                idx = cooldown_end_idx
        yield *last_sent, suppressed

    alerts = (
        count_errors_by_window(entries, rule, ["host"])
        .where(rule.alerts("errors"))
        .select("host", F.unix_millis("window_start").alias("start_ms"), "errors")
        .repartition("host")
    )
    sent_alerts = map_sorted_groups(
        alerts,
        ["host"],
        ["start_ms"],
        throttle_alerts,
        "start_ms bigint, errors bigint, suppressed bigint",
    )
    return sent_alerts.select(
        "host",
        F.timestamp_millis("start_ms").alias("window_start"),
        "errors",
        "suppressed",
    )


def rule_validation_error() -> Column:
    """Return the validation error for a row of the rules table, or null if the rule is valid."""
    return (
        F.when(F.col("log_level").isNull(), "log_level is missing")
        .when(F.col("max_count").isNull(), "max_count is missing")
        .when(F.zeroifnull("window_seconds") <= 0, "window_seconds is not positive")
    )


def find_invalid_rules(rules: DataFrame) -> DataFrame:
    """Return the rules that `evaluate_rules` skips, with the validation error in ``problem``."""
    return rules.withColumn("problem", rule_validation_error()).where(
        F.col("problem").isNotNull()
    )


def evaluate_rules(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Evaluate alert rules, each with its own level, host (null for all) and window, in one pass over the log.

    Rules that differ only in id or threshold share one aggregation.
    """
    rules = rules.where(rule_validation_error().isNull()).select(
        "rule_id",
        "max_count",
        ascii_lower(F.col("log_level")).alias("level"),
        _host_join_key(F.col("host")).alias("scope"),
        (F.col("window_seconds").cast("bigint") * SECOND).alias("window_ms"),
    )
    rule_groups = rules.select("level", "scope", "window_ms").distinct()
    scope = F.explode(
        F.array_distinct(
            F.array(_host_join_key(F.col("host")), _host_join_key(F.lit(None)))
        )
    )
    entries = entries.withColumn("level", ascii_lower(F.col("event_type")))
    if fits_broadcast(rules):
        rule_groups = F.broadcast(rule_groups)
        # Unlike the join, a filter is pushed down ahead of parsing, so lines whose level has no rule are never parsed.
        filtered_entries = entries.where(
            F.col("level").isin(rules.agg(F.collect_set("level")).first()[0])
        )
        matches = filtered_entries.select(
            "level", scope.alias("scope"), "event_time", F.lit(1).alias("matches")
        )
    else:
        per_second = entries.withColumn("scope", scope).groupBy(
            "level", "scope", "event_time"
        )
        matches = per_second.agg(F.count("*").alias("matches"))
    window_ms = F.col("window_ms")
    return (
        matches.join(rule_groups, ["level", "scope"])
        .groupBy(
            *rule_groups.columns,
            floor_time(F.col("event_time"), window_ms).alias("window_start"),
        )
        .agg(F.sum("matches").alias("matches"))
        .join(rules, rule_groups.columns)
        .where(F.col("matches") > F.col("max_count"))
        .select(
            "rule_id",
            "window_start",
            add_millis(F.col("window_start"), window_ms).alias("window_end"),
            "matches",
        )
    )


def _host_join_key(host: Column) -> Column:
    """Build the join key for one host, or the wildcard key for all hosts if ``host`` is null."""
    return F.coalesce(F.concat(F.lit("host "), host.cast("string")), F.lit("all"))
