"""Group correlated per-host alerts into alert storms, so that each incident is handled once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.times import MINUTE, floor_div
from logweir.logs.metrics import DEFAULT_RULE, MonitorRule, count_errors_by_window
from logweir.operators.components import connected_components
from logweir.operators.lookup import join_summary
from logweir.operators.ordering import slice_by_fixed_width, with_running_totals
from logweir.operators.totals import max_of
from logweir.storage import materialize


def group_alert_storms(
    entries: DataFrame, max_gap_ms: int = MINUTE, rule: MonitorRule = DEFAULT_RULE
) -> DataFrame:
    """Return every alert with a non-null host, along with its storm's first alert, alert count and host count.

    Two alerts are linked if they have the same host and start at most ``max_gap_ms`` apart, or if they share a window
    and an error message. A storm is a connected component of the resulting graph.
    """
    errors = entries.where(rule.matches & F.col("host").isNotNull())
    alerts = materialize(
        _with_run_ids(
            count_errors_by_window(errors, rule, ["host"]).where(rule.alerts("errors")),
            max_gap_ms,
            rule,
        )
    )
    components = connected_components(
        _link_runs_by_message(errors, alerts, rule), "run", "first_run"
    )
    members = alerts.join(components, F.col("run") == F.col("node"), "left").select(
        "host", "window_start", F.coalesce("root", "run").alias("storm")
    )
    storms = members.groupBy("storm").agg(
        F.count("*").alias("storm_alerts"),
        F.count_distinct("host").alias("storm_hosts"),
    )
    return join_summary(
        members, storms, ["storm"], ["host", "window_start"], "storm_alerts"
    ).select(
        "host",
        "window_start",
        F.col("storm.start").alias("storm_start"),
        F.col("storm.host").alias("storm_host"),
        "storm_alerts",
        "storm_hosts",
    )


def _with_run_ids(alerts: DataFrame, max_gap_ms: int, rule: MonitorRule) -> DataFrame:
    """Sessionize each host's alerts by time gap, adding ``run``, which identifies a session by its first alert."""
    start_ms = F.unix_millis("window_start")
    order = slice_by_fixed_width("window_no")
    alerts = alerts.withColumn("window_no", floor_div(start_ms, rule.window_ms))
    lagged = with_running_totals(
        alerts, order, {"previous_ms": max_of(start_ms)}, ["host"], inclusive=False
    )
    is_run_start = F.col("previous_ms").isNull() | (
        start_ms - F.col("previous_ms") > max_gap_ms
    )
    sessionized = with_running_totals(
        lagged,
        order,
        {"start": max_of(F.when(is_run_start, F.col("window_start")))},
        ["host"],
    )
    return sessionized.select(
        "host", "window_start", "errors", F.struct("start", "host").alias("run")
    )


def _link_runs_by_message(
    errors: DataFrame, alerts: DataFrame, rule: MonitorRule
) -> DataFrame:
    """Link runs that share a message in a window to the first such run, which avoids all-pairs edges."""
    host_messages = errors.select("host", rule.window_start, "content").distinct()
    alert_messages = join_summary(
        host_messages,
        alerts,
        ["host", "window_start"],
        ["content"],
        "errors",
        is_stored=True,
    )
    run_messages = materialize(alert_messages.select("window_start", "content", "run"))
    shared_messages = (
        run_messages.groupBy("window_start", "content")
        .agg(F.min("run").alias("first_run"), F.count("*").alias("row_count"))
        .where(F.col("row_count") > 1)
    )
    return join_summary(
        run_messages, shared_messages, ["window_start", "content"], ["run"]
    )
