"""Reconstruct a streaming monitor's output, dropped late data and latency from the stored log.

Entries of every level advance the watermark and close windows, in topic arrival order.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.times import (
    DAY,
    HOUR,
    SECOND,
    floor_div,
    to_utc_date,
    window_start,
)
from logweir.logs.metrics import DEFAULT_RULE, MonitorRule, to_metrics
from logweir.operators.lateness import (
    arrived_after,
    compute_window_closings,
    with_window_closings,
    with_partition_closings,
)
from logweir.operators.lookup import join_summary
from logweir.operators.ordering import (
    SlicedOrder,
    find_first_positions,
    position,
    with_event_time_clock,
)
from logweir.operators.totals import count_where, sum_of
from logweir.sources.tables import ACCESS_LOG
from logweir.storage import materialize

ARRIVAL_ORDER = ACCESS_LOG.order


def compute_live_counts(
    entries: DataFrame, rule: MonitorRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``live_count``, ``late_errors`` and ``is_closed`` (at end of input) for each window with an error."""
    is_late = arrived_after(ARRIVAL_ORDER, "closed_by")
    return (
        with_window_closings(
            entries,
            F.unix_millis("event_time"),
            ARRIVAL_ORDER,
            rule.window_ms,
            {"closed_by": rule.delay_ms},
        )
        .where(rule.matches)
        .groupBy(rule.window_start, F.col("closed_by").isNotNull().alias("is_closed"))
        .agg(
            F.count_if(~is_late).alias("live_count"),
            F.count_if(is_late).alias("late_errors"),
        )
    )


def replay_metrics(entries: DataFrame, rule: MonitorRule = DEFAULT_RULE) -> DataFrame:
    """Return the metrics a streaming monitor would emit: closed windows only, excluding late errors."""
    emitted = compute_live_counts(entries, rule).where(
        F.col("is_closed") & (F.col("live_count") > 0)
    )
    return to_metrics(emitted.withColumnRenamed("live_count", "errors"), rule)


def find_undercounted_windows(
    entries: DataFrame, rule: MonitorRule = DEFAULT_RULE
) -> DataFrame:
    """Return the windows undercounted because of late errors, flagging those that missed an alert as a result."""
    return (
        compute_live_counts(entries, rule)
        .where(F.col("late_errors") > 0)
        .drop("is_closed")
        .withColumn("full_count", F.col("live_count") + F.col("late_errors"))
        .withColumn(
            "missed_alert", rule.alerts("full_count") & ~rule.alerts("live_count")
        )
    )


def find_late_entries(
    entries: DataFrame,
    order: SlicedOrder | Sequence[str] = ARRIVAL_ORDER,
    rule: MonitorRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the entries that arrived after their window closed, with their lag behind the event-time clock."""
    time_ms = F.unix_millis("event_time")
    clock_ms = F.col("clock_ms")
    return (
        with_event_time_clock(entries, time_ms, order)
        .where(
            clock_ms
            >= window_start(time_ms, rule.window_ms) + rule.window_ms + rule.delay_ms
        )
        .select(
            "partition_id",
            "msg_offset",
            "host",
            "event_type",
            "event_time",
            rule.window_start,
            floor_div(clock_ms - time_ms, SECOND).alias("behind_seconds"),
        )
    )


def sweep_watermark_delays(
    entries: DataFrame, delay_seconds: Sequence[int], rule: MonitorRule = DEFAULT_RULE
) -> DataFrame:
    """Count the entries, errors and alerts lost under each watermark delay. All delays share the same two scans."""
    delays = {f"closed_after_{seconds}": seconds * SECOND for seconds in delay_seconds}
    late_count_exprs = (
        f"struct(count_if(arrival > {name}) AS entries, count_if(is_error AND arrival > {name}) AS errors) AS {name}"
        for name in delays
    )
    windows = (
        with_window_closings(
            entries, F.unix_millis("event_time"), ARRIVAL_ORDER, rule.window_ms, delays
        )
        .withColumns({"is_error": rule.matches, "arrival": position(ARRIVAL_ORDER)})
        .groupBy("window_no")
        .agg(
            F.count("*").alias("entries"),
            F.count_if("is_error").alias("errors"),
            *map(F.expr, late_count_exprs),
        )
    )
    summary_exprs = (f"""struct(
            {delay_ms // SECOND} AS delay_seconds,
            nvl(sum(entries), 0) AS entries,
            nvl(sum({name}.entries), 0) AS late_entries,
            nvl(sum({name}.errors), 0) AS late_errors,
            count_if({name}.errors > 0) AS affected_windows,
            count_if(errors > {rule.threshold} AND errors - {name}.errors <= {rule.threshold}) AS missed_alerts
        )""" for name, delay_ms in delays.items())
    return windows.agg(F.array(*map(F.expr, summary_exprs)).alias("outcomes")).select(
        F.inline("outcomes")
    )


def compute_partition_lateness(
    entries: DataFrame, rule: MonitorRule = DEFAULT_RULE
) -> DataFrame:
    """Count each partition's late entries under the global, per-partition and slowest-partition watermarks."""
    time_ms = F.unix_millis("event_time")
    late_counts = (
        F.count_if(arrived_after(ARRIVAL_ORDER, f"by_{policy}")).alias(f"late_{policy}")
        for policy in ("any", "own", "all")
    )
    return (
        with_partition_closings(
            entries,
            time_ms,
            ARRIVAL_ORDER,
            rule.window_ms,
            rule.delay_ms,
            "partition_id",
        )
        .groupBy("partition_id")
        .agg(F.count("*").alias("entries"), *late_counts)
    )


def compute_close_latency(
    entries: DataFrame, rule: MonitorRule = DEFAULT_RULE
) -> DataFrame:
    """Return each error window's close time and its latency from the window end. Both are null for open windows."""
    closings = compute_window_closings(
        entries,
        F.unix_millis("event_time"),
        ["broker_ts"],
        rule.window_ms,
        {"closed_at": rule.delay_ms},
        totals={"errors": count_where(rule.matches)},
    )
    start_ms = F.col("window_no") * rule.window_ms
    return closings.where(F.col("errors") > 0).select(
        F.timestamp_millis(start_ms).alias("window_start"),
        "errors",
        "closed_at",
        (F.unix_millis("closed_at") - start_ms - rule.window_ms).alias("wait_ms"),
    )


def compute_daily_progress(
    entries: DataFrame, tick_ms: int = HOUR, rule: MonitorRule = DEFAULT_RULE
) -> DataFrame:
    """Return each day's running error count at every fired tick, as a live dashboard would have shown it.

    A tick fires when the ``tick_ms`` window ending at it closes, and reports all of the day's errors that have
    arrived by then. The per-day arrays have one element per tick, regardless of the number of errors.
    """
    if tick_ms <= 0 or DAY % tick_ms:
        raise ValueError("tick_ms must divide a day")
    errors = entries.where(rule.matches).withColumn(
        "midnight_ms", window_start(F.unix_millis("event_time"), DAY)
    )
    arrival = position(ARRIVAL_ORDER)
    daily_arrivals = (
        join_summary(
            errors,
            _find_fired_ticks(entries, tick_ms, rule),
            ["midnight_ms"],
            ARRIVAL_ORDER,
            "errors",
        )
        .groupBy(
            "midnight_ms",
            F.size("fired_at").alias("ticks"),
            F.size(F.filter("fired_at", lambda fired_at: fired_at < arrival)).alias(
                "ticks_missed"
            ),
        )
        .agg(F.count("*").alias("errors"))
        .groupBy("midnight_ms", "ticks")
        .agg(F.collect_list(F.struct("ticks_missed", "errors")).alias("arrivals"))
    )
    tick_no = F.col("tick_no")
    arrivals_so_far = F.filter("arrivals", lambda bucket: bucket.ticks_missed < tick_no)
    return daily_arrivals.withColumn(
        "tick_no", F.explode(F.sequence(F.lit(1), "ticks"))
    ).select(
        to_utc_date(F.timestamp_millis("midnight_ms")).alias("log_day"),
        F.timestamp_millis(F.col("midnight_ms") + tick_no * tick_ms).alias("tick"),
        F.aggregate(
            arrivals_so_far,
            F.lit(0).cast("bigint"),
            lambda acc, bucket: acc + bucket.errors,
        ).alias("errors_so_far"),
        (tick_no == DAY // tick_ms).alias("is_final"),
    )


def _find_fired_ticks(entries: DataFrame, tick_ms: int, rule: MonitorRule) -> DataFrame:
    """For each day with a fired tick, return its ``errors`` and the arrival position that fired each tick."""
    bucket_ms = math.gcd(tick_ms, rule.delay_ms)
    bucketed = entries.withColumn(
        "time_ms", window_start(F.unix_millis("event_time"), bucket_ms)
    )
    totals = {"errors": count_where(rule.matches)}
    first_arrivals = materialize(
        find_first_positions(
            bucketed, ["time_ms"], ARRIVAL_ORDER, {"first": F.lit(True)}, totals
        )
    )
    day_starts = first_arrivals.select(
        window_start(F.col("time_ms"), DAY).alias("time_ms")
    ).distinct()
    all_ticks = F.sequence(
        "time_ms", F.col("time_ms") + DAY - 1, F.lit(tick_ms).cast("bigint")
    )
    timeline = first_arrivals.unionByName(
        day_starts.select(F.explode(all_ticks).alias("time_ms")),
        allowMissingColumns=True,
    )
    closings = compute_window_closings(
        timeline,
        F.col("time_ms"),
        ["first"],
        tick_ms,
        {"fired_at": rule.delay_ms},
        totals={"errors": sum_of("errors")},
    )
    return (
        closings.groupBy(
            window_start(F.col("window_no") * tick_ms, DAY).alias("midnight_ms")
        )
        .agg(
            F.collect_list("fired_at").alias("fired_at"),
            F.sum("errors").alias("errors"),
        )
        .where(F.size("fired_at") > 0)
    )
