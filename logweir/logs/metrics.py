"""Error counts per window, and the time series and rollups derived from them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.text import equals_ignore_case
from logweir.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_div,
    floor_time,
    format_log_time,
    window_start,
)
from logweir.operators.arguments import require_non_negative, require_positive
from logweir.operators.count_windows import count_window
from logweir.operators.ordering import SlicedOrder
from logweir.operators.totals import count_where, max_of, min_of

# Parses a table of raw messages and counts its entries by level, for SQL-only users.
LEVEL_COUNTS_STATEMENT = r"""
WITH entries AS (
    SELECT explode(array(try_cast(substring_index(line, ',', 1) || 'Z' AS TIMESTAMP))) AS event_time,
           lower(substring_index(substring_index(line, ',', 2), ',', -1)) AS level
    FROM log_messages
    WHERE line RLIKE r'\A\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d,[^,]*,[^,]+,*\z'
)
SELECT window.start AS window_start,
       count(*) AS entries,
       count_if(level = 'error') AS errors,
       count_if(level = 'warn') AS warnings,
       count_if(level = 'info') AS infos,
       count_if(level NOT IN ('error', 'warn', 'info')) AS others
FROM entries
GROUP BY window(event_time, '5 seconds')
"""


@dataclass(frozen=True)
class MonitorRule:
    """Count entries of ``level`` per window and alert above ``threshold``, with a watermark delay of ``delay_ms``."""

    level: str = "error"
    window_ms: int = 5 * SECOND
    threshold: int = 5
    delay_ms: int = 10 * SECOND

    def __post_init__(self):
        require_positive(window_ms=self.window_ms)
        require_non_negative(threshold=self.threshold, delay_ms=self.delay_ms)
        if self.window_ms % SECOND:
            raise ValueError(
                "log times are whole seconds, so window_ms must be a multiple of 1000"
            )

    @property
    def matches(self) -> Column:
        """Whether an entry has the rule's level, compared case-insensitively and without trimming."""
        return equals_ignore_case(F.col("event_type"), self.level)

    @property
    def window_start(self) -> Column:
        """The start of an entry's window."""
        return floor_time(F.col("event_time"), self.window_ms).alias("window_start")

    def alerts(self, count_col: str) -> Column:
        """Return whether ``count_col`` is strictly above the threshold."""
        return F.col(count_col) > self.threshold


DEFAULT_RULE = MonitorRule()


def count_errors_by_window(
    entries: DataFrame, rule: MonitorRule = DEFAULT_RULE, keys: Sequence[str] = ()
) -> DataFrame:
    """Count ``errors`` by ``keys`` and ``window_start``, including late arrivals. Error-free windows are omitted."""
    return (
        entries.where(rule.matches)
        .groupBy(*keys, rule.window_start)
        .agg(F.count("*").alias("errors"))
    )


def metric_key_columns(rule: MonitorRule) -> list[Column]:
    """Return the metric store's key columns, ``time`` and ``interval``, for a ``window_start``."""
    time = format_log_time(F.col("window_start"))
    return [time.alias("time"), F.lit(rule.window_ms).cast("bigint").alias("interval")]


def to_metrics(counts: DataFrame, rule: MonitorRule = DEFAULT_RULE) -> DataFrame:
    """Convert `count_errors_by_window` output to the metric schema: ``time``, ``interval``, ``count``, ``alert``."""
    return counts.select(
        *metric_key_columns(rule),
        F.col("errors").alias("count"),
        rule.alerts("errors").alias("alert"),
    )


def compute_rollups(
    counts: DataFrame,
    rule: MonitorRule = DEFAULT_RULE,
    intervals: Sequence[int] = (MINUTE, HOUR, DAY),
) -> DataFrame:
    """Roll up `count_errors_by_window` output into longer periods, each with its peak count and number of alerts."""
    if any(interval <= 0 or interval % rule.window_ms for interval in intervals):
        raise ValueError(
            f"every interval must be a positive multiple of {rule.window_ms} ms"
        )
    return (
        counts.withColumn(
            "interval", F.explode(F.lit(sorted(set(intervals))).cast("array<bigint>"))
        )
        .groupBy(
            "interval",
            floor_time(F.col("window_start"), F.col("interval")).alias("time"),
        )
        .agg(
            F.sum("errors").alias("count"),
            F.max("errors").alias("peak_count"),
            F.count_if(rule.alerts("errors")).alias("alert_windows"),
        )
        .withColumn("time", format_log_time(F.col("time")))
    )


def build_minute_series(
    entries: DataFrame, rule: MonitorRule = DEFAULT_RULE, trailing_minutes: int = 5
) -> DataFrame:
    """Build a gap-filled series of per-minute counts and rolling error rates for every day that has an entry.

    Each minute's counts are exploded into the rolling windows that contain it, which avoids sorting the series.
    """
    require_positive(trailing_minutes=trailing_minutes)
    minutes_per_day = DAY // MINUTE
    minute, lag = F.col("minute"), F.col("lag")
    counts = entries.groupBy(
        floor_div(F.unix_millis("event_time"), MINUTE).alias("minute")
    ).agg(
        F.struct(
            F.count("*").alias("entries"), F.count_if(rule.matches).alias("errors")
        ).alias("counts")
    )
    # The collected list is bounded at 1440 minutes per day.
    counts_by_day = counts.groupBy(
        window_start(minute, minutes_per_day).alias("midnight")
    ).agg(F.collect_list(F.struct("minute", "counts")).alias("busy"))
    all_minutes = F.sequence("midnight", F.col("midnight") + minutes_per_day - 1)
    missing_minutes = F.transform(
        F.array_except(all_minutes, "busy.minute"),
        lambda m: F.struct(m.alias("minute"), F.lit(None).alias("counts")),
    )
    minute_totals = {
        name: F.sum(F.when(lag == 0, F.zeroifnull(f"counts.{name}")))
        for name in ("entries", "errors")
    }
    return (
        counts_by_day.select(F.inline(F.concat("busy", missing_minutes)))
        .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(trailing_minutes - 1))))
        .groupBy(F.timestamp_millis((minute + lag) * MINUTE).alias("minute_start"))
        .agg(
            *(total.alias(name) for name, total in minute_totals.items()),
            F.try_divide(F.sum("counts.errors"), F.sum("counts.entries")).alias(
                "trailing_rate"
            ),
        )
        .where(F.col("entries").isNotNull())
    )


def compute_error_share(
    entries: DataFrame,
    order: SlicedOrder | Sequence[str],
    size: int = 100,
    rule: MonitorRule = DEFAULT_RULE,
) -> DataFrame:
    """Count errors per window of ``size`` consecutive entries, as a health metric independent of traffic volume."""
    totals = {
        "first_broker_ts": min_of("broker_ts"),
        "last_broker_ts": max_of("broker_ts"),
        "errors": count_where(rule.matches),
    }
    return count_window(entries, size, order, totals)
