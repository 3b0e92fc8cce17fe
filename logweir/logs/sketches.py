"""Fixed-size sketches that approximate aggregations whose exact result needs a counter per distinct value."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.text import mask_digits
from logweir.functions.times import DAY, HOUR, floor_time, to_utc_date
from logweir.logs.metrics import DEFAULT_RULE, MonitorRule

# 2**14 registers: at most 16 KB per sketch, with a standard error under 1%.
DISTINCT_PRECISION = 14

# A quantile's rank error is at most 1/2000 of the row count.
QUANTILE_ACCURACY = 2000

# Spark applies a window group limit in each task, before the shuffle, only if the rank limit is at most 1000.
MAX_COUNTERS = 998


def build_hourly_sketches(
    entries: DataFrame, rule: MonitorRule = DEFAULT_RULE
) -> DataFrame:
    """Return each hour's exact error count, with HyperLogLog sketches of the errors' hosts and messages."""

    def build_sketch(name: str) -> Column:
        # Hash first because the sketch would skip empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), DISTINCT_PRECISION
        )

    return (
        entries.where(rule.matches)
        .groupBy(floor_time(F.col("event_time"), HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("errors"),
            build_sketch("host").alias("hosts"),
            build_sketch("content").alias("contents"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct hosts and messages per hour and per day, using only `build_hourly_sketches` output."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            floor_time(F.col("hour_start"), period_ms).alias("period_start"),
        )
        for grain, period_ms in (("hour", HOUR), ("day", DAY))
    ]
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("hosts", "contents")
    )
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(F.sum("errors").alias("errors"), *estimates)
    )


def estimate_delay_quantiles(
    entries: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Return each host's exact min and max and approximate percentiles of the delay from event time to arrival."""
    delay_ms = F.unix_millis("broker_ts") - F.unix_millis("event_time")
    quantiles = F.percentile_approx(
        delay_ms, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return entries.groupBy("host").agg(
        F.count("*").alias("entries"),
        F.min(delay_ms).alias("min_ms"),
        F.max(delay_ms).alias("max_ms"),
        *(
            quantiles[idx].alias(f"p{percentile}_ms")
            for idx, percentile in enumerate(percentiles)
        ),
    )


def update_pattern_summary(
    summary: DataFrame | None,
    entries: DataFrame,
    counters: int,
    rule: MonitorRule = DEFAULT_RULE,
) -> DataFrame:
    """Merge entries into a Misra-Gries summary of daily error patterns, keeping at most ``counters`` per day.

    A pattern's ``estimate`` never overcounts, and undercounts by at most ``day_errors / counters`` (Agarwal et al.,
    "Mergeable Summaries", 2012). An extra row per day, with a null pattern, holds the exact total.
    """
    if not 0 < counters <= MAX_COUNTERS:
        raise ValueError(f"counters must be between 1 and {MAX_COUNTERS}")
    pattern = F.col("pattern")
    estimate = F.col("estimate")
    counts = entries.where(rule.matches).select(
        to_utc_date(F.col("event_time")).alias("log_day"),
        F.explode(F.array(mask_digits(F.col("content")), F.lit(None))).alias("pattern"),
        F.lit(1).alias("estimate"),
    )
    if summary is not None:
        counts = counts.unionByName(summary)
    day_window = Window.partitionBy("log_day")
    # The total row ranks first, so the pattern at the cutoff rank is the first one without a counter.
    cutoff_rank = counters + 2
    decrement = F.zeroifnull(
        F.max(F.when(F.col("place") == cutoff_rank, estimate)).over(day_window)
    )
    return (
        counts.groupBy("log_day", "pattern")
        .agg(F.sum(estimate).alias("estimate"))
        .withColumn(
            "place",
            F.row_number().over(
                day_window.orderBy(estimate.desc(), pattern.asc_nulls_first())
            ),
        )
        .where(F.col("place") <= cutoff_rank)
        .select(
            "log_day",
            pattern,
            F.when(pattern.isNull(), estimate)
            .otherwise(estimate - decrement)
            .alias("estimate"),
        )
        .where(estimate > 0)
    )


def find_frequent_patterns(
    summary: DataFrame, counters: int, share: float
) -> DataFrame:
    """Return every pattern with at least ``share`` of its day's errors, and none below ``share - 1 / counters``."""
    if share * counters < 1:
        raise ValueError(
            f"{counters} counters cannot find every pattern with a share of {share}"
        )
    pattern = F.col("pattern")
    estimate = F.col("estimate")
    day_window = Window.partitionBy("log_day")
    day_errors = F.max(F.when(pattern.isNull(), estimate)).over(day_window)
    uncounted_errors = day_errors - F.sum(F.when(pattern.isNotNull(), estimate)).over(
        day_window
    )
    return (
        summary.withColumns(
            {
                "day_errors": day_errors,
                "highest": estimate + uncounted_errors / (counters + 1),
            }
        )
        .where(pattern.isNotNull() & (F.col("highest") / F.col("day_errors") >= share))
        .select("log_day", "pattern", "day_errors", "estimate")
    )
