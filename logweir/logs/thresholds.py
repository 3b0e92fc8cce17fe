"""Per-host hourly error thresholds, computed by iteratively removing outlier hours (sigma clipping)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.times import HOUR, floor_time
from logweir.logs.metrics import DEFAULT_RULE, MonitorRule
from logweir.operators.arguments import require_positive

_EXACT_DECIMAL_TYPE = "decimal(38,0)"


def compute_host_thresholds(
    entries: DataFrame, deviations: int = 3, rule: MonitorRule = DEFAULT_RULE
) -> DataFrame:
    """Compute each host's hourly error threshold as the mean plus ``deviations`` standard deviations.

    Hours above the threshold are removed and the threshold is recomputed until no outliers remain. Returns ``host``,
    ``hours`` (hours with at least one entry), ``kept_hours``, ``rounds`` (iterations that removed outliers) and
    ``threshold``.

    Only the highest counts are ever removed, so one descending pass over a host's histogram of hourly counts covers
    all iterations. A histogram of n errors has fewer than sqrt(2n) + 2 bins.
    """
    require_positive(deviations=deviations)
    histogram = (
        entries.where(F.col("host").isNotNull())
        .groupBy("host", floor_time(F.col("event_time"), HOUR))
        .agg(F.count_if(rule.matches).cast(_EXACT_DECIMAL_TYPE).alias("errors"))
        .groupBy("host", "errors")
        .agg(F.count("*").alias("hours"))
    )
    cumulative = Window.partitionBy("host").orderBy("errors")
    errors, hours = F.col("errors"), F.col("hours")
    count, total, sum_sq = (
        F.sum(term).over(cumulative)
        for term in (hours, hours * errors, hours * errors * errors)
    )
    # Scaling the variance by count squared keeps it an integer.
    scaled_var = count * sum_sq - total * total
    bins = histogram.select(
        "host",
        "hours",
        F.struct(
            errors, count.alias("n"), total.alias("total"), scaled_var.alias("spread")
        ).alias("bar"),
    )
    null_bin = F.lit(None).cast(bins.schema["bar"].dataType.simpleString())

    def is_outlier(candidate: Column, stats: Column) -> Column:
        excess = stats.n * candidate.errors - stats.total
        return (excess > 0) & (excess * excess > stats.spread * deviations**2)

    def make_state(
        threshold_bin: Column, retained_bin: Column, rounds: Column
    ) -> Column:
        return F.struct(
            threshold_bin.alias("limit_from"),
            retained_bin.alias("kept"),
            rounds.alias("removals"),
        )

    def update_state(state: Column, current_bin: Column) -> Column:
        return (
            F.when(
                state.kept.isNotNull() | is_outlier(current_bin, state.limit_from),
                state,
            )
            .when(
                is_outlier(current_bin, current_bin),
                make_state(current_bin, null_bin, state.removals + 1),
            )
            .otherwise(make_state(null_bin, current_bin, state.removals))
        )

    result = F.aggregate(
        F.sort_array(F.collect_list("bar"), asc=False),
        make_state(null_bin, null_bin, F.lit(0)),
        update_state,
    )
    retained = F.col("result.kept")
    return (
        bins.groupBy("host")
        .agg(F.sum("hours").alias("hours"), result.alias("result"))
        .select(
            "host",
            "hours",
            retained.n.alias("kept_hours"),
            F.col("result.removals").alias("rounds"),
            (
                (retained.total.cast("double") + deviations * F.sqrt(retained.spread))
                / retained.n
            ).alias("threshold"),
        )
    )
