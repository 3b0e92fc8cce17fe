"""Built-in window statistics, implemented with the public interfaces of `user_functions`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.operators.ordering import (
    SlicedOrder,
    with_running_totals,
    slice_by_sampling,
)
from logweir.operators.totals import count_rows, max_of, sum_of
from logweir.operators.user_functions import Aggregator, TimeWindow, WindowFunction
from logweir.storage import materialize


def top_n_distinct(n: int, schema: str) -> Aggregator:
    """Build an aggregator for the top ``n`` distinct values, descending, as the single array column of ``schema``."""

    def merge(left: list, right: list) -> list:
        return sorted({*left, *right}, reverse=True)[:n]

    return Aggregator(
        create=list,
        add=lambda acc, values: merge(acc, values.tolist()),
        merge=merge,
        result=lambda acc: (acc,),
        schema=schema,
    )


def mean(schema: str) -> Aggregator:
    """Build an aggregator for the mean (null if there are no values) as the single column of ``schema``."""
    return Aggregator(
        create=lambda: (0, 0),
        add=lambda acc, values: (acc[0] + sum(values.tolist()), acc[1] + len(values)),
        merge=lambda left, right: (left[0] + right[0], left[1] + right[1]),
        result=lambda acc: (acc[0] / acc[1] if acc[1] else None,),
        schema=schema,
    )


def combine_aggregators(*aggregators: Aggregator) -> Aggregator:
    """Combine several aggregators over the same values into one, concatenating their output columns."""
    return Aggregator(
        create=lambda: [agg.create() for agg in aggregators],
        add=lambda accs, values: [
            agg.add(acc, values) for agg, acc in zip(aggregators, accs)
        ],
        merge=lambda left_accs, right_accs: [
            agg.merge(left, right)
            for agg, left, right in zip(aggregators, left_accs, right_accs)
        ],
        result=lambda accs: tuple(
            value for agg, acc in zip(aggregators, accs) for value in agg.result(acc)
        ),
        schema=", ".join(agg.schema for agg in aggregators),
    )


def median_and_longest_increasing_run(
    value_col: str, order: Sequence[str]
) -> WindowFunction:
    """Build a window function for the count, exact median and longest strictly increasing run of non-null values."""

    def compute_statistics(
        keys: Sequence[str], window: TimeWindow, df: DataFrame
    ) -> DataFrame:
        group_cols = [*keys, window.start_ms]
        df = materialize(
            df.dropna(subset=[value_col]).select(*group_cols, *order, value_col)
        )
        row_count = df.count()
        value_order, row_order = (
            slice_by_sampling(df, cols, group_cols, row_count=row_count)
            for cols in ([value_col, *order], order)
        )
        stats_df = _find_middle_values(
            df, group_cols, value_col, value_order
        ).unionByName(
            _find_increasing_runs(df, group_cols, value_col, row_order),
            allowMissingColumns=True,
        )
        return stats_df.groupBy(*group_cols).agg(
            F.sum("run_length").alias("row_count"),
            F.avg("middle_value").alias("median_val"),
            F.max("run_length").alias("longest_rise"),
        )

    return compute_statistics


def _find_middle_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, value_order: SlicedOrder
) -> DataFrame:
    """Return the one or two middle values of each group.

    A seed row that sorts first starts a running sum at minus the group size, and each value adds 2. The middle
    values are those where the sum is between 0 and 2.
    """
    seeds_df = df.groupBy(*group_cols).agg((-F.count("*")).alias("_balance"))
    seeded_df = df.withColumn("_balance", F.lit(2)).unionByName(
        seeds_df, allowMissingColumns=True
    )
    middle_df = with_running_totals(
        seeded_df, value_order, {"_balance": sum_of("_balance")}, group_cols
    ).where("_balance BETWEEN 0 AND 2")
    return middle_df.select(*group_cols, F.col(value_col).alias("middle_value"))


def _find_increasing_runs(
    df: DataFrame, group_cols: Sequence[str], value_col: str, row_order: SlicedOrder
) -> DataFrame:
    numbered_df = with_running_totals(
        df,
        row_order,
        {"_row_no": count_rows()},
        group_cols,
        upcoming={"_next": F.col(value_col)},
    )
    run_ends_df = numbered_df.where(
        F.col("_next").isNull() | (F.col("_next") <= F.col(value_col))
    )
    runs_df = with_running_totals(
        run_ends_df,
        row_order,
        {"_previous_end": max_of("_row_no")},
        group_cols,
        inclusive=False,
    )
    return runs_df.select(
        *group_cols,
        (F.col("_row_no") - F.coalesce("_previous_end", F.lit(0))).alias("run_length")
    )
