"""Aggregates that use the same function to compute and to merge partial results.

This lets an operator compute them per slice of a large group, as running totals, or across the micro-batches of a
stream. Operators take them as a mapping from output column name to `Total`.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class Total:
    """A mergeable aggregate: ``value`` is each row's contribution and ``merge`` is the function that combines them."""

    value: Column
    merge: Callable[[Column], Column]


Totals = Mapping[str, Total]


def as_column(value: str | Column) -> Column:
    """Convert a column name or expression to a Column."""
    return F.col(value) if isinstance(value, str) else value


def count_rows() -> Total:
    return Total(F.lit(1).cast("bigint"), F.sum)


def count_where(condition: Column) -> Total:
    return Total(F.when(condition, 1).otherwise(0).cast("bigint"), F.sum)


def sum_of(value: str | Column) -> Total:
    return Total(as_column(value), F.sum)


def max_of(value: str | Column) -> Total:
    return Total(as_column(value), F.max)


def min_of(value: str | Column) -> Total:
    return Total(as_column(value), F.min)


def contribution_columns(totals: Totals) -> list[Column]:
    """Return each total's per-row input expression, aliased to the total's name."""
    return [total.value.alias(name) for name, total in totals.items()]


def aggregate_columns(totals: Totals) -> list[Column]:
    """Return the totals as aggregate expressions for ``agg``."""
    return [total.merge(total.value).alias(name) for name, total in totals.items()]


def to_merge_totals(totals: Totals) -> dict[str, Total]:
    """Return equivalent totals that merge contributions or partial results from columns named after each total."""
    return {name: Total(F.col(name), total.merge) for name, total in totals.items()}
