"""Partition ordered, indivisible groups of rows into contiguous shards, minimising the size of the largest shard.

The minimum capacity is found by binary search, checking each candidate by filling shards greedily. The groups are
never collected to the driver. Spark computes their cumulative offsets, and the search runs on a summary of ranges.
A multi-group range may be cut at any offset, so the summary gives a lower bound on the capacity. Ranges near the cuts
are then refined by further aggregations until every cut lies between two single groups, at which point the result is
exact. The summary grows at worst quadratically with the shard count and only logarithmically with the group count.
"""

from bisect import bisect_left, bisect_right
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from logweir.llm.frames import temp_column_name, stored
from logweir.operators.arguments import require_positive
from logweir.operators.ordering import with_running_totals, search_cuts
from logweir.operators.totals import count_rows, sum_of

# Target number of subranges per refinement pass. Affects the number of passes, but not the resulting cuts.
CELLS_PER_PASS = 4096

_START_KEY = attrgetter("start")


class _GroupRange(NamedTuple):
    """Consecutive groups spanning the cumulative size offsets ``[start, end)``."""

    start: int
    end: int
    groups: int
    rows_before: int


def assign_shards(
    rows: DataFrame, shards: int, size: Column, group: Column, order: Column
) -> DataFrame:
    """Add or replace ``shard`` (zero-based) and ``slot``, the row's consecutive position within its shard.

    Rows are ordered by ``group`` and then ``order``, nulls first, and a group is never split. A group that exceeds the
    capacity gets its own shard to avoid skewing the others. With too few groups, the trailing shards are empty.
    A size that is null or below 1 counts as 1. Tied and duplicate rows get adjacent slots. Every column of
    ``rows`` is shuffled once, so pass only the columns you need.
    """
    require_positive(shards=shards)
    row_col = temp_column_name()
    weight = F.greatest(size.cast("bigint"), F.lit(1))
    packed_df = rows.select(
        F.struct("*").alias(row_col),
        group.alias("group"),
        order.alias("order"),
        weight.alias("size"),
    )
    totals_df = with_running_totals(
        stored(packed_df),
        ["group", "order"],
        {"end": sum_of("size"), "rank": count_rows()},
    )
    offsets_df = stored(
        totals_df.selectExpr(
            row_col, "group", "end - size AS start", "end", "rank - 1 AS rows_before"
        )
    )
    groups_df = offsets_df.groupBy("group").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("rows_before").alias("rows_before"),
    )
    boundaries = _find_shard_boundaries(stored(groups_df.drop("group")), shards)

    sharded_df = _with_bucket_index(
        offsets_df, [boundary.start for boundary in boundaries], "shard"
    )
    rows_before = F.lit([0, *(boundary.rows_before for boundary in boundaries)])[
        F.col("shard")
    ]
    result = (
        F.col(row_col)
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("rows_before") - rows_before)
    )
    return sharded_df.select(result.alias(row_col)).select(f"{row_col}.*")


def _with_bucket_index(
    rows: DataFrame, split_points: list[int], output_col: str
) -> DataFrame:
    """Add each row's bucket index: the number of ``split_points`` at or before its ``start``."""
    return search_cuts(
        F.col("start"), ArrayType(LongType()), split_points, rows, output_col
    )


def _find_shard_boundaries(groups_df: DataFrame, shards: int) -> list[_GroupRange]:
    """Return the first group of each shard after shard 0."""
    split_points: set[int] = set()
    while ranges := _summarise_ranges(groups_df, sorted(split_points)):
        cuts = _find_minimax_cuts(ranges, shards)
        if all(
            _find_range_at(ranges, offset).groups == 1
            for cut in (0, *cuts)
            for offset in (max(cut - 1, 0), cut)
        ):
            return [_find_range_at(ranges, cut) for cut in cuts]
        ranges_to_refine = _find_ranges_to_refine(ranges, cuts)
        num_splits = max(CELLS_PER_PASS // len(ranges_to_refine), 4)
        for span in ranges_to_refine:
            split_points.update(
                span.start + (span.end - span.start) * i // num_splits
                for i in range(num_splits + 1)
            )
    return []


def _summarise_ranges(
    groups_df: DataFrame, split_points: list[int]
) -> list[_GroupRange]:
    """Summarise each bucket as up to two ranges: one for its last group, which may be huge, and one for the rest."""
    buckets_df = (
        _with_bucket_index(groups_df, split_points, "stretch")
        .groupBy("stretch")
        .agg(
            F.min("start"),
            F.max("start"),
            F.max("end"),
            F.count("*"),
            F.min("rows_before"),
            F.max("rows_before"),
        )
    )
    ranges = []
    for (
        _,
        first_start,
        last_start,
        end,
        count,
        rows_before_first,
        rows_before_last,
    ) in sorted(buckets_df.collect()):
        if count > 1:
            ranges.append(
                _GroupRange(first_start, last_start, count - 1, rows_before_first)
            )
        ranges.append(_GroupRange(last_start, end, 1, rows_before_last))
    return ranges


def _find_range_at(ranges: list[_GroupRange], offset: int) -> _GroupRange:
    return ranges[bisect_right(ranges, offset, key=_START_KEY) - 1]


def _find_minimax_cuts(ranges: list[_GroupRange], shards: int) -> list[int]:
    """Return the greedy cuts for the minimum capacity that needs at most ``shards`` shards."""
    capacities = range(ranges[-1].end + 1)
    min_capacity = bisect_left(
        capacities,
        True,
        key=lambda capacity: len(_find_greedy_cuts(ranges, capacity, shards)) < shards,
    )
    return _find_greedy_cuts(ranges, min_capacity, shards)


def _find_greedy_cuts(
    ranges: list[_GroupRange], capacity: int, max_cuts: int
) -> list[int]:
    """Greedily fill each shard to ``capacity``, with at least one range each. Stop after ``max_cuts`` cuts."""
    cuts, start, total_size = [], 0, ranges[-1].end
    while len(cuts) < max_cuts and start + capacity < total_size:
        limit_range = _find_range_at(ranges, start + capacity)
        start = max(
            limit_range.start if limit_range.groups == 1 else start + capacity,
            _find_range_at(ranges, start).end,
        )
        if start < total_size:
            cuts.append(start)
    return cuts


def _find_ranges_to_refine(
    ranges: list[_GroupRange], cuts: list[int]
) -> set[_GroupRange]:
    """Return the multi-group ranges at or near a cut, since each earlier cut can shift it back by a group or two."""
    drift = 2 * ranges[-1].end // sum(span.groups for span in ranges)
    candidates = set()
    for index, cut in enumerate((0, *cuts)):
        first = bisect_right(ranges, max(cut - index * drift, 0), key=_START_KEY) - 1
        candidates.update(
            ranges[first : bisect_right(ranges, cut + index * drift, key=_START_KEY)]
        )
    return {span for span in candidates if span.groups > 1}
