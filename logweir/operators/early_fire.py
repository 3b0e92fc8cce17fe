"""Tumbling windows with early firing: running totals are emitted every n rows, at event-time ticks and at window end.

The clock is a watermark: the maximum event time across all keys, minus the allowed delay. A row is dropped if the
clock has already reached its window's end. After each row, its group (a key and a window) fires in this order:

* ``count``, if the row was the group's n-th, 2n-th, ...;
* ``interval``, once for each unfired tick that the clock exceeds. Ticks are the multiples of the interval strictly
  between the event time of the group's first row and the window's end;
* ``final``, once the clock reaches the window's end.

Totals accumulate across firings. The clock can also be refreshed periodically; see `EarlyFiringSpec`.

Windows are not processed sequentially. Each group is split into runs of consecutive rows with no tick between them,
and firings are computed independently per run. Besides the group's running totals as of its last row, a run has
these columns:

* ``_new_rows``: the number of rows in the run;
* ``_time``: the event time of the group's first row, after which the ticks begin;
* ``_clock``: the clock when the run's first row arrived;
* ``_next_clock``: the clock at the start of the group's next run, or null if there is none.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.times import (
    MIN_TIME_MS,
    MAX_TIME_MS,
    floor_div_sql,
    window_start,
)
from logweir.operators.arguments import require_non_negative, require_positive
from logweir.operators.lateness import arrived_after, with_window_closings
from logweir.operators.ordering import (
    SlicedOrder,
    position,
    with_running_totals,
    slice_by_sampling,
    slice_by_expression,
    with_event_time_clock,
)
from logweir.operators.ranges import NUMBERS_PER_CHUNK, explode_range
from logweir.operators.totals import (
    Totals,
    aggregate_columns,
    contribution_columns,
    count_rows,
    max_of,
    min_of,
    to_merge_totals,
)
from logweir.operators.user_functions import Aggregator, running_aggregate


@dataclass(frozen=True, eq=False)
class EarlyFiringSpec:
    """Aggregation and trigger settings. If neither ``every_rows`` nor ``every_ms`` is set, only ``final`` fires.

    ``aggregate`` pairs a column with a user-defined aggregator, whose results are included in every firing.

    With ``refresh_ms``, the clock advances only when ingestion time enters a new period of that length, so a row's
    clock is based on the maximum event time of the rows ingested in earlier periods. Ingestion time is the running
    maximum of ``received_ms``, or of event time if ``received_ms`` is not set.
    """

    time_ms: str
    size_ms: int
    every_rows: int | None = None
    every_ms: int | None = None
    totals: Totals = field(default_factory=dict)
    keys: Sequence[str] = ()
    delay_ms: int = 0
    aggregate: tuple[str, Aggregator] | None = None
    refresh_ms: int | None = None
    received_ms: str | None = None

    def __post_init__(self):
        require_positive(size_ms=self.size_ms, every_rows=self.every_rows)
        require_positive(every_ms=self.every_ms, refresh_ms=self.refresh_ms)
        require_non_negative(delay_ms=self.delay_ms)

    @property
    def group(self) -> list[str]:
        return [*self.keys, "window_start_ms"]

    @property
    def reported(self) -> Totals:
        return {"row_count": count_rows(), **self.totals}

    @property
    def results(self) -> list[str]:
        """The result columns of a firing, excluding the row count."""
        return [*self.totals, *(self.aggregate[1].columns if self.aggregate else ())]

    @property
    def reach(self) -> Column:
        """A row's candidate watermark: its event time minus the allowed delay."""
        return F.try_subtract(F.col(self.time_ms).cast("bigint"), F.lit(self.delay_ms))

    @property
    def receipt(self) -> Column:
        return F.col(self.received_ms or self.time_ms).cast("bigint")

    @property
    def needs_single_rows(self) -> bool:
        """Whether each row needs its own run. A count firing inside a longer run can only derive its row count."""
        return self.aggregate is not None or (
            self.every_rows is not None and bool(self.totals)
        )


@dataclass(frozen=True)
class EventTimeClock:
    """The event-time clock before and after a batch. It advances within the batch only if ``per_row`` is set.

    A periodic clock also needs the maximum candidate watermark (``reach``) and ingestion time (``receipt``) of the
    rows before the batch.
    """

    before: int = MIN_TIME_MS
    after: int = MAX_TIME_MS
    per_row: bool = True
    reach: int = MIN_TIME_MS
    receipt: int = MIN_TIME_MS


def compute_early_firings(
    df: DataFrame, order: Sequence[str], firing: EarlyFiringSpec
) -> DataFrame:
    """Compute all firings by replaying stored rows. The end of input closes every window.

    Returns one row per firing: the keys, ``window_start_ms``, ``window_end_ms``, ``fire_index`` (1-based per group),
    ``reason``, ``tick_ms`` (for ``interval`` only), ``row_count`` and the running totals.
    """
    return emit_firings(
        track_group_state(
            with_firing_clock(df, order, firing, EventTimeClock()),
            firing,
            EventTimeClock(),
        ),
        firing,
    )


def compute_final_firings(
    df: DataFrame, time_ms: Column, order: Sequence[str], size_ms: int
) -> DataFrame:
    """Return the accepted and dropped row counts and the closing position (``closed_by``) of each window that fires."""
    is_dropped = arrived_after(order, "closed_by")
    return (
        with_window_closings(df, time_ms, order, size_ms, {"closed_by": 0})
        .groupBy(window_start(time_ms, size_ms).alias("window_start_ms"), "closed_by")
        .agg(
            F.count_if(~is_dropped).alias("row_count"),
            F.count_if(is_dropped).alias("dropped_rows"),
        )
        .where(F.col("row_count") > 0)
        .select("window_start_ms", "row_count", "dropped_rows", "closed_by")
    )


def with_firing_clock(
    df: DataFrame,
    order: Sequence[str],
    firing: EarlyFiringSpec,
    clock: EventTimeClock,
    row_count: int | None = None,
) -> DataFrame:
    """Return each row's position, ``_time``, contributions and ``_clock`` on arrival, dropping null event times."""
    df = df.dropna(subset=[firing.time_ms])
    columns = [
        position(order).alias("_position"),
        F.col(firing.time_ms).cast("bigint").alias("_time"),
    ]
    if clock.per_row or firing.needs_single_rows:
        df = slice_by_sampling(df, order, row_count=row_count).with_slice(
            df, "_order_slice"
        )
        columns.append(F.col("_order_slice"))
    if firing.aggregate:
        columns += [
            F.col(firing.aggregate[0]).alias("_value"),
            F.lit(None).cast("binary").alias("_state"),
        ]
    if firing.refresh_ms:
        columns.append(firing.receipt.alias("_receipt"))
    events = df.select(*firing.keys, *columns, *contribution_columns(firing.reported))
    if not clock.per_row:
        # Ticks do not fire for new groups until the next batch.
        return events.withColumn("_clock", F.lit(MIN_TIME_MS))
    row_watermark = F.try_subtract("_time", F.lit(firing.delay_ms))
    if firing.refresh_ms:
        events = _with_periodic_clock(events, row_watermark, firing.refresh_ms, clock)
    else:
        events = with_event_time_clock(
            events, row_watermark, _position_order(), "_clock"
        )
    return events.withColumn("_clock", F.expr(f"greatest(_clock, {clock.before}L)"))


def _with_periodic_clock(
    events: DataFrame, row_watermark: Column, refresh_ms: int, clock: EventTimeClock
) -> DataFrame:
    """Set ``_clock`` on each period's first row to the maximum preceding ``row_watermark``, then forward-fill it."""
    prior_maxima = {"_reached": max_of(row_watermark), "_received": max_of("_receipt")}
    last_period = floor_div_sql(f"greatest(_received, {clock.receipt}L)", refresh_ms)
    refresh_sql = f"if({floor_div_sql('_receipt', refresh_ms)} > {last_period}, greatest(_reached, {clock.reach}L), NULL)"
    events = with_running_totals(
        events, _position_order(), prior_maxima, inclusive=False
    )
    return with_running_totals(
        events, _position_order(), {"_clock": max_of(F.expr(refresh_sql))}
    ).drop("_receipt", *prior_maxima)


def track_group_state(
    events: DataFrame,
    firing: EarlyFiringSpec,
    clock: EventTimeClock,
    prev_state: DataFrame | None = None,
) -> DataFrame:
    """Build runs with firing counts from `with_firing_clock` output, for `emit_firings` and `get_open_groups`.

    Streaming callers pass the previous batch's `get_open_groups` output as ``prev_state``.
    """
    clock_window_no = floor_div_sql(
        f"greatest(_clock, {clock.before}L)", firing.size_ms
    )
    counted = events.where(
        f"{clock_window_no} <= {floor_div_sql('_time', firing.size_ms)}"
    )
    counted = counted.withColumn(
        "window_start_ms", window_start(F.col("_time"), firing.size_ms)
    )
    prev_runs = None if prev_state is None else _state_to_runs(prev_state, clock.before)
    build_runs = (
        _build_single_row_runs
        if firing.needs_single_rows
        else _build_runs_between_ticks
    )
    runs = _with_firing_counts(
        build_runs(counted, prev_runs, firing), firing, clock.after
    )
    if firing.aggregate is None:
        return runs
    _, aggregator = firing.aggregate
    needs_result = F.expr(
        "_counts + _ticks > _counts_before + _ticks_before OR _closes OR _stays_open"
    )
    runs = runs.drop(*aggregator.columns).withColumn("_wanted", needs_result)
    return running_aggregate(runs, firing.group, "row_count", aggregator)


def _position_order() -> SlicedOrder:
    return slice_by_expression(F.col("_order_slice"), ["_position"])


def _state_to_runs(open_groups: DataFrame, clock: int) -> DataFrame:
    """Convert `get_open_groups` output to runs with no new rows. They have no position, so they sort first."""
    return open_groups.selectExpr("*", f"{clock}L AS _clock", "0 AS _new_rows")


def _union_carried_runs(earlier: DataFrame | None, runs: DataFrame) -> DataFrame:
    return (
        runs if earlier is None else runs.unionByName(earlier, allowMissingColumns=True)
    )


def _build_single_row_runs(
    counted: DataFrame, earlier: DataFrame | None, firing: EarlyFiringSpec
) -> DataFrame:
    """Build one run per row."""
    time_key = F.struct("_position", "_time") if firing.every_ms else F.col("_time")
    running_totals = {
        **to_merge_totals(firing.reported),
        "_time": min_of(time_key),
        "_clock": max_of("_clock"),
    }
    df = _union_carried_runs(earlier, counted.withColumn("_new_rows", F.lit(1)))
    runs = with_running_totals(
        df,
        _position_order(),
        running_totals,
        firing.group,
        upcoming={"_next_clock": F.col("_clock")},
    )
    return runs.withColumn("_time", F.col("_time._time")) if firing.every_ms else runs


def _build_runs_between_ticks(
    counted: DataFrame, earlier: DataFrame | None, firing: EarlyFiringSpec
) -> DataFrame:
    """Aggregate the rows between consecutive ticks, so a group of any size has at most about one run per tick."""
    totals = to_merge_totals(firing.reported)
    last_tick = (
        F.expr(floor_div_sql("_clock - 1", firing.every_ms))
        if firing.every_ms
        else F.lit(0)
    )
    runs = counted.groupBy(*firing.group, last_tick.alias("_last_tick")).agg(
        *aggregate_columns(totals),
        F.expr("count(*) AS _new_rows"),
        F.expr("min(_clock) AS _clock"),
        F.expr("min_by(_time, _position) AS _time"),
        *(F.min_by(name, "_position").alias(f"_head_{name}") for name in totals),
    )
    by_tick = Window.partitionBy(*firing.group).orderBy("_last_tick")
    cumulative = by_tick.rowsBetween(Window.unboundedPreceding, 0)
    runs = _union_carried_runs(earlier, runs).withColumns(
        {
            **{
                name: total.merge(total.value).over(cumulative)
                for name, total in totals.items()
            },
            "_time": F.first("_time").over(cumulative),
            "_clock": F.max("_clock").over(cumulative),
            "_next_clock": F.lead("_clock").over(by_tick),
        }
    )
    may_start_after_tick = firing.every_ms and (firing.keys or firing.delay_ms)
    return _split_first_row(runs, firing) if may_start_after_tick else runs


def _split_first_row(runs: DataFrame, firing: EarlyFiringSpec) -> DataFrame:
    """Split a group's first row into its own run if ticks are already due, since they fire right after that row."""

    def build_run_sql(new_rows: str, next_clock: str, prefix: str = "") -> str:
        values = ", ".join(f"`{prefix}{name}` AS `{name}`" for name in firing.reported)
        return f"struct({new_rows} AS _new_rows, {next_clock} AS _next_clock, {values})"

    head_and_rest = f"array({build_run_sql('1L', '_clock', '_head_')}, {build_run_sql('_new_rows - 1', '_next_clock')})"
    needs_split = f"row_count > 1 AND row_count = _new_rows AND {_elapsed_ticks_sql('_clock', firing)} > 0"
    split_runs = F.expr(
        f"inline(if({needs_split}, {head_and_rest}, array({build_run_sql('_new_rows', '_next_clock')})))"
    )
    return runs.select(*firing.group, "_time", "_clock", split_runs)


def _window_end_sql(firing: EarlyFiringSpec) -> str:
    return f"try_add(window_start_ms, {firing.size_ms})"


def _elapsed_ticks_sql(clock: str, firing: EarlyFiringSpec) -> str:
    """Return SQL that counts a group's ticks strictly between its first row's ``_time`` and ``clock``."""
    if firing.every_ms is None:
        return "0L"
    upper_bound = f"greatest(_time, least({clock}, {_window_end_sql(firing)}) - 1)"
    return f"({floor_div_sql(upper_bound, firing.every_ms)} - {floor_div_sql('_time', firing.every_ms)})"


def _with_firing_counts(
    runs: DataFrame, firing: EarlyFiringSpec, clock_after: int
) -> DataFrame:
    """Add the group's number of count and interval firings before and after each run, and whether it closes."""

    def count_firings_sql(row_count: str) -> str:
        return f"({row_count}) DIV {firing.every_rows}" if firing.every_rows else "0L"

    is_last = "_next_clock IS NULL"
    has_ended = (
        "true"
        if clock_after == MAX_TIME_MS
        else f"({_window_end_sql(firing)} <= {clock_after}L) IS TRUE"
    )
    next_clock = f"if({is_last}, {clock_after}L, greatest(_clock, _next_clock))"
    firing_exprs = (
        f"{count_firings_sql('row_count - _new_rows')} AS _counts_before",
        f"{count_firings_sql('row_count')} AS _counts",
        f"if(row_count = _new_rows, 0, {_elapsed_ticks_sql('_clock', firing)}) AS _ticks_before",
        f"{_elapsed_ticks_sql(next_clock, firing)} AS _ticks",
        f"{is_last} AND {has_ended} AS _closes",
        f"{is_last} AND NOT {has_ended} AS _stays_open",
    )
    passthrough_cols = [
        name for name in (*firing.results, "_value", "_state") if name in runs.columns
    ]
    return runs.select(
        *firing.group,
        "_time",
        "row_count",
        *passthrough_cols,
        *map(F.expr, firing_exprs),
    )


def emit_firings(runs: DataFrame, firing: EarlyFiringSpec) -> DataFrame:
    """Explode `track_group_state` output into one row per firing, with the schema of `compute_early_firings`."""
    ranges = runs.selectExpr(
        "*",
        "_counts_before + _ticks_before + 1 AS _first_index",
        "_counts + _ticks + int(_closes) AS _last_index",
    )
    many_counts = firing.every_rows is not None and not firing.needs_single_rows
    many_ticks = (
        firing.every_ms is not None
        and firing.size_ms // firing.every_ms > NUMBERS_PER_CHUNK
    )
    is_count = "fire_index <= _counts + _ticks_before"
    is_tick = "fire_index <= _counts + _ticks"
    tick = "bigint(NULL)"
    if firing.every_ms is not None:
        tick = f"({floor_div_sql('_time', firing.every_ms)} + fire_index - _counts) * {firing.every_ms}"
    columns = (
        f"{_window_end_sql(firing)} AS window_end_ms",
        "fire_index",
        f"CASE WHEN {is_count} THEN 'count' WHEN {is_tick} THEN 'interval' ELSE 'final' END AS reason",
        f"if(NOT {is_count} AND {is_tick}, {tick}, NULL) AS tick_ms",
        f"if({is_count}, (fire_index - _ticks_before) * {firing.every_rows or 0}, row_count) AS row_count",
    )
    firings = explode_range(
        ranges, "_first_index", "_last_index", "fire_index", many_counts or many_ticks
    )
    return firings.select(*firing.group, *map(F.expr, columns), *firing.results)


def get_open_groups(runs: DataFrame, firing: EarlyFiringSpec) -> DataFrame:
    """Return the state for the next batch: one row per group that is still open after `track_group_state`."""
    state_cols = ["_state"] if firing.aggregate else []
    return runs.where("_stays_open").select(
        *firing.group, "_time", "row_count", *firing.results, *state_cols
    )


def flush_open_groups(
    open_groups: DataFrame, clock: int, firing: EarlyFiringSpec
) -> DataFrame:
    """Emit the remaining firings for `get_open_groups` output when the input ends with the clock at ``clock``."""
    runs = _state_to_runs(open_groups, clock).withColumn(
        "_next_clock", F.lit(None).cast("bigint")
    )
    return emit_firings(_with_firing_counts(runs, firing, MAX_TIME_MS), firing)
