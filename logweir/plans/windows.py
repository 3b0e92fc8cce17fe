"""Time windows, count windows and early firing over ``timed_events``, ``live_events`` and ``int_elements``."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.times import SECOND
from logweir.operators.count_windows import count_window, two_stage_count_window
from logweir.operators.early_fire import (
    EarlyFiringSpec,
    compute_early_firings,
    compute_final_firings,
)
from logweir.operators.time_windows import aggregate_tumbling_windows
from logweir.operators.totals import Totals, count_rows, max_of, min_of, sum_of
from logweir.operators.user_functions import aggregate_windows, process_windows
from logweir.operators.value_statistics import (
    top_n_distinct,
    mean,
    median_and_longest_increasing_run,
    combine_aggregators,
)
from logweir.sinks.files import BatchTable
from logweir.sources.tables import INT_ELEMENTS, LIVE_EVENTS, TIMED_EVENTS, Table
from logweir.storage import create_job_locations
from logweir.streaming.count_windows import (
    start_count_windows,
    start_two_stage_count_windows,
)
from logweir.streaming.early_fire import finish_early_fire, start_early_fire
from logweir.streaming.runner import replay_as_stream
from logweir.streaming.time_windows import (
    TumblingWindowSpec,
    finish_window_function,
    start_tumbling_aggregation,
    start_window_function,
)

ORDER = ["seq"]
WINDOW_MS = 10 * SECOND
EVERY_ROWS = 3
EVERY_MS = 7 * SECOND
COUNT_WINDOW_SIZE = 10

COUNT_AND_TIME_FIRING = EarlyFiringSpec(
    "event_time_ms", WINDOW_MS, EVERY_ROWS, EVERY_MS
)
_MEDIAN_AND_LONGEST_RUN = median_and_longest_increasing_run(
    "val", ["event_time_ms", "seq"]
)


def tumble_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events per 10-second tumbling window."""
    counts = aggregate_tumbling_windows(
        TIMED_EVENTS.load(spark, sf_dir),
        F.col("event_time_ms"),
        WINDOW_MS,
        {"row_count": count_rows()},
    )
    window_end = F.try_add("window_start_ms", F.lit(WINDOW_MS))
    return counts.select(
        "window_start_ms", window_end.alias("window_end_ms"), "row_count"
    )


def tumble_keyed_max_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, maximum and sum per source and 2-second tumbling window."""
    aggregations = {
        "row_count": count_rows(),
        "max_val": max_of("val"),
        "sum_val": sum_of("val"),
    }
    return aggregate_tumbling_windows(
        TIMED_EVENTS.load(spark, sf_dir),
        F.col("event_time_ms"),
        2 * SECOND,
        aggregations,
        ["source_id"],
    )


def stream_keyed_tumble(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the count and maximum per source and closed 10-second window, with a 10-second watermark delay."""
    output, checkpoint = _create_output_and_checkpoint(spark, "keyed-tumble")
    window_spec = TumblingWindowSpec(
        "event_time_ms", WINDOW_MS, ORDER, ["source_id"], delay_ms=10 * SECOND
    )
    aggregations = {"row_count": count_rows(), "max_val": max_of("val")}
    events = TIMED_EVENTS.load(spark, sf_dir)
    replay_as_stream(
        events,
        ORDER,
        lambda stream: start_tumbling_aggregation(
            stream, window_spec, aggregations, output, checkpoint
        ),
    )
    return output.read(spark)


def window_custom_aggregate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the top three distinct values per 10-second window with a user-defined aggregate."""
    top_three = top_n_distinct(3, "top_vals array<int>")
    events = TIMED_EVENTS.load(spark, sf_dir)
    return aggregate_windows(
        events, F.col("event_time_ms"), WINDOW_MS, F.col("val"), top_three
    )


def window_custom_function(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the median and longest increasing run per source and 10-second window with a custom window function."""
    events = TIMED_EVENTS.load(spark, sf_dir)
    return process_windows(
        events,
        F.col("event_time_ms"),
        WINDOW_MS,
        _MEDIAN_AND_LONGEST_RUN,
        ["source_id"],
    )


def stream_window_function(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the streaming version of `window_custom_function` on each window as it closes. Late rows are dropped."""
    output, checkpoint = _create_output_and_checkpoint(spark, "window-function")
    job_args = (
        TumblingWindowSpec("event_time_ms", WINDOW_MS, ORDER, ["source_id"]),
        _MEDIAN_AND_LONGEST_RUN,
        output,
        checkpoint,
    )
    replay_as_stream(
        TIMED_EVENTS.load(spark, sf_dir),
        ORDER,
        lambda events: start_window_function(events, *job_args),
    )
    finish_window_function(spark, *job_args)
    return output.read(spark)


def count_window_by_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the maximum and sum per source over count windows of ten non-null values."""
    events = TIMED_EVENTS.load(spark, sf_dir).dropna(subset=["val"])
    aggregations = {
        "first_seq": min_of("seq"),
        **_max_totals(),
        "sum_val": sum_of("val"),
    }
    return count_window(events, COUNT_WINDOW_SIZE, ORDER, aggregations, ["source_id"])


def count_window_two_stage_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the results of `count_window_two_stage_job` from the stored integers in one batch."""
    integers = _load_integers(spark, sf_dir).withColumns(_parity_key())
    return two_stage_count_window(
        integers, COUNT_WINDOW_SIZE, COUNT_WINDOW_SIZE, ORDER, _max_totals(), ["parity"]
    )


def count_window_global_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the maximum of each 10-row count window of the integer stream."""
    return _run_maxima_stream(spark, sf_dir, keys={})


def count_window_keyed_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the maximum of each 10-row count window of the integer stream, keyed by parity."""
    return _run_maxima_stream(spark, sf_dir, keys=_parity_key())


def count_window_two_stage_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the maximum of each 10-row count window over the results of `count_window_keyed_job`."""
    output, checkpoint = _create_output_and_checkpoint(spark, "two-stage")
    window_sizes = COUNT_WINDOW_SIZE, COUNT_WINDOW_SIZE
    replay_as_stream(
        INT_ELEMENTS.load(spark, sf_dir),
        ORDER,
        lambda integers: start_two_stage_count_windows(
            integers.dropna(subset=["val"]),
            *window_sizes,
            ORDER,
            _max_totals(),
            output,
            checkpoint,
            _parity_key()
        ),
    )
    return output.read(spark)


def early_fire_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream each 10-second window's running count every 3 rows, every 7 seconds of event time and on close."""
    return _run_firing_stream(spark, sf_dir, TIMED_EVENTS, COUNT_AND_TIME_FIRING).drop(
        "tick_ms"
    )


def early_fire_periodic_clock(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `early_fire_job` with a watermark that advances only when the maximum event time enters a new second."""
    return _run_firing_stream(
        spark, sf_dir, TIMED_EVENTS, replace(COUNT_AND_TIME_FIRING, refresh_ms=SECOND)
    )


def early_fire_receipt_clock(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream early firings of ``live_events``, using arrival times to reproduce a watermark updated once a second."""
    firing = replace(
        COUNT_AND_TIME_FIRING, refresh_ms=SECOND, received_ms="received_ms"
    )
    return _run_firing_stream(spark, sf_dir, LIVE_EVENTS, firing)


def stream_early_fire_aggregate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `early_fire_job` with a user-defined aggregate: the running mean and top three distinct values."""
    aggregator = combine_aggregators(
        mean("mean_val double"), top_n_distinct(3, "top_vals array<int>")
    )
    firings = _run_firing_stream(
        spark,
        sf_dir,
        TIMED_EVENTS,
        replace(COUNT_AND_TIME_FIRING, aggregate=("val", aggregator)),
    )
    return firings.select(
        "window_start_ms", "fire_index", "reason", *aggregator.columns
    )


def early_fire_count_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit each window's running count and sum every 3 rows and on close."""
    firing = EarlyFiringSpec(
        "event_time_ms",
        WINDOW_MS,
        every_rows=EVERY_ROWS,
        totals={"sum_val": sum_of("val")},
    )
    return compute_early_firings(TIMED_EVENTS.load(spark, sf_dir), ORDER, firing).drop(
        "window_end_ms", "tick_ms"
    )


def early_fire_interval_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit each window's running count and maximum every 7 seconds of event time and on close."""
    firing = EarlyFiringSpec(
        "event_time_ms", WINDOW_MS, every_ms=EVERY_MS, totals={"max_val": max_of("val")}
    )
    return compute_early_firings(TIMED_EVENTS.load(spark, sf_dir), ORDER, firing).drop(
        "window_end_ms"
    )


def early_fire_keyed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute early firings per source with count and interval triggers and a global watermark."""
    firing = EarlyFiringSpec(
        "event_time_ms", WINDOW_MS, EVERY_ROWS, EVERY_MS, keys=["source_id"]
    )
    return compute_early_firings(TIMED_EVENTS.load(spark, sf_dir), ORDER, firing).drop(
        "window_end_ms", "tick_ms"
    )


def early_fire_final_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit only each window's final firing, with the row that closed it and the number of late rows dropped."""
    firings = compute_final_firings(
        TIMED_EVENTS.load(spark, sf_dir), F.col("event_time_ms"), ORDER, WINDOW_MS
    )
    return firings.withColumnRenamed("closed_by", "closed_by_seq")


def _load_integers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return INT_ELEMENTS.load(spark, sf_dir).dropna(subset=["val"])


def _max_totals() -> Totals:
    return {"last_seq": max_of("seq"), "max_val": max_of("val")}


def _parity_key() -> dict[str, Column]:
    """Return the parity grouping key. Spark's ``%`` preserves the sign, so negative odd values get the key -1."""
    return {"parity": F.col("val") % 2}


def _create_output_and_checkpoint(
    spark: SparkSession, label: str
) -> tuple[BatchTable, str]:
    output, checkpoint = create_job_locations(spark, label)
    return BatchTable(output), checkpoint


def _run_firing_stream(
    spark: SparkSession, sf_dir: str, table: Table, firing: EarlyFiringSpec
) -> DataFrame:
    output, checkpoint = _create_output_and_checkpoint(spark, "early-fire")
    replay_as_stream(
        table.load(spark, sf_dir),
        table.order,
        lambda events: start_early_fire(
            events, table.order, firing, output, checkpoint
        ),
    )
    finish_early_fire(spark, firing, output, checkpoint)
    return output.read(spark)


def _run_maxima_stream(
    spark: SparkSession, sf_dir: str, keys: dict[str, Column]
) -> DataFrame:
    output, checkpoint = _create_output_and_checkpoint(spark, "count-windows")
    replay_as_stream(
        INT_ELEMENTS.load(spark, sf_dir),
        ORDER,
        lambda integers: start_count_windows(
            integers.dropna(subset=["val"]),
            COUNT_WINDOW_SIZE,
            ORDER,
            _max_totals(),
            output,
            checkpoint,
            keys,
        ),
    )
    return output.read(spark)
