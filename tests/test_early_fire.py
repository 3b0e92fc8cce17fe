import random
from dataclasses import replace

import pytest

from logweir.operators import user_functions
from logweir.operators.early_fire import EarlyFiringSpec, compute_early_firings
from logweir.operators.totals import sum_of
from logweir.operators.value_statistics import top_n_distinct, mean, combine_aggregators
from logweir.sinks.files import BatchTable
from logweir.sources.tables import TIMED_EVENTS
from logweir.streaming.early_fire import finish_early_fire, start_early_fire
from tests.support import assert_rows_equal, split_into_batches, make_df, collect_tuples


def generate_events(seed: int, count: int = 150) -> list[tuple]:
    """Generate events whose times rise from below zero, with late events, idle gaps and frequent boundary values."""
    rng = random.Random(seed)
    base_time = -60
    records = []
    for seq in range(count):
        base_time += rng.choice([0, 0, 1, 1, 2]) + 45 * (rng.random() < 0.02)
        event_time = base_time - rng.choice([0, 0, 0, 3, 9, 30])
        records.append(
            (
                seq * 1000,
                event_time,
                rng.choice([7, 7, 1, None]),
                rng.choice([None, 2**31 - 1, -4]),
            )
        )
    return records


def compute_expected_firings(
    batches, spec: EarlyFiringSpec, clock_per_row: bool = True
) -> list[tuple]:
    """Compute the expected firings with a row-by-row reference implementation of the firing rules."""
    window_states = {}
    firings = []
    watermark = float("-inf")

    def emit_firing(window_key, reason, timer_ms=None):
        state = window_states[window_key]
        state["fired"] += 1
        non_null = [val for val in state["values"] if val is not None]
        totals = [sum(non_null) if non_null else None] * len(spec.totals)
        if spec.aggregate:
            totals += [
                sum(non_null) / len(non_null) if non_null else None,
                sorted(set(non_null), reverse=True)[:2],
            ]
        window_end = window_key[-1] + spec.size_ms
        firings.append(
            (
                *window_key,
                window_end,
                state["fired"],
                reason,
                timer_ms,
                len(state["values"]),
                *totals,
            )
        )

    def advance_watermark(new_watermark):
        for window_key in list(window_states):
            timers = window_states[window_key]["ticks"]
            while timers and new_watermark > timers[0]:
                emit_firing(window_key, "interval", timers.pop(0))
            if new_watermark >= window_key[-1] + spec.size_ms:
                emit_firing(window_key, "final")
                del window_states[window_key]
        return new_watermark

    max_event_time = None
    for batch in batches:
        for _, event_time, source_id, val in batch:
            if (
                spec.refresh_ms
                and max_event_time is not None
                and event_time // spec.refresh_ms > max_event_time // spec.refresh_ms
            ):
                watermark = advance_watermark(max_event_time - spec.delay_ms)
            max_event_time = (
                event_time
                if max_event_time is None
                else max(max_event_time, event_time)
            )
            window_start = event_time - event_time % spec.size_ms
            if watermark < window_start + spec.size_ms:
                window_key = (source_id, window_start) if spec.keys else (window_start,)
                remaining_times = range(event_time + 1, window_start + spec.size_ms)
                timers = [
                    timer_ms
                    for timer_ms in remaining_times
                    if spec.every_ms and timer_ms % spec.every_ms == 0
                ]
                values = window_states.setdefault(
                    window_key, {"values": [], "fired": 0, "ticks": timers}
                )["values"]
                values.append(val)
                if spec.every_rows and len(values) % spec.every_rows == 0:
                    emit_firing(window_key, "count")
            if clock_per_row:
                watermark = advance_watermark(
                    watermark if spec.refresh_ms else max_event_time - spec.delay_ms
                )
        if not clock_per_row:
            watermark = advance_watermark(max_event_time - spec.delay_ms)
    advance_watermark(float("inf"))
    return firings


def make_firing_rule(
    every_rows, every_ms, with_sum, keyed, delay_ms=0
) -> EarlyFiringSpec:
    totals = {"total": sum_of("val")} if with_sum else {}
    return EarlyFiringSpec(
        "event_time_ms",
        20,
        every_rows,
        every_ms,
        totals,
        ["source_id"] if keyed else [],
        delay_ms,
    )


def test_one_event_per_second_emits_count_interval_and_final_firings(spark):
    events_df = make_df(spark, [(n, n * 1000, 1, 0) for n in range(101)], TIMED_EVENTS)
    firings = sorted(
        collect_tuples(
            compute_early_firings(
                events_df, ["seq"], EarlyFiringSpec("event_time_ms", 10_000, 3, 7000)
            )
        )
    )

    def format_window_firings(start_ms):
        return " ".join(
            f"{count}{reason[0]}"
            for start, _, _, reason, _, count in firings
            if start == start_ms
        )

    assert len(firings) == 55
    assert (
        format_window_firings(0) == format_window_firings(70_000) == "3c 6c 9c 9i 10f"
    )
    assert format_window_firings(10_000) == "3c 6c 6i 9c 10f"
    assert format_window_firings(20_000) == "3c 3i 6c 9c 10i 10f"
    assert format_window_firings(100_000) == "1i 1f"


@pytest.mark.parametrize(
    ("every_rows", "every_ms", "with_sum", "keyed", "delay"),
    [
        (3, 7, True, True, 0),
        (1, 3, False, True, 0),
        (None, 3, True, True, 0),
        (2, None, True, False, 0),
        (None, None, True, False, 0),
        (4, 50, False, False, 0),
        (2, 3, False, False, 25),
        (2, 3, True, True, 4),
    ],
)
def test_batch_firings_match_row_by_row_reference(
    spark, every_rows, every_ms, with_sum, keyed, delay
):
    spec = make_firing_rule(every_rows, every_ms, with_sum, keyed, delay)
    records = generate_events(seed=every_ms or 0)
    events_df = make_df(spark, records, TIMED_EVENTS).repartition(3)
    assert_rows_equal(
        compute_early_firings(events_df, ["seq"], spec),
        compute_expected_firings([records], spec),
    )


@pytest.mark.parametrize("with_sum", [False, True])
@pytest.mark.parametrize("clock_per_row", [True, False])
def test_stream_firings_match_reference_after_mid_window_restarts(
    spark, feed, with_sum, clock_per_row
):
    spec = make_firing_rule(3, 3, with_sum, keyed=True)
    output = BatchTable(feed.output)
    batches = split_into_batches(generate_events(seed=5, count=80), 31, 31, 36)
    feed.run(
        TIMED_EVENTS,
        batches,
        lambda stream_df: start_early_fire(
            stream_df,
            ["seq"],
            spec,
            output,
            feed.checkpoint,
            clock_per_row=clock_per_row,
        ),
    )
    finish_early_fire(spark, spec, output, feed.checkpoint)
    assert_rows_equal(
        output.read(spark), compute_expected_firings(batches, spec, clock_per_row)
    )


def run_streaming_job(spark, feed, batches, spec: EarlyFiringSpec):
    output = BatchTable(feed.output)
    feed.run(
        TIMED_EVENTS,
        batches,
        lambda stream_df: start_early_fire(
            stream_df, ["seq"], spec, output, feed.checkpoint
        ),
    )
    finish_early_fire(spark, spec, output, feed.checkpoint)
    return output.read(spark)


@pytest.mark.parametrize(
    ("places", "keyed", "delay"),
    [((13, 14), False, 0), ((50,), False, 0), ((29,), True, 4)],
)
def test_periodic_watermark_fires_early_regardless_of_batch_boundaries(
    spark, feed, places, keyed, delay
):
    spec = replace(make_firing_rule(3, 7, keyed, keyed, delay), refresh_ms=4)
    records = generate_events(seed=3, count=90)
    expected = compute_expected_firings([records], spec)
    assert_rows_equal(
        run_streaming_job(spark, feed, split_into_batches(records, *places), spec),
        expected,
    )
    assert_rows_equal(
        compute_early_firings(make_df(spark, records, TIMED_EVENTS), ["seq"], spec),
        expected,
    )
    assert expected != compute_expected_firings(
        [records], replace(spec, refresh_ms=None)
    )
    if not keyed:
        final_counts = {
            start: count
            for start, _, _, reason, _, count in expected
            if reason == "final"
        }
        assert any(
            count < final_counts[start]
            for start, _, _, reason, _, count in expected
            if reason == "interval"
        )


@pytest.mark.usefixtures("tiny_arrow_batches")
@pytest.mark.parametrize(("every_rows", "rows_per_chunk"), [(3, 1000), (None, 4)])
def test_custom_aggregator_fires_early_across_restarts_and_chunks(
    spark, feed, monkeypatch, every_rows, rows_per_chunk
):
    monkeypatch.setattr(user_functions, "ROWS_PER_CHUNK", rows_per_chunk)
    aggregator = combine_aggregators(
        mean("mean double"), top_n_distinct(2, "top array<int>")
    )
    spec = replace(
        make_firing_rule(every_rows, 7, True, keyed=True), aggregate=("val", aggregator)
    )
    records = [
        (*record[:3], record[3] and record[0] % 37)
        for record in generate_events(seed=5, count=80)
    ]
    assert_rows_equal(
        run_streaming_job(spark, feed, split_into_batches(records, 31, 36), spec),
        compute_expected_firings([records], spec),
    )


@pytest.mark.parametrize("delay", [0, 25])
def test_resuming_after_finish_retracts_end_of_input_firings(spark, feed, delay):
    spec = make_firing_rule(3, 7, False, False, delay)
    output = BatchTable(feed.output)
    records = generate_events(seed=2, count=40)
    for batch in split_into_batches(records, 17):
        feed.run(
            TIMED_EVENTS,
            [batch],
            lambda stream_df: start_early_fire(
                stream_df, ["seq"], spec, output, feed.checkpoint
            ),
        )
        finish_early_fire(spark, spec, output, feed.checkpoint)
    assert_rows_equal(output.read(spark), compute_expected_firings([records], spec))


@pytest.mark.parametrize("settings", [(0, 3, 7), (10, 0, 7), (10, 3, -7)])
def test_window_size_and_trigger_intervals_must_be_positive(settings):
    with pytest.raises(ValueError, match="must be positive"):
        EarlyFiringSpec("time", *settings)
