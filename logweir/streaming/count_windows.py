"""Streaming count windows. The state holds one row per key, with the aggregates of its latest window."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.operators.arguments import require_positive
from logweir.operators.count_windows import (
    COMPLETED_AT,
    aggregate_count_windows,
    get_completed_windows,
    get_latest_windows,
    with_completed_at,
)
from logweir.operators.ordering import slice_by_sampling
from logweir.operators.totals import Totals, aggregate_columns, to_merge_totals
from logweir.sinks.files import BatchTable
from logweir.storage import cache_in_scope
from logweir.streaming.carry import Carry, describe_expressions, start_stateful_batches


def start_count_windows(
    stream_df: DataFrame,
    size: int,
    order: Sequence[str],
    totals: Totals,
    output: BatchTable,
    checkpoint: str,
    keys: Mapping[str, Column] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the `count_window` results of a stream to ``output``. ``keys`` maps column names to key expressions."""
    require_positive(size=size)
    keys = dict(keys or {})

    def process_batch(batch_df: DataFrame, state: Carry, batch_id: int) -> Carry:
        next_state = state.after(batch_df, order)
        slices = slice_by_sampling(
            batch_df, order, list(keys), row_count=next_state.batch_rows
        )
        windows_df = cache_in_scope(
            aggregate_count_windows(
                batch_df, size, slices, totals, list(keys), state.rows
            )
        )
        output.append(get_completed_windows(windows_df, size), batch_id)
        return next_state.holding(get_latest_windows(windows_df, list(keys)))

    return start_stateful_batches(
        stream_df.withColumns(keys),
        process_batch,
        _describe_settings(size, order, totals, keys),
        checkpoint,
        interval,
    )


def start_two_stage_count_windows(
    stream_df: DataFrame,
    key_size: int,
    overall_size: int,
    order: Sequence[str],
    totals: Totals,
    output: BatchTable,
    checkpoint: str,
    keys: Mapping[str, Column],
    interval: str | None = None,
) -> StreamingQuery:
    """Append the `two_stage_count_window` results of a stream to ``output``. Both stages advance in every batch."""
    require_positive(key_size=key_size, overall_size=overall_size)
    key_totals = with_completed_at(totals, order)
    overall_totals = to_merge_totals(totals)

    def process_batch(batch_df: DataFrame, state: Carry, batch_id: int) -> Carry:
        def get_stage_state(stage: str) -> DataFrame | None:
            return (
                None
                if state.rows is None
                else state.rows.where(F.col(stage).isNotNull()).select(f"{stage}.*")
            )

        next_state = state.after(batch_df, order)
        slices = slice_by_sampling(
            batch_df, order, list(keys), row_count=next_state.batch_rows
        )
        keyed_df = cache_in_scope(
            aggregate_count_windows(
                batch_df,
                key_size,
                slices,
                key_totals,
                list(keys),
                get_stage_state("keyed"),
            )
        )
        completed_df = get_completed_windows(keyed_df, key_size)
        overall_df = cache_in_scope(
            aggregate_count_windows(
                completed_df,
                overall_size,
                [COMPLETED_AT],
                overall_totals,
                (),
                get_stage_state("overall"),
            )
        )
        output.append(get_completed_windows(overall_df, overall_size), batch_id)
        keyed_state_df = get_latest_windows(keyed_df, list(keys)).select(
            F.struct("*").alias("keyed")
        )
        overall_state_df = get_latest_windows(overall_df).select(
            F.struct("*").alias("overall")
        )
        return next_state.holding(
            keyed_state_df.unionByName(overall_state_df, allowMissingColumns=True)
        )

    settings = (
        f"{_describe_settings(key_size, order, totals, keys)}, then of {overall_size}"
    )
    return start_stateful_batches(
        stream_df.withColumns(dict(keys)), process_batch, settings, checkpoint, interval
    )


def _describe_settings(
    size: int, order: Sequence[str], totals: Totals, keys: Mapping[str, Column]
) -> str:
    keys_text = describe_expressions(key.alias(name) for name, key in keys.items())
    return f"{describe_expressions(aggregate_columns(totals))} by [{keys_text}] along {list(order)} in windows of {size}"
