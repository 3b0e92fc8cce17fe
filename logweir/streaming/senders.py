"""Per-host streaming jobs: deduplicate retried messages and detect periods of inactivity."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.times import HOUR, MINUTE, add_millis, floor_time, to_utc_date
from logweir.operators.arguments import require_positive
from logweir.operators.ordering import position
from logweir.sinks.files import BatchTable
from logweir.sinks.keyed_table import KeyedTable
from logweir.sources.tables import ACCESS_LOG
from logweir.storage import cache_in_scope
from logweir.streaming.carry import Carry, start_stateful_batches
from logweir.streaming.runner import get_query_id


def start_retry_deduplication(
    messages: DataFrame,
    output: BatchTable,
    checkpoint: str,
    within_ms: int = MINUTE,
    interval: str | None = None,
) -> StreamingQuery:
    """Append messages, dropping any whose host and line were last seen at most ``within_ms`` earlier.

    Each retry extends the deduplication window, which ``dropDuplicatesWithinWatermark`` cannot express. Duplicates in
    the same ``within_ms`` time bucket are merged before the shuffle, since only the first can be new. Null lines are
    dropped.
    """
    require_positive(within_ms=within_ms)
    dedup_keys = ["host", "line"]

    def append_new_messages(state: Carry, batch_id: int, batch_df: DataFrame) -> None:
        buckets_df = batch_df.groupBy(
            *dedup_keys, floor_time(F.col("broker_ts"), within_ms).alias("span")
        ).agg(
            F.min(position(ACCESS_LOG.order)).alias("first"),
            F.max("broker_ts").alias("last_seen"),
        )
        # Each key has at most one row per bucket. Its state row has a null span, so it sorts first.
        previous_seen_at = F.lag("last_seen").over(
            Window.partitionBy(*dedup_keys).orderBy(F.asc_nulls_first("span"))
        )
        is_new = F.coalesce(
            F.col("first.broker_ts") > add_millis(previous_seen_at, within_ms),
            F.col("span").isNotNull(),
        )
        deduplicated_df = (
            state.added_to(buckets_df).withColumn("is_new", is_new).where("is_new")
        )
        output.append(
            ACCESS_LOG.check(deduplicated_df.select("first.*", *dedup_keys)), batch_id
        )

    def process_batch(batch_df: DataFrame, state: Carry, batch_id: int) -> Carry:
        write_batch = partial(append_new_messages, state, batch_id)
        next_state = state.after(
            batch_df, ACCESS_LOG.order, F.unix_micros("broker_ts"), during=write_batch
        )
        unexpired_df = (
            state.added_to(
                batch_df.select(*dedup_keys, F.col("broker_ts").alias("last_seen"))
            )
            .where(
                F.unix_micros(add_millis(F.col("last_seen"), within_ms))
                >= next_state.clock
            )
            .groupBy(*dedup_keys)
            .agg(F.max("last_seen").alias("last_seen"))
        )
        return next_state.holding(unexpired_df)

    return start_stateful_batches(
        messages.dropna(subset=["line"]),
        process_batch,
        f"retries in {within_ms} ms",
        checkpoint,
        interval,
    )


def silence_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of `start_silence_detection`, partitioned by the UTC day each gap began."""
    schema = "host string, last_seen timestamp, resumed_at timestamp"
    return KeyedTable(
        spark,
        path,
        schema,
        ["host", "last_seen"],
        part_by=F.unix_date(to_utc_date(F.col("last_seen"))),
    )


def start_silence_detection(
    messages: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    gap_ms: int = HOUR,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a row when a host is inactive for more than ``gap_ms`` of broker time, and update it when it resumes.

    Such a gap cannot fit inside a ``gap_ms`` time bucket, so only each bucket's first and last timestamps are shuffled.
    """
    require_positive(gap_ms=gap_ms)

    def process_batch(batch_df: DataFrame, state: Carry, batch_id: int) -> Carry:
        next_state = state.after(batch_df, ACCESS_LOG.order, F.unix_micros("broker_ts"))
        buckets_df = (
            batch_df.where(F.col("host").isNotNull())
            .groupBy("host", floor_time(F.col("broker_ts"), gap_ms).alias("span"))
            .agg(
                F.min("broker_ts").alias("first_seen"),
                F.max("broker_ts").alias("last_seen"),
            )
        )
        resumed_at = F.lead("first_seen").over(
            Window.partitionBy("host").orderBy(F.asc_nulls_first("span"))
        )
        gaps_df = cache_in_scope(
            state.added_to(buckets_df).select(
                "host", "last_seen", resumed_at.alias("resumed_at")
            )
        )
        deadline = F.unix_micros(add_millis(F.col("last_seen"), gap_ms))
        is_newly_timed_out = (deadline >= state.clock) & (deadline < next_state.clock)
        updates_df = gaps_df.where(
            F.coalesce(deadline < F.unix_micros("resumed_at"), is_newly_timed_out)
        )
        table.upsert(updates_df, get_query_id(batch_df), batch_id)
        return next_state.holding(
            gaps_df.where(F.col("resumed_at").isNull()).select("host", "last_seen")
        )

    host_activity_df = messages.select("host", *ACCESS_LOG.order)
    return start_stateful_batches(
        host_activity_df, process_batch, f"gaps of {gap_ms} ms", checkpoint, interval
    )
