"""Helpers for starting, awaiting and restarting streaming queries.

Every job takes a trigger ``interval``. A duration such as ``"5 seconds"`` keeps the job running and checkpoints at
that interval. None processes all available data and then stops.
"""

import logging
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logweir.errors import is_permanent_error
from logweir.sources.replay import Replay
from logweir.storage import scratch_scope

log = logging.getLogger(__name__)

Queries = StreamingQuery | Sequence[StreamingQuery]

MAX_PAUSE_SECONDS = 300
STOP_GRACE_SECONDS = 30

_START_LOCK = threading.RLock()


def start_file_sink(
    stream_df: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Append a stream to a file sink with exactly-once semantics. For ``"text"``, pass a single string column."""
    return _start_query(
        stream_df.writeStream.format(file_format).option("path", path),
        checkpoint,
        interval,
    )


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``batch_handler(batch_df, batch_id)`` for each micro-batch. A failed batch is replayed on restart."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Let AQE coalesce small cached results so they write fewer files. Only affects this query's session.
        batch_df.sparkSession.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        with scratch_scope():
            batch_handler(batch_df, batch_id)

    return _start_query(
        stream_df.writeStream.foreachBatch(process_batch), checkpoint, interval
    )


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Use ``count`` state store partitions for queries started for the first time in this block.

    The default is the shuffle partition count, which is sized for batch jobs, and each state store writes files in
    every micro-batch.
    """
    conf_key = "spark.sql.shuffle.partitions"
    with _START_LOCK:
        previous_value = spark.conf.get(conf_key)
        spark.conf.set(conf_key, count)
        try:
            yield
        finally:
            spark.conf.set(conf_key, previous_value)


def get_query_id(batch_df: DataFrame) -> str:
    """Return the batch's streaming query ID. It is stable for the life of the checkpoint, even if that is moved."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if query_id is None:
        raise RuntimeError(
            "stream_id() must be called on the thread that handles the batch"
        )
    return query_id


def _start_query(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def wait_for(queries: Queries) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    queries = _as_list(queries)
    with _stop_on_exit(queries):
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


@contextmanager
def _stop_on_exit(queries: list[StreamingQuery]) -> Iterator[None]:
    try:
        yield
    finally:
        for query in queries:
            stop_gracefully(query)


def stop_gracefully(query: StreamingQuery) -> None:
    """Stop a query, giving any in-flight batch a grace period to finish so that it need not be reprocessed."""
    deadline = time.monotonic() + STOP_GRACE_SECONDS
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        time.sleep(0.05)
    if query.isActive:
        query.stop()


def run_with_restarts(
    start: Callable[[], Queries],
    attempts: int = 300,
    pause_seconds: float = 5,
    watch: Callable[[list[StreamingQuery]], None] = wait_for,
) -> int:
    """Run a job, restarting it from its checkpoint after each failure. Return the number of restarts.

    Permanent errors are raised immediately; others are retried with exponential backoff. The last error is raised
    after ``attempts`` consecutive runs without a completed batch, which takes about a day by default.
    The job ends when ``watch`` returns.
    """
    restarts = runs_without_progress = 0
    while True:
        queries = _as_list(start())
        try:
            with _stop_on_exit(queries):
                watch(queries)
            return restarts
        except StreamingQueryException as error:
            failed_queries = [
                query for query in queries if query.exception() is not None
            ]
            for query_error in (query.exception() for query in failed_queries):
                if is_permanent_error(query_error):
                    raise query_error from None
            made_progress = all(
                any(progress.numInputRows for progress in query.recentProgress)
                for query in failed_queries
            )
            runs_without_progress = 0 if made_progress else runs_without_progress + 1
            if runs_without_progress >= attempts:
                raise
            log.warning("restarting after a failure: %s", str(error).partition("\n")[0])
        time.sleep(min(pause_seconds * 2**runs_without_progress, MAX_PAUSE_SECONDS))
        restarts += 1


def process_all_available(queries: Queries) -> None:
    """Block until the running queries have processed all available data. Raise if one fails."""
    # Wait twice: the first call can return early if the query polled its source just before new data arrived.
    for query in 2 * _as_list(queries):
        query.processAllAvailable()


def replay_as_stream(
    df: DataFrame, order_columns: Sequence[str], start: Callable[[DataFrame], Queries]
) -> None:
    """Replay a static DataFrame through a job that stops after each chunk and resumes from its checkpoint."""
    with Replay(df, order_columns) as replay:
        for stream_df in replay:
            wait_for(start(stream_df))


def _as_list(queries: Queries) -> list[StreamingQuery]:
    return list(queries) if isinstance(queries, Sequence) else [queries]
