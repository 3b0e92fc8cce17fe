"""Recovery drills: run a streaming job over the stored log, inject a worst-case failure, and return the sink contents."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.times import HOUR, floor_time, parse_log_time
from logweir.logs.documents import details_to_entries
from logweir.logs.metrics import (
    DEFAULT_RULE,
    count_errors_by_window,
    metric_key_columns,
)
from logweir.logs.parsing import parse_logs
from logweir.operators.arguments import OnError
from logweir.operators.totals import Totals
from logweir.sinks.files import BatchTable, empty_table
from logweir.sinks.keyed_table import KeyedTable
from logweir.sources.replay import Replay
from logweir.sources.tables import ACCESS_LOG
from logweir.storage import (
    Location,
    OwnedFolder,
    create_job_locations,
    create_run_folder,
)
from logweir.streaming.monitor import MonitorStores, run_monitor, start_monitor
from logweir.streaming.runner import Queries, process_all_available, run_with_restarts
from logweir.streaming.running_totals import running_metric_table, start_running_metrics


@dataclass
class FaultInjector:
    """Raises a `ConnectionError` once for each of the given batch IDs."""

    batch_ids: set[int] = field(default_factory=lambda: {1})

    def strike(self, batch_id: int, reason: str) -> None:
        if batch_id in self.batch_ids:
            self.batch_ids.remove(batch_id)
            raise ConnectionError(f"drill: {reason} in batch {batch_id}")


@dataclass(frozen=True)
class CrashAfterAppend(BatchTable):
    """A table that simulates a crash after a batch is written but before it is committed to the checkpoint."""

    fault: FaultInjector

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        written_df = super().append(rows, batch_id)
        self.fault.strike(batch_id, "the job dies after a write")
        return written_df


@dataclass(frozen=True)
class UnreliableStore:
    """A metric store wrapper that simulates a transient outage."""

    table: KeyedTable
    fault: FaultInjector

    def accumulate(
        self, changes: DataFrame, totals: Totals, source: str, sequence: int = 0
    ) -> bool:
        self.fault.strike(sequence, "the metric store refuses a write")
        return self.table.accumulate(changes, totals, source, sequence)


def log_monitor_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the monitor's detail table after a mid-stream crash between a batch write and its checkpoint commit."""
    output, checkpoint = create_job_locations(spark, "restart-drill")
    stores = MonitorStores.under(output)
    faulty_stores = replace(
        stores, details=CrashAfterAppend(stores.details.path, FaultInjector())
    )
    _replay_with_restarts(
        spark,
        sf_dir,
        lambda messages: start_monitor(
            messages, faulty_stores, checkpoint, on_bad_time=OnError.QUARANTINE
        ),
    )
    return stores.details.read(spark)


def stream_sink_outage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each window's stored error count with the detail table after a failed write to the metric store."""
    output, checkpoint = create_job_locations(spark, "outage-drill")
    details = BatchTable(f"{output}/details")
    metrics = running_metric_table(spark, f"{output}/metrics")
    unreliable_store = UnreliableStore(metrics, FaultInjector())
    _replay_with_restarts(
        spark,
        sf_dir,
        lambda messages: start_running_metrics(
            parse_logs(messages, OnError.DROP), details, unreliable_store, checkpoint
        ),
    )
    window_keys = ["time", "interval"]
    metric_counts = (
        metrics.read()
        .groupBy(*window_keys)
        .agg(F.max("count").alias("count"), F.count("*").alias("metric_docs"))
    )
    recomputed_counts = count_errors_by_window(details_to_entries(details.read(spark)))
    detail_counts = recomputed_counts.select(
        *metric_key_columns(DEFAULT_RULE), F.col("errors").alias("detail_errors")
    )
    return metric_counts.join(detail_counts, window_keys, "full").fillna(0)


def log_monitor_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly counts per store after one supervised monitor run with a source failure and then a sink failure."""
    output, checkpoint = create_job_locations(spark, "recovery-drill")
    stores = MonitorStores.under(output)
    faulty_stores = replace(
        stores, details=CrashAfterAppend(stores.details.path, FaultInjector(set()))
    )
    with Replay(ACCESS_LOG.load(spark, sf_dir), ACCESS_LOG.order, parts=3) as replay:
        fault_contexts = [
            nullcontext(),
            _inject_unreadable_file(spark, replay.inbox),
            _fail_next_batch(spark, faulty_stores.details),
        ]

        def process_with_faults(queries: Queries) -> None:
            process_all_available(queries)
            while fault_contexts:
                with fault_contexts.pop(0):
                    replay.deliver()
                    process_all_available(queries)

        supervise = partial(
            run_with_restarts, attempts=4, pause_seconds=0, watch=process_with_faults
        )
        settings = {
            "on_bad_time": OnError.QUARANTINE,
            "interval": "100 milliseconds",
            "supervise": supervise,
        }
        run_monitor(spark, replay.inbox, faulty_stores, checkpoint, **settings)
    return _summarize_stores_by_hour(spark, stores)


@contextmanager
def _inject_unreadable_file(spark: SparkSession, inbox: str) -> Iterator[None]:
    """Block the source with a corrupt Parquet file, then replace it with a valid empty file on exit."""
    valid_dir = create_run_folder(spark, "whole")
    corrupt_dir = OwnedFolder(spark, inbox, "broken")
    empty_table(spark, ACCESS_LOG.schema).write.parquet(valid_dir.path)
    Location(spark, f"{corrupt_dir.path}/{valid_dir.names()[-1]}").publish_text(
        "drill: this file is cut short"
    )
    try:
        yield
    finally:
        corrupt_dir.remove()
        valid_dir.move_to(corrupt_dir.path)


@contextmanager
def _fail_next_batch(spark: SparkSession, table: CrashAfterAppend) -> Iterator[None]:
    table.fault.batch_ids.add(len(Location(spark, table.path).names()))
    yield


def _summarize_stores_by_hour(spark: SparkSession, stores: MonitorStores) -> DataFrame:
    def select_hour_and_counts(
        table: BatchTable, time_col: Column, **counts: Column
    ) -> DataFrame:
        return (
            table.read(spark)
            .withColumns(counts)
            .select(floor_time(time_col, HOUR).alias("hour_start"), *counts)
        )

    one = F.lit(1)
    window_start = parse_log_time(F.col("time"))
    store_dfs = [
        select_hour_and_counts(stores.details, F.col("time"), details=one),
        select_hour_and_counts(stores.quarantine, F.col("broker_ts"), quarantined=one),
        select_hour_and_counts(
            stores.metrics, window_start, metric_docs=one, metric_errors=F.col("count")
        ),
        select_hour_and_counts(stores.alerts, window_start, alerts=one),
    ]
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), store_dfs)
    return (
        rows.groupBy("hour_start")
        .agg(*(F.sum(name).alias(name) for name in rows.columns[1:]))
        .fillna(0)
    )


def _replay_with_restarts(
    spark: SparkSession, sf_dir: str, start: Callable[[DataFrame], Queries]
) -> None:
    """Replay the log with restarts, using three batches so that a failure in the second occurs mid-stream."""
    with Replay(ACCESS_LOG.load(spark, sf_dir), ACCESS_LOG.order, parts=3) as replay:
        for messages in replay:
            run_with_restarts(partial(start, messages), attempts=4, pause_seconds=0)
