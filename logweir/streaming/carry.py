"""State management for streaming jobs whose results depend on exact arrival order, not on batch boundaries.

Spark's stateful operators advance the watermark only between batches and send all rows for a key to one task. A global
count window, or the current time window of a live stream, would run on a single core. These jobs instead apply the
distributed batch operators to each micro-batch, and pass partial aggregates to the next batch as state.

Rows may be in any order within a batch, but batches must follow the arrival order.
An out-of-order batch fails the job.
"""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logweir.errors import PermanentError, raise_permanent_error
from logweir.functions.times import MIN_TIME_MS
from logweir.operators.ordering import timestamps_to_micros
from logweir.storage import Snapshots
from logweir.streaming.runner import start_foreach_batch

Action = Callable[[DataFrame], object]


class OutOfOrderError(PermanentError):
    """Raised when a batch contains a row at or before the last processed position in the arrival order."""


@dataclass(frozen=True)
class Carry:
    """State passed from one micro-batch to the next.

    Holds the state table (None before the first batch), the maximum time seen, the last ``position`` in the arrival
    order and the ``highest`` values of any extra expressions. ``batch_rows`` is the row count of the latest batch.
    """

    rows: DataFrame | None = None
    clock: int = MIN_TIME_MS
    position: list | None = None
    highest: Mapping[str, int] = field(default_factory=dict)
    batch_rows: int = 0

    def after(
        self,
        batch_df: DataFrame,
        order: Sequence[str],
        time: Column | None = None,
        *,
        during: Action | None = None,
        **extra_exprs: Column,
    ) -> "Carry":
        """Return the state after ``batch_df``, computed in one pass. An empty ``order`` skips the ordering check.

        ``during`` is a write action that scans the whole batch once. The statistics are collected from the same scan.
        An out-of-order row then fails that write, so none of the batch is committed.
        """
        order_key = F.struct(*timestamps_to_micros(batch_df, order))
        max_exprs = [
            F.max(expr)
            for expr in (F.lit(None) if time is None else time, *extra_exprs.values())
        ]
        agg_exprs = [F.count("*"), F.min(order_key), F.max(order_key), *max_exprs]
        if during is None:
            row_count, min_key, max_key, *batch_maxima = batch_df.agg(
                *agg_exprs
            ).first()
        else:
            row_count, min_key, max_key, *batch_maxima = _observe(
                self._refusing_earlier(batch_df, order), agg_exprs, during
            )
        if not row_count:
            return replace(self, batch_rows=0)
        if self.position and list(min_key) <= self.position:
            raise OutOfOrderError(
                f"a batch begins at {list(order)} = {list(min_key)}, but the job is past {self.position}"
            )
        previous_maxima = (
            self.clock,
            *(self.highest.get(name, MIN_TIME_MS) for name in extra_exprs),
        )
        clock, *extra_maxima = (
            old if new is None else max(old, new)
            for old, new in zip(previous_maxima, batch_maxima)
        )
        return Carry(
            self.rows,
            clock,
            list(max_key),
            dict(zip(extra_exprs, extra_maxima)),
            row_count,
        )

    def holding(self, state_df: DataFrame) -> "Carry":
        return replace(self, rows=state_df)

    def added_to(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the state rows. Columns missing on either side are filled with nulls."""
        return (
            df
            if self.rows is None
            else df.unionByName(self.rows, allowMissingColumns=True)
        )

    def _refusing_earlier(self, batch_df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Add a lazy check to ``batch_df`` that raises when a row at or before ``position`` is read."""
        if not self.position:
            return batch_df
        order_key = F.struct(*timestamps_to_micros(batch_df, order))
        last_position = F.struct(*map(F.lit, self.position)).cast(
            batch_df.select(order_key).schema[0].dataType
        )
        error_expr = raise_permanent_error(
            F.lit(f"a batch holds {list(order)} = "),
            F.translate(order_key.cast("string"), "{}", "[]"),
            F.lit(f", but the job is past {self.position}"),
        )
        return batch_df.where(
            F.when(order_key <= last_position, error_expr).otherwise(True)
        )


def _observe(df: DataFrame, agg_exprs: Sequence[Column], action: Action) -> Row:
    """Run ``action`` on ``df`` and compute ``agg_exprs`` in the same scan."""
    observation = Observation()
    action(df.observe(observation, F.struct(*agg_exprs).alias("totals")))
    try:
        return observation.get["totals"]
    except (Py4JJavaError, KeyError):
        # Adaptive query execution prunes an empty stage along with its observed metrics.
        return df.agg(*agg_exprs).first()


BatchStep = Callable[[DataFrame, Carry, int], Carry]


def start_stateful_batches(
    stream_df: DataFrame,
    process_batch: BatchStep,
    settings: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch(batch_df, state, batch_id)`` on each batch. It writes its results and returns the next state.

    The state is saved alongside the checkpoint after the results are written. A batch retried after a crash therefore
    either starts from the same state again, or is skipped because its own state is already committed.

    ``settings`` describes the configuration that the state depends on. A job cannot resume with different settings.
    """
    snapshots = _get_state_snapshots(stream_df.sparkSession, checkpoint)
    if (resume_manifest := snapshots.latest()) and resume_manifest[
        "settings"
    ] != settings:
        raise ValueError(
            f"{checkpoint} belongs to a job with {resume_manifest['settings']}, not with {settings}"
        )

    def process_and_commit(batch_df: DataFrame, batch_id: int) -> None:
        manifest = snapshots.latest()
        last_batch_id = -1 if manifest is None else manifest["number"]
        if last_batch_id == batch_id:
            return
        if last_batch_id != batch_id - 1:
            raise PermanentError(
                f"{snapshots.path} holds the state after batch {last_batch_id}, but batch {batch_id} is next"
            )
        state = process_batch(
            batch_df,
            _restore_state(batch_df.sparkSession, snapshots, manifest),
            batch_id,
        )
        folder = snapshots.begin(batch_id)
        state.rows.write.parquet(folder.path)
        progress = {
            "clock": state.clock,
            "position": state.position,
            "highest": state.highest,
        }
        snapshots.publish(
            folder,
            {
                "schema": state.rows.schema.jsonValue(),
                "settings": settings,
                "progress": progress,
            },
        )
        snapshots.release(
            keep=(
                {folder.name} if manifest is None else {folder.name, manifest["folder"]}
            )
        )

    return start_foreach_batch(
        stream_df, process_and_commit, f"{checkpoint}/progress", interval
    )


def describe_expressions(expressions: Iterable[Column]) -> str:
    """Format expressions for the ``settings`` of `start_stateful_batches`. The output is stable across runs."""
    text = ", ".join(
        str(expression).removeprefix("Column<'").removesuffix("'>")
        for expression in expressions
    )
    return re.sub(r"\b([xyz])_\d+\b", r"\1", text)


def load_saved_state(spark: SparkSession, checkpoint: str) -> tuple[Carry, int]:
    """Return a job's latest saved state and the next batch id."""
    snapshots = _get_state_snapshots(spark, checkpoint)
    manifest = snapshots.latest()
    if manifest is None:
        raise FileNotFoundError(f"no job has saved its state in {checkpoint}")
    return _restore_state(spark, snapshots, manifest), manifest["number"] + 1


def _get_state_snapshots(spark: SparkSession, checkpoint: str) -> Snapshots:
    return Snapshots(spark, f"{checkpoint}/carry")


def _restore_state(
    spark: SparkSession, snapshots: Snapshots, manifest: dict | None
) -> Carry:
    if manifest is None:
        return Carry()
    state_df = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
        f"{snapshots.path}/{manifest['folder']}"
    )
    return Carry(state_df, **manifest["progress"])
