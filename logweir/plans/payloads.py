"""Queries over ``payload_lines``, the timestamped text feed."""

from pyspark.sql import DataFrame, SparkSession

from logweir import payloads
from logweir.operators.arguments import OnError
from logweir.operators.ordering import slice_by_sampling
from logweir.operators.user_functions import flat_map
from logweir.sources.replay import Replay
from logweir.sources.tables import PAYLOAD_LINES
from logweir.storage import create_job_locations, create_run_folder
from logweir.streaming import payload_windows
from logweir.streaming.runner import replay_as_stream


def payload_window_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream payload size and line count per timestamp in 2-second windows. Invalid lines are quarantined."""
    output, checkpoint = create_job_locations(spark, "payload-windows")
    with Replay(PAYLOAD_LINES.load(spark, sf_dir), PAYLOAD_LINES.order) as replay:
        for _ in replay:
            payload_windows.run_payload_windows(
                spark,
                replay.inbox,
                output,
                checkpoint,
                on_error=OnError.QUARANTINE,
                interval=None,
            )
    payload_windows.finish_payload_windows(spark, output, checkpoint)
    return payload_windows.volume_table(output).read(spark)


def payload_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each line of the feed into a typed row, recording the failure reason for invalid lines."""
    return payloads.load_payloads(
        PAYLOAD_LINES.load(spark, sf_dir), create_run_folder(spark, "payloads").path
    )


def payload_window_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the total volume and the timestamp with the largest payload size for each 2-second window."""
    return payloads.aggregate_volume_by_window(
        payloads.parse_payloads(PAYLOAD_LINES.load(spark, sf_dir), OnError.DROP)
    )


def payload_flat_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each line into one timestamped record per payload field."""
    return flat_map(
        PAYLOAD_LINES.load(spark, sf_dir),
        payloads.field_records,
        payloads.FIELD_RECORD_SCHEMA,
    )


def payload_order_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lines that arrive out of timestamp order."""
    lines = PAYLOAD_LINES.load(spark, sf_dir)
    order = slice_by_sampling(lines, PAYLOAD_LINES.order)
    return payloads.find_out_of_order_lines(
        payloads.parse_payloads(lines, OnError.DROP), order
    )


def allowed_lateness_firings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the volume per timestamp, with a late firing for each line that is up to one second late."""
    valid_df = payloads.parse_payloads(PAYLOAD_LINES.load(spark, sf_dir), OnError.DROP)
    firings = payloads.fire_with_lateness(
        valid_df, create_run_folder(spark, "dropped-lines").path
    )
    return firings.select("ts_ms", "fire_index", "reason", "row_count", "payload_size")


def stream_allowed_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the streaming version of `allowed_lateness_firings`, appending firings as lines arrive."""
    output, checkpoint = create_job_locations(spark, "corrections")
    replay_as_stream(
        PAYLOAD_LINES.load(spark, sf_dir),
        PAYLOAD_LINES.order,
        lambda lines: payload_windows.start_corrections(
            lines, output, checkpoint, on_error=OnError.DROP
        ),
    )
    payload_windows.finish_corrections(spark, output, checkpoint)
    firings = payload_windows.firing_table(output).read(spark)
    return firings.select("ts_ms", "fire_index", "reason", "row_count", "payload_size")
