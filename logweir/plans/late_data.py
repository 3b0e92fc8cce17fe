"""Late-data reports over the stored log, for a monitor with 5-second windows and a 10-second watermark delay."""

from pyspark.sql import DataFrame, SparkSession

from logweir.logs import late_data
from logweir.logs.parsing import parse_logs
from logweir.operators.arguments import OnError
from logweir.operators.ordering import slice_by_sampling
from logweir.plans.inputs import load_log_entries
from logweir.sinks.files import write_table
from logweir.sources.tables import ACCESS_LOG
from logweir.storage import create_run_folder

CANDIDATE_DELAY_SECONDS = (0, 5, 10, 30, 60, 300, 3600)


def log_monitor_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reproduce the exact metrics and alerts that the streaming monitor emits."""
    return late_data.replay_metrics(load_log_entries(spark, sf_dir))


def log_late_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the entries that arrived after their window had closed."""
    messages = ACCESS_LOG.load(spark, sf_dir)
    late_entries = late_data.find_late_entries(
        parse_logs(messages, OnError.DROP),
        slice_by_sampling(messages, ACCESS_LOG.order),
    )
    return write_table(late_entries, create_run_folder(spark, "late-entries").path)


def late_loss_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the windows that were undercounted because of late errors, and flag missed alerts."""
    return late_data.find_undercounted_windows(load_log_entries(spark, sf_dir))


def watermark_delay_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the dropped entries and missed alerts for each candidate watermark delay."""
    return late_data.sweep_watermark_delays(
        load_log_entries(spark, sf_dir), CANDIDATE_DELAY_SECONDS
    )


def partition_watermark_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count late entries per topic partition under global max, per-partition and global min watermark policies."""
    return late_data.compute_partition_lateness(load_log_entries(spark, sf_dir))


def window_close_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the latency between the end of each error window and its emission."""
    return late_data.compute_close_latency(load_log_entries(spark, sf_dir))


def daily_error_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly snapshots of each day's running error count."""
    return late_data.compute_daily_progress(load_log_entries(spark, sf_dir))
