"""Shared input loader for most of the predefined log queries."""

from pyspark.sql import DataFrame, SparkSession

from logweir.logs.parsing import parse_logs
from logweir.operators.arguments import OnError
from logweir.sources.tables import ACCESS_LOG


def load_log_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and parse the stored log, dropping malformed messages."""
    return parse_logs(ACCESS_LOG.load(spark, sf_dir), OnError.DROP)
