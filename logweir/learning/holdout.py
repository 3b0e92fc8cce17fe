"""Time-based train/test split shared by all models: train on the log's earlier days and evaluate on its last day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.times import DAY, window_start


def last_day_start(messages_df: DataFrame) -> Column:
    """Return the start of the UTC day of the latest ``broker_ts`` as a constant, or null if the log is empty."""
    start_ms = messages_df.agg(
        window_start(F.unix_millis(F.max("broker_ts")), DAY)
    ).first()[0]
    return F.timestamp_millis(F.lit(start_ms).cast("bigint"))
