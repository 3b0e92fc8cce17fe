"""Select the top-ranked row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_top_row_per_key(
    df: DataFrame, keys: Sequence[str], *order_cols: str
) -> DataFrame:
    """Return the first row per key, ordered by ``order_cols`` descending.

    Spark drops lower-ranked rows within each task before the shuffle, so a key may have any number of rows.
    """
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, order_cols))
    )
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")
