"""SparkSession factory and default configuration for logweir jobs."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

# None of these settings affect query results.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "logweir", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override `DEFAULT_SETTINGS`."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).appName(name).getOrCreate()
