"""Input table schemas, and Parquet readers that enforce them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from logweir.storage import Options


@dataclass(frozen=True)
class Table:
    """An input table definition: its name, DDL schema and, for a stored stream, arrival order columns."""

    name: str
    schema: str
    order: tuple[str, ...] = ()

    def check(self, df: DataFrame) -> DataFrame:
        """Select the declared columns of ``df``. Raise on a missing column or type mismatch; nothing is cast."""
        actual_types = dict(df.dtypes)
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }
        mismatches = [
            f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in expected_types.items()
            if actual_types.get(name) != dtype
        ]
        if mismatches:
            raise ValueError(
                f"{self.name} does not fit its schema: {'; '.join(mismatches)}"
            )
        return df.select(*expected_types)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the Parquet file or folder at ``path`` and validate its schema."""
        return self.check(spark.read.parquet(path))

    def path_in(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read ``<name>.parquet`` from ``data_dir``."""
        return self.read(spark, self.path_in(data_dir))

    def stream(
        self,
        spark: SparkSession,
        folder: str,
        files_per_batch: int | None = None,
        options: Options | None = None,
    ) -> DataFrame:
        """Stream Parquet files from ``folder``. ``options`` are passed to Spark's reader and its file system."""
        return (
            create_file_stream_reader(spark, files_per_batch)
            .schema(self.schema)
            .options(**(options or {}))
            .parquet(folder)
        )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively and processes the oldest first."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


ACCESS_LOG = Table(
    "access_log",
    "partition_id bigint, msg_offset bigint, broker_ts timestamp, host string, line string",
    order=("broker_ts", "partition_id", "msg_offset"),
)
TIMED_EVENTS = Table(
    "timed_events",
    "seq bigint, event_time_ms bigint, source_id bigint, val int",
    order=("seq",),
)
LIVE_EVENTS = Table(
    "live_events",
    "event_id bigint, received_ms bigint, event_time_ms bigint, source_id bigint, val int",
    order=("received_ms", "event_id"),
)
INT_ELEMENTS = Table("int_elements", "seq bigint, val int", order=("seq",))
PAYLOAD_LINES = Table("payload_lines", "seq bigint, line string", order=("seq",))
PEOPLE = Table("people", "info string, name string, age bigint")
INDEX_DOCS = Table(
    "index_docs",
    "doc_id string, index_name string, shard_no int, segment_name string, doc_version bigint, "
    "is_deleted boolean, body string",
)
INDEX_MAPPINGS = Table(
    "index_mappings", "index_name string, alias_name string, mapping_json string"
)
ALERT_RULES = Table(
    "alert_rules",
    "rule_id bigint, log_level string, host string, window_seconds int, max_count bigint",
)
ONCALL_INCIDENTS = Table(
    "oncall_incidents", "incident_id bigint, started_at timestamp, ended_at timestamp"
)
