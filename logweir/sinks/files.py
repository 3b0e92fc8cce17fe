"""Idempotent Parquet and text sinks. Rerunning a job or batch overwrites its previous output."""

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.errors import OutputInUseError
from logweir.storage import Location, Options

LINES_PER_FILE = 1_000_000

# Matches the data files, partition directories, markers and checksums that Spark writes to an output directory.
_SPARK_OUTPUT_NAME = re.compile(
    r"part-\d+.*|\w+=.*|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc"
)


def create_overwrite_writer(
    df: DataFrame, path: str, options: Options | None = None
) -> DataFrameWriter:
    """Create a writer that overwrites ``path``. Raises `OutputInUseError` if it contains anything but Spark output."""
    names = Location(df.sparkSession, path, options).names()
    if unexpected_names := [
        name for name in names if not _SPARK_OUTPUT_NAME.fullmatch(name)
    ]:
        raise OutputInUseError(
            f"{path} is not an earlier output, as it holds {unexpected_names[0]}; choose another folder"
        )
    return (
        df.write.mode("overwrite")
        .options(**(options or {}))
        .option("partitionOverwriteMode", "static")
    )


def write_table(df: DataFrame, path: str, options: Options | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return a DataFrame that reads it back."""
    create_overwrite_writer(df, path, options).parquet(path)
    return (
        df.sparkSession.read.options(**(options or {})).schema(df.schema).parquet(path)
    )


def write_lines(df: DataFrame, line: Column, path: str) -> None:
    """Write one UTF-8 text line per row, with at most `LINES_PER_FILE` rows per file."""
    create_overwrite_writer(df.select(line.alias("line")), path).option(
        "maxRecordsPerFile", LINES_PER_FILE
    ).text(path)


@dataclass(frozen=True)
class BatchTable:
    """A streaming output table partitioned by batch id, so a retried micro-batch overwrites its earlier attempt.

    ``options``, such as storage credentials, are passed to every read and write.
    """

    path: str
    options: Options = field(default_factory=dict, kw_only=True, repr=False)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch and read it back. Batch 0 is rejected if the table already holds other batches."""
        if batch_id == 0 and set(
            Location(df.sparkSession, self.path, self.options).names()
        ) - {"batch_id=0"}:
            raise OutputInUseError(
                f"{self.path} is already in use; a new checkpoint needs a new output folder"
            )
        return write_table(df, f"{self.path}/batch_id={batch_id}", self.options)

    def read(
        self, spark: SparkSession, schema: str | None = None, first_batch: int = 0
    ) -> DataFrame:
        """Read all batches starting at ``first_batch``.

        If ``schema`` is given, only its columns are read and a missing table yields an empty DataFrame.
        """
        reader = spark.read.options(**self.options)
        if schema is not None:
            if not Location(spark, self.path, self.options).exists():
                return empty_table(spark, schema)
            reader = reader.schema(schema)
        df = reader.parquet(self.path)
        return (df.where(F.col("batch_id") >= first_batch) if first_batch else df).drop(
            "batch_id"
        )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(StructType.fromDDL(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )
