"""Helpers for quoting column names and adding columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    With a plain ``withColumn``, predicate pushdown copies the expression into every filter on the column.
    Filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
