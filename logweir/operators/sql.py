"""Run SQL against a temporary view, and select fields by name or position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logweir.functions.columns import quote_identifier


def query_table(df: DataFrame, view_name: str, statement: str) -> DataFrame:
    """Register ``df`` as ``view_name`` and run ``statement``. Unknown columns are rejected before any job runs."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(statement)


def chosen_fields(
    available: Sequence[str], selection: Sequence[str | int]
) -> list[str]:
    """Resolve names and zero-based positions to field names, in the requested order. An empty selection means all."""
    field_lookup = {**{name: name for name in available}, **dict(enumerate(available))}
    if unknown := [field for field in selection if field not in field_lookup]:
        raise ValueError(f"unknown fields {unknown}; the fields are {list(available)}")
    return [field_lookup[field] for field in selection] or list(available)


def select_fields(df: DataFrame, selection: Sequence[str | int]) -> DataFrame:
    """Select the fields resolved by `chosen_fields`, allowing column pruning on columnar sources."""
    return df.select(
        *(quote_identifier(name) for name in chosen_fields(df.columns, selection))
    )
