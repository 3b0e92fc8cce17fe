"""Read the current documents of an export as a typed table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logweir.functions.columns import with_column_evaluated_once
from logweir.functions.json_values import (
    allow_duplicate_keys,
    is_object,
    get_json_field,
    parse_document,
    cast_variant,
)
from logweir.index.mappings import (
    OBJECT,
    UNSUPPORTED,
    FieldPath,
    IndexMapping,
    read_mappings,
)
from logweir.operators.ranking import get_top_row_per_key
from logweir.operators.sql import chosen_fields
from logweir.sinks.files import write_table
from logweir.sources.index_export import read_index_export

log = logging.getLogger(__name__)

DOCUMENT_KEY = ("index_name", "doc_id")


@dataclass(frozen=True)
class Field:
    """A typed column to extract from documents. Its path defaults to the column name."""

    name: str
    column_type: str
    nested_path: FieldPath = ()

    @property
    def path(self) -> FieldPath:
        return self.nested_path or (self.name,)

    @property
    def value(self) -> Column:
        """The field's value in the output of `with_parsed_documents`; null if missing or of the wrong type."""
        return cast_variant(
            get_json_field(F.col("document"), self.path), self.column_type
        )


@dataclass(frozen=True)
class IndexScanResult:
    """A scan's output table, count of live documents consumed, and indexes skipped for lack of a usable mapping."""

    table: DataFrame
    records_consumed: int
    skipped_indexes: list[str]


def in_indexes(mappings: Sequence[IndexMapping]) -> Column:
    return F.col("index_name").isin([mapping.index_name for mapping in mappings])


def get_live_documents(writes_df: DataFrame) -> DataFrame:
    """Deduplicate to the latest version of each document, then drop deleted documents."""
    return get_top_row_per_key(writes_df, DOCUMENT_KEY, "doc_version").where(
        ~F.col("is_deleted")
    )


def with_parsed_documents(writes_df: DataFrame) -> DataFrame:
    """Parse each ``body`` once into ``document``, and set ``is_readable`` if it is exactly one complete JSON object."""
    allow_duplicate_keys(writes_df.sparkSession)
    parsed_df = with_column_evaluated_once(
        writes_df, "document", parse_document(F.col("body"))
    )
    return parsed_df.withColumn(
        "is_readable", is_object(F.col("document"), F.col("body"))
    )


def _extract_live_values(
    writes_df: DataFrame, field_exprs: dict[str, Column]
) -> DataFrame:
    """Return live documents with a ``values`` struct, extracted during the scan to avoid shuffling document bodies."""
    values_struct = F.struct(*(expr.alias(name) for name, expr in field_exprs.items()))
    return get_live_documents(
        with_parsed_documents(writes_df).withColumn("values", values_struct)
    )


def _flatten_readable_documents(documents_df: DataFrame) -> DataFrame:
    return documents_df.where("is_readable").select(
        "index_name", "shard_no", "doc_id", "values.*"
    )


def resolve_fields(
    mappings: Sequence[IndexMapping], selection: Sequence[str | int] = ()
) -> list[Field]:
    """Resolve fields by dotted name or position, rejecting undeclared ones. An empty selection returns all fields.

    If indexes declare conflicting types, the first index by name takes precedence.
    """
    fields: dict[str, Field] = {}
    for mapping in mappings:
        for path, column_type in (mapping.fields or {}).items():
            if column_type not in (OBJECT, UNSUPPORTED):
                fields.setdefault(
                    ".".join(path), Field(".".join(path), column_type, path)
                )
    return [fields[name] for name in chosen_fields(list(fields), selection)]


def build_alias_table(
    writes_df: DataFrame, mappings: Sequence[IndexMapping], fields: Sequence[Field]
) -> DataFrame:
    """Return ``index_name``, ``shard_no``, ``doc_id`` and ``fields`` for the given indexes' readable live documents."""
    return _flatten_readable_documents(
        _extract_live_values(
            writes_df.where(in_indexes(mappings)),
            {field.name: field.value for field in fields},
        )
    )


def scan_export(
    spark: SparkSession,
    export_path: str,
    mappings_df: DataFrame,
    alias: str,
    output_path: str,
    table_name: str,
    fields: Sequence[Field] = (),
    file_format: str = "parquet",
) -> IndexScanResult:
    """Write an alias's documents from ``export_path`` to ``output_path`` and register the temp view ``table_name``.

    Each index is read with its own mapping, so a field is null for indexes that do not declare it with the same type.
    If ``fields`` is empty, all fields from `resolve_fields` are read.
    """
    writes_df = read_index_export(spark, export_path, file_format)
    mappings = read_mappings(mappings_df, alias)
    valid_mappings = [mapping for mapping in mappings if mapping.fields is not None]
    skipped_indexes = [
        mapping.index_name for mapping in mappings if mapping.fields is None
    ]
    if skipped_indexes:
        log.warning(
            "skipping indexes without a usable mapping: %s", ", ".join(skipped_indexes)
        )

    def extract_if_declared(field: Field) -> Column:
        matching_mappings = [
            mapping
            for mapping in valid_mappings
            if mapping.fields.get(field.path) == field.column_type
        ]
        return F.when(in_indexes(matching_mappings), field.value)

    observation = Observation()
    field_exprs = {
        field.name: extract_if_declared(field)
        for field in fields or resolve_fields(valid_mappings)
    }
    documents_df = _extract_live_values(
        writes_df.where(in_indexes(valid_mappings)), field_exprs
    )
    output_df = write_table(
        _flatten_readable_documents(
            documents_df.observe(observation, F.count("*").alias("records"))
        ),
        output_path,
    )
    output_df.createOrReplaceTempView(table_name)
    result = IndexScanResult(
        output_df, observation.get.get("records", 0), skipped_indexes
    )
    log.info("scan of %s consumed %d records", alias, result.records_consumed)
    return result
