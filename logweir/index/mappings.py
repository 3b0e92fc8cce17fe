"""Index mappings (the schemas of an export). They determine column types, so they are read before query planning."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweir.operators.lookup import fits_broadcast

# Spark SQL type for each supported mapping field type.
COLUMN_TYPES = {
    "keyword": "string",
    "text": "string",
    "long": "bigint",
    "integer": "int",
    "double": "double",
    "float": "float",
    "boolean": "boolean",
    "date": "timestamp",
}
OBJECT = "object"
UNSUPPORTED = "unsupported"

# A job's mappings are needed to build its query plan, so they must fit in driver memory.
MAPPING_BYTES = 128 * 1024 * 1024

FieldPath = tuple[str, ...]


@dataclass(frozen=True)
class IndexMapping:
    """Schema of a physical index. ``fields`` maps each path to its column type, or is None without a usable mapping."""

    index_name: str
    alias_name: str | None
    fields: dict[FieldPath, str] | None


def parse_mapping(mapping_json: str | None) -> dict[FieldPath, str] | None:
    """The fields of ``{"properties": ...}``, which may be wrapped in one type name; None for anything else."""
    try:
        mapping = json.loads(mapping_json or "")
        if (
            not _has_properties(mapping)
            and isinstance(mapping, dict)
            and len(mapping) == 1
        ):
            (mapping,) = mapping.values()
        return (
            dict(_iter_declared_fields(mapping, ()))
            if _has_properties(mapping)
            else None
        )
    except ValueError:
        return None


def _has_properties(node: object) -> bool:
    return isinstance(node, dict) and isinstance(node.get("properties"), dict)


def _iter_declared_fields(
    parent: dict, prefix: FieldPath
) -> Iterator[tuple[FieldPath, str]]:
    for name, node in parent["properties"].items():
        path = (*prefix, name)
        if _has_properties(node):
            yield path, OBJECT
            yield from _iter_declared_fields(node, path)
        elif isinstance(node, dict) and isinstance(node.get("type"), str):
            yield path, COLUMN_TYPES.get(node["type"], UNSUPPORTED)
        else:
            raise ValueError(f"{name} has neither a type nor properties")


def read_mappings(mappings_df: DataFrame, *aliases: str) -> list[IndexMapping]:
    """Parse the mappings for ``aliases`` (all by default), sorted by index name. Expects one row per index."""
    if mappings_df is None:
        raise ValueError(
            "the mappings are required: field types are never guessed from documents"
        )
    if aliases:
        mappings_df = mappings_df.where(mappings_df["alias_name"].isin(*aliases))
    if not fits_broadcast(mappings_df, MAPPING_BYTES):
        raise ValueError("too many mappings for one job; pass those of fewer aliases")
    rows = sorted(
        mappings_df.select("index_name", "alias_name", "mapping_json").collect(),
        key=lambda row: row[0],
    )
    return [
        IndexMapping(index, alias, parse_mapping(mapping_json))
        for index, alias, mapping_json in rows
    ]


def filter_by_alias(mappings: Sequence[IndexMapping], alias: str) -> list[IndexMapping]:
    """Return the mappings of the physical indexes that belong to ``alias``."""
    return [mapping for mapping in mappings if mapping.alias_name == alias]


def create_mapping_df(
    spark: SparkSession, records: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame of mapping metadata. It is safe to broadcast because `read_mappings` enforces a size limit."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, record)) for record in records],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)
