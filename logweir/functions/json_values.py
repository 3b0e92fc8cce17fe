"""Strict JSON parsing and extraction. Type mismatches yield null; values are never coerced."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from logweir.functions.times import parse_iso_time

# Randomly generated per process so that it cannot collide with stored data.
_END_SENTINEL = uuid.uuid4().hex


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key instead of failing to parse. Spark only supports this per session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column) -> Column:
    """Parse JSON text into a variant for `get_json_field` and `is_object`.

    Spark's parser stops after the first JSON value and ignores what follows. Parsing ``[text, sentinel]`` instead
    makes trailing text an error.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))


def is_object(document: Column, text: Column) -> Column:
    """Check whether ``text``, parsed as ``document``, is exactly one complete JSON object. Never returns null."""
    is_complete = F.try_variant_get(document, "$[1]", "string").eqNullSafe(
        _END_SENTINEL
    )
    return is_complete & text.rlike(r"\A\s*+\{")


def get_json_field(document: Column, path: Sequence[str] = ()) -> Column:
    """Return the variant at a path of case-sensitive object keys, or null if missing. Arrays are not traversed."""
    json_path = "".join(
        f"['{name}']" if '"' in name else f'["{name}"]' for name in path
    )
    return F.try_variant_get(document, f"$[0]{json_path}", "variant")


def members(value: Column) -> Column:
    """Return a JSON object's members as a map from name to variant, or null for non-objects."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def is_present(value: Column) -> Column:
    """Check that a variant is neither missing nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def matches_type(value: Column, column_type: str) -> Column:
    """Check whether a variant's JSON type is compatible with ``column_type``."""
    variant_type = F.schema_of_variant(value)
    is_number = variant_type.isin("BIGINT", "DOUBLE") | variant_type.startswith(
        "DECIMAL"
    )
    match column_type:
        case "string" | "timestamp":
            return variant_type == "STRING"
        case "bigint":
            return variant_type == "BIGINT"
        case "int":
            return (variant_type == "BIGINT") & value.try_cast("int").isNotNull()
        case "double" | "float":
            return is_number
        case "boolean":
            return variant_type == "BOOLEAN"
        case "object":
            return variant_type.startswith("OBJECT")
    raise ValueError(f"no JSON value is read as {column_type}")


def cast_variant(value: Column, column_type: str) -> Column:
    """Cast a variant to ``column_type``, returning null on a type mismatch."""
    converted = (
        parse_iso_time(value.try_cast("string"))
        if column_type == "timestamp"
        else value.try_cast(column_type)
    )
    return F.when(matches_type(value, column_type), converted)
