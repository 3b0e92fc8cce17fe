"""Text expressions for unquoted, comma-separated lines."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def comma_field(line: Column, position: int) -> Column:
    """Extract the field at 1-based ``position`` without splitting the whole line. The field must exist."""
    prefix = F.substring_index(line, ",", position)
    return prefix if position == 1 else F.substring_index(prefix, ",", -1)


def last_comma_field(line: Column, position: int) -> Column:
    """Extract the last field faster than `comma_field`. Requires ``position > 1``; only commas may follow the field."""
    suffix = F.substr(line, F.length(F.substring_index(line, ",", position - 1)) + 2)
    return F.when(line.endswith(","), comma_field(line, position)).otherwise(suffix)


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty, or only spaces, tabs and line breaks."""
    return text.isNull() | ~text.rlike(r"[^ \t\r\n]")


def equals_ignore_case(text: Column, expected: str) -> Column:
    """Compare text to ``expected``, ignoring ASCII case but not whitespace."""
    return text.rlike(rf"\A(?i){re.escape(expected)}\z")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1).cast("bigint")


def parse_strict_long(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint. Overflow, whitespace or any other input yields null."""
    return F.when(text.rlike(r"\A[+-]?\d++\z"), text.try_cast("bigint"))


def mask_digits(text: Column) -> Column:
    """Derive a message pattern by replacing each run of ASCII digits with a single ``#``."""
    return F.regexp_replace(text, r"\d+", "#")
