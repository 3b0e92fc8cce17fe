"""Parse raw log lines, ``yyyy-MM-dd HH:mm:ss,level,content``, into typed entries.

Trailing commas are ignored. The format is not CSV: fields are not trimmed and quotes are literal. Lines without
exactly three fields are dropped; three-field lines with an invalid timestamp are handled per ``on_bad_time``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.errors import raise_permanent_error
from logweir.functions.columns import with_column_evaluated_once
from logweir.functions.text import comma_field, is_blank, last_comma_field
from logweir.functions.times import (
    LOG_TIME_PATTERN,
    parse_log_time,
    parse_matched_log_time,
)
from logweir.operators.arguments import OnError

# The third field cannot be empty, because its delimiter would count as a trailing comma.
_LEVEL_AND_CONTENT = r",[^,]*,[^,]+,*\z"


def has_three_fields(line: Column) -> Column:
    """Return whether a line has exactly three fields, without validating its timestamp. Never null."""
    return line.isNotNull() & line.rlike(rf"\A[^,]*{_LEVEL_AND_CONTENT}")


def parse_entry_time(line: Column) -> Column:
    """Parse a line's timestamp, returning null if the line is not a valid entry."""
    return F.when(
        line.rlike(rf"\A{LOG_TIME_PATTERN}{_LEVEL_AND_CONTENT}"),
        parse_matched_log_time(comma_field(line, 1)),
    )


def rejection_reason(line: Column) -> Column:
    """Classify a malformed line as ``blank``, ``field_count`` or ``bad_time``."""
    return (
        F.when(is_blank(line), "blank")
        .when(has_three_fields(line), "bad_time")
        .otherwise("field_count")
    )


def parse_lines(
    lines: DataFrame, on_bad_time: OnError | str = OnError.FAIL
) -> DataFrame:
    """Replace ``line`` with ``event_time``, ``event_type`` (the level) and ``content``, keeping only valid entries."""
    line = F.col("line")
    event_time = parse_entry_time(line)
    if OnError(on_bad_time) is OnError.FAIL:
        parse_error = raise_permanent_error(F.lit("invalid time in log line: "), line)
        validated_time = F.coalesce(
            event_time, F.when(has_three_fields(line), parse_error)
        )
        # Route the line through the same generator as the validation. Otherwise a downstream filter on the level
        # would be pushed ahead of it and hide invalid timestamps in other levels.
        other_cols = [name for name in lines.columns if name != "line"]
        lines = lines.select(
            *other_cols,
            F.inline(F.array(F.struct(line, validated_time.alias("event_time")))),
        )
    else:
        lines = with_column_evaluated_once(lines, "event_time", event_time)
    entries = lines.where(F.col("event_time").isNotNull())
    return entries.withColumns(
        {"event_type": comma_field(line, 2), "content": last_comma_field(line, 3)}
    ).drop("line")


def parse_logs(
    messages: DataFrame, on_bad_time: OnError | str = OnError.FAIL
) -> DataFrame:
    """Apply `parse_lines` to topic messages and add a replay-stable ``uuid`` built from the partition and offset."""
    return parse_lines(messages, on_bad_time).withColumn(
        "uuid", F.concat_ws("-", "partition_id", "msg_offset")
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed rows unchanged, with their rejection ``reason``."""
    line = F.col("line")
    return lines.where(parse_entry_time(line).isNull()).withColumn(
        "reason", rejection_reason(line)
    )


def get_bad_time_lines(lines: DataFrame) -> DataFrame:
    """Return the subset of `get_rejected_lines` that would fail a strict job: three fields but an invalid timestamp."""
    line = F.col("line")
    has_bad_time = F.when(
        parse_log_time(comma_field(line, 1)).isNull(), has_three_fields(line)
    ).otherwise(False)
    return lines.where(has_bad_time).withColumn("reason", F.lit("bad_time"))
