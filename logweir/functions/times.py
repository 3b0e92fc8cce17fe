"""Event-time arithmetic. Times and durations are in milliseconds, and calendar operations use UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Watermark sentinels: the minimum applies before the first row, the maximum after the last.
MAX_TIME_MS = 2**63 - 1
MIN_TIME_MS = -MAX_TIME_MS

# Timestamp format of log lines and metric documents, e.g. 2025-03-03 08:15:00.
LOG_TIME_PATTERN = r"\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d"

# Timestamp format of detail documents, e.g. 2025-03-03T08:15:00.000Z.
ISO_TIME_PATTERN = r"\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d\.\d\d\dZ"
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Compute exact 64-bit floor division by a positive divisor, rounding toward negative infinity."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def floor_div_sql(value: str, divisor: int) -> str:
    """Return `floor_div` as a SQL string, which is much faster to build for streams that re-plan every micro-batch."""
    return f"(({value}) DIV {divisor} - if(({value}) % {divisor} < 0, 1, 0))"


def window_start(time_ms: Column, size_ms: int | Column) -> Column:
    """Return the start of the epoch-aligned, half-open window containing ``time_ms``, or null on 64-bit underflow."""
    return F.try_subtract(time_ms, F.pmod(time_ms, F.lit(size_ms)))


def floor_time(timestamp: Column, size_ms: int | Column) -> Column:
    """Round a timestamp down to its `window_start`."""
    return F.timestamp_millis(window_start(F.unix_millis(timestamp), size_ms))


def add_millis(timestamp: Column, millis: int | Column) -> Column:
    """Add a fixed duration to a timestamp, regardless of daylight saving transitions."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(millis).cast("bigint") * 1000
    )


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_millis(timestamp), DAY).cast("int"))


def to_utc_second(timestamp: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC, rounded down to the second."""
    # The cast truncates toward zero, so measure from year 0 to keep the interval non-negative.
    elapsed_seconds = (timestamp - F.expr("TIMESTAMP_NTZ '0000-01-01 00:00:00'")).cast(
        "bigint"
    )
    return F.timestamp_seconds(
        elapsed_seconds + F.expr("unix_seconds(TIMESTAMP '0000-01-01 00:00:00Z')")
    )


def parse_matched_log_time(text: Column) -> Column:
    """Parse text already known to match `LOG_TIME_PATTERN`, returning null for an invalid date or time."""
    return to_utc_second(text.try_cast("timestamp_ntz"))


def parse_log_time(text: Column) -> Column:
    """Parse a timestamp that exactly matches `LOG_TIME_PATTERN`, returning null for invalid input."""
    return F.when(text.rlike(rf"\A{LOG_TIME_PATTERN}\z"), parse_matched_log_time(text))


def parse_log_time_lenient(text: Column) -> Column:
    """Parse a log timestamp, allowing indentation, unpadded fields and trailing text that starts with a non-digit.

    Out-of-range fields roll over, months first, so ``2025-13-32 24:0:0.5`` is 2026-02-02. Returns null if the text
    cannot be parsed or the result is outside years 1 to 9999.
    """
    pattern = r"\A[ \t]*(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)(?!\d)"
    year, month, day, hour, minute, second = (
        F.regexp_extract(text, pattern, n).try_cast("int") for n in range(1, 7)
    )
    epoch_days = (
        F.unix_date(
            F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1)
        ).cast("bigint")
        + day
        - 1
    )
    timestamp = F.timestamp_millis(
        epoch_days * DAY + hour * HOUR + minute * MINUTE + second * SECOND
    )
    min_ts = F.expr("TIMESTAMP '0001-01-01 00:00:00Z'")
    max_ts = F.expr("TIMESTAMP '9999-12-31 23:59:59Z'")
    return F.when(timestamp.between(min_ts, max_ts), timestamp)


def parse_iso_time(text: Column) -> Column:
    """Parse a timestamp that exactly matches `ISO_TIME_PATTERN`, returning null for invalid input."""
    return F.when(text.rlike(rf"\A{ISO_TIME_PATTERN}\z"), text.try_cast("timestamp"))


def format_log_time(timestamp: Column) -> Column:
    """Format a timestamp in the log format, dropping fractional seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")
