"""Non-retryable errors, identified by a message marker that survives Spark's exception wrapping."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PERMANENT_ERROR_MARKER = "[PERMANENT]"


class PermanentError(Exception):
    """An error that would recur on the same input, so a supervised job stops instead of restarting."""

    def __str__(self) -> str:
        return f"{_PERMANENT_ERROR_MARKER} {super().__str__()}"


class OutputInUseError(PermanentError, FileExistsError):
    """The output directory contains data that the job must not overwrite."""


def raise_permanent_error(*message_parts: Column) -> Column:
    """Return an expression that fails the job with the same marker as `PermanentError`."""
    return F.raise_error(F.concat(F.lit(f"{_PERMANENT_ERROR_MARKER} "), *message_parts))


def is_permanent_error(error: Exception) -> bool:
    """Check if a streaming query failure is permanent. Ignores the appended plan, which may also contain the marker."""
    return _PERMANENT_ERROR_MARKER in str(error).partition("=== Streaming Query ===")[0]
