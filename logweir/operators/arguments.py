"""Shared operator arguments and validation that runs before any job starts."""

from enum import Enum


class OnError(str, Enum):
    """Policy for handling lines that cannot be parsed."""

    FAIL = "fail"
    DROP = "drop"
    QUARANTINE = "quarantine"


def require_positive(**values: int | None) -> None:
    """Reject zero and negative values. None means that an option is disabled."""
    for name, value in values.items():
        if value is not None and value <= 0:
            raise ValueError(f"{name} must be positive, not {value}")


def require_non_negative(**values: int) -> None:
    for name, value in values.items():
        if value < 0:
            raise ValueError(f"{name} must not be negative, not {value}")
