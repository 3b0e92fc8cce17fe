"""Catalog of built-in queries, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logweir.plans import (
    alerts,
    drills,
    index,
    late_data,
    learning,
    log_streams,
    log_tables,
    payloads,
    windows,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: func
        for module in (
            log_tables,
            alerts,
            late_data,
            log_streams,
            drills,
            windows,
            payloads,
            index,
            learning,
        )
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }
