"""Registry of built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkrank.queries import (
    profiles,
    ranking,
    reports,
    scores,
    steps,
    streams,
    structure,
    tables,
    variants,
)

_QUERY_MODULES = (
    ranking,
    variants,
    reports,
    profiles,
    tables,
    structure,
    scores,
    streams,
    steps,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
