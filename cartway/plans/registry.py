"""Registry of named queries for the CLI and notebooks."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartway.plans import (
    baskets,
    loads,
    measures,
    profiles,
    recommendations,
    routes,
    sheets,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    routes,
    baskets,
    recommendations,
    sheets,
    measures,
    profiles,
    loads,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
