"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tickloom.queries import (
    backtests,
    fits,
    ingestion,
    maintenance,
    quality,
    research,
    steps,
    strategy,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(
    ingestion, strategy, backtests, maintenance, quality, research, fits, streams, steps
)
