"""Predefined queries, each taking a SparkSession and a dataset directory.

They apply the operators, models and jobs to the tables of a `Dataset`. The dataset is read-only:
jobs that write run against a temporary store. `sql` contains the same queries in DuckDB SQL,
as an independent reference implementation.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fxstrata.queries import feed, layers, loading, markets, pricing, quality, streams

Query = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (layers, loading, feed, quality, pricing, markets, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
