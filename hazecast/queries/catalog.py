"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hazecast.queries import (
    daily,
    exploration,
    feature_table,
    forecasts,
    ingest,
    monitoring,
    serving,
    streams,
    training,
)

QueryFunction = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    daily,
    feature_table,
    monitoring,
    exploration,
    serving,
    training,
    forecasts,
    streams,
)


def get_all_queries() -> dict[str, QueryFunction]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
