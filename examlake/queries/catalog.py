"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from examlake.queries import (
    analytics,
    audits,
    dimensions,
    facts,
    ingestion,
    predictions,
    storage,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: function
        for module in (
            ingestion,
            storage,
            facts,
            dimensions,
            audits,
            analytics,
            streams,
            predictions,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
