"""Registry of named queries. Each query takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from watchlake.analytics import queries as analyses
from watchlake.models import queries as models
from watchlake.plans import drills
from watchlake.plans import queries as jobs
from watchlake.quality import queries as checks
from watchlake.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (jobs, drills, checks, analyses, streams, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
