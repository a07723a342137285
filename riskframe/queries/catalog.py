"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskframe.queries import (
    cleaning,
    evaluation,
    features,
    profiling,
    robustness,
    steps,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            cleaning,
            steps,
            profiling,
            robustness,
            features,
            training,
            evaluation,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
