"""Built-in queries over a telemetry data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that stream or write data
run to completion in a new workspace under ``spark.checkpoint.dir`` and return their output.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playtally.plans import (
    audience,
    events,
    gameplay,
    live,
    predictions,
    quality,
    revenue,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: function
        for module in (events, live, quality, audience, revenue, gameplay, predictions)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
