"""Discovery of the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderweir.plans import (
    documents,
    feed,
    index,
    ingestion,
    records,
    runs,
    streams,
    writes,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public functions that take `(spark, data_dir)`, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            records,
            documents,
            streams,
            feed,
            index,
            writes,
            runs,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
