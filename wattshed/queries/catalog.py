"""Registry of queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattshed.queries import (
    features,
    forecasts,
    intake,
    market,
    models,
    outages,
    prices,
    streams,
    weather,
)

QueryFn = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, QueryFn]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            intake,
            market,
            forecasts,
            weather,
            outages,
            prices,
            features,
            models,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
