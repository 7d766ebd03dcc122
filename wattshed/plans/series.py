"""Views of the long-format hourly tables ``market_hours`` and ``forecast_hours``. Duplicate rows count once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattshed.keys import AREA_HOUR_KEYS, TARGET
from wattshed.operators.reshape import pivot_series


def pivot_market_feeds(
    market_hours: DataFrame, *feeds: str, required: Sequence[str] = ()
) -> DataFrame:
    """Pivot to one row per area and hour with a column per feed, keeping hours present in every ``required`` feed."""
    return pivot_series(market_hours, AREA_HOUR_KEYS, "feed", "amount", feeds, required)


def pivot_forecast_feeds(
    forecast_hours: DataFrame, *feeds: str, required: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`pivot_market_feeds`, for the stored forecasts."""
    return pivot_series(
        forecast_hours, AREA_HOUR_KEYS, "feed", "forecast", feeds, required
    )


def pivot_non_null_amounts(market_hours: DataFrame, *feeds: str) -> DataFrame:
    """Pivot to a column per feed, keeping only the hours in which all ``feeds`` are non-null."""
    return pivot_market_feeds(
        market_hours.filter(col("amount").isNotNull()), *feeds, required=feeds
    )


def get_stored_direction(market_hours: DataFrame) -> DataFrame:
    """Return the non-null hourly system direction, which is stored as the ``net`` feed."""
    return pivot_non_null_amounts(market_hours, "net").withColumnRenamed("net", TARGET)
