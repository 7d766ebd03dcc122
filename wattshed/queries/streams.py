"""Streaming queries. Each replays a stored table in several micro-batches and returns the output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wattshed.jobs.notices import NOTICES
from wattshed.sinks.table import Table
from wattshed.streaming import forecasts, market, outages
from wattshed.streaming.runner import run_available_now, replay_table
from wattshed.workspace import new_temp_path


def stream_market_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hourly market values from overlapping fetches, keeping the latest fetch for each hour."""
    return _replay_stream(
        spark,
        data_dir,
        "market_responses",
        market.upsert_amounts,
        market.LATEST_AMOUNTS,
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track failures and throttling per market feed in sliding one-hour windows."""
    return _replay_stream(
        spark,
        data_dir,
        "market_responses",
        market.watch_fetch_health,
        market.FETCH_HEALTH,
    )


def stream_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each hour's price spread once both of its prices have arrived."""
    return _replay_stream(
        spark, data_dir, "market_hours", market.emit_price_spreads, market.PRICE_SPREADS
    )


def stream_direction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and trailing-mean features of system direction for the next hour, correcting for late data."""
    return _replay_stream(
        spark,
        data_dir,
        "market_hours",
        market.keep_direction_features,
        market.DIRECTION_FEATURES,
    )


def stream_new_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming outage notices so that each is stored exactly once."""
    return _replay_stream(
        spark, data_dir, "outage_notices", outages.append_new_notices, NOTICES
    ).drop("first_fetched_at")


def stream_daily_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update unavailable MW per day as new notices arrive and supersede earlier ones."""
    return _replay_stream(
        spark,
        data_dir,
        "outage_notices",
        outages.keep_daily_outage,
        outages.DAILY_OUTAGE,
    )


def stream_price_band_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the first price band of each morning and midday window."""
    bands = _replay_stream(
        spark,
        data_dir,
        "vendor_responses",
        forecasts.keep_first_price_bands,
        forecasts.CAPTURED_BANDS,
    )
    return bands.drop("delivery_day", "fetched_at", "position")


def stream_latest_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest and previous forecast for each hour, handling out-of-order issues."""
    return _replay_stream(
        spark,
        data_dir,
        "forecast_vintages",
        forecasts.keep_latest_vintages,
        forecasts.LATEST_VINTAGES,
    )


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    source: str,
    job: Callable[[DataFrame, str], DataStreamWriter],
    result: Table,
) -> DataFrame:
    output_dir = new_temp_path(spark, "stream")
    run_available_now(job(replay_table(spark, data_dir, source), output_dir))
    return result.read(spark, output_dir)
