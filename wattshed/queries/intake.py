"""Ingestion queries: request planning, fetching and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattshed.jobs import landing
from wattshed.jobs.market import DAILY_FEEDS, HOURLY_FEEDS
from wattshed.plans import freshness, quality, requests
from wattshed.sources.tables import read_table, read_tables
from wattshed.workspace import materialize, new_temp_path

_MARKET_JOBS = {"daily_market": DAILY_FEEDS, "hourly_market": HOURLY_FEEDS}


def market_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feeds, pages and time windows that each market run must request."""
    return requests.market_request_plan(read_table(spark, data_dir, "load_runs"))


def vendor_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pinned issue or archive member that each vendor run must request."""
    return requests.vendor_request_plan(read_table(spark, data_dir, "load_runs"))


def weather_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather run's 16-day request for every site, and whether it is fulfilled or still pending."""
    return requests.weather_request_plan(
        *read_tables(spark, data_dir, "load_runs", "weather_sites", "weather_blocks")
    )


def fetch_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every logged market request under its retry policy and return one status row per request."""
    output_dir = new_temp_path(spark, "fetch")
    landing.replay_fetches(spark, data_dir, output_dir)
    return landing.FETCH_STATUS.read(spark, output_dir)


def market_response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every market response, quarantine unusable data and return the validation results."""
    output_dir = new_temp_path(spark, "validation")
    landing.validate_responses(spark, data_dir, output_dir)
    return landing.VERDICTS.read(spark, output_dir).drop("fetched_at")


def rejected_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market and forecast runs that cannot be loaded and must be rerun, with the rejection reason."""
    responses = read_tables(spark, data_dir, "market_responses", "vendor_responses")
    return quality.rejected_runs(*responses, _MARKET_JOBS)


def model_input_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of each loaded model input at each backtest's start, to find scorecards built on stale feeds."""
    runs, *responses = read_tables(
        spark, data_dir, "load_runs", "market_responses", "vendor_responses"
    )
    return freshness.input_freshness(
        runs,
        materialize(
            freshness.summarize_valid_fetches(*responses, _MARKET_JOBS), "fetches"
        ),
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing fields, new fields and type mismatches per market feed and fetch day."""
    return quality.feed_schema_drift(read_table(spark, data_dir, "market_responses"))


def archive_member_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of each downloaded forecast archive and whether they can be loaded."""
    return quality.archive_member_catalog(
        read_table(spark, data_dir, "forecast_archives")
    )


def hourly_grid_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time range, gaps, duplicates and nulls of every stored hourly series."""
    return quality.hourly_grid_check(
        *read_tables(spark, data_dir, "market_hours", "forecast_hours")
    )


def missing_hour_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing hours to backfill in each stored market series."""
    return quality.missing_hour_ranges(read_table(spark, data_dir, "market_hours"))
