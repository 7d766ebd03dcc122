"""Queries that load the vendor's forecasts and measure their revisions and accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from wattshed.forecasting import least_squares
from wattshed.jobs import forecasts as loads
from wattshed.keys import AREA_FEED_HOUR_KEYS
from wattshed.plans import vendor, vintages
from wattshed.sources.tables import read_table, read_tables
from wattshed.workspace import new_temp_path


def latest_forecast_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the accepted runs of the seven point feeds into the stored forecasts and return the full table."""
    output_dir = new_temp_path(spark, "latest-forecasts")
    loads.load_latest_forecasts(spark, data_dir, output_dir)
    return loads.LATEST_FORECASTS.read(spark, output_dir).drop("fetched_at", "position")


def forecast_measures_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the point feeds with all their measures, such as percentiles, and return a row per record and measure."""
    output_dir = new_temp_path(spark, "forecast-measures")
    loads.load_forecast_measures(spark, data_dir, output_dir)
    return loads.LATEST_MEASURES.read(spark, output_dir).select(
        *AREA_FEED_HOUR_KEYS, inline("measures"), "response_id"
    )


def price_band_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the first morning price band for the next day and the first midday band for two days ahead."""
    output_dir = new_temp_path(spark, "price-bands")
    loads.capture_price_bands(spark, data_dir, output_dir)
    snapshots = loads.read_all(spark, output_dir, loads.PRICE_BANDS.values())
    return snapshots.drop("delivery_day", "response_id", "position").withColumnRenamed(
        "fetched_at", "captured_at"
    )


def pinned_forecast_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day's late-morning issue of five forecasts into a wide table and return it."""
    output_dir = new_temp_path(spark, "pinned-forecasts")
    loads.load_pinned_forecasts(spark, data_dir, output_dir)
    return loads.PINNED_PANEL.read(spark, output_dir)


def ensemble_demand_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the archived demand ensembles into one table per lead day and return the union of all five."""
    output_dir = new_temp_path(spark, "ensembles")
    loads.load_ensembles(spark, data_dir, output_dir)
    return loads.read_all(spark, output_dir, loads.ENSEMBLE_TABLES.values())


def vendor_measures_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every measure of every vendor response in long format, with names sanitized for storage."""
    return vendor.vendor_measures(read_table(spark, data_dir, "vendor_responses"))


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand and wind forecast error metrics by lead time."""
    return vintages.forecast_error_by_lead(
        *read_tables(spark, data_dir, "forecast_vintages", "market_hours")
    )


def approx_forecast_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the actual-to-forecast ratio by feed and lead day, across all areas."""
    return vintages.approx_error_bands(
        *read_tables(spark, data_dir, "forecast_vintages", "market_hours")
    )


def forecast_known_at_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecasts for each day-ahead price hour as of gate closure (noon the day before)."""
    return vintages.latest_forecast_at_gate_closure(
        *read_tables(spark, data_dir, "forecast_vintages", "market_hours")
    )


def forecast_revision_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the changes between consecutive forecast issues."""
    return vintages.revision_steps(read_table(spark, data_dir, "forecast_vintages"))


def missing_pinned_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pinned issues that were not received, each with the nearest received issue."""
    return vintages.missing_pinned_issues(
        *read_tables(spark, data_dir, "load_runs", "forecast_vintages")
    )


def ensemble_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the two demand ensembles against actual consumption, by lead day."""
    issues = vendor.ensemble_issues(
        vendor.ensemble_members(read_table(spark, data_dir, "forecast_archives"))
    )
    market_tables = read_tables(spark, data_dir, "market_hours", "market_responses")
    return vintages.ensemble_band_coverage(
        vendor.ensemble_demand_by_lead(issues), *market_tables
    )


def price_band_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the price band snapshots against day-ahead clearing prices."""
    responses, market_hours = read_tables(
        spark, data_dir, "vendor_responses", "market_hours"
    )
    return vintages.price_band_accuracy(
        vendor.price_band_snapshots(responses), market_hours
    )


def demand_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear bias correction to the demand forecasts, per area and lead day."""
    return least_squares.fit_demand_bias_correction(
        *read_tables(spark, data_dir, "forecast_vintages", "market_hours")
    )
