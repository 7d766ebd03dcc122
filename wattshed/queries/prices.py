"""Queries for prices, imbalance costs, and the day-ahead supply and demand curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wattshed.jobs.curves import CURVES, load_curves, sweep_curves
from wattshed.keys import AREA_HOUR_KEYS
from wattshed.plans import curves, outages, prices
from wattshed.sources.tables import read_table, read_tables
from wattshed.workspace import new_temp_path


def price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marginal price and its spread over the day-ahead price, for every day-ahead hour."""
    return prices.price_spread(read_table(spark, data_dir, "market_hours"))


def imbalance_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous periods in which an area stayed in deficit, surplus or balance."""
    return prices.imbalance_spells(read_table(spark, data_dir, "market_hours"))


def imbalance_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate imbalance volume and cost by area, week and peak band, with subtotals."""
    return prices.imbalance_cost_rollup(read_table(spark, data_dir, "market_hours"))


def renewable_capture_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly day-ahead capture price of forecast wind, solar and hydro output."""
    return prices.renewable_capture_prices(
        *read_tables(spark, data_dir, "forecast_hours", "market_hours")
    )


def supply_demand_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the curve runs to the stored curves and return the table's control totals per area and hour."""
    output_dir = new_temp_path(spark, "curves")
    load_curves(spark, data_dir, output_dir)
    sums = [F.sum(name).alias(f"{name}_sum") for name in ("price", "supply", "demand")]
    return (
        CURVES.read(spark, output_dir)
        .groupBy(*AREA_HOUR_KEYS)
        .agg(count("*").alias("n_points"), *sums)
    )


def curve_retention_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete expired days and duplicate points from the stored curves and return the counts per area and day."""
    return sweep_curves(spark, data_dir, new_temp_path(spark, "curves"))


def curve_clearing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intersection of each hour's supply and demand curves, with the published day-ahead price."""
    return curves.clearing_points(
        *read_tables(spark, data_dir, "curve_points", "market_hours")
    )


def curve_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every hourly curve onto a common price grid, so that hours and areas can be compared."""
    return curves.price_grid(read_table(spark, data_dir, "curve_points"))


def outage_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much lower each hour's clearing price would have been without that day's outages."""
    points, notices = read_tables(spark, data_dir, "curve_points", "outage_notices")
    return curves.outage_price_impact(points, outages.daily_outage(notices))


def approx_curve_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of curve prices per area and peak band."""
    return curves.approx_price_quantiles(read_table(spark, data_dir, "curve_points"))
