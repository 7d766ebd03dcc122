"""Day-ahead supply and demand curves. Computed with aggregations, so a full curve is never collected into one row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    to_date,
    when,
)

from wattshed.functions.calendar import peak_band
from wattshed.keys import AREA_HOUR_KEYS
from wattshed.operators.filters import filter_not_null
from wattshed.operators.joins import disable_broadcast, salted_join
from wattshed.operators.partitions import spread_rows
from wattshed.operators.quantiles import approx_quantiles
from wattshed.plans.series import pivot_market_feeds

PRICE_GRID = tuple(range(0, 3001, 250))

_VOLUME_TOLERANCE = 1e-6


def clearing_points(curve_points: DataFrame, market_hours: DataFrame) -> DataFrame:
    """Return each hour's lowest price at which supply covers demand, joined with the published day-ahead price."""
    price = col("price")
    supply = col("supply")
    demand = col("demand")
    clearing_point = F.min(when(supply >= demand, struct(price, -demand, demand)))
    return (
        _filter_complete_points(curve_points)
        .distinct()
        .groupBy(*AREA_HOUR_KEYS)
        .agg(
            count("*").alias("n_points"),
            clearing_point["price"].alias("clearing_price"),
            clearing_point["demand"].alias("cleared_volume"),
        )
        .join(pivot_market_feeds(market_hours, "ptf"), AREA_HOUR_KEYS, "left")
    )


def price_grid(curve_points: DataFrame, grid: Sequence[int] = PRICE_GRID) -> DataFrame:
    """Resample each hourly curve onto a common price grid, treating it as a step function.

    Supply comes from the nearest price at or below a grid price, demand from the nearest at or above it.
    """
    price = col("price")
    grid_points = [
        struct(
            lit(grid_price).alias("grid_price"),
            max_by("supply", when(price <= grid_price, price)).alias("supply"),
            min_by("demand", when(price >= grid_price, price)).alias("demand"),
        )
        for grid_price in grid
    ]
    return (
        _filter_complete_points(spread_rows(curve_points, AREA_HOUR_KEYS))
        .groupBy(*AREA_HOUR_KEYS, "price")
        .agg(F.max("supply").alias("supply"), F.max("demand").alias("demand"))
        .groupBy(*AREA_HOUR_KEYS)
        .agg(array(*grid_points).alias("readings"))
        .select(*AREA_HOUR_KEYS, inline("readings"))
        .withColumn("excess_supply", col("supply") - col("demand"))
    )


def outage_price_impact(curve_points: DataFrame, daily_outage: DataFrame) -> DataFrame:
    """Compute how much lower each hour's clearing price would be if the day's unavailable capacity were offered."""
    price = col("price")
    supply = col("supply")
    demand = col("demand")
    clears_if_restored = supply + col("failure_mw") > demand - _VOLUME_TOLERANCE
    points = _filter_complete_points(curve_points).withColumn(
        "failure_day", to_date("ts")
    )
    # Outage notices may span years and curves only weeks, so drop unmatched days before salting replicates them.
    curve_days = curve_points.select(
        "area_id", to_date("ts").alias("failure_day")
    ).distinct()
    outages = filter_not_null(daily_outage, "failure_mw").join(
        disable_broadcast(curve_days), curve_days.columns, "left_semi"
    )
    return (
        salted_join(points, outages, curve_days.columns, salt=spark_partition_id())
        .groupBy(*AREA_HOUR_KEYS, "failure_mw")
        .agg(
            F.min(when(supply >= demand, price)).alias("clearing_price"),
            F.min(when(clears_if_restored, price)).alias("restored_price"),
        )
        .withColumn("price_impact", col("clearing_price") - col("restored_price"))
    )


def approx_price_quantiles(curve_points: DataFrame) -> DataFrame:
    """Compute approximate quantiles of curve point prices per area and peak band."""
    with_band = curve_points.withColumn("band", peak_band("ts"))
    return approx_quantiles(
        with_band, ["area_id", "band"], "price", count_as="n_points"
    )


def _filter_complete_points(curve_points: DataFrame) -> DataFrame:
    measures = ("price", "supply", "demand")
    return filter_not_null(curve_points, *measures).select(*AREA_HOUR_KEYS, *measures)
