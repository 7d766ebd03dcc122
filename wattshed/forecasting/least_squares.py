"""Closed-form least-squares regressions. They need only moments, which Spark pre-aggregates before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    hour,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from wattshed.functions.numbers import root_mean_square, has_multiple_values
from wattshed.keys import AREA_HOUR_KEYS
from wattshed.operators.filters import filter_not_null
from wattshed.plans.series import pivot_non_null_amounts
from wattshed.plans.vintages import join_with_actuals
from wattshed.plans.weather import area_weather

_RESIDUAL_TOLERANCE = 1e-13


def fit_demand_bias_correction(
    vintages: DataFrame, market_hours: DataFrame
) -> DataFrame:
    """Regress consumption on forecast demand per area and lead day, reporting RMSE before and after correction.

    If a group's forecasts are constant, the slope is fixed at 1 and only the intercept is fitted.
    """
    forecast = col("forecast")
    actual = col("actual")
    covariance = when(has_multiple_values(forecast), covar_pop(forecast, actual))
    slope = coalesce(try_divide(covariance, var_pop(forecast)), lit(1.0))
    return (
        join_with_actuals(vintages, market_hours, ["demand"])
        .groupBy("area_id", "lead_day")
        .agg(
            count("*").alias("n_pairs"),
            (avg(actual) - slope * avg(forecast)).alias("intercept"),
            slope.alias("slope"),
            root_mean_square(forecast - actual).alias("rmse_before"),
            sqrt(_residual_sum_of_squares(var_pop(actual), slope * covariance)).alias(
                "rmse_after"
            ),
        )
    )


def fit_temperature_load_response(
    blocks: DataFrame, market_hours: DataFrame
) -> DataFrame:
    """Estimate each area's change in consumption in MW per degree, with hour-of-day fixed effects.

    Fitting the fixed effects is equivalent to centring both series within each hour of day and fitting one slope.
    """
    temperatures = filter_not_null(area_weather(blocks, ["temperature"]), "temperature")
    n = count("*")
    hourly_moments = (
        temperatures.join(
            pivot_non_null_amounts(market_hours, "consumption"), AREA_HOUR_KEYS
        )
        .groupBy("area_id", hour("ts"))
        .agg(
            n.alias("n"),
            when(has_multiple_values("temperature"), n * var_pop("temperature")).alias(
                "xx"
            ),
            when(
                has_multiple_values("temperature"),
                n * covar_pop("temperature", "consumption"),
            ).alias("xy"),
            (n * var_pop("consumption")).alias("yy"),
        )
    )
    slope = try_divide(F.sum("xy"), F.sum("xx"))
    return hourly_moments.groupBy("area_id").agg(
        F.sum("n").alias("n_hours"),
        slope.alias("mw_per_degree"),
        sqrt(
            _residual_sum_of_squares(F.sum("yy"), slope * F.sum("xy")) / F.sum("n")
        ).alias("rmse"),
    )


def _residual_sum_of_squares(total: Column, explained: Column) -> Column:
    """Return ``total - explained``, zeroing out floating-point error that a square root would amplify."""
    residual = total - zeroifnull(explained)
    return when(residual > _RESIDUAL_TOLERANCE * total, residual).otherwise(0.0)
