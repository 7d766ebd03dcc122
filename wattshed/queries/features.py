"""Queries for the system direction feature table and its intermediate datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattshed.jobs.actuals import refresh_price_features
from wattshed.plans import features
from wattshed.plans.features import ModelInputs
from wattshed.sources.tables import read_table, read_tables
from wattshed.workspace import new_temp_path


def generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine six stored forecasts into hourly demand, wind, hydro and solar."""
    return features.generation_mix(read_table(spark, data_dir, "forecast_hours"))


def system_direction_splice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settled system direction, extended with the published hours of the live feed."""
    return features.system_direction_splice(
        *read_tables(spark, data_dir, "market_hours", "market_responses")
    )


def hourly_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join forecasts, prices, outages, system direction and calendars onto the day-ahead price hours."""
    return features.hourly_model_frame(ModelInputs.read(spark, data_dir))


def imbalance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly feature table: residual demand, calendar flags, lags and rolling means."""
    return features.imbalance_features(ModelInputs.read(spark, data_dir))


def clock_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's lags and rolling means by time rather than row offset, so gaps do not shift them."""
    return features.clock_lag_features(read_table(spark, data_dir, "market_hours"))


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price features, update them with revised marginal prices and return the changed rows."""
    return refresh_price_features(
        spark, data_dir, new_temp_path(spark, "price-features")
    )


def feature_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each numeric feature with system direction, per area."""
    return features.feature_target_correlations(imbalance_features(spark, data_dir))
