"""Backtests, scores and forecasts of system direction, and other models of the market series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattshed.forecasting import baseline, load_shapes, protocol, recurrences, scores
from wattshed.forecasting.deficit import predict_deficit_probabilities
from wattshed.forecasting.pretrained import load_network
from wattshed.forecasting.quantile_lines import fit_spread_quantiles
from wattshed.forecasting.ridge import covariate_ridge
from wattshed.jobs.backtest import (
    FEATURE_TOTALS,
    RESULT,
    SCORECARDS,
    export_baseline,
    run_backtest,
)
from wattshed.jobs.end_to_end import load_and_backtest, load_model_inputs
from wattshed.keys import TARGET
from wattshed.operators.filters import compute_fetch_cutoffs
from wattshed.plans.series import pivot_market_feeds, get_stored_direction
from wattshed.queries import features
from wattshed.sources.tables import read_table, read_tables
from wattshed.workspace import materialize, new_temp_path


def imbalance_backtest_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features, run and export a three-day backtest, and return the best quantile per horizon."""
    output_dir = new_temp_path(spark, "backtest")
    run_backtest(spark, data_dir, output_dir)
    return SCORECARDS.read(spark, output_dir).drop("model")


def load_to_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fetches in two batches, backtest on the loaded tables, and return the scorecard and feature totals."""
    output_dir = new_temp_path(spark, "load-and-backtest")
    for cutoff in compute_fetch_cutoffs(
        read_table(spark, data_dir, "market_responses"), parts=2
    )[:-1]:
        load_model_inputs(spark, data_dir, output_dir, cutoff)
    load_and_backtest(spark, data_dir, output_dir)
    return (
        SCORECARDS.read(spark, output_dir)
        .drop("model")
        .join(FEATURE_TOTALS.read(spark, output_dir), RESULT)
    )


def backtest_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the split of each area's price hours into training, three-day validation and unlabelled future sets."""
    hours = pivot_market_feeds(
        read_table(spark, data_dir, "market_hours"), "ptf", "net", required=["ptf"]
    )
    return protocol.split_summary(hours.withColumnRenamed("net", TARGET))


def baseline_quantile_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return same-hour-yesterday quantile forecasts up to five hours ahead from every hour of the last three days."""
    return protocol.long_forecasts(_run_baseline_backtest(spark, data_dir))


def quantile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R squared for each baseline quantile, per horizon."""
    return scores.quantile_scores(_run_baseline_backtest(spark, data_dir))


def best_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline quantile with the lowest error per area and horizon, with its scores."""
    return scores.best_quantiles(_run_baseline_backtest(spark, data_dir))


def quantile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the empirical and nominal coverage of the baseline quantiles and compute their pinball loss."""
    return scores.calibration(_run_baseline_backtest(spark, data_dir))


def walk_forward_quantile_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest over the full history, scoring each day with the previous day's best quantile."""
    forecasts = protocol.backtest(
        _read_direction(spark, data_dir),
        baseline.seasonal_baseline,
        validation_hours=None,
    )
    return scores.walk_forward_choice(forecasts)


def horizon_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the baseline backtest as CSV, one export per horizon, and read the exports back."""
    exported = export_baseline(spark, data_dir, new_temp_path(spark, "export"))
    return exported.select(
        "area_id",
        "horizon",
        "ts",
        "folder",
        "export_name",
        "predictions",
        *protocol.QUANTILE_COLUMNS,
    )


def next_hours_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantile forecasts for the five hours after each area's last published hour."""
    return baseline.next_hours_forecast(
        features.system_direction_splice(spark, data_dir)
    )


def covariate_quantile_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a three-day backtest of a ridge quantile model trained on each area's feature table."""
    forecasts = protocol.backtest(
        _materialize_features(spark, data_dir), covariate_ridge
    )
    return protocol.long_forecasts(forecasts).drop("prediction")


def pretrained_quantile_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a three-day backtest of the pretrained network, using all of an area's feature rows up to the origin."""
    network = load_network(read_table(spark, data_dir, "network_weights"))
    return protocol.long_forecasts(
        network(
            protocol.hold_out(_materialize_features(spark, data_dir), unlabelled=True)
        )
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline and ridge models on the same hours and rank them per horizon."""
    history = protocol.hold_out(_materialize_features(spark, data_dir))
    return scores.leaderboard(
        {
            model.__name__: model(history)
            for model in (baseline.seasonal_baseline, covariate_ridge)
        }
    )


def direction_sign_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a deficit in each validation hour, using one model trained across all areas."""
    return predict_deficit_probabilities(
        *read_tables(spark, data_dir, "market_hours", "forecast_hours")
    )


def smoothed_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to system direction, tuned per area."""
    return recurrences.tune_smoothing(_read_direction(spark, data_dir))


def recursive_direction_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast system direction one day ahead recursively, using each hour's prediction as input to the next."""
    return recurrences.recursive_forecast(_read_direction(spark, data_dir))


def spread_quantile_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit lower, middle and upper quantile regressions of the price spread on system direction, per area."""
    return fit_spread_quantiles(read_table(spark, data_dir, "market_hours"))


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the daily load profiles of all areas into four day types."""
    return load_shapes.cluster_profiles(
        load_shapes.build_daily_profiles(read_table(spark, data_dir, "market_hours"))
    )


def _read_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_stored_direction(read_table(spark, data_dir, "market_hours"))


def _run_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return protocol.backtest(
        _read_direction(spark, data_dir), baseline.seasonal_baseline
    )


def _materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(features.imbalance_features(spark, data_dir), "features")
