"""Distributed per-group ridge regression, and the quantile model of system direction built on it."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    last,
    percentile_approx,
    transform,
    zeroifnull,
)

from wattshed.forecasting.protocol import HORIZONS, as_forecasts, rolling_origins
from wattshed.functions.calendar import daily_harmonics
from wattshed.functions.evaluation import evaluate_once
from wattshed.keys import AREA_KEYS, AREA_HORIZON_KEYS, TARGET
from wattshed.operators.joins import salted_join
from wattshed.operators.quantiles import QUANTILE_LEVELS
from wattshed.operators.windows import LookbackWindow
from wattshed.plans.features import DAY, MARKET_FEATURES, TARGET_MEANS, WEEK
from wattshed.workspace import materialize

MIN_TRAINING_HOURS = WEEK

_LOOKBACK = LookbackWindow(AREA_KEYS, "hour_no", reach=DAY + max(HORIZONS))
_MIN_VARIANCE = 1e-10


def fit_ridge(
    examples: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    penalties: Mapping[str, float],
) -> DataFrame:
    """Regress ``label_col`` per group on the standardised features named in ``penalties``; nulls are mean-imputed.

    Each batch is pre-aggregated to one Gram matrix per group and only those are shuffled, so groups can be
    arbitrarily large. Returns ``group_cols``, ``intercept``, ``centres`` and ``weights``.
    """
    group_cols, feature_cols = list(group_cols), list(penalties)
    key_schema = examples.select(*group_cols).schema.toDDL()

    def compute_gram_matrices(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch[[*feature_cols, label_col]].to_numpy(dtype=float)
            not_null = ~np.isnan(values)
            design = np.hstack([np.where(not_null, values, 0.0), not_null])
            group_indices = list(batch.groupby(group_cols).indices.values())
            gram_matrices = [
                (design[rows].T @ design[rows]).ravel() for rows in group_indices
            ]
            yield batch[group_cols].iloc[[rows[0] for rows in group_indices]].assign(
                products=gram_matrices
            )

    def solve_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 2 * (len(feature_cols) + 1)
        gram_matrix = np.zeros((size, size))
        for batch in batches:
            gram_matrix += (
                batch["products"]
                .flatten()
                .to_numpy()
                .reshape(-1, size, size)
                .sum(axis=0)
            )
            group_key = {key: batch[key][:1] for key in group_cols}
        means, weights = _solve_ridge(gram_matrix, np.array([*penalties.values()]))
        yield pa.record_batch(
            group_key
            | {"intercept": means[-1:], "centres": [means[:-1]], "weights": [weights]}
        )

    return (
        examples.select(*group_cols, *feature_cols, label_col)
        .mapInPandas(compute_gram_matrices, f"{key_schema}, products array<double>")
        .groupBy(*group_cols)
        .applyInArrow(
            solve_group,
            f"{key_schema}, intercept double, centres array<double>, weights array<double>",
        )
    )


def predict_ridge(feature_cols: Sequence[str]) -> Column:
    """Return the prediction for a row that has been joined to its group's :func:`fit_ridge` output."""
    terms = [
        expr(f"coalesce(weights[{i}] * (`{name}` - centres[{i}]), 0)")
        for i, name in enumerate(feature_cols)
    ]
    return reduce(add, terms, col("intercept"))


def covariate_ridge(history: DataFrame, penalty: float = 1000.0) -> DataFrame:
    """Forecast from the feature table with one regression per area and horizon, plus training residual quantiles.

    Market and calendar features are taken at the target hour; features derived from system direction are taken
    at the forecast origin. Areas with less than a week of training hours are excluded.
    """
    training_stats = (
        history.where(~col("is_validation"))
        .groupBy(*AREA_KEYS)
        .agg(
            count("*").alias("n_hours"),
            avg(TARGET).alias("usual"),
            _approx_quantiles(col(TARGET)).alias("usual_spread"),
        )
    )
    examples = materialize(_build_examples(history), "examples")
    feature_cols = [
        name
        for name in examples.columns
        if name not in (*AREA_HORIZON_KEYS, "ts", "is_validation", TARGET)
    ]
    training = examples.where(~col("is_validation"))
    validation = examples.where("is_validation")

    # Adjacent hours are highly autocorrelated, so a few weeks of data give a small effective sample size. Only the
    # last observation is lightly penalised; all other features are strongly regularised.
    penalties = dict.fromkeys(feature_cols, penalty) | {"last_known": 1.0}
    fits = materialize(
        fit_ridge(training, AREA_HORIZON_KEYS, TARGET, penalties), "ridge"
    )
    residual_quantiles = (
        salted_join(training, fits, AREA_HORIZON_KEYS)
        .select(
            *AREA_HORIZON_KEYS,
            evaluate_once(col(TARGET) - predict_ridge(feature_cols)).alias("residual"),
        )
        .groupBy(*AREA_HORIZON_KEYS)
        .agg(_approx_quantiles(col("residual")).alias("offsets"))
    )
    # Gaps can leave a horizon with no training examples; fall back to the area's training mean and quantiles.
    predictions = (
        validation.join(
            training_stats.where(col("n_hours") >= MIN_TRAINING_HOURS), AREA_KEYS
        )
        .join(fits, AREA_HORIZON_KEYS, "left")
        .join(residual_quantiles, AREA_HORIZON_KEYS, "left")
        .withColumn("prediction", coalesce(predict_ridge(feature_cols), "usual"))
        .withColumn(
            "offsets",
            coalesce("offsets", transform("usual_spread", lambda q: q - col("usual"))),
        )
    )
    return as_forecasts(predictions, col("prediction"), col("offsets"))


def _build_examples(history: DataFrame) -> DataFrame:
    """Build one row per target hour and horizon, with the features available at its forecast origin."""
    trailing_day = _LOOKBACK.frame(DAY, 1)
    trailing_features = {
        "last_known": last(TARGET).over(trailing_day),
        "day_mean": avg(TARGET).over(trailing_day),
        "last_residual_demand": last("demand_renewable_diff").over(trailing_day),
    }
    padded = _LOOKBACK.pad(history).withColumns(
        {**trailing_features, "yesterday": _LOOKBACK.lag(TARGET, DAY)}
    )
    origin_cols = [*trailing_features, *TARGET_MEANS]
    return (
        rolling_origins(padded, _LOOKBACK, origin_cols)
        .select(
            *AREA_HORIZON_KEYS,
            "ts",
            "is_validation",
            TARGET,
            *[f"at_origin.{name}" for name in origin_cols],
            "yesterday",
            *MARKET_FEATURES,
            "week_part_saturday",
            "week_part_sunday",
            "is_holiday",
            zeroifnull("is_fasting").alias("is_fasting"),
        )
        .withColumns(daily_harmonics("ts"))
    )


def _approx_quantiles(value: Column) -> Column:
    return percentile_approx(value, QUANTILE_LEVELS)


def _solve_ridge(
    gram_matrix: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and label means, and the feature weights, from the Gram matrix of ``[values, not_null]``."""
    k = len(gram_matrix) // 2
    sums = np.diag(gram_matrix[:k, k:])
    counts = np.diag(gram_matrix[k:, k:])
    sum_squares = np.diag(gram_matrix[:k, :k])
    means = sums / np.maximum(counts, 1)
    centring = np.vstack([np.eye(k), -np.diag(means)])
    scatter = centring.T @ gram_matrix @ centring
    centred_sum_squares = np.diag(scatter)
    non_constant = np.flatnonzero(
        centred_sum_squares[:-1] > _MIN_VARIANCE * sum_squares[:-1]
    )
    scale = np.sqrt(centred_sum_squares[non_constant] / counts[-1])
    standardised = scatter[np.ix_(non_constant, non_constant)] / np.outer(scale, scale)
    weights = np.zeros(k - 1)
    weights[non_constant] = (
        np.linalg.solve(
            standardised + np.diag(penalties[non_constant]),
            scatter[non_constant, -1] / scale,
        )
        / scale
    )
    return means, weights
