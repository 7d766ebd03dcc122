"""Logistic regression, pooled across all areas, that predicts the probability of a deficit in each hour."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, last, lit, tanh, try_divide

from wattshed.forecasting.protocol import hold_out
from wattshed.functions.calendar import daily_harmonics
from wattshed.keys import AREA_KEYS, AREA_HOUR_KEYS, TARGET
from wattshed.operators.windows import LookbackWindow
from wattshed.plans.features import DAY, WEEK
from wattshed.plans.series import pivot_forecast_feeds, pivot_market_feeds
from wattshed.workspace import materialize

_LOOKBACK = LookbackWindow(AREA_KEYS, "hour_no", reach=WEEK)
_DAY_AHEAD_FEEDS = ("ptf", "demand", "wind")
_FEATURE_CLIP_LIMIT = 5.0


def predict_deficit_probabilities(
    market_hours: DataFrame, forecast_hours: DataFrame, penalty: float = 0.001
) -> DataFrame:
    """Train on all areas' training hours and predict the deficit ``probability`` of each validation hour.

    Falls back to 0.5 if the training set is empty, and to the constant label if it has only one class.
    """
    hours = pivot_market_feeds(market_hours, "net", "ptf").withColumnRenamed(
        "net", TARGET
    )
    history = hold_out(hours).join(
        pivot_forecast_feeds(forecast_hours, "demand", "wind"), AREA_HOUR_KEYS, "left"
    )
    featurized = _LOOKBACK.with_columns(
        history, {"inputs": _build_features(), "is_deficit": col(TARGET) > 0}
    )
    materialized = materialize(
        featurized.select(*AREA_HOUR_KEYS, "is_validation", "is_deficit", "inputs"),
        "deficit-examples",
    )
    examples = materialized.withColumns(
        {
            "features": array_to_vector("inputs"),
            "label": col("is_deficit").cast("double"),
        }
    )
    training = examples.filter(~col("is_validation"))
    validation = examples.filter("is_validation")
    deficit_rate = training.agg(avg("label")).first()[0]
    if deficit_rate in (None, 0.0, 1.0):
        fallback = lit(0.5 if deficit_rate is None else deficit_rate)
        return validation.select(
            *AREA_HOUR_KEYS, "is_deficit", fallback.alias("probability")
        )

    model = LogisticRegression(
        family="binomial", regParam=penalty, maxIter=50, tol=1e-5
    ).fit(training)
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(validation).select(
        *AREA_HOUR_KEYS, "is_deficit", probability
    )


def _build_features() -> Column:
    """Build the features known before each hour, scaled by the area's recent history to make areas comparable."""
    target_scale = _LOOKBACK.mean_of_known(F.abs(TARGET), WEEK)
    lag_features = [
        last(TARGET).over(_LOOKBACK.frame(DAY, 1)),
        *[_LOOKBACK.lag(TARGET, hours) for hours in (1, 2, DAY, DAY + 1)],
        *[_LOOKBACK.mean_of_known(col(TARGET), hours) for hours in (DAY, WEEK)],
    ]
    ramps = [
        try_divide(
            col(name) - _LOOKBACK.lag(name, 1),
            _LOOKBACK.mean_of_known(F.abs(name), DAY),
        )
        for name in _DAY_AHEAD_FEEDS
    ]
    scaled = [*[try_divide(value, target_scale) for value in lag_features], *ramps]
    clipped = [
        _FEATURE_CLIP_LIMIT * tanh(coalesce(value, lit(0.0)) / _FEATURE_CLIP_LIMIT)
        for value in scaled
    ]
    return array(*clipped, *daily_harmonics("ts").values())
