"""Backtest a pretrained recurrent network, loaded from a small weights table, on each area's full history.

The network standardises its context (the feature rows up to the forecast origin) and encodes it in time order
into a hidden state. One output head per horizon maps that state, plus the target hour's features excluding system
direction, to a point forecast and ten quantiles. Standardisation statistics differ by origin, so the context is
re-encoded for each one; all origins of an area are batched as the rows of one matrix.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattshed.forecasting.protocol import HORIZONS, Model
from wattshed.functions.clock import from_hour_number
from wattshed.keys import AREA_KEYS, AREA_HOUR_KEYS, TARGET

WEIGHT_MATRIX_NAMES = ("state", "ahead", *(f"head_{horizon}" for horizon in HORIZONS))
_NON_FEATURE_COLUMNS = (*AREA_HOUR_KEYS, "hour_no", "validation_from", "is_validation")
_OUTPUT_SCHEMA = "area_id bigint, hour_no bigint, horizon int, actual double, prediction double, forecast array<double>"


def load_network(weights: DataFrame) -> Model:
    """Build the model from the seven matrices in ``weights``. Its input history may include unlabelled hours.

    The recurrence is sequential, so each area is processed in a single task, with at most 8,784 rows per year of
    history. Output quantiles are sorted to fix quantile crossing.
    """
    rows = weights.where(col("matrix_name").isin(*WEIGHT_MATRIX_NAMES)).collect()
    matrices = {
        row.matrix_name: np.reshape(row.weights, (row.n_rows, row.n_cols))
        for row in rows
    }

    def pretrained_network(history: DataFrame) -> DataFrame:
        feature_cols = [
            name for name in history.columns if name not in _NON_FEATURE_COLUMNS
        ]

        def forecast_group(area_pdf: pd.DataFrame) -> pd.DataFrame:
            return _forecast_area(
                area_pdf.sort_values("hour_no"), feature_cols, matrices
            )

        hour_no = col("hour_no")
        horizon = col("horizon")
        time_cols = [
            from_hour_number(hour_no - horizon).alias("origin"),
            horizon,
            from_hour_number(hour_no).alias("ts"),
        ]
        outputs = (
            history.drop("ts")
            .groupBy(*AREA_KEYS)
            .applyInPandas(forecast_group, _OUTPUT_SCHEMA)
        )
        return outputs.select(
            *AREA_KEYS, *time_cols, "actual", "prediction", "forecast"
        )

    return pretrained_network


def _forecast_area(
    area_pdf: pd.DataFrame,
    feature_cols: Sequence[str],
    matrices: Mapping[str, np.ndarray],
) -> pd.DataFrame:
    def apply_layer(name: str, *inputs: np.ndarray) -> np.ndarray:
        return np.hstack(inputs) @ matrices[name][:, :-1].T + matrices[name][:, -1]

    values = area_pdf[feature_cols].to_numpy(float)
    hour_no = area_pdf["hour_no"].to_numpy()
    target_idx = feature_cols.index(TARGET)
    is_labelled = ~np.isnan(values[:, target_idx])
    is_held_out = is_labelled & area_pdf["is_validation"].to_numpy(bool)
    # An origin's context is all rows before the held-out hour that follows it, and must contain at least one label.
    context_ends = np.flatnonzero(is_held_out & (np.cumsum(is_labelled) > 1))
    window = pd.DataFrame(values).expanding()
    mean = window.mean().to_numpy()[context_ends - 1]
    scale = np.sqrt(window.var(ddof=0).to_numpy()[context_ends - 1] + 1)

    state = np.zeros((len(context_ends), len(matrices["state"])))
    for row in range(context_ends.max(initial=0)):
        active_origins = slice(np.searchsorted(context_ends, row, side="right"), None)
        standardised = np.nan_to_num(
            (values[row] - mean[active_origins]) / scale[active_origins]
        )
        state[active_origins] = np.tanh(
            apply_layer("state", standardised, state[active_origins])
        )

    covariate_mask = [not name.startswith(TARGET) for name in feature_cols]
    parts = []
    for horizon in HORIZONS:
        has_target = np.isin(hour_no[context_ends] + horizon - 1, hour_no[is_held_out])
        target_rows = np.searchsorted(
            hour_no, hour_no[context_ends[has_target]] + horizon - 1
        )
        encoded_covariates = np.tanh(
            apply_layer(
                "ahead",
                np.nan_to_num(
                    (values[target_rows] - mean[has_target]) / scale[has_target]
                )
                * covariate_mask,
            )
        )
        outputs = (
            apply_layer(f"head_{horizon}", state[has_target], encoded_covariates)
            * scale[has_target, target_idx, None]
            + mean[has_target, target_idx, None]
        )
        part = area_pdf.iloc[target_rows][["area_id", "hour_no"]].assign(
            horizon=horizon, actual=values[target_rows, target_idx]
        )
        parts.append(
            part.assign(
                prediction=outputs[:, 0], forecast=list(np.sort(outputs[:, 1:]))
            )
        )
    return pd.concat([part for part in parts if len(part)] or [pd.DataFrame()])
