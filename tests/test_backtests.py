"""Tests for the backtest protocol that every model must follow and the job that publishes its results."""

import csv
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from tests.support import make_ts, collect_sorted_rows
from wattshed.forecasting.ridge import covariate_ridge
from wattshed.keys import TARGET
from wattshed.queries import features, models
from wattshed.sources.tables import read_table


def get_labelled_hours(features_df):
    hours = features_df.select("area_id", "ts", TARGET).toPandas().dropna()
    return hours.assign(
        held_out=hours.ts
        > hours.groupby("area_id").ts.transform("max") - timedelta(hours=72)
    )


def reference_network_outputs(weights, context, target_row, horizon):
    mean = context.mean()
    scale = np.sqrt(context.var(ddof=0) + 1)
    hidden_state = np.zeros(len(weights["state"]))
    for scaled_row in ((context - mean) / scale).fillna(0).to_numpy():
        hidden_state = np.tanh(weights["state"] @ [*scaled_row, *hidden_state, 1])
    future_covariates = (
        ((target_row - mean) / scale)
        .fillna(0)
        .mask(context.columns.str.startswith(TARGET), 0)
    )
    outputs = weights[f"head_{horizon}"] @ [
        *hidden_state,
        *np.tanh(weights["ahead"] @ [*future_covariates, 1]),
        1,
    ]
    return outputs * scale[TARGET] + mean[TARGET]


def make_forecasts_df(spark, *areas):
    """Build a forecasts DataFrame from one list of ``(actual, ten quantiles)`` pairs per area."""
    rows = [
        (
            area_id,
            1,
            make_ts(1, hour),
            float(actual),
            float(quantiles[0]),
            [float(value) for value in quantiles],
        )
        for area_id, pairs in enumerate(areas)
        for hour, (actual, quantiles) in enumerate(pairs)
    ]
    return spark.createDataFrame(
        rows,
        "area_id int, horizon int, ts timestamp_ntz, actual double, prediction double, forecast array<double>",
    )


def test_ridge_ranks_first_on_leaderboard(spark, sample_dir):
    top_models_df = models.model_leaderboard(spark, sample_dir).where("rank_no = 1")
    assert collect_sorted_rows(top_models_df, "model") == [("covariate_ridge",)] * 5
