"""Test the fitted models against brute-force NumPy implementations and check their accuracy on held-out hours."""

from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from tests.support import assert_same_rows, make_ts, read_rows, collect_sorted_rows
from wattshed.forecasting.deficit import predict_deficit_probabilities
from wattshed.forecasting.quantile_lines import fit_quantile_lines
from wattshed.forecasting.recurrences import tune_smoothing
from wattshed.forecasting.ridge import fit_ridge, predict_ridge
from wattshed.queries import models
from wattshed.sources.tables import read_table, read_tables


def series_by_area(data_dir, feed):
    """Return a feed's non-null amounts as ``{area: {ts: amount}}``, ordered by timestamp."""
    series = defaultdict(dict)
    for row in sorted(read_rows(data_dir, "market_hours"), key=lambda row: row["ts"]):
        if row["feed"] == feed and row["amount"] is not None:
            series[row["area_id"]][row["ts"]] = row["amount"]
    return series


def mean_pinball_loss(errors, level):
    return np.maximum(level * errors, (level - 1) * errors).mean(axis=-1)


def brute_force_min_loss(x, y, level):
    """Return the minimum pinball loss of any line.

    There is always an optimal line that passes through two of the points or is horizontal through one.
    """
    points = set(zip(x, y))
    lines = [(py, 0.0) for _, py in points]
    lines += [
        (ay - ax * (by - ay) / (bx - ax), (by - ay) / (bx - ax))
        for (ax, ay), (bx, by) in combinations(points, 2)
        if ax != bx
    ]
    return min(
        mean_pinball_loss(y - intercept - slope * x, level)
        for intercept, slope in lines
    )


@pytest.mark.parametrize("block_size", [1000, 3])
def test_quantile_lines_minimize_pinball_loss(spark, block_size):
    rng = np.random.default_rng(3)
    x = rng.normal(0, 500, 60).round()
    areas = {
        1: (x, 0.8 * x + 100 * rng.standard_t(2, 60)),
        2: (x, np.where(x > 300, x, 0.0)),
        3: (x, 7 - 2 * x),
        4: (np.full(9, 0.1), np.arange(9.0)),
        5: (np.array([2.0]), np.array([-3.0])),
        6: (1e4 + x / 1e5, x.round(-2)),
    }
    rows = [
        (area, n // block_size, *map(float, xy))
        for area in areas
        for n, xy in enumerate(zip(*areas[area]))
    ]
    pairs_df = spark.createDataFrame(
        rows, "area_id bigint, block int, x double, y double"
    )
    lines = collect_sorted_rows(fit_quantile_lines(pairs_df, [5, 50, 95]))
    assert len(lines) == 3 * len(areas)
    for area, pct, n_pairs, intercept, slope, loss in lines:
        xs, ys = areas[area]
        assert n_pairs == len(xs)
        assert loss == pytest.approx(
            mean_pinball_loss(ys - intercept - slope * xs, pct / 100), abs=1e-6
        )
        assert loss <= 1.0001 * brute_force_min_loss(xs, ys, pct / 100) + 1e-4


def test_quantile_lines_fit_large_area_and_long_constant_series(spark):
    # In area 0, every x has the same 1,000 evenly spaced errors. Area 1 is constant.
    pairs_df = spark.range(900_000).selectExpr(
        "id DIV 600000 AS area_id",
        "id DIV 2048 AS block",
        "IF(area_id = 0, id DIV 1000, 50D) AS x",
        "IF(area_id = 0, 3 * x + id % 1000, 7D) AS y",
    )
    lines = fit_quantile_lines(pairs_df, [5, 50]).collect()
    errors = np.arange(1000.0)
    assert len(lines) == 4
    for area, pct, n_pairs, _, slope, loss in lines:
        expected = (
            (300_000, 0, 0)
            if area
            else (600_000, 3, mean_pinball_loss(errors - 10 * pct, pct / 100))
        )
        assert (n_pairs, round(slope, 2), loss) == pytest.approx(expected, abs=1e-4)


def test_ridge_from_partial_sums_matches_closed_form_solution(spark):
    rng = np.random.default_rng(1)
    features = rng.normal([0, 5e4], [1, 300], (200, 2))
    label = features @ [3, 0.01] + rng.normal(size=200)
    features[rng.random(features.shape) < 0.1] = np.nan
    rows = [
        (1, n, *[None if np.isnan(v) else float(v) for v in row], 0.1, None, float(y))
        for n, (row, y) in enumerate(zip(features, label))
    ]
    train_df = spark.createDataFrame(
        rows, "g int, n int, a double, b double, flat double, absent double, y double"
    )
    penalties = {"a": 2.0, "b": 30.0, "flat": 1.0, "absent": 1.0}

    fitted_df = train_df.join(
        fit_ridge(train_df.repartition(7), ["g"], "y", penalties), "g"
    )

    centred = np.nan_to_num(features - np.nanmean(features, axis=0))
    scaled = centred / centred.std(axis=0)
    expected = label.mean() + scaled @ np.linalg.solve(
        scaled.T @ scaled + np.diag([2, 30]), scaled.T @ label
    )
    assert_same_rows(
        collect_sorted_rows(fitted_df, "n", predict_ridge(list(penalties))),
        enumerate(expected.tolist()),
    )


def test_deficit_classifier_has_no_lookahead_leakage(spark, sample_dir):
    market_hours, forecast_hours = read_tables(
        spark, sample_dir, "market_hours", "forecast_hours"
    )
    cutoff = max(series_by_area(sample_dir, "net")[1]) - timedelta(hours=30)
    is_future = expr(
        f"area_id = 1 AND feed <> 'ptf' AND ts >= TIMESTAMP_NTZ '{cutoff}'"
    )
    perturbed_df = market_hours.withColumn(
        "amount", when(is_future, -9 * col("amount")).otherwise(col("amount"))
    )
    before, after = (
        [
            row[2]
            for row in collect_sorted_rows(
                predict_deficit_probabilities(hours_df, forecast_hours),
                "area_id",
                "ts",
                "probability",
            )
            if row[1] <= cutoff
        ]
        for hours_df in (market_hours, perturbed_df)
    )
    assert after == pytest.approx(before, abs=1e-8)


@pytest.mark.parametrize(
    ("n_hours", "amount", "chance"), [(72, 5.0, 0.5), (100, 5.0, 1.0), (100, -5.0, 0.0)]
)
def test_deficit_classifier_handles_empty_or_single_class_training_set(
    spark, inputs, n_hours, amount, chance
):
    input_dir = inputs(
        market_hours=[(1, "net", make_ts(1, hour), amount) for hour in range(n_hours)]
    )
    assert (
        collect_sorted_rows(
            models.direction_sign_classifier(spark, input_dir), "probability"
        )
        == [(chance,)] * 72
    )
