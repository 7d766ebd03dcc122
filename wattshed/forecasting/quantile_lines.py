"""Linear quantile regression of the price spread on system direction, using a cutting-plane method.

The pinball loss is convex in the centred intercept (``height``) and the slope. Each fit tracks a polygonal search
region of parameters that could still improve on its best solution. Each iteration scores candidates sampled across
that polygon per block and sums the results; each candidate's loss and gradient then exclude a half-plane. One
candidate is the centroid, so every iteration removes at least four ninths of the polygon, and usually 99%. An empty
polygon guarantees that the best solution is within tolerance of the optimum.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    explode,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from wattshed.functions.numbers import has_multiple_values
from wattshed.keys import AREA_KEYS
from wattshed.operators.joins import salted_join
from wattshed.operators.reshape import union_by_name
from wattshed.operators.windows import time_block
from wattshed.plans.series import pivot_non_null_amounts
from wattshed.workspace import materialize, scratch_tables

SPREAD_QUANTILE_PCTS = (5, 50, 95)
NUM_CANDIDATES = 128

_FIT_KEYS = ["area_id", "quantile_pct"]
_SUM_COLUMNS = ["loss", "by_height", "by_slope"]
_LOSS_TOLERANCE = 1e-5
_EPSILON = 1e-9
_INVERSE_GOLDEN_RATIO = (5**0.5 - 1) / 2
_INITIAL_POLYGON = [-1.0, -1.0, 1.0, -1.0, 1.0, 1.0, -1.0, 1.0]


def fit_spread_quantiles(market_hours: DataFrame) -> DataFrame:
    """Fit low, median and high quantiles of the spread (marginal minus day-ahead price) on net imbalance, per area."""
    pairs = pivot_non_null_amounts(market_hours, "net", "smf", "ptf").select(
        *AREA_KEYS,
        time_block("ts").alias("block"),
        col("net").alias("x"),
        (col("smf") - col("ptf")).alias("y"),
    )
    return fit_quantile_lines(pairs, SPREAD_QUANTILE_PCTS)


def fit_quantile_lines(pairs: DataFrame, quantile_pcts: Sequence[int]) -> DataFrame:
    """Regress ``y`` on ``x`` per area and quantile, minimising the mean pinball loss over all of the area's pairs.

    ``block`` partitions an area's pairs into chunks of bounded size; only their partial sums are combined.
    """
    with scratch_tables(pairs.sparkSession) as stage:
        grouped = pairs.groupBy(*AREA_KEYS, "block").agg(
            sort_array(collect_list(struct("x", "y"))).alias("pairs")
        )
        blocks = stage(grouped.select(*AREA_KEYS, "block", "pairs.x", "pairs.y"))
        fits, converged = stage(_initialize_fits(blocks, quantile_pcts)), []
        while not converged or not fits.isEmpty():
            fits = stage(
                fits.join(_evaluate_candidates(blocks, fits), _FIT_KEYS).mapInPandas(
                    _narrow_search_regions, fits.schema
                )
            )
            converged.append(fits.where("size(polygon) = 0"))
            fits = fits.where("size(polygon) > 0")
        intercept = (
            col("y_mean") + col("height") - col("slope") * col("x_mean")
        ).alias("intercept")
        return materialize(
            union_by_name(converged).select(
                *_FIT_KEYS, "n_pairs", intercept, "slope", "mean_loss"
            ),
            "lines",
        )


def _initialize_fits(blocks: DataFrame, quantile_pcts: Sequence[int]) -> DataFrame:
    """Build the initial search state for each area and quantile.

    Polygon coordinates are in units of ``reach``, the bounds on height and slope. Any line outside those bounds
    has a higher loss than the constant fit at the mean.
    """
    level = col("quantile_pct") / 100
    max_height = col("y_spread") * (1 + 1 / least(level, 1 - level))
    x_scale = when(
        has_multiple_values("x"), try_divide(var_pop("x"), F.max("x") - F.min("x"))
    )
    means = [avg(name).alias(f"{name}_mean") for name in "xy"]
    return (
        blocks.select(*AREA_KEYS, inline(arrays_zip("x", "y")))
        .groupBy(*AREA_KEYS)
        .agg(
            count("*").alias("n_pairs"),
            *means,
            stddev_pop("y").alias("y_spread"),
            x_scale.alias("run"),
        )
        .withColumn("quantile_pct", explode(lit(list(quantile_pcts))))
        .withColumn(
            "reach", array(max_height, zeroifnull(try_divide(2 * max_height, "run")))
        )
        .withColumns(
            {
                "polygon": lit(_INITIAL_POLYGON),
                "height": lit(0.0),
                "slope": lit(0.0),
                "mean_loss": lit(np.inf),
            }
        )
    )


def _evaluate_candidates(blocks: DataFrame, fits: DataFrame) -> DataFrame:
    schema = "area_id bigint, quantile_pct int, " + ", ".join(
        f"{name} array<double>" for name in _SUM_COLUMNS
    )
    return (
        salted_join(blocks, fits, AREA_KEYS, salt="block")
        .mapInPandas(_score_blocks, schema)
        .select(
            *_FIT_KEYS, posexplode(arrays_zip(*_SUM_COLUMNS)).alias("trial", "sums")
        )
        .groupBy(*_FIT_KEYS, "trial")
        .agg(*[F.sum(f"sums.{name}").alias(name) for name in _SUM_COLUMNS])
        .groupBy(*_FIT_KEYS)
        .agg(sort_array(collect_list(struct("trial", *_SUM_COLUMNS))).alias("trials"))
        .select(*_FIT_KEYS, *[f"trials.{name}" for name in _SUM_COLUMNS])
    )


def _score_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def score_block(block: Any) -> tuple:
        heights, slopes = (_generate_candidates(block.polygon) * block.reach).T
        x = block.x - block.x_mean
        residuals = block.y - block.y_mean - heights[:, None] - slopes[:, None] * x
        subgradients = block.quantile_pct / 100 - (residuals < 0)
        return (
            block.area_id,
            block.quantile_pct,
            (subgradients * residuals).sum(axis=1),
            -subgradients.sum(axis=1),
            -subgradients @ x,
        )

    for batch in batches:
        yield pd.DataFrame(
            map(score_block, batch.itertuples()), columns=[*_FIT_KEYS, *_SUM_COLUMNS]
        )


def _narrow_search_regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def update_fit(fit: Any) -> tuple:
        candidates = _generate_candidates(fit.polygon)
        losses = fit.loss / fit.n_pairs
        gradients = (
            np.column_stack([fit.by_height, fit.by_slope]) * fit.reach / fit.n_pairs
        )
        best = min(
            (fit.mean_loss, fit.height, fit.slope),
            (losses.min(), *candidates[losses.argmin()] * fit.reach),
        )
        loss_threshold = best[0] - _LOSS_TOLERANCE - _EPSILON * fit.y_spread
        return *best, _clip_polygon(
            fit.polygon,
            gradients,
            loss_threshold - losses + (gradients * candidates).sum(axis=1),
        )

    for batch in batches:
        updates = pd.DataFrame(
            map(update_fit, batch.itertuples()),
            columns=["mean_loss", "height", "slope", "polygon"],
        )
        yield batch.drop(columns=_SUM_COLUMNS).assign(**updates)


def _generate_candidates(polygon: np.ndarray) -> np.ndarray:
    """Return a convex polygon's centroid, plus points sampled evenly over the triangle fan around its vertex mean."""
    centre = polygon.reshape(-1, 2).mean(axis=0)
    starts = polygon.reshape(-1, 2) - centre
    ends = np.roll(starts, -1, axis=0)
    areas = (
        np.abs(starts[:, 0] * ends[:, 1] - starts[:, 1] * ends[:, 0])
        + np.finfo(float).tiny
    )
    weights = areas / areas.sum()
    sample_idx = np.arange(1, NUM_CANDIDATES)
    edge_idx, fraction = np.divmod(
        np.interp(
            sample_idx * _INVERSE_GOLDEN_RATIO % 1,
            np.r_[0, weights.cumsum()],
            range(len(weights) + 1),
        ),
        1,
    )
    edge_points = (
        starts[edge_idx.astype(int)] * (1 - fraction[:, None])
        + ends[edge_idx.astype(int)] * fraction[:, None]
    )
    return centre + np.vstack(
        [
            weights @ (starts + ends) / 3,
            edge_points * np.sqrt(sample_idx / NUM_CANDIDATES)[:, None],
        ]
    )


def _clip_polygon(
    polygon: np.ndarray, normals: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Clip a convex polygon to the half-planes ``normal . point < limit``, most violated constraint first."""
    vertices = polygon.reshape(-1, 2)
    limits = limits.copy()
    while len(vertices) and (violations := vertices @ normals.T - limits).max() >= 0:
        cut_idx = violations.max(axis=0).argmax()
        cut_violations, limits[cut_idx], clipped = violations[:, cut_idx], np.inf, []
        for vertex, next_vertex, violation, next_violation in zip(
            vertices,
            np.roll(vertices, -1, axis=0),
            cut_violations,
            np.roll(cut_violations, -1),
        ):
            if violation < 0:
                clipped.append(vertex)
            if (violation < 0) != (next_violation < 0):
                clipped.append(
                    vertex
                    + (next_vertex - vertex) * violation / (violation - next_violation)
                )
        vertices = np.array(clipped)
    return vertices.ravel()
