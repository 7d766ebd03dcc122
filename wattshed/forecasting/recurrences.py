"""Exponential smoothing and autoregressive models of system direction. Both ignore gaps between observed hours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    element_at,
    explode,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from wattshed.functions.clock import add_hours
from wattshed.functions.numbers import is_tied_with
from wattshed.keys import AREA_KEYS, TARGET
from wattshed.operators.revisions import top_n_per_key
from wattshed.operators.windows import (
    BLOCK_LENGTH,
    LookbackWindow,
    add_row_number,
    time_block,
)

ALPHA_PCTS = (10, 20, 30, 40, 50, 60, 70, 80, 90)
MIN_EXAMPLES = 24


def tune_smoothing(
    series: DataFrame,
    alpha_pcts: Sequence[int] = ALPHA_PCTS,
    block_hours: int = BLOCK_LENGTH,
) -> DataFrame:
    """Return each area's smoothing factor with the lowest one-step-ahead RMSE, that RMSE, and the next forecast.

    Exponential smoothing is sequential but linear. Each time block is smoothed independently, initialised at
    its first value, while tracking its sensitivity to the initial level. Combining these small block
    summaries in time order gives the exact result for the whole series.
    """
    summaries = (
        series.groupBy(*AREA_KEYS, time_block("ts", block_hours))
        .agg(
            sort_array(collect_list(struct("ts", TARGET)))[TARGET].alias("values"),
            F.max("ts").alias("ts"),
        )
        .withColumn("alpha_pct", explode(lit(list(alpha_pcts))))
        .withColumn("summary", _smooth_block(col("values"), col("alpha_pct") / 100))
        .select(
            *AREA_KEYS,
            "alpha_pct",
            "ts",
            size("values").alias("n"),
            col("values")[0].alias("first"),
            "summary",
        )
    )
    candidates = (
        summaries.groupBy(*AREA_KEYS, "alpha_pct")
        .agg(
            F.sum("n").alias("n_values"),
            F.max("ts").alias("last_ts"),
            sort_array(collect_list(struct("ts", "first", "summary"))).alias("blocks"),
        )
        .filter(col("n_values") >= 2)
        .withColumn("end", _combine_blocks(col("blocks")))
        .withColumn("rmse", sqrt(col("end.squares") / (col("n_values") - 1)))
        .withColumn("lowest", F.min("rmse").over(Window.partitionBy(*AREA_KEYS)))
    )
    best = top_n_per_key(
        candidates.filter(is_tied_with(col("rmse"), col("lowest"))),
        AREA_KEYS,
        ["alpha_pct"],
    )
    return best.select(
        *AREA_KEYS,
        "n_values",
        "last_ts",
        "alpha_pct",
        "rmse",
        col("end.level").alias("next_forecast"),
    )


def recursive_forecast(
    series: DataFrame, hours_ahead: int = 24, penalty: float = 1.0
) -> DataFrame:
    """Regress each value on the previous value and the mean of the previous three, then forecast recursively."""
    lookback = LookbackWindow(AREA_KEYS, "row_no", reach=3)
    lags = {f"lag{steps}": lookback.lag(TARGET, steps) for steps in (1, 2, 3)}
    examples = (
        lookback.with_columns(add_row_number(series, AREA_KEYS), lags)
        .filter(col("row_no") > 3)
        .withColumn("mean3", (col("lag1") + col("lag2") + col("lag3")) / 3)
    )

    def sum_cross_products(a: str, b: str) -> Column:
        return count("*") * covar_pop(a, b)

    # Solve the normal equations of a ridge regression on two centred features using Cramer's rule.
    lag_lag = sum_cross_products("lag1", "lag1") + penalty
    mean_mean = sum_cross_products("mean3", "mean3") + penalty
    lag_mean = sum_cross_products("lag1", "mean3")
    lag_target = sum_cross_products("lag1", TARGET)
    mean_target = sum_cross_products("mean3", TARGET)
    determinant = lag_lag * mean_mean - lag_mean * lag_mean
    lag_coef = try_divide(lag_target * mean_mean - mean_target * lag_mean, determinant)
    mean_coef = try_divide(mean_target * lag_lag - lag_target * lag_mean, determinant)
    fits = examples.groupBy(*AREA_KEYS).agg(
        count("*").alias("n_examples"),
        (avg(TARGET) - lag_coef * avg("lag1") - mean_coef * avg("mean3")).alias(
            "intercept"
        ),
        lag_coef.alias("per_lag"),
        mean_coef.alias("per_mean"),
        F.max("ts").alias("last_ts"),
        array(*[max_by(name, "ts") for name in ("lag2", "lag1", TARGET)]).alias("tail"),
    )

    def append_prediction(values: Column, _: Column) -> Column:
        lag1, lag2, lag3 = (element_at(values, -steps) for steps in (1, 2, 3))
        prediction = (
            col("intercept")
            + col("per_lag") * lag1
            + col("per_mean") * (lag1 + lag2 + lag3) / 3
        )
        return array_append(values, prediction)

    forecasts = F.slice(
        aggregate(sequence(lit(1), lit(hours_ahead)), "tail", append_prediction),
        4,
        hours_ahead,
    )
    horizon = col("step") + 1
    return (
        fits.filter(col("n_examples") >= MIN_EXAMPLES)
        .select(*AREA_KEYS, "last_ts", posexplode(forecasts).alias("step", "forecast"))
        .select(
            *AREA_KEYS,
            horizon.alias("horizon"),
            add_hours("last_ts", horizon).alias("ts"),
            "forecast",
        )
    )


def _make_state_struct(**fields: Column | float) -> Column:
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def _smooth_block(values: Column, alpha: Column) -> Column:
    """Smooth one block, initialised at its first value. ``carry`` is the remaining weight of the initial level."""

    def update_state(acc: Column, value: Column) -> Column:
        error, carry = value - acc["level"], acc["carry"]
        return _make_state_struct(
            level=acc["level"] + alpha * error,
            carry=carry * (1 - alpha),
            squares=acc["squares"] + error * error,
            products=acc["products"] + error * carry,
            carry_squares=acc["carry_squares"] + carry * carry,
        )

    return aggregate(
        values,
        _make_state_struct(
            level=values[0], carry=1.0, squares=0.0, products=0.0, carry_squares=0.0
        ),
        update_state,
    )


def _combine_blocks(blocks: Column) -> Column:
    """Return the final level and sum of squared errors, correcting each block for its true initial level."""

    def merge_block(acc: Column, block: Column) -> Column:
        level_offset = acc["level"] - block["first"]
        summary = block["summary"]
        block_sse = (
            summary["squares"]
            - 2 * level_offset * summary["products"]
            + level_offset * level_offset * summary["carry_squares"]
        )
        return _make_state_struct(
            level=summary["level"] + level_offset * summary["carry"],
            squares=acc["squares"] + block_sse,
        )

    return aggregate(
        blocks, _make_state_struct(level=blocks[0]["first"], squares=0.0), merge_block
    )
