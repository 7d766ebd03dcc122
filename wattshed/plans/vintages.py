"""Revision and accuracy metrics for historical issues (vintages) of the vendor's forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    dense_rank,
    desc,
    floor,
    inline,
    lag,
    lit,
    max_by,
    struct,
    timestamp_add,
    to_date,
    try_divide,
    when,
)

from wattshed.functions.clock import offset_from_midnight, minutes_between
from wattshed.functions.labels import map_values
from wattshed.functions.numbers import root_mean_square
from wattshed.keys import AREA_FEED_HOUR_KEYS, AREA_HOUR_KEYS
from wattshed.operators.filters import filter_not_null
from wattshed.operators.quantiles import approx_quantiles
from wattshed.operators.revisions import upsert_by_key
from wattshed.operators.windows import with_previous_timestamp
from wattshed.plans.market import revised_actuals
from wattshed.plans.requests import vendor_issues
from wattshed.plans.series import pivot_non_null_amounts, pivot_market_feeds
from wattshed.plans.vendor import ENSEMBLE_BAND, ENSEMBLE_COLUMNS, PRICE_BAND
from wattshed.sources.vendor import (
    ENSEMBLE_ISSUE_TIMES,
    PINNED_ISSUE_TIMES,
    issue_minute,
)

# Maps each forecast feed to the stored market feed that holds its actuals.
ACTUAL_FEEDS = {"demand": "consumption", "wind": "wind_generation"}

# The local hour, on the day before delivery, at which the day-ahead auction stops taking bids.
GATE_CLOSURE_HOUR = 12

ISSUE_KEYS = ["area_id", "feed", "issued_at"]


def join_with_actuals(
    vintages: DataFrame,
    market_hours: DataFrame,
    feeds: Sequence[str] = tuple(ACTUAL_FEEDS),
) -> DataFrame:
    """Inner join each non-null ``forecast`` to the non-null ``actual`` for its hour and add ``lead_day``."""
    actual_to_forecast_feed = {ACTUAL_FEEDS[feed]: feed for feed in feeds}
    actuals = (
        filter_not_null(market_hours, "amount")
        .filter(col("feed").isin(*actual_to_forecast_feed))
        .groupBy(
            "area_id",
            map_values(col("feed"), actual_to_forecast_feed).alias("feed"),
            "ts",
        )
        .agg(F.max("amount").alias("actual"))
    )
    return (
        _deduplicate_forecasts(vintages.filter(col("feed").isin(*feeds)))
        .join(actuals, AREA_FEED_HOUR_KEYS)
        .withColumn("lead_day", datediff(to_date("ts"), to_date("issued_at")))
    )


def forecast_error_by_lead(
    vintages: DataFrame, market_hours: DataFrame, step_hours: int = 6
) -> DataFrame:
    """Compute bias, MAE and RMSE by lead time, with lead times rounded down to a multiple of ``step_hours``."""
    error = col("forecast") - col("actual")
    lead_bucket = floor(
        minutes_between(col("issued_at"), col("ts")) / (60 * step_hours)
    )
    return (
        join_with_actuals(vintages, market_hours)
        .filter(col("ts") >= col("issued_at"))
        .groupBy(
            "area_id",
            "feed",
            (lead_bucket * step_hours).cast("int").alias("lead_hours"),
        )
        .agg(
            count("*").alias("n_pairs"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            root_mean_square(error).alias("rmse"),
        )
    )


def approx_error_bands(vintages: DataFrame, market_hours: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the actual-to-forecast ratio per feed and lead day.

    Multiplying a forecast by these quantiles gives a prediction interval.
    """
    pairs = join_with_actuals(vintages.filter(col("forecast") > 0), market_hours)
    ratios = pairs.withColumn("ratio", try_divide("actual", "forecast"))
    return approx_quantiles(ratios, ["feed", "lead_day"], "ratio", count_as="n_pairs")


def latest_forecast_at_gate_closure(
    vintages: DataFrame, market_hours: DataFrame
) -> DataFrame:
    """Return the latest forecast available at gate closure for each day-ahead price hour and feed."""
    gate_closure = offset_from_midnight("ts", days=-1, minutes=GATE_CLOSURE_HOUR * 60)
    return (
        filter_not_null(vintages, "forecast")
        .filter(col("issued_at") <= gate_closure)
        .groupBy(*AREA_HOUR_KEYS, "feed")
        .agg(
            F.max("issued_at").alias("issued_at"),
            max_by("forecast", "issued_at").alias("forecast"),
        )
        .join(pivot_market_feeds(market_hours, "ptf"), AREA_HOUR_KEYS)
    )


def latest_two_issues(vintages: DataFrame) -> DataFrame:
    """Return the forecasts of the two latest issues that cover each area, feed and hour, keeping null forecasts."""
    recency = dense_rank().over(
        Window.partitionBy(*AREA_FEED_HOUR_KEYS).orderBy(desc("issued_at"))
    )
    aggs = [
        F.max(when(col("age") == rank, col(name))).alias(prefix + name)
        for rank, prefix in ((1, ""), (2, "previous_"))
        for name in ("issued_at", "forecast")
    ]
    return (
        vintages.distinct()
        .withColumn("age", recency)
        .filter(col("age") <= 2)
        .groupBy(*AREA_FEED_HOUR_KEYS)
        .agg(*aggs)
    )


def revision_steps(vintages: DataFrame) -> DataFrame:
    """Summarize the forecast changes between consecutive issues, over the hours that both cover."""
    issues = with_previous_timestamp(
        vintages.select(*ISSUE_KEYS).distinct(),
        ["area_id", "feed"],
        "issued_at",
        "previous_issued_at",
        block_hours=24,
    )
    # lag() returns the hour's previous forecast, which may come from any earlier issue. Joining on
    # previous_issued_at keeps only the comparisons with the immediately preceding issue.
    hour_window = Window.partitionBy(*AREA_FEED_HOUR_KEYS).orderBy("issued_at")
    revision_columns = {
        "previous_issued_at": lag("issued_at").over(hour_window),
        "change": col("forecast") - lag("forecast").over(hour_window),
    }
    changes = (
        _deduplicate_forecasts(vintages)
        .withColumns(revision_columns)
        .groupBy(*issues.columns)
        .agg(
            count("*").alias("n_hours"),
            F.avg("change").alias("mean_change"),
            F.max(F.abs("change")).alias("max_abs_change"),
            F.min(struct(-F.abs("change"), "ts"))["ts"].alias("max_change_ts"),
        )
    )
    return issues.join(changes, issues.columns, "left").fillna({"n_hours": 0})


def missing_pinned_issues(runs: DataFrame, vintages: DataFrame) -> DataFrame:
    """Return the pinned issues that were expected but not received, each with the nearest received issue.

    Issues are bucketed into one-day slots starting at the feed's pinned time. Only a slot's first and last issue
    can be nearest to a due time, so the window functions process one row per day regardless of the issue count.
    """
    expected = vendor_issues(runs.filter(col("job") == "pinned_forecast")).select(
        *ISSUE_KEYS, lit(True).alias("is_due")
    )
    received = vintages.filter(col("feed").isin(*PINNED_ISSUE_TIMES)).select(
        *ISSUE_KEYS, lit(False).alias("is_due")
    )
    issued_at = col("issued_at")
    is_due = col("is_due")
    due_at = col("due_at")
    slot = to_date(
        timestamp_add(
            "MINUTE", -issue_minute(col("feed"), PINNED_ISSUE_TIMES), issued_at
        )
    )
    slots = (
        expected.unionByName(received)
        .groupBy("area_id", "feed", slot.alias("slot"))
        .agg(
            F.max(when(is_due, issued_at)).alias("due_at"),
            F.min(when(~is_due, issued_at)).alias("first"),
            F.max(when(~is_due, issued_at)).alias("last"),
        )
    )
    feed_window = Window.partitionBy("area_id", "feed")
    neighbour_columns = {
        "before": F.max("last").over(
            feed_window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
        ),
        "after": F.min("first").over(feed_window.orderBy(desc("slot"))),
    }
    before, after = col("before"), col("after")
    nearest = when(after - due_at < due_at - before, after).otherwise(
        coalesce(before, after)
    )
    return (
        slots.withColumns(neighbour_columns)
        .filter(due_at.isNotNull() & ~due_at.eqNullSafe(after))
        .select(
            "area_id",
            "feed",
            "due_at",
            nearest.alias("nearest_issued_at"),
            minutes_between(due_at, nearest).alias("offset_minutes"),
        )
    )


def ensemble_band_coverage(
    forecasts_by_lead: DataFrame, market_hours: DataFrame, responses: DataFrame
) -> DataFrame:
    """Compute each ensemble's band coverage, mean width and MAE by lead day, against revised actual consumption."""
    revised = revised_actuals(responses, ["realtime_consumption"])
    stored = pivot_market_feeds(market_hours, "consumption")
    actuals = upsert_by_key(
        stored,
        revised.select(*AREA_HOUR_KEYS, col("amount").alias("consumption")),
        AREA_HOUR_KEYS,
    )
    bands = [
        struct(
            lit(name).alias("ensemble"),
            *[col(ENSEMBLE_COLUMNS[name, stat]).alias(stat) for stat in ENSEMBLE_BAND],
        )
        for name in ENSEMBLE_ISSUE_TIMES
    ]
    pairs = forecasts_by_lead.join(actuals, AREA_HOUR_KEYS).select(
        "area_id", "lead_day", "consumption", inline(array(*bands))
    )
    actual, low, avg, high = map(col, ("consumption", *ENSEMBLE_BAND))
    return (
        filter_not_null(pairs, "consumption", *ENSEMBLE_BAND)
        .groupBy("area_id", "ensemble", "lead_day")
        .agg(
            count("*").alias("n_pairs"),
            F.avg(actual.between(low, high).cast("double")).alias("coverage"),
            F.avg(high - low).alias("mean_width"),
            F.avg(F.abs(avg - actual)).alias("mae"),
        )
    )


def price_band_accuracy(snapshots: DataFrame, market_hours: DataFrame) -> DataFrame:
    """Score the price band snapshots against day-ahead clearing prices, per area, lead day and delivery day."""
    ptf, low, avg, high = map(col, ("ptf", *PRICE_BAND))
    return (
        filter_not_null(snapshots, *PRICE_BAND)
        .join(pivot_non_null_amounts(market_hours, "ptf"), AREA_HOUR_KEYS)
        .groupBy("area_id", "lead_day", "delivery_day")
        .agg(
            count("*").alias("n_hours"),
            count_if(ptf < low).alias("n_below"),
            count_if(ptf > high).alias("n_above"),
            F.avg(avg - ptf).alias("bias"),
            F.avg(F.abs(avg - ptf)).alias("mae"),
        )
    )


def _deduplicate_forecasts(vintages: DataFrame) -> DataFrame:
    return (
        filter_not_null(vintages, "forecast")
        .groupBy(*ISSUE_KEYS, "ts")
        .agg(F.max("forecast").alias("forecast"))
    )
