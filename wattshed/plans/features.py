"""The hourly feature table for forecasting system direction."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    covar_pop,
    explode,
    hour,
    lit,
    map_from_entries,
    max_by,
    posexplode_outer,
    row_number,
    stddev_pop,
    struct,
    to_date,
    try_divide,
    try_element_at,
    when,
)

from wattshed.functions.calendar import PEAK_BANDS, WEEK_PARTS, peak_band, week_part
from wattshed.functions.clock import offset_from_midnight, hour_number
from wattshed.functions.labels import one_hot
from wattshed.functions.numbers import has_multiple_values
from wattshed.keys import AREA_KEYS, AREA_HOUR_KEYS, RESPONSE_VERSION_COLUMNS, TARGET
from wattshed.operators.joins import disable_broadcast, salted_join
from wattshed.operators.reshape import pivot_series
from wattshed.operators.revisions import descending, top_n_per_key
from wattshed.operators.windows import LookbackWindow, time_block, trim_trailing_zeros
from wattshed.plans.outages import (
    sum_daily_losses,
    select_effective_notices,
    parse_notices,
)
from wattshed.plans.prices import RENEWABLE_FEEDS
from wattshed.plans.series import pivot_forecast_feeds, pivot_market_feeds
from wattshed.sources import market
from wattshed.sources.tables import read_tables

DAY, WEEK = 24, 168
ROLLING_WINDOW_SIZES = (3, 6, 12)
MIX_FEEDS = ("demand", *RENEWABLE_FEEDS)

ROW_LOOKBACK = LookbackWindow(AREA_KEYS, "row_no", reach=WEEK)
HOUR_LOOKBACK = LookbackWindow(AREA_KEYS, "hour_no", reach=WEEK)

PRICE_LAGS = ("smf_lag24", "smf_lag168", "smf_ptf_diff_lag24")
TARGET_LAG = f"{TARGET}_lag1"
TARGET_MEANS = tuple(f"{TARGET}_ma{size}" for size in ROLLING_WINDOW_SIZES)
MARKET_FEATURES = (
    "demand",
    "wind",
    "hydro",
    "solar",
    "ptf",
    "failure_mw",
    "demand_renewable_diff",
    "demand_diff24",
    *PRICE_LAGS,
)

_MARKET_FEEDS = ("smf", "ptf", "net")
_BLOCK_HOURS = 32 * DAY
_AREA_BLOCK_KEYS = ["area_id", "_block"]


@dataclass(frozen=True)
class ModelInputs:
    """Input DataFrames for the features. ``live`` is the output of :func:`live_directions`; ``notices`` are parsed."""

    market_hours: DataFrame
    forecast_hours: DataFrame
    live: DataFrame
    notices: DataFrame
    calendar_days: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> ModelInputs:
        """Read the inputs directly from an input directory, before any load is applied."""
        market_hours, forecast_hours, responses, raw_notices, calendar = read_tables(
            spark,
            input_dir,
            "market_hours",
            "forecast_hours",
            "market_responses",
            "outage_notices",
            "calendar_days",
        )
        return cls(
            market_hours,
            forecast_hours,
            live_directions(responses),
            parse_notices(raw_notices),
            calendar,
        )


def generation_mix(forecast_hours: DataFrame) -> DataFrame:
    """Return forecast demand, wind, hydro and solar for the hours present in all six underlying feeds."""
    return pivot_forecast_feeds(forecast_hours, *MIX_FEEDS, required=MIX_FEEDS).select(
        *AREA_HOUR_KEYS, *_mix_columns()
    )


def live_directions(responses: DataFrame) -> DataFrame:
    """Return ``fetched_at``, ``cutoff`` and ``published`` from each area's latest valid live response.

    ``cutoff`` is midnight at the start of the day before the fetch, where settled history ends. ``published`` maps
    each hour to its system direction. The feed reports zero for unpublished hours, so trailing zeros are dropped.
    """
    valid_responses = market.parse_valid_responses(
        market.filter_http_ok(responses, ["live_balancing"]), ["net"]
    )
    response_keys = [*AREA_KEYS, "fetched_at", "cutoff"]
    ts = col("ts")
    hours = (
        top_n_per_key(valid_responses, AREA_KEYS, descending(*RESPONSE_VERSION_COLUMNS))
        .select("*", posexplode_outer("entries").alias("position", "entry"))
        .withColumns(
            {
                "cutoff": offset_from_midnight("fetched_at", days=-1),
                "ts": market.item_time(col("entry")),
            }
        )
        .groupBy(*response_keys, when(ts >= col("cutoff"), ts).alias("ts"))
        .agg(max_by("entry.net", "position").alias(TARGET))
    )
    published = map_from_entries(collect_list(when(ts.isNotNull(), struct(ts, TARGET))))
    return (
        trim_trailing_zeros(hours, TARGET, AREA_KEYS)
        .groupBy(*response_keys)
        .agg(published.alias("published"))
    )


def system_direction_splice(market_hours: DataFrame, responses: DataFrame) -> DataFrame:
    """Union settled system direction before the cutoff with the live feed. Areas without a live feed have no rows."""
    live = live_directions(responses)
    stored = (
        salted_join(
            pivot_market_feeds(market_hours, "net"),
            live.select("area_id", "cutoff"),
            AREA_KEYS,
        )
        .filter(col("ts") < col("cutoff"))
        .select(
            *AREA_HOUR_KEYS, col("net").alias(TARGET), lit("stored").alias("source")
        )
    )
    return stored.union(live.select(*AREA_KEYS, explode("published"), lit("live")))


def hourly_model_frame(inputs: ModelInputs) -> DataFrame:
    """Join forecasts, prices, outages, system direction and calendar flags onto the day-ahead price hours."""
    return _build_numbered_frame(inputs).drop("row_no")


def imbalance_features(inputs: ModelInputs) -> DataFrame:
    """Return the model frame with residual demand, calendar flags, lags and rolling means.

    Lags are row-based; see :func:`clock_lag_features` for time-based lags. The same hour's marginal price is
    dropped to avoid target leakage. Each area's first week is only a warm-up period for the lags and is dropped too.
    """
    model_frame = _build_numbered_frame(inputs)
    demand = col("demand")
    feature_columns = {
        "demand_renewable_diff": demand - col("wind") - col("solar") - col("hydro"),
        "demand_diff24": demand - ROW_LOOKBACK.lag(demand, DAY),
        "hour": hour("ts").cast("double"),
        **one_hot("is_peak", peak_band("ts"), PEAK_BANDS),
        **one_hot("week_part", week_part("ts"), WEEK_PARTS),
        TARGET_LAG: ROW_LOOKBACK.lag(TARGET, 1),
        **price_lags(ROW_LOOKBACK),
        **target_rolling_means(ROW_LOOKBACK),
    }
    return (
        ROW_LOOKBACK.with_columns(model_frame, feature_columns)
        .filter(col("row_no") > WEEK)
        .drop("row_no", "smf", "smf_ptf_diff")
    )


def clock_lag_features(market_hours: DataFrame) -> DataFrame:
    """Compute time-based lags and rolling means, so that a missing hour yields null instead of shifting the series."""
    is_spine = col("feed") == "ptf"
    hours = (
        market_hours.filter(col("feed").isin("ptf", "smf", "net"))
        .groupBy(*AREA_HOUR_KEYS)
        .agg(
            bool_or(is_spine).alias("is_spine"),
            *[
                F.max(when(col("feed") == feed, col("amount"))).alias(name)
                for feed, name in (("ptf", "ptf"), ("smf", "smf"), ("net", TARGET))
            ],
        )
        .withColumn("hour_no", hour_number("ts"))
    )
    lag_columns = {
        TARGET_LAG: HOUR_LOOKBACK.lag(TARGET, 1),
        **price_lags(HOUR_LOOKBACK),
        **target_rolling_means(HOUR_LOOKBACK),
    }
    features = HOUR_LOOKBACK.with_columns(hours, lag_columns).filter("is_spine")
    return features.select(*AREA_HOUR_KEYS, TARGET_LAG, *PRICE_LAGS, *TARGET_MEANS)


def price_lags(lookback: LookbackWindow) -> dict[str, Column]:
    """Return the one-week and one-day lags of the marginal price, and the one-day lag of the spread."""
    return {
        "smf_lag168": lookback.lag("smf", WEEK),
        "smf_lag24": lookback.lag("smf", DAY),
        "smf_ptf_diff_lag24": lookback.lag("smf", DAY) - lookback.lag("ptf", DAY),
    }


def target_rolling_means(
    lookback: LookbackWindow, value_col: str = TARGET, ending: int = 1
) -> dict[str, Column]:
    """Return the rolling means of system direction, keyed by output column name."""
    return {
        name: lookback.trailing_mean(value_col, size, ending)
        for name, size in zip(TARGET_MEANS, ROLLING_WINDOW_SIZES)
    }


def feature_target_correlations(features: DataFrame) -> DataFrame:
    """Compute each numeric feature's Pearson correlation with system direction per area; null if either is constant."""
    both_not_null = col("value").isNotNull() & col(TARGET).isNotNull()
    correlation = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return (
        features.unpivot(
            ["area_id", TARGET],
            [*MARKET_FEATURES, TARGET_LAG, *TARGET_MEANS],
            "feature",
            "value",
        )
        .withColumns(
            {
                "x": when(both_not_null, col("value")),
                "y": when(both_not_null, col(TARGET)),
            }
        )
        .groupBy("area_id", "feature")
        .agg(
            count("x").alias("n_pairs"),
            when(
                has_multiple_values("x") & has_multiple_values("y"), correlation
            ).alias("correlation"),
        )
    )


def _mix_columns() -> list[Column]:
    hydro = col("dam_hydro") + col("runofriver_hydro")
    solar = col("unlicensed_solar") + col("licensed_solar")
    return [col("demand"), col("wind"), hydro.alias("hydro"), solar.alias("solar")]


def _build_numbered_frame(inputs: ModelInputs) -> DataFrame:
    """Build the model frame with ``row_no``. One aggregation pivots the nine hourly series; one join adds the rest."""
    feed = col("feed")
    ts = col("ts")
    day = to_date("ts")
    forecasts = inputs.forecast_hours.filter(feed.isin(*MIX_FEEDS)).withColumnRenamed(
        "forecast", "amount"
    )
    series = inputs.market_hours.filter(feed.isin(*_MARKET_FEEDS)).unionByName(
        forecasts
    )
    hours = pivot_series(
        series,
        AREA_HOUR_KEYS,
        "feed",
        "amount",
        [*_MARKET_FEEDS, *MIX_FEEDS],
        ["ptf"],
        MIX_FEEDS,
    )
    block_lookup = disable_broadcast(_build_block_lookup(inputs))
    joined = hours.withColumn("_block", time_block(ts, _BLOCK_HOURS)).join(
        block_lookup, _AREA_BLOCK_KEYS
    )
    model_frame = joined.select(
        *AREA_HOUR_KEYS,
        *_mix_columns(),
        "smf",
        "ptf",
        (col("smf") - col("ptf")).alias("smf_ptf_diff"),
        try_element_at("outages", day).alias("failure_mw"),
        when(ts < col("cutoff"), col("net"))
        .otherwise(try_element_at("published", ts))
        .alias(TARGET),
        when(array_contains("holiday", day), 1.0).otherwise(0.0).alias("is_holiday"),
        when(array_contains("fasting", day), 1.0).alias("is_fasting"),
        "_block",
        "rows_before",
    )
    row_no = col("rows_before") + row_number().over(
        Window.partitionBy(*_AREA_BLOCK_KEYS).orderBy(ts)
    )
    return model_frame.withColumn("row_no", row_no).drop("_block", "rows_before")


def _build_block_lookup(inputs: ModelInputs) -> DataFrame:
    """Build a lookup by area and time block: the count of earlier price hours, live feed, special days and outages."""

    def block_id(time_col: str) -> Column:
        return time_block(col(time_col).cast("timestamp_ntz"), _BLOCK_HOURS).alias(
            "_block"
        )

    special_days = inputs.calendar_days.groupBy(block_id("cal_day")).agg(
        *[
            collect_set(when(col("kind") == kind, col("cal_day"))).alias(kind)
            for kind in ("holiday", "fasting")
        ]
    )
    losses_by_day = map_from_entries(
        collect_list(struct("failure_day", "failure_mw"))
    ).alias("outages")
    outages = (
        sum_daily_losses(select_effective_notices(inputs.notices))
        .groupBy(*AREA_KEYS, block_id("failure_day"))
        .agg(losses_by_day)
    )
    return (
        inputs.market_hours.filter(col("feed") == "ptf")
        .groupBy(*AREA_KEYS, block_id("ts"))
        .agg(F.size(collect_set("ts")).alias("n_rows"))
        .withColumn(
            "rows_before",
            F.sum("n_rows").over(Window.partitionBy(*AREA_KEYS).orderBy("_block"))
            - col("n_rows"),
        )
        .join(disable_broadcast(inputs.live), AREA_KEYS, "left")
        .join(special_days, "_block", "left")
        .join(disable_broadcast(outages), _AREA_BLOCK_KEYS, "left")
    )
