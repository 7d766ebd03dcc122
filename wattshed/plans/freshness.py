"""Freshness of each loaded model input at the start of a backtest."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    explode,
    greatest,
    lit,
    struct,
    to_date,
    transform,
    when,
)

from wattshed.functions.clock import minutes_between, to_market_time
from wattshed.functions.labels import map_values
from wattshed.keys import RESPONSE_VERSION_COLUMNS, RUN
from wattshed.operators.intervals import expand_intervals
from wattshed.plans.features import MIX_FEEDS
from wattshed.plans.vendor import point_records
from wattshed.sources import market
from wattshed.sources.vendor import POINT_FEEDS

MODEL_FEEDS = ("balancing", "marginal_price", *MIX_FEEDS)
_FEED_DAY_KEYS = ["area_id", "feed", "day"]


def summarize_valid_fetches(
    market_responses: DataFrame,
    vendor_responses: DataFrame,
    market_jobs: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return one row per valid response with its ``last_ts``, ``is_spoilt`` flag, ``job`` and the job's ``n_feeds``."""
    job_by_feed = {feed: job for job, feeds in market_jobs.items() for feed in feeds}
    last_item_ts = array_max(transform("entries", market.item_time))
    market_fetches = market.flag_valid_responses(
        market_responses, job_by_feed
    ).withColumns({"ts": last_item_ts, "is_spoilt": lit(False)})
    market_fetches = market_fetches.withColumn(
        "job", map_values(col("feed"), job_by_feed)
    )
    vendor_fetches = point_records(vendor_responses).withColumn(
        "job", lit("latest_forecast")
    )
    n_feeds_by_job = {
        job: len(feeds)
        for job, feeds in {**market_jobs, "latest_forecast": POINT_FEEDS}.items()
    }
    return (
        market_fetches.unionByName(vendor_fetches, allowMissingColumns=True)
        .filter("is_good")
        .groupBy(*RUN, "job", "feed", *RESPONSE_VERSION_COLUMNS)
        .agg(F.max("ts").alias("last_ts"), bool_or("is_spoilt").alias("is_spoilt"))
        .withColumn("n_feeds", map_values(col("job"), n_feeds_by_job))
    )


def input_freshness(runs: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the latest response that was loadable when each backtest started, and its age, per model feed.

    A backtest is joined only to responses whose validity interval starts or ends on the same day. All earlier
    days are covered by a single running maximum.
    """
    backtests = (
        runs.filter(col("job") == "backtest")
        .select(
            *RUN,
            to_market_time("started_utc").alias("as_of"),
            explode(lit(list(MODEL_FEEDS))).alias("feed"),
        )
        .withColumn("day", to_date("as_of"))
    )
    intervals = _compute_validity_intervals(fetches)
    as_of = col("as_of")
    since = col("since")
    until = col("until")
    latest_aggs = [F.max(name).alias(name) for name in ("version", "last_ts")]
    same_day = backtests.join(
        expand_intervals(
            intervals, to_date(since), to_date(coalesce(until, since)), "day"
        ),
        _FEED_DAY_KEYS,
    ).filter((since <= as_of) & (until.isNull() | (as_of < until)))
    open_intervals = intervals.filter(until.isNull()).withColumn(
        "day", date_add(to_date(since), 1)
    )
    running_window = Window.partitionBy("area_id", "feed").orderBy("day")
    earlier_days = (
        backtests.unionByName(
            open_intervals.groupBy(*_FEED_DAY_KEYS).agg(*latest_aggs),
            allowMissingColumns=True,
        )
        .withColumns(
            {name: F.max(name).over(running_window) for name in ("version", "last_ts")}
        )
        .filter(as_of.isNotNull())
    )
    candidates = earlier_days.unionByName(same_day.select(*earlier_days.columns))
    keys = ["run_id", "feed", "area_id", "as_of"]
    age = minutes_between(col("version.fetched_at"), as_of)
    return (
        candidates.groupBy(*keys)
        .agg(*latest_aggs)
        .select(*keys, "version.response_id", age.alias("age_minutes"), "last_ts")
    )


def _compute_validity_intervals(fetches: DataFrame) -> DataFrame:
    """Mark each response valid ``since`` its run had all its feeds, ``until`` a corrupt response invalidated the run."""
    fetched_at = col("fetched_at")
    job_run_keys = [*RUN, "job"]
    complete_runs = (
        fetches.groupBy(*job_run_keys, "n_feeds", "feed")
        .agg(
            F.min(fetched_at).alias("since"),
            F.min(when(col("is_spoilt"), fetched_at)).alias("until"),
        )
        .groupBy(*job_run_keys, "n_feeds")
        .agg(
            F.max("since").alias("since"),
            F.min("until").alias("until"),
            count("*").alias("n_delivered"),
        )
        .filter("n_delivered = n_feeds")
    )
    non_empty_fetches = fetches.filter(
        col("feed").isin(*MODEL_FEEDS) & col("last_ts").isNotNull()
    )
    version = struct(*RESPONSE_VERSION_COLUMNS).alias("version")
    since = greatest("since", fetched_at).alias("since")
    return non_empty_fetches.join(complete_runs, job_run_keys).select(
        "area_id", "feed", version, "last_ts", since, "until"
    )
