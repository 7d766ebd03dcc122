"""Request plans for each run. Time windows depend only on the run's start time, so backfills match live runs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    hour,
    inline,
    isnull,
    lit,
    sequence,
    struct,
    substring,
    to_date,
    when,
)

from wattshed.functions.clock import (
    add_hours,
    offset_from_midnight,
    format_issue_id,
    format_market_time,
    format_time,
    to_market_time,
)
from wattshed.functions.labels import map_values
from wattshed.keys import AREA_KEYS, RUN
from wattshed.operators.joins import salted_join
from wattshed.plans.market import OFFER_FEEDS
from wattshed.sources.vendor import (
    ENSEMBLE_ISSUE_TIMES,
    PINNED_ISSUE_TIMES,
    issue_minute,
)
from wattshed.sources.weather import BLOCK_VERSION_COLUMNS, VARIABLES, is_valid_block

# The local hour from which the next day's auction results are available.
PUBLICATION_HOUR = 14
WEATHER_DAYS = 16


def market_request_plan(runs: DataFrame) -> DataFrame:
    """Return one row per market run, feed and page, with the time window to request from the operator."""

    def day_start(offset: Column | int) -> Column:
        return offset_from_midnight("started", offset)

    def request_window(feed: str, start: Column, end: Column, pages: int = 1) -> Column:
        return struct(
            lit(feed).alias("feed"),
            start.alias("start"),
            end.alias("end"),
            lit(pages).alias("pages"),
        )

    last_week = day_start(-7)
    today = day_start(0)
    tomorrow = day_start(1)
    last_auction = day_start((hour("started") >= PUBLICATION_HOUR).cast("int"))
    windows_by_job = {
        "daily_market": array(
            request_window("balancing", day_start(-8), day_start(-1)),
            *[
                request_window(feed, last_week, last_auction)
                for feed in (*OFFER_FEEDS, "generation_plan")
            ],
            request_window("available_capacity", today, tomorrow),
            request_window("reserve_amount", tomorrow, tomorrow),
            request_window("reserve_price", tomorrow, tomorrow),
        ),
        "hourly_market": array(
            request_window("realtime_generation", last_week, tomorrow),
            request_window("realtime_consumption", last_week, today),
            request_window("marginal_price", last_week, today),
            request_window("market_messages", last_week, col("started")),
        ),
        "backtest": array(request_window("live_balancing", day_start(-1), today)),
        "curves": array(
            request_window("curve_page", last_auction, last_auction, pages=24)
        ),
    }
    page_no = col("page_no")
    return (
        runs.withColumn("started", to_market_time("started_utc"))
        .select("run_id", "area_id", inline(map_values(col("job"), windows_by_job)))
        .withColumn("page_no", explode(sequence(lit(0), col("pages") - 1)))
        .select(
            "run_id",
            "feed",
            "page_no",
            "area_id",
            format_market_time(add_hours("start", page_no)).alias("window_start"),
            format_market_time(add_hours("end", page_no)).alias("window_end"),
        )
    )


def vendor_issues(runs: DataFrame) -> DataFrame:
    """Return one row per vendor run and feed, with the required issue (``issued_at``) and the date range to keep."""

    def issue_specs(
        schedule: Mapping[str, time],
        issue_offset: int,
        first_offset: int,
        last_offset: int,
    ) -> Column:
        day_offsets = [
            lit(issue_offset).alias("issued"),
            lit(first_offset).alias("first"),
            lit(last_offset).alias("last"),
        ]
        return array(
            *[struct(lit(feed).alias("feed"), *day_offsets) for feed in schedule]
        )

    issues_by_job = {
        "pinned_forecast": issue_specs(
            PINNED_ISSUE_TIMES, issue_offset=0, first_offset=0, last_offset=1
        ),
        "ensemble": issue_specs(
            ENSEMBLE_ISSUE_TIMES, issue_offset=-3, first_offset=-2, last_offset=2
        ),
    }
    run_day = to_date(to_market_time("started_utc"))
    minute_of_day = issue_minute(col("feed"), PINNED_ISSUE_TIMES | ENSEMBLE_ISSUE_TIMES)
    return runs.select("*", inline(map_values(col("job"), issues_by_job))).select(
        "run_id",
        "job",
        "feed",
        "area_id",
        offset_from_midnight(run_day, col("issued"), minute_of_day).alias("issued_at"),
        date_add(run_day, "first").alias("first_day"),
        date_add(run_day, "last").alias("last_day"),
    )


def vendor_request_plan(runs: DataFrame) -> DataFrame:
    """Return the issue id each vendor run must request and, for ensembles, the monthly archive that contains it."""
    issued_at = col("issued_at")
    return vendor_issues(runs).select(
        "run_id",
        "feed",
        "area_id",
        format_issue_id(issued_at).alias("issue_id"),
        when(col("job") == "ensemble", substring(format_time(issued_at), 1, 7)).alias(
            "archive_month"
        ),
        "first_day",
        "last_day",
    )


def weather_request_plan(
    runs: DataFrame, sites: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return one request per weather run and site in its area, with the latest valid block received for it.

    A request with no valid block has status ``due``, or ``no_position`` if the site lacks a coordinate. Dates are UTC.
    """
    request_keys = [*RUN, "site_no"]
    first_day = to_date("started_utc")
    latest_blocks = (
        blocks.filter(is_valid_block())
        .groupBy(*request_keys)
        .agg(F.max(struct(*BLOCK_VERSION_COLUMNS)).alias("newest"))
    )
    status = (
        when(col("newest").isNotNull(), "answered")
        .when(isnull("latitude") | isnull("longitude"), "no_position")
        .otherwise("due")
    )
    requests = salted_join(
        runs.filter(col("job") == "weather"), sites.distinct(), AREA_KEYS, salt="run_id"
    )
    return requests.join(latest_blocks, request_keys, "left").select(
        "run_id",
        "site_no",
        "area_id",
        "site_name",
        "latitude",
        "longitude",
        lit(",".join(VARIABLES)).alias("variables"),
        lit(WEATHER_DAYS).alias("forecast_days"),
        first_day.alias("first_day_utc"),
        date_add(first_day, WEATHER_DAYS - 1).alias("last_day_utc"),
        "newest.block_id",
        status.alias("status"),
    )
