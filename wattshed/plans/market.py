"""Hourly datasets from the market operator's responses, which overlap and revise one another."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    lag,
    lead,
    least,
    max_by,
    row_number,
    size,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from wattshed.functions.json_values import json_number, json_text
from wattshed.functions.labels import map_values
from wattshed.keys import (
    AREA_FEED_HOUR_KEYS,
    AREA_HOUR_KEYS,
    RESPONSE_VERSION_COLUMNS,
    RUN,
)
from wattshed.operators.filters import filter_not_null
from wattshed.operators.partitions import spread_rows
from wattshed.operators.reshape import pivot_series
from wattshed.operators.revisions import descending, top_n_per_key, top_rank_per_key
from wattshed.plans.series import pivot_market_feeds
from wattshed.sources import market
from wattshed.sources.envelopes import explode_fields
from wattshed.sources.market import FEED_FIELDS

# Source field to output column mapping for each day-ahead sales feed.
OFFER_FEEDS = {
    "offer_independent": {"priceIndependentSales": "price_independent_sales"},
    "offer_block": {
        "matchedBlockSales": "matched_block_sales",
        "unMatchedBlockSales": "unmatched_block_sales",
    },
    "offer_submitted": {"totalSalesOffer": "total_sales_offer"},
    "offer_cleared": {"totalSalesMatchedOffer": "total_sales_matched_offer"},
    "offer_flexible": {"matchedFlexibleSales": "matched_flexible_sales"},
}

# Feeds that revise stored history, mapped to their value field and to the stored feed they update.
ACTUAL_MEASURES = {
    "balancing": "net",
    "marginal_price": "systemMarginalPrice",
    "realtime_consumption": "consumption",
}
STORED_FEEDS = {
    "balancing": "net",
    "marginal_price": "smf",
    "realtime_consumption": "consumption",
}

PASS_THROUGH_FEEDS = ("generation_plan", "realtime_generation", "realtime_consumption")
FUELS = ("total", "naturalGas", "wind", "river", "sun")


def to_snake_case(field: str) -> str:
    """Convert a camelCase field name to snake_case, e.g. ``naturalGas`` to ``natural_gas``."""
    return re.sub(r"(?<=[a-z])(?=[A-Z])", "_", field).lower()


def get_latest_rows(responses: DataFrame, feed: str) -> DataFrame:
    """Return a feed's items for each area and hour from the latest valid response that contains the hour.

    A newer response takes precedence even if its values are null; hours missing from it keep their older items.
    ``fetched_at`` and ``response_id`` identify each row's source response.
    """
    return build_feed_table(
        market.scan_items(responses, [feed], FEED_FIELDS[feed]), feed
    ).drop("position")


def build_feed_table(entries: DataFrame, feed: str) -> DataFrame:
    """Like :func:`get_latest_rows`, but from parsed entries and keeping each row's ``position`` in its response."""
    columns = [col(field).alias(to_snake_case(field)) for field in FEED_FIELDS[feed]]
    items = filter_not_null(entries, "ts").filter(col("feed") == feed)
    return market.keep_latest(items).select(
        *AREA_HOUR_KEYS, *columns, *RESPONSE_VERSION_COLUMNS, "position"
    )


def get_latest_amounts(responses: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Like :func:`get_latest_rows` for several feeds at once, with one field of each as ``amount``."""
    items = market.scan_items(responses, measures, sorted(set(measures.values())))
    amounts = items.select(
        *AREA_FEED_HOUR_KEYS,
        market.feed_measure(measures).alias("amount"),
        *RESPONSE_VERSION_COLUMNS,
    )
    return market.keep_latest(amounts)


def balancing_volumes(responses: DataFrame) -> DataFrame:
    """Return the latest up-regulation orders for each hour, and their total."""
    return with_total_orders(get_latest_rows(responses, "balancing"))


def with_total_orders(orders: DataFrame) -> DataFrame:
    """Add ``yal_total``, which is null if any of its components is null."""
    return orders.withColumn("yal_total", col("yal0") + col("yal1") + col("yal2"))


def sales_offers(responses: DataFrame) -> DataFrame:
    """Combine the five day-ahead sales feeds into a wide table with matched and unmatched hourly sales.

    Feeds are only combined within a single run, so that the figures reconcile. Each hour comes from the latest
    run that has it in all five feeds, with runs ordered by their ``offer_independent`` responses. An hour that
    is duplicated within a response yields one row per combination, as a join would.
    """
    fields = [field for columns in OFFER_FEEDS.values() for field in columns]
    valid_responses = market.parse_valid_responses(
        market.filter_http_ok(responses, OFFER_FEEDS), fields
    ).repartition(*RUN)
    return _compute_offers(
        market.explode_items(
            top_n_per_key(
                valid_responses, [*RUN, "feed"], descending(*RESPONSE_VERSION_COLUMNS)
            ),
            fields,
        )
    )


def build_sales_offer_table(
    entries: DataFrame, n_entries: int | None = None, runs: DataFrame | None = None
) -> DataFrame:
    """Like :func:`sales_offers`, but from the parsed entries of valid responses.

    ``n_entries`` is an upper bound on the number of offer feed entries. If omitted, they are counted.
    ``runs`` restricts the result to those runs and must have no duplicates. The join reuses the shuffle by run.
    """
    offer_entries = spread_rows(
        entries.filter(col("feed").isin(*OFFER_FEEDS)), RUN, n_entries
    )
    if runs is not None:
        # Use an inner join: Spark would push a semi join below the repartition, adding an extra shuffle.
        offer_entries = offer_entries.join(runs.select(*RUN).hint("shuffle_hash"), RUN)
    return _compute_offers(
        filter_not_null(
            top_rank_per_key(
                offer_entries, [*RUN, "feed"], descending(*RESPONSE_VERSION_COLUMNS)
            ),
            "ts",
        )
    )


def _compute_offers(items: DataFrame) -> DataFrame:
    # Each list holds the items of one hour in one response, so it is never larger than a single input row.
    feed = col("feed")
    item_list_aggs = [
        collect_list(
            when(feed == name, struct(*[col(f).alias(c) for f, c in columns.items()]))
        ).alias(name)
        for name, columns in OFFER_FEEDS.items()
    ]
    version_aggs = [
        F.max(when(feed == "offer_independent", col(name))).alias(name)
        for name in RESPONSE_VERSION_COLUMNS
    ]
    run_hours = (
        items.groupBy(*RUN, "ts")
        .agg(*item_list_aggs, *version_aggs)
        .filter(least(*map(size, OFFER_FEEDS)) > 0)
    )

    offers = top_n_per_key(
        run_hours, AREA_HOUR_KEYS, descending(*RESPONSE_VERSION_COLUMNS)
    )
    for name in OFFER_FEEDS:
        offers = offers.select("*", inline(name))
    offered = col("total_sales_offer")
    matched = col("total_sales_matched_offer")
    independent = col("price_independent_sales")
    flexible = col("matched_flexible_sales")
    matched_block = col("matched_block_sales")
    unmatched_block = col("unmatched_block_sales")
    return offers.select(
        *AREA_HOUR_KEYS,
        offered,
        matched,
        independent,
        unmatched_block,
        matched_block,
        (offered - matched - unmatched_block).alias("unmatched_hourly_sales"),
        (matched - independent - matched_block - flexible).alias(
            "matched_hourly_sales"
        ),
        flexible,
        *RESPONSE_VERSION_COLUMNS,
    )


def frequency_reserve_cost(responses: DataFrame) -> DataFrame:
    """Return each hour's frequency reserve amount, price and cost (their product), plus the daily total cost."""
    current_amounts = market.get_current_amounts(
        responses, {"reserve_amount": "amount", "reserve_price": "price"}
    )
    return (
        pivot_market_feeds(current_amounts, "reserve_amount", "reserve_price")
        .withColumnsRenamed({"reserve_amount": "amount", "reserve_price": "price"})
        .withColumn("cost", col("amount") * col("price"))
        .withColumn(
            "day_cost", F.sum("cost").over(Window.partitionBy("area_id", to_date("ts")))
        )
    )


def realtime_actuals(responses: DataFrame) -> DataFrame:
    """Return current generation and consumption for each hour in either feed; ``surplus`` is their difference."""
    fields_by_feed = {
        "realtime_generation": FUELS,
        "realtime_consumption": ("consumption",),
    }
    columns = [
        F.max(when(col("feed") == feed, col(name))).alias(to_snake_case(name))
        for feed, names in fields_by_feed.items()
        for name in names
    ]
    hours = (
        market.get_current_items(responses, fields_by_feed, [*FUELS, "consumption"])
        .groupBy(*AREA_HOUR_KEYS)
        .agg(*columns)
    )
    return hours.withColumn("surplus", col("total") - col("consumption"))


def get_current_fields(
    responses: DataFrame, feeds: Sequence[str] = PASS_THROUGH_FEEDS
) -> DataFrame:
    """Return the current items in long format, one row per field, so that fields the operator adds are not lost.

    The date is one of the fields, so every item has at least one row.
    """
    current_items = market.keep_current_item(
        market.scan_variant_items(market.filter_http_ok(responses, feeds))
    )
    value = col("value")
    return explode_fields(current_items).select(
        *AREA_FEED_HOUR_KEYS,
        "field_name",
        json_number(value).alias("number_value"),
        json_text(value).alias("text_value"),
        *RESPONSE_VERSION_COLUMNS,
    )


def revised_actuals(
    responses: DataFrame, feeds: Sequence[str] = tuple(ACTUAL_MEASURES)
) -> DataFrame:
    """Return current prices, consumption and system direction with the schema and feed names of ``market_hours``."""
    return versioned_actuals(responses, feeds).drop(*RESPONSE_VERSION_COLUMNS)


def versioned_actuals(
    responses: DataFrame, feeds: Sequence[str] = tuple(ACTUAL_MEASURES)
) -> DataFrame:
    """Like :func:`revised_actuals`, with the version columns of each row's source response."""
    measures = {feed: ACTUAL_MEASURES[feed] for feed in feeds}
    items = market.get_current_items(responses, measures, sorted(measures.values()))
    stored_feed = map_values(col("feed"), STORED_FEEDS)
    amount = market.feed_measure(measures)
    return items.select(
        "area_id",
        stored_feed.alias("feed"),
        "ts",
        amount.alias("amount"),
        *RESPONSE_VERSION_COLUMNS,
    )


def revision_history(
    responses: DataFrame, measures: Mapping[str, str] = ACTUAL_MEASURES
) -> DataFrame:
    """Build the SCD Type 2 history of each hour's value. A version is valid from its first fetch to the next change."""
    observations = (
        market.scan_items_with_duplicates(
            responses, measures, sorted(set(measures.values()))
        )
        .groupBy(*AREA_FEED_HOUR_KEYS, *RESPONSE_VERSION_COLUMNS)
        .agg(max_by(market.feed_measure(measures), "position").alias("amount"))
    )
    hour_window = Window.partitionBy(*AREA_FEED_HOUR_KEYS)
    fetch_window = hour_window.orderBy(*RESPONSE_VERSION_COLUMNS)
    is_first = row_number().over(fetch_window) == 1
    return (
        observations.withColumn(
            "opens",
            is_first | ~col("amount").eqNullSafe(lag("amount").over(fetch_window)),
        )
        .withColumn("version", count_if("opens").over(fetch_window).cast("int"))
        .groupBy(*AREA_FEED_HOUR_KEYS, "version")
        .agg(
            F.max("amount").alias("amount"),
            F.min("fetched_at").alias("valid_from"),
            count("*").alias("n"),
        )
        .select(
            *AREA_FEED_HOUR_KEYS,
            "version",
            "amount",
            "valid_from",
            lead("valid_from").over(hour_window.orderBy("version")).alias("valid_to"),
            col("n").alias("n_responses"),
        )
    )


def plan_versus_actual(responses: DataFrame) -> DataFrame:
    """Compare planned and actual generation per day and fuel, over the hours that have both."""
    feeds = ("generation_plan", "realtime_generation")
    generation_by_fuel = market.get_current_items(responses, feeds, FUELS).unpivot(
        AREA_FEED_HOUR_KEYS, list(FUELS), "fuel", "mwh"
    )
    planned, actual = map(col, feeds)
    return (
        pivot_series(
            filter_not_null(generation_by_fuel, "mwh"),
            [*AREA_HOUR_KEYS, "fuel"],
            "feed",
            "mwh",
            feeds,
            required=feeds,
        )
        .groupBy("area_id", to_date("ts").alias("day"), "fuel")
        .agg(
            count("*").alias("n_hours"),
            F.sum(planned).alias("planned_mwh"),
            F.sum(actual).alias("actual_mwh"),
            F.sum(F.abs(planned - actual)).alias("abs_deviation_mwh"),
        )
    )


def capacity_margin(responses: DataFrame, forecast_hours: DataFrame) -> DataFrame:
    """Compute declared capacity minus forecast demand and frequency reserve. A null reserve is treated as zero."""
    declared_amounts = market.get_current_amounts(
        responses, {"available_capacity": "total", "reserve_amount": "amount"}
    )
    demand = forecast_hours.filter(col("feed") == "demand").select(
        *AREA_FEED_HOUR_KEYS, col("forecast").alias("amount")
    )
    hours = pivot_market_feeds(
        declared_amounts.unionByName(demand),
        "available_capacity",
        "demand",
        "reserve_amount",
        required=["available_capacity"],
    )
    return (
        hours.withColumnsRenamed(
            {"available_capacity": "capacity", "reserve_amount": "reserve"}
        )
        .withColumn("margin", col("capacity") - col("demand") - zeroifnull("reserve"))
        .withColumn("margin_ratio", try_divide("margin", "demand"))
    )
