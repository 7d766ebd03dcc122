"""Parse market operator responses: ``{"items": [...]}`` bodies, one feed per response.

A response is *valid* if its status is 200 and its body is a JSON object. Its *items* are the objects in the
``items`` array whose ``date`` parses as a timestamp, which becomes ``ts``.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, posexplode_outer, try_variant_get, when

from wattshed.functions.clock import parse_market_time
from wattshed.functions.json_values import json_text
from wattshed.functions.labels import map_values
from wattshed.keys import AREA_FEED_HOUR_KEYS, RESPONSE_VERSION_COLUMNS
from wattshed.operators.revisions import descending, top_n_per_key, top_rank_per_key
from wattshed.sources.envelopes import (
    VARIANT_ENTRY_TYPE,
    PartitionPlan,
    entry_schema,
    explode_timestamped_entries,
    deduplicate_responses,
    repartition_and_deduplicate,
    parse_envelopes,
)

HTTP_OK = 200
TIME_FIELD = "date"
TEXT_FIELDS = ("hour", "time")

# Item fields per feed, excluding the date. Names match the market operator's API.
FEED_FIELDS = {
    "balancing": ("hour", "yal0", "yal1", "yal2", "yal_delivered", "net"),
    "live_balancing": ("hour", "yal0", "yal1", "yal2", "yal_delivered", "net"),
    "offer_independent": ("hour", "priceIndependentSales"),
    "offer_block": ("time", "matchedBlockSales", "unMatchedBlockSales"),
    "offer_submitted": ("hour", "totalSalesOffer"),
    "offer_cleared": ("hour", "matchedBids", "totalSalesMatchedOffer"),
    "offer_flexible": (
        "hour",
        "matchedFlexibleBuyingOfferQuantity",
        "matchedFlexibleSales",
    ),
    "generation_plan": ("time", "total", "naturalGas", "wind", "river", "sun"),
    "available_capacity": (
        "hour",
        "total",
        "naturalGas",
        "wind",
        "lignite",
        "blackCoal",
        "importCoal",
        "fueloil",
        "geothermal",
        "dammedHydro",
        "naphta",
        "biomass",
        "river",
        "sun",
        "other",
    ),
    "reserve_amount": ("hour", "amount"),
    "reserve_price": ("hour", "price"),
    "realtime_generation": ("hour", "total", "naturalGas", "wind", "river", "sun"),
    "realtime_consumption": ("time", "consumption"),
    "marginal_price": ("hour", "systemMarginalPrice"),
    "curve_page": ("price", "supply", "demand"),
}

# The outage notice feed and its field-to-column mappings.
NOTICE_FEED = "market_messages"
NOTICE_TEXT_FIELDS = {
    "orgName": "org_name",
    "powerPlantName": "plant_name",
    "uevcbName": "unit_name",
    "caseStartDate": "case_start",
    "caseEndDate": "case_end",
    "reason": "reason",
}
NOTICE_MEASURES = {
    "operatorPower": "operator_power",
    "capacityAtCaseTime": "capacity_at_case_time",
}


def item_schema(fields: Sequence[str]) -> str:
    """Build the item schema. Text fields are read as ``VARIANT`` because ``string`` would accept any JSON value."""
    field_types = {
        name: "variant" if name in TEXT_FIELDS else "double" for name in fields
    }
    return entry_schema({TIME_FIELD: "string", **field_types})


def filter_http_ok(
    responses: DataFrame, feeds: Collection[str] | None = None
) -> DataFrame:
    """Filter to responses with status 200, optionally limited to ``feeds``. Both filters are pushed down to the scan."""
    ok_responses = responses.filter(col("http_status") == HTTP_OK)
    return (
        ok_responses if feeds is None else ok_responses.filter(col("feed").isin(*feeds))
    )


def parse_valid_responses(
    responses: DataFrame, fields: Sequence[str] | None = ()
) -> DataFrame:
    """Parse valid responses into ``entries`` with the given ``fields``; ``None`` keeps all fields."""
    parsed = parse_envelopes(
        filter_http_ok(responses),
        "items",
        VARIANT_ENTRY_TYPE if fields is None else item_schema(fields),
    )
    return parsed.filter("is_object").drop("is_object", "body")


def flag_valid_responses(
    responses: DataFrame, feeds: Collection[str], fields: Sequence[str] = ()
) -> DataFrame:
    """Add an ``is_good`` flag to all responses of ``feeds`` and replace the body with ``entries`` (null if invalid)."""
    parsed = parse_envelopes(
        responses.filter(col("feed").isin(*feeds)), "items", item_schema(fields)
    )
    is_valid = col("http_status").eqNullSafe(HTTP_OK) & col("is_object")
    flagged = parsed.withColumns(
        {"is_good": is_valid, "entries": when(is_valid, col("entries"))}
    )
    return flagged.drop("is_object", "body")


def parse_entries(
    responses: DataFrame,
    feeds: Collection[str],
    partition_plan: PartitionPlan | None = None,
) -> DataFrame:
    """Return one row per entry with all fields of ``feeds``, or a single row for a response without entries.

    Responses are deduplicated first. ``is_good`` marks valid responses, and ``ts`` is null unless the entry is an item.
    """
    fields = get_feed_fields(feeds)
    entry = posexplode_outer("entries").alias("position", "entry")
    deduplicated = repartition_and_deduplicate(
        responses.filter(col("feed").isin(*feeds)), partition_plan
    )
    entries = flag_valid_responses(deduplicated, feeds, fields).select("*", entry)
    return entries.withColumns(
        {"ts": item_time(col("entry")), **_field_values(fields)}
    ).drop("entries", "entry")


def get_feed_fields(feeds: Collection[str]) -> list[str]:
    """Return the distinct fields across ``feeds``."""
    return list(dict.fromkeys(field for feed in feeds for field in FEED_FIELDS[feed]))


def parse_notice_entries(responses: DataFrame) -> DataFrame:
    """Parse valid outage responses into ``outage_notices`` columns. Entries have no date field, so all are kept.

    A response without entries produces a single row with a null ``position``.
    """
    text_types = dict.fromkeys(NOTICE_TEXT_FIELDS, "variant")
    measure_types = dict.fromkeys(NOTICE_MEASURES, "double")
    parsed = parse_envelopes(
        deduplicate_responses(filter_http_ok(responses, [NOTICE_FEED])),
        "items",
        entry_schema(text_types | measure_types),
    )
    entries = parsed.filter("is_object").select(
        "*", posexplode_outer("entries").alias("position", "entry")
    )
    return entries.select(
        "area_id",
        *RESPONSE_VERSION_COLUMNS,
        "position",
        *[
            json_text(col("entry")[field]).alias(name)
            for field, name in NOTICE_TEXT_FIELDS.items()
        ],
        *[col("entry")[field].alias(name) for field, name in NOTICE_MEASURES.items()],
    )


def item_time(entry: Column) -> Column:
    """Parse the timestamp of a struct entry; null if the entry is not an item."""
    return parse_market_time(entry[TIME_FIELD])


def explode_items(valid_responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode parsed responses into items, one column per field. Values of the wrong JSON type become null."""
    return (
        explode_timestamped_entries(valid_responses, item_time(col("entry")))
        .withColumns(_field_values(fields))
        .drop("entry")
    )


def scan_items_with_duplicates(
    responses: DataFrame, feeds: Collection[str], fields: Sequence[str]
) -> DataFrame:
    """Return the items of the valid responses of ``feeds`` without deduplicating the responses."""
    return explode_items(
        parse_valid_responses(filter_http_ok(responses, feeds), fields), fields
    )


def scan_items(
    responses: DataFrame, feeds: Collection[str], fields: Sequence[str]
) -> DataFrame:
    """Return the items of the valid responses of ``feeds`` after deduplicating the responses."""
    return explode_items(
        parse_valid_responses(
            deduplicate_responses(filter_http_ok(responses, feeds)), fields
        ),
        fields,
    )


def scan_variant_items(responses: DataFrame) -> DataFrame:
    """Return the items of valid responses in a ``VARIANT`` ``entry`` column, preserving all fields."""
    ts = parse_market_time(try_variant_get("entry", f"$.{TIME_FIELD}", "string"))
    return explode_timestamped_entries(parse_valid_responses(responses, None), ts)


def entries_as_json(responses: DataFrame) -> DataFrame:
    """Return one row per entry of each valid response, or a single row if it has none. Only items have a ``ts``.

    ``item`` is the entry's JSON text. Parsing the body twice is cheaper than serializing that text from a ``VARIANT``.
    """
    with_json_text = (
        parse_envelopes(responses, "items", "string")
        .withColumnRenamed("entries", "texts")
        .drop("is_object")
    )
    entries = parse_valid_responses(with_json_text).select(
        "*", posexplode_outer("entries").alias("position", "entry")
    )
    item_columns = {"ts": item_time(col("entry")), "item": get("texts", "position")}
    return entries.withColumns(item_columns).drop("texts", "entries", "entry")


def keep_latest(items: DataFrame) -> DataFrame:
    """Keep all items from the latest response for each area, feed and hour, including duplicates."""
    return top_rank_per_key(
        items, AREA_FEED_HOUR_KEYS, descending(*RESPONSE_VERSION_COLUMNS)
    )


def keep_current_item(items: DataFrame) -> DataFrame:
    """Keep the *current item* for each area, feed and hour: the last one in the latest response with that hour."""
    return top_n_per_key(
        items, AREA_FEED_HOUR_KEYS, descending(*RESPONSE_VERSION_COLUMNS, "position")
    )


def get_current_items(
    responses: DataFrame, feeds: Collection[str], fields: Sequence[str]
) -> DataFrame:
    """Return the current items of ``feeds``; see :func:`keep_current_item`."""
    return keep_current_item(scan_items_with_duplicates(responses, feeds, fields))


def get_current_amounts(responses: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Return the current value of one measure per feed as ``area_id``, ``feed``, ``ts`` and ``amount``."""
    items = get_current_items(responses, measures, sorted(set(measures.values())))
    return items.select(*AREA_FEED_HOUR_KEYS, feed_measure(measures).alias("amount"))


def feed_measure(measures: Mapping[str, str]) -> Column:
    """Select the field that ``measures`` maps the row's feed to."""
    return map_values(
        col("feed"), {feed: col(field) for feed, field in measures.items()}
    )


def _field_values(fields: Sequence[str]) -> dict[str, Column]:
    entry = col("entry")
    return {
        name: json_text(entry[name]) if name in TEXT_FIELDS else entry[name]
        for name in fields
    }
