"""Parse forecast vendor payloads: ``{"data": [...]}`` bodies from responses and archive members.

A payload is *valid* if it is a JSON object with a ``data`` array. Its *records* are the objects in that array
whose start time parses as a timestamp, which becomes ``ts``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_variant_get

from wattshed.functions.clock import parse_vendor_time
from wattshed.functions.json_values import json_decimal
from wattshed.functions.labels import map_values
from wattshed.sources.envelopes import (
    VARIANT_ENTRY_TYPE,
    entry_schema,
    explode_timestamped_entries,
    parse_envelopes,
)

# Vendor field names for the start of a record's hour and for the band values, ordered low to high.
TIME_FIELD = "From yyyy-mm-dd hh:mm"
BAND_FIELDS = ("Bottom", "Average", "Top")

POINT_FEEDS = (
    "price",
    "unlicensed_solar",
    "licensed_solar",
    "wind",
    "dam_hydro",
    "runofriver_hydro",
    "demand",
)

# Daily publication time of the single forecast issue retained for each feed or ensemble.
PINNED_ISSUE_TIMES = {
    "demand": time(11, 15),
    "unlicensed_solar": time(11, 13),
    "licensed_solar": time(11, 13),
    "wind": time(11, 14),
    "runofriver_hydro": time(11, 50),
}
ENSEMBLE_ISSUE_TIMES = {"ens": time(12, 0), "ensext": time(0, 0)}


def issue_minute(feed: Column, schedule: Mapping[str, time]) -> Column:
    """Return the feed's issue time in minutes after midnight; null for feeds not in ``schedule``."""
    return map_values(
        feed,
        {
            name: issue_time.hour * 60 + issue_time.minute
            for name, issue_time in schedule.items()
        },
    )


def parse_payloads(payloads: DataFrame, fields: Iterable[str] | None = ()) -> DataFrame:
    """Parse ``body`` into ``entries`` with the given ``fields``; ``entries`` is null for invalid payloads.

    Pass ``None`` to keep all fields.
    """
    field_types = {TIME_FIELD: "string", **dict.fromkeys(fields or (), "variant")}
    entry_type = VARIANT_ENTRY_TYPE if fields is None else entry_schema(field_types)
    return parse_envelopes(payloads, "data", entry_type).drop("body", "is_object")


def record_time(entry: Column) -> Column:
    """Parse the timestamp of a struct entry; null if the entry is not a record."""
    return parse_vendor_time(entry[TIME_FIELD])


def explode_records(
    parsed_payloads: DataFrame, measures: Mapping[str, str]
) -> DataFrame:
    """Return one row per record with ``position``, ``ts`` and ``measures`` (field to column name) as doubles."""
    entry = col("entry")
    measure_columns = {
        name: json_decimal(entry[field]) for field, name in measures.items()
    }
    return (
        explode_timestamped_entries(parsed_payloads, record_time(entry))
        .withColumns(measure_columns)
        .drop("entry")
    )


def scan_variant_records(payloads: DataFrame) -> DataFrame:
    """Return one row per record with ``position``, ``ts`` and the record in a ``VARIANT`` ``entry`` column."""
    ts = parse_vendor_time(try_variant_get("entry", f'$["{TIME_FIELD}"]', "string"))
    return explode_timestamped_entries(parse_payloads(payloads, None), ts)
