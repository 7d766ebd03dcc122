"""Wall-clock timestamp helpers. Every timestamp is a ``TIMESTAMP_NTZ`` in market time (UTC+3) unless named UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    expr,
    hour,
    lit,
    regexp_replace,
    substring,
    timestamp_add,
    to_date,
    translate,
    unix_date,
    when,
)

MARKET_UTC_OFFSET_HOURS = 3

_MARKET_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)?\z"
_VENDOR_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d\z"
_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_market_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss``, dropping any UTC offset without applying it. Returns null for invalid input."""
    return when(
        text.rlike(_MARKET_TIME_PATTERN),
        substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def parse_vendor_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm``. Returns null for invalid input."""
    return when(text.rlike(_VENDOR_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_issue_id(text: Column) -> Column:
    """Parse ``yyyyMMddHHmm``. Returns null for invalid input."""
    formatted = regexp_replace(
        text, r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)", "$1-$2-$3 $4:$5"
    )
    return when(text.rlike(r"^\d{12}\z"), parse_vendor_time(formatted))


def format_time(ts: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``. Unlike ``date_format``, this never converts via the session time zone."""
    return substring(ts.cast("string"), 1, 19)


def format_market_time(ts: Column) -> Column:
    """Write a time as requests to the market operator need it: ``2025-01-03T00:00:00+03:00``."""
    return concat(
        translate(format_time(ts), " ", "T"), lit(f"{MARKET_UTC_OFFSET_HOURS:+03d}:00")
    )


def format_issue_id(ts: Column) -> Column:
    """Format as ``yyyyMMddHHmm``, the vendor's forecast issue ID."""
    return substring(translate(format_time(ts), "-: ", ""), 1, 12)


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    return timestamp_add("HOUR", lit(hours), ts)


def to_market_time(utc_ts: Column | str) -> Column:
    return add_hours(utc_ts, MARKET_UTC_OFFSET_HOURS)


def offset_from_midnight(
    ts: Column | str, days: Column | int = 0, minutes: Column | int = 0
) -> Column:
    """Truncate ``ts`` to midnight, then add ``days`` and ``minutes``."""
    midnight = date_add(to_date(ts), days).cast("timestamp_ntz")
    return timestamp_add("MINUTE", lit(minutes), midnight)


def hour_number(ts: Column | str) -> Column:
    """Return whole hours since the Unix epoch, so that time offsets can use integer arithmetic."""
    return unix_date(to_date(ts)).cast("long") * 24 + hour(ts)


def from_hour_number(hours: Column) -> Column:
    return add_hours(expr(_EPOCH_SQL), hours)


def epoch_seconds(ts: Column) -> Column:
    """Return whole seconds since the Unix epoch, without time zone conversion."""
    return (ts - expr(_EPOCH_SQL)).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    return timestamp_add("SECOND", seconds, expr(_EPOCH_SQL))


def minutes_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional minutes."""
    return (end - start).cast("decimal(20,6)").cast("double") / 60
