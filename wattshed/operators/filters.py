"""Row filters."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, lit, to_date


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return df.filter(reduce(and_, [col(name).isNotNull() for name in columns]))


def in_key_range(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that checks each of ``keys`` against its min and max in ``df``. Scans ``df`` eagerly.

    Nulls count as in range, so the predicate is never null, and is false only for keys that cannot be in ``df``.
    """
    ranges = df.agg(
        *[
            array(F.min(key), F.max(key)).cast("array<string>").alias(key)
            for key in keys
        ]
    ).first()

    def in_range(key: str) -> Column:
        value = col(key)
        bounds = [
            lit(x).cast(df.schema[key].dataType) for x in ranges[key] if x is not None
        ]
        return (value.isNull() | value.between(*bounds)) if bounds else value.isNull()

    return reduce(and_, map(in_range, keys))


def with_lead_day(
    df: DataFrame,
    issued_at: Column | str,
    min_lead: Column | int,
    max_lead: Column | int,
) -> DataFrame:
    """Add ``lead_day`` (calendar days from ``issued_at`` to ``ts``) and filter it to ``[min_lead, max_lead]``."""
    lead_day = datediff(to_date("ts"), to_date(issued_at))
    return df.filter(lead_day.between(min_lead, max_lead)).withColumn(
        "lead_day", lead_day
    )


def filter_fetched_until(df: DataFrame, until: datetime | None) -> DataFrame:
    """Keep rows with ``fetched_at`` at or before the wall-clock time ``until``, or all rows if it is ``None``."""
    return (
        df
        if until is None
        else df.filter(col("fetched_at") <= lit(str(until)).cast("timestamp_ntz"))
    )


def filter_fetched_since(df: DataFrame, since: datetime | None) -> DataFrame:
    """Keep rows with ``fetched_at`` at or after the wall-clock time ``since``, or no rows if it is ``None``."""
    return df.filter(
        col("fetched_at") >= lit(since and str(since)).cast("timestamp_ntz")
    )


def compute_fetch_cutoffs(df: DataFrame, parts: int) -> list[datetime]:
    """Return the end times of ``parts`` equal periods spanning ``fetched_at``, or an empty list if ``df`` is empty."""
    min_ts, max_ts = df.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    return (
        []
        if max_ts is None
        else sorted({max_ts - (max_ts - min_ts) * i / parts for i in range(parts)})
    )
