"""Rounding and basic statistics helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    floor,
    get,
    greatest,
    isnan,
    rint,
    size,
    sqrt,
    when,
)

TIE_TOLERANCE = 1e-9


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return when(~isnan(value), value)


def round_float(value: Column, decimals: int) -> Column:
    """Round the exact value of a 32-bit float to a few decimal places, half to even, returning a double.

    Widening and scaling are both exact, so the floats 0.15, 0.25 and 0.35 round to 0.2, 0.2 and 0.3.
    Adding zero normalises negative zero.
    """
    scale = 10.0**decimals
    return rint(value.cast("double") * scale) / scale + 0.0


def round_off_noise(total: Column) -> Column:
    """Round a sum to nine decimal places so that summation order cannot affect tie-breaking."""
    return F.round(total, 9)


def is_tied_with(error: Column, min_error: Column) -> Column:
    """Check whether ``error`` is at most ``min_error``, within a relative floating-point tolerance."""
    return error <= min_error * (1 + TIE_TOLERANCE)


def root_mean_square(error: Column) -> Column:
    """Aggregate function: return the square root of the mean squared value."""
    return sqrt(avg(error * error))


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate function: check whether a group has more than one distinct value. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def pinball_loss(error: Column, level: Column) -> Column:
    """Return the loss of a quantile forecast at ``level`` (0 to 1), where ``error`` is actual minus forecast."""
    return greatest(level * error, (level - 1) * error)


def percentile_of_sorted(values: Column, pct: Column | int) -> Column:
    """Return the linearly interpolated percentile of an ascending array, or null if the array is empty."""
    scaled_index = (size(values) - 1) * pct
    lower_index = floor(scaled_index / 100).cast("int")
    lower = get(values, lower_index)
    upper = coalesce(get(values, lower_index + 1), lower)
    return lower + (upper - lower) * (scaled_index % 100 / 100)
