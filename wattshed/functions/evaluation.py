"""Helpers that prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator, for use in ``select`` or ``withColumn``.

    The optimizer inlines a regular column's expression into every downstream filter and aggregate that
    references it, but does not inline a generator's output.
    """
    return explode(array(value))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it per array element."""
    return transform(array(value), lambda x: func(x))[0]
