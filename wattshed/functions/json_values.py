"""Strictly typed extraction of ``VARIANT`` values. A plain cast would coerce ``"12"`` and ``true`` to numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, schema_of_variant, to_json, when

_QUOTED_DECIMAL_PATTERN = r'^"(-?\d+(?:\.\d+)?)"$'


def json_text(value: Column) -> Column:
    """Return a decoded JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return to_json(value).try_cast("double")


def json_decimal(value: Column) -> Column:
    """Return a JSON number or a plain decimal string such as ``"-12.5"`` as a double, or null otherwise."""
    return regexp_replace(to_json(value), _QUOTED_DECIMAL_PATTERN, "$1").try_cast(
        "double"
    )
