"""Value mapping, field name sanitisation and categorical encoding."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, translate, when


def map_values(key: Column, mapping: Mapping[object, object]) -> Column:
    """Look up ``key`` in ``mapping``, whose values are literals or columns. Returns null for unmapped keys."""
    return coalesce(
        *[when(key == map_key, value) for map_key, value in mapping.items()]
    )


def sanitize_field_name(name: Column) -> Column:
    """Replace spaces and colons in a field name with hyphens."""
    return translate(name, " :", "--")


def one_hot(prefix: str, category: Column, levels: Iterable[str]) -> dict[str, Column]:
    """One-hot encode ``category`` as 0.0 / 1.0 columns named ``<prefix>_<level>``. Null encodes as all zeros."""
    return {
        f"{prefix}_{level.lower().replace('-', '_')}": category.eqNullSafe(level).cast(
            "double"
        )
        for level in levels
    }
