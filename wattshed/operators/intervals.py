"""Explode intervals into points, and merge overlapping or adjacent intervals."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    sequence,
    when,
)

Aggregations = Mapping[str, Callable[[str], Column]]


def expand_intervals(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Explode to one row per day or integer in ``[first, last]``. Open-ended or reversed intervals are dropped."""
    return df.withColumn(
        output_col, explode(when(first <= last, sequence(first, last)))
    )


def merge_intervals(
    df: DataFrame, keys: Sequence[str], aggregations: Aggregations, block_length: int
) -> DataFrame:
    """Merge overlapping or adjacent non-empty integer intervals ``[start, end)`` for each key.

    ``aggregations`` maps additional columns to ``F.sum``, ``F.min`` or ``F.max``. The result contains ``keys``,
    ``start``, ``end`` and those columns.

    Intervals are split at block boundaries and merged within each block. Only the segments that touch a boundary,
    at most two per block, are then merged across the whole key.
    """
    start = col("start")
    end = col("end")
    block = col("_block")
    block_start = block * block_length
    block_end = (block + 1) * block_length
    first_block = floor(start / block_length)
    last_block = floor((end - 1) / block_length)
    segments = expand_intervals(df, first_block, last_block, "_block").select(
        *keys,
        "_block",
        greatest(start, block_start).alias("start"),
        least(end, block_end).alias("end"),
        *[when(start >= block_start, col(name)).alias(name) for name in aggregations],
    )
    merged_per_block = _merge_within_group(segments, [*keys, "_block"], aggregations)
    regrouped = merged_per_block.withColumn(
        "_block", when((start > block_start) & (end < block_end), block)
    )
    return _merge_within_group(regrouped, [*keys, "_block"], aggregations).drop(
        "_block"
    )


def _merge_within_group(
    df: DataFrame, group: Sequence[str], aggregations: Aggregations
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        df.withColumn("_after_gap", col("start") > prev_max_end)
        .withColumn("_island", count_if("_after_gap").over(window))
        .groupBy(*group, "_island")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()],
        )
        .drop("_island")
    )
