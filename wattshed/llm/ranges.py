"""Operations over a global sort order that avoid shuffling an entire group into a single task."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    from_json,
    get,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from wattshed.workspace import StageFn


def with_prefix_sum(
    df: DataFrame,
    value: Column,
    order_by: Sequence[str],
    stage: StageFn,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``total_before``, the exclusive prefix sum of ``value`` within each ``by`` group.

    Rows are range-partitioned, so a large group spans many partitions. Only the first and last group of a partition
    can cross a partition boundary, so the offsets table has at most two rows per partition and is broadcast.
    """
    partitioned = stage(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    partitioned = partitioned.withColumn("_group", struct(*by) if by else lit(0))
    subtotal = struct("_group", "_total")
    boundary_totals = (
        partitioned.groupBy("_range", "_group")
        .agg(F.sum(value).alias("_total"))
        .groupBy("_range")
        .agg(array_distinct(array(F.min(subtotal), F.max(subtotal))).alias("_parts"))
        .select("_range", inline("_parts"))
    )
    preceding_ranges = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = boundary_totals.select(
        "_range", "_group", F.sum("_total").over(preceding_ranges).alias("_carried")
    )
    preceding_rows = (
        Window.partitionBy("_range", *by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = coalesce("_carried", lit(0)) + coalesce(
        F.sum(value).over(preceding_rows), lit(0)
    )
    joined = partitioned.join(broadcast(offsets), ["_range", "_group"], "left")
    return joined.select(*df.columns, prefix_sum.alias("total_before"))


def bucketize(value: Column, boundaries: Sequence[int]) -> Column:
    """Return the number of ascending ``boundaries`` that are <= ``value``, using binary search. Null maps to 0."""
    boundary_array = from_json(lit(json.dumps(list(boundaries))), "array<bigint>")
    steps = array(
        *[lit(1 << bit) for bit in range(len(boundaries).bit_length(), -1, -1)]
    )
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: acc
        + when(get(boundary_array, acc + step - 1) <= value, step).otherwise(0),
    )
