"""Union DataFrames and pivot series from long to wide format."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def pivot_series(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    series: Sequence[str],
    required: Sequence[str] = (),
    all_or_none: Sequence[str] = (),
) -> DataFrame:
    """Pivot to one row per key and one column per series, using a single aggregation instead of chained joins.

    A key is kept if every ``required`` series has a row for it, even one with a null value. Requiring all
    series is equivalent to an inner join, one to a left join from that series, and none to a full outer join. The
    ``all_or_none`` series are null unless all of them have a row. Duplicates are aggregated before the shuffle.
    """
    series_name = col(pivot_col)

    def has_all(names: Sequence[str]) -> Column:
        return reduce(and_, [bool_or(series_name == name) for name in names], lit(True))

    def aggregate_series(name: str) -> Column:
        value = F.max(when(series_name == name, col(value_col)))
        return (
            when(has_all(all_or_none), value) if name in all_or_none else value
        ).alias(name)

    wide = (
        df.filter(series_name.isin(*series))
        .groupBy(*keys)
        .agg(*map(aggregate_series, series), has_all(required).alias("_complete"))
    )
    return wide.filter("_complete").drop("_complete")
