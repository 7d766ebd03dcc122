"""Lags and rolling windows that avoid processing an entire series in one task.

A window partitioned only by the series key sorts the longest series on a single core. These operators split each
series into blocks and pad each block with copies of the preceding rows that its window frames need.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    lead,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from wattshed.functions.clock import hour_number

BLOCK_LENGTH = 2048


@dataclass(frozen=True)
class LookbackWindow:
    """A block-partitioned window that looks back up to ``reach`` positions in each series.

    ``position`` is an integer column, unique within each series keyed by ``by``. With hour numbers, lags are
    time-based and a missing hour yields null; with row numbers (see :func:`add_row_number`) they are row-based.
    """

    by: Sequence[str]
    position: str
    reach: int
    block_length: int = BLOCK_LENGTH

    def with_columns(self, df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Add columns built from :meth:`lag`, :meth:`trailing_mean` or :meth:`frame`."""
        return self.trim(self.pad(df).withColumns(dict(columns)))

    def pad(self, df: DataFrame) -> DataFrame:
        """Replicate each row into every block whose lookback covers it. Multiple window operations may follow."""
        position = col(self.position)
        blocks = sequence(
            self._block_of(position), self._block_of(position + self.reach)
        )
        # Repartition explicitly, or Spark would reuse an upstream partitioning by series and colocate all its blocks.
        return df.withColumn("_block", explode(blocks)).repartition(*self.by, "_block")

    def trim(self, padded: DataFrame) -> DataFrame:
        """Drop the replicated rows added by :meth:`pad`."""
        return padded.filter(col("_block") == self._block_of(col(self.position))).drop(
            "_block"
        )

    def frame(self, max_lag: int, min_lag: int) -> WindowSpec:
        """Return the window frame from ``max_lag`` to ``min_lag`` positions back; 0 is the current row."""
        if not 0 <= min_lag <= max_lag <= self.reach:
            raise ValueError(
                f"{max_lag} to {min_lag} steps back is outside the reach of {self.reach}"
            )
        return (
            Window.partitionBy(*self.by, "_block")
            .orderBy(self.position)
            .rangeBetween(-max_lag, -min_lag)
        )

    def lag(self, value: Column | str, offset: int) -> Column:
        """Return the value exactly ``offset`` positions back, or null if there is no such row."""
        return first(value).over(self.frame(offset, offset))

    def trailing_mean(self, value: Column | str, size: int, min_lag: int = 1) -> Column:
        """Return the mean of ``size`` positions ending ``min_lag`` back, or null if any is missing or null."""
        frame = self.frame(min_lag + size - 1, min_lag)
        return when(count(value).over(frame) == size, avg(value).over(frame))

    def mean_of_known(self, value: Column, size: int) -> Column:
        """Return the mean of the non-null values in the previous ``size`` positions.

        Computed as a difference of running totals, so the cost is independent of the frame size.
        """

        def rolling_total(aggregate: Column) -> Column:
            to_end, before_start = (
                self.frame(size, 1).rangeBetween(Window.unboundedPreceding, -lag)
                for lag in (1, size + 1)
            )
            return aggregate.over(to_end) - coalesce(
                aggregate.over(before_start), lit(0)
            )

        return try_divide(rolling_total(F.sum(value)), rolling_total(count(value)))

    def _block_of(self, position: Column) -> Column:
        return floor(position / self.block_length)


def time_block(ts: Column | str, block_hours: int = BLOCK_LENGTH) -> Column:
    """Return the index of the ``block_hours``-hour block that contains ``ts``."""
    return floor(hour_number(ts) / block_hours)


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str = "ts",
    block_hours: int = BLOCK_LENGTH,
) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each series in time order. Series keys must not be null.

    Rows are numbered within time blocks; only the per-block row counts are summed across the whole series.
    """
    with_block = df.withColumn("_block", time_block(ts_col, block_hours))
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_block"))
    offsets = (
        with_block.groupBy(*keys, "_block")
        .count()
        .select(*keys, "_block", (cumulative_count - col("count")).alias("_offset"))
    )
    block_row_number = row_number().over(
        Window.partitionBy(*keys, "_block").orderBy(ts_col)
    )
    return with_block.join(offsets.hint("shuffle_hash"), [*keys, "_block"]).select(
        *df.columns, (col("_offset") + block_row_number).alias("row_no")
    )


def with_previous_timestamp(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    output_col: str,
    block_hours: int = BLOCK_LENGTH,
) -> DataFrame:
    """Add ``output_col``, the previous timestamp in the series, with unbounded lookback.

    Timestamps must be unique within a series. Most rows are resolved within their own time block; only the first
    and last row of each block go through a second, cross-block window.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(ts_col)
    is_interior = col(output_col).isNotNull() & col("_next").isNotNull()
    return (
        df.withColumn("_block", time_block(ts_col, block_hours))
        .withColumns(
            {
                output_col: F.lag(ts_col).over(block_window),
                "_next": lead(ts_col).over(block_window),
            }
        )
        .withColumn("_block", when(is_interior, col("_block")))
        .withColumn(output_col, coalesce(output_col, F.lag(ts_col).over(block_window)))
        .drop("_block", "_next")
    )


def trim_trailing_zeros(
    df: DataFrame, value_col: str, keys: Sequence[str], ts_col: str = "ts"
) -> DataFrame:
    """Drop the rows after each group's last non-zero, non-null value. Groups with no such value are unchanged.

    Intended for small groups, such as the hours of a single response.
    """
    last_nonzero_ts = F.max(when(col(value_col) != 0, col(ts_col))).over(
        Window.partitionBy(*keys)
    )
    return (
        df.withColumn("_last", last_nonzero_ts)
        .filter(~(col(ts_col) > col("_last")).eqNullSafe(True))
        .drop("_last")
    )
