"""Test the generic operators on hand-computed cases and, using small blocks, against plain Python and pandas."""

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import assert_same_rows, make_ts, collect_sorted_rows
from wattshed.operators.intervals import expand_intervals, merge_intervals
from wattshed.operators.reshape import pivot_series
from wattshed.operators.revisions import upsert_by_key, anti_join_null_safe
from wattshed.operators.windows import (
    LookbackWindow,
    add_row_number,
    trim_trailing_zeros,
    with_previous_timestamp,
)

fast_settings = settings(max_examples=8, deadline=None, derandomize=True, database=None)
sparse_series_strategy = st.dictionaries(
    st.tuples(st.integers(1, 2), st.integers(-30, 30)),
    st.none() | st.integers(-9, 9).map(float),
    min_size=12,
    max_size=90,
)


def make_series_df(spark, series):
    return spark.createDataFrame(
        [(key, make_ts(1, hour), y) for (key, hour), y in series.items()],
        "key int, ts timestamp_ntz, y double",
    )


def test_upsert_preserves_batch_duplicates_and_unmatched_keys(spark):
    existing_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (2, "c")], "key int, value string"
    )
    batch_df = spark.createDataFrame(
        [(2, "x"), (2, "x"), (3, None)], existing_df.schema
    )
    assert_same_rows(
        collect_sorted_rows(upsert_by_key(existing_df, batch_df, ["key"])),
        [(1, "a"), (2, "x"), (2, "x"), (3, None)],
    )


def test_upsert_ignores_older_versions(spark):
    existing_df = spark.createDataFrame(
        [(1, "old", None), (2, "old", 5), (3, "old", 9)],
        "key int, value string, version int",
    )
    batch_df = spark.createDataFrame(
        [(key, "new", 5) for key in (1, 2, 3)], existing_df.schema
    )
    merged_df = upsert_by_key(existing_df, batch_df, ["key"], ["version"])
    assert collect_sorted_rows(merged_df, "key", "value") == [
        (1, "new"),
        (2, "new"),
        (3, "old"),
    ]


def test_anti_join_treats_null_keys_as_equal(spark):
    existing_df = spark.createDataFrame([(1, None), (3, "y")], "a int, b string")
    batch_df = spark.createDataFrame(
        [(1, None), (2, "x"), (2, "x"), (3, "y"), (3, "y")], existing_df.schema
    )
    assert collect_sorted_rows(
        anti_join_null_safe(batch_df, existing_df, ["a", "b"])
    ) == [(2, "x"), (2, "x")]


@pytest.mark.parametrize(
    ("required", "keys"), [([], [1, 2, 3]), (["a"], [1, 2]), (["a", "b"], [1])]
)
def test_pivot_series_drops_keys_missing_required_labels(spark, required, keys):
    rows = [
        (1, "a", 1.0),
        (1, "a", 1.0),
        (1, "b", None),
        (2, "a", None),
        (3, "b", 3.0),
        (4, "c", 4.0),
    ]
    wide_df = pivot_series(
        spark.createDataFrame(rows, "key int, label string, v double"),
        ["key"],
        "label",
        "v",
        ["a", "b"],
        required,
    )
    assert collect_sorted_rows(wide_df) == [
        row
        for row in [(1, 1.0, None), (2, None, None), (3, None, 3.0)]
        if row[0] in keys
    ]


@fast_settings
@given(series=sparse_series_strategy, block=st.integers(1, 9))
def test_row_lags_and_means_match_pandas(spark, series, block):
    window = LookbackWindow(["key"], "row_no", reach=5, block_length=block)
    numbered_df = add_row_number(
        make_series_df(spark, series), ["key"], block_hours=block
    )
    result = window.with_columns(
        numbered_df, {"lag": window.lag("y", 5), "mean": window.trailing_mean("y", 3)}
    )
    expected = []
    for key, y in pd.Series(series, dtype=float).sort_index().groupby(level=0):
        for row_no, ((_, hour), *values) in enumerate(
            zip(y.index, y.shift(5), y.shift(1).rolling(3).mean()), start=1
        ):
            expected.append(
                (
                    key,
                    make_ts(1, hour),
                    row_no,
                    *[None if pd.isna(value) else value for value in values],
                )
            )
    assert_same_rows(collect_sorted_rows(result.drop("y")), expected)


@fast_settings
@given(series=sparse_series_strategy, block=st.integers(1, 9))
def test_previous_timestamp_is_found_across_blocks(spark, series, block):
    result = with_previous_timestamp(
        make_series_df(spark, series), ["key"], "ts", "previous", block
    )
    expected = [
        (
            key,
            make_ts(1, hour),
            max(
                (make_ts(1, h) for k, h in series if k == key and h < hour),
                default=None,
            ),
        )
        for key, hour in series
    ]
    assert_same_rows(collect_sorted_rows(result.drop("y")), expected)


@fast_settings
@given(
    spans=st.lists(
        st.tuples(st.integers(-60, 60), st.sampled_from([1, 1, 2, 3, 25])),
        min_size=8,
        max_size=30,
    ),
    block=st.integers(1, 16),
)
def test_merge_intervals_matches_sequential_sweep(spark, spans, block):
    expected = []
    for start, length in sorted(spans):
        if expected and start <= expected[-1][2]:
            expected[-1] = (
                0,
                expected[-1][1],
                max(expected[-1][2], start + length),
                expected[-1][3] + 1,
            )
        else:
            expected.append((0, start, start + length, 1))
    intervals_df = spark.createDataFrame(
        [(0, start, start + length, 1) for start, length in spans],
        "key int, start long, end long, n long",
    )
    assert_same_rows(
        collect_sorted_rows(
            merge_intervals(intervals_df, ["key"], {"n": F.sum}, block)
        ),
        expected,
    )


def test_window_frame_exceeding_max_lookback_raises():
    with pytest.raises(ValueError, match="reach"):
        LookbackWindow(["key"], "row_no", reach=5).frame(6, 1)


def test_expand_intervals_drops_open_ended_and_reversed_intervals(spark):
    intervals_df = spark.createDataFrame(
        [(1, 3), (5, 5), (9, 7), (1, None)], "first int, last int"
    )
    assert collect_sorted_rows(
        expand_intervals(intervals_df, col("first"), col("last"), "n"), "n"
    ) == [(1,), (2,), (3,), (5,)]


def test_only_trailing_zeros_are_trimmed(spark):
    series = {(1, hour): y for hour, y in enumerate([5.0, 0.0, -3.0, None, 0.0])} | {
        (2, 0): 0.0,
        (2, 1): 0.0,
    }
    trimmed_df = trim_trailing_zeros(make_series_df(spark, series), "y", ["key"])
    assert_same_rows(
        collect_sorted_rows(trimmed_df, "key", "y"),
        [(1, 5.0), (1, 0.0), (1, -3.0), (2, 0.0), (2, 0.0)],
    )
