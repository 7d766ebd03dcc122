from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import array, col, parse_json

from tests.support import make_ts
from wattshed.functions import clock, json_values, labels, numbers


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to values of one type and collects the results in order."""

    def apply_function(function, values, data_type):
        result_df = spark.createDataFrame(
            [(value,) for value in values], f"value {data_type}"
        ).select(function(col("value")))
        return [row[0] for row in result_df.collect()]

    return apply_function


def test_parse_market_time_ignores_utc_offset(apply):
    texts = [f"2025-03-09T02:30:00{suffix}" for suffix in ("", "Z", "+03:00", "-11:30")]
    assert (
        apply(clock.parse_market_time, texts, "string")
        == [datetime(2025, 3, 9, 2, 30)] * 4
    )


def test_parse_market_time_returns_null_for_invalid_input(apply):
    malformed = [
        None,
        "",
        "2025-01-01",
        "2025-01-01 05:00:00",
        "2025-01-01T05:00",
        "2025-01-01T05:00:00.0",
        "2025-01-01T05:00:00\n",
    ]
    out_of_range = [
        "2025-02-29T00:00:00",
        "2025-01-01T24:00:00",
        "2025-01-01T00:00:60",
        "0000-01-01T00:00:00",
    ]
    assert set(apply(clock.parse_market_time, malformed + out_of_range, "string")) == {
        None
    }


def test_timestamps_round_trip_including_dst_gap(apply):
    timestamps = [
        datetime(2025, 3, 9, 2),
        datetime(1969, 12, 31, 23),
        datetime(2025, 11, 2, 1),
    ]
    for encode, decode in [
        (clock.format_market_time, clock.parse_market_time),
        (clock.format_issue_id, clock.parse_issue_id),
        (clock.hour_number, clock.from_hour_number),
        (clock.epoch_seconds, clock.from_epoch_seconds),
    ]:
        assert (
            apply(
                lambda ts, encode=encode, decode=decode: decode(encode(ts)),
                timestamps,
                "timestamp_ntz",
            )
            == timestamps
        )


def test_json_extractors_respect_value_types(apply):
    values = [
        "1",
        "-2.5e1",
        '"3.5"',
        '"1e3"',
        '"NaN"',
        "true",
        "null",
        "[1]",
        '{"a": 1}',
    ]

    def extract(extractor):
        return apply(lambda text: extractor(parse_json(text)), values, "string")

    assert extract(json_values.json_number) == [1.0, -25.0, *[None] * 7]
    assert extract(json_values.json_decimal) == [1.0, -25.0, 3.5, *[None] * 6]
    assert extract(json_values.json_text) == [
        None,
        None,
        "3.5",
        "1e3",
        "NaN",
        *[None] * 4,
    ]


def test_round_float_matches_python_round(apply):
    floats = np.float32(np.arange(-2000, 2000) / 20).tolist()
    assert apply(lambda value: numbers.round_float(value, 1), floats, "float") == [
        round(value, 1) for value in floats
    ]


@pytest.mark.parametrize("pct", [5, 55, 95])
def test_percentile_of_sorted(apply, pct):
    arrays = [[3.0], [1.0, 2.0], [float(n * n) for n in range(21)]]
    result = apply(
        lambda values: numbers.percentile_of_sorted(values, pct),
        [*arrays, []],
        "array<double>",
    )
    assert result == pytest.approx(
        [*[np.percentile(values, pct) for values in arrays], None]
    )


def test_one_hot_returns_all_zeros_for_unknown_category(apply):
    encoded = apply(
        lambda value: array(*labels.one_hot("is", value, ["a", "b"]).values()),
        ["b", "c", None],
        "string",
    )
    assert encoded == [[0.0, 1.0], [0.0, 0.0], [0.0, 0.0]]
