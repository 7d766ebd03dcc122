"""Tests for batch jobs across multiple runs: reruns, crash recovery, late data and reports."""

from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    make_ts,
    make_market_response,
    collect_sorted_rows,
    read_stored_tables,
)
from wattshed.jobs import curves, weather


def test_curve_load_expires_exactly_one_day_and_reports_missing_pages(
    spark, inputs, output_dir
):
    pages = [
        make_market_response(
            page,
            "curve_page",
            make_ts(20, 9),
            (make_ts(20), {}),
            page_no=page,
            status=429 if page == 5 else 200,
        )
        for page in range(23)
    ]
    existing_points = [(1, make_ts(day), 1.0, 1.0, 1.0) for day in (5, 6, 7)]
    input_dir = inputs(
        curve_points=existing_points,
        market_responses=pages,
        load_runs=[(1, 1, "curves", make_ts(19, 21))],
    )
    curves.load_curves(spark, input_dir, output_dir)
    assert sorted(
        row[1] for row in read_stored_tables(output_dir)[curves.CURVES.name]
    ) == [make_ts(5), make_ts(7), *[make_ts(20)] * 22]
    assert_same_rows(
        collect_sorted_rows(curves.MISSING_PAGES.read(spark, output_dir), "page_no"),
        [(5,), (23,)],
    )


def test_weather_load_reports_invalid_blocks_and_decodes_conditions(
    spark, inputs, output_dir
):
    time_grids = {1: (0, 7200, 3600), 2: (0, 7201, 3600), 3: (0, 7200, 0)}
    blocks = [
        (block_id, 1, 1, 1, make_ts(1), *grid, *[[3.0, 4.0]] * 6)
        for block_id, grid in time_grids.items()
    ]
    codes = [("conditions.json", '{"3": {"day": {"description": "Grey"}}}')]
    weather.load_weather(
        spark, inputs(weather_blocks=blocks * 2, weather_codes=codes), output_dir
    )
    assert collect_sorted_rows(
        weather.INVALID_BLOCKS.read(spark, output_dir), "block_id"
    ) == [(2,), (3,)]
    assert_same_rows(
        collect_sorted_rows(weather.CONDITIONS.read(spark, output_dir), "site_1"),
        [("Grey",), (None,)],
    )
