"""Tests for incremental loads with stale, late-arriving, partial and duplicate data."""

import json
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    make_ts,
    make_market_response,
    read_rows,
    collect_sorted_rows,
    make_vendor_body,
    make_zip,
)
from wattshed.jobs import actuals, curves, vendor_landing, weather
from wattshed.jobs.vendor_landing import VendorResponse
from wattshed.plans.features import imbalance_features
from wattshed.sources.vendor import POINT_FEEDS


def read_tuples(input_dir, table_name):
    return [tuple(row.values()) for row in read_rows(input_dir, table_name)]


def make_price_response(response_id, fetched_at, *prices):
    items = [(ts, {"systemMarginalPrice": price}) for ts, price in prices]
    return make_market_response(response_id, "marginal_price", fetched_at, *items)


def make_point_feed_responses(run_id, fetched_at, fields):
    body = make_vendor_body((make_ts(5), fields))
    return [
        (10 * run_id + n, run_id, 1, feed, fetched_at, body)
        for n, feed in enumerate(POINT_FEEDS)
    ]


def test_price_features_refresh_incrementally_and_report_revised_lags(
    spark, inputs, output_dir
):
    def refresh(n_hours, *responses):
        history = [
            (1, feed, make_ts(1, hour), 10.0)
            for feed in ("ptf", "smf")
            for hour in range(n_hours)
        ]
        input_dir = inputs(market_hours=history, market_responses=responses)
        return collect_sorted_rows(
            actuals.refresh_price_features(spark, input_dir, output_dir)
        )

    assert refresh(248) == []
    assert refresh(272, make_price_response(2, make_ts(20), (make_ts(1, 240), 99))) == [
        (1, make_ts(1, 264), 99.0, 10.0, 89.0)
    ]
    assert (
        refresh(272, make_price_response(1, make_ts(19), (make_ts(1, 240), 55))) == []
    )
    rebuilt_df = actuals.build_price_features(
        actuals.FEATURE_PRICES.read(spark, output_dir)
    )
    stored_rows = collect_sorted_rows(actuals.PRICE_FEATURES.read(spark, output_dir))
    assert len(stored_rows) == 272 and stored_rows == collect_sorted_rows(
        actuals.PRICE_FEATURES.conform(rebuilt_df)
    )


def test_merge_actuals_ignores_stale_response_and_adds_new_history(
    spark, inputs, output_dir
):
    for n_hours, response_id, price in [(24, 2, 200), (48, 1, 100)]:
        history = [(1, "ptf", make_ts(1, hour), 10.0) for hour in range(n_hours)]
        responses = [
            make_price_response(
                response_id, make_ts(5, response_id), (make_ts(1), price)
            )
        ]
        merged_df = actuals.merge_actuals(
            spark, inputs(market_hours=history, market_responses=responses), output_dir
        )
    expected = [("ptf", 10.0, "kept")] * 48 + [("smf", 200.0, "kept")]
    assert_same_rows(
        collect_sorted_rows(merged_df, "feed", "amount", "action"), expected
    )


def test_late_arriving_curve_page_is_loaded(spark, inputs, output_dir):
    for page, runs in [(0, [(1, 1, "curves", make_ts(20, 6))]), (1, [])]:
        response = make_market_response(
            page, "curve_page", make_ts(20, 9), (make_ts(20, page), {}), page_no=page
        )
        curves.load_curves(
            spark, inputs(market_responses=[response], load_runs=runs), output_dir
        )
    assert collect_sorted_rows(curves.CURVES.read(spark, output_dir), "ts") == [
        (make_ts(20),),
        (make_ts(20, 1),),
    ]
    assert curves.MISSING_PAGES.read(spark, output_dir).count() == 22


def test_weather_run_merges_sites_across_loads(spark, inputs, output_dir):
    for site in (1, 2):
        block = site, 1, 1, site, make_ts(1, site), 0, 3600, 3600, *[[10.0 * site]] * 6
        weather.load_weather(spark, inputs(weather_blocks=[block]), output_dir)
    stored_df = weather.VARIABLE_TABLES["temperature_2m"].read(spark, output_dir)
    assert collect_sorted_rows(stored_df, "site_1", "site_2") == [(10.0, 20.0)]


def test_vendor_fetch_is_idempotent_and_retries_only_missing_requests(
    spark, inputs, output_dir, stopping_after
):
    body = make_vendor_body(
        *[
            (ts, {})
            for ts in (
                make_ts(3),
                make_ts(4),
                make_ts(5, 23),
                make_ts(5, 23),
                make_ts(6),
            )
        ]
    )
    member_name = "7_202501011200.json"
    zip_bytes = make_zip(
        [
            (f"{member_name}.post", make_vendor_body()),
            (member_name, "{"),
            (f"{member_name}.1", body),
            (f"{member_name}.2", make_vendor_body()),
        ]
    )

    def fetch_with_wind_failure(request):
        if request["feed"] == "wind":
            raise ConnectionResetError
        if request["archive_month"]:
            return VendorResponse(
                None, zip_bytes if request["feed"] == "ens" else b"not a zip", 8, "7"
            )
        return VendorResponse(body)

    def fetch_wind_only(request):
        assert (request["feed"], request["issue_id"]) == ("wind", "202501041114")
        return VendorResponse(body)

    def read_fetch_status():
        rows = collect_sorted_rows(
            vendor_landing.VENDOR_FETCH_STATUS.read(spark, output_dir),
            "feed",
            "outcome",
            "n_hours",
            "run_complete",
        )
        return [row for row in rows if row[0] in ("demand", "ens", "ensext", "wind")]

    input_dir = inputs(
        load_runs=[
            (1, 1, "pinned_forecast", make_ts(4, 9)),
            (2, 1, "ensemble", make_ts(4, 9)),
        ]
    )
    with stopping_after(1):
        vendor_landing.fetch_vendor_runs(
            spark, input_dir, output_dir, fetch_with_wind_failure
        )
    vendor_landing.fetch_vendor_runs(
        spark, input_dir, output_dir, fetch_with_wind_failure
    )
    ensemble_statuses = [("ens", "ok", 4, False), ("ensext", "unusable", 0, False)]
    assert read_fetch_status() == [
        ("demand", "ok", 2, False),
        *ensemble_statuses,
        ("wind", "missing", 0, False),
    ]
    vendor_landing.fetch_vendor_runs(spark, input_dir, output_dir, fetch_wind_only)
    assert read_fetch_status() == [
        ("demand", "ok", 2, True),
        *ensemble_statuses,
        ("wind", "ok", 2, True),
    ]
    stored_responses = collect_sorted_rows(
        vendor_landing.VENDOR_RESPONSES.read(spark, output_dir), "body", "zip_bytes"
    )
    assert_same_rows(
        stored_responses, [(body, None)] * 5 + [(None, zip_bytes), (None, b"not a zip")]
    )
