"""Test queries on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    make_ts,
    make_market_response,
    collect_sorted_rows,
    make_vendor_body,
)
from wattshed.queries import (
    features,
    forecasts,
    intake,
    market,
    models,
    outages,
    prices,
)
from wattshed.sources.vendor import POINT_FEEDS


def make_outage_notice(unit, start, end, power, capacity):
    return (
        1,
        make_ts(9),
        "Owner",
        "Plant",
        unit,
        start.isoformat(),
        end.isoformat(),
        power,
        capacity,
        "",
    )


def test_daily_outage_uses_longest_notice_and_per_column_maxima(spark, inputs):
    notices = [
        make_outage_notice("A", make_ts(1), make_ts(2), 100, 40),
        make_outage_notice("A", make_ts(1), make_ts(3), 100, 20),
        make_outage_notice("A", make_ts(2), make_ts(2), 90, 50),
        make_outage_notice("B", make_ts(2), make_ts(2), 50.5, 0),
        make_outage_notice("C", make_ts(3), make_ts(1), 10, 0),
    ]
    result = outages.daily_outage(spark, inputs(outage_notices=notices))
    assert collect_sorted_rows(result) == [
        (1, date(2025, 1, 1), 80.0),
        (1, date(2025, 1, 2), 100.0),
        (1, date(2025, 1, 3), 80.0),
    ]


def test_adjacent_notices_merge_into_one_episode(spark, inputs):
    spans = [
        (make_ts(1), make_ts(2)),
        (make_ts(2), make_ts(20)),
        (make_ts(9), make_ts(10)),
        (make_ts(20, 0, 1), make_ts(21)),
    ]
    result = outages.outage_episodes(
        spark,
        inputs(outage_notices=[make_outage_notice("A", *span, 9, 1) for span in spans]),
    )
    assert collect_sorted_rows(result, "episode_start", "episode_end", "n_notices") == [
        (make_ts(1), make_ts(20), 3),
        (*spans[3], 1),
    ]


def test_hourly_sales_equal_total_minus_other_offer_types(spark, inputs):
    feeds = {
        "offer_independent": {"priceIndependentSales": 20},
        "offer_block": {"matchedBlockSales": 10, "unMatchedBlockSales": 5},
        "offer_submitted": {"totalSalesOffer": 100},
        "offer_cleared": {"totalSalesMatchedOffer": 70},
        "offer_flexible": {"matchedFlexibleSales": 2},
    }
    responses = [
        make_market_response(n, feed, make_ts(2), (make_ts(1), item))
        for n, (feed, item) in enumerate(feeds.items())
    ]
    result = market.sales_offers(spark, inputs(market_responses=responses))
    assert collect_sorted_rows(
        result, "matched_hourly_sales", "unmatched_hourly_sales"
    ) == [(38.0, 25.0)]


def test_next_day_offers_are_requested_from_2pm_local_time(spark, inputs):
    runs = [
        (1, 1, "daily_market", make_ts(10, 10, 59)),
        (2, 1, "daily_market", make_ts(10, 11)),
    ]
    plan_df = intake.market_request_plan(spark, inputs(load_runs=runs)).filter(
        "feed = 'offer_block'"
    )
    assert collect_sorted_rows(plan_df, "window_start", "window_end") == [
        ("2025-01-03T00:00:00+03:00", "2025-01-10T00:00:00+03:00"),
        ("2025-01-03T00:00:00+03:00", "2025-01-11T00:00:00+03:00"),
    ]


def test_early_january_ensemble_run_requests_december_archive(spark, inputs):
    plan_df = intake.vendor_request_plan(
        spark, inputs(load_runs=[(1, 1, "ensemble", make_ts(2, 21))])
    )
    assert collect_sorted_rows(plan_df, "issue_id", "archive_month") == [
        ("202412310000", "2024-12"),
        ("202412311200", "2024-12"),
    ]


def test_fetch_time_determines_price_band_snapshot(spark, inputs):
    times = [(7, 59), (8, 0), (11, 59), (12, 0), (14, 59), (15, 0)]
    body = make_vendor_body((make_ts(2), {}), (make_ts(3), {}))
    responses = [
        (area, 1, area, "price_band", make_ts(1, *time), body)
        for area, time in enumerate(times)
    ]
    result = forecasts.price_band_snapshots(spark, inputs(vendor_responses=responses))
    assert dict(collect_sorted_rows(result, "area_id", "ts")) == {
        1: make_ts(2),
        2: make_ts(2),
        3: make_ts(3),
        4: make_ts(3),
    }


def test_price_spread_keeps_day_ahead_hour_without_marginal_price(spark, inputs):
    result = prices.price_spread(
        spark,
        inputs(market_hours=[(1, "ptf", make_ts(1), 100), (1, "smf", make_ts(2), 5)]),
    )
    assert collect_sorted_rows(result, "ts", "ptf", "smf_ptf_diff") == [
        (make_ts(1), 100.0, None)
    ]


def test_live_feed_overrides_stored_values_from_start_of_previous_day(spark, inputs):
    live_items = [
        (make_ts(2, hour), {"net": net})
        for hour, net in enumerate([9, 5, 0, -3, 0], start=-1)
    ]
    input_dir = inputs(
        market_hours=[(1, "net", make_ts(2, hour), 1) for hour in (-1, 0)],
        market_responses=[
            make_market_response(1, "live_balancing", make_ts(3, 9), *live_items)
        ],
    )
    result = collect_sorted_rows(features.system_direction_splice(spark, input_dir))
    assert [row[2:] for row in result] == [
        (1.0, "stored"),
        (5.0, "live"),
        (0.0, "live"),
        (-3.0, "live"),
    ]


def test_baseline_forecast_is_exact_on_linear_trend(spark, inputs):
    input_dir = inputs(
        market_hours=[(1, "net", make_ts(1, hour), hour) for hour in range(400)]
    )
    result = models.baseline_quantile_forecasts(spark, input_dir)
    residuals = collect_sorted_rows(
        result.selectExpr("actual - prediction", "actual - forecast")
    )
    assert_same_rows(residuals, [(24.0, 0.0)] * 3500)


@pytest.mark.parametrize(
    ("minutes", "nearest"), [([-30, 30], -30.0), ([-2000, 1999], 1999.0), ([], None)]
)
def test_nearest_issue_breaks_ties_by_earliest_time(spark, inputs, minutes, nearest):
    issues = [
        (1, "demand", make_ts(5, 11, 15 + offset), make_ts(6), None)
        for offset in minutes
    ]
    input_dir = inputs(
        load_runs=[(1, 1, "pinned_forecast", make_ts(5, 9))], forecast_vintages=issues
    )
    missing_df = forecasts.missing_pinned_issues(spark, input_dir).filter(
        "feed = 'demand'"
    )
    assert collect_sorted_rows(missing_df, "offset_minutes") == [(nearest,)]


def test_reverted_value_creates_new_version(spark, inputs):
    values = [5, 5, None, 5]
    responses = [
        make_market_response(n, "balancing", make_ts(2, n), (make_ts(1), {"net": net}))
        for n, net in enumerate(values)
    ]
    history_df = market.market_revision_history(
        spark, inputs(market_responses=responses)
    )
    assert_same_rows(
        collect_sorted_rows(
            history_df, "version", "amount", "valid_from", "valid_to", "n_responses"
        ),
        [
            (1, 5.0, make_ts(2), make_ts(2, 2), 2),
            (2, None, make_ts(2, 2), make_ts(2, 3), 1),
            (3, 5.0, make_ts(2, 3), None, 1),
        ],
    )


def test_price_grid_forward_fills_supply_and_backward_fills_demand(spark, inputs):
    points = [
        (1, make_ts(1), *point)
        for point in [(100, 10, 90), (500, 40, 50), (500, 30, 60), (600, None, 1)]
    ]
    grid_df = prices.curve_price_grid(spark, inputs(curve_points=points))
    assert_same_rows(
        collect_sorted_rows(grid_df, "grid_price", "supply", "demand", "excess_supply"),
        [(0, None, 90.0, None), (250, 10.0, 60.0, -50.0), (500, 40.0, 60.0, -20.0)]
        + [(price, 40.0, None, None) for price in range(750, 3001, 250)],
    )


def test_revision_step_compares_only_hours_non_null_in_both_issues(spark, inputs):
    issues = {make_ts(1): [10, 20, 30, 40], make_ts(2): [16, 14, None, 43]}
    rows = [
        (1, "wind", issued_at, make_ts(3, hour), mw)
        for issued_at, values in issues.items()
        for hour, mw in enumerate(values)
    ]
    steps_df = forecasts.forecast_revision_steps(
        spark, inputs(forecast_vintages=rows)
    ).drop("area_id", "feed")
    assert collect_sorted_rows(steps_df) == [
        (make_ts(1), None, 0, None, None, None),
        (make_ts(2), make_ts(1), 3, 1.0, 6.0, make_ts(3)),
    ]


def test_schema_drift_counts_mistyped_missing_and_new_fields(spark, inputs):
    items = [
        (make_ts(1), fields)
        for fields in ({"price": 1}, {"price": "1"}, {"price": None}, {"Price": 1})
    ]
    response = make_market_response(1, "reserve_price", make_ts(2), *items)
    drift_df = intake.feed_schema_drift(spark, inputs(market_responses=[response]))
    assert collect_sorted_rows(drift_df.drop("feed", "fetch_day", "n_areas")) == [
        ("Price", False, 1, 0, 0, 3),
        ("date", True, 0, 4, 0, 0),
        ("price", True, 1, 1, 1, 1),
    ]


def test_walk_forward_scores_best_quantile_from_previous_day(spark, inputs):
    # One reading per day. The daily changes are 0, 100, 100 and 0.
    rows = [
        (1, "net", make_ts(day), net)
        for day, net in enumerate([0, 0, 100, 200, 200], start=1)
    ]
    choice_df = models.walk_forward_quantile_choice(spark, inputs(market_hours=rows))
    assert_same_rows(
        collect_sorted_rows(choice_df.drop("area_id", "horizon", "n_hours")),
        [
            (date(2025, 1, 3), 5, 100.0, None, None),
            (date(2025, 1, 4), 95, 5.0, 5, 95.0),
            (date(2025, 1, 5), 5, 10.0, 95, 100.0),
        ],
    )


def test_weather_request_is_due_until_valid_block_is_received(spark, inputs):
    sites = [
        (1, 1, "North", None, 30.0),
        (1, 2, "North", 41.0, 30.0),
        (1, 3, None, 41.0, None),
    ]
    blocks = [
        (n, 7, 1, site, make_ts(2), 0, 3600, step, *[[1.0]] * 6)
        for n, site, step in [(1, 1, 3600), (2, 2, 0)]
    ]
    input_dir = inputs(
        load_runs=[(7, 1, "weather", make_ts(1, 23))],
        weather_sites=sites * 2,
        weather_blocks=blocks,
    )
    plan_df = intake.weather_request_plan(spark, input_dir)
    statuses = collect_sorted_rows(plan_df, "site_no", "block_id", "status")
    assert statuses == [(1, 1, "answered"), (2, None, "due"), (3, None, "no_position")]
    assert set(collect_sorted_rows(plan_df, "first_day_utc", "last_day_utc")) == {
        (date(2025, 1, 1), date(2025, 1, 16))
    }


def test_forecast_freshness_uses_latest_complete_valid_run(spark, inputs):
    def make_response(response_id, run_id, feed, fetched_at, mw):
        return (
            response_id,
            run_id,
            1,
            feed,
            fetched_at,
            make_vendor_body((make_ts(9, run_id), {"forecast": mw})),
        )

    responses = [
        *[
            make_response(10 + n, 1, feed, make_ts(1, 3), 1)
            for n, feed in enumerate(POINT_FEEDS)
        ],
        *[
            make_response(20 + n, 2, feed, make_ts(2, 5 if feed == "price" else 3), 1)
            for n, feed in enumerate(POINT_FEEDS)
        ],
        make_response(30, 2, "wind", make_ts(4, 3), 1.5),
    ]
    runs = [
        (n, 1, "backtest", utc)
        for n, utc in enumerate(
            [make_ts(0), make_ts(2, 1), make_ts(2, 2), make_ts(3), make_ts(4)]
        )
    ]
    freshness_df = intake.model_input_freshness(
        spark, inputs(load_runs=runs, vendor_responses=responses)
    )
    assert collect_sorted_rows(
        freshness_df.filter("feed = 'demand'"),
        "run_id",
        "response_id",
        "age_minutes",
        "last_ts",
    ) == [
        (0, None, None, None),
        (1, 16, 1500.0, make_ts(9, 1)),
        (2, 26, 120.0, make_ts(9, 2)),
        (3, 26, 1440.0, make_ts(9, 2)),
        (4, 16, 4320.0, make_ts(9, 1)),
    ]
