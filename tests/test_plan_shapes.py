"""Test physical plan properties that query results on small datasets cannot reveal."""

import re

import pytest

from wattshed.queries.catalog import all_queries
from wattshed.sinks.table import Table, partition_by_day
from wattshed.sources.tables import SCHEMAS, read_table

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with automatic broadcast joins disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    yield explain
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.parametrize(
    "name",
    [
        "imbalance_features",
        "sales_offers",
        "feed_schema_drift",
        "weather_conditions",
        "hourly_outage_profile",
        "outage_price_impact",
        "missing_pinned_issues",
        "walk_forward_quantile_choice",
        "smoothed_direction",
        "market_request_plan",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, sample_dir, plan_of, name
):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|Broadcast",
        plan_of(QUERIES[name](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "clock_lag_features",
        "baseline_quantile_forecasts",
        "recursive_direction_forecast",
        "imbalance_spells",
        "missing_hour_ranges",
        "outage_episodes",
    ],
)
def test_series_are_shuffled_by_block_before_every_window(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    shuffle_keys = re.findall(
        r"- Window \[(?!sum\(count).*?Exchange hashpartitioning\((.*?)\)",
        plan,
        re.DOTALL,
    )
    assert shuffle_keys and all("_block" in keys for keys in shuffle_keys)


def test_response_filters_and_window_group_limit_are_pushed_down(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["frequency_reserve_cost"](spark, sample_dir))
    assert re.search(r"PushedFilters: \[.*EqualTo\(http_status,200\).*In\(feed", plan)
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert not re.search(r"- Filter .*from_json", plan)


def test_daily_outage_prunes_reason_column(spark, sample_dir, plan_of):
    assert "reason" not in plan_of(QUERIES["daily_outage"](spark, sample_dir))


def test_generation_mix_uses_one_scan_and_one_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["generation_mix"](spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_sales_offers_are_parsed_at_scan_and_shuffled_twice(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["sales_offers"](spark, sample_dir))
    assert plan.count("Exchange") == 2 and "body#" not in plan.rpartition("Exchange")[0]


def test_features_scan_live_feed_once_and_shuffle_hourly_rows_three_times(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["imbalance_features"](spark, sample_dir))
    assert (
        plan.count("FileScan"),
        plan.count("market_responses.parquet"),
        plan.count("Exchange"),
    ) == (6, 1, 14)
    assert plan.partition("FileScan")[0].count("Exchange") == 3


def test_table_read_prunes_to_batch_partitions(spark, sample_dir, output_dir, plan_of):
    points_df = read_table(spark, sample_dir, "curve_points")
    table = Table("points", SCHEMAS["curve_points"], partition_by_day("ts")).open(
        spark, output_dir
    )
    table.seed(points_df)
    pruned_df = table.read_around(
        points_df.where("ts = TIMESTAMP_NTZ '2025-01-02 10:00:00'")
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*part_day=2025-01-02", plan_of(pruned_df)
    )
