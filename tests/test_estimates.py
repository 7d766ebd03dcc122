"""Tests that sketch-based queries stay within their documented error bounds relative to exact counts."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr, lit

from tests.support import collect_sorted_rows
from wattshed.plans import outages as plans


def assert_heavy_hitters(result, exact_counts):
    total = exact_counts.total()
    assert (
        {row[:2] for row in result}
        >= {unit for unit, n in exact_counts.items() if n >= 0.002 * total}
        != set()
    )
    for area, unit, estimate, total_rows in result:
        assert total_rows == total and exact_counts[area, unit] >= 0.001 * total
        assert abs(estimate - exact_counts[area, unit]) <= 0.001 * total


@pytest.fixture
def crowded_feed(spark):
    """Build a feed with far more units than either sketch can count exactly, with a third of the rows on one hot key."""
    unit = expr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id ELSE -floor(sqrt(id)) END"
    ).cast("string")
    fetched_at = expr("timestampadd(DAY, id % 4, TIMESTAMP_NTZ '2025-01-01 10:00:00')")
    return spark.range(300_000).select(
        lit(1).alias("area_id"), unit.alias("unit_name"), fetched_at.alias("fetched_at")
    )


def test_unit_estimates_ignore_duplicates_order_and_partitioning(crowded_feed):
    estimates = collect_sorted_rows(
        plans.approx_units_reporting(crowded_feed.coalesce(1))
    )
    reordered_df = crowded_feed.union(crowded_feed).orderBy(desc("unit_name"))
    expected = [(day, 2 * n_rows, *units) for day, n_rows, *units in estimates]
    assert collect_sorted_rows(plans.approx_units_reporting(reordered_df)) == expected
    assert estimates[-1][-1] == pytest.approx(
        crowded_feed.select("unit_name").distinct().count(), rel=0.05
    )


def test_finds_frequent_units_at_high_cardinality(crowded_feed):
    exact_counts = Counter(collect_sorted_rows(crowded_feed, "area_id", "unit_name"))
    assert_heavy_hitters(
        collect_sorted_rows(plans.frequent_outage_units(crowded_feed)), exact_counts
    )
