"""Scalability tests: broadcast size, data per task and shuffle count must stay bounded as the data grows."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.support import (
    make_ts,
    list_data_files,
    make_market_response,
    collect_sorted_rows,
)
from wattshed.jobs import backfill
from wattshed.keys import AREA_FEED_HOUR_KEYS
from wattshed.operators.revisions import upsert_by_key, anti_join_null_safe
from wattshed.queries.catalog import all_queries
from wattshed.session import session_settings
from wattshed.sinks.table import (
    MAX_OPEN_FILES_SETTING,
    ROWS_PER_GROUP,
    StoredTable,
    Table,
    partition_by_day,
)
from wattshed.sources import envelopes
from wattshed.sources.market import parse_entries
from wattshed.sources.tables import read_table

QUERIES = all_queries()
READINGS = Table("readings", "ts timestamp_ntz, id bigint", partition_by_day("ts"))


@pytest.fixture
def plan_of(capsys):
    """Return a helper that captures the physical plan. With small files, Spark broadcasts wherever it is allowed to."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(monkeypatch, plan_of):
    """Capture the physical plan of every batch written to a table, in write order."""
    plans = []
    original_clustered = StoredTable._clustered

    def record_plan(table, df):
        plans.append(plan_of(df))
        return original_clustered(table, df)

    monkeypatch.setattr(StoredTable, "_clustered", record_plan)
    return plans


def make_readings_df(spark, n_rows):
    return spark.range(n_rows, numPartitions=1).withColumn(
        "ts", expr("TIMESTAMP_NTZ '2025-01-01 00:00:00'")
    )


def test_outage_days_join_curves_without_broadcast(spark, inputs, plan_of):
    # Synthetic outage notice.
    notice = (
        1,
        make_ts(1),
        "org",
        "plant",
        "unit",
        "2024-01-01T00:00:00+03:00",
        "2026-01-01T00:00:00+03:00",
        9.0,
        4.0,
        "",
    )
    points = [
        (area, make_ts(2), price, price, 20.0)
        for area in (1, 2)
        for price in (10.0, 15.0, 20.0)
    ]
    impact_df = QUERIES["outage_price_impact"](
        spark, inputs(curve_points=points, outage_notices=[notice])
    )
    assert "Broadcast" not in plan_of(impact_df)
    assert collect_sorted_rows(impact_df) == [(1, make_ts(2), 5.0, 20.0, 15.0, 5.0)]


def test_stored_keys_are_not_broadcast_even_for_small_files(spark, inputs, plan_of):
    stored_df, batch_df = (
        read_table(
            spark, inputs(market_hours=[(1, "ptf", make_ts(1), amount)]), "market_hours"
        )
        for amount in (1.0, 2.0)
    )
    assert "Broadcast" not in plan_of(
        anti_join_null_safe(batch_df, stored_df, AREA_FEED_HOUR_KEYS)
    )
    merged_df = upsert_by_key(stored_df, batch_df, AREA_FEED_HOUR_KEYS, ["amount"])
    assert set(re.findall(r"Broadcast\w+Join \[(\w+)", plan_of(merged_df))) == {
        "_key_hash"
    }
    assert collect_sorted_rows(merged_df) == [(1, "ptf", make_ts(1), 2.0)]


def test_writes_use_concurrent_file_writers_unless_session_overrides(spark, output_dir):
    table = READINGS.open(spark, output_dir)
    with session_settings(spark, {MAX_OPEN_FILES_SETTING: "0"}):
        table.append(make_readings_df(spark, 1))
        assert spark.conf.get(MAX_OPEN_FILES_SETTING) == "0"
        spark.conf.unset(MAX_OPEN_FILES_SETTING)
        table.append(make_readings_df(spark, 1))
        assert int(spark.conf.get(MAX_OPEN_FILES_SETTING)) > 1
    assert collect_sorted_rows(table.read()) == [(make_ts(1), 0)] * 2


def test_backfill_merges_new_and_stored_items_in_one_shuffle(
    spark, inputs, output_dir, written_plans
):
    def make_response(response_id, *hours):
        return make_market_response(
            response_id,
            "balancing",
            make_ts(2, response_id),
            *[(make_ts(1, hour), {"net": 1}) for hour in hours],
        )

    backfill.backfill_market(
        spark, inputs(market_responses=[make_response(2, 0, 1)]), output_dir
    )
    backfill.backfill_market(
        spark,
        inputs(market_responses=[make_response(1, 0, 2), make_response(3, 1, 1)]),
        output_dir,
    )

    stored_rows = collect_sorted_rows(
        backfill.ITEMS.read(spark, output_dir), F.hour("ts"), "response_id"
    )
    assert stored_rows == [(0, 2), (1, 3), (1, 3), (2, 1)]
    merge_plan = written_plans[-2].partition("InMemoryRelation")[0]
    assert (
        merge_plan.count("Exchange") == 1
        and "Union" in merge_plan
        and "Join" not in merge_plan
    )


def test_row_group_size_is_capped_for_parallel_reads(spark, output_dir):
    READINGS.open(spark, output_dir).append(make_readings_df(spark, ROWS_PER_GROUP + 1))
    (metadata,) = map(pq.read_metadata, list_data_files(output_dir))
    assert [metadata.row_group(i).num_rows for i in range(metadata.num_row_groups)] == [
        ROWS_PER_GROUP,
        1,
    ]


@pytest.mark.parametrize(("copies", "is_spread"), [(2, True), (3, False)])
def test_bodies_are_repartitioned_by_size_unless_duplicates_exceed_task_limit(
    spark, inputs, plan_of, monkeypatch, copies, is_spread
):
    n = spark.sparkContext.defaultParallelism + 9
    responses = [
        make_market_response(
            response_id, "balancing", make_ts(2), (make_ts(1), {"net": 1})
        )
        for response_id in range(n)
    ]
    monkeypatch.setattr(envelopes, "BODY_BYTES_PER_TASK", 2 * len(responses[0][-1]))
    responses_df = read_table(
        spark, inputs(market_responses=responses * copies), "market_responses"
    )
    entries_df = parse_entries(responses_df, ["balancing"])
    assert (f", {n}), REPARTITION_BY_NUM" in plan_of(entries_df)) == is_spread
    assert sorted(collect_sorted_rows(entries_df, "response_id", "net")) == [
        (response_id, 1.0) for response_id in range(n)
    ]
