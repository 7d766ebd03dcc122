"""Tests for the scan and shuffle costs of loads, and for the correctness of their optimizations on edge cases."""

import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import hour, spark_partition_id, udf

from tests.support import (
    assert_same_rows,
    make_ts,
    make_market_response,
    collect_sorted_rows,
)
from wattshed.jobs import backfill
from wattshed.keys import AREA_FEED_HOUR_KEYS
from wattshed.sinks.table import StoredTable, Table, partition_by_feed_and_week
from wattshed.sources import envelopes
from wattshed.sources.tables import read_table


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Count the rows a backfill reads from its input, its tables and their ``rows`` staging directories, by directory name."""
    counters = defaultdict(lambda: spark.sparkContext.accumulator(0))
    original_scan = StoredTable._scan

    def with_row_counter(df, name):
        counter = counters[name]
        return df.filter(
            udf(lambda: counter.add(1) or True, "boolean").asNondeterministic()()
        )

    monkeypatch.setattr(
        StoredTable,
        "_scan",
        lambda table, folder: with_row_counter(
            original_scan(table, folder), Path(folder.path).name
        ),
    )
    monkeypatch.setattr(
        backfill,
        "read_table",
        lambda *args: with_row_counter(read_table(*args), args[-1]),
    )
    return lambda name: counters[name].value


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the physical plan of the last write to each table, by directory name."""
    plans, original_writer = {}, StoredTable._writer

    def record_plan(table, df):
        plans[Path(table._folder.path).name] = (
            df._jdf.queryExecution().executedPlan().toString()
        )
        return original_writer(table, df)

    monkeypatch.setattr(StoredTable, "_writer", record_plan)
    return plans


def count_first_scan_shuffles(plan):
    return len(re.findall(r"\bExchange", plan.partition("FileScan")[0]))


def make_balancing_response(response_id, fetched_at, hours, **kwargs):
    return make_market_response(
        response_id,
        "balancing",
        fetched_at,
        *[(make_ts(1, h), {"net": 1}) for h in hours],
        **kwargs
    )


def test_resumed_backfill_limits_input_and_item_scans(
    spark, inputs, output_dir, rows_read
):
    n = 50
    responses = [make_balancing_response(day, make_ts(day), range(n)) for day in (1, 2)]
    input_dir = inputs(market_responses=responses)
    backfill.backfill_market(spark, input_dir, output_dir, instalments=2, stop_after=1)
    backfill.backfill_market(spark, input_dir, output_dir)

    assert rows_read("market_responses") == 4 * len(responses)
    assert (rows_read(backfill.ITEMS.name), rows_read("rows")) == (3 * n, n)
    assert (
        collect_sorted_rows(backfill.ITEMS.read(spark, output_dir), "response_id")
        == [(2,)] * n
    )


def test_backfill_handles_duplicates_nulls_and_batches_without_items(
    spark, inputs, output_dir
):
    # Synthetic responses: one with a null body and one with malformed JSON.
    invalid_responses = [
        (*make_balancing_response(response_id, make_ts(1), [])[:-1], body)
        for response_id, body in [(1, None), (2, "{")]
    ]
    responses = [
        *invalid_responses,
        make_balancing_response(3, make_ts(2), []),
        *[make_balancing_response(4, make_ts(4), [0, 0, 1], area_id=None)] * 2,
        make_balancing_response(None, make_ts(5), [0, 2], area_id=None),
    ]
    input_dir = inputs(market_responses=responses)
    for n_batches in (4, 1):
        backfill.backfill_market(spark, input_dir, output_dir, n_batches)

    ledger = collect_sorted_rows(
        backfill.LEDGER.read(spark, output_dir),
        "response_id",
        *backfill.LEDGER_COUNT_COLUMNS
    )
    assert_same_rows(ledger, [(3, 0, 0, 0), (4, 0, 3, 2), (None, 2, 2, 1)])
    items = collect_sorted_rows(
        backfill.ITEMS.read(spark, output_dir), hour("ts"), "response_id"
    )
    assert_same_rows(items, [(0, None), (1, 4), (2, None)])
    progress = collect_sorted_rows(
        backfill.PROGRESS.read(spark, output_dir), "response_id"
    )
    assert_same_rows(progress, [(1,), (2,), (3,), (4,), (None,)])


def test_rewrite_clears_only_partitions_with_no_remaining_rows(spark, output_dir):
    table_spec = Table(
        "hours",
        "feed string, ts timestamp_ntz, value int",
        partition_by_feed_and_week("ts"),
    )
    retained_rows = [
        (None, None, 1),
        ("wind", None, 1),
        ("A/b=%", make_ts(1), 1),
        ("", make_ts(1), 1),
    ]
    df = spark.createDataFrame(
        [*retained_rows, ("wind", make_ts(1), 0), (None, make_ts(1), 0)],
        table_spec.columns,
    )
    table = table_spec.open(spark, output_dir)
    table.rewrite(df, df.unionByName)
    table.rewrite(df, lambda stored_df: stored_df.filter("value = 1"))
    assert_same_rows(collect_sorted_rows(table.read()), retained_rows)


@pytest.mark.parametrize(
    ("copies", "day", "thin_first"), [(1, 1, False), (50, 1, True), (1, 3, True)]
)
def test_skewed_group_gets_more_partitions_and_ids_are_deduplicated(
    spark, inputs, monkeypatch, copies, day, thin_first
):
    n = 40 * spark.sparkContext.defaultParallelism
    responses = [
        make_balancing_response(response_id, make_ts(1 if response_id < n else 2), [0])
        for response_id in range(n + 3)
    ]
    monkeypatch.setattr(envelopes, "BODY_BYTES_PER_TASK", 10 * len(responses[0][-1]))
    input_dir = inputs(
        market_responses=responses
        + [make_balancing_response(0, make_ts(day), [0])] * copies
    )
    responses_df = read_table(spark, input_dir, "market_responses")
    group_key = F.day("fetched_at")

    partition_plan = envelopes.plan_partitions(responses_df, group_key)
    rows = collect_sorted_rows(
        envelopes.repartition_and_deduplicate(responses_df, partition_plan),
        "response_id",
        spark_partition_id(),
        group_key,
    )

    assert partition_plan.thin_first == thin_first
    assert sorted(row[0] for row in rows) == list(range(n + 3))
    partition_sizes = Counter(row[1] for row in rows)
    assert (
        len({row[1:] for row in rows}) == len(partition_sizes)
        and max(partition_sizes.values()) < 30
    )


@pytest.mark.parametrize(
    "revised",
    [
        [],
        [(None, None, None)],
        [(1, "wind", None), (None, "", make_ts(68, 2, 30))],
        [(1, "wind", make_ts(1)), (10, None, make_ts(2))],
    ],
)
def test_history_with_null_and_duplicate_keys_is_replaced_only_on_key_match(
    spark, output_dir, revised
):
    table_spec = Table(
        "hours",
        "area_id bigint, feed string, ts timestamp_ntz, version int",
        partition_by_feed_and_week("ts"),
    )
    # The last timestamp falls in a DST gap in the session time zone.
    timestamps = (None, make_ts(1), make_ts(2), make_ts(68, 2, 30))
    keys = [
        (area, feed, ts)
        for area in (None, 1, 2, 10)
        for feed in (None, "", "wind")
        for ts in timestamps
    ] * 2
    history, batch = (
        [(*key, version) for key in row_keys]
        for row_keys, version in [(keys, None), (revised * 2, 1)]
    )
    table = table_spec.open(spark, output_dir)

    dfs = [spark.createDataFrame(rows, table_spec.columns) for rows in (history, batch)]
    table.replace_over(*dfs, AREA_FEED_HOUR_KEYS, ["version"])

    assert_same_rows(
        collect_sorted_rows(table.read()),
        [row for row in history if row[:3] not in revised] + batch,
    )
