"""Backfill market responses in batches, with a ledger of the changes made by each response.

Each batch makes three idempotent writes, in order: ledger rows, items, then progress.
If a batch is interrupted after the items are written, the ledger is already complete and retains the correct counts.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, struct, to_date, trunc, when

from wattshed.keys import RESPONSE_VERSION_COLUMNS
from wattshed.operators.filters import (
    compute_fetch_cutoffs,
    filter_fetched_since,
    filter_fetched_until,
)
from wattshed.operators.partitions import spread_rows
from wattshed.operators.revisions import (
    descending,
    top_rank_per_key,
    anti_join_null_safe,
)
from wattshed.sinks.table import (
    StoredTable,
    Table,
    partition_by_day,
    partition_by_feed_and_week,
)
from wattshed.sources import market
from wattshed.sources.envelopes import deduplicate_responses
from wattshed.sources.tables import read_table
from wattshed.workspace import cached

# Curves are appended rather than replaced, and live values are never stored.
SKIPPED_FEEDS = ("curve_page", "live_balancing")
LEDGER_COUNT_COLUMNS = ["rows_deleted", "rows_inserted", "new_hours"]

ITEMS = Table(
    "market_items",
    "area_id bigint, feed string, ts timestamp_ntz, item string, fetched_at timestamp_ntz, response_id bigint",
    partition_by_feed_and_week("ts"),
)
LEDGER = Table(
    "backfill_ledger",
    "response_id bigint, area_id bigint, feed string, rows_deleted bigint, rows_inserted bigint, "
    "new_hours bigint, fetched_at timestamp_ntz",
    partition_by_day("fetched_at"),
)
PROGRESS = Table(
    "backfill_progress",
    "response_id bigint, fetched_at timestamp_ntz",
    partition_by_day("fetched_at"),
)

_WEEK_KEYS = ["area_id", "feed", "week"]
_HOUR_KEYS = [*_WEEK_KEYS, "ts"]


def backfill_market(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    instalments: int = 1,
    stop_after: int | None = None,
) -> None:
    """Apply pending responses, oldest first, storing each item as JSON.

    The backlog is split by fetch time into ``instalments`` batches; ``stop_after`` limits how many this call applies.
    """
    ok_responses = market.filter_http_ok(
        read_table(spark, input_dir, "market_responses")
    )
    responses = ok_responses.filter(~col("feed").isin(*SKIPPED_FEEDS))
    items_table, ledger, progress = (
        table.open(spark, output_dir) for table in (ITEMS, LEDGER, PROGRESS)
    )

    def get_backlog() -> DataFrame:
        return anti_join_null_safe(responses, progress.read(), ["response_id"])

    with cached(get_backlog().select(*RESPONSE_VERSION_COLUMNS).distinct()) as pending:
        for cutoff in compute_fetch_cutoffs(pending, instalments)[:stop_after]:
            batch = filter_fetched_until(pending, cutoff)
            # This lower bound is pushed down to the scan, so bodies from earlier batches are not shuffled again.
            batch_start = batch.agg(F.min("fetched_at")).first()[0]
            _apply_batch(
                filter_fetched_since(
                    filter_fetched_until(get_backlog(), cutoff), batch_start
                ),
                items_table,
                ledger,
            )
            progress.append(batch)
            pending = filter_fetched_since(pending, cutoff + timedelta.resolution)


def build_ledger_rows(
    parsed: DataFrame, stored: DataFrame, n_rows: int | None = None
) -> DataFrame:
    """Count the rows each response would delete and insert if applied sequentially, without applying it.

    For each hour, a response deletes exactly the rows inserted by the previous response covering that hour. A
    late-arriving response is counted only for the hours in which no newer response has been applied.

    ``n_rows`` is an upper bound on the combined row count of both inputs. If omitted, the rows are counted.
    """
    hour_window = Window.partitionBy(*_HOUR_KEYS)
    version = struct(*RESPONSE_VERSION_COLUMNS)
    is_new = col("is_new")
    is_superseded = F.max(when(~is_new, version)).over(hour_window) > version
    change_columns = {
        "applies": col("ts").isNotNull() & ~is_superseded.eqNullSafe(True),
        "replaced": lag("count", 1, 0).over(
            hour_window.orderBy(*RESPONSE_VERSION_COLUMNS, is_new)
        ),
    }
    counts = (col("replaced"), col("count"), (col("replaced") == 0).cast("long"))
    return (
        _union_and_partition_by_week(parsed, stored, n_rows)
        .groupBy(*_HOUR_KEYS, *RESPONSE_VERSION_COLUMNS, is_new)
        .count()
        .withColumns(change_columns)
        .filter(is_new)
        .groupBy("area_id", "feed", *RESPONSE_VERSION_COLUMNS)
        .agg(
            *[
                F.sum(when(col("applies"), n).otherwise(0)).alias(name)
                for name, n in zip(LEDGER_COUNT_COLUMNS, counts)
            ]
        )
    )


def _apply_batch(
    responses: DataFrame, stored: StoredTable, ledger: StoredTable
) -> None:
    """Write a batch's ledger rows and items, reusing one weekly row count to size both and select their partitions."""
    entries = market.entries_as_json(deduplicate_responses(responses))
    with cached(ITEMS.conform(entries)) as parsed, cached(
        _count_rows_by_week(parsed)
    ) as weekly_counts:
        items, affected_weeks = (
            df.filter(col("ts").isNotNull()) for df in (parsed, weekly_counts)
        )
        existing = stored.read_around(affected_weeks)
        n_rows = (
            weekly_counts.select("n_rows")
            .union(existing.select(lit(1)))
            .agg(F.sum("n_rows"))
            .first()[0]
            or 0
        )
        ledger.insert_new(build_ledger_rows(parsed, existing, n_rows), ["response_id"])
        stored.rewrite(affected_weeks, partial(_get_latest_items, items, n_rows=n_rows))


def _count_rows_by_week(parsed: DataFrame) -> DataFrame:
    return (
        _with_week(parsed)
        .groupBy(*_WEEK_KEYS)
        .agg(F.min("ts").alias("ts"), count("*").alias("n_rows"))
    )


def _get_latest_items(items: DataFrame, stored: DataFrame, n_rows: int) -> DataFrame:
    """Return all items from the latest response for each hour. A response reapplied on retry replaces its own rows."""
    return top_rank_per_key(
        _union_and_partition_by_week(items, stored, n_rows),
        _HOUR_KEYS,
        descending(*RESPONSE_VERSION_COLUMNS, "is_new"),
    )


def _union_and_partition_by_week(
    parsed: DataFrame, stored: DataFrame, n_rows: int | None
) -> DataFrame:
    """Union new and stored rows and repartition in one shuffle. Co-locating a week's hours improves compression."""
    combined = stored.withColumn("is_new", lit(False)).unionByName(
        parsed.withColumn("is_new", lit(True))
    )
    return spread_rows(_with_week(combined), _WEEK_KEYS, n_rows)


def _with_week(df: DataFrame) -> DataFrame:
    return df.withColumn("week", trunc(to_date("ts"), "week"))
