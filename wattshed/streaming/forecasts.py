"""Streaming jobs that merge vendor responses and forecast issues, independent of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, max_by, min_by, when
from pyspark.sql.streaming import DataStreamWriter

from wattshed.jobs.forecasts import PRICE_BAND_COLUMNS
from wattshed.keys import AREA_FEED_HOUR_KEYS
from wattshed.plans.vendor import first_snapshots, price_band_snapshots
from wattshed.plans.vintages import latest_two_issues
from wattshed.sinks.table import StoredTable, Table, partition_by_week
from wattshed.streaming.runner import build_table_writer

CAPTURED_BANDS = Table(
    "captured_price_bands", PRICE_BAND_COLUMNS, partition_by_week("delivery_day")
)
LATEST_VINTAGES = Table(
    "latest_vintages",
    "area_id bigint, feed string, ts timestamp_ntz, issued_at timestamp_ntz, forecast double, "
    "previous_issued_at timestamp_ntz, previous_forecast double",
    partition_by_week("ts"),
)


def keep_first_price_bands(responses: DataFrame, output_dir: str) -> DataStreamWriter:
    """Keep the earliest fetched price band for each capture window, even if it arrives last."""

    def process_batch(table: StoredTable, batch: DataFrame) -> None:
        table.merge(
            price_band_snapshots(batch),
            lambda stored, updates: first_snapshots(stored.unionByName(updates)),
        )

    return build_table_writer(
        responses.filter(col("feed") == "price_band"),
        CAPTURED_BANDS,
        output_dir,
        process_batch,
    )


def keep_latest_vintages(vintages: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain the latest and previous forecast for each hour."""

    def process_batch(table: StoredTable, batch: DataFrame) -> None:
        table.merge(latest_two_issues(batch), _merge_latest_two)

    return build_table_writer(vintages, LATEST_VINTAGES, output_dir, process_batch)


def _merge_latest_two(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Merge each hour's latest two issues. The previous issue is either side's previous or the older side's latest."""
    latest_issue = F.max("issued_at")
    older_issue = F.min("issued_at")
    previous_issue = F.max("previous_issued_at")
    older_is_second_latest = (older_issue < latest_issue) & (
        older_issue == greatest(older_issue, previous_issue)
    )
    return (
        stored.unionByName(arrived)
        .groupBy(*AREA_FEED_HOUR_KEYS)
        .agg(
            latest_issue.alias("issued_at"),
            max_by("forecast", "issued_at").alias("forecast"),
            when(older_is_second_latest, older_issue)
            .otherwise(previous_issue)
            .alias("previous_issued_at"),
            when(older_is_second_latest, min_by("forecast", "issued_at"))
            .otherwise(max_by("previous_forecast", "previous_issued_at"))
            .alias("previous_forecast"),
        )
    )
