"""Queries for outage notices and unavailable capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattshed.jobs.notices import NOTICES, load_notices
from wattshed.operators.filters import compute_fetch_cutoffs
from wattshed.plans import outages
from wattshed.sources.tables import read_table, read_tables
from wattshed.workspace import new_temp_path


def outage_notice_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier fetches, then all fetches (inserting only new notices), and return the table."""
    output_dir = new_temp_path(spark, "notices")
    for cutoff in compute_fetch_cutoffs(
        read_table(spark, data_dir, "outage_notices"), parts=2
    ):
        load_notices(spark, data_dir, output_dir, cutoff)
    return NOTICES.read(spark, output_dir)


def daily_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unavailable MW per area and day."""
    return outages.daily_outage(read_table(spark, data_dir, "outage_notices"))


def unit_day_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's unavailable MW by unit."""
    notices = outages.parse_notices(read_table(spark, data_dir, "outage_notices"))
    return outages.unit_day_losses(outages.select_effective_notices(notices))


def hourly_outage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unavailable MW per market hour from the notices' exact start and end times."""
    return outages.hourly_outage_profile(
        *read_tables(spark, data_dir, "outage_notices", "market_hours")
    )


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each unit's overlapping and revised notices into continuous episodes."""
    return outages.outage_episodes(read_table(spark, data_dir, "outage_notices"))


def top_outage_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five units by lost capacity in each area."""
    return outages.top_outage_units(read_table(spark, data_dir, "outage_notices"))


def approx_units_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of units with notices, per day and over the trailing week."""
    return outages.approx_units_reporting(read_table(spark, data_dir, "outage_notices"))


def frequent_outage_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent units (heavy hitters) in the outage feed, with approximate row counts."""
    return outages.frequent_outage_units(read_table(spark, data_dir, "outage_notices"))
