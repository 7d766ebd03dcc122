"""Market feed queries: current values, revision history and load jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattshed.jobs import actuals, backfill
from wattshed.jobs import market as loads
from wattshed.keys import RESPONSE_VERSION_COLUMNS
from wattshed.plans import market
from wattshed.sinks.database import Database, embedded_database
from wattshed.sources.market import TIME_FIELD
from wattshed.sources.tables import read_table, read_tables
from wattshed.workspace import new_temp_path, is_local_session

DATABASE_URL_SETTING = "spark.wattshed.database.url"


def daily_market_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete daily runs into six tables and return each table's control totals per area and day."""
    output_dir = new_temp_path(spark, "daily-market")
    loads.load_daily_market(spark, data_dir, output_dir)
    return loads.control_totals(loads.read_daily_market(spark, output_dir))


def hourly_market_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete hourly runs and new notices into four tables and return their control totals."""
    output_dir = new_temp_path(spark, "hourly-market")
    loads.load_hourly_market(spark, data_dir, output_dir)
    return loads.control_totals(loads.read_hourly_market(spark, output_dir))


def database_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hourly tables in one transaction and return the control totals of the database tables.

    The JDBC URL comes from ``spark.wattshed.database.url``. If unset, a local session uses an embedded database.
    """
    if url := spark.conf.get(DATABASE_URL_SETTING, None):
        database = Database(url)
    elif is_local_session(spark):
        database = embedded_database(spark, new_temp_path(spark, "database"))
    else:
        raise RuntimeError(
            f"set {DATABASE_URL_SETTING} to a database that every executor can reach"
        )
    loads.publish_hourly_market(spark, data_dir, database)
    return loads.control_totals(
        {name: database.read(spark, name, "area_id") for name in loads.HOURLY_TABLES}
    )


def market_backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the older half of the backlog, stop, resume, and return the ledger of all responses."""
    output_dir = new_temp_path(spark, "backfill")
    backfill.backfill_market(spark, data_dir, output_dir, instalments=2, stop_after=1)
    backfill.backfill_market(spark, data_dir, output_dir)
    return backfill.LEDGER.read(spark, output_dir).drop("fetched_at")


def stored_actuals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert revised actuals into the stored history and return every hour with its merge outcome."""
    return actuals.merge_actuals(spark, data_dir, new_temp_path(spark, "actuals"))


def balancing_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest up-regulation volumes for each hour, and their total."""
    return market.balancing_volumes(
        read_table(spark, data_dir, "market_responses")
    ).drop(*RESPONSE_VERSION_COLUMNS)


def sales_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five day-ahead sales feeds by hour, with matched and unmatched hourly sales."""
    return market.sales_offers(read_table(spark, data_dir, "market_responses")).drop(
        *RESPONSE_VERSION_COLUMNS
    )


def available_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest declared capacity for each hour, in total and by fuel."""
    responses = read_table(spark, data_dir, "market_responses")
    return market.get_latest_rows(responses, "available_capacity").drop(
        *RESPONSE_VERSION_COLUMNS
    )


def generation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day-ahead generation plan for each hour, in total and by fuel."""
    responses = read_table(spark, data_dir, "market_responses")
    return market.get_latest_rows(responses, "generation_plan").drop(
        *RESPONSE_VERSION_COLUMNS
    )


def marginal_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest system marginal price for each hour."""
    responses = read_table(spark, data_dir, "market_responses")
    return market.get_latest_rows(responses, "marginal_price").drop(
        "hour", *RESPONSE_VERSION_COLUMNS
    )


def realtime_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest actual generation by fuel, consumption, and the balance between them."""
    return market.realtime_actuals(read_table(spark, data_dir, "market_responses"))


def frequency_reserve_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency reserve volume, price and cost for each hour."""
    return market.frequency_reserve_cost(
        read_table(spark, data_dir, "market_responses")
    )


def pass_through_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned and actual generation and consumption, passing through the fields the operator sent."""
    fields = market.get_current_fields(read_table(spark, data_dir, "market_responses"))
    return fields.filter(fields.field_name != TIME_FIELD).drop(
        *RESPONSE_VERSION_COLUMNS
    )


def market_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of hourly prices, consumption and system direction, with its validity interval."""
    return market.revision_history(read_table(spark, data_dir, "market_responses"))


def plan_versus_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the day-ahead generation plan with actual generation, per fuel and day."""
    return market.plan_versus_actual(read_table(spark, data_dir, "market_responses"))


def capacity_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hour's spare capacity after subtracting forecast demand and frequency reserve."""
    return market.capacity_margin(
        *read_tables(spark, data_dir, "market_responses", "forecast_hours")
    )
