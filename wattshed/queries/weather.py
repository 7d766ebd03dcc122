"""Queries on weather forecasts and their effect on demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattshed.forecasting import least_squares
from wattshed.jobs.weather import VARIABLE_TABLES, load_weather
from wattshed.operators.reshape import union_by_name
from wattshed.plans import weather
from wattshed.sources.tables import read_tables
from wattshed.sources.weather import BLOCK_VERSION_COLUMNS
from wattshed.workspace import new_temp_path


def weather_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six hourly weather tables and return the union of the five numeric ones."""
    output_dir = new_temp_path(spark, "weather")
    load_weather(spark, data_dir, output_dir)
    return union_by_name(
        table.read(spark, output_dir)
        .select(lit(table.name).alias("table_name"), "*")
        .drop(*BLOCK_VERSION_COLUMNS)
        for table in VARIABLE_TABLES.values()
    )


def weather_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly forecast condition descriptions, with one column per site."""
    blocks, code_files = read_tables(spark, data_dir, "weather_blocks", "weather_codes")
    readings = weather.site_readings(blocks, ["weather_code"])
    return weather.condition_table(readings, code_files).drop(*BLOCK_VERSION_COLUMNS)


def weather_demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align site weather to market hours and join it with consumption and the demand forecast."""
    tables = read_tables(
        spark, data_dir, "weather_blocks", "market_hours", "forecast_hours"
    )
    return weather.weather_demand_panel(*tables)


def temperature_load_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each area's change in consumption in MW per degree, controlling for hour of day."""
    return least_squares.fit_temperature_load_response(
        *read_tables(spark, data_dir, "weather_blocks", "market_hours")
    )
