"""Hourly weather from overlapping 16-day site forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    get,
    map_from_entries,
    max_by,
    struct,
    try_element_at,
    when,
)

from wattshed.functions.clock import to_market_time
from wattshed.functions.numbers import nan_to_null, round_float
from wattshed.keys import AREA_HOUR_KEYS
from wattshed.operators.revisions import descending, top_n_per_key
from wattshed.plans.series import pivot_forecast_feeds, pivot_market_feeds
from wattshed.sources.weather import (
    BLOCK_VERSION_COLUMNS,
    GRID_COLUMNS,
    VARIABLES,
    expand_grid,
    is_valid_block,
    scan_code_table,
)

SITES = {site_no: f"site_{site_no}" for site_no in range(1, 8)}
AREA_UTC_HOUR = ["area_id", "ts_utc"]

# Maps each numeric table to its weather variable.
NUMERIC_TABLES = {
    "temperature": "temperature_2m",
    "humidity": "relative_humidity_2m",
    "precipitation": "precipitation",
    "cloud_cover": "cloud_cover",
    "wind_speed": "wind_speed_10m",
}


def site_readings(blocks: DataFrame, variables: Sequence[str] = VARIABLES) -> DataFrame:
    """Return one row per area and UTC hour, with a struct of ``variables`` for each site.

    All values in a row come from the run with the latest block covering that hour. A site missing from that
    run is null rather than filled from an older forecast.
    """
    version = struct(*BLOCK_VERSION_COLUMNS)
    versioned_arrays = struct(
        version.alias("version"), arrays_zip(*variables).alias("steps")
    )
    # Pivot each run's sites into columns before exploding the arrays, which leaves a seventh of the rows to sort.
    pivoted = (
        blocks.filter(col("site_no").isin(*SITES) & is_valid_block())
        .withColumn("lists", versioned_arrays)
        .groupBy("area_id", "run_id", *GRID_COLUMNS)
        .agg(
            F.max(version).alias("version"),
            *[
                max_by("lists", when(col("site_no") == site_no, version)).alias(site)
                for site_no, site in SITES.items()
            ],
        )
    )
    # A run may have blocks on different grids. Version is the first field of each struct, so max picks the latest.
    hourly_columns = {
        site: struct(f"{site}.version", get(f"{site}.steps", "step").alias("now"))
        for site in SITES.values()
    }
    per_run = (
        expand_grid(pivoted)
        .withColumns(hourly_columns)
        .groupBy(*AREA_UTC_HOUR, "run_id")
        .agg(
            *[F.max(site)["now"].alias(site) for site in hourly_columns],
            F.max("version").alias("version"),
        )
    )
    return top_n_per_key(per_run, AREA_UTC_HOUR, descending("version")).select(
        *AREA_UTC_HOUR, *hourly_columns, "version.*"
    )


def variable_table(readings: DataFrame, variable: str) -> DataFrame:
    """Select one variable from :func:`site_readings`, rounded to one decimal, with a column per site."""
    site_columns = [
        round_float(nan_to_null(col(site)[variable]), 1).alias(site)
        for site in SITES.values()
    ]
    return readings.select(*AREA_UTC_HOUR, *site_columns, *BLOCK_VERSION_COLUMNS)


def condition_table(readings: DataFrame, code_files: DataFrame) -> DataFrame:
    """Map the weather codes from :func:`site_readings` to their daytime descriptions; unknown codes become null."""
    # The code table is parsed from a single row, so it fits in a scalar subquery shared by all tasks.
    entries = collect_list(struct("code", "description"))
    lookup = scan_code_table(code_files).agg(map_from_entries(entries)).scalar()
    return (
        variable_table(readings, "weather_code")
        .withColumn("lookup", lookup)
        .withColumns({site: try_element_at("lookup", site) for site in SITES.values()})
        .drop("lookup")
    )


def area_weather(blocks: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Compute ``n_sites`` and the unrounded mean across sites of each named variable, per area and market hour.

    Unlike :func:`site_readings`, this uses each site's latest forecast regardless of which run it came from.
    """
    latest_first = descending(*BLOCK_VERSION_COLUMNS)
    latest_blocks = top_n_per_key(
        blocks.filter(is_valid_block()),
        ["area_id", "site_no", *GRID_COLUMNS],
        latest_first,
    )
    value_columns = [
        nan_to_null(get(NUMERIC_TABLES[table], "step")).alias(table) for table in tables
    ]
    site_hours = expand_grid(latest_blocks).select(
        *AREA_UTC_HOUR, "site_no", *BLOCK_VERSION_COLUMNS, *value_columns
    )
    return (
        top_n_per_key(site_hours, [*AREA_UTC_HOUR, "site_no"], latest_first)
        .groupBy("area_id", to_market_time("ts_utc").alias("ts"))
        .agg(
            count("*").alias("n_sites"), *[avg(table).alias(table) for table in tables]
        )
    )


def weather_demand_panel(
    blocks: DataFrame, market_hours: DataFrame, forecast_hours: DataFrame
) -> DataFrame:
    """Left join area weather to actual consumption and the demand forecast on area and market hour."""
    return (
        area_weather(blocks, ["temperature", "cloud_cover", "wind_speed"])
        .join(pivot_market_feeds(market_hours, "consumption"), AREA_HOUR_KEYS, "left")
        .join(pivot_forecast_feeds(forecast_hours, "demand"), AREA_HOUR_KEYS, "left")
        .withColumnRenamed("demand", "demand_forecast")
    )
