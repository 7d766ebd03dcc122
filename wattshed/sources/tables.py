"""Input table schemas and readers. Each table is a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "load_runs": "run_id bigint, area_id bigint, job string, started_utc timestamp_ntz",
    "market_responses": (
        "response_id bigint, run_id bigint, area_id bigint, feed string, page_no int, attempt int, "
        "fetched_at timestamp_ntz, http_status int, body string"
    ),
    "vendor_responses": (
        "response_id bigint, run_id bigint, area_id bigint, feed string, fetched_at timestamp_ntz, body string"
    ),
    "forecast_vintages": (
        "area_id bigint, feed string, issued_at timestamp_ntz, ts timestamp_ntz, forecast double"
    ),
    "forecast_archives": (
        "archive_id bigint, area_id bigint, ensemble string, content_code string, archive_month string, "
        "fetched_at timestamp_ntz, zip_bytes binary"
    ),
    "outage_notices": (
        "area_id bigint, fetched_at timestamp_ntz, org_name string, plant_name string, unit_name string, "
        "case_start string, case_end string, operator_power double, capacity_at_case_time double, "
        "reason string"
    ),
    "curve_points": "area_id bigint, ts timestamp_ntz, price double, supply double, demand double",
    "market_hours": "area_id bigint, feed string, ts timestamp_ntz, amount double",
    "forecast_hours": "area_id bigint, feed string, ts timestamp_ntz, forecast double",
    "weather_blocks": (
        "block_id bigint, run_id bigint, area_id bigint, site_no int, fetched_at timestamp_ntz, "
        "start_epoch bigint, end_epoch bigint, step_seconds int, temperature_2m array<float>, "
        "relative_humidity_2m array<float>, precipitation array<float>, weather_code array<float>, "
        "cloud_cover array<float>, wind_speed_10m array<float>"
    ),
    "weather_sites": "area_id bigint, site_no int, site_name string, latitude double, longitude double",
    "weather_codes": "file_name string, body string",
    "calendar_days": "cal_day date, kind string, title string",
    "network_weights": "matrix_name string, n_rows int, n_cols int, weights array<double>",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, dropping any partition columns that are not in the schema."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return (
        spark.read.schema(schema)
        .parquet(table_path(input_dir, name))
        .select(*schema.names)
    )


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, input_dir, name) for name in names]
