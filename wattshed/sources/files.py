"""Read raw payload files into the input tables that the load jobs expect.

File metadata comes from Hive-style ``key=value`` directories. A file's modification time is used as its fetch
time, and its id is a hash of its path and modification time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    substring_index,
    try_validate_utf8,
    unix_seconds,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from wattshed.functions.clock import from_epoch_seconds, to_market_time
from wattshed.sources.market import HTTP_OK
from wattshed.sources.tables import SCHEMAS


def read_market_files(spark: SparkSession, root: str) -> DataFrame:
    """Read ``market_responses`` from ``area_id=1/run_id=7/feed=balancing/<name>.json``; a numeric name is the page number."""
    page_no = zeroifnull(_file_stem().try_cast("int"))
    return _conform_to_schema(
        _files(spark, root, "*.json"),
        "market_responses",
        {
            "response_id": _file_id(),
            "page_no": page_no,
            "attempt": lit(1),
            "http_status": lit(HTTP_OK),
            "body": _decode_content(),
        },
    )


def read_vendor_files(spark: SparkSession, root: str) -> DataFrame:
    """Read ``vendor_responses`` from ``area_id=1/run_id=7/feed=wind/<name>.json``."""
    return _conform_to_schema(
        _files(spark, root, "*.json"),
        "vendor_responses",
        {"response_id": _file_id(), "body": _decode_content()},
    )


def read_archive_files(spark: SparkSession, root: str) -> DataFrame:
    """Read ``forecast_archives`` from ``area_id=1/ensemble=ens/content_code=2101/<yyyy-MM>.zip``."""
    # Extract the code from the path, since partition discovery would infer a numeric type and drop leading zeros.
    content_code = regexp_extract("path", "/content_code=([^/]*)/", 1)
    columns = {
        "archive_id": _file_id(),
        "content_code": content_code,
        "archive_month": _file_stem(),
        "zip_bytes": col("content"),
    }
    return _conform_to_schema(
        _files(spark, root, "*.zip"), "forecast_archives", columns
    )


def read_code_files(spark: SparkSession, root: str) -> DataFrame:
    """``weather_codes`` from a folder that holds ``conditions.json``."""
    return _conform_to_schema(
        _files(spark, root, "*.json"), "weather_codes", {"body": _decode_content()}
    )


def _files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    fetched_at = to_market_time(from_epoch_seconds(unix_seconds("modificationTime")))
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(root)
    return files.withColumns(
        {"file_name": substring_index("path", "/", -1), "fetched_at": fetched_at}
    )


def _conform_to_schema(
    files: DataFrame, table_name: str, columns: dict[str, Column]
) -> DataFrame:
    schema_columns = [
        col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(SCHEMAS[table_name])
    ]
    return files.withColumns(columns).select(*schema_columns)


def _file_id() -> Column:
    return xxhash64("path", "modificationTime")


def _file_stem() -> Column:
    return substring_index("file_name", ".", 1)


def _decode_content() -> Column:
    return try_validate_utf8(col("content").cast("string"))
