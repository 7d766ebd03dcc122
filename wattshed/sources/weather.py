"""Parse weather forecast blocks (one array per variable on a regular time grid) and the weather code lookup."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    explode,
    from_json,
    lit,
    try_divide,
    try_subtract,
    when,
)

from wattshed.functions.clock import from_epoch_seconds
from wattshed.operators.intervals import expand_intervals

# Variables in each block. Names match the weather service's API.
VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "weather_code",
    "cloud_cover",
    "wind_speed_10m",
)
GRID_COLUMNS = ("start_epoch", "end_epoch", "step_seconds")
BLOCK_VERSION_COLUMNS = ("fetched_at", "block_id")
CODE_FILE = "conditions.json"


def is_valid_block() -> Column:
    """Check that a block's step is positive and each array has exactly one element per grid timestamp."""
    size_checks = [array_size(variable) == _grid_size() for variable in VARIABLES]
    return reduce(and_, size_checks, col("step_seconds") > 0).eqNullSafe(True)


def expand_grid(blocks: DataFrame) -> DataFrame:
    """Expand valid blocks to one row per grid timestamp, adding ``ts_utc`` and the array index ``step``."""
    offset_seconds = col("step").cast("long") * col("step_seconds")
    steps = expand_intervals(blocks, lit(0), _grid_size().cast("int") - 1, "step")
    return steps.withColumn(
        "ts_utc", from_epoch_seconds(col("start_epoch") + offset_seconds)
    )


def scan_code_table(code_files: DataFrame, time_of_day: str = "day") -> DataFrame:
    """Flatten the lookup file, a JSON object keyed by code, into a numeric ``code`` and its ``description``."""
    entries = from_json(
        "body", f"map<string, struct<`{time_of_day}`: struct<description: string>>>"
    )
    return (
        code_files.filter(col("file_name") == CODE_FILE)
        .select(explode(entries).alias("key", "entry"))
        .groupBy(col("key").try_cast("double").alias("code"))
        .agg(F.min(col("entry")[time_of_day]["description"]).alias("description"))
        .filter(col("code").isNotNull())
    )


def _grid_size() -> Column:
    duration_seconds = try_subtract("end_epoch", "start_epoch")
    return when(duration_seconds <= 0, 0).otherwise(
        ceil(try_divide(duration_seconds, "step_seconds"))
    )
