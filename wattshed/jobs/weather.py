"""Load packed site weather forecasts into six hourly tables with one column per site."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattshed.jobs.inbox import Inbox
from wattshed.keys import RUN
from wattshed.plans import weather
from wattshed.sinks.table import Table, partition_by_week
from wattshed.sources.tables import SCHEMAS, read_tables
from wattshed.sources.weather import BLOCK_VERSION_COLUMNS, is_valid_block
from wattshed.workspace import run_concurrently, scratch_tables


def _make_site_table(name: str, data_type: str) -> Table:
    site_columns = ", ".join(f"{site} {data_type}" for site in weather.SITES.values())
    schema = f"area_id bigint, ts_utc timestamp_ntz, {site_columns}, fetched_at timestamp_ntz, block_id bigint"
    return Table(name, schema, partition_by_week("ts_utc"))


BLOCK_INBOX = Inbox(
    Table(
        "received_weather_blocks",
        SCHEMAS["weather_blocks"],
        partition_by_week("fetched_at"),
    ),
    lambda blocks: blocks.dropDuplicates(["block_id"]),
    keys=["block_id"],
)
VARIABLE_TABLES = {
    variable: _make_site_table(name, "double")
    for name, variable in weather.NUMERIC_TABLES.items()
}
CONDITIONS = _make_site_table("weather_condition", "string")
INVALID_BLOCKS = Table(
    "unsound_weather_blocks",
    "block_id bigint, run_id bigint, area_id bigint, site_no int, fetched_at timestamp_ntz",
    partition_by_week("fetched_at"),
)


def load_weather(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Upsert hourly forecasts into the five numeric tables and the decoded conditions table; record invalid blocks.

    A run's rows are rebuilt from all its blocks whenever a new one arrives, so its sites may arrive in separate loads.
    """
    landed_blocks, code_files = read_tables(
        spark, input_dir, "weather_blocks", "weather_codes"
    )
    with BLOCK_INBOX.receive(landed_blocks, output_dir) as (
        recent_blocks,
        runs,
    ), scratch_tables(spark) as stage:
        blocks = recent_blocks.join(runs, RUN, "left_semi")
        readings = stage(weather.site_readings(blocks))

        def upsert(table: Table, df: DataFrame) -> None:
            table.open(spark, output_dir).replace(
                df, weather.AREA_UTC_HOUR, BLOCK_VERSION_COLUMNS
            )

        def report_invalid_blocks() -> None:
            INVALID_BLOCKS.open(spark, output_dir).insert_new(
                blocks.filter(~is_valid_block()), ["block_id"]
            )

        outputs = [
            (table, weather.variable_table(readings, variable))
            for variable, table in VARIABLE_TABLES.items()
        ]
        outputs.append((CONDITIONS, weather.condition_table(readings, code_files)))
        run_concurrently(
            spark,
            [
                *[partial(upsert, table, df) for table, df in outputs],
                report_invalid_blocks,
            ],
        )
