"""Streaming jobs for market responses and hourly market values.

Revisions can arrive days late and must still be applied, so there is no watermark. The upsert and feature jobs use
their output tables as state. The spread job stores unmatched prices, and the health job stores fetch attempts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from wattshed.functions.clock import add_hours, hour_number
from wattshed.keys import (
    AREA_KEYS,
    AREA_FEED_HOUR_KEYS,
    AREA_HOUR_KEYS,
    RESPONSE_VERSION_COLUMNS,
)
from wattshed.operators.filters import filter_not_null
from wattshed.operators.revisions import anti_join_null_safe
from wattshed.operators.windows import LookbackWindow
from wattshed.plans.features import (
    ROLLING_WINDOW_SIZES,
    TARGET_LAG,
    TARGET_MEANS,
    target_rolling_means,
)
from wattshed.plans.market import ACTUAL_MEASURES, get_latest_amounts
from wattshed.plans.series import pivot_market_feeds
from wattshed.sinks.table import StoredTable, Table, partition_by_day, partition_by_week
from wattshed.sources.fetch import HTTP_THROTTLED
from wattshed.sources.market import HTTP_OK, filter_http_ok
from wattshed.sources.tables import SCHEMAS
from wattshed.streaming.runner import build_table_writer
from wattshed.workspace import cached, scratch_tables

STREAMED_MEASURES = {**ACTUAL_MEASURES, "realtime_generation": "total"}

LATEST_AMOUNTS = Table(
    "latest_amounts",
    "area_id bigint, feed string, ts timestamp_ntz, amount double, response_id bigint, fetched_at timestamp_ntz",
    partition_by_week("ts"),
)
PRICE_SPREADS = Table(
    "price_spreads",
    "area_id bigint, ts timestamp_ntz, ptf double, smf double, smf_ptf_diff double",
    partition_by_week("ts"),
)
UNMATCHED_PRICES = Table(
    "unmatched_prices", SCHEMAS["market_hours"], partition_by_week("ts")
)
DIRECTION_FEATURES = Table(
    "direction_features",
    "area_id bigint, ts timestamp_ntz, "
    + ", ".join(f"{name} double" for name in (TARGET_LAG, *TARGET_MEANS)),
    partition_by_week("ts"),
)
FETCH_HEALTH = Table(
    "fetch_health",
    "feed string, window_start timestamp_ntz, n_tries bigint, n_ok bigint, n_throttled bigint, "
    "n_network bigint, n_other bigint",
    partition_by_day("window_start"),
)
SEEN_ATTEMPTS = Table(
    "seen_tries",
    "response_id bigint, feed string, fetched_at timestamp_ntz, http_status int",
    partition_by_day("fetched_at"),
)

_HEALTH_WINDOW_KEYS = ["feed", "window_start"]
_ROLLING_MEAN_LOOKBACK = LookbackWindow(
    AREA_KEYS, "hour_no", reach=max(ROLLING_WINDOW_SIZES) - 1
)


def upsert_amounts(responses: DataFrame, output_dir: str) -> DataStreamWriter:
    """Upsert each hour's amounts from the latest response, even if responses arrive out of order."""

    def process_batch(table: StoredTable, batch: DataFrame) -> None:
        table.replace(
            get_latest_amounts(batch, STREAMED_MEASURES),
            AREA_FEED_HOUR_KEYS,
            RESPONSE_VERSION_COLUMNS,
        )

    return build_table_writer(
        filter_http_ok(responses, STREAMED_MEASURES),
        LATEST_AMOUNTS,
        output_dir,
        process_batch,
    )


def emit_price_spreads(market_hours: DataFrame, output_dir: str) -> DataStreamWriter:
    """Append each hour's spread once, as soon as both of its prices have arrived.

    Unmatched prices are buffered in a state table and removed when their spread is written.
    """

    def process_batch(table: StoredTable, batch: DataFrame) -> None:
        unmatched_table = UNMATCHED_PRICES.open(batch.sparkSession, output_dir)
        with cached(batch.distinct()) as incoming, scratch_tables(
            batch.sparkSession
        ) as stage:
            prices = (
                unmatched_table.read_around(incoming)
                .join(incoming, AREA_HOUR_KEYS, "left_semi")
                .unionByName(incoming)
            )
            price_pairs = anti_join_null_safe(
                pivot_market_feeds(prices, "ptf", "smf"),
                table.read_around(incoming),
                AREA_HOUR_KEYS,
            )
            price_pairs = stage(
                price_pairs.withColumn("smf_ptf_diff", col("smf") - col("ptf"))
            )
            table.append(filter_not_null(price_pairs, "smf_ptf_diff"))
            unmatched_prices = price_pairs.filter("smf_ptf_diff IS NULL").unpivot(
                AREA_HOUR_KEYS, ["ptf", "smf"], "feed", "amount"
            )
            unmatched_table.refresh(
                incoming, AREA_HOUR_KEYS, filter_not_null(unmatched_prices, "amount")
            )

    non_null_prices = filter_not_null(market_hours, "amount").filter(
        col("feed").isin("ptf", "smf")
    )
    return build_table_writer(non_null_prices, PRICE_SPREADS, output_dir, process_batch)


def keep_direction_features(
    market_hours: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Maintain the lag and rolling means for the hour after each reading. Late readings also update later rows.

    The lag column stores the reading itself, so the output table is the only state needed.
    """

    def process_batch(table: StoredTable, batch: DataFrame) -> None:
        with cached(batch):
            lookup_timestamps = array(
                *[
                    add_hours("ts", offset)
                    for offset in (
                        -_ROLLING_MEAN_LOOKBACK.reach,
                        0,
                        _ROLLING_MEAN_LOOKBACK.reach,
                    )
                ]
            )
            stored_features = table.read_around(
                batch.select(*AREA_KEYS, explode(lookup_timestamps).alias("ts"))
            )
            hourly_lags = (
                stored_features.select(*batch.columns, lit(False).alias("arrived"))
                .unionByName(batch.withColumn("arrived", lit(True)))
                .groupBy(*AREA_HOUR_KEYS)
                .agg(
                    F.max(TARGET_LAG).alias(TARGET_LAG),
                    bool_or("arrived").alias("arrived"),
                )
                .withColumn("hour_no", hour_number("ts"))
            )
            is_affected = bool_or("arrived").over(
                _ROLLING_MEAN_LOOKBACK.frame(_ROLLING_MEAN_LOOKBACK.reach, 0)
            )
            features = _ROLLING_MEAN_LOOKBACK.with_columns(
                hourly_lags,
                {
                    **target_rolling_means(
                        _ROLLING_MEAN_LOOKBACK, TARGET_LAG, ending=0
                    ),
                    "affected": is_affected,
                },
            )
            table.replace(features.filter("affected"), AREA_HOUR_KEYS)

    readings = filter_not_null(market_hours.filter(col("feed") == "net"), "amount")
    lagged_readings = readings.select(
        *AREA_KEYS, add_hours("ts", 1).alias("ts"), col("amount").alias(TARGET_LAG)
    )
    return build_table_writer(
        lagged_readings, DIRECTION_FEATURES, output_dir, process_batch
    )


def watch_fetch_health(responses: DataFrame, output_dir: str) -> DataStreamWriter:
    """Count each feed's fetch attempts by outcome in one-hour windows that slide every 15 minutes.

    Windows affected by a batch are recomputed from the attempts stored in the surrounding daily partitions.
    """
    status = col("http_status")

    def process_batch(table: StoredTable, batch: DataFrame) -> None:
        attempts_table = SEEN_ATTEMPTS.open(batch.sparkSession, output_dir)
        with cached(batch.distinct()) as incoming:
            attempts_table.insert_new(incoming, ["response_id"])
            lookup_timestamps = array(
                *[add_hours("fetched_at", offset) for offset in (-1, 1)]
            )
            stored_attempts = attempts_table.read_around(
                incoming.select(explode(lookup_timestamps).alias("fetched_at"))
            )
            counts = (
                _assign_sliding_windows(stored_attempts)
                .groupBy(*_HEALTH_WINDOW_KEYS)
                .agg(
                    count("*").alias("n_tries"),
                    count_if(status == HTTP_OK).alias("n_ok"),
                    count_if(status == HTTP_THROTTLED).alias("n_throttled"),
                    count_if(status.isNull()).alias("n_network"),
                    count_if(~status.isin(HTTP_OK, HTTP_THROTTLED)).alias("n_other"),
                )
            )
            affected_windows = (
                _assign_sliding_windows(incoming)
                .select(*_HEALTH_WINDOW_KEYS)
                .distinct()
            )
            table.replace(
                counts.join(affected_windows, _HEALTH_WINDOW_KEYS, "left_semi"),
                _HEALTH_WINDOW_KEYS,
            )

    return build_table_writer(
        SEEN_ATTEMPTS.conform(responses), FETCH_HEALTH, output_dir, process_batch
    )


def _assign_sliding_windows(attempts: DataFrame) -> DataFrame:
    return attempts.withColumn(
        "window_start", window("fetched_at", "1 hour", "15 minutes")["start"]
    )
