"""Upsert revised actuals into the hourly history table and incrementally refresh the derived price features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    nvl2,
    struct,
    when,
)

from wattshed.keys import (
    AREA_KEYS,
    AREA_FEED_HOUR_KEYS,
    AREA_HOUR_KEYS,
    RESPONSE_VERSION_COLUMNS,
)
from wattshed.operators.joins import salted_join
from wattshed.operators.windows import add_row_number
from wattshed.plans.features import ROW_LOOKBACK, PRICE_LAGS, WEEK, price_lags
from wattshed.plans.market import versioned_actuals
from wattshed.plans.prices import price_spread
from wattshed.sinks.table import StoredTable, Table, partition_by_week
from wattshed.sources.tables import SCHEMAS, read_tables
from wattshed.workspace import StageFn, cached, materialize, scratch_tables

_VERSIONED_HOURS_SCHEMA = (
    f"{SCHEMAS['market_hours']}, fetched_at timestamp_ntz, response_id bigint"
)

HISTORY = Table("market_history", _VERSIONED_HOURS_SCHEMA, partition_by_week("ts"))
FEATURE_PRICES = Table(
    "feature_prices", _VERSIONED_HOURS_SCHEMA, partition_by_week("ts")
)
PRICE_FEATURES = Table(
    "price_features",
    "area_id bigint, ts timestamp_ntz, row_no bigint, smf double, ptf double, "
    "smf_lag24 double, smf_lag168 double, smf_ptf_diff_lag24 double",
    partition_by_week("ts"),
)


def merge_actuals(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Upsert the latest prices, consumption and system direction into the history table; nulls also overwrite.

    Returns the merged table with each hour's ``old_amount`` and ``action``: inserted, updated, unchanged, or kept
    if the batch has no row for it or only a stale version. Missing history rows are backfilled first.
    """
    market_hours, responses = read_tables(
        spark, input_dir, "market_hours", "market_responses"
    )
    table = HISTORY.open(spark, output_dir)
    _seed_history(table, market_hours)
    version = struct(*RESPONSE_VERSION_COLUMNS)
    stored_version = col("stored_version")
    action = (
        when(stored_version.isNull(), "inserted")
        .when(col("amount").eqNullSafe(col("old_amount")), "unchanged")
        .otherwise("updated")
    )
    with cached(versioned_actuals(responses)) as batch:
        stored = table.read_around(batch)
        old_values = stored.select(
            *AREA_FEED_HOUR_KEYS,
            col("amount").alias("old_amount"),
            version.alias("stored_version"),
        )
        upserts = batch.join(old_values, AREA_FEED_HOUR_KEYS, "left").filter(
            version >= coalesce(stored_version, version)
        )
        changes = materialize(upserts.withColumn("action", action), "changes")
    table.replace(
        changes.filter(~version.eqNullSafe(stored_version)), AREA_FEED_HOUR_KEYS
    )
    return (
        table.read()
        .join(
            changes.select(*AREA_FEED_HOUR_KEYS, "old_amount", "action"),
            AREA_FEED_HOUR_KEYS,
            "left",
        )
        .select(
            *AREA_FEED_HOUR_KEYS,
            "amount",
            nvl2("action", "old_amount", "amount").alias("old_amount"),
            coalesce("action", lit("kept")).alias("action"),
        )
    )


def build_price_features(market_hours: DataFrame) -> DataFrame:
    """Run a full rebuild of the price features: row number, prices and lagged prices for every day-ahead hour."""
    return ROW_LOOKBACK.with_columns(
        add_row_number(price_spread(market_hours), AREA_KEYS), price_lags(ROW_LOOKBACK)
    )


def refresh_price_features(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Update the stored price features with the latest marginal prices and return the rows whose lags changed.

    Missing history rows are backfilled first; the backfill itself is not reported as a change.
    """
    market_hours, responses = read_tables(
        spark, input_dir, "market_hours", "market_responses"
    )
    price_table = FEATURE_PRICES.open(spark, output_dir)
    feature_table = PRICE_FEATURES.open(spark, output_dir)
    with scratch_tables(spark) as stage:
        _seed_history(price_table, market_hours.filter(col("feed").isin("ptf", "smf")))
        feature_table.replace(
            _get_changed_features(feature_table.read(), price_table.read(), stage),
            AREA_HOUR_KEYS,
        )
        price_table.replace(
            versioned_actuals(responses, ["marginal_price"]),
            AREA_FEED_HOUR_KEYS,
            RESPONSE_VERSION_COLUMNS,
        )
        revised = materialize(
            _get_changed_features(feature_table.read(), price_table.read(), stage),
            "revised",
        )
    feature_table.replace(revised, AREA_HOUR_KEYS)
    lags_changed = (
        "NOT (smf_lag24 <=> stored.smf_lag24 AND smf_lag168 <=> stored.smf_lag168)"
    )
    return revised.filter(lags_changed).select(*AREA_HOUR_KEYS, *PRICE_LAGS)


def _seed_history(table: StoredTable, market_hours: DataFrame) -> None:
    """Insert missing history rows with a null version, so that any response supersedes them."""
    table.insert_new(
        market_hours.distinct().withColumns(
            dict.fromkeys(RESPONSE_VERSION_COLUMNS, lit(None))
        ),
        AREA_FEED_HOUR_KEYS,
    )


def _get_changed_features(
    features: DataFrame, prices: DataFrame, stage: StageFn
) -> DataFrame:
    """Return the feature rows added or changed by ``prices``, with their previous values in the ``stored`` struct.

    Each area is recomputed incrementally, starting one week of rows before its earliest new or revised price.
    """
    feature_values = struct("row_no", "smf", "ptf", *PRICE_LAGS)
    ts = col("ts")
    hours = stage(
        price_spread(prices).join(
            features.select(*AREA_HOUR_KEYS, feature_values.alias("stored")),
            AREA_HOUR_KEYS,
            "left",
        )
    )
    changed_prices = hours.filter(
        "stored IS NULL OR NOT (smf <=> stored.smf AND ptf <=> stored.ptf)"
    )
    affected = salted_join(
        hours,
        changed_prices.groupBy(*AREA_KEYS).agg(F.min(ts).alias("first_moved")),
        AREA_KEYS,
    )
    rows_to_skip = greatest(count_if(ts < col("first_moved")) - WEEK, lit(0))
    row_offsets = affected.groupBy(*AREA_KEYS, "first_moved").agg(
        rows_to_skip.alias("skipped")
    )
    to_recompute = salted_join(hours, row_offsets, AREA_KEYS).filter(
        "stored IS NULL OR stored.row_no > skipped"
    )
    numbered = add_row_number(to_recompute, AREA_KEYS).withColumn(
        "row_no", col("row_no") + col("skipped")
    )
    recomputed = ROW_LOOKBACK.with_columns(numbered, price_lags(ROW_LOOKBACK)).filter(
        ts >= col("first_moved")
    )
    return recomputed.filter(~feature_values.eqNullSafe(col("stored")))
