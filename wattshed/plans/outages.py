"""Unavailable capacity from outage notices, which are fetched repeatedly and may overlap or be revised.

Unit names are matched exactly. Unless a function filters them out, an area's unnamed units are grouped as one unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    concat,
    count,
    date_add,
    desc_nulls_first,
    desc_nulls_last,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    rint,
    row_number,
    split,
    to_date,
    when,
)

from wattshed.functions.clock import (
    epoch_seconds,
    from_epoch_seconds,
    hour_number,
    parse_market_time,
)
from wattshed.functions.numbers import round_off_noise
from wattshed.keys import AREA_HOUR_KEYS
from wattshed.operators.filters import filter_not_null
from wattshed.operators.intervals import expand_intervals, merge_intervals
from wattshed.operators.joins import salted_join
from wattshed.operators.revisions import top_n_per_key
from wattshed.plans.series import pivot_market_feeds

NOTICE_KEYS = [
    "area_id",
    "org_name",
    "unit_name",
    "case_start",
    "case_end",
    "operator_power",
    "capacity_at_case_time",
]

_WEEK_SECONDS = 7 * 24 * 3600
_HLL_LG_CONFIG_K = 14


def parse_notices(raw_notices: DataFrame) -> DataFrame:
    """Parse start and end as wall-clock times (null if malformed), and drop plant name and reason.

    Most rows are exact duplicates, so they are deduplicated before parsing, keeping the earliest ``fetched_at``.
    """
    return with_parsed_times(
        raw_notices.groupBy(*NOTICE_KEYS).agg(F.min("fetched_at").alias("fetched_at"))
    )


def with_parsed_times(raw_notices: DataFrame) -> DataFrame:
    return raw_notices.withColumns(
        {name: parse_market_time(col(name)) for name in ("case_start", "case_end")}
    )


def deduplicate_notices(raw_notices: DataFrame) -> DataFrame:
    """Return one row per notice with the time it was first fetched. A revision counts as a separate notice."""
    return (
        parse_notices(raw_notices)
        .groupBy(*NOTICE_KEYS)
        .agg(F.min("fetched_at").alias("first_fetched_at"))
    )


def select_effective_notices(notices: DataFrame) -> DataFrame:
    """Keep the parsed notice with the latest end for each unit and start day.

    A null end counts as the latest. Ties are broken by higher installed power, then lower remaining capacity.
    """
    sort_order = [
        desc_nulls_first("case_end"),
        desc_nulls_last("operator_power"),
        asc_nulls_last("capacity_at_case_time"),
        asc("case_start"),
    ]
    dated_notices = filter_not_null(notices, "case_start").withColumn(
        "start_day", to_date("case_start")
    )
    return top_n_per_key(
        dated_notices, ["area_id", "unit_name", "start_day"], sort_order
    ).drop("start_day")


def unit_day_losses(effective_notices: DataFrame) -> DataFrame:
    """Compute maximum installed power minus maximum remaining capacity per unit and outage day.

    A partial day counts as a full day. A notice with no end, or whose end date precedes its start date, covers no days.
    """
    return (
        expand_intervals(
            effective_notices, to_date("case_start"), to_date("case_end"), "failure_day"
        )
        .groupBy("area_id", "failure_day", "unit_name")
        .agg(
            (F.max("operator_power") - F.max("capacity_at_case_time")).alias("lost_mw")
        )
    )


def sum_daily_losses(effective_notices: DataFrame) -> DataFrame:
    """Sum unit losses per area and day, rounded half-even to whole MW."""
    total_mw = rint(round_off_noise(F.sum("lost_mw"))) + 0.0
    return (
        unit_day_losses(effective_notices)
        .groupBy("area_id", "failure_day")
        .agg(total_mw.alias("failure_mw"))
    )


def daily_outage(raw_notices: DataFrame) -> DataFrame:
    """Return unavailable MW per area and day. Days not covered by any notice have no row."""
    return sum_daily_losses(select_effective_notices(parse_notices(raw_notices)))


def top_outage_units(raw_notices: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` named units in each area by lost MW-days."""
    rank_window = Window.partitionBy("area_id").orderBy(
        round_off_noise(col("lost_mw_days")).desc(), "unit_name"
    )
    return (
        unit_day_losses(
            select_effective_notices(
                parse_notices(filter_not_null(raw_notices, "unit_name"))
            )
        )
        .filter(col("lost_mw").isNotNull())
        .groupBy("area_id", "unit_name")
        .agg(count("*").alias("n_days"), F.sum("lost_mw").alias("lost_mw_days"))
        .select(
            "area_id",
            row_number().over(rank_window).alias("rank_no"),
            "unit_name",
            "n_days",
            "lost_mw_days",
        )
        .filter(col("rank_no") <= n)
    )


def hourly_outage_profile(raw_notices: DataFrame, market_hours: DataFrame) -> DataFrame:
    """For each day-ahead price hour, count the units with an overlapping notice and sum their maximum losses."""
    hours = pivot_market_feeds(market_hours, "ptf").select(
        *AREA_HOUR_KEYS, hour_number("ts").alias("hour_no")
    )
    hour_bounds = hours.groupBy("area_id").agg(
        F.min("hour_no").alias("opens"), F.max("hour_no").alias("closes")
    )
    intervals = (
        _compute_notice_losses(parse_notices(raw_notices))
        .filter(col("lost_mw").isNotNull())
        .groupBy(
            "area_id",
            "unit_name",
            hour_number("case_start").alias("first"),
            hour_number(col("case_end") - expr("INTERVAL 1 SECOND")).alias("last"),
        )
        .agg(F.max("lost_mw").alias("lost_mw"))
    )
    # Clip to the range of price hours first, so that a year-long notice does not explode into unneeded rows.
    intervals_with_bounds = salted_join(
        intervals, hour_bounds, ["area_id"], salt="first"
    )
    losses = (
        expand_intervals(
            intervals_with_bounds,
            greatest("first", "opens"),
            least("last", "closes"),
            "hour_no",
        )
        .groupBy("area_id", "hour_no", "unit_name")
        .agg(F.max("lost_mw").alias("lost_mw"))
        .groupBy("area_id", "hour_no")
        .agg(count("*").alias("n_units"), F.sum("lost_mw").alias("lost_mw"))
    )
    profile = hours.join(losses, ["area_id", "hour_no"], "left").drop("hour_no")
    return profile.fillna(0, ["n_units", "lost_mw"])


def outage_episodes(raw_notices: DataFrame) -> DataFrame:
    """Merge each named unit's overlapping or adjacent notices into episodes."""
    intervals = (
        _compute_notice_losses(
            deduplicate_notices(filter_not_null(raw_notices, "unit_name"))
        )
        .groupBy(
            "area_id", "unit_name", epoch_seconds(col("case_start")).alias("start")
        )
        .agg(
            epoch_seconds(F.max("case_end")).alias("end"),
            count("*").alias("n_notices"),
            F.max("lost_mw").alias("max_lost_mw"),
        )
    )
    aggregations = {"n_notices": F.sum, "max_lost_mw": F.max}
    return merge_intervals(
        intervals, ["area_id", "unit_name"], aggregations, _WEEK_SECONDS
    ).select(
        "area_id",
        "unit_name",
        from_epoch_seconds(col("start")).alias("episode_start"),
        from_epoch_seconds(col("end")).alias("episode_end"),
        *aggregations,
    )


def approx_units_reporting(raw_notices: DataFrame) -> DataFrame:
    """Estimate the distinct named units per fetch day and over the trailing week (standard error 0.8 %).

    A single scan builds one HyperLogLog sketch per day; the weekly estimate is the union of seven sketches.
    """
    daily_sketches = raw_notices.groupBy(to_date("fetched_at").alias("day")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(_unit_key(), _HLL_LG_CONFIG_K).alias("sketch"),
    )
    is_same_day = col("day") == col("fetch_day")
    return (
        expand_intervals(daily_sketches, col("day"), date_add("day", 6), "fetch_day")
        .groupBy("fetch_day")
        .agg(
            F.max(when(is_same_day, col("n_rows"))).alias("n_rows"),
            _estimate_distinct_count(
                hll_union_agg(when(is_same_day, col("sketch")))
            ).alias("units_day"),
            _estimate_distinct_count(hll_union_agg("sketch")).alias("units_week"),
        )
        .filter(col("n_rows").isNotNull())
    )


def frequent_outage_units(
    raw_notices: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return every named unit with at least ``min_share`` of the rows, and none with less than half that share.

    A single pass builds a fixed-size frequent-items sketch, whose count error is less than a quarter of
    ``min_share`` times the total row count. The long tail of rare units is never shuffled.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(20 / min_share)
    key_parts = split("item", ":", 2)
    return (
        filter_not_null(raw_notices, "unit_name")
        .select(_unit_key().alias("unit"))
        .agg(
            count("*").alias("total_rows"),
            expr(f"approx_top_k(unit, {top_k}, {max_items_tracked})").alias("top"),
        )
        .select("total_rows", inline("top"))
        .filter(col("count") >= 0.75 * min_share * col("total_rows"))
        .select(
            key_parts[0].cast("long").alias("area_id"),
            key_parts[1].alias("unit_name"),
            col("count").alias("estimated_rows"),
            "total_rows",
        )
    )


def _compute_notice_losses(notices: DataFrame) -> DataFrame:
    lost_mw = col("operator_power") - col("capacity_at_case_time")
    return notices.filter(col("case_start") < col("case_end")).withColumn(
        "lost_mw", lost_mw
    )


def _unit_key() -> Column:
    return concat(col("area_id").cast("string"), lit(":"), "unit_name")


def _estimate_distinct_count(sketch: Column) -> Column:
    # Union the sketch with itself for determinism: an unmerged sketch's estimate depends on row order.
    return hll_sketch_estimate(hll_union(sketch, sketch))
