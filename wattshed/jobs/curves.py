"""The table of supply and demand curves, partitioned by day and kept for two weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    lit,
    spark_partition_id,
    struct,
    to_date,
    when,
)

from wattshed.functions.clock import to_market_time
from wattshed.keys import AREA_HOUR_KEYS, RUN
from wattshed.operators.joins import disable_broadcast, salted_join
from wattshed.operators.partitions import spread_rows
from wattshed.operators.revisions import anti_join_null_safe
from wattshed.plans.requests import market_request_plan
from wattshed.sinks.table import (
    PARTITION_BY_AREA,
    StoredTable,
    Table,
    partition_by_day,
    partition_by_week,
)
from wattshed.sources import market
from wattshed.sources.envelopes import deduplicate_responses
from wattshed.sources.tables import SCHEMAS, read_table, read_tables
from wattshed.workspace import cached, materialize, run_concurrently

RETENTION_DAYS = 14
POINT_COLUMNS = ["area_id", "ts", "price", "supply", "demand"]

CURVES = Table(
    "supply_demand",
    f"{SCHEMAS['curve_points']}, response_id bigint, position int, started_utc timestamp_ntz, run_id bigint",
    partition_by_day("ts"),
)
APPLIED_PAGES = Table(
    "applied_curve_pages",
    "response_id bigint, area_id bigint, run_id bigint, page_no int, fetched_at timestamp_ntz, is_good boolean",
    partition_by_week("fetched_at"),
)
APPLIED_RUNS = Table(
    "applied_curve_runs", SCHEMAS["load_runs"], partition_by_week("started_utc")
)
MISSING_PAGES = Table(
    "missing_curve_pages",
    "area_id bigint, run_id bigint, page_no int",
    PARTITION_BY_AREA,
)

_CURVE_FEED = "curve_page"
_AREA_DAY_KEYS = ["area_id", "day"]


def load_curves(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Apply pending curve runs. Each run expires exactly one old day, then appends its pages.

    The result matches applying the runs sequentially by start time. A day fetched by two runs is stored twice,
    and a day whose expiring run was missed is retained; :func:`sweep_curves` repairs both. Expiry is tracked per
    run and appends per response, so a page that arrives after its run was applied is still loaded.
    """
    responses, load_runs = read_tables(
        spark, input_dir, "market_responses", "load_runs"
    )
    applied_runs = APPLIED_RUNS.open(spark, output_dir)
    applied_pages = APPLIED_PAGES.open(spark, output_dir)
    pending_runs = anti_join_null_safe(
        _get_curve_runs(load_runs), applied_runs.read(), RUN
    )
    runs = pending_runs.unionByName(_get_curve_runs(applied_runs.read()))
    fields = market.FEED_FIELDS[_CURVE_FEED]
    new_responses = anti_join_null_safe(
        market.filter_http_ok(responses, [_CURVE_FEED]),
        applied_pages.read(),
        ["response_id"],
    )
    with cached(
        market.flag_valid_responses(
            deduplicate_responses(new_responses), [_CURVE_FEED], fields
        ).join(runs, RUN)
    ) as pages:

        def expire_and_append() -> None:
            table = _open_curves_table(spark, input_dir, output_dir)
            expired_days = pending_runs.select(
                "area_id", col("expired_day").alias("ts")
            )
            table.rewrite(
                expired_days, lambda stored: _drop_expired_points(stored, pending_runs)
            )
            table.insert_new(
                _drop_expired_points(market.explode_items(pages, fields), runs),
                ["response_id", "position"],
            )

        def report_missing_pages() -> None:
            changed_runs = runs.join(
                pending_runs.select(*RUN).union(pages.select(*RUN)), RUN, "left_semi"
            )
            valid_pages = (
                applied_pages.read()
                .unionByName(APPLIED_PAGES.conform(pages))
                .filter("is_good")
            )
            missing_pages = anti_join_null_safe(
                market_request_plan(changed_runs), valid_pages, [*RUN, "page_no"]
            )
            MISSING_PAGES.open(spark, output_dir).refresh(
                changed_runs, RUN, missing_pages
            )

        run_concurrently(spark, [expire_and_append, report_missing_pages])
        applied_pages.append(pages)
    applied_runs.append(pending_runs)


def sweep_curves(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Delete days outside the retention period as of each area's latest run, and deduplicate points.

    Returns the initial, expired, duplicate and remaining row counts per area and day. Days with no expired
    or duplicate rows are not rewritten.
    """
    table = _open_curves_table(spark, input_dir, output_dir)
    runs = _get_curve_runs(read_table(spark, input_dir, "load_runs"))
    retention_cutoffs = runs.groupBy("area_id").agg(
        F.max("expired_day").alias("expired_day")
    )
    is_expired = (col("day") <= col("expired_day")).eqNullSafe(True)
    daily_counts = materialize(
        _with_day(
            spread_rows(table.read(), AREA_HOUR_KEYS).groupBy(*POINT_COLUMNS).count()
        )
        .groupBy(*_AREA_DAY_KEYS)
        .agg(
            F.sum("count").alias("n_before"), F.sum(col("count") - 1).alias("n_copies")
        )
        .join(disable_broadcast(retention_cutoffs), "area_id", "left")
        .select(
            *_AREA_DAY_KEYS,
            "n_before",
            when(is_expired, col("n_before")).otherwise(0).alias("n_expired"),
            when(is_expired, 0).otherwise(col("n_copies")).alias("n_repeated"),
        ),
        "sweep",
    )

    def deduplicate_and_expire(stored: DataFrame) -> DataFrame:
        points = _with_day(
            spread_rows(stored, AREA_HOUR_KEYS).dropDuplicates(POINT_COLUMNS)
        )
        return salted_join(points, retention_cutoffs, ["area_id"], "left").filter(
            ~is_expired
        )

    table.rewrite(
        _to_partition_keys(
            daily_counts.filter(col("n_expired") + col("n_repeated") > 0)
        ),
        deduplicate_and_expire,
    )
    remaining_counts = (
        _with_day(table.read())
        .groupBy(*_AREA_DAY_KEYS)
        .agg(count("*").alias("n_after"))
    )
    return daily_counts.join(
        disable_broadcast(remaining_counts), _AREA_DAY_KEYS, "left"
    ).fillna({"n_after": 0})


def _open_curves_table(
    spark: SparkSession, input_dir: str, output_dir: str
) -> StoredTable:
    table = CURVES.open(spark, output_dir)
    history = read_table(spark, input_dir, "curve_points")
    table.seed(
        history.withColumns(
            {name: lit(None) for name in CURVES.types if name not in POINT_COLUMNS}
        )
    )
    return table


def _get_curve_runs(runs: DataFrame) -> DataFrame:
    """Filter to curve runs and add ``expired_day``, the day of data that each run expires."""
    expired_day = date_sub(to_date(to_market_time("started_utc")), RETENTION_DAYS)
    return runs.filter(col("job") == "curves").withColumn("expired_day", expired_day)


def _drop_expired_points(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Drop points whose day is expired by a run later than their own. Seeded history sorts before every run."""
    run_order = struct("started_utc", "run_id")
    expiries = runs.groupBy("area_id", col("expired_day").alias("day")).agg(
        F.max(run_order).alias("last_expiry")
    )
    joined = salted_join(
        _with_day(points), expiries, _AREA_DAY_KEYS, "left", salt=spark_partition_id()
    )
    return joined.filter(run_order >= coalesce("last_expiry", run_order))


def _with_day(points: DataFrame) -> DataFrame:
    return points.withColumn("day", to_date("ts"))


def _to_partition_keys(area_days: DataFrame) -> DataFrame:
    return area_days.select("area_id", col("day").alias("ts"))
