"""K-means clustering of daily load profiles, with deterministic initialisation so that reruns are reproducible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    col,
    expr,
    lit,
    sqrt,
    to_date,
    transform,
    zip_with,
)

from wattshed.operators.filters import filter_not_null
from wattshed.operators.quantiles import rows_at_ranks
from wattshed.workspace import cached, materialize

PROFILE_COLUMNS = tuple(f"hour_{hour}" for hour in range(24))

_EVENING_PEAK_COLUMN = PROFILE_COLUMNS[19]


def build_daily_profiles(market_hours: DataFrame) -> DataFrame:
    """Pivot consumption to one column per hour, normalised by the daily mean, for complete days with a positive mean."""
    hourly_aggs = [
        expr(f"max(amount) FILTER (WHERE hour = {hour}) AS {name}")
        for hour, name in enumerate(PROFILE_COLUMNS)
    ]
    return (
        filter_not_null(market_hours, "amount")
        .filter(col("feed") == "consumption")
        .withColumn("hour", F.hour("ts"))
        .groupBy("area_id", to_date("ts").alias("day"))
        .agg(*hourly_aggs)
        .withColumn("mean", expr(" + ".join(PROFILE_COLUMNS)) / len(PROFILE_COLUMNS))
        .filter(col("mean") > 0)
        .selectExpr(
            "area_id", "day", *[f"{name} / mean AS {name}" for name in PROFILE_COLUMNS]
        )
    )


def cluster_profiles(
    profiles: DataFrame, k: int = 4, max_iterations: int = 20
) -> DataFrame:
    """Run k-means and return each profile's cluster number (the lowest on ties) and distance to its centroid.

    Centroids are initialised from profiles at evenly spaced ranks of the evening peak. Each iteration runs one
    aggregation and collects only the ``k`` means to the driver.
    """
    materialized = materialize(profiles, "profiles")
    with cached(materialized):
        seed_rows = rows_at_ranks(
            materialized,
            [_EVENING_PEAK_COLUMN, "area_id", "day"],
            lambda n: [(2 * i + 1) * n // (2 * k) for i in range(k)],
        )
        centroids = [[row[name] for name in PROFILE_COLUMNS] for row in seed_rows] or [
            [1.0] * len(PROFILE_COLUMNS)
        ]
        for _ in range(max_iterations):
            clusters = (
                _assign_clusters(materialized, centroids)
                .groupBy("cluster_no")
                .avg(*PROFILE_COLUMNS)
                .collect()
            )
            means = {cluster_no: mean for cluster_no, *mean in clusters}
            new_centroids = [
                means.get(cluster_no, centroid)
                for cluster_no, centroid in enumerate(centroids)
            ]
            if new_centroids == centroids:
                break
            centroids = new_centroids
    return _assign_clusters(materialized, centroids).select(
        "area_id", "day", "cluster_no", "distance"
    )


def _assign_clusters(
    profiles: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    centroids_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids
    )
    squared_distances = transform(
        expr(f"array({centroids_sql})"),
        lambda centroid: aggregate(
            zip_with("shape", centroid, lambda a, b: (a - b) * (a - b)),
            lit(0.0),
            lambda acc, x: acc + x,
        ),
    )
    min_squared_distance = array_min("squares")
    return (
        profiles.withColumn("shape", expr(f"array({', '.join(PROFILE_COLUMNS)})"))
        .withColumn("squares", squared_distances)
        .withColumn(
            "cluster_no",
            (array_position("squares", min_squared_distance) - 1).cast("int"),
        )
        .withColumn("distance", sqrt(min_squared_distance))
    )
