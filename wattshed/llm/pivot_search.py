"""Exact top-k inner product search, using an index keyed by nearest pivot and distance to that pivot.

Vectors are integer arrays, so scores are exact; a score that overflows a long is clamped to +/-(2^63 - 1). A vector
is ignored if it is null, has a null id or contains a null component. Shorter vectors are zero-padded. Duplicate
ids are resolved by keeping the greatest vector.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from wattshed.llm.annuli import (
    NO_SCORE,
    as_matrix,
    pairwise_distances,
    score_upper_bounds,
    search_shard,
)
from wattshed.llm.staging import staging
from wattshed.workspace import materialize

SAMPLE_PER_PIVOT = 32
ANNULUS_ROWS = 256
VECTOR_ELEMENTS_PER_SHARD = 2_000_000
QUERIES_PER_BLOCK = 4096
_KMEANS_ITERATIONS = 5


@dataclass(frozen=True)
class PivotIndex:
    """The ``annuli`` in shared storage, the ``pivots``, and the bounds and shard range of each non-empty pivot cell."""

    annuli: DataFrame
    pivots: np.ndarray
    cells: pa.Table


def quantize(embedding: Column | str, scale: int = 1024) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``, clamped to the long range, or to null if it is not finite."""

    def quantize_component(value: Column) -> Column:
        as_double = value.cast("double")
        return when(F.abs(as_double) < math.inf, floor(as_double * scale))

    return transform(embedding, quantize_component)


def build_index(vectors: DataFrame, max_pivots: int = 256) -> PivotIndex:
    """Build a pivot index over ``vectors`` (``vec_id``, ``vector``).

    The pivots are k-means centroids of a sample of at most ``SAMPLE_PER_PIVOT * max_pivots`` vectors; they affect
    how much a search can prune, never its results. Vectors are range-partitioned by pivot, distance and id into
    evenly sized shards, so a skewed pivot spans many shards, and then split into annuli of ``ANNULUS_ROWS`` rows.
    """
    spark = vectors.sparkSession
    with staging(spark) as stage:
        vectors = stage(_clean_vectors(vectors, "vec_id"))
        n_rows, n_dims = vectors.agg(
            count("*"), coalesce(F.max(size("vector")), lit(0))
        ).first()
        pivots = _choose_pivots(
            vectors, min(max_pivots, math.ceil(n_rows / ANNULUS_ROWS)), n_dims
        )

        @arrow_udf("pivot long, distance double")
        def assign_pivot(values: pa.Array) -> pa.Array:
            distances = pairwise_distances(as_matrix(values, n_dims), pivots)
            return pa.StructArray.from_arrays(
                [distances.argmin(axis=1), distances.min(axis=1)], ["pivot", "distance"]
            )

        n_shards = max(
            spark.sparkContext.defaultParallelism,
            n_rows * n_dims // VECTOR_ELEMENTS_PER_SHARD,
        )
        sort_keys = ["key.pivot", "key.distance", "vec_id"]
        sharded = vectors.withColumn("key", assign_pivot("vector")).repartitionByRange(
            n_shards, *sort_keys
        )
        ring_id = expr(f"monotonically_increasing_id() DIV {ANNULUS_ROWS}")
        sharded = stage(
            sharded.sortWithinPartitions(*sort_keys).withColumns(
                {"shard": spark_partition_id(), "ring": ring_id}
            )
        )
        annuli = sharded.groupBy("shard", "key.pivot", "ring").agg(
            F.min("key.distance").alias("near"),
            F.max("key.distance").alias("far"),
            F.max(_squared_norm()).alias("longest"),
            collect_list(struct("vec_id", "vector")).alias("members"),
        )
        annuli = materialize(annuli.drop("ring"), "annuli")
    bound_aggs = [
        F.min("near").alias("near"),
        F.max("far").alias("far"),
        F.max("longest").alias("longest"),
    ]
    cells = annuli.groupBy("pivot").agg(
        *bound_aggs, F.min("shard").alias("first"), F.max("shard").alias("last")
    )
    return PivotIndex(annuli, pivots, cells.toArrow().sort_by("pivot"))


def search(
    index: PivotIndex,
    queries: DataFrame,
    k: int = 10,
    block_rows: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return ``rank``, ``vec_id`` and ``score`` of the top ``k`` matches for ``queries`` (``query_id``, ``vector``).

    Ties are broken by the smaller ``vec_id``, and a query never matches the vector with its own id. Each query first
    searches the first shard of its nearest pivot. The k-th score there is a lower bound, so the second pass only
    searches shards of pivots whose upper bound reaches it. Queries are cogrouped with shards in blocks of about
    ``block_rows``; neither side is broadcast.
    """
    pivots, cells = index.pivots, index.cells
    first_shards = cells["first"].to_numpy()
    last_shards = cells["last"].to_numpy()

    @arrow_udf("int")
    def find_home_shard(values: pa.Array) -> pa.Array:
        distances = pairwise_distances(
            as_matrix(values, pivots.shape[1]), pivots[cells["pivot"].to_numpy()]
        )
        return (
            pa.array(first_shards[distances.argmin(axis=1)])
            if len(cells)
            else pa.nulls(len(values), pa.int32())
        )

    @arrow_udf("array<struct<first: int, last: int>>")
    def find_shard_ranges(values: pa.Array, lower_bounds: pa.Array) -> pa.Array:
        upper_bounds = score_upper_bounds(
            as_matrix(values, pivots.shape[1]), cells, pivots
        )
        rows, cell_indices = np.nonzero(
            upper_bounds >= lower_bounds.fill_null(NO_SCORE).to_numpy()[:, None]
        )
        spans = pa.StructArray.from_arrays(
            [first_shards[cell_indices], last_shards[cell_indices]], ["first", "last"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(values) + 1)).astype(np.int32), spans
        )

    with staging(queries.sparkSession) as stage:
        queries = stage(
            _clean_vectors(queries, "query_id").withColumn(
                "home", find_home_shard("vector")
            )
        )
        n_blocks = max(1, math.ceil(queries.count() / block_rows))
        queries = queries.withColumn("block", pmod(xxhash64("query_id"), lit(n_blocks)))
        home_probes = queries.withColumns(
            {"shard": col("home"), "floor": lit(None).cast("long")}
        )
        home_results = stage(_search_shards(index, home_probes, k))
        lower_bounds = home_results.groupBy("query_id").agg(
            when(count("*") == k, F.min("score")).alias("floor")
        )
        routed = stage(
            queries.join(lower_bounds, "query_id", "left").withColumn(
                "spans", find_shard_ranges("vector", "floor")
            )
        )
        shards = flatten(
            transform("spans", lambda span: sequence(span["first"], span["last"]))
        )
        remaining_probes = routed.withColumn(
            "shard", explode(array_except(shards, array("home")))
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        ranked = home_results.union(
            _search_shards(index, remaining_probes, k)
        ).withColumn("rank", rank)
        return materialize(
            ranked.filter(col("rank") <= k).select(
                "query_id", "rank", "vec_id", "score"
            ),
            "neighbours",
        )


def _squared_norm() -> Column:
    return aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _clean_vectors(vectors: DataFrame, id_column: str) -> DataFrame:
    vectors = vectors.select(
        col(id_column).cast("long"), col("vector").cast("array<long>")
    )
    valid_vectors = vectors.filter(
        col(id_column).isNotNull() & forall("vector", isnotnull)
    )
    return valid_vectors.groupBy(id_column).agg(F.max("vector").alias("vector"))


def _choose_pivots(vectors: DataFrame, n_pivots: int, n_dims: int) -> np.ndarray:
    sample_table = (
        vectors.orderBy(xxhash64("vec_id"), "vec_id")
        .limit(n_pivots * SAMPLE_PER_PIVOT)
        .toArrow()
    )
    sample = as_matrix(sample_table["vector"], n_dims).astype(float)
    pivots = sample[:n_pivots]
    for _ in range(_KMEANS_ITERATIONS if n_pivots else 0):
        nearest = pairwise_distances(sample, pivots).argmin(axis=1)
        pivots = np.stack(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def _search_shards(index: PivotIndex, probes: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` results for each (query, ``shard``) pair in ``probes``."""
    pivots = index.pivots

    def search_group(queries: pa.Table, annuli: pa.Table) -> pa.Table:
        return search_shard(queries, annuli, pivots, k)

    group_keys = ["shard", "block"]
    probes = probes.filter("shard IS NOT NULL").select(
        *group_keys, "query_id", "vector", "floor"
    )
    replicated_annuli = index.annuli.join(
        probes.select(*group_keys).distinct().toDF(*group_keys), "shard"
    )
    cogrouped = probes.groupBy(*group_keys).cogroup(
        replicated_annuli.groupBy(*group_keys)
    )
    return cogrouped.applyInArrow(
        search_group, "query_id long, vec_id long, score long"
    )
