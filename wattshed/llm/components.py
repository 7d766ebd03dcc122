"""Distributed connected components, computed by repeatedly contracting each partition of the graph."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by

from wattshed.llm.batches import mix64
from wattshed.operators.joins import skew_join
from wattshed.workspace import StageFn

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, stage: StageFn, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` (its smallest reachable node) for every endpoint of the edges ``(a, b)``."""
    labels = _label_components(stage(edges), stage, edges_per_task)
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return skew_join(labels, component_ids, ["label"], salt="node").select(
        "node", "component"
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left`` and ``right`` pairwise in place, so ``roots`` maps each element to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _label_components(
    edges: DataFrame, stage: StageFn, edges_per_task: int
) -> DataFrame:
    """Assign the same ``label`` to all nodes of a component.

    Each task contracts an equal share of the edges. A node with different roots in different tasks yields edges
    between those roots, and these edges form a smaller graph that is labelled recursively. A node has at most one
    row per task, regardless of its degree.
    """
    n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
    local_roots = edges.repartition(n_tasks).mapInArrow(
        _find_local_roots, "node long, root long, precedence long"
    )
    local_roots = stage(
        local_roots.withColumn(
            "label", min_by("root", "precedence").over(Window.partitionBy("node"))
        )
    )
    labels = stage(local_roots.select("node", "label").distinct())
    root_edges = local_roots.filter("root != label").select(
        col("root").alias("a"), col("label").alias("b")
    )
    if root_edges.isEmpty():
        return labels
    merged = _label_components(
        stage(root_edges.distinct()), stage, edges_per_task
    ).toDF("label", "merged")
    relabelled = skew_join(labels, merged, ["label"], "left", salt="node")
    return stage(relabelled.select("node", coalesce("merged", "label").alias("label")))


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    # Order nodes by hash so that a chain of ascending ids contracts as fast as any other graph.
    precedence, first_idx, inverse = np.unique(
        mix64(endpoints).view(np.int64), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_idx]
    roots = np.arange(len(first_idx))
    union_sets(roots, *np.split(inverse, 2))
    yield pa.record_batch(
        {"node": nodes, "root": nodes[roots], "precedence": precedence[roots]}
    )
