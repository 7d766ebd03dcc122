"""Near-duplicate clustering of 64-bit SimHash fingerprints using deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least one segment
differs in at most one bit. Each distinct segment value is indexed once per bit with that bit as a wildcard, and an
equi-join on those variants pairs the values that differ by one bit. Fingerprints that share a value, or such a pair
of values, form a candidate bucket in which full distances are verified. Oversized buckets are split recursively on
the bits not yet used for bucketing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from wattshed.llm.batches import TokenizedTexts, map_slices
from wattshed.llm.components import connected_components, union_sets
from wattshed.llm.staging import staging
from wattshed.operators.joins import skew_join
from wattshed.workspace import StageFn, materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
BUCKET_SIZE = 2048


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash as a signed long. A bit is set if it is set in the XXH64 of over half the word shingles.

    ASCII letters are lowercased, and every occurrence of a repeated shingle counts. A text shorter than a shingle
    is treated as a single shingle; a null text, or one without words, hashes to zero.
    """

    @arrow_udf("long")
    def compute_simhash(texts: pa.Array) -> pa.Array:
        return map_slices(
            partial(_compute_fingerprints, shingle_words=shingle_words), texts
        )

    return compute_simhash(text)


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row; see ``cluster_fingerprints``."""
    return cluster_fingerprints(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint")),
        max_distance,
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` connected by edges of Hamming distance <= ``max_distance``.

    All input rows are returned, including duplicates. Edges depend only on fingerprints, so sharing an id does not
    put two texts in the same component. Rows with a null id have no edges and a null ``component_id``.
    ``bucket_size`` limits the number of fingerprints compared per bucket and does not affect the result.
    """
    with staging(fingerprints.sparkSession) as stage:
        fingerprints = materialize(
            fingerprints.select(col("doc_id").cast("long"), "fingerprint"),
            "fingerprints",
        )
        nodes = fingerprints.filter("doc_id IS NOT NULL").groupBy("fingerprint")
        nodes = stage(
            nodes.agg(F.min("doc_id").alias("node"), F.count("*").alias("holders"))
        )
        members = nodes.select(
            "node",
            "fingerprint",
            lit(0).alias("bucket"),
            col("fingerprint").alias("free"),
        )
        components = connected_components(
            _build_bucket_edges(
                members, FINGERPRINT_BITS, max_distance, bucket_size, stage
            ),
            stage,
        )
        clusters = nodes.join(components, "node", "left").filter(
            "holders > 1 OR component IS NOT NULL"
        )
        clusters = materialize(
            clusters.select(
                "fingerprint", coalesce("component", "node").alias("shared")
            ),
            "classes",
        )
    component_id = when(col("doc_id").isNotNull(), coalesce("shared", "doc_id"))
    joined = skew_join(fingerprints, clusters, ["fingerprint"], "left", salt="doc_id")
    return joined.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows that share an id are deduplicated to the one with the greatest text. Rows with a null id are all kept.
    """
    duplicates = cluster_near_duplicates(docs, shingle_words, max_distance).filter(
        "doc_id != component_id"
    )
    rows = docs.select("doc_id", struct("*").alias("row")).filter("doc_id IS NOT NULL")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("row.text"))
    )
    deduplicated = (
        rows.join(duplicates, "doc_id", "left_anti")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def _build_bucket_edges(
    members: DataFrame, n_free: int, max_distance: int, bucket_size: int, stage: StageFn
) -> DataFrame:
    """Return edges connecting the near-duplicates in each bucket. ``free`` holds the ``n_free`` bits not yet used."""
    n_segments = max_distance // 2 + 1
    width = math.ceil(n_free / n_segments)
    n_remaining = width * (n_segments - 1)
    segments = array(
        *[_segment_struct(index, width, n_segments) for index in range(n_segments)]
    )
    segment_rows = members.select("node", "fingerprint", inline(segments))
    bucketed = skew_join(
        segment_rows,
        _assign_buckets(segment_rows, width),
        ["scope", "value"],
        salt="node",
    )
    is_oversized = (col("size") > bucket_size) & lit(0 < n_remaining < n_free)
    bucketed = stage(
        bucketed.select(
            "node", "fingerprint", "bucket", "free", is_oversized.alias("crowded")
        )
    )

    member_list = collect_list(struct("node", "fingerprint")).alias("members")
    buckets = (
        bucketed.filter("NOT crowded")
        .groupBy("bucket")
        .agg(member_list)
        .select("members")
    )
    edges = buckets.mapInArrow(
        partial(_verify_edges, max_distance=max_distance), "a long, b long"
    )
    oversized = bucketed.filter("crowded")
    return (
        edges
        if oversized.isEmpty()
        else edges.union(
            _build_bucket_edges(
                oversized, n_remaining, max_distance, bucket_size, stage
            )
        )
    )


def _segment_struct(index: int, width: int, n_segments: int) -> Column:
    """Build a struct of one segment's ``value``, its comparison ``scope``, and the other segments packed as ``free``."""
    mask = lit((1 << width) - 1 if width < FINGERPRINT_BITS else -1).cast("long")
    values = [
        shiftrightunsigned("free", width * n).bitwiseAND(mask)
        for n in range(n_segments)
    ]
    value = values.pop(index)
    free_bits = lit(0).cast("long")
    for other in values:
        free_bits = shiftleft(free_bits, width).bitwiseOR(other)
    return struct(
        xxhash64("bucket", lit(index)).alias("scope"),
        value.alias("value"),
        free_bits.alias("free"),
    )


def _assign_buckets(segment_rows: DataFrame, width: int) -> DataFrame:
    """Map each segment value to its buckets and their sizes. At most two values share a wildcard variant."""
    values = segment_rows.groupBy("scope", "value").agg(F.count("*").alias("size"))
    wildcards = array(*[shiftleft(lit(1).cast("long"), bit) for bit in range(width)])
    variants = values.withColumn("wildcard", explode(wildcards))
    is_set = col("value").bitwiseAND(col("wildcard")) != 0
    flipped = col("value").bitwiseXOR(col("wildcard"))
    set_variants = variants.filter(is_set).select(
        "scope", "wildcard", flipped.alias("value"), col("size").alias("others")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast the variants.
    pairs = variants.filter(~is_set).join(
        set_variants.hint("merge"), ["scope", "wildcard", "value"]
    )
    pair_buckets = pairs.select(
        "scope",
        xxhash64("scope", "value", "wildcard").alias("bucket"),
        (col("size") + col("others")).alias("size"),
        array("value", flipped).alias("value"),
    ).withColumn("value", explode("value"))
    return (
        values.filter("size > 1")
        .withColumn("bucket", xxhash64("scope", "value"))
        .unionByName(pair_buckets)
    )


def _verify_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each bucket's near-duplicates: at most one edge per member rather than all pairs."""
    for batch in batches:
        members = batch["members"].flatten()
        sizes = batch["members"].value_lengths().to_numpy()
        fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)
        nodes, node_indices = np.unique(
            members.field("node").to_numpy(), return_inverse=True
        )
        roots = np.arange(len(nodes))
        left = np.arange(len(fingerprints))
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        for offset in count(1):
            left = left[left + offset < bucket_end[left]]
            if not len(left):
                break
            matches = left[
                np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
                <= max_distance
            ]
            union_sets(roots, node_indices[matches], node_indices[matches + offset])
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts(pc.ascii_lower(texts))
    rows, starts = words.windows(shingle_words)
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    rows, starts = np.r_[rows, short_rows], np.r_[starts, words.first[short_rows]]
    shingles = words.spans(
        starts, np.minimum(starts + shingle_words, words.first[rows + 1])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(rows)
    )

    # Counting byte values takes 8 passes over the shingles, whereas counting individual bits would take 64.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(rows * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts) > np.bincount(rows, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
