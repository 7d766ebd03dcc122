"""Exact substring deduplication by compacting the repeated part of a De Bruijn graph.

Each k-mer (k consecutive words) is an edge between two nodes of k - 1 words, and a document is a walk over those
edges. Edges and nodes are identified by the document id and position of an earlier occurrence, called their origin.

1. Occurrences of repeated edges are merged into walks, each a maximal run that follows a single origin.
2. The graph branches wherever a walk enters or leaves its origin. Joining the walks to those nodes compacts
   the edges between them into nonbranching paths, or unitigs, shared by all walks that pass through them.
3. Unitigs are read from the source texts, once per origin regardless of its number of copies. A walk is a
   confirmed duplicate if the SHA-256 digests of its words match the origin's.
4. A walk that fails verification came from a hash collision. Its edges are regrouped by their actual words, so
   the result does not depend on the short hashes used in step 1.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    array_sort,
    arrays_zip,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    collect_set,
    dense_rank,
    explode,
    expr,
    inline,
    length,
    lit,
    octet_length,
    sequence,
    size,
    struct,
    substring,
    xxhash64,
)

from wattshed.llm.batches import (
    TokenizedTexts,
    is_whitespace,
    map_slices,
    pack_strings,
    unpack_strings,
)
from wattshed.llm.kmers import find_repeated_kmers
from wattshed.llm.staging import shuffle_partitions, staging
from wattshed.operators.joins import skew_join
from wattshed.workspace import StageFn, materialize

TEXT_BYTES_PER_BUCKET = 8 << 20
# Paths are also split into chunks of this many origin edges, which bounds the size of each row's node array.
EDGES_PER_CHUNK = 1024
_DIGEST_BYTES = 32
_CHUNK_KEYS = ["origin_id", "stretch"]


def remove_repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by ``repeated_spans`` from ``text``, and add ``n_words`` and ``n_removed``.

    All rows and other columns are preserved. Each word is removed along with its trailing whitespace. Null texts
    and texts with no repeated spans are unchanged.
    """

    @arrow_udf("text string, n_words long, n_removed long")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return map_slices(_remove_spans, texts, spans)

    spans = (
        repeated_spans(docs, window)
        .groupBy("doc_id")
        .agg(collect_list(array("start", "stop")).alias("spans"))
    )
    joined = docs.select("doc_id", struct("*").alias("row")).join(
        spans, "doc_id", "left"
    )
    # Mark the UDF nondeterministic so that a downstream filter on its result is not pushed down, which would run it twice.
    cleaned = joined.select(
        "row", remove_spans.asNondeterministic()("row.text", "spans").alias("cut")
    )
    row = col("row")
    for name in ("text", "n_words", "n_removed"):
        row = row.withField(name, col("cut")[name])
    return cleaned.select(row.alias("row")).select("row.*")


def repeated_spans(docs: DataFrame, window: int = 20, tag_bits: int = 32) -> DataFrame:
    """Return word ranges ``[start, stop)`` per ``doc_id`` that together cover exactly the windows seen earlier.

    A window is ``window`` consecutive words, and earlier means in a document with a smaller id or at a smaller
    position in the same text. Ranges may overlap. Duplicate rows count as one document, not as copies of each other.
    Rows with a null id and different texts that share an id are ignored, since their positions would be ambiguous.
    """
    spark = docs.sparkSession
    with staging(spark) as stage:
        texts, n_bytes = _filter_unambiguous_texts(docs)
        n_buckets = max(4 * shuffle_partitions(spark), n_bytes // TEXT_BYTES_PER_BUCKET)
        walks = stage(
            _build_walks(find_repeated_kmers(texts, window, n_buckets, tag_bits))
        )
        doc_paths = stage(_join_paths_to_texts(_build_unitig_paths(walks), texts))
        compared = stage(
            _compare_with_origins(stage(_add_unitig_digests(doc_paths, window)))
        )
        edges = compared.filter("is_copy").select(
            "doc_id", expr("first + shift AS first"), "n_edges"
        )
        collisions = compared.filter("NOT is_copy")
        if not collisions.isEmpty():
            edges = edges.union(
                _find_exact_duplicate_edges(
                    collisions, doc_paths.select("doc_id", "text"), window, stage
                )
            )
        stop = col("first") + col("n_edges") + (window - 1)
        return materialize(
            edges.select("doc_id", col("first").alias("start"), stop.alias("stop")),
            "spans",
        )


def _filter_unambiguous_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows whose id maps to a single distinct text, and their approximate total size in bytes."""
    texts = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    hashed = texts.select(
        "doc_id", xxhash64("text").alias("hash"), octet_length("text").alias("n_bytes")
    )
    id_stats = hashed.groupBy("doc_id").agg(
        F.max("n_bytes").alias("n_bytes"), expr("min(hash) < max(hash) AS ambiguous")
    )
    n_bytes, any_ambiguous = id_stats.agg(
        F.sum("n_bytes"), bool_or("ambiguous")
    ).first()
    return (
        texts.join(id_stats.filter("ambiguous"), "doc_id", "left_anti")
        if any_ambiguous
        else texts
    ), n_bytes or 0


def _build_walks(edges: DataFrame) -> DataFrame:
    """Merge consecutive edges into walks from origin node ``first`` to ``last``, offset by ``shift`` in ``doc_id``."""
    doc_window = Window.partitionBy("doc_id").orderBy(
        "origin_id", "shift", "origin_position"
    )
    return (
        edges.select(
            "doc_id",
            "origin_id",
            "origin_position",
            expr("position - origin_position AS shift"),
        )
        .withColumn("run", col("origin_position") - dense_rank().over(doc_window))
        .groupBy(
            "doc_id",
            "origin_id",
            "shift",
            "run",
            expr(f"origin_position DIV {EDGES_PER_CHUNK}").alias("stretch"),
        )
        .agg(
            F.min("origin_position").alias("first"),
            (F.max("origin_position") + 1).alias("last"),
        )
        .drop("run")
    )


def _build_unitig_paths(walks: DataFrame) -> DataFrame:
    """Represent each walk and each origin as the branch ``nodes`` it traverses; adjacent nodes delimit a unitig."""
    endpoints = walks.select(
        *_CHUNK_KEYS, explode(array("first", "last")).alias("node")
    )
    branch_nodes = endpoints.groupBy(*_CHUNK_KEYS).agg(
        array_sort(collect_set("node")).alias("nodes")
    )
    origins = branch_nodes.withColumns(
        {
            "doc_id": col("origin_id"),
            "shift": lit(0),
            "first": array_min("nodes"),
            "last": array_max("nodes"),
        }
    )
    paths = skew_join(
        walks, branch_nodes, _CHUNK_KEYS, salt=struct("doc_id", "shift")
    ).unionByName(origins)
    first_pos, last_pos = (
        array_position("nodes", col(name)).cast("int") for name in ("first", "last")
    )
    path_nodes = F.slice("nodes", first_pos, last_pos - first_pos + 1)
    return paths.select(
        "doc_id",
        *_CHUNK_KEYS,
        "shift",
        (first_pos - 1).alias("skipped"),
        path_nodes.alias("nodes"),
    )


def _join_paths_to_texts(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per document with its text and paths. A document has at most a few paths per word."""
    paths_by_doc = paths.groupBy("doc_id").agg(
        collect_list(struct(*paths.drop("doc_id").columns)).alias("paths")
    )
    return paths_by_doc.join(texts, "doc_id").dropDuplicates(["doc_id"])


def _add_unitig_digests(doc_paths: DataFrame, k: int) -> DataFrame:
    """Return one row per path, with the SHA-256 digests of its unitigs' words concatenated in ``digests``."""

    @arrow_udf("array<binary>")
    def compute_digests(texts: pa.Array, paths: pa.Array) -> pa.Array:
        return map_slices(partial(_compute_unitig_digests, k=k), texts, paths)

    hashed = doc_paths.select(
        "doc_id", "paths", compute_digests("text", "paths").alias("digests")
    )
    return hashed.select("doc_id", inline(arrays_zip("paths", "digests"))).select(
        "doc_id", "paths.*", "digests"
    )


def _compare_with_origins(paths: DataFrame) -> DataFrame:
    is_origin = expr("doc_id = origin_id AND shift = 0")
    origins = paths.filter(is_origin).select(
        *_CHUNK_KEYS, col("digests").alias("original")
    )
    pairs = skew_join(
        paths.filter(~is_origin), origins, _CHUNK_KEYS, salt=struct("doc_id", "shift")
    )
    expected = substring(
        "original", col("skipped") * _DIGEST_BYTES + 1, length("digests")
    )
    return pairs.select(
        "doc_id",
        "origin_id",
        "shift",
        array_min("nodes").alias("first"),
        (array_max("nodes") - array_min("nodes")).alias("n_edges"),
        (col("digests") == expected).alias("is_copy"),
    )


def _find_exact_duplicate_edges(
    walks: DataFrame, texts: DataFrame, k: int, stage: StageFn
) -> DataFrame:
    """Return the exact duplicates among the individual edges of ``walks`` and their candidate origins."""
    nodes = sequence("first", col("first") + col("n_edges")).alias("nodes")
    paths = walks.select("doc_id", "shift", nodes).union(
        walks.select("origin_id", lit(0), nodes)
    )
    edge_paths = paths.select(
        "doc_id", "shift", explode(F.slice("nodes", 2, size("nodes"))).alias("node")
    )
    edge_paths = edge_paths.selectExpr(
        "doc_id", "node + shift - 1 AS shift", "array(0, 1) AS nodes"
    ).distinct()
    hashed = _add_unitig_digests(_join_paths_to_texts(edge_paths, texts), k)
    edges = stage(
        hashed.select(
            "digests", struct("doc_id", col("shift").alias("first")).alias("place")
        )
    )
    first_occurrences = edges.groupBy("digests").agg(F.min("place").alias("earliest"))
    duplicates = skew_join(edges, first_occurrences, ["digests"], salt="place").filter(
        "place > earliest"
    )
    return duplicates.select("place.*", lit(1).alias("n_edges"))


def _compute_unitig_digests(texts: pa.Array, paths: pa.Array, k: int) -> pa.Array:
    words = TokenizedTexts(texts)
    n_paths = paths.value_lengths().to_numpy()
    flat_paths = paths.flatten()
    n_nodes = flat_paths.field("nodes").value_lengths().to_numpy()
    shifts = np.repeat(words.first[:-1], n_paths) + flat_paths.field("shift").to_numpy()
    nodes = flat_paths.field("nodes").flatten().to_numpy() + np.repeat(shifts, n_nodes)
    path_ends = np.cumsum(n_nodes)
    unitigs = words.spans(
        np.delete(nodes, path_ends - 1), np.delete(nodes, path_ends - n_nodes) + k - 1
    )
    digests = b"".join([hashlib.sha256(unitig).digest() for unitig in unitigs])
    path_digests = pack_strings(
        digests, np.r_[0, np.cumsum(n_nodes - 1)] * _DIGEST_BYTES
    ).cast(pa.binary())
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(n_paths)].astype(np.int32), path_digests
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = unpack_strings(texts)
    is_space = np.append(is_whitespace(data), True)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    # Split into segments, each either a word with its trailing whitespace or the leading whitespace of a text.
    boundaries = np.flatnonzero(is_text_start | ~is_space & np.roll(is_space, 1))
    is_word = ~is_space[boundaries[:-1]]
    lengths = np.diff(boundaries)
    word_offsets = np.searchsorted(boundaries[:-1][is_word], offsets)

    shifts = np.repeat(word_offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    starts, stops = spans.flatten().flatten().to_numpy().reshape(-1, 2).T + shifts
    n_starts, n_stops = (
        np.bincount(positions, minlength=word_offsets[-1] + 1)
        for positions in (starts, stops)
    )
    is_covered = np.cumsum(n_starts - n_stops)[:-1] > 0
    keep_mask = ~is_word
    keep_mask[is_word] = ~is_covered

    new_offsets = np.r_[0, np.cumsum(lengths * keep_mask)][
        np.searchsorted(boundaries, offsets)
    ]
    cleaned = pc.if_else(
        texts.is_null(),
        texts,
        pack_strings(data[np.repeat(keep_mask, lengths)], new_offsets).cast(texts.type),
    )
    n_removed = np.diff(np.r_[0, np.cumsum(is_covered)][word_offsets])
    return pa.StructArray.from_arrays(
        [cleaned, np.diff(word_offsets), n_removed], ["text", "n_words", "n_removed"]
    )
