"""Find repeated word k-mers (the edges of a corpus's De Bruijn graph) and their earlier occurrences."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattshed.llm.batches import (
    TokenizedTexts,
    hash_strings,
    find_run_boundaries,
    slice_batches,
    hash_windows,
)

_BLOCKS_SCHEMA = (
    "bucket long, tags array<int>, doc_ids array<long>, positions array<int>"
)
_REPEATS_SCHEMA = "doc_id long, position int, origin_id long, origin_position int"


def find_repeated_kmers(
    docs: DataFrame, k: int, n_buckets: int, tag_bits: int = 32
) -> DataFrame:
    """Return each k-mer occurrence whose hash appears earlier, with the location of an earlier one (``origin``).

    There are no false negatives, but k-mers that collide on bucket and ``tag_bits``-bit tag are false positives.
    K-mers are shuffled as packed arrays, one row per input slice and bucket. Each slice sends a k-mer to its hash
    bucket once and routes its local repeats to a dedicated bucket, so a very frequent passage does not cause skew.
    """
    # Sort so that a task retried after executor loss produces the same slices and shuffle rows.
    sorted_docs = docs.sortWithinPartitions("doc_id")
    blocks = sorted_docs.mapInArrow(
        partial(_build_kmer_blocks, k=k, n_buckets=n_buckets, tag_bits=tag_bits),
        _BLOCKS_SCHEMA,
    )
    return blocks.groupBy("bucket").applyInArrow(_find_bucket_repeats, _REPEATS_SCHEMA)


def _build_kmer_blocks(
    batches: Iterator[pa.RecordBatch], k: int, n_buckets: int, tag_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"])
        rows, starts = words.windows(k)
        if not len(rows):
            continue
        vocabulary, vocab_indices = words.vocabulary()
        hashes = hash_windows(hash_strings(vocabulary)[vocab_indices], k)[starts]
        columns = {
            "tags": (hashes % (1 << tag_bits)).astype(np.int32),
            "doc_ids": batch["doc_id"].to_numpy()[rows],
            "positions": (starts - words.first[rows]).astype(np.int32),
        }
        repeat_idx, origin_idx = _find_repeats(
            hashes, columns["doc_ids"], columns["positions"]
        )
        if len(repeat_idx):
            local_idx = np.union1d(repeat_idx, origin_idx)
            yield _pack_by_bucket(
                columns,
                local_idx,
                np.full(len(local_idx), ~(columns["doc_ids"][0] % (1 << 62))),
            )
        buckets = ((hashes >> 32) % n_buckets).astype(np.min_scalar_type(n_buckets))
        unique_idx = np.delete(np.arange(len(hashes)), repeat_idx)
        unique_idx = unique_idx[np.argsort(buckets[unique_idx], kind="stable")]
        yield _pack_by_bucket(columns, unique_idx, buckets[unique_idx])


def _pack_by_bucket(
    columns: dict[str, np.ndarray], indices: np.ndarray, buckets: np.ndarray
) -> pa.RecordBatch:
    bounds = find_run_boundaries(buckets).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(bounds, values[indices])
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[bounds[:-1]].astype(np.int64), **list_columns}
    )


def _find_bucket_repeats(blocks: pa.Table) -> pa.Table:
    tags, doc_ids, positions = (
        blocks[name].combine_chunks().flatten().to_numpy()
        for name in ("tags", "doc_ids", "positions")
    )
    repeat_idx, origin_idx = _find_repeats(tags, doc_ids, positions)
    repeats = {
        "doc_id": doc_ids[repeat_idx],
        "position": positions[repeat_idx],
        "origin_id": doc_ids[origin_idx],
        "origin_position": positions[origin_idx],
    }
    differs_from_origin = (doc_ids[repeat_idx] != doc_ids[origin_idx]) | (
        positions[repeat_idx] != positions[origin_idx]
    )
    return pa.table(
        {name: values[differs_from_origin] for name, values in repeats.items()}
    )


def _find_repeats(
    hashes: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all but the first occurrence of each hash, and the index of each one's origin.

    The origin is the previous occurrence in the same document, or else the first occurrence overall. A text that
    loops through a cycle of the graph therefore matches itself as one continuous walk, not one walk per iteration.
    """
    order = np.argsort(hashes)
    group_sizes = np.diff(find_run_boundaries(hashes[order]))
    order = order[np.repeat(group_sizes > 1, group_sizes)]
    order = order[np.lexsort((positions[order], doc_ids[order], hashes[order]))]
    bounds = find_run_boundaries(hashes[order])
    first = np.repeat(order[bounds[:-1]], np.diff(bounds))
    previous = np.roll(order, 1)
    origin_idx = np.where(doc_ids[order] == doc_ids[previous], previous, first)
    return order[order != first], origin_idx[order != first]
