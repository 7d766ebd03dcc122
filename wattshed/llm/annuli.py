"""Score bounds for a pivot-distance index, and top-k search of one query block within one shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NO_SCORE = np.iinfo(np.int64).min
MAX_SCORE = np.iinfo(np.int64).max
# Relative to the squared norms in a bound, and well above its floating-point rounding error.
_BOUND_TOLERANCE = 1e-6


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to matrix rows, truncated or zero-padded to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        _squared_norms(points)[:, None]
        - 2 * (points @ pivots.T)
        + _squared_norms(pivots)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def score_upper_bounds(
    queries: np.ndarray, annuli: pa.Table, pivots: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each query's inner product with any vector in each annulus.

    An annulus holds vectors between ``near`` and ``far`` from its ``pivot``, with squared norm at most ``longest``.
    The triangle inequality gives a lower bound on |q - x|, and therefore an upper bound on
    q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2. The result is also capped by q.x <= q.pivot + |q| * ``far``.
    """
    pivot_idx, inner_radius, outer_radius, max_sq_norm = (
        annuli[name].to_numpy() for name in ("pivot", "near", "far", "longest")
    )
    centres = pivots[pivot_idx]
    query_sq_norms = _squared_norms(queries)[:, None]
    pivot_dist = pairwise_distances(queries, centres)
    min_dist = np.maximum(
        np.maximum(pivot_dist - outer_radius, inner_radius - pivot_dist), 0
    )
    bounds = np.minimum(
        (query_sq_norms + max_sq_norm - min_dist**2) / 2,
        queries @ centres.T + np.sqrt(query_sq_norms) * outer_radius,
    )
    return np.maximum(
        bounds
        + _BOUND_TOLERANCE * (query_sq_norms + max_sq_norm + _squared_norms(centres)),
        -MAX_SCORE,
    )


def search_shard(
    queries: pa.Table, annuli: pa.Table, pivots: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top ``k`` matches in the annuli that score at least its ``floor``.

    Each query scans annuli in descending order of upper bound, doubling the number scanned in each round, and
    stops at the first whose bound is below its current k-th best score.
    """
    query_ids = queries["query_id"].to_numpy()
    thresholds = queries["floor"].fill_null(NO_SCORE).to_numpy().copy()
    query_vectors = as_matrix(queries["vector"], pivots.shape[1])
    members = pc.list_flatten(annuli["members"]).combine_chunks()
    split_offsets = np.cumsum(pc.list_value_length(annuli["members"]).to_numpy())[:-1]
    member_ids = np.split(members.field("vec_id").to_numpy(), split_offsets)
    member_vectors = np.split(
        as_matrix(members.field("vector"), pivots.shape[1]), split_offsets
    )
    bounds = score_upper_bounds(query_vectors, annuli, pivots)
    ranks = np.argsort(np.argsort(-bounds, axis=1), axis=1)
    best_scores = np.full((len(query_vectors), k), NO_SCORE)
    best_ids = np.zeros((len(query_vectors), k), np.int64)

    n_scanned = 0
    while (
        scan_mask := (ranks >= n_scanned)
        & (ranks <= 2 * n_scanned)
        & (bounds >= thresholds[:, None])
    ).any():
        for annulus in np.flatnonzero(scan_mask.any(axis=0)):
            query_idx = np.flatnonzero(scan_mask[:, annulus])
            scores = _exact_products(query_vectors[query_idx], member_vectors[annulus])
            scores[query_ids[query_idx, None] == member_ids[annulus]] = NO_SCORE
            meets_threshold = scores.max(axis=1) >= thresholds[query_idx]
            query_idx = query_idx[meets_threshold]
            scores = scores[meets_threshold]
            candidate_ids = np.hstack(
                [
                    best_ids[query_idx],
                    np.broadcast_to(member_ids[annulus], scores.shape),
                ]
            )
            scores = np.hstack([best_scores[query_idx], scores])
            top_k = np.lexsort((candidate_ids, ~scores), axis=1)[:, :k]
            best_scores[query_idx], best_ids[query_idx] = np.take_along_axis(
                scores, top_k, 1
            ), np.take_along_axis(candidate_ids, top_k, 1)
            thresholds[query_idx] = np.maximum(
                thresholds[query_idx], best_scores[query_idx, -1]
            )
        n_scanned = 2 * n_scanned + 1
    is_match = (best_scores > NO_SCORE) & (best_scores >= thresholds[:, None])
    return pa.table(
        {
            "query_id": query_ids[is_match.nonzero()[0]],
            "vec_id": best_ids[is_match],
            "score": best_scores[is_match],
        }
    )


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.square(points, dtype=float).sum(axis=1)


def _exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute inner products in the fastest type that holds every partial sum exactly: float64, int64 or Python int."""
    sum_bound = np.sqrt(_squared_norms(left).max() * _squared_norms(right).max())
    if sum_bound < 2.0**52:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    if sum_bound < 2.0**62:
        return left @ right.T
    return np.clip(
        left.astype(object) @ right.T.astype(object), -MAX_SCORE, MAX_SCORE
    ).astype(np.int64)
