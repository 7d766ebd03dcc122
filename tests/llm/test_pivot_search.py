import math
import random

import pyarrow as pa
import pytest

from tests.support import assert_same_rows, collect_sorted_rows
from wattshed.llm import annuli, queries
from wattshed.llm.pivot_search import build_index, quantize, search

VECTORS_SCHEMA = "vec_id long, vector array<long>"
QUERIES_SCHEMA = "query_id long, vector array<long>"


def inner_product(query, vector):
    return max(1 - 2**63, min(sum(map(int.__mul__, query, vector)), 2**63 - 1))


def brute_force_top_k(vectors, query_vectors, k=10):
    rows = []
    for query_id, query in query_vectors.items():
        scores = [
            (-inner_product(query, vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


def make_clustered_vectors(n_rows):
    rng = random.Random(1)
    centroids = [
        [1000 * math.cos(i * math.pi / 6), 1000 * math.sin(i * math.pi / 6), 0]
        for i in range(12)
    ]
    return {
        n: [round(rng.gauss(value, 20)) for value in centroids[n % 12]]
        for n in range(n_rows)
    }


def test_sample_matches_brute_force(spark, sample_dir, sample_rows):
    rows = sample_rows("embeddings", "vec_id", "embedding")
    vectors = {n: [math.floor(1024 * x) for x in embedding] for n, embedding in rows}
    expected = brute_force_top_k(
        vectors, {n: vector for n, vector in vectors.items() if n % 100 == 0}
    )
    assert_same_rows(
        collect_sorted_rows(queries.nearest_embeddings(spark, sample_dir)), expected
    )


def test_matches_brute_force_with_varying_norms_duplicates_and_small_blocks(frame):
    vectors = {
        n: [value * (1 + n % 5) for value in vector]
        for n, vector in make_clustered_vectors(4000).items()
    }
    vectors |= {n: [5200, 0, 0] for n in range(0, 4000, 3)} | {1: [0, 0, 0]}
    query_vectors = {n: vector for n, vector in vectors.items() if n % 50 == 1}
    result_df = search(
        build_index(frame(vectors.items(), VECTORS_SCHEMA)),
        frame(query_vectors.items(), QUERIES_SCHEMA),
        block_rows=30,
    )
    assert_same_rows(
        collect_sorted_rows(result_df), brute_force_top_k(vectors, query_vectors)
    )


def test_bounds_prune_most_annuli(frame, monkeypatch):
    vectors = make_clustered_vectors(12_000)
    scanned_counts = []
    index = build_index(frame(vectors.items(), VECTORS_SCHEMA))
    monkeypatch.setattr(
        annuli,
        "_exact_products",
        lambda left, right: scanned_counts.append(len(right)) or left @ right.T,
    )
    query = pa.table(
        {"query_id": [7], "vector": [vectors[7]], "floor": pa.nulls(1, pa.int64())}
    )
    result = annuli.search_shard(query, index.annuli.toArrow(), index.pivots, 10)
    assert result["vec_id"].to_pylist() == [
        row[2] for row in brute_force_top_k(vectors, {7: vectors[7]})
    ]
    assert sum(scanned_counts) < len(vectors) / 4


def test_handles_edge_case_vectors(frame):
    valid_vectors = {1: [2**31 + 1, 1], 2: [2**31 + 1, 2], 3: [-1], 4: [], 5: [0, 0, 7]}
    valid_vectors |= {
        8: [2**40],
        9: [-(2**62), 5],
        10: [2**62, 2**62],
        11: [2**62, 1 - 2**62],
    }
    rows = [
        *valid_vectors.items(),
        (3, [-1]),
        (3, [-2]),
        (6, None),
        (7, [1, None]),
        (None, [1]),
    ]
    index = build_index(
        frame([(*row, 0) for row in rows], f"{VECTORS_SCHEMA}, shard int")
    )
    assert_same_rows(
        collect_sorted_rows(search(index, frame(rows, QUERIES_SCHEMA))),
        brute_force_top_k(valid_vectors, valid_vectors),
    )


def test_quantize_maps_non_finite_values_to_null(frame):
    values = [0.5, -0.0001, math.nan, math.inf, -math.inf, None, 1e30]
    assert frame([(values,)], "e array<float>").select(quantize("e")).first()[0] == [
        512,
        -1,
        *[None] * 4,
        2**63 - 1,
    ]


@pytest.mark.parametrize(
    ("indexed", "asked"), [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_returns_no_rows_for_empty_input_or_self_match(frame, indexed, asked):
    assert search(
        build_index(frame(indexed, VECTORS_SCHEMA)), frame(asked, QUERIES_SCHEMA)
    ).isEmpty()
