import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    reference_components,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows
from wattshed.llm import queries
from wattshed.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    cluster_near_duplicates,
)


def reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[n : n + 3])
        for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    bit_columns = zip(
        *[f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    )
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(shingles)] for column in bit_columns
        ),
        2,
    )


def brute_force_classes(fingerprints, max_distance=3):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_components(fingerprints, edges)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in sample_texts.items()
    }
    clusters = brute_force_classes(fingerprints)
    assert len(set(clusters.values())) < len(fingerprints)
    expected = [
        (doc_id, f"{bits:016x}", clusters[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert_same_rows(
        collect_sorted_rows(queries.simhash_classes(spark, sample_dir)), expected
    )


def test_handles_edge_case_texts_null_ids_and_duplicate_rows(frame):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "two words",
                "a b c d",
                random_text(60_000, 1),
                "la " * 500,
            ]
        )
    )
    texts |= {n: f"{random_text(400, 2)} {random_text(5, n)}" for n in range(100, 110)}
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    assert len(set(brute_force_classes(fingerprints).values())) < len(
        set(fingerprints.values())
    )
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), root)
        for doc_id, root in brute_force_classes(fingerprints).items()
    ]
    result_df = cluster_near_duplicates(
        frame([*texts.items(), (3, texts[3]), (None, "")])
    )
    assert_same_rows(
        collect_sorted_rows(result_df), [*expected, expected[3], (None, 0, None)]
    )


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(3, 2048), (3, 8), (0, 8), (1, 8), (5, 150)]
)
def test_clustering_matches_brute_force_with_skewed_buckets(
    frame, distance, bucket_size
):
    rng = random.Random(distance)
    base = rng.getrandbits(64) | 1 << 63
    perturbed = [
        base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(120)
    ]
    shared_prefix = [base ^ rng.getrandbits(32) for _ in range(60)]
    shared_prefix += [~base % 2**64 ^ rng.getrandbits(14) for _ in range(60)]
    fingerprints = dict(enumerate(rng.sample(perturbed + shared_prefix, 240)))
    fingerprints_df = frame(
        [(doc_id, to_signed_int64(bits)) for doc_id, bits in fingerprints.items()],
        "doc_id long, fingerprint long",
    )
    result_df = cluster_fingerprints(fingerprints_df, distance, bucket_size)
    assert dict(
        collect_sorted_rows(result_df, "doc_id", "component_id")
    ) == brute_force_classes(fingerprints, distance)


def test_deduplicates_large_cluster_and_preserves_columns(frame):
    duplicate_text = random_text(200, 1)
    other_text = random_text(200, 2)
    rows = (
        [(n, duplicate_text, n, "r") for n in range(5, 405)]
        + [(1, other_text, 7, "r")] * 2
        + [(None, duplicate_text, 8, None)]
    )
    deduped_df = drop_near_duplicates(
        frame(rows, "doc_id long, text string, component_id long, row string")
    )
    assert_same_rows(
        collect_sorted_rows(deduped_df),
        [
            (5, duplicate_text, 5, "r"),
            (1, other_text, 7, "r"),
            (None, duplicate_text, 8, None),
        ],
    )


def test_empty_input(frame):
    assert cluster_near_duplicates(frame([])).isEmpty()
