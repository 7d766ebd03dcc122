import random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, sha256, split_words
from tests.support import assert_same_rows, collect_sorted_rows
from wattshed.llm import queries
from wattshed.llm.substrings import remove_repeated_spans, repeated_spans


def reference_duplicate_positions(texts, window):
    """Return the (doc_id, word position) pairs covered by an n-gram seen earlier in a sequential scan."""
    seen, covered = set(), set()
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        for start in range(len(words) - window + 1):
            ngram = " ".join(words[start : start + window])
            if ngram in seen:
                covered.update(
                    (doc_id, position) for position in range(start, start + window)
                )
            seen.add(ngram)
    return covered


def expand_spans(spans_df):
    return {
        (doc_id, position)
        for doc_id, start, stop in collect_sorted_rows(spans_df)
        for position in range(start, stop)
    }


def test_sample_matches_reference_implementation(spark, sample_dir, sample_texts):
    duplicate_positions = reference_duplicate_positions(sample_texts, 20)
    expected = []
    for doc_id, text in sample_texts.items():
        words = split_words(text)
        retained_words = [
            word
            for position, word in enumerate(words)
            if (doc_id, position) not in duplicate_positions
        ]
        expected.append(
            (
                doc_id,
                len(words),
                len(words) - len(retained_words),
                sha256(" ".join(retained_words)),
            )
        )
    assert duplicate_positions
    assert_same_rows(
        collect_sorted_rows(queries.repeated_span_removal(spark, sample_dir)), expected
    )


@pytest.mark.parametrize(("window", "tag_bits"), [(6, 32), (6, 2), (1, 32)])
def test_handles_branches_cycles_and_hash_collisions(frame, window, tag_bits):
    small_vocab_texts = [
        random_text(random.Random(seed).randrange(80), seed, vocabulary=3)
        for seed in range(14)
    ]
    texts = dict(
        enumerate(
            [
                *small_vocab_texts,
                "la " * 50,
                "to fro " * 30,
                small_vocab_texts[0],
                random_text(90, 1),
                *EDGE_CASE_TEXTS,
            ],
            start=-5,
        )
    )
    assert expand_spans(
        repeated_spans(frame(texts.items()), window, tag_bits)
    ) == reference_duplicate_positions(texts, window)


def test_handles_frequent_passage_and_long_near_duplicate(frame):
    shared_words = random_text(45, 0).split()
    long_text = random_text(30_000, 1)
    texts = {
        n: " ".join(
            [
                random_text(n % 7, n + 10),
                *shared_words[n % 9 :],
                random_text(4, n + 900),
            ]
        )
        for n in range(2, 400)
    }
    texts |= {1000: long_text, 1001: "new start " + long_text.replace(" w7 ", " edit ")}
    assert expand_spans(
        repeated_spans(frame(texts.items()))
    ) == reference_duplicate_positions(texts, 20)


def test_periodic_repeats_merge_into_one_span(frame):
    spans_df = repeated_spans(frame([(1, "to fro " * 400), (2, "to fro " * 300)]))
    assert_same_rows(
        collect_sorted_rows(spans_df), [(1, 2, 800), (2, 0, 21), (2, 2, 600)]
    )


def test_preserves_whitespace_extra_columns_and_rows_with_ambiguous_ids(frame):
    rows = [
        (1, "a b c", 0, "r"),
        (1, "a b c", 0, "r"),
        (2, " x\na  b\tc\ny\n", 0, None),
        (3, None, 0, "r"),
        (None, "a b c", 0, "r"),
        (4, "a b c", 0, "r"),
        (4, "a b c d", 0, "r"),
    ]
    cleaned_df = remove_repeated_spans(
        frame(rows, "doc_id long, text string, n_words int, spans string"), window=3
    )
    assert cleaned_df.columns == ["doc_id", "text", "n_words", "spans", "n_removed"]
    unchanged_rows = [
        (doc_id, text, len(split_words(text)), extra, 0)
        for doc_id, text, _, extra in rows
        if doc_id != 2
    ]
    assert_same_rows(
        collect_sorted_rows(cleaned_df), [*unchanged_rows, (2, " x\ny\n", 5, None, 3)]
    )


def test_empty_input(frame):
    assert remove_repeated_spans(frame([])).isEmpty()
