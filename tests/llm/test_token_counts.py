from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lower
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, random_text
from tests.support import assert_same_rows, collect_sorted_rows
from wattshed.llm import queries
from wattshed.llm.token_counts import count_tokens, tokenizer_path

SENTENCEPIECE_FILE = tokenizer_path(queries.COUNTING_TOKENIZER)


def reference_token_counts(tokenizer_file, rows):
    texts = [text or "" for _, text in rows]
    if tokenizer_file.endswith(".model"):
        encoded = SentencePieceProcessor(model_file=tokenizer_file).encode(texts)
    else:
        encoded = Tokenizer.from_file(tokenizer_file).encode_batch(
            texts, add_special_tokens=False
        )
    return [
        (row[0], len(text.encode()), len(token_ids))
        for row, text, token_ids in zip(rows, texts, encoded)
    ]


def test_sample_matches_reference_tokenizer(spark, sample_dir, sample_texts):
    expected = [
        (*row, row[2] > 4096)
        for row in reference_token_counts(SENTENCEPIECE_FILE, sample_texts.items())
    ]
    assert_same_rows(
        collect_sorted_rows(queries.document_token_counts(spark, sample_dir)), expected
    )


def test_shared_cache_dir_isolates_counts_by_tokenizer(frame, output_dir):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(30_000, 1)]),
        (3, "one"),
        (3, "other"),
        (None, "one"),
    ]
    rows += [(n, "a copy") for n in range(100, 500)]
    docs_df = frame(
        [(*row, "clash") for row in rows], "doc_id long, text string, digest string"
    )
    for tokenizer_file in (
        SENTENCEPIECE_FILE,
        tokenizer_path(queries.BPE_TOKENIZER),
        tokenizer_path("word_bpe_49k.json"),
    ):
        assert_same_rows(
            collect_sorted_rows(count_tokens(docs_df, tokenizer_file, output_dir)),
            reference_token_counts(tokenizer_file, rows),
        )


def test_only_distinct_cache_misses_are_encoded_and_appended(frame, output_dir):
    def run_and_get_cache_row_counts(*texts):
        counts_df = count_tokens(
            frame(enumerate(texts)), SENTENCEPIECE_FILE, output_dir, normalize=lower
        )
        assert_same_rows(
            collect_sorted_rows(counts_df),
            reference_token_counts(
                SENTENCEPIECE_FILE, list(enumerate(map(str.lower, texts)))
            ),
        )
        return {
            path: pq.read_metadata(path).num_rows
            for path in Path(output_dir).rglob("*.parquet")
        }

    initial_cache = run_and_get_cache_row_counts("a b", "A B", "c")
    assert (
        sum(initial_cache.values()) == 2
        and run_and_get_cache_row_counts("c", "a B") == initial_cache
    )
    updated_cache = run_and_get_cache_row_counts("c", "new", "new")
    assert (
        sum(updated_cache.values()) == 3
        and initial_cache.items() < updated_cache.items()
    )


def test_rejects_unsupported_tokenizer_format(frame, output_dir):
    with pytest.raises(ValueError, match="neither"):
        count_tokens(frame([]), "vocabulary.txt", output_dir)


def test_empty_input(frame, output_dir):
    assert count_tokens(frame([]), SENTENCEPIECE_FILE, output_dir).isEmpty()
