from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, sha256
from tests.support import assert_same_rows, collect_sorted_rows
from wattshed.llm import queries
from wattshed.llm.bpe import decode_documents, encode_documents
from wattshed.llm.byte_codec import ByteCodec
from wattshed.llm.token_counts import tokenizer_path

TOKENIZER_FILE = tokenizer_path(queries.BPE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
CODEC = ByteCodec(Path(TOKENIZER_FILE).read_bytes())

_TEXT_FRAGMENTS = [
    " ",
    "\n",
    " ",
    "  ",
    "a",
    "the",
    "'",
    "'ll",
    "s",
    "0",
    "-",
    "=",
    "é",
    "語",
    "😀",
    "<|endoftext|>",
]
_REPEATED_FRAGMENTS = st.builds(
    str.__mul__,
    st.sampled_from(_TEXT_FRAGMENTS),
    st.sampled_from([1, 1, 1, 2, 3, 47, 301]),
)
EDGE_CASE_TEXT_STRATEGY = st.lists(
    _REPEATED_FRAGMENTS | st.text(max_size=5), max_size=30
).map("".join)


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def test_sample_matches_reference_tokenizer(spark, sample_dir, sample_texts):
    token_ids = {doc_id: library_ids(text) for doc_id, text in sample_texts.items()}
    expected = [
        (n, len(ids), sha256(",".join(map(str, ids))), sha256(sample_texts[n]))
        for n, ids in token_ids.items()
    ]
    assert_same_rows(
        collect_sorted_rows(queries.bpe_round_trip(spark, sample_dir)), expected
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=3))
def test_codec_encode_matches_reference_tokenizer(texts):
    assert CODEC.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_ids, texts)
    )


@settings(deadline=None, max_examples=500)
@given(EDGE_CASE_TEXT_STRATEGY, st.floats(0, 1))
def test_join_at_any_split_point_matches_full_text_encoding(text, split_fraction):
    split_index = round(len(text) * split_fraction)
    chunk_ids = [
        np.array(library_ids(chunk), np.int32)
        for chunk in (text[:split_index], text[split_index:])
    ]
    assert CODEC.join(*chunk_ids).tolist() == library_ids(text)


@pytest.mark.parametrize("leaf_chars", [7, 1000])
def test_round_trip_with_deep_merge_trees_and_edge_case_rows(frame, leaf_chars):
    long_texts = [
        "a" * 5001,
        " " * 2001,
        "語😀" * 700,
        "<|endoftext|>" * 90,
        random_text(900, 1).replace(" ", ""),
        random_text(900, 2),
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *long_texts]),
        (None, long_texts[0]),
        (None, long_texts[0]),
        (None, long_texts[1]),
        (3, "one"),
    ]
    docs = frame(
        [(*row, "clash") for row in rows], "doc_id long, text string, ids string"
    )
    encoded_df = encode_documents(docs, TOKENIZER_FILE, leaf_chars)
    assert_same_rows(
        collect_sorted_rows(encoded_df),
        [(doc_id, library_ids(text)) for doc_id, text in rows],
    )
    assert_same_rows(
        collect_sorted_rows(decode_documents(encoded_df, TOKENIZER_FILE)),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(frame):
    id_sequences = [
        list(range(REFERENCE_TOKENIZER.get_vocab_size())),
        library_ids("語😀")[:-1],
        [64, 999_999, 65],
        [],
    ]
    rows = [*enumerate(id_sequences), (8, None), (9, [None, -1, 64])]
    expected = [
        (n, REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(id_sequences)
    ]
    decoded_df = decode_documents(
        frame(rows, "doc_id long, ids array<int>"), TOKENIZER_FILE
    )
    assert_same_rows(collect_sorted_rows(decoded_df), [*expected, (8, ""), (9, "a")])


def test_rejects_non_byte_level_tokenizer(frame):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(frame([]), tokenizer_path("word_bpe_49k.json"))


def test_empty_input(frame):
    assert decode_documents(
        encode_documents(frame([]), TOKENIZER_FILE), TOKENIZER_FILE
    ).isEmpty()
