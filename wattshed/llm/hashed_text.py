"""Sparse hashed text features: word and stem presence, word shapes and n-gram repetition."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattshed.llm.batches import (
    TokenizedTexts,
    hash_strings,
    pack_strings,
    find_run_boundaries,
    mix64,
    unpack_strings,
    hash_windows,
)

STEM_CHARS = 4
MAX_SHAPE_RUN_LENGTH = 4
REPEAT_NGRAM_SIZES = (1, 2, 5)
# Scale up ratio features so that a regularised model prefers them to individual words.
REPEAT_RATIO_SCALE = 4.0
_WORD, _STEM, _SHAPE, _REPEAT = range(4)
_BYTE_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


class SparseRows(NamedTuple):
    """Sparse matrix in coordinate (COO) format, with one row per text and one column per 32-bit feature hash."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


def extract_hashed_features(texts: pa.Array) -> SparseRows:
    """Extract the hashed features of each text. A text without words has no features.

    Words and their prefix stems, lowercased and stripped of punctuation, are binary features, so a long text does
    not dilute a few informative words. Word shapes such as ``Aaaa,`` and repeated n-grams use relative frequency.
    """
    words = TokenizedTexts(texts)
    vocabulary, vocab_indices = words.vocabulary()
    data, offsets = unpack_strings(vocabulary)
    normalized = pc.utf8_lower(
        _drop_bytes(data, offsets, np.isin(data, list(string.punctuation.encode())))
    )
    rows = words.rows()

    def count_features(kind: int, terms: pa.Array) -> SparseRows:
        encoded = terms.dictionary_encode()
        features = _hash_feature(kind, hash_strings(encoded.dictionary))[
            encoded.indices.to_numpy()
        ]
        keys, counts = np.unique(
            rows << 32 | features[vocab_indices], return_counts=True
        )
        return SparseRows(keys >> 32, keys & 0xFFFFFFFF, counts)

    term_counts = [
        count_features(_WORD, normalized),
        count_features(_STEM, pc.utf8_slice_codeunits(normalized, 0, STEM_CHARS)),
    ]
    parts = [part._replace(values=np.ones(len(part.rows))) for part in term_counts]
    shapes = count_features(_SHAPE, _to_word_shapes(data, offsets))
    parts.append(
        shapes._replace(
            values=REPEAT_RATIO_SCALE
            * np.sqrt(shapes.values / words.counts[shapes.rows])
        )
    )
    hashes = hash_strings(vocabulary)[vocab_indices]
    parts += [
        _repeated_ngram_ratio(words, hashes, ngram_size)
        for ngram_size in REPEAT_NGRAM_SIZES
    ]
    return SparseRows(*map(np.concatenate, zip(*parts)))


def _hash_feature(kind: int, hashes: np.ndarray) -> np.ndarray:
    return (mix64(hashes + kind) >> 32).astype(np.int64)


def _drop_bytes(
    data: np.ndarray, offsets: np.ndarray, drop_mask: np.ndarray
) -> pa.Array:
    return pack_strings(
        data[~drop_mask], offsets - np.searchsorted(np.flatnonzero(drop_mask), offsets)
    )


def _to_word_shapes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    classes = np.frombuffer(data.tobytes().translate(_BYTE_SHAPE_TABLE), np.uint8)
    in_long_run = np.logical_and.reduce(
        [classes == np.roll(classes, lag) for lag in range(1, MAX_SHAPE_RUN_LENGTH + 1)]
    )
    return _drop_bytes(classes, offsets, in_long_run)


def _repeated_ngram_ratio(
    words: TokenizedTexts, hashes: np.ndarray, ngram_size: int
) -> SparseRows:
    rows, starts = words.windows(ngram_size)
    keys = np.sort(
        rows << 40 | (hash_windows(hashes, ngram_size)[starts] >> 24).astype(np.int64)
    )
    row_ids, n_distinct = np.unique(
        keys[find_run_boundaries(keys)[:-1]] >> 40, return_counts=True
    )
    ratio = 1 - n_distinct / (words.counts[row_ids] - ngram_size + 1)
    return SparseRows(
        row_ids,
        _hash_feature(_REPEAT, np.full(len(row_ids), ngram_size << 8)),
        REPEAT_RATIO_SCALE * ratio,
    )
