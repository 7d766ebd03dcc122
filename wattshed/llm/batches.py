"""Array utilities for processing the text in an Arrow batch on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20
SPACE_BYTE = 0x20


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])
    return np.append(starts, len(values))


def compute_text_slices(texts: pa.Array) -> list[slice]:
    """Return consecutive row slices of about ``SLICE_BYTES`` each, to bound working memory."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    return [
        slice(start, stop)
        for start, stop in pairwise(
            find_run_boundaries(end_offsets // SLICE_BYTES).tolist()
        )
    ]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split each batch into the slices that ``compute_text_slices`` returns for ``column``."""
    for batch in batches:
        for row_slice in compute_text_slices(batch[column]):
            yield batch[row_slice]
        release_memory()


def map_slices(
    func: Callable[..., pa.Array], texts: pa.Array, *arrays: pa.Array
) -> pa.Array:
    """Compute ``func(texts, *arrays)`` one slice at a time and concatenate the results."""
    slices = compute_text_slices(texts) or [slice(0, 0)]
    result = pa.concat_arrays(
        [
            func(texts[row_slice], *(array[row_slice] for array in arrays))
            for row_slice in slices
        ]
    )
    release_memory()
    return result


def release_memory() -> None:
    """Release unused Arrow memory. Python workers are reused across tasks and would retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def unpack_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_strings(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets without copying the bytes. Inverse of ``unpack_strings``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == SPACE_BYTE) | ((data >= 0x09) & (data <= 0x0D))


def hash_strings(values: pa.Array) -> np.ndarray:
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` consecutive entries."""
    n_windows = max(0, len(hashes) - length + 1)
    result = np.zeros(n_windows, np.uint64)
    for offset in range(length):
        result *= np.uint64(0x9E3779B97F4A7C15)
        result += hashes[offset : offset + n_windows]
    return mix64(result)


class TokenizedTexts:
    """Whitespace-tokenized texts, with words indexed consecutively across all rows. A null text has no words.

    ``joined`` holds every word followed by one space; word ``i`` starts at byte offset ``bounds[i]``. The words
    of text ``row`` have indices from ``first[row]`` up to, but excluding, ``first[row + 1]``.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = unpack_strings(texts)
        data = np.insert(data, offsets[1:], SPACE_BYTE)
        is_space = is_whitespace(data)
        is_word_end = is_space & ~np.roll(is_space, 1)
        data[is_word_end] = SPACE_BYTE
        joined = data[is_word_end | ~is_space]
        self.joined = joined.tobytes()
        self.bounds = np.r_[0, np.flatnonzero(joined == SPACE_BYTE) + 1]
        self.first = np.searchsorted(
            np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
        )
        self.counts = np.diff(self.first)

    def rows(self) -> np.ndarray:
        """Return the row index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and first word index of each n-gram of ``length`` words within a single text."""
        rows = self.rows()
        starts = np.flatnonzero(np.arange(len(rows)) + length <= self.first[rows + 1])
        return rows[starts], starts

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Return the words in each ``[start, stop)`` range, joined by single spaces."""
        return map(
            self.joined.__getitem__,
            map(slice, self.bounds[starts].tolist(), (self.bounds[stops] - 1).tolist()),
        )

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words, each with its trailing space, and every word's index into that vocabulary."""
        encoded = pack_strings(self.joined, self.bounds).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()
