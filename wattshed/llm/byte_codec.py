"""Task-local byte-level BPE operations: encode texts, decode token ids and concatenate encoded sequences."""

from __future__ import annotations

import json
import os
import string
from functools import cached_property, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wattshed.llm.batches import SPACE_BYTE, pack_strings, unpack_strings
from wattshed.llm.token_counts import load_tokenizer

MAX_CACHE_BYTES = 32 << 20
_PHRASES_PER_CALL = 256
# The pre-tokenizer regex inspects at most four characters (four bytes each) around a boundary; this is twice that.
_PATTERN_CONTEXT_SIZE = 32


class ByteCodec:
    """Codec for a byte-level tokenizers ``.json`` definition, validated on construction and loaded lazily."""

    def __init__(self, definition: bytes):
        config = json.loads(definition)
        if not _supports_chunked_encoding(config):
            raise ValueError(
                "only a plain byte-level BPE tokenizer can be encoded in parts"
            )
        self._definition = definition
        self._added = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._margin = _PATTERN_CONTEXT_SIZE + max(
            map(len, self._added.values()), default=0
        )
        self._phrases = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, treating null as empty.

        Each distinct phrase (usually a single word) is encoded only once.
        """
        data, offsets = unpack_strings(texts)
        splits = self._phrase_borders(data, offsets)
        phrases = pack_strings(data, splits).dictionary_encode()
        packed, ends = unpack_strings(
            self._packed_ids(phrases.dictionary).take(phrases.indices)
        )
        return pa.ListArray.from_arrays(
            (ends[np.searchsorted(splits, offsets)] // 4).astype(np.int32),
            packed.view("i"),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._pieces) - 1
        data, ends = unpack_strings(
            self._pieces.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )
        offsets = ends[
            np.r_[0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())]
        ]
        return pa.array(
            [
                str(data[start:stop], "utf-8", "replace")
                for start, stop in pairwise(offsets)
            ],
            pa.string(),
        )

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the token ids of two concatenated texts, given the ids of each.

        A window around the junction is re-encoded, and doubled until it reproduces an anchor token on each side
        that is far enough from both the junction and the window's edge. Adjacent tokens that BPE leaves unmerged
        in one text stay unmerged in any text, so splicing at the anchors exactly matches encoding the full text.
        """
        ids = np.concatenate([left, right])
        radius = self._margin
        while True:
            start = self._character_border(ids, len(left) - radius, -1)
            stop = self._character_border(ids, len(left) + radius, 1)
            data, old_offsets = unpack_strings(self._pieces.take(ids[start:stop]))
            new_ids = np.array(
                self._tokenizer.encode(
                    str(data, "utf-8"), add_special_tokens=False
                ).ids,
                np.int32,
            )
            new_starts = unpack_strings(self._pieces.take(new_ids))[1][:-1]
            _, old_idx, new_idx = np.intersect1d(
                old_offsets[:-1], new_starts, return_indices=True
            )
            is_match = ids[start + old_idx] == new_ids[new_idx]
            junction = old_offsets[len(left) - start]
            lows = old_offsets[old_idx] - self._margin
            highs = old_offsets[old_idx + 1] + self._margin
            anchors = np.column_stack([start + old_idx, new_idx])
            before = (
                anchors[is_match & (lows >= 0) & (highs <= junction)]
                if start
                else [(0, 0)]
            )
            after = (
                anchors[is_match & (lows >= junction) & (highs <= len(data))]
                if stop < len(ids)
                else [(stop, len(new_ids))]
            )
            if len(before) and len(after):
                (old_from, new_from), (old_to, new_to) = before[0], after[0]
                return np.concatenate(
                    [ids[:old_from], new_ids[new_from:new_to], ids[old_to:]]
                )
            radius *= 2

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return load_tokenizer(self._definition)

    @cached_property
    def _pieces(self) -> pa.Array:
        """Lookup table from token id to bytes, with a trailing empty entry for unknown ids.

        Byte-level vocabularies represent unprintable bytes as code points starting at U+0100.
        """
        unprintable = [
            byte
            for byte in range(256)
            if byte <= SPACE_BYTE or 0x7F <= byte <= 0xA0 or byte == 0xAD
        ]
        char_to_byte = dict(enumerate(unprintable, 0x100))
        tokens = self._tokenizer.get_vocab(with_added_tokens=False).items()
        pieces = {
            n: token.translate(char_to_byte).encode("latin-1")
            for token, n in tokens
            if n not in self._added
        }
        pieces |= self._added
        return pa.array(
            [pieces.get(n, b"") for n in range(max(pieces) + 2)], pa.large_binary()
        )

    def _phrase_borders(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the text boundaries plus the offsets where the pre-tokenizer splits regardless of context.

        Only ASCII is considered. Splits fall between a visible character and whitespace, between a letter or digit
        and punctuation, and before a space that precedes a visible character. Special tokens are avoided.
        """

        def byte_mask(characters: str, exclude: bytes = b"") -> np.ndarray:
            return np.isin(
                np.arange(256), list(set(characters.encode()) - set(exclude))
            )[data]

        alphanumeric = string.ascii_letters + string.digits
        specials = self._added.values()
        visible = alphanumeric + string.punctuation
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        next_is_visible = (
            byte_mask(visible, bytes(special[0] for special in specials))[1:]
            & ~is_boundary[1:-1]
        )
        is_boundary[:-2] |= (data == SPACE_BYTE)[:-1] & next_is_visible
        is_boundary[1:-1] |= byte_mask(visible)[:-1] & byte_mask(" \n")[1:]
        is_boundary[1:-1] |= (
            byte_mask(alphanumeric)[:-1]
            & byte_mask(string.punctuation, b"".join(specials))[1:]
        )
        return np.flatnonzero(is_boundary)

    def _character_border(self, ids: np.ndarray, index: int, step: int) -> int:
        while (
            0 < index < len(ids) and self._pieces[ids[index]].as_py()[0] & 0xC0 == 0x80
        ):
            index += step
        return min(max(index, 0), len(ids))

    def _packed_ids(self, phrases: pa.Array) -> pa.Array:
        """Return the token ids of each distinct phrase as bytes, calling the tokenizer only on cache misses."""
        if self._phrases.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._phrases, self._ids = self._phrases[:0], self._ids[:0]
        indices = pc.index_in(phrases, self._phrases).fill_null(-1).to_numpy().copy()
        missing = phrases.filter(indices < 0)
        indices[indices < 0] = len(self._phrases) + np.arange(len(missing))
        chunks = (
            missing[start : start + _PHRASES_PER_CALL]
            for start in range(0, len(missing), _PHRASES_PER_CALL)
        )
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.fromiter(
            chain.from_iterable(encode([chunk.to_pylist()])[0].ids for chunk in chunks),
            np.int32,
        )
        token_offsets = np.searchsorted(
            unpack_strings(self._pieces.take(ids))[1], unpack_strings(missing)[1]
        )
        self._phrases = pa.concat_arrays([self._phrases, missing])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                pack_strings(ids, ids.itemsize * token_offsets).cast(pa.large_binary()),
            ]
        )
        return self._ids.take(indices)


def _supports_chunked_encoding(config: dict) -> bool:
    """Return whether tokenization is lossless and each token depends only on nearby bytes."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added = config["added_tokens"]
    specials = [token["content"] for token in added]
    prefixes = {
        special[:length] for special in specials for length in range(1, len(special))
    }
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[option]
            for token in added
            for option in ("lstrip", "rstrip", "single_word")
        )
        and not any(" " in special or "\n" in special for special in specials)
        and not any(
            special[start:] in prefixes
            for special in specials
            for start in range(1, len(special))
        )
    )
