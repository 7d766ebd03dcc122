"""Byte-level BPE encoding and decoding. Long texts are split, encoded in parallel and merged by tree reduction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    sequence,
    sha2,
)

from wattshed.llm.batches import slice_batches
from wattshed.llm.byte_codec import ByteCodec

LEAF_CHARS = 32_768
_LONG_TEXT_SCHEMA = "doc_id long, digest string, copies long"


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    leaf_chars: int = LEAF_CHARS,
    with_decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row, identical to tokenizing its whole text in one call.

    A text longer than ``leaf_chars`` is repeatedly split at its midpoint until every chunk fits that limit. The
    chunks are encoded in separate tasks and merged pairwise up the tree, re-encoding around each boundary until
    both sides agree. ``with_decoded`` adds a ``decoded`` text column in the same pass.

    No special tokens are added, and a null text produces no tokens. Duplicate rows and rows with a null id are
    preserved. ``tokenizer_file`` only needs to be available on the driver.
    """
    codec = ByteCodec(Path(tokenizer_file).read_bytes())
    encoded_schema = "ids array<int>" + (", decoded string" if with_decoded else "")
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    is_long = length("text") > leaf_chars
    short_docs = texts.filter(~is_long).mapInArrow(
        partial(_encode_batches, codec, with_decoded), f"doc_id long, {encoded_schema}"
    )

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        chunks = [ids.values.to_numpy() for ids in leaves.sort_by("leaf")["ids"]]
        while len(chunks) > 1:
            chunks = [
                codec.join(left, right)
                for left, right in zip(chunks[::2], chunks[1::2])
            ]
        key = leaves.select(["doc_id", "digest", "copies"]).slice(0, 1)
        return _append_token_ids(
            key,
            pa.ListArray.from_arrays([0, len(chunks[0])], chunks[0]),
            codec,
            with_decoded,
        )

    long_docs = (
        texts.filter(is_long)
        .groupBy("doc_id", "text")
        .agg(count("*").alias("copies"))
        .select("doc_id", sha2("text", 256).alias("digest"), "copies", "text")
        .mapInArrow(
            partial(_split_into_leaves, leaf_chars),
            f"{_LONG_TEXT_SCHEMA}, leaf long, text string",
        )
        .repartition("doc_id", "digest", "leaf")
        .mapInArrow(
            partial(_encode_batches, codec, False),
            f"{_LONG_TEXT_SCHEMA}, leaf long, ids array<int>",
        )
        .groupBy("doc_id", "digest")
        .applyInArrow(merge_leaves, f"{_LONG_TEXT_SCHEMA}, {encoded_schema}")
        .withColumn("copy", explode(sequence(lit(1), "copies")))
    )
    return short_docs.union(long_docs.select(*short_docs.columns))


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from each row's ``ids``, including special tokens.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec = ByteCodec(Path(tokenizer_file).read_bytes())

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return encoded.select("doc_id", decode_ids("ids").alias("text"))


def _encode_batches(
    codec: ByteCodec, with_decoded: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield _append_token_ids(
            batch.drop_columns("text"), codec.encode(batch["text"]), codec, with_decoded
        )


def _append_token_ids(
    rows: pa.RecordBatch | pa.Table,
    ids: pa.ListArray,
    codec: ByteCodec,
    with_decoded: bool,
) -> pa.RecordBatch | pa.Table:
    rows = rows.append_column("ids", ids)
    return rows.append_column("decoded", codec.decode(ids)) if with_decoded else rows


def _split_into_leaves(
    leaf_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, text in enumerate(batch["text"]):
            chunks = [text.as_py()]
            while len(chunks[-1]) > leaf_chars:
                chunks = [
                    half
                    for chunk in chunks
                    for half in (chunk[: len(chunk) // 2], chunk[len(chunk) // 2 :])
                ]
            keys = batch.drop_columns("text").take([row_idx] * len(chunks))
            yield keys.append_column(
                "leaf", pa.array(range(len(chunks)))
            ).append_column("text", pa.array(chunks))
