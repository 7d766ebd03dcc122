"""Token counting with a content-hash cache, so that each distinct text is encoded only once per tokenizer."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, sha2, unhex, xxhash64
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wattshed.llm.batches import slice_batches
from wattshed.llm.staging import staging
from wattshed.operators.joins import skew_join
from wattshed.sinks.folders import HadoopFolder
from wattshed.workspace import materialize

_CACHE_SCHEMA = "digest binary, n_tokens long"
_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(definition: bytes) -> Tokenizer:
    """Load a tokenizer from the contents of its JSON file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    cache_dir: str,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row's full text, excluding BOS and EOS tokens.

    ``tokenizer_file`` is a sentencepiece ``.model`` or a tokenizers ``.json``; it need not exist on the executors.
    Null text is treated as empty. If ``normalize`` is given, the counts describe the normalized text.
    Duplicate rows and rows with a null id are counted like any other.

    Counts are cached under ``cache_dir``, keyed by tokenizer digest and text digest. Only distinct cache misses
    are encoded. The cache is append-only and tolerates duplicate entries.
    """
    spark = docs.sparkSession
    counter = _TokenCounter.of(tokenizer_file)
    cache = HadoopFolder(spark, f"{cache_dir}/tokenizer={counter.digest()}")
    text = coalesce("text", lit(""))
    texts = docs.select(
        "doc_id", (normalize(text) if normalize else text).alias("text")
    )
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    # Look up texts by a per-row hash: joining on digest alone would shuffle all duplicates of a text to one task.
    texts = texts.withColumn("holder", xxhash64("doc_id", "digest"))
    with staging(spark) as stage:
        n_bytes = octet_length("text").cast("long").alias("n_bytes")
        doc_digests = materialize(
            texts.select("doc_id", "digest", "holder", n_bytes), "digests"
        )
        distinct_digests = doc_digests.groupBy("digest").agg(
            F.min("holder").alias("holder")
        )
        cache_misses = stage(
            distinct_digests.join(
                _read_cached_counts(spark, cache), "digest", "left_anti"
            )
        )
        if not cache_misses.isEmpty():
            uncached_texts = texts.join(
                cache_misses.hint("shuffle_hash"), ["holder", "digest"], "left_semi"
            )
            uncached_texts = uncached_texts.dropDuplicates(["holder", "digest"]).select(
                "digest", "text"
            )
            uncached_texts.mapInArrow(counter.count, _CACHE_SCHEMA).write.mode(
                "append"
            ).parquet(cache.path)
    counts = (
        _read_cached_counts(spark, cache)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    return skew_join(doc_digests, counts, ["digest"], "left", salt="holder").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _read_cached_counts(spark: SparkSession, cache: HadoopFolder) -> DataFrame:
    return spark.read.schema(_CACHE_SCHEMA).parquet(
        *([cache.path] if cache.names() else [])
    )


@dataclass(frozen=True)
class _TokenCounter:
    library: str
    definition: bytes

    @classmethod
    def of(cls, tokenizer_file: str) -> _TokenCounter:
        path = Path(tokenizer_file)
        if path.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"{tokenizer_file} is neither a .json nor a .model tokenizer"
            )
        return cls(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    def digest(self) -> str:
        """Return a cache key derived from the tokenizer definition and the library name and version."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.definition
        ).hexdigest()

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_fn = self._load()
        for batch in slice_batches(batches):
            counts = pa.array(map(count_fn, batch["text"].to_pylist()), pa.int64())
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": counts})

    def _load(self) -> Callable[[str], int]:
        if self.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self.definition)
            return lambda text: len(processor.encode(text))
        tokenizer = load_tokenizer(self.definition)
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
