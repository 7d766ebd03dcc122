"""Corpus pipeline that turns raw documents into training token ids: filter, deduplicate, mix sources and tokenize.

Every stage maps ``(spark, docs, sf_dir)`` to a DataFrame, and all but the last preserve the input columns.
See each stage's underlying operator for how it handles nulls, duplicate rows and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, sha2, size, struct

from wattshed.llm import bpe, mixing, quality, queries, simhash, substrings
from wattshed.llm.token_counts import tokenizer_path
from wattshed.workspace import materialize, scratch_tables


def keep_clean_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents classified as junk or toxic by a model trained on the labels in ``sf_dir``."""
    return quality.filter_by_quality(
        docs, queries.train_model_from_labels(spark, sf_dir), quality.CLEAN
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of SimHash fingerprints connected by a Hamming distance of at most 3."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of 20 or more words, keeping the first occurrence. Drop documents this leaves empty."""
    packed_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    deduped_df = substrings.remove_repeated_spans(packed_df, window=20).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    row_struct = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row_struct = row_struct.withField(
            "n_chars", expr("IF(n_removed > 0, length(text), row.n_chars)")
        )
    return deduped_df.select(row_struct.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source reaches its target proportion."""
    return mixing.apply_mixture(docs, queries.plan_standard_mixture(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``ids``, ``n_tokens`` and the SHA-256 of the decoded text."""
    encoded_df = bpe.encode_documents(
        docs, tokenizer_path(queries.BPE_TOKENIZER), with_decoded=True
    )
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "ids", n_tokens, sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_classifier", keep_clean_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    *upstream_stages, (final_stage_name, final_stage) = STAGES
    docs = queries.read_corpus_table(spark, sf_dir)
    with scratch_tables(spark) as write_scratch_table:
        for _, stage in upstream_stages:
            docs = write_scratch_table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_stage_name)
