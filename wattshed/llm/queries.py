"""Entry points that run the corpus operators with standard settings, given a session and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from wattshed.llm import (
    bpe,
    mixing,
    pivot_search,
    quality,
    simhash,
    substrings,
    token_counts,
    warc,
)
from wattshed.llm.ordinal import OrdinalModel
from wattshed.sources.tables import table_path
from wattshed.workspace import new_temp_path

BPE_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TOKEN_CACHE_CONF_KEY = "spark.wattshed.tokenCache.dir"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def train_model_from_labels(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Train the quality model on the labelled documents in ``data_dir``."""
    ratings = quality.grades_from_labels(read_corpus_table(spark, data_dir, "labels"))
    return quality.train_quality_model(read_corpus_table(spark, data_dir), ratings)


def plan_standard_mixture(docs: DataFrame) -> DataFrame:
    """Plan a mixture of 150% of the corpus with cyclic source weights 5, 2, 1.

    Each source is capped at two epochs, and documents with a higher plain-text ratio are preferred.
    """
    weights = mixing.assign_cyclic_weights(docs, (5, 2, 1))
    return mixing.plan_mixture(
        docs, weights, volume=1.5, max_epochs=2, quality=mixing.plain_text_ratio("text")
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and ``keep`` flag."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return quality.grade_documents(
        docs, train_model_from_labels(spark, data_dir), quality.CLEAN
    ).drop("text")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and return the metadata of the records read back."""
    archive_dir = new_temp_path(spark, "warc")
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_warc(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", pivot_search.quantize("embedding").alias("vector")
    )
    queries = vectors.filter("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id")
    return pivot_search.search(pivot_search.build_index(vectors), queries, k=10)


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(read_corpus_table(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return byte and token counts per document, and whether it exceeds the context length.

    Uses a new temporary token cache unless a cache directory is configured.
    """
    cache_dir = spark.conf.get(TOKEN_CACHE_CONF_KEY, None) or new_temp_path(
        spark, "token-cache"
    )
    tokenizer_file = token_counts.tokenizer_path(COUNTING_TOKENIZER)
    counts = token_counts.count_tokens(
        read_corpus_table(spark, data_dir), tokenizer_file, cache_dir
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word spans and return each document's word counts and a digest of the remaining words."""
    cleaned = substrings.remove_repeated_spans(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    normalized = trim(
        regexp_replace(
            coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mixture samples per document, with its source's size and target."""
    plan = plan_standard_mixture(read_corpus_table(spark, data_dir))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer_file = token_counts.tokenizer_path(BPE_TOKENIZER)
    encoded = bpe.encode_documents(
        read_corpus_table(spark, data_dir), tokenizer_file, with_decoded=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
