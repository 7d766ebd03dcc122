"""Mix sources to target weights using full epochs followed by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wattshed.llm.batches import WORD_PATTERN
from wattshed.llm.ranges import with_prefix_sum
from wattshed.llm.staging import staging
from wattshed.operators.joins import skew_join
from wattshed.workspace import materialize


def plain_text_ratio(text: Column | str) -> Column:
    """Estimate quality as the fraction of characters that are not punctuation or symbols. Null for empty text."""
    return 1 - try_divide(regexp_count(text, lit(r"[\p{P}\p{S}]")), length(text))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with null last."""
    with staging(docs.sparkSession) as stage:
        sources = stage(
            docs.select("source", isnull("source").alias("unnamed")).distinct()
        )
        ranked = with_prefix_sum(sources, lit(1), ["unnamed", "source"], stage)
        weight = get(
            lit([float(weight) for weight in cycle]),
            (col("total_before") % len(cycle)).cast("int"),
        )
        return materialize(ranked.select("source", weight.alias("weight")), "weights")


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 4.0,
    quality: Column | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's ``copies`` in the mixture, along with its ``size``, ``source_size`` and ``target``.

    A budget of ``volume`` times the corpus size is allocated to sources by ``weights`` (``source``, ``weight``).
    Each source is capped at ``max_epochs`` times its own size, and any excess is redistributed to the others. A
    source is repeated for as many full epochs as fit its target. The remainder is an Efraimidis-Spirakis sample:
    every document draws an exponential key divided by its ``quality``, and documents are selected in key order as
    long as that brings the total closer to the target.

    ``size`` defaults to the word count of ``text``, and null counts as 0. A null source is treated like any other;
    a source without a positive weight is excluded. Documents without a positive quality are sampled last. Rows are
    deduplicated on ``doc_id``, ``source`` and ``text``. Keys are hashes of those columns, so runs are deterministic.
    """
    size = regexp_count("text", lit(WORD_PATTERN)) if size is None else size
    quality = lit(1.0) if quality is None else quality
    with staging(docs.sparkSession) as stage:
        doc_stats = docs.select(
            _document_key().alias("identity"),
            struct("source").alias("pool"),
            greatest(size.cast("long"), lit(0)).alias("size"),
            nanvl(quality.cast("double"), lit(0.0)).alias("quality"),
        )
        deduped = doc_stats.groupBy("identity", "pool").agg(
            *[F.max(name).alias(name) for name in ("size", "quality")]
        )
        keyed = stage(
            deduped.select("identity", "pool", "size", _sampling_key(seed).alias("key"))
        )
        sources = keyed.groupBy("pool").agg(F.sum("size").alias("source_size"))
        source_weights = weights.groupBy(struct("source").alias("pool")).agg(
            F.max("weight").alias("weight")
        )
        sources = stage(
            sources.join(source_weights, "pool", "left").withColumn(
                "weight", greatest("weight", lit(0.0))
            )
        )
        cumulative = stage(
            with_prefix_sum(keyed, col("size"), ["key", "identity"], stage, by=["pool"])
        )
        planned = skew_join(
            cumulative,
            _with_targets(sources, volume, max_epochs),
            ["pool"],
            salt="identity",
        )

        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        is_sampled = col("total_before") + col("size") / 2 < col(
            "target"
        ) - epochs * col("source_size")
        copies = (epochs + is_sampled.cast("long")).alias("copies")
        columns = [
            "identity.doc_id",
            "pool.source",
            "size",
            "source_size",
            "target",
            copies,
            "identity",
        ]
        return materialize(planned.select(*columns), "mixture")


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document ``copies`` times, keeping all columns. ``plan`` is ``plan_mixture`` of the same ``docs``."""
    copy_counts = plan.filter("copies > 0").select("identity", "copies")
    rows = docs.select(_document_key().alias("identity"), struct("*").alias("row"))
    selected = rows.join(copy_counts, "identity").dropDuplicates(["identity"])
    return selected.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _document_key() -> Column:
    content_hash = xxhash64("source", isnull("source"), "text", isnull("text"))
    return struct("doc_id", content_hash.alias("content"))


def _sampling_key(seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "identity"), 12) + 0.5) / float(
        1 << 52
    )
    return when(col("quality") > 0, -log(uniform) / col("quality")).otherwise(
        float("inf")
    )


def _with_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Compute each source's ``target`` by water-filling.

    The allocation per unit of weight is raised until the sources below their caps absorb the remaining budget.
    """
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = cap <= col("weight") * level
        remaining_budget = F.sum("source_size") * float(volume) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (next_level,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if next_level is None or next_level <= level:
            return sources.select(
                "pool", "source_size", least(cap, col("weight") * level).alias("target")
            )
        level = next_level
