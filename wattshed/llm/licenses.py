"""Detect each file's licence from its own notice, falling back to the nearest licence file up the directory tree."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    from_json,
    get,
    greatest,
    inline,
    isnull,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from wattshed.functions.evaluation import let
from wattshed.llm.license_templates import (
    STOP_WORDS,
    NOTICE_PATTERN,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
)
from wattshed.llm.staging import staging
from wattshed.operators.joins import skew_join
from wattshed.workspace import StageFn, materialize

UNKNOWN_LICENSE = "NOASSERTION"
MAX_TEMPLATE_CHARS = 4_000_000
_LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[sc]e|copying)([-_.].*)?$"
# A line containing only whitespace and comment markers ends a paragraph, in both prose and header comments.
_PARAGRAPH_BREAK_PATTERN = r"\n[\s#*/;%!-]*\n"
_COMMENT_BREAK_PATTERN = r"(?m)^(?![ \t]*[#*/;%!-]).*$"
_SENTENCE_BREAK_PATTERN = r"\n|(?<=\.)\s(?!\d)"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.6,
    notice_pattern: str = NOTICE_PATTERN,
) -> DataFrame:
    """Detect the ``license`` of every row of ``files`` (``doc_id``, ``repo``, ``path``, ``text``).

    Candidate passages are all sentences, paragraphs and comment blocks that match ``notice_pattern``, plus the full
    text of licence files. They are compared with ``templates`` (licence, text) by cosine similarity of unigram and
    bigram TF-IDF vectors. The best match of at least ``min_similarity`` is selected, with ties broken by the longer
    template and then by licence name.

    ``evidence`` is ``notice`` or ``license_file`` when a file declares its own licence. Otherwise it is
    ``inherited``, from the best licence file in the nearest directory at or above the file in its ``repo``.
    ``evidence_doc_id`` and ``similarity`` describe that match. An unmatched licence file is ``NOASSERTION`` and
    still overrides those in parent directories. If no licence applies, all four columns are null.

    Null text is treated as empty, a null ``repo`` is treated as its own repository, and a file without a path
    inherits nothing. Duplicate rows are preserved.
    """
    spark = files.sparkSession
    segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
    is_license_file = coalesce(
        try_element_at(segments, lit(-1)).rlike(_LICENSE_FILE_PATTERN), lit(False)
    )
    folder = F.slice(segments, 1, greatest(size(segments) - 1, lit(0)))
    with staging(spark) as stage:
        scanned = stage(
            files.select(
                "doc_id",
                "repo",
                "path",
                struct(
                    "doc_id", xxhash64("repo", "path", lit(0), "text").alias("content")
                ).alias("file"),
                struct("repo", folder.alias("steps")).alias("folder"),
                is_license_file.alias("is_license_file"),
                _extract_passages(col("text"), is_license_file, notice_pattern).alias(
                    "passages"
                ),
            )
        )
        matches = _find_best_matches(
            scanned,
            _build_inverted_index(spark, templates),
            len(templates),
            min_similarity,
        )
        own_match = coalesce(
            "own",
            when(
                col("is_license_file"),
                _make_match_struct(lit(UNKNOWN_LICENSE), lit(0.0), lit(0)),
            ),
        )
        matched = stage(
            scanned.drop("passages")
            .join(matches, "file", "left")
            .withColumn("own", own_match)
        )
        resolved = skew_join(
            matched,
            _resolve_folder_licenses(matched, stage),
            ["folder"],
            "left",
            salt="file",
        )
        evidence = (
            when(col("is_license_file"), "license_file")
            .when(col("own").isNotNull(), "notice")
            .when(col("inherited").isNotNull(), "inherited")
        )
        match = coalesce("own", "inherited")
        fields = [
            match[name].alias(name)
            for name in ("license", "similarity", "evidence_doc_id")
        ]
        return materialize(
            resolved.select(
                "doc_id", "repo", "path", *fields, evidence.alias("evidence")
            ),
            "licenses",
        )


def _extract_passages(
    text: Column, is_license_file: Column, notice_pattern: str
) -> Column:
    passages = concat(
        *[
            split(text, delimiter)
            for delimiter in (
                _COMMENT_BREAK_PATTERN,
                _PARAGRAPH_BREAK_PATTERN,
                _SENTENCE_BREAK_PATTERN,
            )
        ]
    )
    notices = when(
        text.rlike(notice_pattern),
        F.filter(passages, lambda passage: passage.rlike(notice_pattern)),
    ).otherwise(array())
    return array_compact(array_append(notices, when(is_license_file, text)))


def _term_weights(passage: Column) -> Column:
    """Return a passage's distinct unigrams and bigrams, weighted by 1 + ln(count). "v3.0" is normalized to "3"."""
    normalized = regexp_replace(
        replace(lower(passage), lit("licenc"), lit("licens")), r"v(?=\d)|\.0\b", " "
    )
    words = regexp_extract_all(normalized, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)

    def add_bigrams(unigrams: Column) -> Column:
        bigrams = transform(
            unigrams, lambda word, i: concat(word, lit(" "), get(unigrams, i + 1))
        )
        return sort_array(concat(unigrams, array_compact(bigrams)))

    def count_terms(terms: Column) -> Column:
        def compute_tf(ends: Column, end: Column, run_idx: Column) -> Column:
            count = end - coalesce(get(ends, run_idx - 1), lit(-1))
            return struct(get(terms, end).alias("term"), (1 + log(count)).alias("tf"))

        run_ends = transform(
            terms, lambda term, i: when(~term.eqNullSafe(get(terms, i + 1)), i)
        )
        return let(
            array_compact(run_ends),
            lambda ends: transform(ends, lambda end, i: compute_tf(ends, end, i)),
        )

    return let(
        let(F.filter(words, lambda word: ~word.isin(*STOP_WORDS)), add_bigrams),
        count_terms,
    )


def _idf(n_templates: int, doc_freq: Column) -> Column:
    return 1 + log((1 + n_templates) / (1 + doc_freq))


def _build_inverted_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each ``term`` with its ``idf`` across the templates and its L2-normalized weight in each template."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates are sent to every task and may hold at most {MAX_TEMPLATE_CHARS} characters"
        )
    template_array = from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    rows = (
        spark.range(1, numPartitions=1)
        .select(posexplode(template_array).alias("template", "entry"))
        .coalesce(1)
    )
    terms = rows.select(
        "template",
        col("entry")[0].alias("license"),
        inline(_term_weights(col("entry")[1])),
    )
    terms = terms.withColumn(
        "idf", _idf(len(templates), F.count("*").over(Window.partitionBy("term")))
    )
    weight = col("tf") * col("idf")
    template_window = Window.partitionBy("template")
    normalized_weight = weight / sqrt(F.sum(weight * weight).over(template_window))
    terms = terms.withColumns(
        {"unit": normalized_weight, "n_terms": F.count("*").over(template_window)}
    )
    posting = struct("template", "license", "n_terms", "unit")
    return terms.groupBy("term", "idf").agg(collect_list(posting).alias("postings"))


def _find_best_matches(
    scanned: DataFrame, postings: DataFrame, n_templates: int, min_similarity: float
) -> DataFrame:
    """Return each file's best match as ``own``. Terms are joined only to the templates that contain them."""
    passages = scanned.select("file", explode("passages").alias("wording")).distinct()
    terms = passages.select(
        "file",
        xxhash64("wording").alias("passage"),
        inline(_term_weights(col("wording"))),
    )
    weight = col("tf") * coalesce("idf", _idf(n_templates, lit(0)))
    # Append a null posting so that the same aggregation also computes the passage's squared norm.
    padded_postings = array_append(coalesce("postings", array()), lit(None))
    dot_products = (
        terms.join(broadcast(postings), "term", "left")
        .select("file", "passage", weight.alias("weight"), inline(padded_postings))
        .groupBy("file", "passage", "template", "license", "n_terms")
        .agg(F.sum(col("weight") * coalesce("unit", "weight")).alias("product"))
    )
    squared_norm = F.max(when(isnull("template"), col("product"))).over(
        Window.partitionBy("file", "passage")
    )
    scored = dot_products.withColumn(
        "similarity", F.round(col("product") / sqrt(squared_norm), 6)
    )
    candidates = scored.filter(
        col("template").isNotNull() & (col("similarity") >= min_similarity)
    )
    best_match = F.min(
        _make_match_struct(col("license"), col("similarity"), col("n_terms"))
    )
    return candidates.groupBy("file").agg(best_match.alias("own"))


def _make_match_struct(
    license_id: Column, similarity: Column, n_terms: Column
) -> Column:
    """Build a match struct whose ascending sort order puts the best match first."""
    return struct(
        license_id.isin(ALL_RIGHTS_RESERVED, UNKNOWN_LICENSE).alias("is_last_resort"),
        (1 - similarity).alias("distance"),
        (-n_terms).cast("long").alias("brevity"),
        license_id.alias("license"),
        similarity.alias("similarity"),
        col("file.doc_id").alias("evidence_doc_id"),
    )


def _resolve_folder_licenses(files: DataFrame, stage: StageFn) -> DataFrame:
    """Return the ``inherited`` match of each folder. Ancestors are expanded per folder, not per file."""
    declared = (
        files.filter("is_license_file")
        .groupBy(col("folder").alias("ancestor"))
        .agg(F.min("own").alias("own"))
    )
    folders = files.select("folder").filter("folder.steps IS NOT NULL").distinct()
    depths = folders.select(
        "folder", explode(sequence(lit(0), size("folder.steps"))).alias("depth")
    )
    ancestor = struct(
        "folder.repo", F.slice("folder.steps", 1, col("depth")).alias("steps")
    )
    candidates = skew_join(
        stage(depths.withColumn("ancestor", ancestor)),
        declared,
        ["ancestor"],
        salt="folder",
    )
    return candidates.groupBy("folder").agg(max_by("own", "depth").alias("inherited"))
