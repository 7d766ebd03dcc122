"""Merkle trees over the paragraphs and sections of a text, used to test equality and locate edits.

Paragraphs are delimited by line feeds. A section starts at a heading (``#``), after an empty paragraph, and at
about one paragraph in eight, selected by hash. This content-defined chunking keeps an insertion into
unstructured text from shifting later section boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_union,
    coalesce,
    concat,
    concat_ws,
    count,
    flatten,
    get,
    length,
    lit,
    max_by,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from wattshed.functions.evaluation import let


def build_merkle_tree(text: Column | str) -> Column:
    """Build a struct of ``root`` and ``sections``, each with ``digest``, ``first_paragraph`` and ``paragraphs``.

    Digests are hex-encoded SHA-256, domain-separated by tree level. Text is not normalized, so roots are equal if
    and only if the texts are. Null is treated as empty text.
    """
    leaves = transform(split(coalesce(text, lit("")), "\n"), _build_leaf)
    return let(
        let(leaves, _build_sections),
        lambda sections: struct(
            _parent_digest("document", sections).alias("root"),
            sections.alias("sections"),
        ),
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return 1 for equal roots, otherwise the Jaccard similarity of the paragraphs, weighted by character count."""

    def weighted_jaccard(leaves: Column, other_leaves: Column) -> Column:
        return try_divide(
            _sum_leaf_chars(array_intersect(leaves, other_leaves)),
            _sum_leaf_chars(array_union(leaves, other_leaves)),
        )

    overlap = let(
        _encode_leaves(tree),
        lambda leaves: let(
            _encode_leaves(other),
            lambda other_leaves: weighted_jaccard(leaves, other_leaves),
        ),
    )
    return when(tree["root"] == other["root"], 1.0).otherwise(
        coalesce(overlap, lit(0.0))
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``tree`` for every row, including duplicates and rows with a null id."""
    return docs.select("doc_id", build_merkle_tree("text").alias("tree"))


def diff_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Find the paragraphs that differ between two outputs of ``fingerprint_documents``, without reading any text.

    Returns ``doc_id``, ``change`` (``removed`` or ``added``), and the ``section``, ``paragraph`` (both 1-based) and
    ``n_chars`` from the version containing the paragraph. Only roots and sections that differ are expanded. Moved
    paragraphs are not reported; among duplicate paragraphs, the last occurrences are the unmatched ones. A document
    present on only one side is reported as entirely removed or added. Rows with a null id are ignored, and
    duplicate ids resolve to the tree with the greatest root.
    """
    sides = [
        trees.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(max_by("tree", "tree.root").alias(name))
        for trees, name in ((before, "removed"), (after, "added"))
    ]
    changed = (
        sides[0]
        .join(sides[1], "doc_id", "full")
        .filter("removed.root IS DISTINCT FROM added.root")
    )
    trees = changed.unpivot("doc_id", ["removed", "added"], "change", "tree")
    sections = trees.select("doc_id", "change", posexplode("tree.sections"))
    sections = _find_unmatched_nodes(
        sections.selectExpr("doc_id", "change", "pos + 1 AS section", "col.*"),
        "section",
    )
    leaves = sections.select(
        "doc_id", "change", "section", "first_paragraph", posexplode("paragraphs")
    )
    leaves = leaves.selectExpr(
        "doc_id", "change", "section", "first_paragraph + pos AS paragraph", "col.*"
    )
    return _find_unmatched_nodes(leaves, "paragraph").select(
        "doc_id", "change", "section", "paragraph", "n_chars"
    )


def _build_leaf(paragraph: Column) -> Column:
    return struct(
        sha2(concat(lit("paragraph:"), paragraph), 256).alias("digest"),
        length(paragraph).alias("n_chars"),
        paragraph.startswith("#").alias("is_heading"),
    )


def _parent_digest(level: str, children: Column) -> Column:
    return sha2(concat_ws(":", lit(level), children["digest"]), 256)


def _build_sections(leaves: Column) -> Column:
    def is_section_start(position: Column) -> Column:
        leaf = get(leaves, position - 1)
        previous = get(leaves, position - 2)
        return (
            (position == 1)
            | leaf["is_heading"]
            | (previous["n_chars"] == 0)
            | (leaf["digest"] < "2")
        )

    def build_section(start: Column, next_start: Column) -> Column:
        return let(
            F.slice(leaves, start, coalesce(next_start, size(leaves) + 1) - start),
            lambda children: struct(
                _parent_digest("section", children).alias("digest"),
                start.alias("first_paragraph"),
                children.alias("paragraphs"),
            ),
        )

    return let(
        F.filter(sequence(lit(1), size(leaves)), is_section_start),
        lambda starts: transform(
            starts, lambda start, i: build_section(start, get(starts, i + 1))
        ),
    )


def _encode_leaves(tree: Column) -> Column:
    """Encode leaves as ``<n_chars>:<digest>``, because Spark intersects strings by hashing but structs pairwise."""
    leaves = flatten(tree["sections"]["paragraphs"])
    return transform(
        leaves, lambda leaf: concat_ws(":", leaf["n_chars"], leaf["digest"])
    )


def _sum_leaf_chars(encoded_leaves: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        encoded_leaves,
        zero,
        lambda acc, leaf: acc + substring_index(leaf, ":", 1).cast("long"),
    )


def _find_unmatched_nodes(nodes: DataFrame, position_col: str) -> DataFrame:
    """Return the nodes left after pairing the n-th occurrence of each digest on one side with the n-th on the other."""
    digest_window = Window.partitionBy("doc_id", "digest")
    side_window = Window.partitionBy("doc_id", "digest", "change")
    other_side_count = count("*").over(digest_window) - count("*").over(side_window)
    is_unmatched = (
        row_number().over(side_window.orderBy(position_col)) > other_side_count
    )
    return (
        nodes.repartition("doc_id")
        .withColumn("surplus", is_unmatched)
        .filter("surplus")
        .drop("surplus")
    )
