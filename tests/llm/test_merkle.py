import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, sha256
from tests.support import assert_same_rows, collect_sorted_rows
from wattshed.llm.merkle import (
    fingerprint_documents,
    tree_similarity,
    diff_paragraphs,
    build_merkle_tree,
)


def reference_merkle_root(text):
    sections, previous = [], ""
    for paragraph in (text or "").split("\n"):
        leaf_hash = sha256(f"paragraph:{paragraph}")
        if not previous or paragraph.startswith("#") or leaf_hash[0] in "01":
            sections.append(["section"])
        sections[-1].append(leaf_hash)
        previous = paragraph
    return sha256(
        ":".join(["document", *[sha256(":".join(section)) for section in sections]])
    )


def test_root_hashes_match_reference_and_are_unique_per_text(frame, sample_texts):
    long_text = "\n".join(f"line {n}" for n in range(100_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "\n",
        "one\n",
        "\none",
        "a\n# b\nc\n\nd",
        long_text,
        *sample_texts.values(),
    ]
    rows = [
        (n, text, "clash")
        for n, text in [*enumerate(texts), (3, texts[3]), (None, "x")]
    ]
    roots = collect_sorted_rows(
        fingerprint_documents(frame(rows, "doc_id long, text string, tree string")),
        "doc_id",
        "tree.root",
    )
    assert_same_rows(roots, [(n, reference_merkle_root(text)) for n, text, _ in rows])
    assert len({root for _, root in roots}) == len({text or "" for _, text, _ in rows})


def test_similarity_weights_shared_paragraphs_by_length(frame):
    long_text = "\n".join(f"{n:06d}" for n in range(60_000))
    cases = [
        ("aaa\nb", "aaa\ncc", 0.5),
        ("a", "b", 0.0),
        (None, "", 1.0),
        ("", "\n", 0.0),
        (long_text, long_text[:209_999], 0.5),
    ]
    trees_df = frame(cases, "a string, b string, expected double").withColumns(
        {name: build_merkle_tree(name) for name in "ab"}
    )
    for actual, expected in trees_df.select(
        tree_similarity(col("a"), col("b")), "expected"
    ).collect():
        assert actual == pytest.approx(expected)


def test_diff_reports_added_and_removed_paragraphs(frame):
    lines = [f"paragraph {n}" for n in range(1, 201)]
    edited_lines = [*lines[:9], "inserted", *lines[9:149], "changed", *lines[150:]]
    before = [
        (1, "\n".join(lines)),
        (2, "same"),
        (2, "same"),
        (3, "gone"),
        (5, "x\ny"),
        (6, "x"),
        (None, "a"),
    ]
    after = [
        (1, "\n".join(edited_lines)),
        (2, "same"),
        (4, "new"),
        (5, "y\nx"),
        (6, "x\nx"),
        (None, "b"),
    ]
    diff_df = diff_paragraphs(
        fingerprint_documents(frame(before)), fingerprint_documents(frame(after))
    )
    assert_same_rows(
        collect_sorted_rows(diff_df, "doc_id", "change", "paragraph", "n_chars"),
        [
            (1, "added", 10, 8),
            (1, "removed", 150, 13),
            (1, "added", 151, 7),
            (3, "removed", 1, 4),
            (4, "added", 1, 3),
            (6, "added", 2, 1),
        ],
    )


def test_empty_input(frame):
    trees_df = fingerprint_documents(frame([]))
    assert trees_df.isEmpty() and diff_paragraphs(trees_df, trees_df).isEmpty()
