from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, get, lit

from tests.llm.corpus import random_text, split_words
from tests.support import assert_same_rows, collect_sorted_rows
from wattshed.llm import queries
from wattshed.llm.mixing import apply_mixture, assign_cyclic_weights, plan_mixture

DOCS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        allocations = {
            source: (budget - sum(capped.values())) * w / sum(uncapped.values())
            for source, w in uncapped.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if allocations[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def test_sample_source_totals_are_within_half_a_document_of_targets(
    spark, sample_dir, sample_rows
):
    doc_sizes_by_source = defaultdict(dict)
    for doc_id, source, text in sample_rows("documents", "doc_id", "source", "text"):
        doc_sizes_by_source[source][doc_id] = len(split_words(text))
    source_sizes = {
        source: sum(doc_sizes.values())
        for source, doc_sizes in doc_sizes_by_source.items()
    }
    weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    targets = reference_targets(
        source_sizes, weights, 1.5 * sum(source_sizes.values()), 2
    )

    actual = {
        row.doc_id: row for row in queries.source_mixture(spark, sample_dir).collect()
    }
    for source, doc_sizes in doc_sizes_by_source.items():
        epochs = targets[source] // source_sizes[source]
        for doc_id, size in doc_sizes.items():
            assert actual[doc_id][1:4] == (
                size,
                source_sizes[source],
                pytest.approx(targets[source]),
            )
            assert actual[doc_id].taken in (epochs * size, min(epochs + 1, 2) * size)
        assert (
            abs(sum(actual[doc_id].taken for doc_id in doc_sizes) - targets[source])
            <= max(doc_sizes.values()) / 2
        )


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(frame):
    docs = frame(
        [(1, source, "") for source in ("b", None, "B", "😀", "ｚ", "", "b")],
        DOCS_SCHEMA,
    )
    assert dict(collect_sorted_rows(assign_cyclic_weights(docs, (5, 2, 1)))) == {
        "": 5,
        "B": 2,
        "b": 1,
        "ｚ": 5,
        "😀": 2,
        None: 1,
    }


def test_sampling_is_weighted_by_quality_and_independent_of_partitioning(frame):
    rows = [(n, "s", "word") for n in range(3000)]
    weights_df = frame([("s", 1.0)], WEIGHTS_SCHEMA)
    quality = get(array(lit(1.0), lit(9.0), lit(None)), (col("doc_id") % 3).cast("int"))
    sample, repartitioned_sample = (
        collect_sorted_rows(
            plan_mixture(
                frame(rows, DOCS_SCHEMA, n), weights_df, 0.1, quality=quality
            ).filter("copies > 0"),
            "doc_id",
        )
        for n in (1, 7)
    )
    group_counts = Counter(doc_id % 3 for (doc_id,) in sample)
    assert sample == repartitioned_sample and len(sample) == 300
    assert group_counts[2] == 0 and 15 < group_counts[0] < 55


def test_replicates_edge_case_rows_as_planned_and_preserves_columns(frame):
    rows = [
        (1, None, "a b", 9),
        (1, None, "a b", 9),
        (None, None, random_text(50_000, 1), 9),
        (2, None, None, 9),
        (3, "wordless", "", 9),
        (4, "unweighted", "a b c", 9),
    ]
    docs = frame(rows, f"{DOCS_SCHEMA}, copies int")
    plan_df = plan_mixture(
        docs,
        frame([(None, 1.0), ("wordless", 1.0), ("absent", 5.0)], WEIGHTS_SCHEMA),
        9,
        max_epochs=2,
    )
    assert_same_rows(
        collect_sorted_rows(plan_df, "doc_id", "size", "target", "copies"),
        [
            (1, 2, 100_004.0, 2),
            (None, 50_000, 100_004.0, 2),
            (2, 0, 100_004.0, 2),
            (3, 0, 0.0, 0),
            (4, 3, 0.0, 0),
        ],
    )
    assert_same_rows(collect_sorted_rows(apply_mixture(docs, plan_df)), rows[1:4] * 2)


def test_empty_input(frame):
    assert queries.plan_standard_mixture(frame([], DOCS_SCHEMA)).isEmpty()
