from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, sha256
from tests.llm.test_simhash import brute_force_classes, reference_simhash
from tests.llm.test_substrings import reference_duplicate_positions
from tests.support import collect_sorted_rows
from wattshed.llm.queries import read_corpus_table
from wattshed.workspace import materialize

CONFLICTING_COLUMNS = (
    "row",
    "place",
    "spans",
    "cut",
    "n_words",
    "n_removed",
    "copies",
    "identity",
    "size",
    "keep",
    "ids",
    "col",
)
DOCS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    + " int, ".join(CONFLICTING_COLUMNS)
    + " int"
)


def test_each_stage_processes_previous_stage_output(spark, sample_dir, sample_rows):
    stage_dfs = [read_corpus_table(spark, sample_dir)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    _, filtered, near_deduped, span_deduped = (
        dict(collect_sorted_rows(df, "doc_id", "text")) for df in stage_dfs[:4]
    )

    labels = sample_rows("labels", "doc_id", "quality", "toxic")
    assert sum(doc_id in filtered for doc_id, is_good, _ in labels if not is_good) <= 1
    assert (
        sum(
            doc_id not in filtered
            for doc_id, is_good, is_toxic in labels
            if is_good and not is_toxic
        )
        <= 1
    )
    assert set(near_deduped) == set(
        brute_force_classes(
            {n: reference_simhash(text) for n, text in filtered.items()}
        ).values()
    )
    ids_with_duplicate_spans = {
        doc_id for doc_id, _ in reference_duplicate_positions(near_deduped, 20)
    }
    assert {
        doc_id
        for doc_id, text in near_deduped.items()
        if span_deduped.get(doc_id) != text
    } == ids_with_duplicate_spans
    assert stage_dfs[3].filter("n_chars != length(text)").isEmpty()

    copy_counts = Counter(
        (doc_id, sha256(text))
        for doc_id, text in collect_sorted_rows(stage_dfs[4], "doc_id", "text")
    )
    assert set(copy_counts.values()) == {1, 2} and set(copy_counts) <= {
        (doc_id, sha256(text)) for doc_id, text in span_deduped.items()
    }
    assert (
        Counter(
            collect_sorted_rows(
                corpus_pipeline.run(spark, sample_dir), "doc_id", "decoded_sha256"
            )
        )
        == copy_counts
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_handle_edge_case_rows_and_empty_input(spark, sample_dir, frame, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    texts = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(20_000, 1), random_text(50, 1)]),
        (3, "one"),
        (None, None),
    ]
    docs = frame(
        [
            (n, text, None, None, None, *[7] * len(CONFLICTING_COLUMNS))
            for n, text in texts
        ],
        DOCS_SCHEMA,
    )
    result_df = stage(spark, docs, sample_dir)
    if stage is corpus_pipeline.encode_tokens:
        assert result_df.count() == len(texts)
    else:
        assert result_df.dtypes == docs.dtypes and set(
            collect_sorted_rows(result_df, *CONFLICTING_COLUMNS)
        ) == {(7,) * len(CONFLICTING_COLUMNS)}
    assert stage(spark, frame([], DOCS_SCHEMA), sample_dir).isEmpty()
