import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import EDGE_CASE_TEXTS, random_text
from tests.support import assert_same_rows, collect_sorted_rows
from wattshed.llm import quality
from wattshed.llm.hashed_text import SparseRows
from wattshed.llm.ordinal import fit_ordinal
from wattshed.llm.queries import read_corpus_table

RATINGS_SCHEMA = "doc_id long, grade int"


@pytest.fixture(scope="module")
def marked(frame):
    """Return synthetic documents and their ratings. A single marker word indicates each grade (1, 3 or 5)."""
    grades = {n: 1 + 2 * (n % 3) for n in range(150)}
    texts = {
        n: f"{random_text(30, n)} {['poor', 'fair', 'good'][grade // 2]}"
        for n, grade in grades.items()
    }
    edge_case_ratings = [(None, 1), (0, None), (0, 5), (999, 4)]
    return frame([*texts.items(), (1, texts[1]), (None, "good")]), frame(
        [*grades.items(), *edge_case_ratings], RATINGS_SCHEMA
    )


@pytest.fixture(scope="module")
def held_out_means(spark, data_root):
    """Return a function that evaluates the model on held-out documents at a given probability threshold.

    It reports the keep rate and mean expected grade for junk, toxic and clean documents.
    """
    sf_dir = f"{data_root}/sf0.1"
    docs = read_corpus_table(spark, sf_dir)
    ratings_df = quality.grades_from_labels(read_corpus_table(spark, sf_dir, "labels"))
    model = quality.train_quality_model(docs, ratings_df.filter("doc_id % 4 > 0"))
    held_out_df = docs.join(ratings_df.filter("doc_id % 4 = 0"), "doc_id")

    def compute_means(min_probability):
        graded_df = quality.grade_documents(
            held_out_df, model, quality.CLEAN, min_probability
        )
        keep_rate = avg(col("keep").cast("int")).alias("kept")
        return (
            graded_df.groupBy("grade")
            .agg(keep_rate, avg("expected_grade"))
            .orderBy("grade")
            .collect()
        )

    return compute_means


def test_model_separates_held_out_documents_by_grade(held_out_means):
    junk, toxic, clean = held_out_means(0.5)
    assert junk.kept < 0.03 and toxic.kept < 0.3 and clean.kept > 0.98
    assert junk[2] < 0.2 < toxic[2] < 1.5 < clean[2]


def test_higher_threshold_drops_more_toxic_and_few_clean_documents(held_out_means):
    junk, toxic, clean = held_out_means(0.75)
    assert junk.kept < 0.03 and toxic.kept < 0.15 and clean.kept > 0.97


def test_fit_ordinal_recovers_known_parameters():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(8000, 3))
    weights = [1.5, -0.7, 0.0]
    thresholds = [-2.0, 0.0, 0.5, 2.5]
    ratings = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    matrix = SparseRows(*np.nonzero(features), features.ravel())
    model = fit_ordinal(matrix, ratings.astype(float), max_weights=10)
    assert model.weights == pytest.approx(
        weights, abs=0.1
    ) and model.thresholds == pytest.approx(thresholds, abs=0.1)
    assert (np.diff(model.tails(matrix, len(features))) < 0).all()


def test_grades_edge_case_rows_and_overwrites_conflicting_columns(frame, marked):
    model = quality.train_quality_model(*marked)
    assert model.grades.tolist() == [1, 3, 5]
    texts = [
        f"{random_text(30, 500 + n)} {marker}"
        for n, marker in enumerate(["Poor!", "fair", "good"])
    ]
    rows = [*enumerate([*texts, random_text(50_000, 1), *EDGE_CASE_TEXTS]), (None, "")]
    docs = frame([(*row, "x") for row in rows], "doc_id long, text string, keep string")
    graded = {
        row.doc_id: row
        for row in quality.grade_documents(docs, model, min_grade=3).collect()
    }
    assert [(round(graded[n].expected_grade), graded[n].keep) for n in range(3)] == [
        (1, False),
        (3, True),
        (5, True),
    ]
    assert all(
        1 <= row.expected_grade <= 5 and 0 <= row.tail_probability <= 1
        for row in graded.values()
    )
    assert graded[4][2:] == graded[5][2:] == graded[None][2:]
    expected = [(row.doc_id, row.text, "x") for row in graded.values() if row.keep]
    assert_same_rows(
        collect_sorted_rows(quality.filter_by_quality(docs, model, min_grade=3)),
        expected,
    )


def test_max_rows_and_max_entries_limit_training_sample(marked):
    assert len(quality.train_quality_model(*marked, max_rows=1).grades) == 1
    assert len(quality.train_quality_model(*marked, max_entries=100).grades) == 1


def test_keeps_all_documents_when_trained_without_ratings(frame):
    model = quality.train_quality_model(frame([]), frame([], RATINGS_SCHEMA))
    assert collect_sorted_rows(
        quality.grade_documents(frame([(1, "a")]), model, 1)
    ) == [(1, "a", None, None, True)]
    assert quality.filter_by_quality(frame([]), model, 1).isEmpty()
