"""Document quality scoring and filtering with ordinal regression on hashed text features."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    size,
    when,
    xxhash64,
)

from wattshed.llm.batches import map_slices, release_memory
from wattshed.llm.hashed_text import SparseRows, extract_hashed_features
from wattshed.llm.ordinal import OrdinalModel, fit_ordinal
from wattshed.llm.staging import staging

JUNK, TOXIC, CLEAN = 0, 1, 2


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Map 0/1 ``quality`` and ``toxic`` flags to a grade: junk, high quality but toxic, or clean. Null if unknown."""
    toxicity_grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, CLEAN)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, toxicity_grade)
    return labels.select("doc_id", grade.alias("grade"))


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = 10_000,
    max_entries: int = 6_000_000,
    max_weights: int = 128,
) -> OrdinalModel:
    """Fit the model to the documents that have a numeric ``grade`` in ``ratings``.

    Feature hashing runs on the executors. To bound driver memory, rated documents are sampled in order of their
    hashed ids, up to ``max_rows`` documents and ``max_entries`` nonzero features. Ratings without an id, a grade or
    a matching document are ignored. Duplicate ids resolve to the lowest grade and the greatest text.
    """

    @arrow_udf("array<struct<feature: int, value: float>>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return map_slices(_extract_feature_lists, texts)

    sample_order = [xxhash64("doc_id"), col("doc_id")]
    with staging(docs.sparkSession) as stage:
        labels = ratings.select("doc_id", col("grade").cast("double")).dropna()
        labels = labels.groupBy("doc_id").agg(F.min("grade").alias("grade"))
        sampled_labels = (
            labels.join(docs.select("doc_id").distinct(), "doc_id")
            .orderBy(*sample_order)
            .limit(max_rows)
        )
        texts = docs.select("doc_id", "text").join(
            broadcast(stage(sampled_labels)), "doc_id"
        )
        texts = texts.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
        featurized = stage(
            texts.select("doc_id", "grade", extract_features("text").alias("entries"))
        )
        sizes = featurized.select("doc_id", size("entries").alias("size"))
        within_limit = sizes.withColumn(
            "total", F.sum("size").over(Window.orderBy(*sample_order))
        ).filter(f"total <= {max_entries}")
        sample = (
            featurized.join(broadcast(within_limit), "doc_id", "left_semi")
            .toArrow()
            .sort_by("doc_id")
        )
    feature_lists = sample["entries"].combine_chunks()
    grades = sample["grade"].to_numpy()
    del sample
    release_memory()
    features, values = (field.to_numpy() for field in feature_lists.flatten().flatten())
    rows = np.repeat(
        np.arange(len(feature_lists), dtype=np.int32),
        feature_lists.value_lengths().to_numpy(),
    )
    return fit_ordinal(
        SparseRows(rows, features.view(np.uint32), values), grades, max_weights
    )


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (P(grade >= ``min_grade``)) and ``keep`` to every row.

    ``keep`` is true if that probability is at least ``min_probability``. Null text is scored as an empty string. A
    model trained on no ratings returns null for both scores and keeps every row.

    If keeping a bad document costs c times as much as dropping a good one, set ``min_probability`` to c / (c + 1).
    """
    prediction = _prediction_column(model, min_grade)
    return docs.withColumns(
        {
            "expected_grade": prediction["expected_grade"],
            "tail_probability": prediction["tail_probability"],
            "keep": _passes_threshold(prediction, min_probability),
        }
    )


def filter_by_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that ``grade_documents`` would flag as ``keep``, with the input schema unchanged."""
    return docs.filter(
        _passes_threshold(_prediction_column(model, min_grade), min_probability)
    )


def _prediction_column(model: OrdinalModel, min_grade: float) -> Column:
    schema = "struct<expected_grade: double, tail_probability: double>"

    @arrow_udf(schema)
    def predict(texts: pa.Array) -> pa.Array:
        return map_slices(partial(_predict_grades, model, min_grade), texts)

    return predict("text") if len(model.grades) else lit(None).cast(schema)


def _passes_threshold(prediction: Column, min_probability: float) -> Column:
    return coalesce(prediction["tail_probability"] >= min_probability, lit(True))


def _predict_grades(model: OrdinalModel, min_grade: float, texts: pa.Array) -> pa.Array:
    probabilities = -np.diff(
        model.tails(extract_hashed_features(texts), len(texts)), append=0
    )
    fields = [
        pa.array(probabilities @ model.grades),
        pa.array(probabilities @ (model.grades >= min_grade)),
    ]
    return pa.StructArray.from_arrays(fields, ["expected_grade", "tail_probability"])


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    matrix = extract_hashed_features(texts)
    order = np.argsort(matrix.rows, kind="stable")
    fields = [
        pa.array(matrix.features[order].astype(np.int32)),
        pa.array(matrix.values[order].astype(np.float32)),
    ]
    offsets = np.searchsorted(matrix.rows[order], np.arange(len(texts) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["feature", "value"])
    )
