"""Document quality grading with an ordinal regression model trained on a bounded sample of rated documents."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.llm import arrays
from crosstally.llm.batches import (
    map_batches,
    prepare_workers,
    slice_bounds,
    slice_text_batches,
)
from crosstally.llm.corpus import deduplicate_by_doc_id, select_texts
from crosstally.llm.ordinal import OrdinalModel, fit_ordinal, lookup_features
from crosstally.llm.text_features import extract_hashed_features
from crosstally.storage.scratch import materialize, short_lived_steps

# Maximum number of feature weights in a model.
MAX_FEATURES = 1 << 16

_EXAMPLE_SCHEMA = pa.schema(
    {"text_hash": pa.int64(), "grade": pa.int64(), "features": pa.list_(pa.int32())}
)


def train_classifier(
    docs: DataFrame, ratings: DataFrame, sample_size: int = 20_000, penalty: float = 0.3
) -> OrdinalModel | None:
    """Train a model on at most ``sample_size`` rated documents, sampled by a hash of ``doc_id``.

    ``ratings`` has ``doc_id`` and an integer ``grade``, where higher is better. Null grades and ratings of unknown
    documents are ignored, a document with several ratings gets the lowest, and examples are deduplicated by text and
    grade. Returns ``None`` if no document is rated. ``penalty`` is the L1 regularisation strength.

    Feature selection runs in Spark, so only selected features are collected to the driver, regardless of text length.
    """
    corpus = select_texts(docs)
    sampled_ratings = (
        ratings.filter(F.col("grade").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("grade").cast("long").alias("grade"))
        .join(corpus, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_size)
    )
    rated_docs = corpus.join(F.broadcast(sampled_ratings), "doc_id").select(
        F.xxhash64("text").alias("text_hash"), "grade", "text"
    )
    with short_lived_steps():
        examples = materialize(
            map_batches(rated_docs, _featurize_batches, _EXAMPLE_SCHEMA).dropDuplicates(
                ["text_hash", "grade"]
            )
        )
        if examples.isEmpty():
            return None
        train_table = map_batches(
            examples,
            partial(
                _filter_to_vocabulary, vocabulary=_select_informative_features(examples)
            ),
            _EXAMPLE_SCHEMA,
        ).toArrow()
    train_table = train_table.sort_by(
        [("text_hash", "ascending"), ("grade", "ascending")]
    )
    return fit_ordinal(
        *_flatten_lists(train_table["features"].combine_chunks()),
        train_table["grade"].to_numpy(),
        penalty,
    )


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id, expected_grade, tail_probability, kept`` per document, with its input row as ``document``.

    ``tail_probability`` is ``P(grade >= min_grade)``, and a document is kept if it is at least ``min_probability``.
    Without a model, both scores are null and all documents are kept. A null or empty text has no features and is graded
    by the model's thresholds alone. No shuffle is needed. See :mod:`crosstally.llm.corpus` for input edge cases.
    """
    prediction_schema = "expected_grade double, tail_probability double"

    @F.arrow_udf(prediction_schema)
    def predict_grades(texts: pa.Array) -> pa.Array:
        batch_probs = [
            model.probabilities(*extract_hashed_features(texts[start:stop]))
            for start, stop in slice_bounds(texts)
        ]
        probs = np.vstack([np.empty((0, len(model.grades))), *batch_probs])
        scores = [probs @ model.grades, probs[:, model.grades >= min_grade].sum(axis=1)]
        return pa.StructArray.from_arrays(
            scores, ["expected_grade", "tail_probability"]
        )

    prepare_workers(docs.sparkSession)
    prediction = (
        predict_grades(F.coalesce("text", F.lit("")))
        if model
        else F.lit(None).cast(f"struct<{prediction_schema}>")
    )
    return (
        deduplicate_by_doc_id(docs)
        .select("doc_id", F.struct("*").alias("document"), prediction.alias("graded"))
        .select("doc_id", "graded.*", "document")
        .withColumn(
            "kept",
            F.coalesce(F.col("tail_probability") >= min_probability, F.lit(True)),
        )
    )


def _select_informative_features(examples: DataFrame) -> np.ndarray:
    """Select the top features whose log-likelihood gain exceeds the penalty for an extra parameter."""
    grade_counts = dict(examples.groupBy("grade").count().collect())
    n_examples = sum(grade_counts.values())

    def log_likelihood_gain(grade: int) -> Column:
        observed = F.count_if(F.col("grade") == grade)
        expected = F.count("*") * grade_counts[grade] / n_examples
        return F.zeroifnull(observed * F.log(observed / expected))

    feature_gains = (
        examples.select("grade", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(
            F.count("*").alias("texts"),
            sum(map(log_likelihood_gain, sorted(grade_counts))).alias("gain"),
        )
        .filter((F.col("texts") > 1) & (F.col("gain") > math.log(n_examples)))
    )
    return (
        feature_gains.orderBy(F.desc("gain"), "feature")
        .limit(MAX_FEATURES)
        .toArrow()["feature"]
        .to_numpy()
    )


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        _with_features(batch, *extract_hashed_features(batch["text"]))
        for batch in slice_text_batches(batches)
    )


def _filter_to_vocabulary(
    batches: Iterable[pa.RecordBatch], vocabulary: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vocab_indices, bounds = lookup_features(
            vocabulary, *_flatten_lists(batch["features"])
        )
        yield _with_features(batch, vocabulary[vocab_indices], bounds)


def _with_features(
    batch: pa.RecordBatch, features: np.ndarray, bounds: np.ndarray
) -> pa.RecordBatch:
    feature_lists = pa.ListArray.from_arrays(bounds.astype(np.int32), features)
    return pa.record_batch(
        [batch["text_hash"], batch["grade"], feature_lists], _EXAMPLE_SCHEMA
    )


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), arrays.counts_to_bounds(
        lists.value_lengths().to_numpy()
    )
