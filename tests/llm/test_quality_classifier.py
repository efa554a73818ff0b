import random

import numpy as np
import pytest

from crosstally.llm.quality_classifier import grade_documents, train_classifier
from tests.llm.making import (
    as_corpus,
    collect_by_id,
    make_documents,
    make_edge_case_rows,
    make_text,
    table,
)


def make_rated_text(doc_id: int) -> tuple[str, int]:
    """Return a synthetic text and its grade. Nonsense words simulate toxicity and symbols simulate low quality."""
    rng = random.Random(doc_id)
    words = make_text(doc_id, rng.choice([30, 100, 600])).split()
    if doc_id % 5 == 0:
        return (
            " ".join(
                words + rng.sample(["Zork", "blarg,", "fnord", "GRUE", "yuck"], 2)
            ),
            0,
        )
    if doc_id % 5 == 1:
        return " ".join(word + rng.choice(["###", "$$$"]) for word in words), 3
    return " ".join(words), 5


def train_test_classifier(spark, rows, ratings, **options):
    return train_classifier(
        make_documents(spark, rows),
        table(spark, ratings, doc_id="int64", grade="int32"),
        **options,
    )


@pytest.fixture(scope="module")
def rows():
    return [
        (doc_id, make_rated_text(doc_id)[0]) for doc_id in range(900)
    ] + make_edge_case_rows()


def test_grades_held_out_documents(spark, rows):
    ratings = [(doc_id, make_rated_text(doc_id)[1]) for doc_id in range(600)] + [
        (0, 5),
        (2, None),
        (None, 0),
        (99_999, 1),
    ]
    model = train_test_classifier(spark, rows, ratings, sample_size=500)
    assert (
        model.grades.tolist() == [0, 3, 5] and model.thresholds[0] < model.thresholds[1]
    )

    result = collect_by_id(
        grade_documents(make_documents(spark, rows), model, min_grade=5)
    )
    held_out = [
        (result[doc_id], make_rated_text(doc_id)[1]) for doc_id in range(600, 900)
    ]
    assert np.mean([row.kept == (grade == 5) for row, grade in held_out]) >= 0.99
    assert np.mean([abs(row.expected_grade - grade) for row, grade in held_out]) < 0.1
    assert result.keys() == as_corpus(rows).keys()
    assert all(
        0 <= row.tail_probability <= 1 and row.document.kept == "extra"
        for row in result.values()
    )
    assert result[10_000].tail_probability == result[10_002].tail_probability
    assert result[10_007].kept


@pytest.mark.parametrize(
    "ratings, expected",
    [([], (None, None, True)), ([(1, 5), (2, 5)], (5.0, 1.0, True))],
)
def test_keeps_all_documents_when_trained_without_negative_examples(
    spark, ratings, expected
):
    rows = [(1, "a"), (2, None)]
    result = grade_documents(
        make_documents(spark, rows), train_test_classifier(spark, rows, ratings), 5
    )
    assert (
        result.select("expected_grade", "tail_probability", "kept").collect()
        == [expected] * 2
    )


def test_empty_table(spark):
    assert train_test_classifier(spark, [], [(1, 0)]) is None
    model = train_test_classifier(spark, [(1, "a"), (2, "b")], [(1, 0), (2, 1)])
    assert grade_documents(make_documents(spark, []), model, 1).collect() == []
