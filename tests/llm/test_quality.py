"""Tests for the ordinal quality model: gradients, held-out predictions and edge cases."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.building import make_df, values
from tests.llm.texts import documents, make_edge_case_rows, prose
from wardlake.llm import corpus, queries
from wardlake.llm.quality import (
    Features,
    fit_cumulative_link,
    grade_documents,
    link_gradients,
    train_quality,
)
from wardlake.llm.training import sample_labelled_docs, sigmoid

RATINGS_SCHEMA = "doc_id long, grade int"
GRADES = [1, 2, 4, 5]


def generate_rated_texts(seed, count):
    """Yield ``(doc_id, text, grade)`` rows, where lower grades contain more spam words."""
    random = Random(seed)
    for doc_id in range(count):
        num_clean_words = 30 * (doc_id % 4)
        yield doc_id, f"{prose(random, num_clean_words)} {prose(random, 90 - num_clean_words, 'BUY! $$$ WIN')}", GRADES[
            doc_id % 4
        ]


@pytest.fixture(scope="module")
def model(spark):
    rows = list(generate_rated_texts(13, 600))
    ratings = [(doc_id, grade) for doc_id, _, grade in rows] + [
        (None, 1),
        (9000, 1),
        (9003, None),
        (9007, 5),
    ]
    docs_df = documents(spark, [row[:2] for row in rows] + make_edge_case_rows())
    return train_quality(docs_df, make_df(spark, RATINGS_SCHEMA, ratings))


def test_gradients_match_finite_differences():
    levels = np.array([0, 1, 2, 3, 1])
    point = np.array([0.3, -2.0, 1.0, 0.1, 4.0, -1.0, 0.2, 1.5])

    def loss(params):
        scores = params[:5]
        thresholds = np.concatenate([[-np.inf], params[5:], [np.inf]])
        return -np.log(
            sigmoid(thresholds[levels + 1] - scores)
            - sigmoid(thresholds[levels] - scores)
        ).sum()

    numerical_gradients = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in 1e-6 * np.eye(8)
    ]
    assert np.concatenate(
        link_gradients(point[:5], point[5:], levels)
    ) == pytest.approx(numerical_gradients)


def test_grades_unseen_texts_and_selects_high_grades(spark, model):
    rows = list(generate_rated_texts(14, 200))
    graded_rows = values(
        grade_documents(documents(spark, rows, "grade int"), model, wanted_grade=4)
    )
    assert (np.diff(model.thresholds) > 0).all()
    assert (
        np.mean(
            [
                abs(prediction[1] - grade)
                for prediction, (*_, grade) in zip(graded_rows, rows)
            ]
        )
        < 0.2
    )
    assert [selected for *_, selected in graded_rows] == [
        grade >= 4 for *_, grade in rows
    ]


def test_single_informative_word_determines_grade_of_long_text():
    random = Random(15)
    grades = np.arange(600) % 3
    marker_words = ["rubbish", "flawed", ""]
    texts = pa.array(
        [
            f"{prose(random, random.randint(50, 900))} {marker_words[grade]}"
            for grade in grades
        ]
    )
    model = fit_cumulative_link(Features.of(texts[:300]), grades[:300], 0.02)
    predicted = (model.tails(texts[300:])[:, 1:] >= 0.5).sum(axis=1)
    assert (predicted == grades[300:]).mean() > 0.95


def test_grades_edge_case_rows(spark, model):
    graded_rows = values(
        grade_documents(documents(spark, make_edge_case_rows()), model, wanted_grade=2)
    )
    assert len(graded_rows) == len(make_edge_case_rows())
    assert [row[1:] for row in graded_rows[:3]] == [(1, 0, False)] * 3
    assert all(
        1 <= grade <= 5 and 0 <= tail_probability <= 1
        for _, grade, tail_probability, _ in graded_rows
    )
    assert grade_documents(documents(spark, []), model, wanted_grade=2).count() == 0


@pytest.mark.parametrize("ratings, grade", [([], 0), ([(1, 3)], 3)])
def test_prediction_is_constant_with_fewer_than_two_training_grades(
    spark, ratings, grade
):
    docs_df = documents(spark, [(1, "a text"), (2, None)])
    model = train_quality(docs_df, make_df(spark, RATINGS_SCHEMA, ratings))
    assert values(grade_documents(docs_df, model, 1), "expected_grade") == [
        grade,
        grade,
    ]


def test_sample_is_bounded_and_independent_of_row_order(spark):
    docs_df = documents(
        spark, [(doc_id, "text", doc_id % 2) for doc_id in range(900)], "grade int"
    )
    labels_df = docs_df.selectExpr("doc_id", "grade AS label")
    sample = values(sample_labelled_docs(docs_df, labels_df, 50))
    assert len(sample) == 50
    assert sample == values(
        sample_labelled_docs(docs_df.repartition(5), labels_df.repartition(2), 50)
    )


def test_query_ranks_held_out_low_quality_and_toxic_docs_lower(
    spark, larger_sample_dir
):
    graded_df = queries.quality_grades(spark, larger_sample_dir).filter("held_out")
    labels_df = corpus.table(spark, larger_sample_dir, "labels")
    grades, quality = np.array(
        values(graded_df.join(labels_df, "doc_id"), "expected_grade", "quality")
    ).T
    assert (grades[quality == 1, None] > grades[quality == 0]).mean() > 0.85
    well_formed_df = graded_df.join(labels_df.filter("quality = 1"), "doc_id")
    grades, toxic = np.array(values(well_formed_df, "expected_grade", "toxic")).T
    assert (grades[toxic == 0, None] > grades[toxic == 1]).mean() > 0.85
