import math
import random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.quality import (
    FEATURE_BITS,
    QualityModel,
    _extract_features,
    _fit_ordinal_regression,
)
from tests.llm.made_up import (
    check_and_collect,
    documents,
    with_colliding_columns,
    words,
)

RESULT_COLUMNS = "expected_grade", "tail_probability", "keep"


def make_text_for_grade(rng: random.Random, grade: int, n_words: int = 60) -> str:
    """Generate synthetic text, injecting symbol noise for grade 0 and a toxic word for grade 2."""
    tokens = words(rng, n_words)
    if grade == 2:
        tokens[::15] = ["dunce"] * len(tokens[::15])
    return (" ### " if grade == 0 else " ").join(tokens)


def make_ratings_df(spark, rows):
    return with_colliding_columns(spark.createDataFrame(rows, "doc_id long, grade int"))


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    rng, grades = random.Random(11), [0, 2, 5, 5] * 60
    rows = [
        (doc_id, make_text_for_grade(rng, grade)) for doc_id, grade in enumerate(grades)
    ]
    docs = documents(spark, [*rows, rows[0], (None, "no id"), (500, None)])
    edge_cases = [(0, 0), (3, 2), (None, 9), (1, None), (999, 9), (500, 0)]
    return QualityModel.train(
        docs, make_ratings_df(spark, [*enumerate(grades), *edge_cases])
    )


def test_predicts_grades_for_unseen_texts(spark, model):
    rng, grades = random.Random(12), [0, 2, 5] * 20
    rows = [(grade, make_text_for_grade(rng, grade)) for grade in grades] + [
        (2, make_text_for_grade(rng, 2, 100_000))
    ]
    graded = model.grade(documents(spark, rows), min_grade=3)
    assert (
        model.grades.tolist() == [0, 2, 5] and model.thresholds[0] < model.thresholds[1]
    )
    for grade, predicted, tail_prob, keep in check_and_collect(
        graded, "doc_id", *RESULT_COLUMNS
    ):
        assert (
            abs(predicted - grade) < 1 and 0 <= tail_prob <= 1 and keep == (grade == 5)
        )


def test_expected_grade_is_weighted_sum_of_tail_probabilities(spark, model):
    docs = documents(spark, [(1, make_text_for_grade(random.Random(13), 5) + " dunce")])
    rows = [model.grade(docs, min_grade).first() for min_grade in (0, 2, 5, 6)]
    tail_probs = [row.tail_probability for row in rows]
    assert 1 == tail_probs[0] > tail_probs[1] > tail_probs[2] > tail_probs[3] == 0
    assert rows[0].expected_grade == pytest.approx(
        2 * tail_probs[1] + 3 * tail_probs[2]
    )


def compute_grade_probabilities(
    text: str, thresholds: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Compute each grade's probability directly from the definition of the cumulative link model."""
    features, values = _extract_features(pa.array([text]))
    score = sum(
        weights[feature] * value for feature, value in zip(features.data, values)
    )
    cdf = [0, *(1 / (1 + math.exp(score - threshold)) for threshold in thresholds), 1]
    return [upper - lower for lower, upper in zip(cdf, cdf[1:])]


def test_predictions_match_reference_implementation(spark, model):
    text = make_text_for_grade(random.Random(32), 5) + " dunce ###"
    prob_0, prob_2, prob_5 = compute_grade_probabilities(
        text, model.thresholds, model.weights
    )
    actual = model.grade(documents(spark, [(1, text)]), min_grade=2).first()
    assert (actual.expected_grade, actual.tail_probability) == pytest.approx(
        (2 * prob_2 + 5 * prob_5, 1 - prob_0)
    )


def test_fit_locally_maximizes_penalized_likelihood():
    rng = random.Random(33)
    levels = np.array([0, 1, 2] * 8)
    penalty = 0.5
    texts = [
        " ".join(rng.choices("abcd"[level : level + 2] + "abcd", k=5))
        for level in levels
    ]
    thresholds, weights = _fit_ordinal_regression(
        *_extract_features(pa.array(texts)), levels, penalty, np.ones(1 << FEATURE_BITS)
    )
    fitted_params = np.append(thresholds, weights)
    active_indices = [0, 1, *(np.flatnonzero(weights) + 2)]

    def objective(params: np.ndarray) -> float:
        likelihoods = (
            compute_grade_probabilities(text, params[:2], params[2:])[level]
            for text, level in zip(texts, levels)
        )
        return (
            sum(map(math.log, likelihoods)) - penalty * np.square(params[2:]).sum() / 2
        )

    perturbations = (
        step * (np.arange(len(fitted_params)) == i)
        for i in active_indices
        for step in (-0.05, 0.05)
    )
    assert all(
        objective(fitted_params + delta) < objective(fitted_params)
        for delta in perturbations
    )


def test_grading_handles_edge_cases(spark, model):
    docs = documents(
        spark,
        [(1, None), (2, ""), (3, " \n"), (None, "the thing"), (None, "the thing")],
    )
    *blank_rows, original, duplicate = check_and_collect(
        model.grade(docs, 2), "doc_id", *RESULT_COLUMNS
    )
    assert (
        blank_rows == [(doc_id, 0, 0, False) for doc_id in (1, 2, 3)]
        and original == duplicate
    )
    assert model.grade(docs.limit(0), 2).collect() == []


def test_training_sample_respects_row_and_feature_limits(spark):
    docs = documents(
        spark, [(doc_id, f"one two three w{doc_id}") for doc_id in range(30)]
    )
    unique_ratings = make_ratings_df(spark, [(doc_id, doc_id) for doc_id in range(30)])
    row_limited_model = QualityModel.train(docs, unique_ratings, sample_rows=5)
    assert (
        len(row_limited_model.grades) == 5
        and (np.diff(row_limited_model.thresholds) > 0).all()
    )
    assert len(QualityModel.train(docs, unique_ratings, sample_features=13).grades) == 3


def test_training_on_single_grade_or_empty_data(spark):
    docs = documents(spark, [(1, "the thing")])
    graded = QualityModel.train(docs, make_ratings_df(spark, [(1, 4)])).grade(docs, 4)
    assert check_and_collect(graded, *RESULT_COLUMNS) == [(4, 1, True)]
    empty_model = QualityModel.train(docs.limit(0), make_ratings_df(spark, []))
    assert check_and_collect(empty_model.grade(docs, 4), *RESULT_COLUMNS) == [
        (None, None, False)
    ]
