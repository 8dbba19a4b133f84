"""Tests for the ordinal quality classifier: gradient, held-out accuracy and training sample limits."""

import random
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from nightrate.llm.ordinal import OrdinalModel, SparseRows, build_penalised_loss
from nightrate.llm.quality_classifier import (
    ClassifierSettings,
    fit_quality_model,
    score_quality,
)
from nightrate.llm.queries import quality_grades
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_docs_df,
    make_documents,
    generate_text,
    read_rows,
)
from tests.support.compare import to_sorted_tuples
from tests.support.tables import make_df

RATINGS_SCHEMA = "doc_id long, grade int"


def dense_to_sparse_rows(matrix):
    n_rows, n_columns = matrix.shape
    columns = np.tile(np.arange(n_columns), n_rows)
    return SparseRows(np.arange(n_rows + 1) * n_columns, columns, matrix.ravel())


def graded(number):
    """Generate a text of grade `number % 4`, where lower grades contain more spam words."""
    rng = random.Random(number)
    spam_fraction = (0.5, 0.2, 0.06, 0)[number % 4]
    return " ".join(
        "buy" if rng.random() < spam_fraction else word
        for word in generate_text(number, 300).split()
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    objective = build_penalised_loss(
        dense_to_sparse_rows(rng.normal(size=(40, 3))), np.arange(40) % 4, 3, 0.1
    )
    params = rng.normal(size=6)
    steps = 1e-6 * np.eye(6)
    numerical_gradient = [
        (objective(params + step)[0] - objective(params - step)[0]) / 2e-6
        for step in steps
    ]
    assert objective(params)[1] == pytest.approx(numerical_gradient, abs=1e-6)


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 3))
    levels = np.searchsorted(
        [-1, 0.5, 2], features @ [2, -1, 0] + rng.logistic(size=20_000)
    )
    model = OrdinalModel.fit(
        dense_to_sparse_rows(features), np.array([1, 2, 4, 5])[levels], 3, 1e-5, 2
    )
    assert model.weights == pytest.approx([2, -1, 0], abs=0.06)
    assert model.thresholds == pytest.approx([-1, 0.5, 2], abs=0.06)
    assert model.expected_grade(np.array([[1, 1, 0.5, 0]])) == pytest.approx([3])


def test_grades_are_accurate_for_unseen_texts_and_in_range_for_edge_cases(spark):
    docs_df = make_docs_df(
        spark,
        make_documents(
            [*map(graded, range(400)), *EDGE_CASE_TEXTS, generate_text(0, 70_000)]
        ),
    )
    ratings = [(n, n % 4) for n in range(300)] * 2 + [(None, 0), (301, None), (9999, 7)]
    model = fit_quality_model(docs_df, make_df(spark, RATINGS_SCHEMA, ratings))
    rows = index_by_id(score_quality(docs_df, model, min_grade=2))
    assert model.grades.tolist() == [0, 1, 2, 3]
    assert fmean(abs(rows[n]["expected_grade"] - n % 4) for n in range(300, 400)) < 0.1
    assert all(rows[n]["kept"] == (n % 4 >= 2) for n in range(300, 400))
    for row in rows.values():
        assert 0 <= row["expected_grade"] <= 3 and 0 <= row["tail_probability"] <= 1
    assert rows[400]["expected_grade"] == rows[401]["expected_grade"]


def test_predictions_match_held_out_ratings_on_medium_dataset(spark, medium_data):
    rows = index_by_id(quality_grades(spark, medium_data))
    kept_by_grade = defaultdict(list)
    for label in read_rows(medium_data, "labels"):
        if rows[label["doc_id"]]["held_out"]:
            kept_by_grade[label["quality"] * (2 - label["toxic"])].append(
                rows[label["doc_id"]]["kept"]
            )
    assert (
        fmean(kept_by_grade[0]) < 0.1
        and fmean(kept_by_grade[1]) < 0.5
        and fmean(kept_by_grade[2]) > 0.95
    )


@pytest.mark.parametrize(
    ("bounds", "n_rows"),
    [({"max_training_rows": 7}, 7), ({"max_training_values": 41}, 10)],
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bounds, n_rows):
    monkeypatch.setattr(OrdinalModel, "fit", lambda rows, ratings, *args: len(ratings))
    docs_df = make_docs_df(spark, make_documents(["word"] * 30), 1)
    ratings_df = make_df(spark, RATINGS_SCHEMA, [(n, n % 2) for n in range(90)])
    assert (
        fit_quality_model(
            docs_df, ratings_df, ClassifierSettings(n_features=16, **bounds)
        )
        == n_rows
    )


def test_single_grade_predicts_constant_and_empty_ratings_keep_all_docs(spark):
    docs_df = make_docs_df(spark, make_documents(["text"]), 1)

    def fit_and_score(ratings, min_grade):
        model = fit_quality_model(docs_df, make_df(spark, RATINGS_SCHEMA, ratings))
        return to_sorted_tuples(score_quality(docs_df, model, min_grade))[0][-3:]

    assert fit_and_score([(0, 3)], 4) == (3.0, 0.0, False)
    assert fit_and_score([], 4) == (None, None, True)
