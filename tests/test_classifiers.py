"""Tests that check the classifiers against MLlib, their optimality conditions and held-out data."""

import time

import numpy as np
import pytest
from pyspark.ml import classification as mllib
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col
from starfold.operators.linear_models import LogisticRegression, RbfSvm
from tests.support import accuracy, create_examples_df


def _make_blobs(num_rows, labels, seed=0):
    rng = np.random.default_rng(seed)
    class_indices = rng.integers(len(labels), size=num_rows)
    return (
        rng.normal(size=(num_rows, 4)) + 2 * np.eye(4)[class_indices],
        np.array(labels)[class_indices],
    )


def _make_rings(num_rows, seed):
    rng = np.random.default_rng(seed)
    labels = rng.integers(2, size=num_rows)
    angle = rng.uniform(0, 2 * np.pi, num_rows)
    radius = 0.7 + labels + rng.normal(0, 0.1, num_rows)
    return np.column_stack([radius * np.cos(angle), radius * np.sin(angle)]), labels


def _collect_probabilities(predictions_df):
    rows = sorted(predictions_df.collect())
    return np.array(
        [
            [probability for _, probability in sorted(row.probabilities.items())]
            for row in rows
        ]
    )


@pytest.mark.parametrize(
    ("family", "labels"), [("multinomial", [0, 1, 2]), ("binomial", [0, 1])]
)
def test_logistic_regression_matches_mllib(spark, family, labels):
    examples_df = create_examples_df(spark, *_make_blobs(150, labels))
    predictions_df = (
        LogisticRegression(multinomial=family == "multinomial")
        .fit(examples_df)
        .predict(examples_df)
    )
    vectors_df = examples_df.coalesce(1).withColumn(
        "features", array_to_vector(col("features"))
    )
    mllib_model = mllib.LogisticRegression(
        family=family, regParam=1 / 150, standardization=False, tol=1e-10
    ).fit(vectors_df)
    expected = [
        row.probability.toArray()
        for row in mllib_model.transform(vectors_df).orderBy("row_id").collect()
    ]
    assert _collect_probabilities(predictions_df) == pytest.approx(
        np.array(expected), abs=1e-4
    )


def test_fit_raises_on_non_convergence(spark):
    with pytest.raises(ArithmeticError, match="did not converge"):
        LogisticRegression(max_iterations=1).fit(
            create_examples_df(spark, *_make_blobs(60, [0, 1]))
        )


def test_rbf_svm_separates_concentric_rings(spark):
    model = RbfSvm(landmarks=50).fit(create_examples_df(spark, *_make_rings(600, 0)))
    rows = model.predict(create_examples_df(spark, *_make_rings(300, 1))).collect()
    assert accuracy(rows) > 0.98
    assert all(row.predicted == (row.margin > 0) for row in rows)


def test_rbf_svm_approximates_exact_kernel_svm(spark):
    (features, labels), (test_features, test_labels) = _make_blobs(
        500, [0, 1]
    ), _make_blobs(500, [0, 1], seed=1)

    def rbf_kernel(points):
        return (
            np.exp(
                -((points[:, None] - features) ** 2).sum(axis=2) / (4 * features.var())
            )
            + 1
        )

    # Coordinate descent on the dual problem, with the intercept absorbed into the kernel.
    signs = 2 * labels - 1
    gram = rbf_kernel(features)
    dual = np.zeros(len(labels))
    for i in np.tile(np.arange(len(labels)), 100):
        dual[i] = np.clip(
            dual[i] + (1 - signs[i] * gram[i] @ (dual * signs)) / gram[i, i], 0, 1
        )
    exact_margins = rbf_kernel(test_features) @ (dual * signs)
    model = RbfSvm(landmarks=100).fit(create_examples_df(spark, features, labels))
    predictions_df = model.predict(
        create_examples_df(spark, test_features, test_labels)
    )
    margins = np.array([row.margin for row in sorted(predictions_df.collect())])
    assert np.mean((margins > 0) == (exact_margins > 0)) > 0.97
    assert np.abs(margins - exact_margins).mean() < 0.2
