"""Tests that feature selection on one shared copy of the data matches fitting each subset separately."""

import numpy as np
import pytest

from starfold.operators.feature_selection import backward_elimination
from starfold.operators.linear_models import LogisticRegression
from tests.support import create_examples_df, measure_shuffle_bytes


def test_backward_elimination_shares_one_shuffle_across_trials(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(2_000, 4))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.digitize(
        features @ [2.0, 0.0, 1.0, 0.5] + rng.normal(size=len(features)), [-1, 1]
    )
    steps, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: backward_elimination(create_examples_df(spark, features, labels), 4),
    )
    assert [step.dropped for step in steps] == [
        None,
        1,
        3,
        2,
    ] and shuffle_bytes < 3 * features.nbytes
    reference_model = LogisticRegression().fit(
        create_examples_df(spark, features[:, [0, 2]], labels)
    )
    assert steps[2].mean_loss == pytest.approx(reference_model.mean_losses[0], rel=1e-9)
