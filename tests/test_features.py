"""Tests that check scaling, nearest neighbours and oversampling against directly computed results."""

import numpy as np
import pytest
from starfold.operators.scaling import Scaler
from starfold.sources.storage import create_local_df
from tests.support import assert_same_rows


def _nearest_neighbour_distances(features, labels):
    """Return each row's distance to its nearest neighbour in the same class."""
    distances = np.empty(len(labels))
    for i, point in enumerate(features):
        neighbour_mask = (labels == labels[i]) & (np.arange(len(labels)) != i)
        distances[i] = np.linalg.norm(features[neighbour_mask] - point, axis=1).min(
            initial=np.inf
        )
    return distances


def _make_edge_case_points():
    """Return features and labels for two large classes, a two-row class and a single-row class.

    A third of all rows are duplicates of one point, and one row is an extreme outlier.
    """
    rng = np.random.default_rng(1)
    features = np.vstack(
        [
            rng.normal(size=(400, 3)),
            np.full((200, 3), 0.25),
            [[1e4, 0, -0.0]],
            np.eye(3),
        ]
    )
    return features, np.array([0] * 300 + [1] * 100 + [0] * 201 + [2, 2, 3])


def test_scaler_uses_population_stddev_per_fit(spark):
    rows = [(1, [1.0, 0.1]), (1, [2.0, 0.1]), (1, [3.0, 0.1]), (4, [0.0, 0.0])]
    examples_df = create_local_df(spark, rows, "fit_no int, features array<double>")
    scaler = Scaler.fit(examples_df)
    expected = [
        (1, [-(1.5**0.5), 0.0]),
        (1, [0.0, 0.0]),
        (1, [1.5**0.5, 0.0]),
        (4, [0.0, 0.0]),
    ]
    assert_same_rows(scaler.transform(examples_df), expected)
    assert Scaler.from_table(scaler.to_table(spark)) == scaler
