"""NumPy and pandas reference implementations used to verify the library's models."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def collect_factors_and_bias(entities_df: DataFrame) -> dict[int, list[float]]:
    """Map each user or movie ID to its latent factors followed by its bias."""
    return {row[1]: [*row.factors, row.bias] for row in entities_df.collect()}


def _compute_similarity(left: np.ndarray, right: np.ndarray, measure: str) -> float:
    both_present = ~np.isnan(left + right)
    x, y = left[both_present], right[both_present]
    if measure == "pearson":
        x, y = len(x) * x - x.sum(), len(y) * y - y.sum()
    return round(x @ y / (np.sqrt((x @ x) * (y @ y)) or np.inf), 9)


def fit_reference_logistic(
    train: np.ndarray, labels: np.ndarray, test: np.ndarray, multinomial: bool
) -> tuple[float, np.ndarray]:
    """Return the minimum L2-regularized log loss per training row and the test rows' class probabilities.

    Standardizes the features, then runs gradient descent preconditioned by a fixed Hessian bound until convergence.
    """
    means = train.mean(axis=0)
    stddevs = np.where(np.ptp(train, axis=0), train.std(axis=0), 1)
    x_train, x_test = (
        np.column_stack([(rows - means) / stddevs, np.ones(len(rows))])
        for rows in (train, test)
    )
    one_hot = labels[:, None] == np.unique(labels)
    penalty_mask = np.append(np.ones(train.shape[1]), 0)[:, None]
    trainable_mask = np.arange(one_hot.shape[1]) >= (0 if multinomial else 1)
    preconditioner = np.linalg.inv(
        x_train.T @ x_train / 2 + np.diag(penalty_mask[:, 0])
    )

    def predict_proba(rows: np.ndarray) -> np.ndarray:
        return np.exp(
            rows @ weights - np.logaddexp.reduce(rows @ weights, axis=1, keepdims=True)
        )

    weights, step = np.zeros((x_train.shape[1], one_hot.shape[1])), np.inf
    while np.abs(step).max() > 1e-7:
        step = (
            preconditioner
            @ (x_train.T @ (predict_proba(x_train) - one_hot) + penalty_mask * weights)
            * trainable_mask
        )
        weights -= step
    loss = (penalty_mask * weights**2).sum() / 2 - np.log(
        predict_proba(x_train)[one_hot]
    ).sum()
    return loss / len(train), predict_proba(x_test)
