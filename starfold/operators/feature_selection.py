"""Feature selection for logistic regression by backward elimination."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, get, lit, transform

from starfold.operators.fits import FIT_COLUMN, lookup_by_fit
from starfold.operators.label_metrics import overall_scores
from starfold.operators.linear_models import LogisticModel, LogisticRegression
from starfold.operators.scaling import Scaler
from starfold.session import run_concurrently

# Losses within this relative tolerance differ only by rounding error and count as tied.
_TIE_TOLERANCE = 1e-14


class EliminationStep(NamedTuple):
    """One step's ``dropped`` feature (if any), its ``kept`` features, and the selected ``fit`` among its ``trials``."""

    dropped: int | None
    kept: list[int]
    scaler: Scaler
    trials: LogisticModel
    fit: int

    @property
    def mean_loss(self) -> float:
        """The selected model's mean regularized training loss."""
        return self.trials.mean_losses[self.fit]


def _expand_feature_subsets(
    df: DataFrame, subsets: Mapping[int, list[int]]
) -> DataFrame:
    """Replicate each row once per fit, keeping only that fit's features."""
    selected_features = transform(
        lookup_by_fit(subsets, "array<int>"), lambda index: get("features", index)
    )
    return df.withColumn(FIT_COLUMN, explode(lit(list(subsets)))).withColumn(
        "features", selected_features
    )


def backward_elimination(
    train_df: DataFrame, num_features: int
) -> list[EliminationStep]:
    """Reduce ``num_features`` features to one, at each step dropping the feature whose removal gives the lowest loss.

    All candidate models read one copy of the data, and those in the same step share their passes over it.
    On a tie, the feature with the lower index is dropped. Empty input produces no steps.
    """
    scaler = Scaler.fit(train_df)
    if not scaler.means:
        return []
    steps, subsets, best_fit = [], {num_features: list(range(num_features))}, None
    with LogisticRegression().on_subsets(scaler.transform(train_df)) as fit_subsets:
        while len(steps) < num_features:
            trials = fit_subsets(subsets, within=best_fit)
            min_loss = min(trials.mean_losses.values())
            best_fit = next(
                fit
                for fit in subsets
                if trials.mean_losses[fit] <= min_loss * (1 + _TIE_TOLERANCE)
            )
            remaining = subsets[best_fit]
            steps.append(
                EliminationStep(
                    best_fit if steps else None, remaining, scaler, trials, best_fit
                )
            )
            subsets = {
                dropped: [feature for feature in remaining if feature != dropped]
                for dropped in remaining
            }
    return steps


def evaluate_step_accuracies(
    steps: Sequence[EliminationStep], test_df: DataFrame
) -> list[float | None]:
    """Return the test accuracy of each step's model, or None for each if the test set is empty."""

    def compute_accuracy(step: EliminationStep) -> float | None:
        predictions = step.trials.predict(
            _expand_feature_subsets(
                step.scaler.transform(test_df), {step.fit: step.kept}
            )
        )
        return overall_scores(predictions, []).first().accuracy

    return run_concurrently(test_df.sparkSession, compute_accuracy, steps)
