"""Logistic regression and a kernel support vector machine, with support for training multiple fits at once.

Both take examples with ``row_id``, ``features`` and an integer ``label``, and expect standardized
features. The fitted models are small, and score batch and streaming DataFrames without a shuffle.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    col,
    count,
    explode,
    get,
    map_from_arrays,
    var_pop,
    when,
)

from starfold.functions.seeded import DEFAULT_SEED, uniform
from starfold.operators.fits import FIT_COLUMN, lookup_by_fit, with_fit_number
from starfold.operators.newton import Descent, minimize, minimizer
from starfold.operators.ranking import top_k_per_group
from starfold.operators.splits import class_sizes, class_sizes_per_fit
from starfold.operators.tiles import from_matrix, to_matrix
from starfold.sources.storage import TableStore, create_local_df


def _with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def _row_dot_products(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute ``rows @ others.T`` with results independent of row position, which BLAS does not guarantee."""
    return np.einsum("nd,md->nm", rows, others)


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _score_per_fit(score_fn: Callable[[int, np.ndarray], np.ndarray]) -> Column:
    """Return a column of score arrays, computed by calling ``score_fn`` with each fit number and its feature matrix."""

    @arrow_udf("array<double>")
    def scores(fit_column: pa.Array, feature_column: pa.Array) -> pa.Array:
        fits = fit_column.to_numpy()
        features = to_matrix(feature_column)
        scores_by_fit = [
            from_matrix(score_fn(fit, features[fits == fit]))
            for fit in np.unique(fits).tolist()
        ]
        return pa.concat_arrays(scores_by_fit).take(
            np.argsort(np.argsort(fits, kind="stable"))
        )

    return scores(FIT_COLUMN, "features")


def _filter_by_fits(rows: DataFrame, fits: list[int]) -> DataFrame:
    return with_fit_number(rows).filter(col(FIT_COLUMN).isin(fits))


@dataclass(frozen=True)
class _LogLoss:
    """Summed softmax log loss. The logits of the first ``pinned`` classes are fixed at 0."""

    class_sizes: dict[int, int]
    width: int
    pinned: int
    strength: float
    tolerance: float = 1e-10

    def matrix(self, weights: np.ndarray) -> np.ndarray:
        free_weights = weights.reshape(-1, self.width + 1)
        return np.vstack([np.zeros((self.pinned, self.width + 1)), free_weights])

    def start(self) -> np.ndarray:
        log_sizes = np.log(list(self.class_sizes.values()))
        weights = np.zeros((len(log_sizes), self.width + 1))
        weights[:, -1] = log_sizes - log_sizes[0]
        return weights[self.pinned :].ravel()

    def penalty(self) -> np.ndarray:
        return np.diag(
            np.tile(
                [self.strength] * self.width + [0.0],
                len(self.class_sizes) - self.pinned,
            )
        )

    def sums(
        self, weights: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> tuple:
        inputs = _with_intercept(features)
        one_hot = labels[:, None] == np.array(list(self.class_sizes))
        log_probs = _log_softmax(inputs @ self.matrix(weights).T)
        probs = np.exp(log_probs)[:, self.pinned :]
        gradient = (probs - one_hot[:, self.pinned :]).T @ inputs
        weighted_inputs = (probs[:, :, None] * inputs[:, None, :]).reshape(
            len(inputs), -1
        )
        same_class_mask = np.kron(
            np.eye(probs.shape[1]), np.ones((self.width + 1, self.width + 1))
        )
        hessian = (
            same_class_mask * np.tile(weighted_inputs.T @ inputs, probs.shape[1])
            - weighted_inputs.T @ weighted_inputs
        )
        return -log_probs[one_hot].sum(), gradient.ravel(), hessian


@dataclass(frozen=True)
class _FeatureSubsetLoss(_LogLoss):
    """Log loss over the feature indices in ``kept``, optionally warm-started from the weights in ``guess``."""

    kept: Sequence[int] = ()
    guess: np.ndarray | None = None

    def start(self) -> np.ndarray:
        return super().start() if self.guess is None else self.guess

    def sums(
        self, weights: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> tuple:
        return super().sums(weights, features[:, self.kept], labels)

    def weights_of(self, feature_indices: Sequence[int]) -> np.ndarray:
        """Return a boolean mask selecting the intercepts and the weights of the given features."""
        return np.tile(
            [*np.isin(self.kept, feature_indices), True],
            len(self.class_sizes) - self.pinned,
        )


@dataclass(frozen=True)
class LogisticModel:
    """Class labels and weights per fit. Each class has its feature weights followed by its intercept.

    ``mean_losses`` holds each fit's final regularized loss divided by its number of training rows.
    """

    classes: dict[int, list[int]]
    weights: dict[int, np.ndarray]
    mean_losses: dict[int, float]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``probabilities``, a map keyed by label, and the most probable label as ``predicted``."""
        weights = self.weights
        probs = _score_per_fit(
            lambda fit, x: np.exp(
                _log_softmax(_row_dot_products(_with_intercept(x), weights[fit]))
            )
        )
        scored = _filter_by_fits(rows, list(weights)).withColumn("chances", probs)
        return scored.select(
            *rows.columns,
            *prediction_columns(
                lookup_by_fit(self.classes, "array<int>"), col("chances")
            ),
        )

    def to_table(self, store: TableStore) -> DataFrame:
        """Serialize the model to a DataFrame with one row per fit and class."""
        rows = [
            (
                fit,
                label,
                weights[:-1].tolist(),
                float(weights[-1]),
                self.mean_losses[fit],
            )
            for fit, classes in self.classes.items()
            for label, weights in zip(classes, self.weights[fit], strict=True)
        ]
        schema = f"{FIT_COLUMN} int, label int, weights array<double>, intercept double, mean_loss double"
        return create_local_df(store.spark, rows, schema)

    @classmethod
    def from_table(cls, table: DataFrame, store: TableStore) -> "LogisticModel":
        """Load a model from the output of `to_table`."""
        classes = defaultdict(list)
        weights = defaultdict(list)
        losses = {}
        for row in sorted(table.collect(), key=lambda row: row.label):
            classes[row[FIT_COLUMN]].append(row.label)
            weights[row[FIT_COLUMN]].append([*row.weights, row.intercept])
            losses[row[FIT_COLUMN]] = row.mean_loss
        return cls(
            dict(classes),
            {fit: np.array(matrix) for fit, matrix in weights.items()},
            losses,
        )


def prediction_columns(classes: Column, probs: Column) -> list[Column]:
    """Build ``predicted`` and ``probabilities`` from sorted classes and their probabilities. Lower labels win ties."""
    best_position = array_position(probs, array_max(probs)).cast("int")
    return [
        get(classes, best_position - 1).alias("predicted"),
        map_from_arrays(classes, probs).alias("probabilities"),
    ]


def _build_logistic_model(results: Mapping[int, Descent]) -> LogisticModel:
    sizes = {fit: result.objective.class_sizes for fit, result in results.items()}
    return LogisticModel(
        {fit: list(classes) for fit, classes in sizes.items()},
        {
            fit: result.objective.matrix(result.weights)
            for fit, result in results.items()
        },
        {
            fit: float(result.loss) / sum(sizes[fit].values())
            for fit, result in results.items()
        },
    )


@dataclass(frozen=True)
class LogisticRegression:
    """L2-regularized logistic regression. Minimizes summed log loss plus the squared weights divided by ``2c``.

    Intercepts are not penalized. The multinomial form has one weight vector per class. The binary
    form has a single weight vector, with the higher label as the positive class.
    """

    shares_passes: ClassVar[bool] = True

    multinomial: bool = True
    c: float = 1.0
    max_iterations: int = 1_000

    def fit(self, examples: DataFrame) -> LogisticModel:
        """Train one model per fit."""
        examples = with_fit_number(examples)
        sizes = class_sizes_per_fit(examples)
        num_features = len(examples.select("features").first()[0]) if sizes else 0
        losses = {
            fit: _LogLoss(classes, num_features, self._pinned(classes), 1 / self.c)
            for fit, classes in sizes.items()
        }
        row_count = sum(sum(classes.values()) for classes in sizes.values())
        return _build_logistic_model(
            minimize(examples, losses, row_count, self.max_iterations)
        )

    @contextmanager
    def on_subsets(self, examples: DataFrame) -> Iterator[Callable[..., LogisticModel]]:
        """Yield a function that trains one fit per feature subset (ascending indices), each on all examples.

        The training data is prepared once and reused across calls. If ``within`` names a fit from the
        previous call whose features contain the subsets, training warm-starts from that fit's solution
        and converges to the same minimum in fewer passes.
        """
        sizes, last_results = class_sizes(examples), {}

        def build_loss(
            subset: list[int], superset_result: Descent | None
        ) -> _FeatureSubsetLoss:
            initial_weights = (
                superset_result.restricted(superset_result.objective.weights_of(subset))
                if superset_result
                else None
            )
            return _FeatureSubsetLoss(
                sizes,
                len(subset),
                self._pinned(sizes),
                1 / self.c,
                kept=subset,
                guess=initial_weights,
            )

        def fit_subsets(
            subsets: Mapping[int, list[int]], within: int | None = None
        ) -> LogisticModel:
            nonlocal last_results
            losses = {
                fit: build_loss(subset, last_results.get(within))
                for fit, subset in subsets.items()
            }
            last_results = optimize(losses, self.max_iterations)
            return _build_logistic_model(last_results)

        with minimizer(examples.drop(FIT_COLUMN), sum(sizes.values())) as optimize:
            yield fit_subsets

    def _pinned(self, classes: dict[int, int]) -> int:
        return int(not self.multinomial and len(classes) > 1)


@dataclass(frozen=True)
class _KernelHingeLoss:
    """Summed hinge loss of a weighted sum of RBF kernels centered on ``landmarks``.

    The loss is smoothed quadratically within ``softness`` of the hinge point (Chapelle, 2007).
    """

    landmarks: np.ndarray
    gamma: float
    c: float
    positive: int
    softness: float = 0.1
    tolerance: float = 1e-3

    def kernels(
        self, features: np.ndarray, inner_product: Callable = np.inner
    ) -> np.ndarray:
        exponents = inner_product(2 * self.gamma * features, self.landmarks)
        exponents -= self.gamma * (features**2).sum(axis=1, keepdims=True)
        exponents -= self.gamma * (self.landmarks**2).sum(axis=1)
        return np.exp(exponents, out=exponents)

    def start(self) -> np.ndarray:
        return np.zeros(len(self.landmarks) + 1)

    def penalty(self) -> np.ndarray:
        return np.pad(self.kernels(self.landmarks), (0, 1)) / self.c

    def sums(
        self, weights: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> tuple:
        inputs = _with_intercept(self.kernels(features))
        signs = np.where(labels == self.positive, 1.0, -1.0)
        violation = 1 - signs * (inputs @ weights)
        slope = np.clip((violation + self.softness) / (2 * self.softness), 0, 1)
        loss = np.where(violation > self.softness, violation, self.softness * slope**2)
        # The loss is linear away from the hinge point, which would make Newton steps unstable. The
        # curvature therefore decays gradually instead, and the first step is a least-squares step.
        curvature = (
            self.softness / (2 * np.maximum(np.abs(violation), self.softness) ** 2)
            if weights.any()
            else 0.5
        )
        weighted_inputs = inputs.T * np.sqrt(curvature)
        return (
            loss.sum(),
            -(signs * slope) @ inputs,
            weighted_inputs @ weighted_inputs.T,
        )


@dataclass(frozen=True)
class KernelModel:
    """Kernel parameters and weights per fit. The last weight is the intercept."""

    hinges: dict[int, _KernelHingeLoss]
    weights: dict[int, np.ndarray]
    labels: tuple[int, int]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the signed decision value as ``margin``, and the label given by its sign as ``predicted``."""
        losses, weights = self.hinges, self.weights

        def compute_margins(fit: int, features: np.ndarray) -> np.ndarray:
            return _row_dot_products(
                _with_intercept(losses[fit].kernels(features, _row_dot_products)),
                weights[fit][None],
            )

        negative, positive = self.labels
        predicted = when(col("margin") > 0, positive).otherwise(negative)
        scored = _filter_by_fits(rows, list(self.weights)).withColumn(
            "margin", _score_per_fit(compute_margins)[0]
        )
        return scored.select(*rows.columns, predicted.alias("predicted"), "margin")

    def to_table(self, store: TableStore) -> DataFrame:
        """Serialize the model to a DataFrame with one row per fit."""
        rows = [
            (
                fit,
                loss.landmarks.tolist(),
                loss.gamma,
                loss.c,
                self.weights[fit].tolist(),
                list(self.labels),
            )
            for fit, loss in self.hinges.items()
        ]
        schema = "landmarks array<array<double>>, gamma double, c double, weights array<double>, labels array<int>"
        return create_local_df(store.spark, rows, f"{FIT_COLUMN} int, {schema}")

    @classmethod
    def from_table(cls, table: DataFrame, store: TableStore) -> "KernelModel":
        """Load a model from the output of `to_table`."""
        rows = table.collect()
        losses = {
            row[FIT_COLUMN]: _KernelHingeLoss(
                np.array(row.landmarks), row.gamma, row.c, row.labels[1]
            )
            for row in rows
        }
        return cls(
            losses,
            {row[FIT_COLUMN]: np.array(row.weights) for row in rows},
            tuple(rows[0].labels) if rows else (0, 1),
        )


@dataclass(frozen=True)
class RbfSvm:
    """A binary support vector classifier with the RBF kernel ``exp(-gamma * squared distance)``.

    ``gamma`` is ``1 / (number of features * variance of all feature values)``. The exact kernel matrix
    is quadratic in the row count, so it is approximated from a seeded sample of ``landmarks`` rows
    (Nystroem method; Williams and Seeger, 2001). All rows are still used for training.
    """

    shares_passes: ClassVar[bool] = True

    c: float = 1.0
    landmarks: int = 256
    labels: tuple[int, int] = (0, 1)
    max_iterations: int = 100
    seed: int = DEFAULT_SEED

    def fit(self, examples: DataFrame) -> KernelModel:
        """Train one model per fit."""
        examples = with_fit_number(examples)
        sampled = top_k_per_group(
            examples,
            [FIT_COLUMN],
            [uniform(self.seed, "row_id"), "row_id"],
            self.landmarks,
        )
        landmark_table = (
            sampled.select(FIT_COLUMN, "place", "features").toArrow().sort_by("place")
        )
        values = examples.select(FIT_COLUMN, explode("features").alias("value"))
        losses, row_count = {}, 0
        for fit, variance, value_count in (
            values.groupBy(FIT_COLUMN).agg(var_pop("value"), count("*")).collect()
        ):
            landmarks = to_matrix(landmark_table["features"])[
                landmark_table[FIT_COLUMN].to_numpy() == fit
            ]
            num_features = landmarks.shape[1]
            losses[fit] = _KernelHingeLoss(
                landmarks, 1 / (num_features * variance or 1), self.c, self.labels[1]
            )
            row_count += value_count // num_features
        results = minimize(examples, losses, row_count, self.max_iterations)
        return KernelModel(
            losses,
            {fit: result.weights for fit, result in results.items()},
            self.labels,
        )
