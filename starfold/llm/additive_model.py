"""A generalised additive classifier with pairwise interactions (GA2M), based on Lou et al. (2013).

Features are binned, and the model is a sum of lookup tables: one per feature and one per selected
feature pair. Training uses cyclic boosting: each table in turn gets a small update from a shallow
tree fitted only on that table's bins. Scoring takes one lookup per table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from starfold.llm.examples import prior_log_odds, sigmoid

FEATURE_BINS = 64
# Number of feature bins merged into each row or column of an interaction table.
BINS_PER_PAIR_BIN = 4
NUM_INTERACTION_PAIRS = 8
FEATURE_CYCLES = 60
PAIR_CYCLES = 60
LEARNING_RATE = 0.05
MIN_LEAF_ROWS = 2
LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """Lookup table of per-bin log-odds contributions for one feature or feature pair."""

    features: tuple[int, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, *features: int) -> "Term":
        """Create a term with a zero-initialized table."""
        num_pair_bins = FEATURE_BINS // BINS_PER_PAIR_BIN
        return cls(
            features,
            np.zeros(
                (FEATURE_BINS, 1)
                if len(features) == 1
                else (num_pair_bins, num_pair_bins)
            ),
        )

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Return each example's index into the flattened table. ``bins`` has one row per feature."""
        if len(self.features) == 1:
            return bins[self.features[0]]
        row_bins, col_bins = bins[list(self.features)] // BINS_PER_PAIR_BIN
        return row_bins * self.table.shape[1] + col_bins


def _build_gradient_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, predicted: np.ndarray
) -> np.ndarray:
    """Return the residual sum, Hessian sum and row count for each cell of a term's table."""
    weights = labels - predicted, predicted * (1 - predicted), None
    return np.stack(
        [np.bincount(cells, weight, term.table.size) for weight in weights]
    ).reshape(3, *term.table.shape)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + LEAF_L2_PENALTY)


def _fit_shallow_tree(histogram: np.ndarray, axes: Sequence[int]) -> np.ndarray:
    """Fit a tree that splits on one of ``axes`` per level, and return the Newton step for each cell."""
    total = histogram.sum(axis=(1, 2))
    if axes:
        left = histogram.sum(axis=2 - axes[0]).cumsum(axis=1)
        right = total[:, None] - left
        gains = (_leaf_gain(left) + _leaf_gain(right) - _leaf_gain(total)) * (
            np.minimum(left[2], right[2]) >= MIN_LEAF_ROWS
        )
        if gains.max() > 0:
            children = np.split(histogram, [gains.argmax() + 1], axis=axes[0] + 1)
            return np.concatenate(
                [_fit_shallow_tree(child, axes[1:]) for child in children], axis=axes[0]
            )
    return np.full(histogram.shape[1:], total[0] / (total[1] + LEAF_L2_PENALTY))


def _run_boosting(
    terms: Sequence[Term],
    bins: np.ndarray,
    labels: np.ndarray,
    margins: np.ndarray,
    cycles: int,
) -> None:
    """Run cyclic boosting, updating the term tables and ``margins`` in place."""
    term_cells = [(term, term.cells(bins)) for term in terms]
    for cycle in range(cycles):
        for term, cells in term_cells:
            axes = (0, 0) if len(term.features) == 1 else (cycle % 2, 1 - cycle % 2)
            step = LEARNING_RATE * _fit_shallow_tree(
                _build_gradient_histogram(term, cells, labels, sigmoid(margins)), axes
            )
            term.table[...] += step
            margins += step.ravel()[cells]


def _interaction_strength(histogram: np.ndarray) -> float:
    """Return the best gain from splitting the histogram into four quadrants, with one split per axis."""
    cum_sums = histogram.cumsum(axis=1).cumsum(axis=2)
    rows = cum_sums[:, :, -1:]
    columns = cum_sums[:, -1:, :]
    total = cum_sums[:, -1:, -1:]
    return sum(
        map(
            _leaf_gain,
            (
                cum_sums,
                rows - cum_sums,
                columns - cum_sums,
                total - rows - columns + cum_sums,
            ),
        )
    ).max()


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute approximately equal-frequency bin edges, each midway between two observed values."""
    distinct = np.unique(values)
    quantiles = (
        np.quantile(values, np.arange(1, FEATURE_BINS) / FEATURE_BINS)
        if len(values)
        else []
    )
    lower_indices = (
        np.unique(
            np.minimum(
                np.searchsorted(distinct, quantiles, side="right"), len(distinct) - 1
            )
        )
        - 1
    )
    return np.array([distinct[i : i + 2].mean() for i in lower_indices if i >= 0])


def _bin_features(features: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    return np.stack(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, features.T, strict=True)
        ]
    )


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: per-feature bin ``edges``, an ``intercept`` and the additive ``terms``."""

    edges: tuple[np.ndarray, ...]
    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        pairs: int = NUM_INTERACTION_PAIRS,
    ) -> "AdditiveModel":
        """Fit the main effects, then fit the ``pairs`` strongest pairwise interactions on the residuals."""
        edges = tuple(map(_compute_bin_edges, features.T))
        intercept = prior_log_odds(labels)
        bins = _bin_features(features, edges)
        margins = np.full(len(labels), intercept)
        main_effects = [Term.blank(feature) for feature in range(len(edges))]
        _run_boosting(main_effects, bins, labels, margins, FEATURE_CYCLES)
        predicted = sigmoid(margins)
        candidates = [Term.blank(*pair) for pair in combinations(range(len(edges)), 2)]
        candidates.sort(
            key=lambda term: -_interaction_strength(
                _build_gradient_histogram(term, term.cells(bins), labels, predicted)
            )
        )
        _run_boosting(candidates[:pairs], bins, labels, margins, PAIR_CYCLES)
        return cls(edges, intercept, (*main_effects, *candidates[:pairs]))

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of ``features``."""
        bins = _bin_features(features, self.edges)
        return sigmoid(
            self.intercept
            + sum(term.table.ravel()[term.cells(bins)] for term in self.terms)
        )
