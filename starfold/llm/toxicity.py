"""Toxicity scoring with a classifier chain (Read et al., 2011): one sparse logistic model per category.

Each model takes a text's terms and the probabilities predicted by the preceding models as features.
Training uses out-of-fold probabilities, so later models learn how reliable they are on unseen text.
The last category is the overall toxicity label.

Terms are words and their stems. Spark counts them over the training sample and keeps those associated
with toxicity. The chain is fitted on their counts and then scores each text without truncation.

If the labels have no abuse categories, these are derived from the toxic examples. An initial model
identifies abusive terms in any language, and the examples are categorised by their usage of those terms.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    struct,
    xxhash64,
)

from starfold.functions.seeded import DEFAULT_SEED
from starfold.llm.batches import Ragged, sizes_to_offsets, with_batched_column
from starfold.llm.examples import prior_log_odds, sample_labelled_docs, sigmoid
from starfold.llm.words import TextBatch, utf8_bytes
from starfold.sources.storage import frees_scratch, materialize

TOXIC_LABEL = "toxic"
# Label columns that are treated as abuse categories.
LABELLED_CATEGORIES = ("insult", "degrading", "obscene", "identity_attack", "threat")
# Categories that need no labels, based on the count, distinct count and proportion of abusive words.
DERIVED_CATEGORIES = ("sustained", "varied", "dense")

MAX_EXAMPLES = 20_000
NUM_FOLDS = 3
TOXICITY_THRESHOLD = 0.5
STEM_BYTES = (4, 5, 6)
# A candidate term must be at least this many times as frequent in toxic examples as in non-toxic ones.
MIN_LIFT = 4
L1_PENALTY = 0.5
L2_PENALTY = 0.01

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-3
_INITIAL_ACTIVE_SET_SIZE = 16
_PREFILTER_BITS = 21
_TERMS_PER_WORD = 1 + len(STEM_BYTES)
_TERM_MATCH_SCHEMA = "terms array<long>, counts array<long>, words long"


def _hash_terms(texts: pa.Array) -> Ragged:
    """Hash each word and its stems. A stem's hash is 0 if the word is shorter than the stem length."""
    batch = TextBatch(texts)
    words = batch.terms()
    stems = [batch.prefix_hashes(words, length) for length in STEM_BYTES]
    return Ragged(
        np.stack([batch.hashes(words).values, *stems], axis=1).ravel(),
        words.offsets * _TERMS_PER_WORD,
    )


def _distinct_term_hashes(texts: pa.Array) -> pa.Array:
    return _hash_terms(texts).distinct()[0].to_arrow()


class _TermMatcher:
    """Finds occurrences of vocabulary terms, identified by their index in the sorted array of hashes."""

    def __init__(self, terms: np.ndarray):
        self.terms = terms
        self.screen = np.zeros(1 << _PREFILTER_BITS, bool)
        self.screen[terms >> (64 - _PREFILTER_BITS)] = True

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct vocabulary ``terms``, their ``counts`` and the total number of ``words``."""
        hashes = _hash_terms(texts)
        positions, term_ids = self._occurrences(hashes.values)
        terms, counts = Ragged(
            term_ids, np.searchsorted(positions, hashes.offsets)
        ).distinct()
        columns = [
            terms.to_arrow(),
            Ragged(counts, terms.offsets).to_arrow(),
            hashes.sizes // _TERMS_PER_WORD,
        ]
        return pa.StructArray.from_arrays(columns, ["terms", "counts", "words"])

    def usage(self, texts: pa.Array) -> pa.Array:
        """Compute the ``DERIVED_CATEGORIES`` metrics for each text from the words that match a vocabulary term."""
        hashes = _hash_terms(texts)
        positions = (
            np.unique(self._occurrences(hashes.values)[0] // _TERMS_PER_WORD)
            * _TERMS_PER_WORD
        )
        words = Ragged(
            hashes.values[positions], np.searchsorted(positions, hashes.offsets)
        )
        metrics = (
            words.sizes,
            words.distinct()[0].sizes,
            words.sizes * _TERMS_PER_WORD / np.maximum(hashes.sizes, 1),
        )
        return pa.StructArray.from_arrays(
            [values.astype(float) for values in metrics], DERIVED_CATEGORIES
        )

    def _occurrences(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.flatnonzero(
            self.screen[(hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
        )
        term_ids = np.searchsorted(self.terms, hashes[candidates], side="right") - 1
        is_match = self.terms[term_ids] == hashes[candidates]
        return candidates[is_match], term_ids[is_match]


class _SparseFeatures(NamedTuple):
    """A column-major sparse matrix: the ``rows`` in which each feature is non-zero, and the corresponding ``values``."""

    rows: Ragged
    values: np.ndarray


@dataclass(frozen=True)
class _Design:
    """A model's design matrix: each text's term counts, followed by the probabilities of the preceding categories."""

    terms: Ragged
    counts: np.ndarray
    words: np.ndarray
    term_count: int
    earlier: tuple[np.ndarray, ...] = ()

    @classmethod
    def of(
        cls, matches: pa.StructArray | pa.ChunkedArray, term_count: int
    ) -> "_Design":
        terms, counts, words = matches.flatten()
        return cls(
            Ragged.from_arrow(terms),
            Ragged.from_arrow(counts).values,
            np.asarray(words),
            term_count,
        )

    def extended(self, probabilities: np.ndarray) -> "_Design":
        return replace(self, earlier=(*self.earlier, probabilities))

    def values(self, category: str) -> np.ndarray:
        """Return log-scaled term counts. Raw counts do not capture density, so ``dense`` uses counts per 100 words."""
        return np.log1p(
            100 * self.counts / self.words[self.terms.owners]
            if category == "dense"
            else self.counts
        )

    def features(self, category: str) -> _SparseFeatures:
        order = np.argsort(self.terms.values, kind="stable")
        dense_rows = [np.arange(len(self.words))] * len(self.earlier)
        sizes = [
            *np.bincount(self.terms.values, minlength=self.term_count),
            *map(len, dense_rows),
        ]
        rows = Ragged(
            np.concatenate([self.terms.owners[order], *dense_rows]),
            sizes_to_offsets(sizes),
        )
        return _SparseFeatures(
            rows, np.concatenate([self.values(category)[order], *self.earlier])
        )

    def predict(self, category: str, weights: np.ndarray) -> np.ndarray:
        """Predict probabilities from ``weights``, which holds one coefficient per feature followed by the intercept."""
        contributions = self.values(category) * weights[self.terms.values]
        margins = weights[-1] + np.bincount(
            self.terms.owners, contributions, len(self.words)
        )
        for column, weight in zip(
            self.earlier, weights[self.term_count : -1], strict=True
        ):
            margins += weight * column
        return sigmoid(margins)


def _fit_logistic(
    features: _SparseFeatures, labels: np.ndarray, used: np.ndarray
) -> np.ndarray:
    """Fit an elastic-net logistic regression by coordinate descent on the examples selected by the ``used`` mask.

    Feature weights are constrained to be non-negative, so benign text cannot offset abuse. Each
    iteration updates the active set (features with non-zero weights) and a batch of inactive features
    with the most negative gradients. The batch size grows with the active set.
    """
    weights = np.zeros(len(features.rows.sizes) + 1)
    weights[-1] = prior_log_odds(labels[used])
    margins, (all_rows, offsets), feature_ids = (
        np.full(len(labels), weights[-1]),
        features.rows,
        features.rows.owners,
    )
    all_values = features.values * used[all_rows]
    for _ in range(_MAX_ITERATIONS if 0 < labels[used].sum() < used.sum() else 0):
        previous_weights = weights.copy()
        active = np.flatnonzero(weights[:-1])
        neg_gradients = np.bincount(
            feature_ids,
            all_values * (labels - sigmoid(margins))[all_rows],
            len(weights) - 1,
        )
        candidates = np.flatnonzero((neg_gradients > L1_PENALTY) & (weights[:-1] == 0))
        for feature_id in [
            *active,
            *candidates[
                np.argsort(-neg_gradients[candidates], kind="stable")[
                    : _INITIAL_ACTIVE_SET_SIZE + len(active)
                ]
            ],
        ]:
            feature_slice = slice(offsets[feature_id], offsets[feature_id + 1])
            weight = weights[feature_id]
            rows = all_rows[feature_slice]
            values = all_values[feature_slice]
            predicted = sigmoid(margins[rows])
            gradient = (
                values @ (predicted - labels[rows]) + L1_PENALTY + L2_PENALTY * weight
            )
            hessian = values**2 @ (predicted * (1 - predicted)) + L2_PENALTY
            step = min(max(-gradient / hessian, -weight, -1), 1)
            weights[feature_id] += step
            margins[rows] += step * values
        predicted = sigmoid(margins[used])
        step = np.clip(
            (labels[used] - predicted).sum()
            / ((predicted * (1 - predicted)).sum() + L2_PENALTY),
            -1,
            1,
        )
        weights[-1] += step
        margins += step
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return weights


def _fit_models(
    design: _Design, targets: Mapping[str, np.ndarray], folds: np.ndarray
) -> tuple[np.ndarray, ...]:
    models = []
    for category, labels in targets.items():
        features = design.features(category)
        models.append(_fit_logistic(features, labels, np.ones(len(folds), bool)))
        if len(models) < len(targets):
            fold_models = [
                _fit_logistic(features, labels, folds != fold)
                for fold in range(NUM_FOLDS)
            ]
            design = design.extended(
                np.choose(
                    folds, [design.predict(category, model) for model in fold_models]
                )
            )
    return tuple(models)


def _lowercase_text_bytes() -> Column:
    return utf8_bytes(lower("text"))


def _select_discriminative_terms(examples: DataFrame) -> np.ndarray:
    """Return the sorted hashes of terms that occur in multiple toxic examples with a lift of at least ``MIN_LIFT``."""
    total_count, total_toxic = examples.agg(
        count("*"), count_if(col(TOXIC_LABEL) == 1)
    ).first()
    toxic_rate = (total_toxic + 0.5) / (total_count + 1)
    with_terms = with_batched_column(
        examples,
        "terms",
        "array<long>",
        _lowercase_text_bytes(),
        lambda: _distinct_term_hashes,
    )
    by_term = (
        with_terms.select(TOXIC_LABEL, explode("terms").alias("term"))
        .filter(col("term") != 0)
        .groupBy("term")
    )
    toxic_count = F.sum(TOXIC_LABEL)
    clean_count = count("*") - F.sum(TOXIC_LABEL)
    is_discriminative = (toxic_count > 1) & (
        toxic_count / toxic_rate >= MIN_LIFT * clean_count / (1 - toxic_rate)
    )
    selected_terms = (
        by_term.agg(is_discriminative.alias("is_telling"))
        .filter("is_telling")
        .toArrow()
    )
    return np.sort(selected_terms["term"].to_numpy().view(np.uint64))


def _collect_in_sample_order(examples: DataFrame, *columns: str) -> pa.Table:
    return examples.select("draw", *columns).toArrow().sort_by("draw")


def _derive_category_labels(
    examples: DataFrame, terms: np.ndarray, design: _Design, toxic: np.ndarray
) -> dict[str, np.ndarray]:
    """Label each toxic example with the categories whose metric is at or above the median of the toxic examples."""
    weights = _fit_logistic(
        design.features(TOXIC_LABEL), toxic, np.ones(len(toxic), bool)
    )
    abusive_terms = terms[weights[:-1] > 0]
    schema = ", ".join(f"{category} double" for category in DERIVED_CATEGORIES)
    usage_table = _collect_in_sample_order(
        with_batched_column(
            examples,
            "use",
            schema,
            _lowercase_text_bytes(),
            lambda: _TermMatcher(abusive_terms).usage,
        ),
        "use.*",
    )
    metrics = np.array([usage_table[category] for category in DERIVED_CATEGORIES])
    medians = (
        np.median(metrics[:, toxic == 1], axis=1, keepdims=True) if toxic.any() else 0
    )
    return dict(zip(DERIVED_CATEGORIES, toxic * (metrics >= medians), strict=True))


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain: its ordered ``categories``, the sorted hashes of its ``terms`` and each model's weights."""

    categories: tuple[str, ...]
    terms: np.ndarray
    models: tuple[np.ndarray, ...]

    def _probabilities(self, matches: pa.StructArray) -> pa.StructArray:
        design = _Design.of(matches, len(self.terms))
        for category, weights in zip(self.categories, self.models, strict=True):
            design = design.extended(design.predict(category, weights))
        return pa.StructArray.from_arrays(list(design.earlier), self.categories)

    def score(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Add the per-category probabilities as ``categories``, the last one as ``score``, and a ``toxic`` flag.

        A row is toxic if its score is strictly greater than ``threshold``. Texts are not truncated,
        and null or empty texts get the lowest score. Rows, including duplicates, are scored
        independently without a shuffle. Existing columns with the three output names are overwritten
        and all others pass through. Empty input gives an empty result.
        """

        def make_scorer():
            matcher = _TermMatcher(self.terms)
            return lambda texts: self._probabilities(matcher(texts))

        schema = ", ".join(f"`{category}` double" for category in self.categories)
        score = col("categories")[TOXIC_LABEL]
        scored = with_batched_column(
            docs, "categories", schema, _lowercase_text_bytes(), make_scorer
        )
        return scored.withColumns({"score": score, "toxic": score > threshold})

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Filter out the rows that `score` flags as toxic, leaving the input columns unchanged."""
        return (
            self.score(docs.select("text", struct("*").alias("row")), threshold)
            .filter("NOT toxic")
            .select("row.*")
        )


@frees_scratch
def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    kinds: Sequence[str] = LABELLED_CATEGORIES,
    max_examples: int = MAX_EXAMPLES,
    seed: int = DEFAULT_SEED,
) -> ToxicityChain:
    """Fit a classifier chain on at most ``max_examples`` documents whose ``toxic`` label is 0 or 1.

    The chain consists of the ``kinds`` that are columns of ``labels`` (or ``DERIVED_CATEGORIES`` if there
    are none), followed by ``toxic``. Texts are deduplicated to prevent leakage across folds. A model
    without examples of both classes predicts the same probability for every text.
    """
    label_columns = [name for name in (*kinds, TOXIC_LABEL) if name in labels.columns]
    sample = sample_labelled_docs(
        docs, labels.select("doc_id", *label_columns), max_examples, seed
    )
    deduplicated = sample.groupBy("text").agg(
        *[F.max(name).alias(name) for name in label_columns]
    )
    examples = materialize(deduplicated.withColumn("draw", xxhash64(lit(seed), "text")))
    terms = _select_discriminative_terms(examples)
    table = _collect_in_sample_order(
        with_batched_column(
            examples,
            "found",
            _TERM_MATCH_SCHEMA,
            _lowercase_text_bytes(),
            lambda: _TermMatcher(terms),
        ),
        "found",
        *label_columns,
    )
    design = _Design.of(table["found"], len(terms))
    targets = {name: table[name].to_numpy() for name in label_columns}
    if label_columns == [TOXIC_LABEL]:
        targets = (
            _derive_category_labels(examples, terms, design, targets[TOXIC_LABEL])
            | targets
        )
    return ToxicityChain(
        tuple(targets),
        terms,
        _fit_models(design, targets, table["draw"].to_numpy() % NUM_FOLDS),
    )
