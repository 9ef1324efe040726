"""Tests for the quality and toxicity classifiers on held-out texts."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from starfold.llm import additive_model, toxicity
from starfold.llm.additive_model import AdditiveModel
from starfold.llm.batches import Ragged
from starfold.llm.examples import sample_labelled_docs
from starfold.llm.quality import QualityClassifier, compute_quality_features
from starfold.llm.toxicity import fit_chain
from starfold.sources.storage import create_local_df
from tests.llm.support import documents, generate_text
from tests.support import get_physical_plan

EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (None, " \n"),
    (-3, "twice"),
    (-3, "twice"),
    (-4, generate_text(0, 100_000)),
]


def _make_low_quality_text(seed):
    """Generate deliberately degraded text."""
    words = generate_text(seed, 60).split()
    return [
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        " | ".join(words),
        f"{words[0]} " * 60,
    ][seed % 4]


def _make_abusive_text(seed):
    """Generate synthetic abusive text containing common insults or inflections of an invented one."""
    rng = random.Random(seed)
    words = generate_text(seed, rng.randint(20, 200)).split()
    insults = [
        ["idiot", "MORON!"],
        ["vermin", "filth"],
        [f"zorglub{seed}", f"zorglubé{seed}"],
    ][seed % 3]
    return " ".join(rng.sample(words + insults, len(words) + 2))


def test_pairwise_terms_learn_interactions_that_main_effects_miss():
    features = np.random.default_rng(0).uniform(-1, 1, (3_000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)
    baseline, pairwise = (
        AdditiveModel.fit(features[:2_000], labels[:2_000], num_pairs)
        for num_pairs in (0, 1)
    )
    accuracies = [
        np.mean((model.predict(features[2_000:]) > 0.5) == labels[2_000:])
        for model in (baseline, pairwise)
    ]
    assert (
        pairwise.terms[-1].features == (1, 3)
        and accuracies[0] < 0.6 < 0.9 < accuracies[1]
    )


def _fit_reference_tree(rows, residuals, hessians, bins_by_level):
    """Return each row's leaf value from a tree that evaluates every bin split per level directly on the rows."""

    def compute_gain(subset):
        return residuals[subset].sum() ** 2 / (hessians[subset].sum() + 1)

    splits = [
        (rows[bins[rows] <= threshold], rows[bins[rows] > threshold])
        for bins in bins_by_level[:1]
        for threshold in np.unique(bins)
    ]
    best_split = max(
        (split for split in splits if min(map(len, split)) >= 2),
        key=lambda split: sum(map(compute_gain, split)),
        default=None,
    )
    if best_split and sum(map(compute_gain, best_split)) > compute_gain(rows):
        return sum(
            _fit_reference_tree(child_rows, residuals, hessians, bins_by_level[1:])
            for child_rows in best_split
        )
    return (
        np.isin(np.arange(len(residuals)), rows)
        * residuals[rows].sum()
        / (hessians[rows].sum() + 1)
    )


def test_lookup_tables_match_row_level_boosting(monkeypatch):
    monkeypatch.setattr(additive_model, "FEATURE_CYCLES", 6)
    monkeypatch.setattr(additive_model, "PAIR_CYCLES", 6)
    features = np.random.default_rng(1).uniform(-1, 1, (400, 2))
    labels = (features[:, 0] * features[:, 1] + 0.4 * features[:, 0] > 0.05).astype(int)
    model = AdditiveModel.fit(features, labels, pairs=1)
    fine_bins = [
        (values[:, None] > edges).sum(axis=1)
        for values, edges in zip(features.T, model.edges, strict=True)
    ]
    coarse_bins = [bins // additive_model.BINS_PER_PAIR_BIN for bins in fine_bins]
    margins = np.full(400, math.log((labels.sum() + 0.5) / (400.5 - labels.sum())))
    for bins_by_level in [[fine_bins[0]] * 2, [fine_bins[1]] * 2] * 6 + [
        coarse_bins,
        coarse_bins[::-1],
    ] * 3:
        probs = 1 / (1 + np.exp(-margins))
        margins += 0.05 * _fit_reference_tree(
            np.arange(400), labels - probs, probs * (1 - probs), bins_by_level
        )
    first_table, second_table, pair_table = (term.table for term in model.terms)
    term_sums = [
        first_table[a, 0] + second_table[b, 0] + pair_table[c, d]
        for a, b, c, d in zip(*fine_bins, *coarse_bins, strict=True)
    ]
    assert model.intercept + np.array(term_sums) == pytest.approx(margins)
    assert model.predict(features) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_quality_features_match_hand_computed_values():
    actual = {
        name: values[1]
        for name, values in compute_quality_features(
            pa.array([b"", b"Ab ab ab.\nx\nx", b"other"])
        ).items()
    }
    expected = {
        "bytes": 13,
        "words": 5,
        "capital_share": 1 / 14,
        "mean_word_bytes": 9 / 5,
        "top_word_share": 1 / 5,
    }
    expected |= {
        "one_byte_word_share": 2 / 5,
        "finished_line_share": 1 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_sample_is_bounded_and_excludes_invalid_and_unmatched_labels(spark):
    docs = documents(spark, [(i // 2, None) for i in range(60)])
    labels = [
        *[(doc_id, doc_id % 2) for doc_id in range(2, 99)],
        (0, None),
        (1, 7),
        (2, 1),
        (None, 1),
    ]
    labels = create_local_df(spark, labels, "doc_id long, quality int")
    assert sample_labelled_docs(docs, labels, 10, 1).count() == 10
    expected = [(2, 1, ""), *[(doc_id, doc_id % 2, "") for doc_id in range(3, 30)]]
    assert sorted(sample_labelled_docs(docs, labels, 100, 1).collect()) == expected


def test_quality_classifier_scores_held_out_and_edge_case_texts(spark):
    rows = [
        (
            seed,
            (
                generate_text(seed, 30 + seed % 90)
                if seed % 5
                else _make_low_quality_text(seed // 5)
            ),
        )
        for seed in range(600)
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS).withColumn("score", lit("stale"))
    labels = documents(
        spark,
        [(seed, int(seed % 5 > 0)) for seed in range(300)],
        "doc_id long, quality int",
    )
    scored_df = QualityClassifier.fit(docs, labels).score(docs)
    score_rows = scored_df.select("doc_id", "score").collect()
    scores = dict(score_rows)
    assert (
        np.mean([(scores[seed] > 0.5) == (seed % 5 > 0) for seed in range(300, 600)])
        > 0.98
    )
    assert (
        len(score_rows) == 606
        and all(0 <= score <= 1 for score in scores.values())
        and scores[-1] == scores[-2]
    )
    assert scored_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        scored_df
    )


def test_toxicity_classifier_scores_held_out_and_edge_case_texts(spark):
    rows = [
        (
            seed,
            (
                generate_text(seed, 20 + seed % 180)
                if seed % 8
                else _make_abusive_text(seed // 8)
            ),
        )
        for seed in range(1_200)
    ]
    docs = documents(
        spark,
        [
            *rows,
            *EDGE_CASE_ROWS,
            (-5, f"{generate_text(0, 100_000)} you idiot, you moron"),
        ],
    )
    label_rows = [
        (seed, int(seed % 8 == 0), int(seed % 24 == 8), int(seed % 24 == 0))
        for seed in range(800)
    ]
    chain = fit_chain(
        docs,
        documents(
            spark, label_rows, "doc_id long, toxic int, degrading int, insult int"
        ),
    )
    docs = docs.withColumns(
        dict.fromkeys(["score", "toxic", "categories"], lit("stale"))
    )
    scored_by_id = {row.doc_id: row for row in chain.score(docs).drop("text").collect()}
    flagged_ids = {doc_id for doc_id, row in scored_by_id.items() if row.toxic}
    assert chain.categories == ("insult", "degrading", "toxic") and flagged_ids == {
        -5,
        *range(0, 1_200, 8),
    }
    for seed in range(800, 1_200, 8):
        assert [prob > 0.5 for prob in scored_by_id[seed].categories] == [
            seed % 3 == 0,
            seed % 3 == 2,
            True,
        ]
    non_toxic_df = chain.drop_toxic(docs)
    assert (
        non_toxic_df.columns == docs.columns
        and non_toxic_df.count() == docs.count() - len(flagged_ids)
    )
    assert non_toxic_df.select("score", "toxic", "categories").distinct().collect() == [
        ("stale",) * 3
    ]
    at_threshold_df = chain.score(
        docs.filter("doc_id = 808"), threshold=scored_by_id[808].score
    )
    assert not at_threshold_df.first().toxic


def _fit_dense_reference(features, labels):
    """Fit a dense logistic regression with non-negative weights by accelerated projected gradient descent."""
    features = np.column_stack([features, np.ones(len(features))])
    is_weight = np.arange(features.shape[1]) < features.shape[1] - 1
    learning_rate = 2 / np.linalg.norm(features, 2) ** 2
    weights = lookahead = np.zeros(features.shape[1])
    for step in range(4_000):
        gradient = features.T @ (
            1 / (1 + np.exp(-features @ lookahead)) - labels
        ) + is_weight * (0.5 + 0.01 * lookahead)
        new_weights = np.maximum(
            lookahead - learning_rate * gradient, np.where(is_weight, 0, -np.inf)
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return lambda rows: 1 / (1 + np.exp(-rows @ weights[:-1] - weights[-1]))


def test_chain_probabilities_match_dense_reference(spark):
    rng = random.Random(0)
    # The tokens are placeholders for abusive terms, and the labels are deliberately noisy.
    texts = [
        " ".join(rng.choices("ok so a b c d".split(), [30, 30, 1, 1, 1, 1], k=12))
        + f" {n}"
        for n in range(300)
    ]
    term_counts = np.array(
        [[text.split().count(term) for term in "abcd"] for text in texts]
    )
    keep_mask = np.random.default_rng(0).random((300, 2)) < 0.9
    category_labels = (term_counts.reshape(300, 2, 2).sum(axis=2) > 0) * keep_mask
    targets = np.column_stack([category_labels, category_labels.any(axis=1)]).astype(
        int
    )
    docs = documents(spark, list(enumerate(texts)))
    labels = np.column_stack([range(300), targets]).tolist()
    chain = fit_chain(
        docs,
        create_local_df(
            spark, labels, "doc_id long, insult int, threat int, toxic int"
        ),
    )
    scored_rows = (
        chain.score(docs)
        .withColumn("fold", expr("pmod(xxhash64(42, text), 3)"))
        .orderBy("doc_id")
        .collect()
    )

    x_train = x_predict = np.log1p(term_counts)
    folds = np.array([row.fold for row in scored_rows])
    for labels in targets.T:
        out_of_fold = [
            _fit_dense_reference(x_train[folds != fold], labels[folds != fold])(x_train)
            for fold in range(3)
        ]
        x_predict = np.column_stack(
            [x_predict, _fit_dense_reference(x_train, labels)(x_predict)]
        )
        x_train = np.column_stack([x_train, np.choose(folds, out_of_fold)])
    assert len(chain.terms) == 4 and chain.models[-1][4:6].min() > 1
    assert np.array([row.categories for row in scored_rows]) == pytest.approx(
        x_predict[:, 4:], abs=0.01
    )


def test_later_models_train_on_out_of_fold_probabilities(monkeypatch):
    """Each example has a unique term, so a model can only recognize examples from its own training set."""
    labels = np.arange(30) % 2
    captured_inputs = []
    original_fit = toxicity._fit_logistic
    monkeypatch.setattr(
        toxicity,
        "_fit_logistic",
        lambda inputs, *args: captured_inputs.append(inputs)
        or original_fit(inputs, *args),
    )
    design = toxicity._Design(
        Ragged(np.arange(30), np.arange(31)), np.full(30, 10**9), np.full(30, 10**9), 30
    )
    first_model, _ = toxicity._fit_models(
        design, {"insult": labels, "toxic": labels}, np.arange(30) % toxicity.NUM_FOLDS
    )
    chained_probs = captured_inputs[-1].values[30:]
    assert (
        design.predict("insult", first_model)[labels == 1].min() > 0.9
        and len(chained_probs) == 30
        and chained_probs.max() < 0.5
    )


def test_handles_empty_labels_and_documents(spark):
    docs = documents(spark, EDGE_CASE_ROWS[:4])
    labels = create_local_df(spark, [], "doc_id long, quality int, toxic int")
    classifier = QualityClassifier.fit(docs, labels)
    chain = fit_chain(docs, labels)
    assert {row.score for row in classifier.score(docs).collect()} == {
        0.5
    } and chain.drop_toxic(docs).count() == 4
    assert (
        classifier.score(docs.limit(0)).isEmpty()
        and chain.score(docs.limit(0)).isEmpty()
    )
