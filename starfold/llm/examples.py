"""Bounded sampling for fitting classifiers and indexes."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, forall, lit

from starfold.functions.seeded import uniform


def seeded_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows, or all rows if there are fewer, in a seeded order. ``key`` must be unique."""
    random_value = uniform(seed, key)
    # The sampled rows fall below this cutoff, barring a deviation of ten standard errors. Prefiltering
    # means the final sort sees little more than ``size`` rows in total, instead of that many per partition.
    cutoff = (size + 10 * math.sqrt(size) + 100) / max(df.count(), 1)
    return df.filter(random_value < cutoff).orderBy(random_value, key).limit(size)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Return the ``text`` and labels of a seeded sample of at most ``max_examples`` documents, keyed by ``doc_id``.

    Every column of ``labels`` except the id is a label, and a row is used only if all its labels are 0 or 1.
    Duplicate ids resolve to the maximum of each label and of the text. Only the sampled texts are shuffled.
    """
    label_cols = [name for name in labels.columns if name != "doc_id"]
    valid_df = labels.filter(forall(array(*label_cols), lambda label: label.isin(0, 1)))
    deduplicated_df = valid_df.groupBy("doc_id").agg(
        *[F.max(name).cast("int").alias(name) for name in label_cols]
    )
    matched_df = deduplicated_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_df = seeded_sample(matched_df, "doc_id", max_examples, seed)
    texts_df = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        broadcast(sampled_df), "doc_id"
    )
    return texts_df.groupBy("doc_id", *label_cols).agg(F.max("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with a pseudocount of 0.5 per class to keep the result finite."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
