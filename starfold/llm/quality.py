"""Score text quality with an additive model over language-agnostic features."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starfold.functions.seeded import DEFAULT_SEED
from starfold.llm.additive_model import AdditiveModel
from starfold.llm.batches import Ragged, with_batched_column
from starfold.llm.examples import sample_labelled_docs
from starfold.llm.words import TextBatch, hash_shingles, utf8_bytes

MAX_EXAMPLES = 20_000
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20

# Each entry defines a feature: the fraction of a text's bytes that belong to the class.
BYTE_CLASSES = {
    "letter_share": ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "capital_share": ascii_uppercase.encode(),
    "digit_share": digits.encode(),
    "full_stop_share": b".",
    "comma_share": b",",
    "exclamation_share": b"!?",
    "symbol_share": punctuation.encode().translate(None, b".,!?'\"-"),
}
_SENTENCE_END_BYTES = list(b".!?\"'")


def _compute_byte_features(batch: TextBatch) -> dict[str, np.ndarray]:
    sizes = np.diff(batch.offsets)
    bin_indices = np.repeat(np.arange(len(sizes)) * 256, sizes) + batch.data
    byte_freqs = (
        np.bincount(bin_indices, minlength=len(sizes) * 256).reshape(-1, 256)
        / sizes[:, None]
    )
    return {
        "bytes": sizes - 1,
        "byte_entropy": -(
            byte_freqs
            * np.log2(byte_freqs, out=np.zeros_like(byte_freqs), where=byte_freqs > 0)
        ).sum(axis=1),
        **{
            name: byte_freqs[:, list(byte_values)].sum(axis=1)
            for name, byte_values in BYTE_CLASSES.items()
        },
    }


def _duplicate_ratio(items: Ragged, distinct_items: Ragged) -> np.ndarray:
    return (items.sizes - distinct_items.sizes) / np.maximum(items.sizes, 1)


def _compute_word_features(batch: TextBatch) -> dict[str, np.ndarray]:
    spans = batch.words()
    words = batch.hashes(spans)
    (distinct_words, counts), trigrams, num_words = (
        words.distinct(),
        hash_shingles(words, 3),
        np.maximum(words.sizes, 1),
    )
    top_word_counts = np.zeros(len(num_words), np.int64)
    np.maximum.at(top_word_counts, distinct_words.owners, counts)
    return {
        "words": words.sizes,
        "mean_word_bytes": np.bincount(words.owners, spans.lengths, len(num_words))
        / num_words,
        "one_byte_word_share": words.count(spans.lengths == 1) / num_words,
        "short_word_share": words.count(
            (spans.lengths > 1) & (spans.lengths <= SHORT_WORD_BYTES)
        )
        / num_words,
        "long_word_share": words.count(spans.lengths >= LONG_WORD_BYTES) / num_words,
        "top_word_share": np.maximum(top_word_counts - 1, 0) / num_words,
        "repeated_word_share": _duplicate_ratio(words, distinct_words),
        "repeated_trigram_share": _duplicate_ratio(trigrams, trigrams.distinct()[0]),
    }


def _compute_line_features(batch: TextBatch) -> dict[str, np.ndarray]:
    spans = batch.runs((batch.data != ord("\n")) & (batch.data != ord("\r")))
    lines = batch.hashes(spans)
    num_lines = np.maximum(lines.sizes, 1)
    last_bytes = batch.data[spans.starts + spans.lengths - 1]
    return {
        "mean_line_bytes": np.diff(batch.offsets) / num_lines,
        "finished_line_share": lines.count(np.isin(last_bytes, _SENTENCE_END_BYTES))
        / num_lines,
        "repeated_line_share": _duplicate_ratio(lines, lines.distinct()[0]),
    }


def compute_quality_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the model's features keyed by name, each with one value per UTF-8 text."""
    batch = TextBatch(texts)
    return (
        _compute_byte_features(batch)
        | _compute_word_features(batch)
        | _compute_line_features(batch)
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_quality_features(texts).values()))


def _build_feature_arrays(texts: pa.Array) -> pa.Array:
    matrix = _build_feature_matrix(texts)
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


QUALITY_FEATURE_NAMES = tuple(compute_quality_features(pa.array([b""])))


@dataclass(frozen=True)
class QualityClassifier:
    """An additive model over ``QUALITY_FEATURE_NAMES``. Its lookup tables show each feature's contribution."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        seed: int = DEFAULT_SEED,
    ) -> "QualityClassifier":
        """Fit on up to ``max_examples`` documents with a ``quality`` label of 0 or 1. With no examples, all scores are 0.5."""
        examples_df = sample_labelled_docs(
            docs, labels.select("doc_id", "quality"), max_examples, seed
        )
        features_df = with_batched_column(
            examples_df,
            "signals",
            "array<double>",
            utf8_bytes("text"),
            lambda: _build_feature_arrays,
        )
        table = (
            features_df.select("doc_id", "quality", "signals")
            .toArrow()
            .sort_by("doc_id")
        )
        features = Ragged.from_arrow(table["signals"]).values.reshape(
            -1, len(QUALITY_FEATURE_NAMES)
        )
        return cls(AdditiveModel.fit(features, table["quality"].to_numpy()))

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.model.predict(_build_feature_matrix(texts)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that each row's full ``text`` is high quality.

        The score depends only on the text, so identical texts score the same. Null text is treated
        as empty. Rows are scored independently, without a shuffle. An existing ``score`` column is
        replaced and other columns are preserved. Empty input produces an empty result.
        """
        return with_batched_column(
            docs, "score", "double", utf8_bytes("text"), lambda: self._scores
        )
