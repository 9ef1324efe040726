"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

A *run* is a maximal span of words with a given minimal period that is at least two periods and
``min_length`` words long. When shifted by its period, it overlaps itself by at least half of
``min_length`` words. N-grams of that size are indexed, and two occurrences of an n-gram in the same
text form a *seed* on the diagonal of their lag. Each seed is extended in both directions, unless a
table of the furthest position covered per lag shows that its span has already been processed.

A longer period guarantees a longer overlap, and therefore more consecutive seeds. The lookahead for
occurrences thus only needs to double at every second position, quadruple at every fourth, and so on.
No run is missed, and even a text of a single repeated word produces O(n log n) seeds instead of O(n^2).
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, struct, when

from starfold.llm.batches import (
    Ragged,
    expand_run_indices,
    sizes_to_offsets,
    with_batched_column,
)
from starfold.llm.words import TextBatch, mix64, hash_shingles, utf8_bytes

MIN_RUN_LENGTH = 12

_INITIAL_COMPARISON_LENGTH = 64
_REPEATS_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"


class Run(NamedTuple):
    """A span of ``length`` words, beginning at word index ``start``, that repeats every ``period`` words."""

    start: int
    length: int
    period: int


class _RunSeeds(NamedTuple):
    """The ascending ``lags`` at which the n-gram at position ``place`` of text number ``text`` recurs."""

    text: int
    place: int
    lags: np.ndarray


def _find_seeds(word_ids: Ragged, ngram_size: int) -> Iterator[_RunSeeds]:
    """Yield the seeds of a batch of dictionary-encoded texts, ordered by text and position."""
    ngrams = hash_shingles(Ragged(mix64(word_ids.values), word_ids.offsets), ngram_size)
    text_idx, position = expand_run_indices(ngrams.sizes)
    # Pack each n-gram's hash into the high bits and its index into the low bits, so one sort groups its occurrences.
    index_bits = len(position).bit_length()
    keys = np.sort(
        (ngrams.values >> (index_bits + 1)).view(np.int64) << index_bits
        | np.arange(len(position))
    )
    ngram_idx = keys & ((1 << index_bits) - 1)
    # A period of q yields q - ngram_size + 1 consecutive seeds, so one falls on a multiple of any stride up to that count.
    stride = (position + 1) & -(position + 1)
    max_lag = np.minimum(
        2 * stride + ngram_size - 2, ngrams.sizes[text_idx] - 1 - position
    )[ngram_idx]
    starts = np.flatnonzero(np.diff(keys) <= max_lag[:-1])
    starts = starts[np.argsort(ngram_idx[starts])]
    ends = np.searchsorted(keys, keys[starts] + max_lag[starts], "right")
    for *location, start, end in np.column_stack(
        [text_idx[ngram_idx[starts]], position[ngram_idx[starts]], starts, ends]
    ).tolist():
        yield _RunSeeds(*location, keys[start + 1 : end] - keys[start])


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix of two arrays."""
    max_length = min(len(left), len(right))
    matched = 0
    while matched < max_length:
        chunk = slice(
            matched, min(4 * matched + _INITIAL_COMPARISON_LENGTH, max_length)
        )
        if (mismatches := left[chunk] != right[chunk]).any():
            return matched + int(mismatches.argmax())
        matched = chunk.stop
    return max_length


def _extend_seeds(
    word_ids: np.ndarray, seeds: Iterable[_RunSeeds], ngram_size: int, min_length: int
) -> Iterator[Run]:
    """Extend one text's seeds into runs. Words are compared directly, so n-gram hash collisions are harmless."""
    covered_until = np.zeros(len(word_ids), np.int64)
    for _, pos, lags in seeds:
        for lag in lags[covered_until[lags] <= pos].tolist():
            if (
                covered_until[lag] > pos
                or (
                    forward_len := _common_prefix_length(
                        word_ids[pos:], word_ids[pos + lag :]
                    )
                )
                < ngram_size
            ):
                continue
            covered_until[lag] = pos + forward_len
            backward_len = _common_prefix_length(
                word_ids[:pos][::-1], word_ids[: pos + lag][::-1]
            )
            run = Run(pos - backward_len, backward_len + forward_len + lag, lag)
            if run.length >= max(min_length, 2 * lag):
                # Mark multiples of the period as covered, since they would only rediscover this run.
                multiples = np.arange(lag, run.length, lag)
                covered_until[multiples] = np.maximum(
                    covered_until[multiples], run.start + run.length - multiples
                )
                yield run


def repeats_of(texts: pa.Array, min_length: int = MIN_RUN_LENGTH) -> pa.StructArray:
    """Compute the ``repeats`` struct described in `find_runs` for a batch of UTF-8 texts."""
    batch = TextBatch(texts)
    ngram_size = (min_length + 1) // 2
    spans = batch.words()
    words = batch.strings(spans)
    word_ids = Ragged(np.asarray(words.dictionary_encode().indices), spans.offsets)
    runs = [[]] * len(texts)
    keep_mask = np.ones(len(words), bool)
    for text_idx, seeds in groupby(
        _find_seeds(word_ids, ngram_size), attrgetter("text")
    ):
        text_slice = slice(*word_ids.offsets[text_idx : text_idx + 2])
        runs[text_idx] = sorted(
            _extend_seeds(word_ids.values[text_slice], seeds, ngram_size, min_length),
            key=attrgetter("start", "period"),
        )
        for start, length, period in runs[text_idx]:
            keep_mask[text_slice][start + period : start + length] = False
    retained_words = pa.ListArray.from_arrays(
        sizes_to_offsets(word_ids.count(keep_mask)).astype(np.int32),
        words.filter(keep_mask),
    )
    runs_array = pa.array(
        runs, pa.list_(pa.struct(dict.fromkeys(Run._fields, pa.int64())))
    )
    columns = [word_ids.sizes, runs_array, pc.binary_join(retained_words, b" ")]
    return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])


def find_runs(docs: DataFrame, min_length: int = MIN_RUN_LENGTH) -> DataFrame:
    """Add a ``repeats`` struct column describing the runs in each row's full ``text``, without a shuffle.

    Words are split on ASCII whitespace, compared bytewise, and indexed from 0. The struct contains
    ``n_words``; all ``runs``, including overlapping and nested ones, sorted by start and then period;
    and the ``collapsed`` text, which drops every word after the first period of a run and joins the
    rest with single spaces.

    Null, empty or blank text has no runs and collapses to an empty string. Rows are processed
    independently, including duplicates. An existing ``repeats`` column is replaced and other columns
    are preserved. Empty input produces an empty result.
    """
    if min_length < 1:
        raise ValueError(
            f"The least length of a run must be positive, not {min_length}."
        )
    runs_df = with_batched_column(
        docs,
        "repeats",
        _REPEATS_SCHEMA,
        utf8_bytes("text"),
        lambda: partial(repeats_of, min_length=min_length),
    )
    repeats = col("repeats")
    return runs_df.withColumn(
        "repeats", repeats.withField("collapsed", repeats["collapsed"].cast("string"))
    )


def collapse_runs(docs: DataFrame, min_length: int = MIN_RUN_LENGTH) -> DataFrame:
    """Collapse every run in ``text`` to one period, preserving all rows and columns. Text without runs is unchanged."""
    runs_df = find_runs(docs.select("text", struct("*").alias("row")), min_length)
    text = when(size("repeats.runs") > 0, col("repeats.collapsed")).otherwise(
        col("text")
    )
    return runs_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
