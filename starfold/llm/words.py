"""Tokenisation and shingling helpers: Spark column expressions and vectorised 64-bit hashing of text batches."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    octet_length,
    regexp_count,
    translate,
    when,
)

from starfold.llm.batches import Ragged, expand_run_indices, sizes_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A term is a run of ASCII alphanumeric or non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_IS_TERM_BYTE = np.array([chr(byte).isalnum() or byte >= 0x80 for byte in range(256)])
_CHUNK_BYTES = 8
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only the ASCII letters A-Z, treating null as an empty string."""
    non_null_text = coalesce(text, lit(""))
    is_ascii = octet_length(non_null_text) == F.length(non_null_text)
    return when(is_ascii, lower(non_null_text)).otherwise(
        translate(non_null_text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on 64-bit integers in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


class Spans(NamedTuple):
    """Byte ranges in a `TextBatch`. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


class TextBatch:
    """A batch of texts concatenated into one byte buffer, each terminated by a line feed."""

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        text_list = texts.to_pylist()
        joined = b"\n".join([*text_list, bytes(_CHUNK_BYTES)])
        buffer = joined.lower() if fold_case else joined
        self.data = np.frombuffer(buffer, np.uint8)[:-_CHUNK_BYTES]
        self._chunks = np.ndarray(len(self.data), "<u8", buffer, strides=(1,))
        self.offsets = sizes_to_offsets(
            np.array([len(text) + 1 for text in text_list], np.int64)
        )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, which must be false for line feeds."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        starts = boundaries[::2].copy()
        return Spans(
            starts, boundaries[1::2] - starts, np.searchsorted(starts, self.offsets)
        )

    def words(self) -> Spans:
        """Return the spans that match ``WORD_PATTERN``."""
        return self.runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )

    def terms(self) -> Spans:
        """Return the spans that match ``TERM_PATTERN``."""
        return self.runs(_IS_TERM_BYTE[self.data])

    def strings(self, spans: Spans) -> pa.BinaryArray:
        """Extract the bytes of each span."""
        boundaries = np.append(
            np.column_stack([spans.starts, spans.starts + spans.lengths]),
            len(self.data),
        )
        buffers = [
            None,
            pa.py_buffer(boundaries.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        spans_and_gaps = pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        )
        return spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2))

    def hashes(self, spans: Spans) -> Ragged:
        """Hash the full contents of each span, grouping the hashes by text."""
        hashes = self._chunk_hashes(spans.starts, spans.lengths)
        long_spans = np.flatnonzero(spans.lengths > _CHUNK_BYTES)
        run_indices, chunk_indices = expand_run_indices(
            (spans.lengths[long_spans] - 1) // _CHUNK_BYTES
        )
        span_indices = long_spans[run_indices]
        byte_offsets = (chunk_indices + 1) * _CHUNK_BYTES
        np.add.at(
            hashes,
            span_indices,
            self._chunk_hashes(
                spans.starts[span_indices] + byte_offsets,
                spans.lengths[span_indices] - byte_offsets,
            ),
        )
        return Ragged(hashes, spans.offsets)

    def prefix_hashes(self, spans: Spans, length: int) -> np.ndarray:
        """Hash the first ``length`` bytes (at most eight) of each span, returning 0 for shorter spans."""
        return mix64(self._chunks[spans.starts] << 8 * (_CHUNK_BYTES - length)) * (
            spans.lengths >= length
        )

    def _chunk_hashes(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes from each start offset, together with the number of bytes remaining in the span."""
        excess_bits = (8 * np.maximum(_CHUNK_BYTES - remaining, 0)).view(np.uint64)
        return mix64(
            (self._chunks[starts] << excess_bits)
            ^ (remaining.view(np.uint64) * _GOLDEN_RATIO_64)
        )


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash every shingle of ``width`` consecutive words. Shorter texts give one shingle, or none if they have no words."""
    padded_offsets = sizes_to_offsets(words.sizes + width - 1)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[np.arange(len(words.values)) + words.owners * (width - 1)] = words.values
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= _GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    shingle_counts = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
    text_indices, positions = expand_run_indices(shingle_counts)
    return Ragged(
        mix64(rolling_hashes[padded_offsets[text_indices] + positions]),
        sizes_to_offsets(shingle_counts),
    )
