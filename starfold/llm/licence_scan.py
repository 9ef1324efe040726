"""Detect licence notices in text, including notices that were rewrapped, commented out or lightly edited.

Each text is streamed through a single word-level suffix automaton built from all phrases and templates.
Its matching statistics yield the maximal matches. Long matches that follow each other in both the text
and a template are chained, and a chain that covers most of its template is reported as a notice.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_union,
    col,
    greatest,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starfold.llm.batches import with_batched_column
from starfold.llm.licence_texts import LICENCE_PHRASES, LICENCE_TEMPLATES
from starfold.llm.suffix_automaton import Match, SuffixAutomaton
from starfold.llm.words import TextBatch, utf8_bytes

# Score for a text that mentions a licence but matches none of its templates.
MENTION_SCORE = 0.5

_UNKNOWN_TOKEN_ID = -1
_SCAN_RESULT_SCHEMA = (
    "n_words long, mentions array<struct<label: string, start_word: long>>, spans array<struct<label: string, "
    "start_word: long, end_word: long, start_byte: long, end_byte: long, coverage: double>>"
)


@dataclass(frozen=True)
class LicenceCatalogue:
    """The ``phrases`` and ``templates`` to search for, each mapped to its licence label.

    A notice is a chain of matches of at least ``min_match`` words each, at most ``max_gap`` words apart,
    that covers at least ``min_coverage`` of a template. Phrases, and templates too short for two such
    matches, must match in full.
    """

    phrases: Mapping[str, str] = field(default_factory=LICENCE_PHRASES.copy)
    templates: Mapping[str, str] = field(default_factory=LICENCE_TEMPLATES.copy)
    min_match: int = 5
    max_gap: int = 15
    min_coverage: float = 0.5


class _MatchChain(NamedTuple):
    """A chain of matches: the number of template words covered, and its start and end word offsets in the text."""

    covered: int
    start: int
    end: int


def _find_best_chains(matches: Sequence[Match], max_gap: int) -> list[_MatchChain]:
    """Return the highest-coverage chain ending at each match. Expects one template's matches, sorted by end offset."""
    chains = []
    for match in matches:
        start = match.end - match.length
        template_start = match.own_end - match.length
        best = _MatchChain(match.length, start, match.end)
        for prev_idx in reversed(range(len(chains))):
            gaps = (
                start - matches[prev_idx].end,
                template_start - matches[prev_idx].own_end,
            )
            if gaps[0] > max_gap:
                break
            added_words = match.length + min(*gaps, 0)
            if added_words > 0 and gaps[1] <= max_gap:
                best = max(
                    best,
                    _MatchChain(
                        chains[prev_idx].covered + added_words,
                        chains[prev_idx].start,
                        match.end,
                    ),
                )
        chains.append(best)
    return chains


class LicenceScanner:
    """Scans texts with a suffix automaton built from a catalogue. Phrases are indexed before templates."""

    def __init__(self, catalogue: LicenceCatalogue):
        self.catalogue = catalogue
        self.labels = [*catalogue.phrases.values(), *catalogue.templates.values()]
        batch = TextBatch(
            pa.array([*catalogue.phrases, *catalogue.templates], pa.binary()),
            fold_case=True,
        )
        words = batch.terms()
        encoded_words = batch.strings(words).dictionary_encode()
        self.sizes = np.diff(words.offsets).tolist()
        if not all(self.sizes) or catalogue.min_match < 1:
            raise ValueError(
                "Every phrase, template and match needs at least one word."
            )
        min_lengths = [
            (
                size
                if pattern_id < len(catalogue.phrases) or size < 2 * catalogue.min_match
                else catalogue.min_match
            )
            for pattern_id, size in enumerate(self.sizes)
        ]
        sequences = [
            encoded_words.indices[start:end].to_pylist()
            for start, end in pairwise(words.offsets)
        ]
        self.vocabulary = encoded_words.dictionary
        self.automaton = SuffixAutomaton(sequences, min_lengths)

    def scan(self, texts: pa.Array) -> Iterator[dict]:
        """Yield the word count, licence mentions and notice spans of each text."""
        batch = TextBatch(texts, fold_case=True)
        words = batch.terms()
        tokens = np.asarray(
            pc.index_in(batch.strings(words), self.vocabulary).fill_null(
                _UNKNOWN_TOKEN_ID
            )
        )
        candidates = np.flatnonzero(self._worth_streaming(tokens))
        for doc_idx, positions in enumerate(
            np.split(candidates, np.searchsorted(candidates, words.offsets))[1:-1]
        ):
            doc_slice = slice(*words.offsets[doc_idx : doc_idx + 2].tolist())
            matches = defaultdict(list)
            for match in self.automaton.maximal_matches(tokens[positions].tolist()):
                matches[match.sequence].append(
                    match._replace(
                        end=int(positions[match.end - 1]) + 1 - doc_slice.start
                    )
                )
            byte_starts = words.starts[doc_slice] - batch.offsets[doc_idx]
            spans = (
                self._spans(
                    matches, byte_starts, byte_starts + words.lengths[doc_slice]
                )
                if matches
                else []
            )
            yield {
                "n_words": len(byte_starts),
                "mentions": self._mentions(matches),
                "spans": spans,
            }

    def _worth_streaming(self, tokens: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that can be part of a match, plus the token after each run to end its matches."""
        in_vocabulary = np.pad(tokens != _UNKNOWN_TOKEN_ID, (2, 1))
        can_match = in_vocabulary[1:-1] & (
            in_vocabulary[:-2] | in_vocabulary[2:] | (1 in self.automaton.least_lengths)
        )
        return can_match[1:] | can_match[:-1]

    def _mentions(self, matches: Mapping[int, list[Match]]) -> list[tuple]:
        phrase_matches = [
            match
            for pattern_id, group in matches.items()
            if pattern_id < len(self.catalogue.phrases)
            for match in group
        ]
        mentions = sorted(
            (match.end - match.length, self.labels[match.sequence])
            for match in phrase_matches
        )
        return [(label, start) for start, label in mentions]

    def _spans(
        self,
        matches: Mapping[int, list[Match]],
        byte_starts: np.ndarray,
        byte_ends: np.ndarray,
    ) -> list[tuple]:
        """Return non-overlapping spans, preferring chains that cover more words to disambiguate similar licences."""
        candidates = [
            (-chain.covered, self.sizes[pattern_id], chain.start, chain.end, pattern_id)
            for pattern_id, group in matches.items()
            if pattern_id >= len(self.catalogue.phrases)
            for chain in _find_best_chains(group, self.catalogue.max_gap)
            if chain.covered >= self.catalogue.min_coverage * self.sizes[pattern_id]
        ]
        spans = {}
        in_span = np.zeros(len(byte_starts), bool)
        for neg_covered, size, start, end, pattern_id in sorted(candidates):
            if not in_span[start:end].any():
                in_span[start:end] = True
                spans[start] = (
                    self.labels[pattern_id],
                    start,
                    end,
                    byte_starts[start],
                    byte_ends[end - 1],
                    -neg_covered / size,
                )
        return [spans[start] for start in sorted(spans)]


def scan_licences(
    docs: DataFrame, catalogue: LicenceCatalogue | None = None
) -> DataFrame:
    """Add a ``licences`` struct column with the licences detected in each row's full ``text``, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The struct
    fields are ``n_words``; ``mentions``, one per phrase occurrence; ``spans``, the zero-based,
    end-exclusive word and UTF-8 byte offsets of each notice; ``labels``, the sorted labels of both; and
    ``score``, the highest coverage, or at least ``MENTION_SCORE`` if there is any mention.

    Ties between overlapping notices that cover the same number of words are broken by shorter template,
    then earlier position, then catalogue order. Null or empty text has no matches and scores 0. Rows,
    including duplicates, are processed independently. Other columns pass through, except that an existing
    ``licences`` column is replaced. Empty input produces an empty result.
    """
    scanner = LicenceScanner(catalogue or LicenceCatalogue())
    arrow_type = to_arrow_type(StructType.fromDDL(_SCAN_RESULT_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(scanner.scan(texts)), arrow_type)

    licences = col("licences")
    labels = sort_array(
        array_union(licences["mentions"]["label"], licences["spans"]["label"])
    )
    mention_score = when(F.size(licences["mentions"]) > 0, MENTION_SCORE).otherwise(0.0)
    score = greatest(array_max(licences["spans"]["coverage"]), mention_score)
    scanned = with_batched_column(
        docs, "licences", _SCAN_RESULT_SCHEMA, utf8_bytes("text"), lambda: scan_batch
    )
    return scanned.withColumn(
        "licences", licences.withField("labels", labels).withField("score", score)
    )
