"""Tests for the suffix automaton against brute-force matching and the licence scanner on realistic notices."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starfold.llm import licence_texts
from starfold.llm.licence_scan import LicenceCatalogue, LicenceScanner, scan_licences
from starfold.llm.licence_texts import (
    APACHE_NOTICE,
    BSD_NOTICE,
    BSD_THIRD_CLAUSE,
    MIT_NOTICE,
)
from starfold.llm.suffix_automaton import SuffixAutomaton
from starfold.llm.words import TERM_PATTERN
from tests.llm.support import documents, generate_text
from tests.support import get_physical_plan

TOKENS = st.lists(st.integers(0, 2), max_size=14)


def _scan(*texts, **catalogue_kwargs):
    return list(
        LicenceScanner(LicenceCatalogue(**catalogue_kwargs)).scan(
            pa.array(texts, pa.binary())
        )
    )


def _scan_labels(text, **catalogue_kwargs):
    return [span[0] for span in _scan(text, **catalogue_kwargs)[0]["spans"]]


def _common_suffix_length(text, sequence):
    lengths = range(1, min(len(text), len(sequence)) + 1)
    return max(
        (length for length in lengths if text[-length:] == sequence[-length:]),
        default=0,
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(TOKENS, st.integers(1, 4)), min_size=1, max_size=4),
    st.lists(st.integers(0, 3), max_size=20),
)
def test_matching_statistics_and_maximal_matches_agree_with_brute_force(entries, text):
    automaton = SuffixAutomaton(*zip(*entries, strict=True))
    expected_lengths = [0] * len(text)
    expected_matches = []
    for text_end in range(1, len(text) + 1):
        for sequence_id, (sequence, min_length) in enumerate(entries):
            for sequence_end in range(1, len(sequence) + 1):
                length = _common_suffix_length(text[:text_end], sequence[:sequence_end])
                expected_lengths[text_end - 1] = max(
                    expected_lengths[text_end - 1], length
                )
                if (
                    length >= min_length
                    and [*text, "end"][text_end] != [*sequence, "own end"][sequence_end]
                ):
                    expected_matches.append(
                        (sequence_id, text_end, sequence_end, length)
                    )
    assert [
        length for _, length in automaton.matching_statistics(text)
    ] == expected_lengths
    assert sorted(automaton.maximal_matches(text)) == sorted(expected_matches)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from("abcx"), max_size=12), min_size=1, max_size=4),
    st.booleans(),
)
def test_finds_all_phrase_occurrences_without_crossing_text_boundaries(
    texts, include_unigram
):
    phrases = {
        phrase: phrase for phrase in ["a a", "a b c", "b c", *["c"] * include_unigram]
    }
    for words, result in zip(
        texts, _scan(*map(", ".join, texts), phrases=phrases, templates={}), strict=True
    ):
        suffixes = [" ".join(words[start:]) for start in range(len(words))]
        expected = [
            (phrase, start)
            for start, suffix in enumerate(suffixes)
            for phrase in phrases
            if suffix.startswith(phrase)
        ]
        assert (result["n_words"], result["mentions"]) == (len(words), expected)


@pytest.mark.parametrize(
    "template",
    licence_texts.LICENCE_TEMPLATES,
    ids=licence_texts.LICENCE_TEMPLATES.values(),
)
def test_distinguishes_template_from_similar_licences_in_code_comment(template):
    prefix, notice = f"{generate_text(1, 50)}\n# ", template.strip().upper().replace(
        "\n", "\n# "
    ).rstrip("./")
    (span,) = _scan(f"{prefix}{notice}.\n{generate_text(2, 50)}")[0]["spans"]
    start = len(prefix.encode())
    assert (span[0], span[1], *span[3:]) == (
        licence_texts.LICENCE_TEMPLATES[template],
        50,
        start,
        start + len(notice),
        1.0,
    )


def test_matches_are_chained_across_edits_but_not_across_long_gaps_or_out_of_order():
    words = [f"w{i}" for i in range(40)]

    def scan_coverages(*segments):
        results = _scan(
            " ".join(word for segment in segments for word in segment),
            templates={" ".join(words): "own"},
        )
        return [
            (start, end, coverage)
            for _, start, end, _, _, coverage in results[0]["spans"]
        ]

    assert scan_coverages(
        words[:12], ["name", "of", "a", "firm"], words[14:30], ["x"], words[31:34]
    ) == [(0, 32, 28 / 40)]
    assert scan_coverages(words[:15], ["x"] * 15, words[15:30]) == [(0, 45, 30 / 40)]
    assert (
        scan_coverages(words[:15], ["x"] * 16, words[15:30])
        == scan_coverages(words[15:30], words[:15])
        == []
    )
    assert scan_coverages(words[:15], words[:15], words[:15]) == []
    assert scan_coverages(words[:20], words[10:]) == [(0, 50, 1.0)]
    assert scan_coverages(words, words[:20]) == [(0, 40, 1.0), (40, 60, 0.5)]


def test_detects_edited_and_adjacent_notices():
    third_clause = BSD_THIRD_CLAUSE.replace(
        "the copyright holder", "Example Widgets and Sons"
    )
    assert _scan_labels(
        BSD_NOTICE.replace("\nRedistributions", "\n1. Redistributions") + third_clause
    ) == ["bsd-3-clause"]
    assert _scan_labels(MIT_NOTICE + APACHE_NOTICE + MIT_NOTICE) == [
        "mit",
        "apache-2.0",
        "mit",
    ]
    assert (
        _scan_labels("GNU General Public License, version 1")
        == _scan_labels(MIT_NOTICE[:150])
        == []
    )


def test_prefers_first_duplicate_template_and_rejects_empty_template():
    assert _scan_labels("a b c", templates={"A b c": "first", "a, b, c": "second"}) == [
        "first"
    ]
    with pytest.raises(ValueError, match="at least one word"):
        _scan("", templates={"--": "none"})


def test_handles_edge_case_rows_without_shuffle(spark):
    long_text = f"{generate_text(0, 100_000)} MIT-License {MIT_NOTICE}"
    rows = [
        (1, None),
        (2, ""),
        (None, "CC BY cc by"),
        (4, "ÉCC by"),
        (4, "ÉCC by"),
        (5, long_text),
    ]
    docs = documents(spark, rows).withColumn("licences", lit("stale"))
    scanned_df = scan_licences(docs)
    actual = scanned_df.select(
        "doc_id", "licences.n_words", "licences.labels", "licences.score"
    ).collect()
    expected_short_rows = [
        (1, 0, [], 0),
        (2, 0, [], 0),
        (None, 4, ["cc-by"], 0.5),
        (4, 2, [], 0),
        (4, 2, [], 0),
    ]
    assert list(map(tuple, actual)) == [
        *expected_short_rows,
        (5, len(re.findall(TERM_PATTERN, long_text)), ["mit"], 1),
    ]
    assert scanned_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        scanned_df
    )
    assert scan_licences(docs.limit(0)).isEmpty()
