"""Word frequency, character frequency and capital run-length features for spam classification."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
)

from starfold.functions.literals import nested_literal
from starfold.functions.numeric import array_sum, ratio_or_zero

# The 48 words whose frequencies are features, in feature order.
FEATURE_WORDS = """
    make address all 3d our over remove internet order mail receive will people report addresses free
    business email you credit your font 000 money hp hpl george 650 lab labs telnet 857
    data 415 85 technology 1999 parts pm direct cs meeting original project re edu table conference
""".split()

# The six characters whose frequencies are features, in feature order.
FEATURE_CHARACTERS = {
    "semicolon": ";",
    "paren": "(",
    "bracket": "[",
    "bang": "!",
    "dollar": "$",
    "hash": "#",
}

MAIL_FEATURES = (
    *[f"word_freq_{word}" for word in FEATURE_WORDS],
    *[f"char_freq_{name}" for name in FEATURE_CHARACTERS],
    "capital_run_length_average",
    "capital_run_length_longest",
    "capital_run_length_total",
)


def _extract_matches(text: Column | str, pattern: str) -> Column:
    """Extract the first capture group of every match of ``pattern``."""
    return regexp_extract_all(text, lit(pattern), 1)


def _frequency_percentages(
    terms: list[str], matches_col: str, total_col: str
) -> Column:
    """Return each term's count in the ``matches_col`` array as a percentage of ``total_col``."""
    return transform(
        nested_literal(terms, "array<string>"),
        lambda term: ratio_or_zero(
            100.0 * (size(matches_col) - size(array_remove(matches_col, term))),
            total_col,
        ),
    )


def with_text_features(emails: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``word_count``, ``char_count`` and the 57 ``features``, computed over the full email body.

    A word is a run of ASCII letters and digits, and a null body is treated as empty. Feature words
    and feature characters are each extracted in a single pass, regardless of how many there are.
    """
    text = coalesce(body_col, lit(""))
    # Normalize so that every word has one space on each side. Strip non-ASCII letters before
    # lowercasing, because some of them lowercase to an ASCII letter.
    normalized = lower(
        regexp_replace(concat(lit(" "), text, lit(" ")), "[^A-Za-z0-9]+", " ")
    )
    space_count = octet_length("spaced") - octet_length(replace("spaced", lit(" ")))
    characters = list(FEATURE_CHARACTERS.values())
    matches_df = emails.withColumn("spaced", normalized).withColumns(
        {
            "word_count": (space_count - 1).cast("long"),
            "char_count": length(text).cast("long"),
            "found_words": _extract_matches(
                "spaced", f" ({'|'.join(FEATURE_WORDS)})(?= )"
            ),
            "found_characters": _extract_matches(
                text, rf"([\Q{''.join(characters)}\E])"
            ),
            "runs": transform(
                _extract_matches(text, "([A-Z]+)"),
                lambda run: length(run).cast("double"),
            ),
        }
    )
    capital_count = array_sum("runs")
    features = concat(
        _frequency_percentages(FEATURE_WORDS, "found_words", "word_count"),
        _frequency_percentages(characters, "found_characters", "char_count"),
        array(
            ratio_or_zero(capital_count, size("runs")),
            coalesce(array_max("runs"), lit(0.0)),
            capital_count,
        ),
    )
    return matches_df.select(
        *emails.columns, "word_count", "char_count", features.alias("features")
    )
