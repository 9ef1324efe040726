"""Format definitions for raw text feeds, and parsing of their lines into typed rows.

Spark's CSV reader is too lenient for these formats: it silently drops blank lines and accepts
signs, spaces and exponents in numbers. Lines are therefore split and validated with column
expressions, so that each one is marked as loaded, skipped, or rejected with a reason.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    decode,
    format_string,
    get,
    length,
    lit,
    rlike,
    size,
    split,
    when,
)

from starfold.functions.literals import nested_literal
from starfold.functions.mail_text import MAIL_FEATURES
from starfold.sources.schemas import MAX_RATING, MIN_RATING, WINE_FEATURES

ENCODING = "ISO-8859-1"
LINEAGE_COLUMNS = ("line_id", "feed", "file_name", "line_no")

_INTEGER_PATTERN = "[0-9]{1,18}"
_OPTIONAL_CODE_PATTERN = "[0-9]{0,9}"
_DECIMAL_PATTERN = r"-?[0-9]{1,18}(?:\.[0-9]{1,18})?"
_RATING_PATTERN = f"0{{0,17}}[{MIN_RATING}-{MAX_RATING}]"
_QUALITY_SCORE = "0?[0-9]|10"


@dataclass(frozen=True)
class Field:
    """A field's name, data type and optional regex that its entire value must match."""

    name: str
    data_type: str = "string"
    pattern: str | None = None


@dataclass(frozen=True)
class Feed:
    """The format of a delimited text feed. Quotes are always treated as literal characters."""

    name: str
    separator: str
    fields: tuple[Field, ...]
    has_header: bool = False

    @property
    def columns(self) -> list[str]:
        """The field names, in the order they appear in a line."""
        return [field.name for field in self.fields]

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse this feed's lines into typed columns, adding a ``status`` and a ``reason`` for rejected lines.

        Empty fields become null. Supports streaming DataFrames and does not shuffle.
        """
        line = decode("line_bytes", ENCODING)
        is_skipped = (length("line_bytes") == 0) | (
            lit(self.has_header) & (col("line_no") == 1)
        )
        status = (
            when(is_skipped, "skipped")
            .when(line.rlike(self._line_pattern()), "loaded")
            .otherwise("rejected")
        )
        field_exprs = [
            f"try_cast(nullif(get(parts, {index}), '') AS {field.data_type}) AS {field.name}"
            for index, field in enumerate(self.fields)
        ]
        return (
            lines.filter(col("feed") == self.name)
            .withColumns(
                {
                    "line": line,
                    "status": status,
                    "parts": split(line, re.escape(self.separator)),
                }
            )
            .withColumn(
                "reason", when(col("status") == "rejected", self._first_fault())
            )
            .selectExpr(*LINEAGE_COLUMNS, "line", "status", "reason", *field_exprs)
        )

    def _line_pattern(self) -> str:
        """Build a regex that validates all fields in one match. Free-text fields end at the first separator."""
        separator = re.escape(self.separator)
        free_text = rf"(?>.*?(?={separator}|\z))"
        return (
            r"(?s)\A"
            + separator.join(
                f"(?:{field.pattern or free_text})" for field in self.fields
            )
            + r"\z"
        )

    def _first_fault(self) -> Column:
        """Return the rejection reason for a line's ``parts``: a wrong field count or the first invalid field."""
        checks = [
            {"name": field.name, "pattern": rf"(?s)\A(?:{field.pattern or '.*'})\z"}
            for field in self.fields
        ]
        failed_checks = F.filter(
            nested_literal(checks, "array<struct<name: string, pattern: string>>"),
            lambda check, index: ~rlike(get("parts", index), check.pattern),
        )
        field_count_error = format_string(
            f"%d fields instead of {len(checks)}", size("parts")
        )
        invalid_field_error = format_string("invalid %s", get(failed_checks, 0)["name"])
        return when(size("parts") != len(checks), field_count_error).otherwise(
            invalid_field_error
        )


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that contain a valid record."""
    return parsed_df.filter(col("status") == "loaded")


def filter_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their lineage columns and rejection reason."""
    return parsed_df.filter(col("status") == "rejected").select(
        *LINEAGE_COLUMNS, "line", "reason"
    )


RATING_FEED = Feed(
    "ratings",
    "::",
    (
        Field("user_id", "bigint", _INTEGER_PATTERN),
        Field("movie_id", "bigint", _INTEGER_PATTERN),
        Field("rating", "int", _RATING_PATTERN),
        Field("ts", "bigint", _INTEGER_PATTERN),
    ),
)
USER_FEED = Feed(
    "users",
    "::",
    (
        Field("user_id", "bigint", _INTEGER_PATTERN),
        Field("gender"),
        Field("age", "int", _OPTIONAL_CODE_PATTERN),
        Field("occupation", "int", _OPTIONAL_CODE_PATTERN),
        Field("zip_code"),
    ),
)
MOVIE_FEED = Feed(
    "movies",
    "::",
    (Field("movie_id", "bigint", _INTEGER_PATTERN), Field("title"), Field("genres")),
)
WINE_FEED = Feed(
    "wines",
    ";",
    (
        *[Field(name, "double", _DECIMAL_PATTERN) for name in WINE_FEATURES],
        Field("quality", "int", _QUALITY_SCORE),
    ),
    has_header=True,
)
MAIL_FEED = Feed(
    "mails",
    ",",
    (
        *[Field(name, "double", _DECIMAL_PATTERN) for name in MAIL_FEATURES],
        Field("is_spam", "int", "[01]"),
    ),
)

FEEDS = {
    feed.name: feed
    for feed in (RATING_FEED, USER_FEED, MOVIE_FEED, WINE_FEED, MAIL_FEED)
}
