"""Exact deduplication that shuffles only candidate duplicates.

A Golomb-coded fingerprint exchange identifies the candidates. Only their texts are shuffled, and they
are compared byte for byte, so a hash collision can never merge two different texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    sha2,
    xxhash64,
)

from starfold.llm.fingerprints import count_repeats
from starfold.llm.sieve import split_by_bitmap_filter
from starfold.llm.words import ascii_lower, utf8_bytes
from starfold.operators.skew import find_hot_keys
from starfold.sources.storage import frees_scratch, materialize

Normaliser = Callable[[Column], Column]

# The digest distinguishes rows that share an id but differ in text. It is never used to establish text equality.
_ROW_KEY = ["doc_id", "digest"]
_CONTENT_KEYS = ["hash", "content"]


def _find_duplicate_candidates(contents_df: DataFrame) -> DataFrame:
    """Return the rows with a repeated fingerprint, plus a few false positives from the bitmap filter."""
    hashes_df = contents_df.select("doc_id", array("hash").alias("hashes"))
    repeated_df = count_repeats(hashes_df, contents_df.count()).filter(
        col("repeats") > 0
    )
    return split_by_bitmap_filter(contents_df, repeated_df, "doc_id")[0]


def _aggregate_duplicate_groups(
    candidates_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return one row per duplicated content. Partial aggregation combines equal contents before the shuffle."""
    group_aggs = F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    groups_df = (
        candidates_df.groupBy(*_CONTENT_KEYS)
        .agg(*group_aggs, *extra_aggs)
        .filter(col("group_size") > 1)
    )
    return groups_df.withColumn("digest", sha2("content", 256))


@frees_scratch
def _find_verified_duplicates(docs: DataFrame, content: Column) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``keep_id`` and ``group_size`` for rows with duplicated content.

    A non-skewed text is shuffled once, along with the ids of its duplicates. Rows with a hot key avoid
    the shuffle through a broadcast join, or use a salted join if the hot texts are too large to broadcast.
    """
    contents_df = docs.filter(isnotnull("doc_id")).select(
        "doc_id", content.alias("content")
    )
    candidates_df = _find_duplicate_candidates(
        contents_df.withColumn("hash", xxhash64("content"))
    )
    hot_keys = find_hot_keys(candidates_df, ["hash"])
    skewed_df, non_skewed_df = (
        hot_keys.divide(candidates_df) if hot_keys else (None, candidates_df)
    )
    duplicates_df = _aggregate_duplicate_groups(
        non_skewed_df, collect_list("doc_id").alias("doc_id")
    ).withColumn("doc_id", explode("doc_id"))
    if hot_keys:
        duplicates_df = duplicates_df.unionByName(
            hot_keys.attach(
                skewed_df,
                materialize(_aggregate_duplicate_groups(skewed_df)),
                _CONTENT_KEYS,
                "inner",
            )
        )
    return materialize(duplicates_df.drop(*_CONTENT_KEYS).distinct())


def _get_payload_aliases(docs: DataFrame) -> list[str]:
    """Return collision-free column aliases. Unlike struct fields, unused columns are pruned before a shuffle."""
    return [f"own_{i}" for i in range(len(docs.columns))]


def _split_and_mark_duplicates(
    docs: DataFrame, normalise: Normaliser
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate duplicates and the rest, each with its payload, ``keep_id`` and ``group_size``."""
    content = utf8_bytes(normalise(col("text")))
    payload_cols = _get_payload_aliases(docs)
    duplicates_df = _find_verified_duplicates(docs, content)
    aliased_df = docs.select("*", "doc_id", "text").toDF(
        *payload_cols, "doc_id", "text"
    )
    candidates_df, unique_df = split_by_bitmap_filter(
        aliased_df, duplicates_df, "doc_id"
    )
    singleton_defaults = {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    joined_df = candidates_df.select(
        "doc_id", *payload_cols, sha2(content, 256).alias("digest")
    ).join(duplicates_df, _ROW_KEY, "left")
    coalesced_cols = {
        name: coalesce(name, default) for name, default in singleton_defaults.items()
    }
    return joined_df.withColumns(coalesced_cols), unique_df.select(
        "doc_id", *payload_cols
    ).withColumns(singleton_defaults)


def mark_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = ascii_lower
) -> DataFrame:
    """Annotate each row with the size and the largest ``doc_id`` of its group of identical texts.

    Adds ``keep_id``, ``group_size`` and ``kept``, replacing any existing columns with those names.
    Texts of any length are compared in full after ``normalise``, and a null text equals an empty one.
    Repeated rows all count towards ``group_size`` and get the same values. Rows with a null id are
    never compared and are always kept. Empty input produces an empty result.
    """
    marker_cols = "keep_id", "group_size", "kept"
    docs = docs.drop(*marker_cols)
    candidates_df, unique_df = _split_and_mark_duplicates(docs, normalise)
    marked_df = unique_df.unionByName(candidates_df.drop("digest")).withColumn(
        "kept", col("doc_id").eqNullSafe(col("keep_id"))
    )
    return marked_df.select(*_get_payload_aliases(docs), *marker_cols).toDF(
        *docs.columns, *marker_cols
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = ascii_lower
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, with columns unchanged. Repeated rows are reduced to one."""
    candidates_df, unique_df = _split_and_mark_duplicates(docs, normalise)
    deduplicated_df = candidates_df.filter(
        col("doc_id") == col("keep_id")
    ).dropDuplicates(_ROW_KEY)
    return (
        unique_df.unionByName(deduplicated_df.drop("digest"))
        .select(*_get_payload_aliases(docs))
        .toDF(*docs.columns)
    )
