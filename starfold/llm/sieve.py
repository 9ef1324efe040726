"""Bitmap filtering to select a small subset of a wide table by ID without shuffling the remaining rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

BITMAP_WORDS = 1 << 22

_WORD_BITS = 64


def _bitmap_position(key: Column) -> tuple[Column, Column]:
    key_hash = xxhash64(key.cast("long"))
    return pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS)), pmod(
        key_hash, lit(_WORD_BITS)
    ).cast("int")


def split_by_bitmap_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and rows whose key is null or definitely absent.

    The keys are hashed into a bitmap of at most ``BITMAP_WORDS`` words, so the broadcast size is
    bounded regardless of the key count. The false positive rate grows as the bitmap fills, reaching
    50% at about 200 million keys. Callers must follow up with an exact join on the candidate rows.
    """
    word_idx, bit_idx = _bitmap_position(col(key))
    word_bits = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_idx))
    bitmap_df = broadcast(
        keys_df.groupBy(word_idx.alias("word")).agg(word_bits.alias("bits"))
    )
    might_match = (
        col(key).isNotNull()
        & (word_idx == bitmap_df["word"])
        & (getbit(bitmap_df["bits"], bit_idx) == 1)
    )
    return df.join(bitmap_df, might_match, "left_semi"), df.join(
        bitmap_df, might_match, "left_anti"
    )


def bitmap_anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is null or not in ``keys_df``."""
    candidates_df, unmatched_df = split_by_bitmap_filter(df, keys_df, key)
    return unmatched_df.unionByName(
        candidates_df.join(keys_df.select(key), key, "left_anti")
    )
