"""Deterministic pseudo-random values derived from a seed and a row's column values.

Unlike ``rand()``, these do not depend on partitioning, so results are reproducible across task
retries, reruns and changes in file layout.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

DEFAULT_SEED = 42

_DOUBLE_BITS = 53
_HEX_PREFIX_DIGITS = 8


def shuffle_key(seed: int, *cols: Column | str) -> Column:
    """Return the hex MD5 of ``seed:col:col...``, a pseudo-random sort key that any engine can reproduce."""
    return md5(concat_ws(":", lit(seed), *cols))


def shuffle_key_to_fraction(key: Column) -> Column:
    """Map a shuffle key to a fraction in [0, 1). The mapping is monotonically non-decreasing."""
    return (
        conv(substring(key, 1, _HEX_PREFIX_DIGITS), 16, 10).cast("long")
        / 16**_HEX_PREFIX_DIGITS
    )


def uniform(seed: int, *cols: Column | str) -> Column:
    """Return a deterministic uniform sample from [0, 1)."""
    return (
        shiftrightunsigned(xxhash64(lit(seed), *cols), 64 - _DOUBLE_BITS)
        / 2**_DOUBLE_BITS
    )


def hash_bucket(value: Column | str, num_buckets: Column | int) -> Column:
    """Hash a value to a zero-based bucket id, distributing distinct values evenly."""
    return pmod(xxhash64(value), lit(num_buckets)).cast("int")
