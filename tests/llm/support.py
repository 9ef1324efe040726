"""Synthetic documents and brute-force reference implementations shared by the corpus tests."""

import random
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starfold.sources.storage import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bits cell content copies count digest draw hash hashes node piece place position row size total weight word"
).split()
_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wé".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic sentences that vary with the seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word + rng.choice([*[""] * 8, ",", "."]) for word in words
    ).capitalize()


def documents(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that could collide with an operator's internal ones."""
    df = create_local_df(spark, rows, schema)
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES if name not in df.columns}
    ).coalesce(3)


def compute_degrees_and_components(
    items: Mapping[int, object], has_edge: Callable[[object, object], bool]
) -> dict[int, tuple]:
    """Return each ID's degree and the smallest ID in its connected component, by comparing all pairs."""
    neighbours = {node: set() for node in items}
    for left, right in combinations(items, 2):
        if has_edge(items[left], items[right]):
            neighbours[left].add(right)
            neighbours[right].add(left)
    component_ids = {}
    for root in sorted(items):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {node: (len(neighbours[node]), component_ids[node]) for node in items}


def find_periodic_runs(
    words: Sequence[str], min_length: int = 12
) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of each periodic run, by comparing the words at every shift."""
    word_ids = np.unique(list(words), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(min_length, 2 * period)
        for span in zip(
            starts[is_long_enough].tolist(),
            lengths[is_long_enough].tolist(),
            strict=True,
        ):
            periods.setdefault(span, period)
    return sorted(
        [(*span, period) for span, period in periods.items()],
        key=lambda run: (run[0], run[2]),
    )


def remove_repeats(words: Sequence[str], runs: Sequence[tuple[int, int, int]]) -> str:
    """Drop the words after the first period of each run and return the remaining text."""
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
