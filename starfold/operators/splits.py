"""Exact, reproducible train/test splits, cross-validation folds and samples.

Sizes are exact rather than approximate, and every assignment depends only on the seed and the row
values. Rating splits use rows with a ``copies`` count (see `collapse_duplicates`), because ratings
have no unique key and duplicates may fall on both sides of a split boundary.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    rint,
    sequence,
    struct,
    try_divide,
    when,
)

from starfold.functions.literals import nested_literal, translate
from starfold.functions.numeric import clip
from starfold.functions.seeded import (
    DEFAULT_SEED,
    shuffle_key_to_fraction,
    shuffle_key,
    uniform,
)
from starfold.operators.fits import FIT_COLUMN, DEFAULT_FIT, with_fit_number
from starfold.operators.ranking import (
    POSITION_COLUMNS,
    with_shuffled_positions,
    with_sorted_positions,
)
from starfold.operators.skew import (
    collapse_duplicates,
    find_hot_keys,
    hot_keys_from_sizes,
    required_task_count,
    unfold_copies,
    with_copies,
)
from starfold.sources.storage import materialize

TRAIN = "train"
TEST = "test"
TRAIN_FRACTION = 0.8
TEST_FRACTION = 0.2
MAX_CLASSES = 10_000

_NUM_KEY_RANGES = 1_024


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows of the named split, without the ``split`` column."""
    return df.filter(col("split") == split_name).drop("split")


class Split(NamedTuple):
    """A pair of train and test DataFrames."""

    train: DataFrame
    test: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "Split":
        """Materialize a DataFrame with a ``split`` column for reuse, and return its train and test sets."""
        materialized_df = materialize(df)
        return cls(
            filter_split(materialized_df, TRAIN), filter_split(materialized_df, TEST)
        )


def _allocate_copies(
    ranked_df: DataFrame, output_col: str, end_positions: Mapping[str | int, Column]
) -> DataFrame:
    """Allocate each row's copies to consecutive splits or folds, given the end position of each."""
    cumulative_copies = [
        clip(end.cast("long") - col("position"), 0, col("copies"))
        for end in end_positions.values()
    ]
    allocations = [
        struct(lit(name).alias(output_col), (upper - lower).alias("copies"))
        for name, lower, upper in zip(
            end_positions, [0, *cumulative_copies[:-1]], cumulative_copies, strict=True
        )
    ]
    value_columns = ranked_df.drop(*POSITION_COLUMNS, "copies").columns
    return ranked_df.select(*value_columns, inline(array(*allocations))).filter(
        col("copies") > 0
    )


def _train_size(total: Column, train_fraction: float) -> Column:
    return rint(total * train_fraction).cast("long")


def _tiebreak_columns(ratings: DataFrame) -> list[str]:
    return ["rating", *ratings.drop("user_id", "movie_id", "rating", "copies").columns]


def _split_user_ratings(
    ratings: DataFrame, train_fraction: float, seed: int
) -> list[DataFrame]:
    """Return the split rows of non-hot users, followed by the collapsed split rows of hot users, if any."""
    sort_key = shuffle_key(seed, "user_id", "movie_id")
    tiebreakers = _tiebreak_columns(ratings)
    copies = col("copies")
    hot_users = find_hot_keys(ratings, ["user_id"])
    hot_df, non_hot_df = hot_users.divide(ratings) if hot_users else (None, ratings)
    ranked_dfs = [
        with_shuffled_positions(
            with_copies(non_hot_df),
            ["user_id"],
            sort_key,
            None,
            tiebreakers,
            copies,
            required_task_count(ratings),
        )
    ]
    # Collapsing duplicates costs a shuffle, which only pays off for hot users. It leaves one row per rating
    # value for each user-movie pair. With extra columns that count is unbounded, which requires a range sort.
    if hot_users and tiebreakers == ["rating"]:
        ranked_dfs.append(
            with_shuffled_positions(
                collapse_duplicates(hot_df),
                ["user_id"],
                sort_key,
                hot_users,
                tiebreakers,
                copies,
            )
        )
    elif hot_users:
        ranked_dfs.append(
            with_sorted_positions(
                collapse_duplicates(hot_df),
                ["user_id"],
                [sort_key, *tiebreakers],
                copies,
            )
        )
    end_positions = {
        TRAIN: _train_size(col("total"), train_fraction),
        TEST: col("total"),
    }
    return [_allocate_copies(df, "split", end_positions) for df in ranked_dfs]


def split_per_user(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split each user's ratings into train and test, returning ``(user_id, movie_id, rating, split, copies)``.

    Ratings of the same user-movie pair are adjacent in the random order, so they stay in one split unless
    the boundary falls between them. This keeps leakage of training pairs into the test set rare.
    """
    split_dfs = _split_user_ratings(
        ratings.select("user_id", "movie_id", "rating"), train_fraction, seed
    )
    return reduce(DataFrame.unionByName, split_dfs)


def split_rows_per_user(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add the ``split`` assigned by `split_per_user` to every input row. Extra columns act as tiebreakers."""
    non_hot_df, *hot_dfs = _split_user_ratings(ratings, train_fraction, seed)
    split_dfs = [
        df.select(*ratings.columns, "split")
        for df in (non_hot_df, *map(unfold_copies, hot_dfs))
    ]
    return reduce(DataFrame.unionByName, split_dfs)


def coverage_per_split(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Return row and user counts for the per-user train and test sets, derived from rating counts alone."""
    total = col("count")
    split_sizes = {
        TRAIN: _train_size(total, train_fraction),
        TEST: total - _train_size(total, train_fraction),
    }
    split_stats = [
        struct(
            lit(name).alias("split"),
            coalesce(F.sum(size), lit(0)).alias("row_count"),
            count_if(size > 0).alias("user_count"),
            try_divide(100.0 * count_if(size > 0), count("*")).alias("user_percent"),
        )
        for name, size in split_sizes.items()
    ]
    return (
        ratings.groupBy("user_id")
        .count()
        .agg(array(*split_stats).alias("sides"))
        .select(inline("sides"))
    )


def assign_rating_folds(
    ratings: DataFrame, num_folds: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign ratings to equal-sized folds, returning rows with ``copies`` and a 1-based ``fold``.

    Rows are counted in a fixed number of ranges of their random sort key. Most ranges fall entirely
    within one fold, so only the few that contain a fold boundary need to be sorted.
    """
    sort_key = shuffle_key(seed, lit("kfold"), "user_id", "movie_id")
    bucketed_df = with_copies(ratings).withColumn(
        "range", (shuffle_key_to_fraction(sort_key) * _NUM_KEY_RANGES).cast("int")
    )
    range_sizes = dict(bucketed_df.groupBy("range").sum("copies").collect())
    *range_starts, total = accumulate(
        (range_sizes.get(range_id, 0) for range_id in range(_NUM_KEY_RANGES)), initial=0
    )
    fold_ends = [
        math.ceil(Fraction(total * fold, num_folds)) for fold in range(1, num_folds + 1)
    ]
    is_boundary_range = col("range").isin(
        [bisect_right(range_starts, end) - 1 for end in fold_ends[:-1]]
    )

    fold_by_range = nested_literal(
        [bisect_right(fold_ends, start) + 1 for start in range_starts], "array<int>"
    )
    interior_df = bucketed_df.filter(~is_boundary_range).withColumn(
        "fold", fold_by_range[col("range")]
    )
    ranked_df = with_sorted_positions(
        collapse_duplicates(bucketed_df.filter(is_boundary_range)),
        ["range"],
        [sort_key, *_tiebreak_columns(ratings)],
        col("copies"),
    )
    globally_ranked_df = ranked_df.withColumn(
        "position",
        col("position") + nested_literal(range_starts, "array<bigint>")[col("range")],
    )
    boundary_df = _allocate_copies(
        globally_ranked_df,
        "fold",
        {fold: lit(end) for fold, end in enumerate(fold_ends, start=1)},
    )
    return boundary_df.unionByName(interior_df).drop("range")


def sample_exact(df: DataFrame, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample ``size`` rows without replacement, or all if there are fewer. Duplicates are sampled independently."""
    draws_df = unfold_copies(collapse_duplicates(df)).withColumn(
        "draw", uniform(seed, "copy_no", *df.columns)
    )
    # The smallest ``size`` draws fall below this threshold, barring a deviation of ten standard errors. The
    # final sort then processes little more than ``size`` rows in total, instead of that many per partition.
    threshold = (size + 10 * math.sqrt(size) + 100) / max(df.count(), 1)
    return (
        draws_df.filter(col("draw") < threshold)
        .orderBy("draw", *df.columns)
        .limit(size)
        .select(*df.columns)
    )


def class_sizes_per_fit(examples: DataFrame) -> dict[int, dict[int, int]]:
    """Return the row count of each class for every fit, ordered by label."""
    counts_df = with_fit_number(examples).groupBy(FIT_COLUMN, "label").count()
    sizes = defaultdict(dict)
    count_rows = counts_df.orderBy("label").limit(MAX_CLASSES + 1).collect()
    if len(count_rows) > MAX_CLASSES:
        raise ValueError(
            f"The fits have more than {MAX_CLASSES} classes in all. Is the label a class label?"
        )
    for fit, label, size in count_rows:
        sizes[fit][label] = size
    return dict(sizes)


def class_sizes(examples: DataFrame) -> dict[int, int]:
    """Return the row count of each class across all fits, ordered by label."""
    return class_sizes_per_fit(examples.drop(FIT_COLUMN)).get(DEFAULT_FIT, {})


def apportion(sizes: Mapping[int, int], fraction: Fraction) -> dict[int, int]:
    """Allocate ``fraction`` of all rows, rounded up, to classes by largest remainder. Ties go to lower labels."""
    total = sum(sizes.values())
    sample_size = math.ceil(total * fraction)
    quotas = {label: sample_size * size // total for label, size in sizes.items()}
    labels_by_remainder = sorted(
        sizes, key=lambda label: (-(sample_size * sizes[label] % total), label)
    )
    for label in labels_by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _lookup_by_class(values_by_label: Mapping[int, int]) -> Column:
    return translate(col("label"), values_by_label, "int", "bigint")


def stratified_holdout(
    examples: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    exact_total: bool = True,
) -> DataFrame:
    """Add a ``split`` column stratified by ``label``. Rows must have a unique ``row_id``.

    With ``exact_total``, the test set holds ``test_fraction`` of all rows, rounded up. Otherwise each
    class's test size is rounded independently to the nearest integer.
    """
    sizes = class_sizes(examples)
    fraction = Fraction(str(test_fraction))
    quotas = (
        apportion(sizes, fraction)
        if exact_total
        else {label: round(size * fraction) for label, size in sizes.items()}
    )
    sort_key = shuffle_key(seed, lit("stratified_holdout"), "row_id")
    ranked_df = with_shuffled_positions(
        examples,
        ["label"],
        sort_key,
        hot_keys_from_sizes(examples, ["label"], list(sizes.items())),
    )
    split = when(col("position") < _lookup_by_class(quotas), TEST).otherwise(TRAIN)
    return ranked_df.select(*examples.columns, split.alias("split"))


def stratified_folds(
    examples: DataFrame, num_folds: int, repeats: int = 1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Replicate rows for each ``repeat_no`` and add a ``fold`` stratified by ``label``. Requires a unique ``row_id``.

    Each repeat reshuffles every class and assigns folds round-robin, one class after another, so fold
    sizes differ by at most one, both overall and within a class. ``repeat_no`` and ``fold`` are 1-based.
    """
    sizes = class_sizes(examples)
    class_offsets = dict(
        zip(sizes, accumulate(sizes.values(), initial=0), strict=False)
    )
    repeated_df = examples.withColumn(
        "repeat_no", explode(sequence(lit(1), lit(repeats)))
    )
    stratum_keys = ["repeat_no", "label"]
    sort_key = shuffle_key(seed, lit("stratified_folds"), "repeat_no", "row_id")
    stratum_sizes = [
        (repeat_no, *label_and_size)
        for repeat_no in range(1, repeats + 1)
        for label_and_size in sizes.items()
    ]
    ranked_df = with_shuffled_positions(
        repeated_df,
        stratum_keys,
        sort_key,
        hot_keys_from_sizes(repeated_df, stratum_keys, stratum_sizes),
    )
    fold = (col("position") + _lookup_by_class(class_offsets)) % num_folds + 1
    return ranked_df.select(*repeated_df.columns, fold.cast("int").alias("fold"))
