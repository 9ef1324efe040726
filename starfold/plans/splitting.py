"""Jobs for train/test splits, k-fold assignment, sampling and utility matrices of the ratings."""

from pyspark.sql import DataFrame, SparkSession

from starfold.functions.seeded import DEFAULT_SEED
from starfold.operators.movie_lists import DEFAULT_TOP_K, top_by_rating_count
from starfold.operators.ratings import dense_utility_matrix, sparse_utility_matrix
from starfold.operators.skew import unfold_copies
from starfold.operators.splits import (
    TRAIN_FRACTION,
    coverage_per_split,
    assign_rating_folds,
    sample_exact,
    split_rows_per_user,
)
from starfold.plans.inputs import read_rating_split, read_valid_ratings
from starfold.sources.storage import TableStore, frees_scratch
from starfold.sources.tables import read_table

SAMPLE_SIZE = 20_000


@frees_scratch
def per_user_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split each user's valid ratings into train and test (80/20 by default) and write them partitioned by split."""
    split_df = split_rows_per_user(
        read_valid_ratings(spark, data_dir), train_share, seed
    )
    return TableStore(spark, output_dir).write(
        "rating_split", split_df, partition_by="split"
    )


def split_coverage(
    spark: SparkSession, data_dir: str, *, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Count the ratings and users in each split. At 80/20, users with one or two ratings have no test rows."""
    return coverage_per_split(read_valid_ratings(spark, data_dir), train_share)


def rating_kfold(
    spark: SparkSession, data_dir: str, *, folds: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign each valid rating to one of ``folds`` equally sized folds."""
    return unfold_copies(
        assign_rating_folds(read_valid_ratings(spark, data_dir), folds, seed)
    ).drop("copy_no")


def rating_sample_exact(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a reproducible random sample of exactly ``size`` valid ratings for quick experiments."""
    return sample_exact(read_valid_ratings(spark, data_dir), size, seed)


def utility_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    train_share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a sparse utility matrix of the training ratings over all users and movies, with one row per user."""
    users = read_table(spark, data_dir, "users")
    movies = read_table(spark, data_dir, "movies")
    return sparse_utility_matrix(
        read_rating_split(spark, data_dir, train_share, seed).train, users, movies
    )


def popular_utility_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    train_share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a dense utility matrix of all users and the ``k`` most-rated movies, filling missing ratings with 0."""
    train = read_rating_split(spark, data_dir, train_share, seed).train
    movie_ids = [
        row.movie_id for row in top_by_rating_count(train, k).orderBy("place").collect()
    ]
    return dense_utility_matrix(train, read_table(spark, data_dir, "users"), movie_ids)
