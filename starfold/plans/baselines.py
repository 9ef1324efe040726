"""Non-personalized baseline recommenders that every model should outperform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starfold.functions.numeric import sum_or_zero
from starfold.functions.seeded import DEFAULT_SEED
from starfold.operators.movie_lists import (
    DEFAULT_TOP_K,
    top_by_damped_mean,
    top_by_mean_rating,
    top_by_rating_count,
    join_movie_details,
)
from starfold.operators.rating_metrics import (
    AT_10_COLUMN_NAMES,
    RELEVANCE_THRESHOLD,
    list_precision_recall,
    rating_errors,
)
from starfold.operators.ratings import overall_mean
from starfold.operators.splits import TRAIN_FRACTION, Split, split_per_user
from starfold.plans.inputs import (
    read_counted_ratings,
    read_rating_split,
    read_training_ratings,
    read_valid_ratings,
)
from starfold.sources.storage import create_local_df
from starfold.sources.tables import read_table

_TOP_MOVIE_COLUMNS = ["movie_id", "place", "title", "genres", "rating_count"]


def top_rated_movies(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` movies by mean rating, among those with more than five valid ratings."""
    top_movies_df = top_by_mean_rating(read_counted_ratings(spark, data_dir), k=k)
    return join_movie_details(
        top_movies_df, read_table(spark, data_dir, "movies")
    ).select(*_TOP_MOVIE_COLUMNS, "mean_rating")


def popular_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    train_share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the ``k`` movies with the most training ratings, the fallback for cold-start users."""
    top_movies_df = top_by_rating_count(
        read_training_ratings(spark, data_dir, train_share, seed), k
    )
    return join_movie_details(
        top_movies_df, read_table(spark, data_dir, "movies")
    ).select(*_TOP_MOVIE_COLUMNS)


def damped_mean_top_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    train_share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the top ``k`` movies by damped mean training rating, so a few high ratings cannot dominate."""
    top_movies_df = top_by_damped_mean(
        read_training_ratings(spark, data_dir, train_share, seed), k
    )
    return join_movie_details(
        top_movies_df, read_table(spark, data_dir, "movies")
    ).select(*_TOP_MOVIE_COLUMNS, "damped_mean")


def popularity_list_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    liked: float = RELEVANCE_THRESHOLD,
    train_share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute precision and recall of the ``k`` most popular movies against users' relevant held-out ratings."""
    train_df, test_df = read_rating_split(spark, data_dir, train_share, seed)
    top_movie_rows = (
        join_movie_details(
            top_by_rating_count(train_df, k), read_table(spark, data_dir, "movies")
        )
        .select("movie_id")
        .collect()
    )
    metrics_df = list_precision_recall(
        test_df,
        create_local_df(spark, top_movie_rows, "movie_id bigint"),
        k=k,
        liked=liked,
    )
    return metrics_df.withColumnsRenamed(AT_10_COLUMN_NAMES).select(
        lit(len(top_movie_rows)).alias("list_size"), "*"
    )


def global_mean_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    train_share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the RMSE of predicting the mean training rating for every test rating."""
    split_df = split_per_user(read_valid_ratings(spark, data_dir), train_share, seed)
    train_df, test_df = Split.of(
        split_df.groupBy("split", "rating").agg(F.sum("copies").alias("copies"))
    )
    return rating_errors(
        test_df.withColumn("estimate", overall_mean(train_df)), []
    ).select(
        train_df.agg(sum_or_zero("copies")).scalar().alias("train_rows"),
        col("scored_rows").alias("test_rows"),
        overall_mean(train_df).alias("train_mean"),
        "rmse",
    )
