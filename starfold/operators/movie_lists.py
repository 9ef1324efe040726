"""Non-personalized movie recommendation lists, overall or per segment, built from counted ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, try_divide

from starfold.functions.numeric import round_for_comparison
from starfold.operators.ranking import (
    with_sorted_positions,
    top_k_overall,
    top_k_per_group,
)
from starfold.operators.ratings import mean_rating

DEFAULT_TOP_K = 10
# A movie needs more ratings than this for its mean rating to be considered reliable.
RATING_COUNT_THRESHOLD = 5
DAMPING = 10


def movie_statistics(ratings: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``rating_count`` and ``mean_rating`` for each rated movie."""
    return ratings.groupBy(*group_cols, "movie_id").agg(
        F.sum("copies").alias("rating_count"), mean_rating().alias("mean_rating")
    )


def top_by_rating_count(ratings: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``k`` most-rated movies. As in all lists, the final tiebreaker is the lower movie ID."""
    return top_k_overall(
        movie_statistics(ratings), [-col("rating_count"), "movie_id"], k
    )


def top_by_mean_rating(
    ratings: DataFrame,
    group_cols: Sequence[str] = (),
    k: int = DEFAULT_TOP_K,
    count_threshold: int = RATING_COUNT_THRESHOLD,
) -> DataFrame:
    """Return the top ``k`` movies by mean rating, overall or per group, with more than ``count_threshold`` ratings."""
    eligible = movie_statistics(ratings, group_cols).filter(
        col("rating_count") > count_threshold
    )
    order = [-col("mean_rating"), -col("rating_count"), "movie_id"]
    return (
        top_k_per_group(eligible, group_cols, order, k)
        if group_cols
        else top_k_overall(eligible, order, k)
    )


def top_by_damped_mean(
    ratings: DataFrame, k: int = DEFAULT_TOP_K, damping: float = DAMPING
) -> DataFrame:
    """Return the top ``k`` movies by Bayesian average, adding ``damping`` pseudo-ratings at the global mean."""
    rating_sum = col("stars")
    rating_count = col("rating_count")
    movie_totals = ratings.groupBy("movie_id").agg(
        F.sum("copies").alias("rating_count"),
        F.sum(col("rating") * col("copies")).alias("stars"),
    )
    global_mean = movie_totals.agg(
        try_divide(F.sum(rating_sum), F.sum(rating_count))
    ).scalar()
    damped = movie_totals.withColumn(
        "damped_mean", (rating_sum + damping * global_mean) / (rating_count + damping)
    ).drop("stars")
    return top_k_overall(
        damped, [-round_for_comparison("damped_mean"), -rating_count, "movie_id"], k
    )


def join_movie_details(ranked: DataFrame, movies: DataFrame) -> DataFrame:
    """Add titles and genres to ranked lists. Movies missing from the catalogue are dropped, leaving rank gaps."""
    return ranked.join(movies, "movie_id")


def long_tail_distribution(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rank the whole catalogue by descending rating count, with the cumulative share of all ratings."""
    counts = (
        movies.join(movie_statistics(ratings), "movie_id", "left")
        .select("movie_id", "rating_count")
        .fillna(0)
    )
    ranked = with_sorted_positions(
        counts, [], [desc("rating_count"), "movie_id"], col("rating_count")
    )
    share = try_divide(col("position") + col("rating_count"), "total")
    return ranked.select(
        "movie_id", "place", "rating_count", share.alias("cumulative_share")
    )
