"""Transformations that prepare ratings for recommenders.

Recommenders take *counted ratings*: rows of ``(user_id, movie_id, rating, copies)``, each representing
``copies`` identical ratings. A user-movie pair that is rated many times therefore needs only a few rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from starfold.functions.literals import nested_literal
from starfold.functions.numeric import weighted_mean
from starfold.operators.fits import FIT_COLUMN, with_fit_number
from starfold.operators.packed_blocks import aggregate_by_key
from starfold.operators.skew import (
    can_broadcast,
    join_dimension,
    repartition_by_keys,
    required_task_count,
)
from starfold.sources.schemas import MAX_RATING, MIN_RATING

USER_MOVIE_KEYS = ["user_id", "movie_id"]


def is_valid_rating() -> Column:
    """Return whether a row has both IDs and a rating within the valid range. The result is never null."""
    in_range = isnotnull("rating") & col("rating").between(MIN_RATING, MAX_RATING)
    return isnotnull("user_id") & isnotnull("movie_id") & in_range


def mean_rating() -> Column:
    """Return an aggregate for the mean rating, weighted by ``copies``."""
    return weighted_mean(col("rating"), col("copies"))


def overall_mean(ratings: DataFrame) -> Column:
    """Return the global mean of counted ratings as a scalar subquery."""
    return ratings.agg(mean_rating()).scalar()


def mean_per_fit(ratings: DataFrame) -> dict[int, float]:
    """Return the mean of each fit's counted ratings."""
    return dict(
        with_fit_number(ratings).groupBy(FIT_COLUMN).agg(mean_rating()).collect()
    )


def mean_per_user_movie(
    ratings: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Compute the mean ``rating`` and total ``copies`` per fit, user and movie, using `aggregate_by_key`."""
    weighted = with_fit_number(ratings).withColumn(
        "total", col("rating") * col("copies")
    )
    sums = aggregate_by_key(
        weighted,
        [FIT_COLUMN, *USER_MOVIE_KEYS],
        {"total": "sum", "copies": "sum"},
        num_partitions,
    )
    return sums.select(
        FIT_COLUMN,
        *USER_MOVIE_KEYS,
        try_divide("total", "copies").alias("rating"),
        "copies"
    )


def sparse_utility_matrix(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Build the sparse user-by-catalogue matrix: each user's non-zero cells in movie ID order, and a zero count.

    The partition count scales with the number of counted ratings, which are read more than once.
    """
    num_partitions = required_task_count(ratings)
    catalogue_ratings = join_dimension(
        ratings,
        movies.select("movie_id"),
        ["movie_id"],
        "left_semi",
        tasks=num_partitions,
    )
    cells = mean_per_user_movie(
        repartition_by_keys(catalogue_ratings, ["user_id"], num_partitions)
    )
    cells_by_user = cells.groupBy("user_id").agg(
        sort_array(collect_list(struct("movie_id", "rating"))).alias("cells")
    )
    row_cells = coalesce("cells", array())
    return users.join(cells_by_user, "user_id", "left").select(
        "user_id",
        row_cells.movie_id.alias("movie_ids"),
        row_cells.rating.alias("cell_values"),
        (movies.agg(count("*")).scalar() - size(row_cells)).alias("zero_cells"),
    )


def dense_utility_matrix(
    ratings: DataFrame, users: DataFrame, movie_ids: Sequence[int]
) -> DataFrame:
    """Build a dense row per user for a short list of movies, in ``movie_ids`` order and with 0 for missing ratings."""
    selected_ratings = ratings.filter(col("movie_id").isin(list(movie_ids)))
    cells = map_from_entries(collect_list(struct("movie_id", "rating")))
    movie_id_array = nested_literal(list(movie_ids), "array<bigint>")
    values = transform(
        movie_id_array,
        lambda movie_id: coalesce(try_element_at("cells", movie_id), lit(0.0)),
    )
    user_rows = users.join(
        mean_per_user_movie(selected_ratings)
        .groupBy("user_id")
        .agg(cells.alias("cells")),
        "user_id",
        "left",
    )
    return user_rows.select(
        "user_id", movie_id_array.alias("movie_ids"), values.alias("cell_values")
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating for each user-movie pair, breaking timestamp ties by the highest rating."""
    latest = F.max(struct("ts", "rating")).alias("latest")
    return (
        ratings.groupBy(*USER_MOVIE_KEYS)
        .agg(latest)
        .select(*USER_MOVIE_KEYS, "latest.rating", "latest.ts")
    )


def _merge_ratings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    combined = existing.withColumn("delivered", lit(False)).unionByName(
        incoming.withColumn("delivered", lit(True))
    )
    latest = combined.groupBy(*USER_MOVIE_KEYS).agg(
        F.max(struct("ts", "delivered", "rating")).alias("winner"),
        bool_and("delivered").alias("is_new"),
    )
    outcome = (
        when(col("is_new"), "inserted")
        .when(col("winner.delivered"), "updated")
        .otherwise("kept")
    )
    return latest.select(
        *USER_MOVIE_KEYS, "winner.rating", "winner.ts", outcome.alias("outcome")
    )


def upsert_ratings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming ratings into a table with one row per user-movie pair, adding each pair's ``outcome``.

    The latest rating is kept. Timestamp ties prefer the incoming row and then the higher rating, so
    duplicates and row order do not affect the result. If the incoming keys are small enough to
    broadcast, only the existing rows that match them are shuffled.
    """
    existing, incoming = (
        ratings.select(*USER_MOVIE_KEYS, "rating", "ts")
        for ratings in (existing, incoming)
    )
    if not can_broadcast(incoming.select(*USER_MOVIE_KEYS)):
        return _merge_ratings(existing, incoming)
    incoming_keys = broadcast(incoming.select(*USER_MOVIE_KEYS))
    unchanged = existing.join(incoming_keys, USER_MOVIE_KEYS, "left_anti").withColumn(
        "outcome", lit("kept")
    )
    return unchanged.unionByName(
        _merge_ratings(
            existing.join(incoming_keys, USER_MOVIE_KEYS, "left_semi"), incoming
        )
    )
