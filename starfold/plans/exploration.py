"""Exploratory analysis jobs for the ratings data: totals, user activity, cohorts and outlier accounts."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    try_divide,
)

from starfold.functions.demographics import (
    MAX_AGE_CODE,
    MIN_AGE_CODE,
    build_profile_label_columns,
)
from starfold.operators.activity import (
    cohort_means,
    explode_cohorts,
    is_heavy_user,
    is_outlier,
    find_outlier_users,
    user_rating_stats,
)
from starfold.operators.movie_lists import long_tail_distribution
from starfold.operators.profiling import QUARTILES, box_statistics
from starfold.operators.ranking import with_sorted_positions
from starfold.operators.skew import join_dimension
from starfold.plans.inputs import read_counted_ratings, read_valid_ratings
from starfold.session import run_concurrently
from starfold.sources.storage import TableStore, frees_scratch, materialize
from starfold.sources.tables import read_table

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
HLL_PRECISION_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _join_user_stats(ratings: DataFrame, users: DataFrame) -> DataFrame:
    return users.join(user_rating_stats(ratings), "user_id").withColumns(
        build_profile_label_columns()
    )


def _read_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _join_user_stats(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "users")
    )


def _filter_extreme_age_bands(active_users: DataFrame) -> DataFrame:
    return active_users.filter(col("age").isin(MIN_AGE_CODE, MAX_AGE_CODE))


def _rank_heavy_extreme_age_users(active_users: DataFrame) -> DataFrame:
    output_cols = ["age_label", "rating_count", "mean_rating"]
    heavy_users_df = (
        _filter_extreme_age_bands(active_users)
        .filter(is_heavy_user())
        .select("user_id", *output_cols)
    )
    return with_sorted_positions(
        heavy_users_df, [], [desc("rating_count"), "user_id"]
    ).select("user_id", "place", *output_cols)


def _extreme_age_band_distribution(active_users: DataFrame) -> DataFrame:
    box_stats_df = box_statistics(
        _filter_extreme_age_bands(active_users), ["age_label"], "mean_rating"
    )
    return box_stats_df.withColumnRenamed("value_count", "user_count")


def _dataset_totals(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    counts_df = ratings.agg(count("*").alias("ratings")).select(
        users.agg(count("*")).scalar().alias("users"),
        movies.agg(count("*")).scalar().alias("movies"),
        "ratings",
    )
    return counts_df.withColumn(
        "sparsity",
        1 - try_divide("ratings", col("users").cast("double") * col("movies")),
    )


def _count_by_rating(ratings: DataFrame) -> DataFrame:
    return (
        ratings.filter(isnotnull("rating"))
        .groupBy("rating")
        .agg(count("*").alias("rating_count"))
    )


def _cohort_sizes(users: DataFrame) -> DataFrame:
    cohorts_df = explode_cohorts(users).filter(isnotnull("label"))
    return cohorts_df.groupBy("attribute", "label").agg(count("*").alias("user_count"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user, movie and rating counts and the sparsity of the user-movie matrix."""
    return _dataset_totals(
        *(read_table(spark, data_dir, name) for name in ("ratings", "users", "movies"))
    )


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each rating value, including out-of-range values."""
    return _count_by_rating(read_table(spark, data_dir, "ratings"))


def demographic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per gender, age band and occupation."""
    return _cohort_sizes(read_table(spark, data_dir, "users"))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active user's profile, rating count and mean rating."""
    active_users = _read_active_users(spark, data_dir)
    return active_users.select(
        "user_id",
        "gender",
        "age_label",
        "occupation_label",
        "rating_count",
        "mean_rating",
    )


def heavy_edge_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users with over 500 ratings in the youngest and oldest age bands by descending rating count."""
    return _rank_heavy_extreme_age_users(_read_active_users(spark, data_dir))


def edge_band_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics of users' mean ratings in the youngest and oldest age bands."""
    return _extreme_age_band_distribution(_read_active_users(spark, data_dir))


@frees_scratch
def cohort_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per gender, age band and occupation, and its difference from the global mean."""
    return cohort_means(_read_active_users(spark, data_dir))


def outlier_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return under-18 accounts with over 500 ratings, with per-user and total counts of their rating rows."""
    outliers_df = materialize(
        find_outlier_users(
            read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "users")
        )
    )
    return outliers_df.select(
        "user_id",
        "rating_count",
        col("row_count").alias("flagged_rows"),
        outliers_df.agg(F.sum("row_count")).scalar().alias("total_flagged_rows"),
    )


def movie_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies by descending rating count, with the cumulative share of ratings."""
    return long_tail_distribution(
        read_counted_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def approx_cohort_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts in the ratings, per age code and overall (``all``).

    A single scan builds HyperLogLog sketches per age code, which are merged to produce the ``all`` row.
    """
    user_ages_df = read_table(spark, data_dir, "users").select("user_id", "age")
    sketches_df = (
        join_dimension(read_valid_ratings(spark, data_dir), user_ages_df, ["user_id"])
        .groupBy("age")
        .agg(
            count("*").alias("rating_count"),
            hll_sketch_agg("user_id", HLL_PRECISION_BITS).alias("user_count"),
            hll_sketch_agg("movie_id", HLL_PRECISION_BITS).alias("movie_count"),
        )
    )
    cohort_keys = array(coalesce(col("age").cast("string"), lit("unknown")), lit("all"))
    approx_count_cols = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("user_count", "movie_count")
    ]
    cohort_sketches_df = sketches_df.withColumn("cohort", explode(cohort_keys))
    return cohort_sketches_df.groupBy("cohort").agg(
        F.sum("rating_count").alias("rating_count"), *approx_count_cols
    )


def approx_band_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of users' mean ratings per age code, using quantile sketches to avoid a sort."""
    quartiles = percentile_approx(
        "mean_rating", list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _read_active_users(spark, data_dir)
        .dropna(subset=["age", "mean_rating"])
        .groupBy("age")
        .agg(
            count("*").alias("user_count"),
            *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
        )
    )


def _build_report_section(
    rows: DataFrame, section: Column, label: str, value_col: str
) -> DataFrame:
    section_df = rows.select(
        section, col(label).cast("string"), col(value_col).cast("double")
    )
    return section_df.toDF("section", "label", "figure")


def _build_report(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, active_users: DataFrame
) -> DataFrame:
    attribute = col("attribute")
    totals_df = _dataset_totals(ratings, users, movies).unpivot(
        [], None, "name", "value"
    )
    cohort_sizes_df = _cohort_sizes(users).filter(attribute != "gender")
    cohort_means_df = cohort_means(active_users).filter(attribute != "occupation")
    sections = [
        _build_report_section(totals_df, lit("totals"), "name", "value"),
        _build_report_section(
            _count_by_rating(ratings), lit("rating_count"), "rating", "rating_count"
        ),
        _build_report_section(
            cohort_sizes_df, concat(lit("users_by_"), attribute), "label", "user_count"
        ),
        _build_report_section(
            cohort_means_df, concat(lit("mean_by_"), attribute), "label", "mean_rating"
        ),
    ]
    return reduce(DataFrame.unionByName, sections)


@frees_scratch
def rating_exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the exploration report, with columns ``section``, ``label`` and ``figure``.

    Also writes the heavy users and box-plot statistics for the youngest and oldest age bands.
    """
    store = TableStore(spark, output_dir)
    ratings, users, movies = (
        read_table(spark, data_dir, name, store)
        for name in ("ratings", "users", "movies")
    )
    active_users = materialize(_join_user_stats(ratings, users))
    table_builders = {
        "exploration_report": lambda: _build_report(
            ratings, users, movies, active_users
        ),
        "heavy_edge_users": lambda: _rank_heavy_extreme_age_users(active_users).orderBy(
            "place"
        ),
        "edge_band_spread": lambda: _extreme_age_band_distribution(active_users),
    }
    report_df, *_ = run_concurrently(
        spark, lambda name: store.write(name, table_builders[name]()), table_builders
    )
    return report_df


@frees_scratch
def rating_master_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all ratings, including invalid ones, enriched with user and movie attributes and an outlier-user flag."""
    store = TableStore(spark, output_dir)
    ratings, users, movies = (
        read_table(spark, data_dir, name, store)
        for name in ("ratings", "users", "movies")
    )
    user_dim_df = materialize(
        user_rating_stats(ratings)
        .select("user_id", "rating_count")
        .join(users, "user_id", "left")
    )
    enriched_df = join_dimension(
        join_dimension(ratings, user_dim_df, ["user_id"]),
        movies,
        ["movie_id"],
        count_in=ratings,
    )
    master_df = enriched_df.withColumns(build_profile_label_columns()).select(
        *ratings.columns,
        *users.drop("user_id").columns,
        *build_profile_label_columns(),
        *movies.drop("movie_id").columns,
        col("rating_count").alias("user_rating_count"),
        is_outlier().alias("is_outlier"),
    )
    return store.write("rating_master", master_df)
