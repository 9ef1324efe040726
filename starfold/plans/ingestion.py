"""Jobs that ingest raw text files into typed tables, then audit and update those tables.

Each feed is read from the files in ``<data_dir>/<feed>/`` or from the ``feed_lines`` table (one row per line).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from starfold.functions.demographics import (
    AGE_LABELS,
    GENDER_CODES,
    OCCUPATION_LABELS,
    build_profile_label_columns,
)
from starfold.functions.mail_text import MAIL_FEATURES
from starfold.operators.profiling import tally_checks
from starfold.operators.ratings import (
    USER_MOVIE_KEYS,
    get_latest_ratings,
    upsert_ratings,
)
from starfold.operators.skew import collapse_duplicates
from starfold.plans.inputs import read_valid_ratings
from starfold.session import run_concurrently
from starfold.sources.feeds import (
    MAIL_FEED,
    MOVIE_FEED,
    RATING_FEED,
    USER_FEED,
    WINE_FEED,
    Feed,
    filter_valid_lines,
    filter_rejected_lines,
)
from starfold.sources.schemas import MAX_RATING, MIN_RATING
from starfold.sources.storage import TableStore, frees_scratch
from starfold.sources.tables import read_feed, read_table

# Users with fewer ratings than this have too little history for reliable recommendations.
MIN_RATING_COUNT = 20


def _overwrite_feed_tables(
    parsed_df: DataFrame, feed: Feed, store: TableStore
) -> DataFrame:
    """Overwrite a feed's typed and quarantine tables, so that reruns are idempotent."""
    valid_df = filter_valid_lines(parsed_df).select(*feed.columns)
    if feed is USER_FEED:
        valid_df = valid_df.withColumns(build_profile_label_columns())
    return store.write_all(
        {
            feed.name: valid_df,
            f"{feed.name}_quarantine": filter_rejected_lines(parsed_df),
        }
    )[feed.name]


@frees_scratch
def _ingest_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: Feed
) -> DataFrame:
    return _overwrite_feed_tables(
        read_feed(spark, data_dir, feed), feed, TableStore(spark, output_dir)
    )


def ingest_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ``user_id::movie_id::rating::ts`` lines, and quarantine invalid lines with a rejection reason."""
    return _ingest_feed(spark, data_dir, output_dir, RATING_FEED)


def ingest_user_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ``::``-delimited user profiles, add age and occupation labels, and quarantine invalid lines."""
    return _ingest_feed(spark, data_dir, output_dir, USER_FEED)


def ingest_movie_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the Latin-1 movie catalogue with titles unchanged, and quarantine invalid lines."""
    return _ingest_feed(spark, data_dir, output_dir, MOVIE_FEED)


def ingest_wine_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ``;``-delimited wine samples, skipping each file's header, and quarantine invalid lines."""
    return _ingest_feed(spark, data_dir, output_dir, WINE_FEED)


def ingest_mail_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load comma-delimited email records into named feature columns, and return a ``features`` array and the label."""
    return _ingest_feed(spark, data_dir, output_dir, MAIL_FEED).select(
        array(*MAIL_FEATURES).alias("features"), "is_spam"
    )


@frees_scratch
def load_rating_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the rating, user and movie files, and return per-file counts of loaded, skipped and rejected lines."""
    store = TableStore(spark, output_dir)
    status = col("status")

    def load_feed(feed: Feed) -> DataFrame:
        parsed_df = read_feed(spark, data_dir, feed)
        _overwrite_feed_tables(parsed_df, feed, store)
        loaded_id = when(status == "loaded", col(feed.columns[0]))
        return parsed_df.select("feed", "file_name", status, loaded_id.alias("id"))

    line_status_dfs = run_concurrently(
        spark, load_feed, [RATING_FEED, USER_FEED, MOVIE_FEED]
    )
    load_summary_df = (
        reduce(DataFrame.unionByName, line_status_dfs)
        .groupBy("feed", "file_name")
        .agg(
            count("*").alias("line_count"),
            *[
                count_if(status == name).alias(name)
                for name in ("loaded", "skipped", "rejected")
            ],
            count_distinct("id").alias("distinct_ids"),
        )
    )
    return store.report("load_ledger", load_summary_df)


@frees_scratch
def merge_rating_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming rating files into ``current_ratings``, which holds the latest rating per user and movie.

    The first run initializes the table from ``ratings``. Each merge writes a new table version, so an
    interrupted run leaves the previous version intact. Replaying a batch does not change any ratings.
    """
    store = TableStore(spark, output_dir)
    if not store.has("current_ratings"):
        initial_df = get_latest_ratings(read_valid_ratings(spark, data_dir))
        store.write("current_ratings", initial_df.withColumn("outcome", lit("kept")))
    parsed_df = read_feed(spark, data_dir, RATING_FEED)
    store.write("ratings_quarantine", filter_rejected_lines(parsed_df))
    return store.write(
        "current_ratings",
        upsert_ratings(store.read("current_ratings"), filter_valid_lines(parsed_df)),
    )


def _any_null(df: DataFrame) -> Column:
    return reduce(lambda acc, is_null: acc | is_null, map(isnull, df.columns))


def _with_rating_counts(
    dimension_df: DataFrame, ratings: DataFrame, key: str
) -> DataFrame:
    """Full outer join a dimension to its ``rating_rows`` counts, with ``listed`` marking keys in the dimension."""
    counts_df = ratings.groupBy(key).agg(count("*").alias("rating_rows"))
    return (
        dimension_df.withColumn("listed", lit(True))
        .join(counts_df, key, "full")
        .fillna({"listed": False, "rating_rows": 0})
    )


@frees_scratch
def rating_data_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count nulls, duplicates, out-of-range values and orphaned foreign keys in ratings, users and movies."""
    ratings, users, movies = (
        read_table(spark, data_dir, name) for name in ("ratings", "users", "movies")
    )
    copies = col("copies")
    rating_rows = col("rating_rows")
    in_dimension = col("listed")
    user_counts_df = _with_rating_counts(users, ratings, "user_id")
    movie_counts_df = _with_rating_counts(movies, ratings, "movie_id")
    has_valid_codes = (
        col("gender").isin(*GENDER_CODES)
        & col("age").isin(*AGE_LABELS)
        & col("occupation").isin(*OCCUPATION_LABELS)
    )

    def count_duplicates(df: DataFrame, check_name: str) -> DataFrame:
        return tally_checks(
            collapse_duplicates(df),
            {check_name: when(~_any_null(df), copies - 1)},
            copies,
        )

    def count_orphans(counts_df: DataFrame, key: str, check_name: str) -> DataFrame:
        return tally_checks(
            counts_df,
            {check_name: when(isnotnull(key) & ~in_dimension, rating_rows)},
            rating_rows,
        )

    rating_checks = {
        "null_field": when(_any_null(ratings), copies),
        "off_scale": when(~col("rating").between(MIN_RATING, MAX_RATING), copies),
        "repeated_row": copies - 1,
    }
    user_checks = {
        "null_field": _any_null(users),
        "unknown_code": ~has_valid_codes,
        "few_ratings": rating_rows < MIN_RATING_COUNT,
    }
    movie_checks = {"null_field": _any_null(movies), "never_rated": rating_rows == 0}
    results_by_table = {
        "ratings": [
            tally_checks(collapse_duplicates(ratings), rating_checks, copies),
            count_duplicates(ratings.select(*USER_MOVIE_KEYS), "repeated_pair"),
            count_orphans(user_counts_df, "user_id", "unknown_user"),
            count_orphans(movie_counts_df, "movie_id", "unknown_movie"),
        ],
        "users": [
            tally_checks(user_counts_df.filter(in_dimension), user_checks, in_dimension)
        ],
        "movies": [
            tally_checks(
                movie_counts_df.filter(in_dimension), movie_checks, in_dimension
            ),
            count_duplicates(movies.select("title"), "repeated_title"),
        ],
    }
    audit_dfs = [
        df.select(lit(name).alias("table_name"), "*")
        for name, results in results_by_table.items()
        for df in results
    ]
    return TableStore(spark, output_dir).report(
        "audit", reduce(DataFrame.unionByName, audit_dfs)
    )
