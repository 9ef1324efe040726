"""Streaming jobs that update tables and alerts as ratings arrive.

The aggregations intentionally have no watermark: late ratings must always be counted, and a far-future
timestamp must not cause other ratings to be dropped. State is only one row per movie, day or user.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
)
from pyspark.sql.types import StructType

from starfold.functions.demographics import MIN_AGE_CODE
from starfold.operators.activity import is_heavy_user, is_outlier, user_rating_stats
from starfold.operators.rating_metrics import RELEVANCE_THRESHOLD
from starfold.operators.ratings import is_valid_rating
from starfold.operators.skew import can_broadcast, join_dimension
from starfold.sources.feeds import (
    RATING_FEED,
    filter_valid_lines,
    filter_rejected_lines,
)
from starfold.sources.storage import TableStore
from starfold.sources.tables import read_table
from starfold.streaming.sinks import AppendTable, Intake, UpsertTable

# Timestamps at or after this value are treated as invalid, e.g. milliseconds instead of seconds.
MAX_EPOCH_SECONDS = int(datetime(2100, 1, 1, tzinfo=UTC).timestamp())

_SECONDS_PER_DAY = 86_400


def stream_rating_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Append incoming ratings enriched with user profiles and movie titles, and quarantine invalid lines."""
    store = TableStore(spark, output_dir)
    profiles = read_table(spark, data_dir, "users").drop("zip_code")
    titles = read_table(spark, data_dir, "movies").drop("genres")
    parsed_df = RATING_FEED.parse(intake.read(spark, data_dir, "feed_lines"))
    schema_dfs = (
        parsed_df.select("line_id", *RATING_FEED.columns),
        profiles.drop("user_id"),
        titles.drop("movie_id"),
    )
    table = AppendTable(
        store,
        "enriched_ratings",
        StructType([field for df in schema_dfs for field in df.schema]),
    )
    quarantine = AppendTable(
        store, "ratings_quarantine", filter_rejected_lines(parsed_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.append(filter_rejected_lines(batch_df), batch_id)
        ratings = filter_valid_lines(batch_df)
        table.append(
            join_dimension(
                join_dimension(ratings, profiles, ["user_id"]),
                titles,
                ["movie_id"],
                count_in=ratings,
            ),
            batch_id,
        )

    intake.for_each_batch(parsed_df, store, table.name, process_batch)
    return table.read()


def _upsert_stream(
    stream: DataFrame, store: TableStore, name: str, keys: list[str], intake: Intake
) -> DataFrame:
    table = UpsertTable(store, name, stream.schema, keys)
    intake.for_each_batch(stream, store, name, table.upsert)
    return table.read()


def stream_movie_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Maintain each movie's rating count, mean rating, like count and latest rating timestamp."""
    movie_stats = (
        intake.read(spark, data_dir, "ratings")
        .filter(is_valid_rating())
        .groupBy("movie_id")
        .agg(
            count("*").alias("rating_count"),
            avg("rating").alias("mean_rating"),
            count_if(col("rating") >= RELEVANCE_THRESHOLD).alias("liked_count"),
            F.max("ts").alias("last_ts"),
        )
    )
    return _upsert_stream(
        movie_stats, TableStore(spark, output_dir), "movie_stats", ["movie_id"], intake
    )


def stream_daily_histogram(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Maintain rating counts per UTC day and rating value. Late ratings update the count for their event date."""
    day = date_from_unix_date(floor(col("ts") / _SECONDS_PER_DAY).cast("int"))
    histogram = (
        intake.read(spark, data_dir, "ratings")
        .filter(is_valid_rating() & (col("ts") >= 0) & (col("ts") < MAX_EPOCH_SECONDS))
        .groupBy(day.alias("rating_day"), "rating")
        .agg(count("*").alias("rating_count"))
    )
    return _upsert_stream(
        histogram,
        TableStore(spark, output_dir),
        "daily_histogram",
        ["rating_day", "rating"],
        intake,
    )


def stream_outlier_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Maintain stats for under-18 users with over 500 ratings, and alert once when each crosses that threshold."""
    store = TableStore(spark, output_dir)
    ages = read_table(spark, data_dir, "users").select("user_id", "age")
    ratings = intake.read(spark, data_dir, "ratings")
    minors = ages.filter(col("age") == MIN_AGE_CODE)
    # Filtering before the aggregation limits state to these users. A shuffle join on raw ratings would
    # be skewed by the most active user, so filter after aggregating when a broadcast is not possible.
    if can_broadcast(minors):
        ratings = ratings.join(broadcast(minors), "user_id", "left_semi")
    heavy_users = (
        user_rating_stats(ratings)
        .filter(is_heavy_user())
        .select("user_id", "rating_count", "mean_rating")
    )
    table = UpsertTable(store, "outlier_users", heavy_users.schema, ["user_id"])
    alerts = AppendTable(store, "outlier_alerts", heavy_users.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        outliers = batch_df.join(ages, "user_id").filter(is_outlier()).drop("age")
        alerts.append(
            outliers.join(alerts.read(before_batch=batch_id), "user_id", "left_anti"),
            batch_id,
        )
        table.upsert(outliers, batch_id)

    intake.for_each_batch(heavy_users, store, table.name, process_batch)
    return table.read()
