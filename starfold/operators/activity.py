"""User activity statistics: per-user rating counts and means, cohort means and outlier accounts.

These statistics describe the raw ratings, so all non-null ratings are included, even out-of-range ones.
Ratings are aggregated per user before any join, so even the most active account contributes one row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
)

from starfold.functions.demographics import (
    AGE_LABELS,
    GENDER_CODES,
    OCCUPATION_LABELS,
    MIN_AGE_CODE,
    decode,
)
from starfold.operators.ranking import with_sorted_positions
from starfold.sources.storage import materialize

# Users with more ratings than this are heavy users. Heavy users under 18 are outliers.
HEAVY_USER_THRESHOLD = 500


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Compute each user's ``row_count``, and the ``rating_count``, ``rating_sum`` and ``mean_rating`` of non-null ratings."""
    return (
        ratings.filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            count("*").alias("row_count"),
            count("rating").alias("rating_count"),
            F.sum("rating").alias("rating_sum"),
            avg("rating").alias("mean_rating"),
        )
    )


def is_heavy_user(heavy_threshold: int = HEAVY_USER_THRESHOLD) -> Column:
    """Return whether a user's ``rating_count`` exceeds ``heavy_threshold``."""
    return col("rating_count") > heavy_threshold


def is_outlier(heavy_threshold: int = HEAVY_USER_THRESHOLD) -> Column:
    """Return whether a heavy user's reported age is under 18, which suggests a shared account. Never null."""
    return coalesce(
        (col("age") == MIN_AGE_CODE) & is_heavy_user(heavy_threshold), lit(False)
    )


def find_outlier_users(
    ratings: DataFrame, users: DataFrame, heavy_threshold: int = HEAVY_USER_THRESHOLD
) -> DataFrame:
    """Return the rating statistics of outlier accounts."""
    heavy_users = user_rating_stats(ratings).filter(is_heavy_user(heavy_threshold))
    return heavy_users.join(
        users.filter(col("age") == MIN_AGE_CODE), "user_id", "left_semi"
    )


def explode_cohorts(profiles: DataFrame) -> DataFrame:
    """Explode each profile into gender, age and occupation rows, adding ``attribute``, ``label`` and ``sort_key``."""

    def build_cohort(
        attribute: str, label: Column, known_codes: list, code: Column
    ) -> Column:
        sort_key = struct(
            (~col(attribute).isin(known_codes)).alias("unknown"),
            code.alias("code"),
            label.alias("label"),
        )
        return struct(
            lit(attribute).alias("attribute"),
            label.alias("label"),
            sort_key.alias("sort_key"),
        )

    cohorts = array(
        build_cohort("gender", col("gender"), list(GENDER_CODES), lit(0)),
        build_cohort("age", decode("age", AGE_LABELS), list(AGE_LABELS), col("age")),
        build_cohort(
            "occupation",
            decode("occupation", OCCUPATION_LABELS),
            list(OCCUPATION_LABELS),
            col("occupation"),
        ),
    )
    return profiles.select("*", inline(cohorts))


def cohort_means(active_users: DataFrame) -> DataFrame:
    """Compute each cohort's mean rating and its ``difference`` from the overall mean.

    The input holds user profiles with their rating statistics, and all ratings are weighted equally.
    ``place`` ranks known codes in their natural order, followed by unknown codes. Codes are free text,
    so an attribute's cardinality is unbounded.
    """
    by_cohort = explode_cohorts(active_users.filter(col("rating_count") > 0)).groupBy(
        "attribute", "label", "sort_key"
    )
    totals = materialize(
        by_cohort.agg(
            *[F.sum(name).alias(name) for name in ("rating_count", "rating_sum")]
        )
    )
    # Every rating is in exactly three cohorts (including null-code cohorts), so this ratio is the overall mean.
    overall_mean = totals.agg(F.sum("rating_sum") / F.sum("rating_count")).scalar()
    cohort_mean = col("rating_sum") / col("rating_count")
    return (
        with_sorted_positions(
            totals.filter(isnotnull("label")), ["attribute"], ["sort_key"]
        )
        .withColumns(
            {
                "place": col("place").cast("int"),
                "mean_rating": cohort_mean,
                "difference": cohort_mean - overall_mean,
            }
        )
        .select(
            "attribute", "label", "place", "rating_count", "mean_rating", "difference"
        )
    )
