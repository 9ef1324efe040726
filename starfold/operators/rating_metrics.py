"""Recommender evaluation metrics, computed from counted ratings with an ``estimate`` column.

The functions take grouping columns, so one query plan can evaluate any number of models or folds.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    collect_list,
    count,
    desc,
    get,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from starfold.functions.literals import nested_literal
from starfold.functions.numeric import (
    clip,
    round_for_comparison,
    ratio_or_zero,
    sum_or_zero,
    weighted_mean,
)
from starfold.operators.movie_lists import DEFAULT_TOP_K
from starfold.operators.ranking import SortOrder, top_k_per_group
from starfold.operators.ratings import USER_MOVIE_KEYS
from starfold.operators.skew import (
    find_hot_keys,
    join_dimension,
    repartition_by_keys,
    required_task_count,
)

# Minimum rating for a movie to count as relevant to a user.
RELEVANCE_THRESHOLD = 4.0
ERROR_METRICS = ("rmse", "mae")
# Report column names for the ranking metrics at k = 10.
AT_10_COLUMN_NAMES = {
    "precision": "precision_at_10",
    "recall": "recall_at_10",
    "ndcg": "ndcg_at_10",
}
# Users with more rows than this are treated as hot keys, and only their top-k rows are shuffled.
SORTED_USER_ROWS = 50_000


def rating_errors(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the number of ``scored_rows``, the RMSE and the MAE for each group."""
    error = col("rating") - col("estimate")
    copies = col("copies")
    return scored.groupBy(*group_cols).agg(
        sum_or_zero(copies).alias("scored_rows"),
        sqrt(weighted_mean(error * error, copies)).alias("rmse"),
        weighted_mean(F.abs(error), copies).alias("mae"),
    )


def _estimate_order() -> SortOrder:
    return [desc("estimate"), "movie_id", "rating"]


def _with_top_k_copies(
    scored: DataFrame, user_keys: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Add ``earlier``, the count of preceding copies, and ``taken``, the row's copies within the user's top ``k``."""
    running_window = (
        Window.partitionBy(*user_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = scored.withColumn(
        "earlier", F.sum("copies").over(running_window) - col("copies")
    )
    return with_offsets.withColumn("taken", clip(k - col("earlier"), 0, col("copies")))


def _filter_top_k_copies(
    scored: DataFrame, user_keys: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the rows of `_with_top_k_copies` with a copy in the top ``k``. Safe for any number of rows per user."""
    return _with_top_k_copies(
        top_k_per_group(scored, user_keys, order, k), user_keys, order, k
    ).filter(col("taken") > 0)


def _sum_per_user(parts: Sequence[DataFrame], user_keys: Sequence[str]) -> DataFrame:
    """Sum the value columns of two DataFrames per user, using a union and one aggregation to avoid a join."""
    combined = parts[0].unionByName(parts[1], allowMissingColumns=True)
    return combined.groupBy(*user_keys).agg(
        *[sum_or_zero(name).alias(name) for name in combined.drop(*user_keys).columns]
    )


def precision_recall(
    scored: DataFrame,
    group_cols: Sequence[str],
    k: int = DEFAULT_TOP_K,
    liked: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Compute mean ``precision`` and ``recall`` at ``k`` over all users, with each user's rated movies as candidates.

    A row is recommended if its estimate is in the user's top ``k`` and is at least ``liked``, and relevant
    if its rating is at least ``liked``. Precision is hits divided by recommended rows, and recall is hits
    divided by relevant rows. Each is 0 where undefined.
    """
    user_keys = [*group_cols, "user_id"]
    is_relevant = (col("rating") >= liked).cast("int")
    # Rows are ranked by descending estimate, so filtering out low estimates first does not change the other ranks.
    recommended = _filter_top_k_copies(
        scored.filter(col("estimate") >= liked), user_keys, _estimate_order(), k
    )
    parts = [
        recommended.select(
            *user_keys,
            col("taken").alias("recommended"),
            (is_relevant * col("taken")).alias("hits"),
        ),
        scored.select(*user_keys, (is_relevant * col("copies")).alias("liked")),
    ]
    return _mean_over_users(
        _sum_per_user(parts, user_keys), group_cols, col("recommended")
    )


def _mean_over_users(
    users: DataFrame, group_cols: Sequence[str], recommended_count: Column
) -> DataFrame:
    return users.groupBy(*group_cols).agg(
        count("*").alias("user_count"),
        avg(ratio_or_zero("hits", recommended_count)).alias("precision"),
        avg(ratio_or_zero("hits", "liked")).alias("recall"),
    )


def list_precision_recall(
    test: DataFrame,
    listed: DataFrame,
    segment_cols: Sequence[str] = (),
    k: int = DEFAULT_TOP_K,
    liked: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Return one row with the mean ``precision`` and ``recall`` of fixed lists, over users with a relevant test movie.

    Precision is hits divided by ``k``, and recall is hits divided by the user's distinct relevant movies.
    Users are matched to lists on ``segment_cols``. The candidates, denominators and users differ from
    those of `precision_recall`, so the two results are only roughly comparable.
    """
    join_keys = [*segment_cols, "movie_id"]
    relevant = (
        test.filter(col("rating") >= liked)
        .select(*segment_cols, *USER_MOVIE_KEYS)
        .distinct()
    )
    with_hits = join_dimension(
        relevant, listed.select(*join_keys, lit(True).alias("hit")), join_keys
    )
    users = with_hits.groupBy("user_id").agg(
        count("hit").alias("hits"), count("*").alias("liked")
    )
    return _mean_over_users(users, [], lit(k))


def ndcg(
    scored: DataFrame,
    group_cols: Sequence[str],
    k: int = DEFAULT_TOP_K,
    row_count: int = 0,
) -> DataFrame:
    """Compute the mean normalized discounted cumulative gain (NDCG) at ``k`` over users.

    Pass ``row_count`` when the input is cheap to re-read. If it is large, users that are not hot keys
    are shuffled only once, instead of once per sort order and again for the aggregation.
    """
    user_keys = [*group_cols, "user_id"]
    orders = {"gain": _estimate_order(), "ideal": [desc("rating"), "movie_id"]}
    discounts = [1 / math.log2(rank + 1) for rank in range(1, k + 1)]
    cumulative_discounts = nested_literal(
        list(accumulate(discounts, initial=0.0)), "array<double>"
    )
    start = col("earlier").cast("int")
    end = (col("earlier") + col("taken")).cast("int")
    gain = when(
        col("taken") > 0,
        col("rating")
        * (get(cumulative_discounts, end) - get(cumulative_discounts, start)),
    )

    def compute_dcg_from_top_k(df: DataFrame) -> DataFrame:
        parts = [
            _filter_top_k_copies(df, user_keys, order, k).select(
                *user_keys, gain.alias(name)
            )
            for name, order in orders.items()
        ]
        return _sum_per_user(parts, user_keys)

    def compute_dcg_from_all_rows(df: DataFrame, num_partitions: int) -> DataFrame:
        df = repartition_by_keys(df, user_keys, num_partitions)
        for name, order in orders.items():
            df = _with_top_k_copies(df, user_keys, order, k).withColumn(name, gain)
        return df.groupBy(*user_keys).agg(
            *[sum_or_zero(name).alias(name) for name in orders]
        )

    if not (num_partitions := required_task_count(scored, row_count)):
        user_dcg = compute_dcg_from_top_k(scored)
    elif hot_keys := find_hot_keys(scored, user_keys, SORTED_USER_ROWS, row_count):
        hot_rows, other_rows = hot_keys.divide(scored)
        user_dcg = compute_dcg_from_top_k(hot_rows).unionByName(
            compute_dcg_from_all_rows(other_rows, num_partitions)
        )
    else:
        user_dcg = compute_dcg_from_all_rows(scored, num_partitions)
    return user_dcg.groupBy(*group_cols).agg(
        count("*").alias("user_count"), avg(try_divide("gain", "ideal")).alias("ndcg")
    )


def compare_models(scores: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compare models pairwise on each metric column. ``scores`` must have one row per ``model``."""
    unpivoted = scores.unpivot("model", list(metrics), "metric", "model_value")
    all_model_values = collect_list(
        struct(col("model").alias("rival"), col("model_value").alias("rival_value"))
    )
    difference = col("model_value") - col("rival_value")
    model_value = round_for_comparison("model_value")
    rival_value = round_for_comparison("rival_value")
    is_better = when(
        col("metric").isin(*ERROR_METRICS), model_value < rival_value
    ).otherwise(model_value > rival_value)
    return (
        unpivoted.withColumn(
            "field", all_model_values.over(Window.partitionBy("metric"))
        )
        .select("metric", "model", "model_value", inline("field"))
        .filter(col("model") != col("rival"))
        .select(
            "metric",
            "model",
            "rival",
            "model_value",
            "rival_value",
            difference.alias("difference"),
            try_divide(100 * difference, "rival_value").alias("percent"),
            bool_and(is_better)
            .over(Window.partitionBy("metric", "model"))
            .alias("beats_all"),
        )
    )
