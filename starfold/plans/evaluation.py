"""Evaluation jobs for logs from externally run classifiers, recommenders and experiments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, inline, lit, when

from starfold.functions.numeric import round_for_comparison, is_finite
from starfold.operators.label_metrics import classification_report, overall_scores
from starfold.operators.movie_lists import DEFAULT_TOP_K
from starfold.operators.ranking import top_k_per_group
from starfold.operators.rating_metrics import (
    AT_10_COLUMN_NAMES,
    RELEVANCE_THRESHOLD,
    compare_models,
    ndcg,
    precision_recall,
    rating_errors,
)
from starfold.operators.ratings import USER_MOVIE_KEYS, is_valid_rating
from starfold.operators.significance import (
    best_models,
    friedman,
    mean_ranks,
    nemenyi,
    rank_within_folds,
    score_summary,
)
from starfold.operators.skew import join_dimension, with_copies
from starfold.sources.storage import materialize
from starfold.sources.tables import read_table

TRIAL_MODELS = ("alder", "birch", "cedar", "flat")
SPOT_CHECK_MOVIES = 5

_COMPARISON_KEYS = ["experiment_id", "metric"]


def _read_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "label_log")
        .dropna()
        .distinct()
        .withColumnRenamed("truth", "label")
    )


def classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, binary F1 (positive label 1) and macro F1 for each logged classifier run."""
    return overall_scores(_read_labelled_examples(spark, data_dir), ["run_id"])


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support for each logged run, plus summary rows."""
    return classification_report(_read_labelled_examples(spark, data_dir), ["run_id"])


def _read_finite_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "estimate_log")
        .filter(is_finite("estimate"))
        .distinct()
    )


def _read_scored_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_copies(
        _read_finite_estimates(spark, data_dir).filter(is_valid_rating())
    )


def rating_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and MAE for each recommender in the trial."""
    return rating_errors(_read_scored_ratings(spark, data_dir), ["model"])


def top_estimates_per_user(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` highest rating estimates for each recommender and user."""
    order_by = [desc("estimate"), "movie_id"]
    top_k_df = top_k_per_group(
        _read_finite_estimates(spark, data_dir), ["model", "user_id"], order_by, k
    )
    return top_k_df.select(
        "model", "user_id", "place", "movie_id", "estimate", "rating"
    )


def precision_recall_at_k(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    liked: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Compute mean precision@k and recall@k per recommender, treating ratings of at least ``liked`` as relevant."""
    return precision_recall(
        _read_scored_ratings(spark, data_dir), ["model"], k, liked
    ).withColumnsRenamed(AT_10_COLUMN_NAMES)


def ndcg_at_k(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute mean normalized discounted cumulative gain (NDCG@k) for each recommender."""
    return ndcg(_read_scored_ratings(spark, data_dir), ["model"], k).withColumnsRenamed(
        AT_10_COLUMN_NAMES
    )


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    liked: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Compare recommenders pairwise on RMSE, precision and recall, flagging any outright winner per metric."""
    scored_df = _read_scored_ratings(spark, data_dir)
    metrics_df = rating_errors(scored_df, ["model"]).join(
        precision_recall(scored_df, ["model"], k, liked), "model"
    )
    return compare_models(
        metrics_df.withColumnsRenamed(AT_10_COLUMN_NAMES),
        ["rmse", "precision_at_10", "recall_at_10"],
    )


def estimates_side_by_side(
    spark: SparkSession, data_dir: str, models: Sequence[str] = TRIAL_MODELS
) -> DataFrame:
    """Return the actual rating and each model's estimate for each user's five lowest movie IDs, as a spot check."""
    finite_estimate = when(is_finite("estimate"), col("estimate"))
    estimate_cols = [
        F.max(when(col("model") == model, finite_estimate)).alias(model)
        for model in models
    ]
    pivoted_df = (
        read_table(spark, data_dir, "estimate_log")
        .groupBy(*USER_MOVIE_KEYS)
        .agg(F.max("rating").alias("rating"), *estimate_cols)
    )
    spot_check_df = top_k_per_group(
        pivoted_df, ["user_id"], ["movie_id"], SPOT_CHECK_MOVIES
    )
    titles_df = read_table(spark, data_dir, "movies").select("movie_id", "title")
    return join_dimension(spot_check_df, titles_df, ["movie_id"]).select(
        *USER_MOVIE_KEYS, "title", "rating", *models
    )


def recommender_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Friedman test on the recommenders' RMSE, treating each user as a fold.

    Only user-movie pairs scored by every recommender are included, so per-user errors are comparable.
    """
    scored_df = _read_scored_ratings(spark, data_dir)
    model_count = scored_df.agg(count_distinct("model")).scalar()
    models_per_pair = count("*").over(Window.partitionBy(*USER_MOVIE_KEYS))
    common_pairs_df = scored_df.withColumn("scorers", models_per_pair).filter(
        col("scorers") == model_count
    )
    user_rmse_df = rating_errors(common_pairs_df, ["user_id", "model"]).select(
        lit("rmse").alias("metric"),
        "model",
        col("user_id").alias("fold"),
        round_for_comparison("rmse").alias("score"),
    )
    ranked_df = rank_within_folds(
        materialize(user_rmse_df), ["metric"], lower_is_better=lit(True)
    )
    friedman_df = friedman(mean_ranks(ranked_df, ["metric"]), ["metric"]).select(
        "*", inline("models")
    )
    return friedman_df.select(
        "model",
        col("fold_count").alias("user_count"),
        "mean_rank",
        "chi_square",
        "p_value",
    )


def _read_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "fold_scores")
        .distinct()
        .withColumnRenamed("model_no", "model")
    )


def _rank_fold_scores(
    spark: SparkSession, data_dir: str, average_ties: bool = False
) -> DataFrame:
    lower_is_better = col("metric") == "train_time"
    return rank_within_folds(
        _read_fold_scores(spark, data_dir),
        _COMPARISON_KEYS,
        lower_is_better,
        average_ties=average_ties,
    )


def _run_friedman_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return friedman(
        mean_ranks(_rank_fold_scores(spark, data_dir), _COMPARISON_KEYS),
        _COMPARISON_KEYS,
    )


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's per-fold scores, plus their mean and population standard deviation."""
    return score_summary(
        _read_fold_scores(spark, data_dir), _COMPARISON_KEYS
    ).withColumnRenamed("model", "model_no")


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model with the highest mean accuracy per experiment, breaking ties by lowest ``model_no``."""
    accuracy_df = _read_fold_scores(spark, data_dir).filter(col("metric") == "accuracy")
    return best_models(accuracy_df, ["experiment_id"]).withColumnRenamed(
        "model", "model_no"
    )


def fold_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's rank in every complete fold and its mean rank across those folds."""
    ranked_df = materialize(_rank_fold_scores(spark, data_dir))
    joined_df = join_dimension(
        ranked_df,
        materialize(mean_ranks(ranked_df, _COMPARISON_KEYS)),
        [*_COMPARISON_KEYS, "model"],
    )
    return joined_df.select(
        *_COMPARISON_KEYS,
        "fold",
        col("model").alias("model_no"),
        "score",
        "fold_rank",
        "mean_rank"
    )


def average_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean rank, averaging tied ranks so that identical models rank equally."""
    ranked_df = _rank_fold_scores(spark, data_dir, average_ties=True)
    return mean_ranks(ranked_df, _COMPARISON_KEYS).withColumnRenamed(
        "model", "model_no"
    )


def friedman_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Friedman test for significant differences in model ranks, per experiment and metric."""
    count_cols = [col(name).cast("int") for name in ("model_count", "fold_count")]
    return _run_friedman_tests(spark, data_dir).select(
        *_COMPARISON_KEYS, *count_cols, "chi_square", "p_value", "significant"
    )


def nemenyi_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag model pairs whose mean rank gap exceeds the critical difference, where the Friedman test is significant."""
    return nemenyi(_run_friedman_tests(spark, data_dir), _COMPARISON_KEYS)
