"""Tests that splits, folds and samples have exact sizes and do not depend on partitioning."""

import math
from collections import Counter
from fractions import Fraction

from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, when

from starfold.operators.fits import folds_to_train_test
from starfold.operators.splits import (
    apportion,
    sample_exact,
    split_per_user,
    stratified_folds,
    stratified_holdout,
)
from starfold.plans import splitting
from starfold.plans.inputs import read_valid_ratings
from starfold.sources.storage import create_local_df
from tests.support import assert_same_rows


def _create_labelled_df(spark, class_sizes):
    labels = [label for label, size in class_sizes.items() for _ in range(size)]
    return create_local_df(spark, enumerate(labels), "row_id bigint, label int")


def _assert_balanced_folds(folds_pdf, label_col, num_folds):
    for pdf in [
        folds_pdf,
        *(class_pdf for _, class_pdf in folds_pdf.groupby(label_col)),
    ]:
        fold_sizes = [(pdf.fold == fold).sum() for fold in range(1, num_folds + 1)]
        assert sum(fold_sizes) == len(pdf) and max(fold_sizes) - min(fold_sizes) <= 1


def test_split_per_user_assigns_80_percent_to_train(spark):
    rows = [
        (size, movie_id, 3) for size in (1, 2, 3, 5, 20) for movie_id in range(size)
    ] + [(10, 1, 3)] * 10
    split_df = split_per_user(
        create_local_df(spark, rows, "user_id bigint, movie_id bigint, rating int")
    )
    train_counts_df = split_df.where("split = 'train'").groupBy("user_id").sum("copies")
    assert_same_rows(
        train_counts_df, [(1, 1), (2, 2), (3, 2), (5, 4), (10, 8), (20, 16)]
    )


@settings(database=None)
@given(
    strategies.dictionaries(
        strategies.integers(0, 10), strategies.integers(1, 10**12), min_size=1
    )
)
def test_quotas_sum_to_sample_size_and_preserve_class_proportions(class_sizes):
    quotas = apportion(class_sizes, Fraction(1, 5))
    total = sum(class_sizes.values())
    sample_size = math.ceil(Fraction(total, 5))
    assert sum(quotas.values()) == sample_size
    assert all(
        abs(quotas[label] - Fraction(sample_size * size, total)) < 1
        for label, size in class_sizes.items()
    )


def test_apportion_breaks_remainder_ties_by_lowest_label():
    assert apportion({3: 2, 4: 2, 5: 2}, Fraction(1, 5)) == {3: 1, 4: 1, 5: 0}


def test_holdout_size_is_exact_overall_or_per_class(spark):
    examples_df = _create_labelled_df(spark, {0: 94, 1: 2})
    for exact_total, expected in ((True, [(0, 20)]), (False, [(0, 19)])):
        holdout_df = stratified_holdout(examples_df, exact_total=exact_total).where(
            "split = 'test'"
        )
        assert_same_rows(holdout_df.groupBy("label").count(), expected)


def test_folds_are_balanced_and_independent_of_partitioning(spark, request):
    examples_df = _create_labelled_df(spark, {-1: 1, 3: 2, 5: 44, 6: 203})
    baseline = stratified_folds(examples_df, 4, repeats=2).toArrow()
    for _, repeat_pdf in baseline.to_pandas().groupby("repeat_no"):
        _assert_balanced_folds(repeat_pdf, "label", 4)
    request.getfixturevalue("at_scale")
    assert_same_rows(
        stratified_folds(examples_df.repartition(5), 4, repeats=2), baseline
    )


def test_each_fit_tests_on_one_fold_and_trains_on_the_rest(spark):
    train_df, test_df = folds_to_train_test(
        stratified_folds(_create_labelled_df(spark, {0: 7, 1: 5}), 3, repeats=2), 3
    )
    assert_same_rows(
        test_df.groupBy("fit_no").count(), [(fit_no, 4) for fit_no in range(1, 7)]
    )
    expected = [(fit_no, row_id) for fit_no in range(1, 7) for row_id in range(12)]
    assert_same_rows(train_df.union(test_df).select("fit_no", "row_id"), expected)


def test_sample_exact_samples_duplicate_rows_individually(spark, at_scale):
    df = spark.range(3_000).select(when(col("id") % 3 > 0, col("id")).alias("value"))
    sample_df = sample_exact(df, 900)
    assert sample_df.count() == 900 and sample_df.exceptAll(df).isEmpty()
    assert 255 < sample_df.where("value is null").count() < 345
    assert_same_rows(sample_exact(df.repartition(3), 900), sample_df)
    assert_same_rows(sample_exact(df, 5_000), df)


def test_rating_sample_preserves_rating_distribution(spark, medium_dir):
    sample = Counter(
        row.rating for row in splitting.rating_sample_exact(spark, medium_dir).collect()
    )
    population = dict(
        read_valid_ratings(spark, medium_dir).groupBy("rating").count().collect()
    )
    assert sample.total() == 20_000
    assert all(
        abs(sample[rating] / 20_000 - count / sum(population.values())) < 0.02
        for rating, count in population.items()
    )
