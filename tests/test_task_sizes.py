"""Steps that sort or group all ratings scale their task count with row count, regardless of session partition settings."""

import pytest
from pyspark.sql.functions import spark_partition_id

from starfold.operators import skew
from starfold.operators.ratings import sparse_utility_matrix
from starfold.operators.splits import split_rows_per_user
from tests.support import assert_same_rows


@pytest.fixture
def ratings(spark):
    return spark.range(10_000).selectExpr(
        "id % 1000 AS user_id", "id % 37 AS movie_id", "int(1 + id % 3) AS rating"
    )


def _assert_distributed_with_same_rows(build_df, monkeypatch):
    expected = build_df().toArrow()
    monkeypatch.setattr(skew, "TASK_ROWS", 400, raising=False)
    actual = build_df().withColumn("task", spark_partition_id()).toArrow()
    assert actual["task"].to_pandas().value_counts().max() < len(actual) / 12
    assert_same_rows(actual.drop_columns("task"), expected)


def test_utility_matrix_has_no_oversized_partitions(
    spark, ratings, at_scale, monkeypatch
):
    users = spark.range(1_010).toDF("user_id")
    movies = spark.range(30).toDF("movie_id")
    _assert_distributed_with_same_rows(
        lambda: sparse_utility_matrix(skew.with_copies(ratings), users, movies),
        monkeypatch,
    )


def test_per_user_split_has_no_oversized_partitions(ratings, monkeypatch):
    _assert_distributed_with_same_rows(
        lambda: split_rows_per_user(ratings), monkeypatch
    )
