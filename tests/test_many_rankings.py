"""Tests that computing NDCG for a large number of users needs only one shuffle."""

import pytest

from starfold.operators import rating_metrics, skew
from starfold.operators.rating_metrics import ndcg
from starfold.sources.storage import materialize
from tests.support import assert_same_rows, measure_shuffle_bytes

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def scored(spark):
    df = spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        "string(id % 2) AS model",
        "if(id < 3000, null, pmod(hash(id), 2000)) AS user_id",
        "id AS movie_id",
        "1 + pmod(hash(id, 1), 5) AS rating",
        "pmod(hash(id, 2), 9) / 2 AS estimate",
        "if(id % 11 = 0, 4L, 1L) AS copies",
    )
    return materialize(df)


@pytest.mark.parametrize("sorted_rows", [1_000, NUM_ROWS])
def test_single_shuffle_ndcg_matches_baseline_with_and_without_hot_user(
    spark, scored, monkeypatch, sorted_rows
):
    expected, baseline_bytes = measure_shuffle_bytes(
        spark, ndcg(scored, ["model"]).toArrow
    )
    monkeypatch.setattr(skew, "TASK_ROWS", 10_000)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 100)
    monkeypatch.setattr(rating_metrics, "SORTED_USER_ROWS", sorted_rows)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: ndcg(scored, ["model"], row_count=NUM_ROWS).toArrow()
    )
    assert_same_rows(actual, expected)
    assert shuffle_bytes < 0.8 * baseline_bytes


def test_finds_hot_keys_in_large_table_without_counting_every_key(
    spark, scored, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_ROWS", 10_000)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1_000)
    expected, baseline_bytes = measure_shuffle_bytes(
        spark, lambda: skew.find_hot_keys(scored, ["model", "user_id"])
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: skew.find_hot_keys(scored, ["model", "user_id"], row_count=NUM_ROWS),
    )
    assert_same_rows(actual.table, expected.table)
    assert actual.table.count() == 2 and shuffle_bytes < baseline_bytes / 3
