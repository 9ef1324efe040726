"""Tests that skew-aware joins, deduplication and ranking match plain Spark while spreading hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lit,
    repeat,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from starfold.functions.seeded import shuffle_key_to_fraction, shuffle_key
from starfold.operators import skew
from starfold.operators.ranking import (
    with_shuffled_positions,
    with_sorted_positions,
    top_k_overall,
    top_k_per_group,
)
from starfold.operators.skew import (
    collapse_duplicates,
    find_hot_keys,
    can_broadcast,
    join_dimension,
    unfold_copies,
)
from starfold.session import broadcast_threshold
from starfold.sources.storage import create_local_df
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows: a third with key 0, a sixth with a null key, and the rest with low-frequency keys."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 401)
    return spark.range(3_000, numPartitions=6).select(
        "id", key.alias("key"), (col("id") % 4).alias("weight")
    )


def _rank_with_window(df, partition_by, order_by):
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.select(
        "*",
        row_number().over(window).alias("place"),
        (F.sum("weight").over(window) - col("weight")).alias("position"),
        F.sum("weight").over(Window.partitionBy(*partition_by)).alias("total"),
    )


def _max_key_fraction(df, *keys):
    return df.groupBy(*keys).count().agg(F.max("count") / F.sum("count")).first()[0]


def test_small_tables_have_no_hot_keys(skewed):
    assert find_hot_keys(skewed, ["key"]) is None


def test_salting_splits_hot_keys_into_small_buckets(skewed, at_scale):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert {row.key for row in hot_keys.divide(skewed)[0].collect()} == {0, None}
    assert (
        _max_key_fraction(
            hot_keys.salted(skewed, shuffle_key_to_fraction(shuffle_key(1, "id"))),
            "key",
            "piece",
        )
        < 0.05
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_sorted_positions_match_window_functions(skewed, at_scale, by):
    order_by = [desc("weight"), "id"]
    assert_same_rows(
        with_sorted_positions(skewed, by, order_by, col("weight")),
        _rank_with_window(skewed, by, order_by),
    )


def test_shuffled_positions_match_window_functions(skewed, at_scale):
    sort_key = shuffle_key(3, "id")
    ranked_df = with_shuffled_positions(
        skewed, ["key"], sort_key, find_hot_keys(skewed, ["key"]), weight=col("weight")
    )
    assert_same_rows(
        ranked_df.select(*skewed.columns, "place", "position", "total"),
        _rank_with_window(skewed, ["key"], [sort_key]),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_join_dimension_matches_plain_join_without_partition_skew(
    spark, skewed, at_scale, how
):
    dimension_df = spark.range(0, 400, 2).select(
        col("id").alias("key"), col("id").cast("string").alias("name")
    )
    joined_df = join_dimension(skewed, dimension_df, ["key"], how)
    assert_same_rows(joined_df, skewed.join(dimension_df, "key", how))
    assert (
        _max_key_fraction(joined_df.withColumn("task", spark_partition_id()), "task")
        < 0.15
    )


def test_can_broadcast_requires_measured_size_below_threshold(spark):
    def make_text_df(length):
        return spark.range(100).select(
            array(struct(repeat(lit("x"), length).alias("text")))
        )

    assert can_broadcast(make_text_df(10))
    assert not can_broadcast(make_text_df(broadcast_threshold(spark) // 100))


def test_collapse_and_expand_duplicates_round_trip(spark, at_scale):
    df = create_local_df(
        spark,
        [(1, "a")] * 500 + [(None, None)] * 7 + [(2, "b")] * 8 + [(3, "c")],
        "n int, text string",
    )
    expanded_df = unfold_copies(collapse_duplicates(df))
    assert_same_rows(expanded_df.drop("copy_no"), df)
    assert expanded_df.distinct().count() == 516
    assert (
        _max_key_fraction(expanded_df.withColumn("task", spark_partition_id()), "task")
        < 0.3
    )


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    top_k_df = top_k_per_group(skewed, ["key"], [desc("id")], 2)
    assert "Partial" in get_physical_plan(top_k_df)
    assert_same_rows(
        top_k_df.filter("key = 0").select("id", "place"), [(2997, 1), (2994, 2)]
    )
    assert_same_rows(
        top_k_overall(skewed, [-col("weight"), "id"], 2).select("id", "place"),
        [(3, 1), (7, 2)],
    )


def test_salted_join_spreads_many_to_many_hot_key_across_tasks(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(skew, "GRID_PIECE_ROWS", 20)
    left_df = spark.range(300).selectExpr("if(id < 200, 0, id % 9) AS key", "id AS own")
    right_df = spark.range(200).selectExpr(
        "if(id < 150, 0, nullif(id % 12, 3)) AS key", "id AS other"
    )
    joined_df = skew.salted_join(left_df, right_df, "key")
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_join_dimension_salts_hot_rows_too_large_to_broadcast(
    spark, at_scale, monkeypatch, how
):
    facts_df = spark.range(400).selectExpr("if(id < 300, id % 3, id) AS key", "id")
    dimension_df = spark.range(1, 350).selectExpr(
        "id AS key", "repeat('x', 1000) || id AS text"
    )
    assert "piece#" not in get_physical_plan(
        skew.join_dimension(facts_df, dimension_df, ["key"], how)
    )
    monkeypatch.setattr(skew, "MAX_HOT_BYTES", 1_500)
    joined_df = skew.join_dimension(facts_df, dimension_df, ["key"], how)
    assert "piece#" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, facts_df.join(dimension_df, "key", how))
