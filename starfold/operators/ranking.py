"""Exact ranks, running totals and top-k lists for groups of any size.

A window function sends a whole group to one task. Here a large group is split into ordered
partitions, identified by the ``piece`` column. Each partition is ranked independently and then
offset by the totals of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from starfold.functions.seeded import shuffle_key_to_fraction
from starfold.operators.skew import (
    HotKeys,
    null_safe_join_condition,
    repartition_by_keys,
)
from starfold.session import shuffle_partitions
from starfold.sources.storage import materialize

SortOrder = Sequence[Column | str]

POSITION_COLUMNS = ("place", "position", "total")


def _window_positions(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, weight: Column
) -> DataFrame:
    group_window = Window.partitionBy(*group_cols).orderBy(*order)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "place": row_number().over(group_window).cast("long"),
            "position": F.sum(weight).over(running_window) - weight,
            "total": F.sum(weight).over(full_window),
        }
    )


def _partition_offsets(
    partitioned: DataFrame, group_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Compute partition start offsets for groups that span several. Returns only a few rows per shuffle partition."""
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        partitioned.groupBy(*group_cols, "piece")
        .agg(count("*").alias("piece_rows"), F.sum(weight).alias("piece_weight"))
        .select(
            *[col(key).alias(f"offset_{key}") for key in [*group_cols, "piece"]],
            F.sum("piece_rows").over(preceding_window).alias("earlier_rows"),
            F.sum("piece_weight").over(preceding_window).alias("earlier_weight"),
            F.sum("piece_weight").over(group_window).alias("group_weight"),
            count("*").over(group_window).alias("group_pieces"),
        )
        .filter(col("group_pieces") > 1)
    )


def _apply_partition_offsets(
    partitioned: DataFrame,
    offsets: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    weight: Column,
) -> DataFrame:
    keys = [*group_cols, "piece"]
    global_positions = {
        "place": col("place") + coalesce("earlier_rows", lit(0)),
        "position": col("position") + coalesce("earlier_weight", lit(0)),
        "total": coalesce("group_weight", "total"),
    }
    return (
        _window_positions(partitioned, keys, order, weight)
        .join(broadcast(offsets), null_safe_join_condition(keys, "offset_"), "left")
        .withColumns(global_positions)
        .drop("piece", *offsets.columns)
    )


def with_sorted_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    weight: Column | None = None,
) -> DataFrame:
    """Add the 1-based rank as ``place``, the weight of preceding rows as ``position``, and the group weight as ``total``.

    ``weight`` defaults to 1 per row. An empty ``group_cols`` treats the whole table as one group. The
    data is range-partitioned and then materialized, so that partition assignments cannot change.
    """
    weight = lit(1) if weight is None else weight
    range_partitioned = df.repartitionByRange(*group_cols, *order)
    partitioned = materialize(
        range_partitioned.withColumns(
            {"piece": spark_partition_id(), "whole_table": lit(True)}
        )
    )
    group_keys = list(group_cols) or ["whole_table"]
    offsets = _partition_offsets(partitioned, group_keys, weight)
    repartitioned = partitioned.repartitionById(
        shuffle_partitions(df.sparkSession), "piece"
    )
    return _apply_partition_offsets(
        repartitioned, offsets, group_keys, order, weight
    ).drop("whole_table")


def with_shuffled_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    shuffle_key: Column,
    hot_keys: HotKeys | None,
    tiebreakers: SortOrder = (),
    weight: Column | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the same columns as `with_sorted_positions`, ordering by ``shuffle_key`` and then ``tiebreakers``.

    Shuffle keys are uniformly distributed, so their leading digits split the groups in ``hot_keys``
    without range partitioning. The rows are shuffled only once, into ``num_partitions`` if given.
    """
    weight = lit(1) if weight is None else weight
    order = [shuffle_key, *tiebreakers]
    # Repartition before the window so that the long sort keys are computed after the shuffle, not sent through it.
    if hot_keys is None:
        return _window_positions(
            repartition_by_keys(df, group_cols, num_partitions),
            group_cols,
            order,
            weight,
        )
    hot_rows, _ = hot_keys.divide(df)
    offsets = _partition_offsets(
        hot_keys.salted(hot_rows, shuffle_key_to_fraction(shuffle_key)),
        group_cols,
        weight,
    )
    partitioned = repartition_by_keys(
        hot_keys.salted(df, shuffle_key_to_fraction(shuffle_key)),
        [*group_cols, "piece"],
        num_partitions,
    )
    return _apply_partition_offsets(partitioned, offsets, group_cols, order, weight)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank as ``place``.

    Spark applies the limit in every input partition before the shuffle, so large groups are safe.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= k)


def top_k_overall(df: DataFrame, ascending_keys: SortOrder, k: int) -> DataFrame:
    """Return the ``k`` rows with the lowest ``ascending_keys``, with their 1-based rank as ``place``."""
    entry = struct(
        struct(*ascending_keys).alias("sort_key"), struct(*df.columns).alias("row")
    )
    top_entries = (
        df.orderBy(*ascending_keys)
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    indexed = top_entries.select(posexplode("entries").alias("index", "entry"))
    return indexed.select("entry.row.*", (col("index") + 1).alias("place"))


def collect_ordered(value_col: str, order_col: str) -> Column:
    """Return an aggregate that collects ``value_col`` into an array sorted by ``order_col``. For small groups only."""
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]
