"""Shard rows along a Hilbert curve, so that a filter on any of several columns can skip most shards.

Each column is quantised into equal-frequency levels. Rows are sorted by the Hilbert index of their
levels and split into equal-sized ranges. The curve only moves between adjacent cells, so each range
has a compact bounding box. The implementation uses only built-in DataFrame functions.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    get,
    getbit,
    greatest,
    grouping_id,
    isnotnull,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from starfold.functions.literals import nested_literal
from starfold.operators.ranking import with_sorted_positions
from starfold.session import shuffle_partitions
from starfold.sources.storage import TableStore, frees_scratch, materialize

LEVEL_BITS = 8
MAX_DIMENSIONS = 6


def _build_hilbert_transitions(dimensions: int) -> list[int]:
    """Build the curve's state transition table, following Hamilton, "Compact Hilbert Indices" (2006).

    A state encodes the direction and entry corner of a hypercube. With ``n`` corners, element
    ``state * n + corner`` holds ``next_state * n + position``, where ``position`` is the corner's
    position along the curve.
    """
    num_corners = 1 << dimensions
    gray_codes = [position ^ (position >> 1) for position in range(num_corners)]

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> (dimensions - shift)) % num_corners

    transitions = [0] * (dimensions * num_corners * num_corners)
    for direction, entry, position in product(
        range(dimensions), range(num_corners), range(num_corners)
    ):
        odd_position = max(position - 1, 0) | 1
        inner_direction = (
            (odd_position ^ (odd_position + 1)).bit_length() - 1 if position else 0
        )
        next_direction = (direction + inner_direction + 1) % dimensions
        next_entry = entry ^ rotate_left(gray_codes[odd_position - 1], direction + 1)
        corner = entry ^ rotate_left(gray_codes[position], direction + 1)
        state = direction * num_corners + entry
        next_state = next_direction * num_corners + next_entry
        transitions[state * num_corners + corner] = next_state * num_corners + position
    return transitions


def hilbert_index(levels: Sequence[Column], bits: int = LEVEL_BITS) -> Column:
    """Return the Hilbert index of the cell with coordinates ``levels``, each ``bits`` bits wide."""
    if not 1 <= len(levels) <= MAX_DIMENSIONS or len(levels) * bits > 62:
        raise ValueError(
            f"A curve has 1 to {MAX_DIMENSIONS} dimensions, and 62 bits in all at most."
        )
    num_corners = 1 << len(levels)
    transitions = nested_literal(_build_hilbert_transitions(len(levels)), "array<long>")

    def apply_transition(acc: Column, bit: Column) -> Column:
        corner = sum(
            getbit(level, bit).cast("int") * (1 << axis)
            for axis, level in enumerate(levels)
        )
        transition = get(transitions, (acc["state"] + corner).cast("int"))
        position = transition % num_corners
        return struct(
            (transition - position).alias("state"),
            (acc["index"] * num_corners + position).alias("index"),
        )

    initial = struct(*[lit(0).cast("long").alias(name) for name in ("state", "index")])
    return aggregate(sequence(lit(bits - 1), lit(0)), initial, apply_transition)[
        "index"
    ]


def _compute_level_boundaries(rows: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Return a single row with, for each axis, a sorted array of every non-empty ``level`` and its minimum ``value``.

    A value's level is its quantised midpoint rank as a fraction of all rows. The counts are exact.
    """
    counts_df = rows.groupingSets([[axis] for axis in axes], *axes).agg(
        grouping_id().alias("axis_no"), count("*").alias("count")
    )
    ranked_df = with_sorted_positions(
        materialize(counts_df), ["axis_no"], axes, col("count")
    )
    level = floor(
        (col("position") + col("count") / 2) / col("total") * (1 << LEVEL_BITS)
    )
    boundaries_df = ranked_df.groupBy(level.alias("level")).agg(
        *[F.min(axis).alias(axis) for axis in axes]
    )
    entries = {
        axis: when(isnotnull(axis), struct("level", col(axis).alias("value")))
        for axis in axes
    }
    return boundaries_df.agg(
        *[
            sort_array(collect_list(entry)).alias(axis)
            for axis, entry in entries.items()
        ]
    )


def _lookup_level(value: Column, boundaries: Column) -> Column:
    """Binary search for the last level whose lower bound is at most ``value``. Null maps to level 0."""

    def advance(offset: Column, stride: Column) -> Column:
        return when(
            get(boundaries, offset + stride - 1)["value"] <= value, offset + stride
        ).otherwise(offset)

    strides = lit([1 << bit for bit in range(LEVEL_BITS, -1, -1)])
    return coalesce(
        get(boundaries, aggregate(strides, lit(0), advance) - 1)["level"], lit(0)
    )


@frees_scratch
def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    ties: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Add each row's ``curve_index``, zero-based ``shard``, and consecutive zero-based ``slot`` within that shard.

    Shard sizes differ by at most one row. If ``weight`` names a column of positive weights, shards have
    nearly equal total weight instead. Entire rows are sorted, so drop any unneeded wide columns first.

    Nulls sort first. Rows in the same cell are ordered by the tie-breaker columns ``ties``, which should
    be unique so that a skewed cell is spread across tasks. Duplicate rows each get their own slot. Existing
    columns with the three output names are replaced and others are preserved. Empty input produces an
    empty result.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    points_df = rows.drop("curve_index", "shard", "slot").select(
        struct("*").alias("row"),
        greatest(col(weight) if weight else lit(1), lit(1))
        .cast("long")
        .alias("weight"),
        *[col(name).alias(axis) for name, axis in zip(dimensions, axes, strict=True)],
    )
    points_df = materialize(points_df)
    boundaries_df = materialize(_compute_level_boundaries(points_df, axes))
    levels_df = points_df.withColumns(
        {f"starts_{axis}": boundaries_df.select(axis).scalar() for axis in axes}
    )
    levels_df = levels_df.withColumns(
        {axis: _lookup_level(col(axis), col(f"starts_{axis}")) for axis in axes}
    )
    indexed_df = levels_df.select(
        "row",
        "weight",
        hilbert_index([col(axis) for axis in axes]).alias("curve_index"),
    )
    sort_keys = ["curve_index", *[col("row")[name] for name in ties]]
    ranked_df = with_sorted_positions(
        materialize(indexed_df), [], sort_keys, col("weight")
    )
    shard_id = expr(
        f"(2 * CAST(position AS DECIMAL(24, 0)) + weight) * {shards} DIV (2 * total)"
    )
    sharded_df = materialize(
        ranked_df.select(
            "row", "curve_index", "place", shard_id.cast("int").alias("shard")
        )
    )
    offsets_df = sharded_df.groupBy("shard").agg(F.min("place").alias("first_place"))
    slot = col("place") - col("first_place")
    return sharded_df.join(broadcast(offsets_df), "shard").select(
        "row.*", "curve_index", "shard", slot.alias("slot")
    )


def write_shards(
    sharded_df: DataFrame, dimensions: Sequence[str], store: TableStore
) -> DataFrame:
    """Write rows to the ``shards`` table in curve order, and each shard's min/max bounds to ``shard_bounds``.

    A large shard is split into several files, each a contiguous curve range with its own Parquet statistics.
    Nulls are excluded from the bounds. Empty input writes two empty tables.
    """
    partitioned_df = sharded_df.repartitionByRange(
        shuffle_partitions(store.spark), "shard", "slot"
    )
    stored_df = store.write(
        "shards",
        partitioned_df.sortWithinPartitions("shard", "slot"),
        partition_by="shard",
    )
    bounds = [
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    store.write("shard_bounds", stored_df.groupBy("shard").agg(*bounds))
    return stored_df


def find_shards_in_ranges(store: TableStore, **ranges: tuple) -> list[int]:
    """Return the stored shards whose bounds overlap the inclusive ``(low, high)`` range of every given dimension.

    With no ranges, all shards are returned. An empty table has no shards.
    """
    overlaps = [
        (col(name)["low"] <= high) & (col(name)["high"] >= low)
        for name, (low, high) in ranges.items()
    ]
    matching_df = store.read("shard_bounds").filter(reduce(and_, overlaps, lit(True)))
    return sorted(row.shard for row in matching_df.select("shard").collect())
