"""Similarities over co-rated cells, as a tiled product of the sparse rating matrix with itself.

*Entities* are the things compared, and *contexts* are what they have in common: movies and their
raters, or users and their movies. Entities are hash-partitioned into left and right blocks, and a
*tile* compares one left block with one right block. Only cells are shuffled, never pairs of them.

- With few tiles, cells are replicated to each tile. With more, the right blocks are materialized once
  and streamed against every left block, so disk usage scales with the cells rather than their products.
  A task merges a bounded number of right blocks into a *band* and scans its left cells once per band.
- An entity is spread over all the tiles of its row and of its column. The few that have too many
  cells even for that are excluded from the tiles; see `starfold.operators.hot_entities`.
- A skewed context, such as a shared account, would pair all its entities with each other. Every left
  entity therefore *defers* its largest contexts, and only looks up their cells for the candidate pairs
  generated by its other contexts. A pair that shares no other context has no more common cells than
  were deferred, so no qualifying pair is lost, however many skewed contexts there are.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starfold.functions.numeric import COMPARISON_DECIMALS, array_sum
from starfold.functions.seeded import hash_bucket
from starfold.operators.fits import FIT_COLUMN, DEFAULT_FIT, lookup_by_fit
from starfold.operators.packed_blocks import (
    BLOCK_COLUMN,
    map_blocks,
    packed,
    map_side_join_blocks,
    unpacked,
)
from starfold.operators.ratings import mean_per_user_movie
from starfold.operators.skew import HotKeys, find_hot_keys, join_dimension
from starfold.operators.tiles import (
    TASKS_PER_CORE,
    ColumnArrays,
    map_tiles,
    positions_in_runs,
)
from starfold.sources.storage import materialize

# Target number of cell products per tile. Tiles are not split below a tenth of this size.
PRODUCTS_PER_TILE = 4_000_000
# Up to this many block pairs, replicating the cells to each is cheaper than materializing the right blocks.
SMALL_BLOCK_COUNT = 32
# A left block buffers its results while right blocks are streamed, so it has this many times fewer cells.
LEFT_BLOCKS_PER_RIGHT = 16
# The same ratio when the right blocks fit in a single band, so that no results need to be buffered.
MAX_SINGLE_BAND_LEFT_BLOCKS = 4
# Maximum number of right blocks per band. A band uses eight bytes per cell.
BLOCKS_PER_BAND = 14
# A left block is processed in slices with this many times fewer products than a tile, for CPU cache locality.
SLICES_PER_TILE = 8
# Sentinel `stars` value of a query cell, which is requested but not rated. These only appear on the left side.
QUERY_MARKER = 0
SIMILARITY_SCALE = 10**COMPARISON_DECIMALS

# Two ratings are packed into one byte, so a rating scale can have at most 15 stars.
_RATING_BITS = 4
_ENTITY_BITS = 27
_PAYLOAD_BITS = _ENTITY_BITS + 2 * _RATING_BITS
_FILTER_BYTES_PER_PAIR = 8
_LOOKUPS_PER_RUN = 64
_TILE_KEYS = [FIT_COLUMN, "left_block", "right_block"]
_CELL_KEYS = ["entity", "context"]


class Axis(NamedTuple):
    """Names of the id columns that hold the entities and the contexts."""

    name: str
    entity: str
    context: str


USER_AXIS = Axis("user", "user_id", "movie_id")
ITEM_AXIS = Axis("item", "movie_id", "user_id")
AXES = (USER_AXIS, ITEM_AXIS)


def build_rating_cells(
    ratings: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Build the rating matrix: the mean rating per user and movie, rounded half up to integer ``stars``."""
    stars = floor(col("rating") + 0.5).cast("byte")
    return (
        mean_per_user_movie(ratings, num_partitions)
        .withColumn("stars", stars)
        .drop("rating", "copies")
    )


class _Workload(NamedTuple):
    fit: int
    cells: float
    products: float


def _count_avoided_products(
    cells: DataFrame, skewed_contexts: DataFrame, max_deferred: int, min_common: int
) -> dict[int, float]:
    """Count the products per fit avoided in ``skewed_contexts`` by deferring cells and resolving queries indirectly."""
    is_rated = col("stars") != QUERY_MARKER
    deferred_products = array_sum(
        F.slice(
            sort_array(collect_list(when(is_rated, col("rated"))), asc=False),
            1,
            max_deferred,
        )
    )
    query_context_sizes = collect_list(when(~is_rated, col("rated")))
    indirect_cost = col("aside") if min_common <= max_deferred else lit(0.0)
    avoided = col("aside") + array_sum(
        transform("asked", lambda size: greatest(size - indirect_cost, lit(0.0)))
    )
    skewed_cells = join_dimension(
        cells, skewed_contexts, [FIT_COLUMN, "context"], "inner"
    )
    per_entity = skewed_cells.groupBy(FIT_COLUMN, "entity").agg(
        deferred_products.alias("aside"), query_context_sizes.alias("asked")
    )
    return dict(per_entity.groupBy(FIT_COLUMN).agg(F.sum(avoided)).collect())


def _estimate_workloads(
    cells: DataFrame, max_deferred: int, min_common: int, tile_products: int
) -> list[_Workload]:
    """Estimate each fit's cell and product counts. Savings only count in contexts that would fill a tile on their own."""
    context_sizes = cells.groupBy(FIT_COLUMN, "context").agg(
        F.count("*").cast("double").alias("cells"),
        count_if(col("stars") != QUERY_MARKER).cast("double").alias("rated"),
    )
    products = col("cells") * col("rated")
    # Keep one row per skewed context, and aggregate all other contexts into one row per fit.
    is_skewed = products > tile_products
    groups = context_sizes.groupBy(
        FIT_COLUMN,
        is_skewed.alias("is_busy"),
        when(is_skewed, col("context")).alias("context"),
    )
    aggregations = {
        "cells": F.sum("cells"),
        "rated": F.sum("rated"),
        "products": F.sum(products),
    }
    summary = materialize(
        groups.agg(*[total.alias(name) for name, total in aggregations.items()])
    )
    totals = (
        summary.groupBy(FIT_COLUMN)
        .agg(F.sum("cells"), F.sum("products"), bool_or("is_busy"))
        .collect()
    )
    avoided = {}
    if any(has_skew for *_, has_skew in totals):
        avoided = _count_avoided_products(
            cells,
            summary.filter("is_busy").select(FIT_COLUMN, "context", "rated"),
            max_deferred,
            min_common,
        )
    return [
        _Workload(fit, num_cells, total_products - avoided.get(fit, 0))
        for fit, num_cells, total_products, _ in totals
    ]


def _identity(result: ColumnArrays) -> ColumnArrays:
    return result


def cell_slices(
    block: pa.Table, right: "Band", products: int, sets_aside: bool = False
) -> list["Cells"]:
    """Load a table from `build_cell_block` and split it with `Cells.slices`."""
    return Cells.from_block(block).slices(right, products, sets_aside)


class TileComputation(NamedTuple):
    """Per-tile callbacks: ``compute`` processes left cells and a right band; ``finish`` converts the result to columns.

    When a task processes the same left cells against several bands, ``merge`` folds each result into
    an accumulator that starts as None. Without it, every result is finished separately.
    ``slices`` splits a left block into parts that each have about the given number of products with a band.
    """

    compute: Callable[[Any, "Band"], Any]
    merge: Callable[[Any, Any], Any] | None = None
    finish: Callable[[Any], ColumnArrays] = _identity
    slices: Callable[[pa.Table, "Band", int], list] = cell_slices

    def on_strips(self, left: pa.Table, right: pa.Table) -> ColumnArrays:
        """Compute the result of one tile from its left and right strips."""
        left_block = _strips_to_cell_block(left)
        right_block = _strips_to_cell_block(right)
        return self.finish(
            self.compute(Cells.from_block(left_block), Band.of(lambda: [right_block]))
        )

    def on_blocks(
        self,
        slice_products: int,
        tiles: Iterator[tuple[pa.Scalar, ...]],
        band_blocks: int = BLOCKS_PER_BAND,
    ) -> Iterator[pa.Table]:
        """Yield the results for all tiles of one left block, with the fit number appended."""
        slices, partial_results, next_tile = [], {}, next(tiles, None)
        while next_tile:
            fit, left_block, _ = next_tile
            right_blocks = [
                block
                for *_, block in chain([next_tile], islice(tiles, band_blocks - 1))
            ]
            right = Band.of(partial(map, unpacked, right_blocks))
            del right_blocks
            next_tile = next(tiles, None)
            # Right blocks are hash-partitioned, so the first band is representative of the work per band.
            slices = slices or self.slices(unpacked(left_block), right, slice_products)
            for slice_idx, left in enumerate(slices):
                result = self.compute(left, right)
                if self.merge:
                    result = self.merge(partial_results.pop(slice_idx, None), result)
                if self.merge and next_tile:
                    partial_results[slice_idx] = result
                else:
                    table = pa.table(self.finish(result))
                    yield table.append_column(FIT_COLUMN, pa.repeat(fit, len(table)))
            del right


def build_cell_block(cells: pa.Table) -> pa.Table:
    """Sort ``entity``, ``context`` and ``stars`` rows and dictionary-encode the entities, as `Cells` expects."""
    ids, entity = np.unique(cells["entity"].to_numpy(), return_inverse=True)
    contexts, context = np.unique(cells["context"].to_numpy(), return_inverse=True)
    order = np.argsort(encode_pair_keys(context, entity))
    encoded_entities = pa.DictionaryArray.from_arrays(
        entity[order].astype(np.int32), ids
    )
    return pa.table(
        {
            "context": contexts[context[order]],
            "entity": encoded_entities,
            "stars": cells["stars"].take(order),
        }
    )


def pack_cell_blocks(
    cells: DataFrame,
    fits: Sequence[int],
    block: Column,
    num_blocks: int,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Serialize the cells into one ``packed`` cell block per fit and ``block``, each in its own partition.

    With ``extra_columns``, rows are serialized as they are, without applying `build_cell_block`.
    """

    def pack(block_id: int, rows: pa.Table) -> list[ColumnArrays]:
        return [
            {
                FIT_COLUMN: [fits[block_id // num_blocks]],
                "packed": [packed(rows if extra_columns else build_cell_block(rows))],
            }
        ]

    block_offset = lookup_by_fit(
        {fit: fit_idx * num_blocks for fit_idx, fit in enumerate(fits)}, "int"
    )
    keyed_cells = cells.select(
        (block_offset + block).alias(BLOCK_COLUMN),
        "entity",
        "context",
        "stars",
        *extra_columns,
    )
    return map_blocks(
        keyed_cells, len(fits) * num_blocks, pack, f"{FIT_COLUMN} int, packed binary"
    )


def _attach_results_to_queries(
    on_blocks: Callable[[Iterator], Iterator[pa.Table]],
    carried: list[str],
    tiles: Iterator[tuple[pa.Scalar, ...]],
) -> Iterator[pa.Table]:
    """Split query rows (null ``stars``) from a left block and left-join them to its results on entity and context."""
    if not (first_tile := next(tiles, None)):
        return
    block = unpacked(first_tile[1])
    queries = block.filter(block["stars"].is_null())
    block = block.drop_columns(carried).filter(block["stars"].is_valid())
    left_block = pa.scalar(
        packed(
            (
                block
                if block.drop_columns([*_CELL_KEYS, "stars"]).columns
                else build_cell_block(block)
            ),
            None,
        )
    )
    results = pa.concat_tables(
        on_blocks(
            (fit, left_block, right_block)
            for fit, _, right_block in chain([first_tile], tiles)
        )
    )
    query_keys, result_keys = (
        rows.select(_CELL_KEYS)
        .append_column(name, pa.array(np.arange(len(rows))))
        .combine_chunks()
        for name, rows in (("rider", queries), ("result", results))
    )
    matches = query_keys.join(
        result_keys, _CELL_KEYS, join_type="left outer", use_threads=False
    )
    matched_results = results.drop_columns([FIT_COLUMN, *_CELL_KEYS]).take(
        matches["result"]
    )
    queries = queries.select([*_CELL_KEYS, *carried]).append_column(
        FIT_COLUMN, pa.repeat(first_tile[0], len(queries))
    )
    yield pa.table(
        queries.take(matches["rider"]).columns + matched_results.columns,
        queries.column_names + matched_results.column_names,
    )


@dataclass(frozen=True)
class Tiling:
    """A tiling plan: the ``cells`` to compare, the number of blocks on each side, and the cells of hot entities.

    Both sides use ``cells`` unless ``left_cells`` is set. With ``slice_products``, the right blocks are
    materialized, and a left block is processed against each band in slices of about that many products.
    """

    cells: DataFrame
    left_blocks: int
    right_blocks: int
    hot_cells: DataFrame | None
    left_cells: DataFrame | None = None
    slice_products: int | None = None
    fits: Sequence[int] = (DEFAULT_FIT,)
    hot: HotKeys | None = None

    @classmethod
    def plan(
        cls,
        cells: DataFrame,
        axis: Axis,
        tile_products: int = PRODUCTS_PER_TILE,
        max_deferred: int = 1,
        min_common: int = 2,
    ) -> "Tiling":
        """Size the blocks from the number of products that `compute_tile_similarities` needs for the largest fit."""
        cells = cells.select(
            FIT_COLUMN,
            col(axis.entity).alias("entity"),
            col(axis.context).alias("context"),
            "stars",
        )
        workloads, hot_cells, hot_threshold = (
            _estimate_workloads(cells, max_deferred, min_common, tile_products),
            None,
            tile_products // 4,
        )
        cell_counts = [int(workload.cells) for workload in workloads]
        may_be_hot = max(cell_counts, default=0) > hot_threshold
        if hot_keys := (
            find_hot_keys(
                cells, [FIT_COLUMN, "entity"], hot_threshold, sum(cell_counts)
            )
            if may_be_hot
            else None
        ):
            hot_cells, cells = hot_keys.divide(cells)
            workloads = _estimate_workloads(
                cells, max_deferred, min_common, tile_products
            )
        work_in_tiles = (
            max(
                [workload.products + workload.cells for workload in workloads],
                default=0,
            )
            / tile_products
        )
        size_in_blocks = (
            max([workload.cells for workload in workloads], default=0) / tile_products
        )
        cores_per_fit = cells.sparkSession.sparkContext.defaultParallelism / max(
            len(workloads), 1
        )
        num_tiles = max(1, work_in_tiles, min(cores_per_fit, 10 * work_in_tiles))
        # Every right block adds a partial result per left cell, so use as few as possible.
        right_blocks = math.ceil(max(1, min(size_in_blocks, math.sqrt(num_tiles))))
        if num_tiles <= SMALL_BLOCK_COUNT:
            return cls(
                cells, math.ceil(num_tiles / right_blocks), right_blocks, hot_cells
            )
        left_per_right = (
            MAX_SINGLE_BAND_LEFT_BLOCKS
            if size_in_blocks <= BLOCKS_PER_BAND
            else LEFT_BLOCKS_PER_RIGHT
        )
        left_blocks = math.ceil(
            max(
                left_per_right * size_in_blocks,
                min(num_tiles, TASKS_PER_CORE * cores_per_fit),
            )
        )
        slice_products = math.ceil(tile_products / SLICES_PER_TILE)
        fits = sorted(workload.fit for workload in workloads)
        left_blocks = min(left_blocks, math.ceil(num_tiles))
        return cls(
            cells,
            left_blocks,
            math.ceil(size_in_blocks),
            hot_cells,
            None,
            slice_products,
            fits,
            hot_keys,
        )

    @property
    def meets_all(self) -> bool:
        """Whether one task compares a left entity with all right entities, so that its merged result is complete."""
        return self.right_blocks == 1 or self.slice_products is not None

    def restricted(self, entities: DataFrame) -> "Tiling":
        """Restrict the left side to ``entities``. The right blocks are unchanged, so those entities get the same results."""
        left_cells = materialize(
            self.cells.join(entities, [FIT_COLUMN, "entity"], "left_semi")
        )
        selectivity = left_cells.count() / max(self.cells.count(), 1)
        min_blocks = (
            min(self.left_blocks, self.right_blocks) if self.slice_products else 1
        )
        return replace(
            self,
            left_cells=left_cells,
            left_blocks=max(min_blocks, math.ceil(selectivity * self.left_blocks)),
        )

    def map(
        self,
        computation: TileComputation,
        schema: str,
        extra_rows: DataFrame | None = None,
        queries: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``computation`` to every tile. The output has the columns in ``schema`` plus the fit number.

        When the right blocks are materialized, ``extra_rows`` with additional columns are co-located with their
        entity's left cells. So are ``queries``, which the computation does not see. They are returned instead of its
        results, each joined to the result for its ``entity`` and ``context``, provided that their fit has any right cells.
        """
        left = self.cells if self.left_cells is None else self.left_cells
        right = self.cells.filter(col("stars") != QUERY_MARKER)
        left_block = hash_bucket("entity", self.left_blocks)
        # A second hash keeps the two sides independent, so that no tile compares a block with itself.
        right_block = hash_bucket(xxhash64("entity"), self.right_blocks)
        if self.slice_products:
            rows = (
                left
                if extra_rows is None
                else left.unionByName(extra_rows, allowMissingColumns=True)
            )
            rows = (
                rows
                if queries is None
                else rows.unionByName(queries, allowMissingColumns=True)
            )
            packed_left = pack_cell_blocks(
                rows,
                self.fits,
                left_block,
                self.left_blocks,
                rows.drop(*left.columns).columns,
            )
            packed_right = pack_cell_blocks(
                right, self.fits, right_block, self.right_blocks
            )
            return self._past(packed_left, packed_right, computation, schema, queries)
        sides = [
            _build_strips(
                left.withColumn("left_block", left_block),
                "left_block",
                "right_block",
                self.right_blocks,
            ),
            _build_strips(
                right.withColumn("right_block", right_block),
                "right_block",
                "left_block",
                self.left_blocks,
            ),
        ]
        return map_tiles(sides, _TILE_KEYS, computation.on_strips, schema).drop(
            "left_block", "right_block"
        )

    def map_hot(self, computation: TileComputation, schema: str) -> DataFrame:
        """Like `map`, but the materialized right blocks hold hot entities' rated and query cells, partitioned by context.

        The left blocks are small enough to buffer all their matches with hot cells.
        """
        all_cells = self.cells.withColumn("is_hot", lit(False)).union(
            self.hot_cells.withColumn("is_hot", lit(True))
        )
        sizes = all_cells.groupBy(FIT_COLUMN, "context").agg(
            count_if("is_hot").alias("hot"), F.count("*").alias("cells")
        )
        per_fit_sizes = (
            sizes.groupBy(FIT_COLUMN)
            .agg(F.sum("hot"), F.sum(col("hot") * col("cells")))
            .drop(FIT_COLUMN)
            .collect()
        )
        right_blocks, min_left_blocks = np.ceil(
            np.max(per_fit_sizes, axis=0) / (self.slice_products * SLICES_PER_TILE)
        )
        left_blocks = max(self.left_blocks, int(min_left_blocks))
        right_blocks = int(right_blocks)
        packed_left = pack_cell_blocks(
            self.cells, self.fits, hash_bucket("entity", left_blocks), left_blocks
        )
        hot_cells = self.hot_cells.filter(col(FIT_COLUMN).isin(*self.fits))
        packed_right = pack_cell_blocks(
            hot_cells, self.fits, hash_bucket("context", right_blocks), right_blocks
        )
        return self._past(packed_left, packed_right, computation, schema)

    def _past(
        self,
        packed_left: DataFrame,
        packed_right: DataFrame,
        computation: TileComputation,
        schema: str,
        queries: DataFrame | None = None,
    ) -> DataFrame:
        on_blocks = partial(
            computation.on_blocks, self.slice_products, band_blocks=BLOCKS_PER_BAND
        )
        if queries is not None:
            passthrough = queries.drop(FIT_COLUMN, *_CELL_KEYS).schema.toNullable()
            on_blocks = partial(
                _attach_results_to_queries, on_blocks, passthrough.names
            )
            schema = f"{schema}, {passthrough.toDDL()}"
        return map_side_join_blocks(
            packed_left,
            materialize(packed_right),
            FIT_COLUMN,
            on_blocks,
            f"{FIT_COLUMN} int, {schema}",
        )


def _build_strips(
    cells: DataFrame, block_col: str, other_block_col: str, num_other_blocks: int
) -> DataFrame:
    """Collect cells into strips (arrays per context and block) and replicate them to every block of the other side."""
    cell = struct("entity", "stars")
    # Grouping cells into strips requires a shuffle, which only pays off if they are sent more than once.
    if num_other_blocks == 1:
        grouped = cells.withColumn("strip", array(cell))
    else:
        grouped = cells.groupBy(FIT_COLUMN, "context", block_col).agg(
            collect_list(cell).alias("strip")
        )
    strips = grouped.select(
        FIT_COLUMN, "context", block_col, "strip.entity", "strip.stars"
    )
    return strips.withColumn(
        other_block_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
    )


def find_equal_ranges(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each key's run in ``sorted_keys``."""
    starts = np.searchsorted(sorted_keys, keys, "left")
    return starts, np.searchsorted(sorted_keys, keys, "right") - starts


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges, in order, into parallel arrays of range numbers and element indices."""
    range_idx = np.repeat(np.arange(len(starts)), counts)
    return range_idx, np.arange(len(range_idx)) + np.repeat(
        starts + counts - np.cumsum(counts), counts
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def _sorted_union(existing: np.ndarray, incoming: np.ndarray) -> np.ndarray:
    """Return the distinct values of two sorted arrays. A stable sort merges them in one pass."""
    merged = np.sort(
        np.concatenate([existing, incoming[_run_starts(incoming)]]), kind="stable"
    )
    return merged[_run_starts(merged)]


def _strips_to_cell_block(strips: pa.Table) -> pa.Table:
    """Flatten the strips that `Tiling` sends to a tile into a cell block."""
    entities = strips["entity"].combine_chunks()
    stars = strips["stars"].combine_chunks()
    context = np.repeat(
        strips["context"].to_numpy(), entities.value_lengths().to_numpy()
    )
    return build_cell_block(
        pa.table(
            {"entity": entities.flatten(), "context": context, "stars": stars.flatten()}
        )
    )


class Cells(NamedTuple):
    """The left side of a tile, ordered by context and then entity. ``entity`` is an index into the sorted ``ids``."""

    ids: np.ndarray
    context: np.ndarray
    entity: np.ndarray
    stars: np.ndarray

    @classmethod
    def from_block(cls, block: pa.Table) -> "Cells":
        """Load a table produced by `build_cell_block`."""
        encoded_entities = block["entity"].combine_chunks()
        columns = (
            encoded_entities.dictionary,
            block["context"],
            encoded_entities.indices,
            block["stars"],
        )
        ids, context, entity, stars = (column.to_numpy() for column in columns)
        return cls(ids, context, entity.astype(np.int64), stars.astype(np.uint8))

    def slices(
        self, right: "Band", products: int, sets_aside: bool = False
    ) -> list["Cells"]:
        """Split the cells at entity boundaries into slices that each have about ``products`` products with ``right``.

        With ``sets_aside``, each entity's largest context is deferred and not counted, and the cost of a
        query cell is capped at the total for its entity's rated cells.
        """
        match_counts = right.ranges(self.context)[1]
        deferred_counts = np.zeros(len(self.ids), np.int64)
        if sets_aside:
            rated_counts = match_counts * (self.stars != QUERY_MARKER)
            np.maximum.at(deferred_counts, self.entity, rated_counts)
            match_counts = np.minimum(
                match_counts, np.bincount(self.entity, rated_counts)[self.entity]
            )
        costs = np.bincount(self.entity, match_counts + 1) - deferred_counts
        _, entity_offsets, slice_idx = np.unique(
            (np.cumsum(costs) - costs) // products,
            return_index=True,
            return_inverse=True,
        )
        slice_idx = slice_idx[self.entity]
        cells_by_slice = np.split(
            np.argsort(slice_idx, kind="stable"), np.cumsum(np.bincount(slice_idx))[:-1]
        )
        return [
            Cells(
                ids,
                self.context[cell_idx],
                self.entity[cell_idx] - offset,
                self.stars[cell_idx],
            )
            for offset, ids, cell_idx in zip(
                entity_offsets,
                np.split(self.ids, entity_offsets[1:]),
                cells_by_slice,
                strict=True,
            )
        ]


class Band(NamedTuple):
    """The right side of a tile: its sorted ``ids`` and ``contexts``, and the cell offsets (``bounds``) of each context.

    Each cell is one of the sorted ``keys``, which bit-pack its context index, its entity index, space for
    a left cell's rating, and its own rating. A context can also be identified by the index of its first cell.
    """

    ids: np.ndarray
    contexts: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, load_blocks: Callable[[], Iterable[pa.Table]]) -> "Band":
        """Merge cell blocks into a band. They are loaded twice, so that only one needs to be deserialized at a time."""
        ids = np.empty(0, np.int64)
        contexts = np.empty(0, np.int64)
        size = 0
        for cells in map(Cells.from_block, load_blocks()):
            ids = _sorted_union(ids, cells.ids)
            contexts = _sorted_union(contexts, cells.context)
            size = size + len(cells.stars)
        keys = np.empty(size, np.int64)
        for cells in map(Cells.from_block, load_blocks()):
            starts = _run_starts(cells.context)
            block_keys = keys[size - len(cells.stars) : size]
            context_bits = (
                np.searchsorted(contexts, cells.context[starts]) << _PAYLOAD_BITS
            )
            block_keys[:] = np.repeat(
                context_bits, np.diff(starts, append=len(block_keys))
            )
            block_keys |= (np.searchsorted(ids, cells.ids) << 2 * _RATING_BITS)[
                cells.entity
            ]
            block_keys |= cells.stars
            size -= len(block_keys)
        keys.sort()
        return cls(
            ids,
            contexts,
            np.searchsorted(keys, np.arange(len(contexts) + 1) << _PAYLOAD_BITS),
            keys,
        )

    def ranges(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and cell count of each context."""
        index = np.searchsorted(self.contexts, context).clip(max=len(self.contexts) - 1)
        starts = self.bounds[index]
        return starts, (self.bounds[index + 1] - starts) * (
            self.contexts[index] == context
        )

    def at(self, cell_idx: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Decode the entity indices and ratings of the given cells."""
        keys = self.keys[cell_idx]
        return (keys >> 2 * _RATING_BITS) & ((1 << _ENTITY_BITS) - 1), keys.astype(
            np.uint8
        )

    def lowest_keys(
        self, context_starts: np.ndarray, entity: np.ndarray | int
    ) -> np.ndarray:
        """Return the keys, with zeroed rating bits, of entities in the contexts at ``context_starts`` (-1 if missing)."""
        context = np.where(
            context_starts < 0, -1, self.keys[context_starts] >> _PAYLOAD_BITS
        )
        return encode_pair_keys(context, entity) << 2 * _RATING_BITS

    def stars_at(self, context_starts: np.ndarray, entity: np.ndarray) -> np.ndarray:
        """Look up the ratings of entities in the contexts at ``context_starts``, returning 0 where there is none."""
        search_keys = self.lowest_keys(context_starts, entity)
        key_diff = (
            self.keys.take(np.searchsorted(self.keys, search_keys), mode="clip")
            - search_keys
        )
        return key_diff.astype(np.uint8) * (key_diff >> 2 * _RATING_BITS == 0)

    def stars_in(
        self,
        context_starts: np.ndarray,
        sizes: np.ndarray,
        context_idx: np.ndarray,
        entity: np.ndarray,
    ) -> np.ndarray:
        """Like `stars_at`, for long runs of lookups in contexts of known ``sizes``, each selected by ``context_idx``."""
        starts = _run_starts(context_idx)
        run_context_idx = context_idx[starts]
        unique_starts, first_run, run_groups = np.unique(
            context_starts[run_context_idx], return_index=True, return_inverse=True
        )
        sizes = sizes[run_context_idx[first_run]]
        if len(starts) * _LOOKUPS_PER_RUN > len(entity) or sizes.sum() > 8 * len(
            entity
        ):
            return self.stars_at(context_starts[context_idx], entity)
        runs_by_context = [[] for _ in unique_starts]
        ends = starts + np.diff(starts, append=len(context_idx))
        for group, start, end in zip(
            run_groups.tolist(), starts.tolist(), ends.tolist(), strict=True
        ):
            runs_by_context[group].append(slice(start, end))
        lookup_table = np.zeros(len(self.ids), np.uint8)
        ratings = np.empty(len(entity), np.uint8)
        for offset, size, context_runs in zip(
            unique_starts.tolist(), sizes.tolist(), runs_by_context, strict=True
        ):
            context_entities, stars = self.at(slice(offset, offset + size))
            lookup_table[context_entities] = stars
            for run in context_runs:
                ratings[run] = lookup_table.take(entity[run])
            lookup_table[context_entities] = 0
        return ratings


class Similarities(NamedTuple):
    """Similarities of sorted (left, right) entity pairs. Both measures are fixed-point integers in billionths."""

    left: np.ndarray
    right: np.ndarray
    common: np.ndarray
    cosine: np.ndarray
    pearson: np.ndarray

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of each given pair, or -1 if it is not present."""
        stride = max(self.right.max(initial=0), right.max(initial=0)) + 1 | 1
        pair_keys = self.left * stride + self.right
        search_keys = left * stride + right
        # Most lookups miss. A Bloom-style filter on the low bits of the keys lets them skip the binary search.
        bit_mask = (1 << (_FILTER_BYTES_PER_PAIR * len(pair_keys)).bit_length()) - 1
        key_filter = np.zeros(bit_mask + 1, dtype=bool)
        index = np.full(len(search_keys), -1)
        key_filter[pair_keys & bit_mask] = True
        candidates = np.flatnonzero(key_filter.take(search_keys & bit_mask))
        positions = np.searchsorted(pair_keys, search_keys[candidates])
        index[candidates] = np.where(
            pair_keys.take(positions, mode="clip") == search_keys[candidates],
            positions,
            -1,
        )
        return index


def encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each pair of entity indices as one sortable integer."""
    return left << _ENTITY_BITS | right


class Meetings(NamedTuple):
    """A join plan on context: each left cell's ``first`` matching right cell (-1 if none) and its match ``count``.

    ``aside`` holds each entity's deferred cells, which are only looked up, and ``paired`` those that are
    expanded into pairs. A trailing sentinel cell matches nothing and represents a missing cell.
    """

    first: np.ndarray
    count: np.ndarray
    aside: np.ndarray
    paired: np.ndarray

    @classmethod
    def of(
        cls,
        left: Cells,
        right: Band,
        max_deferred: int,
        cell_mask: np.ndarray | bool = True,
    ) -> "Meetings":
        """Plan the join for rated cells in ``cell_mask``, deferring each entity's top ``max_deferred`` by match count."""
        starts, counts = right.ranges(left.context)
        rated_idx = np.flatnonzero(
            (left.stars != QUERY_MARKER) & (counts > 0) & cell_mask
        )
        rated_idx = rated_idx[np.lexsort((-counts[rated_idx], left.entity[rated_idx]))]
        rank = positions_in_runs(left.entity[rated_idx])
        is_deferred = rank < max_deferred
        deferred_idx = np.full((max_deferred, len(left.ids)), -1)
        deferred_idx[rank[is_deferred], left.entity[rated_idx[is_deferred]]] = (
            rated_idx[is_deferred]
        )
        return cls(
            np.append(np.where(counts > 0, starts, -1), -1),
            np.append(counts, 0),
            deferred_idx,
            rated_idx[~is_deferred],
        )


def _fixed_point_ratio(
    numerator: np.ndarray, squared_denominator: np.ndarray
) -> np.ndarray:
    ratio = numerator / np.sqrt(
        np.where(squared_denominator > 0, squared_denominator, np.inf)
    )
    return (ratio * SIMILARITY_SCALE + np.copysign(0.5, ratio)).astype(np.int64)


def _sorted_co_ratings(
    left: Cells, right: Band, plan: Meetings, ascending: bool
) -> tuple[np.ndarray, ...]:
    """Join the non-deferred cells. Return the pair keys, each pair's co-rating offset and count, and all packed ratings."""
    left_idx = plan.paired
    start = plan.first[left_idx]
    end = plan.first[left_idx] + plan.count[left_idx]
    if ascending:
        next_higher = np.searchsorted(right.ids, left.ids, "right")
        start = np.searchsorted(
            right.keys, right.lowest_keys(start, next_higher[left.entity[left_idx]])
        )
    counts = end - start
    right_idx = np.repeat(end - np.cumsum(counts), counts)
    right_idx += np.arange(len(right_idx))
    # Pack each co-rating into one integer, with the pair key above the two ratings, so that a plain sort groups by pair.
    left_bits = (
        encode_pair_keys(left.entity[left_idx], 0) << _RATING_BITS
        | left.stars[left_idx]
    ) << _RATING_BITS
    co_ratings = right.keys.take(right_idx)
    co_ratings += np.repeat(
        left_bits - right.lowest_keys(plan.first[left_idx], 0), counts
    )
    co_ratings.sort()
    keys = co_ratings >> 2 * _RATING_BITS
    is_boundary = np.ones(len(keys) + 1, dtype=bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    bounds = np.flatnonzero(is_boundary)
    return keys[bounds[:-1]], bounds[:-1], np.diff(bounds), co_ratings.astype(np.uint8)


def _similarity_terms(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Return each co-rating's contribution to the five sums used by cosine similarity and Pearson correlation."""
    return [x, y, x * x, y * y, x * y]


def _similarities_from_sums(
    n: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sx, sy, sxx, syy, sxy = sums
    return _fixed_point_ratio(sxy, sxx * syy), _fixed_point_ratio(
        n * sxy - sx * sy, (n * sxx - sx * sx) * (n * syy - sy * sy)
    )


def compute_pair_similarities(
    pair_idx: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute cosine similarity and Pearson correlation of co-ratings grouped by ``pair_idx``, ignoring query cells."""
    is_rated = (x != QUERY_MARKER) & (y != QUERY_MARKER)
    sums = [
        np.bincount(pair_idx, terms * is_rated) for terms in _similarity_terms(x, y)
    ]
    return _similarities_from_sums(np.bincount(pair_idx, is_rated), sums)


def compute_tile_similarities(
    left: Cells,
    right: Band,
    plan: Meetings,
    min_common: int,
    ascending: bool = False,
    min_matches: int = 1,
) -> Similarities:
    """Compute similarities for pairs sharing at least ``min_common`` contexts, at least ``min_matches`` of them not deferred.

    With ``ascending``, only pairs whose left id is less than their right id are included.
    """
    pairs, offsets, match_counts, packed_stars = _sorted_co_ratings(
        left, right, plan, ascending
    )
    if min_matches > 1:
        candidates = np.flatnonzero(match_counts >= min_matches)
        pairs = pairs[candidates]
        offsets = offsets[candidates]
        match_counts = match_counts[candidates]
    left_idx = pairs >> _ENTITY_BITS
    right_idx = pairs & ((1 << _ENTITY_BITS) - 1)
    deferred_lookups = [
        (
            cells,
            right.stars_in(plan.first[cells], plan.count[cells], left_idx, right_idx),
        )
        for cells in plan.aside
    ]
    common = sum((right_stars > 0 for _, right_stars in deferred_lookups), match_counts)

    selected = np.flatnonzero(common >= max(min_common, 2))
    counts = match_counts[selected]
    stars = packed_stars[expand_ranges(offsets[selected], counts)[1]]
    starts = np.cumsum(counts) - counts
    x, y = stars >> _RATING_BITS, stars & ((1 << _RATING_BITS) - 1)
    sums = np.array(
        [
            np.add.reduceat(terms, starts, dtype=float)
            for terms in _similarity_terms(x, y)
        ]
    )
    for cells, right_stars in deferred_lookups:
        x, y = left.stars[cells][left_idx[selected]], right_stars[selected]
        sums += np.array(_similarity_terms(x, y)) * (y > 0)
    if min_common > 1:
        return Similarities(
            left_idx[selected],
            right_idx[selected],
            common[selected],
            *_similarities_from_sums(common[selected], sums),
        )

    # Most pairs have a single co-rating, which always gives a cosine of 1 and a correlation of 0.
    cosine = np.full(len(pairs), SIMILARITY_SCALE)
    pearson = np.zeros(len(pairs), dtype=np.int64)
    cosine[selected], pearson[selected] = _similarities_from_sums(
        common[selected], sums
    )
    return Similarities(left_idx, right_idx, common, cosine, pearson)
