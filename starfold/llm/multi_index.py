"""Inverted multi-index (Babenko and Lempitsky, 2012) for unit vectors.

Each half of a vector is quantised with its own codebook, and the two nearest codewords identify its
cell in a product grid. The squared distance from a query to a cell is the sum of the distances of the
two halves, so the multi-sequence algorithm can enumerate cells nearest first without a full grid scan.

Distributing the grid across a cluster requires nearby cells to be co-located. `BlockedIndex` therefore
groups nearby codewords in each half, and each pair of groups forms one block of the grid.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from starfold.llm.batches import Ragged, expand_run_indices

KMEANS_ITERATIONS = 10
# Enough sampled seeds to almost certainly hit any cluster that contains a few percent of the rows.
DENSE_CLUSTER_SEEDS = 256
# Probing another block requires a shuffle, so block distances are penalised by this factor.
BLOCK_WEIGHT = 2.0

_MAX_DISTANCES_PER_CHUNK = 1 << 21


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, avoiding overflow and underflow. All-zero rows are left unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def to_fixed_width_points(vectors: Ragged, width: int) -> np.ndarray:
    """Convert vectors to fixed-width unit rows. Shorter ones are zero-padded; longer ones are summed modulo ``width``."""
    row, column = expand_run_indices(vectors.sizes)
    summed = np.bincount(
        row * width + column % width, vectors.values, len(vectors.sizes) * width
    )
    return normalise_rows(np.nan_to_num(summed.reshape(-1, width)))


def _relative_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return each point's squared distance to every codeword, minus that to its nearest codeword."""
    distances = (codebook**2).sum(axis=1) - 2 * points @ codebook.T
    return distances - distances.min(axis=1, keepdims=True)


def _chunk_slices(num_rows: int, num_columns: int) -> list[slice]:
    chunk_size = max(1, _MAX_DISTANCES_PER_CHUNK // num_columns)
    return [
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    ]


def _find_nearest_codewords(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    chunks = _chunk_slices(len(points), len(codebook))
    return np.concatenate(
        [
            _relative_distances(points[chunk], codebook).argmin(axis=1)
            for chunk in chunks
        ]
    )


def _fit_codebook(
    points: np.ndarray, num_codewords: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = rng.permutation(np.unique(points, axis=0))[:num_codewords]
    for _ in range(KMEANS_ITERATIONS):
        assignments = _find_nearest_codewords(points, codebook)
        sums = np.zeros_like(codebook)
        np.add.at(sums, assignments, points)
        counts = np.bincount(assignments, minlength=len(codebook))[:, None]
        codebook = np.where(counts > 0, sums / np.maximum(counts, 1), codebook)
    return codebook


def find_dense_cluster_centroids(
    points: np.ndarray, min_cosine: float, min_members: float
) -> np.ndarray:
    """Return the unit centroids of dense clusters, using the first points as seeds.

    A cluster consists of the points whose cosine similarity to its seed is at least ``min_cosine``.
    """
    neighbours = points[:DENSE_CLUSTER_SEEDS] @ points.T >= min_cosine
    centroids = [np.zeros(points.shape[1])]
    unassigned = np.ones(len(points), bool)
    for members in neighbours:
        if (members & unassigned).sum() >= min_members:
            centroids.append(points[members].mean(axis=0))
            unassigned &= ~members
    return normalise_rows(np.array(centroids))[1:]


@dataclass(frozen=True)
class MultiIndex:
    """A product grid defined by the ``rows`` and ``columns`` codebooks. Cell IDs are in row-major order."""

    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, num_codewords: int, rng: np.random.Generator
    ) -> "MultiIndex":
        """Fit a k-means codebook to each half of the points, which must have an even dimension."""
        return cls(
            *[_fit_codebook(half, num_codewords, rng) for half in np.hsplit(points, 2)]
        )

    @property
    def width(self) -> int:
        """The dimension of the points that the index accepts."""
        return 2 * self.rows.shape[1]

    def _half_distances(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_half, second_half = np.hsplit(points, 2)
        return _relative_distances(first_half, self.rows), _relative_distances(
            second_half, self.columns
        )

    def home_cells(self, points: np.ndarray) -> np.ndarray:
        """Return the nearest cell for each point."""
        first, second = np.hsplit(points, 2)
        return _find_nearest_codewords(first, self.rows) * len(
            self.columns
        ) + _find_nearest_codewords(second, self.columns)

    def excess(
        self, points: np.ndarray, query_ids: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Return the squared distance of each (query, cell) pair, minus that to the query's nearest cell."""
        (row_distances, column_distances), (row, column) = self._half_distances(
            points
        ), np.divmod(cells, len(self.columns))
        return row_distances[query_ids, row] + column_distances[query_ids, column]

    def traverse(
        self, points: np.ndarray, radius: float | np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run the multi-sequence algorithm on a batch, yielding the active queries and their next cells.

        With the codewords of both halves sorted by distance, each grid row is visited left to right.
        The frontier tracks the next unvisited cell of each row, and the nearest of these is visited next.
        A query stops at the first cell whose distance exceeds that of its nearest cell by more than ``radius``.
        """
        distances = self._half_distances(points)
        row_order, column_order = (
            np.argsort(half, axis=1, kind="stable") for half in distances
        )
        row_distances = np.sort(distances[0], axis=1)
        column_distances = np.pad(
            np.sort(distances[1], axis=1), ((0, 0), (0, 1)), constant_values=np.inf
        )
        frontier = row_distances.copy()
        next_columns = np.zeros(row_distances.shape, np.int64)
        query_ids = np.arange(len(points))
        depth = 1
        radius = np.broadcast_to(radius, len(points))
        while len(query_ids):
            row = frontier[query_ids, :depth].argmin(axis=1)
            is_active = frontier[query_ids, row] <= radius[query_ids]
            query_ids = query_ids[is_active]
            row = row[is_active]
            column = next_columns[query_ids, row]
            yield query_ids, row_order[query_ids, row] * len(
                self.columns
            ) + column_order[query_ids, column]
            next_columns[query_ids, row] = column + 1
            frontier[query_ids, row] = (
                row_distances[query_ids, row] + column_distances[query_ids, column + 1]
            )
            depth = max(depth, row.max(initial=0) + 2)

    def visited_cells(self, points: np.ndarray, radius: float | np.ndarray) -> Ragged:
        """Return the cells to probe for each point, nearest first, starting with its own cell."""
        query_ids, cells = map(
            np.concatenate, zip(*self.traverse(points, radius), strict=True)
        )
        order = np.argsort(query_ids, kind="stable")
        return Ragged(
            cells[order], np.searchsorted(query_ids[order], np.arange(len(points) + 1))
        )


def _fit_group_codebooks(
    half: np.ndarray,
    centroids: np.ndarray,
    num_codewords: int,
    rng: np.random.Generator,
) -> list[np.ndarray]:
    assignments = _find_nearest_codewords(half, centroids)
    group_points = [
        np.vstack([half[assignments == group_id], centroid])
        for group_id, centroid in enumerate(centroids)
    ]
    return [_fit_codebook(points, num_codewords, rng) for points in group_points]


@dataclass(frozen=True)
class BlockedIndex:
    """A two-level multi-index that assigns each half to its nearest group, then to that group's nearest codeword.

    The groups form a coarse multi-index whose cells are the ``blocks``. The distance to a cell is the
    weighted distance to its block plus its distance within the block. Cell IDs are contiguous per block.
    """

    blocks: MultiIndex
    rows: list[np.ndarray]
    columns: list[np.ndarray]
    block_cells: int

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        num_groups: int,
        num_codewords: int,
        rng: np.random.Generator,
    ) -> "BlockedIndex":
        """Fit an index with ``num_groups`` groups per half and ``num_codewords`` codewords per group."""
        blocks, (first_half, second_half) = MultiIndex.fit(
            points, num_groups, rng
        ), np.hsplit(points, 2)
        rows = _fit_group_codebooks(first_half, blocks.rows, num_codewords, rng)
        return cls(
            blocks,
            rows,
            _fit_group_codebooks(second_half, blocks.columns, num_codewords, rng),
            num_codewords**2,
        )

    def within(self, block: int) -> MultiIndex:
        """Return the sub-index for one block. Its local cell 0 is global cell ``block * block_cells``."""
        row, column = divmod(block, len(self.columns))
        return MultiIndex(self.rows[row], self.columns[column])

    def _by_block(self, blocks: np.ndarray) -> Iterator[tuple[MultiIndex, np.ndarray]]:
        return (
            (self.within(block), np.flatnonzero(blocks == block))
            for block in np.unique(blocks).tolist()
        )

    def home_cells(self, points: np.ndarray) -> np.ndarray:
        """Return the global ID of the cell that each point is assigned to."""
        blocks = self.blocks.home_cells(points)
        cells = blocks * self.block_cells
        for sub_index, members in self._by_block(blocks):
            cells[members] += sub_index.home_cells(points[members])
        return cells

    def visited_blocks(
        self, points: np.ndarray, radius: float
    ) -> tuple[Ragged, np.ndarray]:
        """Return the blocks to probe for each point, nearest first, and the remaining search radius within each."""
        blocks = self.blocks.visited_cells(points, radius / BLOCK_WEIGHT)
        return blocks, np.maximum(
            radius
            - BLOCK_WEIGHT * self.blocks.excess(points, blocks.owners, blocks.values),
            0,
        )

    def reach_for(
        self, points: np.ndarray, cosine: float, recall: float, rng: np.random.Generator
    ) -> float:
        """Estimate the search radius beyond a query's own cell that achieves ``recall`` for neighbours at ``cosine``."""
        noise = rng.standard_normal(points.shape)
        orthogonal = normalise_rows(
            noise - points * (noise * points).sum(axis=1, keepdims=True)
        )
        blocks, cells = np.divmod(
            self.home_cells(cosine * points + np.sqrt(1 - cosine**2) * orthogonal),
            self.block_cells,
        )
        required_radii = BLOCK_WEIGHT * self.blocks.excess(
            points, np.arange(len(points)), blocks
        )
        for sub_index, members in self._by_block(blocks):
            required_radii[members] += sub_index.excess(
                points[members], np.arange(len(members)), cells[members]
            )
        return float(np.quantile(required_radii, recall))
