"""Prefilter the cell probes of an inverted multi-index using int8-quantized vectors.

Each vector is shuffled to the blocks it probes as a quantized *code* (one byte per component), along
with its quantization error. The cosine similarity of two vectors differs from that of their codes by
at most the sum of their errors, so a pruned probe could not have produced a match.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, inline, isnull, xxhash64

from starfold.llm.multi_index import BlockedIndex, normalise_rows
from starfold.operators.skew import join_dimension
from starfold.operators.tiles import ColumnArrays, map_salted_tiles
from starfold.sources.storage import materialize

# Approximate size of the codes indexed in one block, and of the codes in one batch of queries against it.
BLOCK_BYTES = 16 << 20
QUERY_BATCH_BYTES = 4 * BLOCK_BYTES
# Cells with more vectors than this skip the prefilter. All their probes are kept, and the exact comparison splits them.
HOT_CELL_THRESHOLD = 512

_MAX_QUANTIZED_VALUE = 127
_ROUNDING_ERROR = 1e-4
_MAX_VALUES_PER_CHUNK = 1 << 20
_CELL_KEYS = ["space_no", "home"]


def _dequantize(codes: np.ndarray) -> np.ndarray:
    return normalise_rows(codes.astype(np.float32))


def encode(vectors: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Quantize unit vectors to int8, returning the codes and their quantization errors."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    codes = np.rint(
        _MAX_QUANTIZED_VALUE * vectors / np.where(max_abs > 0, max_abs, 1)
    ).astype(np.int8)
    errors = np.linalg.norm(vectors - _dequantize(codes), axis=1) + _ROUNDING_ERROR
    return pa.array([code.tobytes() for code in codes], pa.binary()), errors.astype(
        np.float32
    )


@dataclass(frozen=True)
class _Coded:
    nodes: np.ndarray
    homes: np.ndarray
    errors: np.ndarray
    points: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> "_Coded":
        codes = np.frombuffer(b"".join(table["code"].to_pylist()), np.int8).reshape(
            -1, dim
        )
        return cls(
            *[table[name].to_numpy() for name in ("node", "home", "error")],
            _dequantize(codes),
        )


@dataclass(frozen=True)
class _QuantizedPrefilter:
    index: BlockedIndex
    threshold: float

    def __call__(self, query_rows: pa.Table, indexed_rows: pa.Table) -> ColumnArrays:
        """Return one block's candidate probes, plus the assigned cells of the indexed vectors they may match."""
        block = query_rows["block"][0].as_py()
        dim = self.index.blocks.width
        hot_cells = indexed_rows.filter(indexed_rows["code"].is_null())[
            "home"
        ].to_numpy()
        indexed = _Coded.of(indexed_rows.drop_null().sort_by("home"), dim)
        is_matched = np.zeros(len(indexed.nodes), bool)
        candidates = []
        chunk_size = max(1, _MAX_VALUES_PER_CHUNK // dim)
        for start in range(0, len(query_rows), chunk_size):
            chunk = query_rows.slice(start, chunk_size)
            queries = _Coded.of(chunk, dim)
            probe_batches = self.index.within(block).traverse(
                queries.points, chunk["reach"].to_numpy()
            )
            query_idx, probe_cells = map(
                np.concatenate, zip(*probe_batches, strict=True)
            )
            probe_cells += block * self.index.block_cells
            forward_idx = np.flatnonzero(probe_cells >= queries.homes[query_idx])
            forward_idx = forward_idx[np.argsort(probe_cells[forward_idx])]
            query_idx = query_idx[forward_idx]
            probe_cells = probe_cells[forward_idx]
            is_candidate = self._compare(
                queries, query_idx, probe_cells, indexed, is_matched
            ) | np.isin(probe_cells, hot_cells)
            candidates.append(
                (queries.nodes[query_idx[is_candidate]], probe_cells[is_candidate])
            )
        nodes, cells = zip(
            *candidates,
            (indexed.nodes[is_matched], indexed.homes[is_matched]),
            strict=True,
        )
        return {"node": np.concatenate(nodes), "cell": np.concatenate(cells)}

    def _compare(
        self,
        queries: _Coded,
        query_idx: np.ndarray,
        probe_cells: np.ndarray,
        indexed: _Coded,
        is_matched: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the probes that may match an indexed vector. Probes must be sorted by cell.

        The indexed vectors they may match are flagged in ``is_matched`` in place.
        """
        is_candidate, (cells, starts) = np.zeros(len(probe_cells), bool), np.unique(
            probe_cells, return_index=True
        )
        cell_slices = map(
            slice,
            np.searchsorted(indexed.homes, cells),
            np.searchsorted(indexed.homes, cells, "right"),
        )
        for (start, end), cell_slice in zip(
            pairwise([*starts, len(probe_cells)]), cell_slices, strict=True
        ):
            cell_query_idx = query_idx[start:end]
            upper_bounds = (
                queries.points[cell_query_idx] @ indexed.points[cell_slice].T
                + indexed.errors[cell_slice]
            )
            query_pos, indexed_pos = np.nonzero(
                upper_bounds >= self.threshold - queries.errors[cell_query_idx, None]
            )
            not_self = (
                queries.nodes[cell_query_idx[query_pos]]
                != indexed.nodes[cell_slice][indexed_pos]
            )
            is_candidate[start + query_pos[not_self]] = is_matched[cell_slice][
                indexed_pos[not_self]
            ] = True
        return is_candidate


def prefilter_cell_probes(
    assignments: DataFrame, index: BlockedIndex, threshold: float
) -> DataFrame:
    """Return the ``(node, cell)`` pairs where a node may have a match, as a query or as an indexed vector.

    ``assignments`` is a materialized table of each node's ``space``, assigned cell (``home``), ``code`` and
    ``error``, plus the ``blocks`` it probes and its remaining search budget in each (``reaches``). The result
    may contain duplicates.
    """
    keyed_df = assignments.withColumn("space_no", xxhash64("space"))
    hot_cells = materialize(
        keyed_df.groupBy(*_CELL_KEYS).count().filter(col("count") > HOT_CELL_THRESHOLD)
    )
    flagged_df = join_dimension(keyed_df, hot_cells, _CELL_KEYS)
    shared_cols = [*_CELL_KEYS, "node", "code", "error"]
    # Replace each hot cell's vectors with a single placeholder row that has a null code.
    indexed_df = (
        flagged_df.filter(isnull("count"))
        .unionByName(hot_cells, allowMissingColumns=True)
        .select(*shared_cols, expr(f"home div {index.block_cells}").alias("block"))
    )
    query_df = keyed_df.select(
        *shared_cols, inline(arrays_zip("blocks", "reaches")).alias("block", "reach")
    )
    prefilter = _QuantizedPrefilter(index, threshold)
    batch_size = QUERY_BATCH_BYTES // index.blocks.width
    candidates = map_salted_tiles(
        query_df,
        indexed_df,
        ["space_no", "block"],
        "node",
        prefilter,
        "node long, cell long",
        batch_size,
    )
    return candidates.select("node", "cell").union(
        flagged_df.dropna(subset="count").select("node", "home")
    )
