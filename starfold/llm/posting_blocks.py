"""Posting lists for one segment of documents, split into geometric blocks (based on Bruch et al., 2024).

Each document is a vector of term *impacts*. Posting lists longer than one block are clustered by
document similarity, and each block stores the element-wise maximum of its vectors as a *summary*. A
list that fits in one block has no summary, because computing its bound would cost as much as scoring it.

A query processes its lists from the rarest term to the most frequent, and fully scores a document in the
first list that contains it. Only that term and more frequent ones can then contribute, so a summary needs
only those coordinates. Summaries are rounded up and never pruned, so no document that a block is
responsible for scoring can exceed the block's upper bound, and skipping blocks never loses a result.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starfold.llm.batches import Ragged, expand_run_indices, sizes_to_offsets
from starfold.llm.words import TextBatch
from starfold.operators.tiles import positions_in_runs

DOCUMENTS_PER_BLOCK = 24
# Maximum number of blocked lists per segment, which bounds the summary size. Other lists are scanned in full.
MAX_BLOCKED_LISTS = 2_048
MAX_IMPACT = 1_000_000
# Real terms are never empty, so the empty term is reserved for the list of a segment's document IDs and lengths.
DOC_ID_LIST_TERM = b""
POSTING_LIST_SCHEMA = (
    "term binary, rows array<smallint>, frequencies array<int>, rank int, block_sizes array<smallint>, "
    "summaries binary, doc_ids array<long>, lengths array<long>"
)
SUMMARY_CODEC = "zstd"

# Computes term impacts from term frequencies and document lengths.
ImpactFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

_IMPACT_PER_LEVEL = -(-MAX_IMPACT // 255)


def _cluster_into_blocks(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cluster vectors into blocks, returning their sort order and the start offset of each block.

    Evenly spaced vectors act as leaders, and each vector is assigned to its nearest leader by cosine
    similarity. Each cluster is sorted by vector norm and split if it exceeds the block size.
    """
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    leaders = slice(None, None, DOCUMENTS_PER_BLOCK)
    cluster_ids = (vectors @ (vectors[leaders].T / norms[leaders])).argmax(axis=1)
    order = np.lexsort((norms, cluster_ids))
    return order, np.flatnonzero(
        positions_in_runs(cluster_ids[order]) % DOCUMENTS_PER_BLOCK == 0
    )


def _build_blocked_lists(
    posting_lists: pa.Table, doc_lengths: np.ndarray, impact_fn: ImpactFunction
) -> pa.Table:
    """Reorder each list's postings by block and add block summaries. The lists must be sorted longest first."""
    rows = Ragged.from_arrow(posting_lists["rows"])
    frequencies = Ragged.from_arrow(posting_lists["frequencies"]).values
    impacts = impact_fn(frequencies, doc_lengths[rows.values])
    quantised = np.zeros((len(doc_lengths), len(posting_lists)), np.uint8)
    quantised[rows.values, rows.owners] = np.maximum(
        -(-impacts // _IMPACT_PER_LEVEL), 1
    )
    idf = np.log((len(doc_lengths) + 1) / rows.sizes).astype(np.float32)
    order = np.arange(len(impacts))
    block_sizes = []
    summaries = []
    for rank, (start, end) in enumerate(pairwise(rows.offsets.tolist())):
        vectors = quantised[rows.values[start:end], : rank + 1]
        local_order, block_starts = _cluster_into_blocks(vectors * idf[: rank + 1])
        order[start:end] = start + local_order
        block_sizes.append(np.diff(block_starts, append=end - start).astype(np.int16))
        block_maxima = np.maximum.reduceat(vectors[local_order], block_starts)
        summaries.append(
            pa.compress(block_maxima.tobytes(), SUMMARY_CODEC, asbytes=True)
        )
    columns = {
        "term": posting_lists["term"],
        "rows": Ragged(rows.values[order], rows.offsets).to_arrow(),
        "frequencies": Ragged(frequencies[order], rows.offsets).to_arrow(),
        "rank": pa.array(range(len(posting_lists)), pa.int32()),
        "block_sizes": pa.array(block_sizes, pa.list_(pa.int16())),
        "summaries": pa.array(summaries, pa.binary()),
    }
    return pa.table(columns)


def _decompress_summaries(compressed: bytes, num_blocks: int, rank: int) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(compressed, num_blocks * (rank + 1), SUMMARY_CODEC), np.uint8
    ).reshape(num_blocks, -1)


def index_segment(
    doc_ids: np.ndarray, texts: pa.ChunkedArray, impact_fn: ImpactFunction
) -> Iterator[pa.Table]:
    """Index a segment, yielding its document list, blocked posting lists and unblocked posting lists.

    Each table contains only the columns of ``POSTING_LIST_SCHEMA`` that apply to it.
    """
    batch = TextBatch(texts, fold_case=True)
    spans = batch.terms()
    encoded = batch.strings(spans).dictionary_encode()
    term_ids = Ragged(np.asarray(encoded.indices).astype(np.int64), spans.offsets)
    postings, frequencies = np.unique(
        term_ids.values * len(texts) + term_ids.owners, return_counts=True
    )
    posting_terms, posting_rows = np.divmod(postings, len(texts))
    rows = Ragged(
        posting_rows.astype(np.int16), sizes_to_offsets(np.bincount(posting_terms))
    )
    term_frequencies = Ragged(frequencies.astype(np.int32), rows.offsets)
    posting_lists = pa.table(
        {
            "term": encoded.dictionary,
            "rows": rows.to_arrow(),
            "frequencies": term_frequencies.to_arrow(),
        }
    )

    frequent_terms = np.flatnonzero(rows.sizes > DOCUMENTS_PER_BLOCK)
    blocked_terms = frequent_terms[
        np.argsort(-rows.sizes[frequent_terms], kind="stable")[:MAX_BLOCKED_LISTS]
    ]
    yield pa.table(
        {"term": [DOC_ID_LIST_TERM], "doc_ids": [doc_ids], "lengths": [term_ids.sizes]}
    )
    yield _build_blocked_lists(
        posting_lists.take(blocked_terms), term_ids.sizes, impact_fn
    )
    yield posting_lists.take(np.delete(np.arange(len(posting_lists)), blocked_terms))


class SegmentSearcher:
    """Searches one segment, given its document list and a subset of its posting lists with a ``term_no`` column."""

    def __init__(
        self, posting_lists: pa.Table, weights: np.ndarray, impact_fn: ImpactFunction
    ):
        self.doc_ids, doc_lengths = (
            np.asarray(pc.list_flatten(posting_lists[name]))
            for name in ("doc_ids", "lengths")
        )
        posting_lists = posting_lists.filter(posting_lists["rows"].is_valid())
        term_ids = posting_lists["term_no"].to_numpy()
        self._list_of_term = np.full(len(weights), -1)
        self._list_of_term[term_ids] = np.arange(len(term_ids))
        self._weights = weights[term_ids]
        self._ranks = posting_lists["rank"].fill_null(-1).to_numpy()
        self._rows = Ragged.from_arrow(posting_lists["rows"])
        self._impacts = impact_fn(
            Ragged.from_arrow(posting_lists["frequencies"]).values,
            doc_lengths[self._rows.values],
        )
        self._sizes = self._rows.sizes

        block_columns = (
            posting_lists.select(["rank", "block_sizes", "summaries"])
            .drop_null()
            .to_pydict()
            .values()
        )
        self._blocks = {
            rank: (
                np.array(block_sizes),
                _decompress_summaries(summaries, len(block_sizes), rank),
            )
            for rank, block_sizes, summaries in zip(*block_columns, strict=True)
        }
        rank = self._ranks[self._rows.owners]
        self._forward = np.zeros(
            (len(self.doc_ids), rank.max(initial=-1) + 1), np.int32
        )
        self._forward[self._rows.values[rank >= 0], rank[rank >= 0]] = self._impacts[
            rank >= 0
        ]

    def scores(self, term_ids: np.ndarray, k: int, min_score: int) -> np.ndarray:
        """Return each document's exact score, or 0 if its upper bound is below ``min_score`` or outside the top ``k``."""
        list_ids = self._list_of_term[term_ids]
        list_ids = list_ids[list_ids >= 0]
        list_ids = list_ids[np.argsort(-self._ranks[list_ids])]
        blocked = list_ids[self._ranks[list_ids] >= 0]
        unblocked = list_ids[self._ranks[list_ids] < 0]
        ranks = self._ranks[blocked]
        weights = self._weights[blocked]
        scores = np.zeros(len(self.doc_ids), np.int64)
        is_unscored = np.ones(len(self.doc_ids), bool)
        kth_idx = -min(k, len(scores))

        def finalise_scores(rows: np.ndarray) -> int:
            scores[rows] += self._forward[rows[:, None], ranks] @ weights
            is_unscored[rows] = False
            return max(min_score, np.partition(scores, kth_idx)[kth_idx])

        list_idx, position = expand_run_indices(self._sizes[unblocked])
        postings = self._rows.offsets[unblocked][list_idx] + position
        np.add.at(
            scores,
            self._rows.values[postings],
            self._weights[unblocked][list_idx] * self._impacts[postings],
        )
        threshold = finalise_scores(np.flatnonzero(scores))
        for i, list_id in enumerate(blocked.tolist()):
            block_sizes, summaries = self._blocks[ranks[i]]
            is_candidate = (
                summaries[:, ranks[i:]] @ weights[i:] * _IMPACT_PER_LEVEL >= threshold
            )
            if is_candidate.any():
                rows = self._rows.values[
                    slice(*self._rows.offsets[list_id : list_id + 2])
                ][np.repeat(is_candidate, block_sizes)]
                threshold = finalise_scores(rows[is_unscored[rows]])
        return scores

    def best(
        self, term_ids: np.ndarray, k: int, min_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top ``k`` documents scoring at least ``min_score``.

        ``min_score`` must be positive. Ties are broken by ascending document ID.
        """
        scores = self.scores(term_ids, k, min_score)
        rows = np.flatnonzero(scores >= min_score)
        rows = rows[np.lexsort((self.doc_ids[rows], -scores[rows]))[:k]]
        return self.doc_ids[rows], scores[rows]
