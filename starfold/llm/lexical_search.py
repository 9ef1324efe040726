"""Exact top-k BM25 search over a persisted inverted index with geometrically sized posting blocks.

Each task splits its documents into bounded-size segments and writes their posting lists, so indexing
needs no shuffle and the postings of a very common term are spread across all segments. Queries run
in batches with a bounded number of terms. For each batch, Spark selects the matching posting lists,
computes IDF weights from their total lengths, and groups the lists by segment.

A sample of segments is searched first. Its results give a lower bound on each query's k-th best score,
which lets the remaining segments skip most of their blocks; see `starfold.llm.posting_blocks`.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    floor,
    lit,
    ln,
    regexp_extract_all,
    size,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starfold.functions.numeric import sum_or_zero
from starfold.llm.batches import Ragged, limit_arrow_batch_size, with_batched_column
from starfold.llm.posting_blocks import (
    DOC_ID_LIST_TERM,
    POSTING_LIST_SCHEMA,
    MAX_IMPACT,
    SegmentSearcher,
    index_segment,
)
from starfold.llm.words import TERM_PATTERN, TextBatch, ascii_lower, utf8_bytes
from starfold.operators.ranking import with_sorted_positions, top_k_per_group
from starfold.operators.tiles import ColumnArrays, map_tiles
from starfold.sources.storage import (
    TableStore,
    frees_scratch,
    materialize,
    create_local_df,
)

DEFAULT_TOP_K = 10
# A segment is closed once it reaches either limit. Its last document may push it over the byte limit.
DOCUMENTS_PER_SEGMENT = 4_096
SEGMENT_BYTES = 4 << 20
# Soft limit on terms per query batch, which bounds the broadcast size. The last query may exceed it.
TERMS_PER_QUERY_BATCH = 1 << 17
# One in every N segments is searched first to establish score thresholds.
SEGMENT_SAMPLE_INTERVAL = 8

_SEGMENT_KEYS = ["writer", "segment"]
_ROWS_PER_BATCH = 1 << 15
_SCORING_SCHEMA = "documents long, length long, k1_tenths int, b_percent int"
_HITS_SCHEMA = "item_id long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring. ``documents`` counts the documents with terms; ``length`` is their total length."""

    documents: int
    length: int
    k1_tenths: int
    b_percent: int

    def impacts(self, frequencies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths, for documents of the given lengths."""
        b = self.b_percent
        norms = np.zeros(lengths.max(initial=0) + 1, np.int64)
        distinct_lengths = np.flatnonzero(np.bincount(lengths)).tolist()
        norms[distinct_lengths] = [
            100 - b + b * length * self.documents // self.length
            for length in distinct_lengths
        ]
        frequencies = frequencies.astype(np.int64)
        return (
            1000
            * MAX_IMPACT
            * frequencies
            // (1000 * frequencies + self.k1_tenths * norms[lengths])
        )

    def weight(self, doc_frequency: Column) -> Column:
        """Return the inverse document frequency (IDF), in thousandths, for the given document frequency."""
        return floor(1000 * ln(lit(2.0 * self.documents + 2) / (2 * doc_frequency + 1)))


@dataclass(frozen=True)
class _QueryBatch:
    """A batch of queries with their term IDs, IDF weights and per-query minimum scores (``floors``)."""

    item_ids: np.ndarray
    terms: Ragged
    weights: np.ndarray
    floors: np.ndarray
    scoring: Bm25
    k: int

    def answer(self, posting_lists: pa.Table) -> ColumnArrays:
        searcher = SegmentSearcher(posting_lists, self.weights, self.scoring.impacts)
        queries = np.split(self.terms.values, self.terms.offsets[1:-1])
        results = [
            searcher.best(terms, self.k, min_score)
            for terms, min_score in zip(queries, self.floors, strict=True)
        ]
        doc_ids, scores = zip(*results, strict=True)
        item_ids = np.repeat(self.item_ids, list(map(len, doc_ids)))
        return {
            "item_id": item_ids,
            "doc_id": np.concatenate(doc_ids),
            "score": np.concatenate(scores),
        }

    def hits(self, posting_lists: DataFrame) -> DataFrame:
        return map_tiles(
            [posting_lists], _SEGMENT_KEYS, self.answer, _HITS_SCHEMA
        ).drop(*_SEGMENT_KEYS)


def _count_terms(texts: pa.Array) -> pa.Array:
    return pa.array(np.diff(TextBatch(texts).terms().offsets))


def _iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered, doc_count, byte_count = [], 0, 0
    for batch in batches:
        start = 0
        for end, length in enumerate(
            pc.binary_length(batch["text"]).to_pylist(), start=1
        ):
            doc_count = doc_count + 1
            byte_count = byte_count + length
            if doc_count == DOCUMENTS_PER_SEGMENT or byte_count >= SEGMENT_BYTES:
                yield pa.Table.from_batches([*buffered, batch[start:end]])
                buffered = []
                doc_count = 0
                byte_count = 0
                start = end
        buffered.append(batch[start:])
    if doc_count:
        yield pa.Table.from_batches(buffered)


def _build_posting_lists(texts: DataFrame, scoring: Bm25) -> DataFrame:
    schema = StructType.fromDDL(f"writer int, segment int, {POSTING_LIST_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_id, segment in enumerate(_iter_segments(batches)):
            for posting_lists in index_segment(
                segment["doc_id"].to_numpy(), segment["text"], scoring.impacts
            ):
                columns = {
                    field.name: pa.nulls(len(posting_lists), field.type)
                    for field in arrow_schema
                }
                columns |= zip(
                    posting_lists.column_names, posting_lists.columns, strict=True
                )
                columns["writer"] = np.full(
                    len(posting_lists), TaskContext.get().partitionId(), np.int32
                )
                columns["segment"] = np.full(len(posting_lists), segment_id, np.int32)
                yield from pa.table(columns, arrow_schema).to_batches(_ROWS_PER_BATCH)

    return limit_arrow_batch_size(texts).mapInArrow(index_partition, schema)


def _assign_query_batches(queries: DataFrame) -> DataFrame:
    """Return the distinct (``item_id``, ``term``) pairs, with each query's batch ID in ``party``."""
    term = explode(regexp_extract_all(ascii_lower("text"), lit(TERM_PATTERN), 0))
    query_terms = (
        queries.select(col("item_id").cast("long"), term.alias("term"))
        .dropna()
        .distinct()
    )
    term_offsets = with_sorted_positions(
        query_terms.groupBy("item_id").count(), [], ["item_id"], col("count")
    )
    batch_ids = term_offsets.select(
        "item_id", floor(col("position") / TERMS_PER_QUERY_BATCH).alias("party")
    )
    return materialize(
        query_terms.withColumn("term", utf8_bytes("term")).join(batch_ids, "item_id")
    )


def _select_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(hits, ["item_id"], [desc("score"), "doc_id"], k)


@dataclass(frozen=True)
class LexicalIndex:
    """A reusable BM25 index, persisted as the ``posting_lists`` and ``scoring`` tables of a store."""

    store: TableStore

    def build(
        self, docs: DataFrame, k1_tenths: int = 8, b_percent: int = 90
    ) -> "LexicalIndex":
        """Index the full ``text`` of each row. The ``scoring`` table is written last and marks the index as complete.

        Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Rows with
        a null ``doc_id`` or no terms are excluded from search results and corpus statistics. Duplicate
        rows are indexed as separate documents, and each can appear in the results. Other columns are
        ignored. Empty input produces an index that returns no hits.
        """
        texts = docs.select(
            col("doc_id").cast("long"), utf8_bytes("text").alias("text")
        ).dropna()
        doc_lengths = with_batched_column(
            texts, "length", "long", col("text"), lambda: _count_terms
        )
        corpus_stats = doc_lengths.agg(
            count_if(col("length") > 0), sum_or_zero("length")
        ).first()
        scoring = Bm25(*corpus_stats, k1_tenths, b_percent)
        self.store.write("posting_lists", _build_posting_lists(texts, scoring))
        self.store.write(
            "scoring",
            create_local_df(self.store.spark, [astuple(scoring)], _SCORING_SCHEMA),
        )
        return self

    @frees_scratch
    def search(self, queries: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for the top ``k`` hits of each query's ``text``.

        Only positive scores are returned, and ties are broken by ascending ``doc_id``. Query terms are
        deduplicated. Rows with the same ``item_id`` form one query, and rows with a null ID or no terms
        produce no results. Other columns are ignored. Empty input produces an empty result.
        """
        if k < 1:
            raise ValueError(f"The number of results must be positive, not {k}.")
        scoring = Bm25(*self.store.read("scoring").first())
        query_terms = _assign_query_batches(queries)
        hits = create_local_df(self.store.spark, [], f"{_HITS_SCHEMA}, place int")
        for (batch_id,) in sorted(query_terms.select("party").distinct().collect()):
            hits = hits.union(
                self._search_party(
                    query_terms.where(col("party") == batch_id).toArrow(), scoring, k
                )
            )
        return hits.select("item_id", col("place").alias("rank"), "doc_id", "score")

    @frees_scratch
    def _search_party(self, query_terms: pa.Table, scoring: Bm25, k: int) -> DataFrame:
        query_terms = query_terms.sort_by("item_id")
        encoded_terms = query_terms["term"].combine_chunks().dictionary_encode()
        item_ids, starts = np.unique(query_terms["item_id"], return_index=True)
        vocabulary = [*encoded_terms.dictionary.to_pylist(), DOC_ID_LIST_TERM]
        term_lookup = broadcast(
            create_local_df(
                self.store.spark, enumerate(vocabulary), "term_no int, term binary"
            )
        )
        postings = materialize(
            self.store.read("posting_lists").join(term_lookup, "term").drop("term")
        )

        doc_frequency = F.sum(size("rows"))
        idf = (
            postings.dropna(subset="rows")
            .groupBy("term_no")
            .agg(scoring.weight(doc_frequency).alias("weight"))
            .toArrow()
        )
        weights = np.zeros(len(vocabulary), np.int64)
        min_scores = np.ones(len(item_ids), np.int64)
        weights[idf["term_no"].to_numpy()] = idf["weight"]
        term_ids = Ragged(
            np.asarray(encoded_terms.indices), np.append(starts, len(query_terms))
        )
        batch = _QueryBatch(item_ids, term_ids, weights, min_scores, scoring, k)

        is_sampled = (col("writer") + col("segment")) % SEGMENT_SAMPLE_INTERVAL == 0
        sample_hits = materialize(
            _select_top_k_hits(batch.hits(postings.where(is_sampled)), k)
        )
        kth_scores = dict(
            sample_hits.where(col("place") == k).select("item_id", "score").collect()
        )
        pruning_batch = replace(
            batch,
            floors=np.array(
                [kth_scores.get(item_id, 1) for item_id in item_ids.tolist()]
            ),
        )
        return materialize(
            _select_top_k_hits(
                pruning_batch.hits(postings.where(~is_sampled)).union(
                    sample_hits.drop("place")
                ),
                k,
            )
        )
