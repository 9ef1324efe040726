"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Compute each document's PartEnum signatures, and use a fingerprint exchange to count how many of them
   occur elsewhere. Most documents have too few repeated signatures to match and are pruned here.
2. Deduplicate the rest into distinct shingle sets. A set that must share ``needed`` signatures with any
   match can ignore its ``needed - 1`` most frequent ones, so boilerplate generates no candidates.
3. For hot signatures, shared by thousands of sets, first compare each set with a single pivot, the most
   central member. Repeat in rounds with new pivots for the sets that are not yet connected.
4. Assign each set to the cell of its large component or, failing that, of the smallest-id set it shares a
   signature with. This co-locates near duplicates. Oversized cells are split into buckets of bounded size.
5. Verify candidates in tiles. A tile is one cell, or the sets of two cells that share a signature with the
   other cell. Pairwise intersection sizes are computed by matrix multiplication. No pair appears in two
   tiles, and cells of the same component are not compared, since their sets are already connected.

No step loses connectivity or enumerates document pairs. Shingles are represented by 64-bit hashes.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from starfold.functions.seeded import hash_bucket
from starfold.llm.batches import Ragged, slices, with_batched_column
from starfold.llm.fingerprints import HashingSpec, count_repeats
from starfold.llm.links import (
    TILE_SUMMARY_SCHEMA,
    connected_components,
    deduplicate_by_digest,
    link_rows,
    summarise_tile,
    with_component_columns,
)
from starfold.llm.partenum import PartEnum
from starfold.llm.sieve import split_by_bitmap_filter, bitmap_anti_join
from starfold.llm.words import TextBatch, hash_shingles, utf8_bytes
from starfold.operators.skew import (
    hot_keys_from_counts,
    join_with_hot_keys,
    salted_join,
    join_dimension,
)
from starfold.sources.storage import frees_scratch, materialize, create_local_df

SHINGLE_WORDS = 5
DEFAULT_JACCARD_THRESHOLD = 0.8

# Approximate limits on sets and shingles per cell. Larger cells are split.
SETS_PER_CELL = 512
SHINGLES_PER_CELL = 1 << 18
# Signatures shared by more sets than this use pivots. Pivot rounds stop once a round connects fewer than
# LARGE_COMPONENT_SIZE sets, and tiles handle the remainder. None of these three settings affects the result.
HOT_SIGNATURE_SETS = 2_048
LARGE_COMPONENT_SIZE = 64
PIVOT_ROUNDS = 12

_MAX_MATRIX_ENTRIES = 1 << 20
_TEXT_BYTES_PER_SIGNATURE = 8
_SIGNATURE_SCHEMA = "n_shingles long, bands_down long, needed long, hashes array<long>"


def _intersection_sizes(
    sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes between the sets indexed by ``left`` and by ``right``."""
    order = np.argsort(sets.values)
    values = sets.values[order]
    set_indices = sets.owners[order]
    equals_previous = np.concatenate([[False], values[1:] == values[:-1]])
    is_shared = equals_previous | np.roll(equals_previous, -1)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~equals_previous[is_shared]) - 1
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    chunk_width = max(1, min(n_columns, _MAX_MATRIX_ENTRIES // len(sets.sizes)))
    for start in range(0, n_columns, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((len(sets.sizes), chunk_width), np.float32)
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection_sizes


@dataclass(frozen=True)
class _JaccardJoin:
    shingle_words: int
    scheme: PartEnum

    def shingle_sets(self, texts: pa.Array) -> pa.StructArray:
        batch = TextBatch(texts, fold_case=True)
        sets, _ = hash_shingles(
            batch.hashes(batch.words()), self.shingle_words
        ).distinct()
        digests = [
            hashlib.sha256(sets.values[start:end]).digest()[:16]
            for start, end in pairwise(sets.offsets)
        ]
        return pa.StructArray.from_arrays(
            [pa.array(digests), sets.to_arrow()], ["digest", "shingles"]
        )

    def signed(
        self, rows: pa.RecordBatch, shingle_sets: pa.ListArray
    ) -> pa.RecordBatch:
        """Repeat each row once per band of its set, adding the ``_SIGNATURE_SCHEMA`` columns."""
        sets = Ragged.from_arrow(shingle_sets)
        set_indices, bands_down, min_shared, signatures = self.scheme.sign(sets)
        band_columns = {
            "n_shingles": sets.sizes[set_indices],
            "bands_down": bands_down,
            "needed": min_shared,
        }
        input_columns = dict(
            zip(rows.schema.names, rows.take(set_indices).columns, strict=True)
        )
        return pa.record_batch(
            {**input_columns, **band_columns, "hashes": signatures.to_arrow()}
        )

    def sign_texts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(pc.binary_length(batch["text"])):
                digests, sets = self.shingle_sets(batch["text"][chunk]).flatten()
                yield self.signed(
                    pa.record_batch(
                        {"row_id": batch["row_id"][chunk], "digest": digests}
                    ),
                    sets,
                )

    def sign_sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            self.signed(batch.select(["node"]), batch["shingles"]) for batch in batches
        )

    def verify(self, tile: pa.Table) -> pa.Table:
        sets = Ragged.from_arrow(tile["shingles"])
        in_second_cell = tile["in_second_cell"].to_numpy()
        left = np.flatnonzero(~in_second_cell)
        right = (
            left
            if tile["first_cell"][0] == tile["second_cell"][0]
            else np.flatnonzero(in_second_cell)
        )
        size_sums = sets.sizes[left, None] + sets.sizes[right]
        is_similar = self.scheme.are_similar(
            _intersection_sizes(sets, left, right), size_sums
        )
        left_matches, right_matches = np.nonzero(
            np.triu(is_similar, 1) if right is left else is_similar
        )
        return summarise_tile(tile, left[left_matches], right[right_matches])


def _count_repeated_signatures(texts: DataFrame, join: _JaccardJoin) -> DataFrame:
    """Count repeated signatures (``repeats``) per text and band, alongside the number ``needed`` for a match."""
    estimated_signatures = (
        texts.agg(F.sum(octet_length("text") / _TEXT_BYTES_PER_SIGNATURE + 3)).first()[
            0
        ]
        or 0
    )
    hashing_spec = HashingSpec(
        join.sign_texts,
        StructType.fromDDL(f"row_id long, digest binary, {_SIGNATURE_SCHEMA}"),
    )
    return count_repeats(texts, int(estimated_signatures), hashing_spec)


def _build_shingle_sets(
    nodes: DataFrame, texts: DataFrame, join: _JaccardJoin
) -> DataFrame:
    candidate_texts, _ = split_by_bitmap_filter(
        texts.withColumnRenamed("row_id", "node"), nodes, "node"
    )
    sets = with_batched_column(
        candidate_texts,
        "set",
        "digest binary, shingles array<long>",
        col("text"),
        lambda: join.shingle_sets,
    )
    join_keys = ["node", "digest"]
    return (
        sets.select("node", "set.*")
        .join(nodes, join_keys)
        .dropDuplicates(join_keys)
        .drop("digest")
    )


def _select_rare_signatures(sets: DataFrame, join: _JaccardJoin) -> DataFrame:
    """Return each set's shared ``signatures``, excluding the most frequent ones.

    ``anchor`` is the smallest node with any of those signatures, and ``company`` is their highest frequency.
    ``centrality`` is the summed frequency of all shared signatures in the set's own band.
    """
    band_signatures = sets.select("node", "shingles").mapInArrow(
        join.sign_sets, f"node long, {_SIGNATURE_SCHEMA}"
    )
    postings = band_signatures.withColumn("signature", explode("hashes")).drop("hashes")
    signature_counts = postings.groupBy("signature").agg(
        count("*").alias("count"), F.min("node").alias("first_holder")
    )
    signature_counts = materialize(signature_counts.filter(col("count") > 1))
    shared_postings = join_with_hot_keys(
        postings,
        signature_counts,
        ["signature"],
        hot_keys_from_counts(signature_counts, ["signature"]),
        "inner",
    )
    frequency_window = Window.partitionBy("node", "bands_down").orderBy(
        desc("count"), "signature"
    )
    ranked = shared_postings.repartition("node").withColumn(
        "place", row_number().over(frequency_window)
    )
    rare_signature = when(
        col("place") >= col("needed"), struct("signature", "count", "first_holder")
    )
    per_set = ranked.groupBy("node", "n_shingles").agg(
        F.min(rare_signature["first_holder"]).alias("anchor"),
        collect_list(rare_signature["signature"]).alias("signatures"),
        F.max(rare_signature["count"]).alias("company"),
        F.sum(when(col("bands_down") == 0, col("count")).otherwise(0)).alias(
            "centrality"
        ),
    )
    return per_set.dropna(subset="anchor")


def _build_pivot_pairs(
    members: DataFrame, components: DataFrame, used_pivots: DataFrame
) -> DataFrame:
    """Pair each set with the best pivot outside its component. A hot signature's pivot is its most central unused set."""
    pivot_candidate = when(isnull("pivot"), struct("centrality", "node", "component"))
    postings = (
        members.join(components, "node", "left")
        .join(used_pivots, col("node") == col("pivot"), "left")
        .withColumn("component", coalesce("root", "node"))
        .select(
            "node",
            "component",
            pivot_candidate.alias("offer"),
            explode("signatures").alias("signature"),
        )
    )
    needs_pivot = (count("*") > HOT_SIGNATURE_SETS) & (
        F.min("component") != F.max("component")
    )
    signature_pivots = materialize(
        postings.groupBy("signature")
        .agg(when(needs_pivot, F.max("offer")).alias("offer"))
        .dropna()
    )
    candidate_pairs = join_dimension(
        postings.drop("offer"), signature_pivots, ["signature"], "inner"
    ).filter("offer.component != component")
    return materialize(
        candidate_pairs.groupBy("node").agg(F.max("offer")["node"].alias("pivot"))
    )


def _verify_pivot_pairs(
    pairs: DataFrame, sets: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return an edge for each (set, pivot) pair that meets the similarity threshold."""
    pivots = sets.select(
        col("node").alias("pivot"), col("shingles").alias("pivot_shingles")
    )
    selected_pivots = materialize(
        pivots.join(pairs.select("pivot").distinct(), "pivot")
    )
    paired_sets = join_dimension(
        sets.join(pairs, "node"), selected_pivots, ["pivot"], "inner", count_in=pairs
    )
    intersection_size = size(array_intersect("shingles", "pivot_shingles")).cast("long")
    matches = paired_sets.filter(
        scheme.are_similar(intersection_size, size("shingles") + size("pivot_shingles"))
    )
    return materialize(
        matches.select(greatest("node", "pivot"), least("node", "pivot")).toDF(
            "node", "root"
        )
    )


@frees_scratch
def _contract_components(
    members: DataFrame, sets: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return the sets connected through pivots, each with the smallest node of its component as ``root``."""
    components = create_local_df(sets.sparkSession, [], "node long, root long")
    used_pivots = create_local_df(sets.sparkSession, [], "pivot long")
    sets = split_by_bitmap_filter(sets, members, "node")[0]
    for _ in range(PIVOT_ROUNDS):
        pairs = _build_pivot_pairs(members, components, used_pivots)
        if (
            pairs.isEmpty()
            or (edges := _verify_pivot_pairs(pairs, sets, scheme)).count()
            < LARGE_COMPONENT_SIZE
        ):
            break
        components = connected_components(components.union(edges))
        used_pivots = used_pivots.union(pairs.select("pivot").distinct())
    return components.union(components.select("root", "root").distinct())


def _assign_cells(grouped_sets: DataFrame) -> DataFrame:
    """Add each set's ``cell`` and ``kin``, the inclusive cell range of its component (its own cell if unconnected)."""
    group_keys = ["anchor", "is_connected"]
    required_cells = ceil(
        greatest(count("*") / SETS_PER_CELL, F.sum("n_shingles") / SHINGLES_PER_CELL)
    )
    oversized_groups = materialize(
        grouped_sets.groupBy(*group_keys)
        .agg(required_cells.alias("cuts"))
        .filter(col("cuts") > 1)
    )
    n_cells = coalesce("cuts", lit(1))
    base_cell = shiftright(xxhash64(*group_keys), 1)
    cell = base_cell + hash_bucket("node", n_cells)
    cell_range = when(
        col("is_connected"), array(base_cell, base_cell + n_cells - 1)
    ).otherwise(array(cell, cell))
    return join_dimension(grouped_sets, oversized_groups, group_keys).withColumns(
        {"cell": cell, "kin": cell_range}
    )


def _build_candidate_probes(cell_assignments: DataFrame) -> DataFrame:
    """Pair each set with every ``other`` cell range it shares a signature with and, if unconnected, with its own."""
    postings = cell_assignments.withColumn("signature", explode("signatures"))
    cell_postings = materialize(
        postings.groupBy("signature", "cell", "kin").agg(
            collect_list("node").alias("nodes")
        )
    )
    signature_spans = (
        cell_postings.groupBy("signature")
        .agg(F.min(col("kin")[0]) != F.max(col("kin")[0]))
        .toDF("signature", "far")
    )
    cross_range_postings = materialize(
        join_dimension(
            cell_postings,
            materialize(signature_spans.filter("far")),
            ["signature"],
            "left_semi",
        )
    )
    other_ranges = cross_range_postings.select(
        "signature", col("kin").alias("other")
    ).distinct()
    cell_range_pairs = (
        salted_join(cross_range_postings, other_ranges, "signature")
        .filter(col("kin") != col("other"))
        .groupBy("cell", "other")
    )
    cross_range_probes = cell_range_pairs.agg(
        explode(array_distinct(flatten(collect_list("nodes")))).alias("node")
    )
    return cross_range_probes.unionByName(
        cell_assignments.filter("NOT is_connected").select(
            "cell", col("kin").alias("other"), "node"
        )
    )


def _build_tiles(sets: DataFrame, cell_assignments: DataFrame) -> DataFrame:
    partner_cell = explode(sequence(col("other")[0], col("other")[1]))
    tile_rows = sets.join(_build_candidate_probes(cell_assignments), "node").withColumn(
        "partner", partner_cell
    )
    return tile_rows.select(
        least("cell", "partner").alias("first_cell"),
        greatest("cell", "partner").alias("second_cell"),
        (col("cell") > col("partner")).alias("in_second_cell"),
        *sets.columns,
    )


def _verify_tiles(
    sets: DataFrame, grouped_sets: DataFrame, join: _JaccardJoin
) -> DataFrame:
    tiles = _build_tiles(sets, _assign_cells(grouped_sets)).groupBy(
        "first_cell", "second_cell"
    )
    return tiles.applyInArrow(lambda tile: join.verify(tile), TILE_SUMMARY_SCHEMA)


@frees_scratch
def _compute_tile_summaries(
    sets: DataFrame, join: _JaccardJoin, count_links: bool
) -> DataFrame:
    rare_signatures = materialize(_select_rare_signatures(sets, join))
    members = rare_signatures.filter(col("company") > HOT_SIGNATURE_SETS)
    if count_links or members.isEmpty():
        return materialize(
            _verify_tiles(
                sets, rare_signatures.withColumn("is_connected", lit(False)), join
            )
        )
    components = _contract_components(members, sets, join.scheme)
    large_components = materialize(
        components.groupBy("root").count().filter(col("count") >= LARGE_COMPONENT_SIZE)
    )
    with_roots = rare_signatures.join(
        join_dimension(components, large_components, ["root"], "left_semi"),
        "node",
        "left",
    )
    grouped_sets = with_roots.withColumns(
        {"anchor": coalesce("root", "anchor"), "is_connected": isnotnull("root")}
    )
    return materialize(
        _verify_tiles(sets, materialize(grouped_sets), join).unionByName(
            components.withColumn("links", lit(1))
        )
    )


@frees_scratch
def _compute_sizes_and_links(
    docs: DataFrame, shingle_words: int, threshold: float, count_links: bool = False
) -> tuple[DataFrame, DataFrame]:
    join = _JaccardJoin(
        shingle_words, PartEnum(Fraction(threshold).limit_denominator(1_000_000))
    )
    texts = docs.select(
        col("doc_id").cast("long").alias("row_id"), utf8_bytes("text").alias("text")
    )
    repeat_counts = _count_repeated_signatures(texts, join)
    is_candidate = isnotnull("row_id") & (col("repeats") >= col("needed"))
    candidates = materialize(
        repeat_counts.filter(is_candidate)
        .groupBy("row_id")
        .agg(F.max("digest").alias("digest"))
    )
    nodes = deduplicate_by_digest(candidates)
    summaries = _compute_tile_summaries(
        materialize(_build_shingle_sets(nodes, texts, join)), join, count_links
    )
    sizes = repeat_counts.filter(col("bands_down") == 0).select(
        col("row_id").alias("doc_id"), "n_shingles"
    )
    return sizes, link_rows(candidates, nodes, summaries)


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = DEFAULT_JACCARD_THRESHOLD,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and, with ``count_links``, ``n_links`` per row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. Two documents are linked if the Jaccard similarity of their full shingle
    sets is at least ``threshold``. Each component is identified by its smallest id, which is the one kept.
    ``count_links`` disables pivots and compares all pairs in a group, which is quadratic in the group size.

    Null, empty and blank texts and rows with a null id are never linked. Rows that share an id are
    treated as one document, using one of their texts, and all receive its links. Other columns are
    ignored. Empty input yields an empty result.
    """
    sizes, linked_rows = _compute_sizes_and_links(
        docs, shingle_words, threshold, count_links
    )
    components = with_component_columns(sizes, "doc_id", linked_rows)
    return components if count_links else components.drop("n_links")


@frees_scratch
def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = DEFAULT_JACCARD_THRESHOLD,
) -> DataFrame:
    """Drop near duplicates, returning the rows that `find_jaccard_components` keeps with their original columns."""
    _, linked_rows = _compute_sizes_and_links(docs, shingle_words, threshold)
    duplicates = linked_rows.filter(col("row_id") != col("component_id"))
    return bitmap_anti_join(
        docs, duplicates.select(col("row_id").alias("doc_id")), "doc_id"
    )
