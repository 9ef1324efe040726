"""Near-duplicate vector detection using an inverted multi-index, verified by exact cosine similarity.

1. Identical vectors with the same label are deduplicated, and codebooks are fitted on a bounded sample.
2. Each vector is assigned to one cell and probes nearby cells, within the radius the target recall needs.
   For any two cells, only vectors in the lower-numbered one probe the other, so no pair is compared twice.
3. Probes are prefiltered using compact codes, which are shuffled once to each index block they probe.
   The codes identify the probes that can produce a link; see `starfold.llm.code_screen`.
4. Only the remaining probes are joined to their full vectors and compared in tiles of a few cells. A skewed
   tile is split on both the build and probe sides, which bounds the number of vectors per task.
5. Vectors within half the threshold angle of a dense cluster's centroid form a core. A core is a clique,
   so its links are counted without pairwise comparison.
6. Recall is audited by comparing sampled vectors with all others by brute force. If it is too low,
   the search is repeated with twice the probe radius (``reach``).
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_union,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    flatten,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from starfold.functions.seeded import DEFAULT_SEED, hash_bucket
from starfold.llm.batches import (
    Ragged,
    limit_arrow_batch_size,
    sizes_to_offsets,
    with_batched_column,
)
from starfold.llm.code_screen import BLOCK_BYTES, encode, prefilter_cell_probes
from starfold.llm.examples import seeded_sample
from starfold.llm.links import (
    TILE_SUMMARY_SCHEMA,
    deduplicate_by_digest,
    link_rows,
    summarise_cliques,
    summarise_tile,
    with_component_columns,
)
from starfold.llm.multi_index import (
    BLOCK_WEIGHT,
    BlockedIndex,
    to_fixed_width_points,
    find_dense_cluster_centroids,
    normalise_rows,
)
from starfold.llm.sieve import split_by_bitmap_filter
from starfold.operators.skew import join_dimension
from starfold.sources.storage import frees_scratch, materialize, create_local_df

logger = logging.getLogger(__name__)

VECTORS_PER_CELL = 64
CELLS_PER_TILE = 16
# Per-task limit on each of the build and probe sides. Approximate, because tiles are split by hash.
VECTORS_PER_TILE = 1500
MIN_SAMPLE_PER_CODEWORD = 8
# If the recall audit finds fewer links than this, its sample grows by AUDIT_GROWTH_FACTOR.
MIN_AUDIT_LINKS = 50
AUDIT_GROWTH_FACTOR = 4

_QUERY_BATCH_SIZE = 1024
_NO_CORE = -1
_ROUNDING_MARGIN = 1e-9
_MIN_EXPANDED_RADIUS = 0.01
# Upper bound on the squared distance from a unit vector to any cell, so this radius probes every cell.
_EXHAUSTIVE_RADIUS = 8.0 * (1 + BLOCK_WEIGHT)
_ASSIGNMENT_SCHEMA = "core int, home long, code binary, error float, blocks array<long>, reaches array<float>"


@dataclass(frozen=True)
class SimilaritySearchConfig:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    The index is fitted on at most ``sample_vectors`` vectors and tuned to ``target_recall`` for pairs
    exactly at the threshold; closer pairs have higher recall. Recall is measured on ``audit_vectors``
    queries against all rows (more if they have too few links) and must be at least ``least_recall``.
    """

    threshold: float = 0.93
    target_recall: float = 0.99
    least_recall: float = 0.95
    sample_vectors: int = 32_768
    audit_vectors: int = 1024
    seed: int = DEFAULT_SEED


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``row_id``, ``vector``, its blocking key ``space``, and a ``digest`` of the vector and key."""
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    valid_df = vectors.filter(
        isnotnull("vec_id")
        & isnotnull("label")
        & is_finite
        & exists(vector, lambda value: value != 0)
    )
    space = concat_ws(":", F.size(vector), col("label").cast("string"))
    entry = struct(space.alias("space"), vector.alias("vector"))
    entries_df = valid_df.groupBy(col("vec_id").cast("long").alias("row_id")).agg(
        F.max(entry).alias("entry")
    )
    digest_parts = [F.hex(xxhash64(lit(salt), "entry")) for salt in (1, 2)]
    return entries_df.select(
        "row_id", "entry.*", concat_ws(":", *digest_parts).alias("digest")
    )


def _extract_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return normalise_rows(
        Ragged.from_arrow(rows["vector"])
        .values.astype(np.float64)
        .reshape(len(rows), -1)
    )


@dataclass(frozen=True)
class _IndexLayout:
    """The fitted index, the dense cluster centroids, and the cosine similarity threshold."""

    index: BlockedIndex
    centres: np.ndarray
    threshold: float

    def locate(self, reach: float, vectors: pa.Array) -> pa.StructArray:
        """Compute each vector's ``core``, ``home`` cell, ``code``, ``error``, and probed ``blocks`` and ``reaches``."""
        ragged_vectors = Ragged.from_arrow(vectors)
        width = self.index.blocks.width
        points = to_fixed_width_points(ragged_vectors, width)
        cores = np.full(len(vectors), _NO_CORE, np.int32)
        # Wrapping a longer vector to fit the index width does not preserve angles.
        is_wrapped = ragged_vectors.sizes > width
        is_close = (
            points @ self.centres.T
            >= math.sqrt((1 + self.threshold) / 2) + _ROUNDING_MARGIN
        )
        np.maximum.at(cores, *np.nonzero(is_close & ~is_wrapped[:, None]))
        codes, errors = encode(points)
        errors[is_wrapped] = np.inf
        home_cells, (blocks, radii) = self.index.home_cells(
            points
        ), self.index.visited_blocks(points, reach)
        is_home_or_higher = (
            blocks.values >= (home_cells // self.index.block_cells)[blocks.owners]
        )
        offsets = sizes_to_offsets(blocks.count(is_home_or_higher))
        probe_arrays = [
            Ragged(values[is_home_or_higher], offsets).to_arrow()
            for values in (blocks.values, radii.astype(np.float32))
        ]
        field_names = ["core", "home", "code", "error", "blocks", "reaches"]
        return pa.StructArray.from_arrays(
            [cores, home_cells, codes, errors, *probe_arrays], field_names
        )


def _assign_index_cells(
    nodes: DataFrame, layout: _IndexLayout, reach: float
) -> DataFrame:
    locate = partial(layout.locate, reach)
    values_per_batch = _QUERY_BATCH_SIZE * layout.index.blocks.width
    assignments_df = with_batched_column(
        nodes, "at", _ASSIGNMENT_SCHEMA, col("vector"), lambda: locate, values_per_batch
    )
    return assignments_df.select("node", "space", "copies", "at.*")


def _build_tile_probes(assignments_df: DataFrame, layout: _IndexLayout) -> DataFrame:
    """Return one row per vector and ``tile``, with its ``core``, ``home`` cell and candidate ``cells`` in that tile."""
    candidates_df = prefilter_cell_probes(
        assignments_df, layout.index, layout.threshold
    )
    grouped_by_tile = candidates_df.groupBy(
        "node", floor(col("cell") / CELLS_PER_TILE).alias("tile")
    )
    probes_df = grouped_by_tile.agg(collect_set("cell").alias("cells"))
    enriched_df = probes_df.join(
        assignments_df.select("node", "space", "copies", "core", "home"), "node"
    )
    return enriched_df.withColumn(
        "is_resident", floor(col("home") / CELLS_PER_TILE) == col("tile")
    )


def _tile_split_columns(split_count_field: str) -> tuple[Column, Column]:
    """Return a vector's split on one side of its tile (build or probe), and all that side's splits outside its core."""
    core = col("core")
    own_group = F.filter("groups", lambda group: group["core"] == core)[0]
    candidate_groups = F.filter(
        "groups", lambda group: (group["core"] != core) | (core == _NO_CORE)
    )

    def enumerate_splits(group: Column) -> Column:
        return transform(
            array_repeat(group["core"], group[split_count_field]),
            lambda core_id, split_id: array(core_id, split_id),
        )

    own_split_id = hash_bucket("node", greatest(own_group[split_count_field], lit(1)))
    return array(core, own_split_id), flatten(
        transform(candidate_groups, enumerate_splits)
    )


def _split_skewed_tiles(probes_df: DataFrame) -> DataFrame:
    """Pair each tile's build (host) splits with its probe (guest) splits. Rows with no ``cells`` are build-only."""
    keys = ["space", "tile"]
    split_counts_df = probes_df.groupBy(*keys, "core").agg(
        ceil(count_if("is_resident") / VECTORS_PER_TILE).cast("int").alias("host_cuts"),
        ceil(count("*") / VECTORS_PER_TILE).cast("int").alias("guest_cuts"),
    )
    groups_df = split_counts_df.groupBy(*keys).agg(
        collect_list(struct("core", "host_cuts", "guest_cuts")).alias("groups")
    )
    (own_build_split, build_splits), (own_probe_split, probe_splits) = (
        _tile_split_columns("host_cuts"),
        _tile_split_columns("guest_cuts"),
    )
    pairs_as_probe = transform(
        build_splits, lambda build_split: array(build_split, col("own_guest"))
    )
    pairs_as_build = transform(
        probe_splits, lambda probe_split: array(col("own_host"), probe_split)
    )
    split_pairs = when(
        col("is_resident"), array_union(pairs_as_probe, pairs_as_build)
    ).otherwise(pairs_as_probe)
    salted_df = join_dimension(probes_df, materialize(groups_df), keys).withColumns(
        {"own_host": own_build_split, "own_guest": own_probe_split}
    )
    is_build_side = col("part")[0] == col("own_host")
    is_probe_side = col("part")[1] == col("own_guest")
    return salted_df.withColumn("part", explode(split_pairs)).select(
        *("node", "copies", "home", *keys, "part"),
        when(col("is_resident") & is_build_side, col("home"))
        .otherwise(-1)
        .alias("hosts"),
        when(is_probe_side, col("cells")).otherwise(array()).alias("cells"),
    )


def _verify_tile(threshold: float, tile: pa.Table) -> pa.Table:
    vectors = _extract_unit_vectors(tile)
    probed_cells = Ragged.from_arrow(tile["cells"])
    nodes, home_cells, build_cells = (
        tile[name].to_numpy() for name in ("node", "home", "hosts")
    )
    all_probe_rows = probed_cells.owners
    links = [np.zeros((2, 0), np.int64)]
    for cell in np.intersect1d(build_cells, probed_cells.values):
        probe_rows = all_probe_rows[probed_cells.values == cell]
        build_rows = np.flatnonzero(build_cells == cell)
        probe_idx, build_idx = np.nonzero(
            vectors[probe_rows] @ vectors[build_rows].T >= threshold
        )
        probe_idx = probe_rows[probe_idx]
        build_idx = build_rows[build_idx]
        links.append(
            np.stack([probe_idx, build_idx])[
                :,
                (home_cells[probe_idx] != cell) | (nodes[probe_idx] < nodes[build_idx]),
            ]
        )
    return summarise_tile(tile, *np.concatenate(links, axis=1))


@frees_scratch
def _compute_tile_summaries(
    nodes: DataFrame, layout: _IndexLayout, reach: float
) -> DataFrame:
    assignments_df = materialize(_assign_index_cells(nodes, layout, reach))
    threshold = layout.threshold
    probes_df = materialize(_build_tile_probes(assignments_df, layout))
    candidate_vectors_df, _ = split_by_bitmap_filter(
        nodes.select("node", "vector"), probes_df, "node"
    )
    tiles = (
        _split_skewed_tiles(probes_df)
        .join(candidate_vectors_df, "node")
        .groupBy("space", "tile", "part")
    )
    verified_df = tiles.applyInArrow(
        lambda tile: _verify_tile(threshold, tile), TILE_SUMMARY_SCHEMA
    )
    return materialize(
        verified_df.union(
            summarise_cliques(
                assignments_df.filter(col("core") != _NO_CORE), ["space", "core"]
            )
        )
    )


def _count_true_links(
    queries: pa.Table, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    link_count = 0
    query_spaces = queries["space"].to_numpy()
    for batch in batches:
        batch_spaces = batch["space"].to_numpy(zero_copy_only=False)
        for space in set(query_spaces) & set(batch_spaces):
            query_rows = queries.filter(query_spaces == space)
            candidate_rows = batch.filter(batch_spaces == space)
            is_other_node = (
                query_rows["node"].to_numpy()[:, None]
                != candidate_rows["node"].to_numpy()
            )
            is_linked = (
                _extract_unit_vectors(query_rows)
                @ _extract_unit_vectors(candidate_rows).T
                >= threshold
            ) & is_other_node
            link_count += int(
                is_linked.sum(axis=0) @ candidate_rows["copies"].to_numpy()
            )
    yield pa.record_batch({"links": [link_count]})


def _sum_links(df: DataFrame) -> int:
    return df.agg(F.sum("links")).first()[0] or 0


def fit_sized_index(
    points: np.ndarray, vectors: int, rng: np.random.Generator
) -> BlockedIndex:
    """Fit an index on sampled points, with cells and blocks sized for a dataset of ``vectors`` vectors."""
    num_codewords = min(
        math.sqrt(vectors / VECTORS_PER_CELL), len(points) / MIN_SAMPLE_PER_CODEWORD
    )
    num_groups = math.ceil(
        min(math.sqrt(vectors * points.shape[1] / BLOCK_BYTES), num_codewords)
    )
    return BlockedIndex.fit(
        points, num_groups, math.ceil(num_codewords / num_groups), rng
    )


def _sample_ground_truth(
    nodes: DataFrame, sample: pa.Table, search: SimilaritySearchConfig
) -> tuple[DataFrame, int]:
    """Return the nodes sampled for the recall audit and their brute-force link count against all rows."""
    for size in (search.audit_vectors, AUDIT_GROWTH_FACTOR * search.audit_vectors):
        queries = sample.take(np.arange(min(size, len(sample))))
        brute_force = partial(_count_true_links, queries, search.threshold)
        link_count = _sum_links(
            limit_arrow_batch_size(nodes).mapInArrow(brute_force, "links long")
        )
        if link_count >= MIN_AUDIT_LINKS or len(queries) == len(sample):
            break
    return (
        broadcast(nodes.sparkSession.createDataFrame(queries.select(["node"]))),
        link_count,
    )


def _run_similarity_search(
    nodes: DataFrame, search: SimilaritySearchConfig
) -> tuple[DataFrame, float | None]:
    """Return all tile summaries and the measured recall, which is None if no audited vector has a link."""
    spark = nodes.sparkSession
    rng = np.random.default_rng(search.seed)
    sample = seeded_sample(nodes, "node", search.sample_vectors, search.seed).toArrow()
    if not len(sample):
        return create_local_df(spark, [], TILE_SUMMARY_SCHEMA), None
    vectors = Ragged.from_arrow(sample["vector"])
    points = to_fixed_width_points(vectors, 2 * math.ceil(np.median(vectors.sizes) / 2))
    node_count, max_space_size = (
        nodes.groupBy("space").count().agg(F.sum("count"), F.max("count")).first()
    )
    index = fit_sized_index(points, max_space_size, rng)
    reach = index.reach_for(points, search.threshold, search.target_recall, rng)
    centroids = find_dense_cluster_centroids(
        points, search.threshold, 1 + VECTORS_PER_TILE * len(points) / node_count
    )

    audit_nodes_df, true_link_count = _sample_ground_truth(nodes, sample, search)
    while True:
        summaries_df = _compute_tile_summaries(
            nodes, _IndexLayout(index, centroids, search.threshold), reach
        )
        if not true_link_count:
            return summaries_df, None
        recall = _sum_links(summaries_df.join(audit_nodes_df, "node")) / true_link_count
        logger.info(
            "A reach of %.3f finds %.4f of the %d links of the audited vectors.",
            reach,
            recall,
            true_link_count,
        )
        if recall >= search.least_recall or reach >= _EXHAUSTIVE_RADIUS:
            return summaries_df, recall
        reach = max(2 * reach, _MIN_EXPANDED_RADIUS)


@frees_scratch
def cosine_components(
    vectors: DataFrame, search: SimilaritySearchConfig | None = None
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``measured_recall`` for every row.

    Each ``embedding`` is compared in double precision with those of the same ``label`` and length.
    No link is below the threshold. Each connected component is identified by its smallest id, and that
    row is kept. Recall is null if no audited vector links to a different vector, as it cannot be measured.

    A row has no links if its id or label is null, or its vector is null, empty, all zeros, or contains
    a null or non-finite value. Rows that share an id are treated as one row with their maximum
    vector. Other columns are ignored, and empty input produces an empty result.
    """
    valid_df = materialize(_select_valid_vectors(vectors))
    deduplicated_df = deduplicate_by_digest(valid_df)
    nodes = (
        valid_df.withColumnRenamed("row_id", "node")
        .drop("digest")
        .join(deduplicated_df.drop("digest"), "node")
    )
    summaries_df, recall = _run_similarity_search(
        materialize(nodes), search or SimilaritySearchConfig()
    )
    components_df = with_component_columns(
        vectors.select("vec_id"),
        "vec_id",
        link_rows(valid_df, deduplicated_df, summaries_df),
    )
    return components_df.withColumn("measured_recall", lit(recall).cast("double"))
