"""Compute each row's link count and connected component from the links found in bounded-size tiles.

Instead of emitting every pair, a tile emits one row per linked node: the number of rows it links to
within the tile, and the smallest node in its local component. The resulting star graphs have the same
connectivity as the original pairs.
"""

from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from starfold.operators.skew import (
    hot_keys_from_counts,
    join_with_hot_keys,
    join_dimension,
)
from starfold.sources.storage import frees_scratch, materialize

TILE_SUMMARY_SCHEMA = "node long, links long, root long"


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    root = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        src, dst = root[src], root[dst]
    return root


def summarise_tile(tile: pa.Table, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Summarise the links between row indices ``src`` and ``dst`` of a tile with ``node`` and ``copies`` columns."""
    nodes, node_idx = np.unique(tile["node"].to_numpy(), return_inverse=True)
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, node_idx[src], copies[dst])
    np.add.at(link_counts, node_idx[dst], copies[src])
    roots = nodes[_find_component_roots(len(nodes), node_idx[src], node_idx[dst])]
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "links": link_counts[has_links],
            "root": roots[has_links],
        }
    )


def summarise_cliques(members: DataFrame, keys: list[str]) -> DataFrame:
    """Summarise links without pairwise comparison, given that nodes with equal ``keys`` form a clique."""
    totals = members.groupBy(*keys).agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    link_count = col("total") - col("copies")
    return join_dimension(members, materialize(totals), keys).select(
        "node", link_count.alias("links"), "root"
    )


def _find_junction_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes with degree above 1 and a smaller neighbour, with the smallest neighbour as ``parent``."""
    endpoints = edges.select(
        inline(expr("array(struct(node, root), struct(root AS node, NULL AS root))"))
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("root").alias("parent"), count("*").alias("count")
    )
    return degrees.filter(isnotnull("parent") & (col("count") > 1))


def _small_star(edges: DataFrame, junctions: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    parent = coalesce("parent", "root")
    child = when(col("root") == parent, col("node")).otherwise(col("root"))
    joined = join_with_hot_keys(
        edges,
        junctions.drop("count"),
        ["node"],
        hot_keys_from_counts(junctions, ["node"]),
    )
    return joined.select(child.alias("node"), parent.alias("root"))


def _large_star(edges: DataFrame, junctions: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    parent_lookup = junctions.select(col("node").alias("root"), "parent")
    return join_dimension(edges, parent_lookup, ["root"]).select(
        "node", coalesce("parent", "root").alias("root")
    )


@frees_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges from ``node`` to a smaller ``root`` to one edge from each node to its component's smallest node.

    Alternates the small-star and large-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), until every component is a star. The edge count never increases, and the number
    of iterations grows with the logarithm of the component size.
    """
    for step in cycle((_small_star, _large_star)):
        edges = materialize(
            edges.select("node", "root").filter(col("root") < col("node")).distinct()
        )
        junctions = materialize(_find_junction_nodes(edges))
        if junctions.isEmpty():
            break
        edges = step(edges, junctions)
    return edges


def deduplicate_by_digest(rows: DataFrame) -> DataFrame:
    """Return one row per ``digest``, with the smallest ``row_id`` as ``node`` and the row count as ``copies``."""
    return materialize(
        rows.groupBy("digest").agg(
            F.min("row_id").alias("node"), count("*").alias("copies")
        )
    )


@frees_scratch
def link_rows(rows: DataFrame, nodes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each linked ``row_id``. Exact duplicates all link to each other.

    ``nodes`` is the output of `deduplicate_by_digest` for ``rows``. ``summaries`` must be materialized
    and must count each pair of nodes at most once.
    """
    components = connected_components(summaries)
    node_records = summaries.drop("root").unionByName(
        components, allowMissingColumns=True
    )
    node_records = node_records.unionByName(nodes, allowMissingColumns=True)
    node_stats = node_records.groupBy("node").agg(
        F.max("digest").alias("digest"),
        (F.max("copies") - 1 + coalesce(F.sum("links"), lit(0))).alias("n_links"),
        coalesce(F.min("root"), "node").alias("component_id"),
    )
    hot_keys = hot_keys_from_counts(
        nodes.withColumnRenamed("copies", "count"), ["digest"]
    )
    linked_rows = join_with_hot_keys(
        rows.select("row_id", "digest"),
        node_stats.filter("n_links > 0"),
        ["digest"],
        hot_keys,
        "inner",
    )
    return materialize(linked_rows.select("row_id", "n_links", "component_id"))


def with_component_columns(
    rows: DataFrame, key: str, linked_rows: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to a narrow DataFrame. Unlinked rows are singleton components."""
    joined = rows.filter(isnotnull(key)).join(
        linked_rows.withColumnRenamed("row_id", key), key, "left"
    )
    defaults = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": coalesce("component_id", key),
    }
    labelled = joined.unionByName(
        rows.filter(isnull(key)), allowMissingColumns=True
    ).withColumns(defaults)
    return labelled.withColumn("kept", col(key).eqNullSafe(col("component_id")))
