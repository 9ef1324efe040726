"""Mix data sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

1. Each source gets a target word count proportional to its weight, capped by the repeat limit.
2. The mix is divided into equal blocks, each assigned to the source with the highest quotient
   ``target / (2 * allocated blocks + 1)``. A shard is a contiguous range of that sequence, so every
   shard has an integer quota per source and the same proportions as the overall mix.
3. Each source's documents are concatenated in a seeded random order and treated as a ring buffer,
   which is read from a seeded starting block. As a result, every block is a random sample, documents
   are only truncated at the two ends, and nothing repeats until the whole source has been used.

Only document sizes are shuffled, using range partitioning, so a large source is spread across many tasks.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from starfold.functions.seeded import DEFAULT_SEED
from starfold.llm.batches import Ragged, expand_run_indices, with_batched_column
from starfold.llm.words import WORD_PATTERN, word_count
from starfold.operators.ranking import with_sorted_positions
from starfold.sources.storage import frees_scratch, materialize, create_local_df

# Quotas (one per source and shard) are computed on the driver and sent to every task, so their number is capped.
MAX_QUOTAS = 1 << 20


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``scale`` times the corpus word count, using each source at most ``max_repeats`` times."""

    weights: Mapping[str | None, float]
    scale: float = 1.0
    max_repeats: int = 1
    block_words: int = 16
    shards: int = 8
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if len(self.weights) * self.shards > MAX_QUOTAS:
            raise ValueError(
                f"Sources times shards may be {MAX_QUOTAS} at most. Group the sources."
            )
        if (
            min([self.scale, *self.weights.values()]) < 0
            or min(self.max_repeats, self.block_words, self.shards) < 1
        ):
            raise ValueError(
                "Weights and scale cannot be negative, and repeats, blocks and shards must be positive."
            )


class MixResult(NamedTuple):
    """The quota of ``blocks`` per ``source`` and ``shard``, and the word spans selected from each document."""

    quotas: DataFrame
    documents: DataFrame


def list_sources(docs: DataFrame) -> list[str | None]:
    """Return the distinct sources sorted by code point, null last. Raise if there are more than ``MAX_QUOTAS``."""
    sources = [
        row.source for row in docs.select("source").distinct().take(MAX_QUOTAS + 1)
    ]
    if len(sources) > MAX_QUOTAS:
        raise ValueError(
            f"A mix can have {MAX_QUOTAS} sources at most. Group the sources."
        )
    return sorted(sources, key=lambda source: (source is None, source))


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess until no target exceeds its cap."""
    targets = np.zeros(len(weights))
    uncapped = weights > 0
    while uncapped.any():
        targets[uncapped] = (
            (total - targets[~uncapped].sum())
            * weights[uncapped]
            / weights[uncapped].sum()
        )
        over_cap = targets > caps
        if not over_cap.any():
            break
        targets[over_cap], uncapped = caps[over_cap], uncapped & ~over_cap
    return targets


def allocate_sainte_lague(weights: np.ndarray, num_blocks: int) -> np.ndarray:
    """Allocate ``num_blocks`` to the highest quotients ``weights / (2 * allocated + 1)``, breaking ties by index.

    Quotients above a slightly overestimated divisor are allocated in bulk, so only a few need to be ranked.
    """
    if not num_blocks:
        return np.zeros(len(weights), np.int64)
    lower_bound, upper_bound = (
        np.floor(weights / weights.sum() * max(total, 0) + 0.5).astype(np.int64)
        for total in (num_blocks - len(weights), num_blocks + len(weights))
    )
    source_idx, extra_blocks = expand_run_indices(upper_bound - lower_bound)
    quotients = weights[source_idx] / (2 * (lower_bound[source_idx] + extra_blocks) + 1)
    selected = source_idx[
        np.argsort(-quotients, kind="stable")[: num_blocks - lower_bound.sum()]
    ]
    return lower_bound + np.bincount(selected, minlength=len(weights))


def compute_shard_quotas(
    targets: np.ndarray, block_words: int, shards: int
) -> np.ndarray:
    """Return the block count per source (rows) and shard (columns). Shard sizes differ by at most one block."""
    num_blocks = math.ceil(targets.sum() / block_words)
    cumulative = [
        allocate_sainte_lague(targets, num_blocks * boundary // shards)
        for boundary in range(shards + 1)
    ]
    return np.diff(np.column_stack(cumulative))


@dataclass(frozen=True)
class _Selection:
    """Per-source sampling state: ring buffer size, start offset and shard boundaries, all measured in words."""

    ring_words: np.ndarray
    starts: np.ndarray
    shard_bounds: np.ndarray
    max_repeats: int

    @classmethod
    def draw(
        cls, sizes: np.ndarray, quotas: np.ndarray, recipe: MixConfig
    ) -> "_Selection":
        start_blocks = np.random.default_rng(recipe.seed).integers(
            np.maximum(sizes // recipe.block_words, 1)
        )
        bounds = np.pad(quotas.cumsum(axis=1), ((0, 0), (1, 0))) * recipe.block_words
        capped_bounds = np.minimum(bounds, recipe.max_repeats * sizes[:, None])
        return cls(
            sizes, start_blocks * recipe.block_words, capped_bounds, recipe.max_repeats
        )

    def __call__(self, doc_ranges: pa.Array) -> pa.Array:
        """Return the selected spans of each document, given as ``[source index, ring buffer offset, size]``."""
        source, position, size = Ragged.from_arrow(doc_ranges).values.reshape(-1, 3).T
        doc_idx, epoch = expand_run_indices(np.where(size > 0, self.max_repeats + 1, 0))
        source = source[doc_idx]
        # Concatenate the per-source ranges so that one binary search finds the source and shard of any word.
        bounds = (
            self.shard_bounds
            + (self.shard_bounds[:, -1].cumsum() - self.shard_bounds[:, -1])[:, None]
        )
        quota_starts = bounds[:, :-1].ravel()
        quota_ends = bounds[:, 1:].ravel()
        doc_start = (
            bounds[source, 0]
            + position[doc_idx]
            - self.starts[source]
            + epoch * self.ring_words[source]
        )
        low = np.maximum(doc_start, bounds[source, 0])
        high = np.minimum(doc_start + size[doc_idx], bounds[source, -1])
        first_quota = np.searchsorted(quota_ends, low, side="right")
        last_quota = np.searchsorted(quota_ends, high)
        range_idx, quota_offset = expand_run_indices(
            np.where(low < high, last_quota - first_quota + 1, 0)
        )
        quota_idx = first_quota[range_idx] + quota_offset
        low = np.maximum(low[range_idx], quota_starts[quota_idx])
        high = np.minimum(high[range_idx], quota_ends[quota_idx])
        fields = [
            quota_idx % (bounds.shape[1] - 1),
            low - doc_start[range_idx],
            high - low,
        ]
        spans = pa.StructArray.from_arrays(
            fields, ["shard", "first_word", "words"]
        ).filter(low < high)
        offsets = np.searchsorted(
            doc_idx[range_idx][low < high], np.arange(len(doc_ranges) + 1)
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "source", "text")


@frees_scratch
def plan_mix(docs: DataFrame, recipe: MixConfig) -> MixResult:
    """Plan which words to sample from each row, based on its ``doc_id``, ``source`` and full ``text``.

    Each row gets its ``size`` in words, its ``source_size``, its source's ``target``, the word ``spans``
    assigned to each shard, and their total length as ``taken``. Null is treated as a regular source,
    and sources without a weight are not sampled. Null or empty text has size 0 and is never selected.
    Duplicate rows are counted separately. Other columns are ignored. Empty input produces an empty mix.
    """
    spark = docs.sparkSession
    sources = list(recipe.weights)
    doc_sizes = docs.select(
        "doc_id",
        "source",
        _sampling_hash(recipe.seed).alias("draw"),
        word_count("text").alias("size"),
    )
    source_lookup = create_local_df(
        spark, list(enumerate(sources)), "source_no long, name string"
    )
    doc_sizes = materialize(
        doc_sizes.join(broadcast(source_lookup), expr("source <=> name"), "left").drop(
            "name"
        )
    )
    source_totals = dict(doc_sizes.groupBy("source_no").agg(F.sum("size")).collect())
    sizes = np.array(
        [source_totals.get(source_idx, 0) for source_idx in range(len(sources))],
        np.int64,
    )
    weights = np.array(list(recipe.weights.values()), float)
    targets = allocate_capped_targets(
        weights, recipe.max_repeats * sizes, recipe.scale * sum(source_totals.values())
    )
    quotas = compute_shard_quotas(targets, recipe.block_words, recipe.shards)
    selection = _Selection.draw(sizes, quotas, recipe)

    doc_offsets = with_sorted_positions(
        doc_sizes, ["source"], ["draw", "doc_id"], col("size")
    )
    doc_range = when(isnull("source_no"), lit([0, 0, 0])).otherwise(
        array("source_no", "position", "size")
    )
    span_type = "array<struct<shard: long, first_word: long, words: long>>"
    doc_spans = with_batched_column(
        doc_offsets, "spans", span_type, doc_range, lambda: selection
    )
    target_lookup = create_local_df(
        spark, list(enumerate(targets.tolist())), "source_no long, target double"
    )
    documents = doc_spans.join(broadcast(target_lookup), "source_no", "left").select(
        *("doc_id", "source", "draw", "size"),
        col("total").alias("source_size"),
        coalesce("target", lit(0.0)).alias("target"),
        aggregate(
            "spans.words", lit(0).cast("long"), lambda acc, words: acc + words
        ).alias("taken"),
        "spans",
    )
    quota_rows = [
        (sources[source_idx], shard, int(blocks))
        for (source_idx, shard), blocks in np.ndenumerate(quotas)
    ]
    return MixResult(
        create_local_df(spark, quota_rows, "source string, shard int, blocks long"),
        documents,
    )


def _compute_sampling_ranges(planned_docs: DataFrame) -> DataFrame:
    """Return, for each sampled source, a hash range (``arc``) with the ``copies`` inside it and those ``outside`` it.

    Reading from a ring buffer samples one contiguous range once more than the rest. Ordered by ``draw``,
    the copy count therefore changes at most twice, and the second change reverses the first.
    """
    grouped_docs = planned_docs.filter((col("size") > 0) & (col("target") > 0)).groupBy(
        "source", "draw"
    )
    copy_counts = grouped_docs.agg(
        F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies")
    )
    hash_ranges = copy_counts.groupBy("source", "copies").agg(
        F.min("draw").alias("first"), F.max("draw").alias("last")
    )
    return hash_ranges.groupBy(col("source").alias("name")).agg(
        F.max(struct("first", "last", "copies")).alias("arc"),
        min_by("copies", "first").alias("outside"),
    )


@frees_scratch
def mixed_documents(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return each row as many times as `plan_mix` samples it, with its columns unchanged.

    Text is never truncated: the two documents at the ends of a source's selection are included if at
    least half of their words are selected. Duplicate rows split their sampled total evenly. Text is not
    shuffled, because the plan is broadcast as one row per configured source.
    """
    sampling_ranges = materialize(
        _compute_sampling_ranges(plan_mix(docs, recipe).documents)
    )
    non_empty_docs = docs.filter(col("text").rlike(WORD_PATTERN))
    hashed_docs = non_empty_docs.select(
        "source", _sampling_hash(recipe.seed).alias("draw"), struct("*").alias("row")
    )
    in_range = col("draw").between(col("arc.first"), col("arc.last"))
    copies = when(in_range, col("arc.copies")).otherwise(col("outside"))
    joined = hashed_docs.join(broadcast(sampling_ranges), expr("source <=> name"))
    return joined.select("row", explode(array_repeat(lit(0), copies))).select("row.*")
