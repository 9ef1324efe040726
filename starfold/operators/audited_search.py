"""Approximate nearest-neighbour search for users or movies, with recall measured on the input data.

The recall lost by skipping high-frequency contexts depends on the sparsity of the ratings. Exact
neighbours are therefore computed for a seeded sample of entities as ground truth, and the slack is
reduced until the search meets the recall target on that sample. Only then is it run for all entities.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from starfold.functions.seeded import DEFAULT_SEED, uniform
from starfold.operators.co_ratings import PRODUCTS_PER_TILE, Axis, build_rating_cells
from starfold.operators.fits import FIT_COLUMN
from starfold.operators.similarity import ListSearch
from starfold.sources.storage import frees_scratch, materialize

# The measured recall must exceed the target by at least this many standard errors.
STANDARD_ERROR_MULTIPLIER = 2.0

_ENTITY_KEYS = [FIT_COLUMN, "entity_id"]


@dataclass(frozen=True)
class RecallAuditConfig:
    """Audit settings: the target recall (``least_recall``), initial ``slack`` and approximate sample size (``entities``)."""

    least_recall: float = 0.9
    slack: int = 3
    entities: int = 1_000
    seed: int = DEFAULT_SEED


class RecallTrial(NamedTuple):
    """The recall measured on the audit sample for one slack value. ``recall`` is None if the ground truth is empty."""

    slack: int
    true_entries: int
    recall: float | None
    standard_error: float | None


class AuditedSearchResult(NamedTuple):
    """The neighbour ``lists``, the ``slack`` used to compute them and the ``trials`` run to select it."""

    lists: DataFrame
    slack: int
    trials: list[RecallTrial]


def _estimate_recall(
    slack: int, retrieved: DataFrame, ground_truth: DataFrame, sample_fraction: float
) -> RecallTrial:
    """Estimate recall and its standard error, treating each list as a cluster because its hits are correlated."""
    join_keys = [*_ENTITY_KEYS, "other_id"]
    list_counts = (
        ground_truth.select(*join_keys)
        .join(retrieved, join_keys, "left")
        .groupBy(*_ENTITY_KEYS)
        .agg(count("*"), count("place"))
    )
    true_counts, hit_counts = (
        np.array([row[-2:] for row in list_counts.collect()]).reshape(-1, 2).T
    )
    if not len(true_counts):
        return RecallTrial(slack, 0, None, None)
    true_entries = int(true_counts.sum())
    recall = float(hit_counts.sum() / true_counts.sum())
    return RecallTrial(
        slack,
        true_entries,
        recall,
        math.sqrt(
            (1 - sample_fraction) * ((hit_counts - recall * true_counts) ** 2).sum()
        )
        / true_entries,
    )


@frees_scratch
def audited_lists(
    ratings: DataFrame,
    axis: Axis,
    k: int = 20,
    min_common: int = 5,
    audit: RecallAuditConfig = RecallAuditConfig(),
    tile_products: int = PRODUCTS_PER_TILE,
) -> AuditedSearchResult:
    """Run a `ListSearch` over counted ratings with the largest slack that passes the recall audit.

    Falls back to exact search if no slack passes or recall cannot be measured. Entities for which the
    approximate search finds no neighbours are also searched exactly, so no entity loses its entire list.
    """
    cells = materialize(build_rating_cells(ratings))
    plan_search = partial(ListSearch.plan, cells, axis, k, min_common, tile_products)
    entity_counts = cells.groupBy(
        FIT_COLUMN, col(axis.entity).alias("entity_id")
    ).count()
    eligible = materialize(
        entity_counts.filter(col("count") >= min_common).drop("count")
    )
    sample_fraction = min(1.0, audit.entities / max(eligible.count(), 1))
    audit_sample = eligible.filter(uniform(audit.seed, *_ENTITY_KEYS) < sample_fraction)
    exact_search = plan_search(slack=0)
    ground_truth = materialize(exact_search.lists(audit_sample))
    trials = []
    for slack in range(audit.slack, 0, -1):
        search = plan_search(slack=slack)
        trials.append(
            trial := _estimate_recall(
                slack, search.lists(audit_sample), ground_truth, sample_fraction
            )
        )
        if trial.recall is None:
            break
        if (
            trial.recall - STANDARD_ERROR_MULTIPLIER * trial.standard_error
            >= audit.least_recall
        ):
            lists = materialize(search.lists())
            unmatched_entities = eligible.join(lists, _ENTITY_KEYS, "left_anti")
            return AuditedSearchResult(
                lists.unionByName(exact_search.lists(unmatched_entities)), slack, trials
            )
    return AuditedSearchResult(exact_search.lists(), 0, trials)
