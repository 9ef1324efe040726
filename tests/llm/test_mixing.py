"""Tests for data mixing: per-source targets, apportionment and block selection."""

from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from starfold.llm.mixing import (
    MixConfig,
    allocate_capped_targets,
    list_sources,
    mixed_documents,
    plan_mix,
    allocate_sainte_lague,
)
from tests.llm.support import documents
from tests.support import assert_same_rows, get_physical_plan

SCHEMA = "doc_id long, source string, text string"
WEIGHTS = {"big": 1, "middle": 2, "small": 3, "blank": 1, None: 1}
RECIPE = MixConfig(WEIGHTS, scale=1.5, max_repeats=2, block_words=8, shards=3)
ROWS = [
    *[(doc_id, "big", "w " * (doc_id % 40)) for doc_id in range(400)],
    *[(doc_id, "middle", "w\n" * 50) for doc_id in range(400, 500)],
    *[
        (500, "middle", "w " * 5_000),
        (501, "small", "a b c"),
        (501, "small", "a b c"),
        (None, None, "a b c"),
    ],
    *[(502, "blank", None), (503, "blank", " "), (504, "unweighted", "w " * 192)],
]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=9).filter(any), st.integers(0, 80)
)
def test_sainte_lague_matches_sequential_highest_quotient_allocation(votes, seats):
    expected = [0] * len(votes)
    for _ in range(seats):
        expected[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * expected[party] + 1),
            )
        ] += 1
    assert allocate_sainte_lague(np.array(votes, float), seats).tolist() == expected


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    weights = np.array([3.0, 1, 2, 0])
    caps = np.array([10.0, 500, 50, 99])
    assert allocate_capped_targets(weights, caps, 120).tolist() == [10, 60, 50, 0]
    assert allocate_capped_targets(weights, caps, 9_999).tolist() == [10, 500, 50, 0]


def test_mix_meets_targets_and_quotas(spark, at_scale):
    docs_df = documents(spark, ROWS, SCHEMA)
    mix = plan_mix(docs_df, RECIPE)
    rows = mix.documents.collect()
    # The budget is 1.5 * 18,000 words. The two smallest sources hit their caps, and the remainder is split 1:2.
    targets = {
        "big": 26_984 / 3,
        "middle": 2 * 26_984 / 3,
        "small": 12,
        None: 4,
        "blank": 0,
        "unweighted": 0,
    }
    assert len(rows) == len(ROWS) and {
        row.source: row.target for row in rows
    } == pytest.approx(targets)
    assert {row.source_size for row in rows} == {7_800, 10_000, 6, 2, 0, 192}
    shard_words = Counter()
    for row in rows:
        counts = Counter(
            word
            for _, start, length in row.spans
            for word in range(start, start + length)
        )
        assert (
            counts.total() == row.taken
            and counts.keys() <= set(range(row.size))
            and max(counts.values(), default=0) <= 2
        )
        for shard, _, length in row.spans:
            shard_words[row.source, shard] += length
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in rows if row.source == source) - target)
            <= RECIPE.block_words
        )
    quotas = mix.quotas.filter("source IN ('big', 'middle')").collect()
    assert len(quotas) == 6 and all(
        shard_words[source, shard] == 8 * blocks for source, shard, blocks in quotas
    )
    assert (
        sum(row.taken % max(row.size, 1) > 0 for row in rows if row.source == "big")
        <= 2
    )
    assert_same_rows(
        plan_mix(docs_df.repartition(5), RECIPE).documents.drop("spans"),
        [row[:-1] for row in rows],
    )


def test_mix_matches_sequential_reference_implementation(spark):
    rows = plan_mix(
        documents(spark, ROWS[:501], SCHEMA),
        replace(RECIPE, weights={"big": 1, "middle": 2}),
    ).documents
    rows = sorted(rows.collect(), key=lambda row: row.draw)
    buffers = [
        [
            (row.doc_id, word)
            for row in rows
            if row.source == name
            for word in range(row.size)
        ]
        for name in WEIGHTS
    ]
    targets = [8_900, 17_800]
    num_blocks = 3_338
    allocated = [0, 0]
    expected = Counter()
    starts = np.random.default_rng(RECIPE.seed).integers(
        [len(buffer) // 8 for buffer in buffers[:2]]
    )
    for block in range(num_blocks):
        source = max((0, 1), key=lambda i: Fraction(targets[i], 2 * allocated[i] + 1))
        buffer, shard = buffers[source], sum(
            block >= num_blocks * boundary // 3 for boundary in (1, 2)
        )
        for word in range(8):
            expected[
                *buffer[
                    ((starts[source] + allocated[source]) * 8 + word) % len(buffer)
                ],
                shard,
            ] += 1
        allocated[source] += 1
    spans = [(row.doc_id, *span) for row in rows for span in row.spans]
    assert (
        Counter(
            (doc_id, start + word, shard)
            for doc_id, shard, start, size in spans
            for word in range(size)
        )
        == expected
    )


def test_whole_document_sampling_depends_on_seed(spark):
    docs_df = documents(
        spark, [(doc_id, "ab"[doc_id % 2], "w " * 10) for doc_id in range(200)], SCHEMA
    )
    config = MixConfig({"a": 3, "b": 1}, max_repeats=2)
    first_df, second_df = (
        mixed_documents(docs_df, replace(config, seed=seed)) for seed in (1, 2)
    )
    copies = Counter((row.source, row.doc_id) for row in first_df.collect())
    per_source = Counter(source for source, _ in copies.elements())
    assert first_df.columns == docs_df.columns and per_source == pytest.approx(
        {"a": 150, "b": 50}, abs=1
    )
    assert {(source, count) for (source, _), count in copies.items()} == {
        ("a", 1),
        ("a", 2),
        ("b", 1),
    }
    assert copies != Counter((row.source, row.doc_id) for row in second_df.collect())


@pytest.mark.parametrize("scale", [0.4, 1.5])
def test_whole_document_sampling_matches_mix_plan_without_shuffle(spark, scale):
    sizes = np.random.default_rng(0).integers(1, 60, 300).tolist()
    rows = ROWS + [
        (1_000 + i, f"few {i % 90}", "w " * size) for i, size in enumerate(sizes)
    ]
    weights = WEIGHTS | {f"few {i}": (1 + i % 7) / 300 for i in range(90)}
    docs_df = documents(spark, rows, SCHEMA)
    config = replace(RECIPE, weights=weights, scale=scale, max_repeats=3)
    plan_by_doc = (
        plan_mix(docs_df, config).documents.filter("size > 0").groupBy("doc_id")
    )
    expected_df = plan_by_doc.agg(
        expr("count(*) * round(sum(taken) / sum(size)) AS copies")
    ).filter("copies > 0")
    mixed_df = mixed_documents(docs_df, config)
    assert "hashpartitioning" not in get_physical_plan(mixed_df)
    assert Counter(row.doc_id for row in mixed_df.collect()) == dict(
        expected_df.collect()
    )


def test_sources_are_sorted_by_code_point_with_null_last(spark):
    docs_df = documents(
        spark,
        [(0, source, "") for source in ("b", None, "😀", "B", "￿", "", "b")],
        SCHEMA,
    )
    assert list_sources(docs_df) == ["", "B", "b", "￿", "😀", None]


def test_accepts_empty_input_and_rejects_negative_weights(spark):
    assert mixed_documents(documents(spark, [], SCHEMA), MixConfig({})).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"a": -1})
