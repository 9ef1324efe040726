"""Tests for the results and shuffle size of pairwise comparisons that span many tiles."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from starfold.operators.co_ratings import TileComputation, build_cell_block
from starfold.operators.packed_blocks import packed
from starfold.sources.storage import materialize, create_local_df
from tests.support import assert_same_rows, measure_shuffle_bytes

SMALL_TILE_SIZE = 4_000


@pytest.fixture(scope="module")
def ratings(spark):
    rng = np.random.default_rng(0)
    users, movies = np.nonzero(rng.random((200, 200)) < 0.3)
    rows = zip(
        (users + 2**40).tolist(),
        (-movies).tolist(),
        rng.integers(1, 6, len(users)).tolist(),
        strict=True,
    )
    df = create_local_df(spark, rows, "user_id bigint, movie_id bigint, rating int")
    return materialize(df.selectExpr("*", "1L AS copies"))


def _assert_small_tiles_cost_no_more(spark, job, *args):
    actual, small_tile_bytes = measure_shuffle_bytes(
        spark, lambda: job(*args, tile_products=SMALL_TILE_SIZE).toArrow()
    )
    expected, large_tile_bytes = measure_shuffle_bytes(
        spark, lambda: job(*args).toArrow()
    )
    assert len(expected) > 100 and small_tile_bytes < 1.5 * large_tile_bytes
    assert_same_rows(actual, expected)


def test_left_block_is_scanned_once_for_multiple_right_blocks():
    def make_block(entity):
        return pa.scalar(
            packed(
                build_cell_block(
                    pa.table(
                        {"entity": [entity] * 2, "context": [7, -1], "stars": [2, 5]}
                    )
                )
            )
        )

    computation = TileComputation(lambda left, right: {"met": [right.ids]})
    results = computation.on_blocks(
        100,
        (
            (pa.scalar(0), make_block(9), make_block(entity))
            for entity in (3, -4, 2**40, 0)
        ),
    )
    assert pa.concat_tables(results)["met"].to_pylist() == [[-4, 0, 3, 2**40]]
