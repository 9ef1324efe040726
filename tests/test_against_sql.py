"""Tests that compare each job expressible in SQL against its reference query."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from starfold.plans import (
    exploration,
    exploration_sql,
)
from tests.support import paths_of_large_tables, run_duckdb_query


def _run_selected_jobs(request, spark, data_dir):
    """Run the jobs that the selected tests need, returning a future of (Arrow table, DataFrame) for each.

    Small jobs spend most of their time waiting, so they run concurrently.
    """

    def run_job(job):
        result_df = job(spark, data_dir)
        return result_df.toArrow(), result_df

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(run_job, job)
            for job in [test.callspec.params["job"] for test in tests]
        }


@pytest.fixture(scope="module")
def sample_runs(request, spark, small_dir):
    return _run_selected_jobs(request, spark, small_dir)


@pytest.fixture(scope="module")
def odd_runs(request, spark, odd_dir):
    with paths_of_large_tables(spark):
        return _run_selected_jobs(request, spark, odd_dir)


def test_approx_cohort_reach_is_within_five_percent(spark, medium_dir):
    exact = {
        row["cohort"]: row
        for row in run_duckdb_query(
            medium_dir, exploration_sql.EXACT_COHORT_REACH
        ).to_pylist()
    }
    estimated = {
        row.cohort: row.asDict()
        for row in exploration.approx_cohort_reach(spark, medium_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for cohort, row in exact.items():
        assert estimated[cohort]["rating_count"] == row["rating_count"]
        for column in ("user_count", "movie_count"):
            assert estimated[cohort][column] == pytest.approx(row[column], rel=0.05)


def test_approx_quartiles_are_within_one_percent_rank_error(spark, medium_dir):
    exact = {
        row["age"]: row["means"]
        for row in run_duckdb_query(
            medium_dir, exploration_sql.SORTED_BAND_MEANS
        ).to_pylist()
    }
    rows = exploration.approx_band_quartiles(spark, medium_dir).collect()
    assert {row.age: row.user_count for row in rows} == {
        age: len(means) for age, means in exact.items()
    }
    for age, count, *quartiles in rows:
        for fraction, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (
                quartile
                in exact[age][
                    math.floor((fraction - 0.01) * count) : math.ceil(
                        (fraction + 0.01) * count
                    )
                ]
            )
