"""Tests that scratch tables are deleted once the call that wrote them no longer needs them."""

import pytest
from starfold.session import run_concurrently
from starfold.sources.storage import (
    frees_scratch,
    glob_paths,
    materialize,
    get_shared_dir,
)
from tests.support import assert_same_rows


@pytest.fixture
def new_scratch_tables(spark):
    pattern = (
        f"{get_shared_dir(spark)}/starfold/{spark.sparkContext.applicationId}/scratch/*"
    )
    initial_count = len(glob_paths(spark, pattern))
    return lambda: len(glob_paths(spark, pattern)) - initial_count


def test_keeps_only_scratch_tables_referenced_by_result(spark, new_scratch_tables):
    @frees_scratch
    def build_result(df):
        first_df, second_df, _ = run_concurrently(
            spark, lambda size: materialize(df.limit(size)), [1, 2, 3]
        )
        return first_df.withColumn("others", second_df.groupBy().count().scalar())

    input_df = materialize(spark.range(3, numPartitions=1))
    assert_same_rows(build_result(input_df), [(0, 2)])
    assert new_scratch_tables() == 3
    assert_same_rows(
        frees_scratch(lambda: materialize(build_result(input_df)))(), [(0, 2)]
    )
    assert new_scratch_tables() == 4 and input_df.count() == 3


def test_cleans_up_scratch_tables_on_failure(spark, new_scratch_tables):
    with pytest.raises(ZeroDivisionError):
        frees_scratch(lambda: materialize(spark.range(1)).count() / 0)()
    assert new_scratch_tables() == 0


def test_rejects_result_type_that_may_contain_untracked_dataframes(spark):
    with pytest.raises(TypeError, match="set"):
        frees_scratch(lambda: {materialize(spark.range(1))})()
