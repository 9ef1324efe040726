"""Shared test helpers."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from threading import current_thread, main_thread
from unittest.mock import patch
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starfold.operators import skew
from starfold.session import Result
from starfold.sources import storage
from starfold.sources.schemas import SCHEMAS
from starfold.sources.storage import create_local_df


@contextmanager
def paths_of_large_tables(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths on small inputs.

    Lowers the skew thresholds and disables AQE partition coalescing and automatic broadcast joins.
    """
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        with patch.multiple(skew, MIN_HOT_ROWS=10, COPIES_PER_RUN=7):
            yield
    finally:
        for key in overrides:
            spark.conf.unset(key)


def simulate_executor_loss(spark: SparkSession) -> int:
    """Drop all shuffle outputs and cached partitions, as if the only executor were replaced.

    Returns the number of cached partitions dropped.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    cached_rdds = dict(spark.sparkContext._jsc.getPersistentRDDs())
    for rdd_id in cached_rdds:
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    return sum(rdd.getNumPartitions() for rdd in cached_rdds.values())


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[list[int]]:
    """Simulate executor loss before each table write on the main thread, and once more on exit.

    Yields a list that collects the partition count from each `simulate_executor_loss` call.
    """
    original_write = storage._write_and_read
    lost_partition_counts = []

    def write_after_executor_loss(*args: object) -> DataFrame:
        if current_thread() is main_thread():
            lost_partition_counts.append(simulate_executor_loss(spark))
        return original_write(*args)

    with patch.object(storage, "_write_and_read", write_after_executor_loss):
        yield lost_partition_counts
    lost_partition_counts.append(simulate_executor_loss(spark))


def measure_shuffle_bytes(
    spark: SparkSession, job: Callable[[], Result]
) -> tuple[Result, int]:
    """Run ``job`` and return its result and the total shuffle bytes written by its stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store first, and those wrote no shuffle data.
    retained_stages = [stage for stage in stages if tracker.getStageInfo(stage)]
    return result, sum(
        status_store.lastStageAttempt(stage).shuffleWriteBytes()
        for stage in retained_stages
    )


def write_table(data_dir: Path, name: str, rows: list[tuple]) -> None:
    """Append the rows to an input table as a single Parquet file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    # Write to a temporary name and rename atomically, so a running stream never reads a partial file.
    path = table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    pq.write_table(table, table_dir / "_incoming")
    (table_dir / "_incoming").rename(path)


def create_examples_df(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray, first_id: int = 0
) -> DataFrame:
    """Build a classifier input DataFrame from a feature matrix and its labels."""
    rows = zip(
        range(first_id, first_id + len(labels)),
        labels.astype(int).tolist(),
        features.tolist(),
        strict=True,
    )
    return create_local_df(
        spark, rows, "row_id bigint, label int, features array<double>"
    )


def accuracy(rows: list[Row], label_col: str = "label") -> float:
    """Return the fraction of rows whose ``predicted`` value equals their label."""
    return float(np.mean([row.predicted == row[label_col] for row in rows]))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_duckdb_query(
    data_dir: str | Path, sql: str, tables: Iterable[str] = tuple(SCHEMAS)
) -> pa.Table:
    """Run a query in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (1, round(value, 6) if isinstance(value, float) else value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-11)
    return actual == expected


def _sort_rows(data: DataFrame | pa.Table | list) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = (
        table
        if isinstance(table, list)
        else zip(*table.to_pydict().values(), strict=True)
    )
    return sorted(rows, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order and within float tolerance."""
    if not isinstance(expected, list):
        assert actual.schema.names == expected.schema.names
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert actual_row == expected_row or _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"
