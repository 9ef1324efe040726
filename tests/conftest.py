"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starfold.session import build_session
from starfold.sources.storage import TableStore
from tests.odd_tables import make_edge_case_tables
from tests.support import paths_of_large_tables, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("starfold-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in make_edge_case_tables().items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture
def tables(spark: SparkSession, tmp_path: Path) -> Callable[..., str]:
    """Provide a function that appends rows to the named tables as new files and returns their data directory."""

    def append_rows(**rows_by_table: list[tuple]) -> str:
        for name, rows in rows_by_table.items():
            write_table(tmp_path / "data", name, rows)
        return str(tmp_path / "data")

    return append_rows


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> TableStore:
    return TableStore(spark, str(tmp_path / "output"))


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    with paths_of_large_tables(spark):
        yield
