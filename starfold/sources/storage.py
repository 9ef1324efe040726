"""Durable storage for intermediate tables and job results.

Results are never overwritten or deleted. Each write creates a new version of the table, so if a
job fails partway through, readers still see the last complete version. Only scratch tables are
deleted, and only by the call that wrote them.
"""

import dataclasses
import functools
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextvars import ContextVar
from numbers import Number
from typing import ParamSpec, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starfold.session import run_concurrently

logger = logging.getLogger(__name__)

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

MAX_LOGGED_ROWS = 25
# Parquet options for tables that are much larger than their input and contain many repeated values.
PARQUET_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(8 << 20),
}

_NON_DATAFRAME_TYPES = (type(None), Number, bytes, np.ndarray, Transformer)

# Scratch tables registered so far in the innermost active `frees_scratch` scope.
_scratch_tables: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "scratch_tables"
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starfold-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the SparkContext checkpoint directory if unset. MLlib ignores one configured on a running session."""
    shared_dir = get_shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir)


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, grouped by application ID so its paths can expire together."""
    return f"{get_shared_dir(spark)}/starfold/{spark.sparkContext.applicationId}/{purpose}/{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically in every process."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern on any file system that Spark can read."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def _write_and_read(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.options(**(options or {})).parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, registered for cleanup by the enclosing `frees_scratch` call."""
    path = new_shared_path(spark, "scratch")
    _scratch_tables.get([]).append((spark, path))
    return path


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to the shared directory.

    The result survives executor loss, supports column pruning and gives the optimizer accurate size statistics.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession), partition_by)


def _collect_query_plans(result: object) -> str:
    """Return the query plans of a DataFrame, or of all DataFrames in a collection or dataclass.

    The plans list every table that is read, unlike ``DataFrame.inputFiles``, which omits tables in subqueries.
    """
    if isinstance(result, DataFrame):
        return result.sparkSession._jvm.PythonSQLUtils.explainString(
            result._jdf.queryExecution(), "formatted"
        )
    if dataclasses.is_dataclass(result):
        return _collect_query_plans(vars(result))
    if isinstance(result, Mapping):
        return _collect_query_plans(list(result.values()))
    if isinstance(result, list | tuple):
        return "".join(map(_collect_query_plans, result))
    if isinstance(result, str):
        return result
    if isinstance(result, _NON_DATAFRAME_TYPES):
        return ""
    raise TypeError(
        f"There is no telling which scratch tables a result of type {type(result).__name__} reads."
    )


def frees_scratch(function: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Decorate a function to delete its scratch tables on exit, except those that its result references.

    The result must be a DataFrame, a plain value, or a collection or dataclass of those; other types raise
    ``TypeError``. Tables that it reads or whose paths it contains pass to the enclosing scope for cleanup.
    """

    @functools.wraps(function)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        scoped_tables, query_plans = [], ""
        token = _scratch_tables.set(scoped_tables)
        try:
            result = function(*args, **kwargs)
            query_plans = _collect_query_plans(result) if scoped_tables else ""
            return result
        finally:
            _scratch_tables.reset(token)
            for spark, path in scoped_tables:
                if path.rpartition("/")[2] in query_plans:
                    _scratch_tables.get([]).append((spark, path))
                else:
                    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
                    file_system.delete(hadoop_path, True)

    return wrapper


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which is embedded in the plan and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


class TableStore:
    """A store for a job's versioned result tables, written as Parquet to ``<folder>/<name>/v<number>``.

    If ``folder`` is omitted, a new directory under the session's checkpoint directory is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            folder.rstrip("/") if folder else new_shared_path(spark, "results")
        )

    def part(self, name: str) -> "TableStore":
        """Return a store rooted at a subdirectory, to isolate a model's tables from the others."""
        return TableStore(self.spark, f"{self.folder}/{name}")

    def current_versions(self, pattern: str) -> list[str]:
        """Return the path of the latest complete version of each table whose name matches a glob pattern."""
        success_markers = glob_paths(
            self.spark, f"{self.folder}/{pattern}/v[0-9]*/_SUCCESS"
        )
        versions = [marker.removesuffix("/_SUCCESS") for marker in success_markers]
        return list(
            {version.rpartition("/")[0]: version for version in versions}.values()
        )

    def has(self, name: str) -> bool:
        """Return whether a table has at least one complete version."""
        return bool(self.current_versions(name))

    def read(self, name: str) -> DataFrame:
        """Read the latest complete version of a table."""
        versions = self.current_versions(name)
        if not versions:
            raise FileNotFoundError(
                f"There is no complete table '{name}' in {self.folder}."
            )
        return self.spark.read.parquet(*versions)

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write a new version of a table with optional Parquet ``options`` and return the stored DataFrame."""
        existing_versions = glob_paths(self.spark, f"{self.folder}/{name}/v[0-9]*")
        next_version = (
            int(existing_versions[-1].rpartition("/v")[2]) + 1
            if existing_versions
            else 1
        )
        path = f"{self.folder}/{name}/v{next_version:08d}"
        stored_df = _write_and_read(rows, path, partition_by, options)
        logger.info("Wrote %s", path)
        return stored_df

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return the stored DataFrames by name."""
        stored_dfs = run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, stored_dfs, strict=True))

    def report(self, name: str, metrics_df: DataFrame) -> DataFrame:
        """Write a small metrics table and log up to ``MAX_LOGGED_ROWS`` of its rows."""
        stored_df = self.write(name, metrics_df)
        if logger.isEnabledFor(logging.INFO):
            for row in stored_df.take(MAX_LOGGED_ROWS):
                logger.info("%s: %s", name, row.asDict())
        return stored_df
