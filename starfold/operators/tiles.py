"""Apply NumPy functions to tiles: pairs of bounded-size row groups that Spark has cogrouped by key."""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, col, explode, expr, lit, sequence
from pyspark.sql.group import GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starfold.functions.seeded import hash_bucket
from starfold.operators.skew import join_dimension
from starfold.session import shuffle_partitions
from starfold.sources.storage import materialize

# Approximate limit on the probe-side rows passed to one call of the tile function.
MAX_PROBE_ROWS_PER_TILE = 16_384
TASKS_PER_CORE = 4

_IRRATIONAL_STEPS = (math.sqrt(2), (1 + math.sqrt(5)) / 2, math.sqrt(3), math.sqrt(7))

ColumnArrays = Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray | list]


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a float64 matrix."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float, copy=False)
        .reshape(len(list_array), -1)
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def positions_in_runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's 0-based index within its run of consecutive equal keys."""
    run_starts = np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1]))
    return np.arange(len(sorted_keys)) - np.repeat(
        run_starts, np.diff(run_starts, append=len(sorted_keys))
    )


def _group_by_tile(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> GroupedData:
    """Group by tile, distributing the tiles evenly over a fixed number of partitions.

    Tiles are compute-heavy for their size, so partitions must not be coalesced by size or left unbalanced
    by hash partitioning. Multiplying integer keys by irrational numbers modulo 1 spreads them evenly.
    """
    weighted_sum_sql = " + ".join(
        f"pmod({key}, {2**24}) * {step}D"
        for key, step in zip(keys, cycle(_IRRATIONAL_STEPS))
    )
    # toDF assigns new attribute IDs, which avoids ambiguous columns when both sides derive from one DataFrame.
    assigned_df = df.toDF(*df.columns).withColumn(
        "task", expr(f"int(({weighted_sum_sql}) % 1 * {num_partitions})")
    )
    return assigned_df.repartitionById(num_partitions, "task").groupBy(*keys, "task")


def map_tiles(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    tile_func: Callable[..., ColumnArrays],
    output_ddl: str,
) -> DataFrame:
    """Call ``tile_func`` with one Arrow table per input, for each key present in all of the one or two inputs.

    Keys must be integers, and the caller must bound the number of rows per key. The result contains the
    key columns and the columns declared in ``output_ddl``.
    """
    schema = StructType(
        [*dfs[0].select(*keys).schema, *StructType.fromDDL(output_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    key_names = list(keys)

    def process_tile(key: tuple[pa.Scalar, ...], *tables: pa.Table) -> pa.Table:
        if not all(table.num_rows for table in tables):
            return arrow_schema.empty_table()
        result = pa.table(dict(tile_func(*tables)))
        for name, value in zip(key_names, key[:-1], strict=True):
            result = result.append_column(name, pa.repeat(value, result.num_rows))
        return result.select(arrow_schema.names).cast(arrow_schema)

    spark = dfs[0].sparkSession
    num_partitions = max(
        shuffle_partitions(spark),
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    first, *others = [_group_by_tile(df, keys, num_partitions) for df in dfs]
    if others:
        return first.cogroup(*others).applyInArrow(
            lambda key, left, right: process_tile(key, left, right), schema
        )
    return first.applyInArrow(lambda key, table: process_tile(key, table), schema)


def map_salted_tiles(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    probe_id_col: str,
    tile_func: Callable[[pa.Table, pa.Table], ColumnArrays],
    output_ddl: str,
    max_probe_rows: int | None = None,
) -> DataFrame:
    """Apply `map_tiles` where each key has few rows in ``build_df`` but any number in ``probe_df``.

    Probe rows of hot keys are salted by a hash of their ID, and build rows are replicated to every salt bucket.
    """
    max_probe_rows = max_probe_rows or MAX_PROBE_ROWS_PER_TILE
    hot_keys_df = probe_df.groupBy(*keys).count().where(col("count") > max_probe_rows)
    if hot_keys_df.isEmpty():
        return map_tiles([probe_df, build_df], keys, tile_func, output_ddl)
    hot_keys_df = materialize(hot_keys_df)
    num_buckets = coalesce(ceil(col("count") / max_probe_rows).cast("int"), lit(1))
    probe_salt = hash_bucket(probe_id_col, num_buckets)
    build_salt = explode(sequence(lit(0), num_buckets - 1))
    salted_dfs = [
        join_dimension(df, hot_keys_df, keys).withColumn("party", salt).drop("count")
        for df, salt in ((probe_df, probe_salt), (build_df, build_salt))
    ]
    return map_tiles(salted_dfs, [*keys, "party"], tile_func, output_ddl).drop("party")
