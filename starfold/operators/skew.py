"""Skew handling that keeps a hot key or a heavily duplicated row from overloading a single task."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from starfold.functions.seeded import DEFAULT_SEED, hash_bucket, uniform
from starfold.session import broadcast_threshold, shuffle_partitions
from starfold.sources.storage import materialize, create_local_df

# A key with at most this many rows is never treated as hot, regardless of its share of the table.
MIN_HOT_ROWS = 10_000
SALT_BUCKETS_PER_PARTITION = 4
# Maximum number of copies of one row that a task explodes at once.
COPIES_PER_RUN = 10_000
# Maximum size in bytes for broadcasting the dimension rows of hot keys.
MAX_HOT_BYTES = 32 << 20
# Target number of rows per side in each task when a key is skewed on both sides of a join.
GRID_PIECE_ROWS = 1_000
# Approximate limit on narrow rows sorted or grouped per task. They take 10x their shuffle size in memory.
TASK_ROWS = 1_000_000

_SLOT_BYTES = 8
_SIZE_ESTIMATE_CUTOFF_FACTOR = 100
_BUCKETS_PER_HOT_KEY = 8
_MAX_COLLECTED_BUCKETS = 10_000


def null_safe_join_condition(keys: Sequence[str], prefix: str) -> Column:
    """Build a null-safe equality condition between each key and the same column name with ``prefix``."""
    return expr(" AND ".join(f"`{key}` <=> `{prefix}{key}`" for key in keys))


def required_task_count(rows: DataFrame, row_count: int | None = None) -> int | None:
    """Return a task count that bounds rows per task, or None if one is enough. Count rows unless given ``row_count``."""
    min_tasks = math.ceil(
        (rows.count() if row_count is None else row_count) / TASK_ROWS
    )
    return (
        max(min_tasks, rows.sparkSession.sparkContext.defaultParallelism)
        if min_tasks > 1
        else None
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, or let Spark choose the number if it is None."""
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, and the number of salt buckets (``pieces``) for each.

    There are at most ``SALT_BUCKETS_PER_PARTITION`` hot keys per shuffle partition, and at most twice
    as many salt buckets. This bound is independent of the data size, so the table is safe to broadcast.
    """

    keys: list[str]
    table: DataFrame

    def salted(self, rows: DataFrame, fraction: Column) -> DataFrame:
        """Add the salt column ``piece``, derived from a ``fraction`` in [0, 1). Non-hot keys always get salt 0."""
        salt = when(isnull("pieces"), 0).otherwise(
            floor(fraction * col("pieces")).cast("int")
        )
        return self._join(rows, "left").select(*rows.columns, salt.alias("piece"))

    def replicated(self, rows: DataFrame) -> DataFrame:
        """Replicate each row for every salt value (``piece``) of its key, so it can be joined to salted rows."""
        salts = sequence(lit(0), coalesce("pieces", lit(1)) - 1)
        return self._join(rows, "left").select(
            *rows.columns, explode(salts).alias("piece")
        )

    def divide(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows with hot keys and the remaining rows as separate DataFrames."""
        return self._join(rows, "left_semi"), self._join(rows, "left_anti")

    def marked(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` that flags rows with a hot key."""
        return self._join(rows, "left").select(
            *rows.columns, isnotnull("pieces").alias(name)
        )

    def attach(
        self, fact_df: DataFrame, dimension_df: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        """Join fact and dimension rows that have already been filtered to hot keys.

        The dimension rows are few but may contain large text values. They are broadcast if they are
        fixed-width or fit the size limit. Otherwise they are replicated for a salted sort-merge join.
        """
        has_fixed_width = isinstance(
            _size_in_bytes(struct("*"), dimension_df.schema), int
        )
        if has_fixed_width or _is_within_size_limit(dimension_df, MAX_HOT_BYTES):
            return fact_df.join(broadcast(dimension_df), list(keys), how)
        hashable_columns = [
            field.name
            for field in fact_df.schema
            if isinstance(field.dataType, AtomicType)
        ]
        salted_df = self.salted(fact_df, uniform(DEFAULT_SEED, *hashable_columns))
        return salted_df.join(
            self.replicated(dimension_df).hint("merge"), [*keys, "piece"], how
        ).drop("piece")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        hot_keys_df = self.table.toDF(*[f"hot_{key}" for key in self.keys], "pieces")
        return rows.join(
            broadcast(hot_keys_df), null_safe_join_condition(self.keys, "hot_"), how
        )


def _max_hot_keys(spark: SparkSession) -> int:
    return SALT_BUCKETS_PER_PARTITION * shuffle_partitions(spark)


def hot_keys_from_sizes(
    rows: DataFrame, keys: Sequence[str], key_counts: Sequence[tuple]
) -> HotKeys | None:
    """Return the hot keys, or None, given ``(*key, row count)`` tuples for at least the most frequent keys."""
    spark = rows.sparkSession
    rows_per_bucket = max(
        MIN_HOT_ROWS, sum(count for *_, count in key_counts) / _max_hot_keys(spark)
    )
    hot_key_rows = [
        (*key, math.ceil(count / rows_per_bucket))
        for *key, count in key_counts
        if count > rows_per_bucket
    ]
    if not hot_key_rows:
        return None
    return HotKeys(
        list(keys),
        create_local_df(
            spark, hot_key_rows, rows.select(*keys, lit(1).alias("pieces")).schema
        ),
    )


def hot_keys_from_counts(
    counts_df: DataFrame, keys: Sequence[str], row_threshold: int = 0
) -> HotKeys | None:
    """Return the hot keys with more than ``row_threshold`` rows, or None, given each key's ``count``."""
    candidates_df = counts_df.select(*keys, "count").filter(
        col("count") > max(MIN_HOT_ROWS, row_threshold)
    )
    return hot_keys_from_sizes(
        counts_df,
        keys,
        candidates_df.orderBy(desc("count"))
        .limit(_max_hot_keys(counts_df.sparkSession))
        .collect(),
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], row_threshold: int = 0, row_count: int = 0
) -> HotKeys | None:
    """Count rows per key and return the hot keys with more than ``row_threshold`` rows, or None.

    If ``row_count`` is large, prefilter by hash bucket, since only an oversized bucket can contain a hot key.
    """
    if row_count > TASK_ROWS:
        threshold = max(MIN_HOT_ROWS, row_threshold)
        bucket = hash_bucket(
            struct(*keys), math.ceil(_BUCKETS_PER_HOT_KEY * row_count / threshold)
        )
        oversized_buckets = (
            rows.groupBy(bucket)
            .count()
            .filter(col("count") > threshold)
            .take(_MAX_COLLECTED_BUCKETS + 1)
        )
        if not oversized_buckets:
            return None
        if len(oversized_buckets) <= _MAX_COLLECTED_BUCKETS:
            rows = rows.filter(
                bucket.isin([bucket_id for bucket_id, _ in oversized_buckets])
            )
    return hot_keys_from_counts(rows.groupBy(*keys).count(), keys, row_threshold)


def _size_in_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StringType | BinaryType):
        return _SLOT_BYTES + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (_size_in_bytes(value[field.name], field.dataType) for field in data_type),
            _SLOT_BYTES,
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return _SLOT_BYTES * (1 + coalesce(array_size(value), lit(0)))
    if isinstance(data_type, ArrayType):
        element_bytes = aggregate(
            value, lit(0), lambda acc, x: acc + _size_in_bytes(x, data_type.elementType)
        )
        return _SLOT_BYTES + coalesce(element_bytes, lit(0))
    return _SLOT_BYTES


def _is_within_size_limit(rows: DataFrame, max_bytes: int) -> bool:
    row_bytes = lit(_size_in_bytes(struct("*"), rows.schema))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def can_broadcast(rows: DataFrame) -> bool:
    """Check whether a DataFrame's uncompressed size is within the session's broadcast threshold.

    The scan is skipped if the plan's file-based size estimate is far above the threshold. If that estimate
    is wrong, adaptive query execution can still switch to a broadcast join.
    """
    threshold = broadcast_threshold(rows.sparkSession)
    if (
        threshold < 0
        or int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        > _SIZE_ESTIMATE_CUTOFF_FACTOR * threshold
    ):
        return False
    return _is_within_size_limit(rows, threshold)


def join_with_hot_keys(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None,
    how: str = "left",
    tasks: int | None = None,
) -> DataFrame:
    """Join like `join_dimension` using precomputed hot keys, whose rows are joined separately from the rest."""
    keys = list(keys)
    hot_fact_df, non_hot_fact_df = (
        hot_keys.divide(fact_df) if hot_keys else (None, fact_df)
    )
    joined_df = (
        repartition_by_keys(non_hot_fact_df, keys, tasks) if tasks else non_hot_fact_df
    ).join(dimension_df, keys, how)
    if hot_keys is None:
        return joined_df
    hot_dimension_df, _ = hot_keys.divide(dimension_df)
    return joined_df.unionByName(
        hot_keys.attach(hot_fact_df, hot_dimension_df, keys, how)
    )


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    count_in: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension table that has one row per join key.

    A small dimension is broadcast. Otherwise only its hot-key rows are broadcast, which avoids
    shuffling the matching facts, and the remaining rows use a shuffle join. Both sides are read
    more than once: materialize a side that is expensive to compute, or pass a cheaper DataFrame
    with the fact table's keys as ``count_in``. ``tasks`` sets the number of shuffle partitions.
    """
    keys = list(keys)
    if can_broadcast(dimension_df):
        return fact_df.join(broadcast(dimension_df), keys, how)
    hot_keys = find_hot_keys(fact_df if count_in is None else count_in, keys)
    return join_with_hot_keys(fact_df, dimension_df, keys, hot_keys, how, tasks)


def salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two DataFrames of distinct rows whose join key may be skewed on both sides.

    The rows of a skewed key are salted on each side and replicated for every salt value of the other
    side, so each pair of salt buckets is joined independently. Both sides are read more than once.
    """
    tagged_keys_df = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    row_counts = {"left": count_if("is_left"), "right": count_if(~col("is_left"))}
    bucket_counts = [
        ceil(count / GRID_PIECE_ROWS).cast("int").alias(f"{name}_pieces")
        for name, count in row_counts.items()
    ]
    bucket_counts_df = (
        tagged_keys_df.groupBy(key)
        .agg(*bucket_counts)
        .filter("bigint(left_pieces) * right_pieces > 1")
    )
    skewed_keys_df = materialize(bucket_counts_df)
    join_keys = [key, "left_piece", "right_piece"]
    if skewed_keys_df.isEmpty():
        return left.join(right, key)

    def salt_and_replicate(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        num_buckets, num_other_buckets = (
            coalesce(f"{name}_pieces", lit(1)) for name in (side, other_side)
        )
        salted_df = join_dimension(rows, skewed_keys_df, [key]).select(
            *rows.columns,
            hash_bucket(struct(*rows.columns), num_buckets).alias(f"{side}_piece"),
            explode(sequence(lit(0), num_other_buckets - 1)).alias(
                f"{other_side}_piece"
            ),
        )
        # Each bucket pair yields a cross product, so partitions must not be coalesced by input size.
        return salted_df.repartition(shuffle_partitions(rows.sparkSession), *join_keys)

    return (
        salt_and_replicate(left, "left", "right")
        .join(salt_and_replicate(right, "right", "left"), join_keys)
        .drop(*join_keys[1:])
    )


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per key of a stream, deduplicating each Arrow batch first to reduce the shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))
            for batch in batches
        )

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates([key])


def with_copies(rows: DataFrame) -> DataFrame:
    """Add a ``copies`` column set to 1, unless the column already exists."""
    return (
        rows
        if "copies" in rows.columns
        else rows.withColumn("copies", lit(1).cast("long"))
    )


def collapse_duplicates(rows: DataFrame) -> DataFrame:
    """Collapse duplicate rows into one with a ``copies`` count, using partial aggregation before the shuffle."""
    value_columns = [name for name in rows.columns if name != "copies"]
    return (
        with_copies(rows).groupBy(*value_columns).agg(F.sum("copies").alias("copies"))
    )


def unfold_copies(rows: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows, numbered by a 1-based ``copy_no``.

    Rows with more than ``COPIES_PER_RUN`` copies are first split into chunks and repartitioned to avoid skew.
    """
    copies = col("copies")
    value_columns = [name for name in rows.columns if name != "copies"]
    single_chunk_df = rows.filter(copies.between(1, COPIES_PER_RUN)).withColumn(
        "run_start", lit(1).cast("long")
    )
    multi_chunk_df = (
        rows.filter(copies > COPIES_PER_RUN)
        .withColumn(
            "run_start",
            explode(sequence(lit(1), copies.cast("long"), lit(COPIES_PER_RUN))),
        )
        .repartition(shuffle_partitions(rows.sparkSession), *value_columns, "run_start")
    )
    copy_numbers = sequence(
        "run_start", least(copies, col("run_start") + (COPIES_PER_RUN - 1))
    )
    return single_chunk_df.unionByName(multi_chunk_df).select(
        *value_columns, explode(copy_numbers).alias("copy_no")
    )
