"""Blocks of rows serialized as single binary values, for workloads where many tasks read the same rows.

A shuffle writes a row to disk once for every task that receives it. Here such rows are stored once,
in packed blocks, and a nested-loop join streams them one block at a time against each task's own
block. Disk usage then depends only on the row count, and each task controls what it keeps in memory.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starfold.functions.seeded import hash_bucket
from starfold.operators.tiles import ColumnArrays

BLOCK_COLUMN = "block_no"
PACKED_CHUNK_SCHEMA = f"{BLOCK_COLUMN} int, packed binary"
# Approximate limit on the rows that a task buffers before splitting them by block.
MAX_ROWS_PER_CHUNK = 1_000_000


def packed(table: pa.Table, compression: str | None = "zstd") -> bytes:
    """Serialize a table to Arrow IPC stream bytes."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpacked(value: pa.Scalar) -> pa.Table:
    """Deserialize a table that was serialized by `packed`."""
    return pa.ipc.open_stream(
        value.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def split_by_column(table: pa.Table, column: str) -> Iterator[tuple[int, pa.Table]]:
    """Group a table by an integer column, yielding each key and its rows without that column."""
    values = table[column].to_numpy()
    keys, sizes = np.unique(values, return_counts=True)
    sorted_table = table.drop_columns(column).take(np.argsort(values, kind="stable"))
    for key, end, size in zip(
        keys.tolist(), np.cumsum(sizes).tolist(), sizes.tolist(), strict=True
    ):
        yield key, sorted_table.slice(end - size, size)


def map_partition_rows(
    df: DataFrame,
    func: Callable[
        [Iterator[tuple[pa.Scalar, ...]]], Iterable[ColumnArrays | pa.Table]
    ],
    schema_ddl: str,
) -> DataFrame:
    """Call ``func`` once per partition with a row iterator and stream its results. Intended for a few large rows."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            yield from pa.table(result).select(arrow_schema.names).cast(
                arrow_schema
            ).to_batches()

    return df.mapInArrow(process_partition, schema)


def _buffer_batches(
    batches: Iterator[pa.RecordBatch], rows_at_once: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= rows_at_once:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _pack_batches(
    rows_at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _buffer_batches(batches, rows_at_once):
        block_ids, chunks = zip(*split_by_column(table, BLOCK_COLUMN), strict=True)
        yield pa.record_batch(
            [pa.array(block_ids, pa.int32()), pa.array(map(packed, chunks))],
            [BLOCK_COLUMN, "packed"],
        )


def pack_chunks(df: DataFrame, rows_at_once: int = MAX_ROWS_PER_CHUNK) -> DataFrame:
    """Serialize rows into ``packed`` chunks by ``block_no``, without a shuffle. A block may span many chunks."""
    return df.mapInArrow(partial(_pack_batches, rows_at_once), PACKED_CHUNK_SCHEMA)


def map_blocks(
    df: DataFrame,
    num_blocks: int,
    func: Callable[[int, pa.Table], Iterable[ColumnArrays]],
    schema_ddl: str,
) -> DataFrame:
    """Call ``func`` with the ID and rows of each non-empty block, using one task per block.

    Every row must have a ``block_no`` below ``num_blocks``, and the caller must bound the block size.
    Rows are packed before the shuffle, so Spark does not need to sort or spill them.
    """

    def process_block(
        packed_chunks: Iterator[tuple[pa.Scalar, ...]],
    ) -> Iterable[ColumnArrays]:
        chunks = [
            (block_id.as_py(), unpacked(chunk)) for block_id, chunk in packed_chunks
        ]
        return (
            func(chunks[0][0], pa.concat_tables(chunk for _, chunk in chunks))
            if chunks
            else []
        )

    return map_partition_rows(
        pack_chunks(df).repartitionById(max(num_blocks, 1), BLOCK_COLUMN),
        process_block,
        schema_ddl,
    )


def pack_blocks(
    df: DataFrame, num_blocks: int, compression: str | None = "zstd"
) -> DataFrame:
    """Serialize the rows of each ``block_no`` into a single ``packed`` value, with one partition per block."""
    return map_blocks(
        df,
        num_blocks,
        lambda _, table: [{"packed": [packed(table, compression)]}],
        "packed binary",
    )


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, str],
    num_partitions: int | None,
) -> DataFrame:
    """Group by high-cardinality keys and compute the ``sum`` or ``max`` of each column in ``aggregations``.

    Spark's partial aggregation would hold a whole input split in a hash table and spill it, with little reduction.
    If ``num_partitions`` is given, rows are instead pre-aggregated in bounded chunks and packed for the shuffle.
    """
    agg_exprs = [
        call_function(function, col(name)).alias(name)
        for name, function in aggregations.items()
    ]
    native_agg = (
        df.groupBy(*keys).agg(*agg_exprs) if agg_exprs else df.select(*keys).distinct()
    )
    if not num_partitions:
        return native_agg

    def aggregate_table(table: pa.Table) -> pa.Table:
        groups = table.group_by(
            table.drop_columns(list(aggregations)).column_names, use_threads=False
        )
        renames = {
            f"{name}_{function}": name for name, function in aggregations.items()
        }
        return groups.aggregate(list(aggregations.items())).rename_columns(renames)

    def partial_aggregate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _buffer_batches(batches, MAX_ROWS_PER_CHUNK):
            yield from _pack_batches(
                len(table), iter(aggregate_table(table).to_batches())
            )

    def final_aggregate(
        packed_chunks: Iterator[tuple[pa.Scalar, ...]],
    ) -> list[pa.Table]:
        chunks = [unpacked(chunk) for _, chunk in packed_chunks]
        return [aggregate_table(pa.concat_tables(chunks))] if chunks else []

    bucketed = df.select(
        hash_bucket(struct(*keys), num_partitions).alias(BLOCK_COLUMN),
        *keys,
        *aggregations,
    )
    shuffled = bucketed.mapInArrow(
        partial_aggregate, PACKED_CHUNK_SCHEMA
    ).repartitionById(num_partitions, BLOCK_COLUMN)
    return map_partition_rows(
        shuffled, final_aggregate, native_agg.schema.toNullable().toDDL()
    )


def map_side_join_blocks(
    build_df: DataFrame,
    stream_df: DataFrame,
    key: str,
    func: Callable[
        [Iterator[tuple[pa.Scalar, ...]]], Iterable[ColumnArrays | pa.Table]
    ],
    schema_ddl: str,
) -> DataFrame:
    """Join two DataFrames of ``packed`` blocks on ``key`` without a shuffle, in one task per ``build_df`` partition.

    ``func`` receives the task's matches in arbitrary order, as (key, build block, stream block) tuples.
    ``stream_df`` must be materialized, because every task reads it.
    """
    stream_side = stream_df.select(key, "packed").toDF(key, "passing").coalesce(1)
    build_side = build_df.select(key, "packed").toDF(key, "resident")
    # Spark streams the left side of this join and buffers the right side.
    matches = stream_side.join(build_side.hint("shuffle_replicate_nl"), key)
    return map_partition_rows(
        matches.select(key, "resident", "passing"), func, schema_ddl
    )
