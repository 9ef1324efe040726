"""Helpers for applying NumPy and Arrow functions to a column in size-bounded batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

BATCH_BYTES = 4 << 20
SLICE_LENGTH = 1 << 19

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_run_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and zero-based position within its run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


class Ragged(NamedTuple):
    """A ragged array of variable-length lists: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list array, which must not contain nulls."""
        return cls(
            np.asarray(pc.list_flatten(lists)),
            sizes_to_offsets(np.asarray(pc.list_value_length(lists))),
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array. Spark has no unsigned types, so uint64 hashes are viewed as int64."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each list."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return each list's distinct values in ascending order, and their counts within that list."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        run_offsets = np.flatnonzero(is_first)
        return Ragged(
            values[run_offsets[:-1]], np.searchsorted(run_offsets, self.offsets)
        ), np.diff(run_offsets)


def slices(lengths: pa.Array, target_length: int = SLICE_LENGTH) -> Iterator[slice]:
    """Group consecutive rows into slices whose lengths sum to about ``target_length``. Rows are never split."""
    starts = sizes_to_offsets(np.asarray(lengths.fill_null(0)))[:-1]
    boundaries = np.flatnonzero(np.diff(starts // target_length, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*boundaries, len(lengths)]))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default suits short rows. With full documents, its buffers exceed the executor memory overhead.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES))
    return df


def with_batched_column(
    df: DataFrame,
    name: str,
    data_type: str,
    input_col: Column,
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    slice_length: int = SLICE_LENGTH,
) -> DataFrame:
    """Add or replace a column by applying an Arrow UDF to slices of a binary or array column.

    Each task calls ``make_transform`` once to create the function applied to each slice. Only
    ``input_col`` is sent from the JVM to Python.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            lengths = (
                pc.list_value_length(batch)
                if pa.types.is_list(batch.type)
                else pc.binary_length(batch)
            )
            yield from (
                transform(batch[row_slice])
                for row_slice in slices(lengths, slice_length)
            )

    # Mark the UDF nondeterministic so that Catalyst does not re-evaluate it in every filter and projection that uses it.
    return limit_arrow_batch_size(df).withColumn(
        name, arrow_udf(compute, data_type).asNondeterministic()(input_col)
    )
