"""Distributed duplicate hash detection using a Golomb-coded fingerprint exchange.

Based on Sanders, Schlag and Müller, "Communication Efficient Algorithms for Fundamental Big Data
Problems" (2013). Hashes are truncated to fingerprints, which are range-partitioned across owners.
Each sender sorts its fingerprints and sends every owner the delta-encoded values in its range, at about
two bytes per fingerprint. The owner responds with a bitmap flagging those it received more than once.

A sender sends each fingerprint at most twice, so a hot hash does not overload its owner.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, StructType

from starfold.llm.batches import (
    Ragged,
    expand_run_indices,
    limit_arrow_batch_size,
    sizes_to_offsets,
    slices,
)
from starfold.session import shuffle_partitions
from starfold.sources.storage import frees_scratch, materialize

# Approximate number of fingerprints that a sender sorts, and an owner compares, at a time.
FINGERPRINTS_PER_BLOCK = 1 << 19
FINGERPRINTS_PER_OWNER = 1 << 20
# Ratio of the fingerprint range to the fingerprint count. The false positive rate is about 1 / SPARSITY_FACTOR.
SPARSITY_FACTOR = 256

_CODEC_CHUNK_SIZE = 1 << 16
# Sentinel owner id for the row that holds a sender's local state.
_LOCAL_OWNER_ID = -1


class HashingSpec(NamedTuple):
    """A batch function that produces ``hashes``, and its schema. It runs in the sender to save a Python worker."""

    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    schema: StructType


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = sizes_to_offsets(lengths).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _leading_bits_mask(bit_counts: np.ndarray, byte_lengths: np.ndarray) -> np.ndarray:
    """Return a mask over concatenated byte strings that selects the first ``bit_counts[i]`` bits of string ``i``."""
    return np.repeat(
        np.tile([True, False], len(bit_counts)),
        np.column_stack([bit_counts, 8 * byte_lengths - bit_counts]).ravel(),
    )


def golomb_encode(messages: Ragged) -> pa.Array:
    """Golomb-encode the deltas of sorted integer lists in one pass. Lists must be non-empty, with values below 2**56.

    Each list's divisor is the optimal divisor rounded down to a power of two. Its encoding is one byte
    holding the remainder bit width, then all remainders, then all quotients in unary.
    """
    (values, offsets), sizes = messages, messages.sizes
    message_widths = np.log2(
        np.maximum(values[offsets[1:] - 1] / sizes * math.log(2), 1)
    ).astype(np.int64)
    message_idx, positions = expand_run_indices(sizes)
    deltas = values - np.roll(values, 1) * (positions > 0)
    value_widths = message_widths[message_idx]
    unary_ends = sizes_to_offsets((deltas >> value_widths) + 1)
    prefix_bits = 8 + sizes * message_widths
    byte_lengths = (prefix_bits + np.diff(unary_ends[offsets]) + 7) // 8
    start_bits = 8 * sizes_to_offsets(byte_lengths)[:-1]
    words = np.zeros(byte_lengths.sum() // 8 + 2, "<i8")
    for bit_offsets, field in (
        (start_bits, message_widths),
        (
            start_bits[message_idx] + 8 + positions * value_widths,
            deltas & (1 << value_widths) - 1,
        ),
        (
            (start_bits + prefix_bits - unary_ends[offsets[:-1]])[message_idx]
            + unary_ends[1:]
            - 1,
            1,
        ),
    ):
        np.add.at(words, bit_offsets >> 6, field << (bit_offsets & 63))
        np.add.at(words, (bit_offsets >> 6) + 1, field >> 64 - (bit_offsets & 63))
    return _to_binary_array(words, byte_lengths)


def golomb_decode(codes: pa.Array | pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    """Decode the output of `golomb_encode` into one flat array, given the size of each original list."""
    data = b"".join([*codes.to_pylist(), bytes(8)])
    byte_lengths = np.asarray(pc.binary_length(codes))
    octets = np.frombuffer(data, np.uint8)[:-8]
    start_bits = 8 * sizes_to_offsets(byte_lengths)[:-1]
    message_widths, (message_idx, positions) = octets[start_bits >> 3].astype(
        np.int64
    ), expand_run_indices(sizes)
    prefix_bits = 8 + sizes * message_widths
    value_widths = message_widths[message_idx]
    bit_offsets = start_bits[message_idx] + 8 + positions * value_widths
    remainder_sums = sizes_to_offsets(
        np.ndarray(len(octets), "<i8", data, strides=(1,))[bit_offsets >> 3]
        >> (bit_offsets & 7)
        & (1 << value_widths) - 1
    )
    stop_bits = np.flatnonzero(
        np.unpackbits(octets, bitorder="little").view(bool)
        & ~_leading_bits_mask(prefix_bits, byte_lengths)
    )
    quotient_sums = stop_bits - (start_bits + prefix_bits)[message_idx] - positions
    return (
        (quotient_sums << value_widths)
        + remainder_sums[1:]
        - remainder_sums[sizes_to_offsets(sizes)][message_idx]
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered_batches, buffered_size = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        buffered_size += max(len(batch), len(pc.list_flatten(batch["hashes"])))
        if buffered_size >= FINGERPRINTS_PER_BLOCK:
            yield pa.Table.from_batches(buffered_batches)
            buffered_batches, buffered_size = [], 0
    if buffered_size:
        yield pa.Table.from_batches(buffered_batches)


@dataclass(frozen=True)
class _FingerprintExchange:
    owners: int
    owner_range: int

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_idx, block in enumerate(_blocks(batches)):
            yield self._outbox(
                block, (TaskContext.get().partitionId() << 32) + block_idx
            )

    def _outbox(self, block: pa.Table, sender_id: int) -> pa.RecordBatch:
        """Build one message per owner, plus a local state row: the block's rows and each sent fingerprint's row index."""
        hashes = Ragged.from_arrow(block["hashes"])
        fingerprints = hashes.values % (self.owners * self.owner_range)
        order = np.argsort(fingerprints)
        fingerprints = fingerprints[order]
        row_indices = hashes.owners.astype(np.min_scalar_type(len(block)))[order]
        should_send = np.ones(len(fingerprints), bool)
        should_send[2:] = fingerprints[2:] != fingerprints[:-2]
        local_repeats = np.bincount(row_indices[~should_send], minlength=len(block))
        rows = (
            block.drop_columns("hashes")
            .append_column("repeats", pa.array(local_repeats))
            .to_struct_array()
        )
        destinations, fingerprints = np.divmod(
            fingerprints[should_send], self.owner_range
        )
        owner_ids, sizes = np.unique(destinations, return_counts=True)
        messages = Ragged(fingerprints, sizes_to_offsets(sizes)).to_arrow()
        codes = [
            golomb_encode(Ragged.from_arrow(messages[chunk]))
            for chunk in slices(pa.array(sizes), _CODEC_CHUNK_SIZE)
        ]
        return pa.record_batch(
            {
                "sender": np.full(len(owner_ids) + 1, sender_id),
                "owner": np.append(owner_ids, _LOCAL_OWNER_ID),
                "size": np.append(sizes, 0),
                "code": pa.concat_arrays(
                    [*codes, pa.array([row_indices[should_send].tobytes()])]
                ),
                "rows": pa.ListArray.from_arrays(
                    [0] * (len(owner_ids) + 1) + [len(block)], rows.combine_chunks()
                ),
            }
        )


def _build_duplicate_bitmaps(messages: pa.Table) -> pa.Table:
    codes = messages["code"]
    sizes = messages["size"].to_numpy()
    chunks = slices(messages["size"], _CODEC_CHUNK_SIZE)
    fingerprints = np.concatenate(
        [golomb_decode(codes[chunk], sizes[chunk]) for chunk in chunks]
    )
    order = np.argsort(fingerprints)
    fingerprints.sort()
    duplicate_idx = np.flatnonzero(fingerprints[1:] == fingerprints[:-1])
    is_duplicate = np.zeros(len(fingerprints), bool)
    is_duplicate[order[duplicate_idx]] = is_duplicate[order[duplicate_idx + 1]] = True
    byte_lengths = (sizes + 7) // 8
    bits = np.zeros(8 * byte_lengths.sum(), bool)
    bits[_leading_bits_mask(sizes, byte_lengths)] = is_duplicate
    return messages.drop_columns("code").append_column(
        "bitmap", _to_binary_array(np.packbits(bits), byte_lengths)
    )


def _merge_duplicate_counts(kept: pa.Table, answers: pa.Table) -> pa.Table:
    rows = pa.Table.from_struct_array(pc.list_flatten(kept["rows"]))
    answers = answers.sort_by("owner")
    row_indices = np.frombuffer(kept["code"][0].as_py(), np.min_scalar_type(len(rows)))
    sizes = answers["size"].to_numpy()
    bits = np.unpackbits(
        np.frombuffer(b"".join(answers["bitmap"].to_pylist()), np.uint8)
    ).view(bool)
    reported_repeats = np.bincount(
        row_indices[bits[_leading_bits_mask(sizes, (sizes + 7) // 8)]],
        minlength=len(rows),
    )
    return rows.drop_columns("repeats").append_column(
        "repeats", pc.add(rows["repeats"], reported_repeats)
    )


@frees_scratch
def count_repeats(
    rows: DataFrame, expected_hashes: int, hashing: HashingSpec | None = None
) -> DataFrame:
    """Replace each row's ``hashes`` array with ``repeats``, the number of them that occur more than once in the table.

    Never undercounts, and overcounts only when fingerprints collide. Other columns are passed through
    unchanged and should be narrow. ``expected_hashes`` sizes the exchange and can be an estimate.
    Messages are materialized before owners process them, so a task retry cannot change their sender ids.
    """
    hash_batches, schema = hashing or (iter, rows.schema)
    num_owners = max(
        shuffle_partitions(rows.sparkSession),
        math.ceil(expected_hashes / FINGERPRINTS_PER_OWNER),
    )
    exchange = _FingerprintExchange(
        num_owners, (expected_hashes // num_owners + 1) * SPARSITY_FACTOR
    )
    output_schema = (
        StructType([field for field in schema if field.name != "hashes"])
        .add("repeats", "long")
        .toNullable()
    )
    outbox_schema = StructType.fromDDL(
        "sender long, owner long, size long, code binary"
    ).add("rows", ArrayType(output_schema))
    encoded_df = limit_arrow_batch_size(rows).mapInArrow(
        lambda batches: exchange.send(hash_batches(batches)), outbox_schema
    )
    outbox_df = materialize(encoded_df)
    messages_df = outbox_df.filter(col("owner") != _LOCAL_OWNER_ID).drop("rows")
    responses_df = messages_df.groupBy("owner").applyInArrow(
        _build_duplicate_bitmaps, "sender long, owner long, size long, bitmap binary"
    )
    sender_state_df = outbox_df.filter(col("owner") == _LOCAL_OWNER_ID).select(
        "sender", "code", "rows"
    )
    return materialize(
        sender_state_df.groupBy("sender")
        .cogroup(responses_df.groupBy("sender"))
        .applyInArrow(_merge_duplicate_counts, output_schema)
    )
