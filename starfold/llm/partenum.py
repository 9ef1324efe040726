"""PartEnum signatures: sets that meet a Jaccard similarity threshold are guaranteed to share a signature.

Based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006). Sets are bucketed into
size bands bounded by powers of two, and each pair is compared in the band of its smaller set. Within
a band, the threshold bounds the size of the pair's symmetric difference.

For each band, the hash range is split into partitions of three parts each. Every combination of two
parts of a partition yields a signature: a hash of the set's elements in those parts. One differing
element in a partition changes two of its signatures, and it takes a second to change the third.
The partition count is more than half the maximum number of differences, so some signatures always match.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column

from starfold.llm.batches import Ragged, expand_run_indices, sizes_to_offsets
from starfold.llm.words import mix64

Counts = TypeVar("Counts", np.ndarray, Column)

# Any value above 0.5 is safe. The extra margin makes similar sets share many signatures instead of
# one, which lets a join skip each set's most frequent signatures.
PARTITIONS_PER_DIFFERENCE = 0.6

_NUM_PARTS = 3
_PART_COMBINATIONS = tuple(combinations(range(_NUM_PARTS), _NUM_PARTS - 1))


class BandSignatures(NamedTuple):
    """Signatures per (set, band). Any similar set compared in that band shares at least ``needed`` of them."""

    set_no: np.ndarray
    bands_down: np.ndarray
    needed: np.ndarray
    signatures: Ragged


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the exponent of the smallest power of two greater than or equal to each size."""
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)


@dataclass(frozen=True)
class PartEnum:
    """The signature scheme for a Jaccard similarity ``threshold`` in (0, 1]."""

    threshold: Fraction

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"The similarity threshold must be above 0 and at most 1, not {self.threshold}."
            )

    def are_similar(self, overlap: Counts, size_sums: Counts) -> Counts:
        """Check whether pairs with ``overlap`` shared elements meet the threshold, using exact arithmetic."""
        return (
            overlap * self.threshold.denominator
            >= (size_sums - overlap) * self.threshold.numerator
        )

    def sign(self, sets: Ragged) -> BandSignatures:
        """Compute each set's signatures for its own band and every lower band that could contain a similar set.

        Set elements must be uniformly distributed hashes.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        own_band = _size_band(sets.sizes)
        set_idx, band_offset = expand_run_indices(
            own_band - _size_band(-(-sets.sizes * numerator // denominator)) + 1
        )
        band = own_band[set_idx] - band_offset
        sizes = sets.sizes[set_idx]
        band_max_diffs = (1 << band) * (denominator - numerator) // numerator
        num_partitions = np.ceil(
            (band_max_diffs + 1) * PARTITIONS_PER_DIFFERENCE
        ).astype(np.int64)
        max_diffs = np.minimum(
            band_max_diffs, sizes * (denominator - numerator) // numerator
        )
        min_shared = (
            len(_PART_COMBINATIONS) * num_partitions
            - max_diffs
            - np.minimum(max_diffs, num_partitions)
        )
        entry_idx, position = expand_run_indices(sizes)
        elements = Ragged(
            sets.values.view(np.uint64)[sets.offsets[set_idx][entry_idx] + position],
            sizes_to_offsets(sizes),
        )
        return BandSignatures(
            set_idx,
            band_offset,
            min_shared,
            _compute_signatures(elements, band, num_partitions * (sizes > 0)),
        )


def _compute_signatures(
    sets: Ragged, band: np.ndarray, num_partitions: np.ndarray
) -> Ragged:
    part_offsets = sizes_to_offsets(num_partitions * _NUM_PARTS)
    part_idx = (sets.values >> 32) * np.repeat(
        num_partitions * _NUM_PARTS, sets.sizes
    ).view(np.uint64) >> 32
    part_sums = np.zeros(part_offsets[-1], np.uint64)
    np.add.at(
        part_sums,
        np.repeat(part_offsets[:-1], sets.sizes) + part_idx.view(np.int64),
        sets.values,
    )
    pair_sums = np.stack(
        [
            part_sums[i::_NUM_PARTS] + part_sums[j::_NUM_PARTS]
            for i, j in _PART_COMBINATIONS
        ],
        axis=1,
    ).ravel()
    set_idx, signature_idx = expand_run_indices(
        num_partitions * len(_PART_COMBINATIONS)
    )
    return Ragged(
        mix64(pair_sums + mix64(signature_idx * 64 + band[set_idx])),
        sizes_to_offsets(num_partitions * len(_PART_COMBINATIONS)),
    )
