"""Byte-level BPE encoding (longest match with backtracking) and decoding.

Merging by rank produces the unique token sequence in which every adjacent pair is compatible, meaning
that re-encoding the pair's concatenated bytes yields the same two tokens. The encoder therefore takes
the longest token compatible with the previous one and backtracks at dead ends. Only one compatible
sequence can reach a given position, so each position is abandoned at most once and encoding time is
linear in the length of a piece.

Bytes are represented as Latin-1 characters because the Aho-Corasick automaton operates on strings.
"""

import base64
import os
from array import array
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starfold.llm.batches import Ragged, sizes_to_offsets, with_batched_column
from starfold.llm.words import utf8_bytes

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Size limits for each per-task cache. Longer keys are not cached.
CACHE_MAX_ENTRIES = 340_000
CACHE_MAX_KEY_LENGTH = 48

_CHUNK_BYTES = 1 << 20
_ID_BYTES = 4
_NO_MERGE_RANK = 1 << 30


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token (bytes decoded as Latin-1) to rank. A token's rank is also its id."""

    ranks: dict[str, int]

    def __post_init__(self):
        if not all(chr(byte) in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a file of ``<base64 token> <rank>`` lines, by default the multilingual one in ``$TOKENIZER_DIR``.

        The ranks are serialized with the tasks, so executors do not need access to the file.
        """
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
        )
        entries = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls(
            {
                base64.b64decode(token).decode("latin-1"): int(rank)
                for token, rank in entries
            }
        )


class _BoundedCache(dict):
    """Memoizes a subclass's ``compute``. A hit is a plain dict lookup, and the cache is cleared when full."""

    def __missing__(self, key: bytes | tuple):
        result = self.compute(key)
        if len(self) >= CACHE_MAX_ENTRIES:
            self.clear()
        if len(key) <= CACHE_MAX_KEY_LENGTH:
            self[key] = result
        return result


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space adjacent to a visible ASCII character, where ``SPLIT_PATTERN`` always splits too.

    Returns the chunks and their offsets: the index of each text's first chunk, followed by the chunk count.
    """
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    text_offsets = sizes_to_offsets(np.asarray(pc.binary_length(texts)))
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return chunks, np.searchsorted(boundaries, text_offsets)


class _TokenCompatibilityCache(_BoundedCache):
    """Caches whether re-encoding a token pair yields the same pair. An empty token marks the start of a piece."""

    def __init__(self, ranks: dict[str, int]):
        super().__init__()
        self.ranks = ranks

    def compute(self, pair: tuple[str, str]) -> bool:
        get_rank = self.ranks.get
        parts = list("".join(pair))
        merge_ranks = [
            get_rank(left + right, _NO_MERGE_RANK) for left, right in pairwise(parts)
        ]
        while merge_ranks and (min_rank := min(merge_ranks)) < _NO_MERGE_RANK:
            i = merge_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del merge_ranks[i]
            if i:
                merge_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _NO_MERGE_RANK)
            if i < len(merge_ranks):
                merge_ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_MERGE_RANK)
        return tuple(parts) == (pair if pair[0] else pair[1:])


class BacktrackingEncoder:
    """Encodes the bytes of one pre-tokenized piece as token ids packed into 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self.ranks = vocabulary.ranks
        self.reach = max(map(len, self.ranks))
        self.automaton = ahocorasick.Automaton()
        # Each automaton node stores all tokens that are prefixes of its path, longest first.
        for token in sorted(self.ranks, key=len):
            matches = ()
            for length in range(1, len(token) + 1):
                matches = self.automaton.get(token[:length], matches)
                self.automaton.add_word(
                    token[:length],
                    matches if length < len(token) else (token, *matches),
                )
        self.compatible = _TokenCompatibilityCache(self.ranks)

    def __call__(self, piece: bytes) -> bytes:
        symbols = piece.decode("latin-1")
        tokens = [symbols] if symbols in self.ranks else self._tokens(symbols)
        return array("i", map(self.ranks.__getitem__, tokens)).tobytes()

    def _tokens(self, symbols: str) -> list[str]:
        automaton = self.automaton
        compatible = self.compatible
        tokens, candidate_stack, position = [""], [], 0
        while position < len(symbols):
            if len(candidate_stack) < len(tokens):
                lookahead = symbols[position : position + self.reach]
                candidate_stack.append(
                    iter(
                        automaton.get(lookahead[: automaton.longest_prefix(lookahead)])
                    )
                )
            for token in candidate_stack[-1]:
                if compatible[tokens[-1], token]:
                    tokens.append(token)
                    position += len(token)
                    break
            else:
                candidate_stack.pop()
                position -= len(tokens.pop())
        return tokens[1:]


class _ChunkIdCache(_BoundedCache):
    """Caches packed token ids for chunks and their pieces. ``SPLIT_PATTERN`` never splits a piece further."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.backtrack = BacktrackingEncoder(vocabulary)

    def compute(self, chunk: bytes) -> bytes:
        pieces = self.split(chunk.decode(errors="replace"))
        if len(pieces) == 1:
            return self.backtrack(pieces[0].encode())
        return b"".join([self[piece.encode()] for piece in pieces])


class Encoder:
    """Encodes UTF-8 texts as lists of token ids. Chunks are deduplicated before being tokenized in Python."""

    def __init__(self, vocabulary: Vocabulary):
        self.stretch_ids = _ChunkIdCache(vocabulary)

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunks, chunk_offsets = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        packed_ids = list(
            map(
                self.stretch_ids.__getitem__,
                dict_encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        ids_per_chunk = pa.array(packed_ids, pa.large_binary()).take(
            dict_encoded.indices
        )
        offsets = sizes_to_offsets(
            np.asarray(pc.binary_length(ids_per_chunk)) // _ID_BYTES
        )
        return Ragged(
            np.frombuffer(ids_per_chunk.buffers()[2], np.int32, offsets[-1]),
            offsets[chunk_offsets],
        ).to_arrow()


class Decoder:
    """Decodes lists of token ids to bytes, returning null for a list that is null or contains an unknown id."""

    def __init__(self, vocabulary: Vocabulary):
        tokens_by_rank = {
            rank: token.encode("latin-1") for token, rank in vocabulary.ranks.items()
        }
        self.unknown = max(tokens_by_rank) + 1
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(self.unknown + 1)), pa.binary()
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = np.asarray(id_lists.flatten().fill_null(self.unknown))
        tokens = self.tokens.take(
            np.where((ids < 0) | (ids > self.unknown), self.unknown, ids)
        )
        offsets = pa.array(
            sizes_to_offsets(np.asarray(id_lists.value_lengths().fill_null(0))),
            pa.int32(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without truncation, special tokens or a shuffle.

    Null or empty text produces no ids, and invalid UTF-8 is replaced with U+FFFD. Merges of equal rank
    are applied left to right. Rows are encoded independently, including duplicates. An existing
    ``token_ids`` column is overwritten and other columns pass through. Empty input gives an empty result.
    """
    return with_batched_column(
        docs,
        "token_ids",
        "array<int>",
        utf8_bytes("text"),
        lambda: Encoder(vocabulary),
        _CHUNK_BYTES,
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which is null if any id is null or unknown.

    An empty list decodes to empty bytes, and lists are never truncated. Rows are decoded independently,
    including duplicates. An existing ``decoded`` column is overwritten and other columns pass through.
    Empty input gives an empty result.
    """
    return with_batched_column(
        df, "decoded", "binary", col("token_ids"), lambda: Decoder(vocabulary)
    )
