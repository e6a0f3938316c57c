"""Byte-level BPE implemented as a tree reduction.

Token sequences form a monoid: joining the encodings of two byte strings gives the encoding of
their concatenation. So each piece of text is split in half and encoded recursively, and the halves
are joined by re-encoding only a window around their boundary. Halves and windows recur across words
and are cached, and a piece of any length is encoded in near-linear time.

The join is exact. A sequence is the encoding of its bytes if and only if the same holds for every
pair of adjacent tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Pairs
entirely inside or outside a window already satisfy this. So the window grows until the two pairs
that span its edges encode to themselves, at which point no token outside it can change.

Encoding and decoding each take a single pass with no shuffle.
"""

import base64
import heapq
import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from lakeprep.functions.columns import column
from lakeprep.llm.batches import (
    BatchFunction,
    BoundedCache,
    to_utf8_bytes,
    with_computed_columns,
)

# Pre-tokenizes into contractions, words, numbers, symbols and whitespace. No token spans a split.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LEAF_BYTES = 4
# Size limit for caching, in bytes for halves and in tokens for windows.
_CACHE_THRESHOLD = 16
_FAN_IN = 1024

Tokens = tuple[int, ...]


@dataclass(frozen=True)
class Vocabulary:
    """Token ids, which are also the merge ranks, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )


def read_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Read a file of base64 tokens and ranks from ``directory`` (default: ``$TOKENIZER_DIR``)."""
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], filename)
        .read_bytes()
        .splitlines()
    )
    entries = (line.split() for line in lines if line)
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in entries})


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Tokenize each text and return the ``keep`` columns (default: all) plus ``token_ids``.

    Null and empty texts produce no tokens, and there are no special tokens. Texts are never
    truncated, duplicate rows are encoded identically, and empty input produces empty output.
    """
    ranks_bc = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    pattern = vocabulary.pattern

    def setup() -> BatchFunction:
        encode_batch = _make_encoder(ranks_bc.value, pattern)
        return lambda texts: [encode_batch(texts)]

    return with_computed_columns(
        docs, to_utf8_bytes(text_col), "token_ids array<int>", setup, keep
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column; null for null input or any unknown id."""
    ranks_bc = df.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    def setup() -> BatchFunction:
        decode_batch = _make_decoder(ranks_bc.value)
        return lambda id_lists: [decode_batch(id_lists)]

    return with_computed_columns(df, column(ids_col), "decoded binary", setup)


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Combine ``encode`` and ``decode``, using one Python worker per task instead of two."""
    ranks_bc = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    pattern = vocabulary.pattern

    def setup() -> BatchFunction:
        encode_batch = _make_encoder(ranks_bc.value, pattern)
        decode_batch = _make_decoder(ranks_bc.value)
        return lambda texts: [ids := encode_batch(texts), decode_batch(ids)]

    return with_computed_columns(
        docs,
        to_utf8_bytes(text_col),
        "token_ids array<int>, decoded binary",
        setup,
        keep,
    )


def _make_encoder(
    ranks: dict[bytes, int], pattern: str
) -> Callable[[pa.Array], pa.Array]:
    pretokenize = regex.compile(pattern).findall
    encode_piece = TreeEncoder(ranks).packed_ids

    def encode_batch(texts: pa.Array) -> pa.Array:
        pretokenized = (
            pretokenize(text.decode(errors="replace")) for text in texts.to_pylist()
        )
        packed = [b"".join(map(encode_piece, pieces)) for pieces in pretokenized]
        offsets = (np.cumsum([0, *map(len, packed)]) // 4).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    return encode_batch


def _make_decoder(ranks: dict[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    id_to_token = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        decoded = _tree_concat(tokens.take(pc.if_else(in_range, ids, None)), counts)
        return pc.if_else(id_lists.is_valid(), decoded, None)

    return decode_batch


def _tree_concat(nodes: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate each row's ``counts`` nodes level by level until one value per row remains."""
    while (counts != 1).any():
        parent_counts = np.maximum(1, -(-counts // _FAN_IN))
        parent_indices = np.arange(parent_counts.sum()) - np.repeat(
            np.cumsum(parent_counts) - parent_counts, parent_counts
        )
        starts = (
            np.repeat(np.cumsum(counts) - counts, parent_counts)
            + parent_indices * _FAN_IN
        )
        children = pa.ListArray.from_arrays(
            np.append(starts, len(nodes)).astype(np.int32), nodes
        )
        nodes = pc.binary_join(children, pa.scalar(b""))
        counts = parent_counts
    return nodes


class TreeEncoder:
    """A per-task BPE encoder for pre-tokenized pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.packed_ids = BoundedCache(self._packed_ids, 500_000).__getitem__
        self._bytes_of = {rank: token for token, rank in ranks.items()}.__getitem__
        self._halves = BoundedCache(self.tokens, 250_000)
        self._windows = BoundedCache(self._encoded_again, 250_000)

    def tokens(self, data: bytes) -> Tokens:
        """Encode ``data`` recursively, with the same result as applying merges in rank order."""
        if len(data) <= _LEAF_BYTES:
            return self._merged(data)
        middle = len(data) // 2
        encode_half = (
            self._halves.__getitem__ if middle <= _CACHE_THRESHOLD else self.tokens
        )
        return self.join(encode_half(data[:middle]), encode_half(data[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine the encodings of two byte strings into the encoding of their concatenation."""
        cache, n_left, n_right = self._windows, 1, 1
        while True:
            boundary = left[-n_left:] + right[:n_right]
            window = (
                cache[boundary]
                if len(boundary) <= _CACHE_THRESHOLD
                else self._encoded_again(boundary)
            )
            if window == boundary:
                return left + right
            prefix, suffix = left[:-n_left], right[n_right:]
            left_stable = not prefix or cache[pair := (prefix[-1], window[0])] == pair
            right_stable = not suffix or cache[pair := (window[-1], suffix[0])] == pair
            if left_stable and right_stable:
                return prefix + window + suffix
            n_left = n_left if left_stable else 2 * n_left
            n_right = n_right if right_stable else 2 * n_right

    def _packed_ids(self, piece: str) -> bytes:
        data = piece.encode()
        # A piece in the vocabulary maps directly to its id, even if no merge sequence produces it.
        tokens = (self.ranks[data],) if data in self.ranks else self.tokens(data)
        return array("i", tokens).tobytes()

    def _encoded_again(self, tokens: Tokens) -> Tokens:
        return self._merged(b"".join(map(self._bytes_of, tokens)))

    def _merged(self, data: bytes) -> Tokens:
        """Merge the lowest-ranked adjacent pair, leftmost on ties, until no merge applies."""
        size, get_rank = len(data), self.ranks.get
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        pairs = ((get_rank(data[i : i + 2]), i, i + 2) for i in range(size - 1))
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not 0 < middle < size or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            prev_start = prev_starts[start]
            if prev_start >= 0 and (rank := get_rank(data[prev_start:end])) is not None:
                heapq.heappush(heap, (rank, prev_start, end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, ends[end]))
        return tuple(
            [get_rank(data[start:end]) for start, end in enumerate(ends) if end]
        )
