"""Byte-level BPE encoding and decoding by tree reduction.

Encodings form a monoid: the encoding of a concatenation can be computed from the encodings of its two halves. Each
pre-tokenized piece is split recursively down to a few bytes, and adjacent encodings are joined bottom-up. These spans
repeat far more often than whole words, so they cache well, and very long pieces avoid a quadratic merge loop.

The join relies on a result by Berglund and van der Merwe (2023): a token sequence is the encoding of its bytes if and
only if every adjacent pair is the encoding of its own bytes. This holds because the first merge to cross a token
boundary in the full sequence would also occur in that pair alone. A join therefore re-encodes a window around the
boundary and expands it until both ends form valid pairs with the tokens outside, which proves those are unaffected.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import struct
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Standard pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LEAF_BYTES = 4
_LEAF_TOKENS = 4096

# Per-task cache limits: whole pieces, spans (halves and windows), and the longest span whose halves are cached.
_PIECE_CACHE_SIZE = 340_000
_SPAN_CACHE_SIZE = 170_000
_MAX_CACHED_BYTES = 64

Tokens = tuple[bytes, ...]


class ByteBpe:
    """Byte-level BPE tokenizer defined by token ranks. Its methods build column expressions and need no shuffle."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.pattern = pattern

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a tokenizer from a local file with one base64 token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2])
            },
            pattern,
        )

    def encode(self, text: Column) -> Column:
        """Encode text as an `array<int>` of token ids, encoding each pattern match separately.

        There are no special tokens. Null or empty text produces an empty array.
        """

        def encode(texts: pa.Array) -> pa.Array:
            return self._encoded(texts)

        return arrow_udf(encode, "array<int>")(text)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. A null array yields empty bytes; one with a null or unknown id yields null."""

        def decode(id_lists: pa.Array) -> pa.Array:
            return pa.array(self._decoded(id_lists), pa.binary())

        return arrow_udf(decode, "binary")(ids)

    def round_trip(self, text: Column, with_ids: bool = True) -> Column:
        """Encode and decode in one pass, into a struct of `token_ids`, `n_tokens`, `ids_sha256` and `decoded_sha256`.

        The ids are hashed as little-endian 32-bit integers. `token_ids` is included only if `with_ids` is true.
        """

        def round_trip(texts: pa.Array) -> pa.Array:
            id_lists = self._encoded(texts)
            fields = ({"token_ids": id_lists} if with_ids else {}) | {
                "n_tokens": id_lists.value_lengths().cast(pa.int64()),
                "ids_sha256": [
                    hashlib.sha256(ids.values.to_numpy()).hexdigest()
                    for ids in id_lists
                ],
                "decoded_sha256": [
                    hashlib.sha256(decoded).hexdigest()
                    for decoded in self._decoded(id_lists)
                ],
            }
            return pa.record_batch(fields).to_struct_array()

        ddl = (
            "token_ids array<int>, " * with_ids
            + "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
        )
        return arrow_udf(round_trip, ddl)(text)

    def _encoded(self, texts: pa.Array) -> pa.ListArray:
        pretokenize = partial(regex.compile(self.pattern).findall, concurrent=False)
        ids, offsets = bytearray(), [0]
        with _piece_encoder(self.ranks) as encode_piece:
            for text in texts:
                ids += b"".join(map(encode_piece, pretokenize(text.as_py() or "")))
                offsets.append(len(ids) // 4)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(ids, "<i4"))

    def _decoded(self, id_lists: pa.Array) -> Iterator[bytes | None]:
        token_by_rank = {rank: token for token, rank in self.ranks.items()}
        vocabulary = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )
        for ids in id_lists:
            try:
                yield _decode_ids(ids.values, vocabulary) if ids.is_valid else b""
            except IndexError:
                yield None


def join(
    left: Tokens, right: Tokens, encode_window: Callable[[bytes], Tokens]
) -> Tokens:
    """Combine two encodings into the encoding of their concatenation. `encode_window` encodes bytes from scratch."""

    def is_valid_pair(first: bytes, second: bytes) -> bool:
        return encode_window(first + second) == (first, second)

    if not left or not right or is_valid_pair(left[-1], right[0]):
        return left + right
    n_left = n_right = 1
    while True:
        window = encode_window(b"".join(left[-n_left:] + right[:n_right]))
        left_valid = n_left >= len(left) or is_valid_pair(left[-n_left - 1], window[0])
        right_valid = n_right >= len(right) or is_valid_pair(window[-1], right[n_right])
        if left_valid and right_valid:
            return left[:-n_left] + window + right[n_right:]
        n_left = n_left if left_valid else 2 * n_left
        n_right = n_right if right_valid else 2 * n_right


def merge_by_rank(data: bytes, ranks: Mapping[bytes, int]) -> Tokens:
    """Split `data` into single bytes and repeatedly merge the lowest-ranked adjacent pair, leftmost first on ties."""
    size = len(data)
    # Tokens are indexed by start offset. An end offset of 0 marks a token merged into its predecessor.
    token_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = []

    def push_candidate(start: int, middle: int) -> None:
        if (
            start >= 0
            and middle < size
            and (rank := ranks.get(data[start : token_ends[middle]])) is not None
        ):
            heapq.heappush(heap, (rank, start, middle, token_ends[middle]))

    for start in range(size - 1):
        push_candidate(start, start + 1)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if token_ends[start] == middle and token_ends[middle] == end:
            token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
            push_candidate(prev_starts[start], start)
            push_candidate(start, end)
    return tuple([data[start:end] for start, end in enumerate(token_ends) if end])


class _BoundedCache(dict):
    """Memoization cache that evicts all entries when full, which keeps hits as fast as a plain dict lookup."""

    def __init__(self, compute: Callable, capacity: int) -> None:
        self.compute = compute
        self.capacity = capacity

    def __missing__(self, key: object) -> object:
        if len(self) >= self.capacity:
            self.clear()
        result = self[key] = self.compute(key)
        return result


@contextmanager
def _piece_encoder(ranks: Mapping[bytes, int]) -> Iterator[Callable[[str], bytes]]:
    """Yield a memoized function that encodes one piece of text as packed ids. Its caches are cleared on exit."""
    interned_tokens = {token: token for token in ranks}

    def encode_window(data: bytes) -> Tokens:
        return tuple(map(interned_tokens.get, merge_by_rank(data, ranks)))

    def encode_span(data: bytes) -> Tokens:
        if len(data) <= _LEAF_BYTES:
            return window_cache[data]
        encode_half = (
            span_cache.__getitem__ if len(data) <= _MAX_CACHED_BYTES else encode_span
        )
        middle = len(data) // 2
        return join(
            encode_half(data[:middle]),
            encode_half(data[middle:]),
            window_cache.__getitem__,
        )

    def encode_piece(piece: str) -> bytes:
        data = piece.encode()
        tokens = (data,) if data in ranks else encode_span(data)
        return struct.pack(f"<{len(tokens)}i", *map(ranks.get, tokens))

    window_cache = _BoundedCache(encode_window, _SPAN_CACHE_SIZE)
    span_cache = _BoundedCache(encode_span, _SPAN_CACHE_SIZE)
    piece_cache = _BoundedCache(encode_piece, _PIECE_CACHE_SIZE)
    try:
        yield piece_cache.__getitem__
    finally:
        for cache in (window_cache, span_cache, piece_cache):
            cache.clear()


def _decode_ids(ids: pa.Array, vocabulary: pa.Array) -> bytes:
    """Decode ids to bytes, recursively splitting long inputs in half. Raises IndexError for a null or unknown id."""
    if len(ids) > _LEAF_TOKENS:
        middle = len(ids) // 2
        return _decode_ids(ids[:middle], vocabulary) + _decode_ids(
            ids[middle:], vocabulary
        )
    tokens = vocabulary.take(ids)
    if tokens.null_count:
        raise IndexError("no such token")
    return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
