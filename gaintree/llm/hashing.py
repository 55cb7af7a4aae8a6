"""Vectorized word and n-gram hashing for batches of texts, run on executors."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in chunks of about this size to bound task memory and improve CPU cache locality.
CHUNK_BYTES = 1 << 19
MAX_CHUNK_TEXTS = 1 << 11

_BYTES = bytes(range(256))

# `bytes.translate` tables that lowercase ASCII letters and map word separators to spaces.
WHITESPACE_SPLIT_TABLE = bytes(
    32 if 9 <= byte <= 13 else byte for byte in _BYTES.lower()
)
PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in _BYTES.lower()
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# BYTE_MASKS[n] keeps the first n bytes of a little-endian integer.
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, as flattened arrays. `heads` holds each word's first eight bytes."""

    hashes: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def extend(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of its next element."""
    return mix64(hashes * GOLDEN_GAMMA + next_hashes)


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return each item's segment index, given contiguous segments of lengths `counts`."""
    return np.repeat(np.arange(len(counts)), counts)


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return each item's position within its segment, given contiguous segments of lengths `counts`."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of `texts` of about `CHUNK_BYTES` each. An oversized text gets its own slice."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + CHUNK_BYTES // MAX_CHUNK_TEXTS
    )
    ends = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + CHUNK_BYTES)),
        )
        yield slice(start, stop)
        start = stop


def split_words(
    texts: pa.Array, split_table: bytes = WHITESPACE_SPLIT_TABLE
) -> TokenizedTexts:
    """Split texts into words and hash each word. Null texts produce no words."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    joined = b" ".join([b"", *encoded, b" " * 8]).translate(split_table)
    in_word = np.frombuffer(joined, np.uint8) != 32
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    text_ends = np.cumsum([len(text) + 1 for text in encoded], dtype=np.int64)

    # Read words in 8-byte lanes. Most words fit in a single lane.
    lane_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)
    prefixes = lane_view[starts] & BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes) + lengths.astype(np.uint64) * GOLDEN_GAMMA
    if len(long_idx := np.flatnonzero(lengths > 8)):
        n_lanes = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_lanes)
        offset = 8 * (segment_positions(n_lanes) + 1)
        lanes = (
            lane_view[starts[word_idx] + offset]
            & BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        hashes[long_idx] += np.add.reduceat(
            extend(mix64(lanes), offset.astype(np.uint64)), np.cumsum(n_lanes) - n_lanes
        )
    return TokenizedTexts(
        hashes,
        prefixes,
        lengths,
        np.diff(np.searchsorted(starts, text_ends), prepend=0),
    )


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the sum of the integer values for each key."""
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(group_ids, values, len(unique_keys)).astype(
        np.int64
    )


def find_in_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search for `keys` and return the indexes of the matches in `keys` and in `sorted_values`."""
    positions = np.searchsorted(sorted_values, keys)
    in_bounds = np.flatnonzero(positions < len(sorted_values))
    matched = in_bounds[sorted_values[positions[in_bounds]] == keys[in_bounds]]
    return matched, positions[matched]
