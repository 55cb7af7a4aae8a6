"""A log-frequency Bloom filter (Talbot and Osborne, 2007) in independent shards, as used inside tasks.

A count is quantised to a level on a logarithmic scale, and its key is inserted once for every level up to that. The
count is read back by probing level after level until one is absent. It is never too low by more than the
quantisation, and a false positive raises it by one level.
"""

from __future__ import annotations

import math

import numpy as np

from gaintree.llm.hashing import GOLDEN_GAMMA, mix64

# Each level's counts start this many times higher than the last one's.
QUANTISATION_BASE = 1.5

# An entry sets a few bits of one 64-bit block, so a probe reads memory once. About 1 probe in 90 is falsely positive.
BITS_PER_ENTRY = 12
_BITS_SET_PER_ENTRY = 5


def _compute_level_starts() -> np.ndarray:
    starts = [0, 1]
    while starts[-1] < 2**62:
        starts.append(math.ceil(starts[-1] * QUANTISATION_BASE))
    return np.array(starts)


_LEVEL_STARTS = _compute_level_starts()
_LEVEL_COUNTS = _LEVEL_STARTS[:-1] / 2 + (_LEVEL_STARTS[1:] - 1) / 2


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Shards are equal ranges of the 64-bit keys, so sorted keys are sorted by shard too."""
    return _scale_hashes(keys, np.uint64(n_shards))


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The blocks that hold these positive counts. There are as many as they need, so the error rate is constant."""
    levels = np.searchsorted(_LEVEL_STARTS, counts, side="right") - 1
    blocks = np.zeros(levels.sum() * BITS_PER_ENTRY // 64 + 1, np.uint64)
    level = 1
    while len(keys):
        block, bits = _locate_bits(keys, level, np.uint64(len(blocks)))
        np.bitwise_or.at(blocks, block, bits)
        level += 1
        keys = keys[levels >= level]
        levels = levels[levels >= level]
    return blocks


def read_counts(
    blocks: np.ndarray, shard_starts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """The quantised count of each key. `shard_starts` says where each shard begins and the last one ends."""
    return dequantise_levels(read_levels(blocks, shard_starts, keys))


def dequantise_levels(levels: np.ndarray) -> np.ndarray:
    """The count that each level stands for."""
    return _LEVEL_COUNTS[levels]


def read_levels(
    blocks: np.ndarray, shard_starts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """The number of probes that each key passes, as one byte."""
    shard = get_shard_ids(keys, len(shard_starts) - 1)
    start = shard_starts[shard]
    size = np.diff(shard_starts).astype(np.uint64)[shard]
    levels = np.zeros(len(keys), np.uint8)
    present = np.flatnonzero(size)
    for level in range(1, len(_LEVEL_COUNTS)):
        block, bits = _locate_bits(keys[present], level, size[present])
        present = present[blocks[start[present] + block] & bits == bits]
        if not len(present):
            break
        levels[present] = level
    return levels


def _locate_bits(
    keys: np.ndarray, level: int, n_blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The block of each key at one level, and its bits there."""
    hashes = mix64(keys + np.uint64(level * int(GOLDEN_GAMMA) % 2**64))
    bits = np.zeros(len(keys), np.uint64)
    for shift in range(0, 6 * _BITS_SET_PER_ENTRY, 6):
        bits |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return _scale_hashes(hashes, n_blocks), bits


def _scale_hashes(hashes: np.ndarray, size: np.ndarray) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * size >> np.uint64(32)).view(np.int64)
