"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures (Ertl, 2020)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gaintree.llm.hashing import (
    GOLDEN_GAMMA,
    MAX_CHUNK_TEXTS,
    extend,
    mix64,
    segment_ids,
    segment_positions,
    split_words,
)

_TEXT_BITS = np.uint64(MAX_CHUNK_TEXTS.bit_length())
_SHINGLE_BITS = np.uint64(64) - _TEXT_BITS
_TAG_MASK = np.uint64(0xFF)


class ShingleBags(NamedTuple):
    """Flattened shingle multisets: each text's distinct shingles in ascending order, weighted by their counts."""

    shingles: np.ndarray
    weights: np.ndarray
    per_text: np.ndarray

    def split(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return a (shingles, weights) pair for each text."""
        offsets = np.cumsum(self.per_text)[:-1]
        return list(
            zip(np.split(self.shingles, offsets), np.split(self.weights, offsets))
        )

    def checksums(self) -> np.ndarray:
        """Return one checksum per text. Identical bags have the same checksum."""
        entry_hashes = extend(self.shingles, self.weights.astype(np.uint64))
        return np.add.reduceat(
            entry_hashes, np.cumsum(self.per_text) - self.per_text
        ).view(np.int64)


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Count the `width`-word shingles in one chunk of texts. A shorter text, even an empty one, yields one shingle."""
    words = split_words(texts)
    lengths = np.maximum(words.per_text, width)
    positions = segment_positions(lengths)
    padded = np.zeros(len(positions), np.uint64)
    padded[positions < np.repeat(words.per_text, lengths)] = words.hashes

    hashes = padded
    for offset in range(1, width):
        hashes = extend(hashes[:-1], padded[offset:])
    starts = np.flatnonzero(positions >= width - 1) - (width - 1)
    keys = (
        segment_ids(lengths - width + 1).astype(np.uint64) << _SHINGLE_BITS
        | hashes[starts] >> _TEXT_BITS
    )
    keys, weights = np.unique(keys, return_counts=True)
    return ShingleBags(
        keys << _TEXT_BITS,
        weights,
        np.bincount((keys >> _SHINGLE_BITS).astype(np.intp)),
    )


def compute_signatures(bags: ShingleBags, n_slots: int) -> np.ndarray:
    """Compute ProbMinHash signatures, with one byte per text and slot.

    Two texts match in a slot with probability `probability_jaccard`, or otherwise through a 1-in-256 tag collision.

    Each shingle seeds a Poisson process whose rate is the shingle's weight and whose arrivals go to random slots. A
    slot stores the tag of its earliest arrival. A shingle is pruned once its arrival time exceeds that of every slot
    of its text, since it can no longer update any. Most shingles of a long text therefore need only one draw.
    """
    # Positive floats sort like their bit patterns, so one integer packs an arrival time and a tag in its lowest byte.
    slot_minima = np.full(
        (len(bags.per_text), n_slots), np.iinfo(np.uint64).max, np.uint64
    )
    shingles = bags.shingles
    weights = bags.weights
    text_ids = segment_ids(bags.per_text)
    elapsed = np.zeros(len(shingles))
    n_arrivals = 0
    while len(shingles):
        counters = np.arange(
            n_arrivals + 1, n_arrivals + 2 + n_arrivals // 3, dtype=np.uint64
        )
        draws = mix64(counters[:, None] * GOLDEN_GAMMA + shingles)
        draws32 = draws.view(np.uint32)
        wait_times = np.log((draws32[:, 1::2] + 0.5) / 2**32) / -weights
        times = (
            elapsed + np.cumsum(wait_times, axis=0)
            if len(counters) > 1
            else elapsed + wait_times
        )
        slots = text_ids * n_slots + (draws32[:, ::2] * np.int64(n_slots) >> 32)
        np.minimum.at(
            slot_minima.reshape(-1),
            slots.ravel(),
            (times.view(np.uint64) & ~_TAG_MASK | draws & _TAG_MASK).ravel(),
        )

        active = np.flatnonzero(
            times[-1].view(np.uint64) <= (slot_minima.max(axis=1) | _TAG_MASK)[text_ids]
        )
        shingles = shingles[active]
        weights = weights[active]
        text_ids = text_ids[active]
        elapsed = times[-1, active]
        n_arrivals += len(counters)
    return slot_minima.astype(np.uint8)


def probability_jaccard(
    bag: tuple[np.ndarray, np.ndarray], other_bag: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the probability Jaccard similarity of two shingle bags.

    For weights x and y, this is the sum over shared shingles i of 1 / sum_j max(x[j] / x[i], y[j] / y[i]), where j
    ranges over all shingles. It equals the standard Jaccard similarity when no shingle repeats.
    """
    (shingles, weights), (other_shingles, other_weights) = bag, other_bag
    positions = other_shingles.searchsorted(shingles)
    is_shared = other_shingles.take(positions, mode="clip") == shingles
    x = weights[is_shared]
    y = other_weights[positions[is_shared]]
    # In ascending order of x / y, the maximum is y's term up to i and x's term after it.
    order = (x / y).argsort(kind="stable")
    x, y = x[order], y[order]
    x_suffix_sum = weights.sum() - x.cumsum()
    y_prefix_sum = other_weights.sum() - y.sum() + y.cumsum()
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())
