"""Samplers that derive multiple training sets (samples) from one cached set of points.

A sampler runs inside a task and assigns each point in a block to its samples, so the dataset is never copied.
Assignment is based on the point's `key`, an integer computed by Spark, such as a fold, month or class.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SAMPLES_PER_BATCH = 8

# The increment and the (shift, multiplier) steps of the SplitMix64 generator (Steele et al., 2014).
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


class PointBlock(NamedTuple):
    """A batch of points. `values` has shape (n_features, n_points)."""

    values: np.ndarray
    target: np.ndarray
    weight: np.ndarray
    key: np.ndarray


class SampleMembers(NamedTuple):
    """Indices of the sampled points in a block, with the class, row count and weight each has in its sample."""

    point: np.ndarray
    target: np.ndarray
    copies: np.ndarray
    weight: np.ndarray

    def at(self, indices: np.ndarray) -> SampleMembers:
        return SampleMembers(*(field[indices] for field in self))


# Sample IDs and the corresponding members of a block. A point appears once per sample that contains it.
SampleBatch = tuple[np.ndarray, SampleMembers]

# A sampler yields multiple batches when there are many samples, which bounds memory use per task.
Sampler = Callable[[PointBlock], Iterator[SampleBatch]]


def _to_sample_members(block: PointBlock, point_indices: np.ndarray) -> SampleMembers:
    return SampleMembers(
        point_indices,
        block.target[point_indices],
        np.ones(len(point_indices), np.int64),
        block.weight[point_indices],
    )


def _make_batched_sampler(
    sample_ids: Sequence[int],
    draw_batch: Callable[[PointBlock, np.ndarray], SampleBatch],
) -> Sampler:
    starts = range(0, len(sample_ids), _SAMPLES_PER_BATCH)
    id_batches = [
        np.array(sample_ids[start : start + _SAMPLES_PER_BATCH], np.int64)
        for start in starts
    ]
    return lambda block: (draw_batch(block, id_batch) for id_batch in id_batches)


def by_key(block: PointBlock) -> Iterator[SampleBatch]:
    """Assign each point to a single sample, using its key as the sample ID."""
    yield block.key, _to_sample_members(block, np.arange(len(block.key)))


def make_class_balanced_sampler(w0: float, w1: float) -> Sampler:
    """Return a `by_key` sampler that divides each weight by its class total. Weights stay 0 if the total is 0."""
    class_totals = np.array([w0 or 1.0, w1 or 1.0])
    return lambda block: by_key(
        block._replace(weight=block.weight / class_totals[block.target])
    )


def make_leave_one_key_out_sampler(keys: Sequence[int]) -> Sampler:
    """Return a sampler with one sample per key, containing the points with any other key."""
    return _make_key_comparison_sampler(np.not_equal, keys)


def make_expanding_window_sampler(keys: Sequence[int]) -> Sampler:
    """Return a sampler with one sample per key, containing the points with a lower key."""
    return _make_key_comparison_sampler(np.less, keys)


def _make_key_comparison_sampler(compare: np.ufunc, keys: Sequence[int]) -> Sampler:
    def draw_batch(block: PointBlock, sample_ids: np.ndarray) -> SampleBatch:
        sample_indices, point_indices = np.nonzero(
            compare(block.key, sample_ids[:, None])
        )
        return sample_ids[sample_indices], _to_sample_members(block, point_indices)

    return _make_batched_sampler(keys, draw_batch)


def make_one_vs_rest_sampler(keys: Sequence[int]) -> Sampler:
    """Return a sampler with one sample per key, containing all points and using that key as the positive class."""

    def draw_batch(block: PointBlock, sample_ids: np.ndarray) -> SampleBatch:
        member_sample_ids = sample_ids.repeat(len(block.key))
        members = _to_sample_members(
            block, np.tile(np.arange(len(block.key)), len(sample_ids))
        )
        return member_sample_ids, members._replace(
            target=block.key[members.point] == member_sample_ids
        )

    return _make_batched_sampler(keys, draw_batch)


def make_bootstrap_sampler(n_samples: int) -> Sampler:
    """Return a sampler for samples 0 to `n_samples` - 1, each counting a point a Poisson(1) number of times.

    This is resampling with replacement for data too large to index (Oza and Russell, "Online Bagging and
    Boosting", 2001). Each point's key seeds its draws, so recomputing a block gives the same result.
    """
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
    cdf_thresholds = (poisson_cdf * 2.0**64).astype(np.uint64)

    def draw_batch(block: PointBlock, sample_ids: np.ndarray) -> SampleBatch:
        bits = block.key.astype(np.uint64) + (sample_ids[:, None] + 1).astype(
            np.uint64
        ) * np.uint64(_SPLITMIX_INCREMENT)
        for shift, multiplier in _SPLITMIX_STEPS:
            bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(multiplier)
        sample_indices, point_indices = np.nonzero(bits > cdf_thresholds[0])
        counts = np.searchsorted(cdf_thresholds, bits[sample_indices, point_indices])
        return sample_ids[sample_indices], SampleMembers(
            point_indices,
            block.target[point_indices],
            counts,
            block.weight[point_indices] * counts,
        )

    return _make_batched_sampler(range(n_samples), draw_batch)
