"""Boosted stumps and bagged forests."""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from gaintree.model import Tree
from gaintree.operators.samples import (
    PointBlock,
    SampleBatch,
    Sampler,
    make_bootstrap_sampler,
    by_key,
)
from gaintree.operators.search import SplitRequest, Region, open_search
from gaintree.operators.tallies import Split
from gaintree.training.growth import DEFAULT_DEPTH, TreeSpec, grow_forest


class Stump(NamedTuple):
    """A single-split tree with its weighted error rate (`error`) and its weight in the ensemble (`alpha`)."""

    feature_index: int
    threshold: float
    left_value: int
    right_value: int
    error: float
    alpha: float


def boost_stumps(points: DataFrame, n_stumps: int) -> list[Stump]:
    """Train stumps with AdaBoost (Freund and Schapire, 1997), upweighting misclassified points after each round.

    Each stump uses the highest-gain split, and each side predicts its weighted majority class. Boosting stops early
    if there is no valid split, the total weight is zero, or a stump has zero error or is no better than chance.
    Weights are recomputed from the stumps on every scan, so the points are cached once and never rewritten.
    """
    stumps: list[Stump] = []
    with open_search(points) as search:
        requests = [
            SplitRequest(Region(), stats.rows, range(search.width))
            for stats in search.samples.values()
        ]
        while requests and len(stumps) < n_stumps:
            [split] = search.best_splits(requests)
            if not (stump := _stump_from_split(split)):
                break
            stumps.append(stump)
            search.reweigh(_make_boosting_sampler(stumps))
    return stumps


def _stump_from_split(split: Split | None) -> Stump | None:
    if split is None or not split.divides or split.total.weight == 0:
        return None
    sides = (split.left, split.right)
    error_weight = sum(min(side.w0, side.w1) for side in sides)
    correct_weight = sum(max(side.w0, side.w1) for side in sides)
    if not 0 < error_weight < correct_weight:
        return None
    leaf_values = (int(side.w1 > side.w0) for side in sides)
    return Stump(
        split.feature_index,
        split.threshold,
        *leaf_values,
        error_weight / (error_weight + correct_weight),
        math.log(correct_weight / error_weight) / 2,
    )


def _make_boosting_sampler(stumps: Sequence[Stump]) -> Sampler:
    stump_params = [tuple(stump) for stump in stumps]

    def reweight_block(block: PointBlock) -> Iterator[SampleBatch]:
        weight = block.weight
        for index, threshold, left_value, right_value, _, alpha in stump_params:
            signs = [
                1 if value != target else -1
                for value in (left_value, right_value)
                for target in (0, 1)
            ]
            factors = np.array([math.exp(sign * alpha) for sign in signs])
            weight = (
                weight * factors[2 * (block.values[index] > threshold) + block.target]
            )
        return by_key(block._replace(weight=weight))

    return reweight_block


def train_bagged_trees(
    points: DataFrame,
    key: str,
    n_trees: int,
    n_excluded: int,
    max_depth: int = DEFAULT_DEPTH,
    seed: int = 0,
) -> list[Tree]:
    """Train trees on bootstrap samples in shared scans, excluding `n_excluded` random features from each tree.

    Sampling is deterministic given a point's `key` and the `seed`, so duplicate points are sampled together and the
    forest does not depend on partitioning or task retries.
    """
    with open_search(
        points, xxhash64(key, lit(seed)), make_bootstrap_sampler(n_trees)
    ) as search:
        rng = random.Random(seed)
        exclusions = (
            rng.sample(range(search.width), min(n_excluded, search.width))
            for _ in range(n_trees)
        )
        return grow_forest(
            search,
            [TreeSpec(max_depth, excluded, i) for i, excluded in enumerate(exclusions)],
        )
