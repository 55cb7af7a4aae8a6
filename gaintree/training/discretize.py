"""Supervised, entropy-based discretization of continuous features.

Each interval is recursively split at its best threshold while the split meets the minimum description length (MDL)
criterion (Fayyad and Irani, "Multi-Interval Discretization of Continuous-Valued Attributes for Classification
Learning", 1993).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import transform

from gaintree.functions.arrays import count_below, array_literal
from gaintree.model import Turn
from gaintree.operators.search import SplitRequest, Region, open_search
from gaintree.operators.tallies import Split, ClassStats
from gaintree.sources.frames import create_local_df


class Interval(NamedTuple):
    """A value range of one feature, defined by a path of splits, with the class statistics of its points."""

    feature_index: int
    path: tuple[Turn, ...]
    tally: ClassStats

    @property
    def upper_bound(self) -> float:
        return min(
            (turn.threshold for turn in self.path if not turn.goes_right),
            default=math.inf,
        )

    def contest(self) -> SplitRequest:
        """Build the split request for this interval. It has no candidate features if the entropy is zero."""
        region = Region(path=self.path)
        n_rows = self.tally.rows
        entropy = self.tally.entropy
        if not entropy:
            return SplitRequest(region, n_rows, [])
        # The MDL threshold is lowest when both sides are pure, so that case is a lower bound on the required gain.
        return SplitRequest(
            region,
            n_rows,
            [self.feature_index],
            least_gain=_compute_mdl_threshold(n_rows, entropy),
        )

    def sides(self, split: Split) -> list[Interval]:
        return [
            Interval(
                self.feature_index,
                (*self.path, Turn(self.feature_index, split.threshold, goes_right)),
                stats,
            )
            for goes_right, stats in ((False, split.left), (True, split.right))
        ]


def compute_entropy_bins(points: DataFrame) -> list[list[Interval]]:
    """Return each feature's bins in ascending order. All pending intervals are searched in shared scans."""
    with open_search(points) as search:
        bins = [[] for _ in range(search.width)]
        level = [
            Interval(index, (), stats)
            for stats in search.samples.values()
            for index in range(search.width)
        ]
        while level:
            results, level = (
                zip(
                    level,
                    search.best_splits([interval.contest() for interval in level]),
                ),
                [],
            )
            for interval, split in results:
                if split and _meets_mdl_criterion(split):
                    level += interval.sides(split)
                else:
                    bins[interval.feature_index].append(interval)
    return [
        sorted(intervals, key=lambda interval: interval.upper_bound)
        for intervals in bins
    ]


def bins_to_df(spark: SparkSession, bins: Sequence[Sequence[Interval]]) -> DataFrame:
    """Return one row per bin, numbered from 1. `upper_bound` is inclusive, and null for a feature's last bin."""
    rows = (
        (
            interval.feature_index,
            bin_no,
            interval.upper_bound if bin_no < len(intervals) else None,
            *interval.tally[:2],
        )
        for intervals in bins
        for bin_no, interval in enumerate(intervals, 1)
    )
    ddl = "feature_index int, bin_no int, upper_bound double, n_rows bigint, n_positive bigint"
    return create_local_df(spark, rows, ddl)


def discretize_points(
    points: DataFrame, bins: Sequence[Sequence[Interval]]
) -> DataFrame:
    """Replace each feature value with its bin number. The result can be used directly for training."""
    edges = array_literal(
        [[interval.upper_bound for interval in intervals[:-1]] for intervals in bins],
        "array<array<double>>",
    )
    max_bins = max(map(len, bins), default=0)
    bin_numbers = transform(
        "features",
        lambda value, index: count_below(edges[index], value, max_bins) + 1.0,
    )
    return points.withColumn("features", bin_numbers)


def _meets_mdl_criterion(split: Split) -> bool:
    return split.divides and split.gain > _compute_mdl_threshold(
        split.total.rows, split.total.entropy - split.left.entropy - split.right.entropy
    )


def _compute_mdl_threshold(n_rows: int, entropy_change: float) -> float:
    """Return the information gain that a split must exceed to meet the MDL criterion."""
    return (math.log2(7 * (n_rows - 1)) - 2 * entropy_change) / n_rows
