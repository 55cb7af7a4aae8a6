"""Class statistics (row counts and weights) and the splits selected from them, in Spark and in Python."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from gaintree.functions.entropy import GAIN_SCALE, split_gain
from gaintree.operators.candidates import best_candidate
from gaintree.operators.running import add_running_totals


class ClassStats(NamedTuple):
    """The row count, positive count and per-class weights of a set of rows."""

    rows: int = 0
    positives: int = 0
    w0: float = 0.0
    w1: float = 0.0

    @property
    def weight(self) -> float:
        return self.w0 + self.w1

    @property
    def entropy(self) -> float:
        probabilities = [
            weight / self.weight for weight in (self.w0, self.w1) if weight > 0
        ]
        return -sum(p * math.log2(p) for p in probabilities if p > 0)


SIDE_STATS_COLUMNS = [
    f"{side}_{name}" for side in ("left", "right") for name in ClassStats._fields
]


class Split(NamedTuple):
    feature_index: int
    threshold: float
    gain: float
    left: ClassStats
    right: ClassStats

    @classmethod
    def of(cls, feature_index: int, row: Row) -> Split:
        """Build a split from a `best_split_agg` result."""
        threshold, gain, *side_stats = row
        return cls(
            feature_index,
            threshold,
            gain,
            ClassStats(*side_stats[:4]),
            ClassStats(*side_stats[4:]),
        )

    @property
    def total(self) -> ClassStats:
        return ClassStats(*(left + right for left, right in zip(self.left, self.right)))

    @property
    def divides(self) -> bool:
        """Whether the right side is non-empty. False when the threshold is the feature's maximum value."""
        return self.right.rows > 0

    def merit(self) -> tuple:
        """Return a sort key preferring a non-empty right side, then highest gain, then lowest feature and threshold."""
        return (
            self.divides,
            round(self.gain * GAIN_SCALE),
            -self.feature_index,
            -self.threshold,
        )


def point_stats_columns() -> list[Column]:
    """Return the `ClassStats` columns for a single point."""
    weights = (
        f"IF(target = {label}, double(weight), 0D) AS w{label}" for label in (0, 1)
    )
    return list(map(expr, ["1L AS rows", "bigint(target) AS positives", *weights]))


def class_stats_aggs() -> list[Column]:
    """Return aggregate expressions that sum the `ClassStats` columns, preserving their names."""
    return [expr(f"sum({name}) AS {name}") for name in ClassStats._fields]


def score_thresholds(
    stats_df: DataFrame, keys: Sequence[str], bucket: Column | None
) -> DataFrame:
    """Add the left and right class statistics and the `gain` for each `threshold` within a group."""
    return add_running_totals(
        stats_df, keys, "threshold", ClassStats._fields, bucket
    ).withColumn("gain", split_gain())


def best_split_agg() -> Column:
    """Return an aggregate that selects the best split from `score_thresholds`, with its left and right statistics."""
    return best_candidate(SIDE_STATS_COLUMNS)
