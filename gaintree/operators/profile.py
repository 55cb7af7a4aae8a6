"""Approximate feature distributions. They are used to balance partitions and never affect exact results."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    get,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
)

from gaintree.functions.arrays import count_below, let, array_literal

# Target maximum number of distinct values of a feature per window partition.
BUCKET_ROWS = 250_000

_MIN_KNOTS = 64
_MAX_KNOTS = 1024

# Enough to estimate a bucket's row count with a standard error of 5%.
_SAMPLED_ROWS_PER_BUCKET = 400


@dataclass(frozen=True)
class FeatureProfile:
    """The distinct sample quantiles of each feature, sorted from minimum to maximum.

    `n_values` is the estimated maximum value count across features.
    """

    knots: list[list[float]]
    buckets_per_knot: int
    n_values: float

    @classmethod
    def of(
        cls, rows: DataFrame, explode_expr: Column | None = None, stride: float = 1
    ) -> FeatureProfile:
        """Build quantile sketches in one scan. The sample size scales with the input, so it also sets the bucket count.

        `explode_expr` generates a row's `(feature_index, value)` pairs and defaults to exploding `features`.
        `stride` is the number of original rows that each input row represents.
        """
        fraction = min(1.0, _SAMPLED_ROWS_PER_BUCKET * stride / BUCKET_ROWS)
        feature_pairs = (
            posexplode("features") if explode_expr is None else explode_expr
        ).alias("feature_index", "value")
        probabilities = array_literal(
            [i / _MAX_KNOTS for i in range(_MAX_KNOTS + 1)], "array<double>"
        )
        quantiles = percentile_approx(
            col("value") + 0.0, probabilities, 4 * _MAX_KNOTS
        ).alias("quantiles")
        by_feature = (
            rows.sample(fraction, seed=0)
            .select(feature_pairs)
            .filter(isnotnull("value"))
            .groupBy("feature_index")
        )
        sketches = by_feature.agg(count("*").alias("n_sampled"), quantiles).collect()

        n_values = (
            max((sketch.n_sampled for sketch in sketches), default=0)
            * stride
            / fraction
        )
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        n_buckets = max(_MIN_KNOTS, parallelism, math.ceil(n_values / BUCKET_ROWS))
        n_knots = min(n_buckets, _MAX_KNOTS)
        quantile_indices = [i * _MAX_KNOTS // n_knots for i in range(n_knots + 1)]
        knots_by_feature = {
            sketch.feature_index: sorted(
                {sketch.quantiles[i] for i in quantile_indices}
            )
            for sketch in sketches
        }
        knots = [
            knots_by_feature.get(index, [])
            for index in range(max(knots_by_feature, default=-1) + 1)
        ]
        return cls(knots, math.ceil(n_buckets / n_knots), n_values)

    def bucket(self, feature_index: Column, value: Column) -> Column:
        """Return the bucket index of a feature value. Buckets are ordered ranges with similar value counts."""
        knots = get(array_literal(self.knots, "array<array<double>>"), feature_index)
        rank = count_below(knots, value, max(map(len, self.knots), default=0))
        if self.buckets_per_knot == 1:
            return rank

        def interpolate_bucket(upper_index: Column) -> Column:
            low = get(knots, upper_index - 1) / 2
            high = get(knots, upper_index) / 2
            fraction = coalesce(try_divide(value / 2 - low, high - low), lit(0.0))
            return floor((upper_index + fraction) * self.buckets_per_knot)

        return let(rank, interpolate_bucket)


def bucket_from_points(points: DataFrame) -> Column | None:
    """Return the bucket expression for running totals by `feature_index` over `threshold`, or None if one bucket suffices."""
    return _threshold_bucket(FeatureProfile.of(points))


def bucket_from_thresholds(thresholds: DataFrame) -> Column | None:
    """Like `bucket_from_points`, but for a table already aggregated by `feature_index` and `threshold`."""
    return _threshold_bucket(
        FeatureProfile.of(
            thresholds, inline(array(struct("feature_index", "threshold")))
        )
    )


def _threshold_bucket(profile: FeatureProfile) -> Column | None:
    return (
        profile.bucket(col("feature_index"), col("threshold"))
        if profile.n_values > BUCKET_ROWS
        else None
    )
