"""Every candidate threshold of every feature, with the class weights on its sides, its entropy and its gain.

The candidates are a feature's distinct values, the largest and those of weightless points included. Equal
values are combined before the first shuffle, and the running totals are cut into buckets once a feature may
have more values than one task should sort. Points must be usable; see `usable_points`.

To find only the best candidates, `gaintree.operators.best_splits` shuffles far less.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct

from gaintree.functions.entropy import (
    entropy_after_split,
    quantize_gain,
    denoise_gain,
    split_gain,
)
from gaintree.operators.points import feature_values
from gaintree.operators.profile import bucket_from_points
from gaintree.operators.running import add_running_totals

SIDE_WEIGHTS = ("left_w0", "left_w1", "right_w0", "right_w1")


def class_weight_sums() -> list[Column]:
    """Aggregates: `w0` and `w1`, the summed weight of the rows with target 0 and 1."""
    return [
        expr(f"sum(IF(target = {label}, weight, 0D)) AS w{label}") for label in (0, 1)
    ]


def value_as_threshold() -> Column:
    """A `feature_value` as a `threshold`. Adding 0 turns -0.0 into 0.0."""
    return (col("feature_value") + 0.0).alias("threshold")


def sum_weights_by_value(
    points: DataFrame, excluded: Sequence[int] = (), by: Sequence[str] = ()
) -> DataFrame:
    """The class weights `w0` and `w1` at each `feature_index` and `threshold`. Works on streams too."""
    values = feature_values(points, excluded)
    return values.groupBy(*by, "feature_index", value_as_threshold()).agg(
        *class_weight_sums()
    )


def with_side_weights(
    weights: DataFrame, bucket: Column | None, by: Sequence[str] = ()
) -> DataFrame:
    """Turn `value_weights` into candidates, given a bucket from `gaintree.operators.profile`."""
    keys = [*by, "feature_index"]
    if bucket is None:
        # So few bytes would be merged into one task, although sorting and scoring them takes a while.
        weights = weights.repartition(
            weights.sparkSession.sparkContext.defaultParallelism, *keys
        )
    sides = add_running_totals(weights, keys, "threshold", ["w0", "w1"], bucket)
    return sides.select(*keys, "threshold", *SIDE_WEIGHTS)


def split_candidates(
    points: DataFrame, excluded: Sequence[int] = (), by: Sequence[str] = ()
) -> DataFrame:
    """For each `feature_index` and `threshold`, each class's weight at or below it (left) and above it."""
    return with_side_weights(
        sum_weights_by_value(points, excluded, by), bucket_from_points(points), by
    )


def split_entropy(candidates: DataFrame) -> DataFrame:
    """Replace the candidates' side weights by `split_entropy`: the sides' entropies, averaged by weight."""
    return candidates.withColumn("split_entropy", entropy_after_split()).drop(
        *SIDE_WEIGHTS
    )


def information_gain(
    points: DataFrame,
    excluded: Sequence[int] = (),
    parent_entropy: float | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """The `gain` of every candidate, against the points' own entropy unless a `parent_entropy` is given."""
    gain = (
        split_gain()
        if parent_entropy is None
        else lit(parent_entropy) - entropy_after_split()
    )
    scored = (
        split_candidates(points, excluded, by)
        .withColumn("gain", gain)
        .drop(*SIDE_WEIGHTS)
    )
    return scored.withColumn("gain", denoise_gain(col("gain")))


def best_candidate(columns: Sequence[str] = ()) -> Column:
    """Aggregate: the `threshold`, `gain` and `columns` of the highest gain; ties go to the lowest threshold."""
    candidate = expr(f"struct({', '.join(['threshold', 'gain', *columns])})")
    return max_by(candidate, struct(quantize_gain("gain"), expr("-threshold")))


def select_best_candidates(candidates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each feature's best `threshold`, its `gain`, and the `score` by which that gain compares with others."""
    keys = [*by, "feature_index"]
    best = (
        candidates.withColumn("gain", split_gain())
        .groupBy(*keys)
        .agg(best_candidate().alias("best"))
    )
    gain = denoise_gain(col("best.gain")).alias("gain")
    return best.select(
        *keys, "best.threshold", gain, quantize_gain("best.gain").alias("score")
    )
