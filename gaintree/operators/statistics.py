"""Class statistics of labeled points, overall or grouped by the `by` columns.

Each statistic uses partial aggregation before the shuffle, so hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
)

from gaintree.functions.entropy import class_entropy, denoise_gain
from gaintree.operators.points import feature_values


def row_count_aggs() -> list[Column]:
    """Return aggregate expressions for `n_rows` and `n_positive`, the number of rows with target 1."""
    return [
        count("*").alias("n_rows"),
        count_if(col("target") == 1).alias("n_positive"),
    ]


def majority_vote(n_votes: Column | str, n_voters: Column | int) -> Column:
    """Return 1 if strictly more than half of the votes are positive, otherwise 0."""
    return (coalesce(n_votes, lit(0)) * 2 > n_voters).cast("int")


def dataset_summary(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `n_rows`, `n_positive`, `n_features` (maximum array length) and `is_pure` (all or no rows positive)."""
    counts = points.groupBy(*by).agg(
        *row_count_aggs(), F.max(array_size("features")).alias("n_features")
    )
    return counts.withColumn(
        "is_pure", (col("n_positive") == 0) | (col("n_positive") == col("n_rows"))
    )


def majority_label(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the unweighted majority `label`. Ties resolve to 0, and any class other than 1 counts as 0."""
    counts = points.groupBy(*by).agg(*row_count_aggs())
    return counts.select(*by, majority_vote("n_positive", col("n_rows")).alias("label"))


def _sum_weights_by_class(points: DataFrame, by: Sequence[str]) -> DataFrame:
    return points.groupBy(*by, "target").agg(F.sum("weight").alias("class_weight"))


def class_weights(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each class's `class_weight` and `share` of the group weight. `share` is null if the group has no weight."""
    group_weight = F.sum("class_weight").over(Window.partitionBy(*by))
    return _sum_weights_by_class(points, by).withColumn(
        "share", try_divide("class_weight", group_weight)
    )


def entropy(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_classes`, `total_weight` and the weighted `entropy` in bits, for any number of classes."""
    return (
        _sum_weights_by_class(points, by)
        .groupBy(*by)
        .agg(
            count("*").alias("n_classes"),
            coalesce(F.sum("class_weight"), lit(0.0)).alias("total_weight"),
            class_entropy("class_weight").alias("entropy"),
        )
    )


def weighted_group_entropy(
    points: DataFrame, by: Sequence[str], total_weight: float | None = None
) -> DataFrame:
    """Compute each group's `group_weight`, `entropy` and `weighted_entropy` (entropy times share of total weight).

    The weighted entropies sum to the conditional entropy of the class. `total_weight` defaults to the
    combined weight of all points.
    """
    groups = entropy(points, by).select(
        *by, col("total_weight").alias("group_weight"), "entropy"
    )
    total = (
        groups.agg(F.sum("group_weight")).scalar()
        if total_weight is None
        else lit(total_weight)
    )
    weighted_entropy = col("entropy") * try_divide("group_weight", total)
    return groups.withColumn("weighted_entropy", coalesce(weighted_entropy, lit(0.0)))


def compute_categorical_gain(points: DataFrame) -> DataFrame:
    """Compute each feature's multiclass information gain, treating it as categorical with one branch per value.

    Returns `feature_index`, `n_values`, the `conditional_entropy` of the class given the value, and the `gain`.
    """
    branches = entropy(feature_values(points), ["feature_index", "feature_value"])
    mean_entropy = try_divide(
        F.sum(col("entropy") * col("total_weight")), F.sum("total_weight")
    )
    features = branches.groupBy("feature_index").agg(
        count("*").alias("n_values"),
        coalesce(mean_entropy, lit(0.0)).alias("conditional_entropy"),
    )
    gain = entropy(points).select("entropy").scalar() - col("conditional_entropy")
    return features.withColumn("gain", gain).withColumn(
        "gain", denoise_gain(col("gain"))
    )
