"""Jobs that measure class balance and entropy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaintree.operators import statistics
from gaintree.operators.points import filter_valid_points
from gaintree.plans.inputs import read_wide_training_points
from gaintree.sources.tables import read_table

_SEGMENT_KEYS = ["segment_id"]


def dataset_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Count each segment's rows, positives and features, and check whether it contains a single class."""
    return statistics.dataset_summary(
        read_table(spark, tables, "labeled_points"), _SEGMENT_KEYS
    )


def majority_label(spark: SparkSession, tables: str) -> DataFrame:
    """Return each segment's majority class as a baseline for evaluating trees."""
    return statistics.majority_label(
        read_table(spark, tables, "labeled_points"), _SEGMENT_KEYS
    )


def class_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each class's total weight and share of the weight within each segment."""
    return statistics.class_weights(
        filter_valid_points(read_table(spark, tables, "labeled_points")), _SEGMENT_KEYS
    )


def entropy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the weighted class entropy over all valid `wide_points`."""
    return statistics.entropy(
        filter_valid_points(read_table(spark, tables, "wide_points"))
    )


def weighted_group_entropy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each segment's entropy and its contribution to the class entropy conditioned on segment."""
    valid_df = filter_valid_points(read_table(spark, tables, "labeled_points"))
    return statistics.weighted_group_entropy(valid_df, _SEGMENT_KEYS)


def categorical_gain(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each `wide_points` feature's information gain as a categorical split with one branch per value."""
    return statistics.compute_categorical_gain(read_wide_training_points(spark, tables))
