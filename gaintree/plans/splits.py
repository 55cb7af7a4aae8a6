"""Jobs that score candidate thresholds and select the best splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaintree.operators import best_splits, candidates, sketches
from gaintree.plans.inputs import (
    DEPLOYED_TREE,
    NUM_FEATURES,
    load_stored_tree,
    read_training_points,
    read_wide_training_points,
)
from gaintree.training import segments

SCORE_FEATURE_INDEX = 1


def split_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the left (<=) and right (>) class weights for a split at each observed value of each feature."""
    return candidates.split_candidates(read_training_points(spark, tables))


def split_entropy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the conditional entropy of each candidate split, excluding the score feature."""
    return candidates.split_entropy(
        candidates.split_candidates(
            read_training_points(spark, tables), [SCORE_FEATURE_INDEX]
        )
    )


def information_gain(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the information gain at every threshold of each feature."""
    return candidates.information_gain(read_training_points(spark, tables))


def best_threshold(
    spark: SparkSession,
    tables: str,
    feature_index: int | None = None,
    parent_entropy: float = 1.0,
) -> DataFrame:
    """Find each feature's best threshold and its gain relative to both the dataset entropy and `parent_entropy`."""
    return best_splits.best_threshold(
        read_training_points(spark, tables), feature_index, parent_entropy
    )


def best_split(spark: SparkSession, tables: str) -> DataFrame:
    """Find the feature and threshold with the highest gain, excluding the score feature."""
    return best_splits.best_split(
        read_training_points(spark, tables), [SCORE_FEATURE_INDEX]
    )


def best_split_by_segment(spark: SparkSession, tables: str) -> DataFrame:
    """Find the highest-gain split within each segment."""
    return segments.best_split_by_segment(
        read_training_points(spark, tables), "segment_id", NUM_FEATURES
    )


def wide_feature_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten `wide_points` features per class, ranked by one-vs-rest information gain."""
    return best_splits.rank_features_by_class(
        read_wide_training_points(spark, tables), top=10
    )


def leaf_best_splits(spark: SparkSession, tables: str) -> DataFrame:
    """Find the best next split at each leaf of the deployed tree."""
    return best_splits.leaf_best_splits(
        read_training_points(spark, tables),
        load_stored_tree(spark, tables, DEPLOYED_TREE),
    )


def monthly_threshold_stability(spark: SparkSession, tables: str) -> DataFrame:
    """Track month-over-month changes in each feature's best threshold and gain."""
    return best_splits.monthly_best_thresholds(
        read_training_points(spark, tables), "observed_at"
    )


def approx_candidate_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of candidate thresholds per feature using approximate distinct counts."""
    return sketches.approx_candidate_counts(read_training_points(spark, tables))


def approx_quantile_thresholds(spark: SparkSession, tables: str) -> DataFrame:
    """Compute class weights at 31 approximate quantile thresholds per feature."""
    return sketches.approx_quantile_thresholds(
        read_training_points(spark, tables), n_cuts=31
    )


def approx_best_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """Find a threshold for each feature whose gain is guaranteed to be within 0.002 bits of the optimum."""
    return best_splits.best_threshold(
        read_training_points(spark, tables), tolerance=0.002
    )
