"""Jobs for out-of-sample evaluation and model selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaintree.plans.inputs import NUM_FEATURES, read_time_holdout, read_training_points
from gaintree.training import selection


def holdout_report(spark: SparkSession, tables: str) -> DataFrame:
    """Train a tree and compare its training and test metrics using a time-based holdout split."""
    return selection.holdout_report(read_time_holdout(spark, tables))


def segment_holdout_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each segment's own tree with the shared tree on a time-based holdout set."""
    return selection.segment_holdout_report(
        read_time_holdout(spark, tables), "segment_id", NUM_FEATURES
    )


def cross_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the default tree with five-fold cross-validation, keeping duplicates of a point in the same fold."""
    return selection.cross_validate(
        read_training_points(spark, tables), "point_id", n_folds=5
    )


def depth_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Tune the maximum depth by comparing training and test accuracy at depths 0 to 8."""
    return selection.depth_sweep(read_time_holdout(spark, tables), max_depth=8)


def monthly_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest monthly retraining by scoring each month with a tree trained on all prior months."""
    return selection.monthly_backtest(
        read_training_points(spark, tables), "observed_at"
    )


def feature_ablation(spark: SparkSession, tables: str) -> DataFrame:
    """Measure each feature's importance by retraining without it and evaluating on a time-based holdout set."""
    return selection.feature_ablation(read_time_holdout(spark, tables), NUM_FEATURES)


def forward_feature_selection(spark: SparkSession, tables: str) -> DataFrame:
    """Select four features by greedy forward selection, maximizing holdout accuracy at each step."""
    return selection.select_features(
        read_time_holdout(spark, tables), NUM_FEATURES, n_features=4
    )
