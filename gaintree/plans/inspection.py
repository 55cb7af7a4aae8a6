"""Model inspection jobs for stored trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaintree.operators import inspection
from gaintree.operators.contributions import feature_contributions
from gaintree.plans.inputs import (
    DEEP_TREE,
    DEPLOYED_TREE,
    NUM_FEATURES,
    load_stored_tree,
    read_training_points,
)
from gaintree.sources.tables import read_table


def describe_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the row count, positive count and entropy at each node of the deployed tree."""
    return inspection.describe_tree(
        read_training_points(spark, tables),
        load_stored_tree(spark, tables, DEPLOYED_TREE),
    )


def leaf_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the deep tree to interval rules, with counts of matching and correctly classified rows."""
    labeled_df = read_table(spark, tables, "labeled_points")
    return inspection.leaf_rules(labeled_df, load_stored_tree(spark, tables, DEEP_TREE))


def leaf_precision_recall_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the deep tree's precision-recall curve, ranking leaves by positive rate."""
    labeled_df = read_table(spark, tables, "labeled_points")
    return inspection.precision_recall_curve(
        labeled_df, load_stored_tree(spark, tables, DEEP_TREE)
    )


def leaf_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Detect drift without labels by comparing each week's leaf distribution with the training distribution."""
    labeled_df, requests_df = (
        read_table(spark, tables, name) for name in ("labeled_points", "score_requests")
    )
    return inspection.weekly_leaf_drift(
        labeled_df, requests_df, load_stored_tree(spark, tables, DEPLOYED_TREE)
    )


def permutation_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the drop in the deployed tree's accuracy when each feature is permuted across rows."""
    tree = load_stored_tree(spark, tables, DEPLOYED_TREE)
    return inspection.permutation_importance(
        read_training_points(spark, tables), tree, NUM_FEATURES
    )


def prediction_contributions(spark: SparkSession, tables: str) -> DataFrame:
    """Compute feature contributions (Shapley values) for the deployed tree, relative to its mean prediction."""
    requests_df = read_table(spark, tables, "score_requests").select(
        "request_id", "features"
    )
    tree = load_stored_tree(spark, tables, DEPLOYED_TREE)
    background_df = read_table(spark, tables, "labeled_points")
    return feature_contributions(
        requests_df.dropDuplicates(["request_id"]), tree, background_df
    )
