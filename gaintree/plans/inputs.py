"""Input readers and constants shared by the jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaintree.model import Tree
from gaintree.operators.points import usable_points, filter_valid_points
from gaintree.sources.tables import read_table
from gaintree.sources.trees import load_tree
from gaintree.training.selection import Holdout, split_holdout_by_date

NUM_FEATURES = 12
NUM_WIDE_FEATURES = 100

DEPLOYED_TREE = "champion"
CANDIDATE_TREE = "challenger"
DEEP_TREE = "deep"

TEST_START_DATE = date(2025, 5, 1)

TREE_COLUMNS = (
    "node_no",
    "feature_index",
    "threshold",
    "leaf_value",
    "n_rows",
    "n_positive",
)


def read_training_points(spark: SparkSession, tables: str) -> DataFrame:
    """Read the rows of `labeled_points` that are valid for training."""
    return usable_points(read_table(spark, tables, "labeled_points"), NUM_FEATURES)


def read_wide_training_points(spark: SparkSession, tables: str) -> DataFrame:
    """Read the rows of `wide_points` that have a complete feature vector, any class label and a valid weight."""
    return filter_valid_points(
        read_table(spark, tables, "wide_points"), NUM_WIDE_FEATURES
    )


def read_time_holdout(spark: SparkSession, tables: str) -> Holdout:
    """Read the training points and split them into train and test sets at `TEST_START_DATE`."""
    return split_holdout_by_date(
        read_training_points(spark, tables), "observed_at", TEST_START_DATE
    )


def load_stored_tree(spark: SparkSession, tables: str, name: str) -> Tree:
    """Load the named tree from the `tree_nodes` table."""
    return load_tree(read_table(spark, tables, "tree_nodes"), name)
