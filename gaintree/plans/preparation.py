"""Jobs that transform, validate and partition labeled points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaintree.operators import points
from gaintree.operators.labels import labeled_requests
from gaintree.operators.statistics import row_count_aggs
from gaintree.plans.inputs import NUM_FEATURES, read_training_points
from gaintree.sources.folders import store, new_staging_path
from gaintree.sources.tables import read_table
from gaintree.training import discretize

AGE_FEATURE_INDEX = 2


def validate_training_set(
    spark: SparkSession, tables: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write valid `labeled_points`, quarantine invalid ones, and count rows and distinct points per status."""
    labeled_df = read_table(spark, tables, "labeled_points")
    validation = points.validate_points(
        labeled_df,
        NUM_FEATURES,
        output or new_staging_path(spark, "validation"),
        strict,
    )
    return points.status_counts(validation.checked, "point_id")


def training_set(spark: SparkSession, tables: str) -> DataFrame:
    """Join scoring requests to their delayed ground-truth labels to build weighted labeled points."""
    return labeled_requests(
        read_table(spark, tables, "score_requests"),
        read_table(spark, tables, "outcomes"),
    )


def feature_values(spark: SparkSession, tables: str) -> DataFrame:
    """Explode `wide_points` into one row per point and feature, excluding features 0 and 1."""
    return points.feature_values(
        read_table(spark, tables, "wide_points"), excluded=[0, 1]
    )


def split_rows(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write `labeled_points` as two partitions (age <= 27 and age > 27) and count the rows in each."""
    labeled_df = read_table(spark, tables, "labeled_points")
    partitioned_df = points.write_split_partitions(
        labeled_df, AGE_FEATURE_INDEX, 27, output or new_staging_path(spark, "sides")
    )
    return partitioned_df.groupBy("side").agg(*row_count_aggs())


def entropy_bins(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Discretize each feature with entropy-based binning, then write the bins and the discretized points."""
    output = output or new_staging_path(spark, "bins")
    training_df = read_training_points(spark, tables)
    bins = discretize.compute_entropy_bins(training_df)
    store(discretize.discretize_points(training_df, bins), f"{output}/points")
    return store(discretize.bins_to_df(spark, bins).coalesce(1), f"{output}/bins")
