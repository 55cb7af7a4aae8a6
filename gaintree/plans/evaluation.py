"""Jobs that evaluate stored trees and external classifiers against ground-truth labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaintree.functions.dates import utc_date
from gaintree.operators import labels, metrics, scoring
from gaintree.plans.inputs import CANDIDATE_TREE, DEPLOYED_TREE, load_stored_tree
from gaintree.sources.tables import read_table
from gaintree.sources.trees import load_trees


def _read_current_labels(spark: SparkSession, tables: str) -> DataFrame:
    return labels.current_labels(read_table(spark, tables, "outcomes")).drop(
        "labeled_at"
    )


def _read_external_predictions(spark: SparkSession, tables: str) -> DataFrame:
    return labels.current_verdicts(read_table(spark, tables, "outside_predictions"))


def pair_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Join each request's ground-truth label to the latest prediction from each external classifier."""
    pairs = labels.pair_predictions(
        _read_current_labels(spark, tables),
        _read_external_predictions(spark, tables),
        "request_id",
    )
    return pairs.select("request_id", "scorer", "target", "prediction")


def evaluate_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate each external classifier against the ground-truth labels."""
    return metrics.scorer_reports(
        _read_current_labels(spark, tables), _read_external_predictions(spark, tables)
    )


def daily_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each external classifier's daily precision and recall over a trailing 7-day window."""
    requests = read_table(spark, tables, "score_requests")
    request_dates = requests.select(
        "request_id", utc_date("requested_at").alias("request_date")
    )
    ground_truth = request_dates.dropDuplicates(["request_id"]).join(
        _read_current_labels(spark, tables), "request_id"
    )
    pairs = labels.pair_predictions(
        ground_truth, _read_external_predictions(spark, tables), "request_id"
    )
    return metrics.trailing_report(pairs, "scorer", "request_date", days=7)


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the row count and total weight of each observed (target, prediction) pair for the candidate tree."""
    labeled = read_table(spark, tables, "labeled_points")
    return metrics.confusion_matrix(
        scoring.predict(labeled, load_stored_tree(spark, tables, CANDIDATE_TREE))
    )


def classification_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compute confusion counts, precision and recall for every stored tree on the same labeled points."""
    trees = load_trees(read_table(spark, tables, "tree_nodes"))
    return scoring.evaluate_trees(read_table(spark, tables, "labeled_points"), trees)


def segment_report(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the deployed tree on labeled requests, per segment and overall, to show where it underperforms."""
    scored = scoring.predict(
        read_table(spark, tables, "score_requests"),
        load_stored_tree(spark, tables, DEPLOYED_TREE),
    )
    deduplicated = scored.select(
        "request_id", "segment_id", "prediction"
    ).dropDuplicates(["request_id"])
    return metrics.report_with_total(
        labels.pair_predictions(
            _read_current_labels(spark, tables), deduplicated, "request_id"
        ),
        "segment_id",
    )


def compare_trees(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the candidate and deployed trees on each request before promoting the candidate."""
    trees = (
        load_stored_tree(spark, tables, name)
        for name in (DEPLOYED_TREE, CANDIDATE_TREE)
    )
    return scoring.compare_trees(
        read_table(spark, tables, "score_requests"),
        _read_current_labels(spark, tables),
        *trees,
    )
