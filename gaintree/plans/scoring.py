"""Jobs that classify rows with stored trees."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaintree.functions.dates import utc_midnight
from gaintree.operators import scoring
from gaintree.operators.rollout import predictions_table, store_predictions
from gaintree.plans.inputs import (
    CANDIDATE_TREE,
    DEEP_TREE,
    DEPLOYED_TREE,
    load_stored_tree,
)
from gaintree.sources import trees
from gaintree.sources.folders import new_staging_path
from gaintree.sources.tables import read_table

ENSEMBLE_PREFIX = "panel_"

# The candidate tree replaces the deployed tree on the rollout date and rescores requests from the cutover date onward.
ROLLOUT_DATE = date(2025, 8, 1)
CUTOVER_DATE = date(2025, 7, 25)


def classify_dataset(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    tree_name: str = DEPLOYED_TREE,
) -> DataFrame:
    """Classify requests with a stored tree and write one prediction per request ID."""
    requests_df, nodes_df = (
        read_table(spark, tables, name) for name in ("score_requests", "tree_nodes")
    )
    predictions_df = store_predictions(
        requests_df,
        nodes_df,
        tree_name,
        output or new_staging_path(spark, "predictions"),
    )
    return predictions_df.select("request_id", "prediction", "missing_input")


def rescore_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert the candidate tree's predictions over the deployed tree's, from the cutover date onward."""
    output = output or new_staging_path(spark, "predictions")
    requests_df, nodes_df = (
        read_table(spark, tables, name) for name in ("score_requests", "tree_nodes")
    )
    if not predictions_table(spark, output).latest():
        pre_rollout_df = requests_df.filter(
            col("requested_at") < utc_midnight(ROLLOUT_DATE)
        )
        store_predictions(pre_rollout_df, nodes_df, DEPLOYED_TREE, output)
    post_cutover_df = requests_df.filter(
        col("requested_at") >= utc_midnight(CUTOVER_DATE)
    )
    return store_predictions(post_cutover_df, nodes_df, CANDIDATE_TREE, output).drop(
        "missing_input"
    )


def predict_deep_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Return each labeled point's leaf and prediction from the deep tree, which has thousands of nodes."""
    scored_df = scoring.predict(
        read_table(spark, tables, "labeled_points"),
        load_stored_tree(spark, tables, DEEP_TREE),
    )
    return scored_df.select("point_id", "target", "node_no", "prediction")


def decision_paths(spark: SparkSession, tables: str) -> DataFrame:
    """List the splits on each request's decision path through the candidate tree."""
    requests_df = read_table(spark, tables, "score_requests")
    return scoring.trace_decision_paths(
        requests_df, load_stored_tree(spark, tables, CANDIDATE_TREE)
    )


def panel_vote(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each request by majority vote of the stored tree ensemble."""
    nodes_df = read_table(spark, tables, "tree_nodes")
    ensemble = trees.load_trees(
        nodes_df.filter(col("tree_name").startswith(ENSEMBLE_PREFIX))
    )
    votes_df = scoring.predict_by_majority_vote(
        read_table(spark, tables, "score_requests"), list(ensemble.values())
    )
    return votes_df.select("request_id", "n_trees", "n_votes", "prediction").distinct()


def classify_by_segment_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each request with its segment's latest JSON tree as of the request time."""
    requests_df, documents_df = (
        read_table(spark, tables, name) for name in ("score_requests", "tree_documents")
    )
    return scoring.classify_by_segment_tree(requests_df, documents_df)


def import_tree_json(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Flatten the nested JSON trees into a single node table, quarantining malformed documents."""
    documents_df = read_table(spark, tables, "tree_documents")
    return trees.import_tree_documents(
        documents_df, output or new_staging_path(spark, "imported-trees")
    ).accepted


def simplify_tree_documents(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Simplify each stored JSON tree without changing its predictions, and return the remaining nodes."""
    documents_df = read_table(spark, tables, "tree_documents")
    simplified = trees.simplify_tree_documents(
        documents_df, output or new_staging_path(spark, "simplified-trees")
    )
    return trees.parse_document_nodes(simplified.accepted).drop("depth", "is_leaf")
