"""Maintain a persisted predictions table. Each job can be interrupted at any point and safely rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from gaintree.errors import TooLargeError
from gaintree.operators.node_tables import predict_by_join
from gaintree.operators.scoring import classify_requests
from gaintree.sources.commits import KeyedTable
from gaintree.sources.trees import load_tree

_PREDICTIONS_DDL = "request_id bigint, tree_name string, prediction int, missing_input boolean, previous_prediction int"


def predictions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by `store_predictions`, with one row per request."""
    return KeyedTable(spark, path, _PREDICTIONS_DDL, key="request_id")


def _classify(requests: DataFrame, nodes: DataFrame, tree_name: str) -> DataFrame:
    try:
        return classify_requests(requests, load_tree(nodes, tree_name))
    except TooLargeError:
        with_tree_name = requests.select(
            "request_id", "features", lit(tree_name).alias("tree_name")
        )
        scored_df = predict_by_join(
            with_tree_name, nodes.filter(col("tree_name") == tree_name), "tree_name"
        )
        return scored_df.select("request_id", "prediction", "missing_input").distinct()


def store_predictions(
    requests: DataFrame, nodes: DataFrame, tree_name: str, path: str
) -> DataFrame:
    """Classify requests with a tree from a node table, upsert the results, and return the updated table.

    When another tree's prediction is overwritten, it is saved as `previous_prediction`. Only new and changed rows
    are written, so the job is idempotent. Raises `TreeNotFoundError` for an unknown `tree_name`.
    """
    table = predictions_table(requests.sparkSession, path)
    scored_df = _classify(requests, nodes, tree_name).withColumn(
        "tree_name", lit(tree_name)
    )
    result_cols = ["tree_name", "prediction", "missing_input"]
    existing_df = table.read().select(
        "request_id", struct(*result_cols).alias("old"), "previous_prediction"
    )
    changed_df = scored_df.join(existing_df, "request_id", "left").filter(
        ~struct(*result_cols).eqNullSafe(col("old"))
    )
    replaced_prediction = when(col("old.tree_name") != tree_name, col("old.prediction"))
    previous_prediction = replaced_prediction.otherwise(
        col("previous_prediction")
    ).alias("previous_prediction")
    table.upsert(changed_df.select("request_id", *result_cols, previous_prediction))
    return table.read()
