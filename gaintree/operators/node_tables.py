"""Join-based scoring against a node table, for trees that are too large or too numerous to load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, struct, when

from gaintree.functions.points import feature, goes_right, is_missing
from gaintree.model import ROOT
from gaintree.operators.joins import can_broadcast, lookup_join
from gaintree.sources.folders import materialize

_LEVELS_PER_PLAN = 8


def predict_by_join(df: DataFrame, nodes: DataFrame, tree_col: str) -> DataFrame:
    """Score each row with the tree identified by `tree_col`, joining the node table once per tree level.

    Adds `node_no`, `prediction` and `missing_input`, which indicates whether the decision path tested a missing
    feature. All three are null if the row's tree is not in the table. The table is read once per level.
    """
    depth = (length(F.bin("node_no")) - 1).alias("depth")
    level_sizes = dict(nodes.groupBy(depth).count().collect())
    join_key = struct(tree_col, "node_no").alias("_place")
    node = struct("is_leaf", "feature_index", "threshold", "leaf_value").alias("_node")

    feature_value = feature(col("_node.feature_index"))
    is_split = ~col("_node.is_leaf")
    child_no = col("node_no") * 2 + when(
        goes_right(feature_value, col("_node.threshold")), 1
    ).otherwise(0)
    column_updates = {
        "node_no": when(is_split, child_no).otherwise(col("node_no")),
        "prediction": when(~is_split, col("_node.leaf_value")).otherwise(
            col("prediction")
        ),
        "missing_input": greatest(
            "missing_input", is_split & is_missing(feature_value)
        ),
    }

    traversal_df = df.selectExpr(
        "*",
        f"{ROOT}L AS node_no",
        "int(NULL) AS prediction",
        "boolean(NULL) AS missing_input",
    )
    for level, n_nodes in sorted(level_sizes.items()):
        # Materialize because a non-broadcast lookup join reads its input twice, and long join chains are slow to plan.
        if level and (not can_broadcast(n_nodes) or level % _LEVELS_PER_PLAN == 0):
            traversal_df = materialize(traversal_df, "walk")
        lookup_df = nodes.filter(depth == level).select(join_key, node)
        traversal_df = (
            lookup_join(
                traversal_df.select("*", join_key), lookup_df, "_place", n_nodes
            )
            .withColumns(column_updates)
            .drop("_place", "_node")
        )
    return traversal_df.withColumn(
        "node_no", when(col("missing_input").isNotNull(), col("node_no"))
    )
