"""Score rows with decision trees, regardless of the length or contents of their `features` arrays.

Requests are rows with a `request_id` and may have been delivered more than once. Where possible, they are
deduplicated after scoring so that predictions are shuffled instead of features.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    count,
    count_if,
    exists,
    inline,
    lit,
    posexplode,
    spark_partition_id,
    struct,
)

from gaintree.functions.arrays import array_literal
from gaintree.functions.points import feature, is_binary, is_missing
from gaintree.functions.routing import (
    NodeArrays,
    leaf_node_no,
    leaf_position,
    leaf_value,
    predictions,
)
from gaintree.functions.tree_json import flatten_tree_json
from gaintree.model import Tree, node_depth, path_from_root
from gaintree.operators.joins import as_of_join
from gaintree.operators.metrics import (
    CONFUSION,
    confusion_counts,
    is_binary_pair,
    with_rates,
)
from gaintree.operators.node_tables import predict_by_join
from gaintree.operators.statistics import majority_vote
from gaintree.sources.folders import materialize
from gaintree.sources.frames import create_local_df, spread

_STEPS_DDL = "array<array<struct<step_no:int,node_no:bigint,feature_index:int,threshold:double,side:string>>>"


def predict(df: DataFrame, tree: Tree) -> DataFrame:
    """Add `node_no`, the leaf that each row reaches, and its `prediction`. Supports streaming DataFrames."""
    leaf_index = col("_leaf")
    return (
        df.withColumn("_leaf", leaf_position(tree))
        .withColumns(
            {
                "node_no": leaf_node_no(tree, leaf_index),
                "prediction": leaf_value(tree, leaf_index),
            }
        )
        .drop("_leaf")
    )


def predict_by_key(df: DataFrame, key: str, trees: Mapping[int, Tree]) -> DataFrame:
    """Add `prediction` from the tree identified by each row's integer `key`, or null if no tree matches."""
    node_arrays = NodeArrays(trees)
    traversal_df = df.withColumn(node_arrays.SLOT, node_arrays.root(col(key)))
    next_slot = node_arrays.next()
    for _ in range(max((tree.depth for tree in trees.values()), default=0)):
        traversal_df = traversal_df.withColumn(node_arrays.SLOT, next_slot)
    return traversal_df.withColumn(
        "prediction", node_arrays.field("leaf_value", "int")
    ).drop(node_arrays.SLOT)


def predict_by_majority_vote(df: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Add `n_trees`, `n_votes` (the number of trees predicting 1) and the majority `prediction`; ties predict 0."""
    votes = col("_ballots")
    n_votes = array_size(votes) - array_size(array_remove(votes, 1))
    return (
        df.withColumn("_ballots", predictions(trees))
        .withColumns({"n_trees": lit(len(trees)), "n_votes": n_votes})
        .withColumn("prediction", majority_vote("n_votes", len(trees)))
        .drop("_ballots")
    )


def _lookup_decision_steps(tree: Tree, leaf_index: Column) -> Column:
    """Return the decision path to the leaf at `leaf_index`, an index computed by `leaf_position`."""

    def build_step(child_no: int) -> dict:
        split = tree.nodes[child_no // 2]
        return {
            "step_no": node_depth(child_no),
            "node_no": child_no // 2,
            "feature_index": split.feature_index,
            "threshold": split.threshold,
            "side": "right" if child_no % 2 else "left",
        }

    return array_literal(
        [
            [build_step(node_no) for node_no in path_from_root(leaf)[1:]]
            for leaf in tree.leaves
        ],
        _STEPS_DDL,
    )[leaf_index]


def classify_requests(requests: DataFrame, tree: Tree) -> DataFrame:
    """Return each distinct request's `prediction` and `missing_input` (whether its path tested a missing feature)."""
    leaf_index = col("_leaf")
    path_features = [
        list({step.feature_index for step in tree.path(leaf)}) for leaf in tree.leaves
    ]
    missing_input = exists(
        array_literal(path_features, "array<array<int>>")[leaf_index],
        lambda index: is_missing(feature(index)),
    )
    return (
        requests.withColumn("_leaf", leaf_position(tree))
        .select(
            "request_id",
            leaf_value(tree, leaf_index).alias("prediction"),
            missing_input.alias("missing_input"),
        )
        .dropDuplicates(["request_id"])
    )


def trace_decision_paths(requests: DataFrame, tree: Tree) -> DataFrame:
    """Return one row per split on each distinct request's decision path, with the final `prediction`."""
    routed_df = requests.dropDuplicates(["request_id"]).withColumn(
        "_leaf", leaf_position(tree)
    )
    return routed_df.select(
        "*", inline(_lookup_decision_steps(tree, col("_leaf")))
    ).select(
        "request_id",
        "step_no",
        "node_no",
        "feature_index",
        "threshold",
        feature(col("feature_index")).alias("feature_value"),
        "side",
        leaf_value(tree, col("_leaf")).alias("prediction"),
    )


def classify_by_segment_tree(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Classify each distinct request with its segment's latest valid JSON tree as of the request time.

    Ties on `saved_at` are broken by the highest `tree_id`. `tree_id` and `prediction` are null for a request with
    no segment or no matching tree. Scales to any number of trees: each request is assigned only a tree ID and is
    then joined to the nodes on its own decision path.
    """

    def build_sort_key(time_col: str, is_request: bool, id_col: str) -> Column:
        """Build the sort key within a segment. The partition ID lets even duplicate requests be split across slices."""
        sort_key = struct(time_col, lit(is_request), id_col, spark_partition_id())
        return sort_key.cast(
            "struct<time:timestamp,is_request:boolean,id:bigint,part:int>"
        ).alias("moment")

    parsed_df = spread(documents.filter(col("segment_id").isNotNull())).select(
        "segment_id",
        build_sort_key("saved_at", False, "tree_id"),
        "tree_id",
        flatten_tree_json("tree_json")["nodes"].alias("nodes"),
    )
    versions = materialize(parsed_df, "tree-versions").filter(col("nodes").isNotNull())
    keyed_requests = requests.select(
        "segment_id", build_sort_key("requested_at", True, "request_id"), "features"
    )
    matched_df = as_of_join(keyed_requests, versions, "segment_id", "moment", "tree_id")
    assigned_df = matched_df.select(
        col("moment.id").alias("request_id"), "tree_id", "features"
    )
    scored_df = predict_by_join(
        assigned_df, versions.select("tree_id", inline("nodes")), "tree_id"
    )
    return scored_df.select("request_id", "tree_id", "prediction").distinct()


def evaluate_trees(points: DataFrame, trees: Mapping[str, Tree]) -> DataFrame:
    """Compute metrics for every `tree_name` in one scan; `n_ignored` counts non-binary target/prediction pairs."""
    scored_df = points.select(
        "target",
        posexplode(predictions(list(trees.values()))).alias("tree_no", "prediction"),
    )
    counts = scored_df.groupBy("tree_no").agg(
        count_if(~is_binary_pair()).alias("n_ignored"), *confusion_counts()
    )
    tree_names = create_local_df(
        points.sparkSession, enumerate(trees), "tree_no int, tree_name string"
    )
    return with_rates(
        tree_names.join(counts, "tree_no", "left")
        .select("tree_name", "n_ignored", *CONFUSION)
        .fillna(0)
    )


def compare_trees(
    requests: DataFrame, labels: DataFrame, champion: Tree, challenger: Tree
) -> DataFrame:
    """Return one row counting disagreements on distinct requests and which tree is correct on those labeled 0 or 1."""
    predictions_df = requests.select(
        "request_id", predictions([champion, challenger]).alias("both")
    )
    scored_df = predictions_df.select(
        "request_id", col("both")[0].alias("old"), col("both")[1].alias("new")
    )
    has_binary_label = is_binary("target")
    champion_correct, challenger_correct = (
        col(name).eqNullSafe(col("target")) for name in ("old", "new")
    )
    joined_df = scored_df.dropDuplicates(["request_id"]).join(
        labels, "request_id", "left"
    )
    return joined_df.agg(
        count("*").alias("n_requests"),
        count_if(~col("old").eqNullSafe(col("new"))).alias("n_disagree"),
        count_if(has_binary_label & champion_correct & challenger_correct).alias(
            "both_right"
        ),
        count_if(has_binary_label & champion_correct & ~challenger_correct).alias(
            "only_champion_right"
        ),
        count_if(has_binary_label & ~champion_correct & challenger_correct).alias(
            "only_challenger_right"
        ),
        count_if(has_binary_label & ~champion_correct & ~challenger_correct).alias(
            "both_wrong"
        ),
    )
