"""Jobs that train new trees or refit and prune stored ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gaintree.operators.labels import labeled_requests
from gaintree.operators.points import quarantine_unusable, training_set, usable_points
from gaintree.operators.rollout import store_predictions
from gaintree.operators.scoring import predict_by_majority_vote
from gaintree.plans.inputs import (
    DEEP_TREE,
    TREE_COLUMNS,
    NUM_FEATURES,
    load_stored_tree,
    read_time_holdout,
    read_training_points,
    read_wide_training_points,
)
from gaintree.sources.folders import store, new_staging_path
from gaintree.sources.frames import create_local_df
from gaintree.sources.tables import read_table
from gaintree.sources.trees import forest_to_df, node_table, save_tree, tree_documents
from gaintree.training import ensembles, explain, growth, revision, segments, variants
from gaintree.training.columns import ColumnEncoding, ColumnTree
from gaintree.training.resumable import grow_tree_resumable
from gaintree.training.selection import train_score_report

TRAINED_TREE = "trained"


def fit_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Train the default tree (max depth 4, all features) on the weighted points."""
    return node_table(
        spark, growth.fit_tree(read_training_points(spark, tables))
    ).select(*TREE_COLUMNS)


def approx_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Train a default-depth tree with faster approximate splits, guaranteed within 0.01 bits of the best gain."""
    tree = growth.grow_tree(
        read_training_points(spark, tables),
        growth.DEFAULT_DEPTH,
        tolerance=0.01,
        strict=False,
    )
    return node_table(spark, tree).select(*TREE_COLUMNS)


def grow_tree(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Grow one tree per `fit_settings` row, and quarantine settings that exclude an unknown feature."""
    settings = read_table(spark, tables, "fit_settings")
    result = variants.grow_for_settings(
        read_training_points(spark, tables), settings, NUM_FEATURES
    )
    store(result.rejected, output or new_staging_path(spark, "rejected-settings"))
    return forest_to_df(spark, result.trees, "setting_name string").select(
        "setting_name", *TREE_COLUMNS
    )


def grow_deep_tree_resumable(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Grow a tree to full depth. Pass the `output` of an interrupted run to resume it."""
    output = output or new_staging_path(spark, "deep-tree")
    return grow_tree_resumable(
        read_training_points(spark, tables), output, max_depth=NUM_FEATURES
    ).select(*TREE_COLUMNS)


def segment_trees(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train a default tree per segment and write all trees to a single node table."""
    nodes = segments.segment_trees(
        read_training_points(spark, tables), "segment_id", NUM_FEATURES
    )
    return store(nodes, output or new_staging_path(spark, "segment-trees")).select(
        "segment_id", *TREE_COLUMNS
    )


def export_segment_trees_json(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train a default tree per segment and export each as a nested JSON document for serving."""
    nodes = segments.segment_trees(
        read_training_points(spark, tables), "segment_id", NUM_FEATURES
    )
    return store(
        tree_documents(nodes, "segment_id", growth.DEFAULT_DEPTH),
        output or new_staging_path(spark, "documents"),
    )


def one_vs_rest_trees(spark: SparkSession, tables: str) -> DataFrame:
    """Train a one-vs-rest tree for each class in `wide_points`."""
    trees = variants.grow_one_vs_rest_trees(read_wide_training_points(spark, tables))
    return forest_to_df(spark, trees, "target_class int").select(
        "target_class", *TREE_COLUMNS
    )


def class_balanced_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Train a tree with balanced class weights, so both classes contribute equally to split selection."""
    return node_table(
        spark, variants.grow_class_balanced_tree(read_training_points(spark, tables))
    ).select(*TREE_COLUMNS)


def retrain_from_outcomes(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Retrain the default tree on the original training set plus newly labeled requests, and save it."""
    requests, outcomes = (
        read_table(spark, tables, name) for name in ("score_requests", "outcomes")
    )
    new_points = usable_points(labeled_requests(requests, outcomes), NUM_FEATURES)
    tree = growth.fit_tree(
        read_training_points(spark, tables).unionByName(
            new_points, allowMissingColumns=True
        )
    )
    return save_tree(
        spark, tree, TRAINED_TREE, output or new_staging_path(spark, "retrained")
    ).select(*TREE_COLUMNS)


def train_save_classify(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Validate the points, train and save the default tree, then reload it and write its predictions."""
    output = output or new_staging_path(spark, "train-classify")
    points = quarantine_unusable(
        read_table(spark, tables, "labeled_points"),
        NUM_FEATURES,
        f"{output}/quarantine",
    )
    nodes = save_tree(spark, growth.fit_tree(points), TRAINED_TREE, f"{output}/model")
    requests = read_table(spark, tables, "score_requests")
    return store_predictions(
        requests, nodes, TRAINED_TREE, f"{output}/predictions"
    ).select("request_id", "prediction")


def lineitem_train_score_report(spark: SparkSession, tables: str) -> DataFrame:
    """Train a tree on `lineitem` to predict whether the net unit price exceeds 2000, and report its metrics."""
    feature_cols = [
        "l_quantity",
        "l_extendedprice",
        "l_discount",
        "l_tax",
        "l_linenumber",
    ]
    quantity, price, discount = (col(name).cast("double") for name in feature_cols[:3])
    points = training_set(
        read_table(spark, tables, "lineitem"),
        feature_cols,
        price * (1 - discount) > 2000 * quantity,
    )
    return train_score_report(usable_points(points, len(feature_cols)))


def classify_named_columns(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train a tree to predict order completion from price, date and priority; save, reload and score all orders."""
    output = output or new_staging_path(spark, "order-status")
    orders = read_table(spark, tables, "orders")
    encoding = ColumnEncoding(
        orders, ["o_totalprice", "o_orderdate", "o_orderpriority"]
    )
    status = col("o_orderstatus")
    points = usable_points(
        encoding.points(when(status == "F", 1).when(status == "O", 0)), width=3
    )
    trained_nodes = growth.grow_node_table(points, growth.DEFAULT_DEPTH, strict=False)
    saved_nodes = encoding.save(trained_nodes, TRAINED_TREE, f"{output}/model")
    return store(
        ColumnTree.load(saved_nodes, TRAINED_TREE).classify(orders, ["o_orderkey"]),
        f"{output}/predictions",
    )


def training_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Return the best threshold and gain of each candidate feature at every split of the default tree."""
    return explain.trace_training(read_training_points(spark, tables))


def feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Rank features by the entropy reduction of their splits in the default tree."""
    tree = growth.grow_tree(
        read_training_points(spark, tables), growth.DEFAULT_DEPTH, strict=False
    )
    return explain.compute_feature_importance(spark, tree, NUM_FEATURES)


def boosted_stumps(spark: SparkSession, tables: str) -> DataFrame:
    """Train ten decision stumps with AdaBoost, upweighting misclassified rows after each round."""
    stumps = ensembles.boost_stumps(read_training_points(spark, tables), n_stumps=10)
    return create_local_df(
        spark,
        ((round_no, *stump) for round_no, stump in enumerate(stumps, 1)),
        "round_no int, feature_index int, threshold double, left_value int, right_value int, error double,"
        " alpha double",
    )


def bagged_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Train 25 bagged trees with feature subsampling, and score the time-based holdout by majority vote."""
    holdout = read_time_holdout(spark, tables)
    trees = ensembles.train_bagged_trees(
        holdout.train, "point_id", n_trees=25, n_excluded=3
    )
    return (
        predict_by_majority_vote(holdout.test, trees)
        .select("point_id", "target", "n_votes", "prediction")
        .distinct()
    )


def refit_leaves(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Refit each leaf of the deep tree to its current majority label, save the tree, and return old and new values."""
    old_tree = load_stored_tree(spark, tables, DEEP_TREE)
    new_tree = revision.refit_leaves(read_training_points(spark, tables), old_tree)
    saved_nodes = save_tree(
        spark, new_tree, DEEP_TREE, output or new_staging_path(spark, "refitted")
    )
    old_values = node_table(spark, old_tree).select(
        "node_no", col("leaf_value").alias("old_value")
    )
    leaves = saved_nodes.filter("is_leaf").join(old_values, "node_no")
    return leaves.select(
        "node_no",
        "n_rows",
        "n_positive",
        "old_value",
        col("leaf_value").alias("new_value"),
    )


def prune_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Prune the deep tree by removing splits that do not reduce its error on the labeled points."""
    labeled_points = read_table(spark, tables, "labeled_points")
    tree, n_errors = revision.prune_tree(
        labeled_points, load_stored_tree(spark, tables, DEEP_TREE)
    )
    return create_local_df(
        spark,
        (
            (
                node_no,
                n.feature_index,
                n.threshold,
                n.leaf_value,
                n.n_rows,
                n_errors[node_no],
            )
            for node_no, n in tree.nodes.items()
        ),
        "node_no bigint, feature_index int, threshold double, leaf_value int, n_rows bigint, n_errors bigint",
    )
