"""Inspect a tree's behavior on a dataset.

Each operator aggregates the rows to per-leaf counts in a single scan. Later steps scale only with the tree size.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from gaintree.functions.arrays import count_below, array_literal
from gaintree.functions.dates import utc_week_start
from gaintree.functions.entropy import binary_entropy
from gaintree.functions.points import is_binary
from gaintree.functions.routing import NodeArrays
from gaintree.model import Node, Tree, node_depth, path_from_root
from gaintree.operators.candidates import class_weight_sums
from gaintree.operators.metrics import with_rates
from gaintree.operators.points import feature_values
from gaintree.operators.running import add_running_totals
from gaintree.operators.scoring import predict
from gaintree.operators.statistics import row_count_aggs
from gaintree.sources.frames import create_local_df


def leaf_counts(points: DataFrame, tree: Tree) -> DataFrame:
    """Return `n_rows` and `n_positive` for each non-empty leaf `node_no`."""
    return predict(points, tree).groupBy("node_no").agg(*row_count_aggs())


def recompute_node_counts(points: DataFrame, tree: Tree) -> Tree:
    """Return a copy of the tree with each node's `n_rows` and `n_positive` recomputed from `points`."""
    n_rows, n_positive = Counter(), Counter()
    for leaf in leaf_counts(points, tree).collect():
        n_rows.update(dict.fromkeys(path_from_root(leaf.node_no), leaf.n_rows))
        n_positive.update(dict.fromkeys(path_from_root(leaf.node_no), leaf.n_positive))
    return Tree(
        {
            no: Node(*node[:4], n_rows[no], n_positive[no])
            for no, node in tree.nodes.items()
        }
    )


def describe_tree(points: DataFrame, tree: Tree) -> DataFrame:
    """Return every node with its `depth` and the `n_rows`, `n_positive` and weighted `entropy` of its points."""
    spark = points.sparkSession
    nodes = create_local_df(
        spark,
        ((no, node_depth(no), *node[:4]) for no, node in sorted(tree.nodes.items())),
        "node_no bigint, depth int, is_leaf boolean, feature_index int, threshold double, leaf_value int",
    )
    stat_cols = ("n_rows", "n_positive", "w0", "w1")
    leaf_stats = (
        predict(points, tree)
        .groupBy("node_no")
        .agg(*row_count_aggs(), *class_weight_sums())
    )
    ancestors = expr(
        f"transform(sequence(0, {tree.depth}), up -> shiftright(node_no, up))"
    )
    node_stats = (
        leaf_stats.select(explode(ancestors).alias("node_no"), *stat_cols)
        .groupBy("node_no")
        .agg(*(F.sum(name).alias(name) for name in stat_cols))
    )
    nodes_with_stats = nodes.join(node_stats, "node_no", "left").fillna(0, stat_cols)
    return nodes_with_stats.withColumn("entropy", binary_entropy("w0", "w1")).drop(
        "w0", "w1"
    )


def leaf_rules(points: DataFrame, tree: Tree) -> DataFrame:
    """Return each leaf's rule as intervals `lower_bound < feature <= upper_bound`, with `n_rows` and `n_correct`.

    There is one row per leaf and feature on its path; a null bound means unbounded.
    """
    path_steps = create_local_df(
        points.sparkSession,
        (
            (leaf, tree.nodes[leaf].leaf_value, *step)
            for leaf in tree.leaves
            for step in tree.path(leaf)
        ),
        "node_no bigint, leaf_value int, feature_index int, threshold double, goes_right boolean",
    )
    rules = path_steps.groupBy("node_no", "feature_index").agg(
        F.max(when(col("goes_right"), col("threshold"))).alias("lower_bound"),
        F.min(when(~col("goes_right"), col("threshold"))).alias("upper_bound"),
        F.max("leaf_value").alias("leaf_value"),
    )
    n_correct = count_if(col("target") == col("prediction"))
    coverage = (
        predict(points, tree)
        .groupBy("node_no")
        .agg(count("*").alias("n_rows"), n_correct.alias("n_correct"))
    )
    return rules.join(coverage, "node_no", "left").fillna(0, ["n_rows", "n_correct"])


def precision_recall_curve(points: DataFrame, tree: Tree) -> DataFrame:
    """Compute metrics for each `cutoff`, predicting positive for leaves whose positive rate is at or above it."""
    leaves = leaf_counts(points.filter(is_binary("target")), tree)
    cutoffs = leaves.groupBy((col("n_positive") / col("n_rows")).alias("cutoff")).agg(
        F.sum("n_positive").alias("positives"),
        F.sum(col("n_rows") - col("n_positive")).alias("negatives"),
    )
    # There is at most one cutoff per leaf, so an unpartitioned window is safe.
    ranked = cutoffs.withColumn(
        "cutoff_rank", row_number().over(Window.orderBy(desc("cutoff")))
    )
    return with_rates(
        add_running_totals(
            ranked, [], "cutoff_rank", ["positives", "negatives"], bucket=None
        ).select(
            "cutoff_rank",
            "cutoff",
            col("left_positives").alias("true_positive"),
            col("left_negatives").alias("false_positive"),
            col("right_negatives").alias("true_negative"),
            col("right_positives").alias("false_negative"),
        )
    )


def weekly_leaf_drift(
    training: DataFrame, requests: DataFrame, tree: Tree
) -> DataFrame:
    """Compare each leaf's share of distinct requests per UTC week with its share of the training rows.

    `week_distance` is the total variation distance, half the sum of the absolute differences. It is the share of
    requests that would have to change leaves for the week to match the training distribution.
    """
    week_start = utc_week_start("requested_at").alias("week_start")
    request_leaves = (
        predict(requests, tree).select("request_id", week_start, "node_no").distinct()
    )
    by_week = (
        request_leaves.groupBy("week_start", "node_no").count().groupBy("week_start")
    )
    weekly_counts = by_week.agg(
        collect_list(struct("node_no", "count")).alias("reached")
    )
    # Append a zero count for every leaf to each week's list so that leaves without requests still get a row.
    zero_counts = array_literal(
        [{"node_no": no, "count": 0} for no in tree.leaves],
        "array<struct<node_no:bigint,count:bigint>>",
    )
    request_counts = (
        weekly_counts.select("week_start", inline(concat("reached", zero_counts)))
        .groupBy("week_start", "node_no")
        .agg(F.sum("count").alias("n_requests"))
    )
    training_counts = (
        predict(training, tree).groupBy("node_no").agg(count("*").alias("n_trained"))
    )

    week_window = Window.partitionBy("week_start")
    counts = request_counts.join(training_counts, "node_no", "left").fillna(
        0, ["n_trained"]
    )
    shares = counts.select(
        "week_start",
        "node_no",
        "n_requests",
        (col("n_requests") / F.sum("n_requests").over(week_window)).alias(
            "request_share"
        ),
        try_divide("n_trained", F.sum("n_trained").over(week_window)).alias(
            "training_share"
        ),
    )
    abs_diff = F.abs(col("request_share") - col("training_share"))
    return shares.withColumn("week_distance", F.sum(abs_diff).over(week_window) / 2)


def permutation_importance(points: DataFrame, tree: Tree, n_features: int) -> DataFrame:
    """Return `base_accuracy` and each feature's `shuffled_accuracy` after permuting its values among valid points.

    The result is the exact mean over all permutations, computed without permuting the data. With one feature masked,
    a point follows both branches of every split on it. Each leaf it reaches is weighted by the fraction of the
    feature's values in that leaf's interval, so only counts per leaf and per bin between thresholds are needed.
    """
    thresholds = [
        sorted(_feature_thresholds(tree, index)) for index in range(n_features)
    ]
    bin_edges = array_literal(thresholds, "array<array<double>>")[col("feature_index")]
    bin_col = count_below(
        bin_edges, col("feature_value"), max(map(len, thresholds), default=0)
    )
    counts = [[0] * (len(edges) + 1) for edges in thresholds]
    for index, bin_index, n_rows in (
        feature_values(points).groupBy("feature_index", bin_col).count().collect()
    ):
        counts[index][bin_index] = n_rows
    cum_counts = [
        dict(zip([-math.inf, *edges, math.inf], accumulate(n, initial=0)))
        for edges, n in zip(thresholds, counts)
    ]
    n_points = sum(counts[0]) if counts else 0

    n_correct = Counter()
    used_features = [index for index in range(n_features) if thresholds[index]]
    for index, leaf, n_rows in _count_correct_with_masked_feature(
        points, tree, [None, *used_features]
    ).collect():
        n_correct[index] += n_rows * (
            1
            if index is None
            else _count_values_in_leaf_range(tree, leaf, index, cum_counts[index])
            / n_points
        )
    rows = (
        (
            index,
            n_correct[None] / n_points,
            n_correct[index if thresholds[index] else None] / n_points,
        )
        for index in range(n_features if n_points else 0)
    )
    return create_local_df(
        points.sparkSession,
        rows,
        "feature_index int, base_accuracy double, shuffled_accuracy double",
    )


def _splits_finite_values(threshold: float | None) -> bool:
    """Return whether finite values can fall on both sides of the threshold."""
    return threshold is not None and math.isfinite(threshold)


def _feature_thresholds(tree: Tree, index: int) -> set[float]:
    splits = map(tree.nodes.get, tree.splits)
    return {
        node.threshold
        for node in splits
        if node.feature_index == index and _splits_finite_values(node.threshold)
    }


def _count_values_in_leaf_range(
    tree: Tree, leaf: int, index: int, cum_counts: dict[float, int]
) -> int:
    """Count the feature's values that fall in the leaf's interval, given cumulative counts per threshold."""
    steps = [
        step
        for step in tree.path(leaf)
        if step.feature_index == index and _splits_finite_values(step.threshold)
    ]
    lower_bound = max(
        (step.threshold for step in steps if step.goes_right), default=-math.inf
    )
    upper_bound = min(
        (step.threshold for step in steps if not step.goes_right), default=math.inf
    )
    return max(cum_counts[upper_bound] - cum_counts[lower_bound], 0)


def _count_correct_with_masked_feature(
    points: DataFrame, tree: Tree, masked_features: list[int | None]
) -> DataFrame:
    """For each masked feature and leaf, count the points that can reach the leaf and whose target matches its value."""
    nodes = NodeArrays({0: tree})
    threshold = nodes.field("threshold", "double")
    is_masked = (nodes.field("feature_index", "int") == col("unknown")) & (
        F.abs(threshold) < math.inf
    )
    children = array_distinct(array(nodes.child(lit(0)), nodes.child(lit(1))))
    routed = points.select(
        "features",
        "target",
        explode(array_literal(masked_features, "array<int>")).alias("unknown"),
    )
    routed = routed.withColumn(nodes.SLOT, nodes.root(lit(0)))
    for _ in range(tree.depth):
        routed = routed.withColumn(
            nodes.SLOT,
            explode(when(is_masked, children).otherwise(array(nodes.next()))),
        )
    correct_df = routed.filter(nodes.field("leaf_value", "int") == col("target"))
    return correct_df.groupBy("unknown", nodes.node_no()).count()
