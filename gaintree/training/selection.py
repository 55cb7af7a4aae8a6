"""Out-of-sample evaluation, depth tuning and feature selection.

Methods that need several trees train them in shared scans and score them in one additional scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    lit,
    pmod,
    posexplode,
)

from gaintree.functions.arrays import array_literal
from gaintree.functions.dates import month_start, utc_midnight, utc_month_index
from gaintree.functions.routing import prediction, predictions
from gaintree.model import ROOT, Tree, node_depth, majority_class
from gaintree.operators.inspection import recompute_node_counts
from gaintree.operators.metrics import (
    CONFUSION,
    classification_report,
    leaf_confusion,
    with_rates,
)
from gaintree.operators.node_tables import predict_by_join
from gaintree.operators.samples import (
    make_leave_one_key_out_sampler,
    make_expanding_window_sampler,
)
from gaintree.operators.scoring import predict, predict_by_key
from gaintree.operators.search import MAX_SAMPLES, open_search
from gaintree.sources.folders import materialize
from gaintree.sources.frames import collect_at_most, create_local_df
from gaintree.training.growth import DEFAULT_DEPTH, TreeSpec, grow_forest, grow_tree
from gaintree.training.segments import segment_trees


class Holdout(NamedTuple):
    train: DataFrame
    test: DataFrame


def split_holdout_by_date(points: DataFrame, time_col: str, cutoff: date) -> Holdout:
    """Split points into train (before the UTC `cutoff` date) and test (on or after it), dropping null timestamps."""
    return Holdout(
        points.filter(col(time_col) < utc_midnight(cutoff)),
        points.filter(col(time_col) >= utc_midnight(cutoff)),
    )


def train_score_report(points: DataFrame, max_depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Train a tree and return a single row with `n_rows` and its training metrics.

    The metrics use the per-leaf row and positive counts from training, which avoids another scan.
    """
    tree = grow_tree(points, max_depth)
    counts = leaf_confusion(
        tree,
        {
            node_no: (tree.nodes[node_no].n_rows, tree.nodes[node_no].n_positive)
            for node_no in tree.leaves
        },
    )
    ddl = ", ".join(f"{name} bigint" for name in ("n_rows", *CONFUSION))
    return with_rates(
        create_local_df(points.sparkSession, [(sum(counts), *counts)], ddl)
    )


def holdout_report(holdout: Holdout, max_depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Fit a tree on the training set and report its metrics for each `data_set`: 'train' and 'test'."""
    tree = grow_tree(holdout.train, max_depth, strict=False)
    train_df, test_df = (
        df.withColumn("data_set", lit(name)) for name, df in holdout._asdict().items()
    )
    return classification_report(
        predict(train_df.unionByName(test_df), tree), by=["data_set"]
    )


def segment_holdout_report(
    holdout: Holdout, key: str, width: int, max_depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Compare a shared tree with per-segment trees on each segment's `n_test` test points.

    `n_correct_shared` counts correct predictions by one tree trained on all segments. `n_correct_own` counts those
    by the segment's own tree, and is null for a segment with no training points.
    """
    shared_prediction = prediction(
        grow_tree(holdout.train, max_depth, strict=False)
    ).alias("shared")
    segment_nodes = materialize(
        segment_trees(holdout.train, key, width, max_depth), "segment-trees"
    )
    scored = predict_by_join(
        holdout.test.select(key, "features", "target", shared_prediction),
        segment_nodes,
        key,
    )
    return scored.groupBy(key).agg(
        count("*").alias("n_test"),
        count_if(col("shared") == col("target")).alias("n_correct_shared"),
        F.sum((col("prediction") == col("target")).cast("int")).alias("n_correct_own"),
    )


def cross_validate(
    points: DataFrame, key: str, n_folds: int, max_depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Run k-fold cross-validation and report metrics per held-out `fold`, defined as `key` modulo `n_folds`."""
    folds = range(n_folds)
    points = points.withColumn("fold", pmod(key, lit(n_folds)).cast("int"))
    with open_search(
        points, col("fold"), make_leave_one_key_out_sampler(folds)
    ) as search:
        trees = grow_forest(
            search, [TreeSpec(max_depth, sample=fold) for fold in folds]
        )
    return classification_report(
        predict_by_key(points, "fold", dict(zip(folds, trees))), by=["fold"]
    )


def monthly_backtest(
    points: DataFrame, time_col: str, max_depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Report metrics for each UTC month after the first, using a tree trained on the `n_train` points before it."""
    points = points.filter(col(time_col).isNotNull()).withColumn(
        "month_no", utc_month_index(time_col)
    )
    month_rows = collect_at_most(
        points.select("month_no").distinct(), MAX_SAMPLES, "months"
    )
    months = sorted(row.month_no for row in month_rows)[1:]
    with open_search(
        points, col("month_no"), make_expanding_window_sampler(months)
    ) as search:
        trees = grow_forest(
            search, [TreeSpec(max_depth, sample=month) for month in months]
        )

    scored = predict_by_key(
        points.filter(col("month_no").isin(months)),
        "month_no",
        dict(zip(months, trees)),
    )
    report = classification_report(scored, by=["month_no"])
    train_sizes = array_literal(
        [search.samples[month].rows for month in months], "array<bigint>"
    )
    n_train = train_sizes[
        array_position(array_literal(months, "array<int>"), col("month_no")) - 1
    ].alias("n_train")
    return report.select(
        month_start("month_no").alias("month_start"), n_train, "*"
    ).drop("month_no")


def depth_sweep(holdout: Holdout, max_depth: int) -> DataFrame:
    """Report `n_leaves`, `train_accuracy` and `test_accuracy` for each depth limit from 0 to `max_depth`.

    `is_best` marks the smallest depth with the highest test accuracy. Truncating a greedy tree is equivalent to
    training it to that depth, so only the deepest tree is trained.
    """
    train_tree = grow_tree(holdout.train, max_depth, strict=False)
    test_tree = recompute_node_counts(holdout.test, train_tree)

    def compute_accuracy(eval_tree: Tree, leaves: Sequence[int]) -> float | None:
        n_correct = 0
        for node_no in leaves:
            train_node = train_tree.nodes[node_no]
            eval_node = eval_tree.nodes[node_no]
            predicts_positive = majority_class(train_node.n_rows, train_node.n_positive)
            n_correct += (
                eval_node.n_positive
                if predicts_positive
                else eval_node.n_rows - eval_node.n_positive
            )
        return (
            n_correct / eval_tree.nodes[ROOT].n_rows
            if eval_tree.nodes[ROOT].n_rows
            else None
        )

    rows = []
    for depth in range(max_depth + 1):
        leaves = [
            node_no
            for node_no, node in train_tree.nodes.items()
            if node_depth(node_no) == depth
        ]
        leaves += [
            node_no for node_no in train_tree.leaves if node_depth(node_no) < depth
        ]
        rows.append(
            (
                depth,
                len(leaves),
                compute_accuracy(train_tree, leaves),
                compute_accuracy(test_tree, leaves),
            )
        )
    best_row = max(rows, key=lambda row: row[-1] or 0.0)
    return create_local_df(
        holdout.train.sparkSession,
        ((*row, row is best_row) for row in rows),
        "max_depth int, n_leaves int, train_accuracy double, test_accuracy double, is_best boolean",
    )


def _count_correct(points: DataFrame, trees: Sequence[Tree]) -> list[int]:
    """Return the number of correct predictions for each tree."""
    scored = points.select(
        "target", posexplode(predictions(trees)).alias("tree_no", "prediction")
    )
    counts = dict(
        scored.filter(col("prediction") == col("target"))
        .groupBy("tree_no")
        .count()
        .collect()
    )
    return [counts.get(tree_no, 0) for tree_no in range(len(trees))]


def feature_ablation(
    holdout: Holdout, width: int, max_depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """For each `excluded_feature`, report the `root_feature` and test `n_correct` of a tree trained without it.

    `n_lost` is the drop in correct test predictions relative to a baseline tree trained on all features.
    """
    specs = [TreeSpec(max_depth, [index]) for index in range(width)]
    with open_search(holdout.train) as search:
        trees = grow_forest(search, [*specs, TreeSpec(max_depth)])
    *counts, baseline = _count_correct(holdout.test, trees)
    return create_local_df(
        holdout.train.sparkSession,
        (
            (index, trees[index].nodes[ROOT].feature_index, n, baseline - n)
            for index, n in enumerate(counts)
        ),
        "excluded_feature int, root_feature int, n_correct bigint, n_lost bigint",
    )


def select_features(
    holdout: Holdout, width: int, n_features: int, max_depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Run greedy forward selection, adding the feature that maximizes test accuracy in each round.

    Returns `round_no`, the added `feature_index` and the resulting `n_correct`. Ties are broken by lowest index.
    """
    remaining = list(range(width))
    selected = []
    with open_search(holdout.train) as search:
        for round_no in range(1, min(n_features, width) + 1):
            specs = [
                TreeSpec(max_depth, [other for other in remaining if other != index])
                for index in remaining
            ]
            counts = _count_correct(holdout.test, grow_forest(search, specs))
            selected.append(
                (round_no, remaining.pop(counts.index(max(counts))), max(counts))
            )
    return create_local_df(
        holdout.train.sparkSession,
        selected,
        "round_no int, feature_index int, n_correct bigint",
    )
