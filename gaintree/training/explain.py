"""Model explainability: training traces and feature importance."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaintree.functions.entropy import denoise_gain
from gaintree.model import ROOT, Tree
from gaintree.operators.best_splits import build_split_table
from gaintree.operators.search import open_search
from gaintree.operators.tallies import Split
from gaintree.sources.frames import create_local_df
from gaintree.training.growth import DEFAULT_DEPTH, TreeBuilder, TreeSpec


def trace_training(points: DataFrame, max_depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Train a tree and return each feature's best `threshold` and `gain` at every internal node.

    `chosen` marks the selected split. Features that are constant in the node or used by an ancestor are omitted.
    """
    trace: list[tuple[int, Split]] = []
    with open_search(points) as search:
        builder = TreeBuilder(search, TreeSpec(max_depth))
        while builder.unsearched:
            requests = {
                node_no: builder.contest(node_no)
                for node_no in sorted(builder.unsearched)
            }
            feature_requests = [
                (node_no, req._replace(features=[index]))
                for node_no, req in requests.items()
                for index in req.features
            ]
            candidates = defaultdict(list)
            for (node_no, _), split in zip(
                feature_requests,
                search.best_splits([req for _, req in feature_requests]),
            ):
                candidates[node_no].append(split)
            builder.extend(
                {
                    node_no: max(splits, key=Split.merit)
                    for node_no, splits in candidates.items()
                }
            )
            trace += [
                (node_no, split)
                for node_no, splits in candidates.items()
                for split in splits
                if split.divides
            ]

    chosen_features = (
        (node_no, builder.tree.nodes[node_no].feature_index)
        for node_no in builder.tree.splits
    )
    return (
        build_split_table(points.sparkSession, trace, "node_no bigint")
        .join(
            create_local_df(
                points.sparkSession, chosen_features, "node_no bigint, taken int"
            ),
            "node_no",
        )
        .withColumn("chosen", col("feature_index") == col("taken"))
        .select(
            "node_no", "feature_index", "threshold", "gain", "node_entropy", "chosen"
        )
    )


def compute_feature_importance(
    spark: SparkSession, tree: Tree, width: int
) -> DataFrame:
    """Return each feature's split count (`n_splits`) and total entropy reduction (`importance`) in a trained tree.

    Each split contributes its gain multiplied by its node's fraction of the total training weight.
    """
    weighted_gains: list[list[float]] = [[] for _ in range(width)]
    for node in map(tree.nodes.get, tree.splits):
        weighted_gains[node.feature_index].append(
            node.gain * node.weight / tree.nodes[ROOT].weight
        )
    rows = (
        (index, len(gains), sum(gains, 0.0))
        for index, gains in enumerate(weighted_gains)
    )
    importance_df = create_local_df(
        spark, rows, "feature_index int, n_splits int, importance double"
    )
    return importance_df.withColumn("importance", denoise_gain(col("importance")))
