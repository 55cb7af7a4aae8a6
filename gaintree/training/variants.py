"""Tree training variants: hyperparameter sweeps, class balancing and one-vs-rest multiclass."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    lit,
)

from gaintree.model import Tree
from gaintree.operators.points import class_labels
from gaintree.operators.samples import (
    make_class_balanced_sampler,
    make_one_vs_rest_sampler,
)
from gaintree.operators.search import open_search
from gaintree.operators.tallies import ClassStats
from gaintree.sources.frames import collect_at_most
from gaintree.training.growth import DEFAULT_DEPTH, TreeSpec, grow_forest

MAX_SETTINGS = 100_000

_log = logging.getLogger(__name__)


class TreeSweepResult(NamedTuple):
    trees: dict[str, Tree]
    rejected: DataFrame


def grow_for_settings(
    points: DataFrame, settings: DataFrame, width: int
) -> TreeSweepResult:
    """Grow a tree for each `(setting_name, max_depth, excluded_features)` row, sharing scans across all trees.

    A null depth uses the default, and a negative depth produces a single leaf. A setting that excludes a
    nonexistent feature is logged and returned in `rejected` with its `unknown_features`.
    """
    excluded = array_compact(coalesce("excluded_features", array()))
    normalized_df = settings.select(
        "setting_name",
        coalesce("max_depth", lit(DEFAULT_DEPTH)).alias("max_depth"),
        array_distinct(excluded).alias("excluded"),
        array_distinct(
            F.filter(excluded, lambda index: ~index.between(0, width - 1))
        ).alias("unknown_features"),
    )
    specs = {}
    for name, max_depth, excluded_features, unknown_features in collect_at_most(
        normalized_df, MAX_SETTINGS, "settings"
    ):
        if unknown_features:
            _log.warning(
                "setting %r is rejected: there are no features %s",
                name,
                unknown_features,
            )
        else:
            specs[name] = TreeSpec(max_depth, excluded_features)
    with open_search(points) as search:
        trees = dict(zip(specs, grow_forest(search, list(specs.values()))))
    rejected_df = normalized_df.filter(array_size("unknown_features") > 0).select(
        "setting_name", "unknown_features"
    )
    return TreeSweepResult(trees, rejected_df)


def grow_class_balanced_tree(points: DataFrame, max_depth: int = DEFAULT_DEPTH) -> Tree:
    """Grow a tree with each class's weights normalized to sum to 1, so both contribute equally to split selection."""
    with open_search(points) as search:
        class_stats = search.samples.get(0, ClassStats())
        search.reweigh(make_class_balanced_sampler(class_stats.w0, class_stats.w1))
        return grow_forest(search, [TreeSpec(max_depth)])[0]


def grow_one_vs_rest_trees(
    points: DataFrame, max_depth: int = DEFAULT_DEPTH
) -> dict[int, Tree]:
    """Grow one tree per target class, predicting 1 for that class and 0 for all others."""
    classes = class_labels(points)
    labeled_df = points.withColumns({"class": col("target"), "target": lit(0)})
    with open_search(
        labeled_df, col("class"), make_one_vs_rest_sampler(classes)
    ) as search:
        return dict(
            zip(
                classes,
                grow_forest(
                    search, [TreeSpec(max_depth, sample=label) for label in classes]
                ),
            )
        )
