"""A separate tree for every segment, for any number of segments of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
)

from gaintree.errors import InvalidDataError
from gaintree.functions.entropy import denoise_gain
from gaintree.functions.points import UNUSABLE_POINTS_MESSAGE, feature, is_usable
from gaintree.model import ROOT
from gaintree.operators.joins import can_broadcast, lookup_join
from gaintree.operators.table_search import (
    merge_bins,
    screen,
    settle,
    explode_value_stats,
)
from gaintree.sources.folders import materialize, scratch_tables
from gaintree.sources.frames import cached
from gaintree.training.growth import DEFAULT_DEPTH, resolve_max_depth
from gaintree.training.subtrees import SubtreeSpec, grow_subtrees_by_key, task_row_limit

# A segment with this many values (rows times features) trains in one task within a fraction of a second.
ALWAYS_SMALL_VALUES = 300_000


def segment_trees(
    points: DataFrame, key: str, width: int, max_depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """The node table of one tree per value of `key`, null included, each trained on its own points.

    A small segment is shuffled once and trained inside a task. All segments too large for that are searched together
    by the whole cluster. Either way, an unusable point raises `InvalidDataError`.
    """
    points = points.select(key, "features", "target", "weight")
    sprout = SubtreeSpec(ROOT, resolve_max_depth(max_depth, width), range(width))
    roots = _find_large_segment_roots(points, key, width)
    if roots is None:
        return grow_subtrees_by_key(points, key, sprout)

    placed = lookup_join(points, roots, key, roots.count())
    small_nodes = grow_subtrees_by_key(placed.filter(isnull("node")), key, sprout)
    large_nodes = _grow_large_segments(
        placed.filter(isnotnull("node")).drop(key), roots.select("node"), sprout.depth
    )
    return small_nodes.unionByName(large_nodes.withColumnRenamed("segment", key))


def _find_large_segment_roots(
    points: DataFrame, key: str, width: int
) -> DataFrame | None:
    """Check all points, and return the root `node` of each `key` that is too large for one task, if there are any."""
    cores = points.sparkSession.sparkContext.defaultParallelism
    root = _node(
        col(key), lit(ROOT), count("*"), count_if(col("target") == 1), F.sum("weight")
    )
    with cached(
        points.groupBy(key).agg(
            root.alias("node"), count_if(is_usable(width)).alias("n_usable")
        )
    ) as roots:
        totals = roots.agg(
            F.sum("node.n_rows"), F.sum("n_usable"), F.max("node.n_rows")
        ).first()
        n_rows, n_usable, largest = (total or 0 for total in totals)
        if n_usable < n_rows:
            raise InvalidDataError(UNUSABLE_POINTS_MESSAGE)
        small_rows = max(
            task_row_limit(n_rows, width, cores), ALWAYS_SMALL_VALUES // max(width, 1)
        )
        large = roots.filter(col("node.n_rows") > small_rows).select(key, "node")
        return materialize(large, "large-segments") if largest > small_rows else None


def _grow_large_segments(points: DataFrame, roots: DataFrame, depth: int) -> DataFrame:
    """Grow the trees of all points that carry their root `node`, in one round of jobs per level.

    Nodes and splits stay in tables, and a join sends each point on to its next node.
    """
    points = points.withColumn("tested", array().cast("array<int>"))
    level, levels = roots, []
    with scratch_tables(points.sparkSession, "segment-search") as keep:
        for _ in range(depth):
            points = points.filter(
                "node.n_positive > 0 AND node.n_positive < node.n_rows AND node.weight > 0"
            )
            points = points.withColumn("place", col("node.place"))
            values = explode_value_stats(points, ["place", "tested"]).filter(
                "NOT array_contains(tested, feature_index)"
            )
            screened = keep(screen(merge_bins(values, ["place"]), ["place"]))
            winners = settle(screened, values, ["place"], keep).filter("right_rows > 0")
            children = array(
                _build_child_node("left", 0), _build_child_node("right", 1)
            ).alias("children")
            splits = keep(
                winners.select("place", "feature_index", "threshold", "gain", children)
            )
            levels.append(
                level.select("node.*").join(splits.drop("children"), "place", "left")
            )
            level = splits.select(explode("children").alias("node"))
            if not (n_splits := splits.count()):
                break
            points = _route_to_children(lookup_join(points, splits, "place", n_splits))
            if not can_broadcast(n_splits):
                points = keep(points)

        last = level.selectExpr(
            "node.*",
            "int(NULL) feature_index",
            "double(NULL) threshold",
            "double(NULL) gain",
        )
        nodes = reduce(DataFrame.unionByName, levels, last).withColumn(
            "is_leaf", isnull("feature_index")
        )
        vote = expr("IF(is_leaf, int(2 * n_positive > n_rows), NULL)").alias(
            "leaf_value"
        )
        return materialize(
            nodes.select("place.*", "*", vote).drop("place"), "large-segment-trees"
        )


def _node(
    segment: Column, node_no: Column, n_rows: Column, n_positive: Column, weight: Column
) -> Column:
    place = struct(
        segment.alias("segment"), node_no.cast("long").alias("node_no")
    ).alias("place")
    counts = n_rows.alias("n_rows"), n_positive.alias("n_positive")
    return struct(place, *counts, weight.cast("double").alias("weight"))


def _build_child_node(side: str, turn: int) -> Column:
    tally = (
        col(f"{side}_rows"),
        col(f"{side}_positives"),
        expr(f"{side}_w0 + {side}_w1"),
    )
    return _node(col("place.segment"), 2 * col("place.node_no") + turn, *tally)


def _route_to_children(points: DataFrame) -> DataFrame:
    """Move points that were joined with their node's split to its child. The others get a null node."""
    index = col("feature_index")
    child = col("children")[(feature(index) > col("threshold")).cast("int")].alias(
        "node"
    )
    return points.select(
        "features",
        "target",
        "weight",
        child,
        array_append("tested", index).alias("tested"),
    )


def best_split_by_segment(points: DataFrame, key: str, width: int) -> DataFrame:
    """Each segment's `n_rows` and best `feature_index`, `threshold` and `gain`.

    The last three are null for a segment with one class only, no weight or no feature that varies.
    """
    roots = segment_trees(points, key, width, max_depth=1).filter(
        col("node_no") == ROOT
    )
    return roots.select(
        key,
        "n_rows",
        "feature_index",
        "threshold",
        denoise_gain(col("gain")).alias("gain"),
    )
