"""Find the best thresholds and splits for valid points without scoring every candidate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_element_at,
)

from gaintree.errors import InvalidDataError
from gaintree.functions.arrays import array_literal
from gaintree.functions.dates import month_start, utc_month_index
from gaintree.functions.entropy import binary_entropy, entropy_after_split, denoise_gain
from gaintree.functions.routing import leaf_node_no, leaf_position
from gaintree.model import Tree
from gaintree.operators.candidates import (
    SIDE_WEIGHTS,
    select_best_candidates,
    value_as_threshold,
    with_side_weights,
)
from gaintree.operators.points import class_labels, feature_values
from gaintree.operators.profile import bucket_from_thresholds
from gaintree.operators.search import SplitRequest, Region, SplitSearch, open_search
from gaintree.operators.tallies import Split
from gaintree.sources.folders import materialize
from gaintree.sources.frames import create_local_df


def build_split_table(
    spark: SparkSession, splits: Sequence[tuple[int, Split]], key_ddl: str
) -> DataFrame:
    """Build one row per (key, split): the condition, `gain`, `n_left`, `n_right`, side weights and `node_entropy`."""
    rows = (
        (
            key,
            index,
            threshold,
            gain,
            left.rows,
            right.rows,
            left.w0,
            left.w1,
            right.w0,
            right.w1,
        )
        for key, (index, threshold, gain, left, right) in splits
    )
    weights_ddl = ", ".join(f"{name} double" for name in SIDE_WEIGHTS)
    ddl = f"{key_ddl}, feature_index int, threshold double, gain double, n_left bigint, n_right bigint, {weights_ddl}"
    node_entropy = binary_entropy("(left_w0 + right_w0)", "(left_w1 + right_w1)")
    return create_local_df(spark, rows, ddl).withColumns(
        {"gain": denoise_gain(col("gain")), "node_entropy": node_entropy}
    )


def _find_best_thresholds(
    search: SplitSearch, features: Sequence[int], tolerance: float = 0.0
) -> DataFrame:
    """Find the best threshold per feature for each `sample` with positive weight."""
    requests = [
        SplitRequest(Region(sample), stats.rows, [index])
        for sample, stats in search.samples.items()
        if stats.weight > 0
        for index in features
    ]
    sample_splits = zip(
        (request.region.sample for request in requests),
        search.best_splits(requests, tolerance),
    )
    return build_split_table(search.spark, list(sample_splits), "sample int")


def best_threshold(
    points: DataFrame,
    feature_index: int | None = None,
    parent_entropy: float | None = None,
    tolerance: float = 0.0,
) -> DataFrame:
    """Return the `threshold` with the highest `gain` for one or all features; ties go to the lowest threshold.

    A constant feature yields its only value, and zero total weight yields no rows. Passing `parent_entropy` adds
    `supplied_gain`, the gain relative to that entropy. With a `tolerance`, the gain may be up to that many bits
    below the feature's optimum; it is still the exact gain of the returned threshold.
    """
    with open_search(points) as search:
        if search.samples and feature_index not in (None, *range(search.width)):
            raise InvalidDataError(
                f"there is no feature {feature_index}: points have {search.width} features"
            )
        features = range(search.width) if feature_index is None else [feature_index]
        best_df = _find_best_thresholds(search, features, tolerance)
    if parent_entropy is None:
        return best_df.select("feature_index", "threshold", "gain")
    supplied_gain = denoise_gain(lit(parent_entropy) - entropy_after_split())
    return best_df.select(
        "feature_index", "threshold", "gain", supplied_gain.alias("supplied_gain")
    )


def best_split(points: DataFrame, excluded: Sequence[int] = ()) -> DataFrame:
    """Return the best split's `feature_index`, `threshold`, `gain`, `n_left` and `n_right`.

    The result is empty if the total weight is zero or no available feature produces two non-empty children.
    """
    with open_search(points) as search:
        features = search.available_features(excluded)
        requests = [
            SplitRequest(Region(), stats.rows, features)
            for stats in search.samples.values()
            if stats.weight
        ]
        valid_splits = [
            (0, split)
            for split in search.best_splits(requests)
            if split and split.divides
        ]
    best_df = build_split_table(points.sparkSession, valid_splits, "sample int")
    return best_df.select("feature_index", "threshold", "gain", "n_left", "n_right")


def monthly_best_thresholds(points: DataFrame, time_col: str) -> DataFrame:
    """Compute `best_threshold` per UTC month, with the preceding month's value as `previous_threshold`."""
    with open_search(
        points.filter(col(time_col).isNotNull()), key=utc_month_index(time_col)
    ) as search:
        best_df = _find_best_thresholds(search, range(search.width))
    previous_month_window = (
        Window.partitionBy("feature_index").orderBy("sample").rangeBetween(-1, -1)
    )
    return best_df.select(
        month_start("sample").alias("month_start"),
        "feature_index",
        "threshold",
        "gain",
        F.max("threshold").over(previous_month_window).alias("previous_threshold"),
    )


def leaf_best_splits(points: DataFrame, tree: Tree) -> DataFrame:
    """Return the best split for each leaf that has both classes, positive weight and a valid candidate."""
    with open_search(points, key=leaf_node_no(tree, leaf_position(tree))) as search:
        requests = {
            leaf: SplitRequest(
                Region(leaf), stats.rows, tree.untested(leaf, range(search.width))
            )
            for leaf, stats in search.samples.items()
            if 0 < stats.positives < stats.rows and stats.weight > 0
        }
        leaf_splits = zip(requests, search.best_splits(list(requests.values())))
    valid_splits = [
        (leaf, split) for leaf, split in leaf_splits if split and split.divides
    ]
    n_rows = (col("n_left") + col("n_right")).alias("n_rows")
    best_df = build_split_table(points.sparkSession, valid_splits, "node_no bigint")
    return best_df.select("node_no", n_rows, "feature_index", "threshold", "gain")


def rank_features_by_class(points: DataFrame, top: int) -> DataFrame:
    """Return the `top` features for each `target_class`, ranked by their best one-vs-rest gain.

    A single scan covers all classes, because labels are binarized only after aggregating by feature value.
    """
    grouped = feature_values(points).groupBy(
        "feature_index", value_as_threshold(), "target"
    )
    by_class = materialize(
        grouped.agg(F.sum("weight").alias("weight")), "class-weights"
    )
    by_value = by_class.groupBy("feature_index", "threshold").agg(
        map_from_entries(collect_list(struct("target", "weight"))).alias(
            "class_weights"
        ),
        F.sum("weight").alias("weight"),
    )
    weights = (
        by_value.withColumn(
            "target_class", explode(array_literal(class_labels(by_class), "array<int>"))
        )
        .withColumn(
            "w1", coalesce(try_element_at("class_weights", "target_class"), lit(0.0))
        )
        .selectExpr(
            "target_class", "feature_index", "threshold", "weight - w1 AS w0", "w1"
        )
    )
    candidates = with_side_weights(
        weights, bucket_from_thresholds(by_class), ["target_class"]
    )

    window = Window.partitionBy("target_class").orderBy(desc("score"), "feature_index")
    ranked = select_best_candidates(candidates, ["target_class"]).withColumn(
        "gain_rank", row_number().over(window)
    )
    return ranked.filter(col("gain_rank") <= top).select(
        "target_class", "gain_rank", "feature_index", "threshold", "gain"
    )
