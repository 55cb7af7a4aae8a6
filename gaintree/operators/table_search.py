"""Exact best-split search for any number of nodes, keeping statistics and results in tables.

It uses the same screening and refinement passes as `gaintree.operators.search`, but in pure Spark SQL and without
collecting nodes to the driver. Bins come from a fixed grid, so their statistics can be merged incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct, when

from gaintree.functions.entropy import TIE_TOLERANCE, gain_upper_bound, quantize_gain
from gaintree.functions.grid import grid_cell
from gaintree.operators.candidates import value_as_threshold
from gaintree.operators.joins import lookup_join
from gaintree.operators.points import feature_values
from gaintree.operators.profile import bucket_from_thresholds
from gaintree.operators.tallies import (
    SIDE_STATS_COLUMNS,
    ClassStats,
    point_stats_columns,
    score_thresholds,
    class_stats_aggs,
)
from gaintree.sources.folders import PersistFn

BIN_BITS = 7

CLASS_STATS_DDL = (
    "threshold double, rows bigint, positives bigint, w0 double, w1 double"
)
BINS_DDL = f"feature_index int, bin bigint, lowest double, {CLASS_STATS_DDL}"


def explode_value_stats(points: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return class statistics per point and feature, with the `feature_index`, the value as `threshold`, and its `bin`."""
    values = feature_values(points).select(
        *extra_cols, "feature_index", value_as_threshold(), *point_stats_columns()
    )
    return values.withColumn("bin", grid_cell(col("threshold"), BIN_BITS))


def merge_bins(stats_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge per-value or per-bin statistics into one row per bin, covering the values from `lowest` to `threshold`."""
    lowest = (
        coalesce("lowest", "threshold")
        if "lowest" in stats_df.columns
        else col("threshold")
    )
    bins = stats_df.groupBy(*_feature_group_keys(by), "bin")
    return bins.agg(
        F.min(lowest).alias("lowest"),
        F.max("threshold").alias("threshold"),
        *class_stats_aggs(),
    )


def screen(bins: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add an `in_doubt` flag marking bins that need refinement because they might contain the group's best threshold."""
    edges = score_thresholds(bins, _feature_group_keys(by), bucket=None)
    best_gain = F.max(when(col("right_rows") > 0, col("gain"))).over(
        Window.partitionBy(*by)
    )
    can_reach_best = (
        gain_upper_bound("w0", "w1") >= coalesce(best_gain, lit(0.0)) - TIE_TOLERANCE
    )
    return edges.select(
        *bins.columns, (expr("lowest < threshold") & can_reach_best).alias("in_doubt")
    )


def settle(
    screened: DataFrame, values: DataFrame, by: Sequence[str], keep: PersistFn
) -> DataFrame:
    """Return each group's best `feature_index` and `threshold`, with the `gain` and left and right class statistics.

    `screened` is the persisted result of `screen`, and `values` must hold statistics for all values in flagged bins.
    The best split has a non-empty right side unless all of the group's features are constant.
    """
    keys = _feature_group_keys(by)
    join_key = struct(*keys, "bin").alias("_bin")
    flagged_bins = screened.filter("in_doubt").select(join_key, "in_doubt")
    flagged_values = lookup_join(
        values.select("*", join_key), flagged_bins, "_bin", flagged_bins.count()
    ).filter("in_doubt")
    value_stats = keep(
        flagged_values.groupBy(*keys, "threshold").agg(*class_stats_aggs())
    )
    candidates = value_stats.unionByName(
        screened.filter("NOT in_doubt").select(*keys, "threshold", *ClassStats._fields)
    )

    scored = score_thresholds(candidates, keys, bucket_from_thresholds(value_stats))
    sort_key = struct(
        col("right_rows") > 0,
        quantize_gain("gain"),
        -col("feature_index"),
        -col("threshold"),
    )
    best_split = max_by(
        struct(*keys, "threshold", "gain", *SIDE_STATS_COLUMNS), sort_key
    )
    return scored.groupBy(*by).agg(best_split.alias("winner")).select("winner.*")


def _feature_group_keys(by: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*by, "feature_index"]))
