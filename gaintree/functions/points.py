"""Row-level predicates for data points with the columns `features`, `target` and `weight`."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    expr,
    get,
    isnan,
    lit,
    nanvl,
    when,
)

USABLE = "usable"

UNUSABLE_POINTS_MESSAGE = (
    "some points are unusable: all need the same number of finite features, the target 0 or 1,"
    " and a finite weight that is not negative"
)

# All possible `point_status` values, in order of precedence.
STATUSES = (
    "no_features",
    "wrong_width",
    "null_feature",
    "not_finite",
    "no_target",
    "other_class",
    "bad_weight",
    USABLE,
)


def feature(index: Column | int | None) -> Column:
    """Return the feature at a zero-based index, or null if the index is out of bounds."""
    return get("features", lit(index).cast("int"))


def goes_right(value: Column, threshold: Column | float | None) -> Column:
    """Return true only if `value` exceeds the threshold. NaN goes left, although Spark orders it above all numbers."""
    return nanvl(value, lit(-math.inf)) > lit(threshold)


def is_missing(value: Column) -> Column:
    """Return true if `value` is null or NaN."""
    return value.isNull() | isnan(value)


def is_binary(label: Column | str) -> Column:
    """Return true if the label is 0 or 1, and false for any other value, including null."""
    return coalesce(label, lit(-1)).isin(0, 1)


def has_valid_weight() -> Column:
    """Return true if the weight is finite and non-negative."""
    return (col("weight") >= 0) & (col("weight") < math.inf)


def has_finite_features(width: int | None = None) -> Column:
    """Return true if no feature is null, NaN or infinite and the feature count matches `width`, when given."""
    # array_contains returns null instead of false when the array contains a null.
    all_finite = expr(
        "array_contains(features, double('NaN')) <=> false"
        " AND NOT array_contains(features, double('inf'))"
        " AND NOT array_contains(features, double('-inf'))"
    )
    return (
        all_finite if width is None else (array_size("features") == width) & all_finite
    )


def is_usable(width: int | None = None) -> Column:
    """Return true if the point is valid for training a binary tree, and false or null otherwise."""
    return col("target").isin(0, 1) & has_valid_weight() & has_finite_features(width)


def point_status(width: int) -> Column:
    """Return the point's validation status: the first entry in `STATUSES` that applies."""
    return (
        when(is_usable(width), USABLE)
        .when(col("features").isNull(), "no_features")
        .when(array_size("features") != width, "wrong_width")
        .when(array_size(array_compact("features")) != width, "null_feature")
        .when(~has_finite_features(), "not_finite")
        .when(col("target").isNull(), "no_target")
        .when(~is_binary("target"), "other_class")
        .otherwise("bad_weight")
    )
