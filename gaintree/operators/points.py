"""Prepare, validate and split labeled points: rows with `features`, `target` and `weight`."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    count,
    count_distinct,
    lit,
    mode,
    posexplode,
    when,
)

from gaintree.errors import InvalidDataError
from gaintree.functions.points import (
    STATUSES,
    USABLE,
    feature,
    goes_right,
    has_finite_features,
    has_valid_weight,
    is_usable,
    point_status,
)
from gaintree.sources.folders import store
from gaintree.sources.frames import collect_at_most, create_local_df

MAX_CLASSES = 10_000


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def training_set(
    df: DataFrame,
    features: Sequence[Column | str] | Column | str,
    target: Column | str,
    weight: Column | str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert a DataFrame to labeled points, with the `keep` columns first.

    `features` is a list of numeric columns or a single array column. `weight` defaults to 1 for every point.
    """
    if not isinstance(features, (Column, str)):
        features = array(*(_to_column(col).cast("double") for col in features))
    return df.select(
        *keep,
        _to_column(features).cast("array<double>").alias("features"),
        _to_column(target).cast("int").alias("target"),
        (lit(1) if weight is None else _to_column(weight))
        .cast("double")
        .alias("weight"),
    )


def usual_width(points: DataFrame) -> int:
    """Return the most common feature count (the lowest in a tie), or 0 if there are no points."""
    return points.agg(mode(array_size("features"), deterministic=True)).first()[0] or 0


def usable_points(points: DataFrame, width: int) -> DataFrame:
    """Return the points valid for binary classification: `width` finite features, target 0 or 1, and a valid weight."""
    return points.filter(is_usable(width))


def filter_valid_points(points: DataFrame, width: int | None = None) -> DataFrame:
    """Return the points with a non-null target, a valid weight and, if `width` is given, that many finite features."""
    labeled_df = points.filter(F.col("target").isNotNull() & has_valid_weight())
    return (
        labeled_df if width is None else labeled_df.filter(has_finite_features(width))
    )


def class_labels(points: DataFrame) -> list[int]:
    """Return the distinct target values in ascending order."""
    return sorted(
        row.target
        for row in collect_at_most(
            points.select("target").distinct(), MAX_CLASSES, "classes"
        )
    )


def feature_values(points: DataFrame, excluded: Sequence[int] = ()) -> DataFrame:
    """Explode `features` into `feature_index` and `feature_value`, skipping the `excluded` feature indices."""
    feature_pairs = posexplode("features").alias("feature_index", "feature_value")
    exploded_df = points.select(
        *(feature_pairs if name == "features" else name for name in points.columns)
    )
    return (
        exploded_df.filter(~F.col("feature_index").isin(*excluded))
        if excluded
        else exploded_df
    )


def split_rows(points: DataFrame, feature_index: int, threshold: float) -> DataFrame:
    """Add `side`: 'right' if the feature exceeds the threshold, otherwise 'left'. Missing values go left."""
    is_right = goes_right(feature(feature_index), threshold)
    return points.withColumn("side", when(is_right, "right").otherwise("left"))


def write_split_partitions(
    points: DataFrame, feature_index: int, threshold: float, path: str
) -> DataFrame:
    """Write the output of `split_rows`, unchanged, to `<path>/side=left` and `side=right` in one pass."""
    return store(
        split_rows(points, feature_index, threshold), path, partition_by="side"
    )


def quarantine_unusable(points: DataFrame, width: int, path: str) -> DataFrame:
    """Write invalid points and their `status` to a new directory, and return the valid points without copying them."""
    store(
        points.withColumn("status", point_status(width)).filter(
            F.col("status") != USABLE
        ),
        path,
    )
    return usable_points(points, width)


class ValidationResult(NamedTuple):
    usable: DataFrame
    quarantine: DataFrame
    checked: DataFrame


def validate_points(
    points: DataFrame, width: int, path: str, strict: bool = False
) -> ValidationResult:
    """Write valid points to `<path>/status=usable` and invalid points to one quarantine partition per error type.

    In `strict` mode, raises `InvalidDataError` if any point is invalid, the input is empty or the total weight is
    zero. The quarantine is written first so that the rejected rows can be inspected.
    """
    checked_df = store(
        points.withColumn("status", point_status(width)), path, partition_by="status"
    )
    valid_df = checked_df.filter(F.col("status") == USABLE).drop("status")
    quarantine_df = checked_df.filter(F.col("status") != USABLE)
    if strict:
        if error_counts := quarantine_df.groupBy("status").count().collect():
            raise InvalidDataError(
                f"some points are unusable: {dict(sorted(error_counts))}; see {path}"
            )
        if valid_df.isEmpty():
            raise InvalidDataError("the training set has no rows")
        if valid_df.filter(F.col("weight") > 0).isEmpty():
            raise InvalidDataError("the training set has no weight")
    return ValidationResult(valid_df, quarantine_df, checked_df)


def status_counts(checked_df: DataFrame, key: str) -> DataFrame:
    """Count rows (`n_rows`) and distinct keys (`n_points`) per status, including statuses with no rows."""
    counts = checked_df.groupBy("status").agg(
        count("*").alias("n_rows"), count_distinct(key).alias("n_points")
    )
    statuses = create_local_df(checked_df.sparkSession, zip(STATUSES), "status string")
    return statuses.join(counts, "status", "left").fillna(0)
