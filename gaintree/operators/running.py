"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    inline,
    lit,
    spark_partition_id,
)

from gaintree.sources.folders import materialize


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    bucket: Column | None,
) -> DataFrame:
    """For each column c, add its per-group sum through the current row (`left_c`) and after it (`right_c`).

    Spark sorts each window partition in a single task, so groups are split by `bucket`, which must be
    non-decreasing in `order`. Each bucket gets a leading boundary row with the sums of all earlier buckets and a
    trailing one with the sums of all later buckets, so it can be processed independently. Pass None only for
    groups that are known to be small.

    `order` must be unique within a group. If only zeros follow a row, `right_c` is exactly 0.
    """
    if bucket is None:
        return df.selectExpr("*", *_left_right_sum_exprs(keys, [order], columns))

    df = df.withColumns({"_bucket": bucket, "_edge": lit(0)})
    bucket_totals = df.groupBy(*keys, "_bucket").agg(
        *(expr(f"sum({name}) AS {name}") for name in columns)
    )
    window = _window(keys, ["_bucket"])
    prefix_sums = ", ".join(
        f"{_window_sum_sql(name, window, '1 PRECEDING')} AS {name}" for name in columns
    )
    suffix_sums = ", ".join(
        f"{_sum_after_sql(name, window)} AS {name}" for name in columns
    )
    boundaries = expr(
        f"array(struct(-1 AS _edge, {prefix_sums}), struct(1 AS _edge, {suffix_sums}))"
    )
    boundary_rows = bucket_totals.withColumn("_edges", boundaries).select(
        *keys, "_bucket", inline("_edges")
    )

    with_boundaries = df.unionByName(boundary_rows, allowMissingColumns=True)
    with_totals = with_boundaries.selectExpr(
        "*", *_left_right_sum_exprs(["_bucket", *keys], ["_edge", order], columns)
    )
    return with_totals.filter("_edge = 0").drop("_bucket", "_edge")


def rank_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value of a column with its zero-based `rank`, in ascending order with nulls last."""
    partitioned_df = (
        df.select(column).distinct().repartitionByRange(asc_nulls_last(column))
    )
    distinct_df = materialize(
        partitioned_df.withColumns({"_range": spark_partition_id(), "_one": lit(1)}),
        "distinct-values",
    )
    running_counts = add_running_totals(
        distinct_df, [], f"`{column}` NULLS LAST", ["_one"], col("_range")
    )
    return running_counts.select(column, (col("left__one") - 1).alias("rank"))


def _window(keys: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = (
        "PARTITION BY " + ", ".join(f"`{key}`" for key in keys) if keys else ""
    )
    return f"{partition_clause} ORDER BY {', '.join(order)}"


def _window_sum_sql(name: str, window: str, frame_end: str) -> str:
    return (
        f"sum({name}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
    )


def _sum_after_sql(name: str, window: str) -> str:
    # Both sums accumulate in the same order, so their difference is exactly 0 when only zeros remain.
    return f"{_window_sum_sql(name, window, 'UNBOUNDED FOLLOWING')} - {_window_sum_sql(name, window, 'CURRENT ROW')}"


def _left_right_sum_exprs(
    keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> list[str]:
    window = _window(keys, order)
    return [
        *(
            f"{_window_sum_sql(name, window, 'CURRENT ROW')} AS left_{name}"
            for name in columns
        ),
        *(f"{_sum_after_sql(name, window)} AS right_{name}" for name in columns),
    ]
