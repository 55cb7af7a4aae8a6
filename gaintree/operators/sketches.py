"""Approximate per-feature statistics computed with fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from gaintree.functions.arrays import array_literal
from gaintree.operators.candidates import class_weight_sums
from gaintree.operators.points import feature_values
from gaintree.sources.frames import create_local_df

# 2 ** 16 registers give distinct counts a standard error of 0.4%.
_HLL_BITS = 16

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def _normalized_feature_values(points: DataFrame) -> DataFrame:
    return feature_values(points).withColumn(
        "feature_value", col("feature_value") + 0.0
    )


def approx_candidate_counts(points: DataFrame) -> DataFrame:
    """Return each feature's exact `min_value` and `max_value` and its approximate distinct count, `n_candidates`."""
    sketch = hll_sketch_agg(xxhash64("feature_value"), _HLL_BITS)
    return (
        _normalized_feature_values(points)
        .groupBy("feature_index")
        .agg(
            F.min("feature_value").alias("min_value"),
            F.max("feature_value").alias("max_value"),
            hll_sketch_estimate(sketch).alias("n_candidates"),
        )
    )


def approx_quantile_thresholds(points: DataFrame, n_cuts: int) -> DataFrame:
    """Return `n_cuts` observed values per feature at approximately evenly spaced quantiles, numbered by `cut_no`.

    `left_w0` and `left_w1` are the exact class weights at or below each `threshold`.
    """
    probabilities = array_literal(
        [cut_no / (n_cuts + 1) for cut_no in range(1, n_cuts + 1)], "array<double>"
    )
    quantiles = percentile_approx("feature_value", probabilities, _QUANTILE_ACCURACY)
    cuts = [
        row[1]
        for row in sorted(
            _normalized_feature_values(points)
            .groupBy("feature_index")
            .agg(quantiles)
            .collect()
        )
    ]

    # Binary search for the first cut at or above each value, using one projection per step so it runs in generated code.
    values = _normalized_feature_values(points).withColumns(
        {
            "cuts": array_literal(cuts, "array<array<double>>")[col("feature_index")],
            "cut_no": lit(1),
        }
    )
    for stride in (1 << bit for bit in reversed(range(n_cuts.bit_length()))):
        is_above_cut = get("cuts", col("cut_no") + (stride - 2)) < col("feature_value")
        values = values.withColumn(
            "cut_no", col("cut_no") + when(is_above_cut, stride).otherwise(0)
        )
    bin_weights = values.groupBy("feature_index", "cut_no").agg(*class_weight_sums())

    rows = (
        (index, cut_no, cut)
        for index, feature_cuts in enumerate(cuts)
        for cut_no, cut in enumerate(feature_cuts, 1)
    )
    thresholds = create_local_df(
        points.sparkSession, rows, "feature_index int, cut_no int, threshold double"
    )
    running_window = Window.partitionBy("feature_index").orderBy("cut_no")
    return thresholds.join(bin_weights, ["feature_index", "cut_no"], "left").select(
        *thresholds.columns,
        *(
            coalesce(F.sum(name).over(running_window), lit(0.0)).alias(f"left_{name}")
            for name in ("w0", "w1")
        ),
    )
