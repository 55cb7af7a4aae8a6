"""Entropy and information gain, in bits.

Functions that evaluate a split read its class weights from the columns `left_w0`, `left_w1`, `right_w0` and
`right_w1`. A pure or zero-weight set of rows has entropy 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    lit,
    log2,
    try_divide,
    when,
)

# Gains are compared at 12 decimal places so that floating-point summation order cannot affect tie-breaking.
GAIN_SCALE = 1e12

# An upper bound within this tolerance of the best gain may still tie with it.
TIE_TOLERANCE = 10 / GAIN_SCALE

# Gains below this threshold are reported as 0.
NEGLIGIBLE_GAIN = 1e-8

_PARENT_WEIGHTS = ("(left_w0 + right_w0)", "(left_w1 + right_w1)")


def _weighted_entropy_sql(w0: str, w1: str) -> str:
    """Build SQL for total weight times entropy. log2(0) is null, so a pure or zero-weight set coalesces to 0."""
    total = f"({w0} + {w1})"
    return f"coalesce(-{w0} * log2(try_divide({w0}, {total})) - {w1} * log2(try_divide({w1}, {total})), 0D)"


def _split_entropy_sql(moved_w0: str = "", moved_w1: str = "") -> str:
    """Build SQL summing both children's weighted entropies, optionally after moving weight from left to right."""
    shifts = {"w0": moved_w0, "w1": moved_w1}
    left = [
        f"(left_{name} - {shift})" if shift else f"left_{name}"
        for name, shift in shifts.items()
    ]
    right = [
        f"(right_{name} + {shift})" if shift else f"right_{name}"
        for name, shift in shifts.items()
    ]
    return f"({_weighted_entropy_sql(*left)} + {_weighted_entropy_sql(*right)})"


def _normalize_by_weight(entropy_sql: str, w0: str, w1: str) -> Column:
    return expr(f"coalesce(try_divide({entropy_sql}, {w0} + {w1}), 0D)")


def binary_entropy(w0: str, w1: str) -> Column:
    """Compute binary entropy from the class weight columns `w0` and `w1`."""
    return _normalize_by_weight(_weighted_entropy_sql(w0, w1), w0, w1)


def entropy_after_split() -> Column:
    """Compute the weighted average entropy of a split's two children."""
    return _normalize_by_weight(_split_entropy_sql(), *_PARENT_WEIGHTS)


def split_gain() -> Column:
    """Compute information gain: the parent's entropy minus the entropy after the split."""
    return _normalize_by_weight(
        f"{_weighted_entropy_sql(*_PARENT_WEIGHTS)} - {_split_entropy_sql()}",
        *_PARENT_WEIGHTS,
    )


def gain_upper_bound(bin_w0: str, bin_w1: str) -> Column:
    """Compute an upper bound on the gain of any threshold in a bin that outperforms the bin's lower edge.

    The split columns describe the bin's upper edge; `bin_w0` and `bin_w1` name the bin's own class weight columns.
    Gain is convex in the left child's class weights, so its maximum occurs where each class in the bin is entirely on
    one side (Gehrke et al., "BOAT: Optimistic Decision Tree Construction", 1999).
    """
    corners = (
        _split_entropy_sql(),
        _split_entropy_sql(moved_w0=bin_w0),
        _split_entropy_sql(moved_w1=bin_w1),
    )
    return _normalize_by_weight(
        f"{_weighted_entropy_sql(*_PARENT_WEIGHTS)} - least({', '.join(corners)})",
        *_PARENT_WEIGHTS,
    )


def quantize_gain(gain_col: str) -> Column:
    """Scale and round the gains in `gain_col` to integers for comparison."""
    return expr(f"CAST(rint({gain_col} * {GAIN_SCALE}D) AS BIGINT)")


def denoise_gain(gain: Column) -> Column:
    """Set near-zero gains to 0 to remove floating-point noise."""
    return when(F.abs(gain) < NEGLIGIBLE_GAIN, 0.0).otherwise(gain)


def class_entropy(weight_col: str) -> Column:
    """Return an aggregate expression for multiclass entropy. Expects one row per class."""
    weight = col(weight_col)
    total = F.sum(weight)
    entropy = log2(total) - try_divide(F.sum(weight * log2(weight)), total)
    return when(count_if(weight > 0) > 1, greatest(entropy, lit(0.0))).otherwise(0.0)
