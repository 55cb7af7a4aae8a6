"""Exact per-feature Shapley values for predicting class 1 (Lundberg et al., "Consistent Individualized Feature
Attribution for Tree Ensembles", 2018).

When only some features are known, a split on an unknown feature averages its children, weighted by their background
row counts. A leaf's weight is then a product with one factor per feature on its path: for a known feature, an
`indicator` of whether the row satisfies the path's conditions, and otherwise the `fraction` of background rows that
do. The Shapley value of a factor in such a product is

    (indicator - fraction) * integral over t in [0, 1] of the other factors, each fraction + t * (indicator - fraction)

Gauss-Legendre quadrature integrates this polynomial exactly, so no feature subsets are enumerated.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, lit, posexplode

from gaintree.functions.arrays import array_literal
from gaintree.functions.entropy import denoise_gain
from gaintree.functions.points import feature
from gaintree.model import Tree, path_from_root
from gaintree.operators.inspection import recompute_node_counts


def feature_contributions(
    df: DataFrame, tree: Tree, background: DataFrame
) -> DataFrame:
    """Replace `features` with one row per `feature_index` that the tree splits on, holding its Shapley value.

    `base_value` is the fraction of background rows predicted as 1. Together with a row's `contribution` values it
    sums to 1 if the tree predicts 1 for that row, and to 0 otherwise. Only per-leaf counts are shuffled.
    """
    counted_tree = recompute_node_counts(background.withColumn("target", lit(0)), tree)
    used_features = sorted(
        {tree.nodes[no].feature_index for no in tree.splits} - {None}
    )
    paths = [
        _leaf_path_factors(counted_tree, leaf, used_features)
        for leaf in tree.leaves
        if tree.nodes[leaf].leaf_value == 1
    ]
    paths = [factors for factors in paths if factors is not None]
    base_value = float(
        sum(np.prod([fraction for _, fraction, _ in factors]) for factors in paths)
    )
    quad_nodes, quad_weights = np.polynomial.legendre.leggauss(
        min(tree.depth, len(used_features)) // 2 + 1
    )

    def compute_shapley(vectors: pa.Array) -> pa.Array:
        values = (
            vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(vectors), len(used_features))
            .T
        )
        totals = np.zeros(values.shape)
        for factors in filter(None, paths):
            columns = [col for col, _, _ in factors]
            fractions = np.array([[fraction] for _, fraction, _ in factors])
            indicators = [
                np.all(
                    [(values[col] > threshold) == right for threshold, right in steps],
                    0,
                )
                for col, _, steps in factors
            ]
            deltas = indicators - fractions
            for quad_node, weight in zip(quad_nodes, quad_weights):
                terms = fractions + (quad_node + 1) / 2 * deltas
                # A factor is 0 only if its delta is also 0.
                totals[columns] += (
                    weight
                    / 2
                    * deltas
                    * terms.prod(axis=0)
                    / np.where(terms > 0, terms, 1)
                )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * len(used_features), totals.T.ravel()
        )

    contributions = arrow_udf(compute_shapley, "array<double>")(
        array(*map(feature, used_features)).cast("array<double>")
    )
    passthrough_cols = df.drop("features").columns
    return df.select(
        *passthrough_cols, posexplode(contributions).alias("_column", "_value")
    ).select(
        *passthrough_cols,
        array_literal(used_features, "array<int>")[F.col("_column")].alias(
            "feature_index"
        ),
        denoise_gain(F.col("_value")).alias("contribution"),
        lit(base_value).alias("base_value"),
    )


def _leaf_path_factors(
    counted_tree: Tree, leaf: int, used_features: list[int]
) -> list[tuple[int, float, list]] | None:
    """Return (position in `used_features`, fraction, steps) per path feature, or None if the leaf is unreachable."""
    fractions = defaultdict(lambda: 1.0)
    steps = defaultdict(list)
    for no, (index, threshold, goes_right) in zip(
        path_from_root(leaf)[1:], counted_tree.path(leaf)
    ):
        n_parent_rows = counted_tree.nodes[no // 2].n_rows
        fractions[index] *= (
            counted_tree.nodes[no].n_rows / n_parent_rows
            if n_parent_rows
            else float(not goes_right)
        )
        steps[index].append((np.nan if threshold is None else threshold, goes_right))
    if not fractions.pop(None, 1.0):
        return None
    return [
        (used_features.index(index), fraction, steps[index])
        for index, fraction in fractions.items()
    ]
