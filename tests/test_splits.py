"""Tests for split candidates, information gain and best thresholds against hand-computed and brute-force results."""

import random
import sys

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, floor, max_by, randn, sqrt

from gaintree import (
    InvalidDataError,
    Tree,
    best_split,
    best_threshold,
    information_gain,
    split_candidates,
    split_entropy,
)
from gaintree.operators import profile
from gaintree.operators.best_splits import (
    leaf_best_splits,
    monthly_best_thresholds,
    rank_features_by_class,
)
from gaintree.operators.running import add_running_totals
from gaintree.sources.frames import create_local_df
from tests import brute_force
from tests.helpers import (
    POINT_DDL,
    assert_rows,
    make_points_df,
    collect_rows,
    make_table_df,
    utc,
)

POINTS = brute_force.random_points(150, seed=1)
CANDIDATES = [
    (index, value)
    for index in range(6)
    for value in brute_force.distinct_feature_values(POINTS, index)
]


def expected_best_split(points, index):
    return brute_force.best_split(points, [index]) or (index, points[0][0][index], 0.0)


@pytest.mark.parametrize(
    ("values", "targets", "weights", "threshold", "gain", "gain_from_one_bit"),
    [
        ([0, 1, 0, 1], [0, 1, 0, 1], [1, 1, 1, 1], 0, 1, 1),
        ([1, 0], [0, 1], [1, 1], 0, 1, 1),
        ([0, 1, 2], [0, 1, 1], [1, 1, 1], 0, 0.918296, 1),
        ([0, 1, 2], [0, 0, 1], [1, 1, 2], 1, 1, 1),
        ([0, 1, 2], [0, 1, 0], [1, 1, 1], 0, 0.251629, 0.333333),
        ([5, 5], [0, 1], [1, 1], 5, 0, 0),
        ([0, 1, 2, 3], [0, 0, 1, 1], [1, 0, 0, 1], 0, 1, 1),
    ],
)
def test_best_threshold_matches_known_values(
    spark, values, targets, weights, threshold, gain, gain_from_one_bit
):
    points_df = make_points_df(
        spark, [([v, 9], t, w) for v, t, w in zip(values, targets, weights)]
    )
    result_df = best_threshold(points_df, feature_index=0, parent_entropy=1)
    assert_rows(result_df, [(0, threshold, gain, gain_from_one_bit)], tolerance=1e-6)


def test_split_candidates_include_left_and_right_class_weights(spark, either_path):
    def get_expected_weights(index, threshold):
        sides = brute_force.sides(POINTS, index, threshold)
        return [
            brute_force.weight_of([p for p in side if p[1] == label])
            for side in sides
            for label in (0, 1)
        ]

    assert_rows(
        split_candidates(make_points_df(spark, POINTS)),
        [(*c, *get_expected_weights(*c)) for c in CANDIDATES],
    )


def test_right_weights_are_exactly_zero_at_max_threshold(spark, either_path):
    points = brute_force.random_points(300, seed=2, weights=(0.1, 0.7, 1 / 3, 1e-7))
    right_weights_at_max = max_by(array("right_w0", "right_w1"), "threshold")
    result_df = (
        split_candidates(make_points_df(spark, points))
        .groupBy("feature_index")
        .agg(right_weights_at_max)
    )
    assert_rows(result_df, [(index, [0.0, 0.0]) for index in range(6)], tolerance=0)


def test_gain_and_split_entropy(spark):
    points_df = make_points_df(spark, POINTS)
    parent_entropy = brute_force.entropy(POINTS)
    gains = [(*c, brute_force.gain(POINTS, *c)) for c in CANDIDATES if c[0] != 2]
    assert_rows(information_gain(points_df, [2]), gains, tolerance=1e-8)
    assert_rows(
        information_gain(points_df, [2], parent_entropy=3),
        [(i, v, g + 3 - parent_entropy) for i, v, g in gains],
    )
    assert_rows(
        split_entropy(split_candidates(points_df, [2])),
        [(i, v, parent_entropy - g) for i, v, g in gains],
    )


def test_gain_by_group_treats_null_as_a_group(spark, either_path):
    groups = {"a": POINTS[:100], None: POINTS[100:]}
    points_df = create_local_df(
        spark,
        [(k, *p) for k, ps in groups.items() for p in ps],
        f"name string, {POINT_DDL}",
    )
    expected = [
        (k, 1, v, brute_force.gain(ps, 1, v))
        for k, ps in groups.items()
        for v in brute_force.distinct_feature_values(ps, 1)
    ]
    assert_rows(
        information_gain(points_df, [0, 2, 3, 4, 5], by=["name"]),
        expected,
        tolerance=1e-8,
    )


def test_best_threshold_and_split(spark, either_path):
    points_df = make_points_df(spark, POINTS)
    assert_rows(
        best_threshold(points_df),
        [expected_best_split(POINTS, index) for index in range(6)],
    )
    index, threshold, gain = brute_force.best_split(POINTS, [0, 2, 4, 5])
    counts = map(len, brute_force.sides(POINTS, index, threshold))
    assert_rows(best_split(points_df, excluded=[1, 3]), [(2, threshold, gain, *counts)])


def test_screening_is_exact_on_extreme_values(spark, large_data_paths):
    rng = random.Random(3)
    max_float = sys.float_info.max
    points = [
        (
            [
                rng.choice([-1, 1]) * 10.0 ** rng.uniform(-300, 300),
                rng.choice([0, 1e9]) + rng.random() * 1e-6,
                rng.choice(
                    [-max_float, max_float, 5e-324, 0.0, rng.uniform(-1, 1) * max_float]
                ),
            ],
            rng.randrange(2),
            rng.choice([0.0, 0.0, 1.0, 1e-3, 1e3]),
        )
        for _ in range(400)
    ]
    assert_rows(
        best_threshold(make_points_df(spark, points)),
        [expected_best_split(points, index) for index in range(3)],
    )


@pytest.mark.parametrize("points", [[], [([1.0], 0, 0.0), ([2.0], 1, 0.0)]])
def test_no_best_split_when_total_weight_is_zero(spark, points):
    assert best_threshold(make_points_df(spark, points)).isEmpty()
    assert best_split(make_points_df(spark, points)).isEmpty()
    assert_rows(
        information_gain(make_points_df(spark, points)),
        [(0, p[0][0], 0.0) for p in points],
    )


def test_best_split_requires_rows_on_both_sides(spark):
    points_df = make_points_df(spark, [([5.0, 1.0], 0), ([5.0, 2.0], 1)])
    assert best_split(points_df, excluded=[1]).isEmpty()
    assert best_split(points_df, excluded=[0, 1]).isEmpty()


def test_best_threshold_rejects_out_of_range_feature_index(spark):
    with pytest.raises(InvalidDataError, match="no feature 6"):
        best_threshold(make_points_df(spark, POINTS), feature_index=6)


def test_previous_threshold_comes_from_previous_calendar_month(spark):
    months = [
        (utc(2024, 12, 31, 23), 1.0, 1.0),
        (utc(2025, 1, 1), 2.0, 1.0),
        (utc(2025, 2, 1), 3.0, 0.0),
    ]
    months += [(utc(2025, 3, 9), 4.0, 1.0), (None, 5.0, 1.0)]
    rows = [
        (1, 1, time, [value + target], target, weight)
        for time, value, weight in months
        for target in (0, 1)
    ]
    result_df = monthly_best_thresholds(
        make_table_df(spark, "labeled_points", rows), "observed_at"
    )
    actual = [
        (str(month), threshold, previous)
        for month, _, threshold, _, previous in collect_rows(result_df)
    ]
    assert_rows(
        actual,
        [
            ("2024-12-01", 1.0, None),
            ("2025-01-01", 2.0, 1.0),
            ("2025-03-01", 4.0, None),
        ],
    )


def test_leaf_best_splits_excludes_features_used_by_ancestors(spark):
    expected = [
        (leaf, len(leaf_points), *brute_force.best_split(leaf_points, [0, 2, 3, 4, 5]))
        for leaf, leaf_points in zip((4, 5), brute_force.sides(POINTS, 1, 0))
    ]
    tree = Tree.split(4, 7, Tree.split(1, 0, 0, 1), 1)
    assert_rows(leaf_best_splits(make_points_df(spark, POINTS), tree), expected)


def test_features_are_ranked_for_each_class(spark, either_path):
    points = [
        (features, target + 5 * int(features[3]), weight)
        for features, target, weight in POINTS
    ]
    expected = []
    for label in (0, 1, 5, 6):
        one_vs_rest = [
            (features, int(target == label), weight)
            for features, target, weight in points
        ]
        ranking = sorted(
            (expected_best_split(one_vs_rest, i) for i in range(6)),
            key=lambda split: -round(split[2], 12),
        )
        expected += [(label, rank, *split) for rank, split in enumerate(ranking[:4], 1)]
    assert_rows(rank_features_by_class(make_points_df(spark, points), top=4), expected)


def test_running_totals_are_independent_of_bucketing(spark):
    df = spark.range(200).selectExpr(
        "nullif(id % 3, 0) AS name", "id * 7 % 200 AS place", "id % 5 AS n"
    )
    unbucketed_df = add_running_totals(df, ["name"], "place", ["n"], bucket=None)
    assert_rows(
        add_running_totals(df, ["name"], "place", ["n"], floor(sqrt("place"))),
        collect_rows(unbucketed_df),
    )


def test_buckets_are_ordered_and_balanced_with_more_buckets_than_quantiles(
    spark, monkeypatch
):
    monkeypatch.setattr(profile, "BUCKET_ROWS", 10)
    points_df = spark.range(40_000).select(array(exp(randn(1) * 2)).alias("features"))
    values_df = points_df.selectExpr("0 AS feature_index", "features[0] AS threshold")
    pairs = sorted(
        collect_rows(
            values_df.select("threshold", profile.bucket_from_points(points_df))
        )
    )
    buckets = [bucket for _, bucket in pairs]
    assert buckets == sorted(buckets)
    assert len(set(buckets)) > 3000
    assert all(low != high for low, high in zip(buckets, buckets[100:]))


@pytest.mark.parametrize("n_points", [0, 100_000, 2_000_000])
def test_bucketing_skips_small_inputs_and_bounds_bucket_size(spark, n_points):
    points_df = spark.range(n_points).select(array(exp(randn(1) * 2)).alias("features"))
    bucket_expr = profile.bucket_from_points(points_df)
    assert (bucket_expr is None) == (n_points < profile.BUCKET_ROWS)
    if bucket_expr is not None:
        sizes_df = (
            points_df.selectExpr("0 AS feature_index", "features[0] AS threshold")
            .groupBy(bucket_expr)
            .count()
        )
        assert sizes_df.agg(F.max("count")).first()[0] < profile.BUCKET_ROWS
