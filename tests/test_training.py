"""Tests for single-tree training and its variants against hand-computed results and a brute-force reference."""

from math import inf, nan

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gaintree import InvalidDataError, Tree, fit_tree, grow_tree
from gaintree.operators import search
from gaintree.plans.training import lineitem_train_score_report
from gaintree.training.explain import compute_feature_importance, trace_training
from gaintree.training.variants import (
    grow_class_balanced_tree,
    grow_for_settings,
    grow_one_vs_rest_trees,
)
from tests import brute_force
from tests.helpers import assert_rows, make_points_df, collect_rows, make_table_df

leaf, split = Tree.leaf, Tree.split

LINE = [[0], [1], [2]]
SQUARE = [[0, 0], [1, 0], [0, 1], [1, 1]]
BINARY_FEATURES = [
    [1, 1, 1, 1],
    [1, 1, 0, 1],
    [1, 1, 0, 0],
    [0, 1, 0, 0],
    [0, 0, 0, 0],
    [0, 1, 0, 1],
    [1, 0, 1, 1],
]
POINTS = brute_force.random_points(200, seed=4)


def make_xor_tree(root_feature):
    return split(
        root_feature,
        0,
        split(root_feature + 1, 0, 0, 1),
        split(root_feature + 1, 0, 1, 0),
    )


@pytest.mark.parametrize(
    ("features", "targets", "depth", "excluded", "expected"),
    [
        pytest.param(LINE, [0, 0, 0], 2, [], leaf(0), id="all negative"),
        pytest.param(LINE, [1, 1, 1], 2, [], leaf(1), id="all positive"),
        pytest.param(LINE, [0, 0, 1], 0, [], leaf(0), id="no depth, mostly negative"),
        pytest.param(LINE, [0, 1, 1], 0, [], leaf(1), id="no depth, mostly positive"),
        pytest.param(LINE, [0, 0, 1], 1, [0], leaf(0), id="all features excluded"),
        pytest.param(
            LINE,
            [0, 0, 1],
            4,
            [],
            split(0, 1, 0, 1),
            id="the threshold is an observed value",
        ),
        pytest.param(
            SQUARE,
            [0, 1, 1, 0],
            4,
            [],
            make_xor_tree(0),
            id="a split without gain is taken",
        ),
        pytest.param(
            BINARY_FEATURES,
            [1, 1, 1, 1, 0, 1, 0],
            4,
            [],
            split(1, 0, 0, 1),
            id="one feature decides",
        ),
        pytest.param(
            LINE,
            [0, 1, 0],
            4,
            [],
            split(0, 0, 0, 0),
            id="no feature twice, and equal leaves stay",
        ),
        pytest.param(
            [[5], [5]], [0, 1], 4, [], leaf(0), id="a constant feature cannot split"
        ),
        pytest.param(
            [[5, *f] for f in SQUARE],
            [0, 1, 1, 0],
            4,
            [],
            make_xor_tree(1),
            id="nor win a tie",
        ),
        pytest.param([[], [], []], [0, 1, 1], 4, [], leaf(1), id="no features"),
    ],
)
def test_grow_tree_matches_hand_computed_trees(
    spark, features, targets, depth, excluded, expected
):
    tree = grow_tree(make_points_df(spark, zip(features, targets)), depth, excluded)
    assert tree.to_dict() == expected.to_dict()


@pytest.mark.parametrize(
    ("size", "counts"),
    [
        ("sf0.001", (6000, 2592, 652, 2415, 341)),
        ("sf0.01", (60_000, 23_336, 4060, 26_174, 6430)),
        ("sf0.1", (600_000, 242_003, 51_906, 252_377, 53_714)),
    ],
)
def test_lineitem_tree_matches_baseline_confusion_matrix(spark, data_dir, size, counts):
    assert (
        lineitem_train_score_report(spark, str(data_dir / size)).first()[:5] == counts
    )


def test_leaf_majority_vote_ignores_weights(spark):
    assert grow_tree(
        make_points_df(spark, [([0], 0), ([0], 0), ([0], 1, 10)]), 0
    ).to_dict() == {"value": 0}


def test_zero_weight_node_becomes_leaf(spark):
    points = [([0, 0], 1, 0), ([0, 1], 0, 0), ([0, 2], 1, 0), ([1, 2], 0, 1)]
    assert (
        fit_tree(make_points_df(spark, points)).to_dict() == split(0, 0, 1, 0).to_dict()
    )


@pytest.mark.parametrize(
    "odd_point",
    [
        ([nan], 1),
        ([inf], 1),
        ([None], 1),
        (None, 1),
        ([1, 2], 1),
        ([1], 2),
        ([1], None),
        ([1], 1, -1),
        ([1], 1, None),
    ],
    ids=str,
)
def test_fit_tree_rejects_invalid_points(spark, odd_point):
    with pytest.raises(InvalidDataError, match="unusable"):
        fit_tree(make_points_df(spark, [([0], 0), odd_point]))


@pytest.mark.parametrize(
    ("points", "excluded", "message"),
    [
        ([], [], "no usable row"),
        ([([0], 0, 0), ([1], 1, 0)], [], "no weight"),
        (POINTS, [-1, 6], r"\[-1, 6\]"),
    ],
)
def test_grow_tree_raises_descriptive_error_for_invalid_input(
    spark, points, excluded, message
):
    with pytest.raises(InvalidDataError, match=message):
        grow_tree(make_points_df(spark, points), 4, excluded)


small_values = st.sampled_from([-1e6, -1.0, -0.0, 0.0, 0.5, 0.5000001, 3.0])
small_points = st.tuples(
    st.lists(small_values, min_size=3, max_size=3),
    st.integers(0, 1),
    st.sampled_from([0, 1, 2.5]),
)


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    points=st.lists(small_points, min_size=12, max_size=30).filter(
        brute_force.weight_of
    )
)
def test_tie_breaking_matches_brute_force(spark, either_path, points):
    assert fit_tree(make_points_df(spark, points)).to_dict() == brute_force.grow(points)


@pytest.mark.parametrize(
    "weights", [(1.0, 2.0, 0.0), (0.1, 0.7, 1 / 3)], ids=["whole", "fractional"]
)
def test_default_tree_matches_brute_force(spark, either_path, weights):
    points = brute_force.random_points(250, seed=5, weights=weights)
    tree = fit_tree(make_points_df(spark, points))
    assert tree.to_dict() == brute_force.grow(points)
    leaf_targets = [
        (brute_force.route(tree.to_dict(), features)[0], target)
        for features, target, _ in points
    ]
    for node_no in tree.leaves:
        assert tree.nodes[node_no].n_positive == leaf_targets.count((node_no, 1))
        assert tree.nodes[node_no].n_rows == leaf_targets.count(
            (node_no, 0)
        ) + leaf_targets.count((node_no, 1))


def test_tree_is_independent_of_row_order_partitioning_and_weight_scale(spark):
    scaled_points = [
        (features, target, 2 * weight) for features, target, weight in reversed(POINTS)
    ]
    assert fit_tree(
        make_points_df(spark, scaled_points).repartition(7)
    ).to_dict() == brute_force.grow(POINTS)


def test_grows_one_tree_per_valid_setting_across_multiple_passes(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(search, "MAX_PROBES_PER_PASS", 40)
    fit_settings = [
        ("defaults", None, None),
        ("negative", -1, []),
        ("no score", 3, [1, None, 1]),
        ("no age", 3, [2]),
        ("nothing left", 2, [0, 1, 2, 3, 4, 5]),
        ("unknown", 2, [0, 6, -1]),
    ]
    result = grow_for_settings(
        make_points_df(spark, POINTS),
        make_table_df(spark, "fit_settings", fit_settings),
        width=6,
    )
    assert {name: tree.to_dict() for name, tree in result.trees.items()} == {
        name: brute_force.grow(POINTS, 4 if depth is None else depth, excluded or [])
        for name, depth, excluded in fit_settings[:-1]
    }
    assert_rows(result.rejected, [("unknown", [6, -1])])
    assert "'unknown' is rejected" in caplog.text


def test_class_balancing_equalizes_total_class_weights(spark):
    imbalanced_points = [
        (features, target, weight * (1 + 7 * target))
        for features, target, weight in POINTS
    ]
    totals = [
        brute_force.weight_of([p for p in POINTS if p[1] == label]) for label in (0, 1)
    ]
    expected = brute_force.grow(
        [
            (features, target, weight / totals[target])
            for features, target, weight in POINTS
        ]
    )
    assert (
        grow_class_balanced_tree(make_points_df(spark, imbalanced_points)).to_dict()
        == expected
    )


def test_class_balancing_leaves_zero_weight_class_unchanged(spark):
    points = [([0], 0, 3), ([1], 0, 1), ([2], 1, 0)]
    assert (
        grow_class_balanced_tree(make_points_df(spark, points)).to_dict()
        == split(0, 0, 0, 0).to_dict()
    )


def test_one_vs_rest_grows_one_tree_per_class(spark):
    points = [
        (features, 1000 * target - int(features[3]), weight)
        for features, target, weight in POINTS
    ]
    trees = grow_one_vs_rest_trees(make_points_df(spark, points), max_depth=3)
    assert {label: tree.to_dict() for label, tree in trees.items()} == {
        label: brute_force.grow([(f, int(t == label), w) for f, t, w in points], 3)
        for label in (-1, 0, 999, 1000)
    }


def test_trace_reports_best_split_for_every_candidate_feature(spark, either_path):
    def build_expected_trace(points, node_no, features):
        best_split = brute_force.best_split(points, features)
        candidates = filter(
            None, (brute_force.best_split(points, [index]) for index in features)
        )
        return [
            (node_no, *candidate, brute_force.entropy(points), candidate == best_split)
            for candidate in candidates
        ]

    index, threshold, _ = brute_force.best_split(POINTS, range(6))
    expected = build_expected_trace(POINTS, 1, range(6))
    for node_no, child_points in enumerate(
        brute_force.sides(POINTS, index, threshold), 2
    ):
        expected += build_expected_trace(child_points, node_no, set(range(6)) - {index})
    assert_rows(trace_training(make_points_df(spark, POINTS), max_depth=2), expected)


def test_feature_importances_sum_to_total_information_gain(spark):
    tree = fit_tree(make_points_df(spark, POINTS))
    leaf_points = [
        [p for p in POINTS if brute_force.route(tree.to_dict(), p[0])[0] == node_no]
        for node_no in tree.leaves
    ]
    leaf_entropy = sum(
        brute_force.weight_of(points) * brute_force.entropy(points)
        for points in leaf_points
    )
    leaf_entropy /= brute_force.weight_of(POINTS)
    _, n_splits, importances = zip(
        *sorted(collect_rows(compute_feature_importance(spark, tree, 6)))
    )
    assert sum(importances) == pytest.approx(brute_force.entropy(POINTS) - leaf_entropy)
    assert (sum(n_splits), n_splits[4], importances[4]) == (len(tree.splits), 0, 0)
