"""Tests for scoring and inspecting manually built trees, using both CASE expressions and array traversal."""

from datetime import date
from math import inf, nan

import pytest

from gaintree import Node, Tree, describe_tree, predict
from gaintree.functions import routing
from gaintree.operators import inspection, scoring
from gaintree.sources.frames import create_local_df
from gaintree.training.revision import prune_tree, refit_leaves
from tests import brute_force
from tests.helpers import assert_rows, make_points_df, make_table_df, utc

STUMP = Tree.split(0, 0, -1, 1)
TWO_SPLIT_TREE = Tree.split(0, 0, 0, Tree.split(1, 5, 0, 1))
POINTS = brute_force.random_points(200, seed=12)
EDGE_CASE_FEATURES = [
    None,
    [],
    [None] * 6,
    [nan] * 6,
    [inf] * 6,
    [-inf] * 6,
    [1.0, 2.0],
    [3.0] * 2000,
]


@pytest.fixture(params=["CASE", "array walk"])
def either_router(request, monkeypatch):
    monkeypatch.setattr(
        routing, "MAX_CASE_SPLITS", 1000 if request.param == "CASE" else -1
    )


def requests(spark, *vectors):
    """Build a score requests DataFrame with IDs starting at 0 and two copies of each row."""
    return make_table_df(
        spark,
        "score_requests",
        [(i, 1, utc(2025, 7, 1), f) for i, f in enumerate(vectors)] * 2,
    )


def test_predict_with_stump_and_single_leaf(spark, either_router):
    cases = [
        (1, 1),
        (2, 1),
        (3, 1),
        (-1, -1),
        (-2, -1),
        (-3, -1),
        (0, -1),
        (nan, -1),
        (None, -1),
        (inf, 1),
    ]
    points_df = make_points_df(
        spark, [([value], expected) for value, expected in cases]
    )
    assert predict(points_df, STUMP).filter("prediction = target").count() == len(cases)
    assert_rows(
        predict(points_df, Tree.leaf(-1)).select("node_no", "prediction"),
        [(1, -1)] * len(cases),
    )


def test_predict_handles_arbitrary_feature_vectors(spark, either_router):
    tree = brute_force.random_tree(6, seed=1)
    vectors = [
        *EDGE_CASE_FEATURES,
        *(features for features, _, _ in POINTS),
        *EDGE_CASE_FEATURES,
    ]
    scored_df = predict(
        make_points_df(spark, [(features, 0) for features in vectors]), tree
    )
    assert_rows(
        scored_df.drop("target", "weight"),
        [(f, *brute_force.route(tree.to_dict(), f)) for f in vectors],
    )


def test_invalid_splits_route_left_and_leaf_value_is_nullable(spark, either_router):
    splits = {
        1: Node(False, None, 0.0),
        2: Node(False, 0, None),
        4: Node(False, -1, 0.0),
        8: Node(False, 0, nan),
    }
    tree = Tree(
        splits
        | dict.fromkeys([3, 5, 9, 17], Node(True, leaf_value=1))
        | {16: Node(True)}
    )
    assert_rows(
        predict(make_points_df(spark, [([9.0], 0)]), tree).select(
            "node_no", "prediction"
        ),
        [(16, None)],
    )


def test_predict_at_max_tree_depth(spark):
    tree = Tree.leaf(1)
    for threshold in range(62):
        tree = Tree.split(0, 61 - threshold, 0, tree)
    scored_df = predict(make_points_df(spark, [([99.0], 0), ([2.0], 0)]), tree)
    assert_rows(scored_df.select("node_no", "prediction"), [(2**63 - 1, 1), (14, 0)])


def test_only_decision_path_features_are_flagged_as_missing(spark, either_router):
    result_df = scoring.classify_requests(
        requests(spark, [0.0, nan], [1.0, nan], [1.0], [1.0, inf], None), TWO_SPLIT_TREE
    )
    assert_rows(
        result_df,
        [(0, 0, False), (1, 0, True), (2, 0, True), (3, 1, False), (4, 0, True)],
    )


def test_decision_paths(spark, either_router):
    expected = [
        (0, 1, 1, 0, 0, 1, "right", 0),
        (0, 2, 3, 1, 5, nan, "left", 0),
        (1, 1, 1, 0, 0, None, "left", 0),
    ]
    assert_rows(
        scoring.trace_decision_paths(requests(spark, [1.0, nan], []), TWO_SPLIT_TREE),
        expected,
    )
    assert scoring.trace_decision_paths(requests(spark, [1.0]), Tree.leaf(1)).isEmpty()


def test_ensemble_vote_requires_strict_majority(spark, either_router):
    def get_votes(ensemble):
        points_df = make_points_df(spark, [([1.0, 9.0], 0), ([1.0, 0.0], 0)])
        return scoring.predict_by_majority_vote(points_df, ensemble).drop(
            *points_df.columns
        )

    assert_rows(
        get_votes([STUMP, TWO_SPLIT_TREE, Tree.leaf(1), Tree.leaf(None)]),
        [(4, 3, 1), (4, 2, 0)],
    )
    assert_rows(get_votes([]), [(0, 0, 0)] * 2)


def test_evaluate_trees_reports_every_tree_even_for_empty_input(spark):
    trees = {"stump": STUMP, "yes": Tree.leaf(1)}
    points_df = make_points_df(spark, [([1.0], 1), ([-1.0], 0), ([1.0], None)])
    assert_rows(
        scoring.evaluate_trees(points_df, trees),
        [("stump", 2, 1, 0, 0, 0, 1, 1), ("yes", 1, 1, 1, 0, 0, 0.5, 1)],
    )
    assert_rows(
        scoring.evaluate_trees(points_df.limit(0), trees),
        [(name, 0, 0, 0, 0, 0, None, None) for name in trees],
    )


def test_compare_trees_counts_null_predictions_as_equal_and_incorrect(spark):
    labels_df = create_local_df(
        spark, [(0, 1), (1, 0), (2, 2), (9, 1)], "request_id bigint, target int"
    )
    champion, challenger = (
        Tree.split(0, 0, Tree.leaf(None), value) for value in (1, -1)
    )
    result_df = scoring.compare_trees(
        requests(spark, [1.0], [0.0], [1.0], [1.0]), labels_df, champion, challenger
    )
    assert_rows(result_df, [(4, 3, 0, 1, 0, 1)])


def test_describe_tree_lists_unreached_nodes(spark):
    points_df = make_points_df(
        spark, [([0, 0], 0, 2), ([1, 0], 1, 1), ([1, 0], 1, 1), ([1, 5], 0, 0)]
    )
    assert_rows(
        describe_tree(points_df, TWO_SPLIT_TREE),
        [
            (1, 0, False, 0, 0, None, 4, 2, 1),
            (2, 1, True, None, None, 0, 1, 0, 0),
            (3, 1, False, 1, 5, None, 3, 2, 0),
            (6, 2, True, None, None, 0, 3, 2, 0),
            (7, 2, True, None, None, 1, 0, 0, 0),
        ],
    )


def test_leaf_rules_keep_tightest_bounds(spark):
    tree = Tree.split(0, 1, 0, Tree.split(0, 5, Tree.split(0, 3, 1, 0), 1))
    rules_df = inspection.leaf_rules(
        make_points_df(spark, [([2], 1), ([3], None), ([3], 0), (None, 0)]), tree
    )
    expected = [
        (2, 0, None, 1, 0, 1, 1),
        (12, 0, 1, 3, 1, 3, 1),
        (13, 0, 3, 5, 0, 0, 0),
        (7, 0, 5, None, 1, 0, 0),
    ]
    assert_rows(rules_df, expected)


def test_precision_recall_curve_groups_leaves_with_equal_positive_rate(spark):
    labels = {(0, 0): [1, 0, 0], (1, 0): [1, 1, 0, 0, 0, 0, None], (1, 9): [1, 2]}
    points_df = make_points_df(
        spark,
        [(list(features), t) for features, targets in labels.items() for t in targets],
    )
    expected = [(1, 1, 1, 0, 6, 3, 1, 0.25), (2, 1 / 3, 4, 6, 0, 0, 0.4, 1)]
    assert_rows(inspection.precision_recall_curve(points_df, TWO_SPLIT_TREE), expected)


def test_drift_is_measured_by_utc_week(spark):
    sunday = utc(2025, 7, 6, 23, 59)
    monday = utc(2025, 7, 7)
    rows = [
        (1, 1, sunday, [1.0]),
        (1, 1, sunday, [1.0]),
        (2, 1, monday, [1.0]),
        (3, None, monday, None),
    ]
    drift_df = inspection.weekly_leaf_drift(
        make_points_df(spark, [([0], 0)]),
        make_table_df(spark, "score_requests", rows),
        STUMP,
    )
    first_week = date(2025, 6, 30)
    second_week = date(2025, 7, 7)
    expected = [(first_week, 2, 0, 0, 1, 1), (first_week, 3, 1, 1, 0, 1)]
    expected += [(second_week, 2, 1, 0.5, 1, 0.5), (second_week, 3, 1, 0.5, 0, 0.5)]
    assert_rows(drift_df, expected)


def test_permutation_importance_averages_over_all_permutations(spark, either_router):
    tree = brute_force.random_tree(4, seed=2)
    points = POINTS[:40]

    def compute_permuted_accuracy(index):
        permuted = [
            ([*f[:index], other[index], *f[index + 1 :]], t, w)
            for f, t, w in points
            for other, _, _ in points
        ]
        return brute_force.count_correct(tree.to_dict(), permuted) / len(permuted)

    baseline_accuracy = brute_force.count_correct(tree.to_dict(), points) / len(points)
    result_df = inspection.permutation_importance(
        make_points_df(spark, points), tree, 6
    )
    assert_rows(
        result_df,
        [
            (index, baseline_accuracy, compute_permuted_accuracy(index))
            for index in range(6)
        ],
    )
    assert_rows(
        result_df.filter("feature_index = 4"),
        [(4, baseline_accuracy, baseline_accuracy)],
        tolerance=0,
    )


def test_refit_updates_only_reached_leaves(spark):
    points_df = make_points_df(spark, [([0, 0], 1, 0), ([1, 0], 1, 9), ([1, 0], 0, 1)])
    refitted = refit_leaves(points_df, Tree.split(0, 0, 0, Tree.split(1, 5, 1, -1)))
    assert refitted.to_dict() == Tree.split(0, 0, 1, Tree.split(1, 5, 0, -1)).to_dict()


@pytest.mark.parametrize("seed", range(4))
def test_pruning(spark, seed):
    tree = brute_force.random_tree(7, seed)
    points = POINTS + [(features, 1, None) for features in EDGE_CASE_FEATURES]
    pruned = prune_tree(
        make_points_df(spark, [*points, ([0.0], None), ([0.0], 2)]), tree
    )
    expected = brute_force.prune(tree.to_dict(), points)
    assert pruned.tree.to_dict() == expected
    assert pruned.n_errors[1] == len(points) - brute_force.count_correct(
        expected, points
    )
    assert pruned.n_errors[1] == sum(
        pruned.n_errors[node_no] for node_no in pruned.tree.leaves
    )
