"""Test that approximate jobs stay within their error bounds and report exact statistics for the results they return."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from gaintree import best_threshold, grow_tree
from gaintree.model import path_from_root
from gaintree.operators import search
from gaintree.operators.sketches import (
    approx_candidate_counts,
    approx_quantile_thresholds,
)
from gaintree.plans import selection, splits, splits_sql, streams, training
from gaintree.plans.inputs_sql import TRAINING_POINTS, candidates, traverse_tree
from tests import brute_force
from tests.helpers import make_points_df, collect_rows, run_sql

POINTS = brute_force.random_points(600, seed=16)
MANY_POINTS = brute_force.random_points(20_000, seed=17)


@pytest.fixture
def screening(monkeypatch):
    monkeypatch.setattr(search, "UNSCREENED_VALUES", 0)


@pytest.mark.parametrize("tolerance", [0.002, 0.2])
def test_approx_best_thresholds_are_within_tolerance(spark, screening, tolerance):
    rows = collect_rows(
        best_threshold(make_points_df(spark, POINTS), tolerance=tolerance)
    )
    assert sorted(index for index, _, _ in rows) == list(range(6))
    for index, threshold, gain in rows:
        assert threshold in brute_force.distinct_feature_values(POINTS, index)
        assert gain == pytest.approx(
            brute_force.gain(POINTS, index, threshold), abs=1e-8
        )
        assert gain >= (brute_force.best_split(POINTS, [index]) or [0])[-1] - tolerance


@pytest.mark.parametrize("tolerance", [0.01, 0.5])
def test_approx_tree_splits_are_within_tolerance(spark, screening, tolerance):
    tree = grow_tree(make_points_df(spark, POINTS), 4, tolerance=tolerance)

    def check_subtree(node_no, points, features):
        node = tree.nodes[node_no]
        assert (node.n_rows, node.n_positive) == (
            len(points),
            sum(target for _, target, _ in points),
        )
        can_split = (
            node_no < 16
            and 0 < node.n_positive < node.n_rows
            and brute_force.weight_of(points)
        )
        best = brute_force.best_split(points, features) if can_split else None
        assert node.is_leaf == (best is None)
        if best:
            assert node.feature_index in features
            assert (
                node.threshold
                in brute_force.distinct_feature_values(points, node.feature_index)[:-1]
            )
            assert (
                brute_force.gain(points, node.feature_index, node.threshold)
                >= best[2] - tolerance
            )
            for child_no, child_points in enumerate(
                brute_force.sides(points, node.feature_index, node.threshold),
                2 * node_no,
            ):
                check_subtree(child_no, child_points, features - {node.feature_index})

    check_subtree(1, POINTS, set(range(6)))


def test_splits_values_within_same_bin(spark, screening):
    points = [([1e12], 0, 1.0)] * 30 + [([1e12 + 2**-10], 1, 1.0)]
    assert grow_tree(
        make_points_df(spark, points), 1, tolerance=1.0
    ).to_dict() == brute_force.grow(points)


def test_approx_candidate_counts(spark):
    rows = sorted(
        collect_rows(approx_candidate_counts(make_points_df(spark, MANY_POINTS)))
    )
    assert len(rows) == 6
    for index, min_value, max_value, n_candidates in rows:
        values = brute_force.distinct_feature_values(MANY_POINTS, index)
        assert (min_value, max_value) == (values[0], values[-1])
        assert n_candidates == pytest.approx(len(values), rel=0.05)


@pytest.mark.parametrize(
    "points", [MANY_POINTS, POINTS[:3], []], ids=["many", "few", "none"]
)
def test_approx_quantile_thresholds(spark, points):
    rows = sorted(
        collect_rows(
            approx_quantile_thresholds(make_points_df(spark, points), n_cuts=9)
        )
    )
    assert [row[:2] for row in rows] == [
        (index, cut_no) for index in range(6) for cut_no in range(1, 10) if points
    ]
    columns = [
        sorted(column) for column in zip(*(features for features, _, _ in points))
    ]
    for index, cut_no, threshold, *left_weights in rows:
        lower_rank = bisect_left(columns[index], threshold)
        upper_rank = bisect_right(columns[index], threshold)
        assert lower_rank < upper_rank
        assert (
            lower_rank / len(points) - 0.005
            <= cut_no / 10
            <= upper_rank / len(points) + 0.005
        )
        left, _ = brute_force.sides(points, index, threshold)
        assert left_weights == [
            brute_force.weight_of([p for p in left if p[1] == label])
            for label in (0, 1)
        ]


def test_approx_best_threshold_job_is_within_tolerance_on_largest_dataset(
    spark, data_dir
):
    tables_dir = str(data_dir / "sf0.1")
    exact_gains = defaultdict(dict)
    for row in run_sql(splits_sql.INFORMATION_GAIN, tables_dir).to_pylist():
        exact_gains[row["feature_index"]][row["threshold"]] = row["gain"]
    actual = collect_rows(splits.approx_best_threshold(spark, tables_dir))
    assert len(actual) == len(exact_gains)
    for index, threshold, gain in actual:
        assert gain == pytest.approx(exact_gains[index][threshold], abs=1e-12)
        assert gain >= max(exact_gains[index].values()) - 0.002


def test_approx_tree_job_is_within_tolerance_on_largest_dataset(
    spark, data_dir, screening
):
    tables_dir = str(data_dir / "sf0.1")
    nodes = training.approx_tree(spark, tables_dir).collect()
    values_sql = ", ".join(
        f"(0, {node.node_no}, false, {node.feature_index}, '{node.threshold}'::DOUBLE, NULL)"
        for node in nodes
        if node.leaf_value is None
    )
    split_nodes_sql = f"(FROM (VALUES {values_sql}) AS _(tree, node_no, is_leaf, feature_index, threshold, leaf_value))"
    node_points_sql = f"(SELECT node_no, features, target, weight FROM {traverse_tree(TRAINING_POINTS, '0', split_nodes_sql)})"
    candidates_by_node = defaultdict(dict)
    for row in run_sql(
        f"FROM {candidates(node_points_sql, 'node_no,')} WHERE right_n_rows > 0",
        tables_dir,
    ).to_pylist():
        candidates_by_node[row["node_no"]][row["feature_index"], row["threshold"]] = row

    nodes_by_no = {node.node_no: node for node in nodes}
    assert len(candidates_by_node) == 15
    for node_no, node_candidates in candidates_by_node.items():
        ancestor_features = {
            nodes_by_no[ancestor].feature_index
            for ancestor in path_from_root(node_no)[:-1]
        }
        allowed = {
            split: row
            for split, row in node_candidates.items()
            if split[0] not in ancestor_features
        }
        chosen = allowed[
            nodes_by_no[node_no].feature_index, nodes_by_no[node_no].threshold
        ]
        assert chosen["gain"] >= max(row["gain"] for row in allowed.values()) - 0.01
        for child, side in (
            (nodes_by_no[2 * node_no], "left"),
            (nodes_by_no[2 * node_no + 1], "right"),
        ):
            assert (child.n_rows, child.n_positive) == (
                chosen[f"{side}_n_rows"],
                chosen[f"{side}_n_positive"],
            )


@pytest.fixture(scope="module")
def single_tree_accuracy(spark, data_dir):
    report = (
        selection.holdout_report(spark, str(data_dir / "sf0.01"))
        .filter("data_set = 'test'")
        .first()
    )
    return (report.true_positive + report.true_negative) / sum(report[1:5])


def test_bagged_forest_holdout_accuracy_is_comparable_to_single_tree(
    spark, data_dir, single_tree_accuracy
):
    votes = collect_rows(training.bagged_forest(spark, str(data_dir / "sf0.01")))
    assert len({point_id for point_id, *_ in votes}) == len(votes)
    assert all(prediction == (n_votes > 12) for _, _, n_votes, prediction in votes)
    accuracy = sum(target == prediction for _, target, _, prediction in votes) / len(
        votes
    )
    assert accuracy >= single_tree_accuracy - 0.03 - 1 / math.sqrt(len(votes))


def test_online_tree_accuracy_approaches_batch_tree(
    spark, data_dir, single_tree_accuracy
):
    steps = (
        streams.stream_online_tree(spark, str(data_dir / "sf0.01"))
        .orderBy("n_learned")
        .collect()
    )
    last = steps[-1]
    positive_rate = (last.true_positive + last.false_negative) / last.n_scored
    assert steps[0].n_leaves == 1 < last.n_leaves
    assert last.accuracy > max(positive_rate, 1 - positive_rate) + 0.05
    assert last.accuracy > single_tree_accuracy - 0.06


def test_approx_tree_is_independent_of_screening_limit_and_row_order(
    spark, monkeypatch
):
    def grow_approx_tree(points, n_partitions):
        return grow_tree(
            make_points_df(spark, points).repartition(n_partitions), 3, tolerance=0.05
        ).to_dict()

    tree = grow_approx_tree(POINTS, 1)
    assert tree != brute_force.grow(POINTS, 3)
    monkeypatch.setattr(search, "UNSCREENED_VALUES", 0)
    assert grow_approx_tree(POINTS[::-1], 3) == tree
