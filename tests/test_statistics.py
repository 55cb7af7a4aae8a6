import pytest

from gaintree import (
    class_weights,
    dataset_summary,
    entropy,
    majority_label,
    weighted_group_entropy,
)
from gaintree.operators.statistics import compute_categorical_gain
from gaintree.sources.frames import create_local_df
from tests.helpers import POINT_DDL, assert_rows, make_points_df

ONE_THIRD_ENTROPY = 0.9182958340544896


def compute_entropy(spark, targets, weights=None):
    weights = weights or [1.0] * len(targets)
    return (
        entropy(make_points_df(spark, [([], t, w) for t, w in zip(targets, weights)]))
        .first()
        .entropy
    )


@pytest.mark.parametrize(
    ("targets", "expected"),
    [([0] * 7, 0), ([1] * 7, 0), ([1, 0, 1, 0], 1), ([0, 1, 2, 3], 2), ([], 0)],
)
def test_entropy_is_exact_for_pure_and_uniform_distributions(spark, targets, expected):
    assert compute_entropy(spark, targets) == expected


@pytest.mark.parametrize(
    ("targets", "weights", "expected"),
    [
        ([1, 0, 1], None, ONE_THIRD_ENTROPY),
        ([1, 0, 1], [1.0, 2.0, 1.0], 1),
        ([1, 0], [1.0, 2.0], ONE_THIRD_ENTROPY),
        ([1, 0, 5], [1e-9, 2e-9, 0.0], ONE_THIRD_ENTROPY),
        ([1, 0], [0.0, 0.0], 0),
    ],
)
def test_entropy_is_weighted(spark, targets, weights, expected):
    assert compute_entropy(spark, targets, weights) == pytest.approx(
        expected, abs=1e-12
    )


@pytest.fixture
def groups(spark):
    rows = [
        ("tie", [1.0], 1, 10.0),
        ("tie", [1.0, None, 3.0], 0, 20.0),
        ("weightless", None, 1, 0.0),
        (None, [], 1, 15.0),
        (None, [], 1, 0.0),
        (None, [], 2, 15.0),
    ]
    return create_local_df(spark, rows, f"name string, {POINT_DDL}")


def test_dataset_summary(groups):
    expected = [
        ("tie", 2, 1, 3, False),
        ("weightless", 1, 1, None, True),
        (None, 3, 2, 0, False),
    ]
    assert_rows(dataset_summary(groups, ["name"]), expected)
    assert_rows(dataset_summary(groups), [(6, 4, 3, False)])


def test_majority_label_ignores_weights_and_returns_zero_on_tie(groups):
    assert_rows(
        majority_label(groups, ["name"]), [("tie", 0), ("weightless", 1), (None, 1)]
    )


def test_class_weights(groups):
    expected = [
        ("tie", 1, 10, 1 / 3),
        ("tie", 0, 20, 2 / 3),
        ("weightless", 1, 0, None),
    ]
    assert_rows(
        class_weights(groups, ["name"]),
        [*expected, (None, 1, 15, 0.5), (None, 2, 15, 0.5)],
    )


@pytest.mark.parametrize(("total_weight", "share"), [(None, 0.5), (120.0, 0.25)])
def test_group_entropy_is_scaled_by_share_of_total_weight(groups, total_weight, share):
    expected = [
        ("tie", 30, ONE_THIRD_ENTROPY, ONE_THIRD_ENTROPY * share),
        ("weightless", 0, 0, 0),
        (None, 30, 1, share),
    ]
    assert_rows(weighted_group_entropy(groups, ["name"], total_weight), expected)


def test_categorical_gain(spark):
    points_df = make_points_df(
        spark, [([0.0, 1.0, 5.0], 0), ([-0.0, 2.0, 5.0], 1), ([0.0, 3.0, 6.0], 7, 2.0)]
    )
    assert_rows(
        compute_categorical_gain(points_df),
        [(0, 1, 1.5, 0), (1, 3, 0, 1.5), (2, 2, 0.5, 1)],
    )
