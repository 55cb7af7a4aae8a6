import math
import random
from bisect import bisect_left

import pytest
from pyspark.sql.functions import col

from gaintree import training_set, usable_points
from gaintree.model import Turn
from gaintree.operators import blocks, profile, search
from gaintree.operators.tallies import ClassStats
from gaintree.training.discretize import (
    Interval,
    bins_to_df,
    compute_entropy_bins,
    discretize_points,
)
from tests import brute_force
from tests.helpers import assert_rows, make_points_df

_rng = random.Random(28)
POINTS = [
    (
        [step, _rng.random(), 7.0, _rng.choice([0.0, -0.0, step])],
        int(step // 10 % 2) ^ (_rng.random() < 0.03),
        weight,
    )
    for step in map(float, range(-20, 30))
    for weight in (0.0, 0.5, 1.0, 1.0, 1.0, 3.0) * 2
]


def reference_cut_points(points, index):
    if not (best := brute_force.best_split(points, [index])):
        return []
    _, threshold, gain = best
    left, right = brute_force.sides(points, index, threshold)
    entropy_delta = (
        brute_force.entropy(points)
        - brute_force.entropy(left)
        - brute_force.entropy(right)
    )
    if gain <= (math.log2(7 * (len(points) - 1)) - 2 * entropy_delta) / len(points):
        return []
    return [
        *reference_cut_points(left, index),
        threshold,
        *reference_cut_points(right, index),
    ]


def test_discretization_follows_mdl_stopping_criterion(spark, either_path):
    cut_points = [reference_cut_points(POINTS, index) for index in range(4)]
    assert len(cut_points[0]) >= 4 and not cut_points[1] and not cut_points[2]
    binned = [
        (
            [bisect_left(cuts, value) + 1 for cuts, value in zip(cut_points, point[0])],
            *point[1:],
        )
        for point in POINTS
    ]

    bins = compute_entropy_bins(make_points_df(spark, POINTS))
    assert_rows(discretize_points(make_points_df(spark, POINTS), bins), binned)
    expected = []
    for index, cuts in enumerate(cut_points):
        for bin_no, upper_bound in enumerate([*cuts, None], 1):
            targets = [
                target
                for bin_numbers, target, _ in binned
                if bin_numbers[index] == bin_no
            ]
            expected.append((index, bin_no, upper_bound, len(targets), sum(targets)))
    assert_rows(bins_to_df(spark, bins), expected)


def test_empty_input_yields_no_bins_and_zero_weight_yields_one_bin(spark):
    assert compute_entropy_bins(make_points_df(spark, [])) == []
    assert discretize_points(make_points_df(spark, []), []).isEmpty()
    zero_weight_bins = compute_entropy_bins(
        make_points_df(spark, [([1.0], 0, 0.0), ([2.0], 1, 0.0)])
    )
    assert_rows(bins_to_df(spark, zero_weight_bins), [(0, 1, None, 2, 1)])


@pytest.fixture
def values_scored(monkeypatch):
    """Force large-data screening for every search and record the number of unbinned values each scan emits."""
    counts, partial_cells = [], blocks.partial_cells

    def partial_cells_spy(*args):
        cells_df = partial_cells(*args)
        counts.append(cells_df.filter("bin < 0").count())
        return cells_df

    monkeypatch.setattr(search, "UNSCREENED_VALUES", 0)
    monkeypatch.setattr(blocks, "partial_cells", partial_cells_spy)
    return counts


def test_only_tails_of_uninformative_feature_are_scored_per_value(spark, values_scored):
    (bins,) = compute_entropy_bins(
        training_set(spark.range(400), ["id"], col("id") % 2)
    )
    assert len(bins) == 1 and sum(values_scored) < 100


def test_narrow_interval_is_rebinned_for_screening_without_storing_candidates(
    spark, monkeypatch, values_scored
):
    monkeypatch.setattr(profile, "BUCKET_ROWS", 200)
    monkeypatch.setattr(
        search,
        "store",
        lambda *_: pytest.fail("candidates were stored to be read again"),
    )
    tail_points = [
        ([float(value)], int(value > 0))
        for value in (*range(-2000, -1000), *range(1000, 2000))
    ]
    mixed_points = [([step / 4], step % 2) for step in range(400)]
    with search.open_search(
        make_points_df(spark, tail_points + mixed_points)
    ) as split_search:
        interval = Interval(
            0,
            (Turn(0, -0.25, True), Turn(0, 99.75, False)),
            ClassStats(400, 200, 200.0, 200.0),
        )
        split_search.best_splits([interval.contest()])
    assert values_scored == [0]


def test_bins_match_reference_with_invalid_duplicate_and_extreme_points(
    spark, values_scored
):
    extremes = [-1.7e308, -1e300, 0.0, 5e-324, 1e300, 1.7e308]
    valid = [
        ([value, 1 + step * 2.0**-52], int(step in (1, 2, 5)), 1.0)
        for step, value in enumerate(extremes)
    ] * 60
    invalid = [
        (None, 1, 1.0),
        ([], 0, 1.0),
        ([1.0, None], 1, 1.0),
        ([1.0, 1.0], None, 1.0),
        ([1.0, 1.0], 1, None),
    ]
    bins = compute_entropy_bins(
        usable_points(make_points_df(spark, valid + invalid), 2)
    )
    cut_points = [
        [interval.upper_bound for interval in feature_bins[:-1]]
        for feature_bins in bins
    ]
    assert (
        cut_points == [reference_cut_points(valid, index) for index in range(2)]
        and len(cut_points[0]) == 3
    )
