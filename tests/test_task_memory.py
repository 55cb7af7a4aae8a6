"""Tests that a training task's Python memory usage stays bounded regardless of input size."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gaintree import Tree
from gaintree.functions import routing
from gaintree.operators import blocks, search
from gaintree.operators.samples import SampleMembers
from gaintree.training import subtrees
from gaintree.training.discretize import compute_entropy_bins
from tests.helpers import make_points_df

BLOCK_POINTS = 10_000
ALL_VALUES = blocks.RangeSpec(np.array([[-np.inf, np.inf, np.inf]]))


def run_with_peak_memory_mb(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def make_scan_input(values, probe=0):
    """Build a feature slice with alternating 0/1 targets and a weight of 2 per point."""
    indices = np.arange(len(values))
    members = SampleMembers(
        indices,
        (indices % 2).astype(np.int8),
        np.ones(len(indices), np.int64),
        np.full(len(indices), 2.0),
    )
    return blocks._FeatureSlice(
        0, values.astype(np.float64), np.full(len(indices), probe), members
    )


def sum_batches(batches):
    sums = Counter()
    for batch in batches:
        sums["cells"] += len(batch)
        sums.update(
            {
                name: batch[name].to_numpy().sum()
                for name in ("rows", "positives", "w0", "w1")
            }
        )
    return sums


@pytest.mark.parametrize("n_distinct", [1_001, 3_000_000])
def test_per_value_aggregation_of_large_partition_uses_bounded_memory(n_distinct):
    n = 3_000_000
    slices = (
        make_scan_input(np.arange(start, start + BLOCK_POINTS) % n_distinct)
        for start in range(0, n, BLOCK_POINTS)
    )
    sums, peak_mb = run_with_peak_memory_mb(
        lambda: sum_batches(blocks._aggregate_ranges(slices, 1, ALL_VALUES))
    )
    assert sums == {
        "cells": n_distinct,
        "rows": n,
        "positives": n // 2,
        "w0": n,
        "w1": n,
    }
    assert peak_mb < 50


def test_bins_are_independent_of_buffer_flush_frequency(spark, monkeypatch):
    rows = [
        ([float(i), float(i // 50)], int(100 <= i < 220), 1.0 + i % 3)
        for i in range(300)
    ]
    points_df = make_points_df(spark, rows)
    expected = compute_entropy_bins(points_df)
    assert [interval.upper_bound for interval in expected[0]] == [99.0, 219.0, np.inf]
    monkeypatch.setattr(blocks, "_MAX_BUFFERED_VALUES", 7)
    assert compute_entropy_bins(points_df) == expected


def test_max_size_histograms_are_emitted_without_copying():
    bins = blocks.BinSpec(13, center=np.zeros(1), spread=np.ones(1))
    n_probes = search.MAX_BINS_PER_PASS >> bins.bits
    normalized = np.linspace(-0.99999, 0.99999, BLOCK_POINTS)
    slices = (
        make_scan_input(normalized / (1 - np.abs(normalized)), probe)
        for probe in range(n_probes)
    )
    sums, peak_mb = run_with_peak_memory_mb(
        lambda: sum_batches(blocks._aggregate_bins(slices, n_probes, bins))
    )
    n = n_probes * BLOCK_POINTS
    assert sums == {
        "cells": n_probes << bins.bits,
        "rows": n,
        "positives": n // 2,
        "w0": n,
        "w1": n,
    }
    assert peak_mb < 250


def make_single_group_batch(values, target):
    features = pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1])
    zeros = np.zeros(len(values), np.int32)
    ones = np.ones(len(values))
    return pa.record_batch(
        {
            "key": zeros,
            "sprout": zeros,
            "features": features,
            "target": target * 1,
            "weight": ones,
        }
    )


def grow_subtree_rows(points, depth):
    """Grow a subtree and return one tuple per node: (node number, is_leaf, feature index, threshold, ...)."""
    levels = subtrees._grow_levels(
        points,
        [subtrees.SubtreeSpec(1, depth, range(points["features"].type.list_size))],
    )
    return [
        row
        for _, *level in levels
        for row in zip(*(column.tolist() for column in level))
    ]


def test_split_search_on_max_size_node_uses_bounded_memory():
    values = np.random.default_rng(0).random((subtrees.MAX_TASK_VALUES // 12, 12))
    points = make_single_group_batch(values, values[:, 7] > 0.3)
    nodes, peak_mb = run_with_peak_memory_mb(lambda: grow_subtree_rows(points, depth=2))
    assert len(nodes) == 3 and nodes[0][:4] == (
        1,
        False,
        7,
        values[values[:, 7] <= 0.3, 7].max(),
    )
    assert peak_mb < 120


def test_subtree_and_tie_breaking_are_independent_of_feature_batch_size(monkeypatch):
    rng = np.random.default_rng(1)
    random_features = rng.integers(0, 5, (400, 3)).astype(np.float64)
    points = make_single_group_batch(
        np.hstack([np.ones((400, 1)), random_features, random_features]),
        rng.random(400) < 0.4,
    )
    expected = grow_subtree_rows(points, depth=7)
    monkeypatch.setattr(subtrees, "_MAX_SCORED_VALUES", 1)
    assert len(expected) > 30 and grow_subtree_rows(points, depth=7) == expected


def test_subtree_routing_uses_one_python_worker_per_task(spark, monkeypatch, capsys):
    monkeypatch.setattr(routing, "MAX_CASE_SPLITS", -1)
    position = routing.leaf_position(Tree.split(0, 1.0, 0, 1))
    specs = [subtrees.SubtreeSpec(node_no, 1, [1]) for node_no in (2, 3)]
    subtrees.grow_subtrees_by_spec(
        make_points_df(spark, [([1.0, 1.0], 0), ([2.0, 1.0], 1)]), position, specs
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
