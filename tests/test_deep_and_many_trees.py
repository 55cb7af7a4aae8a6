"""Tests for training that grows each small subtree in a single task: deep trees, resumed runs and per-segment trees."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from gaintree import InvalidDataError, grow_tree
from gaintree.operators import joins
from gaintree.operators.search import SplitSearch, open_search
from gaintree.plans import training
from gaintree.session import overridden
from gaintree.sources.frames import create_local_df
from gaintree.sources.trees import import_tree_documents, tree_from_rows
from gaintree.training import segments, subtrees
from gaintree.training.growth import TreeBuilder, TreeSpec, grow_forest
from gaintree.training.resumable import grow_tree_resumable
from tests import brute_force
from tests.helpers import (
    POINT_DDL,
    assert_rows,
    count_jobs,
    make_points_df,
    collect_rows,
)

_rng = random.Random(6)
DEEP_POINTS = [
    (
        [*features, *(float(_rng.randrange(4)) for _ in range(4))],
        target ^ (_rng.random() < 0.2),
        weight,
    )
    for features, target, weight in brute_force.random_points(300, seed=6)
]

SEGMENT_SIZES = {1: 1, 2: 2, 3: 5, 4: 9, 5: 10, 6: 25, None: 150, 7: 130}
SEGMENTS = {
    key: brute_force.random_points(size, seed=size)
    for key, size in SEGMENT_SIZES.items()
} | {
    8: [
        (features, 1, weight)
        for features, _, weight in brute_force.random_points(6, seed=0)
    ],
    9: brute_force.random_points(8, seed=8, weights=[0.0]),
    10: brute_force.random_points(40, seed=9, weights=[0.1, 0.7, 1 / 3]),
}


def make_segments_df(spark, points_by_segment=SEGMENTS):
    rows = [
        (key, *point) for key, points in points_by_segment.items() for point in points
    ]
    return create_local_df(spark, rows, f"segment bigint, {POINT_DDL}")


def collect_trees(nodes_df):
    nodes_by_segment = defaultdict(list)
    for row in nodes_df.collect():
        nodes_by_segment[row.segment].append(row)
    trees = {key: tree_from_rows(rows) for key, rows in nodes_by_segment.items()}
    assert all(
        len(nodes_by_segment[key]) == len(tree.nodes) for key, tree in trees.items()
    )
    return trees


def test_deep_tree_matches_brute_force(spark):
    tree = grow_tree(make_points_df(spark, DEEP_POINTS), max_depth=99)
    assert tree.to_dict() == brute_force.grow(DEEP_POINTS, 99)
    assert tree.depth > 6


class SimulatedInterruption(Exception):
    pass


def test_resume_skips_already_searched_nodes(spark, tmp_path, monkeypatch):
    searched, remaining_calls = [], [2]
    original_best_splits = SplitSearch.best_splits

    def best_splits_with_interruption(self, split_requests, *args):
        if split_requests and not remaining_calls[0]:
            raise SimulatedInterruption
        remaining_calls[0] -= 1
        searched.extend(split_request.region for split_request in split_requests)
        return original_best_splits(self, split_requests, *args)

    monkeypatch.setattr(SplitSearch, "best_splits", best_splits_with_interruption)
    points_df = make_points_df(spark, DEEP_POINTS)
    with pytest.raises(SimulatedInterruption):
        grow_tree_resumable(points_df, str(tmp_path), max_depth=10)
    n_searched_before_resume, remaining_calls[0] = len(searched), 99

    for _ in ("resumed", "finished already"):
        nodes = grow_tree_resumable(points_df, str(tmp_path), max_depth=10).collect()
        assert tree_from_rows(nodes).to_dict() == brute_force.grow(DEEP_POINTS, 10)
        assert len(nodes) == len(tree_from_rows(nodes).nodes)
    assert 0 < n_searched_before_resume < len(searched) == len(set(searched))


def test_resume_reuses_checkpointed_subtrees(spark, tmp_path, monkeypatch):
    batches = []
    original_small_subtrees = TreeBuilder.small_subtrees

    def interrupt_on_third_batch(self, points, roots):
        batches.append(roots)
        if len(batches) == 3:
            raise SimulatedInterruption
        return original_small_subtrees(self, points, roots)

    monkeypatch.setattr(TreeBuilder, "small_subtrees", interrupt_on_third_batch)
    points_df = make_points_df(spark, DEEP_POINTS)
    with pytest.raises(SimulatedInterruption):
        grow_tree_resumable(points_df, str(tmp_path), max_depth=10)
    checkpoint_df = spark.read.option("recursiveFileLookup", "true").parquet(
        f"{tmp_path}/subtrees"
    )
    assert checkpoint_df.filter("NOT is_leaf AND node_no >= 64").count() > 5

    nodes = grow_tree_resumable(
        points_df.repartition(3), str(tmp_path), max_depth=10
    ).collect()
    assert tree_from_rows(nodes).to_dict() == brute_force.grow(DEEP_POINTS, 10)
    assert not {*batches[0], *batches[1]} & {
        root for batch in batches[3:] for root in batch
    }


def test_resume_rejects_changed_settings_or_data(spark, tmp_path):
    grow_tree_resumable(make_points_df(spark, DEEP_POINTS), str(tmp_path), max_depth=1)
    changed_features = [
        (features[::-1], target, weight) for features, target, weight in DEEP_POINTS
    ]
    changed_weights = [
        (features, target, weight + 1) for features, target, weight in DEEP_POINTS
    ]
    for points, max_depth in (
        (DEEP_POINTS, 2),
        (DEEP_POINTS[1:], 1),
        (changed_features, 1),
        (changed_weights, 1),
    ):
        with pytest.raises(InvalidDataError, match="belongs to"):
            grow_tree_resumable(make_points_df(spark, points), str(tmp_path), max_depth)


@pytest.fixture(params=["all small", "some large", "too many large ones to broadcast"])
def segment_limits(request, monkeypatch):
    if request.param != "all small":
        monkeypatch.setattr(segments, "ALWAYS_SMALL_VALUES", 0)
    if request.param == "too many large ones to broadcast":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)


def test_trains_one_tree_per_segment(spark, segment_limits):
    # Use a small Arrow batch size so that segments span multiple batches.
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        trees = collect_trees(
            segments.segment_trees(make_segments_df(spark), "segment", width=6)
        )
    assert {key: tree.to_dict() for key, tree in trees.items()} == {
        k: brute_force.grow(p) for k, p in SEGMENTS.items()
    }
    for key, tree in trees.items():
        assert sum(tree.nodes[node_no].n_rows for node_no in tree.leaves) == len(
            SEGMENTS[key]
        )


def random_edge_case_points(seed):
    """Generate a small training set with a seeded random mix of ties, clustered values, weights and label noise."""
    rng = random.Random(seed)
    samplers = [
        lambda: float(rng.randrange(3)),
        lambda: rng.gauss(0, 1),
        lambda: 5 + rng.randrange(6) * 1e-9,
        lambda: rng.choice([0.0, -0.0, rng.paretovariate(0.3)]),
    ]
    feature_samplers = rng.choices(samplers, k=4)
    weights = rng.choice(
        [[1.0], [0.0, 0.0, 1.0], [0.25, 1.0, 20.0], [0.1, 0.7, 1 / 3], [1e-6, 1.0, 1e3]]
    )
    noise = rng.choice([0.0, 0.1, 0.5])
    vectors = [
        [sample() for sample in feature_samplers] for _ in range(rng.randint(1, 40))
    ]
    return [
        (f, int(f[1] > vectors[0][1]) ^ (rng.random() < noise), rng.choice(weights))
        for f in vectors
    ]


EDGE_CASE_DATASETS = {seed: random_edge_case_points(seed) for seed in range(400)}


@pytest.fixture
def no_small_segments(monkeypatch):
    monkeypatch.setattr(segments, "ALWAYS_SMALL_VALUES", 0)
    monkeypatch.setattr(subtrees, "MAX_TASK_VALUES", 0)


def find_brute_force_mismatches(trees, datasets, depth=4):
    return [
        seed
        for seed, points in datasets.items()
        if trees[seed].to_dict() != brute_force.grow(points, depth)
    ]


@pytest.mark.parametrize(
    "fixtures",
    [[], ["no_small_segments"], ["no_small_segments", "large_data_paths"]],
    ids=str,
)
def test_small_and_large_segments_match_brute_force_on_edge_cases(
    spark, request, fixtures
):
    for name in fixtures:
        request.getfixturevalue(name)
    trees = collect_trees(
        segments.segment_trees(
            make_segments_df(spark, EDGE_CASE_DATASETS), "segment", width=4
        )
    )
    assert find_brute_force_mismatches(trees, EDGE_CASE_DATASETS) == []


def test_forest_matches_brute_force_on_edge_cases(spark, either_path):
    with open_search(
        make_segments_df(spark, EDGE_CASE_DATASETS), col("segment")
    ) as search:
        trees = grow_forest(
            search, [TreeSpec(sample=seed) for seed in EDGE_CASE_DATASETS]
        )
    assert find_brute_force_mismatches(trees, EDGE_CASE_DATASETS) == []


def test_spark_job_count_is_independent_of_large_segment_count(
    spark, no_small_segments
):
    def count_training_jobs(n_segments):
        datasets = {seed: random_edge_case_points(seed) for seed in range(n_segments)}
        with count_jobs(spark) as jobs:
            trees = collect_trees(
                segments.segment_trees(
                    make_segments_df(spark, datasets), "segment", width=4, max_depth=2
                )
            )
        assert find_brute_force_mismatches(trees, datasets, depth=2) == []
        return len(jobs)

    # Disable auto-broadcast and AQE: Spark picks join strategies by data size, which would change the job count.
    with overridden(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        assert count_training_jobs(10) == count_training_jobs(2000)


@pytest.mark.parametrize(
    "point", [([1.0], 2, 1.0), ([None], 1, 1.0), ([1.0, 2.0], 1, 1.0), ([1.0], 1, -1.0)]
)
def test_rejects_invalid_points_in_small_and_large_segments(spark, request, point):
    points_df = make_segments_df(spark, {1: [([0.0], 0, 1.0), point]})
    for _ in ("small", "large"):
        with pytest.raises(InvalidDataError, match="some points are unusable"):
            segments.segment_trees(points_df, "segment", width=1)
        request.getfixturevalue("no_small_segments")


def test_segment_trees_json_round_trip(spark, data_dir, tmp_path):
    tables_dir = str(data_dir / "sf0.01")
    documents_df = training.export_segment_trees_json(
        spark, tables_dir
    ).withColumnRenamed("segment_id", "tree_id")
    imported_df = import_tree_documents(documents_df, f"{tmp_path}/out").accepted.drop(
        "depth", "is_leaf"
    )
    assert_rows(
        imported_df,
        collect_rows(
            training.segment_trees(spark, tables_dir).drop("n_rows", "n_positive")
        ),
        tolerance=0,
    )


def test_best_split_by_segment(spark):
    def get_expected_split(points):
        can_split = len(
            {target for _, target, _ in points}
        ) == 2 and brute_force.weight_of(points)
        return (
            brute_force.best_split(points, range(6))
            if can_split
            else (None, None, None)
        )

    splits_df = segments.best_split_by_segment(
        make_segments_df(spark), "segment", width=6
    )
    assert_rows(
        splits_df,
        [
            (key, len(points), *get_expected_split(points))
            for key, points in SEGMENTS.items()
        ],
    )


def test_empty_input_returns_no_segment_trees(spark):
    assert segments.segment_trees(
        make_segments_df(spark).limit(0), "segment", width=6
    ).isEmpty()
