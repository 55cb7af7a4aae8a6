"""Tests for query plan properties that determine scalability on large datasets."""

import random

import pytest
from pyspark.sql.functions import col, explode, lit

from gaintree import Tree, grow_tree, predict, split_candidates, training_set
from gaintree.operators import blocks, search
from gaintree.operators.scoring import classify_by_segment_tree, predict_by_key
from gaintree.plans import evaluation, inspection, statistics
from gaintree.plans.inputs import read_training_points
from gaintree.sources.tables import read_table
from gaintree.training import growth
from tests import brute_force
from tests.helpers import count_jobs, make_points_df, make_table_df, utc


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def tables(data_dir):
    return str(data_dir / "sf0.1")


def test_small_tree_scoring_prunes_columns_and_avoids_shuffles_and_python_udfs(
    spark, tables, plan_of
):
    plan = plan_of(
        predict(
            read_table(spark, tables, "labeled_points"), Tree.split(1, 0, 0, 1)
        ).select("prediction")
    )
    assert "ReadSchema: struct<features:array<double>>" in plan
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "job",
    [
        statistics.weighted_group_entropy,
        statistics.categorical_gain,
        inspection.leaf_drift,
        evaluation.daily_quality,
    ],
)
def test_totals_and_grids_avoid_cross_joins(spark, tables, plan_of, job):
    plan = plan_of(job(spark, tables))
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_predict_by_key_uses_matching_tree_without_python_udfs(spark, plan_of):
    trees = {
        key: brute_force.random_tree(depth, seed=key)
        for key, depth in {7: 6, -1: 5, 3: 0, 20: 6}.items()
    }
    points = brute_force.random_points(100, seed=24)
    keyed_df = (
        make_points_df(spark, points)
        .repartition(2)
        .withColumn("key", explode(lit([*trees, 99])))
    )
    scored_df = predict_by_key(keyed_df, "key", trees)
    assert "Python" not in plan_of(scored_df)
    for row in scored_df.collect():
        assert (
            row.prediction
            == brute_force.route(
                trees.get(row.key, Tree.leaf(None)).to_dict(), row.features
            )[1]
        )


def test_as_of_window_forward_fills_tree_id_without_nodes(spark, plan_of):
    documents_df = make_table_df(
        spark,
        "tree_documents",
        [(1, 1, utc(2025, 5, 1), Tree.split(0, 0, 0, 1).to_json())],
    )
    requests_df = make_table_df(
        spark, "score_requests", [(1, 1, utc(2025, 7, 1), [1.0])]
    )
    plan = plan_of(classify_by_segment_tree(requests_df, documents_df))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all(
        "last(tree_id#" in line and "nodes" not in line for line in windows
    )


def test_large_feature_windows_are_partitioned_by_bucket(
    spark, tables, plan_of, large_data_paths
):
    plan = plan_of(split_candidates(read_training_points(spark, tables)))
    threshold_sorts = [
        line for line in plan.splitlines() if "Sort [" in line and "threshold" in line
    ]
    assert threshold_sorts and all("_bucket" in line for line in threshold_sorts)


def test_job_count_is_independent_of_feature_count(spark):
    def count_training_jobs(n_features):
        rng = random.Random(21)
        points = [
            ([rng.random() for _ in range(n_features)], rng.randrange(2))
            for _ in range(300)
        ]
        with count_jobs(spark) as jobs:
            grow_tree(make_points_df(spark, points), 3)
        return len(jobs)

    assert count_training_jobs(3) == count_training_jobs(60) < 20


@pytest.fixture
def shuffled(monkeypatch):
    """Record the number of unbinned values shuffled by each split search pass."""
    counts = []
    partial_cells = blocks.partial_cells

    def partial_cells_spy(*args):
        cells_df = partial_cells(*args)
        counts.append(cells_df.filter("bin < 0").count())
        return cells_df

    monkeypatch.setattr(blocks, "partial_cells", partial_cells_spy)
    return counts


def test_only_class_boundaries_are_scored_per_value(spark, shuffled):
    x = col("id") / 1_000_000
    points_df = training_set(spark.range(1_000_001), [x], x.between(0.1, 0.9))
    assert grow_tree(points_df, 1).nodes[1].threshold == 0.099999
    assert 0 < sum(shuffled) < 50_000


def test_screening_reduces_shuffle_volume(spark, tables, monkeypatch, shuffled):
    monkeypatch.setattr(search, "UNSCREENED_VALUES", 10**9)
    monkeypatch.setattr(search, "UNSCREENED_NODE_ROWS", 10**9)
    unscreened_tree = grow_tree(read_training_points(spark, tables), 1)
    monkeypatch.setattr(search, "UNSCREENED_VALUES", 0)
    assert grow_tree(read_training_points(spark, tables), 1) == unscreened_tree
    assert sum(shuffled[1:]) < shuffled[0] / 5


def test_training_recovers_from_cache_eviction_and_unpersists_rdds(spark, monkeypatch):
    grow_level = growth.grow_level

    def evict_cache_and_grow_level(*args):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return grow_level(*args)

    points = brute_force.random_points(150, seed=22)
    grow_tree(make_points_df(spark, points), 1)
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    monkeypatch.setattr(growth, "grow_level", evict_cache_and_grow_level)
    assert grow_tree(
        make_points_df(spark, points).coalesce(1), 3
    ).to_dict() == brute_force.grow(points, 3)
