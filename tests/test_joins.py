import random
from datetime import timedelta

import pytest

from gaintree import Tree
from gaintree.operators import joins
from gaintree.operators.node_tables import predict_by_join
from gaintree.operators.scoring import classify_by_segment_tree
from gaintree.sources.frames import create_local_df
from gaintree.sources.trees import forest_to_df
from tests import brute_force
from tests.helpers import assert_rows, make_table_df, utc


@pytest.fixture(params=[1_000_000, 7], ids=["whole timelines", "sliced timelines"])
def slice_size(request, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", request.param)


@pytest.mark.parametrize("lookup_size", [2, 10**9], ids=["broadcast", "salted"])
def test_lookup_join_does_not_drop_or_duplicate_rows(spark, slice_size, lookup_size):
    df = create_local_df(spark, [(1,)] * 50 + [(None,), (2,)], "key int")
    lookup_df = create_local_df(
        spark, [(1, "one"), (None, "none")], "key int, name string"
    )
    assert_rows(
        joins.lookup_join(df, lookup_df, "key", lookup_size),
        [(1, "one")] * 50 + [(None, "none"), (2, None)],
    )


@pytest.mark.parametrize(
    "broadcast_limit", [1000, 3], ids=["broadcast", "salted below the roots"]
)
def test_predict_by_join_selects_tree_by_join_key(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 7)
    forest = {
        1: brute_force.random_tree(3, seed=1),
        2: Tree.leaf(-1),
        None: brute_force.random_tree(2, seed=2),
    }
    vectors = [
        None,
        *(features for features, _, _ in brute_force.random_points(30, seed=23)),
    ]
    rows = [(key, features) for key in (1, 1, 2, 3, None) for features in vectors]
    nodes_df = forest_to_df(spark, forest, "key int")
    scored_df = predict_by_join(
        create_local_df(spark, rows, "key int, features array<double>"), nodes_df, "key"
    )
    expected = [
        (
            k,
            f,
            *(
                brute_force.route(forest[k].to_dict(), f)
                if k in forest
                else (None, None)
            ),
        )
        for k, f in rows
    ]
    assert_rows(scored_df.drop("missing_input"), expected)


def test_as_of_join(spark, slice_size):
    rng = random.Random(14)
    events = [
        (rng.choice(["hot"] * 6 + ["busy", "rare", None, f"key {seq}"]), seq)
        for seq in range(400)
    ]
    versions = [
        (key, seq, f"v{seq}")
        for key, seq in events
        if rng.random() < (0.6 if key == "busy" else 0.04)
    ]
    rows = [
        event for event in events if event[1] not in {seq for _, seq, _ in versions}
    ]

    def get_version_as_of(key, seq):
        return next(
            (name for k, s, name in reversed(versions) if k == key and s < seq), None
        )

    ddl = "key string, place int"
    dfs = create_local_df(spark, rows, ddl), create_local_df(
        spark, versions, f"{ddl}, name string"
    )
    assert_rows(
        joins.as_of_join(*dfs, "key", "place", "name"),
        [(*row, get_version_as_of(*row)) for row in rows],
    )


def test_requests_use_latest_valid_tree_as_of_request_time(spark, slice_size):
    rng = random.Random(15)
    times = [utc(2025, 7, 1) + timedelta(hours=hours) for hours in range(6)]
    trees = {
        tree_id: brute_force.random_tree(tree_id % 5, seed=tree_id)
        for tree_id in range(12)
    }
    versions = [
        (i, rng.choice([1, 1, 2]), rng.choice(times[1:]), tree.to_json())
        for i, tree in trees.items()
    ]
    # These later versions are intentionally invalid and must be skipped.
    invalid_versions = [
        (100, 1, times[3], '{"value": 1'),
        (101, 2, times[4], None),
        (102, 3, times[0], "{}"),
    ]
    vectors = [
        features for features, _, _ in brute_force.random_points(120, seed=15)
    ] + [None, [], [float("nan")] * 6]
    requests = [
        (i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice(times), f)
        for i, f in enumerate(vectors)
    ]

    def get_expected_row(request_id, segment, time, features):
        eligible = [
            (saved_at, tree_id)
            for tree_id, key, saved_at, _ in versions
            if key == segment and saved_at <= time
        ]
        if not eligible:
            return request_id, None, None
        return (
            request_id,
            max(eligible)[1],
            brute_force.route(trees[max(eligible)[1]].to_dict(), features)[1],
        )

    requests_df = make_table_df(spark, "score_requests", requests + requests[:1] * 60)
    result_df = classify_by_segment_tree(
        requests_df, make_table_df(spark, "tree_documents", versions + invalid_versions)
    )
    assert_rows(result_df, [get_expected_row(*request) for request in requests])
