"""Tests for tree persistence, idempotent writes and staging directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from gaintree import (
    GainTreeError,
    TooLargeError,
    Tree,
    TreeNotFoundError,
    load_tree,
    read_tree_json,
    save_tree,
    write_tree_json,
)
from gaintree.operators.rollout import predictions_table, store_predictions
from gaintree.session import overridden
from gaintree.sources import commits, trees
from gaintree.sources.commits import KeyedTable, SnapshotTable, SumAggregateTable
from gaintree.sources.folders import scratch_folder, store, new_staging_path
from gaintree.sources.frames import create_local_df
from tests import brute_force
from tests.helpers import assert_rows, collect_rows, make_table_df, utc

TREE = brute_force.random_tree(5, seed=3)
DDL = "id bigint, version int, name string"


def test_tree_round_trips_through_node_table_and_json(spark, tmp_path):
    save_tree(spark, TREE, "mine", f"{tmp_path}/nodes")
    write_tree_json(spark, TREE, f"{tmp_path}/json")
    assert load_tree(spark.read.parquet(f"{tmp_path}/nodes"), "mine") == TREE
    assert read_tree_json(spark, f"{tmp_path}/json") == TREE
    assert [path.read_text() for path in tmp_path.glob("json/part-*")] == [
        TREE.to_json() + "\n"
    ]


def test_load_tree_raises_for_missing_or_oversized_tree(spark, monkeypatch):
    nodes_df = trees.forest_to_df(spark, {"mine": TREE})
    with pytest.raises(TreeNotFoundError, match="'Mine'"):
        load_tree(nodes_df, "Mine")
    monkeypatch.setattr(trees, "MAX_LOADED_NODES", len(TREE.nodes) - 1)
    with pytest.raises(TooLargeError):
        load_tree(nodes_df, "mine")


def test_import_quarantines_malformed_documents(spark, tmp_path):
    # The second document is intentionally truncated.
    texts = [Tree.split(2, 0.1, 0, -1).to_json(), '{"feature_index": 1, "fea', None]
    documents_df = make_table_df(
        spark,
        "tree_documents",
        [(i, 1, utc(2025, 5, 1), text) for i, text in enumerate(texts)],
    )
    imported = trees.import_tree_documents(documents_df, f"{tmp_path}/out")
    expected = [
        (0, 1, 0, False, 2, 0.1, None),
        (0, 2, 1, True, None, None, 0),
        (0, 3, 1, True, None, None, -1),
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/status=accepted").select(
            imported.accepted.columns
        ),
        expected,
    )
    assert_rows(imported.quarantine.drop("error"), [(1, texts[1]), (2, None)])


def test_forest_round_trips_through_json_export(spark):
    forest = {seed: brute_force.random_tree(seed % 6, seed) for seed in range(12)} | {
        None: Tree.split(0, 1e-300, 0, 1)
    }
    nodes_df = trees.forest_to_df(spark, forest, "segment int")
    assert {
        key: Tree.from_json(text)
        for key, text in trees.tree_documents(nodes_df, "segment", 5).collect()
    } == forest
    with pytest.raises(PySparkException, match="more than 4 splits deep"):
        trees.tree_documents(nodes_df, "segment", 4).collect()


def test_oversized_tree_predictions_match_in_memory_predictions(
    spark, tmp_path, monkeypatch
):
    nodes_df = save_tree(
        spark, brute_force.random_tree(9, seed=4), "large", f"{tmp_path}/nodes"
    )
    vectors = [
        None,
        [],
        [float("nan")] * 7,
        *([*features, 1.0] for features, _, _ in brute_force.random_points(60, 4)),
    ]
    requests_df = make_table_df(
        spark,
        "score_requests",
        [(i, 1, utc(2025, 7, 1), f) for i, f in enumerate(vectors)] * 2,
    )
    expected = collect_rows(
        store_predictions(requests_df, nodes_df, "large", f"{tmp_path}/loaded")
    )
    monkeypatch.setattr(trees, "MAX_LOADED_NODES", 10)
    assert_rows(
        store_predictions(requests_df, nodes_df, "large", f"{tmp_path}/joined"),
        expected,
    )


def simulate_interrupted_write(table):
    """Delete the latest commit's _SUCCESS marker, as if the job was killed while committing its files."""
    Path(table.latest().path.removeprefix("file:"), "_SUCCESS").unlink()


def test_read_returns_latest_committed_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), DDL)
    assert table.read().isEmpty()
    for commit_number, name in [
        (0, "first"),
        (1, "second"),
        (1, "second again"),
        (2, "stopped"),
    ]:
        table.publish(create_local_df(spark, [(1, 1, name)], DDL), commit_number)
    simulate_interrupted_write(table)
    assert_rows(table.read(), [(1, 1, "second again")])
    assert_rows(table.read(before=1), [(1, 1, "first")])


def test_upserts_respect_precedence_across_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), DDL, "id", precedence=["version"], fan_in=2
    )
    table.upsert(create_local_df(spark, [(1, 5, "kept"), (2, 1, "old")], DDL))
    for row in [(1, 4, "late"), (2, 1, "rewritten"), (3, None, "new"), (1, 3, "later")]:
        table.upsert(create_local_df(spark, [row], DDL))
    assert [(commit.first, commit.number) for commit in table.live_commits()] == [
        (0, 3),
        (4, 4),
    ]
    assert_rows(table.read(), [(1, 5, "kept"), (2, 1, "rewritten"), (3, None, "new")])


def test_sums_count_each_batch_once_across_compaction(spark, tmp_path):
    table = SumAggregateTable(
        spark, str(tmp_path), "id bigint, total bigint", ["id"], fan_in=2
    )
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.add(
            create_local_df(spark, [(batch_id % 2, 10**batch_id)], table.ddl), batch_id
        )
    assert_rows(table.read(), [(0, 10101), (1, 1010)])
    assert_rows(table.read(lambda df: df.filter("id = 1")), [(1, 1010)])


def test_commit_lookup_lists_bounded_number_of_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "PAGE_SIZES", (25, 5))
    commit_log = commits.CommitLog(spark, str(tmp_path))
    for commit_number in range(121):
        attempt_dir = Path(commit_log.new_attempt(commit_number))
        attempt_dir.mkdir(parents=True)
        if commit_number < 120:
            (attempt_dir / "_SUCCESS").touch()

    listed = []
    matching_paths = commits.matching_paths
    monkeypatch.setattr(
        commits,
        "matching_paths",
        lambda *args: listed.extend(paths := matching_paths(*args)) or paths,
    )
    assert [commit.number for commit in commit_log.live_commits()] == [119]
    assert len(listed) <= 20
    assert commit_log.latest(before=50).number == 49


def test_rollout_is_idempotent_and_recovers_from_interrupted_write(spark, tmp_path):
    nodes_df = trees.forest_to_df(
        spark, {"old": Tree.split(0, 0, 0, 1), "new": Tree.leaf(1)}
    )

    def run_rollout(tree_name, *request_ids):
        requests_df = make_table_df(
            spark,
            "score_requests",
            [(i, 1, utc(2025, 7, 1), [i - 2.0]) for i in request_ids],
        )
        return store_predictions(requests_df, nodes_df, tree_name, str(tmp_path)).drop(
            "missing_input"
        )

    old_rows = [(1, "old", 0, None), (2, "old", 0, None), (3, "old", 1, None)]
    assert_rows(run_rollout("old", 1, 2, 2, 3), old_rows)
    assert_rows(run_rollout("old", 1, 2, 2, 3), old_rows)
    assert spark.read.parquet(str(tmp_path)).count() == 3

    run_rollout("new", 2, 3, 4)
    simulate_interrupted_write(predictions_table(spark, str(tmp_path)))
    assert_rows(
        predictions_table(spark, str(tmp_path)).read().drop("missing_input"), old_rows
    )
    for _ in range(2):
        assert_rows(
            run_rollout("new", 2, 3, 4),
            [old_rows[0], (2, "new", 1, 0), (3, "new", 1, 1), (4, "new", 1, None)],
        )


def test_staging_paths_are_unique_and_under_checkpoint_dir(spark):
    paths = {new_staging_path(spark, "test") for _ in range(2)}
    assert len(paths) == 2
    assert all(
        path.startswith(spark.conf.get("spark.checkpoint.dir")) for path in paths
    )


def test_scratch_folder_deletes_only_its_own_directory_on_exit(spark):
    staged_df = store(spark.range(3), new_staging_path(spark, "test"))
    with scratch_folder(spark, "test") as scratch_dir:
        assert store(spark.range(2), scratch_dir).count() == 2
    assert not Path(scratch_dir).exists()
    assert staged_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_staging_on_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(GainTreeError, match="spark.checkpoint.dir"):
        new_staging_path(session, "test")


def test_conf_overrides_apply_only_to_unset_keys_and_are_reverted(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.maxConcurrentOutputFileWriters"
    with overridden(spark, {explicit_key: "99", unset_key: "3"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("4", "3")
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("4", "0")
