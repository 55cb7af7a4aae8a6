import json
import logging

import pytest

from gaintree import Tree
from gaintree.cli import main
from gaintree.operators.rollout import predictions_table
from gaintree.sources import trees
from gaintree.sources.frames import create_local_df
from tests import brute_force
from tests.helpers import assert_rows, make_points_df, make_table_df, utc


@pytest.fixture
def text_folder(spark, tmp_path):
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "points.tsv").write_text(
        "label\tx\ty\n0\t0\t0\n1\t1\t0\n1\t0\t1\n0\t1\t1\n"
    )
    return str(tmp_path / "text")


def test_report_prints_training_metrics(text_folder, capsys):
    assert main(["report", text_folder]) == 0
    assert json.loads(capsys.readouterr().out) == {
        "n_rows": 4,
        "true_positive": 2,
        "false_positive": 0,
        "true_negative": 2,
        "false_negative": 0,
        "precision": 1,
        "recall": 1,
    }


@pytest.mark.parametrize(
    ("options", "message"),
    [(["--strict"], "bad_target line"), (["--width", "9"], "no usable row")],
)
def test_report_exits_with_error_on_invalid_input(
    text_folder, capsys, options, message
):
    assert main(["report", text_folder, *options]) == 1
    assert message in capsys.readouterr().err


def test_report_exits_with_error_on_missing_path(spark, tmp_path, capsys):
    assert main(["report", f"{tmp_path}/nowhere"]) == 1
    assert "gaintree: [PATH_NOT_FOUND]" in capsys.readouterr().err


def test_verbose_training_logs_each_level(text_folder, caplog):
    with caplog.at_level(logging.NOTSET, "gaintree"):
        assert main(["--verbose", "report", text_folder]) == 0
    assert "searching 2 nodes at depth 1" in caplog.messages


def test_train_and_classify_run_as_separate_commands(spark, tmp_path, capsys):
    rows = [
        (0, 5.0, False, 2),
        (1, 5.0, False, 1),
        (2, 5.0, True, 1),
        (None, 5.0, True, 1),
    ]
    create_local_df(
        spark, rows, "a int, b double, bought boolean, visits int"
    ).write.parquet(f"{tmp_path}/table")
    requests = [(1, 1, utc(2025, 7, 1), [5.0, 1.5]), (2, 1, utc(2025, 7, 1), None)]
    make_table_df(spark, "score_requests", requests).write.parquet(
        f"{tmp_path}/requests"
    )
    model_args = ["--nodes", f"{tmp_path}/nodes"]
    classify_args = [
        "classify",
        f"{tmp_path}/requests",
        f"{tmp_path}/predictions",
        *model_args,
    ]
    column_args = ["--features", "b", "a", "--target", "bought", "--weight", "visits"]

    assert main(["train", f"{tmp_path}/table", *model_args, *column_args]) == 0
    assert main(classify_args) == main(classify_args) == 0
    predictions_df = predictions_table(spark, f"{tmp_path}/predictions").read()
    assert_rows(
        predictions_df.select("request_id", "prediction", "missing_input"),
        [(1, 1, False), (2, 0, True)],
    )

    assert main([*classify_args, "--name", "other"]) == 1
    assert "no tree named 'other'" in capsys.readouterr().err


def test_train_classify_evaluate_on_text_matches_report(
    spark, text_folder, tmp_path, capsys
):
    (tmp_path / "text" / "more").mkdir()
    (tmp_path / "text" / "more" / "noisy points.tsv").write_text(
        "1\t0\t0\n\n1\t1\t0\n0\t1\t0\n"
    )
    model_args = ["--nodes", f"{tmp_path}/nodes"]
    assert main(["report", text_folder, "--checked", f"{tmp_path}/checked"]) == 0
    out, err = capsys.readouterr()
    assert (
        f"set aside 2 lines unfit for training on 2 features; see {tmp_path}/checked/quarantine"
        in err
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/checked/quarantine").select(
        "file_name", "line_no"
    )
    assert_rows(quarantine_df, [("points.tsv", 1), ("more/noisy points.tsv", 2)])

    assert main(["train", text_folder, "--text", *model_args]) == 0
    assert (
        main(["classify", text_folder, f"{tmp_path}/scored", "--text", *model_args])
        == 0
    )
    assert "set aside 2 lines that do not parse" in capsys.readouterr().err
    assert main(["evaluate", text_folder, f"{tmp_path}/scored/results"]) == 0
    assert json.loads(capsys.readouterr().out) | {"n_rows": 7} == json.loads(out)


def test_classify_uses_saved_or_explicit_feature_columns(
    spark, text_folder, tmp_path, capsys
):
    rows = [(1, "apple", 0.0, 0), (2, "pear", 1.0, 1), (3, None, 1.0, 1)]
    create_local_df(
        spark, rows, "id int, fruit string, price double, target int"
    ).write.parquet(f"{tmp_path}/table")

    def run_classify(model_dir, output_dir, *options):
        path_args = (
            f"{tmp_path}/table",
            f"{tmp_path}/{output_dir}",
            "--nodes",
            f"{tmp_path}/{model_dir}",
        )
        return main(["classify", *path_args, *options])

    assert (
        main(
            [
                "train",
                f"{tmp_path}/table",
                "--nodes",
                f"{tmp_path}/named",
                "--features",
                "fruit",
                "price",
            ]
        )
        == 0
    )
    assert run_classify("named", "all") == 0
    assert_rows(
        spark.read.parquet(f"{tmp_path}/all"),
        [(*rows[0], 2, 0), (*rows[1], 3, 1), (*rows[2], 2, 0)],
    )

    assert main(["train", text_folder, "--text", "--nodes", f"{tmp_path}/unnamed"]) == 0
    assert run_classify("unnamed", "failed") == 1
    assert "saved without column names" in capsys.readouterr().err
    assert (
        run_classify("unnamed", "keyed", "--features", "price", "id", "--key", "id")
        == 0
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/keyed").drop("node_no"),
        [(1, 1), (2, 0), (3, 0)],
    )


def test_train_saves_tree_exceeding_load_limit(spark, tmp_path, monkeypatch):
    points = [
        ([*features, *features[:2]], *rest)
        for features, *rest in brute_force.random_points(120, seed=25)
    ]
    make_points_df(spark, points).write.parquet(f"{tmp_path}/points")
    monkeypatch.setattr(trees, "MAX_LOADED_NODES", 5)
    assert (
        main(
            [
                "train",
                f"{tmp_path}/points",
                "--nodes",
                f"{tmp_path}/nodes",
                "--max-depth",
                "8",
            ]
        )
        == 0
    )
    assert trees.tree_from_rows(
        spark.read.parquet(f"{tmp_path}/nodes").collect()
    ).to_dict() == brute_force.grow(points, 8)


def test_model_json_round_trip(text_folder, tmp_path, capsys):
    assert (
        main(
            [
                "train",
                text_folder,
                "--text",
                "--exclude",
                "0",
                "--nodes",
                f"{tmp_path}/first",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "export-json",
                "--nodes",
                f"{tmp_path}/first",
                "--output",
                f"{tmp_path}/json",
            ]
        )
        == 0
    )
    assert (
        main(["import-json", f"{tmp_path}/json", "--nodes", f"{tmp_path}/second"]) == 0
    )
    assert main(["export-json", "--nodes", f"{tmp_path}/second"]) == 0
    assert Tree.from_json(capsys.readouterr().out) == Tree.split(1, 0, 0, 0)


def test_run_passes_paths_to_job(spark, data_dir, tmp_path, capsys):
    tables_dir = str(data_dir / "sf0.001")
    assert (
        main(
            [
                "run",
                "split_rows",
                tables_dir,
                "--output",
                f"{tmp_path}/sides",
                "--result",
                f"{tmp_path}/counts",
            ]
        )
        == 0
    )
    counts_df = spark.read.parquet(f"{tmp_path}/counts").select("side", "n_rows")
    assert dict(counts_df.collect()) == dict(
        spark.read.parquet(f"{tmp_path}/sides").groupBy("side").count().collect()
    )
    assert main(["run", "entropy", tables_dir, "--output", f"{tmp_path}/nothing"]) == 1
    assert "writes nothing" in capsys.readouterr().err
