"""Tests for file names and line numbers in text directories, and the result files that depend on them."""

import random

from gaintree import Tree
from gaintree.operators.result_files import (
    classify_text_files,
    find_mismatches,
    pair_result_files,
)
from gaintree.session import overridden
from gaintree.sources.folders import materialize
from gaintree.sources.text_files import add_line_numbers, read_lines, write_named_files
from tests.helpers import assert_rows, make_table_df

BOM_LINE = "\ufeff1\t2"


def read_numbered_lines(spark, path):
    return add_line_numbers(materialize(read_lines(spark, path), "test"), path)


def write_files(directory, files):
    directory.mkdir()
    for name, text in files.items():
        (directory / name).write_text(text)
    return str(directory)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = ["x" * (i % 7) for i in range(3000)]
    input_dir = write_files(
        tmp_path / "my text 100%",
        {"long": "\n".join(lines) + "\n", "a+b %20": "one\r\ntwo"},
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert read_lines(spark, input_dir).rdd.getNumPartitions() > 10
        numbered_df = read_numbered_lines(spark, input_dir)
    expected = [("long", line_no, line) for line_no, line in enumerate(lines, 1)]
    assert_rows(numbered_df, [*expected, ("a+b %20", 1, "one"), ("a+b %20", 2, "two")])
    assert_rows(read_numbered_lines(spark, f"{input_dir}/long"), expected)


def test_file_names_line_order_and_boms_round_trip_through_part_files(spark, tmp_path):
    names = [
        "a b.tsv",
        "A B.tsv",
        "_hidden",
        ".dot",
        "x/y=z%20+",
        "007",
        "",
        "é.tsv",
        "a*[1]{2}?",
        "null",
    ]
    lines = [(name, 5, BOM_LINE) for name in names]
    long_file_lines = [
        ("long", 3 * i - 50, BOM_LINE * (i % 2) + str(i)) for i in range(100)
    ]
    shuffled_df = make_table_df(
        spark, "tsv_lines", random.Random(0).sample(lines + long_file_lines, 110)
    )
    write_named_files(shuffled_df, f"{tmp_path}/text", lines_per_part=14)
    expected = [
        ("long", line_no, text)
        for line_no, (_, _, text) in enumerate(long_file_lines, 1)
    ]
    assert_rows(
        read_numbered_lines(spark, f"{tmp_path}/text"),
        [(name, 1, BOM_LINE) for name in names] + expected,
    )


def test_writes_one_result_file_per_input_file_in_line_order(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "text",
        {"a": "header\n1\t5\n7\n\n0\t1\t1\n", "b": "0\t9\n", "junk": "?\n"},
    )
    tree = Tree.split(0, 0, Tree.leaf(None), Tree.split(0, 2, 0, 1))
    result_df, quarantine_df = classify_text_files(
        spark, tree, input_dir, f"{tmp_path}/out"
    )
    valid_rows = [
        ("a", 2, 1, 1, 1),
        ("a", 3, 2, 7, None),
        ("a", 5, 3, 0, 0),
        ("b", 1, 1, 0, 1),
    ]
    quarantined_rows = [
        ("a", 1, "header", "bad_target"),
        ("a", 4, "", "blank"),
        ("junk", 1, "?", "bad_target"),
    ]
    assert_rows(
        result_df,
        valid_rows + [(*row[:2], None, None, None) for row in quarantined_rows],
    )
    assert_rows(quarantine_df, quarantined_rows)
    contents_by_partition = {
        path.parts[-3]: path.read_text()
        for path in tmp_path.glob("out/results/*/*/part-*")
    }
    assert contents_by_partition == {"file_name=a": "1\n\n0\n", "file_name=b": "1\n"}


def test_mismatches_are_reported_with_source_line_numbers(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "text",
        {"a": "header\n1\n0\n1\n2\n1\n0\n0\n", "short": "1\n", "unscored": "1\n"},
    )
    results_dir = write_files(
        tmp_path / "results",
        {"a": "1\n1\n0\n1\n\nmaybe\n", "short": "1\n0\n", "stray": "1\n"},
    )
    pairs_df, quarantine_df = pair_result_files(
        spark, input_dir, results_dir, f"{tmp_path}/quarantine"
    )
    assert_rows(quarantine_df, [("a", 1, "header", "bad_target")])
    expected = [
        ("a", 2, 3, 0, 1, "false_positive"),
        ("a", 3, 4, 1, 0, "false_negative"),
        ("a", 4, 5, 2, 1, "ignored"),
        ("a", 5, 6, 1, None, "ignored"),
        ("a", 6, 7, 0, None, "ignored"),
        ("a", 7, 8, 0, None, "no_result"),
        ("short", 2, None, None, 0, "no_label"),
        ("stray", 1, None, None, 1, "no_label"),
        ("unscored", 1, 1, 1, None, "no_result"),
    ]
    assert_rows(find_mismatches(pairs_df), expected)
