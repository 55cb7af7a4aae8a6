from math import inf, nan

import pytest
from pyspark.sql.functions import col

from gaintree import (
    InvalidDataError,
    feature_values,
    split_rows,
    training_set,
    usable_points,
    validate_points,
)
from gaintree.operators.points import status_counts, usual_width, write_split_partitions
from gaintree.sources.frames import create_local_df
from tests.helpers import POINT_DDL, assert_rows, make_points_df

POINTS_AND_STATUSES = [
    ([1.0, -0.0], 1, 2.0, "usable"),
    ([1.0, 2.0], 0, 0.0, "usable"),
    (None, None, None, "no_features"),
    ([], 1, 1.0, "wrong_width"),
    ([None, nan, 3.0], 1, 1.0, "wrong_width"),
    ([nan, None], 1, 1.0, "null_feature"),
    ([1.0, nan], None, 1.0, "not_finite"),
    ([-inf, 1.0], 1, 1.0, "not_finite"),
    ([1.0, 2.0], None, -1.0, "no_target"),
    ([1.0, 2.0], 2, nan, "other_class"),
    *(([1.0, 2.0], 1, weight, "bad_weight") for weight in (None, nan, inf, -0.5)),
]
EDGE_CASE_POINTS = [row[:3] for row in POINTS_AND_STATUSES]


def test_training_set_accepts_column_names_and_expressions(spark):
    df = create_local_df(
        spark,
        [("a", 3, 0.5, 2), ("b", None, 4.0, 5)],
        "name string, x int, y float, w int",
    )
    points_df = training_set(df, ["x", col("y") * 2], col("y") > 1, keep=["name"])
    assert points_df.dtypes == [
        ("name", "string"),
        ("features", "array<double>"),
        ("target", "int"),
        ("weight", "double"),
    ]
    assert_rows(points_df, [("a", [3.0, 1.0], 0, 1.0), ("b", [None, 8.0], 1, 1.0)])
    assert_rows(training_set(df, [], "w", "w"), [([], 2, 2.0), ([], 5, 5.0)])


def test_feature_values_preserves_indices_and_invalid_values(spark):
    points_df = make_points_df(
        spark, [([1.0, None, nan], None, -1.0), ([5.0], 1), (None, 0), ([], 0)]
    )
    assert_rows(
        feature_values(points_df, excluded=[0]),
        [(1, None, None, -1.0), (2, nan, None, -1.0)],
    )


def test_split_rows_routes_right_only_above_threshold(spark):
    right = [[0.0, 2.5], [0.0, inf]]
    left = [[0.0, 2.0], [0.0, -inf], [0.0, nan], [0.0, None], [9.0], None]
    split_df = split_rows(
        make_points_df(spark, [(features, 0) for features in left + right]), 1, 2
    )
    assert_rows(
        split_df.select("features", "side"),
        [(f, "left") for f in left] + [(f, "right") for f in right],
    )


def test_write_split_partitions_preserves_rows(spark, tmp_path):
    write_split_partitions(
        make_points_df(spark, [([1.0], 0, nan), ([3.0], 1), (None, None)]),
        0,
        2,
        f"{tmp_path}/out",
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/side=left"),
        [([1.0], 0, nan), (None, None, 1.0)],
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/out/side=right"), [([3.0], 1, 1.0)])


def test_validation_reports_first_failed_check_per_point(spark, tmp_path):
    validation = validate_points(
        make_points_df(spark, EDGE_CASE_POINTS), 2, f"{tmp_path}/out"
    )
    assert_rows(validation.quarantine, POINTS_AND_STATUSES[2:])
    assert_rows(validation.usable, EDGE_CASE_POINTS[:2])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/status=usable"), EDGE_CASE_POINTS[:2]
    )
    assert_rows(
        usable_points(make_points_df(spark, EDGE_CASE_POINTS), 2), EDGE_CASE_POINTS[:2]
    )


def test_status_counts_includes_all_statuses_for_empty_input(spark, tmp_path):
    validation = validate_points(
        create_local_df(spark, [], f"id int, {POINT_DDL}"), 2, f"{tmp_path}/out"
    )
    assert_rows(status_counts(validation.checked, "id").drop("status"), [(0, 0)] * 8)


@pytest.mark.parametrize(
    ("points", "message"),
    [
        (EDGE_CASE_POINTS, "'bad_weight': 4"),
        ([], "no rows"),
        (EDGE_CASE_POINTS[1:2], "no weight"),
    ],
)
def test_strict_validation_fails(spark, tmp_path, points, message):
    with pytest.raises(InvalidDataError, match=message):
        validate_points(
            make_points_df(spark, points), 2, f"{tmp_path}/out", strict=True
        )


def test_usual_width(spark):
    assert usual_width(make_points_df(spark, EDGE_CASE_POINTS)) == 2
    assert usual_width(make_points_df(spark, [])) == 0
