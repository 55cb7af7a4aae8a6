"""Helpers for building test DataFrames and comparing results."""

import math
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb

from gaintree.sources.frames import create_local_df
from gaintree.sources.tables import SCHEMAS

POINT_DDL = "features array<double>, target int, weight double"


def make_points_df(spark, points):
    """Create a DataFrame from `(features, target)` or `(features, target, weight)` rows."""
    return create_local_df(spark, [(*point, 1.0)[:3] for point in points], POINT_DDL)


def make_table_df(spark, table_name, rows):
    """Create a DataFrame with the schema of the given standard table."""
    return create_local_df(spark, rows, SCHEMAS[table_name])


def utc(*fields):
    return datetime(*fields, tzinfo=UTC)


def collect_rows(df):
    """Collect a DataFrame's rows as plain tuples, with timestamps in UTC."""
    return _arrow_to_tuples(df.toArrow())


def assert_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match, ignoring order. Numbers may differ by `tolerance`, and NaN equals NaN."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


@contextmanager
def count_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    job_group, job_ids = uuid.uuid4().hex, []
    spark.sparkContext.setJobGroup(job_group, "counting jobs")
    yield job_ids
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)


def run_sql(sql, tables_dir):
    """Run a DuckDB query over a directory of Parquet tables and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, tables_dir):
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, tables_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(_arrow_to_tuples(actual), _arrow_to_tuples(expected))


def _arrow_to_tuples(arrow_table):
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if value is None or value != value:
        return int(value is not None), 0
    return 2, value


def _is_close(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
