import hashlib

import pytest
from pyspark.sql.functions import col, when

from gaintree import InvalidDataError
from gaintree.llm import plans, plans_sql
from gaintree.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
)
from tests.helpers import assert_matches_sql, assert_rows
from tests.llm.corpora import (
    ascii_lower,
    assert_no_python_in_plan,
    make_documents_df,
    random_text,
    with_clashing_columns,
)

LONG_TEXT = random_text(0, 200_000)

EDGE_CASE_ROWS = [
    (1, "Hello"),
    (2, "hELLO"),
    (3, "hello "),
    (4, "École"),
    (5, "école"),
    (6, "ÉCOLE"),
    (7, None),
    (8, ""),
    (9, "twice"),
    (9, "twice"),
    (9, "same id"),
    (None, "hello"),
    (None, "no id"),
    (10, LONG_TEXT),
    (11, LONG_TEXT.upper()),
    (12, LONG_TEXT + "!"),
    *((doc_id, "viral") for doc_id in range(100, 140)),
]


def reference_exact_dedup(rows):
    for doc_id, text in rows:
        group = [
            other_id
            for other_id, other_text in rows
            if ascii_lower(other_text) == ascii_lower(text)
        ]
        keep_id = max(
            (other_id for other_id in group if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group), doc_id == keep_id, hashlib.sha256(
            ascii_lower(text).encode()
        ).hexdigest()


@pytest.mark.parametrize("heavy_share", [0.001, 0.3, 1.0])
def test_duplicate_groups_are_independent_of_heavy_hitter_threshold(spark, heavy_share):
    docs_df = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    assert_rows(
        find_exact_duplicates(docs_df, heavy_share),
        list(reference_exact_dedup(EDGE_CASE_ROWS)),
    )


@pytest.mark.parametrize("heavy_share", [0.001, 1.0])
def test_deduplication_keeps_one_unchanged_row_per_group(spark, heavy_share):
    docs_df = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    deduped_df = drop_exact_duplicates(docs_df, heavy_share)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_no_python_in_plan(deduped_df)
    expected_rows = {
        row
        for row, result in zip(EDGE_CASE_ROWS, reference_exact_dedup(EDGE_CASE_ROWS))
        if result[3]
    }
    assert_rows(
        deduped_df.select("doc_id", "text", "digest"),
        [(*row, "digest") for row in expected_rows],
    )


def test_finds_heavy_hitters_when_cardinality_far_exceeds_counters(spark):
    row_id = col("id")
    digest = (
        when(row_id % 3 == 0, "third")
        .when(row_id % 30 == 1, "thirtieth")
        .otherwise(row_id.cast("string"))
    )
    digests_df = spark.range(30_000, numPartitions=6).select(
        row_id.alias("doc_id"), digest.alias("digest")
    )
    assert_rows(
        find_heavy_hitters(digests_df, 1 / 30),
        [("third", 29_997, 10_000), ("thirtieth", 29_971, 1000)],
    )
    with pytest.raises(InvalidDataError):
        find_heavy_hitters(digests_df, 0)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_job_matches_sql(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    assert_matches_sql(
        plans.exact_duplicates(spark, tables_dir),
        plans_sql.EXACT_DUPLICATES,
        tables_dir,
    )
