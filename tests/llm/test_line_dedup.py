from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from gaintree.llm import plans, plans_sql
from gaintree.llm.line_dedup import remove_boilerplate
from tests.helpers import assert_matches_sql, assert_rows
from tests.llm.corpora import (
    assert_no_python_in_plan,
    make_documents_df,
    with_clashing_columns,
)

EDGE_CASE_ROWS = [
    (1, "Accept cookies\nfirst\n\nAccept cookies\n", "a"),
    (2, "second\r\n  Accept cookies\r\n \r\nhouse rule", "b"),
    (3, "Accept cookies", None),
    (4, "house rule\naccept cookies\n\n", "b"),
    (4, "house rule\naccept cookies\n\n", "b"),
    (4, "same id\nAccept cookies", "b"),
    (None, "Accept cookies\nhouse rule\n", "c"),
    (5, None, "a"),
    (6, "", "c"),
    (7, "\n".join(f"line {number}\nAccept cookies" for number in range(30_000)), "a"),
]


def reference_line_dedup(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip()].add(site)
    for doc_id, text, _ in rows:
        lines = text.split("\n") if text else []
        retained_lines = [
            line
            for line in lines
            if not line.strip() or len(sites_by_line[line.strip()]) < min_sites
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def select_result_columns(cleaned_df):
    return cleaned_df.select("doc_id", "text", "n_lines", "n_removed")


@pytest.mark.parametrize("path", ["broadcast", "shuffled_lookups"])
def test_removes_only_lines_meeting_min_sites_threshold(spark, request, path):
    if path != "broadcast":
        request.getfixturevalue(path)
    docs_df = with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_ROWS)
    ).withColumn("N_Lines", lit("stale"))
    cleaned_df = remove_boilerplate(docs_df, min_sites=3)
    assert cleaned_df.columns == [*docs_df.columns[:-1], "n_lines", "n_removed"]
    assert_no_python_in_plan(cleaned_df)
    assert_rows(
        select_result_columns(cleaned_df), list(reference_line_dedup(EDGE_CASE_ROWS, 3))
    )


def test_results_are_exact_near_threshold_with_low_precision_sketches(spark):
    # Line n appears on n sites. With 64 registers, the estimation error is about 13%.
    rows = [
        (site, "\n".join(f"line {n}" for n in range(site + 1, 301)), f"site {site}")
        for site in range(300)
    ]
    cleaned_df = remove_boilerplate(
        make_documents_df(spark, rows), min_sites=100, sketch_bits=6
    )
    assert_rows(
        select_result_columns(cleaned_df), list(reference_line_dedup(rows, 100))
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_documents_df(spark, [])).isEmpty()


def test_job_matches_sql(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    assert_matches_sql(
        plans.boilerplate_free_texts(spark, tables_dir),
        plans_sql.BOILERPLATE_FREE_TEXTS,
        tables_dir,
    )
