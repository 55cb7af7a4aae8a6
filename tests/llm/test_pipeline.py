from collections import Counter

import pytest

import corpus_pipeline
from gaintree.sources.folders import store
from gaintree.sources.frames import create_local_df
from tests.llm.corpora import make_documents_df, random_text, with_clashing_columns

# "grulk" is a made-up insult.
TOXIC_ROWS = [
    (doc_id, random_text(doc_id, 60) + " grulk", "a") for doc_id in range(100, 130)
]
CLEAN_ROWS = [
    (doc_id, random_text(doc_id, 120), "abc"[doc_id % 3]) for doc_id in range(90)
]
EDGE_CASE_ROWS = [
    (300, None, None),
    (None, "no id", "a"),
    (301, random_text(301, 30_000), None),
    (1, "same id", "a"),
]
DUPLICATE_ROWS = [
    (-1, CLEAN_ROWS[0][1].upper(), "b"),
    CLEAN_ROWS[1],
    (200, CLEAN_ROWS[2][1] + " more", "c"),
    (-2, "", "a"),
]


@pytest.fixture
def tables(spark, tmp_path):
    labels = [(doc_id, int(doc_id >= 100)) for doc_id, _, _ in CLEAN_ROWS + TOXIC_ROWS]
    create_local_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return tmp_path


def test_each_stage_removes_only_expected_rows(spark, tables):
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, TOXIC_ROWS + CLEAN_ROWS + EDGE_CASE_ROWS + DUPLICATE_ROWS
        )
    )
    input_dtypes, rows_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, str(tables)), str(tables / name))
        assert docs_df.dtypes == input_dtypes
        rows_by_stage[name] = Counter(
            map(tuple, docs_df.select("doc_id", "text", "source").collect())
        )

    assert rows_by_stage["toxicity"] == Counter(
        CLEAN_ROWS + EDGE_CASE_ROWS + DUPLICATE_ROWS
    )
    assert rows_by_stage["exact_dedup"] == Counter(
        [*CLEAN_ROWS, *EDGE_CASE_ROWS, DUPLICATE_ROWS[2]]
    )
    assert rows_by_stage["near_dedup"] == Counter(CLEAN_ROWS + EDGE_CASE_ROWS)
    assert rows_by_stage["mixing"].keys() <= rows_by_stage["near_dedup"].keys() and set(
        rows_by_stage["mixing"].values()
    ) == {1, 2}

    encoded_rows = corpus_pipeline.tokenise(spark, docs_df, str(tables)).collect()
    assert Counter(row.doc_id for row in encoded_rows) == Counter(
        row[0] for row in rows_by_stage["mixing"].elements()
    )
    assert all(len(row.token_ids) == row.n_tokens for row in encoded_rows)


def test_empty_corpus_returns_no_rows(spark, tables):
    make_documents_df(spark, []).write.parquet(str(tables / "documents.parquet"))
    assert corpus_pipeline.run_pipeline(spark, str(tables)).isEmpty()
