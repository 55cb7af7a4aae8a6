import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gaintree.llm import language_model, plans
from gaintree.llm.bloom import build_shard, read_counts
from gaintree.llm.hashing import mix64, split_words
from gaintree.llm.language_model import score_texts, train_language_model
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    with_clashing_columns,
    words_of,
)

END_TOKEN = " end "

TINY_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "500"}

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "The cat\tsat\x0bon\r\nthe mat"),
    (3, "The cat\tsat\x0bon\r\nthe mat"),
    (3, "É é\xa0x \0"),
    (None, "the mat sat"),
    (4, random_text(0, 150_000, 300)),
]


def tokenize(text):
    return [*words_of(text), END_TOKEN]


def reference_unigram_scores(rows, training_texts):
    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        yield doc_id, len(token_counts), np.count_nonzero(token_counts), math.fsum(
            math.log10((count + 0.1) / total) for count in token_counts
        )


def reference_bigram_score(text, unigram_counts, bigram_counts):
    """Score a text with the model's formula, using exact counts."""
    tokens, score = tokenize(text), 0
    for prev_token, token in zip([END_TOKEN, *tokens], tokens):
        unigram_prob = (unigram_counts[token] + 0.1) / (
            unigram_counts[None] + 0.1 * len(unigram_counts)
        )
        prior = 30 * math.sqrt(max(unigram_counts[prev_token], 1))
        score += math.log10(
            (bigram_counts[prev_token, token] + prior * unigram_prob)
            / (unigram_counts[prev_token] + prior)
        )
    return score


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbé\0 \t\x1c", max_size=60) | st.text("ab", max_size=30),
        min_size=1,
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in words_of(text)]
    assert words.per_text.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_bloom_filter_counts_are_within_quantization_error():
    keys = mix64(np.arange(1, 40_001, dtype=np.uint64))
    counts = np.random.default_rng(0).zipf(1.5, 20_000)
    blocks = build_shard(keys[:20_000], counts)
    present, absent = np.split(read_counts(blocks, np.array([0, len(blocks)]), keys), 2)
    assert np.all(present >= 0.8 * counts)
    assert np.mean(present > 1.26 * counts) < 0.02
    assert np.mean(absent > 0) < 0.02


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_with_and_without_broadcast(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_SHARD", 100_000)
    model = train_language_model(make_documents_df(spark, EDGE_CASE_ROWS), order)
    rows = [*EDGE_CASE_ROWS, (5, "words never seen")]
    docs_df = with_clashing_columns(make_documents_df(spark, rows)).withColumn(
        "score", lit("stale")
    )
    result_columns = "doc_id", "n_tokens", "n_known", "base_score", "score"
    broadcast_rows = collect_rows(score_texts(docs_df, model).select(*result_columns))
    assert_rows(
        [row[:4] for row in broadcast_rows],
        list(reference_unigram_scores(rows, [text for _, text in EDGE_CASE_ROWS])),
    )

    monkeypatch.setattr(language_model, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(language_model, "PARCEL_BYTES", 100_000)
    assert_rows(score_texts(docs_df, model).select(*result_columns), broadcast_rows)


def test_model_is_unchanged_when_counts_span_many_batches(spark, monkeypatch):
    docs_df = make_documents_df(
        spark, [(doc_id, f"the {random_text(doc_id, 40, 300)}") for doc_id in range(60)]
    )
    single_batch_shards = collect_rows(train_language_model(docs_df.coalesce(1)).shards)
    monkeypatch.setattr(language_model, "SMALL_ARROW_BATCHES", TINY_ARROW_BATCHES)
    assert (
        collect_rows(train_language_model(docs_df.repartition(6)).shards)
        == single_batch_shards
    )


def test_shard_lookups_handle_empty_shards_multiple_batches_and_duplicate_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_SHARD", 1)
    model = train_language_model(
        make_documents_df(spark, [(1, "the cat sat on the cat")])
    )
    assert model.shards.count() < model.n_shards
    docs_df = make_documents_df(
        spark,
        [(7, "the cat sat")] * 200
        + [(doc_id, f"on the {random_text(doc_id, 30)} cat") for doc_id in range(100)],
    )
    broadcast_rows = collect_rows(score_texts(docs_df, model))

    monkeypatch.setattr(language_model, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(language_model, "PARCEL_BYTES", 2000)
    monkeypatch.setattr(language_model, "SMALL_ARROW_BATCHES", TINY_ARROW_BATCHES)
    assert_rows(score_texts(docs_df, model), broadcast_rows)


@pytest.mark.parametrize(
    "max_broadcast_bytes", [language_model.MAX_BROADCAST_BYTES, -1]
)
def test_empty_input_returns_empty_model_and_no_scores(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(language_model, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    model = train_language_model(make_documents_df(spark, []))
    assert score_texts(make_documents_df(spark, []), model).isEmpty()
    assert_rows(
        score_texts(make_documents_df(spark, [(1, "a b")]), model),
        [(1, "web", 3, 0, 0.0, 0.0)],
    )


def test_job_outperforms_unigram_baseline_on_held_out_texts(spark, data_dir):
    tables_dir = data_dir / "sf0.01"
    texts = dict(
        collect_rows(
            spark.read.parquet(str(tables_dir / "documents.parquet")).select(
                "doc_id", "text"
            )
        )
    )
    training_texts = [
        text for doc_id, text in texts.items() if zlib.crc32(str(doc_id).encode()) % 10
    ]
    scored_rows = plans.language_model_scores(spark, str(tables_dir)).collect()
    unigram_scores = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored_rows
    ]
    assert_rows(
        unigram_scores, list(reference_unigram_scores(texts.items(), training_texts))
    )

    tokens = [token for text in training_texts for token in tokenize(text)]
    assert {row.train_tokens for row in scored_rows} == {len(tokens)}
    unigram_counts = Counter(tokens) | Counter({None: len(tokens)})
    bigram_counts = Counter(zip([END_TOKEN, *tokens], tokens))
    held_out = [row for row in scored_rows if row.held_out]
    assert len(held_out) == len(texts) - len(training_texts)
    unquantized_score = sum(
        reference_bigram_score(texts[row.doc_id], unigram_counts, bigram_counts)
        for row in held_out
    )
    assert sum(row.score for row in held_out) == pytest.approx(
        unquantized_score, rel=0.01
    )
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9
