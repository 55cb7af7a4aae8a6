"""Predefined corpus jobs of the form `job(spark, tables) -> DataFrame`, run on a directory of the standard tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, get, lit, octet_length, sha2, unhex

from gaintree.llm.bpe import ByteBpe
from gaintree.llm.columns import text_or_empty
from gaintree.llm.embedding_dedup import find_similar_vectors
from gaintree.llm.exact_dedup import find_exact_duplicates
from gaintree.llm.language_model import score_texts, train_language_model
from gaintree.llm.line_dedup import remove_boilerplate
from gaintree.llm.mixing import plan_mix
from gaintree.llm.near_dedup import find_near_duplicates
from gaintree.llm.sharding import assign_shards, build_group_links
from gaintree.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from gaintree.llm.url_filter import ALLOW, BLOCK, extract_aliases, apply_url_rules
from gaintree.operators.running import rank_distinct_values
from gaintree.sources.folders import materialize
from gaintree.sources.frames import create_local_df
from gaintree.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

# Source mixing: weights assigned round-robin, output size relative to the corpus, and maximum copies per document.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2

N_SHARDS = 24

# Storage overhead per document, in addition to its text.
RECORD_BYTES = 8


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents with the same text and identify which one to keep."""
    return find_exact_duplicates(read_table(spark, tables, "documents"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document to a cluster of near duplicates."""
    return find_near_duplicates(read_table(spark, tables, "documents"))


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster embeddings by cosine similarity and keep one per connected component."""
    return find_similar_vectors(read_table(spark, tables, "embeddings"))


def boilerplate_free_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Remove lines shared by many sources from each document."""
    return remove_boilerplate(
        read_table(spark, tables, "documents").select("doc_id", "source", "text")
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document with a language model trained on 90% of the corpus."""
    docs = read_table(spark, tables, "documents").select(
        "doc_id", "text", _in_fold(0, of=10).alias("held_out")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    train_tokens = lit(model.smoothing.n_tokens).cast("long").alias("train_tokens")
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from training."""
    docs = read_table(spark, tables, "documents")
    scored = score_toxicity(docs, toxicity_model(docs, tables))
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def url_verdicts(
    spark: SparkSession, tables: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page using `URL_RULES`, resolving page aliases and optional crawler `redirects`."""
    pages = read_table(spark, tables, "pages")
    aliases = extract_aliases(pages)
    if redirects is not None:
        aliases = aliases.union(redirects.select("url", "target"))
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(pages.select("page_id", "url"), rules, aliases).drop("url")


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode each document, returning its token count and the hashes of both results."""
    digests = (
        standard_tokenizer().round_trip(col("text"), with_ids=False).alias("digests")
    )
    return (
        read_table(spark, tables, "documents")
        .select("doc_id", digests)
        .select("doc_id", "digests.*")
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the number of copies of each document needed to meet the target source weights."""
    docs = read_table(spark, tables, "documents")
    return plan_mix(docs, source_weights(docs), MIX_BUDGET, MAX_COPIES)


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts."""
    text_bytes = text_or_empty().cast("binary")
    doc_metadata = read_table(spark, tables, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + RECORD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        unhex(sha2(text_bytes, 256)).alias("digest"),
    )
    docs = materialize(doc_metadata, "document-sizes")
    sharded = assign_shards(
        docs.drop("digest"), build_group_links(docs, "digest"), N_SHARDS
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign `SOURCE_WEIGHTS` round-robin to sources sorted by code point, nulls last."""
    weight_index = (col("rank") % len(SOURCE_WEIGHTS)).cast("int")
    return rank_distinct_values(docs, "source").select(
        "source", get(lit(list(SOURCE_WEIGHTS)), weight_index).alias("weight")
    )


def toxicity_model(docs: DataFrame, tables: str) -> ToxicityModel:
    """Train a toxicity model on 75% of the `labels` table, holding out the rest for evaluation."""
    return train_toxicity(
        docs,
        read_table(docs.sparkSession, tables, "labels").filter(~_is_toxicity_holdout()),
    )


def standard_tokenizer(vocab_dir: str | None = None) -> ByteBpe:
    """Load the tokenizer from `VOCABULARY_FILE`. `vocab_dir` defaults to the TOKENIZER_DIR environment variable."""
    return ByteBpe.from_file(
        Path(vocab_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def _is_toxicity_holdout() -> Column:
    return _in_fold(2, of=4)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns the row to `fold`. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
