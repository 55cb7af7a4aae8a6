"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the standard tables, and processes the
full output of the previous stage. All stages except the last preserve the input columns. Null text is treated as
empty, a null id is treated as a regular id, extra columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaintree.llm import plans
from gaintree.llm.exact_dedup import drop_exact_duplicates
from gaintree.llm.mixing import mix_sources
from gaintree.llm.near_dedup import drop_near_duplicates
from gaintree.llm.toxicity import drop_toxic
from gaintree.session import build_session
from gaintree.sources.folders import scratch_tables, store, new_staging_path
from gaintree.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the `labels` table and filter out the documents it flags."""
    return drop_toxic(docs, plans.toxicity_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, including fully duplicated rows, keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to meet its target. Repeated documents keep their original id."""
    return mix_sources(
        docs, plans.source_weights(docs), plans.MIX_BUDGET, plans.MAX_COPIES
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, returning `doc_id`, `token_ids`, `n_tokens`, and hashes of the token ids and decoded text."""
    tokenizer = plans.standard_tokenizer()
    encoded_df = docs.select(
        "doc_id", tokenizer.round_trip(col("text")).alias("tokens")
    )
    return encoded_df.select("doc_id", "tokens.*")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("bpe", tokenise),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table and write the final result to the new directory `output_path`.

    Each stage's output is materialized as Parquet and read back by the next stage.
    """
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark, "corpus-stages") as write_temp_table:
        for _, stage in intermediate_stages:
            docs = write_temp_table(stage(spark, docs, sf_dir))
        return store(
            final_stage(spark, docs, sf_dir),
            output_path or new_staging_path(spark, "corpus"),
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised training mix."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.tables, arguments.output)
