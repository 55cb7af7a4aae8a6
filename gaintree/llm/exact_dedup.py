"""Exact deduplication that handles heavy hitters separately to avoid skew.

Texts are duplicates if they are identical after ASCII lowercasing, and the row with the largest `doc_id` is kept.
A Misra-Gries sketch finds candidate heavy-hitter digests. Their exact counts and retained ids are computed and
broadcast, so their rows are resolved map-side. Only the remaining rows are shuffled by digest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    floor,
    inline,
    isnull,
    lit,
    sha2,
    spark_partition_id,
    when,
)

from gaintree.errors import InvalidDataError
from gaintree.llm.columns import (
    ascii_lower,
    deduplicate_by_key,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from gaintree.sources.folders import materialize, scratch_tables

HEAVY_HITTER_SHARE = 0.001

# Caps the heavy-hitter broadcast at 100,000 rows.
_MIN_HEAVY_HITTER_SHARE = 1e-5

# With this many counters per possible heavy hitter, the sketch undercounts by less than half the count threshold.
_COUNTERS_PER_HEAVY_HITTER = 8

_SUMMARIES_PER_MERGE = 128


def find_exact_duplicates(
    docs: DataFrame, heavy_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Null and empty texts form one group. Null ids rank last when choosing `keep_id`. Identical rows all count towards
    `group_size` and get the same `kept` value. `heavy_share` affects only the query plan, never the result.
    """
    digests = materialize(_compute_digests(docs), "digests")
    hot_keys = broadcast(find_heavy_hitters(digests, heavy_share))
    long_tail = digests.join(hot_keys, "digest", "left_anti")
    joined = digests.join(hot_keys, "digest").unionByName(
        long_tail.join(_group_by_digest(long_tail, 2), "digest", "left")
    )
    keep_id = when(isnull("group_size"), col("doc_id")).otherwise(col("keep_id"))
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, heavy_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return exactly one unmodified row for each group found by `find_exact_duplicates`.

    Ties on text and id are broken deterministically by a hash of all columns.
    """
    with scratch_tables(docs.sparkSession, "digests") as persist:
        hot_keys = find_heavy_hitters(persist(_compute_digests(docs)), heavy_share)
    rows = pack_rows(docs, doc_id=col("doc_id"), digest=_text_digest()).join(
        broadcast(hot_keys), "digest", "left"
    )
    candidates = rows.filter(
        isnull("group_size") | col("doc_id").eqNullSafe(col("keep_id"))
    )
    return unpack_rows(
        deduplicate_by_key(candidates, "digest", desc_nulls_last("doc_id"))
    )


def find_heavy_hitters(digests: DataFrame, heavy_share: float) -> DataFrame:
    """Return `digest`, `keep_id` and `group_size` for duplicated digests covering at least `heavy_share` of the rows.

    The result has at most `1 / heavy_share` rows.
    """
    if not _MIN_HEAVY_HITTER_SHARE <= heavy_share <= 1:
        raise InvalidDataError(
            f"heavy_share must lie between {_MIN_HEAVY_HITTER_SHARE} and 1"
        )
    candidates = _misra_gries(
        digests, math.ceil(_COUNTERS_PER_HEAVY_HITTER / heavy_share)
    )
    min_count = max(2, math.ceil(heavy_share * digests.count()))
    return materialize(
        _group_by_digest(
            digests.join(broadcast(candidates), "digest", "left_semi"), min_count
        ),
        "heavy-digests",
    )


def _misra_gries(digests: DataFrame, n_counters: int) -> DataFrame:
    """Return at most `n_counters` candidate digests, including every frequent digest.

    Spark's `approx_top_k` state is a mergeable Misra-Gries sketch (Anderson et al., 2017): when all counters are in
    use, they are decremented and those that reach zero are freed. Each task sketches its own partition, so only
    sketches are shuffled. They are merged in two stages so that no single task has to merge them all.
    """
    merge_group = floor(spark_partition_id() / _SUMMARIES_PER_MERGE)
    sketch = expr(f"approx_top_k_accumulate(digest, {n_counters})").alias("summary")
    sketches = (
        digests.withColumn("merge_group", merge_group)
        .groupBy("merge_group")
        .agg(sketch)
    )
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(summary, {n_counters})").alias("summary")
    )
    top_items = merged.select(
        inline(expr(f"approx_top_k_estimate(summary, {n_counters})"))
    )
    return top_items.select(col("item").alias("digest"))


def _text_digest() -> Column:
    return sha2(ascii_lower(text_or_empty()), 256)


def _compute_digests(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", _text_digest().alias("digest"))


def _group_by_digest(digests: DataFrame, min_count: int) -> DataFrame:
    groups = digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return groups.filter(col("group_size") >= min_count)
