"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

Two texts match if the probability Jaccard similarity of their count-weighted word shingles meets a threshold.
Clusters are the connected components of the match graph. Detection runs in three stages:

1. Deduplicate texts with identical shingles, keeping one representative.
2. Group texts that share an LSH band and have similar full signatures into candidate clusters. This shuffles only
   signatures and separates texts that merely quote the same passage.
3. Join the texts to each candidate cluster and compute their exact similarity.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sequence,
    struct,
    substring,
    xxhash64,
)

from gaintree.llm.columns import (
    deduplicate_by_key,
    pack_rows,
    row_key,
    unpack_rows,
    text_or_empty,
)
from gaintree.llm.graphs import with_components
from gaintree.llm.hashing import iter_chunks
from gaintree.llm.probminhash import (
    probability_jaccard,
    build_shingle_bags,
    compute_signatures,
)
from gaintree.llm.tiles import find_matching_components
from gaintree.operators.joins import lookup_join
from gaintree.session import SMALL_ARROW_BATCHES, overridden
from gaintree.sources.folders import PersistFn, materialize, scratch_tables

# Larger LSH buckets and candidate clusters are split into blocks of roughly this size.
BLOCK_ROWS = 2048
BLOCK_BYTES = 16 << 20

# Allows a similarity exactly at the threshold to match despite floating-point summation error.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is below 1 in 100,000 for pairs exactly at the threshold and below
    1 in 100 million at a similarity of 0.85. Pairs below the threshold never match.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 40
    band_slots: int = 6

    @property
    def n_slots(self) -> int:
        return self.n_bands * self.band_slots

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each row's `text` with the `checksum` and `signature` of its shingles."""
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                bags = build_shingle_bags(batch["text"][chunk], self.shingle_words)
                signatures = pa.array(
                    map(bytes, compute_signatures(bags, self.n_slots)), pa.binary()
                )
                metadata = batch[chunk].drop_columns("text")
                yield metadata.append_column(
                    "checksum", pa.array(bags.checksums())
                ).append_column("signature", signatures)

    def plausible(
        self, rows: pa.RecordBatch
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a predicate for pairs whose estimated similarity is at most five standard errors below the threshold."""
        signatures = np.frombuffer(
            b"".join(rows["signature"].to_pylist()), np.uint8
        ).reshape(len(rows), self.n_slots)
        expected_matches = self.threshold * self.n_slots
        min_matches = expected_matches - 5 * math.sqrt(
            expected_matches * (1 - self.threshold)
        )
        return (
            lambda left, right: np.count_nonzero(
                signatures[left] == signatures[right], axis=1
            )
            >= min_matches
        )

    def verified(
        self, rows: pa.RecordBatch
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a predicate for candidate pairs whose exact similarity meets the threshold."""
        are_candidates = self.plausible(rows)
        texts = rows["text"]
        bags = [
            bag
            for chunk in iter_chunks(texts)
            for bag in build_shingle_bags(texts[chunk], self.shingle_words).split()
        ]

        def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = are_candidates(left, right)
            similarities = [
                probability_jaccard(bags[i], bags[j])
                for i, j in zip(left[mask], right[mask])
            ]
            mask[mask] = np.array(similarities) >= self.threshold - _ROUNDING_TOLERANCE
            return mask

        return are_similar


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the smallest ID in the cluster), `class_size` and `kept` for each input row.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle only matches texts with
    the same words, so null, empty and blank texts form one cluster. The row with the smallest ID is kept, with null
    IDs ordered last. Duplicate rows are all counted and get the same result.
    """
    return _cluster_near_duplicates(docs, config).select(
        "key.doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one unchanged row for each cluster found by `find_near_duplicates`."""
    key_counts = (
        _cluster_near_duplicates(docs, config)
        .filter("class_size > 1")
        .groupBy("key", "kept")
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter("NOT kept OR count > 1").drop("count"), "near-duplicates"
    )
    n_duplicate_keys, n_keys_to_dedup = duplicate_keys.agg(
        count("*"), count_if("kept")
    ).first()
    rows = lookup_join(
        pack_rows(docs, key=row_key("text")), duplicate_keys, "key", n_duplicate_keys
    )
    unique_docs = unpack_rows(rows.filter(isnull("kept")))
    return (
        unique_docs.union(unpack_rows(deduplicate_by_key(rows.filter("kept"), "key")))
        if n_keys_to_dedup
        else unique_docs
    )


def _cluster_near_duplicates(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select(row_key("text").alias("key"), text_or_empty().alias("text"))
    with overridden(docs.sparkSession, SMALL_ARROW_BATCHES), scratch_tables(
        docs.sparkSession, "near-dedup"
    ) as persist:
        sketches = _assign_node_ids(persist(_compute_sketches(texts, config)), persist)
        unique_sketches = sketches.filter("node = row_no")
        candidate_clusters = find_matching_components(
            _build_lsh_buckets(unique_sketches, config, persist),
            config.plausible,
            persist,
        )
        candidates = _join_candidate_texts(
            texts, unique_sketches, candidate_clusters, persist
        )
        rows = with_components(
            sketches.select("key", "node"),
            find_matching_components(candidates, config.verified, persist),
        )

        min_key = min_by("key", struct(isnull("key.doc_id"), "key")).alias("first")
        clusters = persist(
            rows.groupBy("component")
            .agg(min_key, count("*").alias("class_size"))
            .filter("class_size > 1")
        )
        canonical_key = coalesce("first", "key")
        assignments = lookup_join(rows, clusters, "component", clusters.count()).select(
            "key",
            canonical_key["doc_id"].alias("class_id"),
            coalesce("class_size", lit(1)).alias("class_size"),
            (canonical_key == col("key")).alias("kept"),
        )
        return materialize(assignments, "near-duplicate-classes")


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts_with_size = texts.withColumn("n_bytes", octet_length("text"))
    schema = (
        texts_with_size.drop("text").schema.toDDL()
        + ", checksum bigint, signature binary"
    )
    return texts_with_size.mapInArrow(config.sketch, schema).withColumn(
        "row_no", monotonically_increasing_id()
    )


def _assign_node_ids(sketches: DataFrame, keep: PersistFn) -> DataFrame:
    """Add `node`, the minimum `row_no` among rows with identical weighted shingles."""
    fingerprinted = sketches.withColumn(
        "bag", struct("checksum", xxhash64("signature"))
    )
    bags = fingerprinted.groupBy("bag").agg(
        F.min("row_no").alias("node"), count("*").alias("n_rows")
    )
    duplicates = keep(bags.filter("n_rows > 1").drop("n_rows"))
    return lookup_join(fingerprinted, duplicates, "bag", duplicates.count()).withColumn(
        "node", coalesce("node", "row_no")
    )


def _build_lsh_buckets(
    sketches: DataFrame, config: SimilarityConfig, keep: PersistFn
) -> DataFrame:
    """Return the members of LSH buckets with more than one text. Texts in a bucket (`group`) share one band."""
    band_offsets = explode(
        sequence(lit(1), lit(config.n_slots), lit(config.band_slots))
    )
    bucket_id = xxhash64(
        "start", substring("signature", col("start"), config.band_slots)
    )
    bands = sketches.withColumn("start", band_offsets).select(
        "node", bucket_id.alias("group")
    )
    bucket_sizes = bands.groupBy("group").count().filter("count > 1")
    block_counts = keep(
        bucket_sizes.select("group", ceil(col("count") / BLOCK_ROWS).alias("n_blocks"))
    )
    members = keep(
        lookup_join(bands, block_counts, "group", block_counts.count()).filter(
            isnotnull("n_blocks")
        )
    )
    return members.join(sketches.select("node", "signature"), "node")


def _join_candidate_texts(
    texts: DataFrame,
    sketches: DataFrame,
    candidate_clusters: DataFrame,
    keep: PersistFn,
) -> DataFrame:
    """Return the members of all candidate clusters, joined with their texts."""
    clustered = with_components(sketches, candidate_clusters).withColumnRenamed(
        "component", "group"
    )
    n_blocks = ceil(
        greatest(count("*") / BLOCK_ROWS, F.sum("n_bytes") / BLOCK_BYTES)
    ).alias("n_blocks")
    block_counts = keep(
        clustered.groupBy("group")
        .agg(n_blocks, count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    members = lookup_join(
        clustered, block_counts, "group", block_counts.count()
    ).filter(isnotnull("n_blocks"))
    members = keep(members.select("key", "group", "node", "n_blocks", "signature"))

    member_texts = lookup_join(
        texts, members.select("key", "node"), "key", members.count()
    ).filter(isnotnull("node"))
    return members.drop("key").join(
        member_texts.select("node", "text").dropDuplicates(["node"]), "node"
    )
