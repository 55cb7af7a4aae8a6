"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are its words and their stems, so different forms of a word share features. Features record only
whether a term is present and whether it repeats: a few insults make a text toxic regardless of its length, while a
single word that shares a prefix with an insult need not. The model also learns pairwise interactions that a linear
model cannot express, such as a harsh word combined with the mention of a group.

Spark counts terms in a bounded sample of labelled texts and selects the most informative ones. The model is fitted on
those features in a single process, and scoring runs map-side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    desc,
    lit,
    log,
    when,
    xxhash64,
)

from gaintree.llm.columns import pack_rows, unpack_rows
from gaintree.llm.factorization import FactorizationMachine, fit_factorization_machine
from gaintree.llm.hashing import (
    BYTE_MASKS,
    PUNCTUATION_SPLIT_TABLE,
    iter_chunks,
    find_in_sorted,
    mix64,
    segment_ids,
    split_words,
)
from gaintree.operators.joins import lookup_join
from gaintree.session import SMALL_ARROW_BATCHES, overridden
from gaintree.sources.folders import scratch_tables

THRESHOLD = 0.3

# Limits on the number of training examples, which are sampled by hash, and on the vocabulary size.
MAX_EXAMPLES = 50_000
MAX_TERMS = 2048

N_FACTORS = 4

# A stem is a word prefix with one of these lengths in bytes.
_STEM_BYTES = (4, 5, 6, 7, 8)

# A term is encoded as a hash plus one high bit that flags repeated occurrence.
_TERM_BITS = np.uint64(40)
_REPEAT_FLAG = np.uint64(1 << 39)
_HASH_MASK = _REPEAT_FLAG - np.uint64(1)

# Size of the prefilter table, which is indexed by a term's low bits and rejects nearly all out-of-vocabulary terms.
_PREFILTER_SIZE = 1 << 18

# G-test critical value at p = 0.0001, under the null hypothesis that a term is independent of the label.
_MIN_G_STATISTIC = 15.14


class ToxicityModel(NamedTuple):
    """A sorted vocabulary of hashed terms and a factorization machine with one feature per term."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts score as having no known terms."""

        def score(texts: pa.Array) -> pa.Array:
            batches = (texts[chunk] for chunk in iter_chunks(texts))
            scores = [
                self.machine.probabilities(
                    *_extract_features(batch, self.terms), len(batch)
                )
                for batch in batches
            ]
            return pa.array(np.concatenate(scores))

        return arrow_udf(score, "double")(text)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    n_factors: int = N_FACTORS,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the texts whose `doc_id` has a `toxic` label of 0 or 1.

    Other labels and null ids are ignored. Examples are deduplicated by id, taking the maximum label and the maximum
    text. With no training examples, every text gets the same score, below the default threshold.
    """
    with overridden(docs.sparkSession, SMALL_ARROW_BATCHES), scratch_tables(
        docs.sparkSession, "toxicity"
    ) as persist:
        sampled_labels = persist(_sample_labels(docs, labels, max_examples, seed))
        n_examples, n_toxic = sampled_labels.agg(
            F.count("*"), count_if(col("toxic") == 1)
        ).first()
        labelled = lookup_join(
            docs.select("doc_id", "text"), sampled_labels, "doc_id", n_examples
        ).filter("toxic IS NOT NULL")
        examples = persist(
            labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        )
        vocabulary = _select_terms(examples, n_examples, n_toxic, max_terms)

        def featurize(texts: pa.Array) -> pa.Array:
            feature_lists = []
            for chunk in iter_chunks(texts):
                text_ids, feature_ids = _extract_features(texts[chunk], vocabulary)
                offsets = np.searchsorted(text_ids, np.arange(len(texts[chunk]) + 1))
                feature_lists.append(
                    pa.ListArray.from_arrays(offsets, feature_ids.astype(np.int32))
                )
            return pa.concat_arrays(feature_lists)

        featurized = examples.select(
            "doc_id",
            "toxic",
            arrow_udf(featurize, "array<int>")("text").alias("features"),
        )
        sample = featurized.toArrow().sort_by("doc_id")

    feature_lists = sample["features"].combine_chunks()
    train_arrays = (
        feature_lists.flatten().to_numpy(),
        feature_lists.value_lengths().to_numpy(),
        sample["toxic"].to_numpy(),
    )
    return ToxicityModel(
        vocabulary,
        fit_factorization_machine(*train_arrays, len(vocabulary), n_factors, seed),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or overwrite `score` and `predicted`, which is 1 if the score is at least `threshold` and 0 otherwise."""
    scored = docs.withColumn("score", model.score(col("text")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return unpack_rows(
        pack_rows(docs, score=model.score(col("text"))).filter(col("score") < threshold)
    )


def _sample_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return matched_labels.orderBy(xxhash64("doc_id", lit(seed)), "doc_id").limit(
        max_examples
    )


def _select_terms(
    examples: DataFrame, n_examples: int, n_toxic: int, max_terms: int
) -> np.ndarray:
    """Select the terms most strongly associated with the label, using the G-test."""
    partial_counts = examples.select("text", "toxic").mapInArrow(
        _count_terms, "term bigint, present bigint, toxic bigint"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("present").alias("present"), F.sum("toxic").alias("toxic")
    )

    def log_likelihood(total: Column, toxic: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / total)).otherwise(0.0)
            for count in (toxic, total - toxic)
        )

    present, toxic = col("present"), col("toxic")
    split_loglik = log_likelihood(present, toxic) + log_likelihood(
        n_examples - present, n_toxic - toxic
    )
    scored = counts.withColumn(
        "evidence", 2 * (split_loglik - log_likelihood(lit(n_examples), lit(n_toxic)))
    )
    top_terms = (
        scored.filter(col("evidence") >= _MIN_G_STATISTIC)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    return np.sort(np.array([row.term for row in top_terms.collect()], np.uint64))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per chunk, both overall and among toxic texts."""
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            text_ids, terms = _extract_terms(
                _iter_term_occurrences(batch["text"][chunk])
            )
            unique_terms, inverse, doc_counts = np.unique(
                terms, return_inverse=True, return_counts=True
            )
            toxic_counts = np.bincount(
                inverse[batch["toxic"][chunk].to_numpy()[text_ids] == 1],
                minlength=len(unique_terms),
            )
            yield pa.record_batch(
                {"term": unique_terms, "present": doc_counts, "toxic": toxic_counts}
            )


def _iter_term_occurrences(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indexes, hashes) for whole words, then for the stems of each length."""
    words = split_words(texts, PUNCTUATION_SPLIT_TABLE)
    text_ids = segment_ids(words.per_text)
    prefixes = words.heads
    lengths = words.lengths
    yield text_ids, words.hashes & _HASH_MASK
    for n_bytes in _STEM_BYTES:
        long_enough = np.flatnonzero(lengths >= n_bytes)
        text_ids = text_ids[long_enough]
        prefixes = prefixes[long_enough]
        lengths = lengths[long_enough]
        yield text_ids, mix64(prefixes & BYTE_MASKS[n_bytes]) & _HASH_MASK


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, vocabulary index) pairs found in `texts`, in ascending order."""
    prefilter = np.zeros(_PREFILTER_SIZE, bool)
    prefilter[vocabulary.view(np.int64) & _PREFILTER_SIZE - 1] = True
    candidates = []
    for text_ids, hashes in _iter_term_occurrences(texts):
        hits = np.flatnonzero(prefilter[hashes.view(np.int64) & _PREFILTER_SIZE - 1])
        candidates.append((text_ids[hits], hashes[hits]))
    text_ids, terms = _extract_terms(candidates)
    found, feature_ids = find_in_sorted(vocabulary.view(np.int64), terms)
    return text_ids[found], feature_ids


def _extract_terms(
    occurrences: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, term) pairs. A hash repeated in a text adds a second, flagged term."""
    text_ids, hashes = map(np.concatenate, zip(*occurrences))
    keys, counts = np.unique(
        text_ids.astype(np.uint64) << _TERM_BITS | hashes, return_counts=True
    )
    keys = np.sort(
        np.concatenate([keys, keys[counts > 1] | _REPEAT_FLAG]), kind="stable"
    )
    return (keys >> _TERM_BITS).view(np.int64), (
        keys & (_REPEAT_FLAG | _HASH_MASK)
    ).view(np.int64)
