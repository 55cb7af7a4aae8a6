"""Text scoring with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Texts are tokenised by splitting on ASCII whitespace, lowercasing A to Z, and appending one end-of-text token. Tokens
and n-grams are identified by 64-bit hashes. All training n-grams are counted, with no pruning. The filter is
sharded, and the number of shards scales with the corpus size. Each shard also stores exact counts for the tokens in
its hash range, which are used for a unigram baseline.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from gaintree.errors import InvalidDataError
from gaintree.llm.bloom import (
    build_shard,
    dequantise_levels,
    read_counts,
    read_levels,
    get_shard_ids,
)
from gaintree.llm.columns import pack_rows, unpack_rows
from gaintree.llm.hashing import (
    GOLDEN_GAMMA,
    iter_chunks,
    extend,
    find_in_sorted,
    segment_positions,
    split_words,
    sum_by_key,
)
from gaintree.session import SMALL_ARROW_BATCHES, overridden
from gaintree.sources.folders import materialize, scratch_tables

ORDER = 2

# Larger models are not broadcast: n-grams are shuffled to the model's shards instead. The scores are identical.
MAX_BROADCAST_BYTES = 256 << 20

# Bytes of training text per shard. The shard count is multiplied by the number of n-gram orders above unigrams.
TEXT_BYTES_PER_SHARD = 2 << 20

# Shuffle scoring groups texts into buckets of about PARCEL_BYTES / order. Each row counts as at least _MIN_ROW_BYTES.
PARCEL_BYTES = 16 << 20
_MIN_ROW_BYTES = 64

# Additive smoothing, applied to every token and to one extra token that represents all out-of-vocabulary tokens.
_PSEUDOCOUNT = 0.1

# For a context seen n times, the lower-order estimate has the weight of _PRIOR_STRENGTH * sqrt(n) observations.
_PRIOR_STRENGTH = 30.0

# Number of n-grams a task buffers and pre-aggregates before shuffling the counts to their shards.
_NGRAMS_PER_FLUSH = 2_000_000

_END_TOKEN_HASH = ~GOLDEN_GAMMA
_PARTIAL_COUNTS_DDL = "shard bigint, is_token boolean, keys binary, counts binary"
_SHARD_DDL = (
    "shard bigint, n_tokens bigint, tokens binary, token_counts binary, blocks binary"
)
_LOOKUP_REQUEST_DDL = "sender bigint, shard bigint, keys binary"
_LOOKUP_RESPONSE_DDL = "sender bigint, shard bigint, exact binary, levels binary"
_SCORE_FIELDS = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
}
_SCORE_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in _SCORE_FIELDS.items()
)

Lookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Smoothing:
    """Converts counts to smoothed probabilities, given the training token count and vocabulary size."""

    order: int
    n_tokens: int
    n_distinct: int

    def score(
        self, texts: pa.Array, exact: Lookup, quantised: Lookup
    ) -> pa.StructArray:
        """Score one chunk of texts using the exact and quantised count lookups."""
        lengths, ngrams = _extract_ngrams(texts, self.order)
        tokens, token_indices = np.unique(ngrams[0][0], return_inverse=True)
        exact_counts = exact(tokens)[token_indices]
        counts = quantised(tokens)[token_indices]

        probabilities = self._unigram(np.minimum(counts, self.n_tokens))
        for keys, is_complete in ngrams[1:]:
            context_counts = np.roll(counts, 1) * is_complete
            # An n-gram's count is bounded by its prefix and suffix counts, which saves probes and cuts false positives.
            counts = np.minimum(context_counts, counts)
            candidates = np.flatnonzero(counts)
            unique_keys, key_indices = np.unique(keys[candidates], return_inverse=True)
            counts[candidates] = np.minimum(
                counts[candidates], quantised(unique_keys)[key_indices]
            )
            prior_weight = _PRIOR_STRENGTH * np.sqrt(np.maximum(context_counts, 1))
            probabilities = (counts + prior_weight * probabilities) / (
                context_counts + prior_weight
            )

        per_token = (
            (exact_counts > 0).astype(np.int64),
            np.log10(self._unigram(exact_counts)),
            np.log10(probabilities),
        )
        sums = (
            np.add.reduceat(values, np.cumsum(lengths) - lengths)
            for values in per_token
        )
        return pa.StructArray.from_arrays([lengths, *sums], list(_SCORE_FIELDS))

    def _unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + _PSEUDOCOUNT) / (
            self.n_tokens + _PSEUDOCOUNT * (self.n_distinct + 1)
        )


class LanguageModel(NamedTuple):
    """A trained n-gram model. `shards` is a materialized table."""

    shards: DataFrame
    n_shards: int
    n_blocks: int
    smoothing: Smoothing

    @property
    def n_bytes(self) -> int:
        return 8 * (self.n_blocks + 2 * self.smoothing.n_distinct)


def train_language_model(docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Train a model by counting all n-grams of up to `order` tokens. Duplicate rows are counted each time."""
    if order < 1:
        raise InvalidDataError("order must be at least 1")
    texts_df = docs.select("text")
    n_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(n_bytes * max(1, order - 1) / TEXT_BYTES_PER_SHARD)
    counts_df = texts_df.mapInArrow(
        partial(_count_ngrams, order=order, n_shards=n_shards), _PARTIAL_COUNTS_DDL
    )
    with overridden(docs.sparkSession, SMALL_ARROW_BATCHES):
        shards_df = materialize(
            counts_df.groupBy("shard").applyInArrow(_merge_shard, _SHARD_DDL),
            "language-model",
        )
    totals = shards_df.agg(
        F.sum("n_tokens"), F.sum(F.length("tokens")), F.sum(F.length("blocks"))
    ).first()
    n_tokens, token_bytes, block_bytes = (total or 0 for total in totals)
    return LanguageModel(
        shards_df,
        n_shards,
        block_bytes // 8,
        Smoothing(order, n_tokens, token_bytes // 8),
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return a materialized table with `text` replaced by four score columns, overwriting any with the same names.

    `n_tokens` is the text's token count and `n_known` is how many of those were seen in training. `base_score` is the
    log10 probability under the exact unigram counts. `score` is the log10 probability under the n-gram model, which
    interpolates each order with the next lower one. A null or empty text contains only the end-of-text token.
    A model trained on no rows scores 0.
    """
    scorer = (
        _score_by_broadcast
        if model.n_bytes <= MAX_BROADCAST_BYTES
        else _score_by_shuffle
    )
    with overridden(docs.sparkSession, SMALL_ARROW_BATCHES), scorer(
        docs, model
    ) as scored_df:
        unpacked_df = unpack_rows(
            scored_df, **{name: col("scores")[name] for name in _SCORE_FIELDS}
        )
        return materialize(unpacked_df.drop("text"), "text-scores")


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the token count of each text and a `(hashes, is_complete)` pair for each n-gram order.

    Each pair holds the hash of the n-gram ending at each token and a mask of where a complete n-gram exists.
    The context of a text's first token is the end-of-text token.
    """
    words = split_words(texts)
    tokens = np.insert(words.hashes, np.cumsum(words.per_text), _END_TOKEN_HASH)
    positions = segment_positions(words.per_text + 1)
    ngrams = [(tokens, positions >= 0)]
    for length in range(2, order + 1):
        ngrams.append(
            (extend(np.roll(ngrams[-1][0], 1), tokens), positions >= length - 2)
        )
    return words.per_text + 1, ngrams


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    tokens, ngrams = [], []
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            unigrams, *higher_orders = (
                keys[mask]
                for keys, mask in _extract_ngrams(batch["text"][chunk], order)[1]
            )
            tokens.append(unigrams)
            ngrams.extend(higher_orders)
            if sum(map(len, tokens + ngrams)) >= _NGRAMS_PER_FLUSH:
                yield from _flush_counts(tokens, ngrams, n_shards)
    yield from _flush_counts(tokens, ngrams, n_shards)


def _flush_counts(
    tokens: list[np.ndarray], ngrams: list[np.ndarray], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Drain the unigram and higher-order n-gram buffers, each into one row of partial counts per shard."""
    for buffer in filter(None, (tokens, ngrams)):
        keys, counts = np.unique(np.concatenate(buffer), return_counts=True)
        buffer.clear()
        shard_ids, sizes = np.unique(get_shard_ids(keys, n_shards), return_counts=True)
        payload = {
            "keys": _pack_binary(keys, sizes),
            "counts": _pack_binary(counts.astype(np.uint32), sizes),
        }
        yield pa.record_batch(
            {"shard": shard_ids, "is_token": np.full(len(shard_ids), buffer is tokens)}
            | payload
        )


def _merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a shard's partial counts batch by batch, since a frequent token produces one in every partition."""

    def merge_counts(
        keys: np.ndarray, counts: np.ndarray, rows: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        new_keys = _unpack_binary(rows["keys"], np.uint64)
        new_counts = _unpack_binary(rows["counts"], np.uint32)
        return sum_by_key(np.append(keys, new_keys), np.append(counts, new_counts))

    tokens = ngrams = np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        tokens = merge_counts(*tokens, batch.filter(batch["is_token"]))
        ngrams = merge_counts(*ngrams, batch)
    arrays = {
        "tokens": tokens[0],
        "token_counts": tokens[1],
        "blocks": build_shard(*ngrams),
    }
    metadata = {"shard": batch["shard"][:1], "n_tokens": [arrays["token_counts"].sum()]}
    yield pa.record_batch(
        metadata | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def _load_shards(shards: Iterable[Mapping], n_shards: int) -> dict[str, np.ndarray]:
    """Concatenate shards into plain arrays that any process can unpickle. `shards` must be sorted by shard id."""
    buffers = {name: bytearray() for name in ("tokens", "token_counts", "blocks")}
    sizes = np.zeros(n_shards + 1, np.int64)
    for shard in shards:
        sizes[shard["shard"] + 1] = len(shard["blocks"]) // 8
        for name, buffer in buffers.items():
            buffer += shard[name]
    return {
        name: np.frombuffer(buffer, np.uint64) for name, buffer in buffers.items()
    } | {"starts": np.cumsum(sizes)}


def _lookup_values(
    ascending: np.ndarray, values: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    found, indices = find_in_sorted(ascending, keys)
    result = np.zeros(len(keys))
    result[found] = values[indices]
    return result


def _build_lookups(shard_data: dict[str, np.ndarray]) -> tuple[Lookup, Lookup]:
    exact = partial(_lookup_values, shard_data["tokens"], shard_data["token_counts"])
    return exact, partial(read_counts, shard_data["blocks"], shard_data["starts"])


@contextmanager
def _score_by_broadcast(docs: DataFrame, model: LanguageModel) -> Iterator[DataFrame]:
    """Broadcast the whole model to score texts without shuffling them. The broadcast is destroyed on exit."""
    smoothing = model.smoothing
    shards = model.shards.sort("shard").toLocalIterator()
    model_bc = docs.sparkSession.sparkContext.broadcast(
        _load_shards(shards, model.n_shards)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                smoothing.score(texts[chunk], *_build_lookups(model_bc.value))
                for chunk in iter_chunks(texts)
            ]
        )

    try:
        yield pack_rows(docs, scores=arrow_udf(score_batch, _SCORE_DDL)("text"))
    finally:
        model_bc.destroy()


@contextmanager
def _score_by_shuffle(docs: DataFrame, model: LanguageModel) -> Iterator[DataFrame]:
    """Score texts by grouping them into buckets and shuffling count lookups to the model's shards.

    Each bucket (the `parcel` column) requests its distinct n-grams once, in one row per shard. Responses preserve the
    request's key order, so they omit the keys. Rows are bucketed by the hash of a materialized row id, so duplicates
    do not cause skew and a bucket that is recomputed after a failure sends the same requests.
    """
    smoothing = model.smoothing
    n_shards = model.n_shards

    def build_requests(bucket: pa.Table) -> pa.Table:
        keys = _distinct_ngrams(bucket["text"].combine_chunks(), smoothing.order)
        shard_ids, sizes = np.unique(get_shard_ids(keys, n_shards), return_counts=True)
        sender = pa.repeat(bucket["parcel"][0], len(shard_ids))
        return pa.table(
            {"sender": sender, "shard": shard_ids, "keys": _pack_binary(keys, sizes)}
        )

    def score_bucket(bucket: pa.Table, responses: pa.Table) -> pa.Table:
        texts = bucket["text"].combine_chunks()
        responses = responses.sort_by("shard")
        keys = _distinct_ngrams(texts, smoothing.order)
        exact = partial(
            _lookup_values, keys, _unpack_binary(responses["exact"], np.uint64)
        )
        quantised = partial(
            _lookup_values,
            keys,
            dequantise_levels(_unpack_binary(responses["levels"], np.uint8)),
        )
        scores = pa.concat_arrays(
            [
                smoothing.score(texts[chunk], exact, quantised)
                for chunk in iter_chunks(texts)
            ]
        )
        return pa.table({"row_no": bucket["row_no"], "scores": scores})

    with scratch_tables(docs.sparkSession, "text-parcels") as write_temp_table:
        rows_df = write_temp_table(
            pack_rows(docs, row_no=monotonically_increasing_id())
        )
        n_bytes = (
            rows_df.agg(
                F.sum(greatest(octet_length("row.text"), lit(_MIN_ROW_BYTES)))
            ).first()[0]
            or 1
        )
        bucket_id = pmod(
            xxhash64("row_no"), lit(math.ceil(n_bytes * smoothing.order / PARCEL_BYTES))
        )
        buckets = rows_df.select(
            bucket_id.alias("parcel"), "row_no", col("row.text").alias("text")
        ).groupBy("parcel")

        combined_df = model.shards.unionByName(
            buckets.applyInArrow(build_requests, _LOOKUP_REQUEST_DDL),
            allowMissingColumns=True,
        )
        responses_df = (
            combined_df.repartition("shard")
            .sortWithinPartitions("shard", "sender")
            .mapInArrow(_serve_lookups, _LOOKUP_RESPONSE_DDL)
        )
        cogrouped = buckets.cogroup(responses_df.groupBy("sender"))
        yield rows_df.join(
            cogrouped.applyInArrow(
                score_bucket, f"row_no bigint, scores struct<{_SCORE_DDL}>"
            ),
            "row_no",
        )


def _distinct_ngrams(texts: pa.Array, order: int) -> np.ndarray:
    """Return the distinct n-gram hashes in ascending order, which is also shard order."""
    key_arrays = [
        keys[mask]
        for chunk in iter_chunks(texts)
        for keys, mask in _extract_ngrams(texts[chunk], order)[1]
    ]
    keys = np.sort(np.concatenate(key_arrays))
    return keys[np.append(True, keys[1:] != keys[:-1])]


def _serve_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serve any number of lookup requests batch by batch. Each shard's data row must precede its requests."""
    current_shard_id = shard_data = None
    for batch in batches:
        for shard_id, start, size in zip(
            *np.unique(batch["shard"], return_index=True, return_counts=True)
        ):
            rows = batch.slice(start, size)
            n_data_rows = rows["sender"].null_count
            if shard_id != current_shard_id:
                current_shard_id = shard_id
                shard_data = _load_shards(
                    (row | {"shard": 0} for row in rows[:n_data_rows].to_pylist()), 1
                )
            requests = rows[n_data_rows:]
            keys = _unpack_binary(requests["keys"], np.uint64)
            sizes = pc.binary_length(requests["keys"]).to_numpy() // 8
            exact_counts = _lookup_values(
                shard_data["tokens"], shard_data["token_counts"], keys
            ).astype(np.uint64)
            levels = read_levels(shard_data["blocks"], shard_data["starts"], keys)
            payload = {
                "exact": _pack_binary(exact_counts, sizes),
                "levels": _pack_binary(levels, sizes),
            }
            yield pa.record_batch(
                {"sender": requests["sender"], "shard": requests["shard"]} | payload
            )


def _pack_binary(array: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack a NumPy array into an Arrow binary array whose i-th value holds the next `sizes[i]` elements."""
    offsets = np.append(0, np.cumsum(sizes) * array.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(array)]
    )


def _unpack_binary(values: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Concatenate binary values and decode them as a flat NumPy array of `dtype`."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype)
