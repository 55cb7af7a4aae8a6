import hashlib
import random
import struct
from functools import partial

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gaintree.llm import plans
from gaintree.llm.bpe import ByteBpe, join, merge_by_rank
from gaintree.sources.frames import create_local_df
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import make_documents_df, random_text, with_clashing_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  THEY'LL\r\n\n\t x  ",
    "<|endoftext|>",
    "naïve 世界 🙂👍🏽 ٣٤ Ⅻ",
    "\0\x1c\x1f \x85\xa0\u2028\u200b a",
    "a" * 20_001,
    "=" * 5000 + " " * 5000,
    "".join(random.Random(0).choices("etaoin", k=50_000)),
    random_text(0, 100_000),
    "".join(f"a{chr(code)}1 {chr(code)}" for code in range(0x800)),
    "repeated",
    "repeated",
]


@pytest.fixture(scope="module")
def tokenizer():
    return plans.standard_tokenizer()


@pytest.fixture(scope="module")
def library(tokenizer):
    return tiktoken.Encoding(
        "test",
        pat_str=tokenizer.pattern,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )


def reference_bpe_merge(data, ranks):
    parts = [bytes([byte]) for byte in data]
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        index = min(pairs)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return tuple(parts)


def ab_strings(**size_kwargs):
    return st.text("ab", **size_kwargs).map(str.encode)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(ab_strings(min_size=2, max_size=5), unique=True),
    ab_strings(max_size=30),
    ab_strings(max_size=30),
)
def test_join_matches_encoding_of_concatenated_input_for_any_ranks(
    vocabulary, left, right
):
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    merge = partial(merge_by_rank, ranks=ranks)
    assert join(merge(left), merge(right), merge) == reference_bpe_merge(
        left + right, ranks
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, tokenizer, library):
    docs_df = with_clashing_columns(
        make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    )
    ids = tokenizer.encode(col("text"))
    expected = [
        (n, library.encode_ordinary(text or ""), (text or "").encode())
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert (
        sorted(collect_rows(docs_df.select("doc_id", ids, tokenizer.decode(ids))))
        == expected
    )


def test_unknown_ids_decode_to_null(spark, tokenizer):
    ids_df = create_local_df(
        spark,
        enumerate([None, [], [64], [64, None], [-1], [10**6]]),
        "n int, ids array<int>",
    )
    assert_rows(
        ids_df.select("n", tokenizer.decode(col("ids"))),
        list(enumerate([b"", b"", b"a", None, None, None])),
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        make_documents_df(spark, []).select(tokenizer.round_trip(col("text"))).collect()
        == []
    )


def test_job_matches_tiktoken(spark, data_dir, library):
    tables_dir = data_dir / "sf0.01"
    expected = []
    for doc_id, text in collect_rows(
        spark.read.parquet(str(tables_dir / "documents.parquet")).select(
            "doc_id", "text"
        )
    ):
        ids = library.encode_ordinary(text)
        hash_inputs = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
            )
        )
    assert_rows(plans.token_digests(spark, str(tables_dir)), expected)
