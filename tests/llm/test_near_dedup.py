import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaintree.llm import near_dedup, plans
from gaintree.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from gaintree.llm.probminhash import (
    probability_jaccard,
    build_shingle_bags,
    compute_signatures,
)
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    connected_components,
    with_clashing_columns,
    words_of,
)

LONG_TEXT = random_text(1, 150_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "too short"),
    (5, "Too\tshort"),
    (6, "too short too"),
    (7, random_text(7, 90)),
    (7, random_text(7, 90)),
    (7, random_text(8, 90)),
    (None, random_text(7, 91)),
    (None, random_text(9, 90)),
    (10, LONG_TEXT),
    (11, LONG_TEXT + " end"),
    (12, LONG_TEXT[: len(LONG_TEXT) // 2] + random_text(2, 75_000)),
]
EDGE_CASE_CLUSTERS = [
    (1, 3),
    (1, 3),
    (1, 3),
    (4, 2),
    (4, 2),
    (6, 1),
    (7, 3),
    (7, 3),
    (7, 1),
    (7, 3),
    (None, 1),
    (10, 2),
    (10, 2),
    (12, 1),
]


def shingle_counts(text, width=5):
    words = words_of(text)
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    )


def reference_similarity(x, y):
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    shared = ((a, b, n) for (a, b), n in weight_pairs.items() if a and b)
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in weight_pairs.items())
        for a, b, n in shared
    )


def reference_near_dedup(rows):
    bags = {doc_id: shingle_counts(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    candidate_pairs = (
        pair
        for pair, n_shared in overlaps.items()
        if n_shared >= 0.05 * max(len(bags[doc_id]) for doc_id in pair)
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if reference_similarity(bags[a], bags[b]) >= 0.8 - 1e-12
    ]
    clusters = connected_components(bags, edges)
    cluster_sizes = Counter(clusters.values())
    return [
        (doc_id, root, cluster_sizes[root], doc_id == root)
        for doc_id, root in clusters.items()
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@settings(deadline=None)
@given(*[st.text("abAé \n", max_size=40)] * 2, st.integers(1, 3))
def test_probability_jaccard_matches_reference(text, other_text, width):
    bags = build_shingle_bags(pa.array([text, other_text]), width).split()
    expected = reference_similarity(
        shingle_counts(text, width), shingle_counts(other_text, width)
    )
    assert probability_jaccard(*bags) == pytest.approx(expected)


@pytest.mark.parametrize(
    "texts",
    [
        ("a a a a a a b c", "a b b b c d"),
        (random_text(0, 900, 40), random_text(1, 300, 50)),
        ("a", "b"),
    ],
)
def test_signature_collision_rate_approximates_probability_jaccard(texts):
    bags = build_shingle_bags(pa.array(texts), 1)
    signature_a, signature_b = compute_signatures(bags, 10_000)
    assert np.mean(signature_a == signature_b) == pytest.approx(
        probability_jaccard(*bags.split()), abs=0.02
    )
    assert np.array_equal(
        compute_signatures(build_shingle_bags(pa.array(texts[1:]), 1), 10_000)[0],
        signature_b,
    )


def test_splitting_large_groups_into_blocks_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 25)
    rng = random.Random(0)
    variants = [
        apply_random_edits(random_text(0, 150), rng.choice([1, 1, 2, 3, 4]), rng)
        for _ in range(150)
    ]
    edit_chain = [random_text(1, 150)]
    while len(edit_chain) < 60:
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, rng))
    shared_prefix = [
        random_text(2, 100) + " " + random_text(seed, 30) for seed in range(100, 160)
    ]
    at_threshold = [
        random_text(3, 84),
        random_text(3, 104),
        random_text(4, 83),
        random_text(4, 104),
    ]
    rows = list(
        enumerate(rng.sample(variants + edit_chain + shared_prefix + at_threshold, 274))
    )
    assert_rows(
        find_near_duplicates(make_documents_df(spark, rows)), reference_near_dedup(rows)
    )


def test_assigns_edge_case_rows_to_expected_clusters(spark):
    clusters_df = find_near_duplicates(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert_rows(
        clusters_df,
        [
            (row[0], *cluster, row[0] == cluster[0])
            for row, cluster in zip(EDGE_CASE_ROWS, EDGE_CASE_CLUSTERS, strict=True)
        ],
    )


def test_drop_near_duplicates_keeps_one_unchanged_row_per_cluster(
    spark, shuffled_lookups
):
    docs_df = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    representatives = {
        row
        for row, (cluster_id, _) in zip(EDGE_CASE_ROWS, EDGE_CASE_CLUSTERS)
        if row[0] == cluster_id
    }
    assert_rows(
        deduped_df.select("doc_id", "text", "kept"),
        [(*row, "kept") for row in representatives],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_near_duplicates_job_matches_reference(spark, data_dir):
    tables_dir = data_dir / "sf0.01"
    rows = collect_rows(
        spark.read.parquet(str(tables_dir / "documents.parquet")).select(
            "doc_id", "text"
        )
    )
    assert_rows(
        plans.near_duplicates(spark, str(tables_dir)), reference_near_dedup(rows)
    )
