import math
from collections import Counter, defaultdict

import pytest

from gaintree.llm import plans
from gaintree.llm.mixing import mix_sources, plan_mix
from gaintree.sources.frames import create_local_df
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import (
    assert_no_python_in_plan,
    make_documents_df,
    random_text,
    with_clashing_columns,
    words_of,
)

WEIGHTS = {
    "web": 1.0,
    "books": 0.02,
    None: 5.0,
    "blank": 1.0,
    "banned": 0.0,
    "absent": 7.0,
}

EDGE_CASE_ROWS = [
    *(
        (doc_id, random_text(doc_id, 1 + doc_id * 7 % 900), "web")
        for doc_id in range(150)
    ),
    *((doc_id, random_text(doc_id, 40), "books") for doc_id in range(150, 200)),
    (200, random_text(0, 50_000), "books"),
    (201, "twice the same", None),
    (201, "twice the same", None),
    (201, "same id", "web"),
    (None, "no id", None),
    (202, None, "web"),
    (203, " \n", "blank"),
    (204, "not wanted", "banned"),
    (205, "no weight", "unknown"),
]


def make_weights_df(spark):
    return create_local_df(spark, WEIGHTS.items(), "source string, weight double")


def reference_target_sizes(sizes, weights, budget, max_copies):
    capped_sizes = {}
    while True:
        uncapped_weights = {
            source: weights.get(source, 0)
            for source in sizes
            if source not in capped_sizes
        }
        scale = (budget * sum(sizes.values()) - sum(capped_sizes.values())) / (
            sum(uncapped_weights.values()) or 1
        )
        over_cap = {
            source
            for source in uncapped_weights
            if scale * uncapped_weights[source] > max_copies * sizes[source]
        }
        if not over_cap:
            return capped_sizes | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_sizes |= {source: max_copies * sizes[source] for source in over_cap}


def assert_balanced(plan_rows, input_rows, weights, budget, max_copies):
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (row[0], len(words_of(row[1]))) for row in input_rows
    )
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_target_sizes(
        sizes, weights, budget, max_copies
    ).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-4, abs=0.5
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            math.floor(row.rate) <= row.copies <= min(math.ceil(row.rate), max_copies)
            for row in source_rows
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if row.size and 0 < row.rate < max_copies
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


@pytest.mark.parametrize(("budget", "max_copies"), [(0.9, 3), (5.0, 2)])
def test_tilted_sampling_rates_and_rounded_copies_meet_target_sizes(
    spark, budget, max_copies
):
    plan_df = plan_mix(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS)),
        make_weights_df(spark),
        budget,
        max_copies,
    )
    assert_balanced(plan_df.collect(), EDGE_CASE_ROWS, WEIGHTS, budget, max_copies)


def test_mix_matches_planned_copies_regardless_of_partitioning(spark, request):
    rows = [row for row in EDGE_CASE_ROWS if row[2] != "books"]
    planned_copies = Counter()
    for row in plan_mix(
        make_documents_df(spark, rows), make_weights_df(spark), 1.1, 2
    ).collect():
        planned_copies[row.doc_id, row.source, "copies"] += row.copies

    request.getfixturevalue("shuffled_lookups")
    docs_df = with_clashing_columns(make_documents_df(spark, rows[::-1])).repartition(3)
    mixed_df = mix_sources(docs_df, make_weights_df(spark), 1.1, 2)
    assert mixed_df.dtypes == docs_df.dtypes
    assert_no_python_in_plan(mixed_df)
    assert (
        Counter(collect_rows(mixed_df.select("doc_id", "source", "copies")))
        == +planned_copies
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert mix_sources(docs_df, plans.source_weights(docs_df), 1.5, 2).isEmpty()


def test_weights_are_assigned_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = ["Z", "a", "src10", "src2", "～", "\U0001f600", None]
    docs_df = make_documents_df(
        spark, [(0, "", source) for source in sources[::-1] * 2]
    )
    assert_rows(
        plans.source_weights(docs_df), list(zip(sources, [3, 1, 2, 3, 1, 2, 3]))
    )


def test_job_balances_sample_corpus(spark, data_dir):
    tables_dir = data_dir / "sf0.01"
    rows = collect_rows(
        spark.read.parquet(str(tables_dir / "documents.parquet")).select(
            "doc_id", "text", "source"
        )
    )
    weights = {
        source: (3, 1, 2)[index % 3]
        for index, source in enumerate(sorted({row[2] for row in rows}))
    }
    assert_balanced(
        plans.source_mix(spark, str(tables_dir)).collect(), rows, weights, 1.5, 2
    )
