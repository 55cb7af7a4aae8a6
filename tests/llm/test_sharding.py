import random
import zlib
from collections import defaultdict

from pyspark.sql.functions import col, lit, when

from gaintree.llm import plans
from gaintree.llm.sharding import assign_shards, build_group_links
from gaintree.sources.frames import create_local_df
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import with_clashing_columns


def make_sizes_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, size bigint")


def make_links_df(spark, links):
    return create_local_df(spark, links, "doc_id bigint, other_id bigint")


def assert_balanced_and_contiguous(rows, n_shards):
    sizes = [max(row.size or 0, 0) for row in rows]
    assert {row.shard for row in rows} <= set(range(n_shards))
    for shard in range(n_shards):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
        shard_size = sum(size for row, size in zip(rows, sizes) if row.shard == shard)
        assert abs(shard_size - sum(sizes) / n_shards) <= max(sizes)


def cross_shard_link_ratio(rows, links):
    shard_by_doc_id = {row.doc_id: row.shard for row in rows}
    return sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in links) / len(links)


def test_colocates_communities_when_every_document_is_linked(spark):
    rng = random.Random(0)
    ids = rng.sample(range(600), 600)
    communities = [ids[start : start + 10] for start in range(0, 600, 10)]
    links = [
        (a, b)
        for members in communities
        for a in members
        for b in rng.sample(members, 3)
        if a != b
    ]
    links += [tuple(rng.sample(ids, 2)) for _ in range(30)]
    docs_df = make_sizes_df(spark, [(doc_id, rng.randrange(1, 100)) for doc_id in ids])
    rows = assign_shards(
        docs_df, make_links_df(spark, links), 4, max_rounds=5
    ).collect()
    assert_balanced_and_contiguous(rows, 4)
    # With random assignment, about 75% of links would cross shards.
    assert cross_shard_link_ratio(rows, links) < 0.2


def test_splits_oversized_group_and_keeps_small_groups_intact(spark, shuffled_lookups):
    id_col = col("id")
    group_col = when(id_col < 200, -1).when(id_col < 350, id_col % 50).otherwise(id_col)
    docs_df = spark.range(600).select(
        id_col.alias("doc_id"), lit(1).alias("size"), group_col.alias("topic")
    )
    links_df = build_group_links(docs_df, "topic")
    rows = assign_shards(docs_df, links_df, 8).collect()
    assert_balanced_and_contiguous(rows, 8)
    assert (
        cross_shard_link_ratio(
            rows, [link for link in collect_rows(links_df) if link[0] >= 200]
        )
        == 0
    )


def test_edge_case_assignments_are_independent_of_row_order(spark):
    rows = [
        (1, 5),
        (1, 5),
        (None, 4),
        (None, 3),
        (2, None),
        (3, -7),
        (-(2**63), 10),
        *((n, 10) for n in range(4, 20)),
    ]
    links_df = make_links_df(
        spark, [(1, 2), (2, 1), (1, 2), (3, 3), (None, 4), (4, 999), (5, -(2**63))]
    )
    docs_df = with_clashing_columns(make_sizes_df(spark, rows)).withColumn(
        "shard", lit("stale")
    )
    sharded_df = assign_shards(docs_df, links_df, 3)
    assert sharded_df.columns == [*docs_df.columns, "slot"]
    assignments = sharded_df.select("doc_id", "size", "shard", "slot").collect()
    assert_balanced_and_contiguous(assignments, 3)
    assert len({row.shard for row in assignments if row.doc_id in (1, 2)}) == 1
    assert_rows(
        assign_shards(make_sizes_df(spark, rows[::-1]).repartition(3), links_df, 3),
        assignments,
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(
        make_sizes_df(spark, []), make_links_df(spark, []), 1
    ).isEmpty()


def test_balanced_shards_job_colocates_identical_texts(spark, data_dir):
    tables_dir = data_dir / "sf0.01"
    texts = dict(
        collect_rows(
            spark.read.parquet(str(tables_dir / "documents.parquet")).select(
                "doc_id", "text"
            )
        )
    )
    rows = plans.balanced_shards(spark, str(tables_dir)).collect()
    assert_balanced_and_contiguous(rows, 24)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_rows([row[:3] for row in rows], expected)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert max(map(len, shards_by_text.values())) == 1
