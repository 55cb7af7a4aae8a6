import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from gaintree.llm import graphs
from gaintree.sources.folders import scratch_tables
from gaintree.sources.frames import create_local_df
from tests.helpers import assert_rows
from tests.llm.corpora import connected_components


@given(
    st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1, max_size=40)
)
def test_union_sets_uses_smallest_index_as_root(edges):
    roots = np.arange(30)
    graphs.union_sets(roots, *np.array(edges).T)
    assert dict(enumerate(roots)) == connected_components(range(30), edges)


def test_connected_components_merges_path_and_star_graphs_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "LINKS_PER_TASK", 100)
    path_nodes = random.Random(0).sample(range(-1000, 1000), 120)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((5000, leaf) for leaf in range(2000, 2100)),
        (7000, 7001),
        (7001, 7000),
    ]
    expected = connected_components({node for edge in edges for node in edge}, edges)

    edges_df = create_local_df(
        spark, [*edges, (8000, 8000), (None, 7000)], graphs.LINK_DDL
    ).repartition(3)
    with scratch_tables(spark, "test") as materialize:
        components_df = graphs.connected_components(edges_df, materialize)
        assert_rows(
            components_df,
            [(node, root) for node, root in expected.items() if node != root],
        )
