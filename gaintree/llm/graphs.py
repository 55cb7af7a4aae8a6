"""Distributed connected components. Each link is an edge between `node` and `other`, both 64-bit integer ids."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull

from gaintree.operators.joins import lookup_join
from gaintree.sources.folders import PersistFn

LINK_DDL = "node bigint, other bigint"

LINKS_PER_TASK = 1_000_000


def connected_components(links: DataFrame, keep: PersistFn) -> DataFrame:
    """Label each linked `node` with its `component`, the smallest reachable node id. Root nodes are omitted.

    Each task contracts its partition into stars, which never adds links and leaves a high-degree node with at most
    one outgoing link per task. Between rounds, pointer jumping redirects each link to its target's smallest neighbour,
    halving long paths. This repeats until only disjoint stars remain or the links fit in a single task.
    """
    links = keep(links.filter("node != other").select("node", "other"))
    if links.count() > LINKS_PER_TASK:
        links = keep(links.mapInArrow(_contract_batches, LINK_DDL))
    while (n_links := links.count()) > LINKS_PER_TASK:
        parents = keep(
            links.groupBy("node").agg(F.min("other")).toDF("other", "parent")
        )
        n_nodes = parents.count()
        with_parents = lookup_join(links, parents, "other", n_nodes)
        if n_nodes == n_links and with_parents.filter(isnotnull("parent")).isEmpty():
            break
        compressed = with_parents.select(
            "node", coalesce("parent", "other").alias("other")
        )
        partitioned = compressed.repartition(
            math.ceil(n_links / LINKS_PER_TASK), "node"
        )
        links = keep(partitioned.mapInArrow(_contract_partition, LINK_DDL))
    else:
        links = keep(links.coalesce(1).mapInArrow(_contract_partition, LINK_DDL))
    return links.toDF("node", "component")


def with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`. An isolated node is its own component."""
    joined = lookup_join(rows, components, "node", components.count())
    return joined.withColumn("component", coalesce("component", "node"))


def union_sets(roots: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
    """Union the sets of each index pair in place. On entry and exit, `roots` maps each index to its set's minimum."""
    while len(unmerged := np.flatnonzero(roots[first] != roots[second])):
        first = roots[first[unmerged]]
        second = roots[second[unmerged]]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def star_links(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return a link from each non-root node to its root. `roots` holds indexes into `nodes`."""
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_leaf], "other": nodes[roots[is_leaf]]})


def _contract_to_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([links["node"], links["other"]]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    union_sets(roots, *np.split(endpoints, 2))
    return star_links(nodes, roots)


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_contract_to_stars, batches)


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        yield _contract_to_stars(pa.concat_batches(partition_batches))
