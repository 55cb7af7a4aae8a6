"""Checkpointed training of deep trees, so that long-running jobs can be stopped and resumed."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, xxhash64

from gaintree.errors import InvalidDataError
from gaintree.functions.arrays import evaluate_once
from gaintree.operators.search import SplitSearch, open_search
from gaintree.sources.commits import KeyedTable, SnapshotTable
from gaintree.sources.folders import scratch_folder, store
from gaintree.sources.frames import create_local_df
from gaintree.sources.trees import NODE_DDL, node_table, tree_from_rows
from gaintree.training.growth import (
    TreeBuilder,
    TreeSpec,
    grow_level,
    get_small_node_threshold,
)

_PROGRESS_DDL = f"{NODE_DDL}, is_unsearched boolean, job string"

# Small subtrees are checkpointed in batches. These set the minimum batch count and the per-core limit in each batch.
_MIN_SUBTREE_GROUPS = 4
_SUBTREES_PER_CORE = 4


def grow_tree_resumable(
    points: DataFrame, folder: str, max_depth: int, excluded: Sequence[int] = ()
) -> DataFrame:
    """Grow a tree, write its node table to `<folder>/tree` and return it.

    The top of the tree is checkpointed to `<folder>/progress` after every level, and the small subtrees below it to
    `<folder>/subtrees` after every batch. Rerunning with the same folder resumes without recomputing saved splits.
    Raises `InvalidDataError` if the settings or the input checksum do not match the checkpoint.
    """
    spark = points.sparkSession
    progress = SnapshotTable(spark, f"{folder}/progress", _PROGRESS_DDL)
    subtrees = KeyedTable(spark, f"{folder}/subtrees", NODE_DDL, "node_no")
    result = SnapshotTable(spark, f"{folder}/tree", NODE_DDL)
    spec = TreeSpec(max_depth, excluded)
    fingerprint = _compute_job_fingerprint(points, spec)

    with open_search(points) as search:
        builder = _restore_progress(search, spec, progress, fingerprint)
        builder.unsearched -= _get_saved_node_numbers(builder.unsearched, subtrees)
        while grow_level(
            search, [builder], small_rows=get_small_node_threshold(search, builder)
        ):
            _save_progress(progress, builder, fingerprint)
    if not progress.latest():
        _save_progress(progress, builder, fingerprint)

    if builder.unsearched:
        _grow_subtrees_in_batches(points, builder, subtrees)
    if not result.latest():
        subtree_nodes = subtrees.read()
        result.publish(
            node_table(spark, builder.tree)
            .join(subtree_nodes, "node_no", "left_anti")
            .unionByName(subtree_nodes),
            0,
        )
    return result.read()


def _compute_job_fingerprint(points: DataFrame, spec: TreeSpec) -> str:
    """Return the settings, row count and an order-independent checksum of the points as JSON."""
    hashes = xxhash64("features", "target", "weight").cast("decimal(20)")
    n_rows, checksum = points.agg(count("*"), F.sum(hashes).cast("string")).first()
    settings = {"max_depth": spec.max_depth, "excluded": sorted(set(spec.excluded))}
    return json.dumps(settings | {"rows": n_rows, "checksum": checksum})


def _restore_progress(
    search: SplitSearch, spec: TreeSpec, progress: SnapshotTable, fingerprint: str
) -> TreeBuilder:
    rows = progress.read().collect()
    if not rows:
        return TreeBuilder(search, spec)
    if rows[0].job != fingerprint:
        raise InvalidDataError(
            f"{progress.folder} belongs to the job {rows[0].job}, not to {fingerprint}"
        )
    return TreeBuilder(
        search,
        spec,
        tree_from_rows(rows),
        [row.node_no for row in rows if row.is_unsearched],
    )


def _save_progress(
    progress: SnapshotTable, builder: TreeBuilder, fingerprint: str
) -> None:
    rows = (
        (node_no, *node, node_no in builder.unsearched, fingerprint)
        for node_no, node in sorted(builder.tree.nodes.items())
    )
    latest = progress.latest()
    progress.publish(
        create_local_df(progress.spark, rows, _PROGRESS_DDL).coalesce(1),
        latest.number + 1 if latest else 0,
    )


def _get_saved_node_numbers(roots: set[int], subtrees: KeyedTable) -> set[int]:
    roots_df = create_local_df(subtrees.spark, zip(roots), "node_no bigint")
    return {
        row.node_no
        for row in roots_df.join(subtrees.read(), "node_no", "left_semi").collect()
    }


def _grow_subtrees_in_batches(
    points: DataFrame, builder: TreeBuilder, subtrees: KeyedTable
) -> None:
    """Grow and upsert the small subtrees. Points are partitioned once, so each batch reads only its own partition."""
    roots = sorted(builder.unsearched)
    cores = points.sparkSession.sparkContext.defaultParallelism
    n_batches = min(
        len(roots),
        max(_MIN_SUBTREE_GROUPS, math.ceil(len(roots) / (_SUBTREES_PER_CORE * cores))),
    )
    batch_col = evaluate_once(builder.position_among(roots) % n_batches)
    batched_df = points.select("features", "target", "weight", batch_col.alias("group"))
    with scratch_folder(points.sparkSession, "small-nodes") as folder:
        batched_df = store(
            batched_df.filter(isnotnull("group")), folder, partition_by="group"
        )
        for batch in range(n_batches):
            subtrees.upsert(
                builder.small_subtrees(
                    batched_df.filter(col("group") == batch), roots[batch::n_batches]
                )
            )
