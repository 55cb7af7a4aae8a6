"""Pairwise comparison within groups, without materializing the pairs or sending a large group to a single task.

Each group is partitioned into blocks. A *tile* is a pair of blocks, or a block paired with itself, processed in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from gaintree.llm.graphs import (
    LINK_DDL,
    connected_components,
    star_links,
    union_sets,
    with_components,
)
from gaintree.operators.joins import lookup_join
from gaintree.sources.folders import PersistFn

# Takes a record batch and returns a vectorized predicate that tests which pairs of row indexes match.
PairPredicate = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

# Takes a record batch of complete tiles and the row count of each tile.
TileFunction = Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]]

# Number of rows in a large group that are replicated to all its blocks.
_N_PIVOTS = 16


def assign_block(n_blocks: Column) -> Column:
    """Hash-partition the rows of a group into `n_blocks` blocks by `node`."""
    return pmod(xxhash64("node"), n_blocks)


def replicate_for_block_pairs(df: DataFrame, n_partners: Column) -> DataFrame:
    """Replicate each row once per `partner` block it is compared with, from 0 to `n_partners` - 1."""
    return df.withColumn(
        "partner", explode(sequence(lit(0).cast("long"), n_partners - 1))
    )


def map_tiles(
    df: DataFrame, group_cols: Sequence[str], tile_fn: TileFunction, schema: str
) -> DataFrame:
    """Apply `tile_fn` to the tiles defined by `block` and `partner` within each group.

    Rows within a tile are sorted by block. Small tiles are batched into a single call.
    """
    tile_cols = [*group_cols, "low", "high"]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_tile = None
        for batch in batches:
            buffer = (
                batch
                if partial_tile is None
                else pa.concat_batches([partial_tile, batch])
            )
            keys = np.column_stack([buffer[name].to_numpy() for name in tile_cols])
            tile_ends = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            if len(tile_ends):
                yield from tile_fn(
                    buffer[: tile_ends[-1]], np.diff(tile_ends, prepend=0)
                )
            partial_tile = buffer[tile_ends[-1] :] if len(tile_ends) else buffer
        if partial_tile is not None:
            yield from tile_fn(partial_tile, np.array([len(partial_tile)]))

    tiled = df.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    return (
        tiled.repartition(*tile_cols)
        .sortWithinPartitions(*tile_cols, "block")
        .mapInArrow(process_partition, schema)
    )


def find_matching_components(
    members: DataFrame, predicate: PairPredicate, persist: PersistFn
) -> DataFrame:
    """Return the `connected_components` of all member pairs that share a `group` and satisfy `predicate`.

    Each member has a `node` and `n_blocks`, the number of blocks to split its group into. `members` is scanned several
    times. The first pass compares rows within each block, including a few pivots shared by all blocks of the group.
    This merges most of a group of duplicates into one core component in linear time. The second pass compares only
    members outside the core with the other blocks, since pairs within the core cannot change any component.
    """

    def find_links(tiles: DataFrame) -> DataFrame:
        return map_tiles(
            tiles,
            ["group"],
            lambda batch, sizes: [_find_spanning_links(batch, sizes, predicate)],
            LINK_DDL,
        )

    large_groups = members.filter("n_blocks > 1")
    blocks = members.withColumn("block", assign_block(col("n_blocks")))
    if large_groups.isEmpty():
        return connected_components(
            find_links(blocks.withColumn("partner", col("block"))), persist
        )

    blocks = blocks.unionByName(
        replicate_for_block_pairs(
            _select_pivots(large_groups), col("n_blocks")
        ).withColumnRenamed("partner", "block")
    )
    initial_components = connected_components(
        find_links(blocks.withColumn("partner", col("block"))), persist
    )
    remaining_links = find_links(
        _tile_around_largest_component(
            with_components(large_groups, initial_components), persist
        )
    )
    return connected_components(remaining_links.union(initial_components), persist)


def _select_pivots(members: DataFrame) -> DataFrame:
    buckets = members.groupBy("group", assign_block(lit(_N_PIVOTS)))
    return buckets.agg(min_by(struct("*"), "node").alias("pivot")).select("pivot.*")


def _tile_around_largest_component(members: DataFrame, persist: PersistFn) -> DataFrame:
    """Assign members outside each group's largest component to its first blocks, and pair those with all blocks."""
    component_sizes = members.groupBy("group", "n_blocks", "component").agg(
        count("*").alias("size")
    )
    n_outer_blocks = ceil(
        col("n_blocks") * (F.sum("size") - F.max("size")) / F.sum("size")
    ).alias("n_outer")
    largest = max_by("component", struct("size", "component")).alias("core")
    cores = persist(
        component_sizes.groupBy("group", "n_blocks")
        .agg(largest, n_outer_blocks)
        .drop("n_blocks")
    )

    unresolved = lookup_join(members, cores, "group", cores.count()).filter(
        "n_outer > 0"
    )
    in_core = col("component") == col("core")
    n_outer = col("n_outer")
    n_inner = col("n_blocks")
    blocks = unresolved.withColumn(
        "block",
        when(in_core, n_outer + assign_block(n_inner)).otherwise(assign_block(n_outer)),
    )
    return replicate_for_block_pairs(
        blocks, when(in_core, n_outer).otherwise(n_outer + n_inner)
    )


def _find_spanning_links(
    batch: pa.RecordBatch, tile_sizes: np.ndarray, predicate: PairPredicate
) -> pa.RecordBatch:
    """Return at most one link per row, comparing each tile's rows at increasing offsets unless already connected."""
    is_match = predicate(batch)
    block = batch["block"].to_numpy()
    partner = batch["partner"].to_numpy()
    tile_end = np.repeat(np.cumsum(tile_sizes), tile_sizes)
    roots = np.arange(len(batch))
    active = np.arange(len(batch))
    for offset in range(1, tile_sizes.max()):
        active = active[active + offset < tile_end[active]]
        left_idx = active[roots[active] != roots[active + offset]]
        if len(left_idx := left_idx[partner[left_idx] == block[left_idx + offset]]):
            left_idx = left_idx[is_match(left_idx, left_idx + offset)]
            union_sets(roots, left_idx, left_idx + offset)
    return star_links(batch["node"].to_numpy(), roots)
