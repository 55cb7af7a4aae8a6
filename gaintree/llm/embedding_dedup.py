"""Near-duplicate embedding detection. A subspace pigeonhole join finds every pair at or above a cosine threshold.

Identical vectors are deduplicated first. The rest are rotated and split into subspaces (see `subspaces`). Then:

1. **Screen.** In each subspace, a short window of the vector is replicated to nearby grid cells. Tasks range-join
   within their cells and emit the cells in which each vector has a candidate match.
2. **Verify.** Full vectors are shuffled only to those cells. Tasks verify the candidates in double precision and
   return only a count and one link per vector.

Skewed cells are split into tiles in both steps.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    first,
    forall,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from gaintree.errors import InvalidDataError
from gaintree.llm.graphs import (
    LINK_DDL,
    connected_components,
    union_sets,
    with_components,
)
from gaintree.llm.subspaces import (
    MAX_CUTS,
    SUBSPACE_DIMS,
    WINDOW_DIMS,
    SubspaceGrid,
    rescale_vectors,
)
from gaintree.llm.tiles import (
    TileFunction,
    assign_block,
    map_tiles,
    replicate_for_block_pairs,
)
from gaintree.operators.joins import lookup_join
from gaintree.sources.folders import PersistFn, materialize, scratch_tables

THRESHOLD = 0.95

# Target vectors per cell, which sets the grid resolution. Cells with over twice as many are split into tiles.
CELL_ROWS = 12_000

# Limit on vector components per block, so cells of high-dimensional vectors are split at fewer rows.
_BLOCK_COMPONENTS = 1 << 21

# Joining this many windows takes less memory than one 64-dimensional vector, so screening uses a coarser grid with
# less replication.
_WINDOWS_PER_VECTOR = 8

# A cut does not halve a cell, because vectors near the boundary are replicated to both sides.
_REDUCTION_PER_CUT = 1.45

_CELL_KEY = ("n_dims", "cell")
_LOCATED_DDL = "node bigint, n_dims bigint, codes array<smallint>, cells array<bigint>"
_CELL_ASSIGNMENT_DDL = "node bigint, n_dims bigint, cell bigint"


def find_similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Link all rows whose `embedding`s have a cosine similarity of at least `threshold`.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows linked directly), `component_id` (the
    smallest `vec_id` in the row's connected component) and `kept` (whether `vec_id` equals `component_id`).

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Neither are vectors
    of different dimensions. Duplicate rows link to each other, and null ids rank last when choosing `component_id`.
    """
    if not 0 < threshold <= 1:
        raise InvalidDataError("threshold must be above 0 and at most 1")
    hashed = vectors.select(
        "vec_id", "embedding", _vector_digest(col("embedding")).alias("digest")
    )
    with scratch_tables(vectors.sparkSession, "embedding-dedup") as persist:
        deduped = persist(_deduplicate_vectors(hashed))
        links = persist(_find_links(deduped, threshold, persist))
        summary = materialize(
            _summarize_duplicates(deduped.drop("embedding"), links, persist),
            "similar-vectors",
        )

    component_id = coalesce("component_id", "vec_id")
    return lookup_join(
        hashed.drop("embedding"), summary, "digest", summary.count()
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _vector_digest(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, nonzero vector, or null for any other vector."""
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    return when(is_valid, struct(xxhash64(vector), xxhash64(lit(1), vector)))


def _deduplicate_vectors(hashed: DataFrame) -> DataFrame:
    groups = hashed.filter(isnotnull("digest")).groupBy("digest")
    deduped = groups.agg(
        first("embedding").alias("embedding"),
        F.min("vec_id").alias("vec_id"),
        count("*").alias("copies"),
    )
    return deduped.withColumn("node", monotonically_increasing_id())


def _find_links(deduped: DataFrame, threshold: float, persist: PersistFn) -> DataFrame:
    """Return one row per tile and linked vector: `node`, a connected `other`, and its `n_links` in that tile."""
    n_vectors = deduped.count()
    cell_windows = _WINDOWS_PER_VECTOR * CELL_ROWS
    join = _PigeonholeJoin(
        threshold,
        _choose_n_cuts(n_vectors, cell_windows),
        _choose_n_cuts(n_vectors, CELL_ROWS),
    )
    vectors = deduped.select(
        "node", "embedding", F.size("embedding").cast("long").alias("n_dims")
    )
    located = persist(vectors.mapInArrow(join.locate, _LOCATED_DDL))

    windows = _assign_cell_windows(located)
    skewed = persist(_find_skewed_cells(windows, lit(2 * cell_windows)))
    assignments = persist(
        _map_cells(windows, skewed, join.screen, _CELL_ASSIGNMENT_DDL)
    )
    if join.screen_cuts or not skewed.isEmpty():
        # A window replicated to several tiles can produce the same cell assignment in each.
        assignments = persist(assignments.distinct())

    candidates = assignments.join(deduped.select("node", "copies", "embedding"), "node")
    skewed = persist(
        _find_skewed_cells(
            assignments, least(lit(2 * CELL_ROWS), _BLOCK_COMPONENTS / col("n_dims"))
        )
    )
    return _map_cells(candidates, skewed, join.link, LINK_DDL + ", n_links bigint")


def _choose_n_cuts(n_vectors: int, rows_per_cell: int) -> int:
    return min(
        math.ceil(math.log(max(1, n_vectors / rows_per_cell), _REDUCTION_PER_CUT)),
        MAX_CUTS,
    )


def _assign_cell_windows(located: DataFrame) -> DataFrame:
    """Explode to one row per vector and assigned `cell`, with the vector's `window` in that cell's subspace."""
    wrapped = located.withColumns(
        {"width": F.size("codes"), "ring": concat("codes", "codes")}
    )
    start = col("cell") * SUBSPACE_DIMS % col("width") + 1
    window = F.slice("ring", start.cast("int"), least("width", lit(WINDOW_DIMS)))
    return wrapped.withColumn("cell", explode("cells")).select(
        "node", *_CELL_KEY, window.alias("window")
    )


def _find_skewed_cells(df: DataFrame, rows_per_block: Column) -> DataFrame:
    """Return the cell key (`place`) and `n_blocks` of each cell whose rows exceed one block."""
    cell_counts = df.groupBy(*_CELL_KEY).count()
    n_blocks = ceil(col("count") / rows_per_block)
    return cell_counts.select(
        struct(*_CELL_KEY).alias("place"), n_blocks.alias("n_blocks")
    ).filter("n_blocks > 1")


def _map_cells(
    df: DataFrame, skewed: DataFrame, tile_fn: TileFunction, ddl: str
) -> DataFrame:
    """Apply `tile_fn` to the rows of each cell, splitting the `skewed` cells into multiple tiles."""
    df = df.withColumn("place", struct(*_CELL_KEY))
    df = lookup_join(df, skewed, "place", skewed.count()).fillna(1, ["n_blocks"])
    tiles = replicate_for_block_pairs(
        df.withColumn("block", assign_block(col("n_blocks"))), col("n_blocks")
    )
    return map_tiles(tiles.drop("place", "n_blocks"), _CELL_KEY, tile_fn, ddl)


def _summarize_duplicates(
    deduped: DataFrame, links: DataFrame, persist: PersistFn
) -> DataFrame:
    """Return `digest`, `n_links` and `component_id` for each vector with near or exact duplicates."""
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    linked = (
        deduped.join(degrees, "node", "left")
        .withColumn("n_links", n_links)
        .filter("n_links > 0")
    )
    linked = persist(with_components(linked, connected_components(links, persist)))
    component_ids = linked.groupBy("component").agg(
        F.min("vec_id").alias("component_id")
    )
    return lookup_join(linked, component_ids, "component", linked.count()).select(
        "digest", "n_links", "component_id"
    )


@dataclass(frozen=True)
class _PigeonholeJoin:
    threshold: float
    screen_cuts: int
    link_cuts: int

    def locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each vector's `codes` and assign its windows to `cells`. A cell id also encodes its subspace."""
        for batch in batches:
            for n_dims in batch["n_dims"].unique():
                rows = batch.filter(pc.equal(batch["n_dims"], n_dims))
                grid = self._grid(rows, self.screen_cuts)
                codes = grid.codes(rescale_vectors(_to_matrix(rows["embedding"])))
                point_idx, cell = grid.cells_near(codes.reshape(-1, SUBSPACE_DIMS))
                row_idx, subspace = np.divmod(point_idx, grid.n_subspaces)
                bounds = np.arange(len(rows) + 1)
                cells = pa.ListArray.from_arrays(
                    np.searchsorted(row_idx, bounds), cell * grid.n_subspaces + subspace
                )
                codes = pa.ListArray.from_arrays(
                    bounds * grid.width, codes.astype(np.int16).ravel()
                )
                yield rows.select(["node", "n_dims"]).append_column(
                    "codes", codes
                ).append_column("cells", cells)

    def screen(
        self, batch: pa.RecordBatch, tile_sizes: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Range-join the windows in each tile and yield the cells in which `link` must verify each vector."""
        for tile in _iter_tiles_with_pairs(batch, tile_sizes):
            yield from self._screen_tile(tile)

    def link(
        self, batch: pa.RecordBatch, tile_sizes: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Join the full vectors in each tile and verify the candidate pairs."""
        return map(self._link_tile, _iter_tiles_with_pairs(batch, tile_sizes))

    def _screen_tile(self, tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        grid = self._grid(tile, self.screen_cuts)
        link_grid = self._grid(tile, self.link_cuts)
        cell, subspace = divmod(tile["cell"][0].as_py(), grid.n_subspaces)

        masks_by_cell = defaultdict(lambda: np.zeros(len(tile), bool))
        for pairs, midpoints in grid.near_pairs(
            _to_matrix(tile["window"]), cell, _left_block_size(tile)
        ):
            link_cells = link_grid.cell_of(midpoints)
            for link_cell in np.flatnonzero(np.bincount(link_cells)):
                masks_by_cell[link_cell][
                    pairs.compress(link_cells == link_cell, axis=1)
                ] = True
        for link_cell, mask in masks_by_cell.items():
            candidates = tile.select(["node", "n_dims"]).filter(mask)
            yield candidates.append_column(
                "cell",
                np.full(len(candidates), link_cell * grid.n_subspaces + subspace),
            )

    def _link_tile(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        grid = self._grid(tile, self.link_cuts)
        vectors = rescale_vectors(_to_matrix(tile["embedding"]))
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        cell, subspace = divmod(tile["cell"][0].as_py(), grid.n_subspaces)
        norms = np.sqrt((vectors * vectors).sum(axis=1))

        roots = np.arange(len(tile))
        n_links = np.zeros(len(tile), np.int64)
        for left, right in grid.candidates(
            grid.codes(vectors), subspace, cell, _left_block_size(tile)
        ):
            similarities = (vectors[left] * vectors[right]).sum(axis=1) / (
                norms[left] * norms[right]
            )
            left = left[similarities >= self.threshold]
            right = right[similarities >= self.threshold]
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            union_sets(roots, left, right)
        return pa.record_batch(
            {"node": nodes, "other": nodes[roots], "n_links": n_links}
        ).filter(n_links > 0)

    def _grid(self, batch: pa.RecordBatch, n_cuts: int) -> SubspaceGrid:
        return SubspaceGrid(batch["n_dims"][0].as_py(), self.threshold, n_cuts)


def _iter_tiles_with_pairs(
    batch: pa.RecordBatch, tile_sizes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the tiles that have at least two rows and no empty block."""
    for start, size in zip(np.cumsum(tile_sizes) - tile_sizes, tile_sizes):
        tile = batch.slice(start, size)
        if size > 1 and tile["block"][-1].as_py() == tile["partner"][0].as_py():
            yield tile


def _left_block_size(tile: pa.RecordBatch) -> int:
    """Count the rows in a tile's first block."""
    block_ids = tile["block"].to_numpy()
    return np.count_nonzero(block_ids == block_ids[0])


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
