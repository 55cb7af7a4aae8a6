"""Map-side aggregation for the split search: pre-aggregate each partition before the shuffle.

The SQL equivalent explodes every point by node and feature and then groups, producing one row per value. With
many trees that dominates training cost, so points are cached in columnar blocks and each task aggregates its
own blocks with numpy. Spark then merges the partial aggregates and selects the splits.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from gaintree.operators.samples import PointBlock, SampleMembers, Sampler

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each block also stores this many feature vectors, sampled by lowest hash, in a form that Spark SQL can read.
N_SAMPLE_POINTS = 256

# Maximum per-value aggregates buffered in a task. Flushed aggregates are merged by Spark, which can spill to disk.
_MAX_BUFFERED_VALUES = 100_000

_BINS_PER_BATCH = 32_768

_COUNT_FIELDS = {
    "rows": pa.int64(),
    "positives": pa.int64(),
    "w0": pa.float64(),
    "w1": pa.float64(),
}
_BLOCK_SCHEMA = pa.schema(
    {
        "width": pa.int32(),
        "n_points": pa.int32(),
        "partition_points": pa.int64(),
        "census": pa.list_(pa.struct({"sample": pa.int64(), **_COUNT_FIELDS})),
        "specimens": pa.list_(pa.list_(pa.float64())),
        "block": pa.binary(),
    }
)
_CELL_SCHEMA = pa.schema(
    {
        "probe": pa.int32(),
        "bin": pa.int32(),
        "lowest": pa.float64(),
        "threshold": pa.float64(),
    }
    | _COUNT_FIELDS
)


class RoutingLevel(NamedTuple):
    """One level of the routing table. Slot s evaluates splits `first[s]` through `first[s + 1] - 1`.

    For split t, `leads_to` holds the next level's slots at 2t (left) and 2t + 1 (right), or -1 where the search ends.
    """

    first: np.ndarray
    tested: np.ndarray
    cut: np.ndarray
    leads_to: np.ndarray


class RoutingTable(NamedTuple):
    """Routing from samples to regions: `samples` in ascending order, their first-level slots, and the levels."""

    samples: np.ndarray
    first_slots: np.ndarray
    levels: Sequence[RoutingLevel]


class BinSpec(NamedTuple):
    """Histogram layout with 2 ** bits bins per probe, centered on the feature's `center` and scaled by its `spread`.

    If `spans` is set, the bins of probe p cover only the part of that layout from `spans[p, 0]` to `spans[p, 1]`.
    """

    bits: int
    center: np.ndarray
    spread: np.ndarray
    spans: np.ndarray | None = None

    def places(self, feature_index: int, values: np.ndarray) -> np.ndarray:
        """Map values to fractional bin positions in the feature's full layout."""
        # Bins widen with distance from the center to cover arbitrarily long tails. Every step is monotonic.
        with np.errstate(over="ignore"):
            offset = values - self.center[feature_index]
            normalized = np.copysign(
                1 - 1 / (1 + np.abs(offset) / self.spread[feature_index]), offset
            )
        return (1 + normalized) * (2**self.bits / 2 - 0.25)

    def numbers(self, probe: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert each position to a bin index in its probe's histogram."""
        if self.spans is not None:
            start, stop = self.spans.T
            scale = 2**self.bits / np.where(stop > start, stop - start, 1)
            positions = np.clip(
                (positions - start[probe]) * scale[probe], 0, 2**self.bits - 1
            )
        return positions.astype(np.intp)


class RangeSpec(NamedTuple):
    """Ranges to aggregate by distinct value: for probe p, [`edges[p, 0]`, `edges[p, 1]`) and each following pair.

    Each gap between ranges is a single bin. A row has 2 ** k - 1 edges, at most 255, padded with infinity.
    """

    edges: np.ndarray


class _FeatureSlice(NamedTuple):
    """One feature of one block: the value for each point and the probe ID for each member (-1 if none)."""

    feature_index: int
    column: np.ndarray
    probe: np.ndarray
    members: SampleMembers


def pack_blocks(points: DataFrame, key: Column, sampling: Sampler) -> DataFrame:
    """Pack each batch into one row, with per-sample totals in `census`. `width` is null if any point is invalid."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_count = 0
        for batch in filter(len, batches):
            running_count += len(batch)
            sizes = {"n_points": len(batch), "partition_points": running_count}
            yield pa.RecordBatch.from_pylist(
                [sizes | _pack_batch(batch, sampling)], _BLOCK_SCHEMA
            )

    features = col("features").cast("array<double>")
    typed = points.select(
        features, "target", col("weight").cast("double"), key.alias("key")
    )
    return typed.withColumn("hash", xxhash64("features")).mapInArrow(
        pack_partition, from_arrow_schema(_BLOCK_SCHEMA)
    )


def partial_cells(
    blocks: DataFrame,
    sampling: Sampler,
    routes: RoutingTable,
    probes: np.ndarray,
    grid: BinSpec | RangeSpec,
) -> DataFrame:
    """Aggregate each partition by `probe` and `bin`, or by `probe` and `threshold` where `bin` is -1.

    `probes[f, r]` is the probe ID for feature f in region r, or -1 if there is none.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decoded = (
            _deserialize_block(encoded.as_buffer())
            for batch in batches
            for encoded in batch["block"]
        )
        routed = (
            (block, *_route_to_regions(block, *draw, routes))
            for block in decoded
            for draw in sampling(block)
        )
        slices = (
            feature_slice
            for entry in routed
            for feature_slice in _iter_feature_slices(*entry, probes)
        )
        aggregate = _aggregate_bins if isinstance(grid, BinSpec) else _aggregate_ranges
        return aggregate(slices, probes.max() + 1, grid)

    return blocks.select("block").mapInArrow(
        aggregate_partition, from_arrow_schema(_CELL_SCHEMA)
    )


def _pack_batch(batch: pa.RecordBatch, sampling: Sampler) -> dict:
    features = batch["features"]
    columns = (
        features.value_lengths(),
        features.flatten(),
        batch["target"],
        batch["weight"],
        batch["key"],
    )
    widths, values, target, weight, key = (
        column.to_numpy(zero_copy_only=False) for column in columns
    )
    checks = (widths == widths[0], (target == 0) | (target == 1), weight >= 0)
    if not all(
        check.all() for check in (*checks, *map(np.isfinite, (values, weight, key)))
    ):
        return {"width": None}

    # Adding 0 normalizes -0.0 to 0.0.
    values = values.reshape(len(batch), widths[0]) + 0.0
    block = PointBlock(values.T, target.astype(np.int8), weight, key.astype(np.int64))
    return {
        "width": widths[0],
        "census": [
            entry for draw in sampling(block) for entry in _summarize_samples(*draw)
        ],
        "specimens": values[
            batch["hash"].to_numpy().argsort()[:N_SAMPLE_POINTS]
        ].tolist(),
        "block": _serialize_block(block),
    }


def _summarize_samples(sample: np.ndarray, members: SampleMembers) -> Iterator[tuple]:
    samples, cells = _factorize(sample)
    totals = _ClassTotals(len(samples))
    totals.add(cells, members)
    return zip(samples, *totals.columns())


def _serialize_block(block: PointBlock) -> bytes:
    """Serialize a block as Arrow IPC, dictionary-encoding low-cardinality columns to approach Parquet's size."""

    def encode_column(column: np.ndarray) -> pa.Array:
        distinct, codes = _factorize(column)
        if 2 * len(distinct) > len(column):
            return pa.array(column)
        return pa.DictionaryArray.from_arrays(
            codes.astype(np.min_scalar_type(len(distinct))), distinct, safe=False
        )

    columns = [
        encode_column(column)
        for column in (block.target, block.weight, block.key, *block.values)
    ]
    batch = pa.record_batch(columns, names=[""] * len(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_block(encoded: pa.Buffer) -> PointBlock:
    def decode_column(column: pa.Array) -> np.ndarray:
        if isinstance(column, pa.DictionaryArray):
            return column.dictionary.to_numpy()[
                column.indices.to_numpy().astype(np.intp)
            ]
        return column.to_numpy()

    target, weight, key, *values = map(
        decode_column, pa.ipc.open_stream(encoded).read_next_batch().columns
    )
    return PointBlock(np.array(values), target, weight, key)


def _route_to_regions(
    block: PointBlock, sample: np.ndarray, members: SampleMembers, routes: RoutingTable
) -> tuple[np.ndarray, SampleMembers]:
    """Return region indices and the members routed to them. A member appears once per matching region."""
    positions = np.searchsorted(routes.samples, sample)
    member_ids = np.flatnonzero(routes.samples.take(positions, mode="clip") == sample)
    slots = routes.first_slots[positions[member_ids]]
    for level in routes.levels:
        split_ids = slots
        if len(level.cut) >= len(level.first):
            # Some slots evaluate several splits, so repeat their members once per split.
            counts = np.diff(level.first)[slots]
            member_ids = member_ids.repeat(counts)
            split_ids = (level.first[slots + 1] - counts.cumsum()).repeat(
                counts
            ) + np.arange(len(member_ids))
        values = block.values.ravel()[
            level.tested[split_ids] * len(block.key) + members.point[member_ids]
        ]
        slots = level.leads_to[2 * split_ids + (values > level.cut[split_ids])]
        if slots.min(initial=0) < 0:
            active = np.flatnonzero(slots >= 0)
            member_ids = member_ids[active]
            slots = slots[active]
    return slots, members.at(member_ids)


def _iter_feature_slices(
    block: PointBlock, regions: np.ndarray, members: SampleMembers, probes: np.ndarray
) -> Iterator[_FeatureSlice]:
    for index in np.flatnonzero(probes.max(axis=1) >= 0):
        probe = probes[index][regions]
        selected_members = members
        # When only a few members have no probe, processing them is cheaper than filtering them out.
        if 2 * np.count_nonzero(probe >= 0) < len(probe):
            positions = np.flatnonzero(probe >= 0)
            probe = probe[positions]
            selected_members = members.at(positions)
        yield _FeatureSlice(index, block.values[index], probe, selected_members)


class _ClassTotals:
    """Per-class row counts and weight sums for a fixed number of cells."""

    def __init__(self, n_cells: int) -> None:
        self.counts = np.zeros(2 * n_cells, np.int64)
        self.weights = np.zeros(2 * n_cells)

    def add(self, cells: np.ndarray, members: SampleMembers) -> None:
        flat_indices = 2 * cells + members.target
        np.add.at(self.counts, flat_indices, members.copies)
        np.add.at(self.weights, flat_indices, members.weight)

    def columns(self, cells: np.ndarray | slice = slice(None)) -> list[np.ndarray]:
        negatives = self.counts[::2][cells]
        positives = self.counts[1::2][cells]
        return [
            negatives + positives,
            positives,
            self.weights[::2][cells],
            self.weights[1::2][cells],
        ]


class _Histograms:
    """Per-probe histograms that also track the minimum and maximum value in each bin.

    An extra trailing histogram absorbs updates for probe -1.
    """

    def __init__(self, n_probes: int, n_bins: int) -> None:
        self.n_bins = n_bins
        self.totals = _ClassTotals((n_probes + 1) * n_bins)
        self.lowest = np.full((n_probes + 1) * n_bins, np.inf)
        self.highest = -self.lowest

    def add(
        self,
        probe: np.ndarray,
        bins: np.ndarray,
        values: np.ndarray,
        members: SampleMembers,
    ) -> None:
        cells = probe * self.n_bins + bins
        self.totals.add(cells, members)
        np.minimum.at(self.lowest, cells, values)
        np.maximum.at(self.highest, cells, values)

    def cells(self) -> Iterator[pa.RecordBatch]:
        """Yield non-empty bins in batches to avoid copying the histograms all at once."""
        is_used = (self.lowest <= self.highest)[: -self.n_bins]
        for start in range(0, len(is_used), _BINS_PER_BATCH):
            used_cells = start + np.flatnonzero(
                is_used[start : start + _BINS_PER_BATCH]
            )
            fields = (
                self.lowest[used_cells],
                self.highest[used_cells],
                *self.totals.columns(used_cells),
            )
            yield pa.record_batch(
                [*np.divmod(used_cells, self.n_bins), *fields], schema=_CELL_SCHEMA
            )


class _ValueCounts:
    """Aggregates by probe and value, held in a fixed-size buffer regardless of partition size.

    A full buffer is compacted by merging duplicate keys, then flushed if that frees less than half of it.
    """

    def __init__(self) -> None:
        dtypes = (np.int64, np.float64, np.int64, np.int64, np.float64, np.float64)
        self.columns = [np.empty(_MAX_BUFFERED_VALUES, dtype) for dtype in dtypes]
        self.size = 0

    def add(
        self, probe: np.ndarray, values: np.ndarray, members: SampleMembers
    ) -> Iterator[pa.RecordBatch]:
        """Buffer the members and yield any batches flushed to make room."""
        _, target, copies, weight = members
        pending = [
            probe,
            values,
            copies,
            copies * target,
            np.where(target, 0, weight),
            np.where(target, weight, 0),
        ]
        while chunk_size := min(len(pending[0]), _MAX_BUFFERED_VALUES - self.size):
            self._append([field[:chunk_size] for field in pending])
            pending = [field[chunk_size:] for field in pending]
            if self.size == _MAX_BUFFERED_VALUES:
                self._combine()
                if 2 * self.size > _MAX_BUFFERED_VALUES:
                    yield self._release()

    def cells(self) -> Iterator[pa.RecordBatch]:
        if self.size:
            self._combine()
            yield self._release()

    def _append(self, fields: Sequence[np.ndarray]) -> None:
        start, self.size = self.size, self.size + len(fields[0])
        for column, field in zip(self.columns, fields):
            column[start : self.size] = field

    def _take_all(self) -> list[np.ndarray]:
        size, self.size = self.size, 0
        return [column[:size].copy() for column in self.columns]

    def _combine(self) -> None:
        probe, values, *stats = self._take_all()
        distinct, value_codes = _factorize(values)
        composite_keys, cells = _factorize(probe * len(distinct) + value_codes)
        probe, value_codes = np.divmod(composite_keys, len(distinct))
        self._append(
            [
                probe,
                distinct[value_codes],
                *(np.bincount(cells, stat) for stat in stats),
            ]
        )

    def _release(self) -> pa.RecordBatch:
        probe, values, *stats = self._take_all()
        return pa.record_batch(
            [probe, np.full(len(probe), -1), values, values, *stats],
            schema=_CELL_SCHEMA,
        )


def _aggregate_bins(
    readings: Iterable[_FeatureSlice], n_probes: int, bins: BinSpec
) -> Iterator[pa.RecordBatch]:
    histograms = _Histograms(n_probes, 2**bins.bits)
    for index, column, probe, members in readings:
        bin_indices = bins.numbers(probe, bins.places(index, column)[members.point])
        histograms.add(probe, bin_indices, column[members.point], members)
    yield from histograms.cells()


def _aggregate_ranges(
    readings: Iterable[_FeatureSlice], n_probes: int, ranges: RangeSpec
) -> Iterator[pa.RecordBatch]:
    n_edges = ranges.edges.shape[1]
    value_counts = _ValueCounts()
    gap_histograms = _Histograms(n_probes, n_edges // 2 + 1)
    for _, column, probe, members in readings:
        values = column[members.point]
        first_edge = probe * n_edges
        positions = np.zeros(len(values), np.uint8)
        for stride in (1 << bit for bit in reversed(range(n_edges.bit_length()))):
            positions += (
                ranges.edges.take(first_edge + (positions + (stride - 1))) <= values
            ) * np.uint8(stride)
        in_range = np.flatnonzero((positions & 1 > 0) & (probe >= 0))
        yield from value_counts.add(
            probe[in_range], values[in_range], members.at(in_range)
        )
        probe[in_range] = -1
        gap_histograms.add(probe, positions >> 1, values, members)
    yield from value_counts.cells()
    yield from gap_histograms.cells()


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and each input key's index into them."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)
