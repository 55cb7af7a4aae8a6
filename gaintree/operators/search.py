"""Exact best-split search that evaluates many nodes of many trees in a single scan.

Every observed value is a candidate threshold, but sorting all values of all features for every level of a
tree would repeatedly shuffle the dataset. Large searches therefore run in two passes:

1. **Screening.** Rows are aggregated into coarse bins with a map-side combine. The bin edges are real
   candidates with exact gains, and each bin has an upper bound on the gain of any threshold inside it.
2. **Refinement.** Only the bins whose upper bound reaches the gain of the node's best edge are re-aggregated by
   distinct value. They typically cover a few percent of one or two features.

The result is the same as scoring every candidate. Spark returns one row per probe, i.e. per (node, feature) pair.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    shiftright,
    when,
    xxhash64,
)

from gaintree.errors import InvalidDataError
from gaintree.functions.arrays import array_literal
from gaintree.functions.entropy import TIE_TOLERANCE, gain_upper_bound
from gaintree.functions.points import UNUSABLE_POINTS_MESSAGE
from gaintree.model import Turn
from gaintree.operators import blocks, profile
from gaintree.operators.samples import Sampler, by_key
from gaintree.operators.tallies import (
    Split,
    ClassStats,
    best_split_agg,
    score_thresholds,
    class_stats_aggs,
)
from gaintree.session import SMALL_ARROW_BATCHES, overridden
from gaintree.sources.folders import scratch_folder, store
from gaintree.sources.frames import cached, collect_at_most

# Up to these limits on total values and rows per node, an exact search is faster in one pass than in two.
UNSCREENED_VALUES = 2_000_000
UNSCREENED_NODE_ROWS = 100_000

# Limit the result size per pass and the histogram memory per task. Additional requests run in separate passes.
MAX_PROBES_PER_PASS = 16_000
MAX_BINS_PER_PASS = 4_200_000

MAX_SAMPLES = 1_000_000

_MIN_BIN_BITS = 4
_MAX_BIN_BITS = 13

# Bins that need refinement are merged into at most 2 ** _REFINEMENT_BITS candidate ranges per probe.
_REFINEMENT_BITS = 6

# Minimum number of values that justifies the overhead of a separate task.
_VALUES_PER_TASK = 150_000
_TASKS_PER_CORE = 4
_MIN_TASK_LIMIT = 500

_log = logging.getLogger(__name__)


class Region(NamedTuple):
    """The rows of one sample that satisfy every split condition on a tree path."""

    sample: int = 0
    path: tuple[Turn, ...] = ()


class SplitRequest(NamedTuple):
    """A request for the best split of a region of `n_rows` rows over the given features.

    If no split reaches `least_gain`, any of them may be returned: splits below the minimum gain are not ranked.
    """

    region: Region
    n_rows: int
    features: Sequence[int]
    least_gain: float = -math.inf


class _RegionFeature(NamedTuple):
    """One feature within one region, identified in DataFrames by the `probe` column."""

    region: Region
    feature_index: int

    def bounds(self) -> np.ndarray:
        """Return the lower and upper bounds that the region's path imposes on this feature."""
        feature_turns = [
            turn
            for turn in self.region.path
            if turn.feature_index == self.feature_index
        ]
        low = max(
            (turn.threshold for turn in feature_turns if turn.goes_right),
            default=-math.inf,
        )
        high = min(
            (turn.threshold for turn in feature_turns if not turn.goes_right),
            default=math.inf,
        )
        return np.array([low, high])


class _CandidateRange(NamedTuple):
    """A range of a probe's values that may need refinement, with its row count and gain upper bound (`ceiling`)."""

    n_rows: int
    low: float = -math.inf
    high: float = math.inf
    ceiling: float = math.inf


class _DatasetStats(NamedTuple):
    """Size, partition and per-sample statistics of the cached points."""

    width: int
    n_points: int
    fullest_partition: int
    samples: dict[int, ClassStats]

    def is_lopsided(self, cores: int) -> bool:
        """Return whether partition skew would cause a straggler task in every pass."""
        return (
            self.fullest_partition > 2 * self.n_points / cores
            and self.fullest_partition * self.width > _VALUES_PER_TASK
        )

    def enough_tasks(self, cores: int) -> int:
        """Return a task count just large enough to keep the cores busy, since every task emits full histograms."""
        tasks_for_size = math.ceil(self.n_points * self.width / _VALUES_PER_TASK)
        return min(
            max(tasks_for_size, 1), max(_TASKS_PER_CORE * cores, _MIN_TASK_LIMIT)
        )


@contextmanager
def open_search(
    points: DataFrame, key: Column | None = None, sampling: Sampler = by_key
) -> Iterator[SplitSearch]:
    """Cache and validate points for searching, and compute per-sample statistics. The cache is released on exit.

    By default all points belong to sample 0. Pass an integer `key` and a `sampling` to define multiple samples.
    """
    blocks_df = blocks.pack_blocks(points, lit(0) if key is None else key, sampling)
    cores = points.sparkSession.sparkContext.defaultParallelism
    with overridden(points.sparkSession, SMALL_ARROW_BATCHES), cached(blocks_df):
        stats = _collect_dataset_stats(blocks_df)
        with cached(
            blocks_df.repartition(cores) if stats.is_lopsided(cores) else blocks_df
        ) as balanced_df:
            yield SplitSearch(
                balanced_df.coalesce(stats.enough_tasks(cores)), sampling, stats
            )


class SplitSearch:
    """Finds the best splits in the points passed to `open_search` and caches the results.

    `width` is the number of features, and `samples` holds the class statistics of each non-empty sample.
    """

    def __init__(
        self, blocks_df: DataFrame, sampling: Sampler, census: _DatasetStats
    ) -> None:
        self.spark = blocks_df.sparkSession
        self.width = census.width
        self.samples = census.samples
        self._n_points = census.n_points
        self._blocks = blocks_df
        self._n_partitions = blocks_df.rdd.getNumPartitions()
        self._sampling = sampling
        self._best: dict[_RegionFeature, Split] = {}
        self._doubts: dict[_RegionFeature, list[_CandidateRange]] = {}

    def available_features(self, excluded: Sequence[int] = ()) -> list[int]:
        """Return the feature indexes not in `excluded`. Every excluded index must exist."""
        if self.samples and (unknown := sorted(set(excluded) - set(range(self.width)))):
            raise InvalidDataError(
                f"there are no features {unknown}: points have {self.width} features"
            )
        return [index for index in range(self.width) if index not in excluded]

    def reweigh(self, sampling: Sampler) -> None:
        """Switch to a sampler that selects the same rows with different weights. `samples` is not updated."""
        self._sampling, self._best, self._doubts = sampling, {}, {}

    def best_splits(
        self, requests: Sequence[SplitRequest], tolerance: float = 0.0
    ) -> list[Split | None]:
        """Return the best split for each request, or None for a request with no rows or no features.

        Both sides of a split are non-empty unless all features are constant in the region. Its gain may be up to
        `tolerance` bits below the optimum; a nonzero tolerance usually avoids the second pass. Either way, the
        result does not depend on the order or the partitioning of the points.
        """
        max_features = max((len(request.features) for request in requests), default=0)
        batch_size = max(MAX_PROBES_PER_PASS // max(max_features, 1), 1)
        batches = (
            requests[start : start + batch_size]
            for start in range(0, len(requests), batch_size)
        )
        return [split for batch in batches for split in self._decide(batch, tolerance)]

    @cached_property
    def _specimens(self) -> DataFrame:
        return self._blocks.selectExpr("explode(specimens) AS features")

    @cached_property
    def _scales(self) -> np.ndarray:
        """Each feature's center and spread for binning, estimated from the feature vectors with the lowest hashes."""
        sample_rows = (
            self._specimens.orderBy(xxhash64("features"))
            .limit(blocks.N_SAMPLE_POINTS)
            .collect()
        )
        return np.array(
            [
                _compute_median_and_iqr(values)
                for values in zip(*(row.features for row in sample_rows))
            ]
        ).T

    @cached_property
    def _profile(self) -> profile.FeatureProfile:
        return profile.FeatureProfile.of(
            self._specimens, stride=self._n_points / self._specimens.count()
        )

    def _decide(
        self, requests: Sequence[SplitRequest], tolerance: float
    ) -> list[Split | None]:
        request_probes = [
            [_RegionFeature(r.region, index) for index in r.features if r.n_rows]
            for r in requests
        ]
        uncached = {
            p: r.n_rows
            for r, probes in zip(requests, request_probes)
            for p in probes
            if p not in self._best
        }

        if uncached and (
            tolerance
            or sum(uncached.values()) > UNSCREENED_VALUES
            or max(uncached.values()) > UNSCREENED_NODE_ROWS
        ):
            self._screen(uncached)
        else:
            self._doubts |= {
                probe: [_CandidateRange(n_rows)] for probe, n_rows in uncached.items()
            }

        cutoffs: dict[_RegionFeature, float] = {}
        for request, probes in zip(requests, request_probes):
            best_split = self._leader(probes)
            required_gain = (
                best_split.gain + tolerance
                if best_split and best_split.divides
                else -math.inf
            )
            cutoff = max(required_gain, request.least_gain) - TIE_TOLERANCE
            cutoffs |= {
                probe: min(cutoff, cutoffs.get(probe, cutoff)) for probe in probes
            }
        eligible = {
            probe: [r for r in self._doubts[probe] if r.ceiling >= cutoff]
            for probe, cutoff in cutoffs.items()
        }
        if to_refine := {probe: ranges for probe, ranges in eligible.items() if ranges}:
            self._settle(to_refine)
        return [self._leader(probes) for probes in request_probes]

    def _leader(self, probes: Sequence[_RegionFeature]) -> Split | None:
        return max(
            (self._best[probe] for probe in probes if probe in self._best),
            key=Split.merit,
            default=None,
        )

    def _screen(self, rows_by_probe: dict[_RegionFeature, int]) -> None:
        """Find each probe's best bin edge and any bins that might contain a better threshold."""
        probes = list(rows_by_probe)
        _log.info(
            "screening %d values in %d pairs of node and feature",
            sum(rows_by_probe.values()),
            len(probes),
        )
        bits = _choose_bin_bits(list(rows_by_probe.values()))
        cells = self._cells(
            probes, self._bins(probes, bits), self._n_partitions << bits
        )
        edges = score_thresholds(cells, ["probe"], bucket=None).withColumns(
            {
                "ceiling": when(
                    expr("lowest < threshold"), gain_upper_bound("w0", "w1")
                ),
                "bar": expr("max(gain) OVER (PARTITION BY probe)") - TIE_TOLERANCE,
            }
        )
        bin_filter = "FILTER (WHERE ceiling >= bar)"
        candidate_range = expr(
            f"struct(max(left_rows) {bin_filter} - min(left_rows - rows) {bin_filter} AS n_rows,"
            f" min(lowest) {bin_filter} AS low, max(threshold) {bin_filter} AS high, max(ceiling) {bin_filter} AS ceiling)"
        )
        bin_groups = edges.groupBy(
            "probe", shiftright("bin", max(bits - _REFINEMENT_BITS, 0))
        )
        screened = bin_groups.agg(
            best_split_agg().alias("best"), candidate_range.alias("doubt")
        ).select("probe", "best.*", "doubt")
        ranges_agg = collect_list(when(col("doubt.n_rows") > 0, col("doubt")))
        for probe_id, best, ranges in (
            screened.groupBy("probe").agg(best_split_agg(), ranges_agg).collect()
        ):
            probe = probes[probe_id]
            self._best[probe] = Split.of(probe.feature_index, best)
            self._doubts[probe] = [_CandidateRange(*fields) for fields in ranges]

    def _bins(self, probes: Sequence[_RegionFeature], bits: int) -> blocks.BinSpec:
        """Fit bins to each probe's bounds. Bins over a feature's full range are too coarse to prune a narrow interval."""
        bins = blocks.BinSpec(bits, *self._scales)
        bounds = [probe.bounds() for probe in probes]
        if np.isinf(bounds).all():
            return bins
        return bins._replace(
            spans=np.array(
                [bins.places(p.feature_index, b) for p, b in zip(probes, bounds)]
            )
        )

    def _settle(
        self, ranges_by_probe: dict[_RegionFeature, list[_CandidateRange]]
    ) -> None:
        """Score every value in the given candidate ranges and remove them from the pending ranges."""
        probes = list(ranges_by_probe)
        n_rows = np.array(
            [sum(r.n_rows for r in ranges) for ranges in ranges_by_probe.values()]
        )
        _log.info(
            "scoring %d values in %d pairs of node and feature",
            n_rows.sum(),
            len(probes),
        )
        range_spec = _build_ranges(list(ranges_by_probe.values()))
        cells = self._cells(
            probes,
            range_spec,
            n_rows.max() + range_spec.edges.shape[1] * self._n_partitions,
        )
        if n_rows.max() <= profile.BUCKET_ROWS:
            best_rows = _collect_best_thresholds(cells, bucket=None)
        else:
            feature_index = array_literal(
                [probe.feature_index for probe in probes], "array<int>"
            )[col("probe")]
            bucket = self._profile.bucket(feature_index, col("threshold"))
            # Bucketed running totals read their input twice, so materialize it to avoid rescanning the points.
            with scratch_folder(self.spark, "candidates") as folder:
                best_rows = _collect_best_thresholds(store(cells, folder), bucket)
        for probe_id, best in best_rows:
            probe = probes[probe_id]
            split = Split.of(probe.feature_index, best)
            self._best[probe] = max(
                split, self._best.get(probe, split), key=Split.merit
            )
            self._doubts[probe] = [
                r for r in self._doubts[probe] if r not in ranges_by_probe[probe]
            ]

    def _cells(
        self,
        probes: Sequence[_RegionFeature],
        grid: blocks.BinSpec | blocks.RangeSpec,
        max_partials: int,
    ) -> DataFrame:
        """Aggregate class statistics by probe and cell, given at most `max_partials` partial cells per probe in total.

        A cell covers the values from `lowest` to `threshold`.
        """
        region_slots = {
            region: slot
            for slot, region in enumerate(
                dict.fromkeys(probe.region for probe in probes)
            )
        }
        probe_ids = np.full((self.width, len(region_slots)), -1)
        for probe_id, probe in enumerate(probes):
            probe_ids[probe.feature_index, region_slots[probe.region]] = probe_id
        partials = blocks.partial_cells(
            self._blocks, self._sampling, _build_routes(region_slots), probe_ids, grid
        )
        if max_partials <= profile.BUCKET_ROWS:
            # Each probe fits in one task, so the merge and the running totals can share a single shuffle.
            partials = partials.repartition(
                min(self.spark.sparkContext.defaultParallelism, 2 * len(probes)),
                "probe",
            )
        return partials.groupBy(
            "probe", "bin", expr("IF(bin < 0, threshold, 0D) AS exact_value")
        ).agg(
            expr("min(lowest) AS lowest"),
            expr("max(threshold) AS threshold"),
            *class_stats_aggs(),
        )


def _compute_median_and_iqr(values: Sequence[float]) -> tuple[float, float]:
    """Return the median and interquartile range of the distinct values."""
    distinct = sorted(set(values))
    q1_index = len(distinct) // 4
    iqr = distinct[-1 - q1_index] - distinct[q1_index]
    return distinct[len(distinct) // 2], iqr if 0 < iqr < math.inf else 1.0


def _build_ranges(
    ranges_by_probe: Sequence[Sequence[_CandidateRange]],
) -> blocks.RangeSpec:
    n_edges = 2 ** (2 * max(map(len, ranges_by_probe))).bit_length() - 1
    edges = np.full((len(ranges_by_probe), n_edges), math.inf)
    for row, ranges in zip(edges, ranges_by_probe):
        row[: 2 * len(ranges)] = sorted(
            edge for r in ranges for edge in (r.low, math.nextafter(r.high, math.inf))
        )
    return blocks.RangeSpec(edges)


def _collect_best_thresholds(cells: DataFrame, bucket: Column | None) -> list[Row]:
    return (
        score_thresholds(cells, ["probe"], bucket)
        .groupBy("probe")
        .agg(best_split_agg())
        .collect()
    )


def _collect_dataset_stats(blocks_df: DataFrame) -> _DatasetStats:
    # Samples may overlap, so divide each block's point count evenly among its entries to avoid double counting.
    share = "n_points / greatest(size(census), 1) AS share"
    grouped = blocks_df.selectExpr(
        "width", "partition_points", share, "inline_outer(census)"
    ).groupBy("width", "sample")
    stats_df = grouped.agg(
        *class_stats_aggs(),
        expr("sum(share) AS share"),
        expr("max(partition_points) AS fullest"),
    )
    rows = collect_at_most(stats_df, MAX_SAMPLES, "training sets in one search")
    widths = {row.width for row in rows}
    if None in widths or len(widths) > 1:
        raise InvalidDataError(UNUSABLE_POINTS_MESSAGE)
    return _DatasetStats(
        width=max(widths, default=0),
        n_points=round(sum(row.share for row in rows)),
        fullest_partition=max((row.fullest for row in rows), default=0),
        samples=dict(
            sorted(
                (row.sample, ClassStats(*row[2:6]))
                for row in rows
                if row.sample is not None
            )
        ),
    )


def _choose_bin_bits(rows_by_probe: Sequence[int]) -> int:
    """Choose the bit width for about sqrt(rows) bins, memory permitting, so gain bounds are tight enough to prune noise."""
    target_bits = math.isqrt(sum(rows_by_probe) // len(rows_by_probe)).bit_length()
    budget_bits = (MAX_BINS_PER_PASS // len(rows_by_probe)).bit_length() - 1
    return max(min(target_bits, budget_bits, _MAX_BIN_BITS), _MIN_BIN_BITS)


def _build_routes(slots: dict[Region, int]) -> blocks.RoutingTable:
    """Build the table that routes rows to each region's slot. Regions with a common path prefix share its conditions."""
    pass_through = Turn(0, math.inf, goes_right=False)
    levels = []
    for depth in reversed(range(max(len(region.path) for region in slots))):
        splits_by_parent: dict[Region, dict[tuple[int, float], list[int]]] = {}
        for (sample, path), slot in slots.items():
            feature, threshold, goes_right = (
                path[depth] if depth < len(path) else pass_through
            )
            splits_by_parent.setdefault(Region(sample, path[:depth]), {}).setdefault(
                (feature, threshold), [-1, -1]
            )[goes_right] = slot
        feature, thresholds, child_slots = zip(
            *(
                (*split, children)
                for splits in splits_by_parent.values()
                for split, children in splits.items()
            )
        )
        offsets = np.cumsum([0, *map(len, splits_by_parent.values())])
        levels.append(
            blocks.RoutingLevel(
                offsets, np.array(feature), np.array(thresholds), np.ravel(child_slots)
            )
        )
        slots = {region: slot for slot, region in enumerate(splits_by_parent)}
    samples, root_slots = zip(
        *sorted((region.sample, slot) for region, slot in slots.items())
    )
    return blocks.RoutingTable(np.array(samples), np.array(root_slots), levels[::-1])
