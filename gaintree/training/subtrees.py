"""Task-local training of subtrees for small nodes.

Each level of the distributed split search scans all points. Once a node is known to have few rows, it is cheaper
to shuffle them to one task and grow the node's entire subtree there (Panda et al., "PLANET: Massively Parallel
Learning of Tree Ensembles with MapReduce", 2009). Larger nodes are never handled by this module.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from gaintree.functions.arrays import evaluate_once
from gaintree.functions.entropy import GAIN_SCALE
from gaintree.sources.trees import NODE_DDL

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum node size (rows x features) for a single task. The task holds two copies of these values in memory.
MAX_TASK_VALUES = 3_000_000

# Scoring uses over 100 bytes per value, so a task scores chunks of this many values (at least one feature each).
_MAX_SCORED_VALUES = 100_000

_POINT_COLUMNS = ("features", "target", "weight")


class SubtreeSpec(NamedTuple):
    """A subtree's root node number, maximum depth below that root, and allowed features."""

    node_no: int
    depth: int
    features: Sequence[int]


def task_row_limit(n_rows: int, width: int, cores: int) -> int:
    """Return the maximum row count for a node grown in one task, capped by memory and by one core's share of rows."""
    return min(MAX_TASK_VALUES // max(width, 1), n_rows // max(cores, 2))


def grow_subtrees_by_key(points: DataFrame, key: str, sprout: SubtreeSpec) -> DataFrame:
    """Grow one subtree per `key` group using the spec `sprout`, and return the nodes with their group's key.

    The caller must ensure that no group exceeds `task_row_limit`.
    """
    partitioned_df = points.select(
        col(key).alias("key"), lit(0).alias("sprout"), *_POINT_COLUMNS
    ).repartition("key")
    return _grow_in_tasks(partitioned_df, [sprout]).withColumnRenamed("key", key)


def grow_subtrees_by_spec(
    points: DataFrame, spec_index: Column, specs: Sequence[SubtreeSpec]
) -> DataFrame:
    """Grow each spec's subtree in its own task from the points with a matching `spec_index`, and return all nodes.

    Points with a null index are dropped. The caller must ensure that no remaining group exceeds `task_row_limit`.
    """
    keyed_df = points.select(
        evaluate_once(spec_index).alias("key"), *_POINT_COLUMNS
    ).where(col("key").isNotNull())
    partitioned_df = keyed_df.repartitionById(len(specs), "key").withColumn(
        "sprout", col("key")
    )
    return _grow_in_tasks(partitioned_df, specs).drop("key")


def _grow_in_tasks(
    partitioned_df: DataFrame, specs: Sequence[SubtreeSpec]
) -> DataFrame:
    schema = StructType(
        [
            StructField("key", partitioned_df.schema["key"].dataType),
            *StructType.fromDDL(NODE_DDL),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def grow_partition_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches):
            yield from (
                pa.record_batch(level, schema=arrow_schema)
                for level in _grow_levels(batch, specs)
            )

    return partitioned_df.sortWithinPartitions("key").mapInArrow(
        grow_partition_subtrees, schema
    )


def _assign_group_ids(rows: pa.RecordBatch) -> np.ndarray:
    """Return a zero-based group ID for each row, with one ID per run of equal keys."""
    return rows["key"].dictionary_encode(null_encoding="encode").indices.to_numpy()


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch key-sorted rows so that no group spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = int(_assign_group_ids(batch).argmax())
        if last_group_start or (pending and pending[-1]["key"][-1] != batch["key"][0]):
            pending.append(batch[:last_group_start])
            yield _concat_and_clear(pending)
        pending.append(batch[last_group_start:])
    if pending:
        yield _concat_and_clear(pending)


def _concat_and_clear(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear the input list to avoid holding the rows twice during processing."""
    combined = pa.concat_batches(batches)
    batches.clear()
    return combined


class _Level(NamedTuple):
    """The nodes at one level of all subtrees. `rows` holds the point indices, grouped in node order."""

    node_no: np.ndarray
    depth_left: np.ndarray
    allowed: np.ndarray
    n_rows: np.ndarray
    rows: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return self.n_rows.cumsum() - self.n_rows

    def children(
        self, values: np.ndarray, feature: np.ndarray, threshold: np.ndarray
    ) -> _Level:
        """Build the next level from each node's split. A feature of -1 marks a leaf."""
        parent = np.flatnonzero(feature >= 0).repeat(2)
        allowed = self.allowed[parent]
        allowed[np.arange(len(parent)), feature[parent]] = False
        node = np.arange(len(feature)).repeat(self.n_rows)
        rows = self.rows[feature[node] >= 0]
        node = node[feature[node] >= 0]
        child = np.searchsorted(parent, node) + (
            values[rows, feature[node]] > threshold[node]
        )
        node_no = 2 * self.node_no[parent] + np.arange(len(parent)) % 2
        return _Level(
            node_no,
            self.depth_left[parent] - 1,
            allowed,
            np.bincount(child),
            rows[child.argsort()],
        )


def _build_root_level(
    points: pa.RecordBatch, specs: Sequence[SubtreeSpec], width: int
) -> _Level:
    n_rows = np.bincount(_assign_group_ids(points))
    spec_indices, inverse = np.unique(
        points["sprout"].to_numpy()[n_rows.cumsum() - 1], return_inverse=True
    )
    node_no, depth, features = zip(*(specs[spec_index] for spec_index in spec_indices))
    allowed = [np.isin(range(width), feature_indices) for feature_indices in features]
    return _Level(
        *(np.array(field)[inverse] for field in (node_no, depth, allowed)),
        n_rows,
        np.arange(len(points)),
    )


def _grow_levels(
    points: pa.RecordBatch, specs: Sequence[SubtreeSpec]
) -> Iterator[list]:
    """Grow all groups' subtrees breadth-first, yielding the node table columns for each level."""
    values = (
        points["features"]
        .flatten()
        .to_numpy()
        .reshape(len(points), -1)
        .astype(np.float64, copy=False)
        + 0.0
    )
    target = points["target"].to_numpy().astype(np.int64)
    weight = points["weight"].to_numpy().astype(np.float64)
    class_weights = np.stack([weight * (1 - target), weight * target])

    level = _build_root_level(points, specs, values.shape[1])
    while len(level.rows):
        n_positive, total_weight = (
            np.add.reduceat(column[level.rows], level.starts)
            for column in (target, weight)
        )
        is_impure = (n_positive > 0) & (n_positive < level.n_rows)
        can_split = (
            is_impure
            & (total_weight > 0)
            & (level.depth_left > 0)
            & level.allowed.any(axis=1)
        )
        feature, threshold, gain = _choose_splits(
            level, np.flatnonzero(can_split), values, class_weights
        )

        is_leaf = feature < 0
        *split_columns, split_gain = (
            pa.array(column, mask=is_leaf) for column in (feature, threshold, gain)
        )
        prediction = pa.array(
            (2 * n_positive > level.n_rows).astype(np.int32), mask=~is_leaf
        )
        key = points["key"].take(level.rows[level.starts])
        yield [
            key,
            level.node_no,
            is_leaf,
            *split_columns,
            prediction,
            level.n_rows,
            n_positive,
            total_weight,
            split_gain,
        ]
        level = level.children(values, feature, threshold)


def _choose_splits(
    level: _Level,
    eligible_nodes: np.ndarray,
    values: np.ndarray,
    class_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best feature, threshold and gain. The feature is -1 for ineligible or unsplittable nodes.

    Nodes are bucketed by size and searched as one array per bucket, with smaller nodes padded by zero-weight
    copies of a point.
    """
    feature, (threshold, gain) = np.full(len(level.n_rows), -1), np.zeros(
        (2, len(level.n_rows))
    )
    size_buckets = np.ceil(2 * np.log2(level.n_rows[eligible_nodes]))
    for bucket_nodes in (
        eligible_nodes[size_buckets == bucket] for bucket in np.unique(size_buckets)
    ):
        lengths = level.n_rows[bucket_nodes, None]
        allowed = level.allowed[bucket_nodes]
        offsets = np.arange(lengths.max())
        padded_rows = level.rows[
            level.starts[bucket_nodes, None] + np.minimum(offsets, lengths - 1)
        ]
        columns = (~allowed).argsort(kind="stable")[:, : allowed.sum(axis=1).max()]
        weights = class_weights[:, padded_rows] * (offsets < lengths)
        nodes = np.arange(len(bucket_nodes))
        chunk_size, chunk_splits = max(_MAX_SCORED_VALUES // padded_rows.size, 1), []
        for chunk in (
            columns[:, start : start + chunk_size]
            for start in range(0, columns.shape[1], chunk_size)
        ):
            column, *split = _find_best_splits(
                values.ravel()[
                    padded_rows[:, None, :] * values.shape[1] + chunk[:, :, None]
                ],
                weights,
                np.take_along_axis(allowed, chunk, axis=1),
            )
            chunk_splits.append(
                (np.where(column < 0, -1, chunk[nodes, column]), *split)
            )
        features, thresholds, gains = map(np.array, zip(*chunk_splits))
        best = np.rint(gains * GAIN_SCALE).argmax(axis=0), nodes
        feature[bucket_nodes], threshold[bucket_nodes], gain[bucket_nodes] = (
            features[best],
            thresholds[best],
            gains[best],
        )
    return feature, threshold, gain


def _find_best_splits(
    values: np.ndarray, weights: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each node's best column (-1 if there is no valid split), threshold and gain.

    The arrays are indexed as `values[node, column, point]`, `weights[class, node, point]` and `allowed[node, column]`.
    """
    nodes = np.arange(len(values))
    n_points = values.shape[2]
    sorted_values = np.sort(values)
    order = values.argsort() + (nodes * n_points)[:, None, None]
    cum_weights = weights.reshape(2, -1).take(order, axis=1).cumsum(axis=3)

    is_candidate = np.zeros(values.shape, bool)
    is_candidate[:, :, :-1] = (
        sorted_values[:, :, :-1] < sorted_values[:, :, 1:]
    ) & allowed[:, :, None]
    candidate_indices = np.flatnonzero(is_candidate)
    node_column = candidate_indices // n_points
    total = cum_weights[..., -1].reshape(2, -1)
    left = cum_weights.reshape(2, -1).take(candidate_indices, axis=1)
    # Sum the child entropies first so that mirrored splits get exactly the same gain.
    weighted_gain = _weighted_entropy(total)[node_column] - (
        _weighted_entropy(left)
        + _weighted_entropy(total.take(node_column, axis=1) - left)
    )
    gains = np.full((len(values), values[0].size), -1.0)
    gains.ravel()[candidate_indices] = weighted_gain / total.sum(axis=0)[node_column]

    # Candidates are ordered by feature, then threshold, so argmax breaks ties in that order.
    best = np.rint(gains * GAIN_SCALE).argmax(axis=1)
    column = np.where(is_candidate.any(axis=(1, 2)), best // n_points, -1)
    return (
        column,
        sorted_values.reshape(len(values), -1)[nodes, best],
        gains[nodes, best],
    )


def _weighted_entropy(class_weights: np.ndarray) -> np.ndarray:
    """Return total weight times entropy for each column of two class weights."""
    tiny = sys.float_info.min
    probabilities = class_weights / np.maximum(
        class_weights[0] + class_weights[1], tiny
    )
    terms = class_weights * np.log2(np.maximum(probabilities, tiny))
    return -(terms[0] + terms[1])
