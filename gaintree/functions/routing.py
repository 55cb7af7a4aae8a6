"""Expressions that route each row through decision trees based on its `features`, without a shuffle.

Small models compile to nested CASE expressions in Spark's generated code. Large models would exceed the JVM's
method size limits, so they are traversed with NumPy, one Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_position, arrow_udf, col, expr, when

from gaintree.functions.arrays import array_literal
from gaintree.functions.points import feature, goes_right
from gaintree.model import ROOT, Tree

# The JVM does not JIT-compile methods with many more split conditions than this.
MAX_CASE_SPLITS = 32

LeafOutputs = Mapping[int, int | None]


def predictions(trees: Sequence[Tree]) -> Column:
    """Return an array with one prediction per tree."""
    return _route_with_case_when(
        trees, [{no: tree.nodes[no].leaf_value for no in tree.leaves} for tree in trees]
    )


def prediction(tree: Tree) -> Column:
    """Return the value of the leaf that the row reaches."""
    return predictions([tree])[0]


def leaf_position(tree: Tree) -> Column:
    """Return the index of the row's leaf in `tree.leaves`, for lookups in per-leaf arrays."""
    return _route_with_case_when(
        [tree], [{no: position for position, no in enumerate(tree.leaves)}]
    )[0]


def leaf_node_no(tree: Tree, position: Column) -> Column:
    """Return the node number of the leaf at the given `leaf_position`."""
    return array_literal(tree.leaves, "array<bigint>")[position]


def leaf_value(tree: Tree, position: Column) -> Column:
    """Return the prediction of the leaf at the given `leaf_position`."""
    return array_literal(
        [tree.nodes[no].leaf_value for no in tree.leaves], "array<int>"
    )[position]


class NodeArrays:
    """Numbered trees encoded as constant arrays for level-by-level traversal.

    The `SLOT` column holds the array index of each row's current node. Generated code size is independent of tree size.
    """

    SLOT = "_slot"

    def __init__(self, trees: Mapping[int, Tree]) -> None:
        self._numbers = list(trees)
        self._nodes = {
            (number, no): node
            for number, tree in trees.items()
            for no, node in tree.nodes.items()
        }
        self._slots = {key: slot for slot, key in enumerate(self._nodes)}

    def root(self, number: Column) -> Column:
        """Return the slot of the given tree's root, or null if the tree does not exist."""
        position = array_position(
            array_literal(self._numbers, "array<bigint>"), number
        ).cast("int")
        return array_literal(
            [None, *(self._slots[number, ROOT] for number in self._numbers)],
            "array<int>",
        )[position]

    def node_no(self) -> Column:
        return self._at_slot([no for _, no in self._nodes], "bigint")

    def field(self, name: str, ddl: str) -> Column:
        """Return the named field of the row's current `Node`."""
        return self._at_slot(
            [getattr(node, name) for node in self._nodes.values()], ddl
        )

    def child(self, side: Column) -> Column:
        """Return the slot of the left (0) or right (1) child. A leaf maps to itself."""
        slots = self._slots
        pairs = [
            [slots.get((number, 2 * no + branch), slot) for branch in (0, 1)]
            for (number, no), slot in slots.items()
        ]
        return self._at_slot(pairs, "array<int>")[side]

    def next(self) -> Column:
        """Return the slot of the child selected by the row's `features`."""
        is_right = goes_right(
            feature(self.field("feature_index", "int")),
            self.field("threshold", "double"),
        )
        return self.child(when(is_right, 1).otherwise(0))

    def _at_slot(self, values: list, ddl: str) -> Column:
        return array_literal(values, f"array<{ddl}>")[col(self.SLOT)]


def _route_with_case_when(
    trees: Sequence[Tree], outputs: Sequence[LeafOutputs]
) -> Column:
    if sum(len(tree.splits) for tree in trees) > MAX_CASE_SPLITS:
        return _route_with_arrays(trees, outputs)
    cases = ", ".join(
        _build_case_sql(tree, leaf_outputs, ROOT)
        for tree, leaf_outputs in zip(trees, outputs)
    )
    return expr(f"array({cases})" if trees else "CAST(array() AS array<int>)")


def _build_case_sql(tree: Tree, outputs: LeafOutputs, node_no: int) -> str:
    node = tree.nodes[node_no]
    if node.is_leaf:
        return (
            "CAST(NULL AS INT)" if outputs[node_no] is None else f"{outputs[node_no]:d}"
        )
    left_sql = _build_case_sql(tree, outputs, 2 * node_no)
    if node.feature_index is None or node.threshold is None:
        return left_sql
    condition = f"nanvl(get(features, {node.feature_index:d}), double('-inf')) > double('{float(node.threshold)}')"
    return f"CASE WHEN {condition} THEN {_build_case_sql(tree, outputs, 2 * node_no + 1)} ELSE {left_sql} END"


def _route_with_arrays(trees: Sequence[Tree], outputs: Sequence[LeafOutputs]) -> Column:
    """Traverse array-encoded trees in an Arrow UDF. Splits use slots 0, 1, ... and leaves use slots -1, -2, ..."""
    splits = [(t, no) for t, tree in enumerate(trees) for no in tree.splits]
    leaves = [(t, no) for t, tree in enumerate(trees) for no in tree.leaves]
    slot_by_node = {key: i for i, key in enumerate(splits)} | {
        key: ~i for i, key in enumerate(leaves)
    }
    split_nodes = [trees[t].nodes[no] for t, no in splits]

    roots = [slot_by_node[t, ROOT] for t in range(len(trees))]
    children = np.array(
        [slot_by_node[t, 2 * no + side] for t, no in splits for side in (0, 1)],
        dtype=np.int64,
    )
    thresholds = np.array([node.threshold for node in split_nodes], dtype=np.float64)
    indexes = np.array(
        [
            -1 if node.feature_index is None else node.feature_index
            for node in split_nodes
        ],
        np.int64,
    )
    indexes[indexes < 0] = np.iinfo(np.int32).max
    leaf_outputs = pa.array([outputs[t][no] for t, no in leaves], pa.int32())

    def traverse(features: pa.Array) -> pa.Array:
        lengths = features.value_lengths().fill_null(0).to_numpy()
        ends = np.cumsum(lengths, dtype=np.int64)
        starts = ends - lengths
        values = np.append(features.flatten().to_numpy(zero_copy_only=False), np.nan)
        leaf_slots = np.empty((len(roots), len(features)), dtype=np.int64)
        for root, slots in zip(roots, leaf_slots):
            slots[:] = root
            rows = np.flatnonzero(slots >= 0)
            current_slots = slots[rows]
            while len(rows):
                positions = starts[rows] + indexes[current_slots]
                is_right = (
                    values.take(positions, mode="clip") > thresholds[current_slots]
                ) & (positions < ends[rows])
                current_slots = children[2 * current_slots + is_right]
                if current_slots.min() < 0:
                    slots[rows] = current_slots
                    active = np.flatnonzero(current_slots >= 0)
                    rows = rows[active]
                    current_slots = current_slots[active]
        offsets = np.arange(len(features) + 1, dtype=np.int32) * len(roots)
        return pa.ListArray.from_arrays(
            offsets, leaf_outputs.take(~leaf_slots.T.ravel())
        )

    return arrow_udf(traverse, "array<int>")(col("features").cast("array<double>"))
