"""Binary decision tree model.

Nodes use heap numbering: the root is 1, and node n has left child 2n and right child 2n + 1.
A point goes right if its split feature is greater than the threshold, and left in every other case.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from gaintree.errors import InvalidDataError
from gaintree.functions.tree_json import flatten_document

ROOT = 1


def node_depth(node_no: int) -> int:
    """Return the depth of a node, where the root has depth 0."""
    return node_no.bit_length() - 1


def path_from_root(node_no: int) -> list[int]:
    """Return the node numbers from the root to `node_no`, inclusive."""
    return [node_no >> shift for shift in range(node_depth(node_no), -1, -1)]


def majority_class(n_rows: int, n_positive: int) -> int:
    """Return the majority class by unweighted row count, or 0 on a tie."""
    return int(2 * n_positive > n_rows)


class Node(NamedTuple):
    """A split or leaf node. The last four fields are training statistics and are None in manually built trees."""

    is_leaf: bool
    feature_index: int | None = None
    threshold: float | None = None
    leaf_value: int | None = None
    n_rows: int | None = None
    n_positive: int | None = None
    weight: float | None = None
    gain: float | None = None

    @classmethod
    def voting_leaf(
        cls, n_rows: int, n_positive: int, weight: float | None = None
    ) -> Node:
        """Create a leaf that predicts the majority class of its rows."""
        return cls(
            True,
            None,
            None,
            majority_class(n_rows, n_positive),
            n_rows,
            n_positive,
            weight,
        )


class Turn(NamedTuple):
    """A split condition on a decision path and the branch taken."""

    feature_index: int | None
    threshold: float | None
    goes_right: bool


@dataclass(frozen=True)
class Tree:
    """A full binary tree, stored as a mapping from node number to node."""

    nodes: Mapping[int, Node]

    def __post_init__(self) -> None:
        expected = {
            ROOT,
            *(child for no in self.splits for child in (2 * no, 2 * no + 1)),
        }
        if invalid_nodes := expected.symmetric_difference(self.nodes):
            raise InvalidDataError(
                f"the tree is not whole: node {min(invalid_nodes)} is missing or has no parent"
            )

    @classmethod
    def leaf(cls, value: int | None) -> Tree:
        """Create a single-leaf tree that always predicts `value`."""
        return cls({ROOT: Node(True, leaf_value=value)})

    @classmethod
    def split(
        cls, feature_index: int, threshold: float, left: Tree | int, right: Tree | int
    ) -> Tree:
        """Build a tree from a root split and two children. An integer child becomes a leaf with that value."""
        nodes = {ROOT: Node(False, feature_index, float(threshold))}
        for child_no, child in ((2, left), (3, right)):
            subtree = child if isinstance(child, Tree) else cls.leaf(child)
            nodes.update(
                {
                    no + ((child_no - 1) << node_depth(no)): node
                    for no, node in subtree.nodes.items()
                }
            )
        return cls(nodes)

    @classmethod
    def from_json(cls, text: str) -> Tree:
        """Parse a tree from a nested JSON document."""
        try:
            return cls({no: Node(*fields) for no, _, *fields in flatten_document(text)})
        except ValueError as error:
            raise InvalidDataError(f"invalid tree document: {error}") from error

    @property
    def leaves(self) -> list[int]:
        return sorted(no for no, node in self.nodes.items() if node.is_leaf)

    @property
    def splits(self) -> list[int]:
        return sorted(no for no, node in self.nodes.items() if not node.is_leaf)

    @property
    def depth(self) -> int:
        return node_depth(max(self.nodes))

    def path(self, node_no: int) -> tuple[Turn, ...]:
        """Return the decision path from the root to a node."""
        return tuple(
            Turn(
                self.nodes[no // 2].feature_index,
                self.nodes[no // 2].threshold,
                no % 2 == 1,
            )
            for no in path_from_root(node_no)[1:]
        )

    def untested(self, node_no: int, features: Iterable[int]) -> list[int]:
        """Return the given features that no ancestor of the node splits on."""
        used_features = {step.feature_index for step in self.path(node_no)}
        return [index for index in features if index not in used_features]

    def to_dict(self, node_no: int = ROOT) -> dict:
        """Convert the tree, or the subtree rooted at `node_no`, to nested dicts."""
        node = self.nodes[node_no]
        if node.is_leaf:
            return {"value": node.leaf_value}
        return {
            "feature_index": node.feature_index,
            "feature_threshold": node.threshold,
            "left_child": self.to_dict(2 * node_no),
            "right_child": self.to_dict(2 * node_no + 1),
        }

    def to_json(self) -> str:
        """Serialize the tree to nested JSON with sorted keys, two-space indentation and exact thresholds."""
        return json.dumps(self.to_dict(), sort_keys=True, indent=2, allow_nan=False)
