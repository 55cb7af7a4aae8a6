"""Refitting and pruning of an existing tree on labeled points, in a single scan and without a split search."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from gaintree.functions.points import is_binary
from gaintree.model import ROOT, Node, Tree, majority_class
from gaintree.operators.inspection import recompute_node_counts


def refit_leaves(points: DataFrame, tree: Tree) -> Tree:
    """Recompute each leaf's majority class from `points`, keeping the splits. Empty leaves keep their value."""
    return Tree(
        {
            node_no: (
                node._replace(leaf_value=majority_class(node.n_rows, node.n_positive))
                if node.is_leaf and node.n_rows
                else node
            )
            for node_no, node in recompute_node_counts(points, tree).nodes.items()
        }
    )


class PrunedTree(NamedTuple):
    tree: Tree
    n_errors: dict[int, int]


def prune_tree(points: DataFrame, tree: Tree) -> PrunedTree:
    """Apply reduced-error pruning (Quinlan, 1987) using the points with target 0 or 1.

    Working bottom-up, an internal node becomes a majority-class leaf if that misclassifies no more rows than its
    pruned subtree. `n_errors` maps each remaining node to the number of misclassified rows in its subtree.
    """
    nodes = dict(recompute_node_counts(points.filter(is_binary("target")), tree).nodes)
    errors: dict[int, int] = {}
    for node_no, node in sorted(nodes.items(), reverse=True):
        if not node.is_leaf:
            errors[node_no] = errors[2 * node_no] + errors[2 * node_no + 1]
            if min(node.n_positive, node.n_rows - node.n_positive) > errors[node_no]:
                continue
            node = nodes[node_no] = Node.voting_leaf(node.n_rows, node.n_positive)
        errors[node_no] = {0: node.n_positive, 1: node.n_rows - node.n_positive}.get(
            node.leaf_value, node.n_rows
        )

    reachable_nodes = {ROOT: nodes[ROOT]}
    for node_no in sorted(nodes):
        if (
            node_no // 2 in reachable_nodes
            and not reachable_nodes[node_no // 2].is_leaf
        ):
            reachable_nodes[node_no] = nodes[node_no]
    return PrunedTree(
        Tree(reachable_nodes), {node_no: errors[node_no] for node_no in reachable_nodes}
    )
