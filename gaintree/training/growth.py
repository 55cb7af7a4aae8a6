"""Level-wise decision tree training.

Splitting rules:

- A node with both classes and positive weight uses the split with the highest information gain, even if that is 0.
- Thresholds come from the node's own values, both children must be non-empty, and no path uses a feature twice.
- Ties are broken by lowest feature index, then lowest threshold.
- Weights affect split selection, but a leaf predicts its unweighted majority class, or 0 on a tie.

Pending nodes of all trees are searched together, so the number of scans depends only on the depth.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from gaintree.errors import InvalidDataError
from gaintree.functions.arrays import array_literal
from gaintree.functions.routing import leaf_position
from gaintree.functions.tree_json import MAX_DEPTH
from gaintree.model import ROOT, Node, Tree, node_depth
from gaintree.operators.search import SplitRequest, Region, SplitSearch, open_search
from gaintree.operators.tallies import Split, ClassStats
from gaintree.sources.frames import create_local_df
from gaintree.sources.trees import NODE_DDL, collect_tree
from gaintree.training.subtrees import (
    SubtreeSpec,
    grow_subtrees_by_spec,
    task_row_limit,
)

DEFAULT_DEPTH = 4

# Growing each small node in a single task requires a shuffle, which pays off only for trees deeper than this.
_SHALLOW_DEPTH = 6

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TreeSpec:
    """Training settings for one tree: maximum depth, excluded features and the sample to train on."""

    max_depth: int = DEFAULT_DEPTH
    excluded: Sequence[int] = ()
    sample: int = 0


def resolve_max_depth(max_depth: int, n_features: int) -> int:
    """Cap `max_depth` at `n_features`, since a path uses each feature at most once.

    Raises `InvalidDataError` if the result exceeds `MAX_DEPTH`, the limit that node numbers can represent.
    """
    if min(max_depth, n_features) > MAX_DEPTH:
        raise InvalidDataError(f"a tree can be at most {MAX_DEPTH} splits deep")
    return min(max_depth, n_features)


def split_leaf(node_no: int, node: Node, split: Split) -> dict[int, Node]:
    """Convert a leaf to an internal node and return it with its two new leaves, keyed by node number."""
    split_fields = {
        "feature_index": split.feature_index,
        "threshold": split.threshold,
        "gain": split.gain,
    }
    return {
        node_no: node._replace(
            is_leaf=False, leaf_value=None, weight=split.total.weight, **split_fields
        ),
        2
        * node_no: Node.voting_leaf(
            split.left.rows, split.left.positives, split.left.weight
        ),
        2 * node_no
        + 1: Node.voting_leaf(
            split.right.rows, split.right.positives, split.right.weight
        ),
    }


class TreeBuilder:
    """Builds a tree incrementally. `tree` is always valid, and `unsearched` holds leaves that may still be split."""

    def __init__(
        self,
        search: SplitSearch,
        spec: TreeSpec,
        tree: Tree | None = None,
        unsearched: Iterable[int] = (ROOT,),
    ) -> None:
        root_stats = search.samples.get(spec.sample, ClassStats())
        self.sample = spec.sample
        self.features = search.available_features(spec.excluded)
        self.max_depth = resolve_max_depth(spec.max_depth, len(self.features))
        self.tree = tree or Tree(
            {
                ROOT: Node.voting_leaf(
                    root_stats.rows, root_stats.positives, root_stats.weight
                )
            }
        )
        self.unsearched = set(filter(self._may_split, unsearched))

    def contest(self, node_no: int) -> SplitRequest:
        """Build the split request for a leaf."""
        region = Region(self.sample, self.tree.path(node_no))
        return SplitRequest(
            region,
            self.tree.nodes[node_no].n_rows,
            self.tree.untested(node_no, self.features),
        )

    def extend(self, best_splits: dict[int, Split]) -> None:
        """Apply each searched leaf's best split, if valid, and update the set of unsearched leaves."""
        new_nodes: dict[int, Node] = {}
        for node_no, split in best_splits.items():
            if split.divides and split.total.weight > 0:
                new_nodes |= split_leaf(node_no, self.tree.nodes[node_no], split)
        self.tree = Tree({**self.tree.nodes, **new_nodes})
        self.unsearched = (
            self.unsearched | set(filter(self._may_split, new_nodes))
        ) - best_splits.keys()

    def position_among(self, leaves: Sequence[int]) -> Column:
        """Return the index in `leaves` of the leaf that each point reaches, or null if it is not listed."""
        positions = {node_no: position for position, node_no in enumerate(leaves)}
        return array_literal(
            [positions.get(node_no) for node_no in self.tree.leaves], "array<int>"
        )[leaf_position(self.tree)]

    def small_subtrees(self, points: DataFrame, roots: Sequence[int]) -> DataFrame:
        """Grow the subtrees that replace the unsearched leaves in `roots`. Each leaf must fit in a single task."""
        specs = [
            SubtreeSpec(
                root,
                self.max_depth - node_depth(root),
                self.tree.untested(root, self.features),
            )
            for root in roots
        ]
        return grow_subtrees_by_spec(points, self.position_among(roots), specs)

    def finished_nodes(self, points: DataFrame) -> DataFrame:
        """Return the complete node table. Any remaining unsearched leaves must each fit in a single task."""
        final_rows = (
            (node_no, *node)
            for node_no, node in sorted(self.tree.nodes.items())
            if node_no not in self.unsearched
        )
        top_df = create_local_df(points.sparkSession, final_rows, NODE_DDL).coalesce(1)
        return (
            top_df.unionByName(self.small_subtrees(points, sorted(self.unsearched)))
            if self.unsearched
            else top_df
        )

    def _may_split(self, node_no: int) -> bool:
        node = self.tree.nodes[node_no]
        return (
            node_depth(node_no) < self.max_depth and 0 < node.n_positive < node.n_rows
        )


def grow_level(
    search: SplitSearch,
    forest: Sequence[TreeBuilder],
    tolerance: float = 0.0,
    small_rows: int = 0,
) -> bool:
    """Try to split every unsearched leaf with more than `small_rows` rows. Return False if there are none."""
    pending_nodes = [
        sorted(
            node_no
            for node_no in builder.unsearched
            if builder.tree.nodes[node_no].n_rows > small_rows
        )
        for builder in forest
    ]
    requests = [
        builder.contest(node_no)
        for builder, node_nos in zip(forest, pending_nodes)
        for node_no in node_nos
    ]
    if not requests:
        return False
    _log.info(
        "searching %d nodes at depth %d", len(requests), len(requests[0].region.path)
    )
    best_splits = iter(search.best_splits(requests, tolerance))
    for builder, node_nos in zip(forest, pending_nodes):
        builder.extend({node_no: next(best_splits) for node_no in node_nos})
    return True


def grow_forest(
    search: SplitSearch, specs: Sequence[TreeSpec], tolerance: float = 0.0
) -> list[Tree]:
    """Grow one tree per spec in shared scans. Nodes common to several trees are searched only once.

    An empty or zero-weight sample produces a single-leaf tree.
    """
    forest = [TreeBuilder(search, spec) for spec in specs]
    while grow_level(search, forest, tolerance):
        pass
    return [builder.tree for builder in forest]


def get_small_node_threshold(search: SplitSearch, builder: TreeBuilder) -> int:
    """Return the row count up to which a node should be grown by `TreeBuilder.small_subtrees`."""
    if builder.max_depth <= _SHALLOW_DEPTH:
        return 0
    cores = search.spark.sparkContext.defaultParallelism
    return task_row_limit(builder.tree.nodes[ROOT].n_rows, search.width, cores)


def grow_tree(
    points: DataFrame,
    max_depth: int,
    excluded: Sequence[int] = (),
    tolerance: float = 0.0,
    strict: bool = True,
) -> Tree:
    """Grow a tree up to `max_depth` without using the `excluded` features.

    A nonzero `tolerance` speeds up training by accepting splits whose gain is within that many bits of the best.
    Invalid points and unknown excluded features raise `InvalidDataError`. So does empty or zero-weight input, unless
    `strict` is False, in which case the tree is a single leaf. For trees too large to collect, see `grow_node_table`.
    """
    builder = _grow_large_nodes(
        points, TreeSpec(max_depth, excluded), tolerance, strict
    )
    return (
        collect_tree(builder.finished_nodes(points))
        if builder.unsearched
        else builder.tree
    )


def grow_node_table(
    points: DataFrame,
    max_depth: int,
    excluded: Sequence[int] = (),
    tolerance: float = 0.0,
    strict: bool = True,
) -> DataFrame:
    """Like `grow_tree`, but return a node table, which supports trees too large to collect to the driver."""
    return _grow_large_nodes(
        points, TreeSpec(max_depth, excluded), tolerance, strict
    ).finished_nodes(points)


def _grow_large_nodes(
    points: DataFrame, spec: TreeSpec, tolerance: float, strict: bool
) -> TreeBuilder:
    with open_search(points) as search:
        builder = TreeBuilder(search, spec)
        root = builder.tree.nodes[ROOT]
        if strict and not root.weight:
            raise InvalidDataError(
                f"there is no {'weight' if root.n_rows else 'usable row'} to train on"
            )
        # Single-task search is always exact, so disable it when a tolerance is set. Otherwise the approximate tree
        # would depend on which nodes count as small.
        while grow_level(
            search,
            [builder],
            tolerance,
            0 if tolerance else get_small_node_threshold(search, builder),
        ):
            pass
    return builder


def fit_tree(points: DataFrame) -> Tree:
    """Train a tree with the default settings: a maximum depth of four, using all features."""
    return grow_tree(points, DEFAULT_DEPTH)
