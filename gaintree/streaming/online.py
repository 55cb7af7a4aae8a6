"""Single-pass Hoeffding tree training (Domingos and Hulten, "Mining High-Speed Data Streams", 2000).

Each leaf maintains per-feature histograms of the points routed to it. A leaf is split once the Hoeffding bound
indicates that its best feature would also outperform the second best on unlimited data, or that the two are
effectively tied. Points are scored before they are used for training (prequential evaluation), so the reported
metrics reflect unseen data.

The tree changes only when the number of training points reaches a step boundary, and a histogram depends only on
the points it contains. Input that arrives in event-time order therefore produces the same tree and metrics
regardless of micro-batch boundaries.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from gaintree.errors import InvalidDataError
from gaintree.functions.arrays import array_literal
from gaintree.functions.entropy import NEGLIGIBLE_GAIN
from gaintree.functions.grid import FINEST_BITS, finest_cell
from gaintree.functions.points import UNUSABLE_POINTS_MESSAGE, is_usable
from gaintree.model import ROOT, Node, Tree, node_depth, path_from_root
from gaintree.operators.metrics import CONFUSION, leaf_confusion, with_rates
from gaintree.operators.scoring import predict
from gaintree.operators.table_search import BINS_DDL, explode_value_stats
from gaintree.operators.tallies import (
    Split,
    best_split_agg,
    score_thresholds,
    class_stats_aggs,
)
from gaintree.sources.commits import SnapshotTable
from gaintree.sources.folders import PersistFn, scratch_tables
from gaintree.sources.frames import create_local_df
from gaintree.sources.trees import NODE_DDL, node_table, tree_from_rows
from gaintree.streaming.job import StreamJob
from gaintree.training.growth import split_leaf

_STEPS_DDL = "n_learned bigint, n_leaves int, depth int, " + ", ".join(
    f"{name} bigint" for name in CONFUSION
)
_HISTOGRAM_KEYS = ["node_no", "feature_index"]
_NEW_COUNT_COLUMNS = {"new_rows": "rows", "new_positives": "positives"}


@dataclass(frozen=True)
class OnlineTreeConfig:
    """Hyperparameters for online tree training."""

    max_depth: int = 8
    # A histogram has 2 ** bin_bits bins per doubling of the value, or about that many in total for a narrower range.
    bin_bits: int = 6
    # Allowed probability that a split differs from the one chosen on unlimited data (delta in the Hoeffding bound).
    risk: float = 1e-3
    # Tie threshold: two features are considered tied once their gains are known to within this many bits.
    tie_bits: float = 0.05
    # The first step ends after this many points. Each later step boundary is `step_growth` times the previous one.
    first_step_rows: int = 200
    step_growth: float = 2.0

    def step_around(self, n_learned: int) -> range:
        """Return the range of stream positions for the step that contains the next point."""
        start, end = 0, self.first_step_rows
        while end <= n_learned:
            start = end
            end = max(end + 1, round(end * self.step_growth))
        return range(start, end)

    def clear_winner(self, splits: Sequence[Split]) -> Split | None:
        """Select a leaf's split from the best split of each available feature, or return None to defer splitting."""
        ranked = sorted(
            (split for split in splits if split.divides), key=Split.merit, reverse=True
        )
        if not ranked or ranked[0].gain < NEGLIGIBLE_GAIN:
            return None
        hoeffding_bound = math.sqrt(
            math.log(1 / self.risk) / (2 * ranked[0].total.rows)
        )
        gain_diff = ranked[0].gain - (ranked[1].gain if len(ranked) > 1 else 0.0)
        return (
            ranked[0]
            if gain_diff > hoeffding_bound or hoeffding_bound < self.tie_bits
            else None
        )


class OnlineTree(StreamJob):
    """Trains on a stream of valid points with an `observed_at` column. `tree()` returns the current model."""

    def __init__(
        self, spark: SparkSession, folder: str, config: OnlineTreeConfig | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.rules = config or OnlineTreeConfig()
        self.histograms = SnapshotTable(
            spark, f"{folder}/histograms", f"node_no bigint, {BINS_DDL}"
        )
        self.nodes = SnapshotTable(spark, f"{folder}/tree", NODE_DDL)
        self.steps = SnapshotTable(spark, f"{folder}/steps", _STEPS_DDL)

    def writer(self, points: DataFrame) -> DataStreamWriter:
        return points.writeStream.foreachBatch(self._learn_batch)

    def tree(self, before_batch: float = math.inf) -> Tree:
        """Return the current tree, or the latest snapshot before the given micro-batch."""
        rows = self.nodes.read(before_batch).collect()
        return tree_from_rows(rows) if rows else Tree({ROOT: Node.voting_leaf(0, 0)})

    def result(self) -> DataFrame:
        """Return, per step, the tree size after `n_learned` points and its metrics on the next `n_scored` points."""
        steps = self.steps.read().withColumn("n_scored", sum(map(col, CONFUSION)))
        accuracy = (col("true_positive") + col("true_negative")) / col("n_scored")
        report_df = steps.select(
            "n_learned", "n_leaves", "depth", "n_scored", *CONFUSION
        )
        return with_rates(report_df).withColumn("accuracy", accuracy)

    def _learn_batch(self, points: DataFrame, batch_id: int) -> None:
        """Train on a micro-batch, starting from the state before `batch_id` so that retries are idempotent."""
        tree = self.tree(batch_id)
        histograms = self.histograms.read(batch_id)
        confusion_by_step = {
            tuple(row[:3]): row[3:] for row in self.steps.read(batch_id).collect()
        }
        with scratch_tables(self.spark, "steps") as persist:
            batch = _OrderedBatch(points, tree.nodes[ROOT].n_rows, persist)
            while (n_learned := tree.nodes[ROOT].n_rows) < batch.end:
                step = self.rules.step_around(n_learned)
                histograms = persist(
                    self._with_points(
                        histograms, batch.between(n_learned, step.stop), tree
                    )
                )
                best_splits = _collect_best_splits(histograms)
                new_counts = _get_new_counts_by_leaf(best_splits)

                step_key = step.start, len(tree.leaves), tree.depth
                previous_counts = confusion_by_step.get(step_key, [0] * len(CONFUSION))
                confusion_by_step[step_key] = list(
                    map(sum, zip(previous_counts, leaf_confusion(tree, new_counts)))
                )
                tree = _update_node_counts(tree, new_counts)
                if tree.nodes[ROOT].n_rows == step.stop:
                    tree = self._grown(tree, best_splits)
            self.histograms.publish(histograms.drop(*_NEW_COUNT_COLUMNS), batch_id)
        rows = ((*step_key, *counts) for step_key, counts in confusion_by_step.items())
        self.steps.publish(
            create_local_df(self.spark, rows, _STEPS_DDL).coalesce(1), batch_id
        )
        self.nodes.publish(node_table(self.spark, tree).coalesce(1), batch_id)

    def _with_points(
        self, histograms: DataFrame, points: DataFrame, tree: Tree
    ) -> DataFrame:
        """Merge `points` into the leaf histograms, recording their counts in `new_rows` and `new_positives`.

        A histogram's grid coarsens as its value range grows, which only ever merges whole bins.
        """
        value_stats = explode_value_stats(
            predict(points, tree), ["node_no"]
        ).withColumn("lowest", col("threshold"))
        new_stats = value_stats.withColumns(
            {name: col(source) for name, source in _NEW_COUNT_COLUMNS.items()}
        )
        existing_stats = histograms.filter(
            array_contains(array_literal(tree.leaves, "array<bigint>"), col("node_no"))
        )
        all_stats = new_stats.unionByName(
            existing_stats.withColumns(dict.fromkeys(_NEW_COUNT_COLUMNS, lit(0)))
        )

        span_bits = ceil(
            log2(finest_cell(F.max("threshold")) - finest_cell(F.min("lowest")) + 1)
        )
        shift = greatest(
            least(span_bits, lit(FINEST_BITS)) - self.rules.bin_bits, lit(0)
        ).cast("int")
        # Small enough to broadcast: one row per leaf and feature.
        grids = broadcast(all_stats.groupBy(*_HISTOGRAM_KEYS).agg(shift.alias("shift")))
        bin_index = call_function(
            "shiftright", finest_cell(col("threshold")), col("shift")
        ).alias("bin")
        bin_bounds = F.min("lowest").alias("lowest"), F.max("threshold").alias(
            "threshold"
        )
        by_bin = all_stats.join(grids, _HISTOGRAM_KEYS).groupBy(
            *_HISTOGRAM_KEYS, bin_index
        )
        return by_bin.agg(
            *bin_bounds,
            *class_stats_aggs(),
            *(F.sum(name).alias(name) for name in _NEW_COUNT_COLUMNS),
        )

    def _grown(self, tree: Tree, best_splits: Sequence[Row]) -> Tree:
        """Return the tree after updating leaf predictions and splitting the leaves that meet the split criterion."""
        splits_by_leaf = defaultdict(dict)
        for row in best_splits:
            splits_by_leaf[row.node_no][row.feature_index] = Split.of(
                row.feature_index, row.best
            )
        nodes = dict(tree.nodes)
        for leaf, splits_by_feature in splits_by_leaf.items():
            nodes[leaf] = Node.voting_leaf(nodes[leaf].n_rows, nodes[leaf].n_positive)
            candidates = [
                splits_by_feature[index]
                for index in tree.untested(leaf, splits_by_feature)
            ]
            if node_depth(leaf) < self.rules.max_depth and (
                selected_split := self.rules.clear_winner(candidates)
            ):
                nodes |= split_leaf(leaf, nodes[leaf], selected_split)
        return Tree(nodes)


class _OrderedBatch:
    """A micro-batch sorted by event time (nulls first), covering stream positions `[start, end)`."""

    def __init__(self, points: DataFrame, start: int, keep: PersistFn) -> None:
        sorted_df = points.orderBy("observed_at", xxhash64(*points.columns)).select(
            "features", "target", "weight"
        )
        position_columns = {
            "part": spark_partition_id(),
            "row": monotonically_increasing_id(),
        }
        self._points = keep(sorted_df.withColumns(position_columns))
        n_valid = count_if(is_usable() & (size("features") > 0))
        partition_stats = (
            self._points.groupBy("part")
            .agg(F.min("row"), count("*"), n_valid)
            .collect()
        )
        _, self._first_rows, row_counts, valid_counts = zip(
            (-1, -1, 0, 0), *sorted(partition_stats)
        )
        if row_counts != valid_counts:
            raise InvalidDataError(UNUSABLE_POINTS_MESSAGE)
        *self._starts, self.end = accumulate(row_counts, initial=start)

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the points at stream positions `[start, stop)`."""
        return self._points.filter(
            col("row").between(self._row_at(start), self._row_at(stop - 1))
        )

    def _row_at(self, position: int) -> int:
        partition_index = bisect_right(self._starts, position) - 1
        return (
            self._first_rows[partition_index] + position - self._starts[partition_index]
        )


def _collect_best_splits(histograms: DataFrame) -> list[Row]:
    """Collect the `best` bin edge per leaf and feature, along with the leaf's `new_rows` and `new_positives`."""
    candidates = score_thresholds(histograms, _HISTOGRAM_KEYS, bucket=None).groupBy(
        *_HISTOGRAM_KEYS
    )
    return candidates.agg(
        best_split_agg().alias("best"),
        *(F.sum(name).alias(name) for name in _NEW_COUNT_COLUMNS),
    ).collect()


def _get_new_counts_by_leaf(best_splits: Sequence[Row]) -> dict[int, tuple[int, int]]:
    """Return each leaf's new row and positive counts. They are the same for every feature, so feature 0 is used."""
    return {
        row.node_no: (row.new_rows, row.new_positives)
        for row in best_splits
        if row.feature_index == 0
    }


def _update_node_counts(tree: Tree, new_counts: dict[int, tuple[int, int]]) -> Tree:
    """Return the tree with each leaf's new row and positive counts added to every node on its path from the root."""
    nodes = dict(tree.nodes)
    for leaf, (n_rows, n_positive) in new_counts.items():
        for node_no in path_from_root(leaf):
            node = nodes[node_no]
            nodes[node_no] = node._replace(
                n_rows=node.n_rows + n_rows,
                n_positive=node.n_positive + n_positive,
                weight=None,
            )
    return Tree(nodes)
