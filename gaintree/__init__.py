"""Exact entropy decision trees on Spark: training, scoring, evaluation and monitoring.

The most commonly used operators are re-exported here. See the subpackages for the rest, and `gaintree.plans` for
predefined jobs over the standard tables.
"""

from gaintree.errors import (
    GainTreeError,
    InvalidDataError,
    TooLargeError,
    TreeNotFoundError,
)
from gaintree.model import Node, Tree
from gaintree.operators.best_splits import best_split, best_threshold
from gaintree.operators.candidates import (
    information_gain,
    split_candidates,
    split_entropy,
)
from gaintree.operators.inspection import describe_tree
from gaintree.operators.points import (
    feature_values,
    split_rows,
    training_set,
    usable_points,
    validate_points,
)
from gaintree.operators.scoring import predict
from gaintree.operators.statistics import (
    class_weights,
    dataset_summary,
    entropy,
    majority_label,
    weighted_group_entropy,
)
from gaintree.session import build_session
from gaintree.sources.trees import (
    load_tree,
    node_table,
    read_tree_json,
    save_tree,
    write_tree_json,
)
from gaintree.training.growth import fit_tree, grow_tree

__all__ = [
    "GainTreeError",
    "InvalidDataError",
    "Node",
    "TooLargeError",
    "Tree",
    "TreeNotFoundError",
    "best_split",
    "best_threshold",
    "build_session",
    "class_weights",
    "dataset_summary",
    "describe_tree",
    "entropy",
    "feature_values",
    "fit_tree",
    "grow_tree",
    "information_gain",
    "load_tree",
    "majority_label",
    "node_table",
    "predict",
    "read_tree_json",
    "save_tree",
    "split_candidates",
    "split_entropy",
    "split_rows",
    "training_set",
    "usable_points",
    "validate_points",
    "weighted_group_entropy",
    "write_tree_json",
]
