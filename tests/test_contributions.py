import math
from functools import cache
from itertools import combinations

import pytest

from gaintree import Node, Tree
from gaintree.operators.contributions import feature_contributions
from gaintree.sources.frames import create_local_df
from tests import brute_force
from tests.helpers import assert_rows

FEATURE_VECTORS = [
    None,
    [],
    [math.nan] * 7,
    [math.inf] * 7,
    *(features for features, _, _ in brute_force.random_points(25, 26)),
]

_TWO_LEVEL_TREE = Tree.split(
    1, 0, Tree.split(2, 25, 1, 0), Tree.split(3, 0, 1, Tree.leaf(None))
)

TREES = {
    "repeated and absent features": brute_force.random_tree(5, seed=27),
    "a branch without background": Tree.split(
        0, 1e300, 0, Tree.split(1, 0, 1, Tree.split(2, 0, 0, 1))
    ),
    "null tests": Tree(
        {**_TWO_LEVEL_TREE.nodes, 2: Node(False, None, 25.0), 3: Node(False, 3, None)}
    ),
    "never positive": Tree.split(1, 0, 0, -1),
    "a lone leaf": Tree.leaf(1),
}


def reference_shapley_values(tree, features, background):
    def route_to_child(node_no, values):
        stump = tree.to_dict(node_no) | {
            "left_child": {"value": 2 * node_no},
            "right_child": {"value": 2 * node_no + 1},
        }
        return brute_force.route(stump, values)[1]

    @cache
    def get_node_rows(node_no):
        return (
            background
            if node_no == 1
            else [
                values
                for values in get_node_rows(node_no // 2)
                if route_to_child(node_no // 2, values) == node_no
            ]
        )

    @cache
    def evaluate_coalition(coalition, node_no=1):
        node = tree.nodes[node_no]
        if node.is_leaf:
            return float(node.leaf_value == 1)
        if node.feature_index in coalition:
            return evaluate_coalition(coalition, route_to_child(node_no, features))
        if not get_node_rows(node_no):
            return evaluate_coalition(coalition, 2 * node_no)
        return sum(
            len(get_node_rows(child)) * evaluate_coalition(coalition, child)
            for child in (2 * node_no, 2 * node_no + 1)
        ) / len(get_node_rows(node_no))

    split_features = {tree.nodes[node_no].feature_index for node_no in tree.splits} - {
        None
    }
    for feature in split_features:
        coalitions = (
            frozenset(subset)
            for size in range(len(split_features))
            for subset in combinations(split_features - {feature}, size)
        )
        marginals = (
            (
                evaluate_coalition(coalition | {feature})
                - evaluate_coalition(coalition),
                math.comb(len(split_features) - 1, len(coalition)),
            )
            for coalition in coalitions
        )
        yield feature, sum(
            marginal / n_same_size for marginal, n_same_size in marginals
        ) / len(split_features), evaluate_coalition(frozenset())


@pytest.mark.parametrize("name", TREES)
def test_contributions_match_reference_shapley_values(spark, name):
    background = FEATURE_VECTORS[4:] * 2 + FEATURE_VECTORS[:2]
    input_df, background_df = (
        create_local_df(spark, enumerate(vectors), "id int, features array<double>")
        for vectors in (FEATURE_VECTORS, background)
    )
    shapley_values = (
        reference_shapley_values(TREES[name], features, background)
        for features in FEATURE_VECTORS
    )
    expected = [
        (row_id, *row)
        for row_id, contributions in enumerate(shapley_values)
        for row in contributions
    ]
    assert_rows(feature_contributions(input_df, TREES[name], background_df), expected)
