import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gaintree import InvalidDataError, Node, Tree
from gaintree.model import Turn

STUMP = Tree.split(0, 0, -1, 1)

trees = st.recursive(
    st.integers(-1, 1).map(Tree.leaf),
    lambda children: st.builds(
        Tree.split,
        st.integers(0, 99),
        st.floats(allow_nan=False, allow_infinity=False),
        children,
        children,
    ),
    max_leaves=30,
)


def test_leaf_to_dict_contains_only_value():
    assert Tree.leaf(-1).to_dict() == {"value": -1}


def test_split_to_dict_preserves_fields():
    assert STUMP.to_dict() == {
        "feature_index": 0,
        "feature_threshold": 0,
        "left_child": {"value": -1},
        "right_child": {"value": 1},
    }


def test_nodes_use_binary_heap_numbering():
    tree = Tree.split(3, 1.5, 0, Tree.split(1, 2, STUMP, 1))
    assert (tree.splits, tree.leaves, tree.depth) == ([1, 3, 6], [2, 7, 12, 13], 3)
    assert tree.path(13) == (Turn(3, 1.5, True), Turn(1, 2, False), Turn(0, 0, True))
    assert tree.untested(6, range(5)) == [0, 2, 4]


def test_json_has_sorted_keys_and_two_space_indent():
    assert STUMP.to_json().splitlines()[:5] == [
        "{",
        '  "feature_index": 0,',
        '  "feature_threshold": 0.0,',
        '  "left_child": {',
        '    "value": -1',
    ]


@given(trees)
def test_json_round_trip(tree):
    assert Tree.from_json(tree.to_json()) == tree


@pytest.mark.parametrize("numbers", [[], [2], [1, 2, 3]])
def test_rejects_invalid_tree_structure(numbers):
    with pytest.raises(InvalidDataError, match="not whole"):
        Tree(dict.fromkeys(numbers, Node(is_leaf=True, leaf_value=0)))


def make_chain_tree_json(depth):
    node = {"value": 1}
    for _ in range(depth):
        node = STUMP.to_dict() | {"right_child": node}
    return json.dumps(node)


def test_from_json_accepts_max_depth_of_62():
    assert max(Tree.from_json(make_chain_tree_json(62)).nodes) == 2**63 - 1


def test_from_json_ignores_extra_keys():
    assert (
        Tree.from_json(json.dumps(STUMP.to_dict() | {"note": "x", "value": "high"}))
        == STUMP
    )
    assert Tree.from_json(json.dumps(STUMP.to_dict() | {"value": 4})) == Tree.leaf(4)


# These documents are intentionally invalid.
@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "[1]",
        '{"value": 1',
        '{"value": 1} x',
        '{"value": true}',
        '{"value": 1.5}',
        '{"value": 2147483648}',
        "[" * 100_000,
        make_chain_tree_json(63),
        json.dumps(STUMP.to_dict() | {"feature_threshold": "1"}),
        json.dumps(STUMP.to_dict() | {"feature_threshold": float("nan")}),
        json.dumps(STUMP.to_dict() | {"feature_index": -1}),
        json.dumps(STUMP.to_dict() | {"right_child": None}),
    ],
    ids=range(14),
)
def test_from_json_rejects_invalid_documents(text):
    with pytest.raises(InvalidDataError, match="invalid tree document"):
        Tree.from_json(text)
