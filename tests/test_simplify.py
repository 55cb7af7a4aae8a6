import json
from itertools import product
from math import nan

from hypothesis import given, settings
from hypothesis import strategies as st

from gaintree import InvalidDataError, Tree
from gaintree.functions.tree_json import simplify_document
from gaintree.plans import scoring
from tests import brute_force
from tests.helpers import assert_rows, collect_rows

trees = st.recursive(
    st.integers(0, 1).map(Tree.leaf),
    lambda children: st.builds(
        Tree.split,
        st.integers(0, 1),
        st.sampled_from([-0.0, 0.0, 1.0, 2.0]),
        children,
        children,
    ),
    max_leaves=25,
)


def remove_unreachable_branches(tree, path=()):
    if "value" in tree:
        return tree
    index = tree["feature_index"]
    threshold = tree["feature_threshold"]
    for ancestor_index, bound, side in path:
        if ancestor_index == index and (
            bound <= threshold if side == "left_child" else bound >= threshold
        ):
            return remove_unreachable_branches(tree[side], path)
    sides = "left_child", "right_child"
    return tree | {
        side: remove_unreachable_branches(tree[side], (*path, (index, threshold, side)))
        for side in sides
    }


def collapse_identical_branches(tree):
    if "value" in tree:
        return tree
    left = collapse_identical_branches(tree["left_child"])
    right = collapse_identical_branches(tree["right_child"])
    return left if left == right else tree | {"left_child": left, "right_child": right}


@settings(deadline=None, max_examples=300)
@given(trees)
def test_simplify_preserves_predictions_and_is_idempotent(tree):
    simplified = simplify_document(tree.to_json())
    assert json.loads(simplified) == collapse_identical_branches(
        remove_unreachable_branches(tree.to_dict())
    )
    assert simplify_document(simplified) == simplified
    for features in product([None, nan, -1.0, 0.0, 1.0, 1.5, 3.0], repeat=2):
        assert (
            brute_force.route(json.loads(simplified), features)[1]
            == brute_force.route(tree.to_dict(), features)[1]
        )


def test_simplify_emits_valid_json_when_threshold_overflows_double():
    document = Tree.split(0, -123, 0, 1).to_json().replace("123.0", "1e400")
    assert Tree.from_json(simplify_document(document)) == Tree.from_json(document)


def test_simplify_job_rewrites_valid_and_quarantines_invalid_documents(
    spark, data_dir, tmp_path
):
    nodes, valid, invalid = [], [], []
    for *fields, document in collect_rows(
        spark.read.parquet(str(data_dir / "sf0.01" / "tree_documents.parquet"))
    ):
        try:
            simplified = collapse_identical_branches(
                remove_unreachable_branches(Tree.from_json(document).to_dict())
            )
        except InvalidDataError:
            invalid.append((*fields, document))
        else:
            valid.append((*fields, simplified))
            nodes += [
                (fields[0], node_no, *node[1:4])
                for node_no, node in Tree.from_json(
                    json.dumps(simplified)
                ).nodes.items()
            ]

    assert_rows(
        scoring.simplify_tree_documents(
            spark, str(data_dir / "sf0.01"), f"{tmp_path}/out"
        ),
        nodes,
        tolerance=0,
    )
    written_rows = sorted(
        collect_rows(
            spark.read.parquet(f"{tmp_path}/out/status=accepted").drop("error")
        )
    )
    assert [
        (*fields, json.loads(document)) for *fields, document in written_rows
    ] == sorted(valid)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/status=quarantined").drop("error"), invalid
    )
