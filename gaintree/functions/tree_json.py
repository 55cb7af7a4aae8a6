"""Flatten and simplify nested JSON trees.

A leaf is `{"value": integer}`. A split is `{"feature_index": integer >= 0, "feature_threshold": number,
"left_child": node, "right_child": node}`. Other keys are ignored. Spark schemas cannot be recursive, so
documents are parsed in Python, one Arrow batch at a time.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Node n has children 2n and 2n + 1, and node numbers must fit in a 64-bit integer.
MAX_DEPTH = 62

_FLAT_TREE_DDL = (
    "struct<nodes:array<struct<node_no:bigint,depth:int,is_leaf:boolean,feature_index:int,threshold:double,"
    "leaf_value:int>>,error:string>"
)
_NODE_TYPE = pa.struct(
    {
        "node_no": pa.int64(),
        "depth": pa.int32(),
        "is_leaf": pa.bool_(),
        "feature_index": pa.int32(),
        "threshold": pa.float64(),
        "leaf_value": pa.int32(),
    }
)
_FLAT_TREE_TYPE = pa.struct({"nodes": pa.list_(_NODE_TYPE), "error": pa.string()})


def _is_int32(value: object) -> bool:
    return type(value) is int and -(2**31) <= value < 2**31


def _nearest_double(number: int | float) -> float:
    try:
        return float(number)
    except OverflowError:
        return math.inf if number > 0 else -math.inf


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON value")


def flatten_document(text: str | None) -> list[tuple]:
    """Return a document's nodes in breadth-first order, or raise a descriptive ValueError if it is invalid.

    Each node is `(node_no, depth, is_leaf, feature_index, threshold, leaf_value)`.
    """
    if text is None:
        raise ValueError("the document is null")
    try:
        queue = [(1, 0, json.loads(text, parse_constant=_reject_constant))]
    except (ValueError, RecursionError) as error:
        raise ValueError(f"not JSON: {error}") from error

    nodes = []
    for node_no, depth, node in queue:
        if type(node) is not dict:
            raise ValueError(f"node {node_no} is missing or not an object")
        if _is_int32(node.get("value")):
            nodes.append((node_no, depth, True, None, None, node["value"]))
            continue
        index = node.get("feature_index")
        threshold = node.get("feature_threshold")
        if not _is_int32(index) or index < 0:
            raise ValueError(
                f"node {node_no} has neither a valid value nor a valid feature_index"
            )
        if type(threshold) not in (int, float):
            raise ValueError(f"node {node_no} has no numeric feature_threshold")
        if depth == MAX_DEPTH:
            raise ValueError(f"the tree is more than {MAX_DEPTH} splits deep")
        nodes.append((node_no, depth, False, index, _nearest_double(threshold), None))
        queue.append((2 * node_no, depth + 1, node.get("left_child")))
        queue.append((2 * node_no + 1, depth + 1, node.get("right_child")))
    return nodes


def simplify_document(text: str | None) -> str:
    """Prune redundant splits without changing predictions. Raises the same ValueError as `flatten_document`.

    A split is redundant if its ancestors already determine its outcome, or if its simplified subtrees are identical.
    """
    nodes = {node_no: fields for node_no, _, *fields in flatten_document(text)}

    def simplify_node(
        node_no: int, lower_bounds: dict[int, float], upper_bounds: dict[int, float]
    ) -> str:
        is_leaf, index, threshold, value = nodes[node_no]
        if is_leaf:
            return f'{{"value":{value}}}'
        if index in upper_bounds and upper_bounds[index] <= threshold:
            return simplify_node(2 * node_no, lower_bounds, upper_bounds)
        if index in lower_bounds and lower_bounds[index] >= threshold:
            return simplify_node(2 * node_no + 1, lower_bounds, upper_bounds)
        left = simplify_node(
            2 * node_no, lower_bounds, upper_bounds | {index: threshold}
        )
        right = simplify_node(
            2 * node_no + 1, lower_bounds | {index: threshold}, upper_bounds
        )
        # Normalize thresholds so equal subtrees serialize identically. JSON has no infinity, so rely on 1e999 overflowing.
        split_json = f'"feature_index":{index},"feature_threshold":{repr(threshold + 0.0).replace("inf", "1e999")}'
        return (
            left
            if left == right
            else f'{{{split_json},"left_child":{left},"right_child":{right}}}'
        )

    return simplify_node(1, {}, {})


def _convert_with_errors(
    convert: Callable[[str | None], object], texts: pa.Array
) -> Iterator[tuple]:
    for text in texts.to_pylist():
        try:
            yield convert(text), None
        except ValueError as error:
            yield None, str(error)


def _flatten_batch(texts: pa.Array) -> pa.Array:
    return pa.array(_convert_with_errors(flatten_document, texts), _FLAT_TREE_TYPE)


def _simplify_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        _convert_with_errors(simplify_document, texts),
        pa.struct({"text": pa.string(), "error": pa.string()}),
    )


def flatten_tree_json(document: Column | str) -> Column:
    """Return a struct with the flattened `nodes` of a valid document, or the `error` for an invalid one."""
    return arrow_udf(_flatten_batch, _FLAT_TREE_DDL)(document)


def simplify_tree_json(document: Column | str) -> Column:
    """Return a struct with the simplified `text` of a valid document, or the `error` for an invalid one."""
    return arrow_udf(_simplify_batch, "text string, error string")(document)
