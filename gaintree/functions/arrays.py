"""Lookups in small constant arrays."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    explode,
    from_json,
    get,
    lit,
    transform,
    when,
)


def array_literal(values: list, ddl: str) -> Column:
    """Build an array literal of type `ddl`. Pass structs as dicts.

    The array is sent to the JVM as a single JSON string, which Catalyst constant-folds. Generated code holds
    a reference to it, so plans that differ only in these arrays share their compiled code.
    """
    return from_json(lit(json.dumps(values)), ddl)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it multiple times."""
    return transform(array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` so it can be selected and then filtered on without Spark recomputing it for the filter."""
    return explode(array(value))


def count_below(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements less than `value` in an ascending array using binary search. Return 0 for a null array."""
    strides = array_literal(
        [1 << bit for bit in reversed(range(max_length.bit_length()))], "array<int>"
    )

    def binary_search(target: Column) -> Column:
        def advance(n: Column, stride: Column) -> Column:
            return when(
                get(sorted_array, n + stride - 1) < target, n + stride
            ).otherwise(n)

        return aggregate(strides, lit(0), advance)

    return let(value, binary_search)
