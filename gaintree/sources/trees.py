"""Read and write trees as node tables (one row per node) or nested JSON documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    inline,
    inline_outer,
    isnull,
    least,
    length,
    lit,
    raise_error,
    repeat,
    rtrim,
    sort_array,
    struct,
    when,
)

from gaintree.errors import InvalidDataError, TooLargeError, TreeNotFoundError
from gaintree.functions.tree_json import flatten_tree_json, simplify_tree_json
from gaintree.model import Node, Tree
from gaintree.sources.folders import store
from gaintree.sources.frames import collect_at_most, create_local_df, spread

NODE_DDL = (
    "node_no bigint, is_leaf boolean, feature_index int, threshold double, leaf_value int,"
    " n_rows bigint, n_positive bigint, weight double, gain double"
)

# Loaded trees are serialized with every scoring job. At this limit, the payload is about 20 MB.
MAX_LOADED_NODES = 1_000_000


def node_table(spark: SparkSession, tree: Tree) -> DataFrame:
    """Convert a tree to a DataFrame with one row per node."""
    return create_local_df(
        spark,
        ((node_no, *node) for node_no, node in sorted(tree.nodes.items())),
        NODE_DDL,
    )


def forest_to_df(
    spark: SparkSession, trees: Mapping, key_ddl: str = "tree_name string"
) -> DataFrame:
    """Convert a mapping of trees to a DataFrame with one row per node and a tree key column."""
    rows = (
        (key, node_no, *node)
        for key, tree in trees.items()
        for node_no, node in sorted(tree.nodes.items())
    )
    return create_local_df(spark, rows, f"{key_ddl}, {NODE_DDL}")


def tree_from_rows(rows: Iterable[Row]) -> Tree:
    """Build a tree from node table rows. The training statistics columns are optional."""
    records = (row.asDict() for row in rows)
    return Tree(
        {record["node_no"]: Node(*map(record.get, Node._fields)) for record in records}
    )


def collect_tree(nodes: DataFrame) -> Tree:
    """Collect a node table containing a single tree to the driver."""
    return tree_from_rows(
        collect_at_most(nodes, MAX_LOADED_NODES, "tree nodes to load")
    )


def load_trees(nodes: DataFrame) -> dict[str, Tree]:
    """Load all trees from a node table, keyed by `tree_name`."""
    rows_by_name = defaultdict(list)
    for row in collect_at_most(nodes, MAX_LOADED_NODES, "tree nodes to load"):
        rows_by_name[row.tree_name].append(row)
    return {name: tree_from_rows(rows_by_name[name]) for name in sorted(rows_by_name)}


def load_tree(nodes: DataFrame, name: str) -> Tree:
    """Load the tree with the given `tree_name` from a node table."""
    trees = load_trees(nodes.filter(col("tree_name") == name))
    if name not in trees:
        raise TreeNotFoundError(f"the node table holds no tree named {name!r}")
    return trees[name]


def save_tree(spark: SparkSession, tree: Tree, name: str, folder: str) -> DataFrame:
    """Write a tree to a new node table and return that table."""
    return store(forest_to_df(spark, {name: tree}).coalesce(1), folder)


def write_tree_json(spark: SparkSession, tree: Tree, folder: str) -> None:
    """Write a tree as JSON to a single text file in a new directory."""
    create_local_df(spark, [(tree.to_json(),)], "document string").coalesce(
        1
    ).write.text(folder)


def read_tree_json(spark: SparkSession, path: str) -> Tree:
    """Read a tree from a JSON file, or from a directory containing exactly one."""
    documents = spark.read.text(path, wholetext=True).take(2)
    if len(documents) != 1:
        raise InvalidDataError(f"expected exactly one tree document in {path}")
    return Tree.from_json(documents[0].value)


def tree_documents(nodes: DataFrame, key: str, max_depth: int) -> DataFrame:
    """Serialize each tree in a node table to a `(key, tree_json)` row. No tree may exceed `max_depth`.

    Each node is rendered as a JSON fragment, and the fragments are concatenated in depth-first order.
    """
    if 2 ** (max_depth + 1) > MAX_LOADED_NODES:
        raise TooLargeError(
            f"trees {max_depth} splits deep may be too large for one document each"
        )
    # The bits of `node_no` encode the path from the root. A leaf closes one split object per trailing right branch.
    path = F.bin("node_no")
    trailing_ones = length(path) - length(rtrim(path, lit("1")))
    closing_braces = repeat(lit("}"), least(trailing_ones, length(path) - 1))
    prefix = (
        when(path == "1", "")
        .when(path.endswith("0"), '"left_child":')
        .otherwise(',"right_child":')
    )
    body = (
        when(
            length(path) > max_depth + 1,
            raise_error(f"a tree is more than {max_depth} splits deep"),
        )
        .when(
            col("is_leaf"),
            format_string('{"value":%s}%s', "leaf_value", closing_braces),
        )
        .otherwise(
            format_string(
                '{"feature_index":%s,"feature_threshold":%s,',
                "feature_index",
                "threshold",
            )
        )
    )
    fragments = sort_array(
        collect_list(struct(path, concat(prefix, body).alias("text")))
    )
    return nodes.groupBy(key).agg(array_join(fragments["text"], "").alias("tree_json"))


class DocumentResults(NamedTuple):
    """Output rows for valid documents, and quarantined invalid documents with their `error`."""

    accepted: DataFrame
    quarantine: DataFrame


def parse_document_nodes(documents: DataFrame) -> DataFrame:
    """Parse `(tree_id, tree_json)` rows into node rows, skipping invalid documents."""
    return spread(documents).select(
        "tree_id", inline(flatten_tree_json("tree_json")["nodes"])
    )


def import_tree_documents(documents: DataFrame, folder: str) -> DocumentResults:
    """Import `(tree_id, tree_json)` rows into a single node table at `<folder>/status=accepted`.

    Invalid documents produce no nodes and are written to `<folder>/status=quarantined` with their error.
    """
    parsed_df = spread(documents).select(
        "tree_id", "tree_json", flatten_tree_json("tree_json").alias("tree")
    )
    invalid_json = when(col("tree.error").isNotNull(), col("tree_json")).alias(
        "tree_json"
    )
    exploded_df = parsed_df.select(
        "tree_id", inline_outer("tree.nodes"), invalid_json, "tree.error"
    )
    nodes, invalid_df = _write_by_status(exploded_df, folder)
    return DocumentResults(
        nodes.drop("tree_json"), invalid_df.select("tree_id", "tree_json", "error")
    )


def simplify_tree_documents(documents: DataFrame, folder: str) -> DocumentResults:
    """Remove redundant splits from each `tree_json`, preserving predictions, and write to `<folder>/status=accepted`.

    Invalid documents are written unchanged to `<folder>/status=quarantined` with their error.
    """
    simplified_df = spread(documents).withColumn(
        "_tree", simplify_tree_json("tree_json")
    )
    columns = {
        "tree_json": coalesce("_tree.text", "tree_json"),
        "error": col("_tree.error"),
    }
    return _write_by_status(simplified_df.withColumns(columns).drop("_tree"), folder)


def _write_by_status(rows: DataFrame, folder: str) -> DocumentResults:
    status = when(isnull("error"), "accepted").otherwise("quarantined")
    stored_df = store(rows.withColumn("status", status), folder, "status")
    is_accepted = col("status") == "accepted"
    return DocumentResults(
        stored_df.filter(is_accepted).drop("status", "error"),
        stored_df.filter(~is_accepted).drop("status"),
    )
