"""Trees over the named columns of an ordinary table: numbers, times and texts.

Numbers and times compare as doubles, and texts by code point. A saved model is a node table that also holds the
names and types of its columns, and the thresholds on texts as texts, so classifying needs no training row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    lit,
    struct,
    timestamp_diff,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from gaintree.errors import InvalidDataError
from gaintree.functions.arrays import count_below, literal
from gaintree.model import Tree
from gaintree.operators.joins import lookup_join
from gaintree.operators.points import training_set
from gaintree.operators.running import distinct_ranks
from gaintree.operators.scoring import predict
from gaintree.sources.folders import materialize, store
from gaintree.sources.trees import load_tree

_KINDS = {
    "number": (NumericType, BooleanType),
    "time": (DateType, TimestampType, TimestampNTZType),
    "text": (StringType,),
}


class ColumnEncoding:
    """Turns some columns of a table into features. A text becomes its rank among all texts in those columns."""

    def __init__(self, table: DataFrame, features: Sequence[str]) -> None:
        self._table = table
        self._fields = [_field(table, name) for name in features]
        texts = [_comparable(field) for field in self._fields if _kind(field) == "text"]
        values = table.select(
            explode(array(*texts).cast("array<string>")).alias("text")
        ).dropna()
        self._ranks = (
            materialize(distinct_ranks(values, "text"), "text-ranks") if texts else None
        )

    def points(
        self, target: Column | str, weight: Column | str | None = None
    ) -> DataFrame:
        """The table as labeled points. A null stays a null feature, which makes its point unusable."""
        values = {
            f"value_{index}": _comparable(field)
            for index, field in enumerate(self._fields)
        }
        labels = {"target": target, "weight": lit(1) if weight is None else weight}
        rows = self._table.select(*values.values(), *labels.values()).toDF(
            *values, *labels
        )
        for name, field in zip(values, self._fields):
            if _kind(field) == "text":
                ranked = lookup_join(
                    rows,
                    self._ranks.withColumnRenamed("text", name),
                    name,
                    self._ranks.count(),
                )
                rows = ranked.drop(name).withColumnRenamed("rank", name)
        return training_set(rows, list(values), "target", "weight")

    def save(self, nodes: DataFrame, name: str, folder: str) -> DataFrame:
        """Write the nodes of a tree that was grown from `points` to a new node table, and return that table."""
        columns = [
            {"name": field.name, "type": field.dataType.simpleString()}
            for field in self._fields
        ]
        described = literal(columns, "array<struct<name:string,type:string>>").alias(
            "feature_columns"
        )
        if self._ranks is None:
            nodes = nodes.withColumn("threshold_text", lit(None).cast("string"))
        else:
            is_text = get(
                lit([_kind(field) == "text" for field in self._fields]), "feature_index"
            )
            nodes = nodes.withColumn(
                "rank", when(is_text, col("threshold").cast("long"))
            )
            nodes = nodes.join(
                self._ranks.withColumnRenamed("text", "threshold_text"), "rank", "left"
            ).drop("rank")
        return store(nodes.select(lit(name).alias("tree_name"), "*", described), folder)


@dataclass(frozen=True)
class ColumnTree:
    """A loaded model. A split on a text column has as its threshold a position in that column's `texts`."""

    tree: Tree
    fields: Sequence[StructField]
    texts: Sequence[Sequence[str]]

    @classmethod
    def load(
        cls, nodes: DataFrame, name: str, columns: Sequence[str] | None = None
    ) -> ColumnTree:
        """Read a model that `ColumnEncoding.save` wrote. `columns` replace the saved names.

        With `columns`, any other stored tree can be read too, as a model of numbers.
        """
        tree = load_tree(nodes, name)
        own = nodes.filter(col("tree_name") == name)
        if "feature_columns" not in nodes.columns:
            if not columns:
                raise InvalidDataError(
                    f"the tree {name!r} was saved without column names, so they must be given"
                )
            return cls(
                tree,
                [StructField(column, DoubleType()) for column in columns],
                [()] * len(columns),
            )
        names, types = zip(*own.first().feature_columns)
        if len(columns or names) != len(names):
            raise InvalidDataError(
                f"the tree {name!r} needs {len(names)} columns, in place of {list(names)}"
            )
        fields = list(map(StructField, columns or names, map(DataType.fromDDL, types)))
        cuts = dict(own.select("node_no", "threshold_text").dropna().collect())
        texts = [[] for _ in fields]
        renumbered = dict(tree.nodes)
        for no in sorted(cuts, key=cuts.get):
            ascending = texts[tree.nodes[no].feature_index]
            renumbered[no] = tree.nodes[no]._replace(threshold=float(len(ascending)))
            ascending.append(cuts[no])
        return cls(Tree(renumbered), fields, texts)

    def classify(self, table: DataFrame, keys: Sequence[str]) -> DataFrame:
        """The `keys` of every row, its leaf `node_no` and its `prediction`. Null and NaN go left.

        Raises `InvalidDataError` if the table lacks a column of the model, or holds another kind of value in it.
        """
        features = []
        for trained, texts in zip(self.fields, self.texts):
            field = _field(table, trained.name)
            if _kind(field) != _kind(trained):
                raise InvalidDataError(
                    f"column {field.name!r} must hold a {_kind(trained)}, not a {_kind(field)}"
                )
            value = _comparable(field)
            ordinal = (
                count_below(literal(texts, "array<string>"), value, len(texts))
                if texts
                else lit(0)
            )
            features.append(
                (ordinal if _kind(field) == "text" else value).cast("double")
            )
        key = struct(*(_column(_field(table, name)) for name in keys)).alias("key")
        scored = predict(
            table.select(key, array(*features).alias("features")), self.tree
        )
        return scored.select("key.*", "node_no", "prediction")


def _field(table: DataFrame, name: str) -> StructField:
    if name not in table.columns:
        raise InvalidDataError(
            f"the table has no column {name!r}; it has {table.columns}"
        )
    return table.schema[name]


def _column(field: StructField) -> Column:
    return col(f"`{field.name.replace('`', '``')}`")


def _kind(field: StructField) -> str:
    for kind, types in _KINDS.items():
        if isinstance(field.dataType, types):
            return kind
    raise InvalidDataError(
        f"column {field.name!r} of type {field.dataType.simpleString()} cannot be a feature"
    )


def _comparable(field: StructField) -> Column:
    """A column's values, with times as microseconds since 1970 whatever the session's zone."""
    if isinstance(field.dataType, TimestampType):
        return unix_micros(_column(field))
    if _kind(field) == "time":
        epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        return timestamp_diff(
            "MICROSECOND", epoch, _column(field).cast("timestamp_ntz")
        )
    return _column(field)
