"""Skew-resistant lookup and as-of joins. Both match join keys with null-safe equality."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    last,
    lead,
    lit,
    max_by,
    ntile,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from gaintree.functions.arrays import count_below
from gaintree.sources.folders import materialize

# About 100 MB when broadcast, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 1_000_000

# Target number of rows per task for a single key.
ROWS_PER_SLICE = 50_000

# Beyond these limits, which far exceed a cluster's core count, slices grow in size instead of in number.
_MAX_SALTS = 1_000_000
_MAX_SLICES = 50_000

_SAMPLED_ROWS_PER_SLICE = 30


def can_broadcast(n_rows: int) -> bool:
    """Return whether a narrow table with `n_rows` rows is small enough to broadcast."""
    return n_rows <= MAX_BROADCAST_ROWS


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, lookup_size: int
) -> DataFrame:
    """Left-join a narrow lookup table with `lookup_size` rows, one per join key.

    A small lookup table is broadcast. Otherwise, each hot key is salted in proportion to its row count, and only
    the lookup rows for those keys are replicated.
    """
    if can_broadcast(lookup_size):
        return _left_join(rows, broadcast(lookup_df), [key])

    hot_keys = materialize(
        rows.groupBy(key).count().filter(col("count") > ROWS_PER_SLICE), "hot-keys"
    )
    slice_size = max(
        ROWS_PER_SLICE, (hot_keys.agg(F.sum("count")).first()[0] or 0) / _MAX_SALTS
    )
    # Salt every key that exceeds the slice size. There are at most _MAX_SALTS such keys.
    salt_counts = hot_keys.filter(col("count") > slice_size).select(
        key, ceil(col("count") / slice_size).alias("_salts")
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = _left_join(df, broadcast(salt_counts), [key]).fillna(
            1, ["_salts"]
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_salts")

    # Include the partition ID in the hash so that even exact duplicates are spread across salts.
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_salt = pmod(xxhash64(spark_partition_id(), *hashable_cols), "_salts")
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    return _left_join(
        add_salt(rows, row_salt), add_salt(lookup_df, all_salts), [key, "_salt"]
    ).drop("_salt")


def _left_join(rows: DataFrame, lookup_df: DataFrame, keys: list[str]) -> DataFrame:
    key_aliases = {key: f"_their_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop(*key_aliases.values())


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: str, order: str, value: str
) -> DataFrame:
    """Add `value` from the latest version with the same key that precedes each row in `order`, or null if none.

    A version must not tie in `order` with a row or another version. Both inputs are read more than once.

    Rows and versions are unioned into one timeline per key, and a window forward-fills the values. The union is
    range-partitioned by key and order into evenly sized slices, each starting with a copy of the version in effect
    at that point, so neither a hot key nor a hot timestamp ends up in a single task.
    """
    versions = versions.select(key, order, value)
    timeline = rows.withColumn("_is_row", lit(True)).unionByName(
        versions, allowMissingColumns=True
    )
    sort_key, key_upper_bound = (
        struct(key, lit(is_end).alias("is_end"), order) for is_end in (False, True)
    )

    if partitioner := _build_range_partitioner(
        timeline.select(sort_key.alias("place"))
    ):
        sliced_versions = versions.withColumns(
            {"_slice": partitioner(sort_key), "_last": partitioner(key_upper_bound)}
        )
        seed_versions = _forward_fill_versions(sliced_versions, key, order, value)
        timeline = timeline.withColumn("_slice", partitioner(sort_key)).unionByName(
            seed_versions, allowMissingColumns=True
        )
    else:
        timeline = timeline.withColumn("_slice", lit(0))

    fill_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = timeline.withColumn(
        value, last(value, ignorenulls=True).over(fill_window)
    )
    return filled_df.filter("_is_row").select(*rows.columns, value)


def _build_range_partitioner(sort_keys: DataFrame) -> Callable[[Column], Column] | None:
    """Return a function that maps a sort key (`place`) to one of several similarly sized ranges, or None if one suffices."""
    n_rows = sort_keys.count()
    n_slices = min(math.ceil(n_rows / ROWS_PER_SLICE), _MAX_SLICES)
    if n_slices <= 1:
        return None
    sample = sort_keys.sample(
        min(1.0, n_slices * _SAMPLED_ROWS_PER_SLICE / n_rows), seed=0
    )
    tiles = sample.withColumn("tile", ntile(n_slices).over(Window.orderBy("place")))
    upper_bounds = (
        tiles.filter(col("tile") < n_slices)
        .groupBy("tile")
        .agg(F.max("place").alias("place"))
    )
    sorted_bounds = upper_bounds.agg(sort_array(collect_list("place")).alias("cuts"))
    boundaries = from_json(
        lit(sorted_bounds.select(to_json("cuts")).first()[0]),
        sorted_bounds.schema["cuts"].dataType,
    )
    return lambda sort_key: count_below(boundaries, sort_key, n_slices)


def _forward_fill_versions(
    versions: DataFrame, key: str, order: str, value: str
) -> DataFrame:
    """Replicate each key's latest version per slice into the later slices that start while it is still in effect."""
    latest_versions = (
        versions.filter(col("_slice") < col("_last"))
        .groupBy(key, "_slice", "_last")
        .agg(F.max(order).alias(order), max_by(value, order).alias(value))
    )
    end_slice = coalesce(
        lead("_slice").over(Window.partitionBy(key).orderBy("_slice")), col("_last")
    )
    with_target_slices = latest_versions.withColumn(
        "_slices", sequence(col("_slice") + 1, end_slice)
    )
    return with_target_slices.select(
        key, order, value, explode("_slices").alias("_slice")
    )
