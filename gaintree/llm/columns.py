"""Text column expressions, and helpers that pack input columns into a struct to avoid column name collisions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    row_number,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def row_key(*content_cols: str) -> Column:
    """Build a compact join key from `doc_id` and a content hash, so it also works for duplicate or null ids."""
    return struct(
        "doc_id", xxhash64(*content_cols, *map(isnull, content_cols)).alias("content")
    )


def pack_rows(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all input columns into a `row` struct and add `extra_cols` alongside it."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def deduplicate_by_key(rows: DataFrame, key: str, *order: Column) -> DataFrame:
    """Keep the first packed row per `key`, sorted by `order`. A row hash breaks ties deterministically.

    Spark also applies the window group limit before the shuffle, so each task emits at most one row per key.
    """
    row_num = row_number().over(Window.partitionBy(key).orderBy(*order, "tie_break"))
    return (
        rows.withColumn("tie_break", xxhash64(to_json("row")))
        .withColumn("place", row_num)
        .filter("place = 1")
    )


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Expand the `row` struct into columns. Each of `results` replaces the column of the same name or is appended."""
    row_cols = {name: col("row")[name] for name in rows.schema["row"].dataType.names}
    columns = {
        name.lower() if name.lower() in results else name: column
        for name, column in row_cols.items()
    } | results
    return rows.select(*(column.alias(name) for name, column in columns.items()))
