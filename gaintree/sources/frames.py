"""DataFrame helpers for creating local tables, collecting with a row limit, repartitioning and caching."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaintree.errors import TooLargeError


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so Spark knows its size and needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raises `TooLargeError` instead of truncating if `limit` is exceeded."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise TooLargeError(f"there are more than {limit:,} {description}")
    return collected


def spread(rows: DataFrame) -> DataFrame:
    """Repartition to use all cores before expensive work. Skips the shuffle if there are enough partitions."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for repeated scans and unpersist it on exit, unless it was already cached.

    Lineage is preserved, so cached blocks can be recomputed after executor loss.
    """
    with ExitStack() as stack:
        storage_level = rows.storageLevel
        if not (storage_level.useMemory or storage_level.useDisk):
            stack.callback(rows.persist().unpersist)
        yield rows
