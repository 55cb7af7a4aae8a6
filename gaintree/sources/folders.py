"""Staging directories and Parquet output. Nothing is overwritten, and only a job's own scratch data is deleted."""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gaintree.errors import GainTreeError
from gaintree.session import is_local, overridden

# Concurrent file writers let a task write to several output partitions without sorting its rows first.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "10"}

# Writer options that force a `_SUCCESS` marker on completed output, regardless of cluster defaults.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# A function that writes a DataFrame to storage and reads it back.
PersistFn = Callable[[DataFrame], DataFrame]


def new_staging_path(spark: SparkSession, purpose: str) -> str:
    """A new path in the shared folder that the session names in `spark.checkpoint.dir`.

    Only a local session, whose tasks all see the same disk, may leave that setting out.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise GainTreeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    return f"{root.rstrip('/')}/gaintree-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory path. It is deleted on exit, so no result may depend on its contents."""
    folder = new_staging_path(spark, purpose)
    try:
        yield folder
    finally:
        fs, path = _get_fs_and_path(spark, folder)
        fs.delete(path, True)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[PersistFn]:
    """Yield a function like `materialize` whose tables are deleted on exit, so no result may depend on them."""
    table_ids = itertools.count()
    with scratch_folder(spark, purpose) as folder:
        yield lambda df: store(df, f"{folder}/{next(table_ids)}")


def store(df: DataFrame, folder: str, partition_by: str | None = None) -> DataFrame:
    """Write `df` to `folder` as Parquet and read it back. Fails if the path already exists."""
    with overridden(df.sparkSession, _CONCURRENT_WRITER_CONF):
        df.write.parquet(folder, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` to a staging path to truncate its lineage. The result survives executor loss."""
    return store(df, new_staging_path(df.sparkSession, purpose))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern on any Hadoop-compatible file system."""
    fs, path = _get_fs_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def to_uri_path(spark: SparkSession, location: str) -> str:
    """Return the absolute, URI-encoded path of `location`, without the scheme or host."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toUri().getRawPath().rstrip("/")


def get_small_file_conf(spark: SparkSession) -> dict[str, str]:
    """Return config for reading many small files: one listing task per core, and partitions packed by actual size."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": str(64 << 10),
    }


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
