"""Base class and shared utilities for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaintree.session import is_local, overridden
from gaintree.sources.folders import get_small_file_conf

# Tuned for large state: store it on disk, checkpoint only the changelog, and skip the read before each write.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and output in one directory."""

    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer from its input streams."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far. Safe to read while the job is running, and from other sessions."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` such as '1 minute'. If unset, process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        conf = {**get_small_file_conf(self.spark), **self.settings}
        if is_local(self.spark):
            # Each shuffle partition opens and commits its own state store, and Spark defaults to 200 partitions.
            conf["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with overridden(self.spark, conf):
            return (
                self.writer(*streams)
                .trigger(**trigger)
                .start(checkpointLocation=f"{self.folder}/checkpoint")
            )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop the query, and return the result."""
        with overridden(self.spark, get_small_file_conf(self.spark)):
            query = self.start(*streams)
            try:
                query.awaitTermination()
            finally:
                query.stop()
        return self.result()


def deduplicate_within_batches(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without state or a shuffle.

    Streaming deduplication and joins do no partial aggregation before the shuffle, so a heavily
    redelivered row would otherwise cause skew in a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return stream.mapInArrow(deduplicate, stream.schema)
