"""Streaming jobs for a deployed tree: request scoring, traffic monitoring and model quality monitoring."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from gaintree.functions.dates import utc_date
from gaintree.model import Tree
from gaintree.operators.joins import lookup_join
from gaintree.operators.labels import latest
from gaintree.operators.metrics import classification_report, is_binary_pair
from gaintree.operators.scoring import predict
from gaintree.sources.commits import KeyedTable, SnapshotTable
from gaintree.sources.folders import scratch_tables
from gaintree.streaming.job import (
    ROCKSDB_STATE_CONF,
    StreamJob,
    deduplicate_within_batches,
)

_REQUEST_COLUMNS = ("request_id", "requested_at", "prediction")
_OUTCOME_COLUMNS = ("request_id", "labeled_at", "target")


class _DeployedTreeJob(StreamJob):
    settings = ROCKSDB_STATE_CONF

    def __init__(self, spark: SparkSession, folder: str, tree: Tree) -> None:
        super().__init__(spark, folder)
        self.tree = tree

    def scored_once(self, requests: DataFrame) -> DataFrame:
        """Score requests, then deduplicate by `request_id`. Features never reach the shuffle or the state store."""
        scored_df = predict(requests, self.tree).select(
            "request_id", "requested_at", "node_no", "prediction"
        )
        return deduplicate_within_batches(scored_df).dropDuplicates(["request_id"])


class StreamingClassifier(_DeployedTreeJob):
    """Appends each request's prediction to `<folder>/predictions` exactly once."""

    def writer(self, requests: DataFrame) -> DataStreamWriter:
        writer = self.scored_once(requests).writeStream.format("parquet")
        return writer.option("path", f"{self.folder}/predictions")

    def result(self) -> DataFrame:
        ddl = (
            "request_id bigint, requested_at timestamp, node_no bigint, prediction int"
        )
        return self.spark.read.schema(ddl).parquet(f"{self.folder}/predictions")


class LeafTraffic(_DeployedTreeJob):
    """Publishes distinct request counts per leaf and sliding window to `<folder>/traffic`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tree: Tree,
        length: str = "24 hours",
        slide: str = "6 hours",
    ) -> None:
        super().__init__(spark, folder, tree)
        self.window_start = window("requested_at", length, slide)["start"].alias(
            "window_start"
        )
        ddl = (
            "window_start timestamp, node_no bigint, prediction int, n_requests bigint"
        )
        self.traffic = SnapshotTable(spark, f"{folder}/traffic", ddl)

    def writer(self, requests: DataFrame) -> DataStreamWriter:
        by_leaf = self.scored_once(requests).groupBy(
            self.window_start, "node_no", "prediction"
        )
        counts = by_leaf.agg(count("*").alias("n_requests"))
        return counts.writeStream.outputMode("complete").foreachBatch(
            self.traffic.publish
        )

    def result(self) -> DataFrame:
        return self.traffic.read()


class QualityMonitor(_DeployedTreeJob):
    """Joins requests to outcomes labeled at most `patience` after the request, regardless of arrival order.

    `<folder>/requests` stores one row per request, with its prediction and latest label. Unmatched outcomes are
    buffered in `<folder>/waiting` until their request arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tree: Tree,
        patience: timedelta = timedelta(weeks=1),
    ) -> None:
        super().__init__(spark, folder, tree)
        self.patience = patience
        label_ddl = "request_id bigint, labeled_at timestamp, target int"
        ddl = f"{label_ddl}, requested_at timestamp, prediction int"
        self.requests = KeyedTable(
            spark,
            f"{folder}/requests",
            ddl,
            "request_id",
            precedence=["labeled_at", "target"],
        )
        self.waiting = SnapshotTable(spark, f"{folder}/waiting", label_ddl)

    def writer(self, requests: DataFrame, outcomes: DataFrame) -> DataStreamWriter:
        scored_df = predict(requests, self.tree).select(*_REQUEST_COLUMNS)
        events = scored_df.unionByName(
            outcomes.select(*_OUTCOME_COLUMNS), allowMissingColumns=True
        )
        return events.writeStream.foreachBatch(self._match)

    def _match(self, events: DataFrame, batch_id: int) -> None:
        """Join outcomes to requests and upsert the result. The lookup join avoids skew from a hot `request_id`."""
        with scratch_tables(self.spark, "matching") as persist:
            events = persist(events.distinct())
            new_outcomes = events.filter(isnotnull("labeled_at")).select(
                *_OUTCOME_COLUMNS
            )
            new_requests = events.filter(isnotnull("requested_at")).select(
                *_REQUEST_COLUMNS
            )
            requests = persist(
                new_requests.union(self._earlier_requests(new_outcomes)).dropDuplicates(
                    ["request_id"]
                )
            )

            joined_df = lookup_join(
                new_outcomes.union(self.waiting.read(batch_id)),
                requests,
                "request_id",
                requests.count(),
            )
            delay = unix_micros("labeled_at") - unix_micros("requested_at")
            on_time_df = joined_df.filter(
                delay.between(0, self.patience // timedelta(microseconds=1))
            )
            updates = on_time_df.unionByName(requests, allowMissingColumns=True)
            self.requests.upsert(
                latest(updates, _REQUEST_COLUMNS, "labeled_at", "target")
            )
            self.waiting.publish(
                joined_df.filter(isnull("requested_at"))
                .select(*_OUTCOME_COLUMNS)
                .distinct(),
                batch_id,
            )

    def _earlier_requests(self, outcomes: DataFrame) -> DataFrame:
        """Read the stored requests referenced by `outcomes`, skipping files outside their `request_id` range."""
        request_ids = outcomes.select(
            "request_id", lit(True).alias("is_wanted")
        ).distinct()
        min_id, max_id, n_ids = request_ids.agg(
            F.min("request_id"), F.max("request_id"), count("*")
        ).first()

        def filter_requests(df: DataFrame) -> DataFrame:
            in_range_df = df.filter(col("request_id").between(min_id, max_id))
            return (
                lookup_join(in_range_df, request_ids, "request_id", n_ids)
                .filter("is_wanted")
                .drop("is_wanted")
            )

        return self.requests.read(filter_requests).select(*_REQUEST_COLUMNS)

    def result(self) -> DataFrame:
        """Return a classification report per `request_date` for requests whose label and prediction are 0 or 1."""
        labeled_df = self.requests.read().filter(is_binary_pair())
        return classification_report(
            labeled_df, by=[utc_date("requested_at").alias("request_date")]
        )
