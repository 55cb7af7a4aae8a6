"""Streaming ingestion jobs that load training points from text files and upsert labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from gaintree.operators.labels import current_labels
from gaintree.sources.commits import KeyedTable
from gaintree.sources.tsv import LoadedText, sort_out_lines
from gaintree.streaming.job import StreamJob

_LINES_DDL = (
    "file_name string, line_text string, target int, features array<double>, weight double, reason string,"
    " status string"
)


class TextIngest(StreamJob):
    """Parses lines from `stream_lines` and appends them to the `<folder>/lines` table exactly once.

    The `status=accepted` partition is the training set, and `status=quarantined` contains the rejected lines.
    """

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        writer = (
            sort_out_lines(lines).writeStream.format("parquet").partitionBy("status")
        )
        return writer.option("path", f"{self.folder}/lines")

    def loaded(self) -> LoadedText:
        """Return the training set and quarantined lines ingested so far."""
        return LoadedText.of(self._lines())

    def _lines(self) -> DataFrame:
        return self.spark.read.schema(_LINES_DDL).parquet(f"{self.folder}/lines")

    def result(self) -> DataFrame:
        """Return `n_lines`, `n_parsed`, `n_rejected` and `n_positive` for each `file_name` in the output table."""
        by_file = self._lines().groupBy("file_name")
        return by_file.agg(
            count("*").alias("n_lines"),
            count("target").alias("n_parsed"),
            count("reason").alias("n_rejected"),
            count_if(col("target") == 1).alias("n_positive"),
        )


class LabelUpsert(StreamJob):
    """Upserts a stream of outcomes into `<folder>/labels`, keeping the latest outcome per request.

    A withdrawn label is stored as a tombstone so that an older, late-arriving row cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        ddl = "request_id bigint, target int, labeled_at timestamp"
        self.labels = KeyedTable(
            spark,
            f"{folder}/labels",
            ddl,
            "request_id",
            precedence=["labeled_at", "target"],
        )

    def writer(self, outcomes: DataFrame) -> DataStreamWriter:
        return outcomes.writeStream.foreachBatch(
            lambda batch_df, _: self.labels.upsert(current_labels(batch_df))
        )

    def result(self) -> DataFrame:
        """Return `target` and `labeled_at` for every request that currently has a label."""
        return self.labels.read().filter(col("target").isNotNull())
