"""Streaming jobs. Each processes all available input, stops, and returns its published output.

Pass the `output` directory of a previous run to resume it and process only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaintree.operators.points import usable_points, filter_valid_points
from gaintree.plans.inputs import (
    DEPLOYED_TREE,
    NUM_WIDE_FEATURES,
    NUM_FEATURES,
    load_stored_tree,
)
from gaintree.sources.commits import CommitLog
from gaintree.sources.folders import new_staging_path
from gaintree.sources.tables import read_table, stream_table
from gaintree.sources.text_files import stream_lines, write_named_files
from gaintree.streaming.ingest import LabelUpsert, TextIngest
from gaintree.streaming.online import OnlineTree
from gaintree.streaming.serving import StreamingClassifier, LeafTraffic, QualityMonitor
from gaintree.streaming.statistics import BestThresholds, DailyEntropy


def stream_tsv_ingest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export `tsv_lines` as text files, ingest them into a training table, and return line counts per file."""
    output = output or new_staging_path(spark, "text-ingest")
    export_log = CommitLog(spark, f"{output}/text")
    if not export_log.latest():
        write_named_files(
            read_table(spark, tables, "tsv_lines"), export_log.new_attempt()
        )
    return TextIngest(spark, output).catch_up(
        stream_lines(spark, export_log.latest().path, partitioned=True)
    )


def stream_label_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest label for each request from a stream of labels, corrections and retractions."""
    job = LabelUpsert(spark, output or new_staging_path(spark, "labels"))
    return job.catch_up(stream_table(spark, tables, "outcomes"))


def stream_classify(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Classify incoming requests with the deployed tree, emitting each prediction exactly once."""
    job = StreamingClassifier(
        spark,
        output or new_staging_path(spark, "classifier"),
        load_stored_tree(spark, tables, DEPLOYED_TREE),
    )
    return job.catch_up(stream_table(spark, tables, "score_requests"))


def stream_leaf_traffic(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count requests per leaf of the deployed tree over 24-hour windows that slide every 6 hours."""
    job = LeafTraffic(
        spark,
        output or new_staging_path(spark, "traffic"),
        load_stored_tree(spark, tables, DEPLOYED_TREE),
    )
    return job.catch_up(stream_table(spark, tables, "score_requests"))


def stream_quality_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Report daily metrics for the deployed tree, joining requests to labels from the following seven days."""
    job = QualityMonitor(
        spark,
        output or new_staging_path(spark, "quality"),
        load_stored_tree(spark, tables, DEPLOYED_TREE),
    )
    return job.catch_up(
        stream_table(spark, tables, "score_requests"),
        stream_table(spark, tables, "outcomes"),
    )


def stream_daily_entropy(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute daily class balance and entropy from the stream of labeled points."""
    job = DailyEntropy(spark, output or new_staging_path(spark, "daily-entropy"))
    return job.catch_up(stream_table(spark, tables, "labeled_points"))


def stream_best_threshold(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each feature's best threshold for class 0 vs. rest from the `wide_points` stream."""
    points = filter_valid_points(
        stream_table(spark, tables, "wide_points"), NUM_WIDE_FEATURES
    )
    job = BestThresholds(spark, output or new_staging_path(spark, "best-thresholds"))
    return job.catch_up(points.withColumn("target", (col("target") == 0).cast("int")))


def stream_online_tree(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train a tree online in a single pass over the labeled points, and report metrics for each step."""
    job = OnlineTree(spark, output or new_staging_path(spark, "online-tree"))
    return job.catch_up(
        usable_points(stream_table(spark, tables, "labeled_points"), NUM_FEATURES)
    )
