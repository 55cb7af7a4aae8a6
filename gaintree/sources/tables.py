"""Readers for the standard tables, each a `<name>.parquet` file or directory under a common base directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "labeled_points": "point_id bigint, segment_id bigint, observed_at timestamp, features array<double>,"
    " target int, weight double",
    "wide_points": "sample_id bigint, features array<double>, target int, weight double",
    "tsv_lines": "file_name string, line_no bigint, line_text string",
    "result_lines": "file_name string, line_no bigint, prediction int",
    "score_requests": "request_id bigint, segment_id bigint, requested_at timestamp, features array<double>",
    "outcomes": "request_id bigint, labeled_at timestamp, target int",
    "outside_predictions": "request_id bigint, scorer string, predicted_at timestamp, prediction int",
    "tree_documents": "tree_id bigint, segment_id bigint, saved_at timestamp, tree_json string",
    "tree_nodes": "tree_name string, node_no bigint, is_leaf boolean, feature_index int, threshold double,"
    " leaf_value int",
    "fit_settings": "setting_name string, max_depth int, excluded_features array<int>",
}

# Maximum input bytes per cluster core in a micro-batch. Remaining input is deferred to the next batch.
BATCH_BYTES_PER_CORE = 256 << 20


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table using its schema in `SCHEMAS`, or infer the schema from its files if it has no entry."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{base_dir}/{name}.parquet")


def stream_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**get_stream_options(spark))
    # A streaming source path must be a directory or a glob. The braces make it a glob, which can match a single file.
    return reader.parquet(f"{base_dir}/{{{name}.parquet}}")


def get_stream_options(spark: SparkSession) -> dict[str, str]:
    """Return file source options that size micro-batches to the cluster and effectively disable `maxFileAge`.

    By default, Spark silently skips new files last modified more than a week before the newest file it has seen.
    """
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return {"maxBytesPerTrigger": str(batch_bytes), "maxFileAge": "365000d"}
