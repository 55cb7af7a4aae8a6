"""Write and check result files, which hold one prediction line per parseable line of a labeled text file, without keys."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from gaintree.functions.routing import prediction
from gaintree.model import Tree
from gaintree.operators.labels import pair_by_position, with_position
from gaintree.operators.metrics import is_binary_pair
from gaintree.session import overridden
from gaintree.sources.folders import (
    PersistFn,
    materialize,
    scratch_tables,
    get_small_file_conf,
    store,
)
from gaintree.sources.text_files import add_line_numbers, read_lines, write_named_files
from gaintree.sources.tsv import sort_out_lines

# A result file is split into multiple parts only above this line count (about 20 MB).
RESULTS_PER_PART = 10_000_000


class TextJobResult(NamedTuple):
    """The output rows of a job on labeled text and its malformed lines, identified by `file_name` and `line_no`."""

    rows: DataFrame
    quarantine: DataFrame


def classify_text_files(
    spark: SparkSession, tree: Tree, text_dir: str, output_dir: str
) -> TextJobResult:
    """Score every parseable line, regardless of class or feature count, and write a result file per text file.

    Results go to `<output_dir>/results`, with an empty line for a null prediction. A text file with no parseable
    lines gets no result file. Malformed lines go to `<output_dir>/quarantine`. The returned `rows` contains each
    line's `file_name` and `line_no`, plus `result_no`, `target` and `prediction` for parsed lines.
    """
    with overridden(spark, get_small_file_conf(spark)), scratch_tables(
        spark, "text-lines"
    ) as persist:
        scored_df = sort_out_lines(read_lines(spark, text_dir)).withColumn(
            "prediction", prediction(tree)
        )
        valid_df, quarantine_df = _quarantine_rejected_lines(
            scored_df, text_dir, f"{output_dir}/quarantine", persist
        )
        results = materialize(
            with_position(valid_df).withColumnRenamed("position", "result_no"),
            "line-results",
        )

    write_result_files(
        results.withColumn("line_no", col("result_no")), f"{output_dir}/results"
    )
    lines = results.unionByName(quarantine_df, allowMissingColumns=True)
    return TextJobResult(
        lines.select("file_name", "line_no", "result_no", "target", "prediction"),
        quarantine_df,
    )


def write_result_files(results: DataFrame, output_dir: str) -> None:
    """Write `(file_name, line_no, prediction)` rows as files with one prediction per line; nulls become empty lines."""
    line_text = coalesce(col("prediction").cast("string"), lit("")).alias("line_text")
    write_named_files(
        results.select("file_name", "line_no", line_text), output_dir, RESULTS_PER_PART
    )


def pair_result_files(
    spark: SparkSession, text_dir: str, result_dir: str, quarantine_dir: str
) -> TextJobResult:
    """Join each parseable labeled line in `text_dir` to its result in `result_dir` using `pair_by_position`.

    A missing file is treated as empty. A non-integer result becomes a null prediction and keeps its position.
    """
    with overridden(spark, get_small_file_conf(spark)), scratch_tables(
        spark, "text-lines"
    ) as persist:
        parsed_df = sort_out_lines(read_lines(spark, text_dir))
        labels, quarantine_df = _quarantine_rejected_lines(
            parsed_df, text_dir, quarantine_dir, persist
        )
        results = read_lines(spark, result_dir).withColumn(
            "prediction", col("line_text").try_cast("int")
        )
        pairs = pair_by_position(
            labels, add_line_numbers(persist(results.drop("line_text")), result_dir)
        )
        return TextJobResult(materialize(pairs, "result-pairs"), quarantine_df)


def find_mismatches(pairs: DataFrame) -> DataFrame:
    """Return unmatched, non-binary and misclassified pairs by `file_name` and `pair_no`, with the reason in `finding`."""
    finding = (
        when(~col("has_label"), "no_label")
        .when(~col("has_result"), "no_result")
        .when(~is_binary_pair(), "ignored")
        .when(col("prediction") > col("target"), "false_positive")
        .when(col("prediction") < col("target"), "false_negative")
    )
    columns = (
        "file_name",
        col("position").alias("pair_no"),
        "line_no",
        "target",
        "prediction",
    )
    return pairs.select(*columns, finding.alias("finding")).filter(isnotnull("finding"))


def _quarantine_rejected_lines(
    parsed_df: DataFrame, text_dir: str, quarantine_dir: str, persist: PersistFn
) -> TextJobResult:
    lines = add_line_numbers(
        persist(parsed_df.drop("features", "weight", "status")), text_dir
    )
    rejected_df = lines.filter(isnotnull("reason")).select(
        "file_name", "line_no", "line_text", "reason"
    )
    return TextJobResult(
        lines.filter(isnull("reason")).drop("line_text", "reason"),
        store(rejected_df, quarantine_dir),
    )
