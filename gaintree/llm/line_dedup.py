"""Remove boilerplate lines that appear on many sites.

A line repeated within one site may be real content, but a line shared by many sites is a banner, licence or menu.
Distinct sites per line are estimated with HyperLogLog sketches, built per task and merged during aggregation, so
even a line on every page costs at most one sketch per task. Exact distinct counts are computed only for lines whose
estimate is too close to the threshold to be reliable.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from gaintree.errors import InvalidDataError
from gaintree.llm.columns import pack_rows, row_key, unpack_rows, text_or_empty
from gaintree.operators.joins import lookup_join
from gaintree.sources.folders import PersistFn, materialize, scratch_tables

MIN_SITES = 5

# A sketch has 2 ** SKETCH_BITS registers.
SKETCH_BITS = 10

# Estimates within this many standard errors of the threshold are verified with an exact count.
_SKETCH_ERROR_MARGIN = 6

_TRIM_CHARS = " \t\r\x0b\x0c"


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines that occur on at least `min_sites` distinct sites from each row's `text`.

    Adds or overwrites `n_lines` and `n_removed`. Text is split on line feeds, and lines are trimmed for comparison.
    Blank lines are never removed, and retained lines are unchanged. Null text stays null, and both null and empty
    text have zero lines. All null sites count as one site, and duplicate rows do not increase the site count.
    """
    if min_sites < 2:
        raise InvalidDataError("min_sites must be at least 2")
    with scratch_tables(docs.sparkSession, "lines") as persist:
        lines = persist(_hash_lines(docs, site_col))
        boilerplate = persist(
            _find_boilerplate_lines(lines, min_sites, sketch_bits, persist)
        )
        matched_lines = _filter_lines_by_hash(lines, boilerplate)
        removals = materialize(
            matched_lines.groupBy("key").agg(collect_set("line_no").alias("removed")),
            "removed-lines",
        )

    n_removed_lines = removals.agg(F.sum(size("removed"))).first()[0] or 0
    rows = lookup_join(
        pack_rows(docs, key=row_key("text")), removals, "key", n_removed_lines
    )
    text = col("row.text")
    doc_lines = col("lines")
    retained_indices = array_except(sequence(lit(0), size(doc_lines) - 1), "removed")
    cleaned_text = array_join(
        transform(retained_indices, lambda line_no: doc_lines[line_no]), "\n"
    )
    return unpack_rows(
        rows.withColumn("lines", _split_lines(text)),
        text=when(isnull("removed"), text).otherwise(cleaned_text),
        n_lines=when(text != "", size(doc_lines)).otherwise(0).cast("long"),
        n_removed=coalesce(array_size("removed"), lit(0)).cast("long"),
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _hash_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return one narrow row per non-blank line, with the document `key`, `site`, `line_no` and `line_hash`."""
    texts = docs.select(
        row_key("text").alias("key"),
        xxhash64(site_col, isnull(site_col)).alias("site"),
        text_or_empty().alias("text"),
    )
    lines = texts.select(
        "key", "site", posexplode(_split_lines(col("text"))).alias("line_no", "line")
    )
    trimmed = btrim("line", lit(_TRIM_CHARS))
    return lines.filter(trimmed != "").select(
        "key", "site", "line_no", unhex(md5(trimmed)).alias("line_hash")
    )


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int, persist: PersistFn
) -> DataFrame:
    """Return the `line_hash` of each line that occurs on at least `min_sites` distinct sites."""
    margin = math.ceil(
        min_sites * _SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("n_sites")
    n_sites = col("n_sites")
    candidates = persist(
        lines.groupBy("line_hash").agg(estimate).filter(n_sites >= min_sites - margin)
    )

    borderline_lines = _filter_lines_by_hash(
        lines, candidates.filter(n_sites <= min_sites + margin)
    )
    exact_counts = borderline_lines.groupBy("line_hash").agg(
        count_distinct("site").alias("n_sites")
    )
    above_margin = candidates.filter(n_sites > min_sites + margin)
    return above_margin.unionByName(exact_counts.filter(n_sites >= min_sites)).select(
        "line_hash"
    )


def _filter_lines_by_hash(lines: DataFrame, hashes: DataFrame) -> DataFrame:
    match_flags = hashes.select("line_hash", lit(True).alias("is_among"))
    return (
        lookup_join(lines, match_flags, "line_hash", hashes.count())
        .filter("is_among")
        .drop("is_among")
    )
