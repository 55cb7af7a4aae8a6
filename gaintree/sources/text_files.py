"""Read and write text file directories, tracking the file name and line number of each line.

A logical *file* is either a plain file, identified by its relative path, or a `file_name=<name>` partition directory
containing numbered parts. Jobs write the partitioned layout so that a large file is not handled by a single task.
Spark skips plain files whose names start with a dot or an underscore.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
)

from gaintree.session import overridden
from gaintree.sources.folders import (
    SUCCESS_MARKER_OPTIONS,
    get_small_file_conf,
    to_uri_path,
)
from gaintree.sources.frames import spread
from gaintree.sources.tables import get_stream_options

LINES_PER_PART = 250_000

_BYTE_ORDER_MARK = "\ufeff"

# The partition value Spark writes for an empty file name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as `file_path`, `line_text` and the `place` struct used by `add_line_numbers`."""
    text_df = spark.read.option("recursiveFileLookup", "true").text(path)
    position = struct(
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
    )
    return text_df.select(
        "_metadata.file_path", position.alias("place"), col("value").alias("line_text")
    )


def add_line_numbers(lines: DataFrame, path: str) -> DataFrame:
    """Replace `file_path` and `place` with `file_name` and a 1-based `line_no`.

    `lines` must be a materialized table containing every row that `read_lines` returned for `path`. Row IDs are
    already consecutive within a block, so only a cumulative line count over each file's blocks is needed.
    """
    flat_df = lines.select("*", "place.*").drop("place")
    blocks = flat_df.groupBy("file_path", "block").agg(
        F.max("row").alias("last_row"), count("*").alias("n_lines")
    )
    file_blocks = blocks.withColumn(
        "file_name", _extract_file_name(to_uri_path(lines.sparkSession, path))
    )
    last_line = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("file_path", "block")
    )
    offsets = file_blocks.select(
        "file_path", "block", "file_name", (last_line - col("last_row")).alias("offset")
    )
    line_no = (col("row") + col("offset")).alias("line_no")
    other_columns = lines.drop("file_path", "place").columns
    return flat_df.join(offsets, ["file_path", "block"]).select(
        "file_name", line_no, *other_columns
    )


def stream_lines(
    spark: SparkSession, folder: str, partitioned: bool = False
) -> DataFrame:
    """Stream the text files arriving in a directory as `file_name` and `line_text` rows.

    Set `partitioned` to read the `write_named_files` layout, where the file name is a partition column.
    """
    ddl = (
        "value string, file_name string, part string" if partitioned else "value string"
    )
    with overridden(spark, get_small_file_conf(spark)):
        text_df = (
            spark.readStream.schema(ddl)
            .options(**get_stream_options(spark))
            .text(folder)
        )
    # Spark reads an empty partition value back as null.
    file_name = (
        coalesce("file_name", lit(""))
        if partitioned
        else _percent_decode(col("_metadata.file_name"))
    )
    return text_df.select(file_name.alias("file_name"), col("value").alias("line_text"))


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write each `line_text` verbatim to a new directory of text files. Order is not preserved."""
    # This coalesce merges no partitions. It stops Spark from assigning IDs to a local relation before partitioning it.
    partitioned_df = spread(lines.select("line_text")).coalesce(2**31 - 1)
    # The lower 33 bits of the ID are the row index within the partition, and each task writes one file.
    _write_text(
        partitioned_df.withColumn(
            "opens_file", monotonically_increasing_id() % (1 << 33) == 0
        ),
        folder,
    )


def write_named_files(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write `(file_name, line_no, line_text)` rows, verbatim and in order, to `<folder>/file_name=<name>/`."""
    # Flip the sign bit so that negative part numbers sort first as hex strings.
    part_no = floor((col("line_no") - 1) / lines_per_part)
    parts = lines.withColumn("part", F.hex(part_no.bitwiseXOR(-(1 << 63))))
    is_first_line = (
        row_number().over(Window.partitionBy("file_name", "part").orderBy("line_no"))
        == 1
    )
    sorted_df = parts.withColumn("opens_file", is_first_line).sortWithinPartitions(
        "file_name", "part", "line_no"
    )
    _write_text(sorted_df, folder, "file_name", "part")


def _write_text(lines: DataFrame, folder: str, *partition_columns: str) -> None:
    """Write lines as text, doubling a byte order mark (BOM) at the start of a file because readers strip one."""
    text = col("line_text")
    bom_escaped = when(
        col("opens_file") & text.startswith(_BYTE_ORDER_MARK),
        concat(lit(_BYTE_ORDER_MARK), text),
    )
    writer = lines.select(
        *partition_columns, bom_escaped.otherwise(text)
    ).write.options(maxRecordsPerFile=0, **SUCCESS_MARKER_OPTIONS)
    writer.partitionBy(*partition_columns).text(folder)


def _extract_file_name(root: str) -> Column:
    path = regexp_replace("file_path", r"^[^:/]+:(//[^/]*)?", "")
    relative_path = when(path.startswith(f"{root}/"), substr(path, lit(len(root) + 2)))
    decoded_path = _percent_decode(
        relative_path.otherwise(substring_index(path, "/", -1))
    )
    partition = regexp_extract(decoded_path, r"^file_name=([^/]+)/", 1)
    return (
        when(partition == "", decoded_path)
        .when(partition == _HIVE_DEFAULT_PARTITION, "")
        .otherwise(_percent_decode(partition))
    )


def _percent_decode(name: Column) -> Column:
    """Decode a percent-encoded path. Unlike in form encoding, a plus sign is literal."""
    return url_decode(replace(name, lit("+"), lit("%2B")))
