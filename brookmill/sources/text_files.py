"""Readers for plain UTF-8 text files without a header.

LF, CRLF and CR are all treated as line terminators, and a leading byte-order mark is dropped. Large files are
split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    substring_index,
    when,
    zeroifnull,
)

from brookmill.functions.text import percent_decode
from brookmill.session import get_micro_batch_bytes

# File stream source options. By default Spark ignores a new file whose modification time is over a week older than the
# newest file's, which can easily happen with copied files.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": "true"}

_LINE_SCHEMA = "line string"
_PART_FILE_PATTERN = r"(?s)\Apiece-[0-9]+-(.*)\.part\z"


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the given files, directories or glob patterns into a ``line`` column, one row per line."""
    return spark.read.schema(_LINE_SCHEMA).text(
        paths if isinstance(paths, str) else list(paths)
    )


def read_lines_by_file(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read each ``line`` along with its source ``file_name``."""
    file_name = percent_decode(col("_metadata.file_name"))
    return read_lines(spark, paths).select(file_name.alias("file_name"), "line")


def read_numbered_lines(
    spark: SparkSession, paths: str | Sequence[str], small_file_bytes: int = 4 << 20
) -> DataFrame:
    """Read each ``line`` along with its ``file_path`` and ``line_no`` (1-based within the file).

    A small file is numbered in one window partition. In a larger file, each split is numbered separately and offset by
    the line counts of the preceding splits, so no task holds more than one split. Only large files are read twice.
    """
    split_start = col("_metadata.file_block_start")
    is_large = col("_metadata.file_size") > small_file_bytes
    split_key = (
        col("_metadata.file_path"),
        when(is_large, split_start).otherwise(0).alias("piece"),
    )
    lines_df = read_lines(spark, paths)

    preceding_splits = (
        Window.partitionBy("file_path")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    line_counts_df = lines_df.filter(is_large).groupBy(*split_key).count()
    offsets_df = line_counts_df.select(
        "file_path", "piece", F.sum("count").over(preceding_splits).alias("shift")
    )

    read_order = (
        split_start.alias("split"),
        monotonically_increasing_id().alias("read_no"),
    )
    position = row_number().over(
        Window.partitionBy("file_path", "piece").orderBy("split", "read_no")
    )
    numbered_df = lines_df.select(*split_key, *read_order, "line").withColumn(
        "position", position
    )
    line_no = (zeroifnull("shift") + col("position")).alias("line_no")
    return numbered_df.join(offsets_df, ["file_path", "piece"], "left").select(
        "file_path", line_no, "line"
    )


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream files that arrive in a directory or match a glob pattern into a ``line`` column, one row per line."""
    reader = spark.readStream.schema(_LINE_SCHEMA).options(**FILE_STREAM_OPTIONS)
    return reader.option("maxBytesPerTrigger", get_micro_batch_bytes(spark)).text(path)


def stream_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream ``load_date``, ``file_name`` and ``line`` from the files that arrive in ``landing_dir``.

    Files are laid out as ``load_date=<day>/<name>``. Multipart files use ``piece-<n>-<escaped name>.part`` per part.
    """
    lines_df = stream_lines(spark, landing_dir)
    load_date = substring_index(
        substring_index("_metadata.file_path", "/load_date=", -1), "/", 1
    )
    basename = percent_decode(col("_metadata.file_name"))
    file_name = when(
        basename.rlike(_PART_FILE_PATTERN),
        percent_decode(regexp_extract(basename, _PART_FILE_PATTERN, 1)),
    ).otherwise(basename)
    return lines_df.select(
        load_date.cast("date").alias("load_date"), file_name.alias("file_name"), "line"
    )
