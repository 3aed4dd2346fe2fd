"""Text line scans and Parquet table readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str | list[str], with_file: bool = False) -> DataFrame:
    """One row per physical line of a file, folder or glob: column ``value``.

    LF, CR and CRLF end lines; compressed files are decompressed by
    extension; files whose names start with ``_`` or ``.`` are skipped.
    Malformed UTF-8 is replaced by U+FFFD; a byte-order mark at the start of
    a file is dropped by the line reader.  With ``with_file`` the source file
    path is kept in ``file_name``.
    """
    raw = spark.read.text(path)
    value = F.make_valid_utf8("value")
    cols = [value.alias("value")]
    if with_file:
        cols.insert(0, F.input_file_name().alias("file_name"))
    return raw.select(*cols)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_export_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of delimited export files with what a quote-aware rebuild needs to order them.

    Columns: ``file_name``, ``split_start`` (byte where the line's input split
    starts), ``line_id`` (increasing with the line's position inside its
    split, unique over the read) and ``value``.  Ordering a file's lines by
    (split_start, line_id) is ordering them by byte offset: a line belongs to
    the split where it starts, and a split is read front to back.  Pass
    ``order_col="line_id", chunk_col="split_start"`` to the CSV rebuild.
    """
    raw = spark.read.text(path)
    return raw.select(F.input_file_name().alias("file_name"),
                      F.input_file_block_start().alias("split_start"),
                      F.monotonically_increasing_id().alias("line_id"),
                      F.make_valid_utf8("value").alias("value"))
