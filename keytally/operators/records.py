"""Line cleaning steps of the keyword count job.

Each function takes a DataFrame with a line column and returns a DataFrame,
so they compose with ``DataFrame.transform``.  They are the standalone form
of the job's filters; the job itself fuses them into one projection (see
``keytally.plans.line_jobs``) because a blank, short or empty record can never
contain a keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.text import is_blank, split_fields


def validate_index(index: object) -> int:
    """Return ``index`` as a non-negative int, or raise ``ValueError``."""
    if isinstance(index, bool) or not isinstance(index, int):
        if isinstance(index, str) and index.strip().lstrip("+").isdigit():
            return int(index)
        raise ValueError(f"field index must be a non-negative integer, got {index!r}")
    if index < 0:
        raise ValueError(f"field index must be a non-negative integer, got {index}")
    return index


def blank_line_filter(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Drop empty lines and lines made only of U+0000..U+0020."""
    return df.where(~is_blank(value_col))


def regex_field_split(df: DataFrame, delimiter: str = ",", value_col: str = "value",
                      out_col: str = "fields") -> DataFrame:
    """Add ``fields``: the line split on a regex, trailing empty fields dropped."""
    return df.withColumn(out_col, split_fields(value_col, delimiter))


def short_record_filter(df: DataFrame, index: int, fields_col: str = "fields") -> DataFrame:
    """Keep records that have a field at zero-based position ``index``."""
    index = validate_index(index)
    return df.where(F.size(fields_col) > F.lit(index))


def positional_projection(df: DataFrame, index: int, fields_col: str = "fields",
                          out_col: str = "text") -> DataFrame:
    """Add ``text``: the field at zero-based ``index`` (NULL when absent)."""
    index = validate_index(index)
    return df.withColumn(out_col, F.get(F.col(fields_col), F.lit(index)))
