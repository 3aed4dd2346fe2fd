"""Text normalisation and matching steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.text import lower_text, strip_ws


def trim_text(df: DataFrame, col: str = "text") -> DataFrame:
    """Strip U+0000..U+0020 from both ends of ``col``."""
    return df.withColumn(col, strip_ws(col))


def lowercase_text(df: DataFrame, col: str = "text") -> DataFrame:
    """Lower-case ``col`` with Unicode default case mapping."""
    return df.withColumn(col, lower_text(col))


def empty_text_filter(df: DataFrame, col: str = "text") -> DataFrame:
    """Drop rows whose text is NULL or empty."""
    return df.where(F.col(col) != F.lit(""))


def substring_match(df: DataFrame, keyword: str, col: str = "text") -> DataFrame:
    """Keep rows whose text contains ``keyword`` anywhere, even inside a word."""
    return df.where(F.col(col).contains(F.lit(keyword)))
