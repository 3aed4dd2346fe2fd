"""Top-k and first-per-group selection.

All of these use a ``row_number`` window filtered to ``<= k``.  Spark turns
that filter into a partial group limit evaluated in every map task before
the shuffle, so a hot group sends at most ``k`` rows per task instead of
all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= F.lit(k))


def first_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per group: the first under ``order``."""
    return top_k_per_group(df, group_cols, order, 1, "_rn").drop("_rn")
