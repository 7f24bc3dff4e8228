"""Top-k per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``.

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle:
    every map task forwards at most ``k`` rows per group, so a group with a huge
    number of candidates never lands whole in one task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
