"""Bounded previews of a table or of each stream batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwell.operators.ranking import top_k_per_group


def batch_preview(df: DataFrame, rows: int = 10, order: list[Column] | None = None) -> DataFrame:
    """The first ``rows`` rows of ``df``; with ``order`` they are the same on every run.

    Spark plans ``orderBy(...).limit(n)`` as a top-n per partition followed by a
    merge of ``n`` rows per partition, so the preview never sorts the whole input.
    """
    return (df.orderBy(*order) if order else df).limit(int(rows))


def print_batches(counts: DataFrame, rows: int = 10, token_col: str = "word", count_col: str = "total") -> None:
    """Print up to ``rows`` counts of every ``batch_start``, each batch under a line with its time.

    The rows come to the console one partition at a time, so a long backlog of
    batches is never held in memory.
    """
    shown = top_k_per_group(counts, ["batch_start"], [F.col(token_col).asc()], rows)
    last = None
    ordered = shown.withColumn("ms", F.unix_millis("batch_start")).orderBy("ms", token_col)
    for row in ordered.select("ms", token_col, count_col).toLocalIterator():
        if row[0] != last:
            last = row[0]
            print(f"Time: {last} ms")
        print(f"({row[1]},{row[2]})")
