"""Running totals and per-occurrence running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, order_col: str, value_col: str, out_col: str, bucket_col: str) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over all rows up to this one in ``order_col`` order.

    A global ordered window would move every row into one task. Instead rows
    are cut into buckets (``bucket_col`` must not decrease as ``order_col``
    grows, e.g. the day of a timestamp), summed inside each bucket, and each
    bucket is shifted by the total of the buckets before it. Only the per-bucket
    totals (one row per bucket) pass through a single task.
    """
    inside = Window.partitionBy(bucket_col).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn("_local_sum", F.sum(value_col).over(inside))
    per_bucket = df.groupBy(bucket_col).agg(F.sum(value_col).alias("_bucket_sum"))
    before = Window.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        bucket_col, F.coalesce(F.sum("_bucket_sum").over(before), F.lit(0)).alias("_offset")
    )
    return (
        local.join(offsets, bucket_col, "left")
        .withColumn(out_col, (F.col("_local_sum") + F.col("_offset")).cast("long"))
        .drop("_local_sum", "_offset")
    )


def occurrence_totals(
    counts: DataFrame, word_col: str, count_col: str, seed_col: str, out_col: str, chunk: int = 100_000
) -> DataFrame:
    """One row per occurrence with the running total it reaches: seed+1 .. seed+count.

    The ranges are expanded in chunks of at most ``chunk`` values and the chunks
    are spread over tasks before expansion, so a word with billions of
    occurrences becomes many bounded arrays in many tasks, never one huge array.
    """
    n = F.col(count_col).cast("long")
    step = F.lit(int(chunk)).cast("long")
    last_chunk = ((n - F.lit(1)) - F.pmod(n - F.lit(1), step)) / step
    chunks = counts.where(n > 0).select(
        word_col,
        F.col(seed_col).cast("long").alias("_seed"),
        n.alias("_n"),
        F.explode(F.sequence(F.lit(0).cast("long"), last_chunk.cast("long"))).alias("_chunk"),
    )
    lo = F.col("_seed") + F.col("_chunk") * step + F.lit(1)
    hi = F.col("_seed") + F.least((F.col("_chunk") + F.lit(1)) * step, F.col("_n"))
    return (
        chunks.repartition(word_col, "_chunk")
        .select(word_col, F.explode(F.sequence(lo, hi)).alias(out_col))
    )
