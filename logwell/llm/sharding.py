"""A seeded global shuffle of documents into training shards of equal row counts."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwell.llm.common import read_documents, stored, whole_text

SHARDS = 16
BUCKET_BYTES = 16 << 20


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 7,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every document once, with its shard and its slot there: doc_id, text, size, shard, slot.

    First pass: a seeded hash of each row's place in the input scatters rows over
    buckets of about ``bucket_bytes``, so copies, null ids and repeated ids spread
    like any other row. Second pass: each bucket is put into its row order, shuffled in
    memory (Fisher-Yates) and written. Buckets laid end to end give the global
    order, which is dealt to the shards in turn: row counts differ by at most one
    and slots have no gaps. ``docs`` must be a scan of files or stored rows, which
    come in the same places when a task runs again. A null text counts one
    byte; a text larger than a bucket makes that bucket larger. Other columns are
    not carried; an empty table gives an empty result.
    """
    rows = docs.select("doc_id", "text", (F.octet_length(whole_text()) + 1).cast("long").alias("size"),
                       F.monotonically_increasing_id().alias("place"))
    buckets = max(1, math.ceil((rows.agg(F.sum("size")).first()[0] or 0) / bucket_bytes))
    scattered = rows.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(buckets)))

    def shuffle_bucket(bucket: pa.Table) -> pa.Table:
        by_place = np.argsort(bucket["place"].to_numpy())
        order = np.random.default_rng([seed, bucket["bucket"][0].as_py()]).permutation(by_place)
        return bucket.take(order).append_column("position", pa.array(np.arange(len(order))))

    shuffled = stored(scattered.groupBy("bucket").applyInArrow(
        shuffle_bucket, "doc_id long, text string, size long, place long, bucket long, position long"), "buckets")
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = shuffled.groupBy("bucket").count().select(
        "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    order = F.col("start") + F.col("position")
    return shuffled.join(starts, "bucket").select(
        "doc_id", "text", "size", (order % shards).cast("int").alias("shard"),
        F.floor(order / shards).cast("long").alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write shuffled documents as one folder per shard, in slot order."""
    placed.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and a checksum of its text."""
    return shuffle_into_shards(read_documents(spark, tables_dir)).select(
        "doc_id", "size", F.crc32(F.encode(whole_text(), "UTF-8")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
