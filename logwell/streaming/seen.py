"""Which messages a job has handled, kept as ranges of offsets.

Offsets of a topic partition come in long runs, so a million handled messages
are one row. Ranges never cross a multiple of ``SPAN``: rows are matched and
merged span by span, and no task gets a whole topic partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwell.plans.messages import MESSAGE_ID

SPAN = 1 << 20
RANGE_KEY = ["topic", "kafka_partition", "span"]
RANGE_SCHEMA = "topic STRING, kafka_partition INT, span BIGINT, first_offset BIGINT, last_offset BIGINT"


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as possible; ``ranges`` may overlap."""
    ordered = Window.partitionBy(*RANGE_KEY).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("starts", F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int"))
    runs = starts.withColumn("run", F.sum("starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*RANGE_KEY, "run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).drop("run")


class SeenMessages:
    """The messages handled before one batch of a stream, kept below ``path``.

    Two folders take turns: batch N reads what batch N - 1 left and writes the
    other folder, so a batch that runs again finds the same messages as before.
    """

    def __init__(self, spark: SparkSession, path: str, batch_id: int) -> None:
        self._next = f"{path}/turn={batch_id % 2}"
        self._before = spark.createDataFrame([], RANGE_SCHEMA)
        if batch_id:
            self._before = spark.read.schema(RANGE_SCHEMA).parquet(f"{path}/turn={(batch_id - 1) % 2}")

    def fresh(self, messages: DataFrame) -> DataFrame:
        """Each message once, without those of earlier batches, however late it comes."""
        unique = messages.dropDuplicates(MESSAGE_ID).withColumn("span", F.floor(F.col("kafka_offset") / SPAN)).alias("m")
        known = self._before.alias("k")
        same = [F.col(f"m.{c}") == F.col(f"k.{c}") for c in RANGE_KEY]
        inside = F.col("m.kafka_offset").between(F.col("k.first_offset"), F.col("k.last_offset"))
        return unique.join(known, [*same, inside], "left_anti").drop("span")

    def add(self, messages: DataFrame) -> None:
        """Remember ``messages`` for the next batch. Call it last: it completes the batch."""
        new = messages.select("topic", "kafka_partition", F.floor(F.col("kafka_offset") / SPAN).alias("span"),
                              F.col("kafka_offset").alias("first_offset"), F.col("kafka_offset").alias("last_offset"))
        merged_ranges(self._before.unionByName(new.distinct())).write.mode("overwrite").parquet(self._next)
