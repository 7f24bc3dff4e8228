"""Audits and landing of the access-log topic (``access_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwell.functions.text import decode_utf8
from logwell.functions.time import floor_time, utc_date
from logwell.plans.duckdb_sql import decode_utf8_sql, floor_seconds_sql, utc_date_sql
from logwell.sources.tables import read_table

MESSAGE_ID = ["topic", "kafka_partition", "kafka_offset"]


def landed_messages(messages: DataFrame) -> DataFrame:
    """One row per message (repeated deliveries removed) with its date and decoded line; the key is dropped.

    Repeated deliveries of a message are identical rows, so a ``distinct`` over
    the kept columns removes them; it runs as a hash aggregation with a partial
    step, and each line is decoded once, after the repeats are gone.
    """
    unique = messages.select(*MESSAGE_ID, "msg_time", "value").distinct()
    return unique.select(
        *MESSAGE_ID, "msg_time", utc_date("msg_time").alias("msg_date"), decode_utf8("value").alias("line")
    )


def land_access_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed table of decoded access-log lines, one row per message."""
    return landed_messages(read_table(spark, tables_dir, "access_messages", *MESSAGE_ID, "msg_time", "value"))


LAND_ACCESS_MESSAGES_SQL = f"""SELECT DISTINCT topic, kafka_partition, kafka_offset, timezone('UTC', msg_time) AS msg_time,
  {utc_date_sql('msg_time')} AS msg_date, {decode_utf8_sql('value')} AS line FROM access_messages"""


def partition_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, rows, gaps, repeats and time range."""
    messages = read_table(spark, tables_dir, "access_messages", "topic", "kafka_partition", "kafka_offset", "msg_time")
    agg = messages.groupBy("topic", "kafka_partition").agg(
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.count_distinct("kafka_offset").alias("distinct_offsets"),
        F.count(F.lit(1)).alias("rows"),
        F.min("msg_time").alias("first_time"),
        F.max("msg_time").alias("last_time"),
    )
    return agg.select(
        "topic", "kafka_partition", "first_offset", "last_offset", "distinct_offsets", "rows",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"),
        (F.col("rows") - F.col("distinct_offsets")).alias("repeated_rows"),
        "first_time", "last_time",
    )


PARTITION_OFFSET_RANGES_SQL = """SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
  count(DISTINCT kafka_offset)::BIGINT AS distinct_offsets, count(*)::BIGINT AS rows,
  (max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset))::BIGINT AS missing_offsets,
  (count(*) - count(DISTINCT kafka_offset))::BIGINT AS repeated_rows,
  timezone('UTC', min(msg_time)) AS first_time, timezone('UTC', max(msg_time)) AS last_time
FROM access_messages GROUP BY 1, 2"""


def topic_minute_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, value bytes and null values per topic and broker minute."""
    messages = read_table(spark, tables_dir, "access_messages", "topic", "msg_time", "value")
    return messages.groupBy("topic", floor_time("msg_time", 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.length("value"), F.lit(0))).cast("long").alias("value_bytes"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


TOPIC_MINUTE_VOLUME_SQL = f"""SELECT topic, {floor_seconds_sql('msg_time', 60)} AS minute_start, count(*)::BIGINT AS messages,
  coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
  count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values
FROM access_messages GROUP BY 1, 2"""
