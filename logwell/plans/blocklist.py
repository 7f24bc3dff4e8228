"""Blocklist queries over keyed socket lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwell.functions.time import utc_date
from logwell.operators.blocklist import drop_listed, flag_listed, only_listed, parse_keyed_lines
from logwell.operators.tokens import with_batch
from logwell.plans.duckdb_sql import floor_seconds_sql, utc_date_sql
from logwell.sources.tables import read_table


def _keyed(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return parse_keyed_lines(read_table(spark, tables_dir, "keyed_lines", *cols, "value")).drop("value")


def _blocked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "blocked_keys", "key", "listed")


KEYED_CTE = """k AS (SELECT line_id, received_at, string_split(value, ',') AS p FROM keyed_lines WHERE contains(value, ',')),
kp AS (SELECT line_id, received_at, p[1] AS key, p[2] AS payload FROM k),
b AS (SELECT DISTINCT key FROM blocked_keys WHERE listed)"""


def blocklist_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed keyed line with whether its key is listed."""
    keyed = _keyed(spark, tables_dir, "line_id").where(F.col("parsed"))
    return flag_listed(keyed, _blocked(spark, tables_dir)).select("line_id", "key", "payload", "listed")


BLOCKLIST_FLAGS_SQL = f"""WITH {KEYED_CTE}
SELECT line_id, kp.key, payload, (b.key IS NOT NULL) AS listed FROM kp LEFT JOIN b ON kp.key = b.key"""


def blocklist_filter_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed keyed lines whose key is not listed: ``line_id, key, payload``."""
    keyed = _keyed(spark, tables_dir, "line_id")
    return drop_listed(keyed, _blocked(spark, tables_dir)).select("line_id", "key", "payload")


BLOCKLIST_FILTER_STREAM_SQL = f"""WITH {KEYED_CTE}
SELECT line_id, key, payload FROM kp WHERE key NOT IN (SELECT key FROM b)"""


def blocklist_drop_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped lines per UTC arrival day and listed key."""
    dropped = only_listed(_keyed(spark, tables_dir, "received_at"), _blocked(spark, tables_dir))
    return dropped.groupBy(utc_date("received_at").alias("day"), "key").agg(F.count(F.lit(1)).alias("dropped"))


BLOCKLIST_DROP_COUNTS_SQL = f"""WITH {KEYED_CTE}
SELECT {utc_date_sql('received_at')} AS day, key, count(*)::BIGINT AS dropped FROM kp
WHERE key IN (SELECT key FROM b) GROUP BY 1, 2"""


def blocklist_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per five-second batch: lines, kept, dropped and unparsed (no comma)."""
    keyed = with_batch(_keyed(spark, tables_dir, "received_at"), "received_at", 5)
    flagged = flag_listed(keyed, _blocked(spark, tables_dir))
    return flagged.groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("parsed") & ~F.col("listed")).alias("kept"),
        F.count_if(F.col("parsed") & F.col("listed")).alias("dropped"),
        F.count_if(~F.col("parsed")).alias("unparsed"),
    )


BLOCKLIST_BATCH_SUMMARY_SQL = f"""WITH b AS (SELECT DISTINCT key FROM blocked_keys WHERE listed),
l AS (SELECT {floor_seconds_sql('received_at', 5)} AS batch_start, contains(value, ',') AS parsed,
        string_split(value, ',')[1] AS key FROM keyed_lines)
SELECT batch_start, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE parsed AND key NOT IN (SELECT key FROM b))::BIGINT AS kept,
  count(*) FILTER (WHERE parsed AND key IN (SELECT key FROM b))::BIGINT AS dropped,
  count(*) FILTER (WHERE NOT parsed)::BIGINT AS unparsed
FROM l GROUP BY 1"""
