"""Queries over events pushed or polled from log agents (``agent_events``).

An event body is one line: decoded as UTF-8 with every carriage return
removed, never split at newlines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwell.functions.text import decode_utf8, strip_cr
from logwell.functions.time import floor_time, utc_date
from logwell.operators.ranking import top_k_per_group
from logwell.operators.tokens import with_batch
from logwell.plans.duckdb_sql import decode_utf8_sql, floor_seconds_sql, utc_date_sql
from logwell.sources.tables import read_table

AGENT_LINE_SQL = f"replace({decode_utf8_sql('body')}, chr(13), '')"


def event_lines(events: DataFrame, body_col: str = "body", out_col: str = "line") -> DataFrame:
    """Add ``line``: the body decoded (bad bytes as U+FFFD) with every \\r removed."""
    return events.withColumn(out_col, strip_cr(decode_utf8(body_col)))


def _events(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, tables_dir, "agent_events", *cols)


def agent_body_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per five-second arrival batch and distinct line."""
    events = with_batch(event_lines(_events(spark, tables_dir, "received_at", "body")), "received_at", 5)
    return events.groupBy("batch_start", "line").agg(F.count(F.lit(1)).alias("total"))


AGENT_BODY_COUNTS_SQL = f"""SELECT {floor_seconds_sql('received_at', 5)} AS batch_start, {AGENT_LINE_SQL} AS line,
  count(*)::BIGINT AS total FROM agent_events GROUP BY 1, 2"""


def agent_host_hourly_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent and arrival hour: events, raw body bytes, distinct lines and events without header time."""
    events = event_lines(_events(spark, tables_dir, "received_at", "agent_host", "header_time", "body"))
    return events.groupBy("agent_host", floor_time("received_at", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.coalesce(F.length("body"), F.lit(0))).cast("long").alias("body_bytes"),
        F.count_distinct("line").alias("distinct_lines"),
        F.count_if(F.col("header_time").isNull()).alias("missing_header_time"),
    )


AGENT_HOST_HOURLY_EVENTS_SQL = f"""SELECT agent_host, {floor_seconds_sql('received_at', 3600)} AS hour_start,
  count(*)::BIGINT AS events, sum(octet_length(body))::BIGINT AS body_bytes,
  count(DISTINCT {AGENT_LINE_SQL})::BIGINT AS distinct_lines,
  count(*) FILTER (WHERE header_time IS NULL)::BIGINT AS missing_header_time
FROM agent_events GROUP BY 1, 2"""


def top_agent_lines_daily(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most repeated lines of each UTC arrival day, with the number of agents sending each."""
    events = event_lines(_events(spark, tables_dir, "received_at", "agent_host", "body")).withColumn(
        "day", utc_date("received_at")
    )
    per_line = events.groupBy("day", "line").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("agent_host").alias("hosts")
    )
    ranked = top_k_per_group(per_line, ["day"], [F.col("events").desc(), F.col("line").asc()], k)
    return ranked.select("day", "rank", "line", "events", "hosts")


TOP_AGENT_LINES_DAILY_SQL = f"""WITH e AS (SELECT {utc_date_sql('received_at')} AS day, {AGENT_LINE_SQL} AS line, agent_host FROM agent_events),
c AS (SELECT day, line, count(*)::BIGINT AS events, count(DISTINCT agent_host)::BIGINT AS hosts FROM e GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY events DESC, line) AS INTEGER) AS rank FROM c)
SELECT day, rank, line, events, hosts FROM r WHERE rank <= 20"""


def agent_log_patterns(spark: SparkSession, tables_dir: str, max_words: int = 20) -> DataFrame:
    """The agents' lines grouped into patterns, with when each first and last appeared, so that new errors stand out.

    Each run of digits becomes ``#``. A word becomes ``*`` when more than ``max_words``
    different words stand in its place among lines that are otherwise equal. Events are
    added up per distinct masked line first, so a heartbeat sent a billion times is
    judged once. The rest of a line is compared by its SHA-256, which keeps long stack
    traces from being copied once per word.
    """
    events = event_lines(_events(spark, tables_dir, "received_at", "agent_host", "body"))
    per_host = events.groupBy(F.regexp_replace("line", "[0-9]+", "#").alias("masked"), "agent_host").agg(
        F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"), F.count(F.lit(1)).alias("events")
    )
    words = per_host.select("masked").distinct().withColumn("words", F.split("masked", " ", -1))
    places = words.select("masked", F.posexplode("words").alias("place", "word"), "words")
    before, after = F.slice("words", 1, F.col("place")), F.slice("words", F.col("place") + 2, F.size("words"))
    # The place is part of what is hashed, as different lines can leave the same words.
    rest = F.sha2(F.concat_ws(" ", F.col("place").cast("string"), F.concat(before, after)), 256)
    places = places.select("masked", "place", "word", rest.alias("rest"))
    variable = places.groupBy("rest").agg(F.count_distinct("word").alias("kinds")).where(F.col("kinds") > max_words).select("rest")
    starred = places.join(variable, "rest", "left_semi").groupBy("masked").agg(F.collect_set("place").alias("starred"))
    pattern = F.array_join(F.transform(
        F.split("masked", " ", -1), lambda w, i: F.when(F.array_contains("starred", i), "*").otherwise(w)), " ")
    named = per_host.join(starred, "masked", "left").withColumn(
        "pattern", F.when(F.col("starred").isNull(), F.col("masked")).otherwise(pattern))
    return named.groupBy("pattern").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("events").alias("events"), F.count_distinct("agent_host").alias("hosts"))


AGENT_LOG_PATTERNS_SQL = f"""WITH e AS (SELECT received_at, agent_host,
    string_split(regexp_replace({AGENT_LINE_SQL}, '[0-9]+', '#', 'g'), ' ') AS w FROM agent_events),
d AS (SELECT DISTINCT w FROM e),
p AS (SELECT w, unnest(range(1, len(w) + 1)) AS i FROM d),
o AS (SELECT w, i, w[i] AS word, list_concat(w[1:i-1], w[i+1:]) AS others FROM p),
v AS (SELECT i, others FROM o GROUP BY 1, 2 HAVING count(DISTINCT word) > 20),
n AS (SELECT w, array_to_string(list(CASE WHEN v.i IS NULL THEN word ELSE '*' END ORDER BY o.i), ' ') AS pattern
      FROM o LEFT JOIN v ON v.i = o.i AND v.others = o.others GROUP BY 1)
SELECT pattern, min(received_at) AS first_seen, max(received_at) AS last_seen, count(*)::BIGINT AS events,
  count(DISTINCT agent_host)::BIGINT AS hosts FROM e JOIN n USING (w) GROUP BY 1"""
