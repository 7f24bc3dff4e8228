"""The course team's daily report from the access log, and the table it is kept in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwell.functions.time import floor_time
from logwell.operators.clicks import log_date
from logwell.plans.clicks import counted_clicks
from logwell.plans.duckdb_sql import PARSED_ACCESS_LOG_CTE, decode_utf8_sql
from logwell.plans.visits import SESSION_GAP_SECONDS, URL_PIECE_PATTERN, number_sessions, search_term

FAILED_FROM_STATUS = 400


def daily_course_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log day and course: clicks, visitors, sessions, failed requests, search-led clicks and rank by clicks.

    Each message counts once. Clicks are added up per client, half hour and course
    before sessions are numbered, so the busiest crawler costs at most one row per
    half hour there. A session that crosses midnight counts on both days.
    """
    ids = ["topic", "kafka_partition", "kafka_offset"]
    clicks = counted_clicks(spark, tables_dir, *ids, fields=("course_id", "ip", "ts", "status_code", "referer"))
    clicks = clicks.select(
        *ids, "day_course", "log_day", "course_id", "ip", "ts", (F.col("status_code") >= FAILED_FROM_STATUS).alias("failed"),
        F.coalesce(search_term("referer") != "", F.lit(False)).alias("searched"),
    ).distinct()
    course = ["day_course", "log_day", "course_id"]
    numbers = ["clicks", "failed_clicks", "search_clicks"]
    per_block = clicks.groupBy("ip", floor_time("ts", SESSION_GAP_SECONDS).alias("block"), *course).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("clicks"),
        F.count_if("failed").alias("failed_clicks"), F.count_if("searched").alias("search_clicks"),
    )
    blocks = per_block.groupBy("ip", "block").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.collect_list(F.struct(*course, *numbers)).alias("courses")
    )
    visits = number_sessions(blocks).select("ip", "session", F.inline("courses"))
    sums = [F.sum(n).alias(n) for n in numbers]
    per_session = visits.groupBy("ip", "session", *course).agg(*sums)
    per_visitor = per_session.groupBy("ip", *course).agg(F.count(F.lit(1)).alias("sessions"), *sums)
    report = per_visitor.groupBy(*course).agg(F.count(F.lit(1)).alias("visitors"), F.sum("sessions").alias("sessions"), *sums)
    rank = F.rank().over(Window.partitionBy("log_day").orderBy(F.col("clicks").desc()))
    return log_date(report).select("day_course", "day", "course_id", "clicks", "visitors", "sessions", "failed_clicks",
                                   "search_clicks", rank.alias("rank"))


DAILY_COURSE_REPORT_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE},
o AS (SELECT *, lag(f_ts) OVER (PARTITION BY f_ip ORDER BY f_ts) AS before FROM counted),
n AS (SELECT *, sum(CASE WHEN epoch(f_ts) - epoch(before) < 1800 THEN 0 ELSE 1 END)
        OVER (PARTITION BY f_ip ORDER BY f_ts) AS session FROM o),
d AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, day_course, CAST(f_ts AS DATE) AS day, f_course, f_ip, session,
        f_code, CASE WHEN regexp_matches(f_ref, '^(?i)https?://') THEN split_part(f_ref, '#', 1) END AS url FROM n),
a AS (SELECT *, CASE WHEN strpos(url, '?') > 0 THEN list_filter(string_split(substr(url, strpos(url, '?') + 1), '&'),
        lambda x: regexp_matches(x, '^(q|wd|query)='))[1] END AS part FROM d),
h AS (SELECT *, from_hex(array_to_string(list_transform(
        regexp_extract_all(replace(substr(part, strpos(part, '=') + 1), '+', ' '), '{URL_PIECE_PATTERN}'),
        lambda x: CASE WHEN x LIKE '%__' AND x[1] = '%' AND length(x) = 3 THEN upper(x[2:3]) ELSE hex(x) END), '')) AS b FROM a),
c AS (SELECT day_course, day, f_course AS course_id, count(*)::BIGINT AS clicks, count(DISTINCT f_ip)::BIGINT AS visitors,
        count(DISTINCT (f_ip, session))::BIGINT AS sessions, count(*) FILTER (WHERE f_code >= 400)::BIGINT AS failed_clicks,
        count(*) FILTER (WHERE part IS NOT NULL AND trim({decode_utf8_sql('b')}, ' ' || chr(9) || chr(13)) <> '')::BIGINT AS search_clicks
      FROM h GROUP BY 1, 2, 3)
SELECT *, rank() OVER (PARTITION BY day ORDER BY clicks DESC)::INTEGER AS rank FROM c"""


def write_course_report(report: DataFrame, path: str) -> None:
    """Write the report as a table partitioned by day; each day in ``report`` replaces what the table held for it.

    Late clicks change the rows of the day they belong to, so a new run restates
    that day, and a repeated run leaves the table as it was. Days that
    ``report`` does not have stay.
    """
    report.repartition("day").sortWithinPartitions("day", "rank", "course_id").write.partitionBy("day").mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").parquet(path)
