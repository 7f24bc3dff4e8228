"""Queries over the access-log topic: click counters and their audits.

Every query starts from the same parse (:mod:`logwell.operators.clicks`), reads
only the message columns it needs and aggregates with one shuffle on its key.
Counted lines are the valid lines whose course id is not 0; repeated rows
count each time unless a query says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwell.functions.clicks import COURSE_PATH_PREFIX, referer_host
from logwell.functions.time import floor_time, seconds_between, utc_date, whole_seconds_between
from logwell.operators.clicks import (
    PARSED_COLUMNS,
    count_by_day_course,
    course_clicks,
    decode_lines,
    log_date,
    parse_click_log,
    rejects,
    valid_clicks,
)
from logwell.operators.ranking import top_k_per_group
from logwell.operators.windows import sliding_counts
from logwell.plans.duckdb_sql import PARSED_ACCESS_LOG_CTE, floor_seconds_sql, utc_date_sql
from logwell.sources.tables import read_table


# Click fields most queries need: the counter key is built from these.
KEY_FIELDS = ("course_id",)


def parsed_access_log(
    spark: SparkSession, tables_dir: str, *keep: str, fields: tuple[str, ...] = KEY_FIELDS, keep_line: bool = False,
    containing: str = "",
) -> DataFrame:
    """The access-log messages parsed into click ``fields``, keeping message columns ``keep``.

    Only lines with the text ``containing`` are parsed.
    """
    messages = read_table(spark, tables_dir, "access_messages", *keep, "value")
    if containing:
        messages = messages.where(F.contains("value", F.lit(containing.encode())))
    return parse_click_log(decode_lines(messages).drop("value"), fields=fields, keep_line=keep_line)


def counted_clicks(
    spark: SparkSession, tables_dir: str, *keep: str, fields: tuple[str, ...] = KEY_FIELDS, keep_line: bool = False
) -> DataFrame:
    """Counted course clicks with their ``day_course`` key."""
    lines = parsed_access_log(spark, tables_dir, *keep, fields=fields, keep_line=keep_line, containing=COURSE_PATH_PREFIX)
    return course_clicks(lines)


# --- flagship -------------------------------------------------------------

def daily_course_click_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per log day and course (``yyyyMMdd_<course>``): the counters the click job keeps."""
    return count_by_day_course(counted_clicks(spark, tables_dir))


DAILY_COURSE_CLICK_COUNTERS_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE}
SELECT day_course, count(*)::BIGINT AS click_count FROM counted GROUP BY day_course"""


def click_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message as a typed click row or a reject with its reason."""
    parsed = parsed_access_log(
        spark, tables_dir, "topic", "kafka_partition", "kafka_offset", fields=PARSED_COLUMNS
    )
    return parsed.select(
        "topic", "kafka_partition", "kafka_offset", "ip", "ts", "compact_time",
        "course_id", "status_code", "referer", "error",
    )


CLICK_LOG_PARSE_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE}
SELECT topic, kafka_partition, kafka_offset,
  CASE WHEN error IS NULL THEN f_ip END AS ip,
  CASE WHEN error IS NULL THEN f_ts END AS ts,
  CASE WHEN error IS NULL THEN strftime(f_ts, '%Y%m%d%H%M%S') END AS compact_time,
  CASE WHEN error IS NULL THEN f_course END AS course_id,
  CASE WHEN error IS NULL THEN f_code END AS status_code,
  CASE WHEN error IS NULL THEN f_ref END AS referer,
  error
FROM parsed"""


def course_click_deltas_per_batch(spark: SparkSession, tables_dir: str, batch_seconds: int = 60) -> DataFrame:
    """Per one-minute batch of broker time, the counter deltas per ``day_course``."""
    clicks = counted_clicks(spark, tables_dir, "msg_time").withColumn(
        "batch_start", floor_time("msg_time", batch_seconds)
    )
    return count_by_day_course(clicks, "batch_start").select("batch_start", "day_course", "click_count")


COURSE_CLICK_DELTAS_PER_BATCH_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE}
SELECT {floor_seconds_sql('msg_time', 60)} AS batch_start, day_course, count(*)::BIGINT AS click_count
FROM counted GROUP BY 1, 2"""


def course_click_counters_backfill(
    spark: SparkSession, tables_dir: str, from_day: str = "20260305", to_day: str = "20260307"
) -> DataFrame:
    """Counters recomputed from the log for log days ``from_day``..``to_day`` (inclusive)."""
    clicks = counted_clicks(spark, tables_dir).where(F.col("log_day").between(from_day, to_day))
    return count_by_day_course(clicks)


COURSE_CLICK_COUNTERS_BACKFILL_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE}
SELECT day_course, count(*)::BIGINT AS click_count FROM counted
WHERE log_day BETWEEN '20260305' AND '20260307' GROUP BY day_course"""


def deduplicated_daily_course_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily course counters with each message, identified by (topic, partition, offset), counted once.

    Copies of a message are identical, so the parse and the course filter run
    first and only the counted rows (three key columns and the counter key) are
    shuffled; ``distinct`` over them removes repeats as a hash aggregation.
    """
    ids = ["topic", "kafka_partition", "kafka_offset"]
    clicks = counted_clicks(spark, tables_dir, *ids).select(*ids, "day_course").distinct()
    return count_by_day_course(clicks)


DEDUPLICATED_DAILY_COURSE_CLICKS_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE}
SELECT day_course, count(*)::BIGINT AS click_count FROM
  (SELECT DISTINCT topic, kafka_partition, kafka_offset, day_course FROM counted)
GROUP BY day_course"""


def late_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ``day_course``, counted clicks that reached the broker on a later UTC day, and the longest delay."""
    clicks = counted_clicks(spark, tables_dir, "msg_time", fields=("course_id", "ts"))
    late = clicks.where(utc_date("msg_time") > F.to_date("log_day", "yyyyMMdd"))
    return late.groupBy("day_course").agg(
        F.count(F.lit(1)).alias("late_clicks"),
        F.max(whole_seconds_between("msg_time", "ts")).alias("max_delay_s"),
    )


LATE_CLICK_COUNTS_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE}
SELECT day_course, count(*)::BIGINT AS late_clicks,
  max((epoch_us(msg_time) - epoch_us(f_ts)) // 1000000)::BIGINT AS max_delay_s
FROM counted WHERE {utc_date_sql('msg_time')} > CAST(f_ts AS DATE) GROUP BY day_course"""


def click_log_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per broker day and reason, with the smallest offset as a sample."""
    bad = rejects(parsed_access_log(spark, tables_dir, "kafka_offset", "msg_time", fields=()))
    return bad.groupBy(utc_date("msg_time").alias("day"), F.col("error").alias("reason")).agg(
        F.count(F.lit(1)).alias("rejects"), F.min("kafka_offset").alias("sample_offset")
    )


CLICK_LOG_REJECT_COUNTS_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE}
SELECT {utc_date_sql('msg_time')} AS day, error AS reason, count(*)::BIGINT AS rejects,
  min(kafka_offset) AS sample_offset
FROM parsed WHERE error IS NOT NULL GROUP BY 1, 2"""


def hourly_course_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per course in one-hour tumbling windows of log time."""
    clicks = counted_clicks(spark, tables_dir, fields=("course_id", "ts"))
    return clicks.groupBy(floor_time("ts", 3600).alias("window_start"), "course_id").agg(
        F.count(F.lit(1)).alias("clicks")
    )


HOURLY_COURSE_CLICKS_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE}
SELECT date_trunc('hour', f_ts) AS window_start, f_course AS course_id, count(*)::BIGINT AS clicks
FROM counted GROUP BY 1, 2"""


def sliding_hour_course_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per course over one-hour windows of log time ending every 15 minutes."""
    clicks = counted_clicks(spark, tables_dir, fields=("course_id", "ts"))
    return sliding_counts(clicks, "ts", ["course_id"], 3600, 900, out_col="clicks")


SLIDING_HOUR_COURSE_CLICKS_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE},
e AS (SELECT epoch(f_ts)::BIGINT // 900 AS q, f_course FROM counted)
SELECT make_timestamp((q + k) * 900 * 1000000) AS window_end, f_course AS course_id, count(*)::BIGINT AS clicks
FROM e, range(1, 5) r(k) GROUP BY 1, 2"""


def course_clicks_by_referer_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per day, course and referring host (null when the referer is not an http(s) URL)."""
    clicks = counted_clicks(spark, tables_dir, fields=("course_id", "referer")).withColumn(
        "referer_host", referer_host("referer")
    )
    return count_by_day_course(clicks, "referer_host").select("day_course", "referer_host", "click_count")


COURSE_CLICKS_BY_REFERER_HOST_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE}
SELECT day_course,
  CASE WHEN regexp_matches(f_ref, '^(?i)https?://') THEN lower(regexp_extract(f_ref, '^(?i)https?://([^/?#:]*)', 1)) END
    AS referer_host,
  count(*)::BIGINT AS click_count
FROM counted GROUP BY 1, 2"""


def course_clicks_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per day, course and response status."""
    clicks = counted_clicks(spark, tables_dir, fields=("course_id", "status_code"))
    return count_by_day_course(clicks, "status_code").select("day_course", "status_code", "click_count")


COURSE_CLICKS_BY_STATUS_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE}
SELECT day_course, f_code AS status_code, count(*)::BIGINT AS click_count FROM counted GROUP BY 1, 2"""


def top_courses_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most clicked courses of each log day (ties: smaller course id first)."""
    per_course = log_date(
        counted_clicks(spark, tables_dir).groupBy("log_day", "course_id").agg(F.count(F.lit(1)).alias("clicks"))
    )
    ranked = top_k_per_group(per_course, ["day"], [F.col("clicks").desc(), F.col("course_id").asc()], k)
    return ranked.select("day", "rank", "course_id", "clicks")


TOP_COURSES_PER_DAY_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE},
c AS (SELECT CAST(f_ts AS DATE) AS day, f_course AS course_id, count(*)::BIGINT AS clicks FROM counted GROUP BY 1, 2),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY clicks DESC, course_id) AS INTEGER) AS rank FROM c)
SELECT day, rank, course_id, clicks FROM rk WHERE rank <= 10"""


def daily_unique_visitors_per_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct client addresses and clicks per ``day_course``."""
    clicks = counted_clicks(spark, tables_dir, fields=("course_id", "ip"))
    return clicks.groupBy("day_course").agg(
        F.count_distinct("ip").alias("visitors"), F.count(F.lit(1)).alias("clicks")
    )


DAILY_UNIQUE_VISITORS_PER_COURSE_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE}
SELECT day_course, count(DISTINCT f_ip)::BIGINT AS visitors, count(*)::BIGINT AS clicks FROM counted GROUP BY 1"""


# Sketch precision for visitor estimates: 2^14 buckets, about 0.8% standard error.
VISITOR_SKETCH_LG_K = 14


def approx_unique_visitors_per_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct client addresses per ``day_course`` from a mergeable HLL sketch.

    The sketch keeps small sets exactly and is about 0.8% off (one standard
    error) beyond; sketches per key can be merged across batches or days. The
    address is hashed first so an empty address is still counted.
    """
    clicks = counted_clicks(spark, tables_dir, fields=("course_id", "ip"))
    return clicks.groupBy("day_course").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("ip"), VISITOR_SKETCH_LG_K)).cast("double").alias("visitors_est")
    )


# Rank error of the quantile summaries is 1 / accuracy: 0.001, ten times inside the 0.01 the report needs.
LAG_QUANTILE_ACCURACY = 1000


def ingest_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50/95/99% quantiles of broker time minus log time, per broker hour."""
    valid = valid_clicks(parsed_access_log(spark, tables_dir, "msg_time", fields=("ts",)))
    lag = valid.select(
        floor_time("msg_time", 3600).alias("hour_start"), seconds_between("msg_time", "ts").alias("delay_s")
    )
    agg = lag.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("delay_s", [0.5, 0.95, 0.99], LAG_QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "hour_start", "lines",
        F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"), F.col("_q")[2].alias("p99_s"),
    )


def daily_client_ip_clicks(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest client addresses of each log day by valid requests, with their course hits."""
    valid = valid_clicks(parsed_access_log(spark, tables_dir, fields=("course_id", "ip")))
    per_ip = log_date(valid.groupBy("log_day", "ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("course_id") != 0).alias("course_hits"),
    ))
    ranked = top_k_per_group(per_ip, ["day"], [F.col("hits").desc(), F.col("ip").asc()], k)
    return ranked.select("day", "rank", "ip", "hits", "course_hits")


DAILY_CLIENT_IP_CLICKS_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE},
c AS (SELECT CAST(f_ts AS DATE) AS day, f_ip AS ip, count(*)::BIGINT AS hits,
        count(*) FILTER (WHERE f_course <> 0)::BIGINT AS course_hits
      FROM parsed WHERE error IS NULL GROUP BY 1, 2),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY hits DESC, ip) AS INTEGER) AS rank FROM c)
SELECT day, rank, ip, hits, course_hits FROM rk WHERE rank <= 20"""


def course_click_totals_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time clicks per course with the first and last log day."""
    # yyyyMMdd strings order like the dates they name; convert once per course.
    per_course = counted_clicks(spark, tables_dir).groupBy("course_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.min("log_day").alias("_first"), F.max("log_day").alias("_last")
    )
    return per_course.select(
        "course_id", "clicks",
        F.to_date("_first", "yyyyMMdd").alias("first_day"), F.to_date("_last", "yyyyMMdd").alias("last_day"),
    )


COURSE_CLICK_TOTALS_ALL_DAYS_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE}
SELECT f_course AS course_id, count(*)::BIGINT AS clicks, min(CAST(f_ts AS DATE)) AS first_day,
  max(CAST(f_ts AS DATE)) AS last_day FROM counted GROUP BY 1"""


def publish_course_click_lines(spark: SparkSession, tables_dir: str, output_topic: str = "course-clicks") -> DataFrame:
    """The messages the click publisher sends: one unkeyed message per counted line."""
    clicks = counted_clicks(spark, tables_dir, keep_line=True)
    return clicks.select(
        F.lit(output_topic).alias("topic"), F.lit(None).cast("binary").alias("key"), F.col("line").alias("value")
    )


PUBLISH_COURSE_CLICK_LINES_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE}
SELECT 'course-clicks' AS topic, CAST(NULL AS BLOB) AS key, line AS value FROM counted"""


def hourly_reject_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker hour: all lines, rejected lines and their share, for data-quality alerts."""
    parsed = parsed_access_log(spark, tables_dir, "msg_time", fields=())
    agg = parsed.groupBy(floor_time("msg_time", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("error").isNotNull()).alias("rejects")
    )
    return agg.withColumn("reject_rate", (F.col("rejects") / F.col("lines")).cast("double"))


HOURLY_REJECT_RATE_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE}
SELECT {floor_seconds_sql('msg_time', 3600)} AS hour_start, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE error IS NOT NULL)::BIGINT AS rejects,
  (count(*) FILTER (WHERE error IS NOT NULL) / count(*))::DOUBLE AS reject_rate
FROM parsed GROUP BY 1"""


def course_click_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course and log day with clicks: clicks, clicks on the calendar day before (0 if none) and the change.

    Rows are first reduced to one per course and day; the previous day is then
    found with ``lag`` over each course's days (one row per day, so even the
    busiest course is a small window partition).
    """
    daily = log_date(
        counted_clicks(spark, tables_dir).groupBy("course_id", "log_day").agg(F.count(F.lit(1)).alias("clicks"))
    )
    w = Window.partitionBy("course_id").orderBy("day")
    prev_day, prev_clicks = F.lag("day").over(w), F.lag("clicks").over(w)
    out = daily.select(
        "course_id", "day", "clicks",
        F.when(prev_day == F.date_sub("day", 1), prev_clicks).otherwise(F.lit(0)).cast("long").alias("previous_day_clicks"),
    )
    return out.withColumn("change", F.col("clicks") - F.col("previous_day_clicks"))


COURSE_CLICK_DAY_OVER_DAY_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE},
d AS (SELECT f_course AS course_id, CAST(f_ts AS DATE) AS day, count(*)::BIGINT AS clicks FROM counted GROUP BY 1, 2)
SELECT a.course_id, a.day, a.clicks, coalesce(b.clicks, 0)::BIGINT AS previous_day_clicks,
  (a.clicks - coalesce(b.clicks, 0))::BIGINT AS change
FROM d a LEFT JOIN d b ON a.course_id = b.course_id AND b.day = a.day - 1"""


def daily_search_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course clicks per log day and referring host, keyed ``yyyyMMdd_<host>`` like the course counters.

    Only clicks with an http(s) referer count; this fills the search-click
    counter column of the counter store (``day_search, click_count``).
    """
    clicks = counted_clicks(spark, tables_dir, fields=("course_id", "referer"))
    hosts = clicks.select(F.concat("log_day", F.lit("_"), referer_host("referer")).alias("day_search"))
    return hosts.where(F.col("day_search").isNotNull()).groupBy("day_search").agg(
        F.count(F.lit(1)).alias("click_count")
    )


DAILY_SEARCH_CLICKS_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE}
SELECT log_day || '_' || lower(regexp_extract(f_ref, '^(?i)https?://([^/?#:]*)', 1)) AS day_search,
  count(*)::BIGINT AS click_count
FROM counted WHERE regexp_matches(f_ref, '^(?i)https?://') GROUP BY 1"""
