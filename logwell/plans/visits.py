"""Queries over the access log that follow clients, searches and late lines.

They count the same lines as the click counters: valid ones on a course page,
repeated rows included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwell.functions.text import decode_utf8
from logwell.functions.time import MICROS_PER_DAY, floor_time, utc_date, whole_seconds_between
from logwell.operators.clicks import log_date
from logwell.operators.ranking import top_k_per_group
from logwell.plans.clicks import counted_clicks, parsed_access_log
from logwell.plans.duckdb_sql import PARSED_ACCESS_LOG_CTE, decode_utf8_sql, floor_seconds_sql, utc_date_sql
from logwell.sources.tables import read_table

SESSION_GAP_SECONDS = 1800


def number_sessions(blocks: DataFrame) -> DataFrame:
    """Add each client's ``session`` number to its half hours with their ``first`` and ``last`` line."""
    in_order = Window.partitionBy("ip").orderBy("block")
    gap = whole_seconds_between("first", F.lag("last").over(in_order))
    starts = blocks.withColumn("starts", F.when(gap < SESSION_GAP_SECONDS, 0).otherwise(1))
    return starts.withColumn("session", F.sum("starts").over(in_order))


def session_clicks_per_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per client session; a gap of 30 minutes of log time or more starts a new one.

    Two lines in one epoch-aligned half hour are always less than 30 minutes
    apart, so each client's lines are first added up per half hour. The window that
    looks for gaps then sees at most 48 rows a day, even for the busiest crawler.
    """
    clicks = counted_clicks(spark, tables_dir, fields=("course_id", "ip", "ts"))
    blocks = clicks.groupBy("ip", floor_time("ts", SESSION_GAP_SECONDS).alias("block")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("clicks")
    )
    sessions = number_sessions(blocks).groupBy("ip", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("clicks").alias("clicks")
    )
    return sessions.select(
        utc_date("session_start").alias("day"), "ip", "session_start", "session_end", "clicks",
        whole_seconds_between("session_end", "session_start").alias("length_s"),
    )


SESSION_CLICKS_PER_IP_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE},
o AS (SELECT f_ip AS ip, f_ts, lag(f_ts) OVER (PARTITION BY f_ip ORDER BY f_ts) AS before FROM counted),
n AS (SELECT *, sum(CASE WHEN epoch(f_ts) - epoch(before) < 1800 THEN 0 ELSE 1 END)
        OVER (PARTITION BY ip ORDER BY f_ts) AS session FROM o)
SELECT CAST(min(f_ts) AS DATE) AS day, ip, min(f_ts) AS session_start, max(f_ts) AS session_end,
  count(*)::BIGINT AS clicks, (epoch(max(f_ts)) - epoch(min(f_ts)))::BIGINT AS length_s
FROM n GROUP BY ip, session"""


def stream_batch_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker minute, counted lines that land after their log hour has closed, and the longest time after.

    Shows how long hourly windows must stay open before they can be reported.
    """
    clicks = counted_clicks(spark, tables_dir, "msg_time", fields=("course_id", "ts"))
    closed = F.timestamp_micros(F.unix_micros(floor_time("ts", 3600)) + 3_600_000_000)
    overdue = clicks.select(
        floor_time("msg_time", 60).alias("minute_start"),
        F.when(F.col("msg_time") >= closed, whole_seconds_between("msg_time", closed)).alias("overdue_s"),
    )
    return overdue.groupBy("minute_start").agg(
        F.count(F.lit(1)).alias("lines"), F.count("overdue_s").alias("late_lines"), F.max("overdue_s").alias("max_overdue_s")
    )


STREAM_BATCH_LATENESS_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE},
o AS (SELECT msg_time, epoch_us(msg_time) - (epoch_us(f_ts) // 3600000000 + 1) * 3600000000 AS overdue FROM counted)
SELECT {floor_seconds_sql('msg_time', 60)} AS minute_start, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE overdue >= 0)::BIGINT AS late_lines,
  (max(overdue) FILTER (WHERE overdue >= 0) // 1000000)::BIGINT AS max_overdue_s
FROM o GROUP BY 1"""


def daily_new_and_returning_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log day, the clients with counted lines: those seen for the first time and those seen before.

    Clicks are reduced to one row per client and day before each client's first day is looked up.
    """
    visits = counted_clicks(spark, tables_dir, fields=("course_id", "ip")).select("ip", "log_day").distinct()
    first_day = F.min("log_day").over(Window.partitionBy("ip"))
    days = visits.withColumn("is_new", F.col("log_day") == first_day).groupBy("log_day").agg(
        F.count(F.lit(1)).alias("visitors"), F.count_if("is_new").alias("new_visitors")
    )
    return log_date(days).select(
        "day", "visitors", "new_visitors", (F.col("visitors") - F.col("new_visitors")).alias("returning_visitors")
    )


DAILY_NEW_AND_RETURNING_VISITORS_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE},
v AS (SELECT DISTINCT f_ip, CAST(f_ts AS DATE) AS day FROM counted),
f AS (SELECT f_ip, min(day) AS first_day FROM v GROUP BY 1)
SELECT day, count(*)::BIGINT AS visitors, count(*) FILTER (WHERE day = first_day)::BIGINT AS new_visitors,
  count(*) FILTER (WHERE day > first_day)::BIGINT AS returning_visitors
FROM v JOIN f USING (f_ip) GROUP BY 1"""


# Query parameters in which search engines pass on what was searched for.
SEARCH_PARAMETERS = ("q=", "wd=", "query=")
# One escaped byte, text without escapes, or a percent sign that escapes nothing.
URL_PIECE_PATTERN = "%[0-9A-Fa-f]{2}|[^%]+|%"


def url_decoded(value: Column) -> Column:
    """A URL query value as text: ``+`` is a space, ``%41`` a byte of UTF-8; other percent signs stay."""
    pieces = F.regexp_extract_all(F.translate(value, "+", " "), F.lit(URL_PIECE_PATTERN), F.lit(0))
    in_hex = F.transform(
        pieces, lambda p: F.when(p.startswith("%") & (F.length(p) == 3), F.substring(p, 2, 2)).otherwise(F.hex(p))
    )
    return decode_utf8(F.unhex(F.array_join(in_hex, "")))


def search_term(referer: str) -> Column:
    """What was searched for on the http(s) page that a click came from; null or empty when nothing was."""
    url = F.substring_index(F.col(referer), "#", 1)
    query = F.get(F.split(url, r"\?", 2), 1)
    asked = F.filter(
        F.split(query, "&", -1), lambda part: F.greatest(*[part.startswith(p) for p in SEARCH_PARAMETERS])
    )
    value = F.get(F.split(F.get(asked, 0), "=", 2), 1)
    return F.when(url.rlike("^(?i)https?://"), F.btrim(url_decoded(value), F.lit(" \t\r")))


def course_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per course and term that visitors had searched for when a search engine led them there."""
    clicks = counted_clicks(spark, tables_dir, fields=("course_id", "referer"))
    terms = clicks.select("course_id", search_term("referer").alias("term"))
    return terms.where("term <> ''").groupBy("course_id", "term").agg(F.count(F.lit(1)).alias("clicks"))


COURSE_SEARCH_TERMS_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE},
u AS (SELECT f_course, split_part(f_ref, '#', 1) AS url FROM counted WHERE regexp_matches(f_ref, '^(?i)https?://')),
a AS (SELECT f_course, list_filter(string_split(substr(url, strpos(url, '?') + 1), '&'),
        lambda x: regexp_matches(x, '^(q|wd|query)='))[1] AS part FROM u WHERE strpos(url, '?') > 0),
h AS (SELECT f_course, from_hex(array_to_string(list_transform(
        regexp_extract_all(replace(substr(part, strpos(part, '=') + 1), '+', ' '), '{URL_PIECE_PATTERN}'),
        lambda x: CASE WHEN x LIKE '%__' AND x[1] = '%' AND length(x) = 3 THEN upper(x[2:3]) ELSE hex(x) END), '')) AS b
      FROM a WHERE part IS NOT NULL),
t AS (SELECT f_course AS course_id, trim({decode_utf8_sql('b')}, ' ' || chr(9) || chr(13)) AS term FROM h)
SELECT course_id, term, count(*)::BIGINT AS clicks FROM t WHERE term <> '' GROUP BY 1, 2"""


def access_log_load_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker day, every delivered row accounted for as a repeat, a reject, another page or a course click.

    A message is known by its topic, partition and offset; its copies are equal
    and count once beside the repeats.
    """
    ids = ["topic", "kafka_partition", "kafka_offset"]
    parsed = parsed_access_log(spark, tables_dir, *ids, "msg_time")
    kind = F.when(F.col("error").isNotNull(), "reject").when(F.col("course_id") == 0, "page").otherwise("click")
    messages = parsed.groupBy(*ids, utc_date("msg_time").alias("day"), kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    return messages.groupBy("day").agg(
        F.sum("deliveries").alias("delivered_rows"),
        F.sum(F.col("deliveries") - 1).alias("repeated_rows"),
        F.count_if(F.col("kind") == "reject").alias("rejects"),
        F.count_if(F.col("kind") == "page").alias("other_pages"),
        F.count_if(F.col("kind") == "click").alias("course_clicks"),
    )


ACCESS_LOG_LOAD_BALANCE_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE},
d AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, {utc_date_sql('msg_time')} AS day, error, f_course FROM parsed),
n AS (SELECT {utc_date_sql('msg_time')} AS day, count(*) AS delivered FROM parsed GROUP BY 1)
SELECT day, any_value(delivered)::BIGINT AS delivered_rows, (any_value(delivered) - count(*))::BIGINT AS repeated_rows,
  count(*) FILTER (WHERE error IS NOT NULL)::BIGINT AS rejects,
  count(*) FILTER (WHERE error IS NULL AND f_course = 0)::BIGINT AS other_pages,
  count(*) FILTER (WHERE error IS NULL AND f_course <> 0)::BIGINT AS course_clicks
FROM d JOIN n USING (day) GROUP BY day"""


def related_courses(spark: SparkSession, tables_dir: str, min_sessions: int = 2, k: int = 10) -> DataFrame:
    """For each course, the ``k`` courses most closely tied to it by visits: what to recommend on its page.

    Similarity is the share of sessions with both courses among those with either.
    Sessions with the same courses are counted once with their number, and pairs are
    counted one way round before they are shuffled.
    """
    clicks = counted_clicks(spark, tables_dir, fields=("course_id", "ip", "ts"))
    blocks = clicks.groupBy("ip", floor_time("ts", SESSION_GAP_SECONDS).alias("block")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.collect_set("course_id").alias("courses")
    )
    sessions = number_sessions(blocks).groupBy("ip", "session").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("courses")))).alias("courses")
    )
    visits = sessions.groupBy("courses").agg(F.count(F.lit(1)).alias("sessions"))
    per_course = visits.select(F.explode("courses").alias("course"), "sessions").groupBy("course").agg(
        F.sum("sessions").alias("sessions"))
    ways = visits.where(F.size("courses") > 1).select(F.posexplode("courses").alias("at", "a"), "courses", "sessions")
    partners = F.slice("courses", F.col("at") + 2, F.size("courses"))
    together = ways.select("a", F.explode(partners).alias("b"), "sessions").groupBy("a", "b").agg(
        F.sum("sessions").alias("sessions_together")).where(F.col("sessions_together") >= min_sessions)
    for course in ("a", "b"):
        together = together.join(per_course.select(F.col("course").alias(course), F.col("sessions").alias(f"{course}_sessions")), course)
    either = F.col("a_sessions") + F.col("b_sessions") - F.col("sessions_together")
    both_ways = F.explode(F.array(F.struct(F.col("a").alias("course_id"), F.col("b").alias("related_course_id")),
                                  F.struct(F.col("b").alias("course_id"), F.col("a").alias("related_course_id"))))
    pairs = together.select(both_ways.alias("pair"), "sessions_together", (F.col("sessions_together") / either).alias("similarity"))
    order = [F.col("similarity").desc(), F.col("sessions_together").desc(), F.col("related_course_id").asc()]
    return top_k_per_group(pairs.select("pair.*", "sessions_together", "similarity"), ["course_id"], order, k).select(
        "course_id", "rank", "related_course_id", "sessions_together", "similarity")


RELATED_COURSES_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE},
o AS (SELECT f_ip AS ip, f_ts, f_course, lag(f_ts) OVER (PARTITION BY f_ip ORDER BY f_ts) AS before FROM counted),
n AS (SELECT *, sum(CASE WHEN epoch(f_ts) - epoch(before) < 1800 THEN 0 ELSE 1 END)
        OVER (PARTITION BY ip ORDER BY f_ts) AS session FROM o),
v AS (SELECT DISTINCT ip, session, f_course AS c FROM n),
t AS (SELECT c, count(*) AS sessions FROM v GROUP BY 1),
pairs AS (SELECT x.c AS a, y.c AS b, count(*)::BIGINT AS together FROM v x JOIN v y ON x.ip = y.ip AND x.session = y.session AND x.c <> y.c
      GROUP BY 1, 2 HAVING count(*) >= 2),
near AS (SELECT a, b, together, together / (ta.sessions + tb.sessions - together) AS similarity
      FROM pairs JOIN t ta ON ta.c = a JOIN t tb ON tb.c = b),
ranked AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, together DESC, b)::INTEGER AS rank FROM near)
SELECT a AS course_id, rank, b AS related_course_id, together AS sessions_together, similarity FROM ranked WHERE rank <= 10"""


def hourly_click_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of broker time whose clicks are under half or over double of what that hour usually brings.

    Usual is the median of the same hour on the seven days before. Every hour with a
    usual number above 0 has a row, also one in which nothing arrived. Each
    message counts once. Clicks are added up per hour first; each sum then goes to
    the hours that look back at it, so nothing depends on an unbroken series.
    """
    ids = ["topic", "kafka_partition", "kafka_offset"]
    hour = floor_time("msg_time", 3600)
    clicks = counted_clicks(spark, tables_dir, *ids, "msg_time").select(*ids, hour.alias("hour")).distinct()
    per_hour = clicks.groupBy("hour").agg(F.count(F.lit(1)).alias("clicks"))
    seen = per_hour.select(F.explode(F.sequence(F.lit(0), F.lit(7))).alias("days"), "hour", "clicks")
    later = F.timestamp_micros(F.unix_micros("hour") + F.col("days") * MICROS_PER_DAY)
    hours = seen.groupBy(later.alias("hour_start")).agg(
        F.coalesce(F.sum(F.when(F.col("days") == 0, F.col("clicks"))), F.lit(0)).alias("clicks"),
        F.sort_array(F.collect_list(F.when(F.col("days") > 0, F.col("clicks"))), asc=False).alias("before"),
    )
    # Hours without clicks are missing from the list and would stand at its end as 0, so the median is its fourth number.
    usual = hours.select("hour_start", "clicks", F.get("before", 3).alias("usual_clicks")).where("usual_clicks > 0")
    span = read_table(spark, tables_dir, "access_messages", "msg_time").agg(
        F.struct(F.min(hour).alias("first"), F.max(hour).alias("last"))).scalar()
    from_hour = F.timestamp_micros(F.unix_micros(span["first"]) + 7 * MICROS_PER_DAY)
    alert = F.when(F.col("clicks") * 2 < F.col("usual_clicks"), "low").when(F.col("clicks") > F.col("usual_clicks") * 2, "high")
    return usual.where(F.col("hour_start").between(from_hour, span["last"])).withColumn("alert", alert)


HOURLY_CLICK_ALERTS_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE},
d AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, {floor_seconds_sql('msg_time', 3600)} AS h FROM counted),
c AS (SELECT h, count(*) AS n FROM d GROUP BY 1),
span AS (SELECT min({floor_seconds_sql('msg_time', 3600)}) AS first, max({floor_seconds_sql('msg_time', 3600)}) AS last FROM access_messages),
g AS (SELECT unnest(generate_series(first + INTERVAL 168 HOUR, last, INTERVAL 1 HOUR)) AS h FROM span),
u AS (SELECT g.h, k, coalesce(c.n, 0) AS n FROM g CROSS JOIN range(1, 8) r(k) LEFT JOIN c ON c.h = g.h - k * INTERVAL 24 HOUR),
usually AS (SELECT h, median(n)::BIGINT AS usual FROM u GROUP BY 1)
SELECT h AS hour_start, coalesce(c.n, 0)::BIGINT AS clicks, usual AS usual_clicks,
  CASE WHEN coalesce(c.n, 0) < usual / 2 THEN 'low' WHEN coalesce(c.n, 0) > usual * 2 THEN 'high' END AS alert
FROM usually LEFT JOIN c USING (h) WHERE usual > 0"""
