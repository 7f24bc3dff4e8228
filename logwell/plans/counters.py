"""Queries over the click-counter store (``counter_cells``) and its lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwell.operators.counters import (
    add_deltas,
    counter_writes,
    fold_deltas,
    latest_cells,
    per_version,
    stored_counters,
    lookup_counters,
    recent_versions,
    row_exists,
)
from logwell.plans.clicks import PARSED_ACCESS_LOG_CTE, counted_clicks, course_click_deltas_per_batch
from logwell.plans.duckdb_sql import floor_seconds_sql
from logwell.sources.tables import read_table

# Row keys of daily course counters: eight date digits, '_', an optional minus and digits.
DAY_COURSE_KEY_PATTERN = r"^[0-9]{8}_-?[0-9]+\z"


def _cells(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, tables_dir, "counter_cells", *cols)


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "counter_requests", "request_id", "row_key")


# Latest write per row key: greatest version, then greatest value with null lowest.
STORED_CTE = """cw AS (SELECT row_key, value, version,
    row_number() OVER (PARTITION BY row_key ORDER BY version DESC, value DESC NULLS LAST) AS rn
  FROM counter_cells WHERE family = 'info' AND qualifier = 'click_count'),
st AS (SELECT row_key, coalesce(value, 0)::BIGINT AS stored FROM cw WHERE rn = 1)"""


def counter_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored click counter for every lookup request (0 when absent)."""
    cells = _cells(spark, tables_dir, "row_key", "family", "qualifier", "value", "version")
    return lookup_counters(_requests(spark, tables_dir), cells).select("request_id", "row_key", "click_count")


COUNTER_LOOKUP_SQL = f"""WITH {STORED_CTE}
SELECT request_id, r.row_key, coalesce(st.stored, 0)::BIGINT AS click_count
FROM counter_requests r LEFT JOIN st ON r.row_key = st.row_key"""


def counter_row_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether any cell exists under each request's row key."""
    return row_exists(_requests(spark, tables_dir), _cells(spark, tables_dir, "row_key")).select(
        "request_id", "row_key", "present"
    )


COUNTER_ROW_EXISTS_SQL = """SELECT request_id, row_key, row_key IN (SELECT row_key FROM counter_cells) AS present
FROM counter_requests"""


def counter_cell_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value and version of every cell after applying all writes as upserts."""
    return latest_cells(_cells(spark, tables_dir, "row_key", "family", "qualifier", "value", "version"))


COUNTER_CELL_LATEST_SQL = """WITH r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
    ORDER BY version DESC, value DESC NULLS LAST) AS rn FROM counter_cells)
SELECT row_key, family, qualifier, value, version FROM r WHERE rn = 1"""


def counter_cell_recent_versions(spark: SparkSession, tables_dir: str, keep: int = 3) -> DataFrame:
    """The three newest distinct writes of every cell."""
    cells = _cells(spark, tables_dir, "row_key", "family", "qualifier", "value", "version")
    return recent_versions(cells, keep).select("row_key", "family", "qualifier", "slot", "value", "version")


COUNTER_CELL_RECENT_VERSIONS_SQL = """WITH d AS (SELECT DISTINCT row_key, family, qualifier, value, version FROM counter_cells),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY row_key, family, qualifier
    ORDER BY version DESC, value DESC NULLS LAST) AS INTEGER) AS slot FROM d)
SELECT row_key, family, qualifier, slot, value, version FROM r WHERE slot <= 3"""


def counter_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the counter store: counted courses and the sum of their stored clicks."""
    cells = _cells(spark, tables_dir, "row_key", "family", "qualifier", "value", "version").where(
        F.col("row_key").rlike(DAY_COURSE_KEY_PATTERN)
    )
    stored = stored_counters(cells).withColumn("day", F.try_to_date(F.substring("row_key", 1, 8), "yyyyMMdd"))
    return stored.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("courses"), F.sum("stored").cast("long").alias("clicks")
    )


COUNTER_DAY_TOTALS_SQL = f"""WITH {STORED_CTE},
d AS (SELECT try_strptime(substr(row_key, 1, 8), '%Y%m%d')::DATE AS day, stored FROM st
      WHERE regexp_full_match(row_key, '[0-9]{{8}}_-?[0-9]+'))
SELECT day, count(*)::BIGINT AS courses, sum(stored)::BIGINT AS clicks FROM d WHERE day IS NOT NULL GROUP BY 1
""".replace("{{", "{").replace("}}", "}")


def merge_click_deltas_into_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored counter + the access log's clicks per ``day_course``: the counter increment."""
    # Each counted click is a delta of 1; the aggregation inside add_deltas sums
    # them (partially, before its one shuffle), so no separate count is needed.
    deltas = counted_clicks(spark, tables_dir).select("day_course", F.lit(1).cast("long").alias("click_count"))
    cells = _cells(spark, tables_dir, "row_key", "family", "qualifier", "value", "version")
    return add_deltas(cells, deltas)


MERGE_CLICK_DELTAS_INTO_COUNTERS_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE},
{STORED_CTE},
dl AS (SELECT day_course, count(*) AS n FROM counted GROUP BY 1)
SELECT coalesce(st.row_key, dl.day_course) AS day_course, (coalesce(st.stored, 0) + coalesce(dl.n, 0))::BIGINT AS click_count
FROM st FULL OUTER JOIN dl ON st.row_key = dl.day_course"""


def counter_reconciliation(
    spark: SparkSession, tables_dir: str, from_day: str = "20260302", to_day: str = "20260315"
) -> DataFrame:
    """Keys of days ``from_day``..``to_day`` where the stored counter differs from the log's count.

    Stored writes and counted clicks are unioned and reduced in one aggregation
    on the key, then compared.
    """
    def in_scope(c: str):
        prefix = F.substring(F.col(c), 1, 8)
        return prefix.rlike("^[0-9]{8}$") & prefix.between(from_day, to_day)

    cells = counter_writes(_cells(spark, tables_dir, "row_key", "family", "qualifier", "value", "version"))
    stored_side = per_version(cells.where(in_scope("row_key")), ["row_key"]).select(
        F.col("row_key").alias("day_course"), "version", "value", F.lit(0).cast("long").alias("_n")
    )
    clicks = counted_clicks(spark, tables_dir).where(in_scope("day_course"))
    click_side = clicks.select(
        "day_course", F.lit(None).cast("long").alias("version"), F.lit(None).cast("long").alias("value"),
        F.lit(1).cast("long").alias("_n"),
    )
    both = stored_side.unionByName(click_side).groupBy("day_course").agg(
        F.max_by("value", "version").alias("_stored"), F.sum("_n").alias("log_clicks")
    )
    out = both.select(
        "day_course",
        F.coalesce(F.col("_stored"), F.lit(0)).cast("long").alias("stored_clicks"),
        F.col("log_clicks").cast("long").alias("log_clicks"),
    )
    return out.withColumn("difference", F.col("stored_clicks") - F.col("log_clicks")).where(F.col("difference") != 0)


COUNTER_RECONCILIATION_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE},
{STORED_CTE},
dl AS (SELECT day_course, count(*) AS n FROM counted GROUP BY 1),
j AS (SELECT coalesce(st.row_key, dl.day_course) AS day_course, coalesce(st.stored, 0)::BIGINT AS stored_clicks,
        coalesce(dl.n, 0)::BIGINT AS log_clicks FROM st FULL OUTER JOIN dl ON st.row_key = dl.day_course)
SELECT day_course, stored_clicks, log_clicks, (stored_clicks - log_clicks)::BIGINT AS difference FROM j
WHERE regexp_full_match(substr(day_course, 1, 8), '[0-9]{{8}}') AND substr(day_course, 1, 8) BETWEEN '20260302' AND '20260315'
  AND stored_clicks <> log_clicks""".replace("{{", "{").replace("}}", "}")


MICROS_PER_HOUR = 3_600_000_000


def counter_drop_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes that lowered a stored click counter; increments never do, so each one means lost clicks.

    Versions are write times in microseconds. Each row key's versions are followed
    hour by hour, and each hour's first version is then compared with the last one
    of the hour before it, so a key with very many writes is spread over tasks.
    """
    cells = counter_writes(_cells(spark, tables_dir, "row_key", "family", "qualifier", "value", "version"))
    versions = per_version(cells, ["row_key"]).select(
        "row_key", "version", F.coalesce("value", F.lit(0)).cast("long").alias("clicks"),
        F.floor(F.col("version") / MICROS_PER_HOUR).alias("hour"),
    )
    in_hour = Window.partitionBy("row_key", "hour").orderBy("version")
    within = versions.withColumn("previous_clicks", F.lag("clicks").over(in_hour))
    at = F.struct("version", "clicks")
    hours = versions.groupBy("row_key", "hour").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    by_hour = Window.partitionBy("row_key").orderBy("hour")
    between = hours.select(
        "row_key", "first.version", "first.clicks", F.lag("last.clicks").over(by_hour).alias("previous_clicks")
    )
    steps = within.drop("hour").unionByName(between).where("clicks < previous_clicks")
    return steps.select(
        "row_key", "version", "previous_clicks", "clicks", (F.col("previous_clicks") - F.col("clicks")).alias("lost_clicks")
    )


COUNTER_DROP_AUDIT_SQL = """WITH v AS (SELECT row_key, version, coalesce(max(value), 0)::BIGINT AS clicks FROM counter_cells
    WHERE family = 'info' AND qualifier = 'click_count' GROUP BY 1, 2),
l AS (SELECT *, lag(clicks) OVER (PARTITION BY row_key ORDER BY version) AS previous_clicks FROM v)
SELECT row_key, version, previous_clicks, clicks, previous_clicks - clicks AS lost_clicks FROM l WHERE clicks < previous_clicks"""


def click_counter_rollup_compaction(
    spark: SparkSession, tables_dir: str, cut_off: str = "2026-03-15 00:00:00"
) -> DataFrame:
    """What folding the per-batch click deltas before ``cut_off`` into empty totals gives per ``day_course``.

    ``logwell.streaming.load.roll_up`` applies it to the counters of a stream.
    """
    return fold_deltas(spark.createDataFrame([], "day_course STRING, total_clicks BIGINT"), course_click_deltas_per_batch(spark, tables_dir), cut_off)


CLICK_COUNTER_ROLLUP_COMPACTION_SQL = f"""WITH {PARSED_ACCESS_LOG_CTE},
d AS (SELECT {floor_seconds_sql('msg_time', 60)} AS batch_start, day_course, count(*) AS n FROM counted GROUP BY 1, 2),
o AS (SELECT *, batch_start < TIMESTAMP '2026-03-15 00:00:00' AS folded FROM d)
SELECT day_course, count(*) FILTER (WHERE folded)::BIGINT AS folded_rows,
  coalesce(sum(n) FILTER (WHERE folded), 0)::BIGINT AS total_clicks,
  count(*) FILTER (WHERE NOT folded)::BIGINT AS open_rows,
  coalesce(sum(n) FILTER (WHERE NOT folded), 0)::BIGINT AS open_clicks
FROM o GROUP BY 1"""
