"""Access-log parsing and course-click counting.

The parse is a chain of projections over the message value: decode, split at
tabs, check the fields in a fixed order and keep the first failure as the
reject reason. Every step is a built-in expression, so it stays inside
whole-stage code generation and works unchanged on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwell.functions.clicks import (
    compact_time,
    course_id,
    day_course_key,
    log_time,
    request_path,
    strict_int,
)
from logwell.functions.text import decode_utf8, split_tokens

# Reject reasons, in the order the checks run.
REJECT_REASONS = ("fields", "time", "status", "request", "course")

PARSED_COLUMNS = ("ip", "ts", "compact_time", "course_id", "status_code", "referer", "error")


def decode_lines(messages: DataFrame, value_col: str = "value", out_col: str = "line") -> DataFrame:
    """Add ``line``: the binary message value decoded as UTF-8 (bad bytes as U+FFFD)."""
    return messages.withColumn(out_col, decode_utf8(value_col))


def parse_click_log(
    lines: DataFrame, line_col: str = "line", fields: tuple[str, ...] = PARSED_COLUMNS, keep_line: bool = True
) -> DataFrame:
    """Parse access-log lines into click fields plus an ``error`` reason.

    Adds the requested ``fields`` among ``ip, ts, compact_time, course_id,
    status_code, referer``, always ``error`` and ``log_day`` (``yyyyMMdd`` of
    the log time). ``error`` is the first failing check among ``fields`` (under
    five tab-separated fields after dropping trailing empty ones), ``time``,
    ``status``, ``request`` and ``course``; with an error every parsed field is
    null. Asking only for the fields a query uses keeps long referers and the
    line itself out of the rows that flow on; ``keep_line=False`` drops the line.
    """
    staged = lines.withColumn("_f", split_tokens(line_col, "\t"))
    staged = staged.select(
        "*",
        F.coalesce(F.size("_f"), F.lit(0)).alias("_nf"),
        F.get("_f", 0).alias("_ip"),
        F.get("_f", 1).alias("_time"),
        F.get("_f", 2).alias("_request"),
        F.get("_f", 3).alias("_status"),
        F.get("_f", 4).alias("_referer"),
    ).drop("_f")
    staged = staged.select(
        "*",
        log_time("_time").alias("_ts"),
        strict_int("_status").alias("_status_code"),
        request_path("_request").alias("_path"),
    )
    staged = staged.withColumn("_course", course_id("_path"))
    error = (
        F.when(F.col("_nf") < 5, F.lit("fields"))
        .when(F.col("_ts").isNull(), F.lit("time"))
        .when(F.col("_status_code").isNull(), F.lit("status"))
        .when(F.col("_path").isNull(), F.lit("request"))
        .when(F.col("_course").isNull(), F.lit("course"))
    )
    staged = staged.withColumn("error", error)
    ok = F.col("error").isNull()
    compact = compact_time("_time")
    outputs = {
        "ip": F.col("_ip"),
        "ts": F.col("_ts"),
        "compact_time": compact,
        "course_id": F.col("_course"),
        "status_code": F.col("_status_code"),
        "referer": F.col("_referer"),
    }
    unknown = set(fields) - set(outputs) - {"error"}
    if unknown:
        raise ValueError(f"unknown click fields {sorted(unknown)}")
    passthrough = [c for c in lines.columns if keep_line or c != line_col]
    out = staged.select(
        *passthrough,
        *[F.when(ok, outputs[f]).alias(f) for f in PARSED_COLUMNS if f in fields and f != "error"],
        F.col("error"),
        F.when(ok, F.substring(compact, 1, 8)).alias("log_day"),
    )
    return evaluate_once(out)


def evaluate_once(df: DataFrame) -> DataFrame:
    """Fence the projections of ``df`` so filters above them cannot be inlined below.

    Catalyst pushes a filter through projections by substituting each column
    with its defining expression; for the parse that copies the whole split and
    regex chain into the filter and evaluates it again for every use (tens of
    times per line). Passing the row through a one-element generator keeps the
    parse evaluated exactly once per line, still inside generated code.
    """
    cols = df.columns
    return df.select(F.explode(F.array(F.struct(*cols))).alias("_row")).select("_row.*")


def valid_clicks(parsed: DataFrame) -> DataFrame:
    """Lines that passed every check (any course id)."""
    return parsed.where(F.col("error").isNull())


def course_clicks(parsed: DataFrame) -> DataFrame:
    """Valid lines on a course page (course id not 0), with their ``day_course`` key."""
    return (
        parsed.where(F.col("error").isNull() & (F.col("course_id") != 0))
        .withColumn("day_course", day_course_key("log_day", "course_id"))
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """Lines that failed a check; ``error`` holds the reason."""
    return parsed.where(F.col("error").isNotNull())


def count_by_day_course(clicks: DataFrame, *extra_keys: str) -> DataFrame:
    """Click counters per ``day_course`` (and any extra grouping keys).

    One shuffle on the key; the partial aggregate before it makes a hot course
    cost one row per map task, not one row per click.
    """
    return clicks.groupBy(*extra_keys, "day_course").agg(F.count(F.lit(1)).alias("click_count"))


def log_date(clicks: DataFrame, out_col: str = "day") -> DataFrame:
    """Add the log date (a DATE) from ``log_day``."""
    return clicks.withColumn(out_col, F.to_date(F.col("log_day"), "yyyyMMdd"))
