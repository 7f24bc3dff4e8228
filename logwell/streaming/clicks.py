"""Streaming jobs over the access-log topic.

* :func:`click_counter_job` - the flagship: parse, route rejects to a
  quarantine, write the batch's counter deltas keyed by batch id and fold them
  into a day-partitioned totals table.
* :func:`landing_job` - land the topic into a date-partitioned table of
  decoded lines, one row per message.
* :func:`dedup_click_counter_job` - counters that count each message once.
* :func:`hourly_click_job` and :func:`course_total_job` - clicks per hour and
  all-time clicks per course, kept in the checkpoint, with no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwell.functions.text import decode_utf8
from logwell.functions.time import floor_time, utc_date
from logwell.operators.clicks import (
    count_by_day_course,
    course_clicks,
    decode_lines,
    parse_click_log,
    rejects,
)
from logwell.plans.messages import MESSAGE_ID
from logwell.sinks.external import kafka_writer_options
from logwell.sinks.tables import merge_partitions, read_batches, write_batch
from logwell.streaming.runs import current_run_dir, run_dir, start_batches
from logwell.streaming.seen import SeenMessages
from logwell.streaming.state import keep_rows, kept_rows

REJECT_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "msg_time", "line", "error"]


def parse_messages(messages: DataFrame) -> DataFrame:
    """Access-log messages parsed into click fields with a reject reason."""
    return parse_click_log(decode_lines(messages).drop("value", "msg_key"))


def fail_on_reject(parsed: DataFrame) -> DataFrame:
    """Strict mode: the first rejected line fails the job with its reason."""
    guard = F.when(
        F.col("error").isNotNull(), F.raise_error(F.concat(F.lit("rejected access-log line: "), F.col("error")))
    )
    return parsed.where(guard.isNull())


def write_click_outputs(parsed: DataFrame, clicks_path: str, rejects_path: str, *, strict: bool = False) -> None:
    """Write parsed lines as two outputs: valid clicks and rejected lines with their reason.

    With ``strict`` the first rejected line fails the write instead.
    """
    if strict:
        parsed = fail_on_reject(parsed)
    parsed = parsed.persist()
    try:
        parsed.where(F.col("error").isNull()).drop("error").write.mode("overwrite").parquet(clicks_path)
        parsed.where(F.col("error").isNotNull()).write.mode("overwrite").parquet(rejects_path)
    finally:
        parsed.unpersist()


def fold_into_totals(deltas: DataFrame, totals_path: str, batch_id: int) -> None:
    """Add one batch's ``day_course`` deltas to the totals table partitioned by log day.

    Each day partition records the last batch folded into it
    (``through_batch``); a replayed batch skips the days that already hold it,
    so folding is idempotent. Only the days the batch touches are re-written.
    """
    new = deltas.select(F.substring("day_course", 1, 8).alias("day"), "day_course", "click_count")

    def merge(old: DataFrame | None, upd: DataFrame) -> DataFrame:
        stamp = F.lit(int(batch_id)).cast("long").alias("through_batch")
        if old is None:
            return upd.select("day_course", "click_count", stamp, "day")
        done = old.where(F.col("through_batch") >= batch_id).select("day").distinct()
        fresh = upd.join(done, "day", "left_anti")
        rows = old.select("day", "day_course", "click_count").unionByName(fresh)
        summed = rows.groupBy("day", "day_course").agg(F.sum("click_count").cast("long").alias("click_count"))
        through = old.groupBy("day").agg(F.max("through_batch").alias("_prev"))
        return summed.join(through, "day", "left").select(
            "day_course", "click_count",
            F.greatest(F.coalesce(F.col("_prev"), F.lit(-1)), F.lit(int(batch_id))).cast("long").alias("through_batch"),
            "day",
        )

    merge_partitions(new, totals_path, "day", merge)


def click_counter_batch(root: str, strict: bool = False):
    """The batch function of the click counter job writing under ``root``.

    Layout: ``rejects/batch_id=N`` (quarantine), ``deltas/batch_id=N`` (the
    counter increments of batch N), ``metrics/batch_id=N`` (lines, rejects and
    counted clicks of the batch) and ``totals`` (partitioned by ``day``).
    """
    root = root.rstrip("/")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_messages(batch)
        if strict:
            parsed = fail_on_reject(parsed)
        # Batch metrics are gathered while the parse is cached, by the first action only.
        metrics = Observation(f"click_batch_{int(batch_id)}")
        parsed = parsed.observe(
            metrics,
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("error").isNotNull()).alias("rejects"),
            F.count_if(F.col("error").isNull() & (F.col("course_id") != 0)).alias("clicks"),
        ).persist()
        try:
            write_batch(rejects(parsed).select(*REJECT_COLUMNS), f"{root}/rejects", batch_id)
            write_batch(count_by_day_course(course_clicks(parsed)), f"{root}/deltas", batch_id)
        finally:
            parsed.unpersist()
        m = metrics.get
        row = [(int(batch_id), int(m["lines"]), int(m["rejects"]), int(m["clicks"]))]
        write_batch(
            spark.createDataFrame(row, "batch BIGINT, lines BIGINT, rejects BIGINT, clicks BIGINT").drop("batch"),
            f"{root}/metrics", batch_id,
        )
        written = spark.read.parquet(f"{root}/deltas/batch_id={int(batch_id)}")
        fold_into_totals(written, f"{root}/totals", batch_id)

    return run


def click_counter_job(
    messages: DataFrame, root: str, checkpoint: str, *, strict: bool = False, available_now: bool = False,
    processing_time: str = "60 seconds",
) -> StreamingQuery:
    """Stream access-log messages into click counters per log day and course.

    No watermark: a late line is added to its own day whenever it arrives.
    Restarting from ``checkpoint`` resumes after the last committed batch; a
    batch interrupted after its writes is re-run and replaces its own outputs.
    """
    target = run_dir(messages.sparkSession, root, checkpoint)
    return start_batches(
        messages, click_counter_batch(target, strict), checkpoint,
        processing_time=processing_time, available_now=available_now,
    )


def click_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current counters: ``day_course, click_count`` from the totals table of the current run."""
    return spark.read.parquet(totals_path(spark, root)).select("day_course", "click_count")


def totals_path(spark: SparkSession, root: str) -> str:
    """Path of the day-partitioned totals table of the current run (for backfills)."""
    return f"{current_run_dir(spark, root)}/totals"


def click_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Counter deltas of every committed batch of the current run: ``day_course, click_count, batch_id``."""
    return read_batches(spark, f"{current_run_dir(spark, root)}/deltas")


def landing_job(messages: DataFrame, path: str, checkpoint: str, *, available_now: bool = False) -> StreamingQuery:
    """Land every message once, late ones too, in a folder per batch partitioned by ``msg_date``.

    A restart from the checkpoint neither loses nor repeats rows. The table is in the
    run folder of the checkpoint under ``path`` (see :func:`landed_table`).
    """
    target = run_dir(messages.sparkSession, path, checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        seen = SeenMessages(batch.sparkSession, f"{target}/seen", batch_id)
        fresh = seen.fresh(batch).withColumn("msg_date", utc_date("msg_time"))
        rows = fresh.select(*MESSAGE_ID, "msg_time", "msg_date", decode_utf8("value").alias("line"))
        rows.write.mode("overwrite").partitionBy("msg_date").parquet(f"{target}/rows/batch_id={int(batch_id)}")
        seen.add(batch)

    return start_batches(messages, run, checkpoint, available_now=available_now)


def dedup_click_counter_job(
    messages: DataFrame, root: str, checkpoint: str, *, available_now: bool = False
) -> StreamingQuery:
    """Click counter deltas counting each message id once, written per batch under ``root/deltas``.

    What has been counted is kept as ranges of offsets, so the state stays small without forgetting anything.
    """
    target = run_dir(messages.sparkSession, root, checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        seen = SeenMessages(batch.sparkSession, f"{target}/seen", batch_id)
        write_batch(count_by_day_course(course_clicks(parse_messages(seen.fresh(batch)))), f"{target}/deltas", batch_id)
        seen.add(batch)

    return start_batches(messages, run, checkpoint, available_now=available_now)


def hourly_click_job(messages: DataFrame, checkpoint: str, *, available_now: bool = False) -> StreamingQuery:
    """Clicks per course and one-hour window of log time, kept in the checkpoint and read with :func:`hourly_clicks`.

    There is no watermark: late lines update their window whenever they come, so
    the state has one row per course and hour for good; it grows with time, not with traffic.
    """
    clicks = course_clicks(parse_messages(messages)).withColumn("window_start", floor_time("ts", 3600))
    counts = clicks.groupBy("window_start", "course_id").agg(F.count(F.lit(1)).alias("clicks"))
    return keep_rows(counts, checkpoint, available_now=available_now)


def hourly_clicks(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``window_start, course_id, clicks`` of every hour that :func:`hourly_click_job` has counted."""
    return kept_rows(spark, checkpoint, ["clicks"])


def course_total_job(messages: DataFrame, checkpoint: str, *, available_now: bool = False) -> StreamingQuery:
    """All-time clicks per course with first and last log day, kept in the checkpoint and read with :func:`course_totals`."""
    clicks = course_clicks(parse_messages(messages)).withColumn("day", F.col("log_day").cast("int"))
    totals = clicks.groupBy("course_id").agg(F.count(F.lit(1)).alias("clicks"), F.min("day"), F.max("day"))
    return keep_rows(totals, checkpoint, available_now=available_now)


def course_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``course_id, clicks, first_day, last_day`` of every course that :func:`course_total_job` has counted."""
    kept = kept_rows(spark, checkpoint, ["clicks", "first_day", "last_day"])
    return kept.withColumns({c: F.to_date(F.col(c).cast("string"), "yyyyMMdd") for c in ("first_day", "last_day")})


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines kept by the click job, per broker day and reason, with the smallest offset."""
    bad = read_batches(spark, f"{current_run_dir(spark, root)}/rejects")
    return bad.groupBy(utc_date("msg_time").alias("day"), F.col("error").alias("reason")).agg(
        F.count(F.lit(1)).alias("rejects"), F.min("kafka_offset").alias("sample_offset")
    )


def landed_table(spark: SparkSession, path: str) -> DataFrame:
    """The landed messages of the current run under ``path``."""
    return spark.read.parquet(f"{current_run_dir(spark, path)}/rows").drop("batch_id")


def batch_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per batch of the current run: lines read, lines rejected and course clicks counted."""
    return read_batches(spark, f"{current_run_dir(spark, root)}/metrics")


def click_line_messages(messages: DataFrame) -> DataFrame:
    """Unkeyed messages, one per counted click line, the line exactly as decoded (``key, value``)."""
    lines = course_clicks(parse_messages(messages))
    return lines.select(F.lit(None).cast("binary").alias("key"), F.col("line").alias("value"))


def publish_click_lines_job(
    messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, *, available_now: bool = False
) -> StreamingQuery:
    """Publish every counted click line of a message stream to ``topic`` (acknowledged by the partition leader).

    Delivery is at least once: a batch re-run after a failure may send its
    messages again. Needs the Kafka connector on the classpath.
    """
    writer = (
        click_line_messages(messages).writeStream.format("kafka")
        .options(**kafka_writer_options(bootstrap_servers, topic)).option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
