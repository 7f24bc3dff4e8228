"""The access log loaded end to end: landed, quarantined, counted and accounted for.

Under ``root/run=<id>`` a batch writes its own folders of

* ``landed``: one row per message;
* ``rejects``: the messages that are no valid log lines, with the reason;
* ``deltas``: clicks per broker minute and ``day_course``;
* ``balance``: per broker day, what became of every delivered row.

``totals`` holds counters that :func:`roll_up` has added up from old deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwell.functions.time import floor_time, utc_date
from logwell.operators.clicks import count_by_day_course, course_clicks, rejects
from logwell.operators.counters import fold_deltas
from logwell.sinks.tables import read_batches, table_exists, write_batch
from logwell.streaming.clicks import REJECT_COLUMNS, parse_messages
from logwell.streaming.runs import current_run_dir, run_dir, start_batches
from logwell.streaming.seen import SeenMessages

KINDS = ["rejects", "other_pages", "course_clicks"]
TOTALS_SCHEMA = "day_course STRING, total_clicks BIGINT, through BIGINT"


def _written(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """What a batch has written, per broker day: landed messages, rejects and course clicks."""
    landed, bad, deltas = (spark.read.parquet(f"{out}/{t}/batch_id={batch_id}") for t in ("landed", "rejects", "deltas"))
    zero = F.lit(0).cast("long")
    rows = landed.select(utc_date("msg_time").alias("day"), F.lit(1).alias("landed"), zero.alias("bad"), zero.alias("clicks"))
    rows = rows.union(bad.select(utc_date("msg_time"), zero, F.lit(1), zero))
    rows = rows.union(deltas.select(utc_date("batch_start"), zero, zero, "click_count"))
    return rows.groupBy("day").agg(*(F.sum(c).alias(c) for c in ("landed", "bad", "clicks")))


def load_batch(batch: DataFrame, out: str, batch_id: int) -> None:
    """Load one batch below ``out``; fail if what it wrote does not account for every message of each day."""
    spark, batch_id = batch.sparkSession, int(batch_id)
    seen = SeenMessages(spark, f"{out}/seen", batch_id)
    parsed = parse_messages(seen.fresh(batch)).persist()
    try:
        write_batch(parsed.select("topic", "kafka_partition", "kafka_offset", "msg_time", "line"), f"{out}/landed", batch_id)
        write_batch(rejects(parsed).select(*REJECT_COLUMNS), f"{out}/rejects", batch_id)
        clicks = course_clicks(parsed).withColumn("batch_start", floor_time("msg_time", 60))
        write_batch(count_by_day_course(clicks, "batch_start"), f"{out}/deltas", batch_id)

        valid, course = F.col("error").isNull(), F.col("course_id") != 0
        kinds = parsed.groupBy(utc_date("msg_time").alias("day")).agg(
            F.count("*").alias("messages"), F.count_if(~valid).alias("rejects"),
            F.count_if(valid & ~course).alias("other_pages"), F.count_if(valid & course).alias("course_clicks"))
        delivered = batch.groupBy(utc_date("msg_time").alias("day")).agg(F.count("*").alias("delivered_rows"))
        counted = delivered.join(kinds, "day", "left").join(_written(spark, out, batch_id), "day", "left").na.fill(0)
        write_batch(counted.withColumn("repeated_rows", F.col("delivered_rows") - F.col("messages")), f"{out}/balance", batch_id)
        balance = spark.read.parquet(f"{out}/balance/batch_id={batch_id}")
        wrong = balance.where("landed <> messages OR landed <> bad + other_pages + clicks").first()
        if wrong:
            raise ValueError(f"broker day {wrong.day} of batch {batch_id} does not balance: {wrong.asDict()}")
        seen.add(parsed)
    finally:
        parsed.unpersist()


def load_job(
    messages: DataFrame, root: str, checkpoint: str, *, processing_time: str = "60 seconds", available_now: bool = False
) -> StreamingQuery:
    """Load access-log messages end to end, each once, however often or late it is delivered.

    A day that does not balance stops the stream before the batch counts as
    done; the batch runs again at the next start and replaces what it wrote.
    """
    out = run_dir(messages.sparkSession, root, checkpoint)
    return start_batches(messages, lambda batch, n: load_batch(batch, out, n), checkpoint,
                         processing_time=processing_time, available_now=available_now)


def load_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per broker day, the delivered rows and how many were repeats, rejects, other pages and course clicks."""
    columns = ["delivered_rows", "repeated_rows", *KINDS]
    batches = read_batches(spark, f"{current_run_dir(spark, root)}/balance")
    return batches.groupBy("day").agg(*(F.sum(c).alias(c) for c in columns))


def _totals(spark: SparkSession, out: str) -> tuple[int, DataFrame]:
    """(last batch in the newest totals, those totals)."""
    if not table_exists(spark, f"{out}/totals"):
        return -1, spark.createDataFrame([], TOTALS_SCHEMA)
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(f"{out}/totals")
    through = totals.agg(F.max("through")).first()[0]
    return through, totals.where(F.col("through") == through)


def roll_up(spark: SparkSession, root: str, cut_off: str) -> int:
    """Add the deltas of old batches to the totals; returns the last batch that is in them.

    Batches are taken in order, up to the first with clicks from ``cut_off`` (UTC)
    on. New totals are a partition of their own, which Spark puts in place as a
    whole: until then readers use the old ones with all later deltas, so a stop at
    any point changes no counter. Repeating a roll-up changes nothing. Delta folders
    up to the returned batch are not read any more and can be left to the storage's clean-up.
    """
    out = current_run_dir(spark, root)
    through, totals = _totals(spark, out)
    deltas = read_batches(spark, f"{out}/deltas").where(F.col("batch_id") > through)
    recent = F.col("batch_start") >= F.lit(f"{cut_off}Z").cast("timestamp")
    ends = deltas.agg(F.min(F.when(recent, F.col("batch_id"))) - 1, F.max("batch_id")).first()
    last = ends[1] if ends[0] is None else ends[0]
    if last is None or last <= through:
        return through
    folded = fold_deltas(totals, deltas.where(F.col("batch_id") <= last), cut_off)
    folded.select("day_course", "total_clicks", F.lit(last).alias("through")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("through").parquet(f"{out}/totals")
    return last


def loaded_clicks(spark: SparkSession, root: str) -> DataFrame:
    """``day_course, click_count``: the counters from the newest totals and all deltas after them."""
    out = current_run_dir(spark, root)
    through, totals = _totals(spark, out)
    later = read_batches(spark, f"{out}/deltas").where(F.col("batch_id") > through).select("day_course", "click_count")
    rows = totals.select("day_course", F.col("total_clicks").alias("click_count")).union(later)
    return rows.groupBy("day_course").agg(F.sum("click_count").alias("click_count"))
