"""Streaming word counts over socket lines and text messages, each batch by itself.

No counts carry over between batches here, so no state is kept and each
micro-batch writes its rows under its batch id. Totals that run on over all
batches are in :mod:`logwell.streaming.state`.

Batch intervals are epoch-aligned cuts of an arrival column, so the rows of
one interval may be spread over several micro-batches; per-interval counts
are then the sum of the micro-batch rows of that interval, which
:func:`interval_totals` computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwell.functions.text import split_tokens
from logwell.functions.time import utc_date
from logwell.operators.preview import print_batches
from logwell.operators.running import running_sum
from logwell.operators.summaries import frequent_words, summarise_words
from logwell.operators.tokens import (
    count_tokens,
    decode_values,
    distinct_words,
    explode_tokens,
    flag_listed_words,
    with_batch,
)
from logwell.operators.windows import add_panes
from logwell.plans.words import BATCH_WORD_COUNT_SQL, WORDS_VIEW, report_line
from logwell.session import fresh_subdir
from logwell.sinks.external import jdbc_append
from logwell.sinks.tables import read_batches, sum_batches, write_batch
from logwell.streaming.runs import current_run_dir, query_run_id, run_dir, start_batches


def interval_tokens(lines: DataFrame, time_col: str, seconds: int, sep: str = " ", decode: bool = False) -> DataFrame:
    """``batch_start, word`` rows of a line stream cut into ``seconds`` intervals of ``time_col``."""
    if decode:
        lines = decode_values(lines)
    return explode_tokens(with_batch(lines, time_col, seconds), ["batch_start"], sep=sep)


def interval_totals(spark: SparkSession, root: str, token_col: str = "word", value_col: str = "total") -> DataFrame:
    """Per-interval counts from the micro-batch rows a per-batch count job wrote under ``root`` (current run)."""
    return sum_batches(spark, current_run_dir(spark, root), ["batch_start", token_col], [value_col])


def batch_rows(spark: SparkSession, root: str, sub: str = "") -> DataFrame:
    """All batch rows a job wrote under ``root`` in its current run (``sub`` names a sub-folder)."""
    path = current_run_dir(spark, root) + (f"/{sub}" if sub else "")
    return read_batches(spark, path)


def batch_count_job(
    lines: DataFrame, path: str, checkpoint: str, *, time_col: str = "received_at", seconds: int = 5,
    sep: str = " ", decode: bool = False, token_col: str = "word", available_now: bool = False,
) -> StreamingQuery:
    """Count tokens per interval and token, writing each micro-batch's counts under its batch id.

    Keeps no state between batches. Outputs go to the run folder of
    ``checkpoint`` under ``path``; :func:`interval_totals` reads them.
    """
    out = run_dir(lines.sparkSession, path, checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        tokens = interval_tokens(batch, time_col, seconds, sep, decode).withColumnRenamed("word", token_col)
        write_batch(count_tokens(tokens, ["batch_start"], token_col=token_col), out, batch_id)

    return start_batches(lines, run, checkpoint, processing_time=f"{seconds} seconds", available_now=available_now)


def batch_sql_job(
    lines: DataFrame, path: str, checkpoint: str, *, time_col: str = "received_at", seconds: int = 5,
    available_now: bool = False,
) -> StreamingQuery:
    """Per micro-batch, expose the tokens as the view ``words`` and count them with SQL.

    The view lives in the batch's own session, so concurrent queries do not see
    each other's batches.
    """
    out = run_dir(lines.sparkSession, path, checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        interval_tokens(batch, time_col, seconds).createOrReplaceTempView(WORDS_VIEW)
        write_batch(batch.sparkSession.sql(BATCH_WORD_COUNT_SQL), out, batch_id)

    return start_batches(lines, run, checkpoint, processing_time=f"{seconds} seconds", available_now=available_now)


def preview_job(
    lines: DataFrame, checkpoint: str, *, time_col: str = "received_at", seconds: int = 5, rows: int = 10,
    available_now: bool = False,
) -> StreamingQuery:
    """Print up to ``rows`` word counts of every batch interval to the console, and write nothing."""
    def run(batch: DataFrame, batch_id: int) -> None:
        print_batches(count_tokens(interval_tokens(batch, time_col, seconds), ["batch_start"]), rows)

    return start_batches(lines, run, checkpoint, processing_time=f"{seconds} seconds", available_now=available_now)


JDBC_COLUMN_TYPES = "run_id VARCHAR(64)"


def jdbc_word_count_job(
    lines: DataFrame, url: str, checkpoint: str, *, table: str = "word_count", properties: dict | None = None,
    time_col: str = "received_at", seconds: int = 5, connections: int = 16, available_now: bool = False,
) -> StreamingQuery:
    """Append each micro-batch's word counts to the relational table ``word_count``.

    Rows carry ``run_id`` (the streaming query id kept in the checkpoint),
    ``batch_id`` and ``batch_start``: the append is at least once, and readers
    drop the rows of a replayed batch by keeping one copy per
    ``(run_id, batch_id)``. A table that is not there yet is created with the
    database's own text type for words, as they can be longer than a row of
    fixed-width columns allows. At most ``connections`` tasks write at a time.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        run_id = query_run_id(batch.sparkSession, checkpoint)
        counts = count_tokens(interval_tokens(batch, time_col, seconds), ["batch_start"], out_col="count")
        rows = counts.select(
            "word", "count", F.lit(run_id).alias("run_id"), F.lit(int(batch_id)).cast("long").alias("batch_id"),
            "batch_start",
        )
        jdbc_append(rows, url, table, properties, column_types=JDBC_COLUMN_TYPES, partitions=connections)

    return start_batches(lines, run, checkpoint, processing_time=f"{seconds} seconds", available_now=available_now)


def _replace_partitions(rows: DataFrame, path: str, *columns: str, fmt: str = "parquet") -> None:
    """Write ``rows`` into folders named by ``columns``, one file each, replacing those that they belong to and no others."""
    rows.repartition(*columns).write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).save(path)


def _restate_report(counts: DataFrame, out: str, batch_id: int) -> None:
    """Add a batch's ``counts`` to those stored, and write the report lines of its intervals over all batches so far.

    Each interval's lines are a folder of their own, replaced as a whole. Of the
    stored counts only those of the same hours are read.
    """
    spark = counts.sparkSession
    counts = counts.withColumn("hour", F.floor(F.unix_seconds("batch_start") / 3600)).persist()
    try:
        _replace_partitions(counts.withColumn("batch_id", F.lit(int(batch_id))), f"{out}/counts", "hour", "batch_id")
        hours = [r.hour for r in counts.select("hour").distinct().collect()]
        if hours:
            fields = "word STRING, total BIGINT, batch_start TIMESTAMP, hour BIGINT, batch_id BIGINT"
            stored = spark.read.schema(fields).option("basePath", f"{out}/counts").parquet(*(f"{out}/counts/hour={h}" for h in hours))
            totals = stored.join(counts.select("batch_start").distinct(), "batch_start", "left_semi").groupBy(
                "batch_start", "word").agg(F.sum("total").alias("total"))
            lines = totals.select(report_line("batch_start", "word", "total").alias("line"),
                                  F.unix_millis("batch_start").alias("interval"))
            _replace_partitions(lines, f"{out}/report", "interval", fmt="text")
    finally:
        counts.unpersist()


def recoverable_word_count_job(
    messages: DataFrame, stop_words: DataFrame, root: str, checkpoint: str, *, seconds: int = 1,
    available_now: bool = False,
) -> StreamingQuery:
    """Word counts per interval without stop words, with a text report and a dropped tally.

    Under ``root/run=<id>``: ``counts/`` (Parquet, by hour and batch id),
    ``tally/`` (Parquet, per batch id) and ``report/`` (text, one folder per
    interval with one line per word). When later messages add to an interval, its
    lines are written anew. A restart from the checkpoint continues the current
    run, so the tally keeps growing; a start without a checkpoint begins a new run
    whose report replaces the old one.
    """
    spark = messages.sparkSession
    out = run_dir(spark, root, checkpoint)
    stop = distinct_words(stop_words)

    def run(batch: DataFrame, batch_id: int) -> None:
        lines = with_batch(decode_values(batch), "msg_time", seconds)
        tokens = lines.select("batch_start", F.explode_outer(split_tokens("value", " ")).alias("word"))
        flagged = flag_listed_words(tokens, stop).persist()
        try:
            counts = count_tokens(flagged.where(~F.col("is_stop") & F.col("word").isNotNull()), ["batch_start"])
            _restate_report(counts, out, batch_id)
            tally = flagged.groupBy("batch_start").agg(F.count_if("is_stop").alias("dropped"))
            write_batch(tally, f"{out}/tally", batch_id)
        finally:
            flagged.unpersist()

    return start_batches(messages, run, checkpoint, processing_time=f"{seconds} seconds", available_now=available_now)


def recoverable_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per interval of the recoverable count's current run (micro-batch rows summed)."""
    return sum_batches(spark, f"{current_run_dir(spark, root)}/counts", ["batch_start", "word"], ["total"])


def dropped_tally(spark: SparkSession, root: str) -> DataFrame:
    """``batch_start, dropped, dropped_total`` of the current run."""
    tally = read_batches(spark, f"{current_run_dir(spark, root)}/tally")
    per = tally.groupBy("batch_start").agg(F.sum("dropped").cast("long").alias("dropped")).withColumn(
        "_day", utc_date("batch_start")
    )
    return running_sum(per, "batch_start", "dropped", "dropped_total", "_day").drop("_day")


def report_lines(spark: SparkSession, root: str) -> DataFrame:
    """The written report of the current run: ``value`` (the line) and ``interval`` (its start in epoch milliseconds).

    Lines end at line feeds only, as words may hold carriage returns.
    """
    return spark.read.option("lineSep", "\n").text(f"{current_run_dir(spark, root)}/report")


def sliding_count_job(
    lines: DataFrame, path: str, checkpoint: str, *, pane_seconds: int = 2, available_now: bool = False
) -> StreamingQuery:
    """Word counts per pane of 2 seconds, which :func:`sliding_totals` adds into sliding windows.

    Each batch writes only the panes of its own lines. Late lines count in their
    windows whenever they come, and no window has to be kept open for them.
    """
    return batch_count_job(lines, path, checkpoint, seconds=pane_seconds, available_now=available_now)


def sliding_totals(
    spark: SparkSession, root: str, *, length_s: int = 10, slide_s: int = 4, offset_s: int = 2
) -> DataFrame:
    """``window_end, word, total`` of sliding windows from the panes under ``root``.

    Windows may have any length and slide whose greatest common divisor is the
    job's pane length; ``offset_s`` shifts their starts.
    """
    return add_panes(batch_rows(spark, root), "batch_start", "total", ["word"], length_s, slide_s, offset_s)


def word_summary_job(
    lines: DataFrame, path: str, checkpoint: str, *, seconds: int = 5, available_now: bool = False
) -> StreamingQuery:
    """Keep a small summary of each hour's words, from which :func:`heavy_words` answers any range of hours.

    Each batch writes the summaries of its own lines; one that runs again replaces them.
    """
    out = run_dir(lines.sparkSession, path, checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        tokens = explode_tokens(with_batch(batch, "received_at", 3600, "hour"), ["hour"])
        write_batch(summarise_words(tokens, ["hour"]), out, batch_id)

    return start_batches(lines, run, checkpoint, processing_time=f"{seconds} seconds", available_now=available_now)


def heavy_words(spark: SparkSession, root: str, start: str, end: str, share: float = 0.005) -> DataFrame:
    """``word, range_tokens, occurrences_est`` of the words with about ``share`` of the tokens from ``start`` to ``end`` (UTC)."""
    inside = (F.col("hour") >= F.lit(f"{start}Z").cast("timestamp")) & (F.col("hour") < F.lit(f"{end}Z").cast("timestamp"))
    return frequent_words(batch_rows(spark, root).where(inside), [], share)


def replay_record_count_job(messages: DataFrame, path: str, *, seconds: int = 5) -> tuple[StreamingQuery, str]:
    """Count messages per interval, reading the whole source again on every run.

    Each run gets a new checkpoint folder under the shared checkpoint root and
    its own output folder, so no positions carry over between runs and every
    run reports the same rows. Returns the query and the run's output folder. For a Kafka source pass
    ``startingOffsets="earliest"`` (see :func:`logwell.sources.streams.kafka_options`).
    """
    spark = messages.sparkSession
    checkpoint = fresh_subdir(spark, "replay-record-counts")
    run_path = f"{path.rstrip('/')}/run={checkpoint.rsplit('-', 1)[-1]}"

    def run(batch: DataFrame, batch_id: int) -> None:
        counts = with_batch(batch, "msg_time", seconds).groupBy("batch_start").agg(F.count(F.lit(1)).alias("records"))
        write_batch(counts, run_path, batch_id)

    return start_batches(messages, run, checkpoint, available_now=True), run_path
