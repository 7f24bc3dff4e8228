"""A streaming job that adds course clicks to a lasting store of counter cells."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwell.operators.clicks import count_by_day_course, course_clicks
from logwell.operators.counters import stored_counters
from logwell.sinks.counters import increment_counters, read_cells
from logwell.sinks.tables import table_exists, write_batch
from logwell.streaming.clicks import parse_messages
from logwell.streaming.runs import run_dir, start_batches


def _batch_version(spark: SparkSession, cells_path: str, path: str, batch_id: int) -> int:
    """The version of a batch's writes: newer than every stored one at first, and the same when the batch runs again."""
    if not table_exists(spark, f"{path}/batch_id={int(batch_id)}"):
        newest = read_cells(spark, cells_path).agg(F.max("version")).first()[0] or 0
        version = max(newest + 1, time.time_ns() // 1000)
        write_batch(spark.createDataFrame([(version,)], "version BIGINT").coalesce(1), path, batch_id)
    return spark.read.parquet(f"{path}/batch_id={int(batch_id)}").first()["version"]


def counter_store_batch(cells_path: str, root: str):
    """The batch function of :func:`counter_store_job`; ``root/versions`` keeps the version of each batch."""
    def run(batch: DataFrame, batch_id: int) -> None:
        version = _batch_version(batch.sparkSession, cells_path, f"{root}/versions", batch_id)
        deltas = count_by_day_course(course_clicks(parse_messages(batch))).persist()
        try:
            increment_counters(cells_path, deltas, version)
        finally:
            deltas.unpersist()

    return run


def counter_store_job(
    messages: DataFrame, path: str, checkpoint: str, *, available_now: bool = False, processing_time: str = "60 seconds",
) -> StreamingQuery:
    """Add the course clicks of every batch to the counters stored in ``path/cells``.

    The store outlives the checkpoint: a new checkpoint goes on adding to what is
    there. A batch that runs again adds nothing. One job at a time may write to a store.
    """
    root = run_dir(messages.sparkSession, path, checkpoint)
    return start_batches(messages, counter_store_batch(f"{path.rstrip('/')}/cells", root), checkpoint,
                         processing_time=processing_time, available_now=available_now)


def store_counters(spark: SparkSession, path: str) -> DataFrame:
    """Current counters of the store at ``path``: ``day_course, click_count``."""
    return stored_counters(read_cells(spark, f"{path.rstrip('/')}/cells"), "day_course", "click_count")
