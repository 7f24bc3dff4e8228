"""Starting queries and telling a fresh start from a restart."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.utils import AnalysisException


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything can be read at ``path`` (works on any file system Spark can read)."""
    try:
        spark.read.format("text").load(path).schema
        return True
    except AnalysisException:
        return False


def has_checkpoint(spark: SparkSession, checkpoint: str) -> bool:
    """Whether ``checkpoint`` holds a query that can be resumed."""
    return path_exists(spark, f"{checkpoint.rstrip('/')}/metadata")


def current_run(spark: SparkSession, root: str, checkpoint: str) -> str:
    """The run id of the outputs that ``checkpoint`` writes under ``root``.

    The id is kept in the checkpoint folder. A start without a checkpoint begins a
    new run; a restart continues the run of its own checkpoint, whichever other
    runs have started since. The run started last is the current one for readers.
    """
    own, marker = f"{checkpoint.rstrip('/')}/run", f"{root.rstrip('/')}/current_run"
    run = spark.read.text(own).first()[0] if has_checkpoint(spark, checkpoint) and path_exists(spark, own) else None
    if run is None:
        run = uuid.uuid4().hex
        _write_line(spark, run, own)
    if not path_exists(spark, marker) or spark.read.text(marker).first()[0] != run:
        _write_line(spark, run, marker)
    return run


def _write_line(spark: SparkSession, line: str, path: str) -> None:
    spark.createDataFrame([(line,)], "value STRING").coalesce(1).write.mode("overwrite").text(path)


def run_dir(spark: SparkSession, root: str, checkpoint: str) -> str:
    """The output folder of the run that ``checkpoint`` belongs to, under ``root``.

    Batch ids start again at 0 with a new checkpoint, so every checkpoint gets
    its own run folder: outputs keyed by batch id never overwrite those of an
    earlier run, and a restart from the checkpoint keeps writing where it was.
    """
    return f"{root.rstrip('/')}/run={current_run(spark, root, checkpoint)}"


def current_run_dir(spark: SparkSession, root: str) -> str:
    """The output folder of the current run under ``root`` (for readers)."""
    marker = f"{root.rstrip('/')}/current_run"
    return f"{root.rstrip('/')}/run={spark.read.text(marker).first()[0]}"


def query_run_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the streaming query kept in ``checkpoint``: the same across restarts, new for a new checkpoint."""
    return spark.read.json(f"{checkpoint.rstrip('/')}/metadata").first()["id"]


def start_batches(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    processing_time: str | None = None,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``batch_fn`` run on every micro-batch.

    ``processing_time`` sets the batch cadence (for example ``"5 seconds"``);
    ``available_now`` processes what is there and stops.
    """
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return start_writer(writer, processing_time=processing_time, available_now=available_now)


def start_writer(
    writer: DataStreamWriter, *, processing_time: str | None = None, available_now: bool = False
) -> StreamingQuery:
    """Start a stream's writer: for what is there now, or a batch every ``processing_time``."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
