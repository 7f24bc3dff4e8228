"""Running totals that a stream keeps in its checkpoint and readers take from there.

A batch updates only the keys it holds, in the state store; no table is written
or re-written beside it. :func:`kept_rows` reads all keys with their current
values through Spark's state reader, spread over tasks, while the stream runs or after it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from logwell.functions.time import utc_date
from logwell.operators.running import occurrence_totals
from logwell.operators.tokens import count_tokens, decode_values, distinct_words, drop_listed_words, explode_tokens
from logwell.sinks.tables import write_batch
from logwell.streaming.runs import run_dir, start_writer

WORDS_HELD = 500_000


def keep_rows(
    totals: DataFrame, checkpoint: str, *, processing_time: str | None = None, available_now: bool = False
) -> StreamingQuery:
    """Start a grouped aggregate of a stream whose rows stay in ``checkpoint`` (see :func:`kept_rows`)."""
    writer = totals.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    return start_writer(writer, processing_time=processing_time, available_now=available_now)


def kept_rows(
    spark: SparkSession, checkpoint: str, values: list[str], *, variable: str | None = None, batch_id: int | None = None
) -> DataFrame:
    """One row per key of the state in ``checkpoint``: the grouping columns, then its values under the names ``values``.

    Rows are as of the last finished batch, or of ``batch_id`` (of the last hundred
    batches). ``variable`` names the state variable of a custom processor.
    """
    reader = spark.read.format("statestore")
    if variable:
        reader = reader.option("stateVarName", variable)
    if batch_id is not None:
        reader = reader.option("batchId", int(batch_id))
    state = reader.load(checkpoint)
    held = state.schema["value"].dataType.names
    return state.select("key.*", *(F.col(f"value.`{old}`").alias(new) for old, new in zip(held, values, strict=True)))


def running_total_job(
    lines: DataFrame, checkpoint: str, *, seconds: int = 5, sep: str = " ", available_now: bool = False
) -> StreamingQuery:
    """Cumulative count per word of all lines; after each batch :func:`word_totals` has every word seen so far."""
    counts = count_tokens(explode_tokens(lines, [], sep=sep), [])
    return keep_rows(counts, checkpoint, processing_time=f"{seconds} seconds", available_now=available_now)


def running_filtered_count_job(
    messages: DataFrame, stop_words: DataFrame, checkpoint: str, *, seconds: int = 1, available_now: bool = False
) -> StreamingQuery:
    """Cumulative counts of message words without stop words, read with :func:`word_totals`."""
    tokens = explode_tokens(decode_values(messages), [])
    counts = count_tokens(drop_listed_words(tokens, distinct_words(stop_words)), [])
    return keep_rows(counts, checkpoint, processing_time=f"{seconds} seconds", available_now=available_now)


def daily_word_count_job(
    lines: DataFrame, checkpoint: str, *, seconds: int = 5, available_now: bool = False
) -> StreamingQuery:
    """Word counts per UTC arrival day, read with :func:`word_totals`; late lines count on their own day."""
    counts = count_tokens(explode_tokens(lines.withColumn("day", utc_date("received_at")), ["day"]), ["day"])
    return keep_rows(counts, checkpoint, processing_time=f"{seconds} seconds", available_now=available_now)


def word_totals(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """The counts that one of the jobs above keeps in ``checkpoint``: its grouping columns and ``total``."""
    return kept_rows(spark, checkpoint, ["total"], batch_id=batch_id)


def _count_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per word that a task meets, or a few where its words are too many to hold."""
    held: Counter = Counter()
    for batch in batches:
        for entry in pc.value_counts(batch["word"]).to_pylist():
            held[entry["values"]] += entry["counts"]
        if len(held) > WORDS_HELD:
            yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
            held.clear()
    if held:
        yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})


class _TotalFromSeed(StatefulProcessor):
    """Per word: the total so far, which starts from the seed; each batch gives the total before it and its count."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._total = handle.getValueState("total", "total BIGINT")

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        self._total.update((int(initialState["total"].iloc[0]),))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        n = sum(int(part["n"].sum()) for part in rows)
        before = self._total.get()[0] if self._total.exists() else 0
        self._total.update((before + n,))
        yield pd.DataFrame({"word": [key[0]], "before": [before], "n": [n]})

    def close(self) -> None:
        pass


def seeded_running_job(
    lines: DataFrame, seeds: DataFrame, root: str, checkpoint: str, *, seconds: int = 5, available_now: bool = False
) -> StreamingQuery:
    """Per-occurrence running totals from seed totals, written under each batch's id.

    Every token gives a row with the total it reaches, counted on from the seed
    of its word (``word, total``; repeated seeds add up). Seeds are the stream's
    initial state: they are read when a checkpoint begins and belong to it from
    then on. Words are counted within each task first, so a frequent word costs
    the state one row per task, and its occurrences are written by many tasks.
    :func:`seeded_totals` reads the totals reached, those of unseen seeds included.
    """
    target = run_dir(lines.sparkSession, root, checkpoint)
    counted = explode_tokens(lines, []).mapInArrow(_count_in_task, "word STRING, n BIGINT")
    start = seeds.groupBy("word").agg(F.sum("total").cast("long").alias("total")).groupBy("word")
    reached = counted.groupBy("word").transformWithStateInPandas(
        _TotalFromSeed(), "word STRING, before BIGINT, n BIGINT", "Update", "None", start)

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(occurrence_totals(batch, "word", "n", "before", "running_total"), target, batch_id)

    writer = reached.writeStream.outputMode("update").foreachBatch(run).option("checkpointLocation", checkpoint)
    return start_writer(writer, processing_time=f"{seconds} seconds", available_now=available_now)


def seeded_totals(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """``word, total`` of every word seeded or seen by :func:`seeded_running_job`."""
    return kept_rows(spark, checkpoint, ["total"], variable="total", batch_id=batch_id)
