"""Streaming jobs over keyed socket lines and log-agent events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwell.operators.blocklist import drop_keys, listed_keys, parse_keyed_lines
from logwell.operators.tokens import with_batch
from logwell.plans.agents import event_lines
from logwell.sinks.tables import write_batch
from logwell.streaming.runs import run_dir, start_batches


def blocklist_filter_job(
    lines: DataFrame, blocked: DataFrame, path: str, checkpoint: str, *, seconds: int = 5, available_now: bool = False
) -> StreamingQuery:
    """Split keyed lines into key and payload and drop listed keys, every ``seconds``.

    The static blocklist is joined to each batch by broadcast; kept rows are
    written under the batch id.
    """
    keys = listed_keys(blocked)
    target = run_dir(lines.sparkSession, path, checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        kept = drop_keys(parse_keyed_lines(batch), keys)
        write_batch(kept.select("line_id", "key", "payload"), target, batch_id)

    return start_batches(lines, run, checkpoint, processing_time=f"{seconds} seconds", available_now=available_now)


def event_stream(*sources: DataFrame) -> DataFrame:
    """One stream of agent events from any number of sources of the same columns.

    Events pushed by agents to a collector and events polled from one land in
    different places but have the same schema; their union is one stream.
    """
    cols = ["received_at", "agent_host", "header_time", "body"]
    out = sources[0].select(*cols)
    for s in sources[1:]:
        out = out.unionByName(s.select(*cols))
    return out


def agent_body_count_job(
    events: DataFrame, path: str, checkpoint: str, *, seconds: int = 5, available_now: bool = False
) -> StreamingQuery:
    """Count identical event lines per arrival interval, one output folder per batch id."""
    target = run_dir(events.sparkSession, path, checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        lines = with_batch(event_lines(batch), "received_at", seconds)
        write_batch(lines.groupBy("batch_start", "line").agg(F.count(F.lit(1)).alias("total")), target, batch_id)

    return start_batches(events, run, checkpoint, processing_time=f"{seconds} seconds", available_now=available_now)
