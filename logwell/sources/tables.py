"""Landed tables: one Parquet dataset per name under a tables directory.

Every reader selects only the columns a query needs, so the Parquet scan reads
just those columns (``ReadSchema`` in the plan) and filters on them are pushed
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Message rows as landed from a topic.
MESSAGE_SCHEMA = (
    "topic STRING, kafka_partition INT, kafka_offset BIGINT, msg_time TIMESTAMP, "
    "msg_key BINARY, value BINARY"
)
TEXT_LINE_SCHEMA = (
    "line_id BIGINT, received_at TIMESTAMP, sent_at TIMESTAMP, source_host STRING, value STRING"
)
KEYED_LINE_SCHEMA = "line_id BIGINT, received_at TIMESTAMP, value STRING"
AGENT_EVENT_SCHEMA = "received_at TIMESTAMP, agent_host STRING, header_time TIMESTAMP, body BINARY"
COUNTER_CELL_SCHEMA = "row_key STRING, family STRING, qualifier STRING, value BIGINT, version BIGINT"
COUNTER_REQUEST_SCHEMA = "request_id BIGINT, requested_at TIMESTAMP, row_key STRING"
BLOCKED_KEY_SCHEMA = "key STRING, listed BOOLEAN, added_at TIMESTAMP, note STRING"
STOP_WORD_SCHEMA = "word STRING"
INITIAL_COUNT_SCHEMA = "word STRING, total BIGINT"

SCHEMAS = {
    "access_messages": MESSAGE_SCHEMA,
    "word_messages": MESSAGE_SCHEMA,
    "text_lines": TEXT_LINE_SCHEMA,
    "keyed_lines": KEYED_LINE_SCHEMA,
    "agent_events": AGENT_EVENT_SCHEMA,
    "counter_cells": COUNTER_CELL_SCHEMA,
    "counter_requests": COUNTER_REQUEST_SCHEMA,
    "blocked_keys": BLOCKED_KEY_SCHEMA,
    "stop_words": STOP_WORD_SCHEMA,
    "initial_counts": INITIAL_COUNT_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``, keeping only ``columns`` (all when none)."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
