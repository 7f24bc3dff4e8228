"""Readers: column pruning on tables, declared schemas and file selection on streams."""

import pyarrow.parquet as pq

from conftest import tables_dir
from logwell.sources.streams import file_stream, message_values
from logwell.sources.tables import read_table
from staging import stage_files


def test_read_table_prunes_columns(spark):
    df = read_table(spark, tables_dir("sf0.01"), "access_messages", "msg_time")
    assert df.columns == ["msg_time"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<msg_time:timestamp>" in plan


def test_file_stream_reads_one_table_from_a_shared_folder(spark, scratch):
    src = f"{scratch}/landing"
    d = tables_dir("sf0.001")
    stage_files(src, [pq.read_table(f"{d}/access_messages.parquet")])
    stage_files(f"{scratch}/other", [pq.read_table(f"{d}/text_lines.parquet")])
    # A file of another table in the same folder must be skipped by the name filter.
    pq.write_table(pq.read_table(f"{d}/text_lines.parquet"), f"{src}/lines-0000.parquet")
    stream = file_stream(spark, src, "access_messages", glob="batch-*.parquet")
    assert stream.isStreaming
    assert [f.name for f in stream.schema] == ["topic", "kafka_partition", "kafka_offset", "msg_time", "msg_key", "value"]
    q = message_values(stream).writeStream.format("memory").queryName("landed_access").trigger(availableNow=True).start()
    q.awaitTermination()
    got = spark.sql("SELECT * FROM landed_access")
    assert "msg_key" not in got.columns
    assert got.count() == read_table(spark, d, "access_messages").count()
