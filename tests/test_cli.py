"""The command line runs named queries and streaming jobs."""

import pytest

from comparison import normalize
from conftest import tables_dir
from logwell.__main__ import STREAM_JOBS, find_query, main
from logwell.plans import clicks, words
from logwell.sinks.external import as_messages, kafka_writer_options
from logwell.sources.streams import kafka_options
from staging import split_table, stage_files


def test_query_command_writes_the_query_rows(spark, scratch):
    d = tables_dir("sf0.001")
    main(["query", "daily_course_click_counters", "--tables", d, "--out", f"{scratch}/daily"])
    got = spark.read.parquet(f"{scratch}/daily")
    assert normalize(got.collect()) == normalize(clicks.daily_course_click_counters(spark, d).collect())
    with pytest.raises(SystemExit):
        find_query("no_such_query")


def test_stream_command_runs_a_job_to_the_end(spark, scratch):
    src = f"{scratch}/src"
    stage_files(src, split_table(f"{tables_dir('sf0.001')}/access_messages.parquet", 2, "msg_time"))
    main(["stream", "click-counters", "--source", src, "--root", f"{scratch}/out", "--checkpoint", f"{scratch}/cp",
          "--max-files", "1", "--available-now"])
    from logwell.streaming.clicks import click_totals

    got = click_totals(spark, f"{scratch}/out")
    expected = clicks.daily_course_click_counters(spark, tables_dir("sf0.001"))
    assert normalize(got.collect()) == normalize(expected.collect())


def test_topic_options_and_message_shape(spark):
    opts = kafka_options("b1:9092,b2:9092", ["web-access", "web-access-m"], starting_offsets="earliest", group_id="clicks")
    assert opts["subscribe"] == "web-access,web-access-m"
    assert opts["startingOffsets"] == "earliest" and opts["kafka.group.id"] == "clicks"
    assert "maxOffsetsPerTrigger" not in opts
    assert kafka_options("b:9092", "t", max_offsets_per_trigger=50_000)["maxOffsetsPerTrigger"] == "50000"
    assert kafka_writer_options("b:9092", "course-clicks") == {
        "kafka.bootstrap.servers": "b:9092", "topic": "course-clicks", "kafka.acks": "1"
    }
    msgs = as_messages(spark.createDataFrame([("line\r",)], "line string"), "line")
    row = msgs.first()
    assert msgs.columns == ["key", "value"] and row.key is None and row.value == "line\r"


def test_click_line_messages_are_the_counted_lines(spark):
    from logwell.streaming.clicks import click_line_messages

    d = tables_dir("sf0.01")
    msgs = click_line_messages(spark.read.parquet(f"{d}/access_messages.parquet"))
    assert msgs.columns == ["key", "value"]
    expected = clicks.publish_course_click_lines(spark, d).select("key", "value")
    assert normalize(msgs.collect()) == normalize(expected.collect())


def test_running_totals_can_be_read_as_a_table(spark, scratch):
    from logwell.streaming.state import word_totals

    src = f"{scratch}/src"
    stage_files(src, split_table(f"{tables_dir('sf0.001')}/text_lines.parquet", 2, "received_at"))
    main(["stream", "running-word-counts", "--source", src, "--checkpoint", f"{scratch}/cp", "--max-files", "1",
          "--available-now"])
    got = word_totals(spark, f"{scratch}/cp")
    assert normalize(got.collect()) == normalize(words.running_word_counts(spark, tables_dir("sf0.001")).collect())


@pytest.mark.parametrize("job", sorted(set(STREAM_JOBS) - {"click-counters", "running-word-counts"}))
def test_every_job_starts_by_name(spark, scratch, job):
    d = tables_dir("sf0.001")
    src = f"{scratch}/src"
    spark.read.parquet(f"{d}/{STREAM_JOBS[job][0]}.parquet").limit(50).coalesce(1).write.parquet(src)
    main(["stream", job, "--source", src, "--tables", d, "--root", f"{scratch}/out", "--checkpoint", f"{scratch}/cp",
          "--available-now"])


@pytest.mark.parametrize("options", [["landing", "--socket", "h:1"], ["word-counts", "--kafka", "b:1", "--topic", "t"],
                                     ["landing", "--kafka", "b:1"]])
def test_live_sources_must_suit_the_job(spark, scratch, options):
    with pytest.raises(SystemExit):
        main(["stream", *options, "--root", f"{scratch}/out", "--checkpoint", f"{scratch}/cp"])
