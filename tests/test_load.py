"""The end-to-end load of the access log: balance, repeats, late messages, restarts and roll-ups."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from comparison import normalize
from conftest import tables_dir
from logwell.plans import clicks, messages, visits
from logwell.sources.streams import file_stream
from logwell.streaming import load
from logwell.streaming.runs import current_run_dir
from logwell.streaming.seen import merged_ranges
from staging import split_table, stage_files


def rows(df):
    return normalize(df.collect())


def run_load(spark, scratch):
    load.load_job(file_stream(spark, f"{scratch}/src", "access_messages", max_files_per_trigger=1), f"{scratch}/out",
                  f"{scratch}/cp", available_now=True).awaitTermination()


def uncommit(scratch, batch_id):
    """Leave the checkpoint as if the job had stopped between a batch's last write and its commit."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        if os.path.exists(f"{scratch}/cp/commits/{name}"):
            os.remove(f"{scratch}/cp/commits/{name}")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_load_matches_the_table_queries_after_restarts_and_roll_ups(spark, scratch, sf):
    d = tables_dir(sf)
    parts = split_table(f"{d}/access_messages.parquet", 3, "msg_time")
    stage_files(f"{scratch}/src", [parts[0], parts[2]])
    run_load(spark, scratch)
    assert load.roll_up(spark, f"{scratch}/out", "2026-03-01 00:00:00") == -1
    assert load.roll_up(spark, f"{scratch}/out", "2026-03-10 00:00:00") == 0
    uncommit(scratch, 1)
    stage_files(f"{scratch}/src", [parts[1]], start_index=2)  # the middle of the log comes last
    run_load(spark, scratch)

    counters = rows(clicks.deduplicated_daily_course_clicks(spark, d))
    assert rows(load.loaded_clicks(spark, f"{scratch}/out")) == counters
    balance = visits.access_log_load_balance(spark, d)
    assert rows(load.load_balance(spark, f"{scratch}/out").select(*balance.columns)) == rows(balance)
    landed = spark.read.parquet(f"{current_run_dir(spark, scratch + '/out')}/landed").drop("batch_id")
    assert rows(landed) == rows(messages.land_access_messages(spark, d).select(*landed.columns))
    for _ in range(2):
        assert load.roll_up(spark, f"{scratch}/out", "2026-04-01 00:00:00") == 2
        assert rows(load.loaded_clicks(spark, f"{scratch}/out")) == counters


def test_delivering_everything_again_only_adds_repeats(spark, scratch):
    part = split_table(f"{tables_dir('sf0.001')}/access_messages.parquet", 1, "msg_time")[0]
    stage_files(f"{scratch}/src", [part])
    run_load(spark, scratch)
    counters, before = rows(load.loaded_clicks(spark, f"{scratch}/out")), load.load_balance(spark, f"{scratch}/out").collect()
    stage_files(f"{scratch}/src", [pa.concat_tables([part, part])], start_index=1)
    run_load(spark, scratch)
    assert rows(load.loaded_clicks(spark, f"{scratch}/out")) == counters
    after = {r.day: r for r in load.load_balance(spark, f"{scratch}/out").collect()}
    for day in before:
        again = after[day.day]
        assert again.delivered_rows == 3 * day.delivered_rows
        assert again.repeated_rows - day.repeated_rows == 2 * day.delivered_rows
        assert [again[k] for k in load.KINDS] == [day[k] for k in load.KINDS]


def test_a_day_that_does_not_balance_stops_the_load(spark, scratch, monkeypatch):
    stage_files(f"{scratch}/src", split_table(f"{tables_dir('sf0.001')}/access_messages.parquet", 1, "msg_time"))
    count = load.count_by_day_course
    # As if some counters were lost on their way to the table.
    monkeypatch.setattr(load, "count_by_day_course", lambda *a: count(*a).where(F.crc32(F.col("day_course").cast("binary")) % 9 > 0))
    with pytest.raises(Exception, match="does not balance"):
        run_load(spark, scratch)
    monkeypatch.setattr(load, "count_by_day_course", count)
    run_load(spark, scratch)
    assert rows(load.loaded_clicks(spark, f"{scratch}/out")) == rows(
        clicks.deduplicated_daily_course_clicks(spark, tables_dir("sf0.001")))


def test_offsets_merge_into_few_ranges(spark):
    given = [(0, 0, 4), (0, 3, 9), (0, 10, 10), (0, 12, 12), (0, 1, 2), (1, 11, 11), (0, 12, 12)]
    frame = spark.createDataFrame([("t", p, 0, a, b) for p, a, b in given],
                                  "topic string, kafka_partition int, span long, first_offset long, last_offset long")
    got = {(r.kafka_partition, r.first_offset, r.last_offset) for r in merged_ranges(frame).collect()}
    assert got == {(0, 0, 10), (0, 12, 12), (1, 11, 11)}
