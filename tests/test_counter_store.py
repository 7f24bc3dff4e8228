"""The streamed counter store against the table query that adds the same clicks at once."""

import os

from comparison import normalize
from conftest import tables_dir
from logwell.plans import clicks, counters
from logwell.sinks.counters import upsert_cell_table
from logwell.sources.streams import file_stream
from logwell.sources.tables import read_table
from logwell.streaming.store import counter_store_job, store_counters
from staging import split_table, stage_files


def _rows(df):
    return normalize(df.select("day_course", "click_count").collect())


def test_streamed_increments_equal_the_merged_counters_after_a_replay(spark, scratch):
    d = tables_dir("sf0.01")
    src, root, cp = f"{scratch}/src", f"{scratch}/store", f"{scratch}/cp"
    upsert_cell_table(read_table(spark, d, "counter_cells"), f"{root}/cells")
    stage_files(src, split_table(f"{d}/access_messages.parquet", 2, "msg_time"))

    def run():
        counter_store_job(file_stream(spark, src, "access_messages", max_files_per_trigger=1), root, cp,
                          available_now=True).awaitTermination()
        return _rows(store_counters(spark, root))

    expected = _rows(counters.merge_click_deltas_into_counters(spark, d))
    assert run() == expected
    # As if the job had stopped after the last batch's writes and before its commit.
    for name in ("1", ".1.crc"):
        if os.path.exists(f"{cp}/commits/{name}"):
            os.remove(f"{cp}/commits/{name}")
    assert run() == expected


def test_a_new_store_starts_empty_and_outlives_its_checkpoint(spark, scratch):
    d = tables_dir("sf0.001")
    stage_files(f"{scratch}/src", split_table(f"{d}/access_messages.parquet", 1, "msg_time"))
    once = {r.day_course: r.click_count for r in clicks.daily_course_click_counters(spark, d).collect()}
    for times in (1, 2):
        counter_store_job(file_stream(spark, f"{scratch}/src", "access_messages"), f"{scratch}/store",
                          f"{scratch}/cp{times}", available_now=True).awaitTermination()
        got = {r.day_course: r.click_count for r in store_counters(spark, f"{scratch}/store").collect()}
        assert got == {k: times * n for k, n in once.items()}
