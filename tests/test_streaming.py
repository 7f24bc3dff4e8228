"""Streaming jobs: batch-by-batch outputs, replays and restarts from checkpoints."""

import datetime as dt
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from comparison import normalize
from conftest import tables_dir
from logwell.plans import agents, blocklist, clicks, words
from logwell.sources.streams import file_stream
from logwell.sources.tables import read_table
from logwell.streaming import clicks as sclicks
from logwell.streaming import feeds, state
from logwell.streaming import words as swords
from logwell.streaming.runs import current_run_dir
from staging import split_table, stage_files

SF = "sf0.01"


def _rows(df):
    return normalize(df.collect())


def _lines_table(values, start=0):
    """Made-up socket lines, one second apart."""
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return pa.table({
        "line_id": pa.array(range(start, start + len(values)), pa.int64()),
        "received_at": pa.array([base + dt.timedelta(seconds=start + i) for i in range(len(values))], pa.timestamp("us", tz="UTC")),
        "sent_at": pa.array([None] * len(values), pa.timestamp("us", tz="UTC")),
        "source_host": pa.array(["h"] * len(values)),
        "value": pa.array(values),
    })


def test_click_counter_job_matches_table_and_survives_replay_and_restart(spark, scratch):
    src, root, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    parts = split_table(f"{tables_dir(SF)}/access_messages.parquet", 3, "msg_time")
    stage_files(src, parts[:2])
    stream = file_stream(spark, src, "access_messages", max_files_per_trigger=1)
    sclicks.click_counter_job(stream, root, cp, available_now=True).awaitTermination()
    first_two = sclicks.click_totals(spark, root)
    assert sclicks.click_deltas(spark, root).select("batch_id").distinct().count() == 2

    # Re-running a committed batch (as after a failure before its commit) adds nothing.
    before = _rows(first_two)
    batch1 = spark.read.parquet(f"{src}/batch-0001.parquet")
    sclicks.click_counter_batch(current_run_dir(spark, root))(batch1, 1)
    assert _rows(sclicks.click_totals(spark, root)) == before

    # Restart from the checkpoint after a new file lands: only the new batch runs.
    stage_files(src, parts[2:], start_index=2)
    stream = file_stream(spark, src, "access_messages", max_files_per_trigger=1)
    sclicks.click_counter_job(stream, root, cp, available_now=True).awaitTermination()
    expected = clicks.daily_course_click_counters(spark, tables_dir(SF))
    assert _rows(sclicks.click_totals(spark, root)) == _rows(expected)
    assert sclicks.click_deltas(spark, root).select("batch_id").distinct().count() == 3
    assert _rows(sclicks.quarantine_summary(spark, root)) == _rows(clicks.click_log_reject_counts(spark, tables_dir(SF)))
    m = sclicks.batch_metrics(spark, root).agg(F.sum("lines"), F.sum("rejects"), F.sum("clicks")).first()
    assert m[0] == read_table(spark, tables_dir(SF), "access_messages").count()
    assert m[1] == clicks.click_log_reject_counts(spark, tables_dir(SF)).agg(F.sum("rejects")).first()[0]
    assert m[2] == expected.agg(F.sum("click_count")).first()[0]
    assert sclicks.batch_metrics(spark, root).count() == 3


def test_strict_mode_fails_on_first_reject(spark, scratch):
    parsed = sclicks.parse_messages(read_table(spark, tables_dir("sf0.001"), "access_messages"))
    with pytest.raises(Exception, match="rejected access-log line"):
        sclicks.write_click_outputs(parsed, f"{scratch}/ok", f"{scratch}/bad", strict=True)
    sclicks.write_click_outputs(parsed, f"{scratch}/ok", f"{scratch}/bad")
    assert spark.read.parquet(f"{scratch}/ok").count() + spark.read.parquet(f"{scratch}/bad").count() == parsed.count()


def test_landing_keeps_one_row_per_message_across_restart(spark, scratch):
    src, out, cp = f"{scratch}/src", f"{scratch}/landed", f"{scratch}/cp"
    parts = split_table(f"{tables_dir(SF)}/access_messages.parquet", 2, "msg_time")
    stage_files(src, parts[:1])
    job = lambda: sclicks.landing_job(
        file_stream(spark, src, "access_messages", max_files_per_trigger=1), out, cp,
        available_now=True,
    )
    job().awaitTermination()
    # The second file also repeats the first one's messages (a replayed delivery).
    stage_files(src, [pa.concat_tables([parts[1], parts[0]])], start_index=1)
    job().awaitTermination()
    landed = sclicks.landed_table(spark, out)
    expected = read_table(spark, tables_dir(SF), "access_messages")
    from logwell.plans.messages import landed_messages
    assert _rows(landed.select("topic", "kafka_partition", "kafka_offset", "msg_time", "msg_date", "line")) == _rows(
        landed_messages(expected)
    )


def test_landing_keeps_late_messages(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/landed"
    parts = split_table(f"{tables_dir(SF)}/access_messages.parquet", 3, "msg_time")
    stage_files(src, parts[::-1])  # the oldest messages come last
    sclicks.landing_job(
        file_stream(spark, src, "access_messages", max_files_per_trigger=1), out, f"{scratch}/cp", available_now=True,
    ).awaitTermination()
    from logwell.plans.messages import landed_messages
    assert sclicks.landed_table(spark, out).count() == landed_messages(
        read_table(spark, tables_dir(SF), "access_messages")).count()


def test_a_restart_continues_the_run_of_its_own_checkpoint(spark, scratch):
    from logwell.streaming.runs import run_dir
    parts = split_table(f"{tables_dir(SF)}/access_messages.parquet", 2, "msg_time")
    stage_files(f"{scratch}/src", parts[:1])

    def start(cp):
        sclicks.click_counter_job(file_stream(spark, f"{scratch}/src", "access_messages"), f"{scratch}/out",
                                  f"{scratch}/{cp}", available_now=True).awaitTermination()
        return run_dir(spark, f"{scratch}/out", f"{scratch}/{cp}")

    first, second = start("a"), start("b")
    before = {r.day_course: r.click_count for r in spark.read.parquet(f"{second}/totals").collect()}
    stage_files(f"{scratch}/src", parts[1:], start_index=1)
    assert start("a") == first != second
    assert {r.day_course: r.click_count for r in spark.read.parquet(f"{second}/totals").collect()} == before


def test_a_merge_that_stopped_half_way_is_finished(spark, scratch):
    import shutil

    from logwell.sinks import tables
    path = f"{scratch}/table"
    add = lambda rows: sclicks.fold_into_totals(
        spark.createDataFrame(rows, "day_course string, click_count long"), path, len(rows))
    add([("20260301_1", 5)])
    add([("20260301_1", 2), ("20260302_1", 1)])
    # As if the job had stopped after the old day folder went and before the new one came.
    tables._mark(spark, path, "pending")
    shutil.rmtree(f"{path}/day=20260301")
    add([("20260302_1", 1), ("20260302_2", 1), ("20260302_3", 1)])
    assert {r.day_course: r.click_count for r in spark.read.parquet(path).collect()} == {
        "20260301_1": 7, "20260302_1": 2, "20260302_2": 1, "20260302_3": 1}


def test_windowed_click_jobs_match_tables(spark, scratch):
    src = f"{scratch}/src"
    stage_files(src, split_table(f"{tables_dir(SF)}/access_messages.parquet", 2, "msg_time"))
    for job, read, table_query in [
        (sclicks.hourly_click_job, sclicks.hourly_clicks, clicks.hourly_course_clicks),
        (sclicks.course_total_job, sclicks.course_totals, clicks.course_click_totals_all_days),
    ]:
        cp = f"{scratch}/cp-{job.__name__}"
        job(file_stream(spark, src, "access_messages", max_files_per_trigger=1), cp, available_now=True).awaitTermination()
        got = read(spark, cp)
        assert _rows(got) == _rows(table_query(spark, tables_dir(SF)).select(*got.columns))


def test_per_batch_counts_and_running_counts(spark, scratch):
    src = f"{scratch}/src"
    stage_files(src, [_lines_table(["hello a hello"]), _lines_table(["world a"], start=100)])
    stream = lambda: file_stream(spark, src, "text_lines", max_files_per_trigger=1)

    swords.batch_count_job(stream(), f"{scratch}/a1", f"{scratch}/cp-a1", available_now=True).awaitTermination()
    swords.batch_sql_job(stream(), f"{scratch}/a4", f"{scratch}/cp-a4", available_now=True).awaitTermination()
    for out in ("a1", "a4"):
        per = swords.batch_rows(spark, f"{scratch}/{out}")
        got = {(r.batch_id, r.word, r.total) for r in per.collect()}
        assert got == {(0, "hello", 2), (0, "a", 1), (1, "world", 1), (1, "a", 1)}

    cp = f"{scratch}/cp-t3"
    state.running_total_job(stream(), cp, available_now=True).awaitTermination()
    totals = lambda batch=None: {(r.word, r.total) for r in state.word_totals(spark, cp, batch).collect()}
    assert totals(0) == {("hello", 2), ("a", 1)} and totals() == {("hello", 2), ("a", 2), ("world", 1)}
    # Restart on the same checkpoint after one more line: totals continue.
    stage_files(src, [_lines_table(["hello"], start=200)], start_index=2)
    state.running_total_job(stream(), cp, available_now=True).awaitTermination()
    assert totals() == {("hello", 3), ("a", 2), ("world", 1)}


def test_sliding_window_gives_true_window_counts(spark, scratch):
    src = f"{scratch}/src"
    base = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up arrivals at epoch seconds 1, 5, 5 and 13.
    t = pa.table({
        "line_id": pa.array([1, 2, 3, 4], pa.int64()),
        "received_at": pa.array([base + dt.timedelta(seconds=s) for s in (1, 5, 5, 13)], pa.timestamp("us", tz="UTC")),
        "sent_at": pa.array([None] * 4, pa.timestamp("us", tz="UTC")),
        "source_host": pa.array(["h"] * 4),
        "value": pa.array(["x", "x", "y", "x"]),
    })
    stage_files(src, [t.slice(0, 3), t.slice(3, 1)])
    stream = file_stream(spark, src, "text_lines", max_files_per_trigger=1)
    swords.sliding_count_job(stream, f"{scratch}/t2", f"{scratch}/cp", available_now=True).awaitTermination()
    got = {(int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()), r.word, r.total)
           for r in swords.sliding_totals(spark, f"{scratch}/t2").collect()}
    assert got == {(4, "x", 1), (8, "x", 2), (8, "y", 1), (12, "x", 1), (12, "y", 1), (16, "x", 1), (20, "x", 1)}


def _assert_report_is_exact(spark, root, sf=SF):
    written = swords.report_lines(spark, root).select((F.col("interval") / 1000).cast("timestamp").alias("at"), "value")
    assert _rows(written) == _rows(words.stopword_batch_report(spark, tables_dir(sf)).select("batch_start", "line"))


def test_recoverable_word_count_keeps_tally_across_restart(spark, scratch):
    src, root, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    parts = split_table(f"{tables_dir(SF)}/word_messages.parquet", 3, "msg_time")
    stop = read_table(spark, tables_dir(SF), "stop_words")
    stage_files(src, parts[:2])
    job = lambda checkpoint: swords.recoverable_word_count_job(
        file_stream(spark, src, "word_messages", max_files_per_trigger=1), stop, root, checkpoint, available_now=True
    )
    job(cp).awaitTermination()
    run_before = swords.current_run_dir(spark, root)
    stage_files(src, parts[2:], start_index=2)
    job(cp).awaitTermination()
    assert swords.current_run_dir(spark, root) == run_before

    expected_tally = words.dropped_stopword_tally(spark, tables_dir(SF))
    assert _rows(swords.dropped_tally(spark, root).select("batch_start", "dropped", "dropped_total")) == _rows(expected_tally)
    counts = swords.recoverable_counts(spark, root)
    assert _rows(counts) == _rows(words.stopword_word_counts_recoverable(spark, tables_dir(SF)))
    _assert_report_is_exact(spark, root)

    # A start without a checkpoint begins a new run; the old report is no longer current.
    src = f"{scratch}/fresh"
    stage_files(src, [parts[0].slice(0, 20)])
    job(f"{scratch}/cp-fresh").awaitTermination()
    assert swords.current_run_dir(spark, root) != run_before


def test_word_counts_append_to_jdbc_table(spark, scratch):
    src = f"{scratch}/src"
    stage_files(src, [_lines_table(["hello a hello it's"]), _lines_table(["world a"], start=100)])
    url = f"jdbc:derby:memory:wc{os.getpid()}{abs(hash(scratch)) % 10000};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    stream = file_stream(spark, src, "text_lines", max_files_per_trigger=1)
    swords.jdbc_word_count_job(stream, url, f"{scratch}/cp", properties=props, available_now=True).awaitTermination()
    back = spark.read.format("jdbc").option("url", url).option("dbtable", "word_count").options(**props).load()
    got = sorted((r.word, r["count"], r.batch_id) for r in back.collect())
    assert got == [("a", 1, 0), ("a", 1, 1), ("hello", 2, 0), ("it's", 1, 0), ("world", 1, 1)]


def test_feeds_match_tables(spark, scratch):
    d = tables_dir(SF)
    src_k, src_e = f"{scratch}/k", f"{scratch}/e"
    stage_files(src_k, split_table(f"{d}/keyed_lines.parquet", 2, "received_at"))
    blocked = read_table(spark, d, "blocked_keys")
    feeds.blocklist_filter_job(
        file_stream(spark, src_k, "keyed_lines", max_files_per_trigger=1), blocked, f"{scratch}/kept", f"{scratch}/cp-k",
        available_now=True,
    ).awaitTermination()
    kept = swords.batch_rows(spark, f"{scratch}/kept").drop("batch_id")
    assert _rows(kept) == _rows(blocklist.blocklist_filter_stream(spark, d))

    halves = split_table(f"{d}/agent_events.parquet", 2, "received_at")
    stage_files(f"{src_e}/pushed", halves[:1])
    stage_files(f"{src_e}/polled", halves[1:])
    events = feeds.event_stream(
        file_stream(spark, f"{src_e}/pushed", "agent_events"), file_stream(spark, f"{src_e}/polled", "agent_events")
    )
    feeds.agent_body_count_job(events, f"{scratch}/bodies", f"{scratch}/cp-e", available_now=True).awaitTermination()
    per_interval = swords.batch_rows(spark, f"{scratch}/bodies").groupBy("batch_start", "line").agg(
        F.sum("total").cast("long").alias("total")
    )
    assert _rows(per_interval) == _rows(agents.agent_body_counts(spark, d))


def test_replay_counts_dedup_and_update_jobs_match_tables(spark, scratch):
    d = tables_dir(SF)
    src_w, src_t, src_a = f"{scratch}/w", f"{scratch}/t", f"{scratch}/a"
    stage_files(src_w, split_table(f"{d}/word_messages.parquet", 2, "msg_time"))
    stage_files(src_t, split_table(f"{d}/text_lines.parquet", 2, "received_at"))
    stage_files(src_a, split_table(f"{d}/access_messages.parquet", 2, "msg_time"))
    msgs = lambda: file_stream(spark, src_w, "word_messages", max_files_per_trigger=1)

    runs = []
    for _ in range(2):
        q, run_path = swords.replay_record_count_job(msgs(), f"{scratch}/replay")
        q.awaitTermination()
        runs.append(_rows(spark.read.parquet(run_path).groupBy("batch_start").agg(F.sum("records").cast("long"))))
    assert runs[0] == runs[1] == _rows(words.replay_batch_record_counts(spark, d))

    stop = read_table(spark, d, "stop_words")
    state.running_filtered_count_job(msgs(), stop, f"{scratch}/cp-rf", available_now=True).awaitTermination()
    got_rf = state.word_totals(spark, f"{scratch}/cp-rf")
    assert _rows(got_rf) == _rows(words.running_filtered_word_counts(spark, d))

    lines = file_stream(spark, src_t, "text_lines", max_files_per_trigger=1)
    state.daily_word_count_job(lines, f"{scratch}/cp-dw", available_now=True).awaitTermination()
    got_dw = state.word_totals(spark, f"{scratch}/cp-dw")
    assert _rows(got_dw) == _rows(words.daily_word_counts(spark, d))

    sclicks.dedup_click_counter_job(
        file_stream(spark, src_a, "access_messages", max_files_per_trigger=1), f"{scratch}/dd", f"{scratch}/cp-dd",
        available_now=True,
    ).awaitTermination()
    from logwell.sinks.tables import sum_batches
    got = sum_batches(spark, current_run_dir(spark, f"{scratch}/dd") + "/deltas", ["day_course"], ["click_count"])
    assert _rows(got) == _rows(clicks.deduplicated_daily_course_clicks(spark, d))


def _uncommit(checkpoint, batch_id):
    """Leave the checkpoint as if the job had stopped after the batch's writes and before its commit."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def test_seeded_running_job_replays_and_restarts(spark, scratch):
    src, root, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    stage_files(src, [_lines_table(["hello a hello"]), _lines_table(["world a"], start=100)])
    seeds = spark.createDataFrame([("hello", 1), ("world", 1), ("hello", 0), ("unseen", 7)], "word string, total long")

    def run():
        state.seeded_running_job(file_stream(spark, src, "text_lines", max_files_per_trigger=1), seeds, root, cp,
                                 available_now=True).awaitTermination()
        return sorted((r.batch_id, r.word, r.running_total) for r in swords.batch_rows(spark, root).collect())

    first = [(0, "a", 1), (0, "hello", 2), (0, "hello", 3), (1, "a", 2), (1, "world", 2)]
    assert run() == first
    _uncommit(cp, 1)
    assert run() == first
    stage_files(src, [_lines_table(["hello a"], start=200)], start_index=2)
    assert run() == [*first, (2, "a", 3), (2, "hello", 4)]
    assert {tuple(r) for r in state.seeded_totals(spark, cp).collect()} == {
        ("hello", 4), ("a", 3), ("world", 2), ("unseen", 7)}


def test_seeded_running_job_matches_table_queries(spark, scratch):
    d = tables_dir(SF)
    src = f"{scratch}/src"
    stage_files(src, split_table(f"{d}/text_lines.parquet", 3, "received_at"))
    seeds = read_table(spark, d, "initial_counts")
    stream = file_stream(spark, src, "text_lines", max_files_per_trigger=1)
    state.seeded_running_job(stream, seeds, f"{scratch}/job", f"{scratch}/cp", available_now=True).awaitTermination()
    got = swords.batch_rows(spark, f"{scratch}/job").select("word", "running_total")
    assert _rows(got) == _rows(words.seeded_running_word_counts(spark, d))
    reached = words.seeded_word_state(spark, d)
    assert _rows(state.seeded_totals(spark, f"{scratch}/cp")) == _rows(reached.select("word", reached.columns[-1]))


def test_sliding_job_matches_table_query_in_any_file_order(spark, scratch):
    d = tables_dir(SF)
    stage_files(f"{scratch}/src", split_table(f"{d}/text_lines.parquet", 3, "received_at")[::-1])
    stream = file_stream(spark, f"{scratch}/src", "text_lines", max_files_per_trigger=1)
    swords.sliding_count_job(stream, f"{scratch}/out", f"{scratch}/cp", available_now=True).awaitTermination()
    got = swords.sliding_totals(spark, f"{scratch}/out").select("window_end", "word", "total")
    assert _rows(got) == _rows(words.sliding_window_word_counts(spark, d))


def test_each_batch_prints_its_own_counts(spark, scratch, capsys):
    stage_files(f"{scratch}/src", [_lines_table([" ".join(f"w{n:02}" for n in range(12)) + " w00"]),
                                   _lines_table(["w00 it's"], start=100)])
    swords.preview_job(file_stream(spark, f"{scratch}/src", "text_lines", max_files_per_trigger=1), f"{scratch}/cp",
                       available_now=True).awaitTermination()
    ms = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert capsys.readouterr().out.splitlines() == [
        f"Time: {ms} ms", "(w00,2)", *(f"(w{n:02},1)" for n in range(1, 10)), f"Time: {ms + 100_000} ms", "(it's,1)",
        "(w00,1)"]


def test_mysql_accepts_the_word_table(spark):
    jvm = spark._jvm
    rows = spark.createDataFrame([], "word string, count long, run_id string, batch_id long, batch_start timestamp")
    columns = jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils.schemaString(
        jvm.org.apache.spark.sql.jdbc.JdbcDialects.get("jdbc:mysql://host/db"), rows._jdf.schema(), False,
        jvm.scala.Option.apply(swords.JDBC_COLUMN_TYPES))
    assert columns.split(" , ")[0].split()[1] == "LONGTEXT" and "VARCHAR(64)" in columns


def test_topic_word_and_field_counts_match_tables(spark, scratch):
    d = tables_dir(SF)
    src = f"{scratch}/src"
    stage_files(src, split_table(f"{d}/word_messages.parquet", 3, "msg_time"))
    msgs = lambda: file_stream(spark, src, "word_messages", max_files_per_trigger=1)
    swords.batch_count_job(msgs(), f"{scratch}/w", f"{scratch}/cp-w", time_col="msg_time", decode=True,
                           available_now=True).awaitTermination()
    swords.batch_count_job(msgs(), f"{scratch}/f", f"{scratch}/cp-f", time_col="msg_time", decode=True, sep=",",
                           token_col="field", available_now=True).awaitTermination()
    assert _rows(swords.interval_totals(spark, f"{scratch}/w")) == _rows(words.kafka_batch_word_counts(spark, d))
    fields = swords.interval_totals(spark, f"{scratch}/f", token_col="field")
    assert _rows(fields) == _rows(words.kafka_field_counts(spark, d))


def test_backfill_replaces_days_of_the_click_job_totals(spark, scratch):
    from logwell.sinks.counters import replace_days

    d = tables_dir(SF)
    src, root, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    stage_files(src, split_table(f"{d}/access_messages.parquet", 2, "msg_time"))
    sclicks.click_counter_job(file_stream(spark, src, "access_messages", max_files_per_trigger=1), root, cp,
                              available_now=True).awaitTermination()
    before = {r.day_course: r.click_count for r in sclicks.click_totals(spark, root).collect()}
    backfill = clicks.course_click_counters_backfill(spark, d).withColumn("click_count", F.col("click_count") * 10)
    replace_days(backfill, sclicks.totals_path(spark, root), "20260305", "20260307", through_batch=1)
    after = {r.day_course: r.click_count for r in sclicks.click_totals(spark, root).collect()}
    for k, v in before.items():
        assert after[k] == (v * 10 if "20260305" <= k[:8] <= "20260307" else v)


def test_click_job_crash_between_write_and_commit(spark, scratch):
    src, root, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    parts = split_table(f"{tables_dir(SF)}/access_messages.parquet", 2, "msg_time")
    stage_files(src, parts)
    job = lambda: sclicks.click_counter_job(
        file_stream(spark, src, "access_messages", max_files_per_trigger=1), root, cp, available_now=True
    )
    job().awaitTermination()
    totals = _rows(sclicks.click_totals(spark, root))
    # Simulate a crash after batch 1 wrote its outputs but before its commit was recorded.
    commit = os.path.join(cp, "commits", "1")
    assert os.path.exists(commit)
    os.remove(commit)
    checksum = os.path.join(cp, "commits", ".1.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    job().awaitTermination()
    assert os.path.exists(commit)
    assert _rows(sclicks.click_totals(spark, root)) == totals == _rows(clicks.daily_course_click_counters(spark, tables_dir(SF)))


def test_recoverable_count_crash_between_write_and_commit(spark, scratch):
    src, root, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    stage_files(src, split_table(f"{tables_dir(SF)}/word_messages.parquet", 2, "msg_time"))
    stop = read_table(spark, tables_dir(SF), "stop_words")
    job = lambda: swords.recoverable_word_count_job(
        file_stream(spark, src, "word_messages", max_files_per_trigger=1), stop, root, cp, available_now=True
    )
    job().awaitTermination()
    tally = _rows(swords.dropped_tally(spark, root))
    reports = swords.report_lines(spark, root).count()
    # Simulate a crash after batch 1 wrote its outputs but before its commit was recorded.
    for name in ("1", ".1.crc"):
        path = os.path.join(cp, "commits", name)
        if os.path.exists(path):
            os.remove(path)
    job().awaitTermination()
    assert _rows(swords.dropped_tally(spark, root)) == tally == _rows(words.dropped_stopword_tally(spark, tables_dir(SF)))
    assert swords.report_lines(spark, root).count() == reports


def _messages_table(values, second):
    """Made-up text messages landed at one broker second."""
    at = dt.datetime(2026, 3, 2, 0, 0, second, tzinfo=dt.timezone.utc)
    n = len(values)
    return pa.table({
        "topic": pa.array(["chatter-in"] * n),
        "kafka_partition": pa.array([0] * n, pa.int32()),
        "kafka_offset": pa.array(range(second * 10, second * 10 + n), pa.int64()),
        "msg_time": pa.array([at] * n, pa.timestamp("us", tz="UTC")),
        "msg_key": pa.array([None] * n, pa.binary()),
        "value": pa.array([v.encode() for v in values], pa.binary()),
    })


def test_recoverable_report_lines_and_tally_for_two_batches(spark, scratch):
    src, root, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    stage_files(src, [_messages_table(["hello a hello"], 1), _messages_table(["world a"], 2)])
    stop = spark.createDataFrame([("a",), ("b",), ("c",)], "word string")
    swords.recoverable_word_count_job(
        file_stream(spark, src, "word_messages", max_files_per_trigger=1), stop, root, cp, available_now=True
    ).awaitTermination()
    ms = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp() * 1000)
    lines = sorted(r.value for r in swords.report_lines(spark, root).collect())
    assert lines == [f"Counts at time {ms + 1000} ms (hello,2)", f"Counts at time {ms + 2000} ms (world,1)"]
    tally = sorted((r.dropped, r.dropped_total) for r in swords.dropped_tally(spark, root).collect())
    assert tally == [(1, 1), (1, 2)]


def test_an_interval_met_twice_has_one_report_line_per_word(spark, scratch):
    src, root, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    stage_files(src, [_messages_table(["hello, x"], 1), _messages_table(["y"], 2), _messages_table(["x x"], 1)])
    stop = spark.createDataFrame([("a",)], "word string")
    run = lambda: swords.recoverable_word_count_job(
        file_stream(spark, src, "word_messages", max_files_per_trigger=1), stop, root, cp, available_now=True
    ).awaitTermination()
    run()
    ms = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp() * 1000)
    expected = [f"Counts at time {ms + at} ms ({word})" for at, word in ((1000, "hello,,1"), (1000, "x,3"), (2000, "y,1"))]
    assert sorted(r.value for r in swords.report_lines(spark, root).collect()) == expected
    _uncommit(cp, 2)
    run()
    assert sorted(r.value for r in swords.report_lines(spark, root).collect()) == expected


def test_fresh_checkpoint_starts_a_new_run_without_touching_the_old_one(spark, scratch):
    src1, src2, root = f"{scratch}/src1", f"{scratch}/src2", f"{scratch}/out"
    parts = split_table(f"{tables_dir(SF)}/access_messages.parquet", 2, "msg_time")
    stage_files(src1, parts)
    stage_files(src2, parts[:1])
    sclicks.click_counter_job(file_stream(spark, src1, "access_messages", max_files_per_trigger=1), root,
                              f"{scratch}/cp1", available_now=True).awaitTermination()
    first_run = current_run_dir(spark, root)
    full = _rows(sclicks.click_totals(spark, root))
    assert full == _rows(clicks.daily_course_click_counters(spark, tables_dir(SF)))
    # Same root, new checkpoint: batch ids start again at 0 in a new run folder.
    sclicks.click_counter_job(file_stream(spark, src2, "access_messages", max_files_per_trigger=1), root,
                              f"{scratch}/cp2", available_now=True).awaitTermination()
    assert current_run_dir(spark, root) != first_run
    expected = spark.createDataFrame(parts[0].to_pandas())
    from logwell.operators.clicks import count_by_day_course, course_clicks

    assert _rows(sclicks.click_totals(spark, root)) == _rows(
        count_by_day_course(course_clicks(sclicks.parse_messages(expected)))
    )
    assert _rows(spark.read.parquet(f"{first_run}/totals").select("day_course", "click_count")) == full


def test_streaming_jobs_on_odd_rows(spark, scratch):
    d = tables_dir("odd")
    stage_files(f"{scratch}/a", split_table(f"{d}/access_messages.parquet", 3, "msg_time"))
    sclicks.click_counter_job(file_stream(spark, f"{scratch}/a", "access_messages", max_files_per_trigger=1),
                              f"{scratch}/out", f"{scratch}/cp", available_now=True).awaitTermination()
    assert _rows(sclicks.click_totals(spark, f"{scratch}/out")) == _rows(clicks.daily_course_click_counters(spark, d))
    assert _rows(sclicks.quarantine_summary(spark, f"{scratch}/out")) == _rows(clicks.click_log_reject_counts(spark, d))
    stage_files(f"{scratch}/w", split_table(f"{d}/word_messages.parquet", 3, "msg_time"))
    swords.recoverable_word_count_job(
        file_stream(spark, f"{scratch}/w", "word_messages", max_files_per_trigger=1), read_table(spark, d, "stop_words"),
        f"{scratch}/rw", f"{scratch}/cp2", available_now=True,
    ).awaitTermination()
    assert _rows(swords.dropped_tally(spark, f"{scratch}/rw")) == _rows(words.dropped_stopword_tally(spark, d))
    assert _rows(swords.recoverable_counts(spark, f"{scratch}/rw")) == _rows(words.stopword_word_counts_recoverable(spark, d))
