"""Operators on small made-up inputs, including odd rows, checked against hand-worked results."""


from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logwell.operators.blocklist import drop_listed, flag_listed, parse_keyed_lines
from logwell.operators.counters import latest_cells, lookup_counters, recent_versions, row_exists
from logwell.operators.running import occurrence_totals, running_sum
from logwell.operators.tokens import count_tokens, drop_words, explode_tokens
from logwell.plans.agents import event_lines
from logwell.sinks.counters import increment_counters, replace_days, upsert_cell_table
from logwell.functions.text import split_tokens

CELL = "row_key string, family string, qualifier string, value long, version long"


def test_blocklist_parse_flag_and_filter(spark):
    # Made-up keyed lines; zhangsan and lisi are listed, kim was reviewed and cleared.
    lines = spark.createDataFrame(
        [(i, v) for i, v in enumerate(["zhangsan,1", "Zhangsan,1", "1,lisi", "kim,2,extra", "kim,", ",3", "kim", "", "lisi,x\r"])],
        "line_id long, value string",
    )
    blocked = spark.createDataFrame(
        [("zhangsan", True), ("lisi", True), ("kim", False), ("zhangsan", True), ("", True)], "key string, listed boolean"
    )
    keyed = parse_keyed_lines(lines)
    kept = drop_listed(keyed, blocked).select("key", "payload").collect()
    assert sorted(map(tuple, kept)) == sorted([("Zhangsan", "1"), ("1", "lisi"), ("kim", "2"), ("kim", "")])
    flags = {r.line_id: r.listed for r in flag_listed(keyed.where("parsed"), blocked).collect()}
    assert flags == {0: True, 1: False, 2: False, 3: False, 4: False, 5: True, 8: True}


def test_counter_cells_latest_lookup_exists_and_versions(spark):
    cells = spark.createDataFrame(
        [
            ("20200215_77", "info", "click_count", 2, 1),
            ("20200215_77", "info", "click_count", 9, 2),
            ("20200215_77", "info", "click_count", 9, 2),
            ("20200216_11", "info", "click_count", None, 5),
            ("20200216_11", "info", "click_count", 4, 5),
            ("20200216_12", "info", "click_count", None, 7),
            ("20200216_13", "meta", "click_count", 40, 1),
        ],
        CELL,
    )
    latest = {(r.row_key, r.family): (r.value, r.version) for r in latest_cells(cells).collect()}
    assert latest[("20200215_77", "info")] == (9, 2)
    assert latest[("20200216_11", "info")] == (4, 5)
    assert latest[("20200216_12", "info")] == (None, 7)
    requests = spark.createDataFrame(
        [(1, "20200215_77"), (2, "20200216_112"), (3, "20200216_12"), (4, "20200216_13"), (5, " 20200215_77")],
        "request_id long, row_key string",
    )
    counts = {r.request_id: r.click_count for r in lookup_counters(requests, cells).collect()}
    assert counts == {1: 9, 2: 0, 3: 0, 4: 0, 5: 0}
    present = {r.request_id: r.present for r in row_exists(requests, cells).collect()}
    assert present == {1: True, 2: False, 3: True, 4: True, 5: False}
    slots = [(r.slot, r.value, r.version) for r in recent_versions(cells).where("row_key = '20200215_77'").orderBy("slot").collect()]
    assert slots == [(1, 9, 2), (2, 2, 1)]


def test_counter_increment_is_replay_safe(spark, scratch):
    path = f"{scratch}/cells"
    deltas = spark.createDataFrame([("20200216_11", 20), ("20200216_12", 30), ("20200216_13", 40)], "day_course string, click_count long")
    upsert_cell_table(spark.createDataFrame([("20200216_11", "info", "click_count", 0, 0)], CELL), path)
    increment_counters(path, deltas, version=1)
    read = lambda: {r.row_key: r.value for r in latest_cells(spark.read.parquet(path)).collect()}
    assert read() == {"20200216_11": 20, "20200216_12": 30, "20200216_13": 40}
    increment_counters(path, deltas, version=2)
    increment_counters(path, deltas, version=2)  # the same batch again
    assert read() == {"20200216_11": 40, "20200216_12": 60, "20200216_13": 80}


def test_replace_days_leaves_other_days(spark, scratch):
    path = f"{scratch}/totals"
    old = spark.createDataFrame([("20260304_1", 5), ("20260305_1", 7), ("20260308_2", 9)], "day_course string, click_count long")
    replace_days(old, path, "20260301", "20260331")
    new = spark.createDataFrame([("20260305_1", 1), ("20260305_3", 2), ("20260309_9", 100)], "day_course string, click_count long")
    replace_days(new, path, "20260305", "20260307")
    got = {r.day_course: r.click_count for r in spark.read.parquet(path).collect()}
    assert got == {"20260304_1": 5, "20260305_1": 1, "20260305_3": 2, "20260308_2": 9}
    # A day of the range whose clicks are all gone is emptied.
    replace_days(new.where("day_course LIKE '20260305%' AND day_course != '20260305_1'"), path, "20260305", "20260305")
    replace_days(new.limit(0), path, "20260304", "20260304")
    got = {r.day_course: r.click_count for r in spark.read.parquet(path).collect()}
    assert got == {"20260305_3": 2, "20260308_2": 9}


def test_event_bodies_strip_cr_and_keep_newlines(spark):
    # Made-up agent bodies, one with an invalid byte.
    bodies = [b"value :0\r", b"value :0", b"va\rlue :1", b"a\xff", b"", b"line1\nline2"]
    df = spark.createDataFrame([(bytearray(b),) for b in bodies], "body binary")
    counts = {r.line: r.n for r in event_lines(df).groupBy("line").agg(F.count("*").alias("n")).collect()}
    assert counts == {"value :0": 2, "value :1": 1, "a�": 1, "": 1, "line1\nline2": 1}


def test_stop_words_counts_across_batches(spark):
    lines = spark.createDataFrame([(0, "hello a hello"), (1, "world a")], "batch long, value string")
    stop = spark.createDataFrame([("a",), ("b",), ("c",), ("a",)], "word string")
    tokens = explode_tokens(lines, ["batch"])
    kept = {(r.batch, r.word, r.total) for r in count_tokens(drop_words(tokens, stop), ["batch"]).collect()}
    assert kept == {(0, "hello", 2), (1, "world", 1)}


def test_running_sum_over_buckets_matches_global_order(spark):
    rows = [(i, i % 7, i // 10) for i in range(95)]
    df = spark.createDataFrame(rows, "t long, v long, bucket long")
    got = sorted((r.t, r.total) for r in running_sum(df, "t", "v", "total", "bucket").collect())
    acc, want = 0, []
    for t, v, _ in rows:
        acc += v
        want.append((t, acc))
    assert got == want


def test_occurrence_totals_chunks_give_every_value_once(spark):
    counts = spark.createDataFrame([("hot", 2503, 7), ("cold", 3, 0), ("none", 0, 5)], "word string, n long, seed long")
    out = occurrence_totals(counts, "word", "n", "seed", "running_total", chunk=100)
    got = {}
    for r in out.collect():
        got.setdefault(r.word, []).append(r.running_total)
    assert sorted(got["hot"]) == list(range(8, 8 + 2503))
    assert sorted(got["cold"]) == [1, 2, 3]
    assert "none" not in got


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=" ab,\t", max_size=8), min_size=1, max_size=6))
def test_split_matches_java_semantics(spark, values):
    def java_split(s, sep):
        if s == "":
            return [""]
        parts = s.split(sep)
        while parts and parts[-1] == "":
            parts.pop()
        return parts

    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", split_tokens("s", " ").alias("sp"), split_tokens("s", ",").alias("sc")).collect()
    for r in rows:
        assert r.sp == java_split(r.s, " ")
        assert r.sc == java_split(r.s, ",")


def test_batch_preview_is_bounded_and_repeatable(spark):
    from logwell.operators.preview import batch_preview

    df = spark.range(1000).withColumn("k", F.col("id") % 17)
    first = batch_preview(df, 10, [F.col("k").desc(), F.col("id")]).collect()
    assert [(r.k, r.id) for r in first] == [(16, i) for i in range(16, 1000, 17)][:10]
    assert batch_preview(df, 5).count() == 5


def test_cell_table_keeps_leading_zero_prefixes(spark, scratch):
    path = f"{scratch}/cells"
    # Made-up row keys whose eight-character prefixes look numeric, one with a leading zero.
    first = spark.createDataFrame([("01234567_1", "info", "click_count", 1, 1), ("20260305_1", "info", "click_count", 5, 1)], CELL)
    upsert_cell_table(first, path)
    upsert_cell_table(spark.createDataFrame([("01234567_1", "info", "click_count", 2, 2)], CELL), path)
    got = {r.row_key: (r.value, r.version) for r in latest_cells(spark.read.parquet(path)).collect()}
    assert got == {"01234567_1": (2, 2), "20260305_1": (5, 1)}
    assert spark.read.parquet(path).count() == 2


def test_broadcast_only_below_row_and_byte_limits(spark):
    from logwell.operators.joins import broadcast_if_small

    words = spark.createDataFrame([("a" * 100,), ("b",), (None,)], "word string")

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    assert hinted(broadcast_if_small(words))
    assert not hinted(broadcast_if_small(words, max_rows=2))
    assert not hinted(broadcast_if_small(words, max_bytes=50))


def test_sliding_windows_take_more_tasks_for_more_text(spark, scratch):
    from logwell.plans import words

    # Made-up lines, one a second over a quarter of an hour, so that windows reach over every span's end; one has no time.
    seconds = F.when(F.col("id") < 900, F.col("id"))
    lines = spark.range(901).select(
        F.timestamp_seconds(seconds).alias("received_at"), F.concat(F.lit("a "), F.repeat(F.lit("b"), 20_000)).alias("value")
    )
    lines.write.parquet(f"{scratch}/text_lines.parquet")
    want = {}
    for second in range(900):
        for end in range(second // 4 * 4 + 4, second + 11, 4):
            want[end] = want.get(end, 0) + 1
    counts = words.sliding_window_word_counts(spark, scratch)
    assert counts.rdd.getNumPartitions() == 9  # 18 MB of text
    got = [(int(r.window_end.timestamp()), r.word[0], r.total) for r in counts.collect()]
    assert sorted(got) == sorted((end, word, n) for end, n in want.items() for word in "ab")
    top = words.sliding_window_top_words(spark, scratch)
    assert top.rdd.getNumPartitions() == 9
    assert sorted((int(r.window_end.timestamp()), r.rank, r.word[0], r.total) for r in top.collect()) == sorted(
        (end, rank, word, n) for end, n in want.items() for rank, word in ((1, "a"), (2, "b")))
