"""Properties that hold whatever the input: batch cuts do not change totals, and filters partition their input."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import tables_dir
from logwell.operators.blocklist import drop_listed, only_listed, parse_keyed_lines
from logwell.operators.tokens import count_tokens, explode_tokens
from logwell.plans import blocklist, words

# Made-up lines over a small alphabet, so words repeat across lines and batches.
LINES = st.lists(st.text(alphabet="ab ,", max_size=10), min_size=1, max_size=20)


@settings(max_examples=15, deadline=None)
@given(LINES, st.lists(st.integers(min_value=0, max_value=3), min_size=20, max_size=20))
def test_word_totals_do_not_depend_on_batch_cuts(spark, lines, cuts):
    rows = [(cuts[i], v) for i, v in enumerate(lines)]
    df = spark.createDataFrame(rows, "batch int, value string")
    per_batch = count_tokens(explode_tokens(df, ["batch"]), ["batch"])
    summed = {r.word: r.t for r in per_batch.groupBy("word").agg(F.sum("total").alias("t")).collect()}
    whole = {r.word: r.total for r in count_tokens(explode_tokens(df, []), []).collect()}
    assert summed == whole


@settings(max_examples=10, deadline=None)
@given(LINES, st.lists(st.sampled_from(["a", "b", "", "ab", " a"]), max_size=4))
def test_kept_and_dropped_partition_the_parsed_lines(spark, lines, listed):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    blocked = spark.createDataFrame([(k, True) for k in listed], "key string, listed boolean")
    keyed = parse_keyed_lines(df)
    kept = {r.line_id for r in drop_listed(keyed, blocked).collect()}
    dropped = {r.line_id for r in only_listed(keyed, blocked).collect()}
    parsed = {i for i, v in enumerate(lines) if "," in v}
    assert kept | dropped == parsed and not kept & dropped


def test_batch_summary_adds_up_and_matches_the_other_blocklist_queries(spark):
    d = tables_dir("sf0.01")
    s = blocklist.blocklist_batch_summary(spark, d).agg(
        F.sum("lines").alias("lines"), F.sum("kept").alias("kept"), F.sum("dropped").alias("dropped"),
        F.sum("unparsed").alias("unparsed"),
    ).first()
    assert s.kept + s.dropped + s.unparsed == s.lines == spark.read.parquet(f"{d}/keyed_lines.parquet").count()
    assert s.kept == blocklist.blocklist_filter_stream(spark, d).count()
    assert s.dropped == blocklist.blocklist_drop_counts(spark, d).agg(F.sum("dropped")).first()[0]


def test_word_count_views_agree(spark):
    d = tables_dir("sf0.01")
    per_batch = words.socket_batch_word_counts(spark, d).groupBy("word").agg(F.sum("total").cast("long").alias("total"))
    running = words.running_word_counts(spark, d)
    daily = words.daily_word_counts(spark, d).groupBy("word").agg(F.sum("total").cast("long").alias("total"))
    a, b, c = ({(r.word, r.total) for r in x.collect()} for x in (per_batch, running, daily))
    assert a == b == c
    state = {r.word: (r.occurrences, r.total - r.seed) for r in words.seeded_word_state(spark, d).collect()}
    assert {w: n for w, n in b} == {w: occ for w, (occ, _) in state.items() if occ > 0}
    assert all(occ == diff for occ, diff in state.values())


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.integers(min_value=-50, max_value=200), st.sampled_from(["x", "y"])), min_size=1, max_size=25),
    st.sampled_from([(10, 4, 2), (10, 4, 0), (60, 15, 0), (6, 6, 0), (9, 3, 6)]),
)
def test_pane_sliding_counts_equal_brute_force(spark, rows, shape):
    from logwell.operators.windows import sliding_counts

    length, slide, offset = shape
    df = spark.createDataFrame(rows, "s long, word string").select(F.timestamp_seconds("s").alias("t"), "word")
    got = {(int(r.window_end.timestamp()), r.word, r.total)
           for r in sliding_counts(df, "t", ["word"], length, slide, offset).collect()}
    want = {}
    for s, w in rows:
        start = s - ((s - offset) % slide)
        while start + length > s:
            want[(start + length, w)] = want.get((start + length, w), 0) + 1
            start -= slide
    assert got == {(e, w, n) for (e, w), n in want.items()}


WRITES = st.lists(
    st.tuples(
        st.sampled_from(["20260305_1", "20260305_2", "x"]), st.sampled_from(["info", "meta"]),
        st.sampled_from(["click_count", "last_batch"]), st.one_of(st.none(), st.integers(-3, 3)), st.integers(0, 4),
    ),
    min_size=1, max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(WRITES)
def test_cell_rules_match_a_plain_statement(spark, writes):
    from logwell.operators.counters import latest_cells, recent_versions

    df = spark.createDataFrame(writes, "row_key string, family string, qualifier string, value long, version long")
    rank = lambda w: (w[4], -1 if w[3] is None else 1, w[3] if w[3] is not None else 0)
    cells = {}
    for w in writes:
        cells.setdefault(w[:3], set()).add(w)
    want_latest = {k: max(ws, key=rank) for k, ws in cells.items()}
    got_latest = {(r.row_key, r.family, r.qualifier): (r.value, r.version) for r in latest_cells(df).collect()}
    assert got_latest == {k: (w[3], w[4]) for k, w in want_latest.items()}
    want_recent = {
        (*k, slot + 1): (w[3], w[4]) for k, ws in cells.items() for slot, w in enumerate(sorted(ws, key=rank, reverse=True)[:3])
    }
    got_recent = {(r.row_key, r.family, r.qualifier, r.slot): (r.value, r.version) for r in recent_versions(df).collect()}
    assert got_recent == want_recent


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 400), st.integers(0, 50)), min_size=1, max_size=8),
    st.integers(1, 60),
)
def test_chunked_occurrence_totals_equal_direct_ranges(spark, counts, chunk):
    from logwell.operators.running import occurrence_totals

    rows = [(f"w{i}", n, seed) for i, (n, seed) in enumerate(counts)]
    df = spark.createDataFrame(rows, "word string, n long, seed long")
    got = sorted((r.word, r.running_total) for r in occurrence_totals(df, "word", "n", "seed", "t", chunk=chunk)
                 .withColumnRenamed("t", "running_total").collect())
    want = sorted((w, v) for w, n, seed in rows for v in range(seed + 1, seed + n + 1))
    assert got == want


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10_000), st.integers(-5, 20)), min_size=1, max_size=60, unique_by=lambda x: x[0]))
def test_bucketed_running_sum_equals_ordered_prefix_sum(spark, rows):
    from logwell.operators.running import running_sum

    df = spark.createDataFrame([(t, v, t // 700) for t, v in rows], "t long, v long, bucket long")
    got = {r.t: r.total for r in running_sum(df, "t", "v", "total", "bucket").collect()}
    acc, want = 0, {}
    for t, v in sorted(rows):
        acc += v
        want[t] = acc
    assert got == want
