"""Estimated results against exact brute-force answers from the same tables."""

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from logwell.plans import clicks, words
from logwell.sources.streams import file_stream
from logwell.streaming import words as swords
from staging import split_table, stage_files


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_visitor_estimates_within_bounds(spark, dataset):
    d = tables_dir(dataset)
    exact = {r.day_course: r.visitors for r in clicks.daily_unique_visitors_per_course(spark, d).collect()}
    est = {r.day_course: r.visitors_est for r in clicks.approx_unique_visitors_per_course(spark, d).collect()}
    assert set(est) == set(exact)
    rel = [abs(est[k] - v) / v for k, v in exact.items()]
    assert max(rel) <= 0.10
    assert sum(e <= 0.05 for e in rel) >= 0.95 * len(rel)
    assert all(abs(est[k] - v) <= 1 for k, v in exact.items() if v <= 100)


def test_distinct_word_estimates_within_three_percent(spark):
    d = tables_dir("sf0.01")
    lines = spark.read.parquet(f"{d}/text_lines.parquet").collect()
    per_day_tokens, per_day_words = collections.Counter(), collections.defaultdict(set)
    for r in lines:
        day = r.received_at.date()
        toks = [""] if r.value == "" else r.value.split(" ")
        while toks and toks[-1] == "" and r.value != "":
            toks.pop()
        per_day_tokens[day] += len(toks)
        per_day_words[day].update(toks)
    got = words.approx_distinct_words_daily(spark, d).collect()
    assert {r.day for r in got} == set(per_day_tokens)
    for r in got:
        assert r.tokens == per_day_tokens[r.day]
        assert abs(r.distinct_est - len(per_day_words[r.day])) <= 0.03 * len(per_day_words[r.day])


def test_lag_quantiles_within_one_percent_of_rank(spark):
    d = tables_dir("sf0.01")
    valid = clicks.valid_clicks(clicks.parsed_access_log(spark, d, "msg_time", fields=("ts",))).select(
        F.date_trunc("hour", "msg_time").alias("h"),
        ((F.unix_micros("msg_time") - F.unix_micros("ts")) / 1e6).alias("delay"),
    ).collect()
    by_hour = collections.defaultdict(list)
    for r in valid:
        by_hour[r.h].append(r.delay)
    got = clicks.ingest_lag_quantiles(spark, d).collect()
    assert len(got) == len(by_hour)
    for r in got:
        xs = sorted(by_hour[r.hour_start])
        assert r.lines == len(xs)
        n = len(xs)
        for q, v in ((0.5, r.p50_s), (0.95, r.p95_s), (0.99, r.p99_s)):
            lo = xs[max(0, math.ceil((q - 0.01) * n) - 1)]
            hi = xs[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
            assert lo - 1e-6 <= v <= hi + 1e-6


def test_heavy_hitters_are_exactly_the_frequent_words(spark):
    d = tables_dir("sf0.01")
    counts = collections.Counter()
    for r in spark.read.parquet(f"{d}/word_messages.parquet").select("value").collect():
        if r.value is None:
            continue
        s = bytes(r.value).decode("utf-8", "replace")
        toks = [""] if s == "" else s.split(" ")
        while toks and toks[-1] == "" and s != "":
            toks.pop()
        counts.update(toks)
    total = sum(counts.values())
    got = {r.word: r for r in words.heavy_hitter_words(spark, d).collect()}
    must = {w for w, n in counts.items() if n >= 0.005 * total}
    assert must <= set(got)
    for w, r in got.items():
        assert counts[w] >= 0.004 * total
        assert abs(r.occurrences_est - counts[w]) <= 0.01 * counts[w]
        assert abs(r.share_est - r.occurrences_est / total) < 1e-12


def _words_by_hour(spark, d):
    counts = collections.defaultdict(collections.Counter)
    for r in spark.read.parquet(f"{d}/text_lines.parquet").select("received_at", "value").collect():
        toks = r.value.split(" ")
        while len(toks) > 1 and toks[-1] == "" or r.value and toks == [""]:
            toks.pop()
        counts[r.received_at.replace(minute=0, second=0, microsecond=0)].update(toks)
    return counts


def _assert_frequent(counts, found):
    total = sum(counts.values())
    assert {w for w, n in counts.items() if n >= 0.005 * total} <= {r.word for r in found}
    for r in found:
        assert r.range_tokens == total and counts[r.word] >= 0.004 * total
        assert abs(r.occurrences_est - counts[r.word]) <= 0.001 * total


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_heavy_words_of_each_week_within_bounds(spark, dataset):
    d = tables_dir(dataset)
    hours = _words_by_hour(spark, d)
    got = collections.defaultdict(list)
    for r in words.heavy_words_trailing_week(spark, d).collect():
        got[r.last_day].append(r)
    assert set(got) == {h.date() for h, n in hours.items() if n}
    for day, found in got.items():
        _assert_frequent(sum((n for h, n in hours.items() if 0 <= (day - h.date()).days < 7), collections.Counter()), found)


def test_streamed_summaries_answer_any_hours(spark, scratch):
    d = tables_dir("sf0.01")
    stage_files(f"{scratch}/src", split_table(f"{d}/text_lines.parquet", 3, "received_at")[::-1])
    swords.word_summary_job(file_stream(spark, f"{scratch}/src", "text_lines", max_files_per_trigger=1), f"{scratch}/out",
                            f"{scratch}/cp", available_now=True).awaitTermination()
    start, end = dt.datetime(2026, 3, 4, 7), dt.datetime(2026, 3, 9, 19)
    counts = sum((n for h, n in _words_by_hour(spark, d).items() if start <= h < end), collections.Counter())
    _assert_frequent(counts, swords.heavy_words(spark, f"{scratch}/out", str(start), str(end), 0.0045).collect())
