"""Visits, searches and counter drops on small made-up rows with hand-worked results."""

import datetime as dt

import pytest

from logwell.plans import counters, visits

MESSAGE = "topic string, kafka_partition int, kafka_offset long, msg_time timestamp, msg_key binary, value binary"


def _messages(spark, folder, lines):
    rows = [("t", 0, i, dt.datetime(2026, 3, 5, 12), None, line.encode()) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, MESSAGE).write.parquet(f"{folder}/access_messages.parquet")


def _line(time, ip="10.0.0.1", referer="-"):
    return f'{ip}\t2026-03-05 {time}\t"GET /class/7.html HTTP/1.1"\t200\t{referer}'


def test_sessions_end_at_gaps_of_half_an_hour(spark, scratch):
    times = ["10:29:59", "10:00:00", "10:59:58", "11:29:58", "11:29:58"]
    _messages(spark, scratch, [_line(t) for t in times] + [_line("10:00:00", ip="")])
    got = {(r.ip, r.session_start.strftime("%H:%M:%S"), r.clicks, r.length_s)
           for r in visits.session_clicks_per_ip(spark, scratch).collect()}
    assert got == {("10.0.0.1", "10:00:00", 3, 3598), ("10.0.0.1", "11:29:58", 2, 0), ("", "10:00:00", 1, 0)}


@pytest.mark.parametrize("referer,term", [
    ("http://s.example/?q=a+b", "a b"),
    ("HTTPS://s.example/?x=1&wd=caf%C3%A9%20&q=no#q=z", "café"),
    ("http://s.example/?query=100%25%zz%", "100%%zz%"),
    ("http://s.example/?q=%FF1", "�1"),
    ("http://s.example/?a?q=1&q=x=y?z", "x=y?z"),
    ("http://s.example/?Q=a", None),
    ("http://s.example/#?q=a", None),
    ("-", None),
])
def test_search_terms(spark, referer, term):
    row = spark.createDataFrame([(referer,)], "referer string").select(visits.search_term("referer").alias("term")).first()
    assert row.term == term


def test_counter_drops_are_found_within_and_between_hours(spark, scratch):
    hour = counters.MICROS_PER_HOUR
    writes = [("a", 5, 1), ("a", 3, 2), ("a", 3, 2), ("a", 9, hour - 1), ("a", None, hour), ("a", 4, 5 * hour), ("b", 1, 1)]
    cells = [(k, "info", "click_count", v, t) for k, v, t in writes]
    spark.createDataFrame(cells, "row_key string, family string, qualifier string, value long, version long").write.parquet(
        f"{scratch}/counter_cells.parquet")
    assert sorted(map(tuple, counters.counter_drop_audit(spark, scratch).collect())) == [("a", 2, 5, 3, 2), ("a", hour, 9, 0, 9)]
