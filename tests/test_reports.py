"""Reports, recommendations, alerts and patterns on small made-up rows with hand-worked results."""

import datetime as dt

import pytest

from logwell.plans import agents, reports, visits, words

MESSAGE = "topic string, kafka_partition int, kafka_offset long, msg_time timestamp, msg_key binary, value binary"
NOON = dt.datetime(2026, 3, 5, 12)


def _messages(spark, folder, rows):
    """Write (offset, broker time, line) as messages; a repeated offset is a repeated delivery."""
    rows = [("t", 0, offset, time, None, line.encode()) for offset, time, line in rows]
    spark.createDataFrame(rows, MESSAGE).write.mode("overwrite").parquet(f"{folder}/access_messages.parquet")


def _line(time, course, ip="10.0.0.1", status=200, referer="-"):
    return f'{ip}\t{time}\t"GET /class/{course}.html HTTP/1.1"\t{status}\t{referer}'


def test_related_courses_count_sessions_not_clicks(spark, scratch):
    seen = {"a": [1, 2, 3], "b": [1, 2, 2, 1], "c": [1, 3], "d": [1], "e": [4, 5]}
    lines = [_line("2026-03-05 10:00:00", course, ip) for ip, courses in seen.items() for course in courses]
    _messages(spark, scratch, [(i, NOON, line) for i, line in enumerate(lines)])
    got = sorted(map(tuple, visits.related_courses(spark, scratch).collect()))
    assert got == [(1, 1, 2, 2, 0.5), (1, 2, 3, 2, 0.5), (2, 1, 1, 2, 0.5), (3, 1, 1, 2, 0.5)]


def test_an_hour_without_clicks_is_an_alert(spark, scratch):
    rows, offset = [], 0
    for day in range(9):
        for _ in range({7: 0, 8: 5}.get(day, 2)):  # two clicks at noon, then none, then five
            rows.append((offset, NOON + dt.timedelta(days=day), _line("2026-03-05 10:00:00", 7)))
            offset += 1
    _messages(spark, scratch, [*rows, rows[-1]])
    got = sorted((r.hour_start.day, r.clicks, r.usual_clicks, r.alert) for r in visits.hourly_click_alerts(spark, scratch).collect())
    assert got == [(12, 0, 2, "low"), (13, 5, 2, "high")]


@pytest.mark.parametrize("before, now, trends", [
    ("old new", "old new " * 40, []),
    ("old " * 40, "old " * 40 + "new " * 40, [("new", 40)]),
])
def test_more_lines_of_the_same_words_do_not_trend(spark, scratch, before, now, trends):
    rows = [(k, NOON + dt.timedelta(hours=k // 5), None, "h", text.strip()) for k, text in enumerate([before] * 5 + [now])]
    spark.createDataFrame(rows, "line_id long, received_at timestamp, sent_at timestamp, source_host string, value string").write.parquet(
        f"{scratch}/text_lines.parquet")
    got = [(r.word, r.total) for r in words.trending_words_hourly(spark, scratch).collect() if r.hour_start.hour == 13]
    assert got == trends


def test_words_that_vary_become_stars(spark, scratch):
    names = [chr(97 + k) for k in range(21)]  # one more than a fixed word may have
    bodies = [f"user {n} logged in after {k} s\r" for k, n in enumerate(names)] + [f"disk {n} full" for n in names[:20]]
    rows = [(NOON + dt.timedelta(seconds=k), f"host{k % 2}", None, body.encode()) for k, body in enumerate(bodies)]
    spark.createDataFrame(rows, "received_at timestamp, agent_host string, header_time timestamp, body binary").write.parquet(
        f"{scratch}/agent_events.parquet")
    got = {r.pattern: (r.events, r.hosts) for r in agents.agent_log_patterns(spark, scratch).collect()}
    assert got == {"user * logged in after # s": (21, 2), **{f"disk {n} full": (1, 1) for n in names[:20]}}


def test_the_report_table_restates_days_with_late_clicks(spark, scratch):
    clicks = [(0, NOON, _line("2026-03-04 23:50:00", 7)), (1, NOON, _line("2026-03-05 00:10:00", 7, status=404)),
              (2, NOON, _line("2026-03-05 09:00:00", 8, ip="", referer="http://s.example/?q=spark"))]
    table = f"{scratch}/report"

    def stored():
        reports.write_course_report(reports.daily_course_report(spark, scratch), table)
        return sorted((r.day_course, *r[1:7], r.day.day) for r in spark.read.parquet(table).select(
            "day_course", "clicks", "visitors", "sessions", "failed_clicks", "search_clicks", "rank", "day").collect())

    _messages(spark, scratch, [*clicks, clicks[0]])
    want = [("20260304_7", 1, 1, 1, 0, 0, 1, 4), ("20260305_7", 1, 1, 1, 1, 0, 1, 5), ("20260305_8", 1, 1, 1, 0, 1, 1, 5)]
    assert stored() == want and stored() == want
    _messages(spark, scratch, [*clicks, (3, NOON, _line("2026-03-04 08:00:00", 7))])
    assert stored() == [("20260304_7", 2, 1, 2, 0, 0, 1, 4), *want[1:]]
