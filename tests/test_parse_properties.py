"""The Spark access-log parse against a plain-Python statement of the same rules, on generated lines."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logwell.operators.clicks import parse_click_log


def java_split(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def int32(s: str):
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def expected(line: str):
    """(error, day_course or None) by the written rules."""
    f = java_split(line, "\t")
    if len(f) < 5:
        return "fields", None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", f[1]):
        return "time", None
    try:
        t = dt.datetime.strptime(f[1], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return "time", None
    if int32(f[3]) is None:
        return "status", None
    pieces = java_split(f[2], " ")
    if len(pieces) < 2:
        return "request", None
    path = pieces[1]
    course = 0
    if path.startswith("/class"):
        parts = path.split("/")
        piece = parts[2] if len(parts) > 2 else None
        m = re.fullmatch(r"([+-]?[0-9]+)\.[^.]*", piece) if piece is not None else None
        course = int32(m.group(1)) if m else None
        if course is None:
            return "course", None
    return None, (f"{t:%Y%m%d}_{course}" if course != 0 else None)


# Made-up log fields, deliberately including malformed ones.
TIMES = st.sampled_from([
    "2026-03-05 10:11:12", "2026-02-30 00:00:00", "2026-03-05T10:11:12", "2026-03-05 25:00:00", " 2026-03-05 10:11:12",
    "2026/03/05 10:11:12", "2026-03-05 10:11:12.5", "", "-", "2024-02-29 23:59:59", "2026-03-05 10:11:60",
])
PATHS = st.sampled_from([
    "/class/128.html", "/classes/007.html", "/class/0.html", "/class/-5.html", "/class/+12.html", "/class/1.2.html",
    "/class/abc.html", "/class/list", "/class", "/classroom/", "/class/99999999999.html", "/class/12.html?x=1.5",
    "/about", "/Class/5.html", "/class/5.", "/class//5.html", "",
])
STATUSES = st.sampled_from(["200", "+200", "-1", " 200", "200 ", "2OO", "OK", "-", "", "2147483648", "0404"])
REQUESTS = st.one_of(
    st.builds(lambda m, p: f'"{m} {p} HTTP/1.1"', st.sampled_from(["GET", "POST"]), PATHS),
    st.builds(lambda p: f'"GET  {p} HTTP/1.1"', PATHS),
    st.sampled_from(["-", '"GET"', "", " ", '"GET '])
)
LINES = st.builds(
    lambda ip, t, r, s, ref, extra, cut: "\t".join([ip, t, r, s, ref] + extra)[: (None if cut is None else cut)],
    st.sampled_from(["10.0.0.1", "", "::1"]), TIMES, REQUESTS, STATUSES,
    st.sampled_from(["-", "", "http://a.example/x", "-\r"]), st.lists(st.sampled_from(["", "agent"]), max_size=2),
    st.one_of(st.none(), st.integers(min_value=0, max_value=60)),
)


@settings(max_examples=12, deadline=None)
@given(st.lists(LINES, min_size=20, max_size=60))
def test_parse_matches_the_written_rules(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i long, line string")
    parsed = parse_click_log(df).select(
        "i", "error",
        F.when(F.col("course_id") != 0, F.concat("log_day", F.lit("_"), F.col("course_id").cast("string"))).alias("key"),
    )
    got = {r.i: (r.error, r.key) for r in parsed.collect()}
    assert got == {i: expected(v) for i, v in enumerate(lines)}
