"""Column functions on small made-up rows, including malformed ones."""

from pyspark.sql import functions as F

from logwell.functions.clicks import course_id, referer_host, request_path, strict_int
from logwell.functions.text import decode_utf8, split_tokens, strip_cr
from logwell.functions.time import floor_time, utc_date
from logwell.operators.clicks import parse_click_log


def _one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_split_on_space_keeps_inner_empty_tokens_and_drops_trailing(spark):
    cases = {
        "a b": ["a", "b"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a  ": ["a"],
        "": [""],
        " ": [],
        "a\tb": ["a\tb"],
        "  ": [],
        "café Café": ["café", "Café"],
    }
    rows = _one_col(spark, list(cases)).select("s", split_tokens("s", " ").alias("t")).collect()
    assert {r.s: r.t for r in rows} == cases


def test_split_of_null_is_null(spark):
    row = _one_col(spark, [None]).select(split_tokens("s", " ").alias("t")).first()
    assert row.t is None


def test_split_on_comma_and_regex_characters(spark):
    rows = _one_col(spark, ["a,,b,", ",", "x.y.", "a|b"]).select(
        split_tokens("s", ",").alias("c"), split_tokens("s", ".").alias("d"), split_tokens("s", "|").alias("p")
    ).collect()
    assert [r.c for r in rows] == [["a", "", "b"], [], ["x.y."], ["a|b"]]
    assert rows[2].d == ["x", "y"]
    assert rows[3].p == ["a", "b"]


def test_decode_replaces_bad_bytes_and_strip_cr(spark):
    # Made-up byte strings: one invalid byte, a truncated sequence, carriage returns.
    df = spark.createDataFrame([(bytearray(b"a\xff"),), (bytearray(b"ok\xc3"),), (bytearray(b"va\rlue :1\r"),)], "b binary")
    rows = df.select(decode_utf8("b").alias("s"), strip_cr(decode_utf8("b")).alias("c")).collect()
    assert rows[0].s == "a�"
    assert rows[1].s == "ok�"
    assert rows[2].c == "value :1"


def test_strict_int_and_course_id(spark):
    df = _one_col(spark, ["200", "+12", " 200", "200 ", "OK", "2OO", "-", "", "99999999999"])
    assert [r.v for r in df.select(strict_int("s").alias("v")).collect()] == [200, 12, None, None, None, None, None, None, None]
    paths = {
        "/class/128.html": 128, "/classes/007.html": 7, "/about": 0, "/class/0.html": 0,
        "/class/list": None, "/class/1.2.html": None, "/class/abc.html": None, "/class/-5.html": -5,
        "/class/+12.html": 12, "/class/12.html?x=1": 12, "/class": None, "/classroom/": None,
        "/class/99999999999.html": None, "/Class/5.html": 0,
    }
    rows = _one_col(spark, list(paths)).select("s", course_id("s").alias("c")).collect()
    assert {r.s: r.c for r in rows} == paths


def test_request_path_and_referer_host(spark):
    reqs = {'"GET /x HTTP/1.1"': "/x", "-": None, '"GET  /x HTTP/1.1"': "", "GET ": None}
    rows = _one_col(spark, list(reqs)).select("s", request_path("s").alias("p")).collect()
    assert {r.s: r.p for r in rows} == reqs
    refs = {
        "-": None, "https://Alpha.Example/s?q=spark sql": "alpha.example", "HTTP://b.example:8080/x": "b.example",
        "http://c.example": "c.example", "ftp://d.example/": None, "": None, "https://e.example#frag": "e.example",
    }
    rows = _one_col(spark, list(refs)).select("s", referer_host("s").alias("h")).collect()
    assert {r.s: r.h for r in rows} == refs


def test_parse_click_log_sample_lines(spark):
    def line(t, req, status):
        return "\t".join(["10.0.0.1", t, req, status, "-"])

    cases = [
        (line("2020-02-15 11:40:01", '"GET /class/128.html HTTP/1.1"', "200"), None, "20200215_128"),
        (line("2020-02-15 23:59:59", '"POST /class/128.html HTTP/1.1"', "404"), None, "20200215_128"),
        (line("2020-02-16 00:00:00", '"GET /classes/007.html HTTP/1.1"', "200"), None, "20200216_7"),
        (line("2020-02-16 00:00:01", '"GET /about HTTP/1.1"', "200"), None, None),
        (line("2020-02-16 00:00:03", '"GET /class/list HTTP/1.1"', "200"), "course", None),
        (line("2020-02-16 00:00:04", '"GET /class/1.2.html HTTP/1.1"', "200"), "course", None),
        (line("2020-02-16 00:00:05", '"GET /class/128.html HTTP/1.1"', "OK"), "status", None),
        (line("2020-02-30 00:00:00", '"GET /class/128.html HTTP/1.1"', "200"), "time", None),
        (line("2020-02-16T00:00:00", '"GET /class/128.html HTTP/1.1"', "200"), "time", None),
        (line("2020-02-16 00:00:00", "-", "200"), "request", None),
        ("10.0.0.1\t2020-02-16 00:00:00\t\"GET /x HTTP/1.1\"\t200\t", "fields", None),
        ("10.0.0.1\t2020-02-16 00:00:00\t\"GET /x HTTP/1.1\"\t200\t\tagent", None, None),
        ("", "fields", None),
        (None, "fields", None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "line string")
    parsed = parse_click_log(df).withColumn(
        "day_course", F.when(F.col("course_id") != 0, F.concat("log_day", F.lit("_"), F.col("course_id").cast("string")))
    ).collect()
    got = [(r.error, r.day_course) for r in parsed]
    assert got == [(c[1], c[2]) for c in cases]
    first = parsed[0]
    assert first.compact_time == "20200215114001"
    assert first.status_code == 200 and first.ip == "10.0.0.1" and first.referer == "-"
    assert all(r.ts is None and r.course_id is None for r in parsed if r.error)


def test_time_buckets_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(1_700_000_123_456_789,)], "us long").select(F.timestamp_micros("us").alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(F.unix_micros(floor_time("t", 3600)).alias("h"), utc_date("t").alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.h == (1_700_000_123_456_789 // 3_600_000_000) * 3_600_000_000
    assert str(row.d) == "2023-11-14"


def test_a_status_with_a_line_break_is_not_a_number(spark):
    from logwell.functions.clicks import strict_int
    df = spark.createDataFrame([("200",), ("200\r",), ("200\n",)], "s string")
    assert [r[0] for r in df.select(strict_int("s")).collect()] == [200, None, None]
