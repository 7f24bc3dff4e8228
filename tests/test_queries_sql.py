"""Every query that has result SQL returns exactly the rows DuckDB computes from the same tables.

Pairs are found by name: a query function ``f`` in a plans module is
checked against the module constant ``F_SQL``.
"""

import inspect

import pytest

from comparison import diff, duckdb_views
from conftest import tables_dir
from logwell.plans import agents, blocklist, clicks, counters, messages, reports, visits, words

MODULES = [agents, blocklist, clicks, counters, messages, reports, visits, words]


def _pairs():
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql is not None:
                yield pytest.param(fn, sql, id=name)


PAIRS = list(_pairs())


def test_enough_queries_have_sql():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS)
def test_query_matches_result_sql(spark, query, sql, dataset):
    d = tables_dir(dataset)
    rows = query(spark, d).collect()
    expected = duckdb_views(d).execute(sql).fetchall()
    problem = diff(rows, expected)
    assert not problem, problem


ZONE_SENSITIVE = {
    "hourly_course_clicks", "click_log_reject_counts", "daily_word_counts", "dropped_stopword_tally",
    "top_courses_per_day", "sliding_window_word_counts", "course_click_deltas_per_batch", "late_click_counts",
    "land_access_messages", "blocklist_drop_counts", "top_agent_lines_daily", "counter_day_totals",
    "hourly_click_alerts", "trending_words_hourly", "daily_course_report",
}


@pytest.mark.parametrize("query,sql", [p for p in PAIRS if p.id in ZONE_SENSITIVE])
def test_results_do_not_depend_on_session_time_zone(spark, query, sql):
    d = tables_dir("sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = query(spark, d).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    problem = diff(rows, duckdb_views(d).execute(sql).fetchall())
    assert not problem, problem
