"""Physical plans: the shapes that keep the queries cheap at scale."""

import pytest

from conftest import tables_dir
from logwell.plans import blocklist, clicks, counters, words

D = "sf0.01"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_one_column_and_aggregates_partially(spark):
    plan = _plan(clicks.daily_course_click_counters(spark, tables_dir(D)))
    assert "ReadSchema: struct<value:binary>" in plan
    assert "partial_count" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_parse_is_not_duplicated_into_the_filter(spark):
    plan = _plan(clicks.daily_course_click_counters(spark, tables_dir(D)))
    assert "Generate" in plan
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and all("split(" not in line for line in filters)


@pytest.mark.parametrize("query", [blocklist.blocklist_filter_stream, blocklist.blocklist_drop_counts,
                                   words.stopword_word_counts_recoverable])
def test_lookup_lists_join_by_broadcast(spark, query):
    df = query(spark, tables_dir(D))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_counter_merge_uses_one_aggregation_not_a_join(spark):
    plan = _plan(counters.merge_click_deltas_into_counters(spark, tables_dir(D)))
    assert "Join" not in plan


def test_top_k_limits_rows_before_the_shuffle(spark):
    plan = _plan(clicks.daily_client_ip_clicks(spark, tables_dir(D)))
    assert "WindowGroupLimit" in plan


def test_no_python_evaluation_in_table_queries(spark):
    for q in (words.seeded_running_word_counts, words.dropped_stopword_tally, clicks.top_courses_per_day):
        plan = _plan(q(spark, tables_dir(D)))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
