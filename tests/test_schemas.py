"""Every query returns the columns and types its users rely on, in this order."""

import pytest

from conftest import tables_dir
from logwell.plans import agents, blocklist, clicks, counters, messages, reports, visits, words

SCHEMAS = [
    (clicks.daily_course_click_counters, "day_course string, click_count bigint"),
    (clicks.click_log_parse, "topic string, kafka_partition int, kafka_offset bigint, ip string, ts timestamp, compact_time string, course_id int, status_code int, referer string, error string"),
    (clicks.course_click_deltas_per_batch, "batch_start timestamp, day_course string, click_count bigint"),
    (clicks.course_click_counters_backfill, "day_course string, click_count bigint"),
    (clicks.deduplicated_daily_course_clicks, "day_course string, click_count bigint"),
    (clicks.late_click_counts, "day_course string, late_clicks bigint, max_delay_s bigint"),
    (clicks.click_log_reject_counts, "day date, reason string, rejects bigint, sample_offset bigint"),
    (clicks.hourly_course_clicks, "window_start timestamp, course_id int, clicks bigint"),
    (clicks.sliding_hour_course_clicks, "window_end timestamp, course_id int, clicks bigint"),
    (clicks.course_clicks_by_referer_host, "day_course string, referer_host string, click_count bigint"),
    (clicks.course_clicks_by_status, "day_course string, status_code int, click_count bigint"),
    (clicks.top_courses_per_day, "day date, rank int, course_id int, clicks bigint"),
    (clicks.daily_unique_visitors_per_course, "day_course string, visitors bigint, clicks bigint"),
    (clicks.approx_unique_visitors_per_course, "day_course string, visitors_est double"),
    (clicks.ingest_lag_quantiles, "hour_start timestamp, lines bigint, p50_s double, p95_s double, p99_s double"),
    (clicks.daily_client_ip_clicks, "day date, rank int, ip string, hits bigint, course_hits bigint"),
    (clicks.course_click_totals_all_days, "course_id int, clicks bigint, first_day date, last_day date"),
    (clicks.publish_course_click_lines, "topic string, key binary, value string"),
    (messages.land_access_messages, "topic string, kafka_partition int, kafka_offset bigint, msg_time timestamp, msg_date date, line string"),
    (messages.partition_offset_ranges, "topic string, kafka_partition int, first_offset bigint, last_offset bigint, distinct_offsets bigint, rows bigint, missing_offsets bigint, repeated_rows bigint, first_time timestamp, last_time timestamp"),
    (messages.topic_minute_volume, "topic string, minute_start timestamp, messages bigint, value_bytes bigint, null_values bigint"),
    (clicks.hourly_reject_rate, "hour_start timestamp, lines bigint, rejects bigint, reject_rate double"),
    (clicks.course_click_day_over_day, "course_id int, day date, clicks bigint, previous_day_clicks bigint, change bigint"),
    (clicks.daily_search_clicks, "day_search string, click_count bigint"),
    (visits.session_clicks_per_ip, "day date, ip string, session_start timestamp, session_end timestamp, clicks bigint, length_s bigint"),
    (visits.stream_batch_lateness, "minute_start timestamp, lines bigint, late_lines bigint, max_overdue_s bigint"),
    (visits.daily_new_and_returning_visitors, "day date, visitors bigint, new_visitors bigint, returning_visitors bigint"),
    (visits.course_search_terms, "course_id int, term string, clicks bigint"),
    (visits.access_log_load_balance, "day date, delivered_rows bigint, repeated_rows bigint, rejects bigint, other_pages bigint, course_clicks bigint"),
    (visits.related_courses, "course_id int, rank int, related_course_id int, sessions_together bigint, similarity double"),
    (visits.hourly_click_alerts, "hour_start timestamp, clicks bigint, usual_clicks bigint, alert string"),
    (reports.daily_course_report, "day_course string, day date, course_id int, clicks bigint, visitors bigint, sessions bigint, failed_clicks bigint, search_clicks bigint, rank int"),
    (words.trending_words_hourly, "hour_start timestamp, rank int, word string, total bigint, before bigint, growth double"),
    (agents.agent_log_patterns, "pattern string, first_seen timestamp, last_seen timestamp, events bigint, hosts bigint"),
    (counters.counter_drop_audit, "row_key string, version bigint, previous_clicks bigint, clicks bigint, lost_clicks bigint"),
    (words.heavy_words_trailing_week, "last_day date, word string, range_tokens bigint, occurrences_est double"),
    (counters.click_counter_rollup_compaction, "day_course string, folded_rows bigint, total_clicks bigint, open_rows bigint, open_clicks bigint"),
    (words.batch_count_preview, "batch_start timestamp, word string, total bigint"),
    (counters.merge_click_deltas_into_counters, "day_course string, click_count bigint"),
    (counters.counter_lookup, "request_id bigint, row_key string, click_count bigint"),
    (counters.counter_cell_latest, "row_key string, family string, qualifier string, value bigint, version bigint"),
    (counters.counter_row_exists, "request_id bigint, row_key string, present boolean"),
    (counters.counter_cell_recent_versions, "row_key string, family string, qualifier string, slot int, value bigint, version bigint"),
    (counters.counter_day_totals, "day date, courses bigint, clicks bigint"),
    (counters.counter_reconciliation, "day_course string, stored_clicks bigint, log_clicks bigint, difference bigint"),
    (words.line_tokens, "line_id bigint, position int, token string"),
    (words.socket_batch_word_counts, "batch_start timestamp, word string, total bigint"),
    (words.batch_sql_word_counts, "batch_start timestamp, word string, total bigint"),
    (words.word_counts_to_jdbc, "batch_start timestamp, word string, count bigint"),
    (words.top_words_per_batch, "batch_start timestamp, rank int, word string, total bigint"),
    (words.distinct_words_per_batch, "batch_start timestamp, lines bigint, tokens bigint, distinct_words bigint"),
    (words.approx_distinct_words_daily, "day date, tokens bigint, distinct_est double"),
    (words.daily_word_counts, "day date, word string, total bigint"),
    (words.running_word_counts, "word string, total bigint"),
    (words.seeded_running_word_counts, "word string, running_total bigint"),
    (words.seeded_word_state, "word string, seed bigint, occurrences bigint, total bigint"),
    (words.sliding_window_word_counts, "window_end timestamp, word string, total bigint"),
    (words.sliding_window_top_words, "window_end timestamp, rank int, word string, total bigint"),
    (words.kafka_batch_word_counts, "batch_start timestamp, word string, total bigint"),
    (words.kafka_field_counts, "batch_start timestamp, field string, total bigint"),
    (words.replay_batch_record_counts, "batch_start timestamp, records bigint"),
    (words.stopword_word_counts_recoverable, "batch_start timestamp, word string, total bigint"),
    (words.stopword_batch_report, "batch_start timestamp, word string, line string"),
    (words.dropped_stopword_tally, "batch_start timestamp, dropped bigint, dropped_total bigint"),
    (words.running_filtered_word_counts, "word string, total bigint"),
    (words.heavy_hitter_words, "word string, occurrences_est double, share_est double"),
    (blocklist.blocklist_flags, "line_id bigint, key string, payload string, listed boolean"),
    (blocklist.blocklist_filter_stream, "line_id bigint, key string, payload string"),
    (blocklist.blocklist_drop_counts, "day date, key string, dropped bigint"),
    (blocklist.blocklist_batch_summary, "batch_start timestamp, lines bigint, kept bigint, dropped bigint, unparsed bigint"),
    (agents.agent_body_counts, "batch_start timestamp, line string, total bigint"),
    (agents.agent_host_hourly_events, "agent_host string, hour_start timestamp, events bigint, body_bytes bigint, distinct_lines bigint, missing_header_time bigint"),
    (agents.top_agent_lines_daily, "day date, rank int, line string, events bigint, hosts bigint"),
]


@pytest.mark.parametrize("query,ddl", SCHEMAS, ids=[q.__name__ for q, _ in SCHEMAS])
def test_query_schema(spark, query, ddl):
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in query(spark, tables_dir("sf0.001")).schema.fields)
    assert got == ddl
