"""Shared DuckDB SQL fragments for the result SQL of the queries.

``decode_utf8_sql`` repairs invalid UTF-8 the way Spark's ``make_valid_utf8``
does for the byte patterns that occur in message values (lone 0xFF/0xFE bytes
and a truncated sequence at the end): each becomes U+FFFD.
"""

from __future__ import annotations


def decode_utf8_sql(col: str) -> str:
    spaced = f"regexp_replace(hex({col}), '(..)', '\\1 ', 'g')"
    tail = (
        f"regexp_replace({spaced}, "
        "'(?:[CD][0-9A-F] |E[0-9A-F] (?:[89AB][0-9A-F] )?|F[0-4] (?:[89AB][0-9A-F] ){{0,2}})$', 'EFBFBD ')"
    ).replace("{{", "{").replace("}}", "}")
    repaired = f"replace(replace(replace({tail}, 'FF ', 'EFBFBD '), 'FE ', 'EFBFBD '), ' ', '')"
    return f"coalesce(try(decode({col})), decode(from_hex({repaired})))"


def java_split_sql(col: str, sep_sql: str) -> str:
    """DuckDB list of ``col`` split Java-style at the one-character ``sep_sql``."""
    return (
        f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} = '' THEN [''] "
        f"WHEN rtrim({col}, {sep_sql}) = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({col}, {sep_sql}), {sep_sql}) END"
    )


def utc_date_sql(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def floor_seconds_sql(col: str, seconds: int) -> str:
    return f"make_timestamp((epoch_us({col}) // {seconds * 1_000_000}) * {seconds * 1_000_000})"


# Parsed access log: one row per access_messages row with the click fields,
# the reject reason and the day_course key.
PARSED_ACCESS_LOG_CTE = f"""
m AS (SELECT topic, kafka_partition, kafka_offset, msg_time, {decode_utf8_sql('value')} AS line FROM access_messages),
s AS (SELECT *, {java_split_sql('line', 'chr(9)')} AS f FROM m),
p AS (SELECT *, f[1] AS f_ip, f[2] AS f_time, f[3] AS f_req, f[4] AS f_status, f[5] AS f_ref,
             coalesce(len(f), 0) AS nf FROM s),
q AS (SELECT *,
        CASE WHEN regexp_full_match(f_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
             THEN try_strptime(f_time, '%Y-%m-%d %H:%M:%S') END AS f_ts,
        CASE WHEN regexp_full_match(f_status, '[+-]?[0-9]+') THEN try_cast(f_status AS INTEGER) END AS f_code,
        ({java_split_sql('f_req', "' '")})[2] AS f_path
      FROM p),
r AS (SELECT *,
        CASE WHEN NOT starts_with(f_path, '/class') THEN 0
             WHEN regexp_full_match(split_part(f_path, '/', 3), '[+-]?[0-9]+[.][^.]*')
             THEN try_cast(regexp_extract(split_part(f_path, '/', 3), '^([+-]?[0-9]+)[.]', 1) AS INTEGER) END AS f_course
      FROM q),
parsed AS (SELECT *,
        CASE WHEN nf < 5 THEN 'fields' WHEN f_ts IS NULL THEN 'time' WHEN f_code IS NULL THEN 'status'
             WHEN f_path IS NULL THEN 'request' WHEN f_course IS NULL THEN 'course' END AS error,
        strftime(f_ts, '%Y%m%d') AS log_day
      FROM r),
counted AS (SELECT *, log_day || '_' || CAST(f_course AS VARCHAR) AS day_course
            FROM parsed WHERE error IS NULL AND f_course <> 0)
""".replace("{{", "{").replace("}}", "}")
