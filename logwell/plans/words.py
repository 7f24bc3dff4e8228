"""Word-count queries over socket lines (``text_lines``) and text messages (``word_messages``).

Batches are epoch-aligned intervals of the arrival column (``received_at`` for
socket lines, ``msg_time`` for messages), so a per-batch count on the table
equals what a stream cut into the same intervals reports batch by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwell.functions.text import split_tokens
from logwell.functions.time import utc_date
from logwell.operators.ranking import top_k_per_group
from logwell.operators.running import occurrence_totals, running_sum
from logwell.operators.windows import deal_by_time, in_own_span, sliding_counts
from logwell.operators.summaries import frequent_words, summarise_words
from logwell.operators.tokens import (
    count_tokens,
    decode_values,
    drop_words,
    explode_tokens,
    flag_words,
    with_batch,
)
from logwell.plans.duckdb_sql import decode_utf8_sql, floor_seconds_sql, java_split_sql, utc_date_sql
from logwell.sources.tables import read_table

SPACE_SQL = "' '"


# --- socket lines ----------------------------------------------------------

def socket_lines(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines", *cols)


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of every socket line with its 0-based position."""
    lines = socket_lines(spark, tables_dir, "line_id", "value")
    return explode_tokens(lines, ["line_id"], token_col="token", position_col="position")


LINE_TOKENS_SQL = f"""WITH t AS (SELECT line_id, {java_split_sql('value', SPACE_SQL)} AS a FROM text_lines)
SELECT line_id, CAST(unnest(range(0, len(a))) AS INTEGER) AS position, unnest(a) AS token FROM t"""


def socket_batch_tokens(spark: SparkSession, tables_dir: str, seconds: int = 5) -> DataFrame:
    lines = with_batch(socket_lines(spark, tables_dir, "received_at", "value"), "received_at", seconds)
    return explode_tokens(lines, ["batch_start"])


def socket_batch_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per five-second batch of arrival time and word; nothing carries over."""
    return count_tokens(socket_batch_tokens(spark, tables_dir), ["batch_start"])


SOCKET_TOKENS_CTE = f"""t AS (SELECT {floor_seconds_sql('received_at', 5)} AS batch_start,
    unnest({java_split_sql('value', SPACE_SQL)}) AS word FROM text_lines)"""

SOCKET_BATCH_WORD_COUNTS_SQL = f"""WITH {SOCKET_TOKENS_CTE}
SELECT batch_start, word, count(*)::BIGINT AS total FROM t GROUP BY 1, 2"""

# The per-batch SQL: the batch's tokens are visible as the view ``words``.
WORDS_VIEW = "words"
BATCH_WORD_COUNT_SQL = "SELECT batch_start, word, count(*) AS total FROM words GROUP BY batch_start, word"


def batch_sql_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-batch word count written in SQL over a temporary view ``words``."""
    socket_batch_tokens(spark, tables_dir).createOrReplaceTempView(WORDS_VIEW)
    return spark.sql(BATCH_WORD_COUNT_SQL)


BATCH_SQL_WORD_COUNTS_SQL = SOCKET_BATCH_WORD_COUNTS_SQL


def word_counts_to_jdbc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the JDBC sink appends: per five-second batch, ``word`` and ``count``."""
    return count_tokens(socket_batch_tokens(spark, tables_dir), ["batch_start"], out_col="count")


WORD_COUNTS_TO_JDBC_SQL = f"""WITH {SOCKET_TOKENS_CTE}
SELECT batch_start, word, count(*)::BIGINT AS count FROM t GROUP BY 1, 2"""


def top_words_per_batch(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each five-second batch (ties: word in code point order)."""
    counts = socket_batch_word_counts(spark, tables_dir)
    ranked = top_k_per_group(counts, ["batch_start"], [F.col("total").desc(), F.col("word").asc()], k)
    return ranked.select("batch_start", "rank", "word", "total")


TOP_WORDS_PER_BATCH_SQL = f"""WITH {SOCKET_TOKENS_CTE},
c AS (SELECT batch_start, word, count(*)::BIGINT AS total FROM t GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY batch_start ORDER BY total DESC, word) AS INTEGER) AS rank FROM c)
SELECT batch_start, rank, word, total FROM r WHERE rank <= 10"""


def batch_count_preview(spark: SparkSession, tables_dir: str, rows: int = 10) -> DataFrame:
    """Up to ``rows`` word counts of each five-second batch, as a job prints them; the first words in code point order.

    ``streaming.words.preview_job`` prints them for a stream.
    """
    shown = top_k_per_group(socket_batch_word_counts(spark, tables_dir), ["batch_start"], [F.col("word").asc()], rows)
    return shown.select("batch_start", "word", "total")


BATCH_COUNT_PREVIEW_SQL = f"""WITH {SOCKET_TOKENS_CTE},
c AS (SELECT batch_start, word, count(*)::BIGINT AS total FROM t GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY word) AS place FROM c)
SELECT batch_start, word, total FROM r WHERE place <= 10"""

def distinct_words_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, tokens and distinct words per five-second batch.

    ``posexplode_outer`` keeps a line without tokens as one row with a null
    position, so the line count, token count and distinct count come out of a
    single aggregation.
    """
    lines = with_batch(socket_lines(spark, tables_dir, "received_at", "value"), "received_at", 5)
    rows = lines.select("batch_start", F.posexplode_outer(split_tokens("value", " ")).alias("pos", "word"))
    return rows.groupBy("batch_start").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("lines"),
        F.count("pos").alias("tokens"),
        F.count_distinct("word").alias("distinct_words"),
    )


DISTINCT_WORDS_PER_BATCH_SQL = f"""WITH l AS (SELECT {floor_seconds_sql('received_at', 5)} AS batch_start, count(*)::BIGINT AS lines
  FROM text_lines GROUP BY 1),
{SOCKET_TOKENS_CTE},
w AS (SELECT batch_start, count(*)::BIGINT AS tokens, count(DISTINCT word)::BIGINT AS distinct_words FROM t GROUP BY 1)
SELECT l.batch_start, lines, coalesce(tokens, 0)::BIGINT AS tokens, coalesce(distinct_words, 0)::BIGINT AS distinct_words
FROM l LEFT JOIN w USING (batch_start)"""


# Sketch precision for distinct words per day: 2^16 buckets, about 0.4% standard error.
WORD_SKETCH_LG_K = 16


def approx_distinct_words_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens and estimated distinct words per UTC arrival day (HLL sketch, mergeable across days)."""
    lines = socket_lines(spark, tables_dir, "received_at", "value").withColumn("day", utc_date("received_at"))
    tokens = explode_tokens(lines, ["day"])
    return tokens.groupBy("day").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("word"), WORD_SKETCH_LG_K)).cast("double").alias("distinct_est"),
    )


def daily_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per UTC arrival day and word."""
    lines = socket_lines(spark, tables_dir, "received_at", "value").withColumn("day", utc_date("received_at"))
    return count_tokens(explode_tokens(lines, ["day"]), ["day"])


DAILY_WORD_COUNTS_SQL = f"""SELECT day, word, count(*)::BIGINT AS total FROM
  (SELECT {utc_date_sql('received_at')} AS day, unnest({java_split_sql('value', SPACE_SQL)}) AS word FROM text_lines)
GROUP BY 1, 2"""


def running_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total occurrences per word over all socket lines (the final state of the running count)."""
    lines = socket_lines(spark, tables_dir, "value")
    return count_tokens(explode_tokens(lines, []), [])


RUNNING_WORD_COUNTS_SQL = f"""SELECT word, count(*)::BIGINT AS total FROM
  (SELECT unnest({java_split_sql('value', SPACE_SQL)}) AS word FROM text_lines) GROUP BY 1"""


def _seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed total per word: repeated seed rows add up."""
    seeds = read_table(spark, tables_dir, "initial_counts", "word", "total")
    return seeds.groupBy("word").agg(F.sum("total").cast("long").alias("seed"))


def seeded_running_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per occurrence of a word with the running total it reaches from its seed.

    Counts per word are aggregated first; the seed is joined to the per-word
    counts (one row per word), and the ranges seed+1..seed+n are expanded in
    bounded chunks spread over tasks.
    """
    counts = running_word_counts(spark, tables_dir)
    seeded = counts.join(_seeds(spark, tables_dir), "word", "left").fillna(0, ["seed"])
    return occurrence_totals(seeded, "word", "total", "seed", "running_total")


SEEDED_RUNNING_WORD_COUNTS_SQL = f"""WITH c AS (SELECT word, count(*)::BIGINT AS n FROM
  (SELECT unnest({java_split_sql('value', SPACE_SQL)}) AS word FROM text_lines) GROUP BY 1),
s AS (SELECT word, sum(total)::BIGINT AS seed FROM initial_counts GROUP BY 1)
SELECT c.word, (coalesce(s.seed, 0) + r.i)::BIGINT AS running_total
FROM c LEFT JOIN s USING (word), range(1, c.n + 1) r(i)"""


def seeded_word_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final state per seeded or seen word: seed, occurrences and their sum.

    Seed rows and token rows are unioned and reduced in one aggregation on the
    word, with no outer join.
    """
    tokens = explode_tokens(socket_lines(spark, tables_dir, "value"), [])
    seed_rows = read_table(spark, tables_dir, "initial_counts", "word", "total").select(
        "word", F.col("total").cast("long").alias("_seed"), F.lit(0).cast("long").alias("_occ")
    )
    token_rows = tokens.select("word", F.lit(0).cast("long").alias("_seed"), F.lit(1).cast("long").alias("_occ"))
    state = seed_rows.unionByName(token_rows).groupBy("word").agg(
        F.sum("_seed").alias("seed"), F.sum("_occ").alias("occurrences")
    )
    return state.select("word", "seed", "occurrences", (F.col("seed") + F.col("occurrences")).alias("total"))


SEEDED_WORD_STATE_SQL = f"""WITH c AS (SELECT word, count(*)::BIGINT AS n FROM
  (SELECT unnest({java_split_sql('value', SPACE_SQL)}) AS word FROM text_lines) GROUP BY 1),
s AS (SELECT word, sum(total)::BIGINT AS seed FROM initial_counts GROUP BY 1)
SELECT word, coalesce(seed, 0)::BIGINT AS seed, coalesce(n, 0)::BIGINT AS occurrences,
  (coalesce(seed, 0) + coalesce(n, 0))::BIGINT AS total
FROM c FULL OUTER JOIN s USING (word)"""


# Text that one task counts in sliding windows, and the seconds of arrival time that stay together.
WINDOW_TASK_BYTES = 2 << 20
WINDOW_SPAN_S = 60


def _sliding_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per ``span`` and 10-second window of arrival time, ends on multiples of 4 seconds (pane-based).

    Nearly every word of a pane is a group of its own, so the number of tasks
    follows the text, and a task's memory does not grow with the table.
    """
    lines = socket_lines(spark, tables_dir, "received_at", "value")
    size = lines.agg(F.sum(F.octet_length("value"))).first()[0] or 0
    dealt = deal_by_time(lines, "received_at", 10, WINDOW_SPAN_S, 1 + size // WINDOW_TASK_BYTES)
    tokens = explode_tokens(dealt, ["received_at", "span"])
    return in_own_span(sliding_counts(tokens, "received_at", ["span", "word"], 10, 4, offset_s=2), WINDOW_SPAN_S)


def sliding_window_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True word counts over 10-second windows of arrival time ending on multiples of 4 seconds."""
    return _sliding_counts(spark, tables_dir).select("window_end", "word", "total")


SLIDING_TOKENS_CTE = f"""t AS (SELECT epoch_us(received_at) // 1000000 AS s, epoch_us(received_at) AS us,
    unnest({java_split_sql('value', SPACE_SQL)}) AS word FROM text_lines),
w AS (SELECT make_timestamp(((s // 4) + k) * 4 * 1000000) AS window_end, word FROM t, range(1, 4) r(k)
      WHERE ((s // 4) + k) * 4 * 1000000 - 10000000 <= us)"""

SLIDING_WINDOW_WORD_COUNTS_SQL = f"""WITH {SLIDING_TOKENS_CTE}
SELECT window_end, word, count(*)::BIGINT AS total FROM w GROUP BY 1, 2"""


def sliding_window_top_words(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent words of each sliding 10-second window."""
    ranked = top_k_per_group(
        _sliding_counts(spark, tables_dir), ["span", "window_end"], [F.col("total").desc(), F.col("word").asc()], k
    )
    return ranked.select("window_end", "rank", "word", "total")


SLIDING_WINDOW_TOP_WORDS_SQL = f"""WITH {SLIDING_TOKENS_CTE},
c AS (SELECT window_end, word, count(*)::BIGINT AS total FROM w GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY total DESC, word) AS INTEGER) AS rank FROM c)
SELECT window_end, rank, word, total FROM r WHERE rank <= 3"""


# --- text messages ---------------------------------------------------------

def text_messages(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """``word_messages`` with the value decoded to text; the key is never read."""
    return decode_values(read_table(spark, tables_dir, "word_messages", *cols, "value"))


MESSAGE_TOKENS_CTE = f"""t AS (SELECT msg_time, unnest({java_split_sql(decode_utf8_sql('value'), SPACE_SQL)}) AS word
  FROM word_messages)"""


def _message_batch_tokens(spark: SparkSession, tables_dir: str, seconds: int, sep: str = " ") -> DataFrame:
    messages = with_batch(text_messages(spark, tables_dir, "msg_time"), "msg_time", seconds)
    return explode_tokens(messages, ["batch_start"], sep=sep)


def kafka_batch_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per five-second batch of broker time and space-separated word."""
    return count_tokens(_message_batch_tokens(spark, tables_dir, 5), ["batch_start"])


KAFKA_BATCH_WORD_COUNTS_SQL = f"""WITH {MESSAGE_TOKENS_CTE}
SELECT {floor_seconds_sql('msg_time', 5)} AS batch_start, word, count(*)::BIGINT AS total FROM t GROUP BY 1, 2"""


def kafka_field_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per five-second batch and comma-separated field."""
    fields = _message_batch_tokens(spark, tables_dir, 5, sep=",").withColumnRenamed("word", "field")
    return count_tokens(fields, ["batch_start"], token_col="field")


KAFKA_FIELD_COUNTS_SQL = f"""WITH t AS (SELECT msg_time, unnest({java_split_sql(decode_utf8_sql('value'), "','")}) AS field
  FROM word_messages)
SELECT {floor_seconds_sql('msg_time', 5)} AS batch_start, field, count(*)::BIGINT AS total FROM t GROUP BY 1, 2"""


def replay_batch_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per five-second batch of broker time (all rows, repeats and null values included)."""
    messages = with_batch(read_table(spark, tables_dir, "word_messages", "msg_time"), "msg_time", 5)
    return messages.groupBy("batch_start").agg(F.count(F.lit(1)).alias("records"))


REPLAY_BATCH_RECORD_COUNTS_SQL = f"""SELECT {floor_seconds_sql('msg_time', 5)} AS batch_start, count(*)::BIGINT AS records
FROM word_messages GROUP BY 1"""


def _stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words", "word")


def stopword_word_counts_recoverable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per one-second batch of broker time, word counts without stop words."""
    tokens = _message_batch_tokens(spark, tables_dir, 1)
    kept = drop_words(tokens, _stop_words(spark, tables_dir))
    return count_tokens(kept, ["batch_start"])


STOPWORD_COUNTS_CTE = f"""{MESSAGE_TOKENS_CTE},
c AS (SELECT {floor_seconds_sql('msg_time', 1)} AS batch_start, word, count(*)::BIGINT AS total FROM t
      WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY 1, 2)"""

STOPWORD_WORD_COUNTS_RECOVERABLE_SQL = f"""WITH {STOPWORD_COUNTS_CTE}
SELECT batch_start, word, total FROM c"""


def report_line(batch_start: str, word: str, total: str):
    """``Counts at time <epoch ms> ms (<word>,<total>)``: one report line per batch and word."""
    return F.concat(
        F.lit("Counts at time "), F.unix_millis(F.col(batch_start)).cast("string"), F.lit(" ms ("),
        F.col(word), F.lit(","), F.col(total).cast("string"), F.lit(")"),
    )


def stopword_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report lines of the recoverable word count, one per batch and kept word."""
    counts = stopword_word_counts_recoverable(spark, tables_dir)
    return counts.select("batch_start", "word", report_line("batch_start", "word", "total").alias("line"))


STOPWORD_BATCH_REPORT_SQL = f"""WITH {STOPWORD_COUNTS_CTE}
SELECT batch_start, word, 'Counts at time ' || CAST(epoch_ms(batch_start) AS VARCHAR) || ' ms (' || word || ','
  || CAST(total AS VARCHAR) || ')' AS line FROM c"""


def dropped_stopword_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per one-second batch: stop-word occurrences removed and the running total removed so far.

    Every message row yields at least one row (``explode_outer``), so batches
    without tokens still report 0. The running total is bucketed by UTC day
    (at most 86,400 one-second batches per day), so no task ever holds the
    whole history.
    """
    messages = with_batch(text_messages(spark, tables_dir, "msg_time"), "msg_time", 1)
    tokens = messages.select("batch_start", F.explode_outer(split_tokens("value", " ")).alias("word"))
    flagged = flag_words(tokens, _stop_words(spark, tables_dir))
    per_batch = flagged.groupBy("batch_start").agg(F.count_if("is_stop").alias("dropped"))
    per_batch = per_batch.withColumn("_day", utc_date("batch_start"))
    return running_sum(per_batch, "batch_start", "dropped", "dropped_total", "_day").select(
        "batch_start", "dropped", "dropped_total"
    )


DROPPED_STOPWORD_TALLY_SQL = f"""WITH b AS (SELECT DISTINCT {floor_seconds_sql('msg_time', 1)} AS batch_start FROM word_messages),
{MESSAGE_TOKENS_CTE},
d AS (SELECT {floor_seconds_sql('msg_time', 1)} AS batch_start, count(*)::BIGINT AS dropped FROM t
      WHERE word IN (SELECT word FROM stop_words) GROUP BY 1),
j AS (SELECT b.batch_start, coalesce(d.dropped, 0)::BIGINT AS dropped FROM b LEFT JOIN d USING (batch_start))
SELECT batch_start, dropped, (sum(dropped) OVER (ORDER BY batch_start))::BIGINT AS dropped_total FROM j"""


def running_filtered_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total occurrences per word over all text messages, stop words removed."""
    tokens = explode_tokens(text_messages(spark, tables_dir), [])
    return count_tokens(drop_words(tokens, _stop_words(spark, tables_dir)), [])


RUNNING_FILTERED_WORD_COUNTS_SQL = f"""WITH {MESSAGE_TOKENS_CTE}
SELECT word, count(*)::BIGINT AS total FROM t WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY 1"""


# Words at or above this share of all tokens are heavy hitters.
HEAVY_HITTER_SHARE = 0.005


def heavy_hitter_words(spark: SparkSession, tables_dir: str, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Words making up at least ``min_share`` of all message tokens, with their counts and shares.

    Counts per word are exact (a partial aggregate before the shuffle); the
    token total is a scalar subquery over the same per-word counts (their
    shuffle is reused), so there is no join and no task sees all rows.
    """
    tokens = explode_tokens(text_messages(spark, tables_dir), [])
    counts = count_tokens(tokens, [], out_col="n")
    total = counts.select(F.sum("n")).scalar()
    heavy = counts.where(F.col("n") >= F.lit(min_share) * total)
    return heavy.select(
        "word",
        F.col("n").cast("double").alias("occurrences_est"),
        (F.col("n") / total).cast("double").alias("share_est"),
    )


HEAVY_HITTER_WORDS_SQL = f"""WITH {MESSAGE_TOKENS_CTE},
c AS (SELECT word, count(*) AS n FROM t GROUP BY 1), s AS (SELECT count(*) AS total FROM t)
SELECT word, n::DOUBLE AS occurrences_est, (n / total)::DOUBLE AS share_est FROM c, s WHERE n >= 0.005 * total"""


def heavy_words_trailing_week(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Words that make up half a percent of the last seven days' tokens, for every day with lines.

    Lines are summarised per hour; days are answered from the merged summaries.
    The threshold lies between the half percent that must be found and the 0.4
    percent below which no word may appear, with room for the summaries' error on both sides.
    """
    lines = with_batch(socket_lines(spark, tables_dir, "received_at", "value"), "received_at", 3600, "hour")
    hours = summarise_words(explode_tokens(lines, ["hour"]), ["hour"]).withColumn("day", utc_date("hour"))
    dates = hours.select(F.col("day").alias("last_day")).distinct()
    ranges = hours.withColumn("last_day", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    return frequent_words(ranges.join(dates, "last_day", "left_semi"), ["last_day"], 0.0045)


def trending_words_hourly(
    spark: SparkSession, tables_dir: str, min_total: int = 5, min_growth: float = 2, k: int = 10
) -> DataFrame:
    """Up to ``k`` words per hour of socket lines that are suddenly more frequent than in the 24 hours before.

    Growth compares a word's share of the hour's tokens with its share of the day
    before, one occurrence added there, so more lines with the same words
    make nothing trend. Tokens are counted per hour and word first; a word then has at
    most one row an hour to look back over.
    """
    lines = with_batch(socket_lines(spark, tables_dir, "received_at", "value"), "received_at", 3600, "hour_start")
    counts = count_tokens(explode_tokens(lines, ["hour_start"]), ["hour_start"])
    day_before = Window.partitionBy("word").orderBy(F.unix_seconds("hour_start")).rangeBetween(-86_400, -3_600)
    words = counts.withColumn("before", F.coalesce(F.sum("total").over(day_before), F.lit(0))).where(F.col("total") >= min_total)
    per_hour = counts.groupBy("hour_start").agg(F.sum("total").alias("tokens"))
    seen = per_hour.select(F.explode(F.sequence(F.lit(0), F.lit(24))).alias("hours"), "hour_start", "tokens")
    later = F.timestamp_seconds(F.unix_seconds("hour_start") + F.col("hours") * 3_600)
    spans = seen.groupBy(later.alias("hour_start")).agg(
        F.sum(F.when(F.col("hours") == 0, F.col("tokens"))).alias("tokens"),
        F.coalesce(F.sum(F.when(F.col("hours") > 0, F.col("tokens"))), F.lit(0)).alias("tokens_before"),
    )
    total, before, tokens, tokens_before = (F.col(c).cast("double") for c in ("total", "before", "tokens", "tokens_before"))
    grown = words.join(spans, "hour_start").where(total * (tokens_before + 1) >= min_growth * tokens * (before + 1))
    grown = grown.withColumn("growth", (total / tokens) / ((before + 1) / (tokens_before + 1)))
    order = [(total / (before + 1)).desc(), F.col("total").desc(), F.col("word").asc()]
    return top_k_per_group(grown, ["hour_start"], order, k).select("hour_start", "rank", "word", "total", "before", "growth")


TRENDING_WORDS_HOURLY_SQL = f"""WITH t AS (SELECT {floor_seconds_sql('received_at', 3600)} AS h,
    unnest({java_split_sql('value', SPACE_SQL)}) AS word FROM text_lines),
c AS (SELECT h, word, count(*) AS total FROM t GROUP BY 1, 2),
n AS (SELECT h, sum(total) AS tokens FROM c GROUP BY 1),
s AS (SELECT n.h, n.tokens, coalesce(sum(o.tokens), 0) AS tokens_before
      FROM n LEFT JOIN n o ON o.h < n.h AND o.h >= n.h - INTERVAL 24 HOUR GROUP BY 1, 2),
b AS (SELECT c.h, c.word, c.total, coalesce(sum(o.total), 0) AS before
      FROM c LEFT JOIN c o ON o.word = c.word AND o.h < c.h AND o.h >= c.h - INTERVAL 24 HOUR WHERE c.total >= 5 GROUP BY 1, 2, 3),
g AS (SELECT *, (total / tokens) / ((before + 1) / (tokens_before + 1)) AS growth FROM b JOIN s USING (h)
      WHERE total * (tokens_before + 1) >= 2 * tokens * (before + 1)),
r AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY total / (before + 1) DESC, total DESC, word)::INTEGER AS rank FROM g)
SELECT h AS hour_start, rank, word, total::BIGINT AS total, before::BIGINT AS before, growth FROM r WHERE rank <= 10"""
