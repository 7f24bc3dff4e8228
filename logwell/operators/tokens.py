"""Tokens and word counts.

Lines are split with :func:`logwell.functions.text.split_tokens` (one
separator character, Java semantics) and exploded to one row per token.
Counting is a plain ``groupBy(...).count()``: the partial aggregate before the
shuffle turns a word that makes up a tenth of all tokens into one row per map
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwell.functions.text import decode_utf8, split_tokens
from logwell.functions.time import floor_time
from logwell.operators.joins import broadcast_if_small


def decode_values(messages: DataFrame, value_col: str = "value", out_col: str = "value") -> DataFrame:
    """Message values decoded as UTF-8 text (bad bytes as U+FFFD; null stays null)."""
    return messages.withColumn(out_col, decode_utf8(value_col))


def with_batch(df: DataFrame, time_col: str, seconds: int, out_col: str = "batch_start") -> DataFrame:
    """Add the start of the epoch-aligned ``seconds`` interval that holds ``time_col``."""
    return df.withColumn(out_col, floor_time(time_col, seconds))


def explode_tokens(
    lines: DataFrame,
    keep: list[str],
    value_col: str = "value",
    sep: str = " ",
    token_col: str = "word",
    position_col: str | None = None,
) -> DataFrame:
    """One row per token of ``value_col``; ``keep`` columns are carried along.

    With ``position_col`` the 0-based index of the token in its line is added.
    """
    arr = split_tokens(value_col, sep)
    if position_col:
        return lines.select(*keep, F.posexplode(arr).alias(position_col, token_col))
    return lines.select(*keep, F.explode(arr).alias(token_col))


def count_tokens(tokens: DataFrame, keys: list[str], token_col: str = "word", out_col: str = "total") -> DataFrame:
    """Occurrences per ``keys`` and token."""
    return tokens.groupBy(*keys, token_col).agg(F.count(F.lit(1)).alias(out_col))


def distinct_words(words: DataFrame, word_col: str = "word") -> DataFrame:
    """The distinct values of ``word_col`` of a small list, ready for a broadcast join.

    The size check runs once here; streaming jobs prepare the list once and
    reuse it in every batch.
    """
    return broadcast_if_small(words.select(word_col).where(F.col(word_col).isNotNull()).distinct())


def drop_listed_words(tokens: DataFrame, listed: DataFrame, token_col: str = "word") -> DataFrame:
    """Tokens not in the prepared list ``listed`` (from :func:`distinct_words`): an anti join."""
    return tokens.join(listed.withColumnRenamed(listed.columns[0], token_col), token_col, "left_anti")


def flag_listed_words(tokens: DataFrame, listed: DataFrame, token_col: str = "word", out_col: str = "is_stop") -> DataFrame:
    """Add ``out_col``: whether the token is in the prepared list ``listed`` (false for null tokens)."""
    hits = listed.withColumnRenamed(listed.columns[0], token_col).withColumn("_hit", F.lit(True))
    return tokens.join(hits, token_col, "left").withColumn(out_col, F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")


def drop_words(tokens: DataFrame, stop_words: DataFrame, token_col: str = "word") -> DataFrame:
    """Tokens not equal (exactly) to any stop word: a broadcast anti join, no shuffle."""
    return drop_listed_words(tokens, distinct_words(stop_words), token_col)


def flag_words(tokens: DataFrame, stop_words: DataFrame, token_col: str = "word", out_col: str = "is_stop") -> DataFrame:
    """Add ``out_col``: whether the token equals a stop word (false for null tokens)."""
    return flag_listed_words(tokens, distinct_words(stop_words), token_col, out_col)


def sliding_windows(df: DataFrame, time_col: str, length: str, slide: str, offset: str | None = None) -> DataFrame:
    """Add ``window``: every sliding window of ``length`` every ``slide`` holding ``time_col``.

    Window starts are aligned to the epoch plus ``offset``; a row lands in each
    of the ``length / slide`` (rounded up or down) windows that contain it.
    """
    w = F.window(time_col, length, slide, offset) if offset else F.window(time_col, length, slide)
    return df.withColumn("window", w)
