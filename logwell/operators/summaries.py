"""Small mergeable summaries of word counts, to find frequent words of any time range.

A summary holds at most ``TRACKED`` words, however many different ones it has
seen. An estimated count is off by less than 0.03 percent of the summarised
tokens, whatever their order and however summaries were merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRACKED = 10_000
MOST_WORDS = 1_000


def summarise_words(tokens: DataFrame, keys: list[str], word_col: str = "word") -> DataFrame:
    """Per ``keys``: ``summary`` of the words and ``tokens``, their exact number."""
    return tokens.groupBy(*keys).agg(
        F.expr(f"approx_top_k_accumulate({word_col}, {TRACKED})").alias("summary"), F.count(F.lit(1)).alias("tokens"))


def frequent_words(summaries: DataFrame, keys: list[str], share: float) -> DataFrame:
    """The words that make up about ``share`` of the tokens of ``keys`` or more, with estimated counts.

    Returns ``keys``, word, range_tokens (exact) and occurrences_est. Summaries of
    one key are merged. Words are told apart from the threshold with the precision of the summaries.
    """
    if share < 1 / MOST_WORDS:
        raise ValueError(f"a summary tells words of a share of {1 / MOST_WORDS} or more")
    # The constant makes this a grouped aggregation, which has no rows for tasks without summaries.
    merged = summaries.groupBy(F.lit(0).alias("_range"), *keys).agg(
        F.expr(f"approx_top_k_combine(summary, {TRACKED})").alias("summary"), F.sum("tokens").alias("range_tokens"))
    found = merged.select(*keys, "range_tokens", F.expr(f"inline(approx_top_k_estimate(summary, {MOST_WORDS}))"))
    return found.where(F.col("count") >= F.col("range_tokens") * share).select(
        *keys, F.col("item").alias("word"), "range_tokens", F.col("count").cast("double").alias("occurrences_est"))
