"""Sliding-window counts computed from panes.

A window of ``length`` sliding every ``slide`` is a union of panes of
``gcd(length, slide)``. Counting once per pane and key, then adding the pane
counts into the windows that contain each pane, touches every input row once
instead of once per overlapping window, and the first shuffle carries pane
counts rather than window counts. The second aggregation only sees the
already reduced pane rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwell.functions.time import MICROS_PER_SECOND


def sliding_counts(
    df: DataFrame,
    time_col: str,
    keys: list[str],
    length_s: int,
    slide_s: int,
    offset_s: int = 0,
    out_col: str = "total",
) -> DataFrame:
    """Row counts per sliding window and ``keys``: ``window_end`` plus ``keys`` and ``out_col``.

    Windows are ``[start, start + length_s)`` for every epoch-aligned ``start``
    with ``start % slide_s == offset_s % slide_s``; only windows holding at
    least one row are returned.
    """
    pane = math.gcd(int(length_s), int(slide_s))
    if offset_s % pane:
        raise ValueError("the window offset must be a multiple of gcd(length, slide)")
    us = F.unix_micros(F.col(time_col))
    secs = ((us - F.pmod(us, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)).cast("long")
    pane_start = secs - F.pmod(secs - F.lit(offset_s), F.lit(pane))
    panes = df.groupBy(F.timestamp_seconds(pane_start).alias("_pane"), *keys).agg(F.count(F.lit(1)).alias("_n"))
    return add_panes(panes, "_pane", "_n", keys, length_s, slide_s, offset_s, out_col)


def add_panes(
    panes: DataFrame,
    pane_col: str,
    count_col: str,
    keys: list[str],
    length_s: int,
    slide_s: int,
    offset_s: int = 0,
    out_col: str = "total",
) -> DataFrame:
    """Counts per sliding window from counts per pane of ``gcd(length_s, slide_s)`` seconds starting at ``pane_col``.

    A pane may come in several rows, such as one per batch that met it.
    """
    pane = math.gcd(int(length_s), int(slide_s))
    start = F.unix_seconds(pane_col)
    # Window starts s on the slide grid with s <= pane and pane + pane_len <= s + length.
    lowest = start + F.lit(pane - length_s)
    first = lowest + F.pmod(F.lit(offset_s) - lowest, F.lit(slide_s))
    last = start - F.pmod(start - F.lit(offset_s), F.lit(slide_s))
    starts = panes.select(
        *keys, F.col(count_col).alias("_n"), F.explode(F.sequence(first, last, F.lit(slide_s).cast("long"))).alias("_start")
    )
    window_end = F.timestamp_seconds(F.col("_start") + F.lit(length_s))
    return starts.groupBy(window_end.alias("window_end"), *keys).agg(F.sum("_n").cast("long").alias(out_col))


def _span_start(seconds: Column, span_s: int) -> Column:
    return seconds - F.pmod(seconds, F.lit(span_s))


def deal_by_time(df: DataFrame, time_col: str, length_s: int, span_s: int, tasks: int, span_col: str = "span") -> DataFrame:
    """Deal rows over ``tasks`` by the spans of ``span_s`` seconds in which a window of ``length_s`` that holds them can end.

    A row near the end of a span comes in the next one too. Windows counted per
    ``span_col`` are whole in the span where they end, so all later steps
    stay in their task; ``in_own_span`` leaves out the others. Rows without a time go.
    """
    second = F.unix_seconds(time_col)
    spans = F.sequence(
        _span_start(second + 1, span_s), _span_start(second + F.lit(length_s), span_s), F.lit(span_s).cast("long")
    )
    return df.withColumn(span_col, F.explode(spans)).repartition(tasks, span_col)


def in_own_span(windows: DataFrame, span_s: int, span_col: str = "span") -> DataFrame:
    """The windows that end in the span they were counted in."""
    return windows.where(_span_start(F.unix_seconds("window_end"), span_s) == F.col(span_col))
