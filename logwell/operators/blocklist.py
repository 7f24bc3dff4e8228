"""Keyed lines and the blocklist.

A keyed line is ``key,payload[,ignored...]``; a line without a comma cannot be
parsed. The blocklist is a small table of keys with a ``listed`` flag; only
keys whose flag is true block. The list is joined by broadcast after a size
check, so the big side is never shuffled and a busy key causes no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwell.operators.joins import broadcast_if_small


def parse_keyed_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``key`` (before the first comma) and ``payload`` (up to the second comma or the end).

    Empty fields are kept; lines without a comma get null ``key`` and
    ``payload`` and ``parsed = false``.
    """
    parts = F.split(F.col(value_col), ",", -1)
    has_comma = F.coalesce(F.size(parts), F.lit(0)) >= 2
    return lines.select(
        "*",
        F.when(has_comma, F.get(parts, 0)).alias("key"),
        F.when(has_comma, F.get(parts, 1)).alias("payload"),
        has_comma.alias("parsed"),
    )


def listed_keys(blocked: DataFrame) -> DataFrame:
    """Distinct keys whose ``listed`` flag is true, sized for a broadcast join."""
    keys = blocked.where(F.col("listed")).select("key").distinct()
    return broadcast_if_small(keys)


def flag_listed(keyed: DataFrame, blocked: DataFrame, out_col: str = "listed") -> DataFrame:
    """Add ``listed``: true when the key equals (exactly) a listed blocklist key, else false."""
    return flag_keys(keyed, listed_keys(blocked), out_col)


def drop_listed(keyed: DataFrame, blocked: DataFrame) -> DataFrame:
    """Parsed lines whose key is not listed: a broadcast anti join."""
    return drop_keys(keyed, listed_keys(blocked))


def only_listed(keyed: DataFrame, blocked: DataFrame) -> DataFrame:
    """Parsed lines whose key is listed: a broadcast semi join."""
    return keyed.where(F.col("parsed")).join(listed_keys(blocked), "key", "left_semi")


def flag_keys(keyed: DataFrame, keys: DataFrame, out_col: str = "listed") -> DataFrame:
    """:func:`flag_listed` against keys already prepared by :func:`listed_keys`."""
    hits = keys.withColumn("_hit", F.lit(True))
    return keyed.join(hits, "key", "left").withColumn(out_col, F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")


def drop_keys(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """:func:`drop_listed` against keys already prepared by :func:`listed_keys` (one size check per job)."""
    return keyed.where(F.col("parsed")).join(keys, "key", "left_anti")
