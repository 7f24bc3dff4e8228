"""Epoch-aligned time buckets that do not depend on the session time zone.

Timestamps are instants; buckets are computed on microseconds since the epoch,
so a UTC hour or day is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_time(c: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` that holds timestamp ``c``."""
    step = F.lit(int(seconds) * MICROS_PER_SECOND)
    us = F.unix_micros(_col(c))
    return F.timestamp_micros(us - F.pmod(us, step))


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of timestamp ``c``."""
    us = F.unix_micros(_col(c))
    day_start = us - F.pmod(us, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((day_start / F.lit(MICROS_PER_DAY)).cast("int"))


def epoch_millis(c: Column | str) -> Column:
    """Whole milliseconds since the epoch of timestamp ``c`` (rounded down)."""
    return F.unix_millis(_col(c))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double (negative when ``later`` is earlier)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def whole_seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole seconds, rounded down."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return ((diff - F.pmod(diff, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)).cast("long")
