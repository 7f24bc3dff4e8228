"""Column expressions shared by every operator; all run inside the JVM."""

from logwell.functions.text import decode_utf8, split_tokens, strip_cr
from logwell.functions.time import floor_time, utc_date, epoch_millis

__all__ = ["decode_utf8", "split_tokens", "strip_cr", "floor_time", "utc_date", "epoch_millis"]
