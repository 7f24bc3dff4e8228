"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Largest lookup list shipped whole to every task: rows and payload bytes.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _row_bytes(df: DataFrame):
    """Payload bytes of one row: string and binary lengths plus 8 bytes per other column."""
    parts = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast("long")


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Mark ``df`` for a broadcast join only after checking its rows and bytes.

    Lookup lists (blocklists, stop words, seed totals) are normally tiny, and
    broadcasting them turns a join into a map-side hash probe with no shuffle
    and no skew from hot keys on the big side. The size is measured first (one
    small aggregation over at most ``max_rows + 1`` rows); a list beyond either
    limit is left to the planner, which shuffles both sides and lets adaptive
    execution split skewed partitions.
    """
    probe = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.sum(_row_bytes(df)).alias("bytes")).first()
    small = probe["rows"] <= max_rows and (probe["bytes"] or 0) <= max_bytes
    return F.broadcast(df) if small else df
