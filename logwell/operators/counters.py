"""Click-counter store operations on a table of cell writes.

A cell is ``(row_key, family, qualifier)``; every write carries a ``version``
(larger is newer). The store is re-aimed from a wide-column database to a
Parquet table of writes, and each store operation becomes one aggregation or
one join over that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwell.operators.ranking import top_k_per_group

CELL_KEY = ["row_key", "family", "qualifier"]
COUNTER_FAMILY = "info"
COUNTER_QUALIFIER = "click_count"


def per_version(cells: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key and version: the greatest value written at that version.

    ``max`` skips nulls, so a null survives only when every write of that
    version is null. Grouping by the version as well spreads a hot cell's
    writes over many tasks.
    """
    return cells.groupBy(*keys, "version").agg(F.max("value").alias("value"))


def newest(versions: DataFrame, keys: list[str]) -> DataFrame:
    """From one row per key and version, the row of the greatest version.

    Versions are unique per key here, so ``max_by`` is exact; both aggregates
    keep primitive buffers and run as hash aggregations with a partial step.
    """
    return versions.groupBy(*keys).agg(
        F.max_by("value", "version").alias("value"), F.max("version").alias("version")
    )


def latest_cells(cells: DataFrame) -> DataFrame:
    """Current value of every cell: the write with the greatest version wins; on a
    version tie the greater value wins, a null ranking below every number."""
    return newest(per_version(cells, CELL_KEY), CELL_KEY).select(*CELL_KEY, "value", "version")


def upsert_cells(current: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply ``writes`` to a table of ``current`` cells; the same rule as :func:`latest_cells`,
    so applying writes in any order or twice gives the same table."""
    cols = [*CELL_KEY, "value", "version"]
    return latest_cells(current.select(*cols).unionByName(writes.select(*cols)))


def counter_writes(cells: DataFrame) -> DataFrame:
    """Writes of the click counter column ``info:click_count``."""
    return cells.where((F.col("family") == COUNTER_FAMILY) & (F.col("qualifier") == COUNTER_QUALIFIER))


def stored_counters(cells: DataFrame, key_col: str = "row_key", out_col: str = "stored") -> DataFrame:
    """Stored click counter per row key (null value read as 0)."""
    top = newest(per_version(counter_writes(cells), ["row_key"]), ["row_key"])
    return top.select(F.col("row_key").alias(key_col), F.coalesce(F.col("value"), F.lit(0)).cast("long").alias(out_col))


def add_deltas(cells: DataFrame, deltas: DataFrame, key_col: str = "day_course") -> DataFrame:
    """Counter increment: stored counter + delta per key, a missing part being 0.

    ``deltas`` holds ``key_col`` and ``click_count``. The stored writes (one row
    per key and version) and the deltas are unioned and reduced in one
    aggregation on the key instead of an outer join of two aggregated sides;
    delta rows carry no version, so ``max_by`` ignores them.
    """
    stored_side = per_version(counter_writes(cells), ["row_key"]).select(
        F.col("row_key").alias(key_col), "version", "value", F.lit(0).cast("long").alias("_delta"),
    )
    delta_side = deltas.select(
        key_col,
        F.lit(None).cast("long").alias("version"),
        F.lit(None).cast("long").alias("value"),
        F.col("click_count").cast("long").alias("_delta"),
    )
    merged = stored_side.unionByName(delta_side).groupBy(key_col).agg(
        F.max_by("value", "version").alias("_stored"), F.sum("_delta").alias("_delta")
    )
    return merged.select(
        key_col, (F.coalesce(F.col("_stored"), F.lit(0)) + F.col("_delta")).cast("long").alias("click_count")
    )


def lookup_counters(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Stored click counter for each request's row key, 0 when absent; keys match exactly."""
    stored = stored_counters(cells, out_col="_stored")
    return requests.join(stored, "row_key", "left").withColumn(
        "click_count", F.coalesce(F.col("_stored"), F.lit(0)).cast("long")
    ).drop("_stored")


def row_exists(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Whether any cell is stored under each request's row key."""
    keys = cells.select("row_key").distinct().withColumn("_hit", F.lit(True))
    return requests.join(keys, "row_key", "left").withColumn(
        "present", F.coalesce(F.col("_hit"), F.lit(False))
    ).drop("_hit")


def recent_versions(cells: DataFrame, keep: int = 3) -> DataFrame:
    """The ``keep`` newest distinct writes of every cell, numbered by ``slot`` (1 = newest).

    Identical writes count once; order is version descending, then value
    descending with null last.
    """
    distinct_writes = cells.select(*CELL_KEY, "value", "version").distinct()
    return top_k_per_group(
        distinct_writes,
        CELL_KEY,
        [F.col("version").desc(), F.col("value").desc_nulls_last()],
        keep,
        rank_col="slot",
    )


def fold_deltas(totals: DataFrame, deltas: DataFrame, cut_off: str) -> DataFrame:
    """Per ``day_course``, its total once deltas before ``cut_off`` (UTC) are added, and what stays open.

    Columns: day_course, folded_rows, total_clicks, open_rows, open_clicks. Totals
    and deltas go through one aggregation, so a busy course costs one row per task.
    """
    old = F.col("batch_start") < F.lit(f"{cut_off}Z").cast("timestamp")
    rows = deltas.select(
        "day_course", F.when(old, 1).otherwise(0).alias("folded"), F.when(old, 0).otherwise(1).alias("open"), "click_count"
    ).unionByName(totals.select(
        "day_course", F.lit(0).alias("folded"), F.lit(0).alias("open"), F.col("total_clicks").alias("click_count")
    ))
    still_open = F.col("open") == 1
    return rows.groupBy("day_course").agg(
        F.sum("folded").alias("folded_rows"),
        F.sum(F.when(still_open, 0).otherwise(F.col("click_count"))).alias("total_clicks"),
        F.sum("open").alias("open_rows"),
        F.sum(F.when(still_open, F.col("click_count")).otherwise(0)).alias("open_clicks"),
    )
