"""Writes to the click-counter store, kept as a Parquet table of cells.

The cell table is partitioned by ``day`` (the first eight characters of the
row key), so a write touches only the days of the keys it carries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwell.operators.counters import (
    CELL_KEY,
    COUNTER_FAMILY,
    COUNTER_QUALIFIER,
    stored_counters,
    upsert_cells,
)
from logwell.session import use_checkpoint_root
from logwell.sinks.tables import finish_merge, merge_partitions, table_exists

CELL_COLUMNS = [*CELL_KEY, "value", "version"]
CELL_SCHEMA = "row_key STRING, family STRING, qualifier STRING, value BIGINT, version BIGINT"


def _with_day(cells: DataFrame) -> DataFrame:
    # An empty key needs a folder name of its own: an empty partition value would be read back as null.
    return cells.withColumn("day", F.when(F.col("row_key") == "", "none").otherwise(F.substring("row_key", 1, 8)))


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """The cells stored at ``path``; none for a store that does not exist yet."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], CELL_SCHEMA)
    return spark.read.parquet(path).select(*CELL_COLUMNS)


def upsert_cell_table(writes: DataFrame, path: str) -> None:
    """Apply cell ``writes`` to the cell table at ``path`` (newest version wins, ties by value).

    Writing the same writes again, or in another order, leaves the same table.
    """
    def merge(old: DataFrame | None, new: DataFrame) -> DataFrame:
        current = new.limit(0) if old is None else old
        return _with_day(upsert_cells(current.select(*CELL_COLUMNS), new.select(*CELL_COLUMNS)))

    merge_partitions(_with_day(writes.select(*CELL_COLUMNS)), path, "day", merge)


def increment_writes(cells: DataFrame, deltas: DataFrame, version: int, key_col: str = "day_course") -> DataFrame:
    """Cell writes that add ``deltas`` (``key_col, click_count``) to the stored click counters.

    The stored value is read from writes older than ``version`` only, so
    computing the writes again for the same ``version`` (a replayed batch)
    gives the same values instead of adding the deltas twice.
    """
    older = cells.where(F.col("version") < F.lit(int(version)))
    stored = stored_counters(older, key_col=key_col, out_col="_stored")
    merged = deltas.select(key_col, "click_count").join(stored, key_col, "left")
    return merged.select(
        F.col(key_col).alias("row_key"),
        F.lit(COUNTER_FAMILY).alias("family"),
        F.lit(COUNTER_QUALIFIER).alias("qualifier"),
        (F.coalesce(F.col("_stored"), F.lit(0)) + F.col("click_count")).cast("long").alias("value"),
        F.lit(int(version)).cast("long").alias("version"),
    )


def increment_counters(cells_path: str, deltas: DataFrame, version: int) -> None:
    """Add ``deltas`` to the counters stored in the cell table at ``cells_path`` as a batch of ``version``.

    Versions are microseconds and must be the same when a batch runs again. A key
    with a newer write would keep its old value, so that is refused.
    """
    spark = deltas.sparkSession
    use_checkpoint_root(spark)
    finish_merge(spark, cells_path, "day")
    cells = read_cells(spark, cells_path)
    newer = cells.where(
        (F.col("version") > int(version)) & (F.col("family") == COUNTER_FAMILY) & (F.col("qualifier") == COUNTER_QUALIFIER))
    if not newer.join(deltas.select(F.col("day_course").alias("row_key")), "row_key", "left_semi").isEmpty():
        raise ValueError(f"version {version} is older than stored writes of the same counters")
    upsert_cell_table(increment_writes(cells, deltas, version).checkpoint(eager=True), cells_path)


def replace_days(
    totals: DataFrame, path: str, from_day: str, to_day: str, key_col: str = "day_course", through_batch: int = -1
) -> None:
    """Replace days ``from_day``..``to_day`` of a day-partitioned totals table with ``totals``.

    Only the partitions of those days are re-written; other days keep their
    rows. Rows of ``totals`` outside the range are not written. The rows carry
    the same columns as the click job's totals table; ``through_batch`` marks
    the last stream batch already contained in the recomputed counts (-1 for
    none), so the stream keeps adding only later batches to those days. A
    day of the range without any row in ``totals`` is emptied.
    """
    days = _days_between(from_day, to_day)
    rows = totals.select(
        key_col,
        F.col("click_count").cast("long").alias("click_count"),
        F.lit(int(through_batch)).cast("long").alias("through_batch"),
        F.substring(key_col, 1, 8).alias("day"),
    ).where(F.col("day").between(from_day, to_day)).checkpoint(eager=True)
    (
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    )
    # Days of the range that have no rows any more are emptied too (at most one
    # small write per day of the requested range).
    present = {r.day for r in rows.select("day").distinct().collect()}
    empty = rows.drop("day").limit(0)
    for day in days:
        if day not in present:
            empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/day={day}")


def _days_between(from_day: str, to_day: str) -> list[str]:
    """The ``yyyyMMdd`` days from ``from_day`` to ``to_day`` inclusive."""
    try:
        start = dt.datetime.strptime(from_day, "%Y%m%d").date()
        end = dt.datetime.strptime(to_day, "%Y%m%d").date()
    except ValueError as exc:
        raise ValueError(f"days must be yyyyMMdd dates, got {from_day!r}..{to_day!r}") from exc
    return [(start + dt.timedelta(days=i)).strftime("%Y%m%d") for i in range((end - start).days + 1)]
