"""Replay-safe Parquet tables.

Two layouts make a micro-batch job exact across failures and restarts:

* **batch deltas**: each batch writes its rows under ``batch_id=N`` and a
  replay of batch N overwrites exactly that folder, so it adds nothing;
  readers sum over all batch folders.
* **partition merges**: a table partitioned by a column (a day, usually) is
  updated by re-writing only the partitions a batch touches, each merged with
  its old rows. The merged rows are first written beside the table and marked
  as pending. Should the job stop while it replaces partitions, the next merge
  finds the mark and replaces them again, so no rows are lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType
from pyspark.sql.utils import AnalysisException

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write ``df`` as the rows of batch ``batch_id`` under ``path``, replacing a replayed batch."""
    df.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/{BATCH_COL}={int(batch_id)}")


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All batches written under ``path``, with their ``batch_id`` column."""
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH_COL} BIGINT")
    return reader.parquet(path)


def sum_batches(spark: SparkSession, path: str, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Totals over all batch deltas under ``path``: one row per key, values summed."""
    deltas = read_batches(spark, path)
    return deltas.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in value_cols])


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_partitioned(
    spark: SparkSession, path: str, partition_col: str, partition_type: DataType
) -> DataFrame | None:
    """Read a partitioned Parquet table with the partition column of ``partition_type``; None if absent.

    Without a schema Spark infers partition values, turning ``day=20260305``
    into a number and ``01234567`` into ``1234567``; the declared type keeps the
    values as written.
    """
    try:
        found = spark.read.parquet(path).schema
    except AnalysisException:
        return None
    schema = StructType(
        [StructField(f.name, partition_type if f.name == partition_col else f.dataType, True) for f in found]
    )
    return spark.read.schema(schema).parquet(path)


def merge_partitions(
    updates: DataFrame,
    path: str,
    partition_col: str,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> None:
    """Re-write the partitions of the Parquet table at ``path`` that ``updates`` touches.

    ``merge(old_rows, updates)`` returns the new rows of the touched partitions
    (``old_rows`` is None for a new table). Old rows are read only from the
    touched partitions (a semi join on the partition column, which the scan
    prunes), and the result is staged before the dynamic overwrite.
    """
    spark = updates.sparkSession
    finish_merge(spark, path, partition_col)
    old = read_partitioned(spark, path, partition_col, updates.schema[partition_col].dataType)
    updates = updates.persist()
    try:
        if old is not None:
            old = old.join(updates.select(partition_col).distinct(), partition_col, "left_semi")
        merge(old, updates).write.mode("overwrite").parquet(_staged(path, "rows"))
    finally:
        updates.unpersist()
    _mark(spark, path, "pending")
    finish_merge(spark, path, partition_col)


def _staged(path: str, part: str) -> str:
    return f"{path.rstrip('/')}_staged/{part}"


def _mark(spark: SparkSession, path: str, state: str) -> None:
    spark.createDataFrame([(state,)], "value STRING").coalesce(1).write.mode("overwrite").text(_staged(path, "state"))


def finish_merge(spark: SparkSession, path: str, partition_col: str) -> None:
    """Put the staged rows of a merge in place, if one is pending; doing so twice changes nothing."""
    try:
        state = spark.read.text(_staged(path, "state")).first()
    except AnalysisException:
        return
    if state and state[0] == "pending":
        rows = spark.read.parquet(_staged(path, "rows"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)
        _mark(spark, path, "done")
