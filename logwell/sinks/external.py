"""Writers to systems outside the file store: JDBC tables and message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    column_types: str | None = None,
    batch_size: int = 10_000,
    partitions: int | None = None,
) -> None:
    """Append ``df`` to a relational table with batched inserts (insert only, at least once).

    Values are bound as statement parameters, so quotes and apostrophes in
    words keep their exact text. ``column_types`` sets the column types used
    if the table must be created; ``partitions`` bounds the number of
    concurrent connections.
    """
    writer = df.write.mode("append").format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", int(batch_size))
    if partitions:
        writer = writer.option("numPartitions", int(partitions))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def kafka_writer_options(bootstrap_servers: str, topic: str, acks: str = "1") -> dict[str, str]:
    """Options of the Kafka sink: one topic, acknowledged by the partition leader (``acks=1``)."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, "kafka.acks": acks}


def as_messages(df: DataFrame, value_col: str, key_col: str | None = None) -> DataFrame:
    """The ``key, value`` columns the Kafka sink reads (a null key when ``key_col`` is None)."""
    key = F.col(key_col).cast("binary") if key_col else F.lit(None).cast("binary")
    return df.select(key.alias("key"), F.col(value_col).cast("string").alias("value"))


def publish_messages(df: DataFrame, bootstrap_servers: str, topic: str, value_col: str = "value") -> None:
    """Send each row of ``df`` as one unkeyed message to ``topic`` (needs the Kafka connector)."""
    as_messages(df, value_col).write.format("kafka").options(**kafka_writer_options(bootstrap_servers, topic)).save()
