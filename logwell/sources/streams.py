"""Streaming sources.

Live endpoints (socket, Kafka) and replayable directories produce the same
columns, so every operator downstream is written once:

* ``lines``     -> ``value STRING`` plus an arrival time;
* ``messages``  -> ``topic, kafka_partition, kafka_offset, msg_time, msg_key, value``;
* ``events``    -> ``received_at, agent_host, header_time, body``.

File sources need a declared schema and replay from their checkpoint, which
is what makes restarts exact. The Kafka source needs the
``spark-sql-kafka`` package on the classpath; it is optional here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwell.sources.tables import SCHEMAS


def file_stream(
    spark: SparkSession,
    directory: str,
    name: str,
    *,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Stream the Parquet files of table ``name`` landed in ``directory``.

    ``glob`` restricts the files (for example ``access_messages*.parquet`` when
    several tables share a folder). New files are picked up as they land; the
    checkpoint of the query remembers which files were read.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(directory)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP server, stamped with its arrival time.

    The socket source cannot replay after a failure; use a file or topic source
    where restarts must not lose lines.
    """
    return (
        spark.readStream.format("socket").option("host", host).option("port", int(port))
        .option("includeTimestamp", "true").load()
        .select(F.col("value"), F.col("timestamp").alias("received_at"))
    )


def kafka_options(
    bootstrap_servers: str,
    topics: list[str] | str,
    *,
    starting_offsets: str = "latest",
    group_id: str | None = None,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Reader options for the Kafka source.

    ``starting_offsets="earliest"`` with a fresh checkpoint replays the whole
    topic on every start; ``group_id`` names the consumer group. Consumed
    positions live in the query checkpoint. ``max_offsets_per_trigger`` bounds
    the size of one micro-batch, so catching up after downtime runs as many
    bounded batches instead of one huge one.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topics if isinstance(topics, str) else ",".join(topics),
        "startingOffsets": starting_offsets,
    }
    if group_id:
        opts["kafka.group.id"] = group_id
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def kafka_messages(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Messages from Kafka renamed to the landed message columns."""
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").alias("msg_key"),
        "value",
    )


def message_values(messages: DataFrame) -> DataFrame:
    """Keep only the message value, dropping the key."""
    return messages.drop("msg_key")
