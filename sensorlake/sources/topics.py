"""Topic transports: where reading messages are published and consumed.

Two transports share one record shape, that of Spark's Kafka source
(``key, value, topic, partition, offset, timestamp, timestampType``):

* **Kafka**, for production: ``write.format("kafka")`` and
  ``readStream.format("kafka")``.  It needs the Kafka connector package on
  the classpath.
* **A file log**, a folder of Parquet files holding records in that shape.
  A streaming file source picks up new files as they land, and its
  checkpoint records which files were consumed, so restarts neither lose
  nor repeat records.

Messages are unkeyed, as the sensors send them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import path_exists

from sensorlake.schema import MESSAGE_SCHEMA

KAFKA_FORMAT = "kafka"


def archive_lines_to_messages(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """``(topic, value)``: one unkeyed message per archive line, routed by the line's folder.

    ``lines`` is ``(archive, value)`` text; the registry maps each archive
    folder to its device's topic.  Lines of folders not in the registry are
    not sent; empty and broken lines are sent as they are.
    """
    routes = registry.select("archive", "topic")
    return lines.join(routes, "archive", "inner").select(
        "topic", F.encode(F.col("value"), "UTF-8").alias("value")
    )


def publish_files(messages: DataFrame, root: str, partitions: int = 3) -> None:
    """Append ``(topic, value)`` messages to the file log at ``root`` as one new set of files.

    Each record gets a NULL key, the publish time, a partition in
    ``[0, partitions)`` and an offset that is unique and increasing within
    this call.
    """
    records = messages.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.col("topic"),
        F.pmod(F.spark_partition_id(), F.lit(partitions)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    records.write.mode("append").parquet(root)


def publish_kafka(messages: DataFrame, bootstrap_servers: str, options: dict[str, str] | None = None) -> None:
    """Send ``(topic, value)`` messages to Kafka, unkeyed."""
    writer = messages.select("topic", "value").write.format(KAFKA_FORMAT)
    writer = writer.option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_files_stream(spark: SparkSession, root: str, topics: Sequence[str] | None = None,
                      file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the records of the file log at ``root``, optionally only ``topics``.

    ``file_glob`` narrows which files of the folder belong to the log.
    Records of files already in the folder are delivered first (the earliest
    offsets); see :func:`skip_existing` for starting at the latest.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.parquet(root)
    if topics is not None:
        records = records.filter(F.col("topic").isin(*topics))
    return records


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
                      starting_offsets: str = "latest", options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topics`` on Kafka; a fresh query starts at ``starting_offsets``."""
    reader = (
        spark.readStream.format(KAFKA_FORMAT)
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def skip_existing(records: DataFrame, checkpoint: str) -> None:
    """Make a new file-log query on ``checkpoint`` start at the latest offsets.

    Consumes everything present now with a no-op sink and commits it, so a
    query started afterwards on the same checkpoint only sees records added
    later.  Only for a new checkpoint: on one with progress it would drop
    the records not yet consumed, so a checkpoint that has offsets is refused,
    whatever storage it is on.
    """
    if path_exists(records.sparkSession, f"{checkpoint}/offsets"):
        raise ValueError(f"checkpoint {checkpoint} already has progress")
    query = (
        records.writeStream.foreachBatch(lambda df, batch_id: None)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def subscribe(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Only the records of ``topics`` (exact names), columns unchanged."""
    return records.filter(F.col("topic").isin(*topics))


def union_streams(streams: Sequence[DataFrame]) -> DataFrame:
    """Combine separately started streams by column name, repeats kept."""
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out
