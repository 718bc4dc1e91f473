"""Reporting sessions per device, kept up to date from the message stream.

A session is an unbroken spell of readings, none more than ``GAP`` after the
one before.  All readings of a device within one stretch of that length belong
together, so each micro-batch is reduced to the first time, last time and
number of readings per device and stretch.  These add up in any order: they
land in a batch store, where a replayed batch replaces its own, and a late
message counts however late it is.  Reading the sessions joins the stretches.
A device has one row per stretch in which it reported, however often it did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.sources.store import BatchStore
from sensorlake.streaming.ingest import decoded_stream, start_ingest, stored_by

GAP_MICROS = 30 * 60 * 1_000_000


def stretches(readings: DataFrame, gap_micros: int = GAP_MICROS) -> DataFrame:
    """``(device, stretch, first, last, n_readings)``, times in microseconds; readings without a time or device are left out."""
    at = F.unix_micros("ts")
    return readings.where("ts is not null and device is not null").groupBy("device", F.floor(at / F.lit(gap_micros)).alias("stretch")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n_readings"))


def joined_sessions(parts: DataFrame, gap_micros: int = GAP_MICROS) -> DataFrame:
    """``(device, started_at, ended_at, n_readings)`` from stretches, of which one can come in several parts."""
    whole = parts.groupBy("device", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_readings").alias("n_readings"))
    in_order = Window.partitionBy("device").orderBy("stretch")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap_micros, F.lit(True))
    numbered = whole.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("device", "session").agg(
        F.timestamp_micros(F.min("first")).alias("started_at"), F.timestamp_micros(F.max("last")).alias("ended_at"),
        F.sum("n_readings").alias("n_readings")).drop("session")


def start_device_sessions(records: DataFrame, store: BatchStore, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream records into the stretches of ``store``; read them with :func:`device_sessions`."""
    write = stored_by(store, checkpoint)
    return start_ingest(decoded_stream(records, with_coordinates=False),
                        lambda batch, batch_id: write(stretches(batch), batch_id), checkpoint, trigger)


def device_sessions(spark: SparkSession, store: BatchStore) -> DataFrame:
    """The sessions of all messages so far."""
    return joined_sessions(store.read(spark))
