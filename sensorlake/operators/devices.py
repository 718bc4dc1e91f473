"""The device registry: which device ids are known and how their series are named.

Device ids are compared as exact text: case, padding and separators count,
so ``02:5E:...`` or ``02-5e-...`` is a different, unregistered device.

The registry grows with the fleet, not with the readings.  The joins below
are plain equi-joins: Spark broadcasts the registry while its measured size
stays under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise falls
back to a sort-merge join, where adaptive execution splits a hot device's
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def registered_readings(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings whose device is registered, columns unchanged, repeats kept."""
    return readings.join(registry.select("device"), "device", "left_semi").select(*readings.columns)


def unregistered_readings(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings whose device text is not NULL and matches no registered device."""
    present = readings.filter(F.col("device").isNotNull())
    return present.join(registry.select("device"), "device", "left_anti").select(*readings.columns)


def label_readings(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered readings with the registry ``label`` appended; others drop out."""
    labels = registry.select("device", "label")
    return readings.join(labels, "device", "inner").select(*readings.columns, "label")


def unknown_device_activity(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Per unregistered device text: its row count and event-time range."""
    return unregistered_readings(readings, registry).groupBy("device").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
