"""Times when several devices of one site were silent at once, which points to the network rather than to a sensor.

Records are first reduced to the first and last per device and stretch of
time, since two records of one stretch are never further apart than it is
long.  Only the silences that are left between stretches are swept in order of
time, so the sweep grows with outages, not with records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SILENCE_MICROS = 6 * 3_600_000_000


def silences(records: DataFrame, longest_micros: int = SILENCE_MICROS) -> DataFrame:
    """``(device, quiet_from, quiet_until)`` in microseconds where consecutive records (device, ts) lie further apart than ``longest_micros``."""
    at = F.unix_micros("ts")
    spells = records.where("ts is not null and device is not null").groupBy("device", F.floor(at / F.lit(longest_micros)).alias("stretch")).agg(
        F.min(at).alias("quiet_until"), F.max(at).alias("last"))
    before = F.lag("last").over(Window.partitionBy("device").orderBy("stretch"))
    return spells.withColumn("quiet_from", before).where(F.col("quiet_until") - F.col("quiet_from") > longest_micros).select("device", "quiet_from", "quiet_until")


def site_silence(records: DataFrame, registry: DataFrame, least: int = 2) -> DataFrame:
    """``(site, started_at, ended_at, n_silent, n_devices)``: periods in which the same number, ``least`` or more, of a site's devices was silent.

    A device's site is its topic in the registry; unregistered devices do not
    count.  Before its first and after its last record a device is not silent.
    """
    devices = registry.select("device", F.col("topic").alias("site"))
    quiet = silences(records).join(devices, "device")
    changes = (
        quiet.select("site", F.explode(F.array(F.struct(F.col("quiet_from").alias("at"), F.lit(1).alias("change")),
                                               F.struct(F.col("quiet_until").alias("at"), F.lit(-1).alias("change")))).alias("c"))
        .groupBy("site", "c.at").agg(F.sum("c.change").alias("change")).where("change != 0"))
    in_order = Window.partitionBy("site").orderBy("at")
    periods = changes.select("site", F.col("at").alias("from"), F.lead("at").over(in_order).alias("until"), F.sum("change").over(in_order).alias("n_silent"))
    return periods.where(F.col("n_silent") >= least).join(devices.groupBy("site").agg(F.count("*").alias("n_devices")), "site").select(
        "site", F.timestamp_micros("from").alias("started_at"), F.timestamp_micros("until").alias("ended_at"), "n_silent", "n_devices")
