"""Repairs of a store that already holds readings: corrected days replace its own, lost readings are added.

Both compare keys only, as equi-joins: the planner broadcasts the smaller side
while it is small, and splits a busy device's share beyond that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.quality import utc_day
from sensorlake.schema import READING_COLUMNS

KNOWN = "ts is not null and device is not null"


def replace_device_days(stored: DataFrame, corrected: DataFrame) -> DataFrame:
    """``stored`` with every device day that ``corrected`` covers replaced by the corrected readings.

    A device day is an exact device text and a UTC date.  Corrected readings
    without a time or device are not loaded; stored ones always stay.
    Repeated readings of either side are kept.
    """
    loaded = corrected.where(KNOWN).select(*READING_COLUMNS)
    days = loaded.select("device", utc_day("ts").alias("__day")).distinct()
    kept = stored.select(*READING_COLUMNS, utc_day("ts").alias("__day")).join(days, ["device", "__day"], "left_anti")
    return kept.select(*READING_COLUMNS).unionByName(loaded)


def _whole_millis(ts: str) -> Column:
    """Milliseconds since 1970, cut down."""
    micros = F.unix_micros(ts)
    return (micros - F.pmod(micros, F.lit(1000))).alias("__millis")


def missing_readings(archived: DataFrame, stored: DataFrame) -> DataFrame:
    """``(path, line_no, *reading)``: archived readings whose device and time the store lacks.

    The archive holds milliseconds, so times are compared to the millisecond.
    Of lines with equal readings (NULL equals NULL) only the first by path and
    line number counts.  Readings without a time or device are left out.
    """
    present = stored.where(KNOWN).select("device", _whole_millis("ts")).distinct()
    lost = archived.where(KNOWN).select("*", _whole_millis("ts")).join(present, ["device", "__millis"], "left_anti")
    columns = ["path", "line_no", *READING_COLUMNS]
    keys = [F.col(c).alias(f"__k_{c}") for c in READING_COLUMNS]
    return lost.groupBy(*keys).agg(F.min(F.struct(*columns)).alias("row")).select("row.*")
