"""The anchor cutoff: align every device to the anchor device's latest reading.

The dashboard shows readings of all devices only up to the latest event
time of one chosen *anchor* device.  The cutoff is an uncorrelated scalar
subquery, so it is computed by one small aggregate job (the device filter
reaches the Parquet scan) and then applied as a plain predicate; no row is
collected to the driver and no join is needed.

Build the cutoff and the filter from the same DataFrame so that both see
one version of the input (a file listing is fixed when the DataFrame is
created).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.schema import DEFAULT_ANCHOR
from sensorlake.session import materialize


def anchor_max_ts(readings: DataFrame, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """One row, ``cutoff``: the latest non-NULL ts of the anchor (exact device text); NULL if none."""
    return readings.filter(F.col("device") == F.lit(anchor)).agg(F.max("ts").alias("cutoff"))


def anchor_cutoff(readings: DataFrame, anchor: str = DEFAULT_ANCHOR) -> Column:
    """The anchor cutoff as a scalar-subquery column."""
    return anchor_max_ts(readings, anchor).scalar()


def anchor_snapshot(readings: DataFrame, anchor: str = DEFAULT_ANCHOR, fixed: bool = False) -> DataFrame:
    """Rows of every device with ``ts <= cutoff``; NULL ts fails, no anchor rows gives no rows.

    With ``fixed`` the one-row cutoff is computed now and written to the
    work area, so plans that read the snapshot in several jobs (statistics,
    then means) scan for the anchor's latest reading once, not once per job.
    """
    if fixed:
        cutoff = materialize(anchor_max_ts(readings, anchor), "cutoff").scalar()
    else:
        cutoff = anchor_cutoff(readings, anchor)
    return readings.filter(F.col("ts") <= cutoff)


def hidden_after_cutoff(readings: DataFrame, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Per device, readings the snapshot hides because they lie after the cutoff.

    Without anchor rows every reading with a ts is hidden.
    """
    cutoff = anchor_cutoff(readings, anchor)
    hidden = readings.filter(F.col("ts").isNotNull() & (cutoff.isNull() | (F.col("ts") > cutoff)))
    return hidden.groupBy("device").agg(
        F.count(F.lit(1)).alias("n_hidden"),
        F.min("ts").alias("first_hidden"),
        F.max("ts").alias("last_hidden"),
    )


def lag_to_anchor(readings: DataFrame, registry: DataFrame, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Per registered device: its latest ts and the seconds it lies ahead (+) or behind (-) the anchor."""
    cutoff = anchor_cutoff(readings, anchor)
    latest = readings.filter(F.col("ts").isNotNull()).groupBy("device").agg(F.max("ts").alias("last_ts"))
    lag = (F.unix_micros(F.col("last_ts")) - F.unix_micros(cutoff)) / F.lit(1_000_000.0)
    return (
        registry.select("device")
        .join(latest, "device", "left")
        .select("device", "last_ts", lag.alias("lag_seconds"))
    )
