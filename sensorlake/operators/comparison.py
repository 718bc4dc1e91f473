"""Readings beside what another device measured at that time (an as-of join).

Each reading is paired with the latest reading of the anchor device at or
before its own time.  A join on time ranges would compare every reading with
every anchor reading before it, and a window per device would put a busy
device into one task.  Both inputs are merged in order of time instead, in
slices of bounded size whatever the devices' shares; each slice knows the
anchor's last reading from the slices before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.wire import nan_to_null
from sensorlake.operators.slices import SLICE, add_ordered_slices
from sensorlake.schema import DEFAULT_ANCHOR, MEASURES


def compare_with_anchor(readings: DataFrame, anchor: str = DEFAULT_ANCHOR, measures: Sequence[str] = MEASURES,
                        sequence: str = "seq", slices: int | None = None) -> DataFrame:
    """``(seq, device, ts, anchor_seq, anchor_ts, *measures)``: every other device's readings minus their partners'.

    ``sequence`` is unique; of several anchor readings at one time the one
    with the highest counts.  A difference is NULL where either value is
    missing or NaN, or both are the same infinity.  Readings before the
    anchor's first stay, without a partner.  Readings without a time or device
    are left out.
    """
    known = readings.where("ts is not null and device is not null")
    own = [F.col(m) for m in measures]
    partners = (
        known.where(F.col("device") == anchor)
        .groupBy("ts").agg(F.max_by(F.struct("ts", sequence, *own), sequence).alias("partner"))
        .select("ts", F.lit(0).alias("turn"), F.col(f"partner.{sequence}").alias(sequence), "partner"))
    others = known.where(F.col("device") != anchor).select("ts", F.lit(1).alias("turn"), sequence, "device", *own)
    order = ["ts", "turn", sequence]
    rows = add_ordered_slices(others.unionByName(partners, allowMissingColumns=True), [], order, slices)

    so_far = Window.partitionBy(SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    # One row per slice; a partner starts with its time, so the greatest is the last.
    carried = rows.groupBy(SLICE).agg(F.max("partner").alias("last")).select(SLICE, F.max("last").over(before).alias("carried"))
    found = (
        rows.withColumn("partner", F.last("partner", ignorenulls=True).over(so_far)).where("turn = 1")
        .join(carried, SLICE).withColumn("partner", F.coalesce("partner", "carried")))
    return found.select(
        sequence, "device", "ts", F.col(f"partner.{sequence}").alias(f"anchor_{sequence}"), F.col("partner.ts").alias("anchor_ts"),
        *(nan_to_null(F.col(m) - F.col(f"partner.{m}")).alias(m) for m in measures))
