"""Alerts confirmed by the neighbours: real events reach several devices of a site, glitches only one.

Comparing alerts in pairs would explode when a whole site raises them.  An alert
instead confirms others for a while before and after its own time.  These
covers are joined per device, and a sweep in order of time counts how many
devices cover each alert, in slices of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.slices import SLICE, add_ordered_slices

WITHIN_MICROS = 3_600_000_000
# What counts as the same alert.
KIND = ["site", "measure", "is_high"]


def _covers(alerts: DataFrame, within_micros: int) -> DataFrame:
    """``(*KIND, device, starts, ends)``: separate spans of time, in microseconds, that a device's alerts cover."""
    # Alerts of one stretch cover it without a break, so only its first and last count.
    width = 2 * within_micros
    stretches = alerts.groupBy(*KIND, "device", F.floor(F.col("at") / F.lit(width)).alias("stretch")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"))
    in_order = Window.partitionBy(*KIND, "device").orderBy("stretch")
    opens = F.coalesce(F.col("first") - F.lag("last").over(in_order) > width, F.lit(True)).cast("int")
    spans = stretches.withColumn("opens", opens).withColumn("span", F.sum("opens").over(in_order))
    return spans.groupBy(*KIND, "device", "span").agg(
        (F.min("first") - within_micros).alias("starts"), (F.max("last") + within_micros).alias("ends"))


def confirmed_alerts(alerts: DataFrame, registry: DataFrame, within_micros: int = WITHIN_MICROS, slices: int | None = None) -> DataFrame:
    """Every alert of a registered device with ``n_others``, the other devices of its site that raised the same alert within ``within_micros``.

    ``alerts`` has the columns of :func:`sensorlake.streaming.alerts.outlier_alerts`.
    Alerts are the same if measure and side of the band agree.  A device's
    site is its topic in the registry.  Alerts without a time are left out;
    repeated ones stay.
    """
    key = ["topic", "partition", "offset"]
    sites = registry.select("device", F.col("topic").alias("site"))
    known = alerts.where("ts is not null").join(sites, "device").select(
        *key, "measure", "site", "device", "ts", "value", (F.col("value") > F.col("lo") / 2 + F.col("hi") / 2).alias("is_high"),
        F.unix_micros("ts").alias("at"))
    # At one time, covers start before the alerts are counted and end after them.
    bounds = F.array(F.struct(F.col("starts").alias("at"), F.lit(0).alias("turn"), F.lit(1).alias("change")),
                     F.struct(F.col("ends").alias("at"), F.lit(2).alias("turn"), F.lit(-1).alias("change")))
    changes = _covers(known, within_micros).select(*KIND, F.explode(bounds).alias("b")).select(*KIND, "b.*")
    events = known.withColumns({"turn": F.lit(1), "change": F.lit(0)}).unionByName(changes, allowMissingColumns=True)
    rows = add_ordered_slices(events, KIND, ["at", "turn", *key], slices)

    so_far = Window.partitionBy(*KIND, SLICE).orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*KIND).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*KIND, SLICE).agg(F.sum("change").alias("change")).select(
        *KIND, SLICE, F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    counted = rows.withColumn("covering", F.sum("change").over(so_far)).where("turn = 1").join(carried, [*KIND, SLICE])
    return counted.select(*key, "measure", "site", "device", "ts", "value", "is_high",
                          (F.col("carried") + F.col("covering") - 1).alias("n_others"))
