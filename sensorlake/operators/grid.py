"""Series of devices that report at different times, put on one even time grid.

The value at a grid time follows from the points within the longest gap around
it.  Each device is therefore cut into blocks of time that also hold the points
within that reach on either side.  The points are shuffled once, by block, and
all further work stays inside the blocks, so what a task holds of one device
does not grow with its history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.schema import MEASURES

STEP_MICROS = 15 * 60_000_000
LONGEST_GAP_MICROS = 6 * 3_600_000_000
BLOCK_MICROS = 7 * 24 * 3_600_000_000


def _steps(micros: Column, step: int) -> Column:
    """Number of the last multiple of ``step`` that is not after ``micros``."""
    return F.floor(micros / F.lit(step))


def even_grid(means: DataFrame, measures: Sequence[str] = MEASURES, step: int = STEP_MICROS, longest_gap: int = LONGEST_GAP_MICROS) -> DataFrame:
    """``(device, ts, *measures)`` for every full ``step`` at which a device has a value.

    ``means`` has one row per device and ``ts``.  A grid time takes the value
    of a point exactly there, or lies on the straight line between its
    neighbouring points if those are at most ``longest_gap`` apart.  NULL
    points are left out, measure by measure.  Nothing is continued before the
    first or after the last point.
    """
    at = F.unix_micros("ts")
    points = means.select("device", at.alias("at"), *measures, F.explode(F.sequence(
        _steps(at - longest_gap, BLOCK_MICROS), _steps(at + longest_gap, BLOCK_MICROS))).alias("block"))
    earlier = Window.partitionBy("device", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    point = {m: F.struct("at", F.col(m).alias("value")) for m in measures}
    pairs = points.select("device", "block", *(F.struct(
        F.lit(m).alias("measure"), point[m].alias("next"),
        F.last(F.when(F.col(m).isNotNull(), point[m]), ignorenulls=True).over(earlier).alias("before")).alias(m) for m in measures))
    pairs = pairs.select("device", "block", F.explode(F.array(*measures)).alias("pair")).select("device", "block", "pair.*").where("next.value is not null")

    # A point gives the grid times after the point before it, or only its own if that one is too far.
    near = F.col("next.at") - F.col("before.at") <= longest_gap
    first = F.when(near, _steps(F.col("before.at"), step) + 1).otherwise(-_steps(-F.col("next.at"), step))
    opens = lambda block: -_steps(-block * BLOCK_MICROS, step)
    first, last = F.greatest(first, opens(F.col("block"))), F.least(_steps(F.col("next.at"), step), opens(F.col("block") + 1) - 1)
    reached = pairs.withColumns({"first": first, "last": last}).where("first <= last")
    on_grid = reached.select("device", "block", "measure", "next", "before", F.explode(F.sequence("first", "last")).alias("at")).withColumn("at", F.col("at") * step)
    share = (F.col("at") - F.col("before.at")) / (F.col("next.at") - F.col("before.at"))
    line = F.col("before.value") * (1 - share) + F.col("next.value") * share
    # Rounding must not carry a value past its neighbours.
    low, high = F.least("before.value", "next.value"), F.greatest("before.value", "next.value")
    value = F.when(F.col("at") == F.col("next.at"), F.col("next.value")).otherwise(F.least(F.greatest(line, low), high))
    return on_grid.withColumn("value", value).groupBy("device", "block", F.timestamp_micros("at").alias("ts")).agg(
        *(F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in measures)).drop("block")
