"""Per-timestamp series and activity shares: the data behind the dashboard charts.

Means group on the exact event time (no bucketing) and skip NULL and NaN;
an infinite value makes its mean infinite.  Activity is a plain row count
per device text with its share of all rows.  Totals are scalar subqueries
over the grouped counts, never a global window, so no step funnels all
rows through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.wire import nan_to_null
from sensorlake.operators.slices import SLICE, add_ordered_slices
from sensorlake.schema import MEASURES
from sensorlake.session import materialize

# Widths of the time slices of a thinned series.
SLICE_MICROS = {"hour": 3_600_000_000, "day": 86_400_000_000}


def timestamp_means(readings: DataFrame, keys: Sequence[str] = ("device", "ts"),
                    measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys left out): the mean of each measure."""
    present = readings
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    return present.groupBy(*keys).agg(*[F.avg(nan_to_null(m)).alias(m) for m in measures])


def long_series(means: DataFrame, ids: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """Wide means to long ``(*ids, measure, value)`` points; NULL points are kept."""
    return means.unpivot(list(ids), list(measures), "measure", "value")


def thinned_series(means: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """First, last, lowest and highest point per device, measure and time slice: all that a line in one pixel's width shows.

    ``means`` has one row per device and ``ts``.  Slices are UTC hours and UTC
    days (``width``); a day is put together from its hours, so the points are
    reduced once.  NULL values are left out, and so are slices without points.

    All measures of a slice share a row until the end, so few rows are
    shuffled and sorted.  ``means`` has the times of an hour in many tasks,
    where there is little to sum up, so its rows are brought together by
    device and hour as they are.  Times are microseconds until the end, which
    Parquet stores in less memory than timestamps.
    """
    start = lambda width, at: F.col(at) - F.pmod(at, F.lit(SLICE_MICROS[width]))
    point = {m: F.when(F.col(m).isNotNull(), F.struct("at", F.col(m).alias("value"))) for m in measures}
    points = means.select("device", F.unix_micros("ts").alias("at"), *measures)
    hours = points.withColumn("start", start("hour", "at")).repartition("device", "start").groupBy("device", "start").agg(*(
        F.struct(F.count(m).alias("n_points"), F.min(point[m]).alias("first"), F.max(point[m]).alias("last"),
                 F.min(m).alias("lowest"), F.max(m).alias("highest")).alias(m) for m in measures))
    hours = materialize(hours, "hourly-points")
    days = hours.groupBy("device", start("day", "start").alias("start")).agg(*(
        F.struct(F.sum(f"{m}.n_points").alias("n_points"), F.min(f"{m}.first").alias("first"), F.max(f"{m}.last").alias("last"),
                 F.min(f"{m}.lowest").alias("lowest"), F.max(f"{m}.highest").alias("highest")).alias(m) for m in measures))
    both = hours.withColumn("width", F.lit("hour")).unionByName(days.withColumn("width", F.lit("day")))
    slices = long_series(both, ("device", "width", "start"), measures).where("value.n_points > 0")
    return slices.select(
        "device", "measure", "width", F.timestamp_micros("start").alias("slice_start"), "value.n_points",
        F.timestamp_micros("value.first.at").alias("first_ts"), F.col("value.first.value").alias("first_value"),
        F.timestamp_micros("value.last.at").alias("last_ts"), F.col("value.last.value").alias("last_value"), "value.lowest", "value.highest")


def device_activity(readings: DataFrame) -> DataFrame:
    """``(device, n_readings, share)``: rows per device text, NULL device its own group."""
    counts = readings.groupBy("device").agg(F.count(F.lit(1)).alias("n_readings"))
    total = counts.agg(F.sum("n_readings")).scalar()
    return counts.select("device", "n_readings", (F.col("n_readings") / total).alias("share"))


def series_positions(points: DataFrame, group: str = "label", order: str = "ts",
                     slices: int | None = None) -> DataFrame:
    """Position 1, 2, ... of each distinct ``order`` value within its ``group``, ascending.

    A dense rank over a whole group would run in one task, so ranks are
    taken inside ordered slices of bounded size (see
    :mod:`sensorlake.operators.slices`) and offset by the number of
    distinct values in earlier slices, a running sum over a small per-slice
    summary.
    """
    distinct = points.select(group, order).filter(F.col(order).isNotNull()).distinct()
    ranked = add_ordered_slices(distinct, [group], [order], slices)
    slice_keys = [group, SLICE]
    ranked = ranked.withColumn("__rank", F.row_number().over(Window.partitionBy(*slice_keys).orderBy(order)))
    sizes = ranked.groupBy(*slice_keys).agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy(group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*slice_keys, F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    return ranked.join(offsets, slice_keys).select(
        group, order, (F.col("__offset") + F.col("__rank")).cast("long").alias("position")
    )
