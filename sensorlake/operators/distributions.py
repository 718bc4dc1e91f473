"""Daily distribution summaries that add up to months.

Each device, measure and day is summarised by a quantile sketch of a few
kilobytes, whatever the number of readings.  Spark builds the sketches
map-side, so a busy device sends one sketch per task, not its readings.  The
daily sketches are stored, and months are merged from them alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.wire import nan_to_null
from sensorlake.schema import MEASURES
from sensorlake.session import materialize

# Size parameter of a sketch: ranks are off by about 0.2 % of the values, far below the 1 % that readers may rely on.
SKETCH_SIZE = 1600

SHARES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def daily_sketches(readings: DataFrame, measures: Sequence[str] = MEASURES, size: int = SKETCH_SIZE) -> DataFrame:
    """``(device, measure, day, n, sketch)`` per device text, measure and UTC day with a finite value.

    Rows without a time or device are left out; repeated rows count.
    """
    known = readings.where("ts is not null and device is not null").select("device", F.to_date("ts").alias("day"), *measures)
    values = known.unpivot(["device", "day"], list(measures), "measure", "value").withColumn("value", nan_to_null("value"))
    finite = values.where(F.abs("value") < float("inf"))
    return finite.groupBy("device", "measure", "day").agg(
        F.count("value").alias("n"), F.kll_sketch_agg_double("value", size).alias("sketch"))


def measure_quantiles(sketches: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``(device, measure, unit, period_start, n, p05, p50, p95)`` per day and per month, from :func:`daily_sketches` alone.

    ``n`` is exact.  The quantiles are values of the group.
    """
    months = sketches.groupBy("device", "measure", F.trunc("day", "month").alias("day")).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", size).alias("sketch"))
    both = sketches.withColumn("unit", F.lit("day")).unionByName(months.withColumn("unit", F.lit("month")))
    return both.select("device", "measure", "unit", F.col("day").alias("period_start"), "n", *(
        F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in SHARES.items()))


def stored_quantiles(readings: DataFrame) -> DataFrame:
    """Store the daily summaries of ``readings``, then return the quantiles of days and months read from that store."""
    return measure_quantiles(materialize(daily_sketches(readings), "daily-sketches"))
