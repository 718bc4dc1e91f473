"""Alerts on arriving values outside their device's usual range.

The range is the two-sigma band of the stored history, computed once when the
job starts.  It has one row per device, so the planner broadcasts it while it
is small, and each micro-batch is then decoded, compared and appended without
a shuffle.  Arriving messages do not move the bands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.wire import nan_to_null
from sensorlake.operators.cleaning import band_constants, keeps_value, measure_stats, stats_in_rows
from sensorlake.schema import MEASURES
from sensorlake.session import materialize
from sensorlake.streaming.ingest import decoded_stream

INFINITE = (float("inf"), float("-inf"))


def alert_bands(history: DataFrame) -> DataFrame:
    """One row per device: ``<measure>__lo`` and ``<measure>__hi`` beside the constants of the band test.

    Only finite values count.  Below two of them a measure has no band.
    """
    finite = history.where("device IS NOT NULL").withColumns(
        {m: F.when(~F.col(m).isin(*INFINITE), F.col(m)) for m in MEASURES})
    stats = measure_stats(finite)
    constants = band_constants(stats, ("device",))
    bounds = stats_in_rows(stats, with_bounds=True).groupBy("device").agg(
        *[F.max(F.when(F.col("measure") == m, F.col(b))).alias(f"{m}__{b}") for m in MEASURES for b in ("lo", "hi")])
    return materialize(constants.join(bounds, "device"), "alert-bands")


def outlier_alerts(decoded: DataFrame, bands: DataFrame) -> DataFrame:
    """One row per message and measure whose value lies outside its device's band.

    NULL and NaN never alert, an infinite value does, and a device or measure
    without a band never does.  A message sent twice alerts twice.
    """
    joined = decoded.join(bands, "device")
    alerts = []
    for m in MEASURES:
        lo, hi, value = F.col(f"{m}__lo"), F.col(f"{m}__hi"), nan_to_null(m)
        outside = F.when(lo == hi, value != lo).otherwise(~keeps_value(m))
        alerts.append(F.when(value.isNotNull() & lo.isNotNull() & outside, F.struct(
            F.lit(m).alias("measure"), value.alias("value"), lo.alias("lo"), hi.alias("hi"))))
    found = joined.select("topic", "partition", "offset", "device", "ts", F.explode(F.array_compact(F.array(*alerts))).alias("a"))
    return found.select("topic", "partition", "offset", "a.measure", "device", "ts", "a.value", "a.lo", "a.hi")


def start_outlier_alerts(records: DataFrame, history: DataFrame, output: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append the alerts of a record stream to the table ``output``; restarts neither lose nor repeat one."""
    alerts = outlier_alerts(decoded_stream(records), alert_bands(history))
    writer = alerts.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
