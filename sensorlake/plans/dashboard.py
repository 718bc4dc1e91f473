"""The dashboard plan: cutoff, registered devices, outlier mask, means per timestamp.

Order of work, which decides the numbers:

1. the anchor cutoff is taken and applied (rows after it do not shape any
   statistic);
2. readings of unregistered devices drop out and the series label is
   attached;
3. per device and measure the two-sigma band is computed over the snapshot
   (repeated rows count, outliers included) and values outside it become
   NULL;
4. the remaining values are averaged per device and exact timestamp.

Activity is counted on the uncleaned snapshot, unknown devices included.

Physical shape: one small aggregate for the cutoff, one partial aggregate
for the band statistics (joined back, broadcast when small), and one
shuffle for the means, hashed on ``(device, ts)`` so a hot device spreads
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.cleaning import DEFAULT_SIGMAS, backfill_next_valid, device_stats, mask_outliers, measure_stats, stats_in_rows
from sensorlake.operators.devices import label_readings
from sensorlake.operators.series import device_activity, long_series, series_positions, timestamp_means
from sensorlake.operators.snapshot import anchor_snapshot
from sensorlake.schema import DEFAULT_ANCHOR, MEASURES


def labelled_snapshot(readings: DataFrame, registry: DataFrame, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Snapshot rows of registered devices, with their label.

    The cutoff is fixed once, because the snapshot feeds two jobs (band
    statistics, then means).
    """
    return label_readings(anchor_snapshot(readings, anchor, fixed=True), registry)


def dashboard_means(readings: DataFrame, registry: DataFrame, anchor: str = DEFAULT_ANCHOR,
                    measures: Sequence[str] = MEASURES, sigmas: float = DEFAULT_SIGMAS,
                    backfill_order: Sequence[str] | None = None) -> DataFrame:
    """Wide ``(label, device, ts, *measures)``: masked means per registered device and timestamp.

    With ``backfill_order`` set (event time first, then a unique
    tie-breaker), masked and missing values take the device's next valid
    value before averaging.
    """
    known = labelled_snapshot(readings, registry, anchor)
    masked = mask_outliers(known, ("device",), measures, sigmas)
    if backfill_order is not None:
        masked = backfill_next_valid(masked, backfill_order, ("device",), measures)
    return timestamp_means(masked, ("label", "device", "ts"), measures)


def dashboard_series(readings: DataFrame, registry: DataFrame, anchor: str = DEFAULT_ANCHOR,
                     measures: Sequence[str] = MEASURES, sigmas: float = DEFAULT_SIGMAS,
                     backfill_order: Sequence[str] | None = None) -> DataFrame:
    """Long ``(label, ts, measure, value)``: the points of every chart line."""
    means = dashboard_means(readings, registry, anchor, measures, sigmas, backfill_order)
    return long_series(means.drop("device"), ("label", "ts"), measures)


def dashboard_activity(readings: DataFrame, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """``(device, n_readings, share)`` over the uncleaned snapshot of every device."""
    return device_activity(anchor_snapshot(readings, anchor))


def dashboard_tables(readings: DataFrame, registry: DataFrame, anchor: str = DEFAULT_ANCHOR) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The results of :func:`dashboard_series`, :func:`dashboard_activity` and :func:`snapshot_stats`, from one cutoff and one set of statistics."""
    snapshot = anchor_snapshot(readings, anchor, fixed=True)
    known = label_readings(snapshot, registry)
    stats = measure_stats(known)
    means = timestamp_means(mask_outliers(known, stats=stats), ("label", "device", "ts"))
    return long_series(means.drop("device"), ("label", "ts")), device_activity(snapshot), stats_in_rows(stats, with_bounds=True)


def snapshot_stats(readings: DataFrame, registry: DataFrame, anchor: str = DEFAULT_ANCHOR,
                   measures: Sequence[str] = MEASURES, sigmas: float = DEFAULT_SIGMAS) -> DataFrame:
    """The statistics behind the mask: ``(device, measure, n, mean, std, lo, hi)``."""
    known = labelled_snapshot(readings, registry, anchor).drop("label")
    return device_stats(known, ("device",), measures, sigmas, with_bounds=True)


def masked_counts(readings: DataFrame, registry: DataFrame, anchor: str = DEFAULT_ANCHOR,
                  measures: Sequence[str] = MEASURES, sigmas: float = DEFAULT_SIGMAS) -> DataFrame:
    """``(device, measure, present, masked)``: how many present values the mask removes."""
    known = labelled_snapshot(readings, registry, anchor).drop("label")
    flagged = mask_outliers(known, ("device",), measures, sigmas, flag_suffix="__masked")
    # After masking a value is non-NULL exactly when it was present and kept.
    counts = flagged.groupBy("device").agg(
        *[F.count(m).alias(f"{m}__kept") for m in measures],
        *[F.count(F.when(F.col(f"{m}__masked"), True)).alias(f"{m}__masked") for m in measures],
    )
    rows = F.array(*[
        F.struct(F.lit(m).alias("measure"),
                 (F.col(f"{m}__kept") + F.col(f"{m}__masked")).alias("present"),
                 F.col(f"{m}__masked").alias("masked"))
        for m in measures
    ])
    return counts.select("device", F.explode(rows).alias("r")).select("device", "r.*")


def temperature_series(readings: DataFrame, registry: DataFrame, anchor: str = DEFAULT_ANCHOR,
                       sigmas: float = DEFAULT_SIGMAS) -> DataFrame:
    """``(label, ts, temp)``: the temperature chart."""
    return dashboard_means(readings, registry, anchor, ("temp",), sigmas).select("label", "ts", "temp")


def series_order(readings: DataFrame, registry: DataFrame, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """``(label, ts, position)``: the x-axis position of each point of a labelled series."""
    return series_positions(labelled_snapshot(readings, registry, anchor), "label", "ts")
