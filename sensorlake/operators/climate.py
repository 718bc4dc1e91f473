"""The fleet sorted by climate: which devices live in conditions like those of a few named ones.

Readings are reduced to four figures per device.  Grouping them reads only that
small table, once per step, and each task of a step returns one row per group.
Steps can be many, so each is a single stage that needs no newly compiled code.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.cleaning import device_stats, mask_outliers
from sensorlake.operators.devices import registered_readings
from sensorlake.schema import DEFAULT_ANCHOR
from sensorlake.session import materialize

# The conditions that the first three devices stand for.
CLIMATES = {
    "stable_warm_dry": DEFAULT_ANCHOR,
    "variable": "06:91:2b:e0:5f:18",
    "stable_cool_humid": "0a:c3:77:14:9e:62",
}
FIGURES = ("temp", "humidity", "temp_std", "humidity_std")


def climate_figures(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """``(device, temp, humidity, temp_std, humidity_std)`` per registered device: mean and deviation within its two-sigma bands.

    Infinite values do not count.  Devices that lack a figure are left out.
    """
    measures = FIGURES[:2]
    finite = registered_readings(readings, registry).select(
        "device", *(F.when(F.abs(m) != float("inf"), F.col(m)).alias(m) for m in measures))
    stats = device_stats(mask_outliers(finite, measures=measures), measures=measures)
    return stats.groupBy("device").agg(*(
        F.max(F.when(F.col("measure") == m, F.col(stat))).alias(name)
        for name, m, stat in zip(FIGURES, measures * 2, ("mean", "mean", "std", "std")))).dropna()


def _nearest(centres: Mapping[str, list[float]]) -> Column:
    """Name of the centre nearest to the scaled figures; of equally near ones the first."""
    names = list(centres)
    distances = [sum(((F.col("scaled")[i] - x) * (F.col("scaled")[i] - x) for i, x in enumerate(centre)), F.lit(0.0)) for centre in centres.values()]
    first = F.array_min(F.array(*(F.struct(d.alias("distance"), F.lit(i).alias("at")) for i, d in enumerate(distances))))["at"]
    return F.array(*map(F.lit, names))[first]


def _nearest_rows(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Position of the centre that :func:`_nearest` names, per row of ``points``."""
    return sum((np.square(points[:, i, None] - centres[:, i]) for i in range(points.shape[1])), 0.0).argmin(axis=1)


def _step(scaled: DataFrame, centres: np.ndarray, before: np.ndarray | None) -> tuple[np.ndarray, int]:
    """The centres moved to the mean of their devices, and how many devices changed their group since ``before``."""
    def totals(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((len(centres), 2 + len(FIGURES)))
        for frame in frames:
            points = frame.to_numpy(dtype=float)
            group = _nearest_rows(points, centres)
            changed = np.ones(len(points)) if before is None else group != _nearest_rows(points, before)
            np.add.at(found, group, np.c_[np.ones(len(points)), changed, points])
        yield pd.DataFrame({"centre": range(len(centres)), "totals": list(found)})

    found = np.zeros((len(centres), 2 + len(FIGURES)))
    points = scaled.select(*(F.col("scaled")[i].alias(name) for i, name in enumerate(FIGURES)))
    for row in points.mapInPandas(totals, "centre int, totals array<double>").collect():
        found[row.centre] += row.totals
    n = found[:, :1]
    return np.where(n > 0, found[:, 2:] / np.maximum(n, 1), centres), int(found[:, 1].sum())


def climate_groups(figures: DataFrame, climates: Mapping[str, str] = CLIMATES) -> DataFrame:
    """``figures`` with each device's ``climate``.

    The groups start at the figures of the devices in ``climates`` (name to
    device), scaled over the fleet.  Devices join the nearest group and groups
    move to the mean of their devices until none changes.  A group whose first
    device is missing does not exist; without any, ``climate`` is NULL.
    """
    figures = materialize(figures, "climate-figures")
    spread = figures.agg(*(f(c).alias(f"{c}_{name}") for c in FIGURES for name, f in (
        ("mean", F.avg), ("sd", F.stddev_samp), ("min", F.min), ("max", F.max)))).first()
    scaled = figures.withColumn("scaled", F.array(*(
        F.lit(0.0) if spread[f"{c}_min"] == spread[f"{c}_max"] else (F.col(c) - spread[f"{c}_mean"]) / spread[f"{c}_sd"] for c in FIGURES)))
    first = {r.device: r.scaled for r in scaled.where(F.col("device").isin(*climates.values())).collect()}
    centres = {name: first[device] for name, device in climates.items() if device in first}
    if not centres:
        return figures.select("device", F.lit(None).cast("string").alias("climate"), *FIGURES)
    names, now, before = list(centres), np.array(list(centres.values())), None
    while True:
        moved, changed = _step(scaled, now, before)
        if not changed:
            return scaled.select("device", _nearest(dict(zip(names, now.tolist()))).alias("climate"), *FIGURES)
        before, now = now, moved
