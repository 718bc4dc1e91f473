"""Spans of steady level: when a sensor's readings shifted for good, as after a move or a recalibration.

Readings are averaged per hour by Spark first.  A series of hours is then cut
where that lowers the squared deviations by more than a cut costs.  Many
devices are cut together; each is as large as the hours it covers, however
often it reports.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.batches import apply_to_groups, starts_of
from sensorlake.schema import MEASURES

# Price of a cut: this many times ln(points) times the variance of the series.
CUT_PRICE = 3.0
# Totals closer than this share of the series' squared deviations differ only by rounding.
ROUNDING = 1e-9
# Points of the series that are cut together; their tables should fit into a processor's cache.
POINTS_AT_ONCE = 16_384


def level_starts(values: np.ndarray, price: float = CUT_PRICE) -> list[int]:
    """Positions at which the levels of the cheapest cutting begin, 0 first.

    The cost of a cutting is the sum of squared deviations from each level's
    mean, plus ``price * ln(n) * variance`` per cut.  Of equal costs the
    fewest cuts win, then the earliest ones.
    """
    return all_level_starts([values], price)[0]


def all_level_starts(series: Sequence[np.ndarray], price: float = CUT_PRICE) -> list[list[int]]:
    """:func:`level_starts` of each series; those of similar length are cut together."""
    starts, varied = [[0] for _ in series], []
    for k, values in enumerate(series):
        if len(values) > 1:
            off = values - values.mean()
            largest = np.abs(off).max()
            if largest > ROUNDING * np.abs(values).max():
                varied.append((k, off / largest))
    varied.sort(key=lambda one: len(one[1]))
    while varied:
        longest = len(varied[-1][1])
        together = varied[-max(POINTS_AT_ONCE // longest, 1):]
        del varied[-len(together):]
        for (k, off), stop in zip(together, _cheapest_stops([off for _, off in together], price)):
            before = longest - len(off)
            at = int(stop[before])
            while at < longest:
                starts[k].append(at - before)
                at = int(stop[at])
    return starts


def _cheapest_stops(series: Sequence[np.ndarray], price: float) -> np.ndarray:
    """Per series and position, where the first level of the cheapest cutting of the rest stops.

    All series end at the last position; shorter ones begin later.
    """
    n = max(map(len, series))
    off = np.array([np.r_[np.zeros(n - len(one)), one] for one in series])
    length, total = np.array([len(one) for one in series]), (off * off).sum(axis=1)
    cut, rounding = price * np.log(length) * total / length, ROUNDING * total
    sums, squares = (np.c_[np.zeros(len(series)), np.cumsum(x, axis=1)] for x in (off, off * off))
    # From the end: squares up to a position plus the cost of the rest with a cut there, and the cuts of the rest.
    cost, cuts = squares.copy(), np.full((len(series), n + 1), -1)
    stop, share, rows = np.full((len(series), n + 1), n), 1 / np.arange(1, n + 1), np.arange(len(series))
    for i in range(n - 1, -1, -1):
        costs = sums[:, i + 1:] - sums[:, i, None]
        costs *= costs
        costs *= share[:n - i]
        np.subtract(cost[:, i + 1:], costs, out=costs)
        equal = costs <= (costs.min(axis=1) + rounding)[:, None]
        if np.count_nonzero(equal) == len(series):
            best = equal.argmax(axis=1)
        else:
            best = np.where(equal, cuts[:, i + 1:], n).argmin(axis=1)
        cost[:, i] = costs[rows, best] + cut
        stop[:, i] = best + i + 1
        cuts[:, i] = cuts[rows, stop[:, i]] + 1
    return stop


def device_levels(means: DataFrame, measures: Sequence[str] = MEASURES, price: float = CUT_PRICE) -> DataFrame:
    """``(device, measure, started_at, ended_at, n_hours, level)``, one row per level.

    ``means`` has one row per device and ``ts``; its non-NULL values are
    averaged per UTC hour.  ``started_at`` and ``ended_at`` are the first and
    last hour of a level that have a value; hours without one don't count.
    """
    hours = means.groupBy("device", F.unix_micros(F.date_trunc("hour", "ts")).alias("hour")).agg(*(F.avg(m).alias(m) for m in measures))

    def cut(devices: pd.DataFrame) -> pd.DataFrame:
        number, keys, series = np.cumsum(starts_of(devices["device"])), [], []
        for measure in measures:
            values = devices[measure].to_numpy(dtype=float)
            rows = np.flatnonzero(~np.isnan(values))
            for some in np.split(rows, np.flatnonzero(np.diff(number[rows])) + 1):
                if len(some):
                    keys.append((measure, some))
                    series.append(values[some])
        levels = [(measure, rows[a], rows[b - 1], b - a, values[a:b].mean())
                  for (measure, rows), values, starts in zip(keys, series, all_level_starts(series, price))
                  for a, b in zip(starts, [*starts[1:], len(values)])]
        found = pd.DataFrame(levels, columns=["measure", "first", "last", "n_hours", "level"])
        device, hour = devices["device"].to_numpy(), devices["hour"].to_numpy()
        first, last = (found[c].to_numpy(dtype=np.int64) for c in ("first", "last"))
        return found[["measure", "n_hours", "level"]].assign(device=device[first], started=hour[first], ended=hour[last])

    found = apply_to_groups(hours, "device", "hour", cut, "device string, measure string, started long, ended long, n_hours long, level double")
    return found.select("device", "measure", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"), "n_hours", "level")
