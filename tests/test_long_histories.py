"""Even grids, steady levels and mergeable quantiles against plain Python over whole tables."""

import bisect
import itertools
import math
import os
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.operators import grid, levels
from sensorlake.plans import jobs
from sensorlake.schema import MEASURES
from sensorlake.sources import tables
from tests.conftest import data_root

QUARTER = timedelta(minutes=15)


def dashboard_points(spark, folder):
    """Per device and measure, the (ts, value) points in order of time."""
    points = defaultdict(list)
    for r in jobs.dashboard_means(spark, folder).collect():
        for m in MEASURES:
            if r[m] is not None:
                points[r.device, m].append((r.ts, r[m]))
    return {key: sorted(some) for key, some in points.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_even_grid_equals_plain_interpolation(spark, scale):
    folder = os.path.join(data_root(), scale)
    want = defaultdict(dict)
    for (device, m), points in dashboard_points(spark, folder).items():
        times = [t for t, _ in points]
        at = times[0].replace(minute=0, second=0, microsecond=0)
        while at <= times[-1]:
            k = bisect.bisect_left(times, at)
            if times[k] == at:
                want[device, at][m] = points[k][1]
            elif k:
                (a, low), (b, high) = points[k - 1:k + 1]
                if b - a <= timedelta(hours=6):
                    want[device, at][m] = low + (high - low) * ((at - a) / (b - a))
            at += QUARTER
    got = {(r.device, r.ts): {m: r[m] for m in MEASURES if r[m] is not None} for r in jobs.even_grid_series(spark, folder).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[key] == pytest.approx(want[key], rel=1e-9) for key in want)


def cheapest_cutting(values):
    """All cuttings, tried one by one."""
    n, best = len(values), None
    price = 3 * math.log(n) * np.var(values)
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            cost = sum(np.sum((part - part.mean()) ** 2) for part in np.split(values, cuts)) + k * price
            if best is None or cost < best[0] - 1e-9 * n * np.var(values):
                best = cost, [0, *cuts]
    return best[1]


def test_levels_equal_trying_every_cutting():
    rng = np.random.default_rng(2)
    found = set()
    for n in [1, 2, 3, 5, 8, 9, 10, 11, 12] * 4:
        values = rng.integers(0, 2, n) + np.repeat(rng.integers(0, 3, 3) * 20, 4)[:n].astype(float)
        starts = levels.level_starts(values)
        assert starts == cheapest_cutting(values), values
        assert levels.level_starts(values + 1024) == starts
        found.add(len(starts))
    assert len(found) > 1
    assert levels.level_starts(np.full(50, 0.1)) == [0]
    assert levels.level_starts(np.r_[np.zeros(40), np.ones(30), np.zeros(50)]) == [0, 40, 70]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_levels_cover_every_hour_once(spark, scale):
    folder = os.path.join(data_root(), scale)
    got = defaultdict(list)
    for r in jobs.device_levels(spark, folder).collect():
        got[r.device, r.measure].append((r.started_at, r.ended_at, r.n_hours, r.level))
    points = dashboard_points(spark, folder)
    assert got.keys() == points.keys()
    for key, some in points.items():
        hours = defaultdict(list)
        for ts, value in some:
            hours[ts.replace(minute=0, second=0, microsecond=0)].append(value)
        spans = sorted(got[key])
        assert sum(n for _, _, n, _ in spans) == len(hours) and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
        for start, end, n, level in spans:
            means = [np.mean(v) for hour, v in hours.items() if start <= hour <= end]
            assert len(means) == n and level == pytest.approx(np.mean(means), rel=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_of_days_and_months_hold_their_rank(spark, scale):
    folder = os.path.join(data_root(), scale)
    want = defaultdict(list)
    for r in tables.readings(spark, folder).collect():
        if r.ts is not None and r.device is not None:
            for m in MEASURES:
                if r[m] is not None and math.isfinite(r[m]):
                    day = r.ts.date()
                    want[r.device, m, "day", day].append(r[m])
                    want[r.device, m, "month", day.replace(day=1)].append(r[m])
    got = {(r.device, r.measure, r.unit, r.period_start): r for r in jobs.measure_quantiles(spark, folder).collect()}
    assert got.keys() == want.keys() and want
    for key, values in want.items():
        values.sort()
        n, row = len(values), got[key]
        assert row.n == n and row.p05 <= row.p50 <= row.p95
        for share, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            first, last = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
            assert first <= last and first - max(1, 0.01 * n) <= share * n <= last + max(1, 0.01 * n), (key, share)


def test_series_cut_together_are_cut_like_single_ones():
    rng = np.random.default_rng(7)
    series = [rng.normal(size=n) + np.repeat(rng.integers(0, 3, 4) * 5, n // 4 + 1)[:n] for n in (1, 2, 3, 40, 41, 90, 200, 7, 41, 300) * 12]
    starts = levels.all_level_starts(series)
    assert starts == [levels.level_starts(one) for one in series]
    assert len({len(s) for s in starts}) > 2 and [len(s) for s in series if len(s) < 2] and levels.all_level_starts([]) == []


def test_grid_joins_points_across_blocks_and_shuffles_them_once(spark):
    block = timedelta(microseconds=grid.BLOCK_MICROS)
    edge = datetime(1970, 1, 1) + 2800 * block
    # Made up: a line of points three hours apart over the edge of two blocks, a gap that is too long, and a lone point on the grid.
    at = [edge - timedelta(hours=4, minutes=1), edge - timedelta(hours=1, minutes=1), edge + timedelta(hours=1, minutes=59), edge + timedelta(hours=9)]
    rows = [("a", t, float(i), None if i == 1 else float(i)) for i, t in enumerate(at)]
    means = spark.createDataFrame(rows, "device string, ts timestamp_ntz, co double, temp double").withColumn("ts", F.col("ts").cast("timestamp"))
    on_grid = grid.even_grid(means, ("co", "temp"))
    got = {r.ts: (r.co, r.temp) for r in on_grid.select(F.col("ts").cast("timestamp_ntz").alias("ts"), "co", "temp").collect()}
    line = [edge + k * QUARTER for k in range(-16, 8)]
    assert sorted(got) == [*line, at[3]] and got[at[3]] == (3.0, 3.0)
    for t in line:
        along = (t - at[0]) / timedelta(hours=3)
        assert got[t] == (pytest.approx(along), pytest.approx(along))
    plan = on_grid._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange hashpartitioning") == 1
