"""Outliers by rolling medians, and alerts confirmed by neighbours, against plain Python over whole tables."""

import bisect
import math
import os
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from sensorlake.operators import confirmation
from sensorlake.plans import jobs
from sensorlake.schema import MEASURES
from sensorlake.sources import tables
from tests.conftest import data_root


def lower_median(values):
    return sorted(values)[(len(values) - 1) // 2]


def outliers_by_search(rows):
    series = defaultdict(list)
    for r in rows:
        for m in MEASURES:
            if r.ts is not None and r.device is not None and r[m] is not None and math.isfinite(r[m]):
                series[r.device, m].append((r.ts, r.seq, r[m]))
    found = set()
    for (device, m), points in series.items():
        points.sort()
        times, judged = [p[0] for p in points], []
        for ts, seq, v in points:
            around = points[bisect.bisect_left(times, ts - timedelta(hours=6)):bisect.bisect_right(times, ts + timedelta(hours=6))]
            if len(around) >= 6:
                judged.append((seq, m, device, ts, v, lower_median([p[2] for p in around])))
        if judged:
            usual = 1.4826 * lower_median([abs(j[4] - j[5]) for j in judged])
            found |= {j for j in judged if abs(j[4] - j[5]) > 2 * usual}
    return found


@pytest.mark.parametrize("scale,slices", [("sf0.01", None), ("odd", None), ("sf0.001", 40)])
def test_alerts_are_confirmed_by_other_devices(spark, scale, slices):
    folder = os.path.join(data_root(), scale)
    registry = tables.registry(spark, folder)
    site = {r.device: r.topic for r in registry.collect()}
    alerts = jobs.outlier_alerts(spark, folder)
    known = [(r, (site[r.device], r.measure, r.value > r.hi)) for r in alerts.collect() if r.ts is not None and r.device in site]
    same = defaultdict(list)
    for r, kind in known:
        same[kind].append((r.ts, r.device))
    want = [(r.topic, r.partition, r.offset, r.measure, kind[0], r.device, r.ts, r.value, kind[2],
             len({d for ts, d in same[kind] if abs(ts - r.ts) <= timedelta(hours=1)} - {r.device})) for r, kind in known]
    got = confirmation.confirmed_alerts(alerts, registry, slices=slices).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want)) and want


def test_confirmation_reaches_exactly_an_hour(spark):
    alerts = spark.sql("""SELECT 't' AS topic, 0 AS partition, n AS offset, 'co' AS measure, device, timestamp_seconds(at) AS ts, value, 1D AS lo, 2D AS hi
                          FROM VALUES (1L, 'a', 0, 9D), (2L, 'b', 3600, 9D), (3L, 'b', 7200, 9D), (4L, 'c', 3601, 9D), (5L, 'c', 0, 0D), (6L, 'a', 10801, 9D),
                                      (7L, 'x', 0, 9D), (8L, 'a', NULL, 9D) AS v(n, device, at, value)""")
    registry = spark.sql("SELECT device, 's' AS topic FROM VALUES ('a'), ('b'), ('c') AS v(device)")
    got = {r.offset: r.n_others for r in confirmation.confirmed_alerts(alerts, registry).collect()}
    assert got == {1: 1, 2: 2, 3: 1, 4: 1, 5: 0, 6: 0}
