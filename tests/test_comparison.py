"""Anchor comparison, thinned series and device sessions against plain Python over whole tables."""

import bisect
import math
import os
from collections import defaultdict
from datetime import timedelta

import pytest

from sensorlake.operators import series
from sensorlake.operators.comparison import compare_with_anchor
from sensorlake.plans import jobs
from sensorlake.schema import DEFAULT_ANCHOR, MEASURES
from sensorlake.sources import tables
from sensorlake.streaming import sessions
from tests.conftest import data_root


def difference(a, b):
    d = None if a is None or b is None else a - b
    return None if d is None or math.isnan(d) else d


@pytest.mark.parametrize("scale,slices", [("sf0.01", None), ("odd", None), ("sf0.001", 40)])
def test_every_reading_meets_the_anchors_latest(spark, scale, slices):
    readings = tables.load_table(spark, os.path.join(data_root(), scale), "sequenced_readings")
    rows = [r for r in readings.collect() if r.ts is not None and r.device is not None]
    anchors = sorted((r.ts, r.seq, r) for r in rows if r.device == DEFAULT_ANCHOR)
    times, want = [a[0] for a in anchors], set()
    for r in rows:
        if r.device != DEFAULT_ANCHOR:
            at = bisect.bisect_right(times, r.ts)
            p = anchors[at - 1][2] if at else None
            want.add((r.seq, r.device, r.ts, p and p.seq, p and p.ts, *(difference(r[m], p and p[m]) for m in MEASURES)))
    got = compare_with_anchor(readings, slices=slices).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_thinned_series_keeps_the_extremes(spark, sf001):
    points = defaultdict(list)
    for r in jobs.dashboard_means(spark, sf001).collect():
        for m in MEASURES:
            if r[m] is not None:
                hour = r.ts.replace(minute=0, second=0, microsecond=0)
                points[r.device, m, "hour", hour].append((r.ts, r[m]))
                points[r.device, m, "day", hour.replace(hour=0)].append((r.ts, r[m]))
    want = {(*key, len(p), *min(p), *max(p), min(v for _, v in p), max(v for _, v in p)) for key, p in points.items()}
    got = [tuple(r) for r in jobs.thinned_dashboard_series(spark, sf001).collect()]
    assert len(got) == len(want)
    rounded = lambda rows: {tuple(round(c, 9) if isinstance(c, float) else c for c in r) for r in rows}  # means add up in any order
    assert rounded(got) == rounded(want)


def test_thinned_series_keeps_a_row_per_device_and_hour(spark):
    means = spark.sql("""SELECT device, timestamp_micros(s * 1000000L) AS ts, temp, co FROM VALUES
        ('a', 10, 2.0D, NULL), ('a', 10, 1.0D, NULL), ('a', 20, NULL, NULL), ('a', 30, 5.0D, 7.0D), ('a', 30, 4.0D, 7.0D), ('a', 3600, 9.0D, NULL),
        ('a', 90000, NULL, NULL), ('b', -1, double('NaN'), NULL), (NULL, 5, 3.0D, NULL), ('c', NULL, 6.0D, NULL) AS t(device, s, temp, co)""")
    thinned = series.thinned_series(means, ["temp", "co"])
    got = thinned.selectExpr("device", "measure", "width", "unix_seconds(slice_start)", "n_points", "unix_seconds(first_ts)", "first_value",
                             "unix_seconds(last_ts)", "last_value", "lowest", "highest").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        ("a", "temp", "hour", 0, 4, 10, 1.0, 30, 5.0, 1.0, 5.0), ("a", "temp", "hour", 3600, 1, 3600, 9.0, 3600, 9.0, 9.0, 9.0),
        ("a", "temp", "day", 0, 5, 10, 1.0, 3600, 9.0, 1.0, 9.0),
        *(("a", "co", width, 0, 2, 30, 7.0, 30, 7.0, 7.0, 7.0) for width in ("hour", "day")),
        *(("b", "temp", width, at, 1, -1, math.nan, -1, math.nan, math.nan, math.nan) for width, at in (("hour", -3600), ("day", -86400))),
        *((None, "temp", width, 0, 1, 5, 3.0, 5, 3.0, 3.0, 3.0) for width in ("hour", "day")),
        *(("c", "temp", width, None, 1, None, 6.0, None, 6.0, 6.0, 6.0) for width in ("hour", "day"))]))
    hours = spark.read.parquet(*thinned.inputFiles())
    assert hours.count() == 6  # one of them without a value
    assert series.thinned_series(means.where("false"), ["temp", "co"]).isEmpty()


def by_walking(rows):
    """Sessions as (device, start, end, readings), found reading by reading."""
    times = defaultdict(list)
    for r in rows:
        if r.ts is not None and r.device is not None:
            times[r.device].append(r.ts)
    found = []
    for device, listed in times.items():
        listed.sort()
        start = 0
        for i in range(1, len(listed) + 1):
            if i == len(listed) or listed[i] - listed[i - 1] > timedelta(minutes=30):
                found.append((device, listed[start], listed[i - 1], i - start))
                start = i
    return sorted(found)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_device_sessions(spark, scale):
    folder = os.path.join(data_root(), scale)
    got = sorted(map(tuple, jobs.streaming_device_sessions(spark, folder).collect()))
    assert got == by_walking(jobs.json_decode(spark, folder).collect())


def test_late_readings_join_sessions_however_batches_are_cut(spark):
    rows = spark.sql("""SELECT device, timestamp_micros(us * 1000000L) AS ts FROM VALUES ('a', 0), ('a', 1800), ('a', 3601), ('b', -5), ('b', 1795),
                        ('a', 7000), ('a', 2000), (NULL, 1), ('c', NULL) AS t(device, us)""")
    whole = sessions.joined_sessions(sessions.stretches(rows)).collect()
    parts = sessions.stretches(rows.where("ts < timestamp_micros(1900000000L)")).union(sessions.stretches(rows.where("ts >= timestamp_micros(1900000000L)")))
    assert sorted(whole) == sorted(sessions.joined_sessions(parts).collect())
    assert sorted(map(tuple, whole)) == by_walking(rows.collect())
    assert [(r.device, r.n_readings) for r in sorted(whole)] == [("a", 4), ("a", 1), ("b", 2)]
