"""Alerts, hourly summaries and stage counts, against plain Python over the decoded rows."""

import datetime as dt
import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from sensorlake.plans import jobs
from sensorlake.schema import MEASURES
from sensorlake.sources import tables


def _finite(value):
    return value is not None and math.isfinite(value)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_alerts(spark, scale, request):
    folder = request.getfixturevalue(scale)
    history = defaultdict(list)
    for r in tables.readings(spark, folder).where("device IS NOT NULL").collect():
        for m in MEASURES:
            if _finite(r[m]):
                history[r.device, m].append(Fraction(r[m]))
    bands = {}
    for key, values in history.items():
        if len(values) >= 2:
            n, total = len(values), sum(values)
            bands[key] = n, total, (n * sum(v * v for v in values) - total * total) / (n - 1)
    want = set()
    for r in jobs.json_decode(spark, folder).collect():
        for m in MEASURES:
            value, band = r[m], bands.get((r.device, m))
            if value is None or math.isnan(value) or band is None:
                continue
            n, total, spread = band
            if math.isinf(value) or (n * Fraction(value) - total) ** 2 > 4 * n * spread:
                want.add((r.topic, r.partition, r.offset, m, value))
    got = jobs.outlier_alerts(spark, folder).collect()
    assert want and len(got) == len(want)
    assert {(r.topic, r.partition, r.offset, r.measure, r.value) for r in got} == want
    assert all(r.lo <= r.hi and not r.lo <= r.value <= r.hi for r in got)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_hourly_rollup(spark, scale, request):
    folder = request.getfixturevalue(scale)
    rows = defaultdict(list)
    decoded = jobs.json_decode(spark, folder).where("ts IS NOT NULL AND device IS NOT NULL")
    for r in decoded.selectExpr("*", "unix_micros(ts) AS micros").collect():
        rows[r.device, r.micros // 3_600_000_000].append(r)
    got = jobs.streaming_hourly_rollup(spark, folder).selectExpr("*", "unix_micros(hour) AS micros").collect()
    assert rows and len(got) == len(rows)
    for g in got:
        own = rows[g.device, g.micros // 3_600_000_000]
        assert g.micros % 3_600_000_000 == 0
        assert (g.n_readings, g.n_light, g.n_motion) == (len(own), sum(r.light is True for r in own), sum(r.motion is True for r in own))
        for m in MEASURES:
            values = [r[m] for r in own if r[m] is not None and not math.isnan(r[m])]
            if not values:
                assert g[m] is None
            else:
                assert g[m] == pytest.approx(sum(values) / len(values), rel=1e-9, nan_ok=True)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_stage_reconciliation(spark, scale, request):
    folder = request.getfixturevalue(scale)
    known = {r.device for r in tables.registry(spark, folder).collect()}
    stages = {"n_csv": jobs.typed_readings_from_csv, "n_archived": jobs.archive_to_readings, "n_sent": jobs.json_decode,
              "n_stored": lambda s, f: tables.readings(s, f)}
    want = Counter()
    for name, job in stages.items():
        for r in job(spark, folder).selectExpr("device", "unix_micros(ts) AS micros").collect():
            if r.device in known:
                day = None if r.micros is None else dt.date(1970, 1, 1) + dt.timedelta(r.micros // 86_400_000_000)
                want[r.device, day, name] += 1
    got = jobs.stage_reconciliation(spark, folder).collect()
    assert len({(r.device, r.day) for r in got}) == len(got)
    assert {(r.device, r.day, n): r[n] for r in got for n in stages if r[n]} == dict(want)
    assert all(any(r[n] for n in stages) for r in got)
