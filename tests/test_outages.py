"""Shared silences against a count at every change, over whole tables."""

import os
from collections import defaultdict
from datetime import timedelta

import pytest

from sensorlake.functions import wire
from sensorlake.plans import jobs
from sensorlake.sources import tables
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_site_silence_equals_counting(spark, scale):
    folder = os.path.join(data_root(), scale)
    site = {r.device: r.topic for r in tables.registry(spark, folder).collect()}
    times = defaultdict(list)
    for r in wire.decode_messages(tables.messages(spark, folder), ("timestamp",)).select("device", "timestamp").collect():
        if r.device in site:
            times[r.device].append(r.timestamp)
    quiet = defaultdict(list)
    for device, sent in times.items():
        sent.sort()
        quiet[site[device]] += [(a, b) for a, b in zip(sent, sent[1:]) if b - a > timedelta(hours=6)]
    want = []
    for name, spells in quiet.items():
        bounds = sorted({t for spell in spells for t in spell})
        for a, b in zip(bounds, bounds[1:]):
            n = sum(start <= a < end for start, end in spells)
            if n >= 2 and want and want[-1][0] == name and want[-1][2] == a and want[-1][3] == n:
                want[-1] = (*want[-1][:2], b, *want[-1][3:])
            elif n >= 2:
                want.append((name, a, b, n, sum(s == name for s in site.values())))
    assert sorted(map(tuple, jobs.site_silence(spark, folder).collect())) == sorted(want) and want
