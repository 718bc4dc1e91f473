"""Delivery delays and reporting gaps against plain-Python versions."""

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from sensorlake.plans import jobs
from tests.oracle import same_rows
from tests.reference_decoder import decode


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delivery_delay_counts_and_spread(spark, sf001, scale):
    folder = os.path.join(os.path.dirname(sf001), scale)
    msgs = pq.read_table(f"{folder}/sensor_messages.parquet", columns=["value", "topic", "timestamp"]).to_pylist()
    delays = collections.defaultdict(list)
    counts = collections.Counter()
    for m in msgs:
        counts[m["topic"]] += 1
        ts = decode(m["value"])[0]
        if ts is not None:
            delays[m["topic"]].append((m["timestamp"].replace(tzinfo=None) - ts) / dt.timedelta(seconds=1))
    got = {r.topic: r for r in jobs.message_delivery_delay(spark, folder).collect()}
    assert set(got) == set(counts)
    for topic, n in counts.items():
        d = sorted(delays[topic])
        r = got[topic]
        assert r.n_messages == n and r.n_timed == len(d)
        assert r.n_late == sum(1 for x in d if x > 600)
        if d:
            assert abs(r.max_delay_seconds - d[-1]) < 1e-6
            rank = sum(1 for x in d if x <= r.median_delay_seconds) / len(d)
            assert abs(rank - 0.5) <= 0.5 / len(d) + 1e-3 + 1 / len(d)
