"""Message decoding and the message reports, against plain-Python versions of the same rules."""

import collections

import pyarrow.parquet as pq
import pytest

from sensorlake.plans import jobs
from tests.oracle import same_rows
from tests.reference_decoder import decode


def _messages(folder):
    t = pq.read_table(f"{folder}/sensor_messages.parquet", columns=["value", "topic", "partition", "offset"])
    return t.to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001):
    import os
    return os.path.join(os.path.dirname(sf001), request.param)


def test_json_decode_matches_python_decoder(spark, folder):
    want = [decode(m["value"]) + (m["topic"], m["partition"], m["offset"]) for m in _messages(folder)]
    ok, why = same_rows(jobs.json_decode(spark, folder).collect(), want)
    assert ok, why


def test_malformed_counts(spark, folder):
    counts = collections.defaultdict(lambda: [0, 0, 0, 0])
    for m in _messages(folder):
        r = decode(m["value"])
        c = counts[m["topic"]]
        c[0] += 1
        c[1] += all(v is None for v in r)
        c[2] += r[0] is None
        c[3] += r[1] is None
    want = [(t, *c) for t, c in counts.items()]
    ok, why = same_rows(jobs.malformed_message_counts(spark, folder).collect(), want)
    assert ok, why


def test_out_of_order_counts(spark, folder):
    by_part = collections.defaultdict(list)
    for m in _messages(folder):
        by_part[(m["topic"], m["partition"])].append((m["offset"], decode(m["value"])[0]))
    counts = collections.defaultdict(lambda: [0, 0, 0])
    for (topic, _), msgs in by_part.items():
        latest = None
        for _, ts in sorted(msgs):
            c = counts[topic]
            c[0] += 1
            if ts is None:
                c[2] += 1
                continue
            if latest is not None and ts < latest:
                c[1] += 1
            latest = ts if latest is None else max(latest, ts)
    want = [(t, *c) for t, c in counts.items()]
    ok, why = same_rows(jobs.out_of_order_messages(spark, folder).collect(), want)
    assert ok, why


def test_decode_quarantine(spark, folder):
    want = []
    for m in _messages(folder):
        r = decode(m["value"])
        if r[0] is None or r[1] is None:
            reason = "no_ts_device" if r[0] is None and r[1] is None else "no_ts" if r[0] is None else "no_device"
            text = None if m["value"] is None else m["value"].decode("utf-8", errors="replace")
            want.append((m["topic"], m["partition"], m["offset"], text, reason))
    ok, why = same_rows(jobs.decode_quarantine(spark, folder).collect(), want)
    assert ok, why


def test_archive_to_readings_decodes_each_data_line(spark, folder):
    t = pq.read_table(f"{folder}/archive_lines.parquet").to_pylist()
    want = []
    for r in t:
        parts = r["path"].split("/")
        if len(parts) == 3 and parts[0] == "archive" and parts[2].endswith("json") and not parts[2].startswith("."):
            want.append((parts[1],) + decode(r["value"].encode("utf-8")))
    ok, why = same_rows(jobs.archive_to_readings(spark, folder).collect(), want)
    assert ok, why


def test_outlier_backfill_matches_brute_force(spark, folder):
    import math
    rows = []
    for m in _messages(folder):
        r = decode(m["value"])
        if r[0] is not None and r[1] is not None:
            rows.append((r, (m["topic"], m["partition"], m["offset"])))
    by_dev = collections.defaultdict(list)
    for r, key in rows:
        by_dev[r[1]].append((r, key))
    want = {}
    for dev, items in by_dev.items():
        items.sort(key=lambda x: (x[0][0], x[1]))
        cols = {}
        for i, name in ((2, "co"), (3, "humidity"), (5, "lpg"), (7, "smoke"), (8, "temp")):
            vals = [None if (x[0][i] is None or math.isnan(x[0][i])) else x[0][i] for x in items]
            present = [v for v in vals if v is not None]
            n = len(present)
            keep = [False] * len(vals)
            if n >= 2 and all(math.isfinite(v) for v in present):
                mean = sum(present) / n
                var = sum((v - mean) ** 2 for v in present) / (n - 1)
                sd = math.sqrt(var)
                lo, hi = (min(present), max(present)) if min(present) == max(present) else (mean - 2 * sd, mean + 2 * sd)
                keep = [v is not None and lo <= v <= hi for v in vals]
            masked = [v if k else None for v, k in zip(vals, keep)]
            nxt = None
            for j in range(len(masked) - 1, -1, -1):
                if masked[j] is None:
                    masked[j] = nxt
                else:
                    nxt = masked[j]
            cols[name] = masked
        for j, (_, key) in enumerate(items):
            want[key] = tuple(cols[c][j] for c in ("co", "humidity", "lpg", "smoke", "temp"))
    want_rows = [k + v for k, v in want.items()]
    ok, why = same_rows(jobs.outlier_backfill(spark, folder).collect(), want_rows)
    assert ok, why


def test_messages_backfilled_series_matches_brute_force(spark, folder):
    import math
    registry = {r["device"]: r["label"] for r in pq.read_table(f"{folder}/device_registry.parquet").to_pylist()}
    rows = []
    for m in _messages(folder):
        r = decode(m["value"])
        rows.append((r, (m["topic"], m["partition"], m["offset"])))
    anchor_ts = [r[0] for r, _ in rows if r[1] == "02:5e:a1:3c:07:d4" and r[0] is not None]
    if not anchor_ts:
        assert jobs.messages_backfilled_series(spark, folder).count() == 0
        return
    cutoff = max(anchor_ts)
    kept = [(r, k) for r, k in rows if r[0] is not None and r[0] <= cutoff and r[1] in registry]
    by_dev = collections.defaultdict(list)
    for r, k in kept:
        by_dev[r[1]].append((r, k))
    sums = collections.defaultdict(lambda: [0.0, 0])
    keys = set()
    for dev, items in by_dev.items():
        items.sort(key=lambda x: (x[0][0], x[1]))
        for i, name in ((2, "co"), (3, "humidity"), (5, "lpg"), (7, "smoke"), (8, "temp")):
            vals = [None if (x[0][i] is None or math.isnan(x[0][i])) else x[0][i] for x in items]
            present = [v for v in vals if v is not None]
            keep = [False] * len(vals)
            if len(present) >= 2 and all(math.isfinite(v) for v in present):
                mean = sum(present) / len(present)
                sd = math.sqrt(sum((v - mean) ** 2 for v in present) / (len(present) - 1))
                lo, hi = (mean - 2 * sd, mean + 2 * sd) if min(present) != max(present) else (present[0], present[0])
                keep = [v is not None and lo <= v <= hi for v in vals]
            filled = [v if k else None for v, k in zip(vals, keep)]
            nxt = None
            for j in range(len(filled) - 1, -1, -1):
                if filled[j] is None:
                    filled[j] = nxt
                else:
                    nxt = filled[j]
            for (r, _), v in zip(items, filled):
                key = (registry[dev], r[0], name)
                keys.add(key)
                if v is not None:
                    sums[key][0] += v
                    sums[key][1] += 1
    want = [(lab, ts, name, (sums[(lab, ts, name)][0] / sums[(lab, ts, name)][1]) if sums[(lab, ts, name)][1] else None)
            for lab, ts, name in keys]
    ok, why = same_rows(jobs.messages_backfilled_series(spark, folder).collect(), want)
    assert ok, why


def test_json_encode_lines_decode_back(spark, folder):
    import json
    rows = pq.read_table(f"{folder}/sensor_readings.parquet").to_pylist()
    want = []
    for r in rows:
        ts = r["ts"]
        if ts is not None:
            ts = ts.replace(tzinfo=None, microsecond=ts.microsecond // 1000 * 1000)
        want.append((ts, r["device"], r["co"], r["humidity"], r["light"], r["lpg"], r["motion"], r["smoke"], r["temp"]))
    lines = [r.value for r in jobs.json_encode(spark, folder).collect()]
    got = [decode(line.encode("utf-8")) for line in lines]
    ok, why = same_rows(got, want)
    assert ok, why
    keys = list(json.loads(lines[0].replace("NaN", "null").replace("Infinity", "null")))
    order = ["ts", "device", "co", "humidity", "light", "lpg", "motion", "smoke", "temp"]
    assert keys == [k for k in order if k in keys]
