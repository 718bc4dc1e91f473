import datetime as dt

import pytest

from sensorlake.operators import snapshot, series


def _readings(spark, rows):
    data = [(None if s is None else dt.datetime(2024, 1, 1, 0, 0, s), d) for d, s in rows]
    return spark.createDataFrame(data, "ts timestamp, device string")


def _ids(df):
    return sorted((r.device, r.ts.second if r.ts else None) for r in df.collect())


def test_cutoff_is_inclusive(spark):
    df = _readings(spark, [("a", 1), ("a", 5), ("b", 5), ("b", 6)])
    assert _ids(snapshot.anchor_snapshot(df, "a")) == [("a", 1), ("a", 5), ("b", 5)]


def test_slow_device_does_not_set_cutoff(spark):
    df = _readings(spark, [("a", 9), ("b", 2)])
    assert _ids(snapshot.anchor_snapshot(df, "a")) == [("a", 9), ("b", 2)]


def test_no_anchor_rows_gives_empty_snapshot(spark):
    df = _readings(spark, [("b", 1)])
    assert snapshot.anchor_snapshot(df, "a").count() == 0
    assert snapshot.anchor_max_ts(df, "a").first().cutoff is None


def test_null_time_fails_cutoff(spark):
    df = _readings(spark, [("a", 5), ("b", None), ("A", 1)])
    assert _ids(snapshot.anchor_snapshot(df, "a")) == [("A", 1), ("a", 5)]


def test_activity_shares_sum_to_one(spark):
    df = _readings(spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)])
    rows = series.device_activity(df).collect()
    assert sum(r.share for r in rows) == 1.0
    assert {r.device: r.n_readings for r in rows} == {"a": 2, "b": 1, None: 1}


@pytest.mark.parametrize("slices", [1, 4, 50])
def test_series_positions_across_slices(spark, slices):
    rows = [("m1", dt.datetime(2024, 1, d, h, m)) for d in (1, 2, 3) for h in (0, 5, 5, 23) for m in (0, 7, 7, 30)]
    rows += [("m2", dt.datetime(2024, 1, 2, 3))]
    df = spark.createDataFrame(rows, "label string, ts timestamp")
    out = series.series_positions(df, "label", "ts", slices=slices).collect()
    got = sorted((r.ts, r.position) for r in out if r.label == "m1")
    assert [t for t, _ in got] == sorted({r[1] for r in rows if r[0] == "m1"})
    assert [p for _, p in got] == list(range(1, len(got) + 1))
    assert [r.position for r in out if r.label == "m2"] == [1]
