"""Climate groups and light estimates against plain numpy over whole tables."""

import math
import os

import numpy as np
import pytest

from sensorlake.operators import climate, estimates
from sensorlake.plans import jobs
from sensorlake.schema import MEASURES
from sensorlake.sources import tables
from tests.conftest import data_root

SCALES = ["sf0.001", "sf0.01", "odd"]


def usual_figures(values):
    """Mean and deviation of the values within two deviations of the mean; None below two values."""
    values = np.array([v for v in values if v is not None and math.isfinite(v)])
    if len(values) < 2:
        return None
    inside = values[abs(values - values.mean()) <= 2 * values.std(ddof=1) * (1 + 1e-12)]
    return inside.mean(), inside.std(ddof=1)


@pytest.mark.parametrize("scale", SCALES)
def test_climate_groups(spark, scale):
    folder = os.path.join(data_root(), scale)
    readings = tables.readings(spark, folder).select("device", "temp", "humidity").toPandas()
    figures = {}
    for r in tables.registry(spark, folder).collect():
        own = readings[readings.device == r.device]
        both = [usual_figures(own[m]) for m in ("temp", "humidity")]
        if None not in both:
            figures[r.device] = [both[0][0], both[1][0], both[0][1], both[1][1]]
    table = np.array(list(figures.values()))
    scaled = (table - table.mean(0)) / table.std(0, ddof=1)
    devices, names = list(figures), [n for n, d in climate.CLIMATES.items() if d in figures]
    centres = np.array([scaled[devices.index(climate.CLIMATES[n])] for n in names])
    group = None
    while True:
        nearest = ((scaled[:, None] - centres) ** 2).sum(2).argmin(1)
        if group is not None and (nearest == group).all():
            break
        group = nearest
        centres = np.array([scaled[group == i].mean(0) if (group == i).any() else c for i, c in enumerate(centres)])
    got = {r.device: r for r in jobs.device_climate_groups(spark, folder).collect()}
    assert set(got) == set(figures)
    for device, at in zip(devices, group):
        assert got[device].climate == names[at]
        assert [got[device][c] for c in climate.FIGURES] == pytest.approx(figures[device], rel=1e-9, abs=1e-12)


def test_groups_without_their_first_devices(spark):
    figures = spark.sql("SELECT device, temp, 1D AS humidity, 0D AS temp_std, 0D AS humidity_std FROM VALUES ('a', 1D), ('b', 2D), ('c', 9D) AS v(device, temp)")
    named = lambda climates: {r.device: r.climate for r in climate.climate_groups(figures, climates).collect()}
    assert named({"cold": "x"}) == {"a": None, "b": None, "c": None}
    assert named({"cold": "x", "warm": "b"}) == {"a": "warm", "b": "warm", "c": "warm"}
    assert named({"cold": "a", "warm": "b"}) == {"a": "cold", "b": "cold", "c": "warm"}
    # All join the first of two equal groups, which then moves away from the two cold devices.
    assert named({"first": "a", "same": "a"}) == {"a": "same", "b": "same", "c": "first"}


def fitted(x, y, penalty=0.01):
    """Weights of the penalised logistic model by Newton's method, the constant last."""
    x = np.c_[x, np.ones(len(x))]
    ridge = 2 * penalty * np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + ridge, x.T @ (p - y) / len(x) + ridge @ w)
    return w


@pytest.mark.parametrize("scale", SCALES)
def test_light_estimates(spark, scale):
    folder = os.path.join(data_root(), scale)
    rows = tables.load_table(spark, folder, "sequenced_readings").collect()
    x = np.array([[r[m] if r[m] is not None and math.isfinite(r[m]) else np.nan for m in MEASURES] for r in rows])
    known = np.array([r.light is not None for r in rows])
    y = np.array([bool(r.light) for r in rows])[known]
    scaled = np.nan_to_num((x - np.nanmean(x[known], 0)) / np.nanstd(x[known], 0, ddof=1))
    w = fitted(scaled[known], y)
    wanted = ~known & np.isfinite(x).any(1)
    want = {r.seq: 1 / (1 + np.exp(-(s @ w[:-1] + w[-1]))) for r, s, ask in zip(rows, scaled, wanted) if ask}
    got = {r.seq: r.probability_on for r in jobs.missing_light_estimates(spark, folder).collect()}
    assert got == pytest.approx(want, rel=1e-3) and want


@pytest.mark.parametrize("flags,want", [("(1, true), (2, true)", 1.0), ("(1, false)", 0.0), ("(1, NULL)", None)])
def test_flags_that_are_all_equal(spark, flags, want):
    rows = spark.sql(f"""SELECT seq, light, 1D AS co, 2D AS temp FROM VALUES {flags} AS v(seq, light)
                         UNION ALL VALUES (8, NULL, 3D, double('NaN')), (9, NULL, NULL, double('Infinity'))""")
    got = [tuple(r) for r in estimates.light_estimates(rows, ("co", "temp")).collect()]
    assert got == ([] if want is None else [(8, want)])


def test_a_climate_step_moves_centres_in_one_stage(spark):
    points = np.array([[0.0, 0, 0, 0], [2, 0, 0, 0], [1, 0, 0, 0], [9, 9, 9, 9]])
    scaled = spark.createDataFrame([(p,) for p in points.tolist()], "scaled array<double>").repartition(3)
    centres = np.array([[0.0, 0, 0, 0], [2, 0, 0, 0], [-50, 0, 0, 0]])
    # The point in the middle belongs to the first centre; a centre without devices stays.
    moved, changed = climate._step(scaled, centres, None)
    assert changed == 4 and moved.tolist() == [[0.5, 0, 0, 0], [5.5, 4.5, 4.5, 4.5], [-50, 0, 0, 0]]
    assert climate._step(scaled, moved, centres)[1] == 1
