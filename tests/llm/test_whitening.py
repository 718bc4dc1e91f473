"""Whitening against a dense eigenvalue decomposition, on vectors made up for the tests."""

import math

import numpy as np
import pytest

from sensorlake.llm import whitening

VECTORS = "vec_id long, embedding array<float>, n long, x string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 3, "clash") for i, v in enumerate(vectors)], VECTORS)


def check(rows, vectors, components=8):
    """Compare with the decomposition of the whole covariance; ``vectors`` maps ids to usable vectors of one length."""
    ids = list(vectors)
    x = np.array([[math.floor(1024 * float(np.float32(c))) + 100_000 for c in vectors[i]] for i in ids], dtype=object)
    n, sums = len(ids), x.sum(axis=0)
    off = ((x * n - sums) / n).astype(float)
    values, directions = np.linalg.eigh(off.T @ off / n)
    values, directions = values[::-1], directions[:, ::-1]
    components = min(components, len(values))
    want, got = off @ directions[:, :components] / np.sqrt(values[:components]), np.zeros((n, components))
    assert len(rows) == n * components
    for r in rows:
        at = ids.index(r.id)
        got[at, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == ((x[at] * n - sums) ** 2).sum()
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    np.testing.assert_allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)


def test_components_equal_a_dense_decomposition(spark):
    rng = np.random.default_rng(1)
    vectors = [(rng.normal(size=30) * np.linspace(3, 0.1, 30)).tolist() for _ in range(200)]
    vectors += [vectors[0], None, [], [None] * 30, [1.0] * 29 + [float("nan")], [float("inf")] * 30, [0.0] * 30]
    other = [(rng.normal(size=3) * [1, 2, 3]).tolist() for _ in range(50)]  # vectors of another length are fitted apart
    rows = whitening.whitened(table(spark, vectors + other)).collect()
    usable = {i: v for i, v in enumerate(vectors) if v and all(c is not None and math.isfinite(c) for c in v)}
    check([r for r in rows if r.id < len(vectors)], usable)
    check([r for r in rows if r.id >= len(vectors)], {i + len(vectors): v for i, v in enumerate(other)})


def test_vectors_without_variance_have_no_components(spark):
    assert whitening.whitened(table(spark, [])).collect() == []
    assert whitening.whitened(table(spark, [[1.0, 2.0]] * 5)).collect() == []
    line = whitening.whitened(table(spark, [[float(i), 2.0 * i] for i in range(5)])).collect()
    assert {r.component for r in line} == {1} and len(line) == 5


def test_deviations_beyond_a_long_are_null():
    x = np.array([[100_000 + 2 ** 40, 100_000], [100_000, 100_000]])
    assert whitening.deviations(x, 2, x.sum(axis=0).tolist()) == [None, None]
    assert whitening.deviations(x[1:], 1, [100_000, 100_001]) == [1]
