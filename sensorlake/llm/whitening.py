"""Whitened principal components of vectors, by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the covariance are found without ever forming it.
A block of directions is multiplied by the covariance in passes over all
vectors, each of which brings one small matrix back.  A Chebyshev polynomial
of the covariance damps the unwanted part of the spectrum; the block is then
made orthogonal again and turned to the best eigenvectors it holds.  This goes
on until their residuals certify them.

Entries are first turned to whole numbers, so their sums are exact and every
vector is centred without a rounding of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.session import materialize

# An entry c becomes floor(SCALE * c) + SHIFT; entries beyond +-LARGEST count as that.
SCALE, SHIFT, LARGEST = 1024, 100_000, 2.0 ** 30
# Directions carried beside the wanted ones; they widen the gap that the filter works on.
GUARD = 32
DEGREE = 8
# Residual of a certified eigenvector, relative to the largest eigenvalue.
CERTIFIED = 1e-14
MOST_ROUNDS = 40


@dataclass(frozen=True)
class Fit:
    """Number and sums of the fitted vectors, and their leading components with eigenvalues and the trace."""

    n: int
    sums: list[int]
    directions: np.ndarray
    values: np.ndarray
    trace: float


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(-1, width)


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``x`` minus the mean, to the last digit: the whole part of the mean is taken off in whole numbers."""
    whole, rest = np.array([divmod(s, n) for s in sums], np.int64).T
    return (x - whole) - rest / n


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Per row, the sum over dimensions of ``(n * x - sum) ** 2``, exact; None where it leaves the range of a long."""
    whole, rest = np.array([divmod(s, n) for s in sums], np.int64).T
    off = x - whole
    if len(x) and (float(np.abs(off).max()) + 1) ** 2 * float(n) ** 2 * x.shape[1] >= 2.0 ** 63:
        off, rest = off.astype(object), rest.astype(object)
    found = ((off * n - rest) ** 2).sum(axis=1).tolist()
    return [v if v < 1 << 63 else None for v in found]


def exact_sums(rows: DataFrame, width: int) -> list[int]:
    """Sum of each entry over all vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [0] * width
        for batch in batches:
            total = [a + b for a, b in zip(total, _matrix(batch, width).sum(axis=0).tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(total, pa.decimal128(38))], ["at", "s"])

    found = rows.mapInArrow(run, "at int, s decimal(38,0)").groupBy("at").agg(F.sum("s").alias("s")).collect()
    return [int(r.s) for r in sorted(found)]


def covariance_times(rows: DataFrame, n: int, sums: list[int], block: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance of all vectors times ``block``, and the covariance's trace, in one pass."""
    width, columns = block.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, columns + 1))
        for batch in batches:
            off = centred(_matrix(batch, width), n, sums)
            total[:, :-1] += off.T @ (off @ block)
            total[:, -1] += np.einsum("ij,ij->j", off, off)
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), *map(pa.array, total.T)], ["at", *names])

    names = [f"c{i}" for i in range(columns + 1)]
    parts = rows.mapInArrow(run, ", ".join(["at int", *(f"{c} double" for c in names)]))
    found = parts.groupBy("at").agg(*(F.sum(c).alias(c) for c in names)).toArrow().sort_by("at")
    product = np.stack([found[c].to_numpy() for c in names], axis=1) / n
    return product[:, :-1], float(product[:, -1].sum())


def leading_components(multiply, width: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvectors (as columns) and eigenvalues, falling, of the matrix that ``multiply`` applies to a block."""
    block, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(width, min(width, components + GUARD))))
    best = np.inf
    for _ in range(MOST_ROUNDS):
        product = multiply(block)
        values, turn = np.linalg.eigh(block.T @ product)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        off = np.linalg.norm(product - block * values, axis=0)[:components].max()
        # Below a hundred times the bound, rounding may keep a residual from falling further.
        if off <= CERTIFIED * values[0] or (off <= 100 * CERTIFIED * values[0] and off > best / 2):
            break
        best = min(best, off)
        half = max(values[-1], 1e-9 * values[0]) / 2
        # The recurrence of Chebyshev polynomials on [0, 2 * half], scaled by their value at the largest eigenvalue.
        start = scale = half / (values[0] - half)
        before, now = block, (product - half * block) * (scale / half)
        for _ in range(DEGREE - 1):
            after = 1 / (2 / start - scale)
            before, now = now, 2 * after / half * (multiply(now) - half * now) - scale * after * before
            scale = after
        block, _ = np.linalg.qr(now)
    else:
        raise ArithmeticError(f"no certified components after {MOST_ROUNDS} rounds")
    return block[:, :components], values[:components]


def fit(rows: DataFrame, n: int, width: int, components: int) -> Fit:
    """Leading components of ``rows`` (x array of ``width`` whole numbers); those without variance are left out."""
    sums, trace = exact_sums(rows, width), 0.0

    def multiply(block: np.ndarray) -> np.ndarray:
        nonlocal trace
        product, trace = covariance_times(rows, n, sums, block)
        return product

    if not np.any(multiply(np.eye(width, 1))) and trace == 0:
        return Fit(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
    directions, values = leading_components(multiply, width, min(width, components))
    spread = values > 1e-12 * values[0]
    return Fit(n, sums, directions[:, spread], values[spread], trace)


def identity_error(rows: DataFrame, found: Fit) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity."""
    scaled = found.directions / np.sqrt(found.values)
    product, _ = covariance_times(rows, found.n, found.sums, scaled)
    return float(np.abs(scaled.T @ product - np.eye(len(found.values))).max())


def whitened(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, component int, n long, deviation long, whitened, explained, identity_error) per vector and leading component.

    Each entry becomes a whole number first.  ``deviation`` is the vector's
    squared distance from the mean, times n squared, exact (NULL beyond the
    range of a long); ``whitened`` its projection on the component in standard
    deviations; ``explained`` the component's share of the variance;
    ``identity_error`` how far the covariance of all whitened vectors is from
    the identity.

    Vectors that are NULL, empty or hold NULL or non-finite entries are left
    out.  Vectors of different lengths are fitted apart, each length for
    itself.  Components without variance have no rows, so equal vectors give
    none.  Repeated rows count and stay; an id may be NULL; other columns are
    ignored; an empty table gives no rows.
    """
    part = F.col(vector_col)
    usable = (F.size(part) > 0) & F.forall(part, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(part, lambda c: F.floor(F.greatest(F.least(c.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST)) * SCALE) + SHIFT)
    rows = materialize(vectors.where(usable).select(F.col(id_col).alias("id"), whole.alias("x"), F.size(part).alias("width")), "whole-number-vectors")
    schema = rows.select("id").schema.add("component", "integer").add("n", "long").add("deviation", "long").add("whitened", "double") \
        .add("explained", "double").add("identity_error", "double")
    results = [_projected(rows.where(F.col("width") == width), n, width, components, schema)
               for width, n in sorted(map(tuple, rows.groupBy("width").count().collect()))]
    result = results[0] if results else vectors.sparkSession.createDataFrame([], schema)
    for more in results[1:]:
        result = result.union(more)
    return result


def _projected(rows: DataFrame, n: int, width: int, components: int, schema) -> DataFrame:
    """The result rows of all vectors of one length."""
    found = fit(rows.select("x"), n, width, components)
    kept = len(found.values)
    error = identity_error(rows.select("x"), found) if kept else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, width)
            values = centred(x, n, found.sums) @ found.directions / np.sqrt(found.values)
            each = np.repeat(np.arange(len(x)), kept)
            yield pa.RecordBatch.from_arrays([
                batch["id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n)), pa.array(deviations(x, n, found.sums), pa.int64()).take(pa.array(each)),
                pa.array(values.ravel()), pa.array(np.tile(found.values / found.trace, len(x))), pa.array(np.full(len(each), error))],
                names=schema.names)

    return rows.select("id", "x").mapInArrow(run, schema)
