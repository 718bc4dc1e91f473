"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation is learned that turns vectors into balanced binary codes with
little loss.  The codes are cut into tables.  Vectors that lie close differ
mostly in bits whose rotated value is near zero, so each vector is entered
under its own part of the code and under those with its least certain bits
flipped.  Vectors that share an entry are compared by their original values.
Vectors of different lengths have no cosine, so each length has a rotation and
tables of its own; all are searched in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.links import components, in_cells, pairs, smallest_connected, whole_cells
from sensorlake.session import materialize

TABLES = 4
TABLE_BITS = 16
# Least certain bits of each table under whose flips a vector is entered too.
UNCERTAIN = 3
# Vectors that the rotations are learned from, of all lengths together; a bound on what the driver holds.
LEARNED_ROWS = 20_000
# A rotation is learned from at least this many vectors per component; fewer would fit it to their noise.
LEARNED_PER_COMPONENT = 4
# Bits of a bucket number below the vector length.
LENGTH_SHIFT = 24


@dataclass(frozen=True)
class Rotation:
    """Turns a vector into one number per bit, positive for a set bit."""

    centre: np.ndarray
    turn: np.ndarray
    middle: np.ndarray

    def apply(self, unit: np.ndarray) -> np.ndarray:
        return (unit - self.centre) @ self.turn - self.middle


def learn_rotation(sample: np.ndarray, bits: int, rounds: int = 30) -> Rotation:
    """Principal directions turned, step by step, towards the corners of the cube their signs pick."""
    centre = sample.mean(axis=0)
    _, directions = np.linalg.eigh(np.cov((sample - centre).T) + 1e-9 * np.eye(sample.shape[1]))
    main = directions[:, ::-1][:, :bits]
    flat = (sample - centre) @ main
    turn, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(bits, bits)))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return Rotation(centre, main @ turn, np.median(flat @ turn, axis=0))


def table_width(size: int) -> int:
    """Bits of each table for vectors of ``size`` components."""
    return max(1, min(TABLE_BITS, size // TABLES))


def rotation_for(sample: np.ndarray | None, size: int) -> Rotation:
    """A learned rotation, or the signs of the components themselves where too few vectors are drawn to learn one."""
    bits = min(TABLES, size) * table_width(size)
    if sample is None or len(sample) < max(2, LEARNED_PER_COMPONENT * size):
        return Rotation(np.zeros(size), np.eye(size, bits), np.zeros(bits))
    return learn_rotation(sample, bits)


def runs(values: np.ndarray) -> Iterator[slice]:
    """Slices of consecutive equal values."""
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    yield from (slice(int(a), int(b)) for a, b in zip(starts, [*starts[1:], len(values)]))


def codes(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row and table (tables of ``width`` bits), the code and a mask of its uncertain bits, as two (n, tables) arrays."""
    split = values.reshape(len(values), -1, width)
    bit = 1 << np.arange(width)
    rank = np.abs(split).argsort(axis=2).argsort(axis=2)
    return (split > 0) @ bit, (rank < UNCERTAIN) @ bit


def entries(code: np.ndarray, mask: np.ndarray, width: int) -> np.ndarray:
    """Bucket numbers (n, tables * 2 ** UNCERTAIN) under which each row is entered."""
    bits = (mask[:, :, None] >> np.arange(width)) & 1
    flips = np.argsort(-bits, axis=2, kind="stable")[:, :, :UNCERTAIN]
    ways = np.array(list(product((0, 1), repeat=min(UNCERTAIN, width))))
    flipped = code[:, :, None] ^ ((1 << flips) @ ways.T)
    return (flipped + (np.arange(code.shape[1]) << width)[None, :, None]).reshape(len(code), -1)


def first_meeting(code_a: np.ndarray, mask_a: np.ndarray, code_b: np.ndarray, mask_b: np.ndarray, width: int) -> np.ndarray:
    """The one bucket in which a pair counts, of all those where it meets."""
    apart = (code_a ^ code_b) & ~(mask_a | mask_b)
    table = (apart == 0).argmax(axis=1)
    at = np.arange(len(table)), table
    shared = (code_b[at] & mask_a[at]) | (code_a[at] & ~mask_a[at])
    return (shared & ~(mask_a[at] & mask_b[at])) + (table << width)


def cosine_links(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, n_links long, component_id long) per vector: links are other vectors with a cosine of at least ``least``.

    Cosines are computed in double precision from the original vectors.  All
    links found are true ones; a few may be missed (about one in fifty at a
    cosine of 0.9, fewer above).  Vectors that are NULL, zero, or hold NULL,
    NaN or infinite components link with nothing, and vectors of different
    lengths never link with each other.  ``component_id`` is the smallest id reachable
    by links.  Equal vectors are compared once, however many rows share them;
    rows with a NULL id are left out; other columns are ignored; an empty
    table gives no rows.
    """
    part = F.col(vector_col)
    usable = (F.size(part) > 0) & F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(part, lambda x: x != 0)
    single = vectors.schema[vector_col].dataType.elementType.typeName() == "float"
    number = np.dtype(np.float32 if single else np.float64)
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.when(usable, part if single else part.cast("array<double>")).alias("vector"))
    distinct = materialize(
        rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")

    share = min(1.0, LEARNED_ROWS / max(1, distinct.count()))
    drawn = distinct.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= int(share * (1 << 30))).select("vector").toArrow()["vector"]
    samples: dict[int, list[np.ndarray]] = {}
    for chunk in drawn.chunks:
        for vector in chunk:
            values = vector.values.to_numpy().astype(np.float64)
            samples.setdefault(len(values), []).append(values)
    learned = {size: rotation_for(unit(np.array(some)), size) for size, some in samples.items() if len(some) > 1}

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["vector"]).to_numpy()
            for size in map(int, np.unique(sizes)):
                same = batch.filter(pa.array(sizes == size))
                values = same["vector"].flatten().to_numpy().reshape(-1, size)
                width = table_width(size)
                code, mask = codes((learned.get(size) or rotation_for(None, size)).apply(unit(values.astype(np.float64))), width)
                buckets = entries(code, mask, width) + (size << LENGTH_SHIFT)
                row = np.repeat(np.arange(len(values)), buckets.shape[1])
                # Codes have at most 16 bits a table.
                packed = [pa.array([x.tobytes() for x in y], pa.binary()) for y in (code.astype(np.uint16), mask.astype(np.uint16), values)]
                for at in range(0, len(row), 20_000):
                    some = pa.array(row[at:at + 20_000])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(buckets.ravel()[at:at + 20_000]), same["id"].take(some), same["copies"].take(some), *(x.take(some) for x in packed)],
                        ["bucket", "id", "copies", "code", "mask", "vector"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in whole_cells(batches):
            # Cells are sorted by bucket, so those of one length lie together.
            for part_of in runs(cells["bucket"].to_numpy() >> LENGTH_SHIFT):
                yield linked_in(cells.slice(part_of.start, part_of.stop - part_of.start))

    def linked_in(table: pa.Table) -> pa.RecordBatch:
        ids, copies, bucket = (table[c].to_numpy() for c in ("id", "copies", "bucket"))
        code, mask = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint16).astype(np.int64).reshape(len(ids), -1) for c in ("code", "mask"))
        values = unit(np.frombuffer(b"".join(table["vector"].to_pylist()), number).astype(np.float64).reshape(len(ids), -1))
        width = table_width(values.shape[1])
        links, left, right = np.zeros(len(ids), np.int64), [], []
        for i, j in pairs(table):
            near = np.einsum("ij,ij->i", values[i], values[j]) >= least
            i, j = i[near], j[near]
            once = first_meeting(code[i], mask[i], code[j], mask[j], width) == bucket[i] & ((1 << LENGTH_SHIFT) - 1)
            i, j = i[once], j[once]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            left.append(i)
            right.append(j)
        low = smallest_connected(ids, np.concatenate(left), np.concatenate(right)) if left else ids
        linked = links > 0
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(low[linked])], ["id", "links", "low"])

    entered = distinct.mapInArrow(enter, "bucket long, id long, copies long, code binary, mask binary, vector binary")
    found = materialize(in_cells(entered, "id").mapInArrow(link, "id long, links long, low long"), "vector-links")
    groups = components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    known = (
        distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(groups, "id", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))
    return rows.join(known, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def unit(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaled by their largest part first, so that no square overflows or vanishes."""
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]
