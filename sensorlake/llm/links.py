"""Comparing the members of buckets in bounded blocks, and connected components of the links found.

Candidate searches put similar rows into common buckets.  A bucket can hold
any share of all rows, so it is never handed to one task whole: a bucket of
more than ``BLOCK_ROWS`` rows is cut into chunks, and every pair of chunks is
a cell of its own.  A task reads its cells one after the other and returns
links as stars (each member with the smallest member it is connected to in
the cell), so that a cell of n rows gives at most n rows, not n squared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.session import materialize

# Rows of one chunk of a large bucket.  A cell holds at most two chunks.
BLOCK_ROWS = 1024


def in_cells(rows: DataFrame, member: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` (with a long ``bucket``) dealt to cells and sorted by them, ready for ``whole_cells``.

    Adds ``cell`` (number of the pair of chunks) and ``chunk``.  Two members
    of a bucket meet in exactly one cell if they lie in different chunks, and
    in each cell of their chunk if they lie in the same one; there, only the
    cell pairing the chunk with itself counts (see ``pairs``).
    """
    large = materialize(
        rows.groupBy("bucket").count().where(F.col("count") > block_rows)
        .select("bucket", F.ceil(F.col("count") / block_rows).cast("long").alias("chunks")), "large-buckets")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("chunks", F.lit(1)).cast("long") - 1))
    dealt = (
        rows.join(large, "bucket", "left")
        .withColumn("chunk", F.pmod(F.xxhash64(member), F.coalesce("chunks", F.lit(1))))
        .select("*", other.alias("other"))
        .withColumn("cell", F.least("chunk", "other") * F.lit(1 << 31) + F.greatest("chunk", "other"))
        .drop("chunks", "other")
    )
    return dealt.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that end where a cell ends, from batches sorted by (bucket, cell)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        bucket, cell = batch["bucket"].to_numpy(), batch["cell"].to_numpy()
        cut = int(np.argmax((bucket == bucket[-1]) & (cell == cell[-1])))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def pairs(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (i, j) of all pairs to compare in the cells of ``table``, a bounded number at a time."""
    bucket, cell, chunk = (table[c].to_numpy() for c in ("bucket", "cell", "chunk"))
    n = len(bucket)
    ends = np.flatnonzero(np.r_[(bucket[1:] != bucket[:-1]) | (cell[1:] != cell[:-1]), True]) + 1
    end = np.repeat(ends, np.diff(np.r_[0, ends]))
    within = (cell >> 31) == (cell & 0x7FFFFFFF)
    left, step = np.arange(n), 0
    while len(left):
        step += 1
        left = left[left + step < end[left]]
        right = left + step
        meet = within[left] | (chunk[left] != chunk[right])
        yield left[meet], right[meet]


def smallest_connected(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each row, the smallest id among the rows it is connected to by the pairs (left, right)."""
    low = ids.copy()
    while len(left):
        before = low.copy()
        both = np.minimum(low[left], low[right])
        np.minimum.at(low, left, both)
        np.minimum.at(low, right, both)
        if np.array_equal(before, low):
            break
    return low


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a long, b long): one row (id, component_id) per linked id.

    ``component_id`` is the smallest id reachable.  Neighbours are hooked to
    the smallest neighbour, first those above a node, then those below it,
    until every component is a star around its smallest member.  Each step is
    a grouped minimum and a join; its result is written to the shared work
    area, so no lineage builds up and a lost executor costs one step.
    Self-links and NULL ends are ignored; no links give no rows.
    """
    edges = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        after = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after[0] == 0 or after == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                edges.select("b", "b").distinct())
        state = after
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        upper = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        upper = materialize(upper, "links")
        low = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(lower.union(low.select("a", "low")).distinct(), "links")
