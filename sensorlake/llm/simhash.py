"""Near-duplicate documents by SimHash fingerprints, searched with a generalised pigeonhole principle.

A fingerprint has one bit per position of a 64-bit hash: 1 if more than half
of the document's shingle hashes have it set.  To find fingerprints that
differ in few bits, the 64 bits are cut into parts and each part gets a
threshold of its own.  If the thresholds plus one add up to more than the
largest distance, two fingerprints within that distance agree, within its
threshold, in at least one part.  Bits that vary together go to the same
part, and a dynamic programme sets the thresholds to those with the fewest
estimated candidates.  The estimates only set the cost: every link is found
and checked whatever they say.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.links import components, in_cells, pairs, smallest_connected, whole_cells
from sensorlake.session import materialize

BITS = 64
SEED = 42
# Fingerprints read to estimate how bits vary together; a bound on what the driver holds.
SAMPLE_ROWS = 4000
# Hashes whose bits are counted at once, so that a very long text needs no more memory than a short one.
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a UTF-8 text; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[start:start + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint long) of every row, from the whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(values, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def plan_parts(sample: np.ndarray, rows: int, max_distance: int) -> list[tuple[list[int], int]]:
    """Parts of the 64 bits with their thresholds: [(bit positions, threshold)], without parts that need no probe.

    ``sample`` holds some fingerprints (uint64), ``rows`` is how many there
    are in all.  Plans with two parts up to ``max_distance + 1`` compete on
    estimated cost: rows sent plus pairs compared.
    """
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    spread = bits.std(axis=0) if len(bits) else np.zeros(BITS)
    alike = np.zeros((BITS, BITS))
    if len(bits) > 1:
        centred = (bits - bits.mean(axis=0)) / np.where(spread > 0, spread, 1)
        alike = np.abs(centred.T @ centred) / len(bits)
    shifts = range(1, min(25, max(2, len(bits))))
    best: tuple[float, list[tuple[list[int], int]]] | None = None
    for count in range(min(2, max_distance + 1), max_distance + 2):
        parts, free = [], set(range(BITS))
        for k in range(count):
            part = [min(free)]
            free.discard(part[0])
            while len(part) < (BITS + k) // count and free:
                part.append(max(sorted(free), key=lambda b: alike[b, part].sum()))
                free.discard(part[-1])
            parts.append(part)
        parts[-1] += sorted(free)
        # cheapest[s]: cost and thresholds of the parts so far, with thresholds plus one adding up to s
        cheapest: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for part in parts:
            own = bits[:, part]
            apart = np.concatenate([np.abs(own - np.roll(own, k, axis=0)).sum(axis=1) for k in shifts] + [[BITS]])
            following: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, chosen) in cheapest.items():
                for limit in range(-1, min(2, max_distance - spent) + 1):
                    masks = len(list(combinations(part, limit))) if limit >= 0 else 0
                    share = max((apart <= limit).mean(), 0.5 ** (len(part) - max(limit, 0)))
                    more = masks * rows * 50.0 + (rows * rows * share / 2 if limit >= 0 else 0.0)
                    total = spent + limit + 1
                    if total not in following or cost + more < following[total][0]:
                        following[total] = (cost + more, [*chosen, limit])
            cheapest = following
        if max_distance + 1 in cheapest:
            cost, limits = cheapest[max_distance + 1]
            if best is None or cost < best[0]:
                best = cost, [(p, t) for p, t in zip(parts, limits) if t >= 0]
    assert best is not None
    return best[1]


def masks(parts: list[tuple[list[int], int]]) -> list[int]:
    """Bit masks (signed) of which two fingerprints agree in one at least if they are near: each part less its threshold's bits."""
    found = []
    for part, limit in parts:
        for left_out in combinations(part, limit):
            mask = sum(1 << b for b in part if b not in left_out)
            found.append(mask - (1 << 64) if mask >> 63 else mask)
    return found


def near_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints (id, fingerprint) at most ``max_distance`` bits apart.

    Returned as stars: not every near pair is a row, but the rows connect
    exactly what all near pairs connect.
    """
    rows = distinct.count()
    share = min(1.0, SAMPLE_ROWS / max(rows, 1))
    chosen = distinct.where(F.pmod(F.xxhash64(F.col("fingerprint"), F.lit(SEED)), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = np.array([r[0] for r in chosen.select("fingerprint").collect()], np.int64).view(np.uint64)
    probes = masks(plan_parts(sample, rows, max_distance))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            ids, prints = table["id"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
            near = [(i[ok], j[ok]) for i, j in pairs(table)
                    if (ok := np.bitwise_count(prints[i] ^ prints[j]) <= max_distance).any()]
            if near:
                low = smallest_connected(ids, *(np.concatenate(x) for x in zip(*near)))
                linked = low != ids
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(low[linked])], ["a", "b"])

    keys = F.explode(F.array(*(
        F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long"))) for n, m in enumerate(probes))))
    return in_cells(distinct.select("id", "fingerprint", keys.alias("bucket")), "id").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near-duplicate documents: (id, fingerprint long, component_id long), one row per input row.

    Words are runs without ASCII white space, A-Z lower-cased; shingles are
    ``shingle_words`` consecutive words with repeats.  Documents link if
    their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest id reachable by links.  NULL and empty
    texts have fingerprint 0, which links like any other.  Rows with a NULL
    id keep their fingerprint and join a group without naming it; repeated
    rows stay; other columns are ignored; an empty table gives no rows.
    Equal fingerprints are compared once, however many documents share them.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-fingerprints")
    groups = components(near_fingerprints(distinct.where("id is not null"), max_distance))
    named = distinct.join(groups, "id", "left").select("fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component_id")
