"""Removal of lines that many documents share, with counts that can be taken back.

The exact state is a table of reference counts: for each line key (a 128-bit
hash) the number of documents that hold it.  Adding documents adds to the
counts, deleting documents subtracts, so a deletion undoes an addition in
full.  Next to each shard of the table stands a cuckoo filter with the keys
that are frequent enough to go.  A filter takes insertions and deletions, so
after a change only keys that crossed the limit are touched.  A filter never
misses a key; the few rare keys that it takes for frequent ones are found by
asking it about its whole shard, and are stored beside it as exceptions.
Filter and exceptions together decide exactly, in the task that reads a
document, without sending its lines anywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.session import materialize

SLOTS = 4
KICKS = 500
# Keys of the reference table that one shard (one task) holds on average.
SHARD_KEYS = 200_000
# Frequent keys up to which filters are sent to every task: at most about 8 bytes each.
SENT_KEYS = 8_000_000

COUNTS = "hi long, lo long, n_docs long"
FILTERS = "shard long, table binary, exceptions binary"


class CuckooFilter:
    """A cuckoo filter over 128-bit keys with 32-bit fingerprints, four to a bucket.

    ``hi`` picks the first bucket, ``lo`` gives the fingerprint, and the
    second bucket follows from the first and the fingerprint.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(1, int(np.ceil(np.log2(max(keys, 1) / (SLOTS * 0.8) + 1))))
        return cls(np.zeros((buckets, SLOTS), np.uint32))

    @classmethod
    def of(cls, hi: np.ndarray, lo: np.ndarray) -> CuckooFilter:
        """A filter with the given distinct keys, larger if they do not fit at first."""
        room = len(hi)
        while True:
            made = cls.sized(room)
            if all(made.insert(h, x) for h, x in zip(hi.tolist(), lo.tolist())):
                return made
            room *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint32).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, hi: np.ndarray, lo: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        last = np.uint64(len(self.table) - 1)
        mark = np.maximum(lo.view(np.uint64) >> np.uint64(32), np.uint64(1)).astype(np.uint32)
        first = hi.view(np.uint64) & last
        return mark, first, first ^ (self._jump(mark) & last)

    @staticmethod
    def _jump(mark: np.ndarray) -> np.ndarray:
        return (mark.astype(np.uint64) * np.uint64(0x5BD1E995)) >> np.uint64(7)

    def contains(self, hi: np.ndarray, lo: np.ndarray) -> np.ndarray:
        """Whether each key may be in the filter; always true for keys that are."""
        mark, first, second = self._places(hi, lo)
        return ((self.table[first] == mark[:, None]) | (self.table[second] == mark[:, None])).any(axis=1)

    def insert(self, hi: int, lo: int) -> bool:
        """Add one key; False if no room was found (the filter must then be built anew, larger)."""
        mark, first, second = (x[0] for x in self._places(np.array([hi]), np.array([lo])))
        last, at = np.uint64(len(self.table) - 1), first
        for place in (first, second):
            free = np.flatnonzero(self.table[place] == 0)
            if len(free):
                self.table[place, free[0]] = mark
                return True
        for kick in range(KICKS):
            slot = (int(mark) + kick) % SLOTS
            mark, self.table[at, slot] = self.table[at, slot], mark
            at = at ^ (self._jump(np.array([mark]))[0] & last)
            free = np.flatnonzero(self.table[at] == 0)
            if len(free):
                self.table[at, free[0]] = mark
                return True
        return False

    def delete(self, hi: int, lo: int) -> bool:
        """Remove one key that was inserted before."""
        mark, first, second = (x[0] for x in self._places(np.array([hi]), np.array([lo])))
        for place in (first, second):
            held = np.flatnonzero(self.table[place] == mark)
            if len(held):
                self.table[place, held[0]] = 0
                return True
        return False


def line_keys(text: bytes | None) -> tuple[list[bytes], list[bytes]]:
    """The lines of a text and the key of each: ASCII white space stripped at both ends, A-Z lower-cased."""
    lines = (text or b"").split(b"\n")
    return lines, [line.strip().lower() for line in lines]


def hashes(keys: list[bytes]) -> np.ndarray:
    """128-bit hashes of the keys as an (n, 2) array of longs."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), np.int64).reshape(-1, 2)


def line_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Reference counts (hi, lo, n_docs) of the non-empty line keys of ``docs``; a document counts once per key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = [k for t in batch["text"] for k in {*line_keys(t.as_py())[1]} if k]
            if distinct:
                keys, n = np.unique(hashes(distinct).view("i8,i8").ravel(), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys["f0"]), pa.array(keys["f1"]), pa.array(n)], ["hi", "lo", "n_docs"])

    return _summed(docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(run, COUNTS))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hi", "lo").agg(F.sum("n_docs").alias("n_docs"))


def add_documents(counts: DataFrame, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The counts after ``docs`` have joined the corpus."""
    return _summed(counts.select("hi", "lo", "n_docs").union(line_counts(docs, text_col)))


def delete_documents(counts: DataFrame, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The counts after ``docs``, added before, have left the corpus."""
    gone = line_counts(docs, text_col).withColumn("n_docs", -F.col("n_docs"))
    return _summed(counts.select("hi", "lo", "n_docs").union(gone)).where("n_docs != 0")


def shard_filters(counts: DataFrame, min_docs: int, shards: int) -> DataFrame:
    """One filter per shard of the reference table: (shard, table, exceptions)."""

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        hi, lo, often = rows.hi.to_numpy(), rows.lo.to_numpy(), rows.n_docs.to_numpy() >= min_docs
        return _filter_row(key[0], CuckooFilter.of(hi[often], lo[often]), hi, lo, often)

    return _sharded(counts, shards).groupBy("shard").applyInPandas(build, FILTERS)


def update_filters(filters: DataFrame, before: DataFrame, after: DataFrame, min_docs: int, shards: int) -> DataFrame:
    """``filters`` brought from the counts ``before`` to the counts ``after``: keys that rose are inserted, keys that fell deleted."""
    changes = after.select("hi", "lo", "n_docs").join(
        before.select("hi", "lo", F.col("n_docs").alias("n_before")), ["hi", "lo"], "full").na.fill(0)

    def update(key: tuple, held: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        hi, lo = rows.hi.to_numpy(), rows.lo.to_numpy()
        was, often = rows.n_before.to_numpy() >= min_docs, rows.n_docs.to_numpy() >= min_docs
        own = CuckooFilter.from_bytes(held.table.iloc[0]) if len(held) else CuckooFilter.sized(0)
        for h, x in zip(hi[was & ~often].tolist(), lo[was & ~often].tolist()):
            own.delete(h, x)
        if not all(own.insert(h, x) for h, x in zip(hi[often & ~was].tolist(), lo[often & ~was].tolist())):
            own = CuckooFilter.of(hi[often], lo[often])
        return _filter_row(key[0], own, hi, lo, often)

    return filters.groupBy("shard").cogroup(_sharded(changes, shards).groupBy("shard")).applyInPandas(update, FILTERS)


def _sharded(counts: DataFrame, shards: int) -> DataFrame:
    return counts.withColumn("shard", F.pmod(F.shiftright("hi", 32), F.lit(shards)))


def _filter_row(shard: int, own: CuckooFilter, hi: np.ndarray, lo: np.ndarray, often: np.ndarray) -> pd.DataFrame:
    wrong = own.contains(hi, lo) & ~often
    exceptions = np.column_stack([hi[wrong], lo[wrong]]).astype(np.int64)
    return pd.DataFrame({"shard": [shard], "table": [own.to_bytes()], "exceptions": [exceptions.tobytes()]})


def frequent_by_filters(filters: DataFrame, shards: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function telling which of some line hashes are frequent, for tasks to call."""
    rows = {r.shard: (r.table, r.exceptions) for r in filters.collect()}
    sent = filters.sparkSession.sparkContext.broadcast(rows)
    opened: dict[int, tuple[CuckooFilter, set]] = {}

    def frequent(keys: np.ndarray) -> np.ndarray:
        shard = (keys[:, 0] >> 32) % shards
        found = np.zeros(len(keys), bool)
        for s in np.unique(shard).tolist():
            if s not in sent.value:
                continue
            if s not in opened:
                table, wrong = sent.value[s]
                opened[s] = CuckooFilter.from_bytes(table), set(map(tuple, np.frombuffer(wrong, np.int64).reshape(-1, 2).tolist()))
            own, exceptions = opened[s]
            at = np.flatnonzero(shard == s)
            at = at[own.contains(keys[at, 0], keys[at, 1])]
            found[[i for i in at.tolist() if tuple(keys[i].tolist()) not in exceptions] if exceptions else at] = True
        return found

    return frequent


def _frequent_by_join(docs: DataFrame, counts: DataFrame, min_docs: int) -> DataFrame:
    """``docs`` (with binary ``text``) plus ``frequent``, the hashes of each text's frequent lines, found by a join."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_key, text in zip(batch["text_key"].to_pylist(), batch["text"]):
                keys = hashes([k for k in {*line_keys(text.as_py())[1]} if k])
                yield pa.RecordBatch.from_arrays([pa.array([text_key] * len(keys), pa.binary()), pa.array(keys[:, 0]), pa.array(keys[:, 1])], ["text_key", "hi", "lo"])

    keyed = docs.withColumn("text_key", F.unhex(F.sha2("text", 256)))
    lines = keyed.select("text_key", "text").mapInArrow(run, "text_key binary, hi long, lo long").distinct()
    listed = lines.join(counts.where(F.col("n_docs") >= min_docs), ["hi", "lo"]).groupBy("text_key").agg(
        F.collect_set(F.struct("hi", "lo")).alias("frequent"))
    return keyed.join(listed, "text_key", "left").drop("text_key")


def without_frequent_lines(docs: DataFrame, min_docs: int = 10, text_col: str = "text", counts: DataFrame | None = None,
                           sent_keys: int = SENT_KEYS) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold, plus ``n_lines`` and ``n_dropped`` (long).

    Lines are separated by line feeds; lines are equal if they are so after
    stripping ASCII white space and lower-casing A-Z.  Blank lines always
    stay.  A NULL or empty text is one blank line and comes back empty;
    repeated rows count as documents of their own; input columns named
    ``n_lines`` or ``n_dropped`` are replaced; an empty table gives no rows.
    ``counts`` may bring the reference counts of a larger corpus.

    Up to ``sent_keys`` frequent keys go to the tasks as filters; more are
    joined with the lines instead, with the same result.
    """
    counts = materialize(line_counts(docs, text_col) if counts is None else counts, "line-counts")
    total, often = counts.agg(F.count("*"), F.count_if(F.col("n_docs") >= min_docs)).first()
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    others = F.struct(F.lit(0).alias("_"), *(c for c in names if c != text_col)).alias("others")
    rows = docs.select(others, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    if often <= sent_keys:
        shards = max(1, total // SHARD_KEYS)
        frequent = frequent_by_filters(shard_filters(counts, min_docs, shards), shards)
    else:
        frequent = None
        rows = _frequent_by_join(rows, counts, min_docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            listed = batch["frequent"] if frequent is None else None
            for row, text in enumerate(batch["text"]):
                lines, keys = line_keys(text.as_py())
                found = hashes(keys)
                if listed is None:
                    drop = frequent(found)
                else:
                    own = {(k["hi"], k["lo"]) for k in listed[row].as_py() or ()}
                    drop = np.array([tuple(k) in own for k in found.tolist()])
                kept = [line for line, key, gone in zip(lines, keys, drop.tolist()) if not (gone and key)]
                texts.append(b"\n".join(kept))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch["others"], pa.array(texts, pa.binary()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                ["others", "text", "n_lines", "n_dropped"])

    schema = rows.select("others", "text").schema.add("n_lines", "long").add("n_dropped", "long")
    return rows.mapInArrow(run, schema).select(
        *(F.col("text").cast("string").alias(c) if c == text_col else F.col("others")[c].alias(c) for c in names),
        "n_lines", "n_dropped")
