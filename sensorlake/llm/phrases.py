"""Phrases whose words occur together more often than their parts suggest, per language.

Phrases are counted in a HAT-trie: first words are the branches of a shallow
trie, and what follows a first word is counted in a hash container, which is
burst into one container per second word when it grows large.  When a task
holds too many phrases, it spills whole subtrees, largest first, as runs sorted
by their words.  Runs are merged per prefix, the words before the last one.

A phrase of three words can only be frequent if both pairs in it are, so the
second reading of the texts counts none but those.  The frequent pairs are sent
to the tasks as a bit table of bounded size: it can let a rare phrase through,
whose exact count then tells, but never stops a frequent one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import materialize

# Bytes of text whose words are looked up at once.
BLOCK_BYTES = 2 << 20
# Phrases that a task holds before it spills, and words before it starts its word numbers anew.
HELD_PHRASES = 700_000
HELD_WORDS = 500_000
# Phrases in a container before it is burst.
BURST = 4096
# Bits of a word number; three of them fit one 64-bit phrase number.
WORD_BITS = 21
# Partitions over which the phrases of one prefix are dealt, so that a common one does not fill a task.
SLOTS = 1024
# Limits of the bit table of frequent pairs, in powers of two: 128 KB to 16 MB.
LEAST_BITS, MOST_BITS = 20, 27
# Groups over which the candidates of a language are ranked before its best ones are chosen.
RANK_GROUPS = 64

_LOWER = bytes(b"\n"[0] if c in b".,;:!?\n\x0b\x0c\r" else b" "[0] if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
_GAP = re.compile(rb"[\x20\n]")
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)

RUN_SCHEMA = pa.schema([("lang", pa.string()), ("head", pa.string()), ("last", pa.string()), ("n", pa.int64())])


def word_blocks(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    """The lower-case words of all texts, with ``.`` for every border between pieces, a bounded number at a time."""
    data = b"\n".join(t or b"" for t in texts).translate(_LOWER)
    start = 0
    while start < len(data):
        gap = _GAP.search(data, start + BLOCK_BYTES)
        stop = gap.start() if gap else len(data)
        yield data[start:stop].replace(b"\n", b" . ").split()
        start = stop


class Vocabulary(dict):
    """Numbers for words in order of appearance; 0 is the border between pieces."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


class PhraseTrie:
    """Counts of phrases of ``words`` words, given as numbers with the first word in the highest bits."""

    def __init__(self, words: int):
        self.words = words
        self.subtrees: dict[int, dict] = {}
        self.sizes: dict[int, int] = {}
        self.size = 0

    def add(self, phrases: np.ndarray) -> None:
        """Count each of ``phrases``."""
        found, counts = np.unique(phrases, return_counts=True)
        shift = WORD_BITS * (self.words - 1)
        for first, rest, n in _by_leading(found, counts, shift):
            self._count(first, rest.tolist(), n.tolist())

    def _count(self, first: int, rest: list[int], counts: list[int]) -> None:
        container = self.subtrees.get(first)
        if container is None:
            container = self.subtrees[first] = {}
            self.sizes[first] = 0
        new = 0
        if self.sizes[first] >= 0:
            before = len(container)
            for key, n in zip(rest, counts):
                container[key] = container.get(key, 0) + n
            self.sizes[first] = len(container)
            new = len(container) - before
            if self.words > 2 and len(container) > BURST:
                self._burst(first)
        else:  # a burst container: one more level of the trie
            low = (1 << WORD_BITS) - 1
            for key, n in zip(rest, counts):
                child = container.setdefault(key >> WORD_BITS, {})
                new += key & low not in child
                child[key & low] = child.get(key & low, 0) + n
            self.sizes[first] -= new
        self.size += new

    def _burst(self, first: int) -> None:
        children: dict[int, dict] = {}
        for key, n in self.subtrees[first].items():
            children.setdefault(key >> WORD_BITS, {})[key & ((1 << WORD_BITS) - 1)] = n
        self.sizes[first] = -len(self.subtrees[first])  # negative: burst
        self.subtrees[first] = children

    def take(self, leave: int) -> tuple[np.ndarray, np.ndarray]:
        """Remove whole subtrees, largest first, until ``leave`` phrases are left; their phrases and counts."""
        phrases, counts = [], []
        shift = WORD_BITS * (self.words - 1)
        for first in sorted(self.sizes, key=lambda f: -abs(self.sizes[f])):
            if self.size <= leave:
                break
            held, size = self.subtrees.pop(first), self.sizes.pop(first)
            parts = [(0, held)] if size >= 0 else [(second << WORD_BITS, child) for second, child in held.items()]
            for above, container in parts:
                phrases.append(np.fromiter(container, np.int64, len(container)) + ((first << shift) + above))
                counts.append(np.fromiter(container.values(), np.int64, len(container)))
            self.size -= abs(size)
        return (np.concatenate(phrases), np.concatenate(counts)) if phrases else (np.empty(0, np.int64), np.empty(0, np.int64))


def _by_leading(numbers: np.ndarray, counts: np.ndarray, shift: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sorted phrase numbers grouped by their leading word: (word, rests, counts)."""
    leading = numbers >> shift
    starts = np.flatnonzero(np.r_[True, leading[1:] != leading[:-1]]) if len(numbers) else []
    rest = numbers & ((1 << shift) - 1)
    for word, a, b in zip(leading[starts].tolist(), starts, [*starts[1:], len(numbers)]):
        yield word, rest[a:b], counts[a:b]


class PairFilter:
    """A bit table of frequent pairs of words."""

    def __init__(self, bits: int, cells: np.ndarray | None = None):
        self.bits, self.cells = bits, cells

    def place(self, lang: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The bit of each pair, from the checksums of its language and words."""
        mixed = first * _MIX[0] + second * _MIX[1] + np.uint64(lang * int(_MIX[2]) % (1 << 64))
        return (mixed ^ (mixed >> np.uint64(31))) * _MIX[0] >> np.uint64(64 - self.bits)

    def holds(self, lang: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        at = self.place(lang, first, second)
        return (self.cells[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


class LanguageCounts:
    """The phrases of one language that a task holds: words and pairs, or phrases of three words whose pairs ``frequent`` lists."""

    def __init__(self, lang: str, frequent: PairFilter | None):
        self.lang, self.frequent = lang, frequent
        self.trie = PhraseTrie(3 if frequent else 2)
        self._restart()

    def _restart(self) -> None:
        self.numbers = Vocabulary()
        self.word_counts = np.zeros(0, np.int64)
        self.sums = np.zeros(0, np.uint64)
        self.before = np.zeros(2, np.int64)

    def add(self, texts: list[bytes | None]) -> Iterator[pa.RecordBatch]:
        """Count the phrases of ``texts``; runs come out when too much is held."""
        self.before[:] = 0
        for words in word_blocks(texts):
            if len(self.numbers) > HELD_WORDS:
                yield from self.flush(go_on=True)
            found = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
            row = np.concatenate([self.before, found])
            self.before = row[-2:].copy()
            a, b, c = row[:-2], row[1:-1], row[2:]
            if self.frequent is None:
                counts = np.bincount(found, minlength=len(self.numbers))
                counts[:len(self.word_counts)] += self.word_counts
                self.word_counts = counts
                inside = (b > 0) & (c > 0)
                self.trie.add((b[inside] << WORD_BITS) | c[inside])
            else:
                self._sum_words()
                pair = (row[:-1] > 0) & (row[1:] > 0)
                sums = self.sums[row]
                pair[pair] = self.frequent.holds(crc32(self.lang.encode()), sums[:-1][pair], sums[1:][pair])
                inside = pair[:-1] & pair[1:]
                self.trie.add((a[inside] << 2 * WORD_BITS) | (b[inside] << WORD_BITS) | c[inside])
            if self.trie.size > HELD_PHRASES:
                yield self._run(*self.trie.take(HELD_PHRASES // 2))

    def _sum_words(self) -> None:
        """Checksums of the words that are new since the last call."""
        known = len(self.sums)
        if known < len(self.numbers):
            new = list(self.numbers)[known:]
            self.sums = np.concatenate([self.sums, np.fromiter(map(crc32, new), np.uint64, len(new))])

    def flush(self, go_on: bool = False) -> Iterator[pa.RecordBatch]:
        """Everything held, as runs; with ``go_on`` the last words are kept, as phrases can cross into the next ones."""
        yield self._run(*self.trie.take(0))
        words = np.flatnonzero(self.word_counts[1:]) + 1
        if len(words):
            yield self._run(words, self.word_counts[words], words=1)
        if go_on:
            listed = list(self.numbers)
            last = [listed[n] for n in self.before]
            self._restart()
            self.before = np.array([self.numbers[w] for w in last], np.int64)

    def _run(self, phrases: np.ndarray, counts: np.ndarray, words: int | None = None) -> pa.RecordBatch:
        """One run, sorted by the words of its phrases."""
        words = words or self.trie.words
        numbers = [(phrases >> WORD_BITS * place) & ((1 << WORD_BITS) - 1) for place in reversed(range(words))]
        names = pa.array(list(self.numbers), pa.binary())
        rank = np.empty(len(names), np.int64)
        rank[pc.sort_indices(names).to_numpy()] = np.arange(len(names))
        order = np.lexsort([rank[n] for n in reversed(numbers)])
        parts = [names.take(pa.array(n[order])).cast(pa.string()) for n in numbers]
        head = pc.binary_join_element_wise(*parts[:-1], " ") if words > 1 else pa.nulls(len(order), pa.string()).fill_null("")
        lang = pa.DictionaryArray.from_arrays(np.zeros(len(order), np.int32), pa.array([self.lang])).cast(pa.string())
        return pa.RecordBatch.from_arrays([lang, head, parts[-1], pa.array(counts[order])], schema=RUN_SCHEMA)


def counted(docs: DataFrame, min_count: int, frequent: PairFilter | None = None) -> DataFrame:
    """(lang, head, last, n) of all words (with an empty head) and the frequent pairs, or of the frequent phrases of three words."""
    sent = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, LanguageCounts] = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
                if lang not in held:
                    held[lang] = LanguageCounts(lang, sent.value)
                yield from held[lang].add(texts)
            while sum(len(c.numbers) + c.trie.size for c in held.values()) > HELD_PHRASES + HELD_WORDS:
                yield from held.pop(max(held, key=lambda name: len(held[name].numbers) + held[name].trie.size)).flush()
        for counts in held.values():
            yield from counts.flush()

    runs = docs.mapInArrow(run, "lang string, head string, last string, n long").withColumn("slot", F.pmod(F.hash("last"), F.lit(SLOTS)))
    merged = runs.repartition("lang", "head", "slot").groupBy("lang", "head", "slot", "last").agg(F.sum("n").alias("n"))
    return materialize(merged.where((F.col("n") >= min_count) | (F.col("head") == "")).drop("slot"), "counted-phrases")


def pair_filter(pairs: DataFrame) -> PairFilter:
    """The bit table of ``pairs`` (lang, head, last); it takes 16 bits a pair, within its limits."""
    table = PairFilter(min(MOST_BITS, max(LEAST_BITS, (16 * pairs.count()).bit_length())))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, first, second = (np.fromiter((crc32(t.encode()) for t in batch[c].to_pylist()), np.uint64, batch.num_rows)
                                   for c in ("lang", "head", "last"))
            at = np.concatenate([np.empty(0, np.uint64), *(table.place(int(one), first[lang == one], second[lang == one]) for one in np.unique(lang))])
            yield pa.RecordBatch.from_arrays(
                [pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))], ["cell", "bit"])

    cells = pairs.mapInArrow(mark, "cell long, bit long").groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    table.cells = np.zeros(1 << (table.bits - 6), np.uint64)
    table.cells[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return table


def collocations(docs: DataFrame, min_count: int = 10, top: int = 2000, covered_percent: int = 50,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of the ``top`` phrases of two or three words of each language.

    ASCII letters are lower-cased, texts end in pieces at ``.,;:!?`` and line
    breaks, and words at spaces and tabs.  ``a`` counts the phrase, ``l`` and
    ``r`` the two parts of its weakest cut, ``n`` all words of the language.
    The score is ``a * a / (l * r)`` in millionths, rounded down, in exact
    arithmetic.  Phrases with fewer than ``min_count`` occurrences do not
    count, and neither do those that lie inside a longer one at least
    ``covered_percent`` of the time.  Ties go to the more frequent phrase,
    then to the first in byte order.

    A NULL language reads as ``und``; NULL and empty texts have no words;
    repeated rows count again; other columns are ignored; an empty table gives
    no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    short = counted(texts, min_count)
    pairs = short.where("head != ''")
    long = counted(texts, min_count, pair_filter(pairs)).where("head != ''")
    totals = short.where("head = ''").groupBy("lang").agg(F.sum("n").alias("n"))

    phrase = F.concat_ws(" ", "head", "last")
    parts = short.where(F.col("n") >= min_count).select("lang", F.when(F.col("head") == "", F.col("last")).otherwise(phrase).alias("part"), F.col("n").alias("times"))
    found = pairs.unionByName(long).select("lang", phrase.alias("phrase"), F.col("n").alias("a"), F.split(phrase, " ").alias("words"))
    cut = F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice("words", 1, k), " ").alias("left"),
        F.array_join(F.slice("words", k + 1, F.size("words") - k), " ").alias("right"))))
    cuts = (
        found.select("lang", "phrase", "a", cut.alias("cut")).select("lang", "phrase", "a", "cut.*")
        .join(parts.select("lang", F.col("part").alias("left"), F.col("times").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("part").alias("right"), F.col("times").alias("r")), ["lang", "right"]))
    # Counts stay below 10 ** 15, so every product fits a decimal of 38 digits.
    exact = "cast((1000000BD * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0))) div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0))) as long)"
    scored = cuts.withColumn("score", F.expr(exact)).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("s"))

    inside = (
        long.select("lang", F.col("n").alias("longer"), F.split(phrase, " ").alias("w"))
        .select("lang", "longer", F.explode(F.array(F.concat_ws(" ", F.get("w", F.lit(0)), F.get("w", F.lit(1))),
                                                    F.concat_ws(" ", F.get("w", F.lit(1)), F.get("w", F.lit(2))))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = (
        scored.join(inside, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
        .select("lang", "phrase", "a", "s.l", "s.r", "s.score"))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", "part").orderBy(*best)
    first = kept.withColumn("part", F.pmod(F.hash("phrase"), F.lit(RANK_GROUPS))).withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
