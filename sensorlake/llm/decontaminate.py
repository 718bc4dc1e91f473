"""Benchmark passages in training documents, found by winnowing.

Both sides are read as sequences of words.  In every window of ``span`` words
the smallest hash of ``gram`` consecutive words is the window's fingerprint.
A window's fingerprint depends on its own words only, so a document that
repeats a benchmark window has that window's fingerprint, and the join on
fingerprints cannot miss it.  Neighbouring windows mostly share a fingerprint,
so a document sends about one row for every five words.  Each hit is extended to all windows
around it, and those are compared word by word (as 64-bit word hashes).

Everything is built-in DataFrame functions over arrays.  A row leaves the
document's task only as a fingerprint, never as text.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.session import materialize

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def word_hashes(text: Column) -> Column:
    """Hashes of the words of ``text``: runs of ASCII letters and digits and non-ASCII characters, A-Z lower-cased."""

    def hashed(word: Column) -> Column:
        ascii_only = F.octet_length(word) == F.char_length(word)
        return F.xxhash64(F.when(ascii_only, F.lower(word)).otherwise(F.translate(word, ascii_uppercase, ascii_lowercase)))

    words = F.filter(F.split(F.coalesce(text, F.lit("")), SEPARATORS), lambda w: w != "")
    return F.transform(words, hashed)


def gram_hashes(words: Column, gram: int, span: int) -> Column:
    """Hash of each run of ``gram`` words, salted with the window length."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - gram + 1),
                       lambda i: F.xxhash64(F.lit(span), F.slice(words, i, gram)))


def window_fingerprints(words: Column, gram: int, span: int) -> Column:
    """The distinct fingerprints of all windows, each with the words of every window that holds it.

    An array of (gram hash, first word's position from 0, words around it);
    empty for fewer than ``span`` words.
    """
    width = span - gram + 1
    kind = "array<struct<gram:bigint,start:int,words:array<bigint>>>"

    def around(grams: Column, at: Column) -> Column:
        first = F.greatest(at - (width - 1), F.lit(1)).cast("int")
        last = F.least(at + (span - 1), F.size(words)).cast("int")
        return F.struct(F.element_at(grams, at.cast("int")).alias("gram"), (first - 1).alias("start"),
                        F.slice(words, first, last - first + 1).alias("words"))

    def chosen(grams: Column) -> Column:
        def smallest(i: Column) -> Column:
            return bound(F.slice(grams, i, width), lambda near: i + F.array_position(near, F.array_min(near)) - 1)

        places = F.array_distinct(F.transform(F.sequence(F.lit(1), F.size(words) - span + 1), smallest))
        return F.transform(places, lambda at: around(grams, at))

    return F.when(F.size(words) >= span, bound(gram_hashes(words, gram, span), chosen).cast(kind)).otherwise(
        F.array().cast(kind))


def windows_of(words: Column, span: Column) -> Column:
    """All runs of ``span`` words, as an array of (start, window); needs that many words."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - span + 1),
                       lambda i: F.struct((i - 1).alias("start"), F.slice(words, i, span).alias("window")))


def covered(ranges: Column) -> Column:
    """How many positions lie in at least one of the (start, stop) ranges."""
    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("reach"))
    return F.aggregate(
        F.sort_array(ranges), start,
        lambda acc, r: F.struct(
            (acc["total"] + F.greatest(F.lit(0), r["stop"] - F.greatest(r["start"], acc["reach"]))).alias("total"),
            F.greatest(acc["reach"], r["stop"]).alias("reach")),
        lambda acc: acc["total"].cast("long"))


def benchmark_hits(docs: DataFrame, items: DataFrame, span: int = 13, gram: int = 5, id_col: str = "doc_id",
                   text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """What each document shares with the benchmark: (id, text_key, n_words, n_hit, items).

    A window is ``span`` consecutive words of an item; an item of fewer words
    is one window.  ``n_hit`` counts the document's words inside any
    occurrence of a window; ``items`` lists the ids (as strings, sorted,
    distinct, without NULL) of the items that have an occurring window.

    One row per distinct (id, text): ``text_key`` is a hash of the text, and
    repeated rows give one row.  NULL and empty texts have no words and no
    hits; an id may be NULL; other columns are ignored; an empty benchmark
    gives no hits, an empty table of documents no rows.
    """
    item_words = materialize(
        items.select(F.col(item_id_col).cast("string").alias("item"), word_hashes(F.col(item_text_col)).alias("words"))
        .where(F.size("words") > 0), "benchmark-words")
    size = F.least(F.size("words"), F.lit(span))
    windows = materialize(
        item_words.select("item", F.explode(windows_of(F.col("words"), size)).alias("w"))
        .groupBy(F.col("w.window").alias("window")).agg(F.sort_array(F.collect_set("item")).alias("items")),
        "benchmark-windows")
    # Items shorter than a window bring window lengths of their own: at most span - 1 more.
    spans = sorted({span} | {r[0] for r in windows.select(F.size("window")).distinct().collect()})
    smallest = F.lit(None).cast("long")
    for s in spans:
        smallest = F.when(F.size("window") == s, F.array_min(gram_hashes(F.col("window"), min(gram, s), s))).otherwise(smallest)
    wanted = materialize(windows.select(smallest.alias("gram"), F.size("window").alias("span")).distinct(), "benchmark-grams")

    # One more row per document carries its word count; its random key spreads it in any shuffle.
    def outgoing(words: Column) -> Column:
        own = F.array(F.struct(F.col("text_key").alias("gram"), F.lit(-1).alias("start"),
                               F.array(F.size(words).cast("long")).alias("words")))
        return F.concat(own, *(window_fingerprints(words, min(gram, s), s) for s in spans))

    sent = (
        docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("text_key"),
                    F.col(text_col).alias("text"))
        .select("id", "text_key", F.explode(bound(word_hashes(F.col("text")), outgoing)).alias("f"))
        .select("id", "text_key", "f.*")
    )
    hits = sent.join(wanted, "gram", "left").where("start = -1 or span is not null")
    around = F.when(F.col("start") == -1, F.array(F.struct(F.lit(-1).alias("start"), F.array("text_key").alias("window")))
                    ).otherwise(F.transform(windows_of(F.col("words"), F.col("span")),
                                            lambda w: F.struct((w["start"] + F.col("start")).alias("start"), w["window"].alias("window"))))
    tried = hits.select("id", "text_key", F.when(F.col("start") == -1, F.col("words")[0]).alias("n_words"),
                        F.explode(around).alias("w")).select("id", "text_key", "n_words", "w.*")
    found = tried.join(windows, "window", "left").where("start = -1 or items is not null")
    ranges = F.collect_set(F.when(F.col("start") >= 0, F.struct("start", (F.col("start") + F.size("window")).alias("stop"))))
    return (
        found.groupBy("id", "text_key")
        .agg(F.max("n_words").alias("n_words"), ranges.alias("ranges"), F.collect_set("items").alias("items"))
        .select("id", "text_key", "n_words", covered(F.col("ranges")).alias("n_hit"),
                F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"))
    )


def is_contaminated(n_words: Column, n_hit: Column, one_in: int = 20) -> Column:
    """Whether at least one word in ``one_in`` lies in a benchmark passage."""
    return (n_hit > 0) & (n_hit * one_in >= n_words)
