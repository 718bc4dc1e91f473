"""Personal data in texts: fixed patterns, and contextual patterns learned from what they find.

Four kinds have a fixed form: e-mail and IP addresses, card numbers and phone
numbers.  Other identifiers have no form but a context, as in ``password=...``.
Labels in front of a ``:`` or ``=`` are contextual patterns, and so are the two
words before, after or around an identifier; the values in these places are the
instances.  Values of known form, and long mixed strings of letters and digits,
are the seeds.  Patterns and instances then score each other in turns: a
pattern is as good as its instances, an instance as good as its best pattern.
Labels are scored first.  What they find leads to word contexts, and what these
find is used to score the labels again.  Patterns that score high enough mark
all their values.

Common word pairs have a few identifiers by chance and countless other values.
With ``s`` identifiers among its values, a context can reach the mean ``m`` only
if it has at most ``s / m`` values, so each task stops at one more and the
context is refused.  This gives the same patterns as scoring every value.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from itertools import compress, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import materialize

KINDS = ("email", "ip", "card", "phone", "secret")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A number that starts inside a run of digits cannot match where the run's start does not.
# That is looked up behind the first digit, as the search for a pattern that begins with a digit is fast.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[:=]")
_LABEL = re.compile(r"[^\W\d_][\w-]+")
_OPENING = re.compile(r"[\x20\t]{0,2}[\"']?")
_RUN = re.compile(r"[^\s\"'<>,;]*")
_PLAIN = re.compile(r"[A-Za-z0-9_+/=.-]*")
_DIGIT, _LETTER = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]")
SEED_LENGTH = 16
_WORD = re.compile(r"\S+")
_BEFORE_VALUE = re.compile(r"[\"'(<\[{]*")
_OWN_LABEL = re.compile(r"[^\W\d_][\w-]*=[^=\s]")
# Of three neighbouring words with a value in the first, second or third place, the places of the other two.
_OTHERS = ((1, 2), (0, 2), (0, 1))
# Distinct instances that a pattern needs, and the mean score from which it is trusted.
SUPPORT = 3
TRUSTED = 0.8
# Contexts that are sent to the tasks at once; more of them take more readings of the texts.
SENT_CONTEXTS = 200_000

SPAN = "struct<start:int,kind:int,stop:int>"
MENTION = "struct<pattern:string,value:string,kind:int,start:int,stop:int>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others."""
    doubled = [int(d) * (1 + place % 2) for place, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, found from their ``@`` so that the time is linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        else:
            done = max(done, at + 1)
        at = text.find("@", done)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, stop) of all entities of fixed form, sorted; a match that fails its check is dropped."""
    found = [(start, 0, stop) for start, stop in emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def name_of(value: str) -> str:
    """A short name for a value of any length."""
    return blake2b(value.encode("utf-8", "surrogatepass"), digest_size=16).hexdigest()


class Run:
    """The text from ``start`` to the next separator, without closing punctuation.

    Many values can end with the same run, as in ``a=b=c``.  What they need is
    computed once from the run's end, so the time is linear in its length.
    """

    def __init__(self, text: str, start: int):
        self.end = _RUN.match(text, start).end()
        run = text[start:self.end].rstrip(".:!?)")
        self.stop = start + len(run)
        back = run[::-1]
        digit, letter = _DIGIT.search(back), _LETTER.search(back)
        self._seeds_from = self.stop - _PLAIN.match(back).end()
        self._seeds_to = min(self.stop - max(digit.end(), letter.end()), self.stop - SEED_LENGTH) if digit and letter else -1
        # Each name covers the text up to the next mark and the name of what follows, so equal values have equal names.
        self._names, name, stop = {}, "", self.stop
        for at in [*(start + m.end() for m in reversed(list(_MARK.finditer(run)))), start]:
            name = name_of(text[at:stop] + name)
            self._names[at] = name
            stop = at

    def is_seed(self, start: int) -> bool:
        """Whether the value from ``start`` is a long mixed string of letters and digits."""
        return self._seeds_from <= start <= self._seeds_to

    def name(self, start: int) -> str:
        """The name of the value from ``start``, which is the run's start or follows a mark."""
        return self._names[start]


def label_before(text: str, mark: int) -> str | None:
    """The whole label that ends at ``mark``, perhaps quoted and with up to two blanks behind it; a long one by a short name."""
    stop = mark
    while stop > max(0, mark - 2) and text[stop - 1] in " \t":
        stop -= 1
    if stop and text[stop - 1] in "\"'":
        stop -= 1
    start = stop
    while start and (text[start - 1].isalnum() or text[start - 1] in "_-"):
        start -= 1
    label = _LABEL.search(text, start, stop)
    return label and (label[0].lower() if stop - start <= 64 else name_of(label[0].lower()))


def labelled_values(text: str, base: list[tuple[int, int, int]]) -> Iterator[dict]:
    """Each whole value behind a label and a ``:`` or ``=``, with its pattern and its seed kind (NULL for none)."""
    entities = {start: (kind, stop) for start, kind, stop in base}
    run = None
    for mark in _MARK.finditer(text):
        label = label_before(text, mark.start())
        if not label:
            continue
        start = _OPENING.match(text, mark.end()).end()
        if run is None or start >= run.end:
            run = Run(text, start)
        if start < run.stop:
            kind, stop = entities.get(start, (4 if run.is_seed(start) else None, run.stop))
            value = run.name(start) if stop <= run.stop else name_of(text[start:stop])
            yield {"pattern": label + mark[0], "value": value, "kind": kind, "start": start, "stop": max(stop, run.stop)}


def as_words(text: str, base: list[tuple[int, int, int]]) -> str:
    """``text`` with the spaces inside entities replaced, so that each is one word in its old place."""
    parts, done = [], 0
    for start, _, stop in base:
        if stop > done:
            start = max(start, done)
            parts += [text[done:start], text[start:stop].replace(" ", "_")]
            done = stop
    return "".join([*parts, text[done:]])


def value_in_word(text: str, word: re.Match, entities: dict[int, tuple[int, int]]) -> dict | None:
    """The value that a word holds, or None for mere punctuation and for words like ``name=value``, which have a label."""
    start = _BEFORE_VALUE.match(text, word.start(), word.end()).end()
    if start in entities:
        kind, stop = entities[start]
        return {"value": name_of(text[start:stop]), "kind": kind, "start": start, "stop": stop}
    run = Run(text, start)
    value = text[start:run.stop]
    if _OWN_LABEL.match(value) or not any(map(str.isalnum, value)):
        return None
    # Among words, paths and host names look like seeds.
    seed = run.is_seed(start) and "/" not in value and "." not in value
    return {"value": run.name(start), "kind": 4 if seed else None, "start": start, "stop": run.stop}


def value_contexts(text: str, base: list[tuple[int, int, int]], labelled: list[dict]) -> Iterator[dict]:
    """(pattern, value, kind) for the words before, after and around each seed and each labelled value.

    Such a pattern is the place of the value among three words, and the other
    two.  ``kind`` is NULL for values that are no seeds.
    """
    joined = as_words(text, base)
    # Most texts have nothing to find, which their words show: a seed is long and has a digit.
    maybe_seeds = {at for at, word in enumerate(joined.split()) if len(word) >= SEED_LENGTH and _DIGIT.search(word)}
    if not base and not labelled and not maybe_seeds:
        return
    entities = {start: (kind, stop) for start, kind, stop in base}
    starts = entities.keys() | {m["start"] for m in labelled}
    words, low = list(_WORD.finditer(joined)), joined.lower().split()
    for at, word in enumerate(words) if starts else ((at, words[at]) for at in sorted(maybe_seeds)):
        known = _BEFORE_VALUE.match(text, word.start(), word.end()).end() in starts
        if not known and at not in maybe_seeds:
            continue
        found = value_in_word(text, word, entities)
        if found and (known or found["kind"] is not None):
            for place, (a, b) in enumerate(_OTHERS):
                first = at - place
                if first >= 0 and first + 2 < len(low):
                    yield {"pattern": f"{place} {low[first + a]} {low[first + b]}", "value": found["value"], "kind": found["kind"]}


def first_words(wanted: list[dict[tuple[str, str], int]]) -> list[set[str]]:
    """For each place, the words that a pair in ``wanted`` begins with."""
    return [{a for a, _ in pairs} for pairs in wanted]


def values_among_words(text: str, wanted: list[dict[tuple[str, str], int]], firsts: list[set[str]]) -> Iterator[tuple[int, tuple[str, str], dict]]:
    """(place, pair of words, value) for each value in one of the ``wanted`` contexts, given as pairs of words for each place.

    ``firsts`` has their :func:`first_words`.  Few words are among them, so few pairs are looked up.
    """
    base = base_spans(text)
    joined = as_words(text, base)
    low = joined.lower().split()
    neighbours = low[:-2], low[1:-1], low[2:]
    hits = [(at + place, place, pair) for place, (a, b) in enumerate(_OTHERS) if wanted[place]
            for at in compress(count(), map(firsts[place].__contains__, neighbours[a]))
            if (pair := (neighbours[a][at], neighbours[b][at])) in wanted[place]]
    if hits:
        entities = {start: (kind, stop) for start, kind, stop in base}
        words = list(_WORD.finditer(joined))
        for at, place, pair in hits:
            if found := value_in_word(text, words[at], entities):
                yield place, pair, found


def _in_parts(patterns: DataFrame) -> Iterator[list[dict[tuple[str, str], int]]]:
    """The word contexts ``patterns`` (pattern, most), a bounded number at a time, as pairs of words for each place."""
    parts = -(-patterns.count() // SENT_CONTEXTS)
    for part in range(parts):
        wanted = [{}, {}, {}]
        for row in patterns.where(F.pmod(F.xxhash64("pattern"), F.lit(parts)) == part).toLocalIterator():
            place, *pair = row.pattern.split(" ")
            wanted[int(place)][tuple(pair)] = row.most
        yield wanted


def context_values(docs: DataFrame, contexts: DataFrame, text_col: str = "text") -> DataFrame:
    """(pattern, value, kind) of all distinct values in those ``contexts`` (pattern, most) that have at most ``most`` of them."""
    spark = docs.sparkSession
    schema = pa.schema([("pattern", pa.string()), ("value", pa.string()), ("kind", pa.int32())])
    texts, found = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text")), []
    for part in _in_parts(contexts):
        sent = spark.sparkContext.broadcast(part)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            wanted, firsts, seen = [dict(w) for w in sent.value], first_words(sent.value), {}
            refused = []
            for batch in batches:
                for text in batch["text"]:
                    for place, pair, value in values_among_words(text.as_py(), wanted, firsts):
                        values = seen.setdefault((place, pair), {})
                        values[value["value"]] = value["kind"]
                        if len(values) > wanted[place].get(pair, -1):  # too many, and not looked for any more
                            wanted[place].pop(pair, None)
                            refused.append((place, pair))
                            del seen[place, pair]
            rows = [(key, None, None) for key in set(refused)] + [(key, v, kind) for key, values in seen.items() if key[1] in wanted[key[0]] for v, kind in values.items()]
            for at in range(0, len(rows), 10_000):
                yield pa.RecordBatch.from_pylist(
                    [{"pattern": f"{place} {a} {b}", "value": v, "kind": kind} for (place, (a, b)), v, kind in rows[at:at + 10_000]], schema)

        found.append(materialize(texts.mapInArrow(run, "pattern string, value string, kind int"), "context-values"))
    values = _union(found) if found else spark.createDataFrame([], "pattern string, value string, kind int")
    values = values.groupBy("pattern", "value").agg(F.max("kind").alias("kind"))
    few = values.groupBy("pattern").agg(F.count("*").alias("n"), F.count("value").alias("known")).join(contexts, "pattern")
    return values.join(few.where("n = known and n <= most").select("pattern"), "pattern", "left_semi")


def in_contexts(docs: DataFrame, patterns: DataFrame, text_col: str = "text") -> DataFrame:
    """(text_key, pattern, value, kind, start, stop) of all values in the contexts that ``patterns`` lists."""
    rows = docs.where(F.col(text_col).isNotNull()).select(F.sha2(text_col, 256).alias("text_key"), F.col(text_col).alias("text"))
    schema = pa.schema([("text_key", pa.string()), ("pattern", pa.string()), ("value", pa.string()), ("kind", pa.int32()),
                        ("start", pa.int32()), ("stop", pa.int32())])
    columns, found = "text_key string, pattern string, value string, kind int, start int, stop int", []
    for part in _in_parts(patterns.select("pattern", F.lit(0).alias("most"))):
        sent = docs.sparkSession.sparkContext.broadcast(part)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            firsts = first_words(sent.value)
            for batch in batches:
                for key, text in zip(batch["text_key"], batch["text"]):
                    if some := [{"text_key": key.as_py(), "pattern": f"{place} {a} {b}", **value}
                                for place, (a, b), value in values_among_words(text.as_py(), sent.value, firsts)]:
                        yield pa.RecordBatch.from_pylist(some, schema)

        found.append(rows.mapInArrow(run, columns))
    return _union(found) if found else docs.sparkSession.createDataFrame([], columns)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, frames)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_key, base, mentions, contexts) per row: entities of fixed form, labelled values, and the word contexts of seeds and labelled values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, mentions, contexts = [], [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                spans = base_spans(text)
                base.append([{"start": a, "kind": k, "stop": b} for a, k, b in spans])
                mentions.append(list(labelled_values(text, spans)))
                contexts.append(list(value_contexts(text, spans, mentions[-1])))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_key"], pa.array(base, base_type), pa.array(mentions, mention_type), pa.array(contexts, context_type)],
                ["id", "text_key", "base", "mentions", "contexts"])

    base_type = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32())]))
    mention_type = pa.list_(pa.struct([("pattern", pa.string()), ("value", pa.string()), ("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())]))
    context_type = pa.list_(pa.struct([("pattern", pa.string()), ("value", pa.string()), ("kind", pa.int32())]))
    rows = docs.select(F.col(id_col).alias("id"), F.sha2(F.coalesce(text_col, F.lit("")), 256).alias("text_key"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(run, f"id {kind}, text_key string, base array<{SPAN}>, mentions array<{MENTION}>, contexts array<struct<pattern:string,value:string,kind:int>>")


def trusted_patterns(edges: DataFrame, known: DataFrame | None = None, rounds: int = 3) -> DataFrame:
    """(pattern, kind, trust) of the patterns whose instances are mostly identifiers.

    ``edges`` has distinct (pattern, value, kind).  An instance starts at 1 if
    it is a seed, at its score in ``known`` (value, score) if it is there, and
    else at 0.  Each round gives a pattern the mean of its distinct instances,
    and an instance its best pattern's score if that is at least ``TRUSTED``.
    A pattern needs ``SUPPORT`` distinct instances.
    """
    first = edges.groupBy("value").agg(F.max(F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0)).alias("score"))
    if known is not None:
        first = first.join(known.withColumnRenamed("score", "known"), "value", "left").select("value", F.greatest("score", "known").alias("score"))
    scores = first = materialize(first, "first-scores")
    for left in reversed(range(rounds)):
        patterns = edges.join(scores, "value").groupBy("pattern").agg(F.avg("score").alias("trust"), F.count("*").alias("n"), F.mode("kind", True).alias("kind"))
        patterns = materialize(patterns.where((F.col("trust") >= TRUSTED) & (F.col("n") >= SUPPORT)), "trusted-patterns")
        if left:
            scores = first.unionByName(found_values(edges, patterns)).groupBy("value").agg(F.max("score").alias("score"))
    return patterns.select("pattern", F.coalesce("kind", F.lit(4)).alias("kind"), "trust")


def found_values(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """(value, score) of all instances of trusted ``patterns``: the trust of the best one."""
    return edges.join(patterns.select("pattern", "trust"), "pattern").groupBy("value").agg(F.max("trust").alias("score"))


def learned_patterns(docs: DataFrame, scanned: DataFrame, text_col: str = "text") -> DataFrame:
    """(pattern, kind) of all trusted labels and word contexts; ``scanned`` is the :func:`scan` of ``docs``."""
    edges = materialize(scanned.select(F.explode("mentions").alias("m")).groupBy("m.pattern", "m.value").agg(F.max("m.kind").alias("kind")), "label-values")
    known = materialize(found_values(edges, trusted_patterns(edges)), "labelled-identifiers")
    contexts = scanned.select(F.explode("contexts").alias("c")).groupBy("c.pattern", "c.value").agg(F.max("c.kind").alias("kind"))
    identifiers = contexts.join(known, "value", "left").where("kind is not null or score is not null").groupBy("pattern").count()
    most = F.floor(F.col("count") / TRUSTED + 1e-9).cast("int").alias("most")
    contexts = materialize(identifiers.where(F.col("count") >= SUPPORT).select("pattern", most), "identifier-contexts")
    values = materialize(context_values(docs, contexts, text_col), "values-in-contexts")
    words = trusted_patterns(values, known, rounds=1)
    more = known.union(found_values(values, words)).groupBy("value").agg(F.max("score").alias("score"))
    return materialize(trusted_patterns(edges, more).union(words).select("pattern", "kind"), "learned-patterns")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base, spans) per row: spans (start, kind, stop) of fixed form, and all spans, both sorted.

    ``kind`` is a place in ``KINDS``; places count code points from 0 and the
    stop is exclusive.  Contextual spans never replace or overlap one of fixed
    form.  A NULL or empty text has no spans; repeated rows stay; an id may be
    NULL; other columns are ignored; an empty table gives no rows.
    """
    scanned = materialize(scan(docs, id_col, text_col), "scanned-texts")
    mentions = scanned.where(F.size("mentions") > 0).select("text_key", F.explode("mentions").alias("m")).select("text_key", "m.*")
    patterns = learned_patterns(docs, scanned, text_col)
    among_words = in_contexts(docs, patterns.where(F.contains("pattern", F.lit(" "))), text_col)
    marked = (
        mentions.unionByName(among_words).join(patterns.withColumnRenamed("kind", "learned"), "pattern")
        .groupBy("text_key", "start", "stop").agg(F.coalesce(F.min("kind"), F.min("learned")).alias("kind")))
    # Of values inside each other, as in a=b=c, the outermost counts.
    earlier = Window.partitionBy("text_key").orderBy("start", F.desc("stop")).rowsBetween(Window.unboundedPreceding, -1)
    more = (
        marked.withColumn("taken", F.max("stop").over(earlier)).where("taken is null or taken <= start")
        .groupBy("text_key").agg(F.collect_list(F.struct("start", "kind", "stop")).alias("more")))
    free = F.filter(F.coalesce("more", F.array().cast(f"array<{SPAN}>")),
                    lambda m: ~F.exists("base", lambda b: (b["start"] < m["stop"]) & (m["start"] < b["stop"])))
    return scanned.join(more, "text_key", "left").select("id", "base", F.sort_array(F.concat("base", free)).alias("spans"))


def how_many(spans: Column, kind: str) -> Column:
    """Number of spans of one kind (long)."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")
