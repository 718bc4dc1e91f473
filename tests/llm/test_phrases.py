"""Phrase mining against a brute-force count, on texts made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from sensorlake.llm import phrases

LOWER = {i: i + 32 for i in range(65, 91)}
DOCS = "doc_id long, text string, lang string, n long, phrase string, head string"


def by_counting(rows, min_count, top, covered):
    """All phrases counted one by one, with whole numbers throughout."""
    times, words = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            times.update((lang, *found[i:i + k]) for k in (1, 2, 3) for i in range(len(found) - k + 1))
    frequent = {p: a for p, a in times.items() if len(p) > 2 and a >= min_count}
    covers = {(p[0], *part) for p, a in frequent.items() if len(p) == 4 for part in (p[1:3], p[2:]) if 100 * a >= covered * times[(p[0], *part)]}
    best = []
    for (lang, *found), a in frequent.items():
        if (lang, *found) not in covers:
            cuts = [(times[(lang, *found[:k])], times[(lang, *found[k:])]) for k in range(1, len(found))]
            score, _, left, right = min((1_000_000 * a * a // (left * right), k, left, right) for k, (left, right) in enumerate(cuts))
            best.append((lang, -score, -a, " ".join(found).encode(), left, right))
    rank, result = Counter(), []
    for lang, score, a, phrase, left, right in sorted(best):
        rank[lang] += 1
        if rank[lang] <= top:
            result.append((lang, rank[lang], phrase.decode(), -a, left, right, words[lang], -score))
    return result


def made_up_rows(seed=1):
    rng = random.Random(seed)
    words = ["The", "of", "é", "É", "new", "york", "city", "a\x1cb", "x\x00", "漢字", *(f"w{i}" for i in range(30))]
    rows = [(None, "en"), ("", None), (" \t\n", "en"), ("...", "de"), ("new york city " * 40, ""), ("one", "en")]
    for i in range(60):
        text = "".join(rng.choice(words[:8] if rng.random() < 0.6 else words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n"]) for _ in range(200))
        rows += [(text, rng.choice(["en", "en", "de", None, "und"]))] * rng.choice([1, 1, 3])
    return rows


@pytest.mark.parametrize("small", [False, True])
def test_phrases_equal_a_plain_count(spark, monkeypatch, small):
    if small:  # blocks, containers and tries of a few entries, so that all are cut, burst and spilled
        for name, value in {"BLOCK_BYTES": 100, "HELD_PHRASES": 60, "HELD_WORDS": 20, "BURST": 4}.items():
            monkeypatch.setattr(phrases, name, value)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, lang, 5, "clash", "clash") for i, (t, lang) in enumerate(rows)], DOCS)
    if small:  # in this process, where the smaller sizes hold
        runs = []
        for frequent in (None, every_pair()):
            counts = {}
            for text, lang in rows:
                lang = "und" if lang is None else lang
                held = counts.setdefault(lang, phrases.LanguageCounts(lang, frequent))
                runs += held.add([(text or "").encode()])
            for held in counts.values():
                runs += held.flush()
        total = Counter()
        for r in runs:
            for row in r.to_pylist():
                total[(row["lang"], *filter(None, row["head"].split(" ")), row["last"])] += row["n"]
        assert total == plain_counts(rows)
    else:
        got = sorted((tuple(r) for r in phrases.collocations(docs, min_count=5, top=40).collect()), key=lambda r: (r[0], r[1]))
        assert got == by_counting(rows, 5, 40, 50)
        assert len({r[0] for r in got}) == 4


def every_pair():
    return phrases.PairFilter(phrases.LEAST_BITS, np.full(1 << (phrases.LEAST_BITS - 6), 2 ** 64 - 1, np.uint64))


def plain_counts(rows):
    total = Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            total.update((("und" if lang is None else lang), *found[i:i + k]) for k in (1, 2, 3) for i in range(len(found) - k + 1))
    return total


def test_no_documents_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).collect() == []
    assert phrases.collocations(spark.createDataFrame([(1, "too few words", "en", 1, "", "")], DOCS)).collect() == []
