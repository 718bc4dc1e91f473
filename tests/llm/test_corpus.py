"""Corpus operators against brute-force versions, on small tables that the tests make up.

All texts, names, numbers and passwords here are invented for the tests.
"""

import hashlib
import json
import os
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
import xxhash

from sensorlake.llm import (byte_bpe, chat, decontaminate, embedding_dedup, jobs, language, line_dedup, links, personal_data, quality,
                            shards, simhash)

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
# NULL, empty, blank, repeated, non-ASCII and long texts.
ODD_TEXTS = [None, "", " \n\t", "a", "a", "É é ß 漢字\r\nÉ", "x" * 30_000, "Word " * 5_000, "one two three", "\x00 \x0b \x1c end"]
DOCS = "doc_id long, text string, score string, others string"


def prose(rng, words):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def texts_with_copies():
    rng = random.Random(5)
    made = list(ODD_TEXTS)
    for _ in range(40):
        text = prose(rng, rng.randrange(5, 120))
        made += [text, text.replace(" ", "  ", 1), text + " end"][: rng.randrange(1, 4)]
    return made


def table(spark, texts):
    return spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], DOCS)


def connected(ids, linked):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(50, 50)]
    found = {r.id: r.component_id for r in links.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: (100 if i >= 100 else 7) for i in [*range(100, 161), *range(7, 40)]}
    assert links.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_large_buckets_compare_every_pair_once(spark):
    rows = spark.createDataFrame([(1, i) for i in range(50)] + [(2, i) for i in range(3)], "bucket long, id long")

    def run(batches):
        import pyarrow as pa
        for t in links.whole_cells(batches):
            ids, bucket = t["id"].to_numpy(), t["bucket"].to_numpy()
            for i, j in links.pairs(t):
                yield pa.RecordBatch.from_arrays([pa.array(bucket[i]), pa.array(np.minimum(ids[i], ids[j])), pa.array(np.maximum(ids[i], ids[j]))], ["k", "a", "b"])

    met = [tuple(r) for r in links.in_cells(rows, "id", block_rows=8).mapInArrow(run, "k long, a long, b long").collect()]
    assert len(met) == len(set(met)) == 50 * 49 // 2 + 3


def test_simhash_groups(spark):
    texts = texts_with_copies()
    prints = {}
    for i, text in enumerate(texts):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        grams = [" ".join(words[k:k + 4]) for k in range(len(words) - 3)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = connected(prints, near)
    got = simhash.near_duplicates(table(spark, texts), 4, 4).collect()
    assert {r.id: (r.fingerprint & (2 ** 64 - 1), r.component_id) for r in got} == {i: (prints[i], want[i]) for i in prints}
    assert simhash.near_duplicates(table(spark, []), 4, 4).count() == 0


@pytest.mark.parametrize("rows", [10, 10 ** 5, 10 ** 9])
@pytest.mark.parametrize("distance", [0, 1, 4, 6])
def test_simhash_parts_miss_no_near_pair(rows, distance):
    rng = np.random.default_rng(1)
    masks = simhash.masks(simhash.plan_parts(rng.integers(0, 2 ** 63, 300).astype(np.uint64), rows, distance))
    for _ in range(300):
        apart = sum(1 << int(b) for b in rng.choice(64, distance, replace=False))
        assert any(apart & m == 0 for m in masks)


def test_benchmark_hits(spark):
    rng = random.Random(2)
    items = [prose(rng, n) for n in (40, 13, 5, 1)] + [None, "", prose(rng, 20)]
    texts = list(ODD_TEXTS)
    for _ in range(60):
        words = prose(rng, rng.randrange(5, 80)).split()
        source = rng.choice([i for i in items if i]).split()
        start = rng.randrange(len(source))
        at = rng.randrange(len(words))
        texts.append(", ".join(words[:at] + source[start:start + rng.randrange(1, 30)] + words[at:]).upper())
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words_of(text):
        return split.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for k, item in enumerate(items):
        words = words_of(item)
        size = min(13, len(words))
        for s in range(len(words) - size + 1) if size else ():
            windows.setdefault(tuple(words[s:s + size]), set()).add(str(k))
    want = {}
    for i, text in enumerate(texts):
        words, hit, names = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for s in range(len(words) - size + 1):
                if tuple(words[s:s + size]) in windows:
                    hit |= set(range(s, s + size))
                    names |= windows[tuple(words[s:s + size])]
        want[i] = len(words), len(hit), sorted(names)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontaminate.benchmark_hits(table(spark, texts), bench).collect()
    assert {r.id: (r.n_words, r.n_hit, r["items"]) for r in got} == want
    assert sum(1 for v in want.values() if v[1]) > 20
    assert decontaminate.benchmark_hits(table(spark, texts), bench.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.benchmark_hits(table(spark, []), bench).count() == 0


def without_lines(texts, least):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    count = {}
    for text in texts:
        for k in {key(line) for line in (text or "").split("\n")}:
            count[k] = count.get(k, 0) + 1
    return ["\n".join(line for line in (t or "").split("\n") if not (key(line) and count[key(line)] >= least)) for t in texts]


@pytest.mark.parametrize("sent_keys", [10 ** 6, 0])
def test_frequent_lines_go(spark, sent_keys):
    rng = random.Random(3)
    pool = ["Share this", " share THIS ", "", "É", "footer", "rare", "other", "last"]
    texts = ODD_TEXTS + ["\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 9))) for _ in range(25)] + ["footer"] * 3
    got = line_dedup.without_frequent_lines(table(spark, texts), min_docs=10, sent_keys=sent_keys).collect()
    assert [r.text for r in sorted(got)] == without_lines(texts, 10)
    assert all(r.score == "clash" and r.n_lines == (texts[r.doc_id] or "").count("\n") + 1 for r in got)
    assert line_dedup.without_frequent_lines(table(spark, [])).count() == 0


def test_deleting_documents_undoes_adding_them(spark):
    first, second = table(spark, ["a\nb", "a", "c", None]), table(spark, ["a\nb\nd", "b", "c\nc"])
    before = line_dedup.line_counts(first)
    after = line_dedup.add_documents(before, second)
    assert sorted(line_dedup.delete_documents(after, second).collect()) == sorted(before.collect())
    filters = line_dedup.shard_filters(before, 2, 2)
    for old, new in ((before, after), (after, before)):
        filters = line_dedup.update_filters(filters, old, new, 2, 2)
        frequent = line_dedup.frequent_by_filters(filters, 2)
        rows = new.collect()
        keys = np.array([(r.hi, r.lo) for r in rows], np.int64)
        assert frequent(keys).tolist() == [r.n_docs >= 2 for r in rows]


def test_cuckoo_filter_keeps_what_was_not_deleted():
    keys = np.random.default_rng(0).integers(-2 ** 63, 2 ** 63 - 1, (4000, 2))
    own = line_dedup.CuckooFilter.of(keys[:, 0], keys[:, 1])
    assert own.contains(keys[:, 0], keys[:, 1]).all()
    assert all(own.delete(a, b) for a, b in keys[:2000].tolist())
    assert own.contains(keys[2000:, 0], keys[2000:, 1]).all() and own.contains(keys[:2000, 0], keys[:2000, 1]).sum() <= 1


@pytest.fixture(scope="module")
def vocabulary():
    with open(jobs.rank_file(), "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    return ranks, tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoding_and_decoding(spark, vocabulary):
    texts = texts_with_copies() + ["it's  we'll <|endoftext|> 12345  ", "=" * 500 + " " * 500]
    both = byte_bpe.decoded(byte_bpe.encoded(table(spark, texts), jobs.rank_file()), jobs.rank_file()).collect()
    for r in both:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.token_ids, "<u4").tolist() == vocabulary[1].encode_ordinary(text)
        assert bytes(r.text_bytes) == text.encode() and r.n_tokens == len(r.token_ids) // 4 and r.score == "clash"
    assert len(both) == len(texts)


def test_appending_and_editing_give_the_same_encoding(vocabulary):
    own, rng = byte_bpe.PrefixEncoder(vocabulary[0]), random.Random(4)
    for _ in range(500):
        text, last = "".join(rng.choices("abeinorst", k=rng.randrange(2, 150))), [byte_bpe.START]
        piece = own.append(own.append(b"", last, text[:7].encode()), last, text[7:].encode())
        assert own.walk_back(last) == own.encode(piece) == vocabulary[1].encode_ordinary(text)
        at = rng.randrange(len(text))
        edited, table_ = own.replace(piece, last, at, min(at + 3, len(text)), b"ting")
        assert own.walk_back(table_) == vocabulary[1].encode_ordinary(edited.decode())


def test_memo_of_pieces_keeps_those_in_use_and_stays_small(vocabulary, monkeypatch):
    monkeypatch.setattr(byte_bpe, "KEPT_PIECE_BYTES", 20_000)
    own, asked = byte_bpe.PrefixEncoder(vocabulary[0]), []
    encode = own.encode
    monkeypatch.setattr(own, "encode", lambda piece: asked.append(piece) or encode(piece))
    pieces = byte_bpe._Pieces(own)
    for i in range(2000):
        assert pieces[" often"] == np.array(encode(b" often"), "<u4").tobytes()
        assert pieces[f"x{i}"] == np.array(encode(f"x{i}".encode()), "<u4").tobytes()
        assert (len(pieces) + len(pieces.older)) * byte_bpe.ENTRY_BYTES <= 20_000 + 2 * byte_bpe.ENTRY_BYTES
    assert asked.count(b" often") == 1 and len(asked) == 2001


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(6)
    good = [prose(rng, 40) for _ in range(120)]
    bad = [" ".join(w + "$$$" for w in prose(rng, 40).split()) for _ in range(60)] + ["same " * 50 + prose(rng, 5) for _ in range(60)]
    rows = [(t, 1) for t in good[:80]] + [(t, 0) for t in bad[::2]] + [("x", None), (None, 1)]
    model = quality.train_quality(spark.createDataFrame(rows, "text string, label int"))
    got = {r.doc_id: r.score for r in quality.quality_scores(table(spark, good[80:] + bad[1::2] + ODD_TEXTS), model).collect()}
    assert all(got[i] > 0.5 for i in range(40)) and all(got[i] < 0.3 for i in range(40, 100))
    assert len(got) == 100 + len(ODD_TEXTS) and all(0 <= s <= 1 for s in got.values())
    alone = quality.train_quality(spark.createDataFrame([("x", 1)], "text string, label int"))
    assert quality.quality_scores(table(spark, ["y"]), alone).first().score > 0.9


def test_language_gradients():
    rng = np.random.default_rng(0)
    weights = {k: v.astype(np.float64) for k, v in language.new_weights(3, hidden=4).items()}
    codes, labels = rng.integers(97, 101, (6, 5)), rng.integers(0, 3, 5)
    _, slopes = language.gradients(weights, codes, labels)
    for name, at in (("in_f", (98, 2)), ("in_b", (99, 9)), ("rec_f", (1, 6)), ("rec_b", (2, 10)), ("out", (3, 1)), ("bias", (2,))):
        lost = []
        for step in (0.01, -0.01):
            moved = {k: v.copy() for k, v in weights.items()}
            moved[name][at] += step
            lost.append(language.gradients(moved, codes, labels)[0])
        assert abs((lost[0] - lost[1]) / 0.02 - slopes[name][at]) < 2e-3


def test_languages_of_held_out_texts(spark):
    rng = random.Random(7)
    sounds = {"aa": "ba da ga ka", "bb": "mio lio rio sio", "cc": "zuß tüß göß wöß"}

    def text(name):
        return " ".join("".join(rng.choices(sounds[name].split(), k=rng.randrange(1, 4))) for _ in range(40))

    rows = [(text(n), n) for n in sounds for _ in range(60)] + [("lost", None), (None, "aa")]
    names, weights = language.train_language(spark.createDataFrame(rows, "text string, lang string"))
    want = [n for n in sounds for _ in range(20)]
    got = {r.doc_id: r for r in language.languages(table(spark, [text(n) for n in want] + [None, "", "123 !"]), names, weights).collect()}
    assert names == sorted(sounds) and np.mean([got[i].lang_pred == n for i, n in enumerate(want)]) > 0.95
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in range(60, 63))
    assert language.languages(table(spark, ["text"]), [], {}).first().lang_pred == "und"


def test_fixed_forms_match_the_patterns():
    rng = random.Random(8)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(20_000):
        text = "".join(rng.choices("a1.@- +2", k=rng.randrange(1, 25)))
        found = personal_data.base_spans(text)
        assert [(a, b) for a, k, b in found if k == 0] == [m.span() for m in email.finditer(text)], text
        assert [(a, b) for a, k, b in found if k == 1] == [m.span() for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    assert personal_data.luhn("4539578763621486") and not personal_data.luhn("4539578763621487")
    assert personal_data.base_spans("1" * 200_000 + "@" * 50_000 + "+1" * 50_000 + "a" * 200_000) == []


def test_context_finds_identifiers_without_a_form(spark):
    rng = random.Random(9)
    hexes = ["".join(rng.choices("0123456789abcdef", k=24)) + "a1" for _ in range(12)]  # made-up passwords
    texts = [f"so password={h} it is" for h in hexes] + ["then password=letmein, he said", "note: however this", "note: nothing more", "mail: a@b.example"] + ODD_TEXTS
    got = {r.id: personal_data_text(r.spans) for r in personal_data.personal_data(table(spark, texts)).collect()}
    assert got[12] == ["secret:14:21"] and got[13] == got[14] == [] and got[15] == ["email:6:17"]
    assert len(got) == len(texts) and not any(got[i] for i in range(16, len(texts)))


def test_words_around_seeds_find_other_identifiers(spark):
    rng = random.Random(11)
    made = ["".join(rng.choices("0123456789ABCDEF", k=20)) + "A1" for _ in range(12)]  # made-up passport and phone numbers
    texts = [f"{prose(rng, 3)} passport number {m} {prose(rng, 3)}" for m in made]
    texts += [f"{prose(rng, 3)} call me +1 (555) 010-{k}00 {prose(rng, 3)}" for k in range(10, 16)]
    texts += ["His Passport number X1234567, he said", "the house number X1234567 is", "call me 555-0100 now"]
    got = {r.id: personal_data_text(r.spans) for r in personal_data.personal_data(table(spark, texts)).collect()}
    assert got[18] == ["secret:20:28"] and got[19] == [] and got[20] == ["phone:8:16"]
    assert all(len(got[i]) == 1 for i in range(18))


def test_identifiers_behind_a_label_lead_to_word_contexts(spark):
    made = [f"pw{k}" for k in range(9)]  # made-up passwords, too short to be seeds
    seeds = ["".join(random.Random(k).choices("0123456789abcdef", k=24)) + "a1" for k in range(40)]
    texts = [f"x{k} secret: {m} opens door{k}" for k, m in enumerate(made + seeds)] + ["it is pw77 opens all", "which tin opens all"]
    got = {r.id: personal_data_text(r.spans) for r in personal_data.personal_data(table(spark, texts[:-1] + ["nothing"])).collect()}
    assert got[0] == ["secret:11:14"] and got[49] == []  # "is _ opens" and "_ opens all" were never seen
    texts = [f"x{k} secret: {m} opens doors" for k, m in enumerate(made + seeds)] + ["it is pw77 opens doors"]
    got = {r.id: personal_data_text(r.spans) for r in personal_data.personal_data(table(spark, texts)).collect()}
    assert got[49] == ["secret:6:10"]


def test_contexts_are_trusted_as_if_every_value_were_scored(spark):
    rng = random.Random(12)
    hexes = ["".join(rng.choices("0123456789abcdef", k=20)) + "a1" for _ in range(60)]  # made-up credentials
    common = ["of the", "to a", "key is", "use code"]
    texts = []
    for k in range(1500):
        share = {"of the": 0.02, "to a": 0.5, "key is": 0.85, "use code": 1.0}[pair := rng.choice(common)]
        texts.append(f"{pair} {rng.choice(hexes) if rng.random() < share else f'plain{rng.randrange(200)}'} end{k % 7}")
    docs = table(spark, texts)
    got = {r.pattern for r in personal_data.learned_patterns(docs, personal_data.scan(docs)).collect()}
    values = {}
    for text in texts:
        low = text.split()
        for first in range(len(low) - 2):
            for place, (a, b) in enumerate(((1, 2), (0, 2), (0, 1))):
                values.setdefault(f"{place} {low[first + a]} {low[first + b]}", set()).add(low[first + place])
    assert got == {p for p, found in values.items() if len(found) >= 3 and sum(v in hexes for v in found) / len(found) >= 0.8}
    assert got and len(got) < len(values) / 2


def test_no_value_among_words_is_passed_over():
    rng = random.Random(13)
    # Made-up words and credentials, with odd blanks and letters that get longer in lower case.
    pieces = ["of ", "the  ", "THE\n", "key=", "\xa0", "\x1c", "İ ", "responsibilities ", "abcdefgh01234567 ", "(a1b2c3d4e5f6a7b8c9) ", "10.0.0.1 ", "x@y.example ", "5 ", ", "]
    wanted = [{("of", "the"): 1, ("the", "5"): 1}, {("the", "of"): 1}, {}]
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randrange(12)))
        base = personal_data.base_spans(text)
        labelled = list(personal_data.labelled_values(text, base))
        entities, starts = {a: (kind, b) for a, kind, b in base}, {m["start"] for m in labelled}
        low, contexts, among = text.lower().split(), [], []
        for at, word in enumerate(re.finditer(r"\S+", text)):
            value = personal_data.value_in_word(text, word, entities)
            for place, (a, b) in enumerate(((1, 2), (0, 2), (0, 1))):
                if value and 0 <= at - place < len(low) - 2:
                    pair = low[at - place + a], low[at - place + b]
                    if value["kind"] is not None or value["start"] in starts:
                        contexts.append({"pattern": f"{place} {pair[0]} {pair[1]}", "value": value["value"], "kind": value["kind"]})
                    if pair in wanted[place]:
                        among.append((place, pair, value))
        assert list(personal_data.value_contexts(text, base, labelled)) == contexts, text
        found = list(personal_data.values_among_words(text, wanted, personal_data.first_words(wanted)))
        assert found == sorted(among, key=lambda x: x[0]), text


def test_values_of_any_length_are_marked_whole(spark):
    rng = random.Random(10)
    made = ["".join(rng.choices("0123456789abcdef", k=30)) + "a1" for _ in range(12)]  # made-up credentials and PINs
    texts = [f"so pin={h} it is" for h in made] + ["my pin=4711, he said", "pin=" + "a1" * 300 + " end"]
    got = {r.id: personal_data_text(r.spans) for r in personal_data.personal_data(table(spark, texts)).collect()}
    assert got[12] == ["secret:7:11"] and got[13] == ["secret:4:604"]


def test_values_are_told_apart_by_all_their_characters():
    found = [m for end in ("x", "y", "x") for m in personal_data.labelled_values(f"url=key={'a1' * 200}{end}", [])]
    assert [m["value"] == found[1]["value"] for m in found] == [False, True, False, False, False, True]
    assert all(m["kind"] == 4 and m["stop"] == 409 for m in found)
    assert sum(1 for _ in personal_data.labelled_values("ab=" * 200_000, [])) == 199_999


def personal_data_text(spans):
    return [f"{personal_data.KINDS[s.kind]}:{s.start}:{s.stop}" for s in spans]


def test_vector_links(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(150, 64))
    rows = []
    for c in centres:
        c = c / np.linalg.norm(c)
        for _ in range(rng.integers(1, 6)):
            side = rng.normal(size=64)
            side -= side @ c * c
            cosine = rng.uniform(0.93, 1)
            rows.append((cosine * c + np.sqrt(1 - cosine ** 2) * side / np.linalg.norm(side)).tolist())
    rows += [rows[0]] * 20 + [[3 * x for x in rows[1]]]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64, [float("inf")] + [1.0] * 63, [1.0] * 3]
    got = {r.id: r for r in embedding_dedup.cosine_links(
        spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows + odd)], "vec_id long, embedding array<double>, id2 int")).collect()}
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9) & ~np.eye(len(rows), dtype=bool)
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= linked.sum(axis=1)).all() and found.sum() >= 0.97 * linked.sum()
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(len(rows), len(rows) + len(odd)))
    assert got[len(rows) - 2].component_id == 0


@pytest.mark.parametrize("number", ["float", "double"])
def test_vectors_of_every_length_link_with_their_own(spark, number):
    rng = np.random.default_rng(5)
    near = {n: rng.normal(size=n) for n in (1, 2, 3, 7, 64, 100)}
    rows = [(v + (k > 0) * 1e-3 * rng.normal(size=n)).tolist() for n, v in near.items() for k in range(4)]
    rows += [(-near[n]).tolist() for n in near] + [near[64].tolist()]
    got = {r.id: r for r in embedding_dedup.cosine_links(
        spark.createDataFrame(list(enumerate(rows)), f"vec_id long, embedding array<{number}>").repartition(3)).collect()}

    def linked(a, b):
        return len(a) == len(b) and np.dot(a, b) >= 0.9 * np.linalg.norm(a) * np.linalg.norm(b)

    for i, row in enumerate(rows):
        partners = [j for j, other in enumerate(rows) if j != i and linked(row, other)]
        assert (got[i].n_links, got[i].component_id) == (len(partners), min([i, *partners])), i


def test_shards_hold_every_row_once(spark):
    texts = texts_with_copies()
    docs = table(spark, texts).withColumnRenamed("others", "slot")
    got = shards.shuffled_shards(docs, 4, seed=1, bucket_bytes=4000).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts))) and all(r.text == texts[r.doc_id] for r in got)
    for s in range(4):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
    again = shards.shuffled_shards(docs.repartition(5), 4, seed=1, bucket_bytes=4000).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in got}
    grown = spark.range(500).select("id", shards.shard_of("id", 4, 0).alias("a"), shards.shard_of("id", 5, 0).alias("b")).collect()
    assert all(r.b in (r.a, 4) for r in grown) and {r.a for r in grown} == {0, 1, 2, 3}


def test_chat_snapshots_collapse(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "more"), (None, None)]  # made-up turns
    rows = [(n, k, *turns[k]) for n in (1, 2, 3, 4) for k in range(n)] + [(5, k, *turns[k]) for k in range(4)]
    rows += [(6, 0, "user", "hi"), (6, 1, "assistant", "other <|im_end|>"), (6, 1, "assistant", "other <|im_end|>"), (None, 0, "user", "hi")]
    got = {r.conv_id: r for r in chat.chat_texts(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {4, 6} and (got[4].n_turns, got[4].n_copies) == (4, 2)
    assert got[6].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nother < |im_end|><|im_end|>\n"


def test_written_shards_keep_the_shuffled_order(spark, tmp_path):
    docs = table(spark, [f"text {i}" for i in range(3000)])
    shuffled = shards.shuffled_shards(docs, 3, bucket_bytes=2000)
    want = {(r.shard, r.slot): r.doc_id for r in shuffled.collect()}
    shards.write_shards(shuffled, str(tmp_path / "out"))
    found = {}
    for file in (tmp_path / "out").glob("shard=*/*.parquet"):
        rows = pq.ParquetFile(file).read(columns=["slot", "doc_id"]).to_pylist()
        slots = [r["slot"] for r in rows]
        assert slots == sorted(slots)
        found |= {(int(file.parent.name.split("=")[1]), r["slot"]): r["doc_id"] for r in rows}
    assert found == want and len(want) == 3000
    in_order = [found[0, slot] for slot in range(sum(shard == 0 for shard, _ in found))]
    assert in_order != sorted(in_order)
