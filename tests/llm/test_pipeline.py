"""Stages of the corpus pipeline on documents whose ids are missing or repeated.  All texts are made up for the tests."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest

import corpus_pipeline
from sensorlake.session import ARROW_BATCH_BYTES, ARROW_BATCH_KEY

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()


def prose(rng, words=60):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")


def kept(frame):
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)


def test_near_duplicates_keep_one_row_of_each_group(spark):
    rng = random.Random(1)
    a, b, c, d, e = (prose(rng) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, c), (7, d), (None, e), (9, e), (8, e)]
    got = corpus_pipeline.without_near_duplicates(spark, documents(spark, rows), "")
    assert kept(got) == sorted([(None, a), (None, b), (7, c), (7, d), (8, e)], key=str)
    assert got.columns == corpus_pipeline.COLUMNS


def test_texts_stay_in_place_when_few_near_duplicates_go(spark, capsys):
    rng = random.Random(3)
    texts = [prose(rng, 12) for _ in range(4000)]
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "8k")  # holds the key of the one row that goes, not those of all that stay
    try:
        got = corpus_pipeline.without_near_duplicates(spark, documents(spark, enumerate([*texts, texts[0]])), "")
        got.explain()
        ids = {r.doc_id for r in got.collect()}
    finally:
        spark.conf.set(key, before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert 0 in ids and 4000 not in ids and len(ids) > 3900


def test_only_contaminated_rows_go(spark, tmp_path):
    rng = random.Random(2)
    item, clean, other = (prose(rng) for _ in range(3))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, item), (None, clean), (None, clean), (7, item), (7, other), (8, item)]
    got = corpus_pipeline.without_benchmark_passages(spark, documents(spark, rows), str(tmp_path))
    assert kept(got) == sorted([(None, clean), (None, clean), (7, other)], key=str)


def test_documents_of_low_quality_go_and_shared_lines_go(spark, tmp_path):
    write_dataset(spark, tmp_path)
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    good = corpus_pipeline.good_documents(spark, docs, str(tmp_path))
    assert {r.doc_id for r in good.collect()} == {i for i in range(300) if i % 3}
    cleaned = {r.doc_id: r for r in corpus_pipeline.without_shared_lines(spark, good, str(tmp_path)).collect()}
    assert all("all rights" not in r.text and r.n_chars == len(r.text) for r in cleaned.values())
    assert good.columns == docs.columns


def test_token_ids_decode_to_the_text(spark, tmp_path):
    rows = [(1, "one  two\n漢字"), (None, None), (3, ""), (3, "")]
    got = corpus_pipeline.token_ids(spark, documents(spark, [(i, t or "") for i, t in rows]), "")
    assert sorted(r.decoded_sha256 for r in got.collect()) == sorted(sha256((t or "").encode()).hexdigest() for _, t in rows)


def test_all_stages_leave_the_clean_documents(spark, tmp_path):
    texts = write_dataset(spark, tmp_path)
    got = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    kept = [i for i in range(300) if i % 3 and i not in (7, 10)]  # 7 holds a benchmark item, 10 copies 8
    assert got == {i: sha256(texts[i].split("\n")[0].encode()).hexdigest() for i in kept}


@pytest.mark.parametrize("stage", ["good_documents", "without_shared_lines", "without_near_duplicates", "token_ids"])
def test_long_texts_go_to_python_a_few_at_a_time(spark, tmp_path, stage):
    write_dataset(spark, tmp_path)
    before = spark.conf.get(ARROW_BATCH_KEY, None)
    spark.conf.unset(ARROW_BATCH_KEY)
    try:
        getattr(corpus_pipeline, stage)(spark, spark.read.parquet(str(tmp_path / "documents.parquet")), str(tmp_path))
        texts = spark.range(0, 200, 1, 1).selectExpr("repeat('long text ', 10000) AS text")
        sizes = [r.n for r in texts.mapInArrow(lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["n"]) for b in batches), "n long").collect()]
    finally:
        spark.conf.unset(ARROW_BATCH_KEY) if before is None else spark.conf.set(ARROW_BATCH_KEY, before)
    assert sum(sizes) >= 200 * 100_000 and max(sizes) < 2 * ARROW_BATCH_BYTES


def write_dataset(spark, folder):
    """300 documents of which every third is spam, with a line that all share, one copy and one benchmark item."""
    rng = random.Random(4)
    item = prose(rng)
    texts = [" ".join(rng.choice(["BUY", "$$$", "click!!", "FREE"]) for _ in range(60)) if i % 3 == 0 else prose(rng) for i in range(300)]
    texts[7], texts[10] = item, texts[8]
    texts = [t + "\nall rights reserved" for t in texts]
    documents(spark, list(enumerate(texts))).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return texts
