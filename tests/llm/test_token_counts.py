"""Token counts against the tokenizer library, on texts made up for the tests."""

import os
import random

import pytest
from tokenizers import Tokenizer

from sensorlake.llm import token_counts

SPECIAL = "<|endoftext|>"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(3)
    texts = [None, "", " ", "  \n\n a", "word", "word", SPECIAL, f"a {SPECIAL}  {SPECIAL}\n b", "<|endoftext|", "don't 'RE'll", "x" * 20_000,
             "unbelievable " * 3000, "漢字 ünï cödé \x00\x1c\x85  🙂🙂", "a՘b \U000323b0c 1\U00010940", "͸�"]
    letters = "abcdefghij ABC  123\n\t.,'-éß漢🙂​"
    return texts + ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 300))) for _ in range(200)]


def test_counts_equal_the_library(spark, tokenizer_file):
    library, texts = Tokenizer.from_file(tokenizer_file), odd_texts()
    docs = spark.createDataFrame([(i if i else None, t, 7, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens long, id string")
    got = {r.id or 0: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, tokenizer_file).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)}
    assert token_counts.token_counts(docs.limit(0), tokenizer_file).count() == 0


def test_whole_tokens_encode_alone(tokenizer_file):
    tokenizer = token_counts.read_tokenizer(open(tokenizer_file, encoding="utf-8").read())
    whole = token_counts.whole_tokens(tokenizer)
    assert len(whole) > 40_000
    assert all(len(tokenizer.encode(word)) == 1 for word in whole)


def test_long_texts_count_like_short_ones(tokenizer_file, monkeypatch):
    tokenizer = token_counts.read_tokenizer(open(tokenizer_file, encoding="utf-8").read())
    counter = token_counts.TokenCounter(tokenizer, token_counts.whole_tokens(tokenizer))
    text = "".join(t or "" for t in odd_texts()[-150:])
    before = counter.count(text)
    monkeypatch.setattr(token_counts, "LONG_TEXT", 10)
    monkeypatch.setattr(token_counts, "KEPT_WORDS", 3)
    assert counter.count(text) == before == len(tokenizer.encode(text))


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError):
            token_counts.read_tokenizer(file.read())
