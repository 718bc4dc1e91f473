"""Token counts of texts under a byte-level BPE vocabulary, without encoding most words.

Most words of a text are tokens as they stand.  Which strings of the
vocabulary encode alone as one token is proved once, before any text is read;
in the texts they count as one without a merge.  Only other words are merged,
by the tokenizer's own model.

The vocabulary is read from a tokenizer file, never trained.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# The split pattern of byte-level pre-tokenization.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Merged words that a process remembers, and the length up to which it does.
KEPT_WORDS = 200_000
KEPT_LENGTH = 40
# Length of a text from which its words are taken one by one, not as a list.
LONG_TEXT = 1 << 20

# How byte-level vocabularies write bytes: printable ones as themselves, the others, in order, from U+0100 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_AS_TEXT = {b: b for b in _PRINTED} | {b: 0x100 + n for n, b in enumerate(sorted(set(range(256)) - set(_PRINTED)))}
_AS_BYTE = {text: byte for byte, text in _AS_TEXT.items()}


class UnknownCharacter(Exception):
    """A character so new that the split pattern and the tokenizer may class it differently."""


def read_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a definition in JSON; anything but plain byte-level BPE is refused."""
    parts, tokenizer = json.loads(definition), Tokenizer.from_str(definition)
    split = parts.get("pre_tokenizer") or {}
    added = tokenizer.get_added_tokens_decoder().values()
    if (parts["model"]["type"] != "BPE" or parts.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
            or not split.get("use_regex", True) or any(t.lstrip or t.rstrip or t.single_word for t in added)):
        raise ValueError("only byte-level BPE without a normalizer or prefix space is supported")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The strings of the vocabulary that are one word of the split pattern and encode alone as one token."""
    found = []
    for token in tokenizer.get_vocab(with_added_tokens=False):
        try:
            word = token.translate(_AS_BYTE).encode("latin-1").decode()
        except UnicodeError:  # part of a character
            continue
        if PATTERN.findall(word) == [word] and len(tokenizer.model.tokenize(token)) == 1:
            found.append(word)
    return frozenset(found)


class WordTokens(dict):
    """Tokens of each word: 1 for whole tokens, and for other words what the model merges them to, once asked for."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.model, self.whole = tokenizer.model, whole

    def __missing__(self, word: str) -> int:
        if any(unicodedata.category(c) == "Cn" for c in word):
            raise UnknownCharacter(word)
        tokens = len(self.model.tokenize(word.encode().decode("latin-1").translate(_AS_TEXT)))
        if len(word) <= KEPT_LENGTH:
            if len(self) >= len(self.whole) + KEPT_WORDS:
                self.clear()
                self.update(dict.fromkeys(self.whole, 1))
            self[word] = tokens
        return tokens


class TokenCounter:
    """Counts the tokens of texts; ``whole`` are the tokenizer's :func:`whole_tokens`."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        self.tokenizer, self.words = tokenizer, WordTokens(tokenizer, whole)
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.between = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))))

    def count(self, text: str) -> int:
        """Number of tokens; the strings of special tokens count as these, as the library does by default."""
        try:
            if any(s in text for s in self.special):
                parts = self.between.split(text)
                return len(parts) - 1 + sum(map(self._count, parts))
            return self._count(text)
        except UnknownCharacter:
            return len(self.tokenizer.encode(text, add_special_tokens=False))

    def _count(self, text: str) -> int:
        words = PATTERN.findall(text) if len(text) < LONG_TEXT else (m[0] for m in PATTERN.finditer(text))
        return sum(map(self.words.__getitem__, words))


@lru_cache(maxsize=1)
def _counter(definition: str, whole: frozenset[str]) -> TokenCounter:
    """The counter of this process, so that one task after another profits from its words."""
    return TokenCounter(read_tokenizer(definition), whole)


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes long, n_tokens long) per row.

    ``tokenizer_file`` is read by the session's own process and sent to the
    tasks.  No begin, end or other special token is added.  NULL and empty
    texts have no bytes and no tokens; repeated rows stay; an id may be NULL;
    other columns are ignored; an empty table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    sent = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(read_tokenizer(definition))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(*sent.value)
        for batch in batches:
            counts = [counter.count(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(run, rows.select("id", "n_bytes").schema.add("n_tokens", "long"))
