"""Byte-level BPE encoding by a dynamic programme over prefixes, and decoding.

For every prefix of a piece of text exactly one token can be the last one of
the prefix's encoding.  The encoder stores that token for each prefix.  A
token ending at a position is the right one if it can follow the last token of
the prefix before it, and whether two tokens can stand side by side depends
on these two alone.  The work is therefore linear in the length, appended
bytes extend the table, and after an edit only the entries near it change.

The vocabulary is read, never trained: a file of base64 tokens with their
ranks.  Documents are split by a pattern first, and each match is encoded
separately.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The published split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Sizes of the memos; they bound memory and change no result.
KEPT_PIECE_BYTES = 24 << 20
KEPT_PAIRS = 300_000
KEPT_EDGE_BYTES = 30 << 20
# What an entry takes besides its characters, about.
ENTRY_BYTES = 100
# Rows encoded at once.
ROWS = 500
# Stands for the last token of the empty prefix.
START = -1
SHALLOW = 100


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class PrefixEncoder:
    """Encodes byte strings with a table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self._edges: dict[int, tuple[tuple, tuple] | None] = {}
        self._edge_bytes = 0
        self._side_by_side: dict[int, bool] = {}

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of one piece; only the prefixes that the encoding asks for are filled in."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        last: list[int | None] = [START, *repeat(None, len(piece))]
        for end in range(SHALLOW, len(piece), SHALLOW):  # keeps the recursion shallow in long pieces
            self.last_token(piece, end, last)
        self.last_token(piece, len(piece), last)
        return self.walk_back(last)

    def last_token(self, piece: bytes, end: int, last: list[int | None]) -> int:
        """The last token of the encoding of ``piece[:end]``, stored in ``last[end]`` like those of the prefixes it needs."""
        seen, find = self._side_by_side.get, self.ranks.get
        for start in range(end - self.longest if end > self.longest else 0, end):
            token = find(piece[start:end])
            if token is None:
                continue
            left = last[start]
            if left is None:
                left = self.last_token(piece, start, last)
            fits = seen((left << 32) + token)
            if self.can_follow(left, token) if fits is None else fits:
                last[end] = token
                return token
        raise ValueError(f"the vocabulary lacks byte {piece[end - 1]}")

    def append(self, piece: bytes, last: list[int | None], more: bytes) -> bytes:
        """``piece`` with ``more`` at its end; its table ``last`` (``[START]`` for an empty piece) grows in place."""
        piece += more
        for end in range(len(last), len(piece) + 1):
            last.append(None)
            self.last_token(piece, end, last)
        return piece

    def replace(self, piece: bytes, last: list[int | None], start: int, stop: int, by: bytes) -> tuple[bytes, list[int | None]]:
        """The piece with ``piece[start:stop]`` replaced, and its full table, computed anew only near the edit."""
        edited, table = piece[:start] + by + piece[stop:], last[:start + 1]
        same, shift = 0, len(by) - (stop - start)
        for end in range(start + 1, len(edited) + 1):
            table.append(None)
            token = self.last_token(edited, end, table)
            same = same + 1 if end >= start + len(by) and token == last[end - shift] else 0
            if same > self.longest:  # nothing further on can see the edit
                return edited, table + last[end - shift + 1:]
        return edited, table

    def walk_back(self, last: list[int | None]) -> list[int]:
        """The encoding that a table of last tokens stands for."""
        found, end = [], len(last) - 1
        while end:
            found.append(last[end])
            end -= len(self.tokens[found[-1]])
        return found[::-1]

    def can_follow(self, left: int, right: int) -> bool:
        """Whether ``right`` can come directly after ``left`` (or at the ``START``) in an encoding."""
        pair = (left << 32) + right
        known = self._side_by_side.get(pair)
        if known is None:
            if len(self._side_by_side) >= KEPT_PAIRS:
                self._side_by_side.clear()
            known = self._side_by_side[pair] = self._compatible(left, right)
        return known

    def _compatible(self, left: int, right: int) -> bool:
        after = self._merges(right)
        if after is None or left == START:
            return after is not None
        # Two tokens stay apart unless parts that touch at the border would merge before either is taken up.
        rank_of = self.ranks.get
        for a, a_until in self._merges(left)[1]:
            for b, b_until in after[0]:
                rank = rank_of(a + b)
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def _merges(self, token: int) -> tuple[tuple, tuple] | None:
        """Parts that stand at the left and at the right edge of a token while it is merged, each with the rank that ends it.

        None if merging the token's own bytes gives other tokens.
        """
        if token not in self._edges:
            parts = [bytes([b]) for b in self.tokens[token]]
            left, right = [], []
            while len(parts) > 1:
                ranks = [self.ranks.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
                rank = min(ranks)
                if rank == np.inf:
                    break
                at = ranks.index(rank)
                if at == 0:
                    left.append((parts[0], rank))
                if at == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            if self._edge_bytes >= KEPT_EDGE_BYTES:
                self._edges.clear()
                self._edge_bytes = 0
            self._edge_bytes += ENTRY_BYTES + ENTRY_BYTES * (len(left) + len(right))
            end = (self.tokens[token], np.inf)
            self._edges[token] = ((*left, end), (*right, end)) if len(parts) == 1 else None
        return self._edges[token]


class _Pieces(dict):
    """Pieces of text to their ids as little-endian unsigned 32-bit integers, encoded when first asked for.

    When half the room is taken, what is held becomes the older half, and the
    older half before it goes.  Pieces still in use move back as they are
    asked for, so those in frequent use stay.
    """

    def __init__(self, encoder: PrefixEncoder):
        super().__init__()
        self.encoder = encoder
        self.held_bytes = 0
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = np.array(self.encoder.encode(piece.encode()), "<u4").tobytes()
        if len(piece) <= 64:
            if self.held_bytes >= KEPT_PIECE_BYTES // 2:
                self.older = dict(self)
                self.clear()
                self.held_bytes = 0
            self[piece] = ids
            self.held_bytes += ENTRY_BYTES + 2 * len(piece) + len(ids)
        return ids


@lru_cache(maxsize=1)
def _pieces(rank_data: bytes) -> _Pieces:
    """The memo of this process, so that one task after another profits from it."""
    return _Pieces(PrefixEncoder(read_ranks(rank_data)))


def _sent(spark: SparkSession, rank_file: str):
    with open(rank_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _joined(tokens: dict[int, bytes], ids: bytes | None) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def encoded(docs: DataFrame, rank_file: str, text_col: str = "text", decode: bool = False) -> DataFrame:
    """``docs`` with ``token_ids`` (binary, little-endian unsigned 32-bit integers) in place of the text, and ``n_tokens`` (long).

    With ``decode`` the ids are turned back as they are made, into
    ``text_bytes`` (binary), to be compared with the text.  ``rank_file`` is
    read by the session's own process and sent to the tasks.  Special tokens
    are never produced.  A NULL or empty text has no tokens; repeated rows
    stay; input columns with the names of new ones are replaced; an empty
    table gives no rows.
    """
    ranks = _sent(docs.sparkSession, rank_file)
    made = ["token_ids", "text_bytes"] if decode else ["token_ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, split = _pieces(ranks.value), regex.compile(PATTERN)
        for batch in _few_rows(batches):
            ids = [b"".join(map(pieces.__getitem__, split.findall(t.as_py() or ""))) for t in batch["text"]]
            columns = [ids, [_joined(pieces.encoder.tokens, i) for i in ids]] if decode else [ids]
            yield pa.RecordBatch.from_arrays([batch["others"], *(pa.array(c, pa.binary()) for c in columns)], ["others", *made])

    return _with_columns(docs, text_col, made, run, [text_col, "n_tokens"]).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decoded(encoded_docs: DataFrame, rank_file: str, ids_col: str = "token_ids") -> DataFrame:
    """``encoded_docs`` with the decoded bytes in ``text_bytes`` (binary); NULL ids decode to no bytes."""
    ranks = _sent(encoded_docs.sparkSession, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(ranks.value).items()}
        for batch in _few_rows(batches):
            texts = [_joined(tokens, ids.as_py()) for ids in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["others"], pa.array(texts, pa.binary())], ["others", "text_bytes"])

    return _with_columns(encoded_docs, ids_col, ["text_bytes"], run, [])


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that little is held beside what comes in."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def _with_columns(docs: DataFrame, source: str, made: list[str], run, replaced: list[str]) -> DataFrame:
    """``docs`` with the binary columns ``made`` that ``run`` computes from ``source``, without the ``replaced`` columns."""
    names = [c for c in docs.columns if c not in made and c not in replaced]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *names).alias("others"), F.col(source).alias("text"))
    schema = rows.select("others").schema
    for name in made:
        schema = schema.add(name, "binary")
    return rows.mapInArrow(run, schema).select(*(F.col("others")[c].alias(c) for c in names), *made)
