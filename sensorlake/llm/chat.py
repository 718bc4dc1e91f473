"""Chat logs as training texts: one text per conversation, snapshots of longer ones left out.

A service that logs the whole conversation after every turn stores each
beginning again and again.  Every turn gets a rolling hash of the turns up to
it.  A conversation whose last hash occurs inside a longer one is a snapshot
of that one, and an anti-join on the hashes removes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import materialize


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``place`` from 1 and the rolling hashes ``h1`` and ``h2`` of the turns up to each.

    A rolling hash is the exclusive or of the turns' hashes, each salted with
    its place, so it extends by one turn at a time and depends on the order.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        turns.withColumn("place", F.row_number().over(order))
        .withColumn("h1", F.bit_xor(F.xxhash64("place", *_content())).over(so_far))
        .withColumn("h2", F.bit_xor(F.xxhash64(F.lit("second"), "place", *_content())).over(so_far))
    )


def _content() -> list:
    """Role and text so that a NULL differs from an empty string."""
    return [F.struct(F.col(c).isNull(), F.col(c)) for c in ("role", "text")]


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_copies) of the conversations that no longer one begins with.

    Of conversations with equal turns the smallest conv_id stays, and
    ``n_copies`` says how many there were.
    """
    hashed = materialize(
        prefix_hashes(turns).withColumn("n_turns", F.count("*").over(Window.partitionBy("conv_id")))
        .select("conv_id", "place", "n_turns", "h1", "h2"), "turn-hashes")
    whole = hashed.where("place = n_turns").groupBy("h1", "h2", "n_turns").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    begun = hashed.where("place < n_turns").select("h1", "h2", F.col("place").alias("n_turns")).distinct()
    return whole.join(begun, ["h1", "h2", "n_turns"], "left_anti").select("conv_id", "n_turns", "n_copies")


def chat_texts(turns: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """One row per maximal conversation: (conv_id, n_turns long, n_copies long, text).

    Each turn is rendered as start marker, role, line break, text, end marker,
    line break.  Markers inside a turn's own text are broken up with a space
    after ``<``, so that no text can open or close a turn.  A row repeated in full counts once; different rows
    of one turn number follow each other by role and text; a NULL role is
    rendered as ``user``, a NULL text as empty; rows without conv_id are left
    out, as they belong to no conversation; other columns are ignored.  A
    conversation is one training text, so its turns meet in one task.
    """
    turns = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    kept = materialize(maximal_conversations(turns), "maximal-conversations")

    def plain(column: str, default: str):
        value = F.coalesce(F.col(column), F.lit(default))
        for marker in (start, end):
            value = F.replace(value, F.lit(marker), F.lit(marker[0] + " " + marker[1:]))
        return value

    line = F.concat(F.lit(start), plain("role", "user"), F.lit("\n"), plain("text", ""), F.lit(end + "\n"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", line.alias("line"))))
    return (
        turns.join(kept, "conv_id").groupBy("conv_id", "n_turns", "n_copies")
        .agg(F.array_join(F.transform(ordered, lambda t: t["line"]), "").alias("text"))
        .select("conv_id", F.col("n_turns").cast("long").alias("n_turns"), "n_copies", "text")
    )
