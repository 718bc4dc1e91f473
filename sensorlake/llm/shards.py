"""Shuffled training shards by a two-pass external shuffle.

The first pass scatters the rows into buckets small enough for a task's
memory, by seeded hashes.  The second pass gives the rows of each bucket a
Fisher-Yates shuffle.  The buckets of a shard, one after the other, are the
shard in its final order.  Any row can end in any place, yet no task ever
sorts or holds more than a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import materialize

# Bytes of text and rows that a bucket holds on average.
BUCKET_BYTES = 16 << 20
BUCKET_ROWS = 50_000


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard with the highest hash for ``key``; one more shard takes keys only into itself."""
    scores = [F.struct(F.xxhash64(F.lit(seed), F.lit(s), key).alias("score"), F.lit(s).alias("shard")) for s in range(shards)]
    return F.greatest(*scores)["shard"] if shards > 1 else F.lit(0)


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` with ``shard`` (int) and ``slot`` (long, 0 upwards without gaps in each shard).

    The id and the number of shards decide the shard.  The same rows, seed and
    bucket size give the same order on every run, also when tasks are repeated.
    NULL texts count no bytes; rows with a NULL id spread by their other
    columns within one shard; rows equal in every column travel together and
    are kept; an empty table gives no rows.  Input columns named ``shard`` or
    ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length(text_col))).first()
    buckets = max(1, -(-(size or 0) // (shards * bucket_bytes)), -(-rows // (shards * BUCKET_ROWS)))
    row = F.struct(*docs.columns)
    placed = docs.select(
        shard_of(F.col(id_col), shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), *docs.columns), F.lit(buckets)).alias("bucket"),
        row.alias("row"))
    sizes = placed.groupBy("shard", "bucket").count()
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))  # one row per bucket
    starts = materialize(starts, "bucket-starts")
    # A fixed number of partitions, buckets in order, and sorted rows make the shuffle's outcome
    # independent of the order in which rows arrive, so a repeated task gives the same slots.
    shuffled = (
        placed.repartition(int(buckets * shards), "shard", "bucket").sortWithinPartitions("shard", "bucket")
        .groupBy("shard", "bucket")
        .agg(F.shuffle(F.sort_array(F.collect_list("row")), seed).alias("rows"))
    )
    return (
        shuffled.join(F.broadcast(starts) if buckets * shards <= 100_000 else starts, ["shard", "bucket"])
        .select("shard", "first", F.posexplode("rows").alias("place", "row"))
        .select("row.*", "shard", (F.col("first") + F.col("place")).alias("slot"))
    )


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write the result of :func:`shuffled_shards` as it leaves the shuffle: one folder ``shard=<n>`` per shard under ``path``.

    A file holds whole buckets, its rows in slot order; ``slot`` says where they belong in the shard.
    """
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
