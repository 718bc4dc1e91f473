"""Ordered slices of bounded size, for order-dependent work on skewed groups.

Operators that need the rows of a group in order (the back-fill, series
positions, reporting gaps) cannot use one window per group: a device
holding a third of all readings would then run in a single task.  Instead
the rows are range-partitioned on the group and its full, unique order key.
Spark samples that key to choose the range bounds, so every slice holds
about the same number of rows however the groups are skewed. That holds
even when one device reports thousands of readings at the same timestamp,
because the tie-breaker is part of the key.  A group's rows then lie in consecutive slices, numbered in
order.  Work runs inside ``(group, slice)`` windows, and a small
per-slice summary carries state from one slice to the next.

The slice bounds only decide where work is cut, never what the result is,
but every later step must see the *same* slices.  Range bounds come from
sampling, and two separate computations of the same range partitioning may
sample differently, so the sliced rows are written once to the shared work
area and every later branch reads that table.  This also keeps the slices
stable when an executor is lost and work is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.session import materialize

# Slice number column added to the rows; increases with (group, order).
SLICE = "__slice"

# Rows of one slice, on average.
SLICE_ROWS = 1_000_000


def add_ordered_slices(df: DataFrame, by: Sequence[str], order: Sequence[str], slices: int | None = None) -> DataFrame:
    """``df`` range-partitioned on ``(*by, *order)`` with the slice number in ``__slice``.

    ``slices`` defaults to one per ``SLICE_ROWS`` rows, and at least
    ``spark.sql.shuffle.partitions``, so slices keep their size as the input
    grows.  Within a group, a higher slice number holds only later rows.  The
    input is written first: it is counted, sampled and sliced, but computed once.
    """
    df = materialize(df, "rows-to-slice")
    n = slices or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // SLICE_ROWS))
    keys = [F.col(c).asc_nulls_first() for c in (*by, *order)]
    sliced = df.repartitionByRange(n, *keys).withColumn(SLICE, F.spark_partition_id())
    return materialize(sliced, "ordered-slices")
