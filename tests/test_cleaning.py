import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorlake.operators import cleaning

NAN = float("nan")
INF = float("inf")

# One device, one measure, in time order; the value after masking, and after the back-fill.
CASES = {
    "spike": ([10, 11, 100, 12, 13, 14], [10, 11, None, 12, 13, 14], [10, 11, 12, 12, 13, 14]),
    "spike_at_end": ([10, 11, 12, 13, 14, 100], [10, 11, 12, 13, 14, None], [10, 11, 12, 13, 14, None]),
    "restored": ([10, 11, 100, 12, 13, 14, 100],) * 3,
    "five_never_mask": ([1, 1, 1, 1, 1000],) * 3,
    "sample_not_population": ([0, 0, 0, 0, 3, 9],) * 3,
    "on_the_bounds": ([-2, 2, 0, 0, 0, 0, 0, 0, 0],) * 3,
    "constant": ([0.1, 0.1, 0.1],) * 3,
    "single": ([5], [None], [None]),
    "nan_and_null": ([1, NAN, None, 2], [1, None, None, 2], [1, 2, 2, 2]),
    "infinity": ([1, 2, INF], [None, None, None], [None, None, None]),
    "all_missing": ([None, None],) * 3,
}


def _frame(spark, values, partitions):
    rows = [("d", i, None if v is None else float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "device string, seq long, temp double")
    df = df.withColumn("ts", F.timestamp_seconds(F.col("seq") * 60))
    return df.repartition(partitions)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("partitions", [1, 4])
def test_mask_and_backfill_cases(spark, name, partitions):
    values, masked, filled = CASES[name]
    df = _frame(spark, values, partitions)
    out = cleaning.mask_outliers(df, measures=("temp",))
    got = [r.temp for r in out.orderBy("seq").collect()]
    assert got == [None if v is None else float(v) for v in masked]
    back = cleaning.backfill_next_valid(out, ("ts", "seq"), measures=("temp",), slices=3)
    got = [r.temp for r in back.orderBy("seq").collect()]
    assert got == [None if v is None else float(v) for v in filled]


def test_stats_rules(spark):
    rows = [("a", 1.0), ("a", 3.0), ("b", 0.1), ("b", 0.1), ("c", 5.0), ("d", 1.0), ("d", INF), ("e", None),
            (None, 2.0), (None, 4.0), ("f", NAN), ("f", 7.0)]
    df = spark.createDataFrame(rows, "device string, temp double")
    got = {r.device: r for r in cleaning.device_stats(df, measures=("temp",), with_bounds=True).collect()}
    assert got["a"].n == 2 and got["a"].mean == 2.0 and math.isclose(got["a"].std, math.sqrt(2))
    assert got["b"].std == 0.0 and got["b"].lo == 0.1 and got["b"].hi == 0.1 and got["b"].mean == 0.1
    assert got["c"].std is None and got["c"].lo is None
    assert got["d"].mean == INF and got["d"].std is None
    assert got["e"].n == 0 and got["e"].mean is None
    assert got[None].n == 2 and got[None].mean == 3.0
    assert got["f"].n == 1 and got["f"].mean == 7.0


def _brute_force(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, g in pdf.groupby("device", dropna=False):
        g = g.sort_values(["ts", "seq"]).copy()
        v = g["temp"].astype(float)
        vals = v.dropna()
        n = len(vals)
        if n >= 2 and vals.map(math.isfinite).all():
            m, s = vals.mean(), vals.std(ddof=1)
            keep = (v >= m - 2 * s) & (v <= m + 2 * s) if s > 0 else v.notna()
        else:
            keep = pd.Series(False, index=g.index)
        g["temp"] = v.where(keep)
        g["temp"] = g["temp"].bfill()
        out.append(g)
    return pd.concat(out)


@pytest.mark.parametrize("slices,one_input_partition", [(1, False), (8, False), (64, False), (8, True)])
def test_backfill_matches_brute_force(spark, slices, one_input_partition):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        dev = rnd.choice(["hot", "hot", "hot", "b", "c"])
        v = rnd.gauss(20, 2) if rnd.random() > 0.05 else rnd.choice([None, 500.0, -300.0])
        # A stuck clock: many readings of one device at the same second.
        sec = 0 if dev == "c" and rnd.random() < 0.5 else rnd.randrange(0, 86400 * 3)
        rows.append((dev, i, sec, v))
    df = spark.createDataFrame(rows, "device string, seq long, sec long, temp double")
    df = df.withColumn("ts", F.timestamp_seconds("sec")).drop("sec")
    if one_input_partition:
        # One skewed input partition and a column the fill does not read: both change how
        # Spark samples range bounds, which must not change the result.
        df = df.coalesce(1).withColumn("note", F.concat(F.lit("n"), F.col("seq").cast("string")))
    got = cleaning.backfill_next_valid(cleaning.mask_outliers(df, measures=("temp",)), ("ts", "seq"),
                                       measures=("temp",), slices=slices)
    got = {r.seq: r.temp for r in got.collect()}
    want = _brute_force(df.toPandas())
    for seq, t in zip(want["seq"], want["temp"]):
        g = got[seq]
        assert (g is None and (t is None or math.isnan(t))) or math.isclose(g, t), (seq, g, t)


def test_mask_keeps_rows_and_only_nulls_values(spark, sf001):
    from sensorlake.sources import tables
    readings = tables.readings(spark, sf001)
    masked = cleaning.mask_outliers(readings)
    assert masked.count() == readings.count()
    pairs = readings.withColumn("__i", F.monotonically_increasing_id())
    out = cleaning.mask_outliers(pairs)
    changed = out.join(pairs.select("__i", *[F.col(m).alias(f"o_{m}") for m in ("co", "temp")]), "__i")
    bad = changed.filter((F.col("co").isNotNull() & ~F.col("co").eqNullSafe(F.col("o_co"))) |
                         (F.col("temp").isNotNull() & ~F.col("temp").eqNullSafe(F.col("o_temp"))))
    assert bad.count() == 0


def test_ordered_slices_split_a_hot_device_evenly(spark):
    from sensorlake.operators.slices import SLICE, add_ordered_slices
    # 90% of the rows belong to one device, half of those at one stuck timestamp.
    hot = spark.range(0, 9000).select(F.lit("hot").alias("device"), F.col("id").alias("seq"),
                                      F.when(F.col("id") % 2 == 0, F.lit(0)).otherwise(F.col("id")).alias("sec"))
    cold = spark.range(9000, 10000).select(F.lit("cold").alias("device"), F.col("id").alias("seq"), F.col("id").alias("sec"))
    df = hot.unionByName(cold).withColumn("ts", F.timestamp_seconds("sec")).drop("sec")
    sliced = add_ordered_slices(df, ["device"], ["ts", "seq"], slices=10)
    sizes = [r["count"] for r in sliced.groupBy(SLICE).count().collect()]
    assert sum(sizes) == 10000
    assert max(sizes) <= 2 * 10000 / 10
    per_hot_slice = sliced.filter(F.col("device") == "hot").groupBy(SLICE).count().count()
    assert per_hot_slice >= 8
