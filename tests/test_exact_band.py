"""The outlier mask decides every value as exact rational arithmetic would."""

import math
from collections import defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from sensorlake.operators.cleaning import mask_outliers
from sensorlake.plans import jobs
from tests.oracle import same_rows

MEASURES = ("co", "humidity", "lpg", "smoke", "temp")


def _exact_mask(rows):
    groups = defaultdict(list)
    for i, r in enumerate(rows):
        groups[r["device"]].append(i)
    out = [dict(r) for r in rows]
    for idx in groups.values():
        for m in MEASURES:
            vals = [rows[i][m] for i in idx]
            present = [v for v in vals if v is not None and not math.isnan(v)]
            finite = all(math.isfinite(v) for v in present)
            keep_all = None
            if len(present) >= 2 and finite:
                n = len(present)
                fr = [Fraction(v) for v in present]
                mean = sum(fr) / n
                var = sum((x - mean) ** 2 for x in fr) / (n - 1)
                keep_all = (mean, var)
            for i in idx:
                v = rows[i][m]
                if v is None or math.isnan(v) or keep_all is None:
                    out[i][m] = None
                    continue
                mean, var = keep_all
                d = Fraction(v) - mean
                out[i][m] = v if d * d <= 4 * var else None
    cols = ("ts", "device", "co", "humidity", "light", "lpg", "motion", "smoke", "temp")
    return [tuple(r[c] for c in cols) for r in out]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outlier_mask_is_exact(spark, sf001, scale):
    import os
    folder = os.path.join(os.path.dirname(sf001), scale)
    rows = pq.read_table(f"{folder}/sensor_readings.parquet").to_pylist()
    for r in rows:
        if r["ts"] is not None:
            r["ts"] = r["ts"].replace(tzinfo=None)
    ok, why = same_rows(jobs.outlier_mask(spark, folder).collect(), _exact_mask(rows))
    assert ok, why


@pytest.mark.parametrize("offset", [0, 12345, 1234567, 10**7, 2**40, -(2**33)])
@pytest.mark.parametrize("partitions", [1, 3, 9])
def test_values_on_the_edge_stay_around_any_mean(spark, offset, partitions):
    """Seven equal readings and one on either side: both lie exactly two sample deviations from the mean."""
    rows = [("d", offset + d) for d in (0.0, 0, -1, 0, 0, 1, 0, 0, 0)] + [("other", 1.0), ("other", 2.0), (None, float(offset)), (None, offset + 3.0)]
    readings = spark.createDataFrame([(d, float(v)) for d, v in rows], "device string, temp double").repartition(partitions)
    kept = mask_outliers(readings, measures=("temp",)).where("temp is not null").groupBy("device").count().collect()
    assert {r.device: r["count"] for r in kept} == {"d": 9, "other": 2, None: 2}
