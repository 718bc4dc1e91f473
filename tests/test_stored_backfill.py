"""Jobs over the sequenced store, against pandas."""

import numpy as np
from sensorlake.plans import jobs
from sensorlake.schema import MEASURES

ANCHOR = "02:5e:a1:3c:07:d4"


def test_stored_backfilled_series(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/sequenced_readings.parquet").toPandas()
    labels = spark.read.parquet(f"{sf001}/device_registry.parquet").toPandas().set_index("device").label
    cutoff = readings.ts[readings.device == ANCHOR].max()
    kept = readings[(readings.ts <= cutoff) & readings.device.isin(labels.index)].sort_values(["device", "ts", "seq"])
    want = {}
    for device, own in kept.groupby("device"):
        for m in MEASURES:
            v = own[m].astype(float)
            mean, std = v.mean(), v.std()
            inside = (v - mean).abs() <= 2 * std * (1 + 1e-12) if np.isfinite(std) else v != v
            for ts, value in v.where(inside).bfill().groupby(own.ts).mean().items():
                want[labels[device], ts, m] = value
    got = {(r.label, r.ts, r.measure): r.value for r in jobs.stored_backfilled_series(spark, sf001).toPandas().itertuples()}
    assert got.keys() == want.keys()
    assert np.allclose([got[k] for k in want], list(want.values()), rtol=1e-9, equal_nan=True)
