"""Properties of the mask on random small inputs: exact decisions, same row count, only NULLs added."""

import math
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sensorlake.operators import cleaning

VALUES = st.one_of(
    st.none(),
    st.sampled_from([float("nan"), float("inf"), 0.1, -2.0, 2.0, 0.0]),
    st.integers(-50, 50).map(float),
    st.floats(-1e3, 1e3, allow_nan=False, allow_infinity=False),
)
ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", None]), VALUES), min_size=1, max_size=30)


def _exact(rows):
    groups = {}
    for d, v in rows:
        groups.setdefault(d, []).append(v)
    band = {}
    for d, vals in groups.items():
        present = [v for v in vals if v is not None and not math.isnan(v)]
        if len(present) >= 2 and all(math.isfinite(v) for v in present):
            fr = [Fraction(v) for v in present]
            mean = sum(fr) / len(fr)
            band[d] = (mean, sum((x - mean) ** 2 for x in fr) / (len(fr) - 1))
    out = []
    for d, v in rows:
        keep = (v is not None and not math.isnan(v) and d in band
                and (Fraction(v) - band[d][0]) ** 2 <= 4 * band[d][1])
        out.append(v if keep else None)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, partitions=st.sampled_from([1, 3]))
def test_mask_matches_exact_arithmetic(spark, rows, partitions):
    data = [(i, d, v) for i, (d, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, device string, temp double").repartition(partitions)
    got = {r.seq: r.temp for r in cleaning.mask_outliers(df, measures=("temp",)).collect()}
    assert len(got) == len(rows)
    for (i, (_, v)), want in zip(enumerate(rows), _exact(rows)):
        assert got[i] == want, (rows, i, got[i], want)
        assert got[i] is None or got[i] == v
