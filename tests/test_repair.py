"""Store repairs against plain Python over whole tables."""

import os

import pytest

from sensorlake.functions import wire
from sensorlake.operators import repair
from sensorlake.plans import jobs
from sensorlake.schema import READING_COLUMNS
from sensorlake.sources import tables
from tests.conftest import data_root

SCALES = ["sf0.001", "sf0.01", "odd"]


def plain(row):
    """A reading as a tuple that sorts and compares like Spark's groups: NaN equals NaN, 0.0 equals -0.0."""
    return tuple("nan" if v != v else v + 0.0 if isinstance(v, float) else v for v in row)


def in_order(rows):
    return sorted(map(plain, rows), key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_lost_readings_are_added_once(spark, scale):
    folder = os.path.join(data_root(), scale)
    millis = lambda ts: ts.replace(microsecond=ts.microsecond // 1000 * 1000)
    stored = {(r.device, millis(r.ts)) for r in tables.readings(spark, folder).collect() if r.ts is not None}
    lines = tables.archive_lines(spark, folder).where("path rlike '/[^./][^/]*json$'")
    archived = lines.select("path", "line_no", wire.decode_reading("value").alias("r")).select("path", "line_no", "r.*")
    want = {}
    for r in sorted(archived.collect(), key=lambda r: (r.path, r.line_no)):
        if r.ts is not None and r.device is not None and (r.device, millis(r.ts)) not in stored:
            want.setdefault(plain(r[2:]), plain(r))
    added = jobs.refill_store_from_archive(spark, folder)
    assert in_order(added.collect()) == sorted(want.values(), key=repr)
    full = tables.readings(spark, folder).select(*READING_COLUMNS).union(added.select(*READING_COLUMNS))
    assert repair.missing_readings(archived, full).isEmpty()
