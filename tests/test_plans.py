"""Plan shape: built-in expressions only, no shuffle while decoding, no device-wide windows in the mask."""

import contextlib
import io

import pytest

from sensorlake.functions import wire
from sensorlake.operators import cleaning
from sensorlake.plans import dashboard, jobs
from sensorlake.schema import DEFAULT_ANCHOR
from sensorlake.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

BATCH_JOBS = [
    "anchor_snapshot", "device_filter", "device_label", "device_stats", "sigma_bounds", "outlier_mask",
    "timestamp_means", "measure_series", "device_activity", "dashboard_means",
    "snapshot_device_stats", "masked_value_counts", "hidden_rows_after_cutoff",
    "device_lag_to_anchor", "unknown_device_activity", "duplicate_reading_groups", "json_encode",
    "typed_readings_from_csv", "epoch_to_timestamp", "cast_measures", "cast_flags", "csv_parse_failures",
    "csv_repeated_lines", "wire_format_roundtrip", "archive_line_scan", "archive_to_readings", "json_decode",
    "malformed_message_counts", "out_of_order_messages", "message_delivery_delay",
]


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plan(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_no_python_in_dashboard_plans(spark, sf001):
    """The dashboard jobs return written tables, so the plans that compute them are looked at here."""
    readings, registry = tables.readings(spark, sf001), tables.registry(spark, sf001)
    for df in (dashboard.dashboard_series(readings, registry, DEFAULT_ANCHOR), dashboard.dashboard_activity(readings, DEFAULT_ANCHOR)):
        plan = _plan(df)
        assert "Aggregate" in plan and not any(node in plan for node in PYTHON_NODES), plan


def test_decoding_does_not_shuffle(spark, sf001):
    plan = _plan(wire.decode_messages(tables.messages(spark, sf001)))
    assert "Exchange" not in plan


def test_mask_uses_no_window_and_broadcasts_its_statistics(spark, sf001):
    plan = _plan(cleaning.mask_outliers(tables.readings(spark, sf001)))
    assert "Window" not in plan
    assert "BroadcastHashJoin" in plan


def test_cutoff_reaches_the_scan(spark, sf001):
    plan = _plan(dashboard.dashboard_series(tables.readings(spark, sf001), tables.registry(spark, sf001), DEFAULT_ANCHOR))
    scans = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("LessThanOrEqual(ts,ScalarSubquery" in line for line in scans), scans
