"""Streams: results equal the batch versions, restarts neither lose nor repeat messages."""

import datetime as dt

from pyspark.sql import functions as F

from sensorlake.functions import wire
from sensorlake.plans import jobs
from sensorlake.schema import READING_COLUMNS
from sensorlake.session import new_work_dir
from sensorlake.sources import tables
from tests.oracle import same_rows


def _decoded(spark, folder):
    return wire.decode_messages(tables.messages(spark, folder))


def test_ingest_stores_one_row_per_message(spark, sf001):
    got = jobs.ingest_topics_to_store(spark, sf001).collect()
    ok, why = same_rows(got, _decoded(spark, sf001).select(*READING_COLUMNS).collect())
    assert ok, why


def test_topic_source_delivers_subscribed_records(spark, sf001):
    got = jobs.topic_stream_source(spark, sf001).collect()
    want = (tables.messages(spark, sf001).filter(F.col("topic").isin(*jobs.DASHBOARD_TOPICS))
            .select("topic", "partition", "offset", "timestamp", "value").collect())
    ok, why = same_rows(got, want)
    assert ok, why


def test_topic_union_equals_one_subscription(spark, sf001):
    got = jobs.topic_union(spark, sf001).collect()
    want = (_decoded(spark, sf001).filter(F.col("topic").isin(*jobs.DASHBOARD_TOPICS))
            .select("topic", "partition", "offset", *READING_COLUMNS).collect())
    ok, why = same_rows(got, want)
    assert ok, why


def test_running_activity_equals_batch_counts(spark, sf001):
    got = jobs.streaming_device_activity(spark, sf001).collect()
    d = _decoded(spark, sf001)
    total = d.count()
    want = [(r.device, r["count"], r["count"] / total) for r in d.groupBy("device").count().collect()]
    ok, why = same_rows(got, want)
    assert ok, why
    assert abs(sum(r.share for r in got) - 1.0) < 1e-12


def test_live_refresh_equals_batch_series(spark, sf001):
    got = jobs.live_dashboard_refresh(spark, sf001).collect()
    ok, why = same_rows(got, jobs.messages_to_dashboard_series(spark, sf001).collect())
    assert ok, why


def test_json_sink_by_label_reads_back_its_rows(spark, sf001):
    from sensorlake.operators import devices
    back = jobs.json_sink_by_device(spark, sf001)
    decoded = back.select("label", wire.decode_reading(F.col("value")).alias("r")).select("label", "r.*")
    labelled = devices.label_readings(tables.readings(spark, sf001), tables.registry(spark, sf001))
    want = labelled.select("label", wire.decode_reading(wire.encode_reading()).alias("r")).select("label", "r.*")
    ok, why = same_rows(decoded.collect(), want.collect())
    assert ok, why
    assert '"device":' in back.first().value


def test_json_sink_rerun_replaces(spark, sf001):
    from sensorlake.operators import devices
    from sensorlake.sources import files
    out = new_work_dir(spark, "test-rerun")
    labelled = devices.label_readings(tables.readings(spark, sf001), tables.registry(spark, sf001))
    files.write_json_lines_by(labelled, "label", out)
    files.write_json_lines_by(labelled, "label", out)
    back = files.scan_json_lines_by(spark, out, "label")
    assert back.count() == labelled.count()
    m1 = back.filter(F.col("label") == "m1").select(wire.decode_reading(F.col("value"))["device"].alias("d"))
    assert {r.d for r in m1.distinct().collect()} == {"02:5e:a1:3c:07:d4"}
