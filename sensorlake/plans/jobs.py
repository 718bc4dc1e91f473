"""Runnable jobs over a dataset folder.

Each function takes a session and the folder holding the dataset's tables
and returns a lazy DataFrame (jobs with a sink write their output first and
return it read back).  They wire the operators of this package to the
tables; the operators themselves take DataFrames and can be reused on any
source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions import casts, wire
from sensorlake.functions.wire import encode_readings
from sensorlake.operators import (cleaning, climate, comparison, confirmation, devices, distributions, estimates, grid, levels, outages, quality,
                                  repair, rolling, series, snapshot)
from sensorlake.operators.quality import duplicate_groups
from sensorlake.plans import dashboard
from sensorlake.schema import DECODED_SCHEMA, DEFAULT_ANCHOR, MEASURES, READING_COLUMNS, READING_SCHEMA
from sensorlake.session import checkpoint_root, materialize, new_work_dir, temporary_work
from sensorlake.sources import files, tables, topics
from sensorlake.sources.store import BatchStore
from sensorlake.streaming import alerts, ingest, refresh, rollup, sessions

ANCHOR = DEFAULT_ANCHOR


# -- stored readings -------------------------------------------------------

def anchor_max_ts(spark: SparkSession, folder: str) -> DataFrame:
    """Latest event time of the anchor device."""
    return snapshot.anchor_max_ts(tables.readings(spark, folder), ANCHOR)


def anchor_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """All stored readings at or before the anchor's latest event time."""
    return snapshot.anchor_snapshot(tables.readings(spark, folder), ANCHOR)


def device_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings of registered devices only."""
    return devices.registered_readings(tables.readings(spark, folder), tables.registry(spark, folder))


def device_label(spark: SparkSession, folder: str) -> DataFrame:
    """Registered readings with their series label."""
    return devices.label_readings(tables.readings(spark, folder), tables.registry(spark, folder))


def device_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample deviation per device text and measure over all stored readings."""
    return cleaning.device_stats(tables.readings(spark, folder))


def sigma_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """The two-sigma band per device text and measure over all stored readings."""
    return cleaning.sigma_bounds(tables.readings(spark, folder))


def outlier_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored reading with values outside its device's band set to NULL."""
    return cleaning.mask_outliers(tables.readings(spark, folder))


def timestamp_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each measure per device and exact timestamp, no masking."""
    return series.timestamp_means(tables.readings(spark, folder))


def measure_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per-timestamp means in long form, five points per (device, ts)."""
    means = series.timestamp_means(tables.readings(spark, folder))
    return series.long_series(means, ("device", "ts"))


def device_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and share per device over the whole store, without a cutoff."""
    return series.device_activity(tables.readings(spark, folder))


def current_table(spark: SparkSession, name: str) -> refresh.DashboardTables:
    """Where the batch jobs keep the dashboard's ``series`` or ``activity``; the latest complete run is the current table."""
    return refresh.DashboardTables(f"{checkpoint_root(spark)}/dashboard-{name}")


def dashboard_series(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's chart lines, replacing the current table: masked means per registered device and timestamp, long form."""
    with temporary_work(spark):
        series = dashboard.dashboard_series(tables.readings(spark, folder), tables.registry(spark, folder), ANCHOR)
        written = current_table(spark, "series").publish(spark, series=series)
    return spark.read.schema(series.schema).parquet(f"{written}/series")


def dashboard_means(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's masked means per registered device and timestamp, wide form."""
    return dashboard.dashboard_means(tables.readings(spark, folder), tables.registry(spark, folder), ANCHOR)


def dashboard_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's activity pie, replacing the current table: rows and share of the snapshot per device."""
    with temporary_work(spark):
        activity = dashboard.dashboard_activity(tables.readings(spark, folder), ANCHOR)
        written = current_table(spark, "activity").publish(spark, activity=activity)
    return spark.read.schema(activity.schema).parquet(f"{written}/activity")


def temperature_series(spark: SparkSession, folder: str) -> DataFrame:
    """The temperature chart."""
    return dashboard.temperature_series(tables.readings(spark, folder), tables.registry(spark, folder), ANCHOR)


def series_order(spark: SparkSession, folder: str) -> DataFrame:
    """The x-axis position of every point of each labelled series."""
    return dashboard.series_order(tables.readings(spark, folder), tables.registry(spark, folder), ANCHOR)


def snapshot_device_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics the dashboard mask uses, per registered device and measure."""
    return dashboard.snapshot_stats(tables.readings(spark, folder), tables.registry(spark, folder), ANCHOR)


def masked_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Present and masked values per registered device and measure in the snapshot."""
    return dashboard.masked_counts(tables.readings(spark, folder), tables.registry(spark, folder), ANCHOR)


def thinned_dashboard_series(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard series thinned for drawing: first, last, lowest and highest value per hour and per day."""
    return series.thinned_series(dashboard_means(spark, folder))


def even_grid_series(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard series of all devices on one quarter-hour grid, so that they can be compared time by time."""
    return grid.even_grid(dashboard_means(spark, folder))


def device_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered device and measure, the spans of steady level in its hourly dashboard series."""
    return levels.device_levels(dashboard_means(spark, folder))


def measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Low, middle and high values per device, measure and day, and per month from the stored daily summaries."""
    return distributions.stored_quantiles(tables.readings(spark, folder))


def anchor_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored reading of other devices minus what the anchor last measured by then."""
    return comparison.compare_with_anchor(tables.load_table(spark, folder, "sequenced_readings"), ANCHOR)


def rolling_median_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Stored values far from the median of the hours around them, which the two-sigma band can miss."""
    return rolling.rolling_median_outliers(tables.load_table(spark, folder, "sequenced_readings"))


def device_climate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Registered devices sorted by the conditions that the first three stand for."""
    return climate.climate_groups(climate.climate_figures(tables.readings(spark, folder), tables.registry(spark, folder)))


def missing_light_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """How likely the light was on where a stored reading lacks that flag."""
    return estimates.light_estimates(tables.load_table(spark, folder, "sequenced_readings"))


def hidden_rows_after_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, stored readings hidden because they lie after the cutoff."""
    return snapshot.hidden_after_cutoff(tables.readings(spark, folder), ANCHOR)


def device_lag_to_anchor(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered device, how far its latest reading lies from the anchor's."""
    return snapshot.lag_to_anchor(tables.readings(spark, folder), tables.registry(spark, folder), ANCHOR)


def unknown_device_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Unregistered device texts with their counts and time range."""
    return devices.unknown_device_activity(tables.readings(spark, folder), tables.registry(spark, folder))


def duplicate_reading_groups(spark: SparkSession, folder: str) -> DataFrame:
    """(device, ts) pairs stored more than once, with how many distinct rows they hold."""
    return duplicate_groups(tables.readings(spark, folder))


def json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored reading as one wire-format JSON line."""
    return encode_readings(tables.readings(spark, folder))


# -- raw CSV text ----------------------------------------------------------

def typed_readings_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw CSV line typed into a reading."""
    return casts.type_raw_readings(tables.raw_lines(spark, folder))


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct epoch-seconds text with the timestamp it parses to."""
    texts = tables.raw_lines(spark, folder).select(F.col("ts").alias("ts_text")).filter(F.col("ts_text").isNotNull())
    return texts.distinct().select("ts_text", casts.parse_epoch_seconds("ts_text").alias("ts"))


def cast_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct measure text with the double it parses to."""
    raw = tables.raw_lines(spark, folder)
    texts = raw.select(F.explode(F.array(*[F.col(m) for m in MEASURES])).alias("text"))
    return texts.filter(F.col("text").isNotNull()).distinct().select("text", casts.parse_measure("text").alias("value"))


def cast_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct flag text with the boolean it parses to."""
    raw = tables.raw_lines(spark, folder)
    texts = raw.select(F.explode(F.array(F.col("light"), F.col("motion"))).alias("text"))
    return texts.filter(F.col("text").isNotNull()).distinct().select("text", casts.parse_flag("text").alias("flag"))


def csv_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed column, present texts and how many fail to parse."""
    return quality.parse_failure_counts(tables.raw_lines(spark, folder))


def csv_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that occur more than once, with their counts."""
    return quality.repeated_lines(tables.raw_lines(spark, folder))


def _set_aside(tagged: DataFrame, name: str) -> DataFrame:
    """Write all rows in one pass, the ``quarantined`` ones in a folder of their own, and return those."""
    spark, out = tagged.sparkSession, new_work_dir(tagged.sparkSession, name)
    tagged.write.partitionBy("quarantined").parquet(out)
    return spark.read.schema(tagged.schema).parquet(out).where("quarantined").drop("quarantined")


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines with an unparseable field, written to their own folder and read back."""
    return _set_aside(quality.tagged_lines(tables.raw_lines(spark, folder)), "csv-quarantine")


def wire_format_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Typed CSV readings after one trip through the JSON wire format."""
    typed = casts.type_raw_readings(tables.raw_lines(spark, folder))
    return wire.roundtrip(typed)


def csv_to_dashboard_series(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: type raw CSV lines, pass them through the wire format, compute the dashboard series."""
    typed = casts.type_raw_readings(tables.raw_lines(spark, folder))
    received = materialize(wire.roundtrip(typed), "wire-readings")
    return dashboard.dashboard_series(received, tables.registry(spark, folder), ANCHOR)


def corrected_days_reload(spark: SparkSession, folder: str) -> DataFrame:
    """The store after a corrected CSV replaced the device days that it covers, written as a new table."""
    corrected = casts.type_raw_readings(tables.raw_lines(spark, folder))
    return materialize(repair.replace_device_days(tables.readings(spark, folder), corrected), "corrected-store")


# -- archive and messages ---------------------------------------------------

def archive_line_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each line of the archive's ``*json`` data files, unparsed, with its device folder."""
    return files.archive_line_files(tables.archive_lines(spark, folder))


def archive_to_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Archive data lines decoded back into readings, tagged with their folder."""
    lines = files.archive_line_files(tables.archive_lines(spark, folder))
    return lines.select("archive", wire.decode_reading(F.col("value")).alias("r")).select("archive", "r.*")


def refill_store_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archived readings that never reached the store, appended to it; the added ones with their archive line."""
    lines = files.archive_line_files(tables.archive_lines(spark, folder), keep=("path", "line_no"))
    archived = lines.select("path", "line_no", wire.decode_reading(F.col("value")).alias("r")).select("path", "line_no", "r.*")
    store = BatchStore(f"{new_work_dir(spark, 'refilled')}/store")
    store.append(tables.readings(spark, folder), 0)
    added = materialize(repair.missing_readings(archived, store.read(spark)), "added-readings")
    store.append(added.select(*READING_COLUMNS), 1)
    return added


def publish_archive_to_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive data line sent, unkeyed, to its device's topic; the topic log read back."""
    log = new_work_dir(spark, "topic-log")
    lines = files.archive_line_files(tables.archive_lines(spark, folder))
    topics.publish_files(topics.archive_lines_to_messages(lines, tables.registry(spark, folder)), log)
    return spark.read.parquet(log).select("topic", "value")


def json_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every message payload decoded against the reading schema, with its coordinates."""
    return wire.decode_messages(tables.messages(spark, folder))


def messages_to_dashboard_series(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard series computed from all decoded topic messages."""
    decoded = materialize(wire.decode_messages(tables.messages(spark, folder)).select(*READING_COLUMNS), "decoded")
    return dashboard.dashboard_series(decoded, tables.registry(spark, folder), ANCHOR)


def malformed_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, messages that decode to nothing useful."""
    return quality.message_problem_counts(wire.decode_messages(tables.messages(spark, folder)))


def decode_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Messages without a usable time or device, set aside in their own folder and read back."""
    decoded = wire.decode_messages(tables.messages(spark, folder), ("topic", "partition", "offset", "value"))
    decoded = decoded.withColumn("payload", wire.payload_text(F.col("value"))).drop("value")
    return _set_aside(quality.tagged_messages(decoded), "decode-quarantine").select(
        "topic", "partition", "offset", "payload", "reason")


def out_of_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, messages whose event time is earlier than an earlier offset's in the same partition."""
    times = wire.decode_messages(tables.messages(spark, folder)).select("topic", "partition", "offset", "ts")
    return quality.out_of_order_counts(materialize(times, "message-times"))  # read twice, decoded once


def outlier_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages, masked per device, with gaps filled by the device's next valid value."""
    decoded = wire.decode_messages(tables.messages(spark, folder))
    usable = materialize(decoded.filter(F.col("ts").isNotNull() & F.col("device").isNotNull()), "decoded")
    masked = cleaning.mask_outliers(usable)
    filled = cleaning.backfill_next_valid(masked, ("ts", "topic", "partition", "offset"))
    return filled.select("topic", "partition", "offset", *MEASURES)


def messages_backfilled_series(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard series from decoded messages with the opt-in back-fill before averaging."""
    decoded = materialize(wire.decode_messages(tables.messages(spark, folder)), "decoded")
    return dashboard.dashboard_series(decoded, tables.registry(spark, folder), ANCHOR,
                                      backfill_order=("ts", "topic", "partition", "offset"))


def stored_backfilled_series(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard series from the stored readings with the opt-in back-fill; the arrival sequence breaks ties in time."""
    stored = tables.load_table(spark, folder, "sequenced_readings")
    return dashboard.dashboard_series(stored, tables.registry(spark, folder), ANCHOR, backfill_order=("ts", "seq"))


def deduplicated_store(spark: SparkSession, folder: str) -> DataFrame:
    """The stored readings repaired after replays: the first arrival of each, written as a new table."""
    return materialize(quality.first_arrivals(tables.load_table(spark, folder, "sequenced_readings")), "repaired-store")


def json_sink_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Registered readings written as JSON lines, one folder per label, and read back."""
    out = new_work_dir(spark, "json-by-label")
    labelled = devices.label_readings(tables.readings(spark, folder), tables.registry(spark, folder))
    files.write_json_lines_by(labelled, "label", out)
    return files.scan_json_lines_by(spark, out, "label")


# -- streams ------------------------------------------------------------------

# Topics of the three dashboard devices.
DASHBOARD_TOPICS = ("unit-1", "unit-2", "unit-3")

_COORDINATES_FIRST = ("topic", "partition", "offset", *READING_COLUMNS)


def _message_stream(spark: SparkSession, folder: str, topic_list=None):
    """The message table streamed as a topic log: a file or a folder of files, on any storage.

    A stream reads folders or glob patterns; as a pattern that matches only
    itself, the table's path works for both.
    """
    path = tables.table_path(folder, "sensor_messages")
    return topics.read_files_stream(spark, f"{path[:-1]}[{path[-1]}]", topic_list)


def ingest_topics_to_store(spark: SparkSession, folder: str) -> DataFrame:
    """Consume every topic from the earliest offset, decode, append to the store; the store read back."""
    work = new_work_dir(spark, "ingest")
    store = BatchStore(f"{work}/store")
    ingest.run_until_caught_up(_message_stream(spark, folder), store, f"{work}/checkpoint", with_coordinates=False)
    return store.read(spark, READING_SCHEMA).select(*READING_COLUMNS)


def stream_ingest_available_now(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled ingest: process every message not yet consumed, append to the store, stop."""
    work = new_work_dir(spark, "ingest-now")
    store = BatchStore(f"{work}/store")
    ingest.run_until_caught_up(_message_stream(spark, folder), store, f"{work}/checkpoint")
    return store.read(spark, DECODED_SCHEMA).select(*_COORDINATES_FIRST)


def topic_stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records of the dashboard topics, delivered by a stream from the earliest offset."""
    work = new_work_dir(spark, "topic-source")
    records = _message_stream(spark, folder, DASHBOARD_TOPICS).select("topic", "partition", "offset", "timestamp", "value")
    query = (
        records.writeStream.format("parquet").option("path", f"{work}/out")
        .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work}/out")


def topic_union(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard topics read as separately started streams, combined by name and decoded."""
    work = new_work_dir(spark, "topic-union")
    streams = [_message_stream(spark, folder, [t]) for t in DASHBOARD_TOPICS]
    combined = ingest.decoded_stream(topics.union_streams(streams)).select(*_COORDINATES_FIRST)
    query = (
        combined.writeStream.format("parquet").option("path", f"{work}/out")
        .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work}/out")


def streaming_device_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Running row count and share per decoded device over the message stream."""
    work = new_work_dir(spark, "running-activity")
    query = refresh.start_running_activity(_message_stream(spark, folder), f"{work}/activity",
                                           f"{work}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    return spark.read.parquet(f"{work}/activity")


def live_dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream messages into the store and refresh series and activity after every micro-batch."""
    work = new_work_dir(spark, "live-refresh")
    store = BatchStore(f"{work}/store")
    out = refresh.DashboardTables(f"{work}/tables")
    query = refresh.start_live_refresh(_message_stream(spark, folder), tables.registry(spark, folder), store, out,
                                       f"{work}/checkpoint", ANCHOR, {"availableNow": True})
    query.awaitTermination()
    return out.series(spark)


def streaming_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly summary per device, brought up to date by every micro-batch; late messages revise their hour."""
    work = new_work_dir(spark, "hourly-rollup")
    store = BatchStore(f"{work}/sums")
    rollup.start_hourly_rollup(_message_stream(spark, folder), store, f"{work}/checkpoint",
                               {"availableNow": True}).awaitTermination()
    return rollup.hourly_rollup(spark, store)


def outlier_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving values outside the two-sigma band of their device's stored history, appended to a table of alerts."""
    work = new_work_dir(spark, "alerts")
    alerts.start_outlier_alerts(_message_stream(spark, folder), tables.readings(spark, folder), f"{work}/alerts",
                                f"{work}/checkpoint", {"availableNow": True}).awaitTermination()
    return spark.read.parquet(f"{work}/alerts")


def confirmed_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Each alert with the number of other devices at its site that raised the same one within an hour."""
    return confirmation.confirmed_alerts(outlier_alerts(spark, folder), tables.registry(spark, folder))


def streaming_device_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's unbroken spells of reporting, brought up to date by every micro-batch; late messages extend or join them."""
    work = new_work_dir(spark, "device-sessions")
    store = BatchStore(f"{work}/stretches")
    sessions.start_device_sessions(_message_stream(spark, folder), store, f"{work}/checkpoint", {"availableNow": True}).awaitTermination()
    return sessions.device_sessions(spark, store)


# -- delivery and coverage ------------------------------------------------------

def message_delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, how late messages were written relative to their event time."""
    decoded = wire.decode_messages(tables.messages(spark, folder), ("topic", "partition", "offset", "timestamp"))
    return quality.delivery_delays(decoded)


def device_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered device, its longest silence between consecutive readings in the store."""
    registered = devices.registered_readings(tables.readings(spark, folder), tables.registry(spark, folder))
    return quality.reporting_gaps(registered)


def site_silence(spark: SparkSession, folder: str) -> DataFrame:
    """Likely network outages: times when two or more devices of a site sent nothing for over six hours."""
    sent = wire.decode_messages(tables.messages(spark, folder), ("timestamp",)).select("device", F.col("timestamp").alias("ts"))
    return outages.site_silence(sent, tables.registry(spark, folder))


def stage_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered device and day, how many readings the CSV, the archive, the topics and the store hold."""
    return quality.stage_counts({
        "n_csv": typed_readings_from_csv(spark, folder),
        "n_archived": archive_to_readings(spark, folder),
        "n_sent": json_decode(spark, folder),
        "n_stored": tables.readings(spark, folder),
    }, tables.registry(spark, folder))
