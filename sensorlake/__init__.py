"""Sensor telemetry analytics on Spark DataFrames and Structured Streaming.

Readings of environmental sensors (five measures, two flags, keyed by
device and event time) are typed from CSV text, archived and published as
JSON messages, ingested by checkpointed streams into a store, and turned
into dashboard tables: per-device outlier-masked series up to an anchor
device's latest reading, and device activity shares.
"""

__version__ = "0.1.0"
