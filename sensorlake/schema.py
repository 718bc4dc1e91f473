"""Shapes of the data the engine moves around.

A *reading* is one point of a multivariate time series keyed by device: an
event time, a device id, five measures and two flags.  Every field is
nullable and ``(device, ts)`` is not a key; repeated readings are kept and
count wherever they are aggregated.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five measured quantities, in the order the charts and reports use.
MEASURES: tuple[str, ...] = ("co", "humidity", "lpg", "smoke", "temp")

# The two on/off flags.  They are stored and encoded but never cleaned.
FLAGS: tuple[str, ...] = ("light", "motion")

# Column order of a reading on the wire and in the store.
READING_COLUMNS: tuple[str, ...] = (
    "ts", "device", "co", "humidity", "light", "lpg", "motion", "smoke", "temp",
)

READING_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("device", T.StringType()),
        T.StructField("co", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("light", T.BooleanType()),
        T.StructField("lpg", T.DoubleType()),
        T.StructField("motion", T.BooleanType()),
        T.StructField("smoke", T.DoubleType()),
        T.StructField("temp", T.DoubleType()),
    ]
)

# The raw CSV: the same nine names, every field text.
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in READING_COLUMNS])

# A record as a topic consumer receives it (the layout of a Kafka source).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Coordinates that identify one message.
MESSAGE_KEY: tuple[str, ...] = ("topic", "partition", "offset")

# A decoded message: the reading followed by its coordinates.
DECODED_SCHEMA = T.StructType(
    READING_SCHEMA.fields
    + [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
       T.StructField("offset", T.LongType())]
)

# The device whose latest reading bounds every dashboard snapshot.
DEFAULT_ANCHOR = "02:5e:a1:3c:07:d4"

# Wire format of event times: ISO-8601 in UTC with milliseconds.
WIRE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
