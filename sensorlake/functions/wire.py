"""The JSON wire format of a reading.

One message carries one reading as a compact JSON object with the keys
``ts, device, co, humidity, light, lpg, motion, smoke, temp`` in that order.
NULL fields are left out and ``ts`` is ISO-8601 UTC text with milliseconds,
so the format drops sub-millisecond precision.  Both directions are built-in
column expressions (``to_json`` / ``from_json``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.schema import MEASURES, READING_COLUMNS, READING_SCHEMA, WIRE_TIMESTAMP_FORMAT

_ENCODE_OPTIONS = {"timestampFormat": WIRE_TIMESTAMP_FORMAT, "timeZone": "UTC", "ignoreNullFields": "true"}

# Decoding schema: ``device`` is read as a VARIANT so that its JSON type can
# be checked; Spark would otherwise turn a number or object into its text.
_DECODE_SCHEMA = T.StructType(
    [
        f if f.name != "device" else T.StructField("device", T.VariantType())
        for f in READING_SCHEMA.fields
    ]
)
_DECODE_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "timeZone": "UTC"}


def encode_reading(*cols: str) -> Column:
    """Column expression: the wire JSON text of the reading in the current row."""
    names = cols or READING_COLUMNS
    return F.to_json(F.struct(*[F.col(c) for c in names]), _ENCODE_OPTIONS)


def encode_readings(readings: DataFrame) -> DataFrame:
    """One ``value`` string per reading row, repeats kept."""
    return readings.select(encode_reading().alias("value"))


def decode_reading(payload: Column) -> Column:
    """Column expression: the reading struct parsed from a JSON text.

    Keys are case-sensitive and unknown keys are ignored.  A value of the
    wrong JSON type is NULL for that field only; bare and quoted
    NaN/Infinity are accepted for measures; ``ts`` takes ISO-8601 text with
    a zone or an integer epoch second.  NULL, empty, non-object and invalid
    payloads give a struct whose fields are all NULL.
    """
    r = F.from_json(payload, _DECODE_SCHEMA, _DECODE_OPTIONS)
    device_is_text = F.schema_of_variant(r["device"]) == F.lit("STRING")
    fields = []
    for name in READING_COLUMNS:
        if name == "device":
            value = F.when(device_is_text, F.variant_get(r["device"], "$", "string"))
        else:
            value = r[name]
        fields.append(value.alias(name))
    return F.struct(*fields)


def payload_text(value: Column) -> Column:
    """Message bytes as UTF-8 text."""
    return value.cast("string")


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Decode every message into a reading, one row per message.

    The nine reading fields come first, followed by the message columns
    named in ``keep`` (its coordinates by default).  Nothing is filtered: bad
    payloads stay as all-NULL readings.
    """
    return messages.select(
        decode_reading(payload_text(F.col("value"))).alias("r"), *[F.col(k) for k in keep]
    ).select(*[F.col("r")[c].alias(c) for c in READING_COLUMNS], *keep)


def nan_to_null(c: Column | str) -> Column:
    """NaN and NULL are both missing values; keep one spelling of it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def measures_nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in the five measures, other columns unchanged."""
    return df.withColumns({m: nan_to_null(m) for m in MEASURES})


def roundtrip(readings: DataFrame) -> DataFrame:
    """Readings encoded to wire JSON and decoded again: what a consumer receives."""
    return readings.select(decode_reading(encode_reading()).alias("r")).select("r.*")
