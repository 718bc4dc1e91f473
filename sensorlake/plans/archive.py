"""From a CSV file of readings to the per-device JSON archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.functions import casts
from sensorlake.schema import READING_COLUMNS
from sensorlake.sources import files


def prepare_archive(spark: SparkSession, csv_path: str, registry: DataFrame, archive: str) -> None:
    """Type the readings of a headered CSV file and write one JSON-lines folder per registered device.

    ``archive`` is replaced.  Readings of unregistered devices are left out.
    """
    typed = casts.type_raw_readings(files.scan_csv(spark, csv_path)).join(registry.select("device", "archive"), "device")
    files.write_json_lines_by(typed.select(*READING_COLUMNS, "archive"), "archive", archive)
