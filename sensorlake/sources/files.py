"""File sources and sinks: the raw CSV, the per-device JSON-lines archive.

The archive holds one folder per device (named by the registry's
``archive`` column); each data file holds wire-format JSON lines.  Writing
partitions by that folder name in one job, so the input is scanned once
for all devices and partition pruning serves later per-device reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.schema import RAW_SCHEMA, READING_COLUMNS, WIRE_TIMESTAMP_FORMAT

# Data files of the archive end in this suffix; checksum files start with a dot.
ARCHIVE_DATA_SUFFIX = "json"


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headered reading CSV with every column as text, no type inference.

    Columns are bound by the header names (any order in the file) and
    projected to the reading order; fields keep their text unchanged,
    surrounding spaces included, and an empty field is NULL.
    """
    df = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return df.select(*[F.col(f.name).cast("string") for f in RAW_SCHEMA.fields])


def write_csv(raw: DataFrame, path: str) -> None:
    """Write text rows as a headered CSV that :func:`scan_csv` reads back unchanged."""
    (
        raw.write.mode("overwrite")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def write_json_lines_by(readings: DataFrame, folder_col: str, path: str) -> None:
    """Overwrite ``path`` with one folder of wire-format JSON lines per value of ``folder_col``.

    Uses Spark's JSON writer with the wire options (compact objects, keys in
    reading order, NULL fields left out, UTC millisecond times), so data
    files end in ``.json``.  Every line is a full reading, device included,
    so a folder read alone still says whose readings it holds.

    The ``rebalance`` hint groups rows by folder before writing, so each
    task writes few folders instead of every task writing a small file into
    every folder; adaptive execution splits a hot device's share over
    several tasks of the advisory size.
    """
    (
        readings.select(*READING_COLUMNS, folder_col)
        .hint("rebalance", folder_col)
        .write.mode("overwrite")
        .partitionBy(folder_col)
        .option("timestampFormat", WIRE_TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .option("ignoreNullFields", "true")
        .json(path)
    )


def scan_json_lines_by(spark: SparkSession, path: str, folder_col: str) -> DataFrame:
    """``(folder_col, value)``: every line of the folders written by :func:`write_json_lines_by`."""
    return (
        spark.read.schema(f"value string, {folder_col} string")
        .option("pathGlobFilter", f"*{ARCHIVE_DATA_SUFFIX}")
        .text(path)
        .select(folder_col, "value")
    )


def scan_archive(spark: SparkSession, root: str) -> DataFrame:
    """``(archive, value)``: each line of the ``*json`` data files under ``root/<folder>/``, unparsed.

    Checksum files (``.<name>.crc``) and other files are not read; empty and
    broken lines are kept as they are.
    """
    lines = (
        spark.read.option("pathGlobFilter", f"*{ARCHIVE_DATA_SUFFIX}")
        .option("recursiveFileLookup", "true")
        .text(root)
    )
    # Folders are named ``<folder>`` or, as Spark's partitioned writer names them, ``archive=<folder>``.
    folder = F.regexp_replace(F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1), r"^[^=]*=", "")
    name = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)$", 1)
    return lines.filter(~name.startswith(".")).select(folder.alias("archive"), "value")


def archive_line_files(lines: DataFrame, root_name: str = "archive", keep: Sequence[str] = ()) -> DataFrame:
    """``(*keep, archive, value)`` from a listing of archive lines with their relative ``path``.

    Keeps lines of ``<root_name>/<folder>/<name>`` files whose name ends in
    ``json`` and does not start with a dot.
    """
    pattern = rf"^{root_name}/([^/]+)/([^/]+)$"
    folder = F.regexp_extract("path", pattern, 1)
    name = F.regexp_extract("path", pattern, 2)
    is_data = F.col("path").rlike(pattern) & name.endswith(ARCHIVE_DATA_SUFFIX) & ~name.startswith(".")
    return lines.filter(is_data).select(*keep, folder.alias("archive"), F.col("value"))
