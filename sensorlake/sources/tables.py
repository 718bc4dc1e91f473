"""Loading the tables of a dataset folder.

A dataset folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the dataset ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """The stored reading table."""
    return load_table(spark, folder, "sensor_readings")


def registry(spark: SparkSession, folder: str) -> DataFrame:
    """The device registry."""
    return load_table(spark, folder, "device_registry")


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw CSV lines as parsed text (every field a string, empty fields NULL)."""
    return load_table(spark, folder, "raw_telemetry")


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records as a consumer receives them."""
    return load_table(spark, folder, "sensor_messages")


def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the per-device JSON archive with their file path and line number."""
    return load_table(spark, folder, "archive_lines")
