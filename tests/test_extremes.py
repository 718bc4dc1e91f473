"""Extreme values, folder tables as streams, and slices that follow the input's size."""

import math

import pytest
from pyspark.sql import functions as F
from sensorlake.operators import slices
from sensorlake.operators.cleaning import device_stats, mask_outliers
from sensorlake.plans import jobs
from sensorlake.sources import topics
from tests.conftest import data_root


def one_measure(spark, values):
    return spark.createDataFrame([("d", float(v)) for v in values], "device string, temp double")


@pytest.mark.parametrize("corrupt", [1.7e308, -1.7e308, 1e155, 1e150])
def test_one_corrupt_reading_is_masked(spark, corrupt):
    readings = one_measure(spark, [19 + i / 10 for i in range(20)] + [corrupt])
    kept = [r.temp for r in mask_outliers(readings, measures=("temp",)).collect() if r.temp is not None]
    assert sorted(kept) == [19 + i / 10 for i in range(20)]
    stats = device_stats(readings, measures=("temp",)).first()
    assert math.isfinite(stats["std"]) and stats["std"] == pytest.approx(abs(corrupt) / math.sqrt(21), rel=1e-9)


def test_tiny_values_are_judged_by_their_own_spread(spark):
    readings = one_measure(spark, [(19 + i / 10) * 1e-165 for i in range(20)] + [90e-165])
    kept = [r.temp for r in mask_outliers(readings, measures=("temp",)).collect() if r.temp is not None]
    assert len(kept) == 20 and max(kept) < 30e-165


def test_folder_table_streams_every_message(spark, tmp_path, sf001):
    messages = spark.read.parquet(f"{data_root()}/sf0.001/sensor_messages.parquet")
    messages.repartition(3).write.parquet(f"{tmp_path}/sensor_messages.parquet")
    got = jobs.stream_ingest_available_now(spark, f"file://{tmp_path}")
    assert got.count() == messages.count()


def test_used_checkpoint_is_refused_by_its_file_system(spark, tmp_path):
    (tmp_path / "log").mkdir()
    spark.range(0).selectExpr("cast(null as binary) key", "cast(null as binary) value", "'t' topic", "0 partition", "id offset",
                              "current_timestamp() timestamp", "0 timestampType").write.mode("append").parquet(f"{tmp_path}/log")
    (tmp_path / "used" / "offsets").mkdir(parents=True)
    with pytest.raises(ValueError):
        topics.skip_existing(topics.read_files_stream(spark, f"{tmp_path}/log"), f"file://{tmp_path}/used")


def test_slices_keep_their_size(spark, monkeypatch):
    monkeypatch.setattr(slices, "SLICE_ROWS", 100)
    for rows in (2_000, 20_000):
        sizes = slices.add_ordered_slices(spark.range(rows).selectExpr("'hot' g", "id"), ["g"], ["id"]).groupBy(slices.SLICE).count()
        n, largest = sizes.agg(F.count("*"), F.max("count")).first()
        assert n >= 0.8 * rows / 100 and largest <= 400
