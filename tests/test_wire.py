import datetime as dt
import json
import math

from pyspark.sql import functions as F

from sensorlake.functions import wire
from sensorlake.schema import READING_SCHEMA


def _decode(spark, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "p string")
    return df.select(wire.decode_reading(F.col("p")).alias("r")).select("r.*").collect()


def test_decode_rules(spark):
    rows = _decode(spark, [
        '{"ts":"2024-05-01T00:00:00.123Z","device":"a","co":0.1}\n',
        '{"device":"a","extra":1}',
        '{"device":"a","co":"bad","light":true}',
        '{"device":"a","co":"1.5","light":"true"}',
        '{"device":"a","co":"NaN","temp":NaN}',
        '{"ts":1704067200,"device":"a"}',
        '{"ts":1704067200.5,"device":"a"}',
        '{"ts":"2024-05-01T02:00:00.5+02:00","device":"b"}',
        '{"device":7}',
    ])
    assert rows[0].ts == dt.datetime(2024, 5, 1, 0, 0, 0, 123000) and rows[0].co == 0.1
    assert rows[1].device == "a" and rows[1].co is None
    assert rows[2].co is None and rows[2].light is True and rows[2].device == "a"
    assert rows[3].co is None and rows[3].light is None
    assert math.isnan(rows[4].co) and math.isnan(rows[4].temp)
    assert rows[5].ts == dt.datetime(2024, 1, 1)
    assert rows[6].ts is None and rows[6].device == "a"
    assert rows[7].ts == dt.datetime(2024, 5, 1, 0, 0, 0, 500000)
    assert rows[8].device is None


def test_bad_payloads_give_all_null_rows(spark):
    rows = _decode(spark, ['{"Device":"a"}', "not json", "", None, '[{"device":"a"}]',
                           '{"ts":"2024-05-01T00:00:00.123Z","device":"a","co":0.1'])
    assert len(rows) == 6
    assert all(all(v is None for v in r) for r in rows)


def test_encode_is_compact_ordered_and_drops_nulls(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 0, 500999), 'dev "a"', 0.005, None, False, 1e-5, None, float("nan"), float("inf"))],
        READING_SCHEMA,
    )
    line = df.select(wire.encode_reading().alias("v")).first().v
    assert line.startswith('{"ts":"2024-01-01T00:00:00.500Z","device":"dev \\"a\\"","co":0.005,"light":false,')
    assert "humidity" not in line and "motion" not in line
    back = df.select(wire.decode_reading(wire.encode_reading()).alias("r")).select("r.*").first()
    assert back.ts == dt.datetime(2024, 1, 1, 0, 0, 0, 500000)
    assert back.lpg == 1e-5 and math.isnan(back.smoke) and back.temp == float("inf")
    assert json.loads(line.replace("NaN", "null").replace("Infinity", "null"))["device"] == 'dev "a"'


def test_all_null_reading_encodes_to_empty_object(spark):
    df = spark.createDataFrame([(None,) * 9], READING_SCHEMA)
    assert df.select(wire.encode_reading().alias("v")).first().v == "{}"
