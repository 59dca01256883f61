"""Readings with extreme numbers, odd bodies and NaN, made up for these tests."""

import math

import pytest
from pyspark.sql import functions as F

from sensorflow.functions.eventtime import parse_event_time
from sensorflow.functions.jsonfields import parse_json_object
from sensorflow.functions.protowire import encode_message
from sensorflow.functions.rounding import round_half_even_exact
from sensorflow.operators.devices import TOTAL_EXTRACTOR_SQL
from sensorflow.operators.proto import decode_payloads

EXTREMES = [1e-11, 5000000000000.126, 3.4028235e38, 1e28, -1e30]


def test_total_of_extreme_measurements(spark):
    texts = ['{"a": 1e30}', '{"a": 1.5, "b": 2.25}', "{}"]
    rows = spark.createDataFrame([(t,) for t in texts], "doubles string").selectExpr(TOTAL_EXTRACTOR_SQL)
    assert [r[0] for r in rows.collect()] == [1e30, 3.75, 0.0]


@pytest.mark.parametrize("value", [5000000000000.126, 2.675, 0.125, 70368744177663.99, 1e300])
def test_rounding_like_python(spark, value):
    assert spark.range(1).select(round_half_even_exact(F.lit(value))).first()[0] == round(value, 2)


def test_bodies_hold_one_object(spark):
    texts = ['{"a": 1}', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', '{"a": {"b": 1}, "c": {"d": "}{"}}', ' {"a": 1}\n',
             '{"a": 1}}', '{"a": 1} x}', '{"a": 1}] {}']
    rows = spark.createDataFrame([(t,) for t in texts], "value string")
    assert [r[0] for r in rows.select(parse_json_object(F.col("value")).isNotNull()).collect()] == [
        True, False, False, True, True, False, False, False]


def test_event_time_ends_with_its_zone(spark):
    texts = ["2024-03-01T00:00:00Z", "2024-03-01T00:00:00Z\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "value string")
    assert [r[0] is None for r in rows.select(parse_event_time(F.col("value"))).collect()] == [False, True]


def test_decoded_payloads_keep_nan(spark):
    payload = encode_message("p", "1", "2024-03-01T00:00:00Z", {"humidity": math.nan, "temperature": 1.5})
    rows = spark.createDataFrame([(payload,), (b"\xff",), (None,)], "payload binary")
    good, bad, none = decode_payloads(rows).collect()
    assert math.isnan(good.doubles["humidity"]) and good.doubles["temperature"] == 1.5
    assert (good.parsed, bad.parsed, none.parsed) == (True, False, False)
