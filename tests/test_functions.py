import datetime
import random

from pyspark.sql import functions as F

from sensorflow.functions.eventtime import format_event_time, parse_event_time
from sensorflow.functions.jsonfields import is_json_number, json_text, parse_json_object
from sensorflow.functions.rounding import round_half_even_exact


def test_rounding_matches_python_round(spark):
    random.seed(3)
    xs = [2.675, 0.125, 10.625, 1.005, -2.675, 16.666666666666668, 0.0, -0.005]
    xs += [random.randint(-200000, 200000) * 0.005 for _ in range(3000)]
    xs += [random.randint(0, 1600) / 16 / random.randint(1, 9) for _ in range(3000)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round_half_even_exact("x")).collect()]
    assert got == [round(x, 2) for x in xs]


def test_rounding_passes_through_special_values(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (1e300,)], "x double")
    got = [r[0] for r in df.select(round_half_even_exact("x")).collect()]
    assert got[0] is None and got[1] != got[1] and got[2] == 1e300


def test_event_time_parse_and_format(spark):
    cases = ["2024-3-4T5:7:9Z", "2024-03-04T10:00:60Z", "2024-02-30T00:00:00Z",
             "2024-03-04T10:00:00.5Z", "2024-03-04T10:00:00+02:00", "2024-02-29T23:59:59Z",
             "24-03-04T10:00:00Z", "2024-03-04 10:00:00Z", ""]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    rows = df.select(parse_event_time(F.col("s")).alias("t")).select(
        "t", format_event_time(F.col("t")).alias("f")).collect()
    for c, r in zip(cases, rows):
        try:
            exp = datetime.datetime.strptime(c, "%Y-%m-%dT%H:%M:%SZ")
        except ValueError:
            exp = None
        if exp is None:
            assert r.t is None, c
        else:
            assert r.f == exp.strftime("%Y-%m-%dT%H:%M:%SZ"), c


def test_json_field_types(spark):
    # made-up body exercising every JSON type
    body = '{"a": null, "b": "x ", "c": 1, "d": {"e": 2}, "g": true, "h": 1.5, "q": "12"}'
    df = spark.createDataFrame([(body,)], "v string")
    doc = parse_json_object(F.col("v"))
    row = df.select(*[json_text(doc, f"$.{k}").alias(k) for k in "abcdgz"],
                    *[is_json_number(doc, f"$.{k}").alias("n" + k) for k in "chqgz"]).first()
    assert (row.a, row.b, row.c, row.d, row.g, row.z) == (None, "x ", "1", '{"e":2}', "true", None)
    assert (row.nc, row.nh, row.nq, row.ng, row.nz) == (True, True, False, False, False)


def test_object_bodies_follow_json_rules(spark):
    import json
    # made-up bodies: a repeated key, text after the object, white space around it
    bodies = ['{"a": 1, "a": 2}', '{"a": 1} x', ' {"a": 1}\n', '[1, 2]', '{"a": ', '']
    df = spark.createDataFrame([(b,) for b in bodies], "v string")
    got = [r[0] for r in df.select(F.to_json(parse_json_object(F.col("v")))).collect()]
    for body, text in zip(bodies, got):
        try:
            expected = json.loads(body)
        except ValueError:
            expected = None
        if not isinstance(expected, dict):
            expected = None
        assert (json.loads(text) if text else None) == expected, body
