"""Jobs equal their expected SQL run in DuckDB over the same tables."""

import datetime
import math
import os

import duckdb
import pytest

from sensorflow.plans import batch
from sensorflow.plans.expected_sql import EXPECTED_SQL

TABLES = ["sensor_messages", "feature_messages", "device_records", "proto_messages",
          "consumer_offsets"]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(sf001, t)}.parquet'")
    return con


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.UTC)
        return v.timestamp()
    if isinstance(v, float) and not math.isnan(v):
        return round(v, 9)
    return v


def rows(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("job", sorted(EXPECTED_SQL))
def test_job_equals_expected_sql(spark, sf001, duck, job):
    df = getattr(batch, job)(spark, sf001)
    expected = duck.sql(EXPECTED_SQL[job])
    assert [c.lower() for c in expected.columns] == [c.lower() for c in df.columns]
    assert rows(df.collect()) == rows(expected.fetchall())
