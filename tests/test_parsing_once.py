"""Message bodies are parsed once for each row, and texts that an operator only
hands on are not turned into Python objects."""

import pyarrow as pa
import pytest
from sensorflow.operators.classifier import device_features
from sensorflow.operators.decode import check_messages, reading_fields
from sensorflow.operators.devices import enrichment_reason
from sensorflow.plans.models import featured_device_records

MESSAGE = "topic string, msg_partition int, msg_offset bigint, msg_time timestamp, msg_key string, value string"


def parses(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson(")


@pytest.fixture
def messages(spark, tmp_path):
    # a stored table, since the planner computes rows of a local one at once
    spark.createDataFrame([], MESSAGE).write.parquet(f"{tmp_path}/messages")
    return spark.read.parquet(f"{tmp_path}/messages")


def test_filtered_readings_parse_each_body_once(messages):
    assert parses(reading_fields(check_messages(messages).where("reason IS NULL"))) == 1


def test_filtered_device_records_parse_body_and_measurements_once(messages):
    accepted = enrichment_reason(messages).where("reason IS NULL").select("msg_offset", "value")
    assert parses(accepted) == 2
    # the features need the body again, its measurements and its labels
    assert parses(device_features(accepted)) == 5


def test_model_features_use_the_parsed_body_again(messages):
    # the body, its measurements and its labels
    assert parses(featured_device_records(messages)) == 3
