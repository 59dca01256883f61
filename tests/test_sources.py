"""Topic-source helpers: Kafka column mapping, options and resume offsets."""

import datetime
import json
from sensorflow.sources.topics import kafka_as_messages, kafka_source_options


def test_kafka_rows_become_messages(spark):
    # rows shaped like Spark's Kafka source output, made up for the test
    when = datetime.datetime(2024, 3, 4, tzinfo=datetime.UTC)
    df = spark.createDataFrame(
        [(b"p1", b'{"a": 1}', "sensor.raw", 3, 17, when, 0)],
        "key binary, value binary, topic string, partition int, offset long, "
        "timestamp timestamp, timestampType int")
    row = kafka_as_messages(df).first()
    assert (row.topic, row.msg_partition, row.msg_offset, row.msg_key, row.value) == (
        "sensor.raw", 3, 17, "p1", '{"a": 1}')
    assert kafka_as_messages(df, binary=True).columns[-1] == "payload"


def test_kafka_options():
    opts = kafka_source_options("b:9092", "sensor.raw", starting="latest", group_id="g",
                                max_offsets_per_trigger=1000)
    assert opts == {"kafka.bootstrap.servers": "b:9092", "subscribe": "sensor.raw",
                    "startingOffsets": "latest", "failOnDataLoss": "true",
                    "kafka.group.id": "g", "maxOffsetsPerTrigger": "1000"}
