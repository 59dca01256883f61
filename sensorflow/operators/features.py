"""Feature records read back from the output topic, and a serving table of
the latest feature record of each project."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.jsonfields import (is_json_number, is_json_object,
                                             json_text, parse_json_object)
from sensorflow.operators.keys import with_computed
from sensorflow.sources.topics import ARRIVAL_ORDER, once_per_message

FEATURE_NAMES = ("average_temperature", "average_humidity")


def _number(doc, path):
    return F.when(is_json_number(doc, path), F.try_variant_get(doc, path, "double"))


def decode_feature_messages(messages: DataFrame) -> DataFrame:
    """Decode feature records; ``decoded`` is false for messages that are
    not objects with an object ``features`` (the quarantine)."""
    return with_computed(messages, __doc=parse_json_object(F.col("value"))).select(
        "topic", "msg_partition", "msg_offset", "msg_time", "value",
        is_json_object(F.col("__doc"), "$.features").alias("decoded"),
        json_text(F.col("__doc"), "$.project_guid").alias("project_guid"),
        json_text(F.col("__doc"), "$.id").alias("id"),
        json_text(F.col("__doc"), "$.timestamp").alias("timestamp"),
        *[_number(F.col("__doc"), f"$.features.{n}").alias(n) for n in FEATURE_NAMES])


def feature_readback(messages: DataFrame) -> DataFrame:
    """One row per decodable feature message, each message once."""
    decoded = decode_feature_messages(messages).filter("decoded")
    return once_per_message(decoded.select(
        "topic", "msg_partition", "msg_offset", "msg_time", "project_guid", "id",
        "timestamp", *FEATURE_NAMES)).drop("topic")


def latest_by_project(readback: DataFrame) -> DataFrame:
    """Per project, the record count and the last-arrived record's fields."""
    fields = ["msg_time", "id", "timestamp", *FEATURE_NAMES]
    last = F.max_by(F.struct(*fields), F.struct(*ARRIVAL_ORDER))
    out = (readback.filter(F.col("project_guid").isNotNull())
           .groupBy("project_guid")
           .agg(F.count(F.lit(1)).alias("records"), last.alias("__last")))
    return out.select("project_guid", "records", *[F.col(f"__last.{f}").alias(f) for f in fields])
